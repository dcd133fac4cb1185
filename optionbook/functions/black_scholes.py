"""Black-Scholes implied volatility and delta of a European call, assuming zero interest and no dividends.

Spark has no normal CDF, so the solver runs in NumPy on Arrow batches.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

from optionbook.session import register_pickle_by_value

register_pickle_by_value(__name__)

MIN_VOLATILITY = 0.01
MAX_VOLATILITY = 5.0
_MAX_STEPS, _PRECISION = 100, 1e-13
_GRID_STEP, _GRID_END = 1 / 64, 38
_GRID = np.arange(-_GRID_END, _GRID_END + _GRID_STEP, _GRID_STEP)
_CDF_ON_GRID = np.array([math.erfc(-x / math.sqrt(2)) / 2 for x in _GRID])


def _normal_pdf(x: np.ndarray) -> np.ndarray:
    return np.exp(-x * x / 2) / math.sqrt(2 * math.pi)


def normal_cdf(x: np.ndarray) -> np.ndarray:
    """Compute the standard normal CDF from the nearest grid value plus three-point Gauss-Legendre quadrature."""
    x = np.clip(x, -_GRID_END, _GRID_END)
    grid_idx = np.rint((x + _GRID_END) / _GRID_STEP).astype(int)
    mid = (x + _GRID[grid_idx]) / 2
    half_width = (x - _GRID[grid_idx]) / 2
    outer_sum = _normal_pdf(mid - half_width * math.sqrt(0.6)) + _normal_pdf(
        mid + half_width * math.sqrt(0.6)
    )
    return (
        _CDF_ON_GRID[grid_idx] + half_width * (8 * _normal_pdf(mid) + 5 * outer_sum) / 9
    )


def _call_error_and_greeks(
    inputs: np.ndarray, volatility: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each call's pricing error (model price minus market price), delta and vega."""
    spot, strike, years, price = inputs
    total_vol = volatility * np.sqrt(years)
    d1 = (np.log(spot) - np.log(strike)) / total_vol + total_vol / 2
    delta = normal_cdf(d1)
    return (
        spot * delta - strike * normal_cdf(d1 - total_vol) - price,
        delta,
        spot * _normal_pdf(d1) * np.sqrt(years),
    )


def _solve_implied_volatility(inputs: np.ndarray) -> np.ndarray:
    """Solve with Newton's method, falling back to bisection when a step leaves the bracket or converges slowly."""
    low, high = (
        np.full(inputs.shape[1], bound) for bound in (MIN_VOLATILITY, MAX_VOLATILITY)
    )
    volatility, step, active = (low + high) / 2, high - low, np.arange(inputs.shape[1])
    for _ in range(_MAX_STEPS):
        current_vol = volatility[active]
        error, _, vega = _call_error_and_greeks(inputs[:, active], current_vol)
        low, high = np.where(error < 0, current_vol, low), np.where(
            error < 0, high, current_vol
        )
        with np.errstate(all="ignore"):
            newton_vol = current_vol - error / vega
        use_newton = (
            (low <= newton_vol)
            & (newton_vol <= high)
            & (2 * np.abs(newton_vol - current_vol) <= step)
        )
        volatility[active] = np.where(use_newton, newton_vol, (low + high) / 2)
        step = np.abs(volatility[active] - current_vol)
        active, low, high, step = [
            values[step > _PRECISION] for values in (active, low, high, step)
        ]
        if not len(active):
            break
    return volatility


def _solve_vol_and_delta(
    spot: pd.Series, strike: pd.Series, years: pd.Series, price: pd.Series
) -> pd.DataFrame:
    inputs = np.array(
        [column.to_numpy(float) for column in (spot, strike, years, price)]
    )
    rows = np.flatnonzero(((inputs > 0) & np.isfinite(inputs)).all(axis=0))
    min_error, max_error = (
        _call_error_and_greeks(inputs[:, rows], bound)[0]
        for bound in (MIN_VOLATILITY, MAX_VOLATILITY)
    )
    rows = rows[(min_error <= 0) & (max_error >= 0)]
    volatility, delta = np.full((2, inputs.shape[1]), np.nan)
    volatility[rows] = _solve_implied_volatility(inputs[:, rows])
    delta[rows] = _call_error_and_greeks(inputs[:, rows], volatility[rows])[1]
    return pd.DataFrame({"implied_vol": volatility, "call_delta": delta})


def implied_vol_and_delta(
    spot: Column, strike: Column, years: Column, price: Column
) -> Column:
    """Return a struct of ``implied_vol`` and ``call_delta``, both null if no volatility in range fits the price."""
    return pandas_udf(_solve_vol_and_delta, "implied_vol double, call_delta double")(
        spot, strike, years, price
    )
