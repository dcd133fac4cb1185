"""Tests for values near the limits of their data types."""

import math
from datetime import date
from decimal import Decimal

import numpy as np
import pytest

from optionbook.functions.black_scholes import normal_cdf
from optionbook.plans import snapshots
from tests.support import by, write_tables


def test_normal_cdf_is_accurate_in_the_tails():
    points = np.linspace(-12, 9, 5_001)
    assert normal_cdf(points) == pytest.approx(
        [math.erfc(-x / math.sqrt(2)) / 2 for x in points], rel=1e-11, abs=0
    )


def test_extreme_premium_does_not_drop_position(spark, tmp_path):
    expiry, strike = date(2026, 6, 19), Decimal(5)
    legs = [
        {
            "leg_id": n,
            "portfolio_id": 1,
            "row_pos": n,
            "symbol": "A",
            "trade_no": trade_no,
            "position_code": "SC",
        }
        | {
            "exp_date": expiry,
            "strike_price": strike,
            "entry_trade": f"STO 1 @ {premium}",
        }
        for n, (trade_no, premium) in enumerate(
            [(1, "1e28"), (2, "1e200"), (3, "1e200"), (3, "0.5")]
        )
    ]
    positions = [
        {
            "row_id": n,
            "portfolio_id": 1,
            "row_pos": n,
            "symbol": f"A_{n}.1",
            "sc_dte": 0,
            "sc_intrinsic_value": 0.0,
        }
        | {"sc_exp_date": expiry, "sc_strike_price": strike, "sc_book_price": 1.0}
        for n in (1, 2, 3)
    ]
    pairs = snapshots.tranche_best_assignment(
        spark, write_tables(tmp_path, trade_legs=legs, snapshot_rows=positions)
    )
    assert by("row_id", ["leg_id", "group_gap"], pairs) == {
        1: (0, 10**28 - 1),
        2: (1, None),
        3: (3, 0.5),
    }
