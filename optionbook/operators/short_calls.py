"""Short call monitoring for position snapshots: buy-backs, exposure, deltas and data entry errors."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    sequence,
    when,
)

from optionbook.functions.black_scholes import implied_vol_and_delta
from optionbook.functions.buyback import (
    buyback_cutoff,
    buyback_limit,
    buyback_signal,
    parse_evaluation_date,
)
from optionbook.functions.market_time import TradingCalendar, market_date
from optionbook.functions.symbols import parse_contract, ticker_to_root, ticker_of
from optionbook.functions.trade_text import SHARES_PER_CONTRACT
from optionbook.functions.values import to_money, to_number, trimmed
from optionbook.operators.keyed import join_as_of, look_up, broadcast_if_small
from optionbook.operators.pricing import with_quotes, with_tickers
from optionbook.sources.storage import checkpoint_df

_HAS_TERM_AND_PREMIUM = "sc_book_date <= sc_exp_date AND sc_book_price IS NOT NULL"
_MIN_TIME_VALUE = 0.001
_DAYS_PER_YEAR = 365


def _cutoff_on(day: Column, calendar: TradingCalendar) -> Column:
    return buyback_cutoff(col("sc_book_date"), col("sc_exp_date"), day, calendar).alias(
        "cutoff_at"
    )


def _limit_on(day: Column) -> Column:
    return buyback_limit(
        col("sc_book_date"), col("sc_exp_date"), col("sc_book_price"), day
    ).alias("max_amount")


def _with_contract(snapshot: DataFrame) -> DataFrame:
    return snapshot.select("*", inline(array(parse_contract(col("sc_symbol")))))


def evaluate_buyback_rule(
    snapshot: DataFrame, calendar: TradingCalendar, default_date: date
) -> DataFrame:
    """Compute each short call's cutoff, limit and signal from its own cells. Invalid rows get an ``error_code``."""
    eval_date = col("day")
    override = col("override")
    is_invalid_override = (col("ask_override_cell") != "") & override.isNull()
    error_code = (
        when(
            expr("sc_book_date IS NULL OR sc_exp_date IS NULL OR day IS NULL"),
            "bad_date",
        )
        .when(expr("sc_exp_date < sc_book_date"), "bad_term")
        .when(col("max_amount").isNull(), "bad_premium")
        .when(to_money(col("sc_current_ask")).isNull() | is_invalid_override, "bad_ask")
    )
    signal = when(
        error_code.isNull(),
        buyback_signal(col("max_amount"), col("sc_current_ask"), override),
    )
    return (
        snapshot.filter("sc_exp_date IS NOT NULL OR sc_book_date IS NOT NULL")
        .select(
            "*",
            parse_evaluation_date(col("eval_date_cell"), default_date).alias("day"),
            to_number(trimmed(col("ask_override_cell"))).alias("override"),
        )
        .select("*", _cutoff_on(eval_date, calendar), _limit_on(eval_date))
        .select(
            "row_id",
            "cutoff_at",
            "max_amount",
            signal.alias("buy_back"),
            error_code.alias("error_code"),
        )
    )


def schedule_buybacks(
    snapshot: DataFrame, calendar: TradingCalendar, start_date: date, end_date: date
) -> DataFrame:
    """Compute each short call's cutoff and limit for every trading day in the date range, up to its expiry."""
    eval_date = col("eval_date")
    dates = explode(sequence(lit(start_date), least("sc_exp_date", lit(end_date))))
    return (
        snapshot.filter(_HAS_TERM_AND_PREMIUM)
        .filter(col("sc_exp_date") >= start_date)
        .select("*", dates.alias("eval_date"))
        .filter(calendar.is_trading_day(eval_date))
        .select(
            "row_id", eval_date, _cutoff_on(eval_date, calendar), _limit_on(eval_date)
        )
    )


def select_monitored_calls(snapshot: DataFrame) -> DataFrame:
    """Select the short calls that can be checked against quotes: those with a term, a premium and a parsed contract."""
    calls = snapshot.select(
        "row_id",
        "portfolio_id",
        "sc_symbol",
        "sc_book_date",
        "sc_exp_date",
        "sc_book_price",
    )
    return _with_contract(calls.filter(_HAS_TERM_AND_PREMIUM)).filter(
        "underlying IS NOT NULL"
    )


def decide_buybacks(calls: DataFrame, quotes: DataFrame, eval_date: date) -> DataFrame:
    """Classify each unexpired, quoted call from ``select_monitored_calls`` as ``buy_back``, ``hold`` or ``no_ask``.

    A missing ask is read as 0, which would always be within the limit, so those calls get ``no_ask``.
    """
    decision = "CASE WHEN NOT has_ask THEN 'no_ask' WHEN ask <= max_amount THEN 'buy_back' ELSE 'hold' END"
    return (
        with_quotes(calls.filter(col("sc_exp_date") >= eval_date), quotes)
        .filter("has_quote")
        .select("*", _limit_on(lit(eval_date)))
        .selectExpr(
            "row_id", "portfolio_id", "ask", "max_amount", f"{decision} AS decision"
        )
    )


def find_first_asks_within_limit(calls: DataFrame, chain_lines: DataFrame) -> DataFrame:
    """Find the first chain ``line`` whose ask met the limit, for each call and each day of its term.

    ``calls`` comes from ``select_monitored_calls``. A popular contract has many lines and many holders,
    so a direct many-to-many join is avoided. Instead, each call gets one limit per quoted day, and an
    as-of join resolves all limits for a contract and day in one ascending scan of its distinct prices.
    """
    join_keys = ["contract_symbol", "day"]
    calls = calls.withColumnRenamed("canonical_symbol", "contract_symbol")
    max_limits = calls.groupBy("contract_symbol").agg(
        F.max(_limit_on(col("sc_book_date"))).alias("highest")
    )
    asks = checkpoint_df(
        look_up(
            chain_lines, broadcast_if_small(max_limits), ["contract_symbol"], "inner"
        )
        .withColumn("ask", to_money(col("ask")))
        .filter("ask > 0 AND ask <= highest")
        .groupBy(
            "contract_symbol",
            market_date(col("fetched_at")).alias("day"),
            col("ask").alias("max_amount"),
        )
        .agg(expr("min(struct(fetched_at, fetch_id, side, seq, ask)) AS line"))
    )
    daily_limits = (
        calls.join(asks.select(join_keys).distinct(), "contract_symbol")
        .filter("day BETWEEN sc_book_date AND sc_exp_date")
        .select("row_id", "portfolio_id", *join_keys, _limit_on(col("day")))
    )
    matches = join_as_of(daily_limits, asks, join_keys, "max_amount", "line", F.min)
    return matches.filter("line IS NOT NULL").drop(*join_keys)


def find_symbol_errors(snapshot: DataFrame) -> DataFrame:
    """Find positions whose contract symbol is missing, unparseable or inconsistent with the call's other cells."""
    mismatches = {
        "underlying": col("underlying") != ticker_to_root(ticker_of(col("symbol"))),
        "expiry": expr("expiry != sc_exp_date"),
        "right": expr("option_right != 'C'"),
        "strike": expr("strike != sc_strike_price"),
    }
    problems = (
        when(expr("coalesce(sc_symbol, '') = ''"), lit(["missing"]))
        .when(col("underlying").isNull(), lit(["unparseable"]))
        .otherwise(
            array_compact(
                array(
                    *(when(condition, name) for name, condition in mismatches.items())
                )
            )
        )
    )
    call_positions = snapshot.filter(
        "symbol IS NOT NULL AND sc_exp_date IS NOT NULL AND sc_strike_price IS NOT NULL"
    )
    return (
        _with_contract(call_positions)
        .select(
            "row_id", "portfolio_id", "symbol", "sc_symbol", problems.alias("problems")
        )
        .filter("size(problems) > 0")
    )


def compute_exposure_by_expiry(snapshot: DataFrame, eval_date: date) -> DataFrame:
    """Aggregate short call contracts and their value if assigned, by ticker and upcoming expiry across portfolios."""
    return (
        with_tickers(snapshot)
        .filter("symbol IS NOT NULL AND sc_qty > 0 AND sc_strike_price IS NOT NULL")
        .filter(col("sc_exp_date") >= eval_date)
        .groupBy("ticker", "sc_exp_date")
        .agg(
            expr("count(DISTINCT portfolio_id) AS portfolios"),
            expr("sum(sc_qty) AS contracts"),
            expr("sum(IF(sc_intrinsic_value > 0, sc_qty, 0)) AS contracts_in_money"),
            expr(
                f"sum(CAST(sc_strike_price * sc_qty * {SHARES_PER_CONTRACT} AS decimal(38,3))) AS strike_value"
            ),
        )
        .withColumn(
            "contracts_to_date",
            F.sum("contracts").over(
                Window.partitionBy("ticker").orderBy("sc_exp_date")
            ),
        )
    )


def compute_implied_deltas(snapshot: DataFrame) -> DataFrame:
    """Compute each unexpired short call's implied volatility and delta from its stored ask, or a failure ``status``."""
    spot = col("last_price")
    ask = col("sc_current_ask")
    strike = col("sc_strike_price").cast("double")
    has_time_value = ask - greatest(spot - strike, lit(0.0)) > _MIN_TIME_VALUE
    solution = implied_vol_and_delta(
        spot, strike, col("sc_dte") / _DAYS_PER_YEAR, when(has_time_value, ask)
    )
    status = (
        when(~has_time_value, "no_time_value")
        .when(col("solution.implied_vol").isNull(), "out_of_range")
        .otherwise("solved")
    )
    return (
        snapshot.filter(
            "sc_dte > 0 AND last_price > 0 AND sc_strike_price > 0 AND sc_current_ask > 0"
        )
        .withColumn("solution", solution)
        .select("row_id", status.alias("status"), "solution.*")
    )
