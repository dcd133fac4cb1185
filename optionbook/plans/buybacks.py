"""Jobs that apply the buy-to-close rule to every short call."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from optionbook.functions.buyback import register_buyback_functions
from optionbook.operators import short_calls
from optionbook.operators.market_data import (
    get_latest_fetch_lines,
    extract_option_quotes,
)
from optionbook.plans.defaults import BUSINESS_DAY
from optionbook.sources.tables import DataDir, read_calendar, read_table


def buyback_rule_run(
    spark: SparkSession, data_dir: DataDir, business_day: date = BUSINESS_DAY
) -> DataFrame:
    """Compute each short call's next cutoff, price limit and buyback signal, or a row-level error code.

    Each row is evaluated as of its manually entered date, defaulting to ``business_day``.
    """
    snapshot = read_table(spark, data_dir, "snapshot_rows")
    return short_calls.evaluate_buyback_rule(
        snapshot, read_calendar(spark, data_dir), business_day
    )


def buyback_schedule(
    spark: SparkSession,
    data_dir: DataDir,
    business_day: date = BUSINESS_DAY,
    days: int = 28,
) -> DataFrame:
    """Compute each short call's limit and cutoff per upcoming trading day, for use in standing orders.

    Also registers the rule's SQL functions in the session, using the same trading calendar.
    """
    calendar = read_calendar(spark, data_dir)
    register_buyback_functions(spark, calendar)
    snapshot = read_table(spark, data_dir, "snapshot_rows")
    return short_calls.schedule_buybacks(
        snapshot, calendar, business_day, business_day + timedelta(days=days)
    )


def buyback_on_fresh_quotes(
    spark: SparkSession, data_dir: DataDir, business_day: date = BUSINESS_DAY
) -> DataFrame:
    """Decide the business day's buybacks from the latest ask prices, deferring any that depend on a missing ask."""
    calls = short_calls.select_monitored_calls(
        read_table(spark, data_dir, "snapshot_rows")
    )
    quotes = extract_option_quotes(
        get_latest_fetch_lines(read_table(spark, data_dir, "option_chain"))
    )
    return short_calls.decide_buybacks(calls, quotes, business_day)
