"""Queries and reports on the trade ledgers."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, lit, when

from optionbook.functions.market_time import on_market_days
from optionbook.functions.trade_text import premium_follows_at, parse_premium
from optionbook.operators import ledger, ledger_reports
from optionbook.operators.keyed import with_sheet_row_number
from optionbook.operators.market_data import (
    get_latest_fetch_lines,
    extract_option_quotes,
)
from optionbook.plans.defaults import BUSINESS_DAY
from optionbook.sources.storage import JobRun
from optionbook.sources.tables import DataDir, read_table


def _read_requests(spark: SparkSession, data_dir: DataDir, kind: str) -> DataFrame:
    return read_table(spark, data_dir, "read_requests").filter(
        col("request_kind") == kind
    )


def open_legs(
    spark: SparkSession, data_dir: DataDir, business_day: date = BUSINESS_DAY
) -> DataFrame:
    """List every open leg, with the number of days it is past expiry, if any."""
    days_overdue = datediff(lit(business_day), "exp_date")
    return ledger.where_open(read_table(spark, data_dir, "trade_legs")).select(
        "leg_id",
        *ledger.CAMPAIGN_KEY,
        "position_code",
        "is_closed",
        "exp_date",
        when(days_overdue > 0, days_overdue).alias("days_overdue"),
    )


def closed_short_calls(
    spark: SparkSession, data_dir: DataDir, position_code: str = "SC"
) -> DataFrame:
    """List the closed legs for a position code (short calls by default), numbered in sheet order per campaign."""
    closed = ledger.where_position(
        ledger.where_closed(read_table(spark, data_dir, "trade_legs")), position_code
    )
    return with_sheet_row_number(
        closed, "call_no", ledger.CAMPAIGN_KEY, "leg_id"
    ).select(
        "leg_id",
        *ledger.CAMPAIGN_KEY,
        "call_no",
        "exp_date",
        "strike_price",
        "exit_trigger",
        "exit_trade",
    )


def max_trade_numbers(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find each symbol's highest campaign number, which is the default for a position without a suffix."""
    return ledger.summarise_trade_numbers(read_table(spark, data_dir, "trade_legs"))


def entry_premiums(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Parse the premium from each leg's entry text. Premiums that do not follow an ``@`` should be reviewed."""
    entry_text = col("entry_trade")
    return read_table(spark, data_dir, "trade_legs").select(
        "leg_id",
        parse_premium(entry_text).alias("premium"),
        premium_follows_at(entry_text).alias("follows_at"),
    )


def trade_lookup(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the legs that match each trade request's symbol or campaign."""
    requests = _read_requests(spark, data_dir, "trade")
    legs = read_table(spark, data_dir, "trade_legs")
    return ledger.resolve_trade_requests(requests, legs).select(
        "request_id",
        "leg_id",
        "row_pos",
        "symbol",
        "trade_no",
        "position_code",
        "is_closed",
        "entry_trade",
    )


def trade_lookup_errors(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the trade requests that ``trade_lookup`` cannot resolve, with the reason for each."""
    requests = _read_requests(spark, data_dir, "trade")
    legs = read_table(spark, data_dir, "trade_legs")
    return ledger.find_unmatched_trade_requests(requests, legs).select(
        "request_id", "portfolio_id", "reason", "message"
    )


def ledger_slices(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Return the requested columns and range of ledger rows for each slice request.

    Writes invalid requests to ``refused_requests``, listing all the unknown columns in each.
    """
    requests = _read_requests(spark, data_dir, "slice")
    run = JobRun(spark, out_dir, "ledger_slices", data_dir=data_dir)
    run.table("refused_requests", ledger.find_invalid_slice_requests(requests))
    return ledger.resolve_slice_requests(
        requests, read_table(spark, data_dir, "trade_legs")
    )


def campaign_summary(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Summarise every campaign: its legs by position, its open legs, and whether it is the latest campaign."""
    return ledger_reports.summarise_campaigns(read_table(spark, data_dir, "trade_legs"))


def campaign_returns(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each closed campaign's share and option P&L and its annual growth rate."""
    return ledger_reports.compute_closed_campaign_returns(
        read_table(spark, data_dir, "trade_legs")
    )


def monthly_premium_income(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Sum the premium from short options per portfolio and month, with the exit outcomes of those legs."""
    return ledger_reports.summarise_monthly_premiums(
        read_table(spark, data_dir, "trade_legs")
    )


def duplicate_legs(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find duplicate ledger rows. Two open duplicates make a close-out ambiguous."""
    return ledger_reports.find_duplicate_legs(read_table(spark, data_dir, "trade_legs"))


def short_call_roll_chains(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Trace each short call back through its rolls to the first call in the roll chain."""
    return ledger_reports.trace_roll_chains(read_table(spark, data_dir, "trade_legs"))


def exit_price_audit(
    spark: SparkSession,
    data_dir: DataDir,
    business_day: date = BUSINESS_DAY,
    days: int = 5,
    tolerance: float = 0.02,
) -> DataFrame:
    """Check the share price entered on each leg closed in the last ``days`` days against the minute bar at exit."""
    period = (business_day - timedelta(days=days - 1), business_day)
    legs = read_table(spark, data_dir, "trade_legs").filter(
        on_market_days(col("exit_fill_time"), *period)
    )
    bars = read_table(spark, data_dir, "minute_bars").filter(
        on_market_days(col("bar_time"), *period)
    )
    return ledger_reports.audit_exit_prices(legs, bars, tolerance)


def open_leg_marks(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build the contract symbol of every open option leg and mark the leg to its current quote."""
    contracts = ledger_reports.get_open_option_contracts(
        read_table(spark, data_dir, "trade_legs")
    )
    quotes = extract_option_quotes(
        get_latest_fetch_lines(read_table(spark, data_dir, "option_chain"))
    )
    return ledger_reports.mark_to_market(contracts, quotes)
