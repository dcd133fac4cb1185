"""Queries on the position snapshots and their reconciliation with the ledgers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from optionbook.operators import match_checks, positions, short_calls
from optionbook.plans.defaults import BUSINESS_DAY
from optionbook.sources.tables import DataDir, read_table


def _read_snapshot_and_ledger(
    spark: SparkSession, data_dir: DataDir
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "snapshot_rows"), read_table(
        spark, data_dir, "trade_legs"
    )


def short_calls_at_expiry(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Classify short calls that have reached expiry as expired worthless or assigned."""
    events = positions.get_expiry_events(read_table(spark, data_dir, "snapshot_rows"))
    call_columns = ["sc_exp_date", "sc_strike_price", "sc_qty", "sc_intrinsic_value"]
    return events.select(
        "row_id", "portfolio_id", "symbol", "event_type", *call_columns
    )


def option_legs(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Unpivot the four contract columns into one parsed row per option leg, flagging invalid symbols."""
    legs = positions.extract_option_legs(read_table(spark, data_dir, "snapshot_rows"))
    contract_columns = [
        "underlying",
        "expiry",
        "option_right",
        "strike",
        "canonical_symbol",
    ]
    return legs.select(
        "row_id",
        "section_key",
        "portfolio_id",
        "raw_symbol",
        "is_valid",
        *contract_columns,
    )


def resolve_trade_keys(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Resolve each position symbol to the trade key of its ledger campaign."""
    return positions.with_trade_keys(
        *_read_snapshot_and_ledger(spark, data_dir)
    ).selectExpr(
        "row_id",
        "portfolio_id",
        "ticker",
        "trade_no",
        "has_tranche",
        "key_status AS status",
    )


def open_leg_candidates(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the open short calls that each expired position could close, for review before a close-out."""
    snapshot, legs = _read_snapshot_and_ledger(spark, data_dir)
    return match_checks.find_candidate_legs(positions.where_expired(snapshot), legs)


def nearest_premium_match(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Match each tranche, expired or not, to its nearest-premium open leg, and flag legs matched more than once."""
    return match_checks.find_nearest_legs(*_read_snapshot_and_ledger(spark, data_dir))


def tranche_best_assignment(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Match expired tranches to open legs by minimum total premium gap, as a check independent of sheet order."""
    snapshot, legs = _read_snapshot_and_ledger(spark, data_dir)
    return match_checks.match_min_premium_gap(positions.where_expired(snapshot), legs)


def short_call_reconciliation(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Reconcile the snapshot's short calls with the ledger's open short calls, by contract."""
    return match_checks.reconcile_short_calls(
        *_read_snapshot_and_ledger(spark, data_dir)
    )


def short_call_symbol_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find positions whose manually entered short-call symbol would fetch the wrong contract's price, or no price."""
    return short_calls.find_symbol_errors(read_table(spark, data_dir, "snapshot_rows"))


def expiry_exposure(
    spark: SparkSession, data_dir: DataDir, business_day: date = BUSINESS_DAY
) -> DataFrame:
    """Aggregate short-call exposure across all portfolios by ticker and upcoming expiry."""
    return short_calls.compute_exposure_by_expiry(
        read_table(spark, data_dir, "snapshot_rows"), business_day
    )


def short_call_implied_delta(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Recompute each live short call's delta from the implied volatility of its stored ask."""
    return short_calls.compute_implied_deltas(
        read_table(spark, data_dir, "snapshot_rows")
    )
