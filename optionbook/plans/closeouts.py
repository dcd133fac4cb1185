"""Expiry-day jobs that close expired option legs and clear their positions.

Every job first writes its decisions to ``audit`` and derives the updated tables from it. The ledger
is written before the snapshot, so a position is never cleared while its leg is open and a restart
cannot close an extra leg or skip one.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from optionbook.operators import updates
from optionbook.operators.closeout import (
    FATAL_STATUSES,
    POSITION_COLUMNS,
    summarise_progress,
    build_long_option_exits,
    match_positions,
    with_progress,
)
from optionbook.operators.market_data import get_closing_prices
from optionbook.operators.positions import where_assigned, where_expired
from optionbook.operators.updates import (
    ASSIGNMENT,
    EXIT_COLUMNS,
    EXPIRATION,
    SHORT_CALL_COLUMNS,
)
from optionbook.plans.defaults import BUSINESS_DAY
from optionbook.plans.pricing import PricingPipeline
from optionbook.sources.fetching import Provider
from optionbook.sources.storage import JobRun
from optionbook.sources.tables import (
    NEW_LEDGER,
    NEW_SNAPSHOT,
    DataDir,
    read_for_update,
    read_table,
)


class Closeout:
    """Writes the audit, ledger and snapshot tables of a closeout. Each step returns its stored output."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: DataDir,
        out_dir: str | None,
        job: str,
        **settings: object,
    ):
        self.ledger = read_for_update(spark, data_dir, "trade_legs")
        self.snapshot = read_for_update(spark, data_dir, "snapshot_rows")
        self.run = JobRun(spark, out_dir, job, data_dir=data_dir, **settings)

    def decide(self, due_positions: DataFrame, exit_trade: Column) -> DataFrame:
        """Match due positions to ledger legs and write ``audit``. ``exit_trade`` gives each position's exit type."""
        exit_columns = [
            col("last_price").alias("und_price"),
            exit_trade.alias("exit_trade"),
        ]
        positions = due_positions.select(*POSITION_COLUMNS, *exit_columns)
        return self.run.table("audit", lambda: match_positions(positions, self.ledger))

    def write_ledger(self, audit: DataFrame) -> DataFrame:
        exits = audit.filter("status = 'closed'").withColumnRenamed(
            "sc_exp_date", "exit_date"
        )
        return self.run.table(
            NEW_LEDGER, lambda: updates.close_legs(self.ledger, exits)
        )

    def write_books(self, audit: DataFrame) -> tuple[DataFrame, DataFrame]:
        ledger = self.write_ledger(audit)
        closed_positions = audit.filter("status = 'closed'")
        return ledger, self.run.table(
            NEW_SNAPSHOT,
            lambda: updates.clear_short_calls(self.snapshot, closed_positions),
        )


def _decide_expired(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None
) -> tuple[Closeout, DataFrame]:
    closeout = Closeout(spark, data_dir, out_dir, "expiry_closeout")
    return closeout, closeout.decide(where_expired(closeout.snapshot), lit(EXPIRATION))


def expiry_closeout(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Close out short calls that expired worthless and return the decision for each position.

    A ``strict`` run raises after writing the audit if any position has an invalid symbol, an unknown
    trade or an ambiguous match.
    """
    closeout, audit = _decide_expired(spark, data_dir, out_dir)
    if strict and not audit.filter(col("status").isin(*FATAL_STATUSES)).isEmpty():
        raise ValueError(
            f"Nothing was closed, because some positions are in doubt; see {closeout.run.path('audit')}"
        )
    closeout.write_books(audit)
    return audit.select(
        "row_id", "portfolio_id", "ticker", "trade_no", "status", "leg_id"
    )


def expiry_closeout_ledger(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Run an expiry closeout through the ledger write and return every leg's stored exit columns."""
    closeout, audit = _decide_expired(spark, data_dir, out_dir)
    return closeout.write_ledger(audit).select(
        "leg_id", "portfolio_id", "row_pos", *EXIT_COLUMNS
    )


def expiry_closeout_snapshot(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Resume an expiry closeout after the ledger write and return the stored short-call columns.

    If the ledger has not been written yet, the closeout first runs to that point and then restarts
    using only the state in its output directory.
    """
    partial_closeout, audit = _decide_expired(spark, data_dir, out_dir)
    partial_closeout.write_ledger(audit)
    resumed_closeout, audit = _decide_expired(spark, data_dir, partial_closeout.run.uri)
    _, snapshot = resumed_closeout.write_books(audit)
    return snapshot.select(
        "row_id",
        "symbol",
        "sc_symbol",
        *SHORT_CALL_COLUMNS,
        "sc_intrinsic_value",
        "sc_dte",
    )


def expiry_closeout_until_error(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Close out each portfolio, stopping at its first invalid symbol, unknown trade or ambiguous match.

    The failing row and all later rows are left unchanged. Also writes ``progress``, the audit with each
    row's processing status, and returns a progress summary per portfolio.
    """
    closeout = Closeout(spark, data_dir, out_dir, "expiry_closeout_until_error")
    audit = closeout.decide(where_expired(closeout.snapshot), lit(EXPIRATION))
    progress = closeout.run.table("progress", with_progress(audit))
    closeout.write_books(progress.filter("progress = 'handled'"))
    return summarise_progress(progress)


def assignment_closeout(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Close out assigned short calls and return each position with its leg's stored exit columns."""
    closeout = Closeout(spark, data_dir, out_dir, "assignment_closeout")
    audit = closeout.decide(where_assigned(closeout.snapshot), lit(ASSIGNMENT))
    ledger, _ = closeout.write_books(audit)
    exit_columns = ["exit_trigger", "exit_trade", "exit_und_price", "exit_fill_time"]
    decisions = audit.select("row_id", "status", "leg_id")
    closed_positions = decisions.join(ledger, "leg_id").select(
        *decisions.columns, *exit_columns
    )
    return closed_positions.unionByName(
        decisions.filter("leg_id IS NULL"), allowMissingColumns=True
    )


def expiry_day_run(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    business_day: date = BUSINESS_DAY,
    quote_provider: Provider | None = None,
) -> DataFrame:
    """Reprice the shares, then close every short call at or past expiry as either expired or assigned.

    The exit type uses the refreshed price rather than the sheet's cached values, and both types are matched
    together against the same legs. Also writes ``quote_answers`` and ``share_prices``, and applies those
    prices to the new snapshot.
    """
    closeout = Closeout(
        spark, data_dir, out_dir, "expiry_day_run", business_day=business_day
    )
    outcomes = PricingPipeline(
        spark, data_dir, business_day, closeout.run, quote_provider=quote_provider
    ).share_outcomes
    prices = closeout.run.table(
        "share_prices",
        outcomes.filter("success").selectExpr("row_id", "price AS last_price"),
    )
    closeout.snapshot = updates.update_rows(closeout.snapshot, prices, "row_id")
    due_positions = closeout.snapshot.filter(col("sc_exp_date") <= business_day).dropna(
        subset=["sc_strike_price", "last_price"]
    )
    in_the_money = expr("last_price > double(sc_strike_price)")
    audit = closeout.decide(
        due_positions, when(in_the_money, ASSIGNMENT).otherwise(EXPIRATION)
    )
    closeout.write_books(audit)
    return audit.select(
        "row_id", "portfolio_id", "und_price", "exit_trade", "status", "leg_id"
    )


def long_leg_settlement(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    business_day: date = BUSINESS_DAY,
) -> DataFrame:
    """Close long options expiring on the business day, marking them exercised if in the money at the last close.

    Writes ``audit`` and the new ledger, and returns the settled legs from the stored ledger.
    """
    ledger = read_for_update(spark, data_dir, "trade_legs")
    run = JobRun(
        spark,
        out_dir,
        "long_leg_settlement",
        data_dir=data_dir,
        business_day=business_day,
    )
    closing_prices = get_closing_prices(
        read_table(spark, data_dir, "minute_bars"), business_day
    )
    audit = run.table(
        "audit", build_long_option_exits(ledger, closing_prices, business_day)
    )
    settled_legs = run.table(
        NEW_LEDGER, lambda: updates.close_legs(ledger, audit)
    ).join(audit, "leg_id", "left_semi")
    return settled_legs.select("leg_id", "position_code", *EXIT_COLUMNS)
