"""Jobs that publish and ingest price documents, including the full refresh that does both."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from optionbook.operators import price_updates, pricing
from optionbook.operators.keyed import look_up
from optionbook.operators.price_updates import TARGET_COLUMNS, extract_price_entries
from optionbook.plans.defaults import BUSINESS_DAY, RUN_TIME
from optionbook.plans.pricing import PricingPipeline, record_timings
from optionbook.sources.byte_ranges import SPLIT_BYTES
from optionbook.sources.fetching import Provider
from optionbook.sources.folders import PortfolioFolders
from optionbook.sources.price_documents import (
    UPDATED,
    select_accepted_documents,
    read_documents,
    select_rejected_documents,
)
from optionbook.sources.publishing import read_published_entries, write_documents
from optionbook.sources.storage import JobRun, checkpoint_df, run_concurrently
from optionbook.sources.tables import NEW_SNAPSHOT, DataDir, read_for_update, read_table


class WriteVerificationError(RuntimeError):
    """Raised when prices read back from storage differ from the fetched prices."""


def _publish(
    pipeline: PricingPipeline,
    outcomes: DataFrame,
    folders: PortfolioFolders,
    run_time: datetime,
) -> DataFrame:
    """Write the documents and store a file manifest to avoid listing directories later."""
    return pipeline.run.table(
        "published",
        lambda: write_documents(outcomes, pipeline.portfolios, folders, run_time),
    )


def price_export_sections(
    spark: SparkSession, data_dir: DataDir, business_day: date = BUSINESS_DAY
) -> DataFrame:
    """Build the headers and row-count summary for each section of every price document."""
    pipeline = PricingPipeline(spark, data_dir, business_day)
    return pricing.summarise_rows(pipeline.outcomes, pipeline.portfolios)


def price_export_write(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    exports_dir: str | None = None,
    scope: str = "all",
    run_time: datetime = RUN_TIME,
    quote_provider: Provider | None = None,
    chain_provider: Provider | None = None,
    bar_provider: Provider | None = None,
    answers_dir: str | None = None,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Publish one price document per portfolio under ``exports_dir``, then read back and return their entries.

    The documents remain pending until a streaming job or workbook macro applies them. Also writes the
    provider responses, ``outcomes`` and the ``published`` file manifest.
    """
    settings = {
        "data_dir": data_dir,
        "exports_dir": exports_dir,
        "scope": scope,
        "run_time": run_time,
    }
    run = JobRun(spark, out_dir, "price_export_write", **settings)
    folders = PortfolioFolders(spark, exports_dir or run.path("exports"))
    providers = quote_provider, chain_provider, bar_provider
    pipeline = PricingPipeline(
        spark,
        data_dir,
        run_time.date(),
        run,
        scope,
        None,
        *providers,
        answers_dir=answers_dir,
    )
    files = _publish(
        pipeline, run.table("outcomes", lambda: pipeline.outcomes), folders, run_time
    )
    entries = read_published_entries(files, pipeline.portfolios, split_bytes)
    return entries.select(
        "portfolio_id", "section_key", "entry_no", "file_name", "symbol", "price"
    )


def price_refresh(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    exports_dir: str | None = None,
    scope: str = "all",
    run_time: datetime = RUN_TIME,
    tolerance: float = 0.001,
    quote_provider: Provider | None = None,
    chain_provider: Provider | None = None,
    bar_provider: Provider | None = None,
    answers_dir: str | None = None,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Refresh every portfolio: fetch prices, publish them, apply the documents, verify and archive.

    Writes the provider responses, ``outcomes``, ``summary``, the new snapshot and its ``verification``.
    Documents are moved out of the pending folder only after every fetched price matches the stored
    snapshot within ``tolerance``. Returns each row's prices and the number of prices written.
    """
    settings = {
        "data_dir": data_dir,
        "exports_dir": exports_dir,
        "scope": scope,
        "run_time": run_time,
    }
    snapshot = read_for_update(spark, data_dir, "snapshot_rows")
    run = JobRun(spark, out_dir, "price_refresh", **settings)
    folders = PortfolioFolders(spark, exports_dir or run.path("exports"))
    providers = quote_provider, chain_provider, bar_provider
    pipeline = PricingPipeline(
        spark,
        data_dir,
        run_time.date(),
        run,
        scope,
        None,
        *providers,
        answers_dir=answers_dir,
    )

    outcomes = run.table("outcomes", lambda: pipeline.outcomes)
    portfolios = pipeline.portfolios
    _, files = run_concurrently(
        spark,
        lambda: run.table("summary", pricing.summarise_symbols(outcomes, portfolios)),
        lambda: _publish(pipeline, outcomes, folders, run_time),
    )
    updated_snapshot = run.table(
        NEW_SNAPSHOT,
        lambda: price_updates.apply_prices(
            snapshot, read_published_entries(files, portfolios, split_bytes)
        ),
    )

    fetched_prices = look_up(
        outcomes.filter("success"), portfolios, ["portfolio_id"], "left_semi"
    )
    expected_prices = fetched_prices.select(
        *price_updates.SYMBOL_KEY, "price"
    ).distinct()
    verification = run.table(
        "verification",
        price_updates.verify_prices(updated_snapshot, expected_prices, tolerance),
    )
    if failures := verification.filter("status != 'ok'").take(5):
        raise WriteVerificationError(
            f"Prices were not stored, such as {failures}; see {run.path('verification')}"
        )
    run.note(
        "archived", lambda: {"documents": folders.move(files, lit(UPDATED)).count()}
    )
    record_timings(run)

    write_counts = verification.groupBy("row_id").agg(
        count("*").cast("int").alias("cells_written")
    )
    prices = updated_snapshot.select("row_id", "portfolio_id", *TARGET_COLUMNS)
    return prices.join(write_counts, "row_id", "left").fillna(0, "cells_written")


def price_export_intake(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Validate received price documents and report whether each accepted document's summary counts reconcile.

    Writes the parsed ``documents``, their flattened ``entries``, and a ``quarantine`` table with the
    body and rejection reason of each rejected file.
    """
    run = JobRun(spark, out_dir, "price_export_intake", data_dir=data_dir)
    documents = run.table("documents", read_documents(spark, data_dir))
    run.tables(
        {
            "entries": extract_price_entries(documents),
            "quarantine": select_rejected_documents(documents),
        }
    )
    return documents.selectExpr(
        "export_id",
        "status",
        "IF(status = 'ok', created_at, NULL) AS created_at",
        "IF(status = 'ok', aggregate(sections.entries, 0L, (sum, n) -> sum + n), NULL) AS entries",
        "IF(status = 'ok', array_min(sections.summary_agrees), NULL) AS summary_agrees",
    )


def price_export_apply(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Merge the latest prices from all accepted documents into the snapshot, leaving unlisted symbols unchanged.

    Writes the validated ``documents``, then the new snapshot, then the list of ``applied_documents``.
    """
    snapshot = read_for_update(spark, data_dir, "snapshot_rows")
    run = JobRun(spark, out_dir, "price_export_apply", data_dir=data_dir)
    documents = run.table("documents", read_documents(spark, data_dir))
    updated_snapshot = run.table(
        NEW_SNAPSHOT,
        lambda: price_updates.apply_prices(snapshot, extract_price_entries(documents)),
    )
    run.table("applied_documents", select_accepted_documents(documents))
    return updated_snapshot.select("row_id", "portfolio_id", *TARGET_COLUMNS)


def verify_written_prices(
    spark: SparkSession, data_dir: DataDir, tolerance: float = 0.001
) -> DataFrame:
    """Verify stored prices against each portfolio's latest price document."""
    entries = extract_price_entries(
        price_updates.get_latest_documents(read_documents(spark, data_dir))
    )
    snapshot = read_table(spark, data_dir, "snapshot_rows")
    verification = price_updates.verify_prices(
        snapshot, price_updates.get_latest_entries(entries), tolerance
    )
    return verification.select(
        "row_id", "section_key", "export_id", "expected", "stored", "status"
    )


def stale_prices(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List symbols whose prices are stale because the latest runs failed to price them."""
    symbol_results = checkpoint_df(
        price_updates.extract_symbol_results(read_documents(spark, data_dir))
    )
    return price_updates.find_stale_symbols(symbol_results)


def export_price_history(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Build each symbol's price validity intervals from the archived price documents. Writes ``history``."""
    run = JobRun(spark, out_dir, "export_price_history", data_dir=data_dir)
    return run.table(
        "history",
        price_updates.build_price_history(
            extract_price_entries(read_documents(spark, data_dir))
        ),
    )
