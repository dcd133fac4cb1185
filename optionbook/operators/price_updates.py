"""Apply price documents to a snapshot, verify the writes, and derive price history and stale symbols.

Prices are joined to cells on portfolio, section and the symbol exactly as typed. If a symbol has several
prices, the latest is used, ordered by creation time, document number and position in the list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    expr,
    lag,
    lead,
    struct,
)

from optionbook.operators.keyed import get_latest_per_key, look_up
from optionbook.operators.positions import explode_sections
from optionbook.operators.updates import merge_latest_writes, update_cells, write_status
from optionbook.sections import SECTIONS
from optionbook.sources.tables import nullify_non_finite

SYMBOL_KEY = ["portfolio_id", "section_key", "symbol"]
ENTRY_ORDER = ["created_at", "export_id", "entry_no"]
PRICE_VERSION_TYPE = (
    "struct<created_at: timestamp, export_id: bigint, entry_no: bigint>"
)
TARGET_COLUMNS = [section.target_column for section in SECTIONS]

_DOCUMENT_COLUMNS = ["export_id", "portfolio_id", "file_name", "created_at"]


def _explode_accepted_sections(documents: DataFrame, *extra_columns: str) -> DataFrame:
    return documents.filter("status = 'ok'").selectExpr(
        *_DOCUMENT_COLUMNS, *extra_columns, "inline(sections)"
    )


def extract_price_entries(documents: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per entry in the accepted documents. Prices that are not JSON numbers are null."""
    return nullify_non_finite(
        _explode_accepted_sections(documents, *extra_columns)
        .selectExpr("*", "posexplode(prices) AS (place, entry)")
        .selectExpr(
            *_DOCUMENT_COLUMNS,
            *extra_columns,
            "section_key",
            "place + 1L AS entry_no",
            "entry.*",
        )
    )


def filter_valid_entries(entries: DataFrame) -> DataFrame:
    return entries.filter("symbol IS NOT NULL AND price IS NOT NULL").select(
        *SYMBOL_KEY, *ENTRY_ORDER, "price"
    )


def get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return the latest entry per portfolio, section and symbol."""
    return get_latest_per_key(
        entries.select(*SYMBOL_KEY, *ENTRY_ORDER, "price"), SYMBOL_KEY, ENTRY_ORDER
    )


def get_latest_documents(documents: DataFrame) -> DataFrame:
    """Return the latest accepted document for each portfolio."""
    accepted = documents.filter("status = 'ok'").select(
        *_DOCUMENT_COLUMNS, "status", "sections"
    )
    return get_latest_per_key(accepted, ["portfolio_id"], ["created_at", "export_id"])


def _join_cell_prices(snapshot: DataFrame, prices: DataFrame) -> DataFrame:
    cells = explode_sections(
        SECTIONS, lambda s: f"{s.symbol_column} AS symbol, {s.target_column} AS stored"
    )
    return look_up(
        snapshot.select("row_id", "portfolio_id", cells), prices, SYMBOL_KEY, "inner"
    )


def build_price_patch(snapshot: DataFrame, entries: DataFrame) -> DataFrame:
    """Build the patch (see ``merge_latest_writes``) that sets each cell to its symbol's latest price, if any."""
    return merge_latest_writes(
        _join_cell_prices(snapshot, get_latest_entries(filter_valid_entries(entries))),
        key="row_id",
        stamp=struct(*ENTRY_ORDER),
        cells={
            s.target_column: (col("section_key") == s.key, col("price"))
            for s in SECTIONS
        },
    )


def apply_prices(snapshot: DataFrame, entries: DataFrame) -> DataFrame:
    """Update the snapshot with the entries' prices. Cells whose symbol has no price are left unchanged."""
    return update_cells(snapshot, build_price_patch(snapshot, entries), "row_id")


def verify_prices(
    snapshot: DataFrame, prices: DataFrame, tolerance: float = 0.001
) -> DataFrame:
    """Return the ``expected`` price, ``stored`` price and ``status`` of each cell whose symbol is in ``prices``."""
    cells = _join_cell_prices(snapshot, prices).withColumnRenamed("price", "expected")
    return cells.withColumn(
        "status", write_status(col("expected"), col("stored"), tolerance)
    )


def _merge_adjacent_periods(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each open-ended period with the next if the price is unchanged; otherwise close it when the next starts."""
    window = Window.partitionBy(*keys).orderBy("valid_from")
    is_continuation = lag("valid_to").over(window).isNull() & lag("price").over(
        window
    ).eqNullSafe(col("price"))
    return (
        periods.withColumn("continues", is_continuation)
        .withColumn("period_no", count_if(~col("continues")).over(window))
        .groupBy(*keys, "period_no")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max("valid_to").alias("valid_to"),
            F.max("price").alias("price"),
            F.sum("confirmations").alias("confirmations"),
        )
        .withColumn("valid_to", coalesce("valid_to", lead("valid_from").over(window)))
    )


def build_price_history(entries: DataFrame) -> DataFrame:
    """Build each symbol's price validity periods (SCD Type 2), with the number of runs that confirmed each price.

    Periods are first built per day. Only a day's first and last periods can extend into another day, so only
    those enter the per-symbol window, which keeps it small however many documents a portfolio sends.
    """
    observations = get_latest_per_key(
        filter_valid_entries(entries), [*SYMBOL_KEY, "created_at"], ENTRY_ORDER
    ).selectExpr(
        *SYMBOL_KEY,
        "unix_seconds(created_at) div 86400 AS day",
        "price",
        "created_at AS valid_from",
        "timestamp(NULL) AS valid_to",
        "1L AS confirmations",
    )
    daily_periods = _merge_adjacent_periods(observations, [*SYMBOL_KEY, "day"])
    is_day_boundary = expr("period_no = 1 OR valid_to IS NULL")
    cross_day_periods = _merge_adjacent_periods(
        daily_periods.filter(is_day_boundary), SYMBOL_KEY
    )
    columns = [*SYMBOL_KEY, "valid_from", "valid_to", "price", "confirmations"]
    return (
        daily_periods.filter(~is_day_boundary)
        .select(columns)
        .union(cross_day_periods.select(columns))
    )


def extract_symbol_results(documents: DataFrame) -> DataFrame:
    """Return one row per priced entry or failed symbol in the accepted documents. Failures have a null price.

    A section with empty lists yields a row with a null symbol, so that no document is dropped.
    """
    entries_sql = """filter(prices, entry -> abs(entry.price) < double('inf'))
        || transform(coalesce(failed_symbols, array()), failed -> struct(failed AS symbol, double(NULL) AS price))"""
    return (
        _explode_accepted_sections(documents)
        .selectExpr("*", f"posexplode_outer({entries_sql}) AS (place, entry)")
        .selectExpr(
            "portfolio_id",
            "section_key",
            "struct(created_at, export_id) AS document",
            "place",
            "entry.*",
        )
    )


def find_stale_symbols(symbol_results: DataFrame) -> DataFrame:
    """Find symbols that failed in their portfolio's latest document, with their last price and failed runs since."""
    latest_documents = symbol_results.groupBy("portfolio_id").agg(
        F.max("document").alias("newest")
    )
    failing_symbols = (
        symbol_results.filter("symbol IS NOT NULL")
        .groupBy(SYMBOL_KEY)
        .agg(
            expr("max(document) FILTER (WHERE price IS NULL) AS last_failure"),
            expr(
                "max(struct(document, place, price)) FILTER (WHERE price IS NOT NULL) AS priced"
            ),
        )
        .filter("last_failure > priced.document OR priced IS NULL")
        .selectExpr(
            "*", "priced.price AS last_price", "priced.document.created_at AS priced_at"
        )
    )
    stale_symbols = look_up(
        failing_symbols, latest_documents, ["portfolio_id"], "inner"
    ).filter("last_failure = newest")
    return (
        look_up(
            symbol_results.filter("price IS NULL"), stale_symbols, SYMBOL_KEY, "inner"
        )
        .filter("document > priced.document OR priced IS NULL")
        .groupBy(*SYMBOL_KEY, "last_price", "priced_at")
        .agg(count_distinct("document.created_at").alias("failed_runs"))
    )
