"""Write a pricing run's outcomes as price documents, and read those documents back.

Portfolio sizes can be heavily skewed, so a document is never materialized as a single value.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    expr,
    format_string,
    lit,
    posexplode,
    regexp_replace,
    struct,
    when,
)

from optionbook.operators.keyed import look_up
from optionbook.operators.pricing import (
    SECTION_KEY,
    build_portfolio_sections,
    number_outcomes,
    section_number,
)
from optionbook.sections import SECTIONS
from optionbook.sources.byte_ranges import SPLIT_BYTES
from optionbook.sources.folders import PortfolioFolders
from optionbook.sources.price_documents import PENDING, read_document_files

ITEMS_PER_CHUNK = 2_000

_ITEM_SEPARATOR = ",\n"
_SECTION_HEADER_TEMPLATE = """,
  "%s": {
    "symbol_column": "%s",
    "target_column": "%s",
    "prices": [
"""
_JSON_BEFORE_FAILURES = """
    ],
    "summary": {
      "total": %s,
      "succeeded": %s,
      "failed": %s,
      "failed_symbols": [
"""
_JSON_AFTER_FAILURES = """
      ]
    }
  }"""


def document_name(workbook: Column) -> Column:
    """Return the price document's file name: the workbook name with its extension replaced by ``.json``."""
    return concat(regexp_replace(workbook, r"\.[^.]*\z", ""), lit(".json"))


def write_documents(
    outcomes: DataFrame,
    portfolios: DataFrame,
    folders: PortfolioFolders,
    created_at: datetime,
) -> DataFrame:
    """Publish each portfolio's outcomes as one document in its pending folder, overwriting any previous version.

    The JSON arrays are rendered in parallel chunks, so the task that writes the file only concatenates
    pre-rendered text. ``created_at`` is in the market time zone. Returns a listing of the written files.
    """
    outcomes = look_up(outcomes, portfolios, ["portfolio_id"], "left_semi")
    fragments = (
        _render_document_headers(portfolios, created_at)
        .unionByName(
            _render_section_wrappers(outcomes, portfolios), allowMissingColumns=True
        )
        .unionByName(_render_list_chunks(outcomes), allowMissingColumns=True)
        .repartition("portfolio_id")
        .sortWithinPartitions("portfolio_id", "section_no", "part", "chunk")
        .selectExpr("address", "binary(text)", "chunk IS NOT NULL")
    )
    return folders.write_pieces(fragments, separator=_ITEM_SEPARATOR.encode())


def _render_list_chunks(outcomes: DataFrame) -> DataFrame:
    """Render each section's prices (part 1) and failed symbols (part 3) as chunks of JSON text."""
    price_entry = "'      ' || to_json(struct(symbol, price))"
    failed_symbol = "'        ' || btrim(to_json(array(coalesce(symbol, ''))), '[]')"
    items = expr(
        f"sort_array(collect_list(struct(outcome_no, IF(success, {price_entry}, {failed_symbol}) AS item)))"
    )
    return (
        number_outcomes(outcomes)
        .groupBy(
            "portfolio_id",
            section_number().alias("section_no"),
            expr("IF(success, 1, 3) AS part"),
            expr(f"outcome_no div {ITEMS_PER_CHUNK} AS chunk"),
        )
        .agg(array_join(items["item"], _ITEM_SEPARATOR).alias("text"))
    )


def _render_document_headers(portfolios: DataFrame, created_at: datetime) -> DataFrame:
    file_name = document_name(col("snapshot_book")).alias("file_name")
    identity = f"snapshot_book AS wkb, snapshot_sheet AS wks, snapshot_table AS tbl, '{created_at.isoformat()}' AS created"
    return portfolios.select(
        "portfolio_id",
        lit(0).alias("section_no"),
        struct(lit(PENDING).alias("folder"), "portfolio_id", file_name).alias(
            "address"
        ),
        concat(lit('{\n  "identity": '), expr(f"to_json(struct({identity}))")).alias(
            "text"
        ),
    )


def _render_section_wrappers(outcomes: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Render the JSON before, between and after each section's two arrays (parts 0, 2 and 4)."""
    counts = outcomes.groupBy(SECTION_KEY).agg(
        expr("count(*) AS total"),
        expr("count_if(success) AS succeeded"),
        expr("count_if(NOT success) AS failed"),
    )
    fragments = array(
        format_string(
            _SECTION_HEADER_TEMPLATE, "section_key", "symbol_column", "target_column"
        ),
        format_string(_JSON_BEFORE_FAILURES, "total", "succeeded", "failed"),
        concat_ws(
            "",
            lit(_JSON_AFTER_FAILURES),
            when(col("section_key") == SECTIONS[-1].key, "\n}\n"),
        ),
    )
    return (
        build_portfolio_sections(portfolios)
        .join(counts, SECTION_KEY, "left")
        .fillna(0)
        .select(
            "portfolio_id",
            section_number().alias("section_no"),
            posexplode(fragments).alias("part", "text"),
        )
        .withColumn("part", col("part") * 2)
    )


def read_published_entries(
    files: DataFrame, portfolios: DataFrame, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the price entries of the listed documents; see ``extract_price_entries``.

    Each document is validated in the same way as one from an external source.
    """
    repartitioned_files = files.repartition(
        files.sparkSession.sparkContext.defaultParallelism
    )
    return read_document_files(repartitioned_files, portfolios, split_bytes)[1]
