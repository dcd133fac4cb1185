"""Read and validate price documents, the JSON files that deliver a pricing run's results to a portfolio's workbook.

A document has an ``identity`` (workbook, sheet, table, creation time in market time) and five
sections, each with its sheet headers, a ``prices`` array and a ``summary`` listing the failed symbols.
Documents are queued in a portfolio's ``pending`` folder and moved to ``updated`` once applied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    expr,
    from_json,
    lit,
    regexp_replace,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from optionbook.functions.json_text import parse_json_object, null_unless_json_string
from optionbook.functions.market_time import from_market_time
from optionbook.functions.values import once
from optionbook.operators.keyed import look_up, broadcast_if_small
from optionbook.operators.price_updates import extract_price_entries
from optionbook.sections import EQUITY, SECTIONS
from optionbook.sources.byte_ranges import SPLIT_BYTES, partition_files_by_size
from optionbook.sources.folders import with_file_bytes
from optionbook.sources.json_lists import extract_outlines_and_runs, parse_run_number
from optionbook.sources.storage import checkpoint_df, checkpoint_to_parquet
from optionbook.sources.tables import (
    DataDir,
    nullify_non_finite,
    read_file_table,
    read_table,
)

PENDING = "pending"
UPDATED = "updated"
REJECTED = "rejected"

ENTRY_SCHEMA = "struct<symbol: string, price: double>"
_SECTION_SCHEMA = f"""struct<
    prices: array<{ENTRY_SCHEMA}>,
    summary: struct<total: double, succeeded: double, failed: double, failed_symbols: array<string>>>"""
DOCUMENT_SCHEMA = "identity: struct<wkb: string, created: string>, " + ", ".join(
    f"{section.key}: {_SECTION_SCHEMA}" for section in SECTIONS
)

# Nesting depths of the prices and failed_symbols arrays within a document.
_LIST_DEPTHS = (3, 4)
_FILE_COLUMNS = ["file_id AS export_id", "portfolio_id", "file_name", "path"]

_STATUS_SQL = """CASE
    WHEN NOT endswith(file_name, '.json') THEN 'temporary'
    WHEN NOT is_object THEN 'malformed'
    WHEN workbook IS NULL OR created_at IS NULL THEN 'bad_identity'
    WHEN exists(sections.entries, n -> n IS NULL) THEN 'missing_section'
    WHEN lower(workbook) = lower(snapshot_book) THEN 'ok'
    ELSE 'other_workbook' END"""


def _parse_body(body: Column) -> Column:
    """Parse the JSON body. On a schema mismatch, parse entries individually so one bad entry cannot null its array."""

    def parse_entries(variants: Column) -> Column:
        parsed = variants[0]
        for section in SECTIONS:
            entries = zip_with(
                *(variants[index][section.key]["prices"] for index in (0, 1)),
                lambda entry, masked_entry: from_json(
                    when(masked_entry.contains('"'), entry), ENTRY_SCHEMA
                ),
            )
            # Setting a nested field would duplicate the accumulated expression, doubling its size with each section.
            summary = variants[0][section.key]["summary"]
            parsed = parsed.withField(
                section.key, struct(entries.alias("prices"), summary.alias("summary"))
            )
        return parsed

    # Parsed as text, objects and stringified objects look alike. With escaped quotes masked, strings contain no quotes.
    body_variants = array(body, regexp_replace(body, r'\\(?:["\\]|u0022)', "_"))
    parsed_variants = transform(
        body_variants,
        lambda text: parse_json_object(
            text, DOCUMENT_SCHEMA.replace(ENTRY_SCHEMA, "string")
        ),
    )
    return coalesce(
        parse_json_object(body, DOCUMENT_SCHEMA, must_fit=True),
        once(parsed_variants, parse_entries),
    )


def _build_section_sql(key: str) -> str:
    prices = f"document.{key}.prices"
    summary = f"document.{key}.summary"
    price_count = f"array_size({prices})"
    failed_count = f"array_size({summary}.failed_symbols)"
    counts = {
        "succeeded": price_count,
        "failed": failed_count,
        "total": f"{price_count} + {failed_count}",
    }
    counts_match = " AND ".join(
        f"{summary}.{name} = {count}" for name, count in counts.items()
    )
    return f"""struct('{key}' AS section_key, {prices} AS prices, {price_count} AS entries,
        {summary}.failed_symbols AS failed_symbols, ({counts_match}) IS TRUE AS summary_agrees)"""


def parse_documents(files_df: DataFrame, portfolios_df: DataFrame) -> DataFrame:
    """Parse files (``portfolio_id``, ``file_name``, ``body``), adding ``status``, ``created_at`` and ``sections``.

    The status is ``ok`` or the first validation failure: ``temporary``, ``malformed``, ``bad_identity``,
    ``missing_section``, or ``other_workbook`` if the document does not target its portfolio's snapshot
    workbook. ``body`` is retained only for rejected files.
    """
    sections_sql = ", ".join(_build_section_sql(section.key) for section in SECTIONS)
    # Exploding a single-element array blocks predicate pushdown, so each body is parsed only once.
    parsed_df = files_df.withColumn(
        "document", explode(array(_parse_body(col("body"))))
    ).select(
        *files_df.columns,
        expr("document IS NOT NULL AS is_object"),
        null_unless_json_string(
            col("document.identity.wkb"), col("body"), "$.identity.wkb"
        ).alias("workbook"),
        from_market_time(col("document.identity.created")).alias("created_at"),
        expr(f"array({sections_sql}) AS sections"),
    )
    return (
        look_up(
            parsed_df,
            portfolios_df.select("portfolio_id", "snapshot_book"),
            ["portfolio_id"],
        )
        .selectExpr(
            *files_df.columns, f"{_STATUS_SQL} AS status", "created_at", "sections"
        )
        .withColumn("body", expr("IF(status = 'ok', NULL, body)"))
    )


def read_documents(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Read and parse the documents archived in ``price_exports``."""
    return parse_documents(
        read_file_table(spark, data_dir, "price_exports"),
        read_table(spark, data_dir, "portfolios"),
    )


def select_accepted_documents(documents_df: DataFrame) -> DataFrame:
    """Return the metadata of documents that passed validation."""
    return documents_df.filter("status = 'ok'").select(
        "export_id", "portfolio_id", "file_name", "created_at"
    )


def select_rejected_documents(documents_df: DataFrame) -> DataFrame:
    """Return the documents that failed validation, with their ``reason`` and ``body``."""
    rejected_df = documents_df.filter("status != 'ok'")
    return rejected_df.selectExpr(
        "export_id", "portfolio_id", "file_name", "status AS reason", "body"
    )


def _read_in_splits(
    files_df: DataFrame, portfolios_df: DataFrame, split_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Validate each large file's outline as a document, then replace its placeholders with their runs' entries."""
    outlines_df, runs_df = extract_outlines_and_runs(
        files_df, split_bytes, _LIST_DEPTHS, "symbol"
    )
    run_document = concat(lit(f'{{"{EQUITY.key}":{{"prices":['), "items", lit("]}}"))
    runs_df = runs_df.select(
        "file_key",
        "piece_no",
        explode(array(_parse_body(run_document))).alias("parsed"),
    )
    runs_df = runs_df.selectExpr("file_key", "piece_no", f"parsed.{EQUITY.key}.prices")
    runs_df = checkpoint_to_parquet(
        runs_df.withColumn("length", zeroifnull(array_size("prices")))
    )

    min_run_lengths_df = runs_df.groupBy("file_key").agg(
        F.min("length").alias("shortest_run")
    )
    bodies_df = files_df.join(outlines_df, "file_key").join(
        min_run_lengths_df, "file_key", "left"
    )
    bodies_df = bodies_df.selectExpr(
        *_FILE_COLUMNS, "file_key", "IF(shortest_run = 0, NULL, outline) AS body"
    )
    documents_df = checkpoint_df(
        parse_documents(bodies_df, portfolios_df).withColumn(
            "body", lit(None).cast("string")
        )
    )

    entry_count = coalesce("length", lit(1))
    outline_entries_df = checkpoint_df(
        extract_price_entries(documents_df, "file_key")
        .withColumn("piece_no", parse_run_number(col("symbol")))
        .join(runs_df.drop("prices"), ["file_key", "piece_no"], "left")
        .withColumn(
            "entry_no",
            F.sum(entry_count).over(
                Window.partitionBy("file_key", "section_key").orderBy("entry_no")
            ),
        )
    )
    run_entries_df = (
        runs_df.join(
            broadcast_if_small(
                outline_entries_df.dropna(subset="length").drop(
                    "symbol", "price", "length"
                )
            ),
            ["file_key", "piece_no"],
        )
        .selectExpr("*", "posexplode(prices) AS (place, entry)")
        .withColumn("entry_no", expr("entry_no - length + place + 1"))
        .select("*", "entry.*")
    )
    columns = extract_price_entries(documents_df).columns
    entries_df = (
        outline_entries_df.filter("piece_no IS NULL")
        .select(columns)
        .union(nullify_non_finite(run_entries_df.select(columns)))
    )
    return documents_df.drop("file_key"), entries_df


def read_document_files(
    files_df: DataFrame,
    portfolios_df: DataFrame,
    split_bytes: int = SPLIT_BYTES,
    keep: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Read a ``PortfolioFolders`` listing, returning each document's ``status`` and the accepted ones' price entries.

    Files larger than ``split_bytes`` are read by multiple tasks, with the same result except that ``body`` is null.
    Missing files are skipped. If ``keep`` is set, all files are read eagerly and checkpointed so they are never reread.
    """
    small_files_df, large_files_df = partition_files_by_size(files_df, split_bytes)
    bodies_df = (
        with_file_bytes(small_files_df)
        .selectExpr(*_FILE_COLUMNS, "string(file_bytes) AS body")
        .filter("body IS NOT NULL")
    )
    documents_df = parse_documents(bodies_df, portfolios_df)
    documents_df = checkpoint_df(documents_df) if keep else documents_df
    entries_df = extract_price_entries(documents_df)
    if large_files_df is not None:
        large_documents_df, large_entries_df = _read_in_splits(
            large_files_df, portfolios_df, split_bytes
        )
        documents_df = documents_df.unionByName(large_documents_df)
        entries_df = entries_df.union(large_entries_df)
    return documents_df.drop("sections"), entries_df
