"""Publish, refresh and close out ledger and snapshot tables registered in the catalog."""

from __future__ import annotations

from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bitwise_not, lit

from optionbook.operators.positions import position_campaigns
from optionbook.plans.closeouts import expiry_closeout
from optionbook.sources import workbooks
from optionbook.sources.catalog import (
    CatalogTable,
    choose_bucket_count,
    use_bucketed_joins,
    apply_per_portfolio,
)
from optionbook.sources.folders import read_portfolio_books
from optionbook.sources.schemas import TABLE_SCHEMAS
from optionbook.sources.storage import Folder, JobRun
from optionbook.sources.tables import CATALOG_PREFIX, DataDir, read_for_update

# The ledger is written first, so readers never see a cleared position while its leg is open.
_BOOK_TABLES = ("trade_legs", "snapshot_rows")

_NON_CELL_COLUMNS = ("leg_id", "portfolio_id", "row_pos")
_LEDGER_CELL_TYPES = {
    name: dtype
    for name, dtype in TABLE_SCHEMAS["trade_legs"].items()
    if name not in _NON_CELL_COLUMNS
}


def _generate_name(run: JobRun, prefix: str) -> str:
    return f"{prefix}_{sha256(run.uri.encode()).hexdigest()[:16]}"


def _publish_table(run: JobRun, data_dir: DataDir, database: str, book: str) -> dict:
    """Create or overwrite a catalog table from ``data_dir``. A new one reuses the other book's bucket count, if any."""
    spark = run.spark
    name = f"{database}.{book}"
    rows = read_for_update(run.spark, data_dir, book)
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(?) LOCATION ?",
        [database, run.path("tables")],
    )
    existing_tables = list(
        filter(
            spark.catalog.tableExists, (f"{database}.{table}" for table in _BOOK_TABLES)
        )
    )
    if name in existing_tables:
        CatalogTable(spark, name).overwrite(rows)
    else:
        num_buckets = (
            CatalogTable(spark, existing_tables[0]).buckets if existing_tables else None
        )
        CatalogTable.store(
            name,
            rows,
            run.path(f"tables/{book}"),
            num_buckets or choose_bucket_count(rows),
        )
    return {"table": name}


def publish_named_books(
    spark: SparkSession, data_dir: str, database: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the ledger and snapshot in a directory, such as another job's output, as tables in a database.

    A table missing from the directory is left unchanged. Any job can then read both from ``catalog:<database>``.
    A missing database or table is created in ``out_dir``. Returns each ``table_name`` with its new ``n_rows``.
    """
    books = [
        book for book in _BOOK_TABLES if Folder(spark, data_dir).has(f"{book}.parquet")
    ]
    if not books:
        raise FileNotFoundError(f"{data_dir} has neither a ledger nor a snapshot")
    run = JobRun(
        spark, out_dir, "publish_named_books", data_dir=data_dir, database=database
    )
    for book in books:
        run.note(
            f"{book}_published", partial(_publish_table, run, data_dir, database, book)
        )
    row_counts = [
        (name, spark.table(name).count())
        for name in (f"{database}.{book}" for book in books)
    ]
    return spark.createDataFrame(row_counts, "table_name string, n_rows bigint")


def named_table_closeout(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Close out the expired short calls in a database's ledger and snapshot, and return the audit.

    Tables missing from the database are first created from ``data_dir``. A database name is generated if omitted.
    The close-out results and both updated tables are staged under ``closeout`` before either table is published,
    so an interrupted run resumes with the same results, and rerunning a completed run writes nothing.
    """
    run = JobRun(
        spark, out_dir, "named_table_closeout", data_dir=data_dir, database=database
    )
    database = database or _generate_name(run, "books")
    for book in _BOOK_TABLES:
        if not spark.catalog.tableExists(f"{database}.{book}"):
            _publish_table(run, data_dir, database, book)
    audit = expiry_closeout(spark, f"{CATALOG_PREFIX}{database}", run.path("closeout"))
    for book in _BOOK_TABLES:
        run.note(
            f"{book}_published",
            partial(_publish_table, run, run.path("closeout"), database, book),
        )
    return audit


def reload_ledgers(
    ledger: CatalogTable, files: DataFrame, portfolios: DataFrame
) -> DataFrame:
    """Replace each portfolio's legs with those in its ledger workbook, and return the errors for invalid workbooks.

    A loaded leg's id is derived from its portfolio and row position, so reloading is idempotent. The id is
    negative to avoid collisions with the ids of both retained and replaced legs.
    """
    extracted, errors = workbooks.extract_tables_for_role(
        files, portfolios, "ledger", _LEDGER_CELL_TYPES
    )
    legs = workbooks.table_rows(extracted, _LEDGER_CELL_TYPES).withColumn(
        "leg_id", bitwise_not(workbooks.row_key())
    )
    valid_files = workbooks.list_extracted_files(extracted).filter("reason IS NULL")
    ledger.replace_portfolios(valid_files, legs.select(*TABLE_SCHEMAS["trade_legs"]))
    return errors


def named_table_refresh(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    books_dir: str | None = None,
    ledger_table: str | None = None,
    snapshot_table: str | None = None,
) -> DataFrame:
    """Refresh a catalog ledger from the owners' workbooks and return each position's campaign before and after.

    Tables missing from the catalog are first created from ``data_dir``, with their files in ``out_dir``. Table names
    are generated if omitted. Writes ``before``, ``after``, and ``quarantine`` for the invalid workbooks.
    """
    settings = {
        "data_dir": data_dir,
        "books_dir": books_dir,
        "tables": [ledger_table, snapshot_table],
    }
    run = JobRun(spark, out_dir, "named_table_refresh", **settings)

    def get_or_create_table(
        name: str | None, source: str, num_buckets: int | None = None
    ) -> CatalogTable:
        name = name or _generate_name(run, source)
        if spark.catalog.tableExists(name):
            return CatalogTable(spark, name)
        rows = read_for_update(spark, data_dir, source)
        return CatalogTable.store(
            name, rows, run.path(source), num_buckets or choose_bucket_count(rows)
        )

    ledger = get_or_create_table(ledger_table, "trade_legs")
    snapshot = get_or_create_table(snapshot_table, "snapshot_rows", ledger.buckets)

    def capture_campaigns(label: str) -> DataFrame:
        ledger.refresh()
        snapshot.refresh()
        with use_bucketed_joins(spark):
            campaigns = run.table(
                label, apply_per_portfolio(position_campaigns, snapshot, ledger)
            )
        return campaigns.select(lit(label).alias("reading"), "*")

    before = capture_campaigns("before")
    run.table(
        "quarantine",
        reload_ledgers(
            ledger, *read_portfolio_books(spark, data_dir, books_dir, "working_books")
        ),
    )
    return before.union(capture_campaigns("after"))
