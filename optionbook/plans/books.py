"""Jobs that locate, ingest and compare saved workbooks and ledger dumps.

Every job reads the files under ``books_dir`` (see ``sources.folders``) or, if it is omitted, those archived
in the ``book_files`` or ``working_books`` table. Loads are not resumable: each run rereads the files and
overwrites its tables in ``out_dir``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from optionbook.operators import ledger_versions
from optionbook.operators.keyed import look_up
from optionbook.operators.positions import SCOPES, where_in_scope
from optionbook.operators.updates import update_rows
from optionbook.plans.defaults import BUSINESS_DAY
from optionbook.plans.pricing import PricingPipeline
from optionbook.sources import csv_dumps, workbooks
from optionbook.sources.byte_ranges import SPLIT_BYTES
from optionbook.sources.fetching import Provider
from optionbook.sources.folders import read_books, read_portfolio_books
from optionbook.sources.partitioned import BY_SHEET, RangePartitionedTable
from optionbook.sources.schemas import (
    LEDGER_SHEET_COLUMNS,
    SNAPSHOT_SHEET_COLUMNS,
    TABLE_SCHEMAS,
)
from optionbook.sources.storage import JobRun, checkpoint_df, run_concurrently
from optionbook.sources.tables import DataDir, read_for_update, read_table


def _overwrite_tables(run: JobRun, **tables: DataFrame) -> DataFrame:
    """Overwrite the tables concurrently and return the first, read back from storage."""
    write_tasks = (
        partial(run.publish, name, df, replace=True) for name, df in tables.items()
    )
    return run_concurrently(run.spark, *write_tasks)[0]


def workbook_lookup(
    spark: SparkSession, data_dir: DataDir, books_dir: str | None = None
) -> DataFrame:
    """Resolve each portfolio's two workbook names to one saved file each, or report them missing or ambiguous."""
    return workbooks.find_workbooks(
        read_table(spark, data_dir, "portfolios"),
        read_books(spark, data_dir, books_dir),
    )


def workbook_table_inventory(
    spark: SparkSession, data_dir: DataDir, books_dir: str | None = None
) -> DataFrame:
    """List every workbook's named tables with their location, size and headers, to help diagnose rejected loads."""
    return workbooks.list_tables(read_books(spark, data_dir, books_dir)).drop("detail")


def workbook_ledger_ingest(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    books_dir: str | None = None,
) -> DataFrame:
    """Load every portfolio's trade ledger from its workbook. Writes ``ledger`` and ``quarantine``."""
    run = JobRun(spark, out_dir, "workbook_ledger_ingest")
    files, portfolios = read_portfolio_books(spark, data_dir, books_dir)
    extracted, errors = workbooks.extract_tables_for_role(
        files, portfolios, "ledger", LEDGER_SHEET_COLUMNS
    )
    return _overwrite_tables(
        run,
        ledger=workbooks.table_rows(extracted, LEDGER_SHEET_COLUMNS).drop("sheet_row"),
        quarantine=errors,
    )


def workbook_snapshot_ingest(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    books_dir: str | None = None,
) -> DataFrame:
    """Load every portfolio's positions from its workbook. Writes ``snapshot`` and ``quarantine``."""
    run = JobRun(spark, out_dir, "workbook_snapshot_ingest")
    files, portfolios = read_portfolio_books(spark, data_dir, books_dir)
    extracted, errors = workbooks.extract_tables_for_role(
        files, portfolios, "snapshot", SNAPSHOT_SHEET_COLUMNS
    )
    return _overwrite_tables(
        run,
        snapshot=workbooks.table_rows(extracted, SNAPSHOT_SHEET_COLUMNS),
        quarantine=errors,
    )


def workbook_tables_import(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    books_dir: str | None = None,
) -> DataFrame:
    """Convert the workbooks into input tables, so that other jobs can use ``out_dir`` as their ``data_dir``.

    Row IDs are derived from the portfolio and row position, and user-defined columns are stored in the
    ``own_columns`` map. Saved row visibility is preserved, as is any selection that intersects the
    Symbol column. Returns the imported row count or failure reason per portfolio and workbook.
    Unlike the loads, an import is resumable, so importing again requires a new ``out_dir``.
    """
    run = JobRun(
        spark, out_dir, "workbook_tables_import", data_dir=data_dir, books_dir=books_dir
    )
    files, portfolios = read_portfolio_books(spark, data_dir, books_dir)

    def import_role(role: str, table_name: str, key: str) -> DataFrame:
        metadata_columns = (key, "portfolio_id", "row_pos", "is_hidden")
        columns = {
            name: data_type
            for name, data_type in TABLE_SCHEMAS[table_name].items()
            if name not in metadata_columns
        }
        extracted, errors = workbooks.extract_tables_for_role(
            files, portfolios, role, columns, with_own_columns=True
        )
        rows = workbooks.table_rows(
            extracted, columns, "is_hidden", "own_columns"
        ).withColumn(key, workbooks.row_key())
        stored = run.table(
            f"{table_name}.parquet",
            rows.select(*TABLE_SCHEMAS[table_name], "own_columns"),
        )
        if role == "snapshot":
            symbol_column = col("sheet_columns")[list(columns).index("symbol")]
            selected_areas = workbooks.selected_areas(
                col("selection"), symbol_column
            ).alias("selected_areas")
            sheet_views = (
                workbooks.list_extracted_files(extracted)
                .filter("reason IS NULL")
                .select("portfolio_id", "first_row", selected_areas)
            )
            run.table(
                "portfolios.parquet",
                update_rows(portfolios, sheet_views, "portfolio_id"),
            )
        return (
            portfolios.select("portfolio_id", lit(role).alias("book_role"))
            .join(
                stored.groupBy("portfolio_id").agg(count("*").alias("imported_rows")),
                "portfolio_id",
                "left",
            )
            .join(errors.select("portfolio_id", "reason"), "portfolio_id", "left")
            .fillna(0, "imported_rows")
        )

    import_specs = [
        ("ledger", "trade_legs", "leg_id"),
        ("snapshot", "snapshot_rows", "row_id"),
    ]
    ledger_summary, snapshot_summary = run_concurrently(
        spark, *(partial(import_role, *spec) for spec in import_specs)
    )
    return ledger_summary.union(snapshot_summary)


def workbook_any_table_load(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    books_dir: str | None = None,
) -> DataFrame:
    """Load every cell of every named table, without predefined sheet names, table names or headers.

    Writes ``cells`` and ``quarantine``. To get one table with a column per header, see ``workbooks.load_table``.
    """
    files = read_books(spark, data_dir, books_dir, archive="working_books")
    extracted = checkpoint_df(workbooks.extract_all_tables(files))
    return _overwrite_tables(
        JobRun(spark, out_dir, "workbook_any_table_load"),
        cells=workbooks.explode_table_cells(extracted),
        quarantine=extracted.filter("reason IS NOT NULL").select(
            "portfolio_id", "file_id", "reason", "detail"
        ),
    )


def workbook_scoped_price_run(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    books_dir: str | None = None,
    scopes: Sequence[str] = SCOPES,
    business_day: date = BUSINESS_DAY,
    quote_provider: Provider | None = None,
    bar_provider: Provider | None = None,
) -> DataFrame:
    """Price shares directly from the snapshot workbooks, for ``all`` active, ``selected`` or ``visible`` rows.

    A row is selected if its Symbol cell is in the saved selection. The fallback to minute bars is decided
    per workbook and scope, but ticker requests are deduplicated across them. Writes the provider
    responses, ``outcomes`` and ``quarantine``. Like other pricing runs, this job is resumable.
    """
    if not scopes or set(scopes) - set(SCOPES):
        raise ValueError(f"Unknown scope in {list(scopes)}; choose among {SCOPES}")
    settings = {
        "data_dir": data_dir,
        "books_dir": books_dir,
        "scopes": list(scopes),
        "business_day": business_day,
    }
    run = JobRun(spark, out_dir, "workbook_scoped_price_run", **settings)
    columns = {
        name: SNAPSHOT_SHEET_COLUMNS[name] for name in ("symbol", "position_size")
    }

    def load_scoped_rows() -> DataFrame:
        files, portfolios = read_portfolio_books(
            spark, data_dir, books_dir, "working_books"
        )
        extracted, errors = workbooks.extract_tables_for_role(
            files, portfolios, "snapshot", columns
        )
        run.table("quarantine", errors)
        selected_areas = workbooks.selected_areas(
            col("selection"), col("sheet_columns")[0]
        )
        sheet_views = workbooks.list_extracted_files(extracted).withColumn(
            "selected_areas", selected_areas
        )
        rows = workbooks.table_rows(extracted, columns, "is_hidden")
        scoped_dfs = (
            where_in_scope(rows, scope, sheet_views).withColumn(
                "price_scope", lit(scope)
            )
            for scope in set(scopes)
        )
        return reduce(DataFrame.unionByName, scoped_dfs)

    batch_keys = ["portfolio_id", "price_scope"]
    providers = {"quote_provider": quote_provider, "bar_provider": bar_provider}
    rows = run.table("rows", load_scoped_rows)
    pipeline = PricingPipeline(
        spark,
        data_dir,
        business_day,
        run,
        rows_in_scope=rows,
        batch=batch_keys,
        **providers,
    )
    output_columns = [
        *batch_keys,
        "row_pos",
        "sheet_row",
        "symbol",
        "lookup_symbol AS ticker",
        "price_source",
        "price",
        "success",
    ]
    return run.table(
        "outcomes", lambda: pipeline.share_outcomes.selectExpr(*output_columns)
    )


def workbook_named_values(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    books_dir: str | None = None,
) -> DataFrame:
    """Extract every defined name's value, such as the cost basis. Writes ``named_values`` and ``quarantine``."""
    extracted = checkpoint_df(
        workbooks.extract_named_values(read_books(spark, data_dir, books_dir))
    )
    return _overwrite_tables(
        JobRun(spark, out_dir, "workbook_named_values"),
        named_values=extracted.filter("reason IS NULL").drop("reason", "detail"),
        quarantine=extracted.filter("reason IS NOT NULL").select(
            "portfolio_id", "file_id", "reason", "detail"
        ),
    )


def ledger_csv_ingest(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    books_dir: str | None = None,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Load all ledger dumps into one typed table, flagging records that do not match the schema.

    Writes ``records``, ``quarantined_records`` with their raw fields, and ``quarantined_files`` with
    all their missing headers. Dumps larger than ``split_bytes`` are split across multiple tasks.
    """
    run = JobRun(spark, out_dir, "ledger_csv_ingest")
    dumps = csv_dumps.validate_dumps(
        read_books(spark, data_dir, books_dir), split_bytes=split_bytes
    )
    records = checkpoint_df(
        csv_dumps.parse_dump_records(dumps.filter("reason IS NULL"))
    )
    bad_records = records.filter("status != 'ok'").selectExpr(
        "file_id", "record_no", "status AS reason", "fields"
    )
    invalid_dumps = dumps.filter("reason IS NOT NULL AND piece_no = 0")
    bad_files = invalid_dumps.select(
        "file_id", "file_name", "reason", "missing_headers"
    )
    return _overwrite_tables(
        run,
        records=records.drop("fields"),
        quarantined_records=bad_records,
        quarantined_files=bad_files,
    )


def ledger_overwrite(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    books_dir: str | None = None,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Replace each portfolio's ledger with its latest dump and return the stored table.

    The stored ``ledger`` is initialized from ``trade_legs``. Each run atomically overwrites only the
    partitions of portfolios that have a new dump.
    """

    def build_initial_ledger() -> DataFrame:
        return ledger_versions.with_lineage_columns(
            read_for_update(spark, data_dir, "trade_legs")
        )

    run = JobRun(spark, out_dir, "ledger_overwrite")
    ledger = RangePartitionedTable.open_or_store(
        spark, run.path("ledger"), build_initial_ledger, BY_SHEET
    )
    dumps = csv_dumps.read_valid_dumps(
        read_books(spark, data_dir, books_dir), split_bytes=split_bytes
    )
    stale_portfolios, new_legs = ledger_versions.find_ledger_replacements(
        ledger.read(), dumps
    )

    def replace_legs(legs: DataFrame) -> DataFrame:
        unchanged_legs = look_up(legs, stale_portfolios, ["portfolio_id"], "left_anti")
        return unchanged_legs.unionByName(
            ledger.gathered(new_legs), allowMissingColumns=True
        ).to(legs.schema)

    ledger.rewrite(ledger.parts_of(stale_portfolios), replace_legs)
    leg_columns = [
        "symbol",
        "trade_no",
        "position_code",
        "is_closed",
        "exp_date",
        "strike_price",
        "entry_trade",
        "guid_lookup",
    ]
    return ledger.read().select("portfolio_id", "row_pos", "file_id", *leg_columns)


def ledger_version_diff(
    spark: SparkSession,
    data_dir: DataDir,
    books_dir: str | None = None,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Diff each ledger dump against the previous version, reporting rows added, removed, changed or only moved."""
    dumps = csv_dumps.read_valid_dumps(
        read_books(spark, data_dir, books_dir), split_bytes=split_bytes
    )
    return ledger_versions.diff_versions(dumps)
