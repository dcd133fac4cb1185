"""Jobs that write updated copies of the owners' workbooks.

The originals, under ``books_dir`` or in an archive table, are never modified. The copies are written to
``books`` in ``out_dir`` and differ from the originals only in the cells that the job writes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from optionbook.functions.cell_references import MAX_SHEET_ROWS
from optionbook.operators import edits, updates
from optionbook.operators.closeout import POSITION_COLUMNS, match_positions
from optionbook.operators.keyed import (
    look_up,
    broadcast_if_small,
    with_sheet_row_number,
)
from optionbook.operators.market_data import get_latest_quotes, with_best_price
from optionbook.operators.positions import where_active, where_expired
from optionbook.operators.price_updates import (
    TARGET_COLUMNS,
    extract_price_entries,
    build_price_patch,
)
from optionbook.operators.pricing import with_tickers
from optionbook.sections import SECTIONS
from optionbook.sources import workbooks
from optionbook.sources.folders import PortfolioFolders, read_portfolio_books
from optionbook.sources.price_documents import read_documents
from optionbook.sources.schemas import (
    LEDGER_REQUIRED_COLUMNS,
    LEDGER_SHEET_COLUMNS,
    SNAPSHOT_REQUIRED_COLUMNS,
    TABLE_SCHEMAS,
)
from optionbook.sources.sheet_copies import with_cells_written, with_tables_replaced
from optionbook.sources.storage import JobRun, run_concurrently
from optionbook.sources.tables import DataDir, read_table

_ROLE_TABLES = {"ledger": "trade_legs", "snapshot": "snapshot_rows"}


class EditedBooks:
    """Reads the table rows of every portfolio's ledger or snapshot workbook and writes edited copies."""

    def __init__(
        self,
        run: JobRun,
        files: DataFrame,
        portfolios: DataFrame,
        role: str,
        required: Sequence[str],
        optional: Sequence[str],
    ):
        self._run = run
        self._role = role
        self._required = required
        self._columns = {
            name: TABLE_SCHEMAS[_ROLE_TABLES[role]][name]
            for name in (*required, *optional)
        }
        self._copies = PortfolioFolders(run.spark, run.path("books"))
        lookup = run.table(
            f"{role}_lookup",
            workbooks.find_workbooks(portfolios, files, [role]).drop("folders"),
        )
        selected_books = workbooks.select_workbooks(files, lookup, portfolios, role)
        extracted = run.table(f"{role}_cells", self._extract(selected_books))
        self.usable = workbooks.list_extracted_files(extracted).filter("reason IS NULL")
        self.unusable = workbooks.unusable_books(lookup, extracted)
        self.rows = self._typed(extracted)
        self._originals = selected_books.join(
            broadcast_if_small(self.usable.select("file_id")), "file_id", "left_semi"
        )

    def _extract(self, books: DataFrame) -> DataFrame:
        return workbooks.extract_tables(books, list(self._columns), self._required)

    def _typed(self, extracted: DataFrame) -> DataFrame:
        return workbooks.table_rows(extracted, self._columns).withColumn(
            "row_id", workbooks.row_key()
        )

    @property
    def layouts(self) -> DataFrame:
        """The ``portfolio_id`` and ``present_columns`` of each usable workbook."""
        present_columns = F.filter(
            lit(list(self._columns)),
            lambda _, index: col("sheet_columns")[index].isNotNull(),
        )
        return self.usable.select(
            "portfolio_id", present_columns.alias("present_columns")
        )

    def write_copies(self, patch: DataFrame) -> DataFrame:
        """Copy every usable workbook with ``patch`` (keyed by ``row_id``) applied, and return the cells written."""
        located_patch = patch.join(
            self.rows.select("row_id", "file_id", "sheet_row"), "row_id"
        ).drop("row_id")
        cells = workbooks.unpivot_patch(located_patch, self.usable, self._columns)
        return self._write(with_cells_written, self._originals, cells)

    def replace_tables(self, rows: DataFrame, key: str) -> DataFrame:
        """Copy each workbook, replacing its table with its portfolio's ``rows``.

        Returns the workbooks skipped because they would exceed the sheet row limit.
        """
        row_counts = rows.groupBy("portfolio_id").agg(count("*").alias("row_count"))
        books = self.usable.select("portfolio_id", "file_id", "first_row").join(
            row_counts, "portfolio_id", "left"
        )
        books = broadcast_if_small(books.fillna(0, "row_count"))
        fits_sheet = expr(f"first_row - 1 + row_count <= {MAX_SHEET_ROWS}")
        matched_rows = look_up(
            rows, books.filter(fits_sheet), ["portfolio_id"], "inner"
        )
        numbered_rows = with_sheet_row_number(
            matched_rows, "place", ["portfolio_id"], key
        ).selectExpr(
            "file_id", "int(first_row - 1 + place) AS sheet_row", *self._columns
        )
        cells = workbooks.unpivot_patch(
            numbered_rows, self.usable, self._columns
        ).filter("content IS NOT NULL")
        self._write(
            with_tables_replaced,
            self._originals.join(books.filter(fits_sheet), ["portfolio_id", "file_id"]),
            cells,
        )
        skipped_books = books.join(self._copied(), "portfolio_id", "left_anti")
        return skipped_books.selectExpr(
            "portfolio_id", "file_id", "'too_many_rows' AS reason"
        )

    def _write(
        self, build_copies: Callable[..., DataFrame], books: DataFrame, cells: DataFrame
    ) -> DataFrame:
        cells = self._run.table(f"{self._role}_writes", cells)
        self._run.table(
            f"{self._role}_copies",
            lambda: self._copies.write(build_copies(books, cells)),
        )
        return cells

    def _copied(self) -> DataFrame:
        return self._run.spark.read.parquet(
            self._run.path(f"{self._role}_copies")
        ).select("portfolio_id", "uri")

    def read_copies(self) -> DataFrame:
        """Read the table rows back from the copies, using each original's ``file_id``."""
        table_locations = broadcast_if_small(
            self._originals.select(
                "portfolio_id", "file_id", "sheet_name", "table_name"
            )
        )
        books = (
            self._copied()
            .join(table_locations, "portfolio_id")
            .repartition(self._run.spark.sparkContext.defaultParallelism)
        )
        return self._typed(self._extract(books))


def workbook_price_write_back(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    books_dir: str | None = None,
) -> DataFrame:
    """Write the latest share prices to copies of the snapshot workbooks, and return the rows read back from them."""
    run = JobRun(
        spark,
        out_dir,
        "workbook_price_write_back",
        data_dir=data_dir,
        books_dir=books_dir,
    )
    files, portfolios = read_portfolio_books(spark, data_dir, books_dir)
    books = EditedBooks(
        run, files, portfolios, "snapshot", SNAPSHOT_REQUIRED_COLUMNS, ["last_price"]
    )
    prices = with_best_price(
        get_latest_quotes(read_table(spark, data_dir, "equity_quotes"))
    ).filter("price IS NOT NULL")
    priced_rows = look_up(
        with_tickers(where_active(books.rows)), prices, ["ticker"], "inner"
    )
    written_cells = books.write_copies(
        priced_rows.selectExpr("row_id", "price AS last_price")
    )
    return (
        books.read_copies()
        .join(written_cells, ["file_id", "sheet_row"], "left")
        .selectExpr(
            "file_id",
            "row_pos",
            "symbol",
            "last_price",
            "sheet_column IS NOT NULL AS was_written",
        )
    )


def workbook_export_apply(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    books_dir: str | None = None,
) -> DataFrame:
    """Write the prices from all accepted price documents to copies of the snapshot workbooks.

    Symbols with no price in any document, and sections whose columns are missing from a workbook, are skipped.
    Returns the prices read back from the copies, with the number of cells written per row.
    """
    run = JobRun(
        spark, out_dir, "workbook_export_apply", data_dir=data_dir, books_dir=books_dir
    )
    files, portfolios = read_portfolio_books(spark, data_dir, books_dir)
    section_columns = [
        *(section.symbol_column for section in SECTIONS),
        *TARGET_COLUMNS,
    ]
    books = EditedBooks(
        run, files, portfolios, "snapshot", SNAPSHOT_REQUIRED_COLUMNS, section_columns
    )
    patch = build_price_patch(
        books.rows, extract_price_entries(read_documents(spark, data_dir))
    )
    write_counts = books.write_copies(patch).groupBy("file_id", "sheet_row").count()
    return (
        books.read_copies()
        .join(write_counts, ["file_id", "sheet_row"], "left")
        .selectExpr(
            "file_id",
            "row_pos",
            "symbol",
            *TARGET_COLUMNS,
            "int(coalesce(count, 0)) AS cells_written",
        )
    )


def workbook_expiry_closeout(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    books_dir: str | None = None,
) -> DataFrame:
    """Run the expiry close-out directly on the saved workbooks, for owners without stored tables.

    Legs are closed in a copy of the ledger workbook, then positions are cleared in a copy of the snapshot
    workbook. A portfolio is processed only if both workbooks are usable. Writes ``audit`` and returns it
    with the worksheet row numbers of each position and its leg.
    """
    run = JobRun(
        spark,
        out_dir,
        "workbook_expiry_closeout",
        data_dir=data_dir,
        books_dir=books_dir,
    )
    common_args = (run, *read_portfolio_books(spark, data_dir, books_dir))
    leg_columns = ["exp_date", "strike_price", "entry_trade", *updates.EXIT_COLUMNS]
    expiry_columns = ["sc_exp_date", "sc_dte", "sc_intrinsic_value"]
    ledgers, snapshots = run_concurrently(
        spark,
        lambda: EditedBooks(
            *common_args, "ledger", [*LEDGER_REQUIRED_COLUMNS, "is_closed"], leg_columns
        ),
        lambda: EditedBooks(
            *common_args,
            "snapshot",
            ["symbol", *expiry_columns],
            ["last_price", *updates.SHORT_CALL_COLUMNS],
        ),
    )

    def build_audit() -> DataFrame:
        legs = ledgers.rows.withColumnRenamed("row_id", "leg_id")
        expired = where_expired(snapshots.rows).join(
            ledgers.usable, "portfolio_id", "left_semi"
        )
        positions = expired.selectExpr(
            *POSITION_COLUMNS, "sheet_row", "last_price AS und_price"
        )
        ledger_rows = legs.selectExpr("leg_id", "sheet_row AS ledger_row")
        return match_positions(positions, legs).join(ledger_rows, "leg_id", "left")

    audit = run.table("audit", build_audit)
    closed = audit.filter("status = 'closed'")
    exits = closed.selectExpr(
        "*", "sc_exp_date AS exit_date", f"'{updates.EXPIRATION}' AS exit_trade"
    )
    ledgers.write_copies(
        updates.build_exit_patch(exits).withColumnRenamed("leg_id", "row_id")
    )
    snapshots.write_copies(updates.build_clearing_patch(closed))
    return audit.select("portfolio_id", "sheet_row", "symbol", "status", "ledger_row")


def workbook_block_edits(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    books_dir: str | None = None,
) -> DataFrame:
    """Write blocks of consecutive rows to copies of the snapshot workbooks. Each block is all-or-nothing.

    Blocks are first validated against each file's rows and headers. Writes ``checked_blocks``, ``quarantine``
    and ``unusable_books``. Returns the rows read back from the copies, with the number of cells written per row.
    """
    run = JobRun(
        spark, out_dir, "workbook_block_edits", data_dir=data_dir, books_dir=books_dir
    )
    files, portfolios = read_portfolio_books(
        spark, data_dir, books_dir, "working_books"
    )
    books = EditedBooks(
        run,
        files,
        portfolios,
        "snapshot",
        SNAPSHOT_REQUIRED_COLUMNS,
        edits.BLOCK_COLUMNS,
    )
    blocks = edits.validate_block_edits(
        read_table(spark, data_dir, "block_edits"), books.rows
    )
    checked_blocks = run.table(
        "checked_blocks", edits.validate_blocks_against_workbooks(blocks, books.layouts)
    )
    run.tables(
        {"quarantine": edits.rejected(checked_blocks), "unusable_books": books.unusable}
    )
    patch = edits.build_block_edit_patch(
        edits.filter_valid_edits(checked_blocks), "row_id", workbooks.row_key()
    )
    write_counts = books.write_copies(patch).groupBy("file_id", "sheet_row").count()
    output_columns = [
        "symbol",
        *edits.BLOCK_COLUMNS,
        "int(coalesce(count, 0)) AS cells_written",
    ]
    copies = books.read_copies().join(write_counts, ["file_id", "sheet_row"], "left")
    return copies.selectExpr("file_id", "row_pos", "portfolio_id", *output_columns)


def workbook_row_edits(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    books_dir: str | None = None,
) -> DataFrame:
    """Apply cell edits to copies of the ledger workbooks, locating each leg by its tag even in a re-sorted sheet.

    Each edit is all-or-nothing. Writes ``checked_edits``, ``quarantine`` and ``unusable_books``.
    Returns the rows read back from the copies, with the number of edits applied per row.
    """
    run = JobRun(
        spark, out_dir, "workbook_row_edits", data_dir=data_dir, books_dir=books_dir
    )
    files, portfolios = read_portfolio_books(
        spark, data_dir, books_dir, "working_books"
    )
    columns = ["guid_lookup", *edits.EDITABLE_COLUMNS]
    legs = read_table(spark, data_dir, "trade_legs")
    books = EditedBooks(
        run, files, portfolios, "ledger", LEDGER_REQUIRED_COLUMNS, columns
    )
    requested_edits = edits.validate_row_edits(
        read_table(spark, data_dir, "row_edits"), legs
    )
    checked_edits = run.table(
        "checked_edits",
        edits.locate_row_edits(requested_edits, legs, books.rows, books.layouts),
    )
    run.tables(
        {"quarantine": edits.rejected(checked_edits), "unusable_books": books.unusable}
    )
    valid_edits = edits.filter_valid_edits(checked_edits).filter("size(cells) > 0")
    books.write_copies(edits.build_row_edit_patch(valid_edits, "row_id"))
    copies = books.read_copies().join(
        valid_edits.groupBy("row_id").count(), "row_id", "left"
    )
    return copies.selectExpr(
        "file_id",
        "row_pos",
        "portfolio_id",
        *columns,
        "coalesce(count, 0) AS edits_applied",
    )


def workbook_ledger_publish(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    books_dir: str | None = None,
) -> DataFrame:
    """Publish the stored ledger to its owners by overwriting the table in a copy of each ledger workbook.

    The table keeps its position and headers and is resized to fit; columns not in the ledger are cleared.
    Writes ``unusable_books`` and returns the rows read back from the copies.
    """
    run = JobRun(
        spark,
        out_dir,
        "workbook_ledger_publish",
        data_dir=data_dir,
        books_dir=books_dir,
    )
    columns = [
        name
        for name in TABLE_SCHEMAS["trade_legs"]
        if name not in ("leg_id", "portfolio_id", "row_pos")
    ]
    books = EditedBooks(
        run,
        *read_portfolio_books(spark, data_dir, books_dir),
        "ledger",
        LEDGER_REQUIRED_COLUMNS,
        columns,
    )
    skipped_books = books.replace_tables(
        read_table(spark, data_dir, "trade_legs"), "leg_id"
    )
    run.table(
        "unusable_books",
        books.unusable.unionByName(skipped_books, allowMissingColumns=True),
    )
    return books.read_copies().select(
        "file_id", "row_pos", "portfolio_id", "sheet_row", *LEDGER_SHEET_COLUMNS
    )
