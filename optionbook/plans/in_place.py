"""Apply a day's changes in place to the stored ledger and snapshot, with a cell-level change log.

Both tables are stored partitioned in ``tables_dir``, which any other job can use as its data directory. Each step
validates its requests against the partitions they reference, persists the cells that would actually change, and
only then overwrites the affected partitions. An interrupted run therefore resumes with the same changes, and
applying them is idempotent.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct

from optionbook.operators import change_log, edits, price_updates, updates
from optionbook.operators.closeout import POSITION_COLUMNS, match_positions
from optionbook.operators.positions import where_expired
from optionbook.sources.partitioned import (
    BY_LEG,
    BY_SHEET,
    ROWS_PER_PARTITION,
    RangePartitionedTable,
)
from optionbook.sources.price_documents import read_documents, select_rejected_documents
from optionbook.sources.storage import Folder, JobRun, run_concurrently
from optionbook.sources.tables import DataDir, read_for_update, read_table

LEDGER, SNAPSHOT = "ledger", "snapshot"

# Steps in execution order, each mapped to its target tables in write order.
STEP_TABLES = {
    "row_edits": [LEDGER],
    "block_edits": [SNAPSHOT],
    "prices": [SNAPSHOT],
    "closeout": [LEDGER, SNAPSHOT],
}

_PRIMARY_KEYS = {LEDGER: "leg_id", SNAPSHOT: "row_id"}


class StoredBooks:
    """Applies one run's steps to the stored ledger and snapshot. Missing tables are copied from ``data_dir``."""

    def __init__(
        self,
        run: JobRun,
        data_dir: DataDir,
        tables_dir: str,
        part_rows: int = ROWS_PER_PARTITION,
    ):
        def open_table(name: str, sort_keys: Sequence[str]) -> RangePartitionedTable:
            read_source = partial(read_for_update, run.spark, data_dir, name)
            return RangePartitionedTable.open_or_store(
                run.spark,
                f"{tables_dir}/{name}.parquet",
                read_source,
                sort_keys,
                part_rows,
            )

        self._run, self._data_dir = run, data_dir
        self._ledger, self._snapshot = run_concurrently(
            run.spark,
            partial(open_table, "trade_legs", BY_LEG),
            partial(open_table, "snapshot_rows", BY_SHEET),
        )
        self._tables = {LEDGER: self._ledger, SNAPSHOT: self._snapshot}
        self._log: dict[tuple[str, str], DataFrame] = {}

    def update(self, steps: Collection[str]) -> None:
        """Run the given steps. The two tables are independent until the close-out, so they are updated concurrently."""

        def run_step(step: str) -> None:
            if step in steps:
                getattr(self, step)()

        def update_snapshot() -> None:
            run_concurrently(
                self._run.spark,
                partial(run_step, "block_edits"),
                lambda: "prices" in steps and self._documents(),
            )
            run_step("prices")

        run_concurrently(
            self._run.spark, partial(run_step, "row_edits"), update_snapshot
        )
        run_step("closeout")

    def row_edits(self) -> None:
        requests = read_table(self._run.spark, self._data_dir, "row_edits")
        legs = self._ledger.read(self._ledger.parts_of(requests))
        validated = self._run.table(
            "row_edits/checked", edits.validate_row_edits(requests, legs)
        )
        patch = edits.build_row_edit_patch(edits.filter_valid_edits(validated))
        self._write_or_refuse("row_edits", legs, patch, edits.rejected(validated))

    def block_edits(self) -> None:
        requests = read_table(self._run.spark, self._data_dir, "block_edits")
        rows = self._snapshot.read(self._snapshot.parts_of(requests))
        validated = self._run.table(
            "block_edits/checked", edits.validate_block_edits(requests, rows)
        )
        location = struct(*BY_SHEET)
        patch_by_location = edits.build_block_edit_patch(
            edits.filter_valid_edits(validated), "place", location
        )
        patch = (
            rows.select("row_id", location.alias("place"))
            .join(patch_by_location, "place")
            .drop("place")
        )
        self._write_or_refuse("block_edits", rows, patch, edits.rejected(validated))

    def prices(self) -> None:
        documents = self._documents()
        rows = self._snapshot.read(
            self._snapshot.parts_of(documents.filter("status = 'ok'"))
        )
        patch = price_updates.build_price_patch(
            rows, price_updates.extract_price_entries(documents)
        )
        self._write_or_refuse(
            "prices", rows, patch, select_rejected_documents(documents)
        )

    def closeout(self) -> None:
        """Close out expired positions. The ledger is written first, so no position is cleared while its leg is open."""
        exit_exprs = [
            "last_price AS und_price",
            "sc_exp_date AS exit_date",
            f"'{updates.EXPIRATION}' AS exit_trade",
        ]
        expired = where_expired(self._snapshot.read()).selectExpr(
            *POSITION_COLUMNS, *exit_exprs
        )
        audit = self._run.table(
            "closeout/audit", lambda: match_positions(expired, self._ledger.read())
        )
        closed = audit.filter("status = 'closed'")
        patches = {
            LEDGER: updates.build_exit_patch(closed),
            SNAPSHOT: updates.build_clearing_patch(closed),
        }

        def stage_changes(name: str) -> DataFrame:
            rows = self._tables[name].read(self._tables[name].parts_of(closed))
            key = _PRIMARY_KEYS[name]
            patch = change_log.to_cell_patch(patches[name], key)
            return self._record(
                "closeout", name, change_log.diff_patch(rows, patch, key, BY_SHEET)
            )

        for name, changes in zip(
            patches,
            run_concurrently(
                self._run.spark, *(partial(stage_changes, name) for name in patches)
            ),
        ):
            self._overwrite(f"closeout/{name}_written", name, changes)

    def undo(self, previous_run: Folder) -> None:
        """Roll back another run's writes in reverse order, rewriting each table once.

        The snapshot is written first, so no position is left cleared while its leg is open.
        """
        names = [SNAPSHOT, LEDGER]
        patches = run_concurrently(
            self._run.spark,
            *(partial(self._reversal, previous_run, name) for name in names),
        )
        for name, patch in zip(names, patches):
            if patch is not None:
                self._overwrite(f"{name}_written", name, patch)

    def write_log(self) -> DataFrame:
        entries = (
            self._log[step, name]
            for step in STEP_TABLES
            for name in STEP_TABLES[step]
            if (step, name) in self._log
        )
        return self._run.table("change_log", reduce(DataFrame.union, entries))

    def _documents(self) -> DataFrame:
        return self._run.table(
            "prices/checked", lambda: read_documents(self._run.spark, self._data_dir)
        )

    def _reversal(self, previous_run: Folder, name: str) -> DataFrame | None:
        """Persist each step's rollback changes for a table and return them as a single patch."""
        table = self._tables[name]
        key = _PRIMARY_KEYS[name]
        read_parquet = self._run.spark.read.parquet
        paths = {step: f"{step}/{name}_changes" for step in reversed(STEP_TABLES)}
        changes = {
            step: read_parquet(previous_run.path(path))
            for step, path in paths.items()
            if previous_run.has(path)
        }
        if not changes:
            return None

        def build_rollback() -> DataFrame:
            locations = reduce(
                DataFrame.union,
                (cells.select(key, *BY_SHEET) for cells in changes.values()),
            )
            return change_log.build_rollback_changes(
                table.read(table.parts_of(locations)), changes, key, BY_SHEET
            )

        rollback_changes = self._run.table(f"{name}_reversals", build_rollback)
        get_changes = partial(
            change_log.changes_of, rollback_changes, key=key, place=BY_SHEET
        )
        run_concurrently(
            self._run.spark,
            *(
                partial(self._record, step, name, get_changes([step]))
                for step in changes
            ),
        )
        return get_changes(list(changes))

    def _write_or_refuse(
        self, step: str, rows: DataFrame, patch: DataFrame, rejected: DataFrame
    ) -> None:
        write = partial(self._write, step, *STEP_TABLES[step], rows, patch)
        run_concurrently(
            self._run.spark,
            write,
            partial(self._run.table, f"{step}/quarantine", rejected),
        )

    def _write(self, step: str, name: str, rows: DataFrame, patch: DataFrame) -> None:
        changes = self._record(
            step,
            name,
            change_log.diff_patch(rows, patch, _PRIMARY_KEYS[name], BY_SHEET),
        )
        self._overwrite(f"{step}/{name}_written", name, changes)

    def _record(self, step: str, name: str, changes: DataFrame) -> DataFrame:
        changes = self._run.table(f"{step}/{name}_changes", changes)
        lineage_columns = lit(step).alias("step_name"), lit(name).alias("table_name")
        self._log[step, name] = change_log.build_log_entries(
            changes, _PRIMARY_KEYS[name]
        ).select(*lineage_columns, "*")
        return changes

    def _overwrite(self, marker: str, name: str, changes: DataFrame) -> None:
        def overwrite_partitions() -> dict:
            partitions = self._tables[name].parts_of(changes)
            self._tables[name].update_cells(
                partitions, changes.drop(*BY_SHEET), _PRIMARY_KEYS[name]
            )
            return {"partitions": len(partitions)}

        self._run.note(marker, overwrite_partitions)


def in_place_update_run(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    tables_dir: str | None = None,
    steps: Sequence[str] = tuple(STEP_TABLES),
    part_rows: int = ROWS_PER_PARTITION,
) -> DataFrame:
    """Apply edits, prices and close-outs to the stored ledger and snapshot, and return every cell that changed.

    ``steps`` selects one or more of ``row_edits``, ``block_edits``, ``prices`` and ``closeout``. Each step sees
    the earlier steps' writes to its tables. Tables missing from ``tables_dir`` are first copied from the data
    directory, in partitions of about ``part_rows`` rows. Writes ``change_log``, plus a directory per step with
    its staged changes and its ``quarantine``.
    """
    if not steps or set(steps) - set(STEP_TABLES):
        raise ValueError(
            f"Unknown step in {list(steps)}; choose among {list(STEP_TABLES)}"
        )
    run = JobRun(
        spark,
        out_dir,
        "in_place_update_run",
        data_dir=data_dir,
        tables_dir=tables_dir,
        steps=list(steps),
    )
    books = StoredBooks(run, data_dir, tables_dir or run.path("tables"), part_rows)
    books.update(steps)
    return books.write_log()


def in_place_undo(
    spark: SparkSession, data_dir: str, run_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Roll back the writes of the in-place run in ``run_dir``, finished or not, to the tables in ``data_dir``.

    Cells that have since been set to another value are left unchanged. Writes and returns its own ``change_log``,
    in which ``step_name`` is the step that was rolled back.
    """
    previous_run = Folder(spark, run_dir)
    if not any(
        previous_run.has(f"{step}/{names[0]}_changes")
        for step, names in STEP_TABLES.items()
    ):
        raise FileNotFoundError(
            f"No in-place run has left changes in {previous_run.uri}"
        )
    books = StoredBooks(
        JobRun(spark, out_dir, "in_place_undo", data_dir=data_dir, run_dir=run_dir),
        data_dir,
        data_dir,
    )
    books.undo(previous_run)
    return books.write_log()
