"""Jobs that merge requested edits into the ledger and the snapshot."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from optionbook.operators import edits
from optionbook.sources.storage import JobRun
from optionbook.sources.tables import (
    NEW_LEDGER,
    NEW_SNAPSHOT,
    DataDir,
    read_for_update,
    read_table,
)


def ledger_row_edits(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Apply each row edit to the ledger atomically and return the editable columns of the stored ledger.

    Writes ``checked_edits``, then derives the new ledger and ``quarantine`` from it.
    """
    ledger = read_for_update(spark, data_dir, "trade_legs")
    run = JobRun(spark, out_dir, "ledger_row_edits", data_dir=data_dir)
    checked_edits = run.table(
        "checked_edits",
        edits.validate_row_edits(read_table(spark, data_dir, "row_edits"), ledger),
    )
    apply_edits = partial(
        edits.apply_row_edits, ledger, edits.filter_valid_edits(checked_edits)
    )
    updated_ledger, _ = run.tables(
        {NEW_LEDGER: apply_edits, "quarantine": edits.rejected(checked_edits)}
    )
    return updated_ledger.select("leg_id", *edits.EDITABLE_COLUMNS)


def snapshot_block_edits(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Overwrite blocks of consecutive snapshot rows and return the stored rows.

    Writes ``checked_blocks``, then derives the new snapshot and ``quarantine`` from it.
    """
    snapshot = read_for_update(spark, data_dir, "snapshot_rows")
    run = JobRun(spark, out_dir, "snapshot_block_edits", data_dir=data_dir)
    checked_blocks = run.table(
        "checked_blocks",
        edits.validate_block_edits(
            read_table(spark, data_dir, "block_edits"), snapshot
        ),
    )
    apply_edits = partial(
        edits.apply_block_edits, snapshot, edits.filter_valid_edits(checked_blocks)
    )
    updated_snapshot, _ = run.tables(
        {NEW_SNAPSHOT: apply_edits, "quarantine": edits.rejected(checked_blocks)}
    )
    return updated_snapshot.select(
        "row_id", "portfolio_id", "row_pos", "symbol", *edits.BLOCK_COLUMNS
    )


def rejected_edits(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Dry-run all pending row and block edits and list those that would be rejected."""
    legs = read_table(spark, data_dir, "trade_legs")
    snapshot = read_table(spark, data_dir, "snapshot_rows")
    rejected_rows = edits.rejected(
        edits.validate_row_edits(read_table(spark, data_dir, "row_edits"), legs)
    )
    rejected_blocks = edits.rejected(
        edits.validate_block_edits(read_table(spark, data_dir, "block_edits"), snapshot)
    )
    return rejected_rows.selectExpr(
        "'row' AS edit_kind", "edit_id AS edit_ref", "reason", "unknown_columns"
    ).union(
        rejected_blocks.selectExpr("'block'", "block_id", "reason", "unknown_columns")
    )
