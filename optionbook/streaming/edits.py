"""Streaming job that applies cell edits to a persisted ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from optionbook.operators.edits import (
    EDIT_VERSION_TYPE,
    EDITABLE_COLUMNS,
    filter_valid_edits,
    validate_row_edits,
    rejected,
    build_row_edit_patch,
)
from optionbook.operators.updates import with_version_columns
from optionbook.sources.partitioned import BY_LEG, RangePartitionedTable
from optionbook.sources.schemas import TABLE_SCHEMAS, to_ddl
from optionbook.sources.storage import JobRun, run_concurrently
from optionbook.sources.tables import DataDir, read_for_update, stream_table
from optionbook.streaming.runner import start


def ledger_edit_stream(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Merge incoming edits into a persisted copy of the ledger, and return the edited legs.

    Each cell in ``ledger`` is versioned by its last write time, so a late edit updates only cells that
    have no newer write. Each batch reads and overwrites only the partitions containing its legs.
    ``journal`` records every edit with its validation result; ``quarantine`` holds the rejected edits.
    """

    def load_initial_ledger() -> DataFrame:
        return with_version_columns(
            read_for_update(spark, data_dir, "trade_legs"),
            list(EDITABLE_COLUMNS),
            EDIT_VERSION_TYPE,
        )

    run = JobRun(spark, out_dir, "ledger_edit_stream", data_dir=data_dir)
    ledger = RangePartitionedTable.open_or_store(
        spark, run.path("ledger"), load_initial_ledger, BY_LEG
    )

    def validate_batch(batch: DataFrame) -> DataFrame:
        return validate_row_edits(batch, ledger.read(ledger.parts_of(batch)))

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        validated_edits = run.table(
            f"journal/batch={batch_id}", lambda: validate_batch(batch)
        )
        edits_to_apply = filter_valid_edits(validated_edits).filter("size(cells) > 0")
        run_concurrently(
            spark,
            lambda: ledger.update_cells(
                ledger.parts_of(edits_to_apply),
                build_row_edit_patch(edits_to_apply),
                "leg_id",
            ),
            lambda: run.table(
                f"quarantine/batch={batch_id}", rejected(validated_edits)
            ),
        )

    run.create("journal")
    start(
        stream_table(spark, data_dir, "row_edits"), run, merge_batch, poll_seconds
    ).awaitTermination()
    journal = spark.read.schema(
        to_ddl({**TABLE_SCHEMAS["row_edits"], "reason": "string"})
    ).parquet(run.path("journal"))
    edit_stats = (
        filter_valid_edits(journal)
        .filter("size(cells) > 0")
        .groupBy("leg_id")
        .agg(
            count_distinct("edit_id").alias("edits_applied"),
            F.max("submitted_at").alias("last_edited_at"),
        )
    )
    return ledger.read().select("leg_id", *EDITABLE_COLUMNS).join(edit_stats, "leg_id")
