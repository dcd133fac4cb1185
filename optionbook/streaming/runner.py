"""Helpers for running streaming queries that write to persisted tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from optionbook.operators.updates import Transform
from optionbook.sources.partitioned import PartitionedTable
from optionbook.sources.storage import JobRun, checkpoint_df


def start(
    stream: DataFrame,
    run: JobRun,
    on_batch: Callable[[DataFrame, int], None],
    poll_seconds: int | None,
) -> StreamingQuery:
    """Start a query that calls ``on_batch`` for each micro-batch, resuming from the run's checkpoint."""
    writer = stream.writeStream.foreachBatch(on_batch)
    trigger = (
        {"processingTime": f"{poll_seconds} seconds"}
        if poll_seconds
        else {"availableNow": True}
    )
    return (
        writer.trigger(**trigger)
        .option("checkpointLocation", run.path("progress"))
        .start()
    )


def upsert_stream(
    stream: DataFrame,
    run: JobRun,
    table_name: str,
    reduce_by_key: Transform,
    partition_by: Column,
    poll_seconds: int | None,
    derive: Transform | None = None,
) -> DataFrame:
    """Upsert each micro-batch into the run's ``table_name`` table, keeping one row per key, and return the table.

    ``reduce_by_key`` reduces any mix of existing and new rows to one per key. ``partition_by`` must depend only on
    the key; each batch overwrites only the partitions containing its keys. If given, ``derive`` first converts
    each batch to the table's rows, for transformations that streaming DataFrames do not support.
    """
    table = PartitionedTable(run.spark, run.path(table_name), partition_by)

    def upsert_batch(batch: DataFrame, _batch_id: int = 0) -> None:
        changes = reduce_by_key(derive(batch) if derive else batch)
        if table.exists:
            changes = checkpoint_df(changes)
            table.rewrite(
                table.parts_of(changes),
                lambda existing: table.gathered(
                    reduce_by_key(existing.unionByName(changes))
                ),
            )
        else:
            table.create(changes)

    start(stream, run, upsert_batch, poll_seconds).awaitTermination()
    if not table.exists:
        upsert_batch(run.spark.createDataFrame([], stream.schema))
    return table.read()
