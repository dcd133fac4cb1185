"""Shared DataFrame helpers for the corpus operators. None of them runs Python on executors."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_or,
    broadcast,
    col,
    expr,
    lit,
    octet_length,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from optionbook.session import session_setting
from optionbook.sources.storage import get_scratch_dir

BROADCAST_BYTES = 16 << 20

# Bloom filter size in 64-bit words, and the key count at which its false positive rate reaches 40%.
FILTER_WORDS = 1 << 20
FILTER_KEYS = 32 * FILTER_WORDS

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_arrow_batches(spark: SparkSession) -> None:
    """Cap the Arrow batch size, unless already set, so long texts fit in memory alongside the executor heap."""
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, 8 << 20)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which Spark deletes shuffle files when a query ends, not at a later garbage collection."""
    return session_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def ensure_parallelism(frame: DataFrame) -> DataFrame:
    """Repartition if there are fewer non-empty partitions than cores. The check reads no columns."""
    n_cores = frame.sparkSession.sparkContext.defaultParallelism
    return (
        frame.repartition(n_cores)
        if frame.select(spark_partition_id()).distinct().count() < n_cores
        else frame
    )


def _new_temp_path(spark: SparkSession) -> str:
    return f"{get_scratch_dir(spark)}/corpus-{uuid.uuid4().hex}"


def _written(frame: DataFrame, path: str) -> DataFrame:
    use_small_arrow_batches(frame.sparkSession)
    frame.write.options(compression="zstd", **{"parquet.block.size": 16 << 20}).parquet(
        path
    )
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def stored(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared scratch directory, where it survives executor loss.

    Unlike a checkpoint, the output is columnar, so later reads benefit from column pruning.
    """
    return _written(frame, _new_temp_path(frame.sparkSession))


@contextmanager
def stored_briefly(frame: DataFrame) -> Iterator[DataFrame]:
    """Materialize a large DataFrame in its own temporary directory, and delete the directory on exit."""
    spark = frame.sparkSession
    path = _new_temp_path(frame.sparkSession)
    table = _written(frame, path)
    try:
        yield table
    finally:
        temp_dir = spark._jvm.org.apache.hadoop.fs.Path(path)
        temp_dir.getFileSystem(spark._jsc.hadoopConfiguration()).delete(temp_dir, True)


def materialize_with_metric(frame: DataFrame, metric: Column) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and compute an aggregate metric in the same pass. The metric is 0 for empty input."""
    observation = Observation()
    table = stored(frame.observe(observation, metric.alias("figure")))
    return table, observation.get["figure"] or 0


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in kind),
            lit(8).cast("long"),
        )
    if isinstance(kind, ArrayType):
        return aggregate(
            value,
            lit(16).cast("long"),
            lambda acc, x: acc + _estimate_bytes(x, kind.elementType),
        )
    return (
        zeroifnull(octet_length(value)) + 8
        if isinstance(kind, StringType | BinaryType)
        else lit(8)
    )


def _materialize_with_size(frame: DataFrame) -> tuple[DataFrame, int]:
    return materialize_with_metric(
        frame, F.sum(_estimate_bytes(struct(*frame.columns), frame.schema))
    )


def materialize_lookup(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame and add a broadcast hint if it is small enough. Otherwise joins shuffle as usual."""
    table, size_bytes = _materialize_with_size(frame)
    return broadcast(table) if size_bytes <= BROADCAST_BYTES else table


def split_by_bloom_filter(
    rows: DataFrame, table: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into those whose key may be in ``table`` and those whose key is not.

    The table's keys are aggregated into a Bloom filter, each setting two bits of one word. The filter has at
    most ``FILTER_WORDS`` rows regardless of table size, so it can always be broadcast.
    """
    hash_sql = f"xxhash64({key})"
    word_index = expr(f"pmod(shiftright({hash_sql}, 12), {FILTER_WORDS}) AS _word")
    mask = expr(
        f"shiftleft(1L, int({hash_sql} & 63)) | shiftleft(1L, int(shiftright({hash_sql}, 6) & 63))"
    )
    bloom_filter = table.groupBy(word_index).agg(bit_or(mask).alias("_bits"))
    joined = rows.select("*", word_index).join(broadcast(bloom_filter), "_word", "left")
    may_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return joined.filter(may_match).drop("_word", "_bits"), joined.filter(
        ~may_match
    ).drop("_word", "_bits")


def join_with_lookup(
    rows: DataFrame, lookup: DataFrame, key: str, how: str
) -> DataFrame:
    """Join large rows, such as texts, to a narrow lookup table while shuffling as few of them as possible.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. The lookup is materialized and its size estimated.
    A small lookup is broadcast. For a larger one, only the rows that pass its Bloom filter are shuffled.
    If it has so many keys that most rows would pass, all rows are shuffled. Every strategy gives the same result.
    """
    table, size_bytes = _materialize_with_size(lookup)
    if size_bytes <= BROADCAST_BYTES:
        return rows.join(broadcast(table), key, how)
    if table.count() > FILTER_KEYS:
        return rows.join(table, key, how)
    candidates, unmatched = split_by_bloom_filter(rows, table, key)
    joined = candidates.join(table, key, how)
    return (
        joined
        if how in ("inner", "left_semi")
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def uniform(*seeds: Column | str) -> Column:
    """Return a hash-based pseudorandom number strictly between 0 and 1, deterministic across runs and retries."""
    return (shiftrightunsigned(xxhash64(*seeds), 12) + 0.5) / float(1 << 52)


def with_prefix_sum(
    rows: DataFrame, output_col: str, value: Column, order: Sequence[Column | str]
) -> DataFrame:
    """Add the exclusive prefix sum of ``value``, without sorting the table in a single task.

    The rows are range-partitioned and materialized, which fixes the sampled partition bounds. Each partition is
    then summed independently. Only the per-partition totals are gathered in a single task.
    """
    partitioned = rows.repartitionByRange(*order).withColumn(
        "_range", spark_partition_id()
    )
    partitioned, max_partition_id = materialize_with_metric(
        partitioned, F.max("_range")
    )
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = partitioned.groupBy("_range").agg(
        F.sum(F.sum(value)).over(preceding.orderBy("_range")).alias("_carried")
    )
    local_sum = F.sum(value).over(preceding.partitionBy("_range").orderBy(*order))
    return (
        partitioned.repartitionById(max_partition_id + 1, "_range")
        .withColumn(output_col, zeroifnull(local_sum))
        .join(broadcast(offsets), "_range")
        .withColumn(output_col, col(output_col) + zeroifnull("_carried"))
        .drop("_range", "_carried")
    )
