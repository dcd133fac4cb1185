"""Per-key DataFrame operations that stay parallel under heavy key skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    octet_length,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from optionbook.operators.buckets import compute_quantile_buckets
from optionbook.sources.storage import checkpoint_df

Aggregate = Callable[[Column | str], Column]
Order = Sequence[Column | str]

BROADCAST_BYTES = 128 << 20
SHEET_BLOCK_ROWS = 65_536
BUCKET_ROWS = 500_000
SIEVE_BITS = 1 << 28

_VARIABLE_SIZE_TYPES = StringType | BinaryType | ArrayType | MapType | StructType
COMBINERS: dict[Aggregate, Callable[[Column, Column], Column]] = {
    F.sum: lambda acc, value: coalesce(acc + value, acc, value),
    F.max: greatest,
    F.min: least,
}


def _select_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: Order, selector: Callable[..., Column]
) -> DataFrame:
    payload = struct(*(name for name in rows.columns if name not in keys))
    return (
        rows.groupBy(*keys)
        .agg(selector(payload, struct(*order)).alias("_row"))
        .select(*keys, "_row.*")
    )


def get_latest_per_key(rows: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Return the last row per key in the given order, using partial aggregation before the shuffle."""
    return _select_row_per_key(rows, keys, order, max_by)


def earliest(rows: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Return the first row per key in the given order."""
    return _select_row_per_key(rows, keys, order, min_by)


def bitmap_word_index(number: str) -> Column:
    """Return the index of the 64-bit bitmap ``word`` that holds a number. See ``bitmap_bit_mask``."""
    return expr(f"shiftright({number}, 6) AS word")


def bitmap_bit_mask(number: str, condition: str) -> Column:
    """Return a number's bit mask within its word, or 0 where the SQL condition is not met.

    Aggregating a word's masks with ``bit_or`` and counting the set bits gives an exact distinct count.
    For consecutive numbers, this shuffles one row where ``distinct`` would shuffle 64.
    """
    return expr(f"IF({condition}, shiftleft(1L, int({number} & 63)), 0)")


def look_up(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    null_keys_match: bool = False,
) -> DataFrame:
    """Join rows to a lookup table with one row per key, allowing Spark to split skewed partitions.

    Adaptive query execution skips skew join optimisation if an adjacent aggregation shares the join's
    partitioning. Adding a hash of the keys to the join keys gives the join its own partitioning. The
    lookup table is still broadcast when small enough.
    """
    if null_keys_match:
        key = struct(*keys).alias("_key")
        return look_up(
            rows.select("*", key), table.select("*", key).drop(*keys), ["_key"], how
        ).drop("_key")
    key_hash = xxhash64(*keys).alias("_key_hash")
    return (
        rows.select("*", key_hash)
        .join(table.select("*", key_hash), ["_key_hash", *keys], how)
        .drop("_key_hash")
    )


def _estimate_value_size(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StructType):
        variable_fields = (
            field for field in kind if isinstance(field.dataType, _VARIABLE_SIZE_TYPES)
        )
        fixed_bytes = lit(16 * len(kind)).cast("bigint")
        return sum(
            (
                _estimate_value_size(value[field.name], field.dataType)
                for field in variable_fields
            ),
            fixed_bytes,
        )
    if isinstance(kind, ArrayType | MapType):
        return zeroifnull(octet_length(value.cast("string")) + 16 * F.size(value))
    return zeroifnull(octet_length(value))


def materialize_with_size(table: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a table and return it with its estimated in-memory size in bytes."""
    metrics = Observation()
    materialized = checkpoint_df(
        table.observe(
            metrics,
            F.sum(_estimate_value_size(struct(table["*"]), table.schema)).alias(
                "bytes"
            ),
        )
    )
    return materialized, metrics.get["bytes"] or 0


def broadcast_if_small(
    table: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Materialize a table and add a broadcast hint if its size is within ``broadcast_bytes``.

    Spark cannot tell at planning time that an aggregate of a huge table is small, so it starts shuffling
    the other side of the join. Measuring the size first avoids that shuffle. A table over the limit
    is returned without a hint.
    """
    materialized, size_bytes = materialize_with_size(table)
    return broadcast(materialized) if size_bytes <= broadcast_bytes else materialized


def split_by_bloom_filter(
    rows: DataFrame, table: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows, without shuffling them, into those whose key may be in the table and those whose key is not.

    The keys are hashed into a bitmap of ``SIEVE_BITS`` bits, which can be broadcast regardless of table size.
    """
    bit_index = f"pmod(xxhash64(`{key}`), {SIEVE_BITS})"
    word = bitmap_word_index(bit_index).alias("_word")
    mask = bitmap_bit_mask(bit_index, "true")
    bitmap = table.groupBy(word).agg(bit_or(mask).alias("_bits"))
    joined = rows.select("*", word).join(broadcast(bitmap), "_word", "left")
    is_set = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return joined.filter(is_set).drop("_word", "_bits"), joined.filter(~is_set).drop(
        "_word", "_bits"
    )


def find_oversized_groups(
    rows: DataFrame, keys: Sequence[str], limit: int, size: Column | None = None
) -> DataFrame | None:
    """Return the keys of groups whose size (row count by default) exceeds the limit, or None if there are none."""
    sizes = rows.groupBy(*keys).agg(
        (count("*") if size is None else size).alias("_size")
    )
    oversized = sizes.filter(f"_size > {limit}").drop("_size")
    return None if oversized.isEmpty() else broadcast_if_small(oversized)


def split_groups(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into ``(unmatched, matched)`` by whether their keys appear in ``groups``."""
    return rows.join(groups, list(keys), "left_anti"), rows.join(
        groups, list(keys), "left_semi"
    )


def with_running_aggregate(
    rows: DataFrame,
    output_col: str,
    aggregate: Aggregate,
    value: Column,
    keys: Sequence[str],
    order: Order,
    blocks: Order,
    including_own: bool = True,
) -> DataFrame:
    """Add a running sum, maximum or minimum per key without sorting all of a key's rows in one task.

    ``blocks``, listed from coarse to fine, partition each key's rows and must be non-decreasing in ``order``.
    Each block is scanned independently and combined with the aggregate of all preceding blocks, which is
    computed recursively over the coarser blocks. Without blocks this is a plain window aggregate.
    """
    partition_keys = [
        *keys,
        *(f"_block_{len(blocks)}_{level}" for level in range(len(blocks))),
    ]
    frame_end = Window.currentRow if including_own else -1
    window = (
        Window.partitionBy(partition_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    if not blocks:
        return rows.withColumn(output_col, aggregate(value).over(window))
    levels = partition_keys[len(keys) :]
    prefix_col = f"_before_{len(blocks)}"
    rows = rows.withColumns(
        {level: col(b) if isinstance(b, str) else b for level, b in zip(levels, blocks)}
    )
    totals = rows.groupBy(partition_keys).agg(aggregate(value).alias(prefix_col))
    prefixes = with_running_aggregate(
        totals,
        prefix_col,
        aggregate,
        col(prefix_col),
        keys,
        levels,
        levels[:-1],
        including_own=False,
    )
    return (
        look_up(
            rows,
            prefixes.filter(f"{prefix_col} IS NOT NULL"),
            partition_keys,
            null_keys_match=True,
        )
        .withColumn(
            output_col,
            COMBINERS[aggregate](col(prefix_col), aggregate(value).over(window)),
        )
        .drop(*levels, prefix_col)
    )


def sheet_block(position_col: str = "row_pos") -> Column:
    """Return a row's block index for ``with_running_aggregate``. Positions are unique per portfolio, bounding block size."""
    return expr(f"{position_col} div {SHEET_BLOCK_ROWS}")


def with_sheet_row_number(
    rows: DataFrame, output_col: str, keys: Sequence[str], row_key: str
) -> DataFrame:
    """Add a 1-based row number per key, ordered by ``row_pos``. Null keys form their own group."""
    return with_running_aggregate(
        rows, output_col, F.sum, lit(1), keys, ["row_pos", row_key], [sheet_block()]
    )


def with_row_number(
    rows: DataFrame, output_col: str, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add a 1-based row number per key in the given order, using quantile buckets. Scans the input several times."""
    bucket = compute_quantile_buckets(rows, [*keys, *order], BUCKET_ROWS).number()
    return with_running_aggregate(
        rows, output_col, F.sum, lit(1), keys, order, [bucket]
    )


def join_as_of(
    rows: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    on: str,
    value_col: str,
    aggregate: Aggregate,
) -> DataFrame:
    """Add to each row the maximum or minimum ``value_col`` among its key's facts with ``on`` at or before its own.

    To avoid a range join, both inputs are reduced to distinct ``on`` values per key, and a running
    aggregate along that timeline propagates the facts to the rows. Long timelines are split into quantile buckets.
    """
    timeline = checkpoint_df(
        facts.select(*keys, on, value_col)
        .unionByName(rows.select(*keys, on), allowMissingColumns=True)
        .groupBy(*keys, on)
        .agg(aggregate(value_col).alias(value_col))
    )
    bucket = compute_quantile_buckets(timeline, [*keys, on], BUCKET_ROWS).number()
    return look_up(
        rows,
        with_running_aggregate(
            timeline, value_col, aggregate, col(value_col), keys, [on], [bucket]
        ),
        [*keys, on],
    )
