"""Range partitioning into buckets of roughly equal size, regardless of the values or their skew.

Unlike with ``repartitionByRange``, the boundaries are exposed, so other rows can be assigned to the same buckets.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    from_json,
    get,
    lit,
    sort_array,
    struct,
    when,
)

MAX_BUCKETS = 1 << 16

_SAMPLES_PER_BUCKET = 16


class RangeBuckets(NamedTuple):
    """Range buckets over ``columns``. The ``bounds`` are inclusive lower bounds, as JSON structs of type ``kind``."""

    columns: list[str]
    kind: str
    bounds: list[str]

    def number(self, *values: Column) -> Column:
        """Return the bucket id of a row, or of ``values`` if given. Ids are non-decreasing in sort order, nulls first."""
        if not self.bounds:
            return lit(0)
        key = struct(*(values or self.columns)).cast(self.kind)
        bounds = from_json(lit(f"[{','.join(self.bounds)}]"), f"array<{self.kind}>")
        step_sizes = lit(
            [1 << bit for bit in reversed(range(len(self.bounds).bit_length()))]
        )

        def bisect_step(bucket: Column, step: Column) -> Column:
            return when(get(bounds, bucket + step - 1) <= key, bucket + step).otherwise(
                bucket
            )

        return aggregate(step_sizes, lit(0), bisect_step)


def compute_quantile_buckets(
    df: DataFrame, columns: Sequence[str], rows_per_bucket: int, at_least: int = 1
) -> RangeBuckets:
    """Compute buckets of about ``rows_per_bucket`` rows, or smaller ones if needed to get ``at_least`` buckets.

    The bounds come from a sample proportional to the bucket count. Only the bounds are collected to the driver.
    """
    keys_df = df.select(struct(*columns).alias("key"))
    n_rows, bounds = keys_df.count(), []
    n_buckets = min(max(-(-n_rows // rows_per_bucket), at_least), n_rows, MAX_BUCKETS)
    if n_buckets > 1:
        sample_df = keys_df.sample(
            min(n_buckets * _SAMPLES_PER_BUCKET / n_rows, 1.0), seed=0
        )
        quantiles = f"transform(sequence(1L, {n_buckets - 1}), n -> to_json(get(keys, int(n * size(keys) div {n_buckets}))))"
        sorted_keys_df = sample_df.agg(sort_array(collect_list("key")).alias("keys"))
        bounds = sorted_keys_df.selectExpr(
            f"array_distinct(array_compact({quantiles}))"
        ).first()[0]
    return RangeBuckets(list(columns), keys_df.dtypes[0][1], bounds)
