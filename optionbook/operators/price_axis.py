"""Parallel range aggregates over a contract's premiums and book prices, treated as points on one price axis.

The axis is partitioned into quantile buckets. Each task scans one bucket and needs only one aggregate from
each side, such as the nearest premium outside its bounds. A contract with any number of distinct prices is
therefore distributed across tasks, and only one row per bucket is shuffled to a single partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, col, desc, expr

from optionbook.operators.buckets import compute_quantile_buckets
from optionbook.operators.keyed import COMBINERS, Aggregate
from optionbook.sources.storage import checkpoint_df

BUCKET_POINTS = 250_000


class RangeAggregate(NamedTuple):
    """The sum, maximum or minimum of an SQL ``value`` over all points on one ``side``, ``below`` or ``above``."""

    side: str
    aggregate: Aggregate
    value: str

    def along(self, value: Column, keys: Sequence[str], order: str) -> Column:
        direction = asc if self.side == "below" else desc
        window = (
            Window.partitionBy(*keys)
            .orderBy(direction(order))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return self.aggregate(value).over(window)


def bucket_by_price(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Checkpoint the points (one per key and ``price``) and add a ``bucket`` column unless they fit in one bucket."""
    points = checkpoint_df(points)
    buckets = compute_quantile_buckets(points, [*keys, "price"], BUCKET_POINTS)
    return points.withColumn("bucket", buckets.number()) if buckets.bounds else points


def with_range_aggregates(
    points: DataFrame, keys: Sequence[str], **wanted: RangeAggregate
) -> DataFrame:
    """Add per-key range aggregates to the output of ``bucket_by_price``. An empty range yields null."""
    if "bucket" not in points.columns:
        return points.withColumns(
            {
                name: agg.along(expr(agg.value), keys, "price")
                for name, agg in wanted.items()
            }
        )
    bucket_keys = [*keys, "bucket"]
    totals = points.groupBy(bucket_keys).agg(
        *(agg.aggregate(expr(agg.value)).alias(name) for name, agg in wanted.items())
    )
    running_totals = totals.withColumns(
        {name: agg.along(col(name), keys, "bucket") for name, agg in wanted.items()}
    )
    combined_columns = {
        name: COMBINERS[agg.aggregate](
            col(name), agg.along(expr(agg.value), bucket_keys, "price")
        )
        for name, agg in wanted.items()
    }
    return checkpoint_df(
        points.join(running_totals, bucket_keys).withColumns(combined_columns)
    )
