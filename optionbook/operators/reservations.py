"""Partition a large greedy matching of bids to legs into independent price ranges.

Legs with the same premium form a price level. A bid matches its nearest level, and overflows only if earlier bids
have exhausted it. The direction depends on those bids, so it reserves a leg in both directions: first assuming all
excess bids overflow upwards until they find a free leg, and then assuming they all overflow downwards. Both
overflows are computed from running sums, and they bound how far any bid can actually move.

Unreserved legs stay free and are pruned from the matching. Where neither overflow crosses between adjacent levels,
no bid on one side can displace a bid on the other, so the two sides can be matched in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from optionbook.operators.keyed import look_up, broadcast_if_small
from optionbook.operators.price_axis import (
    RangeAggregate,
    bucket_by_price,
    with_range_aggregates,
)
from optionbook.sources.storage import (
    checkpoint_df,
    checkpoint_to_parquet,
    run_concurrently,
)

# A bid equidistant from two levels counts towards both.
_NEAREST_LEVELS_SQL = """CASE WHEN legs > 0 THEN array(price)
    WHEN above IS NULL OR price - below < above - price THEN array(below)
    WHEN below IS NULL OR price - below > above - price THEN array(above) ELSE array(below, above) END"""

# Distance beyond which floating-point subtraction may not distinguish a level from the one below it.
_PRECISION_LIMIT_SQL = f"least((price - below) * {2.0**51}D, 1e307)"


def _levels(price_axis: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each level's ``demand``, whether it ``is_shared`` with the level below, and ``is_blurred``.

    ``is_blurred`` flags groups where rounding can tie two levels on one side of a bid, so it may skip the nearer.
    """
    candidates = price_axis.filter("bids > 0").selectExpr(
        *keys, "bids", "posexplode(nearest) AS (choice, price)"
    )
    demand = candidates.groupBy(*keys, "price").agg(
        F.sum("bids").alias("demand"), expr("max(choice) > 0 AS is_shared")
    )
    loses_precision = f"""(min(IF(bids > 0, price, NULL)) <= max(price - {_PRECISION_LIMIT_SQL}) FILTER (WHERE legs > 0)
        OR max(IF(bids > 0, price, NULL)) >= min(below + {_PRECISION_LIMIT_SQL}) FILTER (WHERE legs > 0)) IS TRUE"""
    levels = (
        price_axis.filter("legs > 0")
        .join(demand, [*keys, "price"], "left")
        .fillna({"demand": 0, "is_shared": False})
    )
    return look_up(
        levels,
        price_axis.groupBy(*keys).agg(expr(loses_precision).alias("is_blurred")),
        keys,
    )


def reserve(
    bids: DataFrame, legs: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return all bids and the legs they reserve, with ``stretch`` set to the lowest premium in their price range.

    ``stretch`` is one of the keys, so ranges can be split again. Every bid must have a ``price`` and be guaranteed
    a leg. Legs with the same ``premium`` must have consecutive ``place`` values, in allocation order.
    """
    points = (
        legs.selectExpr(*keys, "premium AS price", "place")
        .unionByName(bids.select(*keys, "price"), allowMissingColumns=True)
        .groupBy(*keys, "price")
        .agg(
            count("place").alias("legs"),
            F.min("place").alias("first"),
            expr("count_if(place IS NULL) AS bids"),
        )
    )
    premium = "IF(legs > 0, price, NULL)"
    neighbours = {
        "below": RangeAggregate("below", F.max, premium),
        "above": RangeAggregate("above", F.min, premium),
    }
    price_axis = checkpoint_df(
        with_range_aggregates(bucket_by_price(points, keys), keys, **neighbours)
    )
    price_axis = price_axis.withColumn("nearest", expr(_NEAREST_LEVELS_SQL))

    levels = with_range_aggregates(
        checkpoint_df(_levels(price_axis, keys)),
        keys,
        before=RangeAggregate("below", F.sum, "demand - legs"),
    )
    levels = levels.fillna(0, "before").withColumn(
        "after", expr("before + demand - legs")
    )
    levels = with_range_aggregates(
        levels,
        keys,
        dip=RangeAggregate("below", F.min, "before"),
        peak=RangeAggregate("above", F.max, "after"),
    )
    levels = levels.selectExpr(
        "*",
        "greatest(before - dip, 0) AS rising",
        "greatest(peak - after, 0) AS falling",
    )
    is_range_start = (
        "NOT is_blurred AND NOT is_shared AND rising = 0 AND falling + demand <= legs"
    )
    levels = levels.withColumn(
        "opens", expr(f"IF(below IS NULL OR {is_range_start}, price, NULL)")
    )
    levels = with_range_aggregates(
        levels, keys, opened=RangeAggregate("below", F.max, "opens")
    ).selectExpr(
        *keys,
        "price AS premium",
        "coalesce(opens, opened) AS new_stretch",
        "first + IF(is_blurred, legs, demand + rising + falling) AS first_unreserved",
    )

    levels = broadcast_if_small(levels)
    nearest_levels = (
        price_axis.filter("bids > 0")
        .selectExpr(*keys, "price", "nearest[0] AS premium")
        .join(levels, [*keys, "premium"])
    )
    assigned_bids = look_up(bids, nearest_levels, [*keys, "price"], "inner")
    reserved_legs = look_up(legs, levels, [*keys, "premium"], "inner").filter(
        "place < first_unreserved"
    )
    # Write to Parquet: a regular checkpoint keeps its size estimate, which each join in later iterations multiplies.
    return run_concurrently(
        bids.sparkSession,
        lambda: checkpoint_to_parquet(
            assigned_bids.withColumn("stretch", col("new_stretch")).select(bids.columns)
        ),
        lambda: checkpoint_to_parquet(
            reserved_legs.withColumn("stretch", col("new_stretch")).select(legs.columns)
        ),
    )
