"""Greedy allocation: assign each bid, in order, the available leg with the nearest premium.

An independent nearest-value join would assign one leg to several positions, so this step of a
close-out is sequential. It is limited to the smallest group that can compete for a leg, and a
group is only collected into a single task after its size has been checked.

Larger groups reach the same result in rounds. ``reservations`` splits a group into independent segments (``stretch``),
whose bids cannot be displaced by outside bids. Each round resolves in parallel all segments that fit in a task or
whose bids all rank the legs identically. A segment that is still too large is resolved recursively, earlier bids
first. Each recursive round reads only the legs reserved for its segment, so only the first scans all available legs.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict, deque
from collections.abc import Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, expr, lit, zeroifnull

from optionbook.operators.keyed import (
    look_up,
    broadcast_if_small,
    with_row_number,
    with_sheet_row_number,
    find_oversized_groups,
    with_running_aggregate,
    sheet_block,
    split_groups,
)
from optionbook.operators.reservations import reserve
from optionbook.session import register_pickle_by_value
from optionbook.sources.storage import checkpoint_df, run_concurrently

register_pickle_by_value(__name__)

MAX_GROUP_ROWS = 500_000
_SHARDS_PER_MERGE = 4


def take_turns(
    prices: Sequence[float | None], premiums: Sequence[float]
) -> list[int | None]:
    """Return the index of the price matched to each leg, or None. Both inputs must be in sheet order.

    Ties go to the earliest leg. A missing price matches only when exactly one leg remains.
    """
    legs_by_premium: dict[float, deque[int]] = defaultdict(deque)
    for leg_idx, premium in enumerate(premiums):
        legs_by_premium[premium].append(leg_idx)
    levels = sorted(legs_by_premium)
    remaining = len(premiums)
    bid_indices: list[int | None] = [None] * remaining
    for bid_idx, price in enumerate(prices):
        if not remaining or (price is None and remaining > 1):
            continue
        level_idx = 0
        if len(levels) > 1:
            low = high = bisect_left(levels, price)
            min_distance = min(
                abs(premium - price) for premium in levels[max(low - 1, 0) : high + 1]
            )
            while low > 0 and abs(levels[low - 1] - price) == min_distance:
                low -= 1
            while high < len(levels) and abs(levels[high] - price) == min_distance:
                high += 1
            level_idx = min(
                range(low, high), key=lambda i: legs_by_premium[levels[i]][0]
            )
        queue = legs_by_premium[levels[level_idx]]
        bid_indices[queue.popleft()] = bid_idx
        remaining -= 1
        if not queue:
            del levels[level_idx]
    return bid_indices


def _allocate_batch(prices: pa.Array, premiums: pa.Array) -> pa.Array:
    return pa.array(
        map(take_turns, prices.to_pylist(), premiums.to_pylist()), pa.list_(pa.int32())
    )


def allocate_legs(
    bids: DataFrame,
    legs: DataFrame,
    keys: Sequence[str],
    group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Return every leg with ``taken_by``: the ``row_pos`` and ``row_id`` of its matched bid, or null.

    ``bids`` has the keys, ``row_pos``, ``row_id`` and ``price``; ``legs`` has the keys, ``row_pos``,
    ``leg_id`` and ``premium``. No task holds much more than ``group_rows`` rows of a group.
    """
    oversized = find_oversized_groups(
        bids.select(*keys).union(legs.select(*keys)), keys, group_rows
    )
    if oversized is None:
        return _explode_allocations(_allocate_per_group(bids, legs, keys), keys)
    regular_bids, skewed_bids = split_groups(bids, oversized, keys)
    regular_legs, skewed_legs = split_groups(legs, oversized, keys)
    ranked = with_sheet_row_number(skewed_legs, "place", [*keys, "premium"], "leg_id")
    inputs = (
        _select_winning_bids(skewed_bids, skewed_legs, keys),
        ranked.select(*keys, "row_pos", "leg_id", "premium", "place"),
    )
    winning_bids, ranked = (
        checkpoint_df(df.withColumn("stretch", lit(0.0))) for df in inputs
    )
    skewed_matches = _resolve_allocations(
        winning_bids, ranked, [*keys, "stretch"], group_rows
    )
    regular_matches = _explode_allocations(
        _allocate_per_group(regular_bids, regular_legs, keys), keys
    )
    return regular_matches.unionByName(
        ranked.join(skewed_matches, "leg_id", "left").select(regular_matches.columns)
    )


def _allocate_per_group(
    bids: DataFrame, legs: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per group, with a ``legs`` array holding each leg and its ``taken_by``."""
    combined = bids.selectExpr(
        *keys, "struct(struct(row_pos, row_id) AS turn, price) AS bid"
    ).unionByName(
        legs.selectExpr(*keys, "struct(row_pos, leg_id, premium) AS leg"),
        allowMissingColumns=True,
    )
    bid_indices = arrow_udf(_allocate_batch, "array<int>")("bids.price", "legs.premium")
    return (
        combined.groupBy(*keys)
        .agg(
            expr("sort_array(collect_list(bid)) AS bids"),
            expr("sort_array(collect_list(leg)) AS legs"),
        )
        .withColumn("takers", bid_indices)
        .selectExpr(
            *keys,
            "zip_with(legs, takers, (leg, t) -> struct(leg, get(bids, t).turn AS taken_by)) AS legs",
        )
    )


def _explode_allocations(
    groups: DataFrame, keys: Sequence[str], legs: str = "legs"
) -> DataFrame:
    return groups.selectExpr(*keys, f"inline({legs})").select(
        *keys, "leg.*", "taken_by"
    )


def _select_winning_bids(
    bids: DataFrame, legs: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the bids that get a leg, with their ``turn``. An unpriced bid gets the last leg, so any fill price works."""
    is_priced = col("price").isNotNull().cast("int")
    counted = with_running_aggregate(
        bids,
        "priced_so_far",
        F.sum,
        is_priced,
        keys,
        ["row_pos", "row_id"],
        [sheet_block()],
    )
    grouped = bids.unionByName(legs, allowMissingColumns=True).groupBy(*keys)
    group_stats = grouped.agg(
        count("leg_id").alias("last_turn"),
        zeroifnull(F.min("price")).alias("any_price"),
    )
    return (
        look_up(counted, group_stats, keys, "inner")
        .selectExpr("*", "priced_so_far + int(price IS NULL) AS turn")
        .filter("IF(price IS NULL, turn = last_turn, turn <= last_turn)")
        .groupBy(*keys, "turn")
        .agg(
            expr(
                "min(struct(row_pos, row_id, coalesce(price, any_price) AS price)) AS bid"
            )
        )
        .select(*keys, "turn", "bid.*")
    )


def _resolve_allocations(
    bids: DataFrame, legs: DataFrame, keys: Sequence[str], group_rows: int
) -> DataFrame:
    """Return the ``leg_id`` and ``taken_by`` of every leg allocated to these bids."""
    bids, legs = reserve(bids, legs, keys)
    strategies = {"in_a_task": _allocate_in_tasks, "by_rank": _allocate_by_rank}
    strategies["in_shards"] = partial(_allocate_in_shards, group_rows=group_rows)
    strategies["in_halves"] = partial(_allocate_in_halves, group_rows=group_rows)
    strategy_sql = f"""CASE WHEN count(*) <= {group_rows} THEN 'in_a_task'
        WHEN min(price) = max(price) OR min(premium) = max(premium) THEN 'by_rank'
        WHEN count(turn) * {_SHARDS_PER_MERGE + 1} <= {group_rows} THEN 'in_shards' ELSE 'in_halves' END AS method"""
    segments = broadcast_if_small(
        bids.unionByName(legs, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(expr(strategy_sql))
    )

    def run_strategy(name: str) -> DataFrame:
        selected_segments = segments.filter(col("method") == name)
        selected_bids, selected_legs = (
            look_up(df, selected_segments, keys, "left_semi") for df in (bids, legs)
        )
        return checkpoint_df(
            strategies[name](selected_bids, selected_legs, keys).select(
                "leg_id", "taken_by"
            )
        )

    required = [name for (name,) in segments.select("method").distinct().collect()] or [
        "in_a_task"
    ]
    return reduce(
        DataFrame.union,
        run_concurrently(
            bids.sparkSession, *(partial(run_strategy, name) for name in required)
        ),
    )


def _allocate_in_tasks(
    bids: DataFrame, legs: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return _explode_allocations(_allocate_per_group(bids, legs, keys), keys).filter(
        "taken_by IS NOT NULL"
    )


def _allocate_by_rank(
    bids: DataFrame, legs: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Allocate groups whose bids all rank the legs identically: the n-th bid gets the n-th best leg."""
    distances = look_up(
        legs, bids.groupBy(*keys).agg(F.max("price").alias("price")), keys
    )
    distances = checkpoint_df(
        distances.selectExpr(*keys, "abs(premium - price) AS gap", "row_pos", "leg_id")
    )
    ranked_legs = with_row_number(distances, "rank", keys, ["gap", "row_pos", "leg_id"])
    ranked_bids = with_sheet_row_number(bids, "rank", keys, "row_id")
    return ranked_legs.join(
        ranked_bids.selectExpr(*keys, "rank", "struct(row_pos, row_id) AS taken_by"),
        [*keys, "rank"],
    )


def _allocate_in_halves(
    bids: DataFrame, legs: DataFrame, keys: Sequence[str], group_rows: int
) -> DataFrame:
    """Allocate each group's earlier bids, which reserve fewer legs and so split into more segments, then the rest."""
    midpoints = bids.groupBy(*keys).agg(
        expr("least(percentile_approx(turn, 0.5, 100), max(turn) - 1) AS middle")
    )
    with_midpoint = look_up(bids, broadcast_if_small(midpoints), keys)
    allocated = _resolve_allocations(
        with_midpoint.filter("turn <= middle").drop("middle"), legs, keys, group_rows
    )
    remaining = checkpoint_df(legs.join(allocated, "leg_id", "left_anti"))
    return allocated.union(
        _resolve_allocations(
            with_midpoint.filter("turn > middle").drop("middle"),
            remaining,
            keys,
            group_rows,
        )
    )


def _allocate_in_shards(
    bids: DataFrame, legs: DataFrame, keys: Sequence[str], group_rows: int
) -> DataFrame:
    """Allocate groups in which a few bids have reserved many legs, as happens with outlier prices."""
    shard_counts = legs.groupBy(*keys).agg(
        expr(f"ceil(count(*) / {group_rows}) AS shards")
    )
    bids, legs = (checkpoint_df(look_up(df, shard_counts, keys)) for df in (bids, legs))
    return _allocate_in_tasks(
        bids,
        _prune_candidate_legs(bids, legs, keys, bids.agg(F.max("shards")).first()[0]),
        keys,
    )


def _prune_candidate_legs(
    bids: DataFrame, legs: DataFrame, keys: Sequence[str], max_shards: int
) -> DataFrame:
    """Prune each group's legs to a single shard that still contains every leg these bids will be allocated.

    A leg left unallocated within a subset of the group is also unallocated in the full group. Each
    shard is therefore allocated independently, and only its allocated legs pass to the merged shard.
    Two unallocated legs are also kept so that the "only one leg remains" rule never triggers incorrectly.
    """
    candidates_sql = "filter(legs, l -> l.taken_by IS NOT NULL) || slice(filter(legs, l -> l.taken_by IS NULL), 1, 2)"
    merged_shard_count = expr(f"ceil(shards / {_SHARDS_PER_MERGE})")
    while max_shards > 1:
        allocations = _allocate_per_group(
            bids.selectExpr("*", "explode(sequence(0, shards - 1)) AS shard"),
            legs.selectExpr("*", "pmod(xxhash64(leg_id), shards) AS shard"),
            [*keys, "shards", "shard"],
        )
        legs = _explode_allocations(
            allocations, [*keys, "shards"], candidates_sql
        ).withColumn("shards", merged_shard_count)
        bids = bids.withColumn("shards", merged_shard_count)
        max_shards = -(-max_shards // _SHARDS_PER_MERGE)
    return legs
