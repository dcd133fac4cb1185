"""Build a suffix array over many symbol sequences by prefix doubling, and use it to find repeated substrings.

The input has one row per symbol: its ``position``, the ``symbol``, and the ``first`` and ``last``
position of its sequence. Positions are consecutive within a sequence and define the order of occurrence.

A suffix's ``rank`` is the number of suffixes that sort before it. Equal suffixes share a rank.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lead, lit, when

from optionbook.llm.arrays import Batches
from optionbook.llm.frames import stored, materialize_with_metric, with_prefix_sum
from optionbook.operators.keyed import look_up, with_running_aggregate
from optionbook.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Maximum number of distinct suffixes with a common prefix that one task ranks or scans.
BLOCK_RANKS = 1 << 20


class SuffixArray(NamedTuple):
    """The ``rank`` of all ``suffixes``, plus the ranks of the ``prefixes`` extended at each step, keyed by width."""

    suffixes: DataFrame
    prefixes: dict[int, DataFrame]


def _rank_by_first_symbol(symbols: DataFrame) -> DataFrame:
    """Rank suffixes by first symbol. Single-symbol suffixes are ranked separately, so their rank is already final."""
    flagged = symbols.withColumn("goes_on", col("position") < col("last"))
    sort_keys = ["symbol", "goes_on"]
    ranks = with_prefix_sum(
        flagged.groupBy(*sort_keys).count(), "rank", col("count"), sort_keys
    )
    return flagged.join(ranks, sort_keys).select("position", "first", "last", "rank")


def build_suffix_array(symbols: DataFrame) -> SuffixArray:
    """Rank all suffixes by prefix doubling, in O(log n) iterations for a maximum sequence length of n.

    Given ranks by the first ``width`` symbols, pairing each suffix's rank with the rank ``width``
    positions ahead orders it by twice as many symbols. Only distinct rank pairs are sorted, and a
    sequence is excluded from later iterations once the width reaches its length.
    """
    n_symbols = symbols.count()
    blocks = [
        expr(f"next div {BLOCK_RANKS**power}")
        for power in (2, 1)
        if n_symbols > BLOCK_RANKS**power
    ]
    length = col("last") - col("first") + 1
    sequence_window = Window.partitionBy("first").orderBy("position")
    ranked = _rank_by_first_symbol(symbols)
    width = 1
    prefixes = {}
    suffixes = None
    while True:
        pairs, max_length = materialize_with_metric(
            ranked.withColumn("next", lead("rank", width).over(sequence_window)),
            F.max(length),
        )
        finished = pairs.filter(length <= width).select("position", "last", "rank")
        suffixes = finished if suffixes is None else suffixes.union(finished)
        if max_length <= width:
            return SuffixArray(
                stored(suffixes.join(symbols.select("position", "symbol"), "position")),
                prefixes,
            )
        prefixes[width] = pairs.filter("next IS NOT NULL")
        pair_counts = prefixes[width].groupBy("rank", "next").count()
        shifts = with_running_aggregate(
            pair_counts,
            "shift",
            F.sum,
            col("count"),
            ["rank"],
            ["next"],
            blocks,
            including_own=False,
        )
        ranked = look_up(
            pairs.filter(length > width), shifts.filter("shift > 0"), ["rank", "next"]
        ).selectExpr("position", "first", "last", "rank + coalesce(shift, 0) AS rank")
        width *= 2


def _with_lcp(pairs: DataFrame, suffix_array: SuffixArray) -> DataFrame:
    """Compute ``lcp``, the longest common prefix length of the distinct suffixes at ``position`` and ``other``.

    For each width in descending order, both positions advance if their prefix ranks match. A final step
    compares the symbols directly, to count a matching symbol that ends only one of the two sequences.
    """
    steps = [
        (width, table.select("position", "rank"))
        for width, table in reversed(suffix_array.prefixes.items())
    ]
    pairs = pairs.withColumns({"left": col("position"), "right": col("other")})
    for width, lookup in [
        *steps,
        (1, suffix_array.suffixes.select("position", "symbol")),
    ]:
        for side in ("left", "right"):
            pairs = pairs.join(lookup.toDF(side, f"{side}_name"), side, "left")
        advance = when(col("left_name") == col("right_name"), width).otherwise(0)
        pairs = pairs.select(
            "position",
            *((col(side) + advance).alias(side) for side in ("left", "right")),
        )
    return pairs.selectExpr("position", "left - position AS lcp")


def scan_lcp_intervals(
    suffixes: Iterable[tuple[int, int, int]], whole: bool
) -> Iterator[tuple[int, int, int, bool]]:
    """Scan sorted (rank, position, LCP with the previous suffix) tuples using a stack of open LCP intervals.

    A suffix's longest earlier match is with the nearest suffix on either side that has a smaller position.
    Once both are known, it is yielded as settled, with the match length as its LCP. Unless ``whole`` marks the
    range as complete, the rest are yielded unsettled, with their LCPs to each other, for a second pass.
    """
    stack: list[tuple[int, int, int]] = []
    for rank, position, lcp in suffixes:
        while stack and stack[-1][1] > position:
            top_rank, top_position, left_lcp = stack.pop()
            if stack or whole:
                yield top_rank, top_position, max(left_lcp, lcp), True
                lcp = min(left_lcp, lcp)
            else:
                yield top_rank, top_position, left_lcp, False
        stack.append((rank, position, lcp))
    for suffix in stack:
        yield *suffix, whole


def _scan_suffix_blocks(suffixes: DataFrame, block: Column, whole: bool) -> DataFrame:
    output_columns = ["symbol", "rank", "position", "lcp", "settled"]

    def scan_partition(batches: Batches) -> Batches:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        results = (
            (symbol, *result)
            for (symbol, _), block_rows in groupby(rows, itemgetter(0, 1))
            for result in scan_lcp_intervals((row[2:] for row in block_rows), whole)
        )
        for chunk in batched(results, 10_000):
            yield pa.record_batch(
                [pa.array(column) for column in zip(*chunk)], output_columns
            )

    return (
        suffixes.select("symbol", block.alias("block"), "rank", "position", "lcp")
        .repartition("symbol", "block")
        .sortWithinPartitions("rank")
        .mapInArrow(
            scan_partition,
            "symbol binary, rank long, position long, lcp long, settled boolean",
        )
    )


def find_longest_earlier_matches(suffix_array: SuffixArray) -> DataFrame:
    """Return each ``position`` that starts a repeat of an earlier substring, with the longest match ``length``.

    Suffixes with different first symbols have no common prefix, so each symbol's range is scanned
    independently: first in blocks, then again for the few suffixes whose match may be in another block.
    """
    by_rank = suffix_array.suffixes.groupBy("symbol", "rank")
    distinct = stored(
        by_rank.agg(F.min("position").alias("position"), count("*").alias("n"))
    )
    predecessors = distinct.selectExpr(
        "symbol", "rank + n AS rank", "position AS other"
    )
    lcps = _with_lcp(distinct.join(predecessors, ["symbol", "rank"]), suffix_array)
    suffixes_with_lcp = distinct.join(lcps, "position", "left").fillna({"lcp": 0})
    first_pass = stored(
        _scan_suffix_blocks(
            suffixes_with_lcp, expr(f"rank div {BLOCK_RANKS}"), whole=False
        )
    )
    matches = first_pass.filter("settled").union(
        _scan_suffix_blocks(first_pass.filter("NOT settled"), lit(0), whole=True)
    )
    duplicates = suffix_array.suffixes.join(distinct, "position", "left_anti")
    return (
        matches.filter("lcp > 0")
        .selectExpr("position", "lcp AS length")
        .union(duplicates.selectExpr("position", "last - position + 1 AS length"))
    )
