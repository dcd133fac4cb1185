"""Multi-index hashing over a table of binary codes.

A code is split into m substrings. Two codes within Hamming distance r differ by at most (r - j) // m bits in
substring j for some j, so probing each substring's hash table with that many bit flips finds every code within r.

All hash tables are stored in one DataFrame. Each substring has a prefix (the lead bits) and a 16-bit suffix (the
tail). The substring index and prefix identify a cell, and a task looks up the suffix within that cell. The prefix
is long enough for a cell to fit in one task, so substrings widen as the table grows and buckets stay small. A
query is routed only to the cells reached by flipping its prefix bits. Identical codes are deduplicated into one
entry, and any cell that is still oversized is split.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr

from optionbook.llm.arrays import (
    lists_to_matrix,
    lengths_to_offsets,
    concat_ranges,
    rows_as_lists,
)
from optionbook.llm.frames import materialize_lookup, stored, materialize_with_metric
from optionbook.llm.tiles import process_tiled_requests, count_tiles
from optionbook.session import register_pickle_by_value

register_pickle_by_value(__name__)

CODE_ID = "xxhash64(code)"

_TAIL_BITS = 16
_MATCH_SCHEMA = pa.schema(
    dict.fromkeys(["query_id", "code_id", "copies", "apart"], pa.int64())
)


def count_bits(words: np.ndarray) -> np.ndarray:
    """Count the set bits (popcount) along the last axis."""
    return np.bitwise_count(words.view(np.uint64)).sum(axis=-1, dtype=np.int64)


class _SubstringLayout(NamedTuple):
    """Bit layout of a code's substrings. All suffixes are stored first, followed by all prefixes."""

    n_bits: int
    lead_bits: int

    @property
    def count(self) -> int:
        return self.n_bits // (_TAIL_BITS + self.lead_bits)

    def masks(self) -> np.ndarray:
        """Return one bitmask per substring, with only that substring's bits set."""
        identity = np.eye(self.count, dtype=np.uint8)
        bits = np.hstack(
            [
                identity.repeat(_TAIL_BITS, axis=1),
                identity.repeat(self.lead_bits, axis=1),
            ]
        )
        return np.packbits(
            np.pad(bits, [(0, 0), (0, self.n_bits - bits.shape[1])]), axis=1
        ).view(np.int64)

    def with_cells(self, df: DataFrame) -> DataFrame:
        def compute_cell_ids(codes: pa.Array) -> pa.Array:
            bits = np.unpackbits(lists_to_matrix(codes).view(np.uint8), axis=1)[
                :, self.count * _TAIL_BITS :
            ]
            prefixes = bits[:, : self.count * self.lead_bits].reshape(
                len(codes), self.count, self.lead_bits
            )
            return rows_as_lists(
                np.arange(self.count) << self.lead_bits
                | prefixes @ (1 << np.arange(self.lead_bits))
            )

        return df.withColumn(
            "cells", arrow_udf(compute_cell_ids, "array<long>")("code")
        )

    def probes(self, queries: DataFrame, radius: int) -> DataFrame:
        """Return each ``cell`` a query must probe, with the number of bit ``flips`` remaining for the suffix."""
        prefix_bits_sql = f"slice(sequence(0, {self.lead_bits}), 1, {self.lead_bits})"
        extended_masks_sql = "transform(filter(masks, m -> bit_count(m) < allowed), m -> m | shiftleft(1L, bit))"
        return (
            queries.selectExpr("id", "code", "posexplode(cells) AS (number, home)")
            .filter(f"number <= {radius}")
            .selectExpr("*", f"({radius} - number) div {self.count} AS allowed")
            .selectExpr(
                "*",
                f"explode(aggregate({prefix_bits_sql}, array(0L), (masks, bit) -> masks || {extended_masks_sql})) AS mask",
            )
            .selectExpr(
                "id",
                "code",
                "home ^ mask AS cell",
                "allowed - bit_count(mask) AS flips",
                "1 AS load",
            )
        )


def _probe_cell(
    entries: pa.Table,
    probes: pa.Table,
    split: _SubstringLayout,
    radius: int,
    at_least: int,
    compared: Accumulator | None,
) -> Iterator[tuple[np.ndarray, ...]]:
    codes = lists_to_matrix(entries["code"])
    ids = np.asarray(entries["id"])
    row_counts = np.asarray(entries["copies"])
    substring_index = entries["cell"][0].as_py() >> split.lead_bits
    suffixes = codes.view(np.uint16)[:, substring_index]
    suffix_order = np.argsort(suffixes)
    bucket_sizes = np.bincount(suffixes, minlength=1 << _TAIL_BITS)
    bucket_offsets = lengths_to_offsets(bucket_sizes)
    popcounts = np.bitwise_count(np.arange(1 << _TAIL_BITS))
    flip_masks = {
        flips: np.flatnonzero(popcounts <= flips)
        for flips in probes["flips"].unique().to_pylist()
    }
    previous_masks = split.masks()[:substring_index]
    max_flips = (radius - np.arange(substring_index)) // split.count
    for query_id, flips, code in zip(
        *map(np.asarray, probes.select(["id", "flips"])),
        lists_to_matrix(probes["code"]),
    ):
        buckets = flip_masks[flips] ^ code.view(np.uint16)[substring_index]
        candidates = suffix_order[
            concat_ranges(bucket_offsets[buckets], bucket_sizes[buckets])
        ]
        diff_bits = codes[candidates] ^ code
        distances = count_bits(diff_bits)
        if compared is not None:
            compared.add(len(candidates))
        # A radius that covers enough rows in this cell alone also covers enough in the full table.
        max_distance = min(
            radius,
            np.searchsorted(
                np.cumsum(np.bincount(distances, row_counts[candidates])), at_least
            ),
        )
        matches = np.flatnonzero(distances <= max_distance)
        # To avoid duplicates, emit a code only for the first substring that matches it.
        matches = matches[
            (count_bits(diff_bits[matches, None] & previous_masks) > max_flips).all(
                axis=1
            )
        ]
        yield np.full(len(matches), query_id), ids[candidates[matches]], row_counts[
            candidates[matches]
        ], distances[matches]


def _iter_search_radii(
    expected_radii: Sequence[int], split: _SubstringLayout
) -> Iterator[int]:
    """Yield radii covering 10%, 50% and 90% of queries, skipping any close to the next, then grow exponentially."""
    quantile_radii, step = (
        np.quantile(expected_radii, [0.1, 0.5, 0.9], method="higher") + 1
    ).tolist(), split.count
    yield from (
        radius
        for radius, next_radius in pairwise(quantile_radii)
        if next_radius - radius > step
    )
    radius = quantile_radii[-1]
    while radius < split.n_bits:
        yield radius
        radius, step = radius + step, 2 * step
    yield split.n_bits


class CodeIndex:
    """Hamming distance index over ``n_rows`` rows, each with an ``n_bits``-bit ``code`` as an array of longs."""

    def __init__(self, df: DataFrame, n_rows: int, n_bits: int):
        self._n_rows = n_rows
        self._split = _SubstringLayout(n_bits, (count_tiles(n_rows) - 1).bit_length())
        codes_df = stored(
            self._split.with_cells(df.groupBy("code").agg(F.count("*").alias("copies")))
        )
        self._entries = codes_df.selectExpr(
            f"{CODE_ID} AS id", "code", "copies", "explode(cells) AS cell"
        )

    def search(
        self,
        queries: DataFrame,
        at_least: int,
        expected_radii: Sequence[int],
        compared: Accumulator | None = None,
    ) -> DataFrame:
        """Return ``query_id`` and ``code_id`` for all codes within the smallest radius covering ``at_least`` rows.

        If the index has fewer rows than that, every code is returned. Each query has an ``id`` and a ``code``.
        Queries that match too few rows are retried with a larger radius, so ``expected_radii`` is only a hint for
        where to start. ``compared`` counts comparisons between indexed codes and query codes.
        """
        at_least = min(at_least, self._n_rows)
        results = []
        pending_df = stored(self._split.with_cells(queries.select("id", "code")))
        cumulative_count = (
            F.sum(F.sum("copies"))
            .over(Window.partitionBy("query_id").orderBy("apart"))
            .alias("held")
        )
        for radius in _iter_search_radii(expected_radii, self._split):
            probe = partial(
                _probe_cell,
                split=self._split,
                radius=radius,
                at_least=at_least,
                compared=compared,
            )
            matches_df = stored(
                process_tiled_requests(
                    self._entries,
                    self._split.probes(pending_df, radius),
                    probe,
                    _MATCH_SCHEMA,
                )
            )
            sufficient_radii_df = (
                matches_df.groupBy("query_id", "apart")
                .agg(cumulative_count)
                .filter(col("held") >= at_least)
            )
            min_radii_df = materialize_lookup(
                sufficient_radii_df.groupBy("query_id").agg(
                    F.min("apart").alias("radius")
                )
            )
            results.append(
                matches_df.join(min_radii_df, "query_id")
                .filter("apart <= radius")
                .select("query_id", "code_id")
            )
            pending_df, n_pending = materialize_with_metric(
                pending_df.join(min_radii_df, expr("id = query_id"), "left_anti"),
                F.count("*"),
            )
            if not n_pending:
                break
        return reduce(DataFrame.union, results)
