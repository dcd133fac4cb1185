"""Mergeable Misra-Gries summaries of integer keys (Agarwal et al., "Mergeable summaries", 2012).

A summary keeps at most ``capacity`` counters. When a merge exceeds that, every counter is decremented by the
(capacity + 1)-th largest count, which is added to ``loss``. Each unit of ``loss`` removes more than ``capacity``
from the total count, so no key is undercounted by more than total / (capacity + 1), regardless of merge order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from optionbook.llm.arrays import run_offsets
from optionbook.llm.word_shards import Block, compress_columns, unpack
from optionbook.session import register_pickle_by_value

register_pickle_by_value(__name__)

# The bits above a key's lowest KEY_BITS hold its hash partition id.
KEY_BITS = 30


class MisraGriesSummary(NamedTuple):
    """Sorted ``keys`` and their ``counts``, each underestimated by at most ``loss``. Missing keys count as 0."""

    keys: np.ndarray
    counts: np.ndarray
    loss: int = 0

    @staticmethod
    def of(keys: np.ndarray) -> MisraGriesSummary:
        keys = np.sort(keys)
        offsets = run_offsets(keys)
        return MisraGriesSummary(keys[offsets[:-1]], np.diff(offsets))

    @staticmethod
    def unpacked(block: Block) -> MisraGriesSummary:
        key_deltas, counts, (loss,) = unpack(block)
        return MisraGriesSummary(np.cumsum(key_deltas), counts, int(loss))

    def packed(self) -> Block:
        return compress_columns(
            np.diff(self.keys, prepend=0), self.counts, np.array([self.loss])
        )

    def by_range(
        self, n_partitions: int, width: int
    ) -> Iterator[tuple[int, MisraGriesSummary]]:
        """Yield ``(range_id, summary)`` for each non-empty range of ``width`` hash partitions."""
        range_ids = (self.keys >> KEY_BITS) % n_partitions // width
        for start, end in pairwise(run_offsets(range_ids)):
            yield int(range_ids[start]), MisraGriesSummary(
                self.keys[start:end], self.counts[start:end], self.loss
            )

    def within(self, capacity: int) -> MisraGriesSummary:
        if len(self.keys) <= capacity:
            return self
        decrement = int(np.partition(self.counts, -capacity - 1)[-capacity - 1])
        keep_mask = self.counts > decrement
        return MisraGriesSummary(
            self.keys[keep_mask],
            self.counts[keep_mask] - decrement,
            self.loss + decrement,
        )

    def candidates(self, threshold: int) -> np.ndarray:
        """Return a superset of the keys that occurred at least ``threshold`` times."""
        if self.loss >= threshold:
            raise ValueError(
                f"A summary that has lost {self.loss} may lack keys of count {threshold}"
            )
        return self.keys[self.counts + self.loss >= threshold]


def added(summaries: Sequence[MisraGriesSummary]) -> MisraGriesSummary:
    """Sum one or more summaries without pruning any counters."""
    keys = np.concatenate([summary.keys for summary in summaries])
    order = np.argsort(keys, kind="stable")
    starts = run_offsets(keys[order])[:-1]
    counts = np.add.reduceat(
        np.concatenate([summary.counts for summary in summaries])[order], starts
    )
    return MisraGriesSummary(
        keys[order[starts]], counts, sum(summary.loss for summary in summaries)
    )


def merge_summaries(
    summaries: Iterable[MisraGriesSummary], capacity: int
) -> MisraGriesSummary:
    """Merge a stream of summaries, buffering about ``2 * capacity`` counters plus one input summary."""
    buffer = [MisraGriesSummary.of(np.zeros(0, np.int64))]
    n_counters = 0
    for summary in summaries:
        buffer.append(summary)
        n_counters += len(summary.keys)
        if n_counters > capacity:
            buffer = [added(buffer).within(capacity)]
            n_counters = 0
    return added(buffer).within(capacity)
