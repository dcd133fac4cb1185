"""Scoring requests and responses for a sharded language model.

Each token is requested once, with its longest useful context.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from optionbook.llm.arrays import run_offsets
from optionbook.llm.word_shards import (
    WORD_COLUMNS,
    Block,
    Codebook,
    WordCounts,
    merge_word_counts,
    compress_columns,
    compress_indexed_hashes,
    compact_indexes,
    unpack,
)
from optionbook.session import register_pickle_by_value

register_pickle_by_value(__name__)

# A text id holds the position within the partition in these low bits, and the partition id in the high bits.
POSITION_BITS = 32

# Sums are sent as fixed-point integers in this unit, so totals do not depend on the order of addition.
_FIXED_POINT_UNIT = 2.0**-32


class ScoreRequests(NamedTuple):
    """Counts of (word, context, text), labelled with ``context_index * n_texts + text_index``.

    ``parents`` links each context to a shorter one, ending at the empty context at index 0. ``texts`` holds sorted
    text ids. Their ``keys`` are sent only to the first shard, which has every text's end marker, and are 0 elsewhere.

    On received requests, ``in_book`` holds each context's codebook index, or -1 if it is not in the codebook. Every
    shard already has the parents of codebook contexts, so those are not serialized and are read back as 0.
    """

    entries: WordCounts
    contexts: np.ndarray
    parents: np.ndarray
    texts: np.ndarray
    keys: np.ndarray
    in_book: np.ndarray | None = None

    @staticmethod
    def unpacked(block: Block, codebook: Codebook) -> ScoreRequests:
        entries = WordCounts.unpacked(block, codebook)
        (
            index_deltas,
            unknown_hashes,
            text_indexes,
            unknown_parents,
            text_deltas,
            keys,
        ) = unpack(block[WORD_COLUMNS:])
        known_hashes = codebook.hashes[known_indexes := np.cumsum(index_deltas)]
        insert_positions = np.searchsorted(known_hashes, unknown_hashes)
        columns = [
            (known_hashes, unknown_hashes),
            (0 * known_hashes, unknown_parents),
            (known_indexes, -1),
        ]
        contexts, parents, codebook_indexes = (
            np.insert(known, insert_positions, unknown) for known, unknown in columns
        )
        entries = entries._replace(label=entries.label * len(keys) + text_indexes)
        return ScoreRequests(
            entries, contexts, parents, np.cumsum(text_deltas), keys, codebook_indexes
        )

    @staticmethod
    def joined(parts: Sequence[ScoreRequests]) -> ScoreRequests:
        contexts, first_indexes = np.unique(
            np.concatenate([part.contexts for part in parts]), return_index=True
        )
        parents = np.searchsorted(
            contexts,
            np.concatenate([part.contexts[part.parents] for part in parts])[
                first_indexes
            ],
        )
        texts, first_indexes = np.unique(
            np.concatenate([part.texts for part in parts]), return_index=True
        )

        def relabel_entries(part: ScoreRequests) -> WordCounts:
            context_indexes, text_indexes = part.labels()
            context_indexes = np.searchsorted(contexts, part.contexts)[context_indexes]
            text_indexes = np.searchsorted(texts, part.texts)[text_indexes]
            return part.entries._replace(
                label=context_indexes * len(texts) + text_indexes
            )

        keys = np.concatenate([part.keys for part in parts])[first_indexes]
        return ScoreRequests(
            merge_word_counts(list(map(relabel_entries, parts))),
            contexts,
            parents,
            texts,
            keys,
        )

    def labels(self) -> tuple[np.ndarray, np.ndarray]:
        """Decode each entry's label into its context index and text index."""
        return np.divmod(self.entries.label, len(self.texts))

    def packed(self, codebook: Codebook, codebook_indexes: np.ndarray) -> Block:
        """Serialize the entries with only the contexts and texts they reference.

        ``codebook_indexes`` must cover all contexts, including unreferenced ones.
        """
        context_indexes, text_indexes = self.labels()
        is_needed = np.zeros(len(self.contexts), bool)
        frontier = np.append(context_indexes, 0)
        while len(frontier):
            is_needed[frontier] = True
            frontier = self.parents[frontier[codebook_indexes[frontier] < 0]]
        (contexts, context_remap), (texts, text_remap) = compact_indexes(
            is_needed
        ), compact_indexes(np.bincount(text_indexes))
        codebook_indexes = codebook_indexes[contexts]
        unknown_contexts = contexts[codebook_indexes < 0]
        unknown_parents = context_remap[self.parents[unknown_contexts]]
        return [
            *self.entries._replace(label=context_remap[context_indexes]).packed(
                codebook
            ),
            *compress_indexed_hashes(codebook_indexes, self.contexts[unknown_contexts]),
            *compress_columns(
                text_remap[text_indexes],
                unknown_parents,
                np.diff(self.texts[texts], prepend=0),
                self.keys[texts],
            ),
        ]

    def by_range(
        self, n_shards: int, width: int
    ) -> Iterator[tuple[int, ScoreRequests]]:
        for range_id, part in self.entries.by_range(n_shards, width):
            yield range_id, self._replace(
                entries=part, keys=self.keys * (range_id == 0)
            )


def build_response_blocks(
    requests: ScoreRequests, sums: Sequence[np.ndarray]
) -> Iterator[tuple[int, Block]]:
    """Yield (partition id, block) pairs that route each text's sums back to its source partition."""
    fixed_point_sums, (partition_ids, positions) = np.rint(
        np.divide(sums, _FIXED_POINT_UNIT)
    ).astype(np.int64), divmod(requests.texts, 1 << POSITION_BITS)
    for start, end in pairwise(run_offsets(partition_ids)):
        partition_sums = fixed_point_sums[:, start:end]
        deltas = np.diff(positions[start:end], prepend=0)
        yield int(partition_ids[start]), compress_columns(
            deltas,
            requests.keys[start:end],
            *(partition_sums << 1 ^ partition_sums >> 63),
        )


def sum_response_blocks(
    blocks: Iterable[Block], n_sums: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys of one partition's texts and their sums across all shards."""
    totals = np.zeros((1 + n_sums, 0), np.int64)
    for deltas, keys, *zigzag_sums in map(unpack, blocks):
        positions = np.cumsum(deltas)
        if positions[-1] >= totals.shape[1]:
            totals = np.pad(totals, [(0, 0), (0, positions[-1] + 1 - totals.shape[1])])
        totals[:, positions] += [
            keys,
            *(column >> 1 ^ -(column & 1) for column in zigzag_sums),
        ]
    return totals[0], totals[1:] * _FIXED_POINT_UNIT
