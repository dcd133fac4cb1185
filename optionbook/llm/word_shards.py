"""Word count tables, sharded by word hash and shuffled as compressed blocks.

One Spark row per token would shuffle several times the size of the corpus. Each task therefore pre-aggregates
a slice of text and emits one row per shard: a block of narrow integer columns, sorted by word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard

from optionbook.llm.arrays import find, lengths_to_segment_ids, run_offsets
from optionbook.session import register_pickle_by_value

register_pickle_by_value(__name__)

MERGE_ENTRIES = 1_500_000
WORD_COLUMNS = 5

_HASH_RANGES_PER_MERGE = 6

Block = list[bytes]


def _downcast_column(column: np.ndarray) -> np.ndarray:
    return column.astype(np.min_scalar_type(column.max(initial=0)).newbyteorder("<"))


def compress_columns(*columns: np.ndarray) -> Block:
    """Compress non-negative integer columns, each downcast to its narrowest type and split into byte planes."""
    planes = (
        column.view(np.uint8).reshape(-1, column.itemsize).T
        for column in map(_downcast_column, columns)
    )
    compressor = zstandard.ZstdCompressor(1)
    return [
        bytes([len(plane)]) + compressor.compress(plane.ravel()) for plane in planes
    ]


def _decompress_column(
    data: bytes, decompressor: zstandard.ZstdDecompressor
) -> np.ndarray:
    planes = np.frombuffer(decompressor.decompress(data[1:]), np.uint8).reshape(
        data[0], -1
    )
    values = np.empty(planes.shape[::-1], np.uint8)
    for byte_idx, plane in enumerate(planes):
        values[:, byte_idx] = plane
    return values.view(f"<u{len(planes)}").ravel()


def decompress_columns(block: Block) -> list[np.ndarray]:
    decompressor = zstandard.ZstdDecompressor()
    return [_decompress_column(data, decompressor) for data in block]


def unpack(block: Block) -> list[np.ndarray]:
    return [column.astype(np.int64) for column in decompress_columns(block)]


def get_decompressed_size(block: Block) -> int:
    return sum(zstandard.frame_content_size(data[1:]) for data in block)


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Like ``argsort``, but faster: pack each hash's index into its low bits, then resolve ties in a second pass."""
    index_mask = (1 << len(hashes).bit_length()) - 1
    order = np.sort(hashes & ~index_mask | np.arange(len(hashes))) & index_mask
    return order[np.argsort(hashes[order], kind="stable")]


def numbered(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factorize ``hashes`` into the sorted distinct values and each hash's index into them."""
    order = argsort_hashes(hashes)
    codes = np.empty(len(hashes), np.int64)
    offsets = run_offsets(sorted_hashes := hashes[order])
    codes[order] = lengths_to_segment_ids(np.diff(offsets))
    return sorted_hashes[offsets[:-1]], codes


def factorize_words(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factorize like ``numbered``, for hashes with many duplicates. Only the distinct values are sorted."""
    codes, distinct = pd.factorize(tokens, size_hint=len(tokens) // 4 + 1)
    words, ranks = numbered(distinct)
    return words, ranks[codes]


def factorize_contexts(
    contexts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    return factorize_words(contexts) if depth == 1 else numbered(contexts)


def compact_indexes(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices selected by ``mask`` and a lookup table from each one to its compacted index."""
    selected = np.flatnonzero(mask)
    index_map = np.empty(len(mask), np.int32)
    index_map[selected] = np.arange(len(selected))
    return selected, index_map


def _split(keys: np.ndarray, low_bits: int) -> tuple[np.ndarray, np.ndarray]:
    return keys >> low_bits, keys & (1 << low_bits) - 1


def compress_indexed_hashes(codebook_idx: np.ndarray, raw_hashes: np.ndarray) -> Block:
    """Compress sorted hashes as delta-encoded codebook indices, plus the ``raw_hashes`` whose index is -1."""
    return compress_columns(
        np.diff(codebook_idx[codebook_idx >= 0], prepend=0), raw_hashes
    )


class Codebook(NamedTuple):
    """Sorted hashes shared by sender and receiver. Each is dictionary-encoded in about one byte instead of eight."""

    hashes: np.ndarray = np.zeros(0, np.int64)

    def packed(self, sorted_hashes: np.ndarray) -> Block:
        codebook_idx = find(self.hashes, sorted_hashes)
        return compress_indexed_hashes(codebook_idx, sorted_hashes[codebook_idx < 0])

    def unpacked(self, block: Block) -> np.ndarray:
        deltas, raw_hashes = unpack(block)
        return np.sort(
            np.concatenate((self.hashes[np.cumsum(deltas)], raw_hashes)), kind="stable"
        )


NO_CODEBOOK = Codebook()


class WordCounts(NamedTuple):
    """Counts of (word, label), sorted by both. ``words`` are 63-bit hashes, and ``word`` indexes them."""

    words: np.ndarray
    word: np.ndarray
    label: np.ndarray
    count: np.ndarray

    @staticmethod
    def of(tokens: np.ndarray, labels: np.ndarray) -> WordCounts:
        words, word_idx = factorize_words(tokens)
        label_bits = int(labels.max(initial=0)).bit_length()
        keys = np.sort(word_idx << label_bits | labels)
        offsets = run_offsets(keys)
        return WordCounts(
            words, *_split(keys[offsets[:-1]], label_bits), np.diff(offsets)
        )

    @staticmethod
    def unpacked(block: Block, codebook: Codebook = NO_CODEBOOK) -> WordCounts:
        """Decode the counts in the first ``WORD_COLUMNS`` columns of a block, ignoring any trailing columns."""
        entries_per_word, label, count = unpack(block[2:WORD_COLUMNS])
        return WordCounts(
            codebook.unpacked(block[:2]),
            lengths_to_segment_ids(entries_per_word),
            label,
            count,
        )

    def packed(self, codebook: Codebook = NO_CODEBOOK) -> Block:
        return codebook.packed(self.words) + compress_columns(
            np.bincount(self.word, minlength=len(self.words)), self.label, self.count
        )

    def by_range(self, n_shards: int, width: int) -> Iterator[tuple[int, WordCounts]]:
        """Yield (range id, counts) for each non-empty range of ``width`` shards."""
        range_ids = ((self.words >> 32) * n_shards >> 31) // width
        for start, end in pairwise(run_offsets(range_ids)):
            span = slice(*np.searchsorted(self.word, [start, end]))
            counts = WordCounts(
                self.words[start:end],
                self.word[span] - start,
                self.label[span],
                self.count[span],
            )
            yield int(range_ids[start]), counts


def merge_word_counts(parts: list[WordCounts]) -> WordCounts:
    words = np.sort(np.concatenate([part.words for part in parts]))
    words = words[run_offsets(words)[:-1]]
    n_labels = max(part.label.max(initial=0) for part in parts) + 1
    keys = np.concatenate(
        [
            np.searchsorted(words, part.words)[part.word] * n_labels + part.label
            for part in parts
        ]
    )
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = run_offsets(keys)[:-1]
    counts = np.add.reduceat(
        np.concatenate([part.count for part in parts])[order], starts
    )
    return WordCounts(words, *np.divmod(keys[starts], n_labels), counts)


class ContextCounts(NamedTuple):
    """Counts of (word, context). The labels of the ``entries`` index ``contexts``, which are sorted 63-bit hashes."""

    entries: WordCounts
    contexts: np.ndarray

    @staticmethod
    def of(tokens: np.ndarray, contexts: np.ndarray, depth: int) -> ContextCounts:
        contexts, labels = factorize_contexts(contexts, depth)
        return ContextCounts(WordCounts.of(tokens, labels), contexts)

    @staticmethod
    def unpacked(block: Block, codebook: Codebook = NO_CODEBOOK) -> ContextCounts:
        return ContextCounts(
            WordCounts.unpacked(block, codebook),
            codebook.unpacked(block[WORD_COLUMNS:]),
        )

    def packed(
        self, codebook: Codebook = NO_CODEBOOK, codebook_idx: np.ndarray | None = None
    ) -> Block:
        """Encode the entries and the contexts they reference.

        ``codebook_idx``, if given, holds the precomputed codebook index of every context.
        """
        is_referenced = np.zeros(len(self.contexts), bool)
        is_referenced[self.entries.label] = True
        referenced, label_map = compact_indexes(is_referenced)
        codes = (
            find(codebook.hashes, self.contexts[referenced])
            if codebook_idx is None
            else codebook_idx[referenced]
        )
        context_block = compress_indexed_hashes(
            codes, self.contexts[referenced[codes < 0]]
        )
        return (
            self.entries._replace(label=label_map[self.entries.label]).packed(codebook)
            + context_block
        )

    def by_range(
        self, n_shards: int, width: int
    ) -> Iterator[tuple[int, ContextCounts]]:
        return (
            (range_id, self._replace(entries=part))
            for range_id, part in self.entries.by_range(n_shards, width)
        )


def _union_hashes(parts: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the sorted distinct hashes of all parts, and each part's indices into them."""
    distinct, codes = factorize_words(np.concatenate(parts))
    return distinct, np.split(codes, np.cumsum(list(map(len, parts)))[:-1])


def _merge_context_counts(parts: list[ContextCounts]) -> ContextCounts:
    """Sum the counts in ``parts``, emptying the list. Merging one word range at a time keeps temporary arrays small."""
    contexts, context_indices = _union_hashes([part.contexts for part in parts])
    words, word_indices = _union_hashes([part.entries.words for part in parts])
    keyed_counts = []
    label_bits = len(contexts).bit_length()
    while parts:
        entries = parts.pop().entries
        keys = (word_indices.pop() << label_bits)[entries.word] | context_indices.pop()[
            entries.label
        ]
        keyed_counts.append((keys, _downcast_column(entries.count)))

    def aggregate_range(bounds: tuple[int, int]) -> list[np.ndarray]:
        spans = [slice(*keys.searchsorted(bounds)) for keys, _ in keyed_counts]
        keys, counts = (
            np.concatenate([arr[span] for arr, span in zip(column, spans)])
            for column in zip(*keyed_counts)
        )
        order = np.argsort(keys, kind="stable")
        starts = run_offsets(keys[order])[:-1]
        sums = np.add.reduceat(counts[order], starts, dtype=np.int64)
        return list(
            map(_downcast_column, (*_split(keys[order[starts]], label_bits), sums))
        )

    n_ranges = (
        sum(len(keys) for keys, _ in keyed_counts)
        * _HASH_RANGES_PER_MERGE
        // MERGE_ENTRIES
        + 1
    )
    bounds = np.arange(n_ranges + 1) * len(words) // n_ranges << label_bits
    return ContextCounts(
        WordCounts(
            words, *map(np.concatenate, zip(*map(aggregate_range, pairwise(bounds))))
        ),
        contexts,
    )


def merge_context_blocks(blocks: Iterable[Block], codebook: Codebook) -> ContextCounts:
    """Merge one or more blocks incrementally, so that memory use scales only with the number of distinct entries."""
    parts, n_pending = [], 0
    for block in blocks:
        parts.append(ContextCounts.unpacked(block, codebook))
        n_pending += len(parts[-1].entries.word)
        if n_pending >= max(MERGE_ENTRIES, len(parts[0].entries.word)):
            parts = [_merge_context_counts(parts)]
            n_pending = 0
    return _merge_context_counts(parts)
