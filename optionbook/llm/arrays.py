"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from optionbook.session import register_pickle_by_value

register_pickle_by_value(__name__)

Batches = Iterator[pa.RecordBatch]

# Byte class table for ``bytes.translate``: whitespace is class 0, and a word is a run of one nonzero class.
PLAIN_WORDS = bytes(0 if bytes([byte]).isspace() else 1 for byte in range(256))

_HASH_BASE = 0x9E3779B97F4A7C15
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1], [True])))


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def rows_as_lists(matrix: np.ndarray) -> pa.ListArray:
    return list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix."""
    return np.asarray(pc.list_flatten(lists)).reshape(len(lists), -1)


def to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def slice_by_text_size(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = 1 << 20
) -> Batches:
    """Split batches by the byte size of their ``text`` column to bound downstream memory usage."""
    for batch in batches:
        text_starts = lengths_to_offsets(
            np.asarray(pc.binary_length(batch["text"]).fill_null(0))
        )[:-1]
        for start, end in pairwise(run_offsets(text_starts // slice_bytes)):
            yield batch.slice(start, end - start)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.Table]:
    """Yield each group of a partition sorted by ``key``, with far less per-group overhead than a grouped UDF."""

    def iter_chunks() -> Iterator[tuple[object, pa.RecordBatch]]:
        for batch in batches:
            start = 0
            for value, rows in groupby(batch[key].to_pylist()):
                chunk = batch.slice(start, sum(1 for _ in rows))
                start += len(chunk)
                yield value, chunk

    for _, group in groupby(iter_chunks(), itemgetter(0)):
        yield pa.Table.from_batches([chunk for _, chunk in group])


class TokenizedTexts(NamedTuple):
    """Word spans for a batch of texts. Text ``i`` contains the words at ``offsets[i]:offsets[i + 1]``."""

    joined: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, processing it in 8-byte blocks."""
        blocks = np.ndarray(len(self.joined) - 7, "<u8", self.joined, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(blocks[self.starts] & _LOW_BYTES[np.minimum(lengths, 8)])
        long_idx = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, tail_counts)
        offset = 8 * concat_ranges(1, tail_counts)
        tail = (
            blocks[self.starts[word_idx] + offset]
            & _LOW_BYTES[np.minimum(lengths[word_idx] - offset, 8)]
        )
        hashes[long_idx] += np.add.reduceat(
            mix64(mix64(tail) + offset.view(np.uint64)),
            lengths_to_offsets(tail_counts)[:-1],
        )
        return mix64(hashes + lengths.view(np.uint64))

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning a collision-free id for each word and the vocabulary."""
        boundaries = np.append(
            np.stack([self.starts, self.ends], axis=1), len(self.joined)
        )
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(self.joined)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        )
        encoded = words_and_separators.take(
            np.arange(0, len(words_and_separators), 2)
        ).dictionary_encode()
        return np.asarray(encoded.indices, np.int64), encoded.dictionary


def split_words(
    texts: Sequence[bytes], lower: bool = True, kinds: bytes = PLAIN_WORDS
) -> TokenizedTexts:
    """Split a batch of texts into words using vectorized operations. ``lower`` affects only ASCII letters."""
    joined = b" ".join([b"", *texts, b" " * 8])
    byte_classes = np.frombuffer(joined.translate(kinds), np.uint8)
    boundaries = np.flatnonzero(byte_classes[1:] != byte_classes[:-1]) + 1
    word_idx = np.flatnonzero(byte_classes[boundaries])
    starts = boundaries[word_idx]
    text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
    offsets = np.searchsorted(starts, text_starts)
    return TokenizedTexts(
        joined.lower() if lower else joined,
        text_starts[:-1],
        starts,
        boundaries[word_idx + 1],
        offsets,
    )


def span_hashes(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Compute a polynomial rolling hash of each non-empty span of ``hashes``, in constant time per span."""
    powers, inverses = (
        np.cumprod(np.full(len(hashes), pow(_HASH_BASE, sign, 1 << 64), np.uint64))
        for sign in (1, -1)
    )
    prefix_sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * powers)))
    return mix64(
        (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverses[starts]
    )


def find(sorted_values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Binary-search for each value in ``wanted`` and return its index, or -1 if not found."""
    if not len(sorted_values):
        return np.full(len(wanted), -1)
    indices = np.minimum(np.searchsorted(sorted_values, wanted), len(sorted_values) - 1)
    return np.where(sorted_values[indices] == wanted, indices, -1)
