"""MinHash sketches of word shingles: LSH band keys to generate candidates and b-bit signatures to filter them."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from optionbook.llm.arrays import (
    mix64,
    lengths_to_offsets,
    concat_ranges,
    rows_as_lists,
    run_offsets,
    span_hashes,
    split_words,
)
from optionbook.session import register_pickle_by_value

register_pickle_by_value(__name__)

SKETCH_DDL = (
    "n_shingles long, fingerprint binary, bands array<long>, signature array<long>"
)

# A candidate is dropped only if its estimated similarity is this many standard deviations below the threshold.
_MARGIN = 5.5


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and sketching parameters for MinHash.

    Each text is represented by its set of ``shingle_words``-word shingles, after ASCII lowercasing. A shorter
    text has one shingle, and a text without words has none. Two texts are similar if their Jaccard similarity
    is at least ``percent`` percent. The probability that such a pair shares no band is at most ``max_miss``.
    Signatures keep ``bits`` bits of each of the ``n_hashes`` MinHash values.
    """

    shingle_words: int = 5
    percent: int = 80
    n_hashes: int = 256
    bits: int = 2
    max_miss: float = 1e-5

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or self.n_hashes % 64
            or not 1 <= self.bits <= 8
        ):
            raise ValueError(
                f"Need words per shingle, 1 to 100 percent, a multiple of 64 hashes, 1 to 8 bits: {self}"
            )
        if self.miss_chance(1) > self.max_miss:
            raise ValueError(
                f"{self.n_hashes} hashes are too few for a similarity of {self.percent}%"
            )

    def miss_chance(self, band_rows: int) -> float:
        """Return the false negative probability at the similarity threshold, given ``band_rows`` rows per band."""
        return (1 - (self.percent / 100) ** band_rows) ** (self.n_hashes // band_rows)

    @property
    def band_rows(self) -> int:
        """The largest band size that satisfies ``max_miss``, which minimises false positives."""
        return max(
            rows
            for rows in range(1, self.n_hashes + 1)
            if self.miss_chance(rows) <= self.max_miss
        )

    @property
    def n_bands(self) -> int:
        return self.n_hashes // self.band_rows

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def similar(self, left: set, right: set) -> bool:
        n_common = len(left & right)
        return n_common > 0 and 100 * n_common >= self.percent * (
            len(left) + len(right) - n_common
        )

    def _hashed_sets(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        words = split_words(texts)
        widths = np.minimum(words.counts, self.shingle_words)
        counts = np.where(widths > 0, words.counts - widths + 1, 0)
        shingles = span_hashes(
            words.hashes(),
            concat_ranges(words.offsets[:-1], counts),
            np.repeat(widths, counts),
        )
        sorted_hashes = (
            np.sort(shingles[start:end])
            for start, end in pairwise(lengths_to_offsets(counts))
        )
        return [hashes[run_offsets(hashes)[:-1]] for hashes in sorted_hashes]

    def sketch(self, texts: Sequence[bytes]) -> dict[str, pa.Array]:
        """Compute the ``SKETCH_DDL`` columns. Equal fingerprints indicate identical shingle sets."""
        shingle_sets = self._hashed_sets(texts)
        sizes = np.array([len(hashes) for hashes in shingle_sets])
        values = np.concatenate(shingle_sets).astype(np.uint32)
        non_empty = np.flatnonzero(sizes)
        starts = lengths_to_offsets(sizes)[non_empty]
        permuted = np.empty_like(values)
        salts = mix64(np.arange(1, self.n_hashes + 1, dtype=np.uint64))
        min_hashes = np.zeros((len(texts), self.n_hashes), np.uint64)
        for hash_index, multiplier in enumerate(salts.astype(np.uint32) | 1):
            min_hashes[non_empty, hash_index] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )
        # Rehash because multiplication leaves the low bits correlated across permutations, biasing the signature.
        min_hashes = mix64(min_hashes ^ salts)
        band_rows = self.band_rows
        bands = (
            min_hashes[:, : self.n_hashes // band_rows * band_rows]
            .reshape(len(texts), -1, band_rows)
            .sum(axis=2)
        )
        bit_planes = [
            np.packbits(min_hashes.astype(np.uint8) >> bit & 1, axis=1)
            for bit in range(self.bits)
        ]
        return {
            "n_shingles": pa.array(sizes),
            "fingerprint": pa.array(
                [xxhash.xxh3_128_digest(hashes.tobytes()) for hashes in shingle_sets]
            ),
            "bands": rows_as_lists(bands.view(np.int64)),
            "signature": rows_as_lists(np.hstack(bit_planes).view(np.int64)),
        }

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from packed signatures (last axis), correcting for random collisions."""
        diff_bits = left ^ right
        bit_planes = diff_bits.reshape(
            *diff_bits.shape[:-1], self.bits, self.n_hashes // 64
        )
        mismatches = np.bitwise_count(
            np.bitwise_or.reduce(bit_planes, axis=-2).view(np.uint64)
        ).sum(axis=-1)
        return 1 - mismatches / self.n_hashes / (1 - 0.5**self.bits)

    def plausible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the signature pairs that are similar enough to warrant an exact text comparison."""
        no_collision_prob = 1 - 0.5**self.bits
        mismatch_prob = no_collision_prob * (1 - self.percent / 100)
        std_dev = (
            math.sqrt(mismatch_prob * (1 - mismatch_prob) / self.n_hashes)
            / no_collision_prob
        )
        return self.estimate(left, right) >= self.percent / 100 - _MARGIN * std_dev
