"""A Bloom filter over a table of integer keys, for use inside executor tasks.

Its size is bounded regardless of table size, so it can be sent to every task. It only reduces shuffle volume:
there are no false negatives, and false positives are removed after the shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or

from optionbook.llm.arrays import Batches, mix64
from optionbook.session import register_pickle_by_value

register_pickle_by_value(__name__)

# 32 MB, which gives a 5% false positive rate at 40 million keys.
MAX_WORDS = 1 << 22

_KEYS_PER_WORD = 2

# Looking up a precomputed three-bit mask is cheaper than shifting each bit into place.
_BIT_MASKS = np.bitwise_or.reduce(
    1 << (mix64(np.arange(1, 3 * 4_096 + 1, dtype=np.uint64)) & 63).reshape(3, -1)
)

# The Fibonacci hashing multiplier: 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _word_index_and_mask(
    keys: np.ndarray, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes = (keys.view(np.uint64) * _HASH_MULTIPLIER >> 20).view(np.int64)
    return (hashes >> 12) * n_words >> 32, _BIT_MASKS.view(np.int64)[hashes & 4_095]


class BloomFilter(NamedTuple):
    """A blocked Bloom filter in which each key sets three bits in one of the 64-bit ``words``."""

    words: np.ndarray

    def passes(self, keys: np.ndarray) -> np.ndarray:
        word_indices, masks = _word_index_and_mask(keys, len(self.words))
        return self.words[word_indices] & masks == masks


def build_bloom_filter(
    keys: DataFrame, n_keys: int, max_words: int | None = None
) -> BloomFilter:
    """Build a filter from a single-column DataFrame of ``n_keys`` rows. Only the filter is collected to the driver."""
    n_words = min(n_keys // _KEYS_PER_WORD + 1, max_words or MAX_WORDS)

    def compute_masks(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch(
                list(_word_index_and_mask(np.asarray(batch[0]), n_words)),
                ["word", "bits"],
            )

    word_masks = (
        keys.mapInArrow(compute_masks, "word long, bits long")
        .groupBy("word")
        .agg(bit_or("bits"))
    )
    word_indices, masks = map(np.asarray, word_masks.toArrow().columns)
    words = np.zeros(n_words, np.int64)
    words[word_indices] = masks
    return BloomFilter(words)
