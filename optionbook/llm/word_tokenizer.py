"""Text encoding with a ``tokenizers`` vocabulary, cached so that each distinct word is tokenized only once."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import batched, chain

import numpy as np
import pandas as pd
from tokenizers import Tokenizer

from optionbook.llm.arrays import find, lengths_to_offsets, concat_ranges, split_words
from optionbook.session import register_pickle_by_value

register_pickle_by_value(__name__)

CACHED_IDS = 16_000_000


class WordTokenizer:
    """A per-task tokenizer with a word-level cache.

    A vocabulary that has an end-of-word suffix and drops whitespace gives a word the same token ids in any
    position, so the ids are cached by the word's 64-bit hash. Other vocabularies encode whole texts uncached.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        has_word_suffix = bool(
            getattr(self._tokenizer.model, "end_of_word_suffix", None)
        )
        self._by_word = has_word_suffix and self._ids_of(
            "a \t\n\v\f\r b"
        ) == self._ids_of("a") + self._ids_of("b")
        self._forget()

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        self._hashes, self._ids = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self._starts, self._lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self, hashes: np.ndarray, words: Sequence[str]) -> None:
        """Tokenize and cache new words, which must be sorted by hash."""
        ids, lengths = [], []
        for batch in batched(words, 256):
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.uint32))
            lengths.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
        lengths = np.concatenate(lengths)
        insert_at = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, insert_at, hashes)
        self._starts = np.insert(
            self._starts, insert_at, len(self._ids) + lengths_to_offsets(lengths)[:-1]
        )
        self._lengths = np.insert(self._lengths, insert_at, lengths)
        self._ids = np.concatenate([self._ids, *ids])

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and their offsets. Invalid UTF-8 is decoded as U+FFFD."""
        if not self._by_word:
            id_lists = [self._ids_of(text.decode(errors="replace")) for text in texts]
            return np.fromiter(
                chain.from_iterable(id_lists), np.uint32
            ), lengths_to_offsets([len(ids) for ids in id_lists])
        if len(self._ids) > CACHED_IDS:
            self._forget()
        words = split_words(texts, lower=False)
        codes, distinct = pd.factorize(words.hashes(), sort=True)
        misses = np.flatnonzero(find(self._hashes, distinct) < 0)
        if len(misses):
            occurrence_idx = np.empty(len(distinct), np.int64)
            occurrence_idx[codes] = np.arange(len(codes))
            spans = zip(
                words.starts[occurrence_idx[misses]].tolist(),
                words.ends[occurrence_idx[misses]].tolist(),
            )
            self._learn(
                distinct[misses],
                [
                    words.joined[start:end].decode(errors="replace")
                    for start, end in spans
                ],
            )
        cache_idx = np.searchsorted(self._hashes, distinct)
        starts = self._starts[cache_idx][codes]
        lengths = self._lengths[cache_idx][codes]
        return (
            self._ids[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[words.offsets],
        )
