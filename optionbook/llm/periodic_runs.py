"""Detection and collapsing of periodic runs (tandem repeats), where a few words or whole passages repeat back to back.

A run of period q equals itself shifted by q words, so it is a sequence of matches on the diagonal of lag q. The
minimum run length guarantees an overlap of k words there, which allows a seed-and-extend search: k-grams are
indexed, each occurrence is paired with the next one in its text, and the pair is extended along its diagonal.
Tracking how far each lag is covered lets the search skip later pairs in a range that was already extended.

In a run whose smallest period is at most k, a k-gram recurs after exactly one period and no sooner, so
consecutive occurrences find all such runs, and only at their smallest period. Longer periods guarantee
longer overlaps and are seeded with longer k-grams. A text of n words therefore produces O(n log n) pairs, even
if it repeats a single word. Texts are processed independently, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, struct

from optionbook.llm.arrays import (
    TokenizedTexts,
    list_array,
    mix64,
    lengths_to_segment_ids,
    run_offsets,
    split_words,
    slice_by_text_size,
    to_utf8_bytes,
)
from optionbook.llm.documents import unwrap_rows
from optionbook.llm.frames import use_small_arrow_batches
from optionbook.session import register_pickle_by_value

register_pickle_by_value(__name__)

_RESULT_SCHEMA = "runs array<struct<start: long, length: long, period: long>>, dropped_words long, collapsed binary"


class RunThresholds(NamedTuple):
    """Minimum size of a run: at least ``min_words`` words and ``min_repeats`` full periods."""

    min_words: int = 6
    min_repeats: int = 4

    def least_length(self, period: int) -> int:
        return max(self.min_words, self.min_repeats * period)

    def seed_sizes(self) -> Iterator[tuple[int, int]]:
        """Yield inclusive (min, max) period ranges. Every run in a range overlaps itself by at least max words."""
        min_period = 1
        while True:
            overlap = min(
                self.least_length(period) - period
                for period in range(min_period, min_period + self.min_words + 1)
            )
            yield min_period, overlap
            min_period = overlap + 1


def _iter_run_seeds(
    ids: np.ndarray, words: TokenizedTexts, thresholds: RunThresholds
) -> Iterator[tuple[int, int]]:
    """Yield (position, lag) for each pair of consecutive k-gram occurrences, in position order within each lag."""
    text_rows = lengths_to_segment_ids(words.counts)
    remaining_words = words.offsets[text_rows + 1] - np.arange(len(ids))
    gram_hashes = mix64((text_rows << 32 | ids).view(np.uint64))
    gram_size = 1
    is_repeated = np.ones(len(ids), bool)
    for min_lag, next_size in thresholds.seed_sizes():
        # A k-gram can repeat only if all the shorter grams that cover it repeat too.
        subgram_offsets = [
            *range(gram_size, next_size - gram_size, gram_size),
            next_size - gram_size,
        ]
        positions = np.flatnonzero(is_repeated & (remaining_words >= next_size))
        for offset in subgram_offsets:
            positions = positions[is_repeated[positions + offset]]
        if not len(positions):
            return
        keys = gram_hashes[positions]
        for offset in subgram_offsets:
            keys = mix64(keys) + gram_hashes[positions + offset]
        gram_hashes[positions], gram_size = mix64(keys), next_size

        order = np.argsort(keys, kind="stable")
        pairs = np.flatnonzero(np.diff(keys[order]) == 0)
        earlier = positions[order[pairs]]
        later = positions[order[pairs + 1]]
        is_repeated[:] = False
        is_repeated[earlier] = is_repeated[later] = True
        lags = later - earlier
        seed_indexes = np.flatnonzero(
            (min_lag <= lags)
            & (lags <= gram_size)
            & (text_rows[earlier] == text_rows[later])
        )
        seed_indexes = seed_indexes[np.argsort(earlier[seed_indexes])]
        yield from zip(earlier[seed_indexes].tolist(), lags[seed_indexes].tolist())


def _common_prefix(left: np.ndarray, right: np.ndarray) -> int:
    """Return the length of the common prefix, in time proportional to that length."""
    n_matched, limit = 0, min(len(left), len(right))
    while n_matched < limit:
        end = min(2 * n_matched + 32, limit)
        mismatches = np.flatnonzero(left[n_matched:end] != right[n_matched:end])
        if len(mismatches):
            return n_matched + int(mismatches[0])
        n_matched = end
    return limit


def _find_runs(words: TokenizedTexts, thresholds: RunThresholds) -> np.ndarray:
    """Return sorted (start, period, length) rows, with word positions counted across all texts."""
    ids, _ = words.numbered()
    runs, covered_until = [], {}
    for position, lag in _iter_run_seeds(ids, words, thresholds):
        if position < covered_until.get(lag, 0):
            continue
        row = np.searchsorted(words.offsets, position, "right") - 1
        text_start, text_end = words.offsets[row : row + 2]
        start = position - _common_prefix(
            ids[text_start:position][::-1], ids[text_start : position + lag][::-1]
        )
        covered_until[lag] = position + _common_prefix(
            ids[position:text_end], ids[position + lag : text_end]
        )
        length = covered_until[lag] + lag - start
        if length >= thresholds.least_length(lag):
            runs.append((start, lag, length))
    return np.array(sorted(runs), np.int64).reshape(-1, 3)


def _remove_dropped_words(
    words: TokenizedTexts, texts: list[bytes], is_dropped: np.ndarray, row: int
) -> bytes:
    """Return the text at ``row`` with each dropped word and its preceding whitespace removed."""
    text_start, text_end = words.offsets[row : row + 2]
    cut_offsets = words.ends[
        text_start
        + run_offsets(np.append(is_dropped[text_start:text_end], False))[1:-1]
        - 1
    ]
    bounds = [0, *(cut_offsets - words.text_starts[row]), None]
    return b"".join(
        texts[row][start:stop] for start, stop in zip(bounds[::2], bounds[1::2])
    )


def _collapse_batch(texts: list[bytes], thresholds: RunThresholds) -> pa.StructArray:
    words = split_words(texts, lower=False)
    text_rows, (starts, periods, lengths) = (
        lengths_to_segment_ids(words.counts),
        _find_runs(words, thresholds).T,
    )
    drop_starts, drop_ends = (
        np.bincount(starts + offsets, minlength=len(text_rows) + 1)
        for offsets in (periods, lengths)
    )
    is_dropped = np.cumsum(drop_starts - drop_ends)[:-1] > 0
    dropped_counts = np.bincount(text_rows[is_dropped], minlength=len(texts))
    collapsed = [
        _remove_dropped_words(words, texts, is_dropped, row) if count else None
        for row, count in enumerate(dropped_counts)
    ]
    relative_starts = starts - words.offsets[text_rows[starts]]
    runs = pa.StructArray.from_arrays(
        [relative_starts, lengths, periods], ["start", "length", "period"]
    )
    columns = [
        list_array(runs, np.searchsorted(starts, words.offsets)),
        dropped_counts,
        pa.array(collapsed, pa.binary()),
    ]
    return pa.StructArray.from_arrays(columns, ["runs", "dropped_words", "collapsed"])


def collapse_runs(
    docs: DataFrame, min_words: int = 6, min_repeats: int = 4
) -> DataFrame:
    """Collapse each periodic run in ``text`` to its first period, and add ``runs`` and ``dropped_words`` to every row.

    A run is a word sequence that cannot be extended at its smallest ``period``, with a ``length`` of at least
    ``min_words`` words and ``min_repeats`` periods. Its ``start`` is a zero-based word index, and runs are sorted by
    start and period. Words are compared exactly. A word is dropped if it lies past the first period of any run that
    contains it, so runs may overlap or nest. Whitespace in the remaining text is preserved.

    Null, empty and blank texts have no runs and are unchanged. Texts of any length are searched in full. Each row
    is processed independently, regardless of its id or any duplicates. Other columns pass through unless they
    share a name with an output column. Empty input returns no rows.
    """
    if min_words < 0 or min_repeats < 3:
        raise ValueError(
            "Need a min_repeats of 3 or more and a min_words that is not negative"
        )
    thresholds = RunThresholds(min_words, min_repeats)

    def collapse_texts(texts: pa.Array) -> pa.Array:
        slices = slice_by_text_size(pa.table({"text": texts}).to_batches())
        return pa.concat_arrays(
            [
                _collapse_batch(to_utf8_bytes(batch["text"]), thresholds)
                for batch in slices
            ]
        )

    use_small_arrow_batches(docs.sparkSession)
    result = arrow_udf(collapse_texts, _RESULT_SCHEMA)(col("text").cast("string"))
    return unwrap_rows(
        docs.select(struct("*").alias("row"), result.alias("found")),
        text=coalesce(col("found.collapsed").cast("string"), "row.text"),
        runs=col("found.runs"),
        dropped_words=col("found.dropped_words"),
    )
