"""Removal of repeated passages by MinHash banding.

Paragraphs of any length are sketched, joined on band collisions, verified by exact Jaccard similarity and
clustered. All but the first paragraph of a connected component are duplicates, and consecutive duplicates are
removed if together they reach the minimum passage length. A single edit can push a short paragraph below the
similarity threshold, so the span from one run of duplicates to the next from the same source text is also
verified as a whole.

A passage pasted into the middle of a paragraph barely changes that similarity, so every sliding window
of ``min_words`` words also gets a single band of its own: its minimum shingle hash, called the anchor.
Identical windows always share an anchor, and so do most adjacent windows, which lets one row represent
a whole run of them. Runs with the same anchor are compared by digest, and window by window only where
they differ, which happens at passage boundaries.

Both searches start from sketches alone. The few texts that either needs to reread are fetched in one shared pass.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, count, explode, lead, struct
from pyspark.sql.types import StructType

from optionbook.llm.arrays import (
    Batches,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_offsets,
    span_hashes,
    split_words,
    slice_by_text_size,
    to_utf8_bytes,
)
from optionbook.llm.documents import remove_spans, select_keyed_texts
from optionbook.llm.frames import (
    eager_shuffle_cleanup,
    join_with_lookup,
    split_by_bloom_filter,
    stored,
)
from optionbook.llm.linking import cluster_similar_texts, sketch_batches, sketch_schema
from optionbook.llm.minhash import MinHash
from optionbook.operators.keyed import look_up
from optionbook.session import register_pickle_by_value

register_pickle_by_value(__name__)

PARAGRAPH_SCHEME = MinHash(shingle_words=5, percent=80, n_hashes=128, max_miss=1e-4)

_SPAN_COLUMNS = ["doc", "start", "end"]


def _span_schema(texts: DataFrame, *extra_fields: str) -> StructType:
    return StructType(
        [
            texts.schema["doc"],
            *StructType.fromDDL(", ".join(["start int", "end int", *extra_fields])),
        ]
    )


def _span_batch(
    docs: pa.Array,
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    **extra_columns,
) -> pa.RecordBatch:
    spans = {
        "doc": docs.take(rows),
        "start": starts.astype(np.int32),
        "end": ends.astype(np.int32),
    }
    return pa.record_batch(spans | extra_columns)


def _get_first_spans(spans: DataFrame, *keys: str) -> DataFrame:
    """Return the earliest span for each key."""
    return (
        spans.groupBy(*keys)
        .agg(F.min(struct(*_SPAN_COLUMNS)).alias("span"))
        .select(*keys, "span.*")
    )


def _exclude_first_spans(spans: DataFrame, first_spans: DataFrame) -> DataFrame:
    """Return the spans not in ``first_spans``. Joining on position avoids sending all copies of a passage to one task."""
    return spans.select(_SPAN_COLUMNS).join(first_spans, _SPAN_COLUMNS, "left_anti")


def _split_paragraphs(batches: Batches) -> Batches:
    """Yield the ``text`` of each non-blank line and an ``item`` struct of its span, ``words_before`` and ``n_words``."""
    for batch in slice_by_text_size(batches):
        lines_by_text = pc.split_pattern(batch["text"].cast(pa.binary()), b"\n")
        lines = lines_by_text.flatten()
        words = split_words(to_utf8_bytes(batch["text"]), lower=False)
        # Texts and lines both have a one-byte separator.
        line_offsets = words.text_starts[0] + lengths_to_offsets(
            np.asarray(pc.binary_length(lines)) + 1
        )
        word_offsets = np.searchsorted(words.starts, line_offsets)
        if len(non_blank := np.flatnonzero(np.diff(word_offsets))):
            rows = lengths_to_segment_ids(np.asarray(lines_by_text.value_lengths()))[
                non_blank
            ]
            positions = (
                rows,
                line_offsets[non_blank] - words.text_starts[rows],
                line_offsets[non_blank + 1] - words.text_starts[rows],
            )
            words_before = np.int32(word_offsets[non_blank] - words.offsets[rows])
            word_counts = np.int32(np.diff(word_offsets)[non_blank])
            spans = _span_batch(
                batch["doc"], *positions, words_before=words_before, n_words=word_counts
            ).to_struct_array()
            yield pa.record_batch({"item": spans, "text": lines.take(non_blank)})


def _group_duplicate_runs(clusters: DataFrame) -> DataFrame:
    """Return each duplicate paragraph with its ``original`` and its ``run`` of consecutive duplicates.

    Blank lines do not end a run.
    """
    span = struct(*_SPAN_COLUMNS)
    doc_window = Window.partitionBy("doc").orderBy("start")
    originals = clusters.groupBy("label").agg(
        F.min(span).alias("original"), count("*").alias("size")
    )
    duplicates = join_with_lookup(
        clusters, originals.filter("size > 1").drop("size"), "label", "inner"
    )
    duplicates = (
        duplicates.filter(span != col("original"))
        .drop("label")
        .repartition("doc")
        .distinct()
    )
    words_through = col("words_before") + col("n_words")
    return duplicates.withColumns(
        {
            "words_through": words_through,
            "run": words_through - F.sum("n_words").over(doc_window),
        }
    )


def _find_duplicate_paragraphs(texts: DataFrame, scheme: MinHash) -> DataFrame:
    item_schema = _span_schema(texts, "words_before int, n_words int")
    paragraphs = texts.mapInArrow(
        _split_paragraphs, StructType().add("item", item_schema).add("text", "binary")
    )
    sketches = texts.mapInArrow(
        lambda batches: sketch_batches(_split_paragraphs(batches), scheme),
        sketch_schema(paragraphs),
    )
    return stored(
        _group_duplicate_runs(
            cluster_similar_texts(paragraphs, scheme, sketches).select(
                "label", "item.*"
            )
        )
    )


def _filter_long_runs(duplicates: DataFrame, min_words: int) -> DataFrame:
    runs = duplicates.groupBy("doc", "run").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.sum("n_words").alias("n_words"),
    )
    return runs.filter(col("n_words") >= min_words).select(_SPAN_COLUMNS)


def _pair_adjacent_runs(duplicates: DataFrame, min_words: int) -> DataFrame:
    """Return the span covering each pair of successive runs from one ``source``, and the matching source span."""
    segments = duplicates.groupBy(
        "doc", "run", col("original.doc").alias("source")
    ).agg(
        F.min(
            struct("start", "words_before", col("original.start").alias("source_start"))
        ).alias("opening"),
        F.max(
            struct("end", "words_through", col("original.end").alias("source_end"))
        ).alias("closing"),
    )
    return (
        segments.withColumn(
            "closing",
            lead("closing").over(Window.partitionBy("doc", "source").orderBy("run")),
        )
        .select("doc", "source", "opening.*", "closing.*")
        .filter(col("words_through") - col("words_before") >= min_words)
        .filter("source_start < source_end AND (source != doc OR source_end <= start)")
    )


def _filter_similar_spans(
    candidate_spans: DataFrame, texts: DataFrame, scheme: MinHash
) -> DataFrame:
    """Return the candidate spans that are similar to their source spans."""

    def verify_similarity(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            pairs = zip(to_utf8_bytes(batch["copy"]), to_utf8_bytes(batch["original"]))
            is_similar = [scheme.similar(*map(scheme.shingles, pair)) for pair in pairs]
            yield batch.select(["span"]).filter(pa.array(is_similar))

    excerpt_sql = "substr(binary(text), start + 1, end - start)"
    source_columns = ["source AS doc", "source_start AS start", "source_end AS end"]
    excerpts = join_with_lookup(texts, candidate_spans, "doc", "inner")
    excerpts = excerpts.selectExpr(
        "struct(doc, start, end) AS span", f"{excerpt_sql} AS copy", *source_columns
    ).distinct()
    excerpt_pairs = join_with_lookup(texts, excerpts, "doc", "inner").selectExpr(
        "span", "copy", f"{excerpt_sql} AS original"
    )
    return (
        excerpt_pairs.repartition("span")
        .mapInArrow(verify_similarity, excerpt_pairs.select("span").schema)
        .select("span.*")
    )


class _Windows(NamedTuple):
    """The sliding windows of a batch, each with its text row, byte range, hash, anchor position and anchor hash."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    anchor_words: np.ndarray
    anchors: np.ndarray


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _build_windows(batch: pa.RecordBatch, width: int) -> _Windows:
    texts = to_utf8_bytes(batch["text"])
    words = split_words(texts)
    hashes = words.hashes()
    window_counts = np.maximum(words.counts - width + 1, 0)
    rows = lengths_to_segment_ids(window_counts)
    first_words = concat_ranges(words.offsets[:-1], window_counts)
    shingle_words = max(1, width * 2 // 5)
    positions = np.arange(max(len(hashes) - shingle_words + 1, 0))
    shingles = span_hashes(hashes, positions, shingle_words).view(np.int64)
    anchor_words = (
        _sliding_minimum(shingles << 32 | positions, width - shingle_words + 1)[
            first_words
        ]
        & 0xFFFFFFFF
    )
    # A window includes one trailing space, but never a trailing line break.
    ends = words.ends[first_words + width - 1]
    ends += np.frombuffer(words.joined, np.uint8)[ends] == ord(" ")
    text_starts = words.text_starts[rows]
    text_lengths = np.array([len(text) for text in texts])[rows]
    return _Windows(
        rows=rows,
        starts=words.starts[first_words] - text_starts,
        ends=np.minimum(ends - text_starts, text_lengths),
        hashes=span_hashes(hashes, first_words, width).view(np.int64),
        anchor_words=anchor_words,
        anchors=shingles[anchor_words],
    )


def _build_anchor_runs(texts: DataFrame, width: int) -> DataFrame:
    """Return the span, ``anchor`` and ``digest`` of each run of windows that share an anchor."""

    def find_runs(batches: Batches) -> Batches:
        for batch in slice_by_text_size(batches):
            windows = _build_windows(batch, width)
            offsets = run_offsets(windows.anchor_words)
            first, last = offsets[:-1], offsets[1:] - 1
            spans = windows.rows[first], windows.starts[first], windows.ends[last]
            digests = np.add.reduceat(windows.hashes, first)
            yield _span_batch(
                batch["doc"], *spans, anchor=windows.anchors[first], digest=digests
            )

    return texts.mapInArrow(find_runs, _span_schema(texts, "anchor long, digest long"))


def _expand_runs_to_windows(runs: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Return the span, ``anchor`` and ``digest`` of every window in the given runs."""

    def expand_runs(batches: Batches) -> Batches:
        for batch in slice_by_text_size(batches):
            windows = _build_windows(batch, width)
            offsets = run_offsets(windows.anchor_words)
            run_rows = lengths_to_segment_ids(
                np.asarray(batch["starts"].value_lengths())
            )
            run_keys = run_rows << 32 | np.asarray(batch["starts"].flatten())
            run_indexes = np.searchsorted(
                (windows.rows << 32 | windows.starts)[offsets[:-1]], run_keys
            )
            selected = concat_ranges(
                offsets[run_indexes], np.diff(offsets)[run_indexes]
            )
            spans = (
                windows.rows[selected],
                windows.starts[selected],
                windows.ends[selected],
            )
            yield _span_batch(
                batch["doc"],
                *spans,
                anchor=windows.anchors[selected],
                digest=windows.hashes[selected],
            )

    texts_with_runs = join_with_lookup(
        texts,
        runs.groupBy("doc").agg(collect_set("start").alias("starts")),
        "doc",
        "inner",
    )
    return texts_with_runs.mapInArrow(
        expand_runs, _span_schema(texts, "anchor long, digest long")
    )


def _find_shared_anchors(runs: DataFrame) -> DataFrame:
    return runs.groupBy("anchor").count().filter("count > 1").drop("count")


def _find_candidate_runs(texts: DataFrame, width: int) -> DataFrame:
    runs = stored(_build_anchor_runs(texts, width))
    # A Bloom filter false positive is always a first occurrence, so no exact join is needed afterwards.
    return split_by_bloom_filter(runs, stored(_find_shared_anchors(runs)), "anchor")[0]


def _find_repeated_spans(
    texts: DataFrame, min_words: int, scheme: MinHash
) -> DataFrame:
    duplicates = _find_duplicate_paragraphs(texts, scheme)
    candidate_spans = stored(_pair_adjacent_runs(duplicates, min_words))

    runs = _find_candidate_runs(texts, min_words)
    distinct_runs = stored(_get_first_spans(runs, "anchor", "digest").drop("digest"))
    mismatched_runs = stored(
        look_up(
            distinct_runs, _find_shared_anchors(distinct_runs), ["anchor"], "left_semi"
        )
    )

    candidate_keys = (
        mismatched_runs.select("doc")
        .union(candidate_spans.select(explode(array("doc", "source"))))
        .distinct()
    )
    candidate_texts = stored(
        join_with_lookup(texts, candidate_keys, "doc", "left_semi")
    )
    windows = stored(
        _expand_runs_to_windows(mismatched_runs, candidate_texts, min_words)
    )
    return (
        _filter_long_runs(duplicates, min_words)
        .union(_filter_similar_spans(candidate_spans, candidate_texts, scheme))
        .union(_exclude_first_spans(runs, distinct_runs))
        .union(
            _exclude_first_spans(windows, _get_first_spans(windows, "anchor", "digest"))
        )
    )


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, scheme: MinHash = PARAGRAPH_SCHEME
) -> DataFrame:
    """Deduplicate passages within and across documents, keeping the first occurrence.

    Three kinds of span are removed if they have at least ``min_words`` words:

    - a run of paragraphs (lines) that ``scheme`` clusters with earlier ones, including any blank lines inside it;
    - the span from one source text's duplicates in such a run to those in the next run that has any, if the
      whole span is similar to the span covering their earliest originals;
    - consecutive words that occurred earlier, ignoring whitespace and ASCII case.

    Occurrences are ordered by ``doc_id``, nulls first, then by offset. A hash breaks ties between different
    texts with the same id.

    Returns every row and column, with the updated ``text``, ``removed_spans`` and ``removed_bytes``; see
    ``documents.remove_spans``. Existing columns with those names are replaced. Null, empty and short texts are
    unchanged, and long texts are searched in full. Rows with the same id and text count as one
    document and get the same result. Empty input returns no rows.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    with eager_shuffle_cleanup(docs.sparkSession):
        return remove_spans(
            docs, _find_repeated_spans(select_keyed_texts(docs), min_words, scheme)
        )
