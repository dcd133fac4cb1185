"""Select documents that resemble a target corpus using importance resampling.

Two bag-of-n-grams models over hashed unigrams and bigrams are fitted, one on the target and one on the
raw corpus. A document's weight is its likelihood ratio under the two models. Adding Gumbel noise to the
log weights and taking the top k samples k documents without replacement, in proportion to the weights.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, lit, log
from pyspark.sql.types import StructType

from optionbook.llm.arrays import (
    PLAIN_WORDS,
    Batches,
    mix64,
    lengths_to_segment_ids,
    split_words,
    slice_by_text_size,
    to_utf8_bytes,
)
from optionbook.llm.documents import select_keyed_texts
from optionbook.llm.frames import (
    stored,
    uniform,
    use_small_arrow_batches,
    with_prefix_sum,
)
from optionbook.session import register_pickle_by_value

register_pickle_by_value(__name__)

N_BUCKETS = 1 << 16

# Runs of ASCII punctuation are separate tokens.
_TOKEN_BYTE_CLASSES = bytes(
    2 if kind and byte < 128 and not bytes([byte]).isalnum() else kind
    for byte, kind in enumerate(PLAIN_WORDS)
)


def _hash_features(
    batch: pa.RecordBatch, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token count per text and two hash buckets per token: its unigram and the bigram ending at it."""
    tokens = split_words(to_utf8_bytes(batch["text"]), kinds=_TOKEN_BYTE_CLASSES)
    hashes = tokens.hashes()
    prev_hashes = np.roll(hashes, 1)
    prev_hashes[tokens.offsets[:-1][tokens.counts > 0]] = 0
    ngram_hashes = np.stack([hashes, mix64(mix64(prev_hashes) + hashes)])
    return tokens.counts, (
        (ngram_hashes >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)
    ).view(np.int64)


def count_features(docs: DataFrame, n_buckets: int = N_BUCKETS) -> np.ndarray:
    """Count n-grams per hash bucket across all texts. Only the ``n_buckets`` totals are collected to the driver."""

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(n_buckets, np.int64)
        for batch in slice_by_text_size(batches):
            counts += np.bincount(
                _hash_features(batch, n_buckets)[1].ravel(), minlength=n_buckets
            )
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": nonzero_buckets, "n": counts[nonzero_buckets]})

    use_small_arrow_batches(docs.sparkSession)
    partial_counts = docs.select(col("text").cast("string")).mapInArrow(
        count_partition, "bucket long, n long"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_buckets)
    counts[np.asarray(totals["bucket"])] = np.asarray(totals["n"])
    return counts


def compute_log_ratios(
    target_counts: np.ndarray, raw_counts: np.ndarray, prior: float = 10.0
) -> np.ndarray:
    """Return each bucket's log ratio of target model probability to raw model probability.

    The target is smoothed towards the raw model with ``prior`` pseudo-counts per bucket, so a bucket with little
    evidence has a log ratio near zero, and an empty target gives all documents the same weight.
    """
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + len(raw_counts))
    pseudo_counts = prior * len(raw_counts)
    return np.log(
        (target_counts + pseudo_counts * raw_probs)
        / (target_counts.sum() + pseudo_counts)
        / raw_probs
    )


def compute_importance_weights(
    docs: DataFrame, log_ratios: np.ndarray, example_tokens: int | None = None
) -> DataFrame:
    """Return ``doc``, ``n_tokens`` and ``log_weight`` for each row.

    The weight is the likelihood ratio of the whole text, so it grows with the length of a text that resembles the
    target. If ``example_tokens`` is set, the log weight is length-normalized to that many tokens.
    """
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def compute_log_weights(batches: Batches) -> Batches:
        for batch in slice_by_text_size(batches):
            n_tokens, buckets = _hash_features(batch, len(broadcast_ratios.value))
            sums = np.bincount(
                lengths_to_segment_ids(n_tokens),
                broadcast_ratios.value[buckets].sum(axis=0),
                len(batch),
            )
            scale = example_tokens / np.maximum(n_tokens, 1) if example_tokens else 1
            log_weights = pa.array(sums * scale, pa.float64(), mask=n_tokens == 0)
            yield pa.record_batch(
                {"doc": batch["doc"], "n_tokens": n_tokens, "log_weight": log_weights}
            )

    texts = select_keyed_texts(docs)
    weight_fields = StructType.fromDDL("n_tokens long, log_weight double")
    return texts.mapInArrow(
        compute_log_weights, StructType([texts.schema["doc"], *weight_fields])
    )


def gumbel_top_k(weights: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Add the 1-based sampling rank ``draw`` and flag the top ``k`` as ``kept``. ``k`` may cover most of the corpus."""
    sort_key = col("log_weight") - log(-log(uniform("doc", lit(seed))))
    ranked = with_prefix_sum(
        stored(weights).withColumn("key", sort_key),
        "draw",
        lit(1),
        [desc("key"), "doc"],
    )
    is_selected = (col("draw") < k) & isnotnull("key")
    return ranked.withColumns({"kept": is_selected, "draw": col("draw") + 1}).drop(
        "key"
    )


def resample(
    docs: DataFrame,
    target: DataFrame,
    k: int,
    n_buckets: int = N_BUCKETS,
    seed: int = 0,
    example_tokens: int | None = None,
) -> DataFrame:
    """Return ``doc``, ``doc_id``, ``n_tokens``, ``log_weight``, ``draw`` and ``kept`` for each row of ``docs``.

    Both models are fitted on all of their texts, regardless of length. The noise is hash-based, so results are
    reproducible. A null, empty or blank text has a null weight and is never selected; if fewer than ``k`` other
    texts exist, all of them are selected. Duplicate rows count separately and get consecutive ranks. Ties go to
    the smaller id, nulls first. Other columns are ignored, and empty input returns no rows.
    """
    log_ratios = compute_log_ratios(
        count_features(target, n_buckets), count_features(docs, n_buckets)
    )
    ranked = gumbel_top_k(
        compute_importance_weights(docs, log_ratios, example_tokens), k, seed
    )
    return ranked.select("doc", "doc.doc_id", "n_tokens", "log_weight", "draw", "kept")
