"""Extract collocations, such as names, technical terms and fixed expressions.

Nearly all distinct n-grams in a corpus are rare, and grouping them by text would shuffle many times the corpus
size. The first pass therefore shuffles only short fingerprints, pre-aggregated per slice of text, into hash
partitions. Each partition merges its input into a Misra-Gries summary with more counters than its total count
divided by the threshold, which is guaranteed to retain every frequent n-gram. The second pass counts these
candidates exactly, by text. Fingerprint collisions only inflate counts, so they can add work but never cause
false negatives.

The number of hash partitions scales with the corpus. Even a phrase that makes up a third of the corpus needs only
one counter per slice, and no language is ever collected into a single partition.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    pmod,
    row_number,
    xxhash64,
    zeroifnull,
)

from optionbook.llm.arrays import (
    PLAIN_WORDS,
    Batches,
    mix64,
    lengths_to_segment_ids,
    split_words,
    slice_by_text_size,
    to_utf8_bytes,
)
from optionbook.llm.documents import count_text_bytes
from optionbook.llm.frames import materialize_lookup, materialize_with_metric
from optionbook.llm.key_filter import build_bloom_filter
from optionbook.llm.misra_gries import (
    KEY_BITS,
    MisraGriesSummary,
    added,
    merge_summaries,
)
from optionbook.llm.word_routes import (
    BLOCK_SCHEMA,
    RoutedBlocks,
    ShuffleStage,
    blocks_to_batch,
    group_blocks_by_shard,
    relayed,
    route,
)
from optionbook.llm.word_shards import Block
from optionbook.operators.keyed import look_up
from optionbook.session import register_pickle_by_value

register_pickle_by_value(__name__)

UNKNOWN_LANGUAGE = "und"

# Bytes of input text per hash partition, and bytes of text that a task counts at a time.
PARTITION_BYTES = 16 << 20
SLICE_BYTES = 2 << 20

# Allocate more counters than the Misra-Gries guarantee requires, to keep most rare n-grams out of the second pass.
_CAPACITY_FACTOR = 3
_RANKS_MERGED = 16

# Phrases never span these punctuation marks and line breaks.
_BREAKS = b".,;:!?\n\v\f\r"
_IS_BREAK = bytes(byte in _BREAKS for byte in range(256))
_WORD_KINDS = bytes(
    kind and not is_break for kind, is_break in zip(PLAIN_WORDS, _IS_BREAK)
)


class _TokenizedBatch:
    """The words in a batch of texts, with each word's language and segment (the text between two breaks)."""

    def __init__(self, batch: pa.RecordBatch, n_partitions: int):
        self.words = split_words(to_utf8_bytes(batch["text"]), kinds=_WORD_KINDS)
        text_indices = lengths_to_segment_ids(self.words.counts)
        languages = batch["lang"].dictionary_encode()
        self.languages = languages.dictionary
        self.language = np.asarray(languages.indices, np.int64)[text_indices]
        break_offsets = np.flatnonzero(
            np.frombuffer(self.words.joined.translate(_IS_BREAK), bool)
        )
        self._piece = np.searchsorted(break_offsets, self.words.starts) + text_indices
        self._n_keys = np.uint64(n_partitions << KEY_BITS)

    def grams(self, max_words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the n-gram start positions and fingerprints for each n from 1 to ``max_words``."""
        word_hashes = self.words.hashes()
        positions = np.arange(len(self._piece))
        has_next_word = np.append(np.diff(self._piece) == 0, False)
        ngram_hashes = np.array(
            list(map(xxhash.xxh64_intdigest, to_utf8_bytes(self.languages))), np.uint64
        )[self.language]
        for last_offset in range(max_words):
            ngram_hashes = mix64(ngram_hashes + word_hashes[positions + last_offset])
            yield positions, (ngram_hashes % self._n_keys).view(np.int64)
            can_extend = has_next_word[positions + last_offset]
            positions = positions[can_extend]
            ngram_hashes = ngram_hashes[can_extend]


def _partition_summary(summary: MisraGriesSummary, stage: ShuffleStage) -> RoutedBlocks:
    return ((task, part.packed()) for task, part in stage.deal(summary))


def _find_candidate_ngrams(
    texts: DataFrame, n_partitions: int, max_words: int, min_count: int
) -> DataFrame:
    """Return the fingerprint (``key``) of every n-gram that may be frequent according to its partition's summary."""
    stages = route(np.ones(n_partitions), n_partitions)

    def summarise_slices(batches: Batches) -> Batches:
        for batch in slice_by_text_size(batches, SLICE_BYTES):
            keys = np.concatenate(
                [
                    keys
                    for _, keys in _TokenizedBatch(batch, n_partitions).grams(max_words)
                ]
            )
            if len(keys):
                yield blocks_to_batch(
                    _partition_summary(MisraGriesSummary.of(keys), stages[0])
                )

    def repartition_blocks(blocks: list[Block], stage: ShuffleStage) -> RoutedBlocks:
        return _partition_summary(
            added([MisraGriesSummary.unpacked(block) for block in blocks]), stage
        )

    def summarise_partitions(batches: Batches) -> Batches:
        for _, shard_blocks in group_blocks_by_shard(batches):
            blocks = list(shard_blocks)
            total_count = sum(
                int(MisraGriesSummary.unpacked(block).counts.sum()) for block in blocks
            )
            summary = merge_summaries(
                map(MisraGriesSummary.unpacked, blocks),
                _CAPACITY_FACTOR * total_count // min_count + 1,
            )
            yield pa.record_batch({"key": summary.candidates(min_count)})

    blocks_df = relayed(
        texts.mapInArrow(summarise_slices, BLOCK_SCHEMA), stages, repartition_blocks
    )
    return (
        stages[-1]
        .deliver(blocks_df)
        .sortWithinPartitions("shard")
        .mapInArrow(summarise_partitions, "key long")
    )


def count_frequent_phrases(
    docs: DataFrame, max_words: int = 4, min_count: int = 30
) -> DataFrame:
    """Return ``lang``, ``phrase`` and the exact ``count`` for phrases that occur at least ``min_count`` times.

    Phrases have up to ``max_words`` words. The empty phrase holds its language's total word count. See
    ``find_collocations`` for the definition of a phrase.
    """
    spark = docs.sparkSession
    language = coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE))
    texts_df = docs.select(language.alias("lang"), col("text").cast("string"))
    n_partitions = max(
        math.ceil(count_text_bytes(texts_df) / PARTITION_BYTES),
        spark.sparkContext.defaultParallelism,
    )
    candidates_df, n_candidates = materialize_with_metric(
        _find_candidate_ngrams(texts_df, n_partitions, max_words, min_count), count("*")
    )
    bloom_filter = build_bloom_filter(candidates_df, n_candidates)

    def count_slice(tokens: _TokenizedBatch) -> Batches:
        (word_ids, vocabulary), space = tokens.words.numbered(), pa.scalar(
            b" ", pa.large_binary()
        )
        totals = np.bincount(tokens.language, minlength=len(tokens.languages))
        yield pa.record_batch(
            {"lang": tokens.languages, "phrase": [b""] * len(totals), "count": totals}
        )
        # Id of the (n-1)-gram at each position, or -1. A frequent phrase's prefix and suffix are both frequent.
        prefix_ids = np.append(tokens.language, 0)
        for last_offset, (positions, keys) in enumerate(tokens.grams(max_words)):
            is_candidate = (prefix_ids[positions] >= 0) & (
                prefix_ids[positions + 1] >= 0
            )
            positions = positions[is_candidate][bloom_filter.passes(keys[is_candidate])]
            exact_keys = (
                prefix_ids[positions] * len(vocabulary)
                + word_ids[positions + last_offset]
            )
            _, first_indices, ngram_ids, counts = np.unique(
                exact_keys, return_index=True, return_inverse=True, return_counts=True
            )
            prefix_ids[:] = -1
            prefix_ids[positions], first_indices = ngram_ids, positions[first_indices]
            phrases = pc.binary_join_element_wise(
                *(
                    vocabulary.take(word_ids[first_indices + n])
                    for n in range(last_offset + 1)
                ),
                space,
            )
            columns = {
                "lang": tokens.languages.take(tokens.language[first_indices]),
                "phrase": phrases.cast(pa.binary()),
            }
            yield pa.record_batch(columns | {"count": counts})

    def count_phrases(batches: Batches) -> Batches:
        for batch in slice_by_text_size(batches, SLICE_BYTES):
            yield from count_slice(_TokenizedBatch(batch, n_partitions))

    return (
        texts_df.mapInArrow(count_phrases, "lang string, phrase binary, count long")
        .groupBy("lang", col("phrase").cast("string").alias("phrase"))
        .agg(F.sum("count").alias("count"))
        .filter(col("count") >= min_count)
    )


def score_phrases(phrase_counts: DataFrame, nested_percent: int = 80) -> DataFrame:
    """Return ``lang``, ``phrase``, ``a``, ``l``, ``r`` and ``score`` for phrases not subsumed by a longer phrase."""
    splits_df = (
        phrase_counts.selectExpr(
            "lang", "phrase", "count AS a", "split(phrase, ' ') AS words"
        )
        .filter("size(words) > 1")
        .selectExpr("*", "explode(sequence(1, size(words) - 1)) AS cut")
        .selectExpr(
            "lang",
            "phrase",
            "a",
            "cut",
            "array_join(slice(words, 1, cut), ' ') AS head",
            "array_join(slice(words, cut + 1, size(words)), ' ') AS tail",
        )
    )
    # Prefixes and suffixes suffice: a phrase in the middle of a longer one is also a suffix of an intermediate
    # phrase, which is at least as frequent as the longer one.
    enclosing_df = splits_df.selectExpr(
        "lang", "explode(array(head, tail)) AS phrase", "a AS longer"
    )
    for part_col, count_col in (("head", "l"), ("tail", "r")):
        splits_df = look_up(
            splits_df,
            phrase_counts.selectExpr(
                "lang", f"phrase AS {part_col}", f"count AS {count_col}"
            ),
            ["lang", part_col],
        )
    score_sql = "2000000 * CAST(a AS decimal(20)) div (CAST(l AS decimal(20)) + r)"
    return (
        splits_df.selectExpr(
            "lang", "phrase", f"struct({score_sql} AS score, cut, a, l, r) AS weakest"
        )
        .unionByName(enclosing_df, allowMissingColumns=True)
        .groupBy("lang", "phrase")
        .agg(
            F.min("weakest").alias("weakest"),
            zeroifnull(F.max("longer")).alias("longer"),
        )
        .filter(
            f"100 * CAST(longer AS decimal(20)) < {nested_percent:d} * CAST(weakest.a AS decimal(20))"
        )
        .select(
            "lang", "phrase", "weakest.a", "weakest.l", "weakest.r", "weakest.score"
        )
    )


def _top_k_per_language(scores: DataFrame, max_rows: int, top: int) -> DataFrame:
    """Return each language's ``top`` rows and their ``rank``, ranking in rounds to keep window partitions small."""
    n_groups = max(math.ceil(max_rows / top), 1)
    while True:
        n_groups = math.ceil(n_groups / _RANKS_MERGED)
        salt = pmod(xxhash64("phrase", lit(n_groups)), lit(n_groups))
        window = Window.partitionBy("lang", salt).orderBy(
            desc("score"), desc("a"), "phrase"
        )
        scores = scores.withColumn("rank", row_number().over(window)).filter(
            col("rank") <= top
        )
        if n_groups == 1:
            return scores.withColumn("rank", col("rank").cast("long"))


def find_collocations(
    docs: DataFrame,
    max_words: int = 4,
    min_count: int = 30,
    nested_percent: int = 80,
    top: int = 2_000,
) -> DataFrame:
    """Return the ``top`` collocations for each language.

    The output columns are ``lang``, ``rank`` (1-based), ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    A phrase is 2 to ``max_words`` words, with A to Z lowercased, containing no line break or any of ``.,;:!?``.
    ``a`` is its occurrence count, including overlaps, and must be at least ``min_count``; ``n`` is the language's
    total word count. When the phrase is split in two, ``l`` and ``r`` are the counts of the left and right parts.
    ``score`` is the lowest Dice coefficient over all splits, in integer millionths, with ties going to the first
    split. A phrase is excluded if a longer frequent phrase containing it accounts for at least ``nested_percent``
    percent of its occurrences. Ranking ties are broken by ``a``, descending, and then by the phrase's bytes.

    A null ``lang`` becomes ``und``. Null, empty and blank texts contribute nothing, and texts are never truncated.
    Duplicate rows are each counted. Other columns, including ``doc_id``, are ignored. Empty input returns no rows.
    """
    if max_words < 2 or min(min_count, nested_percent, top) < 1:
        raise ValueError(
            "Need a max_words of 2 or more, and a positive min_count, nested_percent and top"
        )
    frequent_df, n_frequent = materialize_with_metric(
        count_frequent_phrases(docs, max_words, min_count), count("*")
    )
    totals_df = materialize_lookup(
        frequent_df.filter("phrase = ''").selectExpr("lang", "count AS n")
    )
    top_phrases_df = _top_k_per_language(
        score_phrases(frequent_df, nested_percent), n_frequent, top
    )
    return top_phrases_df.join(totals_df, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )
