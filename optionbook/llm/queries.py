"""Queries that run each operator on its full input table in a data directory, with production settings.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html) as Parquet. Vocabularies are read from
``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, avg, coalesce, col, crc32, lit, sha2, size

from optionbook.llm import bpe, suffix_tree
from optionbook.llm.collocations import find_collocations
from optionbook.llm.documents import read_corpus_table
from optionbook.llm.frames import join_with_lookup, ensure_parallelism
from optionbook.llm.importance import resample
from optionbook.llm.line_dedup import remove_repeated_lines
from optionbook.llm.main_text import extract_main_text
from optionbook.llm.minhash import MinHash
from optionbook.llm.mixing import plan_mix
from optionbook.llm.near_duplicates import find_near_duplicates
from optionbook.llm.neighbours import nearest_neighbours
from optionbook.llm.passages import remove_repeated_passages
from optionbook.llm.periodic_runs import collapse_runs
from optionbook.llm.quality_rules import evaluate_quality
from optionbook.llm.token_files import read_token_files, write_token_files
from optionbook.sources.storage import get_scratch_dir
from optionbook.sources.tables import DataDir

MIX_CONFIG = {"weights": (3, 1, 2), "scale": 1.5, "max_copies": 2}
BYTE_RANKS = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 1


def vocabulary_file(name: str, tokenizer_dir: str | None = None) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(
    spark: SparkSession, data_dir: DataDir, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every text, and return digests of both results for comparison with another tokenizer."""
    ranks = bpe.read_ranks(vocabulary_file(BYTE_RANKS, tokenizer_dir))
    return bpe.encode(
        read_corpus_table(spark, data_dir), ranks, round_trip=True
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def importance_sample(
    spark: SparkSession, data_dir: DataDir, k: int | None = None
) -> DataFrame:
    """Sample ``k`` documents that resemble those labelled high quality.

    ``k`` defaults to the corpus size times the fraction of high-quality labels, or the full size if there are no labels.
    """
    docs = read_corpus_table(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    is_high_quality = col("quality") == 1
    if k is None:
        k = round(
            labels.agg(coalesce(avg(is_high_quality.cast("double")), lit(1.0))).first()[
                0
            ]
            * docs.count()
        )
    target = join_with_lookup(
        docs.select("doc_id", "text"),
        labels.filter(is_high_quality).select("doc_id"),
        "doc_id",
        "left_semi",
    )
    return resample(docs, target, k).drop("doc")


def source_mix(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the number of words sampled per document for a 150% mix with source weights 3, 1, 2 and at most two copies."""
    plan = plan_mix(read_corpus_table(spark, data_dir), **MIX_CONFIG)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def suffix_tree_scores(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Score every text with a suffix tree trained on six sevenths of the corpus; the rest is marked ``held_out``."""
    docs = read_corpus_table(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    model = suffix_tree.fit(docs.filter(~held_out))
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    return suffix_tree.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def quality_verdicts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each text's statistics and whether it passes the thresholds for its language and source."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    results = evaluate_quality(read_corpus_table(spark, data_dir))
    return results.select("doc_id", *count_columns, "base_failed", "kept", "outliers")


def embedding_neighbours(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find the ten nearest neighbours among all vectors for each vector whose id is divisible by 100."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def near_duplicate_groups(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Assign each document to a near-duplicate group, at 80% similarity of word bigrams."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir), MinHash(shingle_words=2, percent=80)
    ).drop("doc")


def _select_removal_stats(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(
        "doc_id",
        "removed_bytes > 0 AS has_repeats",
        "removed_bytes",
        "removed_spans",
        "text",
    )


def texts_without_repeated_lines(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Deduplicate runs of lines, and return each text with its removal statistics."""
    return _select_removal_stats(
        remove_repeated_lines(
            read_corpus_table(spark, data_dir).select("doc_id", "text")
        )
    )


def texts_without_repeated_passages(
    spark: SparkSession, data_dir: DataDir
) -> DataFrame:
    """Deduplicate passages of at least 50 words, and return each text with its removal statistics."""
    return _select_removal_stats(
        remove_repeated_passages(
            read_corpus_table(spark, data_dir).select("doc_id", "text")
        )
    )


def token_file_round_trip(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, read them back, and return each document's offset and checksum."""
    out_dir = out_dir or f"{get_scratch_dir(spark)}/tokens-{uuid.uuid4().hex}"
    vocabulary_path = vocabulary_file(WORD_TOKENIZER, tokenizer_dir)
    write_token_files(
        read_corpus_table(spark, data_dir), out_dir, vocabulary_path, EOS_TOKEN_ID
    )
    tokenized_docs = read_token_files(spark, out_dir, as_bytes=True)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def page_main_texts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Extract each web page's main content as plain text, without boilerplate such as menus, ads and comments."""
    pages = ensure_parallelism(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return extract_main_text(pages).selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "n_blocks",
        "n_main_blocks",
    )


def texts_without_loops(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Collapse sequences repeated at least four times in a row to one period, and return each text with its runs."""
    return collapse_runs(read_corpus_table(spark, data_dir).select("doc_id", "text"))


def phrase_collocations(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the 2,000 most cohesive phrases per language that have two to four words and at least 30 occurrences."""
    return find_collocations(
        read_corpus_table(spark, data_dir),
        max_words=4,
        min_count=30,
        nested_percent=80,
        top=2_000,
    )
