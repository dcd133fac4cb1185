"""Turn raw documents into training token ids: filter, deduplicate, mix and encode.

Each stage consumes the previous stage's output, and all but the last preserve the input schema.
Extra columns pass through to the last stage. Empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, regexp_count, size, struct, when

from optionbook.cli import run_command
from optionbook.llm import bpe
from optionbook.llm.documents import WORD, read_corpus_table, unwrap_rows
from optionbook.llm.line_dedup import remove_repeated_lines
from optionbook.llm.minhash import MinHash
from optionbook.llm.mixing import mix
from optionbook.llm.near_duplicates import drop_near_duplicates
from optionbook.llm.quality_rules import MIN_WORDS, drop_low_quality
from optionbook.llm.queries import BYTE_RANKS, MIX_CONFIG, vocabulary_file
from optionbook.sources.storage import JobRun


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    Texts are never truncated, and thresholds are inclusive. Duplicate rows get the same result.
    """
    return drop_low_quality(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line sequences, update ``n_chars`` for shortened texts, and drop those left too short.

    A shortened text is dropped if it has fewer than ``MIN_WORDS`` words. Rows with nothing removed pass through
    unchanged, even if the text is null or empty. Texts are searched in full. A duplicated line is kept in the
    document with the smallest id, and duplicate rows get the same result.
    """
    deduped_df = remove_repeated_lines(
        docs.select("doc_id", "text", struct("*").alias("row"))
    )
    is_shortened = col("removed_bytes") > 0
    updated_columns = {"text": col("text")}
    if "n_chars" in docs.columns:
        updated_columns["n_chars"] = when(is_shortened, length("text")).otherwise(
            col("row.n_chars")
        )
    is_too_short = is_shortened & (regexp_count("text", lit(WORD)) < MIN_WORDS)
    return unwrap_rows(deduped_df.filter(~is_too_short), **updated_columns)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of exact and near duplicates.

    Null and empty texts are all kept. Texts are compared in full, and duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, MinHash(shingle_words=5, percent=80))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice, keeping its id, to match the source weights.

    Null and empty texts are dropped. Texts are never truncated, and a null source is treated like any other
    source. Duplicate rows are counted separately.
    """
    return mix(docs, **MIX_CONFIG)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode every row, including duplicates, and return ``doc_id``, ``token_ids`` and ``n_tokens``.

    Null or empty text produces no tokens, and texts are never truncated. All other columns are dropped.
    """
    encoded_df = bpe.encode(docs, bpe.read_ranks(vocabulary_file(BYTE_RANKS)))
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage is checkpointed as Parquet under ``out_dir`` (a new checkpoint directory by default) and read
    back by the next. Rerunning with the same ``out_dir`` resumes after the last completed stage.
    """
    job_run = JobRun(spark, out_dir, "corpus_pipeline", data_dir=sf_dir)
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = job_run.table(name, partial(stage, spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    run_command("corpus_pipeline", __doc__.splitlines()[0], {"run": run})
