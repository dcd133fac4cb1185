"""The document schema shared by all operators, and helpers for joining results back to input rows.

A document is a row with an integer ``doc_id`` and a ``text``. Operators compute results on narrow
DataFrames, with the ``doc`` column as the join key. The key combines the id and a content hash, so rows
with a null or duplicate id remain distinct, while exact duplicates share one result. Sorting by the key
sorts by id, nulls first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count_if,
    greatest,
    isnull,
    least,
    length,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from optionbook.llm.frames import join_with_lookup, ensure_parallelism
from optionbook.sources.tables import DataDir, resolve_table_path

WORD = r"[^\x20\x09-\x0D]+"


def read_corpus_table(
    spark: SparkSession, data_dir: DataDir, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from ``data_dir``.

    Text costs far more to process than to scan, so a small ``documents`` scan is repartitioned across all cores.
    """
    df = spark.read.parquet(resolve_table_path(spark, data_dir, name))
    return ensure_parallelism(df) if name == "documents" else df


def doc_key(*extra_cols: str) -> Column:
    """Build the ``doc`` join key. Pass any other columns that the result depends on as ``extra_cols``."""
    content_hash = xxhash64(
        "text", *(part for name in extra_cols for part in (isnull(name), name))
    )
    return struct(
        col("doc_id").cast("long").alias("doc_id"), content_hash.alias("content")
    ).alias("doc")


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(doc_key(), text_or_empty().alias("text"))


def wrap_rows(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``doc`` and a ``row`` struct of all input columns, avoiding name collisions with operator columns."""
    return docs.select(doc_key(*extra_cols), struct("*").alias("row"))


def unwrap_rows(rows: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``row`` struct and add the ``results`` columns, replacing any columns of the same name."""
    fields = {
        name.lower(): col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    return rows.select(
        *(
            fields | {name: result.alias(name) for name, result in results.items()}
        ).values()
    )


def count_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans and return a sorted array of spans per document."""
    window = Window.partitionBy("doc").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", col("start") > previous_max_end)
        .withColumn("span", count_if("opens").over(window))
        .groupBy("doc", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove spans (``doc``, ``start``, ``end``, as 0-based UTF-8 byte offsets) from the texts.

    A line's span includes its trailing line break. For a final line without one, the span ends one byte
    past the text and removes the preceding break instead. Returns all rows and columns with the updated
    ``text``, the ``removed_spans`` relative to the original text, and their total size, ``removed_bytes``.
    """
    original_bytes = col("old")
    removed_spans = col("spans")
    n_bytes = length(original_bytes)

    def clamp_span(span: Column) -> Column:
        start = when(
            span["end"] > n_bytes, greatest(span["start"] - 1, lit(0))
        ).otherwise(span["start"])
        return struct(start.alias("start"), least(span["end"], n_bytes).alias("end"))

    retained_segments = zip_with(
        array_prepend(removed_spans["end"], 0),
        array_append(removed_spans["start"], n_bytes),
        lambda start, end: original_bytes.substr(start + 1, end - start).cast("string"),
    )
    joined_df = (
        join_with_lookup(wrap_rows(docs), _merge_spans(spans), "doc", "left")
        .withColumn("old", col("row.text").cast("binary"))
        .withColumn("spans", coalesce(transform(removed_spans, clamp_span), array()))
    )
    return unwrap_rows(
        joined_df,
        text=when(size(removed_spans) > 0, array_join(retained_segments, "")).otherwise(
            col("row.text")
        ),
        removed_spans=removed_spans,
        removed_bytes=aggregate(
            removed_spans,
            lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        ),
    )
