"""Deduplicate repeated runs of lines using a suffix array over line hashes."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from optionbook.llm.arrays import (
    Batches,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    slice_by_text_size,
    to_utf8_bytes,
)
from optionbook.llm.documents import remove_spans, select_keyed_texts
from optionbook.llm.frames import stored, with_prefix_sum
from optionbook.llm.suffix_array import build_suffix_array, find_longest_earlier_matches
from optionbook.session import register_pickle_by_value

register_pickle_by_value(__name__)

_LETTER_OR_DIGIT = re.compile(r"[^\W_]")


def _split_and_hash_lines(texts: DataFrame) -> DataFrame:
    """Return each line's number, its byte range including the newline, and its 128-bit hash as ``symbol``.

    ``last_worded`` is the start offset of the latest line so far with a letter or digit, or negative if there is none.
    """

    def split_lines(batches: Batches) -> Batches:
        for batch in slice_by_text_size(batches):
            lines_by_doc = [text.split(b"\n") for text in to_utf8_bytes(batch["text"])]
            lines = [line for doc_lines in lines_by_doc for line in doc_lines]
            n_lines = np.array([len(doc_lines) for doc_lines in lines_by_doc])
            offsets = lengths_to_offsets([len(line) + 1 for line in lines])
            doc_starts = np.repeat(offsets[lengths_to_offsets(n_lines)[:-1]], n_lines)
            int_cols = {
                "line_no": concat_ranges(0, n_lines),
                "start": offsets[:-1] - doc_starts,
                "end": offsets[1:] - doc_starts,
            }
            has_alnum = [
                bool(_LETTER_OR_DIGIT.search(line.decode(errors="replace")))
                for line in lines
            ]
            int_cols["last_worded"] = (
                np.maximum.accumulate(np.where(has_alnum, offsets[:-1], -1))
                - doc_starts
            )
            yield pa.record_batch(
                {"doc": batch["doc"].take(lengths_to_segment_ids(n_lines))}
                | {name: values.astype(np.int32) for name, values in int_cols.items()}
                | {"symbol": pa.array(map(xxhash.xxh3_128_digest, lines), pa.binary())}
            )

    line_fields = StructType.fromDDL(
        "line_no int, start int, end int, last_worded int, symbol binary"
    )
    return texts.mapInArrow(
        split_lines, StructType([texts.schema["doc"], *line_fields])
    )


def _find_candidate_sequences(lines: DataFrame) -> DataFrame:
    """Build the suffix array's input sequences. Texts are split at unique lines, which no repeated run can span."""
    duplicate_hashes = stored(
        lines.groupBy("symbol").count().filter("count > 1").drop("count")
    )
    candidates = (
        lines.join(duplicate_hashes, "symbol", "left_semi")
        .repartition("doc", "line_no")
        .distinct()
    )
    indexed = with_prefix_sum(candidates, "position", lit(1), ["doc", "line_no"])
    run_window = Window.partitionBy("doc", col("position") - col("line_no"))
    return indexed.withColumns(
        {
            "first": F.min("position").over(run_window),
            "last": F.max("position").over(run_window),
        }
    )


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 1, min_bytes: int = 20
) -> DataFrame:
    """Remove later occurrences of repeated runs of lines, within and across documents.

    A maximal run of consecutive lines is removed if the same run starts at an earlier position and it has at
    least ``min_lines`` lines. A run with no letter or digit in any script must also have at least ``min_bytes``
    bytes, counting one newline per line, so a blank line or closing brace is only removed as part of a longer
    run. Lines are split on ``\\n`` and compared exactly. Positions are ordered by ``doc_id``, nulls first,
    then by line number. Different texts with the same id are ordered by hash.

    Returns all rows and columns, with the updated ``text``, ``removed_spans`` and ``removed_bytes``; see
    ``documents.remove_spans``. Existing columns with those names are overwritten. A text may become empty. Null
    and empty texts are unchanged, and long texts are searched in full. Rows with the same id and text count as
    one document and get the same result. Empty input returns no rows.
    """
    lines = stored(
        _find_candidate_sequences(
            stored(_split_and_hash_lines(select_keyed_texts(docs).filter("text != ''")))
        )
    )
    matches = find_longest_earlier_matches(build_suffix_array(lines)).filter(
        col("length") >= min_lines
    )
    runs = (
        matches.join(lines.select("position", "doc", "start"), "position")
        .selectExpr("doc", "start", "position + length - 1 AS position")
        .groupBy("position", "doc")
        .agg(F.min("start").alias("start"))
        .join(lines.select("position", "end", "last_worded"), "position")
    )
    has_alnum = col("last_worded") >= col("start")
    return remove_spans(
        docs, runs.filter(has_alnum | (col("end") - col("start") >= min_bytes))
    )
