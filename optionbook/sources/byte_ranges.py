"""Parallel reads of a large file whose parser state at any byte depends on all preceding bytes.

A file is split at fixed offsets, which may fall inside a quoted string, so each split is parsed once for every
possible starting state. Only the resulting state transitions, a few numbers per split, are grouped by file.
A sequential scan over them then resolves the actual parser state at each offset.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    decode,
    encode,
    expr,
    sort_array,
    struct,
    zeroifnull,
)

from optionbook.session import register_pickle_by_value
from optionbook.sources.storage import checkpoint_to_parquet
from optionbook.sources.task_files import resolve_filesystem

register_pickle_by_value(__name__)

SPLIT_BYTES = 16 << 20

SPLIT_KEY = ["file_key", "piece_no"]

_SPLIT_SCHEMA = "file_key string, piece_no bigint, piece binary"


def file_order_window() -> WindowSpec:
    return Window.partitionBy("file_key").orderBy("piece_no")


def decode_single_byte(content: Column) -> Column:
    """Decode bytes to a string with one character per byte, regardless of their actual encoding."""
    return decode(content, "ISO-8859-1")


def concat_split_bytes(fragment: Column) -> Column:
    """Return an aggregate that concatenates a byte fragment from each split in file order."""
    sorted_fragments = sort_array(
        collect_list(struct("piece_no", decode_single_byte(fragment).alias("part")))
    )
    return encode(array_join(sorted_fragments["part"], ""), "ISO-8859-1")


def partition_files_by_size(
    files: DataFrame, split_bytes: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the files that fit in one split, and the larger files (or None) with ``file_key`` and ``size``."""
    if split_bytes < 4:
        raise ValueError("A piece must have room for at least 4 bytes")
    is_archived = "file_bytes" in files.columns
    size = zeroifnull(F.length("file_bytes") if is_archived else "size")
    file_key = col("file_id" if is_archived else "uri").cast("string")
    large_files = files.filter(size > split_bytes).withColumns(
        {"file_key": file_key, "size": size}
    )
    return (
        (files, None)
        if large_files.isEmpty()
        else (files.filter(size <= split_bytes), large_files)
    )


def _read_range(uri: str, expected_size: int, offset: int, length: int) -> bytes | None:
    file_system, path = resolve_filesystem(uri)
    try:
        with file_system.open_input_file(path) as file:
            if file.size() != expected_size:
                raise OSError(f"{uri} has changed since it was listed")
            return file.read_at(length, offset)
    except FileNotFoundError:
        return None


def _read_splits(files: DataFrame, split_bytes: int) -> DataFrame:
    def to_record_batch(
        file_key: str, split_index: int, split: bytes
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {"file_key": [file_key], "piece_no": [split_index], "piece": [split]}
        )

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri, size, split_index in (
            row.values() for batch in batches for row in batch.to_pylist()
        ):
            if split := _read_range(uri, size, split_index * split_bytes, split_bytes):
                yield to_record_batch(uri, split_index, split)

    def split_archived_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for file_key, content in (
            row.values() for batch in batches for row in batch.to_pylist()
        ):
            for split_index, offset in enumerate(range(0, len(content), split_bytes)):
                yield to_record_batch(
                    file_key, split_index, content[offset : offset + split_bytes]
                )

    total_bytes = files.agg(F.sum("size")).first()[0]
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(total_bytes // max(split_bytes, SPLIT_BYTES), parallelism)
    if "file_bytes" in files.columns:
        return (
            files.select("file_key", "file_bytes")
            .mapInArrow(split_archived_files, _SPLIT_SCHEMA)
            .repartition(num_partitions)
        )
    ranges = files.selectExpr(
        "uri",
        "size",
        f"explode(sequence(0L, (size - 1) div {split_bytes})) AS piece_no",
    )
    return ranges.repartition(num_partitions).mapInArrow(read_ranges, _SPLIT_SCHEMA)


def scan_splits(
    files: DataFrame, split_bytes: int, transition_fn: Callable[[Column], Column]
) -> tuple[DataFrame, DataFrame]:
    """Split the large files from ``partition_files_by_size`` and resolve each split's starting parser state.

    ``transition_fn(split)`` returns an array indexed by starting state. Each element is a struct with the split's
    ``exit`` state and any additional fields. Files start in state 0.

    Returns the splits, with their bytes in ``piece``, and a narrow DataFrame with each split's actual ``state`` and
    the matching transition in ``reading``. A file deleted since it was listed has no splits.
    """
    splits = checkpoint_to_parquet(
        _read_splits(files, split_bytes).withColumn(
            "readings", transition_fn(col("piece"))
        )
    )
    states_sql = "aggregate(pieces.readings, array(0), (seen, own) -> array_append(seen, own[element_at(seen, -1)].exit))"
    split_states = (
        splits.groupBy("file_key")
        .agg(expr("sort_array(collect_list(struct(piece_no, readings))) AS pieces"))
        .selectExpr(
            "file_key",
            f"inline(zip_with(pieces, {states_sql}, (own, state) -> struct(own, state)))",
        )
        .filter("own IS NOT NULL")
        .selectExpr(
            "file_key", "own.piece_no", "state", "own.readings[state] AS reading"
        )
    )
    return splits.drop("readings"), split_states
