"""Read and write a tokenized corpus as files of frequency-ranked, variable-byte-encoded token ids.

Ids are replaced by their frequency rank, so the 256 most frequent take one data byte. A folder contains:

``manifest.json``  ``ids_by_rank``, and the corpus's ``n_tokens`` and ``n_files``
``<start>.tokens``  blocks of complete documents; sorting the files by name gives the corpus order

Each block is little-endian and contains the ``HEADER_FORMAT`` fields, the document ids (int64), their token
counts (uint32), and the ranks encoded as ``varbyte`` control bytes and data bytes.
"""

from __future__ import annotations

import math
import struct
import zlib
from collections.abc import Iterator
from itertools import starmap
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    inline,
    spark_partition_id,
    substring_index,
)

from optionbook.llm.arrays import (
    Batches,
    list_array,
    lengths_to_offsets,
    slice_by_text_size,
    to_utf8_bytes,
)
from optionbook.llm.documents import select_keyed_texts, count_text_bytes
from optionbook.llm.frames import stored
from optionbook.llm.varbyte import decode_numbers, encode_numbers
from optionbook.llm.word_tokenizer import WordTokenizer
from optionbook.session import session_setting, register_pickle_by_value
from optionbook.sources.storage import Folder
from optionbook.sources.task_files import resolve_filesystem, whole_file

register_pickle_by_value(__name__)

# Magic bytes, starting token offset, document count, count of leading null ids, body size in bytes, body CRC-32.
HEADER_FORMAT = "<4sQIIQI"
MAGIC = b"RVB1"

BLOCK_TEXT_BYTES = 3 << 20
PART_TEXT_BYTES = 160 << 20


def _tokenize_to_blocks(
    docs: DataFrame, tokenizer_file: str | Path, end_id: int
) -> DataFrame:
    """Tokenize into blocks of ``width``-byte ids, each with its token offset (``before``) in its partition (``part``)."""
    sc = docs.sparkSession.sparkContext
    tokenizer_broadcast = sc.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def tokenize_partition(batches: Batches) -> Batches:
        tokenizer, token_offset = None, 0
        for batch in slice_by_text_size(batches, BLOCK_TEXT_BYTES):
            tokenizer = tokenizer or WordTokenizer(tokenizer_broadcast.value)
            ids, offsets = tokenizer.encode(to_utf8_bytes(batch["text"]))
            ids = np.insert(ids, offsets[1:], end_id)
            counts = np.bincount(ids)
            downcast_ids = ids.astype(np.min_scalar_type(ids.max()))
            distinct_ids = np.flatnonzero(counts)
            scalar_columns = {
                "before": token_offset,
                "n_tokens": len(ids),
                "width": downcast_ids.itemsize,
            }
            list_columns = {
                "doc_ids": batch["doc_id"],
                "lengths": np.diff(offsets) + 1,
                "used": distinct_ids,
                "counts": counts[distinct_ids],
            }
            yield pa.record_batch(
                {name: [value] for name, value in scalar_columns.items()}
                | {
                    name: list_array(values, np.array([0, len(values)]))
                    for name, values in list_columns.items()
                }
                | {"ids": [downcast_ids.tobytes()]}
            )
            token_offset += len(ids)

    schema = (
        "before long, n_tokens long, width long, "
        "doc_ids array<long>, lengths array<long>, used array<long>, counts array<long>, ids binary"
    )
    # Large partitions produce large files and increase word reuse within each task.
    n_partitions = max(
        math.ceil(count_text_bytes(docs) / PART_TEXT_BYTES), sc.defaultParallelism
    )
    texts = select_keyed_texts(docs).select("doc.*", "text")
    sorted_texts = texts.repartitionByRange(
        n_partitions, "doc_id", "content"
    ).sortWithinPartitions("doc_id", "content")
    return stored(
        sorted_texts.mapInArrow(tokenize_partition, schema).withColumn(
            "part", spark_partition_id()
        )
    )


def _rank_ids_by_frequency(blocks: DataFrame) -> np.ndarray:
    """Return the distinct token ids by descending frequency, then id. The result is bounded by the vocabulary size."""
    counts = (
        blocks.select(inline(arrays_zip("used", "counts")))
        .groupBy("used")
        .sum("counts")
        .toArrow()
    )
    ids, totals = (np.asarray(column) for column in counts.columns)
    return ids[np.lexsort((ids, -totals))]


def encode_block(
    start: int, doc_ids: pa.Array, lengths: np.ndarray, ranks: np.ndarray
) -> bytes:
    sections = (
        np.asarray(doc_ids.fill_null(0), "<i8"),
        np.asarray(lengths, "<u4"),
        *encode_numbers(ranks),
    )
    body = b"".join(section.tobytes() for section in sections)
    return (
        struct.pack(
            HEADER_FORMAT,
            MAGIC,
            start,
            len(doc_ids),
            doc_ids.null_count,
            len(body),
            zlib.crc32(body),
        )
        + body
    )


def decode_blocks(
    file: pa.NativeFile,
) -> Iterator[tuple[int, pa.Array, np.ndarray, np.ndarray]]:
    """Yield ``(start, doc_ids, lengths, ranks)`` per block. Raise ``ValueError`` if the file is corrupt or truncated."""
    header_size = struct.calcsize(HEADER_FORMAT)
    while header := file.read(header_size):
        magic, start, n_docs, n_null_ids, body_size, checksum = struct.unpack(
            HEADER_FORMAT, header.ljust(header_size, b"\xff")
        )
        if (
            magic != MAGIC
            or body_size > file.size() - file.tell()
            or zlib.crc32(body := file.read(body_size)) != checksum
        ):
            raise ValueError("A token file is damaged or cut off")
        doc_ids, lengths, encoded_ranks = np.split(
            np.frombuffer(body, np.uint8), [8 * n_docs, 12 * n_docs]
        )
        n_tokens = int(lengths.view("<u4").sum())
        ranks = decode_numbers(*np.split(encoded_ranks, [-(-n_tokens // 4)]), n_tokens)
        yield start, pa.array(
            doc_ids.view("<i8"), mask=np.arange(n_docs) < n_null_ids
        ), lengths.view("<u4"), ranks


def _write_blocks(blocks: DataFrame, folder: Folder) -> None:
    spark = blocks.sparkSession
    ids_by_rank = _rank_ids_by_frequency(blocks)
    ranks_by_id = np.zeros(ids_by_rank.max(initial=0) + 1, np.uint32)
    ranks_by_id[ids_by_rank] = np.arange(len(ids_by_rank))
    partition_sizes = dict(blocks.groupBy("part").sum("n_tokens").collect())
    partition_offsets = lengths_to_offsets(
        [
            partition_sizes.get(partition, 0)
            for partition in range(max(partition_sizes, default=0) + 1)
        ]
    )
    lookup_broadcast = spark.sparkContext.broadcast((ranks_by_id, partition_offsets))
    uri = folder.uri

    def encode_batches(batches: Batches) -> Iterator[tuple[range, bytes]]:
        ranks, offsets = lookup_broadcast.value
        for block in (block for batch in batches for block in batch.to_struct_array()):
            partition, token_offset, width = (
                block[name].as_py() for name in ("part", "before", "width")
            )
            start = int(offsets[partition]) + token_offset
            ids = np.frombuffer(block["ids"].as_buffer(), f"u{width}")
            lengths = np.asarray(block["lengths"].values)
            yield range(start, start + len(ids)), encode_block(
                start, block["doc_ids"].values, lengths, ranks[ids]
            )

    def write_partition(batches: Batches) -> Batches:
        """Write each run of contiguous blocks to one file, named by its start offset so that retries are idempotent."""
        encoded_blocks = encode_batches(batches)
        token_range, content = next(encoded_blocks, (None, b""))
        while token_range:
            start = next_offset = token_range.start
            with whole_file(f"{uri}/{start:020d}.tokens") as file:
                while token_range and token_range.start == next_offset:
                    file.write(content)
                    next_offset, (token_range, content) = token_range.stop, next(
                        encoded_blocks, (None, b"")
                    )
            yield pa.record_batch({"start": [start]})

    folder.create(".")
    with session_setting(spark, "spark.sql.parquet.columnarReaderBatchSize", 2):
        n_files = (
            blocks.drop("used", "counts")
            .mapInArrow(write_partition, "start long")
            .count()
        )
    manifest = {
        "n_tokens": int(partition_offsets[-1]),
        "n_files": n_files,
        "ids_by_rank": ids_by_rank.tolist(),
    }
    folder.write_note("manifest.json", manifest)


def write_token_files(
    docs: DataFrame, out_dir: str, tokenizer_file: str | Path, end_id: int
) -> None:
    """Tokenize each text in full, append ``end_id``, and write the token ids to a new folder in ``doc_id`` order.

    No other special tokens are added. The folder must not already exist, and becomes visible only once complete.

    A null or empty text produces only ``end_id``. Every row is written, including duplicates. Null ids sort
    first, and different texts with the same id are ordered by content hash. Other columns are ignored. Empty
    input produces a folder containing only the manifest.
    """
    spark = docs.sparkSession
    parent, _, name = Folder(spark, out_dir).uri.rpartition("/")
    if Folder(spark, parent).has(name):
        raise FileExistsError(f"{out_dir} exists already")
    blocks = _tokenize_to_blocks(docs, tokenizer_file, end_id)
    Folder(spark, parent).write_whole(
        name, lambda staging_dir: _write_blocks(blocks, Folder(spark, staging_dir))
    )


def read_token_files(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (token offset in the corpus), ``n_tokens`` and ``token_ids``.

    ``token_ids`` is an array or, with ``as_bytes``, one binary value of little-endian unsigned 32-bit integers.
    """
    location = Folder(spark, folder)
    manifest = location.read_note("manifest.json")
    uri = location.uri
    ids_by_rank = np.array(manifest["ids_by_rank"], "<i4")

    def build_document_batch(
        start: int, doc_ids: pa.Array, lengths: np.ndarray, ranks: np.ndarray
    ) -> pa.RecordBatch:
        ids = ids_by_rank[ranks]
        offsets = lengths_to_offsets(lengths)
        buffers = [
            None,
            pa.py_buffer((4 * offsets).astype(np.int32)),
            pa.py_buffer(ids),
        ]
        token_ids = (
            pa.Array.from_buffers(pa.binary(), len(doc_ids), buffers)
            if as_bytes
            else list_array(ids, offsets)
        )
        span_columns = {"start": start + offsets[:-1], "n_tokens": np.diff(offsets)}
        return pa.record_batch(
            {"doc_id": doc_ids, **span_columns, "token_ids": token_ids}
        )

    def read_partition(batches: Batches) -> Batches:
        file_system, root = resolve_filesystem(uri)
        for name in (name for batch in batches for name in batch["name"].to_pylist()):
            with file_system.open_input_file(f"{root}/{name}") as file:
                yield from starmap(build_document_batch, decode_blocks(file))

    # Spark lists the files and partitions them by size. Tasks stream them, holding only one block in memory.
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.tokens")
        .load(folder)
    )
    if (n_files := len(files.inputFiles())) != manifest["n_files"]:
        raise ValueError(
            f"{folder} has {n_files} token files instead of {manifest['n_files']}"
        )
    schema = f"doc_id long, start long, n_tokens long, token_ids {'binary' if as_bytes else 'array<int>'}"
    return files.select(substring_index("path", "/", -1).alias("name")).mapInArrow(
        read_partition, schema
    )
