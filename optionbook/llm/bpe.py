"""Byte-level BPE tokenisation using overlapping chunks.

Each text is split into overlapping chunks, which are pre-tokenised independently. A chunk may start
inside a pre-token, but the pattern has no lookbehind, so two scans agree from their first common
boundary onwards. Chunks are joined at that boundary, and BPE merges are then applied to each pre-token
(piece) by rank. Chunks of long texts are distributed across the cluster. A text that fits in one chunk
is encoded in the task that read it, without a shuffle.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterable, Sequence
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8, octet_length
from pyspark.sql.types import StructType

from optionbook.llm.arrays import (
    Batches,
    list_array,
    lengths_to_offsets,
    iter_sorted_groups,
    slice_by_text_size,
)
from optionbook.llm.documents import select_keyed_texts
from optionbook.llm.frames import use_small_arrow_batches
from optionbook.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Pre-tokenisation pattern of the public byte-level vocabularies: contractions, letters, digits, symbols, whitespace.
PRE_TOKEN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MAX_CACHED_PIECES = 500_000

Ranks = dict[bytes, int]


def read_ranks(path: str | Path) -> Ranks:
    """Read a ``.tiktoken`` file, which has one base64-encoded token and its rank per line."""
    lines = filter(None, Path(path).read_bytes().splitlines())
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


class _Codec(dict):
    """Per-task encoder and decoder. The underlying dict caches packed token ids by pre-token."""

    def __init__(self, ranks: Ranks):
        super().__init__()
        self._ranks = ranks

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "one piece",
            pat_str="(?s).+",
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    @cached_property
    def _tokens(self) -> pa.Array:
        tokens_by_rank = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.binary(),
        )

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= MAX_CACHED_PIECES:
            self.clear()
        ids = array("i", self._merger.encode_ordinary(piece)).tobytes()
        if len(piece) <= 32:
            self[piece] = ids
        return ids

    def encode(self, pre_tokenised_texts: Iterable[Iterable[str]]) -> pa.ListArray:
        packed_ids = [
            b"".join(map(self.__getitem__, pieces)) for pieces in pre_tokenised_texts
        ]
        return list_array(
            np.frombuffer(b"".join(packed_ids), np.int32),
            lengths_to_offsets([len(ids) // 4 for ids in packed_ids]),
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten()
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens)))
        tokens = self._tokens.take(pc.if_else(in_range, ids, None))
        decoded = pc.binary_join(
            list_array(
                tokens,
                lengths_to_offsets(np.asarray(id_lists.value_lengths().fill_null(0))),
            ),
            b"",
        )
        return pc.if_else(id_lists.is_valid(), decoded, None)


def pre_tokenise(chunk: str) -> list[str]:
    return PRE_TOKEN.findall(chunk, concurrent=False)


def merge_chunk_boundaries(
    text: str, chunk_scans: Iterable[tuple[int, Sequence[int]]]
) -> list[int]:
    """Return a text's pre-token boundaries, given each chunk's start offset and pre-token lengths in order.

    If a chunk includes the last confirmed boundary, its later boundaries are appended. Otherwise, for example
    when a pre-token is longer than the overlap, pre-tokens are matched one at a time until the boundaries align.
    """
    boundaries = [0]
    for start, lengths in chunk_scans:
        offsets = (start + lengths_to_offsets(lengths)).tolist()
        if offsets[-1] < len(text):
            # Chunking may have changed the last two pre-tokens, e.g. "'ll" truncated to "'" and "l".
            del offsets[-2:]
        offset_set = set(offsets)
        while (
            offsets
            and boundaries[-1] < offsets[-1]
            and boundaries[-1] not in offset_set
        ):
            boundaries.append(PRE_TOKEN.match(text, boundaries[-1]).end())
        last_boundary = boundaries[-1]
        boundaries.extend(boundary for boundary in offsets if boundary > last_boundary)
    return boundaries


def _scan_chunks(texts: DataFrame, chunk_chars: int, overlap: int) -> DataFrame:
    """Return each distinct chunk's ``doc``, ``start``, ``text``, pre-token ``lengths`` and row ``count``."""

    def split_into_chunks(batches: Batches) -> Batches:
        for batch in slice_by_text_size(batches):
            chunks = [
                (row_index, text[start : start + chunk_chars + overlap], start)
                for row_index, text in enumerate(batch["text"].to_pylist())
                for start in range(0, len(text), chunk_chars)
            ]
            row_indices, chunk_texts, starts = map(pa.array, zip(*chunks))
            yield pa.record_batch(
                {
                    "doc": batch["doc"].take(row_indices),
                    "text": chunk_texts,
                    "start": starts,
                }
            )

    def add_pre_token_lengths(batches: Batches) -> Batches:
        for batch in slice_by_text_size(batches):
            lengths = [
                list(map(len, pre_tokenise(chunk)))
                for chunk in batch["text"].to_pylist()
            ]
            yield batch.append_column(
                "lengths", pa.array(lengths, pa.list_(pa.int32()))
            )

    chunks_df = texts.mapInArrow(
        split_into_chunks, StructType(list(texts.schema)).add("start", "long")
    )
    chunks_df = chunks_df.groupBy(*chunks_df.columns).count()
    return chunks_df.mapInArrow(
        add_pre_token_lengths,
        StructType([*chunks_df.schema, *StructType.fromDDL("lengths array<int>")]),
    )


def encode(
    docs: DataFrame,
    ranks: Ranks,
    chunk_chars: int = 32_768,
    overlap: int = 256,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenise each input row, returning ``doc_id`` and the ``token_ids`` of its full text, without special tokens.

    The token ids do not depend on ``chunk_chars`` or ``overlap``. With ``round_trip``, they are also
    decoded into a ``decoded`` column in the same task.

    Null or empty text produces no tokens, and invalid UTF-8 is replaced with U+FFFD. Null document ids and
    duplicate rows are preserved. Other columns are ignored, and empty input returns no rows.
    """
    if chunk_chars < 1 or overlap < 0:
        raise ValueError(
            "chunk_chars must be positive and overlap must not be negative"
        )
    use_small_arrow_batches(docs.sparkSession)
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(ranks)
    schema = "doc_id long, token_ids array<int>" + ", decoded binary" * round_trip

    def encode_batch(
        codec: _Codec, doc_keys: pa.StructArray, pieces: Iterable[Iterable[str]]
    ) -> pa.RecordBatch:
        batch = pa.record_batch(
            {"doc_id": doc_keys.field("doc_id"), "token_ids": codec.encode(pieces)}
        )
        return (
            batch.append_column("decoded", codec.decode(batch["token_ids"]))
            if round_trip
            else batch
        )

    def encode_short_texts(batches: Batches) -> Batches:
        codec = _Codec(broadcast_ranks.value)
        for batch in slice_by_text_size(batches):
            yield encode_batch(
                codec, batch["doc"], map(pre_tokenise, batch["text"].to_pylist())
            )

    def encode_chunked_texts(batches: Batches) -> Batches:
        codec = _Codec(broadcast_ranks.value)
        for chunks in iter_sorted_groups(batches, "doc"):
            text = "".join(chunk[:chunk_chars] for chunk in chunks["text"].to_pylist())
            boundaries = merge_chunk_boundaries(
                text, zip(chunks["start"].to_pylist(), chunks["lengths"].to_numpy())
            )
            pieces = (text[start:end] for start, end in pairwise(boundaries))
            row = encode_batch(codec, chunks["doc"].chunk(0)[:1], [pieces])
            yield from (row for _ in range(chunks["count"][0].as_py()))

    texts_df = select_keyed_texts(docs)
    is_long = octet_length("text") > chunk_chars
    short_df, long_df = (
        texts_df.filter(condition).withColumn("text", make_valid_utf8("text"))
        for condition in (~is_long, is_long)
    )
    chunks_df = (
        _scan_chunks(long_df, chunk_chars, overlap)
        .repartition("doc")
        .sortWithinPartitions("doc", "start")
    )
    return short_df.mapInArrow(encode_short_texts, schema).union(
        chunks_df.mapInArrow(encode_chunked_texts, schema)
    )


def decode(encoded_docs: DataFrame, ranks: Ranks) -> DataFrame:
    """Return ``doc_id`` and ``decoded``, the concatenated raw bytes of each row's ``token_ids``.

    The bytes may not be valid UTF-8. A null list, or one containing a null or unknown id, decodes to null.
    """
    use_small_arrow_batches(encoded_docs.sparkSession)
    broadcast_ranks = encoded_docs.sparkSession.sparkContext.broadcast(ranks)

    def decode_batches(batches: Batches) -> Batches:
        codec = _Codec(broadcast_ranks.value)
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "decoded": codec.decode(batch["token_ids"])}
            )

    token_ids_df = encoded_docs.select(col("doc_id").cast("long"), "token_ids")
    return token_ids_df.mapInArrow(decode_batches, "doc_id long, decoded binary")
