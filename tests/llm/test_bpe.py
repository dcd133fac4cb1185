import hashlib

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from optionbook.llm import bpe, queries
from tests.llm.corpus import (
    documents,
    numbered,
    make_edge_case_rows,
    sort_rows,
    collect_sorted_tuples,
)
from tests.support import sample_data_dir, read_parquet_rows


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(queries.vocabulary_file(queries.BYTE_RANKS))


@pytest.fixture(scope="module")
def encode_whole(ranks):
    reference_encoding = tiktoken.Encoding(
        "whole", pat_str=bpe.PRE_TOKEN.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return reference_encoding.encode_ordinary


@settings(max_examples=1_000, deadline=None)
@given(
    st.text("'lsrea1 \n\t.é😀", min_size=1, max_size=40),
    st.integers(1, 9),
    st.integers(0, 5),
)
def test_chunked_pre_tokenisation_matches_unchunked(text, chunk_size, overlap):
    chunks = (
        (start, text[start : start + chunk_size + overlap])
        for start in range(0, len(text), chunk_size)
    )
    boundaries = bpe.merge_chunk_boundaries(
        text,
        ((start, list(map(len, bpe.pre_tokenise(chunk)))) for start, chunk in chunks),
    )
    assert [
        text[start:end] for start, end in zip(boundaries, boundaries[1:])
    ] == bpe.pre_tokenise(text)


@pytest.mark.parametrize(("chunk_chars", "overlap"), [(32_768, 256), (37, 4)])
def test_token_ids_match_tiktoken_across_chunk_sizes(
    spark, ranks, encode_whole, chunk_chars, overlap
):
    rows = make_edge_case_rows() + numbered(
        [" " * 300 + "\n" * 90 + "we'll" * 50, "é" * 30]
    )
    encoded_df = bpe.encode(
        documents(spark, rows), ranks, chunk_chars, overlap, round_trip=True
    )
    texts = [(row["doc_id"], row["text"] or "") for row in rows]
    expected = sort_rows(
        (doc_id, encode_whole(text), text.encode()) for doc_id, text in texts
    )
    assert (
        collect_sorted_tuples(encoded_df, "doc_id", "token_ids", "decoded") == expected
    )


def test_decode_concatenates_bytes_and_returns_null_for_invalid_ids(spark, ranks):
    token_id_lists = [
        [ranks[b"\xc3"]],
        [ranks[b"\xc3"], ranks[b"\xa9"]],
        [],
        None,
        [5, None],
        [-1],
        [len(ranks)],
    ]
    decoded_df = bpe.decode(
        spark.createDataFrame(
            enumerate(token_id_lists), "doc_id int, token_ids array<int>"
        ),
        ranks,
    )
    assert collect_sorted_tuples(decoded_df, "doc_id", "decoded") == list(
        enumerate([b"\xc3", "é".encode(), b"", *[None] * 4])
    )


def test_empty_table(spark, ranks):
    assert bpe.encode(documents(spark, []), ranks).collect() == []


def test_round_trip_digests_match_reference_on_sample_corpus(spark, encode_whole):
    def build_expected_row(row):
        token_ids = encode_whole(row["text"])
        contents = " ".join(map(str, token_ids)), row["text"]
        return (
            row["doc_id"],
            len(token_ids),
            *(hashlib.sha256(content.encode()).hexdigest() for content in contents),
        )

    data_dir = sample_data_dir("sf0.01")
    result_df = queries.bpe_round_trip(spark, data_dir)
    assert collect_sorted_tuples(result_df, *result_df.columns) == sort_rows(
        map(build_expected_row, read_parquet_rows(f"{data_dir}/documents.parquet"))
    )
