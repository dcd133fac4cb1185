import json
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from optionbook.llm import queries, token_files, varbyte, word_tokenizer
from tests.llm.corpus import (
    documents,
    sort_by_doc_id,
    numbered,
    make_edge_case_rows,
    sort_rows,
    prose,
    collect_sorted_tuples,
)
from tests.support import collect_rows, sample_data_dir, read_parquet_rows


@pytest.fixture(scope="module")
def vocabulary():
    return queries.vocabulary_file(queries.WORD_TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    reference_tokenizer = Tokenizer.from_file(str(vocabulary))
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture(scope="module")
def by_word(vocabulary):
    return word_tokenizer.WordTokenizer(vocabulary.read_text(encoding="utf-8"))


def test_varbyte_stores_lengths_in_separate_control_bytes():
    control, data = varbyte.encode_numbers(
        np.array([7, 0x0100, 0x030201, 0xFFFFFFFF, 255])
    )
    assert control.tolist() == [0b11_10_01_00, 0]
    assert data.tolist() == [7, 0, 1, 1, 2, 3, 255, 255, 255, 255, 255]


@given(st.lists(st.integers(0, 300) | st.integers(0, 2**32 - 1)))
def test_varbyte_round_trip(numbers):
    control, data = varbyte.encode_numbers(np.array(numbers, np.uint32))
    assert varbyte.decode_numbers(control, data, len(numbers)).tolist() == numbers


TEXT_FRAGMENTS = st.sampled_from(
    [*"aAJsS'.,1 \n\t\x1c\u00a0́̌éİΣ😀", "<|endoftext|>", "<|EndOfText|>"]
)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.lists(TEXT_FRAGMENTS).map("".join), min_size=1, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(by_word, ids_of, texts):
    ids, offsets = by_word.encode([text.encode() for text in texts])
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        ids_of(text) for text in texts
    ]


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    tokenizer_json = queries.vocabulary_file("byte_bpe_50k.json").read_text(
        encoding="utf-8"
    )
    text = "Two  words.\n"
    ids, _ = word_tokenizer.WordTokenizer(tokenizer_json).encode([text.encode()])
    assert (
        ids.tolist()
        == Tokenizer.from_str(tokenizer_json).encode(text, add_special_tokens=False).ids
    )


def test_edge_case_rows_round_trip_in_order_across_blocks(
    spark, tmp_path, monkeypatch, vocabulary, ids_of
):
    monkeypatch.setattr(token_files, "BLOCK_TEXT_BYTES", 500)
    monkeypatch.setattr(word_tokenizer, "CACHED_IDS", 500)
    rows = make_edge_case_rows() + numbered(prose(n, n) for n in range(80))
    output_dir = tmp_path / "tokens"
    token_files.write_token_files(
        documents(spark, rows), str(output_dir), vocabulary, end_id=1
    )
    actual = collect_rows(
        token_files.read_token_files(spark, str(output_dir)).orderBy("start")
    )
    expected = sort_rows((row["doc_id"], [*ids_of(row["text"]), 1]) for row in rows)
    assert sort_rows((row["doc_id"], row["token_ids"]) for row in actual) == expected
    assert actual == sort_by_doc_id(actual)
    assert [row["start"] for row in actual] == [
        0,
        *accumulate(len(row["token_ids"]) for row in actual[:-1]),
    ]

    counts = Counter(token for _, ids in expected for token in ids)
    manifest = json.loads((output_dir / "manifest.json").read_text())
    assert manifest["ids_by_rank"] == sorted(
        counts, key=lambda token: (-counts[token], token)
    )
    assert (
        sum(file.stat().st_size for file in output_dir.glob("*.tokens"))
        < 1.6 * counts.total()
    )
    with pytest.raises(FileExistsError):
        token_files.write_token_files(
            documents(spark, rows), str(output_dir), vocabulary, end_id=1
        )


@pytest.mark.parametrize(
    "damage",
    [
        lambda b: b[:-1],
        lambda b: b[:10],
        lambda b: b[:-1] + b"\xff",
        lambda b: b + b"x",
    ],
)
def test_rejects_corrupt_file(damage):
    # The corruption is synthetic.
    block = token_files.encode_block(
        0, pa.array([4]), np.array([3]), np.array([0, 1, 2])
    )
    with pytest.raises(ValueError, match="damaged"):
        list(token_files.decode_blocks(pa.BufferReader(damage(block))))


def test_empty_table(spark, tmp_path, vocabulary):
    token_files.write_token_files(
        documents(spark, []), str(tmp_path / "tokens"), vocabulary, end_id=1
    )
    assert token_files.read_token_files(spark, str(tmp_path / "tokens")).collect() == []


def test_sample_corpus_checksums_match_reference(spark, ids_of):
    data_dir = sample_data_dir("sf0.001")
    rows = sort_by_doc_id(read_parquet_rows(f"{data_dir}/documents.parquet"))
    token_ids_by_doc = {
        row["doc_id"]: np.array([*ids_of(row["text"]), 1], "<u4") for row in rows
    }
    starts = accumulate(map(len, token_ids_by_doc.values()), initial=0)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(ids))
        for (doc_id, ids), start in zip(token_ids_by_doc.items(), starts)
    ]
    result_df = queries.token_file_round_trip(spark, data_dir)
    assert collect_sorted_tuples(result_df, *result_df.columns) == sort_rows(expected)
