import pytest

import corpus_pipeline
from optionbook.llm import bpe, queries
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    SCHEMA,
    documents,
    numbered,
    make_edge_case_rows,
    sort_rows,
    prose,
    collect_sorted_tuples,
    replace_word,
)
from tests.support import SimulatedCrash, collect_rows, crash_before, read_parquet_rows


def test_pipeline_chains_stages_and_resumes_after_crash(
    spark, tmp_path, either_join_route
):
    footer = "All rights are reserved by nobody"
    story = prose(300, "story")
    other = prose(80, "other")
    texts = [
        f"{story}\n{footer}",
        f"{other}\n{footer}",
        replace_word(story, 150, "changed"),
        "spam " * 100,
        story,
    ]
    documents(
        spark, numbered(texts, source="web") + make_edge_case_rows()
    ).write.parquet(str(tmp_path / "documents.parquet"))
    output_dir = tmp_path / "run"
    with crash_before("source_mixing"), pytest.raises(SimulatedCrash):
        corpus_pipeline.run(spark, str(tmp_path), str(output_dir))
    mtimes = {file: file.stat().st_mtime_ns for file in output_dir.rglob("*.parquet")}
    encoded_df = corpus_pipeline.run(spark, str(tmp_path), str(output_dir))
    assert mtimes == {file: file.stat().st_mtime_ns for file in mtimes}

    filtered, line_deduped, near_deduped, mixed = (
        read_parquet_rows(output_dir / name) for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert all(
        list(rows[0]) == SCHEMA.names
        for rows in (filtered, line_deduped, near_deduped, mixed)
    )
    edge_case_ids = [-(2**63), 9_005, 9_100, 9_200, 9_200, None]
    assert sort_rows(row["doc_id"] for row in filtered) == sort_rows(
        [0, 1, 2, 4, *edge_case_ids, 9_100, 9_100]
    )
    assert sort_rows(row["doc_id"] for row in line_deduped) == sort_rows(
        [0, 1, 2, *edge_case_ids, 9_100, 9_100]
    )
    assert [
        (row["text"], row["n_chars"]) for row in line_deduped if row["doc_id"] == 1
    ] == [(other, len(other))]
    assert sort_rows(row["doc_id"] for row in near_deduped) == sort_rows(
        [0, 1, *edge_case_ids]
    )
    assert sort_rows(
        row["doc_id"] for row in mixed if row["source"] == "web"
    ) == sort_rows([0, 1, -(2**63), 9_100] * 2)
    decoded_df = bpe.decode(
        encoded_df, bpe.read_ranks(queries.vocabulary_file(queries.BYTE_RANKS))
    )
    assert collect_sorted_tuples(decoded_df, "doc_id", "decoded") == sort_rows(
        (row["doc_id"], row["text"].encode()) for row in mixed
    )


def test_line_dedup_drops_short_remainder_of_near_duplicate(spark):
    lines = [prose(15, n) for n in range(8)]
    texts = [
        "\n".join(lines),
        "\n".join([replace_word(lines[0], 3, "edited"), *lines[1:]]),
        "short but untouched",
    ]
    assert collect_sorted_tuples(
        corpus_pipeline.dedup_lines(spark, documents(spark, numbered(texts)), ""),
        "doc_id",
    ) == [(0,), (2,)]


# Expected row counts per stage: `wordless` for each null, empty or blank text, `repeated` for a row that occurs three times.
@pytest.mark.parametrize(
    ("stage", "wordless", "repeated"),
    [
        ("quality_rules", 0, 3),
        ("line_dedup", 1, 3),
        ("near_dedup", 1, 1),
        ("source_mixing", 0, 6),
        ("bpe_encoding", 1, 3),
    ],
)
def test_each_stage_handles_edge_case_rows_and_multi_megabyte_text(
    spark, stage, wordless, repeated
):
    long_text = "\n".join(prose(1_000, n) for n in range(300))
    docs = documents(
        spark,
        [*make_edge_case_rows(), {"doc_id": 1, "text": long_text, "source": "web"}],
    )
    rows = collect_rows(dict(corpus_pipeline.STAGES)[stage](spark, docs, ""))
    ids = [row["doc_id"] for row in rows]
    assert [ids.count(doc_id) for doc_id in (9_000, 9_001, 9_002, 9_100)] == [
        *[wordless] * 3,
        repeated,
    ]
    long_text_row = rows[ids.index(1)]
    if stage == "bpe_encoding":
        assert long_text_row["n_tokens"] > 300_000
    else:
        assert long_text_row["text"] == long_text and {
            row[name] for row in rows for name in CONFLICTING_COLUMNS
        } == {"mine"}


def test_empty_table(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
