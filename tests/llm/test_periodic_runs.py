import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from optionbook.llm import periodic_runs, queries
from optionbook.llm.periodic_runs import RunThresholds, collapse_runs
from tests.llm import brute_force
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    write_corpus,
    documents,
    numbered,
    make_edge_case_rows,
    sort_rows,
    prose,
    collect_sorted_tuples,
    split_words,
)

repeating_sequences = st.recursive(
    st.lists(st.sampled_from("abc"), min_size=1, max_size=7),
    lambda inner: st.lists(st.tuples(inner, st.integers(1, 5)), max_size=3).map(
        lambda parts: [word for words, repeats in parts for word in words * repeats][
            :300
        ]
    ),
    max_leaves=6,
)


@settings(max_examples=300, database=None, deadline=None)
@given(
    st.lists(repeating_sequences, min_size=1, max_size=3),
    st.integers(0, 12),
    st.integers(3, 5),
)
def test_seed_and_extend_matches_brute_force(texts, min_words, min_repeats):
    results = periodic_runs._collapse_batch(
        [" ".join(words).encode() for words in texts],
        RunThresholds(min_words, min_repeats),
    )
    for words, result in zip(texts, results.to_pylist()):
        runs = brute_force.find_periodic_runs(words, min_words, min_repeats)
        expected_words = brute_force.remove_repeats(words, runs)
        assert [tuple(run.values()) for run in result["runs"]] == runs
        assert result["collapsed"] == (
            " ".join(expected_words).encode() if runs else None
        )
        assert result["dropped_words"] == len(words) - len(expected_words)


@pytest.mark.parametrize("period", [1, 2, 5, 6, 18, 19, 57, 58, 174, 175, 1_000])
def test_min_run_length_is_inclusive_at_period_band_boundaries(period):
    unit = [f"w{n}" for n in range(period)]
    min_length = max(6, 4 * period)
    texts = [
        " ".join(["first", *(unit * 6)[:length], "last"]).encode()
        for length in (min_length - 1, min_length)
    ]
    runs = (
        periodic_runs._collapse_batch(texts, RunThresholds()).field("runs").to_pylist()
    )
    assert runs == [[], [{"start": 1, "length": min_length, "period": period}]]


def test_run_is_extended_once_regardless_of_seed_count(monkeypatch):
    calls = []
    original_common_prefix = periodic_runs._common_prefix
    monkeypatch.setattr(
        periodic_runs,
        "_common_prefix",
        lambda *args: calls.append(1) or original_common_prefix(*args),
    )
    periodic_runs._collapse_batch([b"tick tock " * 50_000], RunThresholds())
    assert len(calls) == 2


def test_job_matches_brute_force(spark, tmp_path):
    def make_repetitive_text(seed):
        rng = random.Random(seed)
        return " ".join(
            " ".join([prose(rng.randint(1, 25), rng.random())] * rng.randint(1, 6))
            for _ in range(4)
        )

    rows = numbered(map(make_repetitive_text, range(60)))
    collapsed_df = queries.texts_without_loops(
        spark, write_corpus(spark, tmp_path, rows)
    )
    results_by_id = {row.doc_id: row for row in collapsed_df.collect()}
    for row in rows:
        runs = brute_force.find_periodic_runs(words := split_words(row["text"]))
        assert list(map(tuple, results_by_id[row["doc_id"]].runs)) == runs
        assert split_words(
            results_by_id[row["doc_id"]].text
        ) == brute_force.remove_repeats(words, runs)


def test_collapse_preserves_whitespace_and_is_case_sensitive(spark):
    cases = {
        " Intro:\n\nha ha\tha ha ha ha ha\nend é\n": " Intro:\n\nha\nend é\n",
        "a b a b a b a b a": "a b",
        "go go go Go go go go": "go go go Go go go go",
    }
    assert collect_sorted_tuples(
        collapse_runs(documents(spark, numbered(cases))), "doc_id", "text"
    ) == list(enumerate(cases.values()))


def test_preserves_edge_case_rows_and_extra_columns(spark):
    docs = documents(spark, make_edge_case_rows()).selectExpr(
        "*", "'theirs' AS found", "'theirs' AS runs"
    )
    result_df = collapse_runs(docs)
    assert result_df.columns == [*docs.columns, "dropped_words"]
    expected = sort_rows(
        (row["doc_id"], row["text"], [], 0, "theirs") for row in make_edge_case_rows()
    )
    assert (
        collect_sorted_tuples(
            result_df, "doc_id", "text", "runs", "dropped_words", "found"
        )
        == expected
    )
    assert {
        row[name]
        for row in result_df.drop("text").collect()
        for name in CONFLICTING_COLUMNS
    } == {"mine"}
    assert collapse_runs(documents(spark, [])).collect() == []


def test_multi_megabyte_texts_are_searched_without_truncation(spark):
    unit = prose(100_000, "unit")
    result_df = collapse_runs(
        documents(spark, numbered(["la " * 1_500_000 + "end", " ".join([unit] * 4)]))
    )
    assert collect_sorted_tuples(result_df, "doc_id", "runs", "text") == [
        (0, [(0, 1_500_000, 1)], "la end"),
        (1, [(0, 400_000, 100_000)], unit),
    ]


def test_rejects_min_repeats_of_two(spark):
    with pytest.raises(ValueError, match="min_repeats"):
        collapse_runs(documents(spark, []), min_repeats=2)
