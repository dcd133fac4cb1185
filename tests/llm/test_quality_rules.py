import random

import duckdb
import numpy as np
import pytest

from optionbook.llm import quality_rules
from optionbook.llm.crosscheck import TEXT_STATISTICS_SQL
from optionbook.llm.queries import quality_verdicts, read_corpus_table
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    write_corpus,
    documents,
    numbered,
    make_edge_case_rows,
    sort_rows,
    prose,
    collect_sorted_tuples,
)
from tests.support import collect_rows, sample_data_dir


@pytest.mark.parametrize("corpus", ["sample", "odd"])
def test_statistics_match_sql_reference(spark, corpus):
    if corpus == "sample":
        docs = read_corpus_table(spark, sample_data_dir("sf0.001"))
    else:
        texts = [row["text"] for row in make_edge_case_rows()] + [
            "a " * 8,
            "a " * 9,
            "a\n\na\n \n \na\r",
        ]
        docs = documents(spark, numbered(texts))
    with duckdb.connect() as conn:
        expected = conn.register(
            "documents", docs.select("doc_id", "text").toArrow()
        ).sql(TEXT_STATISTICS_SQL)
        assert collect_sorted_tuples(
            quality_rules.evaluate_quality(docs), *expected.columns
        ) == sort_rows(expected.fetchall())


def test_overlapping_repeats_count_each_word_once(spark):
    nine_words = "1 2 3 4 5 6 7 8 9"
    stats_df = quality_rules.text_statistics(
        documents(spark, numbered([f"{nine_words} x <y>\n{nine_words}\n{nine_words}"]))
    )
    assert collect_sorted_tuples(
        stats_df, "n_words", "n_symbols", "n_dup_lines", "n_repeat_words"
    ) == [(29, 2, 1, 27)]


def test_outlier_thresholds_depend_on_language_and_source(spark):
    def make_code_like_text(seed):
        return prose(60, seed).replace(" ", " | ", 25)

    rows = [
        *numbered((prose(60, n) for n in range(200)), 100, lang="en", source="web"),
        *numbered(map(make_code_like_text, range(60)), 400, lang="en"),
        {
            "doc_id": 1,
            "text": make_code_like_text("same"),
            "lang": "en",
            "source": None,
        },
        {
            "doc_id": 2,
            "text": make_code_like_text("same"),
            "lang": "en",
            "source": "web",
        },
        {
            "doc_id": 3,
            "text": make_code_like_text("same"),
            "lang": "en",
            "source": "too small for thresholds",
        },
        {
            "doc_id": 4,
            "text": prose(90, "glued").replace(" ", "", 60),
            "lang": "too small for thresholds",
        },
    ]
    rejected_df = quality_rules.evaluate_quality(documents(spark, rows)).filter(
        "NOT kept"
    )
    outliers = dict(collect_sorted_tuples(rejected_df, "doc_id", "outliers"))
    assert outliers.keys() == {2, 3, 4}
    assert (
        "symbols" in outliers[2]
        and "symbols" in outliers[3]
        and outliers[4] == ["word_length"]
    )


@pytest.mark.parametrize("size", [5, 49, 50])
def test_rejects_low_quality_text_at_any_corpus_size_without_lang_or_source(
    spark, size
):
    texts = [
        prose(60, "junk").replace(" ", "## "),
        *(prose(60, n) for n in range(size - 1)),
    ]
    quality_df = quality_rules.evaluate_quality(
        documents(spark, numbered(texts)).select("doc_id", "text")
    )
    assert collect_sorted_tuples(quality_df.filter("NOT kept"), "doc_id") == [(0,)]


def test_value_equal_to_outlier_threshold_passes(spark):
    texts = [
        prose(64, n).replace("a", "#", n_symbols)
        for n, n_symbols in enumerate([8, 9, *[0] * 10])
    ]
    signal = quality_rules.Signal("symbols", "n_symbols / n_words", least_spread=1 / 16)
    quality_df = quality_rules.evaluate_quality(
        documents(spark, numbered(texts)), [signal], reach=2
    )
    assert collect_sorted_tuples(quality_df.filter("NOT kept"), "n_symbols") == [(9,)]


def test_job_matches_reference_with_exact_quartiles(spark, tmp_path):
    rng, rows = random.Random(1), []
    for doc_id in range(400):
        lang, source = rng.choice(["en"] * 6 + ["de", "de", None]), rng.choice(
            ["a"] * 9 + ["b", "b", None]
        )
        text = prose(60, doc_id).replace(
            " ", "# ", int(rng.expovariate(0.2 if source == "b" else 0.5))
        )
        text = text.replace(" ", "", rng.choice([0, 0, 0, 0, 0, 12, 25]))
        rows.append({"doc_id": doc_id, "text": text, "lang": lang, "source": source})

    def compute_signals(row):
        words = row["text"].split()
        return np.array([sum(map(len, words)), row["text"].count("#")]) / len(words)

    def compute_quartiles(group_rows, prior=None):
        quartiles = np.quantile(
            [compute_signals(row) for row in group_rows],
            [0.25, 0.75],
            axis=0,
            method="inverted_cdf",
        )
        return (
            quartiles
            if prior is None
            else (len(group_rows) * quartiles + 20 * prior) / (len(group_rows) + 20)
        )

    expected = []
    for lang, source in {(row["lang"], row["source"]) for row in rows}:
        lang_rows = [row for row in rows if row["lang"] == lang]
        group_rows = [row for row in lang_rows if row["source"] == source]
        q1, q3 = compute_quartiles(
            group_rows, compute_quartiles(lang_rows, compute_quartiles(rows))
        )
        margin = 3 * np.maximum(q3 - q1, [0.5, 0.04])
        within_bounds = (
            all(compute_signals(row) <= q3 + margin)
            and compute_signals(row)[0] >= (q1 - margin)[0]
            for row in group_rows
        )
        expected += [
            (row["doc_id"], bool(is_kept))
            for row, is_kept in zip(group_rows, within_bounds)
        ]
    assert collect_sorted_tuples(
        quality_verdicts(spark, write_corpus(spark, tmp_path, rows)), "doc_id", "kept"
    ) == sort_rows(expected)
    assert 0 < sum(not is_kept for _, is_kept in expected) < 100


def test_quality_filter_accuracy_against_labels(spark):
    docs, labels_df = (
        read_corpus_table(spark, sample_data_dir("sf0.01"), name)
        for name in ("documents", "labels")
    )
    results = collect_sorted_tuples(
        quality_rules.evaluate_quality(docs).join(labels_df, "doc_id"),
        "quality",
        "kept",
    )
    assert sum(label == is_kept for label, is_kept in results) > 0.95 * len(results)


def test_filter_preserves_schema_and_valid_edge_case_rows(spark):
    docs = documents(spark, make_edge_case_rows())
    filtered_df = quality_rules.drop_low_quality(docs)
    rows = collect_rows(filtered_df)
    assert filtered_df.dtypes == docs.dtypes and {
        row[name] for row in rows for name in CONFLICTING_COLUMNS
    } == {"mine"}
    assert sort_rows(row["doc_id"] for row in rows) == [
        -(2**63),
        9_005,
        9_100,
        9_100,
        9_100,
        9_200,
        9_200,
        None,
    ]


def test_empty_table(spark):
    assert quality_rules.drop_low_quality(documents(spark, [])).collect() == []
