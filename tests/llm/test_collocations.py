import random
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from optionbook.llm import collocations as module
from optionbook.llm import key_filter, queries, word_routes
from optionbook.llm.collocations import find_collocations, score_phrases
from optionbook.llm.crosscheck import PHRASE_COLLOCATIONS_SQL
from optionbook.llm.misra_gries import MisraGriesSummary, merge_summaries
from tests.llm.corpus import (
    documents,
    numbered,
    make_edge_case_rows,
    sort_rows,
    prose,
    collect_sorted_tuples,
)
from tests.support import sample_data_dir


def brute_force_collocations(rows, min_count=30, top=2_000):
    counts_by_lang = defaultdict(Counter)
    word_totals = Counter()
    for row in rows:
        lang = "und" if row.get("lang") is None else row["lang"]
        for segment in re.split(
            rb"[.,;:!?\x0a-\x0d]", (row["text"] or "").encode().lower()
        ):
            words = segment.split()
            word_totals[lang] += len(words)
            counts_by_lang[lang].update(
                tuple(words[i : i + n])
                for n in range(1, 5)
                for i in range(len(words) - n + 1)
            )
    result = []
    for lang, counts in counts_by_lang.items():
        candidates = [
            phrase
            for phrase, count in counts.items()
            if len(phrase) > 1 and count >= min_count
        ]
        subphrase_pairs = (
            (parent, parent[i:j])
            for parent in candidates
            for i in range(4)
            for j in range(i + 2, 5)
        )
        subsumed = {
            subphrase
            for parent, subphrase in subphrase_pairs
            if subphrase != parent and 100 * counts[parent] >= 80 * counts[subphrase]
        }
        scored = []
        for phrase in set(candidates) - subsumed:
            splits = (
                (k, counts[phrase[:k]], counts[phrase[k:]])
                for k in range(1, len(phrase))
            )
            score, _, left_count, right_count = min(
                (2_000_000 * counts[phrase] // (x + y), k, x, y) for k, x, y in splits
            )
            scored.append(
                (-score, -counts[phrase], b" ".join(phrase), left_count, right_count)
            )
        for rank, (score, count, phrase, left_count, right_count) in enumerate(
            sorted(scored)[:top], 1
        ):
            result.append(
                (
                    lang,
                    rank,
                    phrase.decode(),
                    -count,
                    left_count,
                    right_count,
                    word_totals[lang],
                    -score,
                )
            )
    return sort_rows(result)


def chatter(seed):
    rng = random.Random(seed)
    fragments = [
        "New York",
        "new york city hall",
        "la la la",
        "É é",
        "～ 😀",
        "of\tthe",
        "a b c",
        ",",
        ".",
        "\n",
        "x?y",
    ]
    text = " ".join(rng.choices([*fragments, prose(2, seed)], k=30))
    return {
        "doc_id": seed,
        "text": text,
        "lang": rng.choice(["en", "en", "", "und", None]),
    }


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 4) | st.integers(0, 2**40), max_size=60), max_size=8
    ),
    st.integers(1, 12),
)
def test_summary_with_sufficient_capacity_retains_all_frequent_keys(
    partitions, threshold
):
    exact_counts = Counter(key for keys in partitions for key in keys)
    capacity = exact_counts.total() // threshold + 1
    partial_summaries = [
        MisraGriesSummary.unpacked(
            MisraGriesSummary.of(np.array(keys, np.int64)).within(capacity).packed()
        )
        for keys in partitions
    ]
    summary = merge_summaries(partial_summaries, capacity)
    assert len(summary.keys) <= capacity and summary.loss < threshold
    assert set(summary.candidates(threshold)) >= {
        key for key, count in exact_counts.items() if count >= threshold
    }
    assert all(
        0 <= exact_counts[key] - count <= summary.loss
        for key, count in zip(summary.keys, summary.counts)
    )


def test_summary_with_insufficient_capacity_raises():
    with pytest.raises(ValueError, match="may lack"):
        MisraGriesSummary.of(np.repeat(np.arange(10), 5)).within(3).candidates(5)


def test_summaries_prune_most_rare_phrases(spark):
    texts_df = documents(
        spark, numbered([prose(20_000, "rare"), "new york, " * 30], lang="en")
    ).select("lang", "text")
    assert module._find_candidate_ngrams(texts_df, 3, 4, 30).count() == 3


@pytest.mark.parametrize("route", ["direct", "relayed with a full filter"])
def test_collocations_match_brute_force(spark, monkeypatch, route):
    monkeypatch.setattr(module, "SLICE_BYTES", 2_000)
    monkeypatch.setattr(module, "_RANKS_MERGED", 4)
    if route != "direct":
        monkeypatch.setattr(word_routes, "FAN_OUT", 3)
        monkeypatch.setattr(key_filter, "MAX_WORDS", 1)
    rows = [*map(chatter, range(300)), *make_edge_case_rows()]
    expected = brute_force_collocations(rows, min_count=3, top=60)
    assert {row[0] for row in expected} == {"en", "", "und"}
    assert (
        collect_sorted_tuples(
            find_collocations(documents(spark, rows), min_count=3, top=60), "*"
        )
        == expected
    )


def test_handles_thresholds_ties_and_multi_megabyte_text(spark):
    texts = [
        "just enough, " * 30,
        "not quite; " * 29,
        "p q r. " * 32 + "p q. " * 8 + "q r. " * 9,
        "b b\n" * 30,
    ]
    rows = numbered([*texts, "la " * 1_200_000, "a a\n" * 30], lang="en")
    actual = {
        row.phrase: (row.rank, row.a)
        for row in find_collocations(documents(spark, rows)).collect()
    }
    assert actual == {
        "just enough": (1, 30),
        "la la la la": (2, 1_199_997),
        "q r": (3, 41),
        "p q r": (4, 32),
        "a a": (5, 30),
        "b b": (6, 30),
    }


def test_scores_are_exact_beyond_64_bits(spark):
    phrase_count = 2**62 + 1
    left_count = 2**63 - 1
    right_count = 2**62 + 7
    counts = [
        ("en", "x y", phrase_count),
        ("en", "x", left_count),
        ("en", "y", right_count),
    ]
    scored_df = score_phrases(
        spark.createDataFrame(counts, "lang string, phrase string, count long")
    )
    assert collect_sorted_tuples(scored_df, "*") == [
        (
            "en",
            "x y",
            phrase_count,
            left_count,
            right_count,
            2_000_000 * phrase_count // (left_count + right_count),
        )
    ]


@pytest.mark.parametrize("texts", [[], [None, "", " .\n"]], ids=["no rows", "no words"])
def test_corpus_without_words_has_no_collocations(spark, texts):
    assert find_collocations(documents(spark, numbered(texts))).collect() == []


def test_job_matches_reference_sql(spark):
    data_dir = sample_data_dir("sf0.01")
    with duckdb.connect() as conn:
        conn.sql(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
        expected = sort_rows(conn.sql(PHRASE_COLLOCATIONS_SQL).fetchall())
    assert (
        len(expected) > 100
        and collect_sorted_tuples(queries.phrase_collocations(spark, data_dir), "*")
        == expected
    )
