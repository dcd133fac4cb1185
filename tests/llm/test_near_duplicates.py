import random

import duckdb
import pytest

from optionbook.llm import linking, queries
from optionbook.llm.arrays import lists_to_matrix
from optionbook.llm.components import connected_components
from optionbook.llm.crosscheck import NEAR_DUPLICATE_GROUPS_SQL
from optionbook.llm.minhash import MinHash
from optionbook.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm.brute_force import find_cluster_representatives, shingle_set
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    numbered,
    make_edge_case_rows,
    sort_rows,
    prose,
    collect_sorted_tuples,
    replace_word,
)
from tests.support import collect_rows, sample_data_dir


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_corrected_similarity_estimates_are_unbiased(bits):
    minhash = MinHash(shingle_words=1, bits=bits)
    for n_shared in (0, 40, 80):
        n_exclusive = (100 - n_shared) // 2
        texts = [
            " ".join(
                f"{pair}-{word}"
                for word in range(
                    side * n_exclusive, side * n_exclusive + n_exclusive + n_shared
                )
            ).encode()
            for pair in range(60)
            for side in range(2)
        ]
        signatures = lists_to_matrix(minhash.sketch(texts)["signature"])
        assert signatures.shape[1] * 64 == bits * minhash.n_hashes
        assert minhash.estimate(
            signatures[::2], signatures[1::2]
        ).mean() == pytest.approx(n_shared / 100, abs=0.025)
        assert minhash.plausible(
            signatures[::2], signatures[1::2]
        ).mean() == pytest.approx(n_shared // 80, abs=0.02)


def test_band_size_is_largest_that_meets_recall_target():
    minhash = MinHash()
    assert (
        minhash.miss_chance(minhash.band_rows)
        <= minhash.max_miss
        < minhash.miss_chance(minhash.band_rows + 1)
    )


def test_path_and_star_graphs_each_form_one_component(spark):
    edges = [(n, n + 1) for n in range(150)] + [(999, n) for n in range(200, 300)]
    labels = dict(
        connected_components(
            spark.createDataFrame(edges, "left long, right long")
        ).collect()
    )
    assert len(labels) == 252 and len(set(labels.values())) == 2
    assert all((node <= 150) == (label <= 150) for node, label in labels.items())


def test_clusters_match_brute_force_near_similarity_threshold(spark, monkeypatch):
    monkeypatch.setattr(linking, "TILE_SHINGLES", 30_000)
    rng, texts = random.Random(3), [prose(40, "first")]
    while len(texts) < 150:
        text = rng.choice(texts[: 1 + len(texts) // 3])
        for _ in range(rng.randint(1, 4)):
            text = replace_word(text, rng.randrange(40), f"new{rng.random()}")
        texts.append(text)
    texts += [
        "a b c d e",
        "a b c d e f",
        "a b c d e f g h",
        "Word",
        "word",
        "É",
        "é",
        *texts[:5],
        texts[9].upper(),
    ]
    rng.shuffle(texts)
    representatives = find_cluster_representatives(texts, 2)
    assert 20 < len(set(representatives)) < 120
    result_df = find_near_duplicates(
        documents(spark, numbered(texts)), MinHash(shingle_words=2)
    )
    expected = sort_rows(
        (
            doc_id,
            len(shingle_set(text, 2)),
            representatives[doc_id],
            doc_id == representatives[doc_id],
        )
        for doc_id, text in enumerate(texts)
    )
    assert (
        collect_sorted_tuples(result_df, "doc_id", "n_shingles", "component_id", "kept")
        == expected
    )


def test_sample_corpus_clusters_match_reference_sql(spark):
    data_dir = sample_data_dir("sf0.001")
    with duckdb.connect() as conn:
        conn.sql(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
        expected = conn.sql(NEAR_DUPLICATE_GROUPS_SQL)
        assert collect_sorted_tuples(
            queries.near_duplicate_groups(spark, data_dir), *expected.columns
        ) == sort_rows(expected.fetchall())


def test_keeps_one_row_per_cluster_for_edge_case_rows(spark):
    rows = make_edge_case_rows()
    duplicate_rows = [
        {"doc_id": 9_300, "text": replace_word(rows[5]["text"], 29_990, "late")},
        {"doc_id": None, "text": "ONE"},
    ]
    docs_df = documents(spark, rows + duplicate_rows)
    deduped_df = drop_near_duplicates(docs_df)
    deduped_rows = collect_rows(deduped_df)
    assert deduped_df.dtypes == docs_df.dtypes and {
        row[name] for row in deduped_rows for name in CONFLICTING_COLUMNS
    } == {"mine"}
    assert sort_rows((row["doc_id"], row["text"]) for row in deduped_rows) == sort_rows(
        {(r["doc_id"], r["text"]) for r in rows}
    )


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
