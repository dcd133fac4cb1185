import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from optionbook.llm import importance
from optionbook.llm.queries import importance_sample, read_corpus_table
from tests.llm.corpus import (
    write_corpus,
    documents,
    numbered,
    make_edge_case_rows,
    collect_sorted_tuples,
    split_words,
)
from tests.support import sample_data_dir


def test_resample_selects_held_out_high_quality_documents(spark):
    docs_df, labels_df = (
        read_corpus_table(spark, sample_data_dir("sf0.01"), name)
        for name in ("documents", "labels")
    )
    target_df = docs_df.join(
        labels_df.filter("quality = 1 AND doc_id % 3 > 0"), "doc_id", "left_semi"
    )
    resampled_df = importance.resample(docs_df, target_df, k=850)
    held_out_df = resampled_df.join(labels_df.filter("doc_id % 3 = 0"), "doc_id")
    selection_rates = dict(
        held_out_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert selection_rates[1] > 0.93 and selection_rates[0] < 0.2
    assert resampled_df.filter("kept").count() == 850


def test_job_weights_match_full_likelihood_ratio_of_reference_ngram_models(
    spark, tmp_path
):
    rng = random.Random(1)
    texts = [
        " ".join(rng.choices("abc" if n % 2 else "cde", k=rng.randint(1, 3_000)))
        for n in range(60)
    ]
    spark.range(20).selectExpr("id AS doc_id", "id % 2 AS quality").write.parquet(
        str(tmp_path / "labels.parquet")
    )

    def extract_ngrams(text):
        return [*text.split(), *pairwise([None, *text.split()])]

    raw_counts, target_counts = (
        Counter(ngram for text in corpus for ngram in extract_ngrams(text))
        for corpus in (texts, texts[1:20:2])
    )
    prior = 10 * importance.N_BUCKETS
    raw_probs = {
        ngram: (count + 1) / (raw_counts.total() + importance.N_BUCKETS)
        for ngram, count in raw_counts.items()
    }
    ratios = {
        ngram: (target_counts[ngram] + prior * p) / (target_counts.total() + prior) / p
        for ngram, p in raw_probs.items()
    }
    rows = (
        importance_sample(spark, write_corpus(spark, tmp_path, numbered(texts)))
        .orderBy("doc_id")
        .collect()
    )
    expected_log_weights = [
        sum(math.log(ratios[ngram]) for ngram in extract_ngrams(text)) for text in texts
    ]
    assert [row.log_weight for row in rows] == pytest.approx(expected_log_weights)
    assert sum(row.kept for row in rows) == 30
    assert all(
        row.kept == (row.log_weight > 0) for row in rows if abs(row.log_weight) > 30
    )


def test_gumbel_top_k_breaks_ties_by_smallest_id(spark):
    weights_df = spark.range(6).selectExpr("struct(id) AS doc", "1e300D AS log_weight")
    assert collect_sorted_tuples(
        importance.gumbel_top_k(weights_df, 2).filter("kept"), "doc.id"
    ) == [(0,), (1,)]


def test_every_token_and_bigram_is_counted(spark):
    docs_df = documents(spark, numbered(["Stop, stop!!", None, "stop"]))
    counts = importance.count_features(docs_df)
    # "stop" occurs three times, twice at the start of a document; two punctuation tokens and three other bigrams occur once each.
    assert sorted(counts[counts > 0]) == [1, 1, 1, 1, 1, 2, 3]


def test_log_ratios_use_normalized_distributions():
    raw_counts = np.array([900.0, 50, 50, 0])
    log_ratios = importance.compute_log_ratios(np.array([0.0, 400, 100, 0]), raw_counts)
    assert (np.exp(log_ratios) * (raw_counts + 1)).sum() / 1_004 == pytest.approx(1)
    assert log_ratios[0] < 0 < log_ratios[2] < log_ratios[1]
    assert importance.compute_log_ratios(np.zeros(4), raw_counts) == pytest.approx(0)


def test_sampling_is_proportional_to_weights(spark):
    weights_df = spark.range(60_000).selectExpr(
        "struct(id) AS doc", f"id % 2 * {math.log(3)}D AS log_weight"
    )
    sampled_df = importance.gumbel_top_k(weights_df, 1_200).filter("kept")
    assert sampled_df.filter("log_weight > 0").count() == pytest.approx(900, abs=50)


def test_resampling_edge_case_rows_is_independent_of_partitioning(spark):
    rows = make_edge_case_rows()
    target_df = documents(spark, rows[3:6])
    single_partition_rows, multi_partition_rows = (
        collect_sorted_tuples(
            importance.resample(documents(spark, rows, n_partitions), target_df, k=99),
            "doc_id",
            "draw",
            "kept",
        )
        for n_partitions in (1, 4)
    )
    assert single_partition_rows == multi_partition_rows
    assert sorted(draw for _, draw, _ in single_partition_rows) == list(
        range(1, len(rows) + 1)
    )
    assert {row[0] for row in single_partition_rows if not row[2]} == {
        row["doc_id"] for row in rows if not split_words(row["text"])
    }


def test_empty_table(spark):
    assert (
        importance.resample(documents(spark, []), documents(spark, []), k=5).collect()
        == []
    )
