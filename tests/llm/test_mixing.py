import random
from collections import Counter

import pytest

from optionbook.llm import mixing, queries
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    write_corpus,
    documents,
    numbered,
    make_edge_case_rows,
    sort_rows,
    collect_sorted_tuples,
    split_words,
)
from tests.support import collect_rows


def make_sized_documents(sizes, first_id, source):
    return numbered(("w " * size for size in sizes), first_id, source=source)


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes = {"B": 10, "a": 500, "b": 210, "é": 180, None: 100}
    rows = [
        row
        for n, source in enumerate(sizes)
        for row in make_sized_documents([10] * (sizes[source] // 10), 100 * n, source)
    ]
    plan = collect_rows(mixing.plan_mix(documents(spark, rows), (3, 1, 2), scale=1.5))
    # Allocate 1,500 words at 3:1:2:3:1. Two sources hit their cap immediately; redistributing the excess caps two more.
    targets = {"B": 20, "a": 500, "b": 420, "é": 360, None: 200}
    assert {row["source"]: row["target"] for row in plan} == pytest.approx(targets)
    assert {
        source: sum(row["taken"] for row in plan if row["source"] == source)
        for source in sizes
    } == targets


def test_job_meets_targets_computed_by_bisection(spark, tmp_path):
    rng = random.Random(2)
    sources = [*"Zabcdé", None]
    rows = [
        row
        for n in range(500)
        for row in make_sized_documents(
            [rng.randrange(50)], n, rng.choice(sources[n % 4 :])
        )
    ]
    sizes = {
        source: sum(
            len(split_words(row["text"])) for row in rows if row["source"] == source
        )
        for source in sources
    }
    low, high = 0, 2 * sum(sizes.values())
    for _ in range(80):
        mid = (low + high) / 2
        targets = {
            source: min((3, 1, 2)[n % 3] * mid, 2 * sizes[source])
            for n, source in enumerate(sources)
        }
        low, high = (
            (mid, high)
            if sum(targets.values()) < 1.5 * sum(sizes.values())
            else (low, mid)
        )
    plan = collect_rows(queries.source_mix(spark, write_corpus(spark, tmp_path, rows)))
    assert {row["source"]: row["target"] for row in plan} == pytest.approx(targets)
    assert all(
        abs(row["copies"] - row["target"] / sizes[row["source"]]) < 1
        for row in plan
        if row["size"]
    )
    assert all(
        abs(sum(r["taken"] for r in plan if r["source"] == source) - targets[source])
        < 25
        for source in sources
    )


def test_deep_sampling_tree_meets_targets_without_size_bias(spark, monkeypatch):
    monkeypatch.setattr(mixing, "FAN_IN", 8)
    rows = (
        make_sized_documents([3, 40] * 1_500, 0, "hot")
        + make_sized_documents([7] * 50, 5_000, "small")
        + make_sized_documents([9], 6_000, "unlisted")
    )
    weights = {"hot": 200, "small": 0.5}
    plan = collect_rows(mixing.plan_mix(documents(spark, rows), weights, scale=1.3))
    for source, max_doc_size in [("hot", 40), ("small", 7), ("unlisted", 0)]:
        group_rows = [row for row in plan if row["source"] == source]
        assert (
            abs(sum(row["taken"] for row in group_rows) - group_rows[0]["target"])
            <= max_doc_size / 2
        )
    for size in (3, 40):
        group_rows = [row for row in plan if row["size"] == size]
        sampling_rate = group_rows[0]["target"] / group_rows[0]["source_size"]
        assert {row["copies"] for row in group_rows} == {1, 2}
        assert sum(row["copies"] for row in group_rows) / len(
            group_rows
        ) == pytest.approx(sampling_rate, abs=0.04)
    repartitioned_plan_df = mixing.plan_mix(
        documents(spark, rows, partitions=5), weights, scale=1.3
    )
    assert collect_sorted_tuples(
        repartitioned_plan_df, "doc_id", "copies"
    ) == sort_rows((row["doc_id"], row["copies"]) for row in plan)


def test_edge_case_rows_appear_once_in_plan_and_mix_matches_plan(spark):
    rows = make_edge_case_rows()
    docs_df = documents(spark, rows)
    plan = collect_rows(mixing.plan_mix(docs_df, (3, 1, 2), scale=1.5))
    expected_sizes = sort_rows(
        (row["doc_id"], len(split_words(row["text"]))) for row in rows
    )
    assert sort_rows((row["doc_id"], row["size"]) for row in plan) == expected_sizes
    assert all(0 <= row["copies"] <= 2 * bool(row["size"]) for row in plan)
    mixed_df = mixing.mix(docs_df, (3, 1, 2), scale=1.5)
    mixed_rows = collect_rows(mixed_df)
    assert mixed_df.dtypes == docs_df.dtypes and {
        row[name] for row in mixed_rows for name in CONFLICTING_COLUMNS
    } == {"mine"}
    assert Counter(row["doc_id"] for row in mixed_rows) == Counter(
        r["doc_id"] for r in plan for _ in range(r["copies"])
    )


def test_empty_table(spark):
    assert mixing.mix(documents(spark, []), (1,)).collect() == []
