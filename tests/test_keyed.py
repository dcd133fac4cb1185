"""Test the per-key operators against plain window functions and under key skew."""

from contextlib import ExitStack

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, row_number

from optionbook.operators import keyed
from optionbook.session import session_setting
from tests.support import assert_same_rows, by, collect_rows


@pytest.fixture
def rows(spark):
    return spark.range(600).selectExpr(
        "id",
        "IF(id % 3 = 0, NULL, id % 7) AS key",
        "id * 37 % 600 * 1000 - 50000 AS row_pos",
        "IF(id % 5 = 0, NULL, id * 11 % 23) AS value",
    )


@pytest.mark.parametrize("widths", [[65_536], [200_000, 20_000]])
@pytest.mark.parametrize(
    ("aggregate", "including_own"), [(F.sum, True), (F.max, False), (F.min, True)]
)
def test_blockwise_running_aggregate_matches_single_window(
    rows, aggregate, including_own, widths
):
    window = (
        Window.partitionBy("key")
        .orderBy("row_pos")
        .rowsBetween(Window.unboundedPreceding, including_own - 1)
    )
    blocks = [expr(f"row_pos div {width}") for width in widths]
    actual = keyed.with_running_aggregate(
        rows,
        "result",
        aggregate,
        col("value"),
        ["key"],
        ["row_pos"],
        blocks,
        including_own,
    )
    assert_same_rows(actual, rows.withColumn("result", aggregate("value").over(window)))


def test_bucketed_row_number_matches_single_window(rows, monkeypatch):
    monkeypatch.setattr(keyed, "BUCKET_ROWS", 40)
    expected = rows.withColumn(
        "n", row_number().over(Window.partitionBy("key").orderBy("value", "id"))
    )
    assert_same_rows(
        keyed.with_row_number(rows, "n", ["key"], ["value", "id"]), expected
    )


@pytest.mark.parametrize("bucket_rows", [keyed.BUCKET_ROWS, 4])
def test_as_of_join_matches_brute_force(rows, monkeypatch, bucket_rows):
    monkeypatch.setattr(keyed, "BUCKET_ROWS", bucket_rows)
    rows = rows.fillna(9, "key").selectExpr("id", "key", "row_pos div 20000 AS at")
    probes = rows.filter("id < 500")
    facts = rows.filter("id >= 500").withColumnRenamed("id", "fact")
    fact_rows = collect_rows(facts)
    expected = {
        row["id"]: max(
            (
                f["fact"]
                for f in fact_rows
                if f["key"] == row["key"] and f["at"] <= row["at"]
            ),
            default=None,
        )
        for row in collect_rows(probes)
    }
    assert (
        by("id", "fact", keyed.join_as_of(probes, facts, ["key"], "at", "fact", F.max))
        == expected
    )


@pytest.mark.parametrize("aggregated", ["before", "after"])
def test_look_up_allows_aqe_skew_join_optimization(spark, aggregated):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 2 = 0, -1, id % 5000) AS key", "uuid() AS text"
    )
    if aggregated == "before":
        counts, group_keys = df.groupBy("key").count(), []
    else:
        counts, group_keys = spark.range(-1, 5000).selectExpr(
            "id AS key", "id AS count"
        ), ["key"]
    settings = {
        "spark.sql.shuffle.partitions": 16,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }

    def uses_skew_join(joined_df):
        result = joined_df.groupBy(group_keys).agg(F.max("text"), F.sum("count"))
        result.collect()
        return "skew=true" in result._jdf.queryExecution().executedPlan().toString()

    with ExitStack() as stack:
        for name, value in settings.items():
            stack.enter_context(session_setting(spark, name, value))
        assert uses_skew_join(keyed.look_up(df, counts, ["key"]))
        assert not uses_skew_join(df.join(counts, "key", "left"))
