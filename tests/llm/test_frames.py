import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from optionbook.llm import frames
from optionbook.session import session_setting
from optionbook.sources.storage import Folder, get_scratch_dir
from tests.llm.corpus import collect_sorted_tuples


def test_prefix_sum_accumulates_across_range_partitions(spark):
    with session_setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        prefix_sums_df = frames.with_prefix_sum(
            spark.range(100), "before", col("id"), [desc("id")]
        )
        assert dict(prefix_sums_df.collect()) == {
            n: sum(range(n + 1, 100)) for n in range(100)
        }


def test_lookup_is_broadcast_only_when_nested_values_fit_threshold(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 5_000)

    def explain_join(array_size):
        nested_expr = f"array_repeat(struct('text' AS a), {array_size}) AS b"
        lookup_df = frames.materialize_lookup(
            spark.range(10).selectExpr("id", nested_expr)
        )
        with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
            spark.range(10).join(lookup_df, "id").explain()
        return capsys.readouterr().out

    assert "Broadcast" in explain_join(2) and "Broadcast" not in explain_join(100)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join_with_broadcast_saturated_bloom_filter_and_shuffle(
    spark, monkeypatch, how
):
    df = spark.range(300).selectExpr("nullif(id div 2, 3) AS key", "string(id) AS text")
    lookup_df = spark.range(0, 200, 3).selectExpr(
        "nullif(id, 0) AS key", "array(id) AS spans"
    )
    expected_df = df.join(lookup_df, "key", how)
    for limit_name, value in [
        ("FILTER_WORDS", 2),
        ("BROADCAST_BYTES", 0),
        ("FILTER_KEYS", 0),
    ]:
        monkeypatch.setattr(frames, limit_name, value)
        joined_df = frames.join_with_lookup(df, lookup_df, "key", how)
        assert joined_df.dtypes == expected_df.dtypes and collect_sorted_tuples(
            joined_df, "*"
        ) == collect_sorted_tuples(expected_df, "*")


def test_bloom_filter_with_eight_keys_per_word_rejects_most_unmatched_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "FILTER_WORDS", 125)
    candidates_df, rejected_df = frames.split_by_bloom_filter(
        spark.range(11_000), spark.range(1_000), "id"
    )
    candidate_ids = {row.id for row in candidates_df.collect()}
    assert candidate_ids >= set(range(1_000)) and len(candidate_ids) < 1_800
    assert rejected_df.count() == 11_000 - len(candidate_ids)


def test_ensure_parallelism_repartitions_only_underpartitioned_input(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    spark.range(0, 1_000, 1, 1).write.parquet(str(tmp_path / "narrow"))
    repartitioned_df = frames.ensure_parallelism(
        spark.read.parquet(str(tmp_path / "narrow"))
    )
    assert (
        repartitioned_df.select(spark_partition_id()).distinct().count() == parallelism
    )
    well_partitioned_df = spark.range(0, 1_000, 1, 2 * parallelism)
    assert frames.ensure_parallelism(well_partitioned_df) is well_partitioned_df


def test_temporary_table_cleanup_deletes_only_its_own_directory(spark):
    scratch_dir = Folder(spark, get_scratch_dir(spark))
    existing_df = frames.stored(spark.range(2))
    dirs_before = set(scratch_dir.names())
    with frames.stored_briefly(spark.range(5)) as temp_df:
        temp_dirs = set(scratch_dir.names()) - dirs_before
        derived_df = frames.stored(temp_df.filter("id > 1"))
        dirs_during = set(scratch_dir.names())
    assert len(temp_dirs) == 1 and set(scratch_dir.names()) == dirs_during - temp_dirs
    assert (existing_df.count(), derived_df.count()) == (2, 3)
