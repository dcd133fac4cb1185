"""Tests for quantile bucketing and partition-level table updates."""

from unittest.mock import patch

import pytest
from pyspark.sql.functions import expr

from optionbook.operators import keyed, updates
from optionbook.operators.buckets import compute_quantile_buckets
from optionbook.sources.partitioned import (
    BY_SHEET,
    PartitionedTable,
    RangePartitionedTable,
)
from optionbook.sources.storage import Folder
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    by,
    get_parquet_mtimes,
    collect_rows,
    read_parquet_rows,
)


@pytest.fixture
def sheets(spark):
    """Return a skewed DataFrame in which portfolio 5 has a third of the rows."""
    return spark.range(3_000).selectExpr(
        "id AS row_id",
        "IF(id < 1000, 5L, id % 100 * 2) AS portfolio_id",
        "id AS row_pos",
        "'old' AS note",
    )


def make_partitioned_table(spark, path):
    return PartitionedTable(spark, str(path), expr("id div 10"))


def ids(df):
    return sorted(row["id"] for row in collect_rows(df))


def test_quantile_buckets_are_ordered_and_balanced_under_skew(spark):
    df = spark.range(6_000).selectExpr(
        "elt(int(id % 6 + 1), 'hot', 'hot', 'hot', NULL, '\"é\\\\', '') AS name",
        "pow(-1.01, id % 3001) AS price",
    )
    buckets = compute_quantile_buckets(df, ["name", "price"], 500)
    bucket_ids = [
        row["n"]
        for row in collect_rows(
            df.withColumn("n", buckets.number()).orderBy("name", "price")
        )
    ]
    assert bucket_ids == sorted(bucket_ids) and set(bucket_ids) == set(range(12))
    assert max(map(bucket_ids.count, range(12))) < 1_000


def test_bucket_bounds_are_not_parsed_per_row(spark, sheets, capsys):
    sheets.select(
        compute_quantile_buckets(sheets, BY_SHEET, 500).number().alias("n")
    ).explain()
    assert "from_json" not in capsys.readouterr().out


def test_rewrite_reads_and_replaces_only_target_partitions(spark, tmp_path):
    make_partitioned_table(spark, tmp_path).create(spark.range(40))
    # Corrupt a partition's file so that any attempt to read it fails.
    (corrupt_file,) = (tmp_path / "part_no=0").glob("*.parquet")
    corrupt_file.write_text("spoiled")
    mtimes_before = get_parquet_mtimes(tmp_path)
    make_partitioned_table(spark, tmp_path).rewrite(
        [1, 2, 7], lambda df: df.filter("id = 12").union(spark.range(70, 71))
    )
    assert ids(make_partitioned_table(spark, tmp_path).read(range(1, 9))) == [
        12,
        *range(30, 40),
        70,
    ]
    unchanged_files = mtimes_before.items() & get_parquet_mtimes(tmp_path).items()
    assert {file.parent.name for file, _ in unchanged_files} == {
        "part_no=0",
        "part_no=3",
    }


def test_empty_table_preserves_schema(spark, tmp_path):
    make_partitioned_table(spark, tmp_path).create(spark.range(0))
    make_partitioned_table(spark, tmp_path).rewrite(
        [0], lambda df: df.union(spark.range(3))
    )
    make_partitioned_table(spark, tmp_path).rewrite([0], lambda df: df.filter("id > 5"))
    assert ids(make_partitioned_table(spark, tmp_path).read()) == []


def test_failed_or_out_of_partition_write_leaves_table_unchanged(spark, tmp_path):
    table = make_partitioned_table(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.create(spark.range(20))
    with pytest.raises(FileExistsError):
        table.create(spark.range(5))
    with pytest.raises(Exception, match="midway"):
        table.rewrite(
            [0, 1],
            lambda df: df.selectExpr("IF(id < 18, id, raise_error('midway')) AS id"),
        )
    with pytest.raises(ValueError, match="part_no=1"):
        table.rewrite([0], lambda df: df.selectExpr("id + 5 AS id"))
    assert ids(make_partitioned_table(spark, tmp_path).read()) == list(range(20))


@pytest.mark.parametrize("renames", range(6))
def test_rewrite_is_atomic_on_crash_at_any_rename(spark, tmp_path, renames):
    make_partitioned_table(spark, tmp_path).create(spark.range(30))
    original_rename = Folder.rename
    remaining_renames = iter(range(renames))

    def rename_or_crash(*args):
        if next(remaining_renames, None) is None:
            raise SimulatedCrash
        original_rename(*args)

    with patch.object(Folder, "rename", rename_or_crash), pytest.raises(SimulatedCrash):
        make_partitioned_table(spark, tmp_path).rewrite(
            [0, 1], lambda df: df.filter("id % 10 = 0")
        )
    assert ids(make_partitioned_table(spark, tmp_path).read()) == (
        [0, 10, *range(20, 30)] if renames else list(range(30))
    )


def test_partition_count_scales_with_portfolio_size(spark, sheets, tmp_path):
    RangePartitionedTable.open_or_store(
        spark, str(tmp_path), lambda: sheets, BY_SHEET, part_rows=100
    )
    table = RangePartitionedTable(spark, str(tmp_path))
    large_parts, small_parts = (
        table.parts_of(spark.sql(f"SELECT {n}L AS portfolio_id")) for n in (5, 100)
    )
    assert 7 <= len(large_parts) <= 14 and len(small_parts) <= 2
    assert table.read(large_parts).filter("portfolio_id = 5").count() == 1_000
    assert len(table.parts_of(sheets.filter("row_id = 500"))) == 1
    assert_same_rows(table.read(), sheets)


def test_open_or_store_rejects_existing_unpartitioned_table(spark, sheets, tmp_path):
    sheets.write.parquet(str(tmp_path / "plain"))
    with pytest.raises(FileNotFoundError, match="by ranges"):
        RangePartitionedTable.open_or_store(
            spark, str(tmp_path / "plain"), lambda: sheets, BY_SHEET
        )


@pytest.mark.parametrize(
    "sieve_bits", [keyed.SIEVE_BITS, 64], ids=["roomy sieve", "full sieve"]
)
def test_update_above_broadcast_threshold_is_applied_correctly(
    spark, sheets, tmp_path, monkeypatch, sieve_bits
):
    monkeypatch.setattr(updates, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(keyed, "SIEVE_BITS", sieve_bits)
    table = RangePartitionedTable.open_or_store(
        spark, str(tmp_path), lambda: sheets, BY_SHEET
    )
    targets = sheets.filter("row_id % 7 = 0")
    table.update_cells(
        table.parts_of(targets),
        targets.selectExpr("row_id", "struct('new' AS value) AS note"),
        "row_id",
    )
    assert by("row_id", "note", read_parquet_rows(tmp_path)) == {
        n: "old" if n % 7 else "new" for n in range(3_000)
    }


def test_large_update_shuffles_only_matching_rows(sheets, monkeypatch):
    monkeypatch.setattr(updates, "BROADCAST_BYTES", 0)
    updates_df = sheets.filter("row_id < 10").selectExpr(
        "row_id", "struct('new' AS value) AS note"
    )
    assert (
        updates.update_cells(
            sheets, updates_df, "row_id", after_shuffle=lambda df: df.limit(0)
        ).count()
        == 2_990
    )


def test_size_estimate_includes_nested_strings(spark):
    _, size = keyed.materialize_with_size(
        spark.range(10).selectExpr("struct(array(repeat('x', 1000)) AS value) AS `a.b`")
    )
    assert 10_000 < size < 11_000
