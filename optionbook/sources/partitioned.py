"""Partitioned Parquet tables that are updated by overwriting selected partitions.

A table is a plain directory of ``part_no=N`` subdirectories, readable by any engine. An update reads and writes
only the specified partitions, so its cost is independent of the table size.

Spark's dynamic partition overwrite deletes a partition before moving the new one in, so a failure in between loses
data. Here, new partitions are first committed together to ``_staged``, and an interrupted swap is completed the next
time the table is opened. Old partitions are retained under ``_replaced``. Only one job may open a table at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, pmod, sequence, zeroifnull
from pyspark.sql.types import StructType

from optionbook.operators.buckets import (
    MAX_BUCKETS,
    RangeBuckets,
    compute_quantile_buckets,
)
from optionbook.operators.updates import update_cells
from optionbook.session import shared_setting
from optionbook.sources.storage import Folder
from optionbook.sources.tables import PARTITION_COLUMN

ROWS_PER_PARTITION = 1_000_000

# Range partitioning keys for ledgers and snapshots: the key that edits reference, or worksheet row order.
BY_LEG = ("leg_id",)
BY_SHEET = ("portfolio_id", "row_pos")

_STAGED, _RANGES = "_staged", "_ranges.json"

# Each task writes to few partitions, so keeping a writer open for each one avoids a sort before the write.
_MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters", 8


def _partition_dir_name(part: int) -> str:
    return f"{PARTITION_COLUMN}={part}"


def _rebalance_by_partition(placed: DataFrame) -> DataFrame:
    return placed.hint("rebalance", PARTITION_COLUMN)


class PartitionedTable:
    """A table partitioned by an integer expression, such as a day number or a hash."""

    def __init__(self, spark: SparkSession, path: str, partition_by: Column):
        self._folder = Folder(spark, path)
        self._partition_by = partition_by
        self._schema: StructType | None = None
        self._swap_in_staged()

    @property
    def exists(self) -> bool:
        return self._schema is not None or bool(self._folder.names())

    def create(self, df: DataFrame) -> None:
        """Create the table with ``df`` as its initial data."""
        if self.exists:
            raise FileExistsError(f"There is a table in {self._folder.uri} already")
        self._write(_rebalance_by_partition(self._placed(df)), None)

    def read(self, partition_ids: Collection[int] | None = None) -> DataFrame:
        """Read the given partitions, or all by default. The result is valid until they are overwritten."""
        return self._read_placed(partition_ids).drop(PARTITION_COLUMN)

    def _read_placed(self, partition_ids: Collection[int] | None) -> DataFrame:
        all_dirs = self._folder.names()
        if not all_dirs:
            raise FileNotFoundError(f"No table is stored in {self._folder.uri}")
        selected_dirs = (
            all_dirs
            if partition_ids is None
            else sorted(
                set(all_dirs).intersection(map(_partition_dir_name, partition_ids))
            )
        )
        reader = self._folder.spark.read.option("basePath", self._folder.uri)
        paths = map(self._folder.path, selected_dirs or all_dirs)
        if self._schema:
            reader = reader.schema(
                StructType(list(self._schema)).add(PARTITION_COLUMN, "integer")
            )
        df = reader.parquet(*paths)
        self._schema = df.drop(PARTITION_COLUMN).schema
        return df if selected_dirs else df.limit(0)

    def parts_of(self, df: DataFrame) -> list[int]:
        """Return the distinct partition IDs for the rows in ``df`` (at most ``MAX_BUCKETS``)."""
        return [
            partition_id
            for (partition_id,) in df.select(self._part).distinct().collect()
        ]

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance rows by partition to reduce the output file count. Large partitions are split across tasks."""
        return _rebalance_by_partition(self._placed(df)).drop(PARTITION_COLUMN)

    def rewrite(
        self,
        partition_ids: Collection[int],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Apply ``transform`` to the given partitions and overwrite them in a single all-or-nothing commit."""
        if partition_ids:
            self._write(
                self._placed(transform(self.read(partition_ids))), partition_ids
            )

    def update_cells(
        self, partition_ids: Collection[int], patch_df: DataFrame, key: str
    ) -> None:
        """Apply a cell-level patch whose rows are in the given partitions. Unpatched rows are not shuffled."""
        self.rewrite(
            partition_ids,
            lambda df: update_cells(df, patch_df, key, after_shuffle=self.gathered),
        )

    @property
    def _part(self) -> Column:
        return zeroifnull(pmod(self._partition_by, lit(MAX_BUCKETS))).cast("int")

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.withColumn(PARTITION_COLUMN, self._part)

    def _write(self, df: DataFrame, partition_ids: Collection[int] | None) -> None:
        """Stage and commit ``df``, which must already include the partition column."""

        def write_staged(path: str) -> None:
            with shared_setting(df.sparkSession, *_MAX_WRITERS_SETTING):
                df.write.partitionBy(PARTITION_COLUMN).parquet(path)
            staging = Folder(self._folder.spark, path)
            written_dirs = set(staging.names())
            target_dirs = set(map(_partition_dir_name, partition_ids or ()))
            if partition_ids and written_dirs - target_dirs:
                raise ValueError(
                    f"The change moves rows to {sorted(written_dirs - target_dirs)}, which it has not read"
                )
            if not written_dirs:
                # Write an empty Parquet file to preserve the table's schema.
                df.drop(PARTITION_COLUMN).limit(0).write.parquet(
                    staging.path(min(target_dirs, default=_partition_dir_name(0)))
                )
            for empty_dir in target_dirs - written_dirs:
                staging.create(empty_dir)

        self._folder.write_whole(_STAGED, write_staged)
        self._swap_in_staged()
        self._schema = df.drop(PARTITION_COLUMN).schema

    def _swap_in_staged(self) -> None:
        if self._folder.has(_STAGED):
            for name in Folder(self._folder.spark, self._folder.path(_STAGED)).names():
                self._folder.set_aside(name)
                self._folder.rename(f"{_STAGED}/{name}", name)
            self._folder.set_aside(_STAGED)


class RangePartitionedTable(PartitionedTable):
    """A table range-partitioned on integer columns, with boundaries chosen at creation to give equal-sized partitions.

    Adjacent rows, such as those of one portfolio, are co-located, but a large portfolio can span several partitions.
    """

    def __init__(self, spark: SparkSession, path: str):
        folder = Folder(spark, path)
        if not folder.has(_RANGES):
            raise FileNotFoundError(f"No table is stored by ranges in {folder.uri}")
        self._ranges = RangeBuckets(**folder.read_note(_RANGES))
        super().__init__(spark, path, self._ranges.number())

    @classmethod
    def open_or_store(
        cls,
        spark: SparkSession,
        path: str,
        load_initial_data: Callable[[], DataFrame],
        order: Sequence[str],
        part_rows: int = ROWS_PER_PARTITION,
    ) -> RangePartitionedTable:
        """Open the table at ``path``, or create it from ``load_initial_data()``, range-partitioned by ``order``."""
        folder = Folder(spark, path)
        if not folder.has(_RANGES) and not folder.names():
            ranges = compute_quantile_buckets(
                load_initial_data(),
                order,
                part_rows,
                at_least=spark.sparkContext.defaultParallelism,
            )
            folder.write_note(_RANGES, ranges._asdict())
        table = cls(spark, path)
        if not table.exists:
            table.create(load_initial_data())
        return table

    def update_cells(
        self, partition_ids: Collection[int], patch_df: DataFrame, key: str
    ) -> None:
        """Apply a cell-level patch, recomputing partition IDs only if it updates a range partitioning column."""
        if set(self._ranges.columns) & set(patch_df.columns) - {key}:
            super().update_cells(partition_ids, patch_df, key)
        elif partition_ids:
            self._write(
                update_cells(
                    self._read_placed(partition_ids),
                    patch_df,
                    key,
                    after_shuffle=_rebalance_by_partition,
                ),
                partition_ids,
            )

    def parts_of(self, df: DataFrame) -> list[int]:
        """Return the partition IDs for ``df``. A key prefix, such as a portfolio, matches every partition it spans."""
        first_partition, last_partition = (
            self._ranges.number(
                *(
                    col(c) if c in df.columns else lit(fill_value)
                    for c in self._ranges.columns
                )
            )
            for fill_value in (None, 2**63 - 1)
        )
        partitions_df = df.select(explode(sequence(first_partition, last_partition)))
        return [partition_id for (partition_id,) in partitions_df.distinct().collect()]
