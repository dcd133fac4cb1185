"""Ledgers and snapshots stored as session catalog tables, bucketed by portfolio.

Tables with the same bucket count assign each portfolio to the same bucket, so joins and aggregations by portfolio
need no shuffle. However, each bucket is read by a single task, so the few portfolios large enough to cause skew
are recorded in a table property and processed with regular joins.

Each write goes to a new directory, and the table location is then updated. Readers see either the complete old
version or the complete new one, and no files are deleted.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, greatest, isnull, lit

from optionbook.operators.keyed import look_up, broadcast_if_small
from optionbook.session import session_setting
from optionbook.sources.storage import Folder
from optionbook.sources.tables import nullify_non_finite, require_columns

BUCKET_ROWS = 2_000_000

_MAX_BUCKETS = 1 << 16
_LARGE_PORTFOLIOS_PROPERTY = "optionbook.large_portfolios"


def choose_bucket_count(rows: DataFrame) -> int:
    """Choose a bucket count for a table, which also suits the smaller tables it is joined with."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return min(max(-(-rows.count() // BUCKET_ROWS), parallelism), _MAX_BUCKETS)


def _write_bucketed_table(
    rows: DataFrame, name: str, folder: str, num_buckets: int
) -> str:
    """Write a new bucketed table under ``folder`` and return its location.

    Each bucket is written by one task, except that large portfolios are spread across several.
    """
    location = f"{folder}/{uuid.uuid4().hex}"
    # Use the same hash function that Spark uses to assign buckets.
    partition_id = expr(
        f"int(pmod(hash(portfolio_id) + zeroifnull(row_pos div {BUCKET_ROWS}), {num_buckets}))"
    )
    writer = rows.repartitionById(num_buckets, partition_id).write.bucketBy(
        num_buckets, "portfolio_id"
    )
    writer.sortBy("portfolio_id", "row_pos").saveAsTable(name, "parquet", path=location)
    return location


class CatalogTable:
    """A catalog table of portfolio rows. Raises ``LookupError`` if the table does not exist."""

    def __init__(self, spark: SparkSession, name: str):
        if not spark.catalog.tableExists(name):
            raise LookupError(f"The catalog has no table named {name!r}")
        self.spark, self.name = spark, name

    @classmethod
    def store(
        cls, name: str, rows: DataFrame, folder: str, num_buckets: int
    ) -> CatalogTable:
        """Save ``rows``, with all columns, as a new external table under ``folder``."""
        require_columns(rows, ["portfolio_id", "row_pos"])
        _write_bucketed_table(
            rows, name, Folder(rows.sparkSession, folder).uri, num_buckets
        )
        table = cls(rows.sparkSession, name)
        table._note_large_portfolios()
        return table

    @property
    def buckets(self) -> int | None:
        return self._described().get("num_buckets")

    @property
    def large_portfolios(self) -> list[int]:
        return json.loads(
            self._described()
            .get("table_properties", {})
            .get(_LARGE_PORTFOLIOS_PROPERTY, "[]")
        )

    def read(self) -> DataFrame:
        """Read the table as of this session's last write or ``refresh``."""
        return nullify_non_finite(self.spark.table(self.name))

    def refresh(self) -> DataFrame:
        """Invalidate the session's cache of the table and re-read it to pick up external changes."""
        self.spark.catalog.refreshTable(self.name)
        return self.read()

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which may be derived from it. Missing columns are set to null."""
        metadata = self._described()
        schema = self.read().schema
        if (
            metadata.get("bucket_columns") != ["portfolio_id"]
            or metadata["type"] != "EXTERNAL"
        ):
            raise ValueError(f"{self.name} was not made by NamedTable.store")
        require_columns(self.read(), rows.columns, self.name)
        staging_table = f"staged_{uuid.uuid4().hex}"
        folder = posixpath.dirname(metadata["location"])
        location = _write_bucketed_table(
            rows.to(schema), staging_table, folder, metadata["num_buckets"]
        )
        # Dropping an external table removes only the catalog entry, not the data files.
        self.spark.sql("DROP TABLE IDENTIFIER(?)", [staging_table])
        self.spark.sql(
            "ALTER TABLE IDENTIFIER(?) SET LOCATION ?", [self.name, location]
        )
        self._note_large_portfolios()

    def replace_portfolios(self, portfolios: DataFrame, rows: DataFrame) -> None:
        """Replace all rows of the given portfolios with ``rows``. A portfolio with no new rows ends up empty."""
        unchanged_rows = look_up(
            self.read(),
            broadcast_if_small(portfolios.select("portfolio_id")),
            ["portfolio_id"],
            "left_anti",
        )
        self.overwrite(unchanged_rows.unionByName(rows, allowMissingColumns=True))

    def _described(self) -> dict:
        return json.loads(
            self.spark.sql(
                "DESCRIBE EXTENDED IDENTIFIER(?) AS JSON", [self.name]
            ).first()[0]
        )

    def _note_large_portfolios(self) -> None:
        """Record the IDs of large portfolios in a table property.

        Each has more than twice the average rows per bucket, so there are fewer of them than buckets.
        """
        metadata = self._described()
        rows = self.spark.read.schema(self.read().schema).parquet(metadata["location"])
        skew_threshold = 2 * greatest(
            rows.agg(count("*")).scalar() / metadata["num_buckets"], lit(BUCKET_ROWS)
        )
        large_portfolios = (
            rows.groupBy("portfolio_id")
            .count()
            .filter(col("count") > skew_threshold)
            .dropna()
            .collect()
        )
        ids_json = json.dumps(sorted(row.portfolio_id for row in large_portfolios))
        self.spark.sql(
            f"ALTER TABLE IDENTIFIER(?) SET TBLPROPERTIES ('{_LARGE_PORTFOLIOS_PROPERTY}' = ?)",
            [self.name, ids_json],
        )


def use_bucketed_joins(spark: SparkSession) -> AbstractContextManager:
    """Within a ``with`` block, let joins on ``portfolio_id`` plus other keys use the buckets without a shuffle."""
    return session_setting(
        spark, "spark.sql.requireAllClusterKeysForCoPartition", "false"
    )


def apply_per_portfolio(
    transform: Callable[..., DataFrame], *tables: CatalogTable
) -> DataFrame:
    """Apply ``transform(*dfs, join)`` to regular and large portfolios separately, and union the results.

    ``join(left, right, keys)`` is a left join with the strategy suited to each group. Evaluate the result
    inside ``use_bucketed_joins``.
    """

    def join_bucketed(
        rows: DataFrame, lookup: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        return rows.join(lookup.hint("merge"), join_keys, "left")

    dfs = [table.read() for table in tables]
    large_ids = sorted(
        {portfolio_id for table in tables for portfolio_id in table.large_portfolios}
    )
    if not large_ids:
        return transform(*dfs, join_bucketed)
    is_large = col("portfolio_id").isin(large_ids)
    parallelism = tables[0].spark.sparkContext.defaultParallelism
    bucketed_result = transform(
        *(df.filter(~is_large | isnull("portfolio_id")) for df in dfs), join_bucketed
    )
    return bucketed_result.union(
        transform(
            *(df.filter(is_large).repartition(parallelism) for df in dfs), look_up
        )
    )
