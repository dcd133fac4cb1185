"""Readers for input tables, each stored as a ``<name>.parquet`` file or directory in a data directory.

``data_dir`` also accepts a list, in which case each table is read from the first entry that contains it.
Jobs write new ledgers and snapshots under the same names, so ``[out_dir, data_dir]`` feeds one job's
output to the next. ``catalog:<database>`` refers to the tables and views of that database in the
session catalog, which are refreshed whenever a job opens them.

Spreadsheets export blank numeric cells as NaN, which Spark sorts above every number. All readers
here convert NaN and infinity to null, so operators only have to handle null.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set
from pyspark.sql.types import StructType

from optionbook.functions.market_time import SATURDAY, TradingCalendar
from optionbook.sources.schemas import TABLE_SCHEMAS, to_ddl
from optionbook.sources.storage import Folder

DataDir = str | Sequence[str]

CATALOG_PREFIX = "catalog:"

NEW_LEDGER = "trade_legs.parquet"
NEW_SNAPSHOT = "snapshot_rows.parquet"

# Used only to name partition directories; not part of a table's logical schema.
PARTITION_COLUMN = "part_no"

# By default, a file stream ignores files more than a week older than the newest one it has seen.
MAX_FILE_AGE = "36500d"


def _parse_database_name(source: str) -> str | None:
    return (
        source.removeprefix(CATALOG_PREFIX)
        if source.startswith(CATALOG_PREFIX)
        else None
    )


def _resolve_table_source(spark: SparkSession, data_dir: DataDir, name: str) -> str:
    """Return the first directory or database that contains the table.

    Falls back to the last source, whose reader will report the table as missing.
    """

    def source_exists(source: str) -> bool:
        database = _parse_database_name(source)
        return (
            spark.catalog.databaseExists(database)
            if database
            else Folder(spark, source).has(".")
        )

    def has_table(source: str) -> bool:
        if database := _parse_database_name(source):
            return spark.catalog.tableExists(f"{database}.{name}")
        return Folder(spark, source).has(f"{name}.parquet")

    if isinstance(data_dir, str | PathLike):
        return str(data_dir)
    sources = list(map(str, data_dir))
    if missing_sources := [source for source in sources if not source_exists(source)]:
        raise FileNotFoundError(f"The data folders {missing_sources} do not exist")
    return next(filter(has_table, sources), sources[-1])


def _refresh_and_read_table(spark: SparkSession, name: str) -> DataFrame:
    if not spark.catalog.tableExists(name):
        raise LookupError(f"The catalog has no table named {name!r}")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def open_table(
    spark: SparkSession, data_dir: DataDir, name: str, schema_ddl: str | None = None
) -> DataFrame:
    """Read a table as stored, or project it onto ``schema_ddl`` with missing columns filled with null."""
    source = _resolve_table_source(spark, data_dir, name)
    if database := _parse_database_name(source):
        df = _refresh_and_read_table(spark, f"{database}.{name}")
        return df.to(StructType.fromDDL(schema_ddl)) if schema_ddl else df
    return (spark.read.schema(schema_ddl) if schema_ddl else spark.read).parquet(
        resolve_table_path(spark, source, name)
    )


def resolve_table_path(spark: SparkSession, data_dir: DataDir, name: str) -> str:
    """Return the table's path in the first data directory that contains it."""
    source = _resolve_table_source(spark, data_dir, name)
    if _parse_database_name(source):
        raise ValueError(f"{name} has to come from a folder, not from {source}")
    return f"{source}/{name}.parquet"


def require_columns(
    df: DataFrame, names: Iterable[str], label: str = "The table"
) -> None:
    """Check that the required columns exist, raising a single error that lists any missing ones."""
    existing_columns = set(df.columns)
    missing_columns = [
        name for name in dict.fromkeys(names) if name not in existing_columns
    ]
    if missing_columns:
        raise ValueError(f"{label} lacks the columns {missing_columns}")


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null in every double column."""
    quoted_columns = [
        ("`" + name.replace("`", "``") + "`", dtype) for name, dtype in df.dtypes
    ]
    if all(dtype != "double" for _, dtype in quoted_columns):
        return df
    return df.selectExpr(
        *(
            (
                f"IF(abs({c}) < double('inf'), {c}, NULL) AS {c}"
                if dtype == "double"
                else c
            )
            for c, dtype in quoted_columns
        )
    )


def read_table(spark: SparkSession, data_dir: DataDir, name: str) -> DataFrame:
    """Read a table with its declared schema. Columns missing from the files are read as null."""
    return nullify_non_finite(
        open_table(spark, data_dir, name, to_ddl(TABLE_SCHEMAS[name])).drop(
            PARTITION_COLUMN
        )
    )


def read_file_table(spark: SparkSession, data_dir: DataDir, name: str) -> DataFrame:
    """Read a table of whole files with at least one partition per core, as parsing costs far more than scanning."""
    files = read_table(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        files.repartition(parallelism)
        if files.rdd.getNumPartitions() < parallelism
        else files
    )


def read_for_update(spark: SparkSession, data_dir: DataDir, name: str) -> DataFrame:
    """Read a table for rewriting, checking that the declared columns exist and preserving user-defined ones."""
    df = open_table(spark, data_dir, name).drop(PARTITION_COLUMN)
    require_columns(df, TABLE_SCHEMAS[name], f"Table {name}")
    return nullify_non_finite(df)


def stream_table(
    spark: SparkSession, data_dir: DataDir, name: str, max_batch_bytes: int = 64 << 30
) -> DataFrame:
    """Read a feed table as a stream of incoming files. Any backlog is processed in size-limited micro-batches."""
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[name])).options(
        maxBytesPerTrigger=max_batch_bytes, maxFileAge=MAX_FILE_AGE
    )
    source = _resolve_table_source(spark, data_dir, name)
    if database := _parse_database_name(source):
        return nullify_non_finite(
            reader.table(f"{database}.{name}").to(
                StructType.fromDDL(to_ddl(TABLE_SCHEMAS[name]))
            )
        )
    folder = Folder(spark, source)
    relative_path = f"{name}.parquet"
    if folder.has_file(relative_path):
        # File streams require a directory or a glob, so pass a single file as a glob that matches only that file.
        escaped_uri = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder.uri)
        return nullify_non_finite(reader.parquet(f"{escaped_uri}/{{{relative_path}}}"))
    return nullify_non_finite(reader.parquet(folder.path(relative_path)))


def read_calendar(spark: SparkSession, data_dir: DataDir) -> TradingCalendar:
    """Build the trading calendar from ``market_holidays``, collecting only distinct weekday holidays to the driver."""
    weekday_holidays = read_table(spark, data_dir, "market_holidays").filter(
        f"weekday(holiday_date) < {SATURDAY}"
    )
    return TradingCalendar(weekday_holidays.agg(collect_set("holiday_date")).first()[0])
