"""Test helpers for building small tables, simulating job crashes, and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Mapping
from contextlib import AbstractContextManager
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from optionbook.sources.schemas import TABLE_SCHEMAS, to_ddl
from optionbook.sources.storage import Folder


def sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the declared schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(
        list(rows),
        to_arrow_schema(StructType.fromDDL(to_ddl(TABLE_SCHEMAS[table_name]))),
    )


def make_df(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def append_parquet_file(
    data_dir: Path | str, table_name: str, rows: Iterable[Mapping]
) -> None:
    """Append rows to a table as a new Parquet part file."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all declared tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for table_name in TABLE_SCHEMAS:
        append_parquet_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


def _crash_at(suffix: str, written: bool) -> AbstractContextManager:
    original_write = Folder.write_whole

    def write_with_crash(folder, name, write):
        if written or not name.endswith(suffix):
            original_write(folder, name, write)
        if name.endswith(suffix):
            raise SimulatedCrash(name)

    return patch.object(Folder, "write_whole", write_with_crash)


def crash_before(suffix: str) -> AbstractContextManager:
    """Simulate a crash just before a job writes an output whose name ends with ``suffix``."""
    return _crash_at(suffix, written=False)


def crash_after(suffix: str) -> AbstractContextManager:
    return _crash_at(suffix, written=True)


def read_parquet_rows(path: Path | str) -> list[dict]:
    """Read rows from a Parquet file or directory without Spark."""
    return pq.read_table(path).to_pylist()


def get_parquet_mtimes(folder: Path | str) -> dict[Path, int]:
    """Return the modification time of each Parquet file under ``folder``, skipping underscore-prefixed paths."""
    files = (file for file in Path(folder).rglob("*.parquet") if file.is_file())
    return {
        file: file.stat().st_mtime_ns
        for file in files
        if "/_" not in f"/{file.relative_to(folder)}"
    }


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def by(key: str, cols: str | Iterable[str], result: DataFrame | list[dict]) -> dict:
    """Map a unique key column to the value of one column, or to a tuple of values from several."""
    rows = result if isinstance(result, list) else collect_rows(result)
    lookup = {
        row[key]: (
            row[cols] if isinstance(cols, str) else tuple(row[name] for name in cols)
        )
        for row in rows
    }
    assert len(lookup) == len(rows), f"{key} is not unique"
    return lookup


def query_duckdb(sql: str, data_dir: str) -> list[dict]:
    """Run a DuckDB query against the tables in ``data_dir`` and return its rows."""
    with duckdb.connect(config={"temp_directory": ""}) as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for table_name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            conn.sql(
                f"CREATE VIEW {table_name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = conn.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def _sort_key(value: object) -> str:
    if isinstance(value, float | Decimal):
        return f"{float(value) + 0.0:.6g}"
    return str(value.timestamp()) if isinstance(value, datetime) else repr(value)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-12)
    return left == right


def diff_rows(actual: list[dict], expected: list[dict]) -> str | None:
    """Describe the first mismatch, ignoring row order and floating-point error. Return None if the rows match."""
    actual, expected = (
        sorted(rows, key=lambda row: [_sort_key(row[name]) for name in sorted(row)])
        for rows in (actual, expected)
    )
    count_summary = f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        if actual_row.keys() != expected_row.keys() or not all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ):
            return f"{count_summary}; first difference: {actual_row} instead of {expected_row}"
    return None if len(actual) == len(expected) else count_summary


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    diff = diff_rows(
        *(
            rows if isinstance(rows, list) else collect_rows(rows)
            for rows in (actual, expected)
        )
    )
    assert diff is None, diff
