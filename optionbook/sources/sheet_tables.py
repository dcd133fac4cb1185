"""Read tables exported from spreadsheets and normalize their column names and types for Spark."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from optionbook.functions.values import parse_strict
from optionbook.sources.schemas import header_of
from optionbook.sources.tables import nullify_non_finite, require_columns

_FORMAT_OPTIONS = {
    "csv": {"header": True, "multiLine": True, "escape": '"', "enforceSchema": False}
}


def conform_to_schema(
    df: DataFrame, columns: Mapping[str, str], required: Sequence[str] = ()
) -> DataFrame:
    """Rename sheet headers to column names and cast the declared ``columns`` to their types.

    Undeclared columns pass through with their headers in snake case. Missing declared columns are
    filled with null unless they are required. Values that cannot be cast also become null.
    """
    header_to_column = {header_of(name): name for name in columns}
    names = [
        header_to_column.get(header) or re.sub(r"\W+", "_", header).strip("_").lower()
        for header in df.columns
    ]
    if duplicates := sorted({name for name in names if names.count(name) > 1}):
        raise ValueError(f"Several headers would become the columns {duplicates}")
    df = nullify_non_finite(df.toDF(*names))
    require_columns(df, required)
    source_types = dict(df.dtypes)
    cast_columns = {}
    for name, dtype in columns.items():
        value = col(name) if name in source_types else lit(None)
        cast_columns[name] = (
            parse_strict(value, dtype)
            if source_types.get(name) == "string"
            else value.try_cast(dtype)
        )
    return df.withColumns(cast_columns)


def read_sheet_table(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    columns: Mapping[str, str] | None = None,
    required: Sequence[str] = (),
) -> DataFrame:
    """Read files in any Spark format and conform them to the declared schema. Call again to refresh."""
    df = (
        spark.read.format(file_format)
        .options(**_FORMAT_OPTIONS.get(file_format, {}))
        .load(path)
    )
    return conform_to_schema(df, columns or {}, required)
