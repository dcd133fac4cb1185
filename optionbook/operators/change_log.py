"""Cell-level diffs between a patch and a table, computed before anything is written."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    greatest,
    inline,
    isnotnull,
    lit,
    nvl2,
    struct,
    when,
)
from pyspark.sql.types import DataType, NumericType, StructType

from optionbook.sources.tables import require_columns

# The change log has one pair of old and new value columns for each of these types.
_VALUE_TYPES = {
    "text": "string",
    "number": "double",
    "date": "date",
    "time": "timestamp",
}


def to_cell_patch(patch: DataFrame, key: str) -> DataFrame:
    """Convert a patch of plain values to the format that ``updates.update_cells`` expects."""
    return patch.select(
        key,
        *(struct(col(c).alias("value")).alias(c) for c in patch.columns if c != key),
    )


def diff_patch(
    table: DataFrame, patch: DataFrame, key: str, place: Sequence[str]
) -> DataFrame:
    """Return the part of a cell patch that differs from the table, with each row's ``place`` columns.

    A changed cell is a struct of its ``old`` and its new ``value``, so the result is also a cell patch. Comparison is
    null-safe, and null differs from an empty string. Only the ``key``, ``place`` and patched columns are read.
    """
    require_columns(table, patch.columns)
    target_cols = [name for name in patch.columns if name != key]

    def diff_cell(name: str) -> Column:
        patch_cell = col("_writes")[name]
        new_value = patch_cell["value"].cast(table.schema[name].dataType)
        is_changed = patch_cell.isNotNull() & ~new_value.eqNullSafe(col(name))
        return when(
            is_changed, struct(col(name).alias("old"), new_value.alias("value"))
        ).alias(name)

    joined_df = table.join(
        patch.select(key, struct(*target_cols).alias("_writes")), key
    )
    return joined_df.select(key, *place, *map(diff_cell, target_cols)).dropna(
        "all", subset=target_cols
    )


def _get_changed_column_types(changes: DataFrame) -> dict[str, DataType]:
    cell_fields = (
        field for field in changes.schema if isinstance(field.dataType, StructType)
    )
    return {field.name: field.dataType["old"].dataType for field in cell_fields}


def build_rollback_changes(
    table: DataFrame, diffs: Mapping[str, DataFrame], key: str, place: Sequence[str]
) -> DataFrame:
    """Compute the changes that roll back several ``diff_patch`` results in the given order, reading the table once.

    Cells that have since been set to a different value are skipped. Each row has its key, its ``place`` columns and,
    for each named step in ``diffs``, a struct of the cells changed by rolling back that step.
    """
    for step, diff_df in diffs.items():
        target_cols = list(_get_changed_column_types(diff_df))
        require_columns(table, target_cols)
        table = table.join(
            diff_df.select(key, struct(*target_cols).alias(f"_{step}")), key, "left"
        )
        rollback_cells = {}
        for name in target_cols:
            change = col(f"_{step}")[name]
            is_current = change.isNotNull() & change["value"].eqNullSafe(col(name))
            rollback_cells[name] = when(
                is_current, struct(col(name).alias("old"), change["old"].alias("value"))
            )
        table = table.withColumn(
            f"_{step}",
            struct(*(cell.alias(name) for name, cell in rollback_cells.items())),
        )
        rollback = col(f"_{step}")
        table = table.withColumns(
            {
                name: nvl2(rollback[name], rollback[name]["value"], name)
                for name in target_cols
            }
        )
    is_changed = (
        isnotnull(col(f"_{step}")[name])
        for step in diffs
        for name in _get_changed_column_types(diffs[step])
    )
    return table.filter(greatest(lit(False), *is_changed)).select(
        key, *place, *(col(f"_{step}").alias(step) for step in diffs)
    )


def changes_of(
    taken_back: DataFrame, steps: Sequence[str], key: str, place: Sequence[str]
) -> DataFrame:
    """Merge ``steps`` of a ``build_rollback_changes`` result into one cell patch, keeping each cell's last change."""
    changes_by_col: dict[str, list[Column]] = {}
    for step in steps:
        for name in taken_back.schema[step].dataType.names:
            changes_by_col.setdefault(name, []).insert(0, col(step)[name])
    cells = (
        coalesce(*latest_first).alias(name)
        for name, latest_first in changes_by_col.items()
    )
    return taken_back.select(key, *place, *cells).dropna(
        "all", subset=list(changes_by_col)
    )


def build_log_entries(changes: DataFrame, key: str) -> DataFrame:
    """Explode a ``diff_patch`` result into one log row per changed cell.

    Each row has ``row_key``, ``column_name``, ``portfolio_id`` and the cell's old and new values.
    """

    def build_entry(name: str, data_type: DataType) -> Column:
        log_type = (
            "double" if isinstance(data_type, NumericType) else data_type.simpleString()
        )
        values = (
            (col(name)[field] if value_type == log_type else lit(None))
            .cast(value_type)
            .alias(f"{prefix}_{suffix}")
            for suffix, value_type in _VALUE_TYPES.items()
            for prefix, field in (("old", "old"), ("new", "value"))
        )
        return when(
            col(name).isNotNull(),
            struct(lit(name).alias("column_name"), "portfolio_id", *values),
        )

    entries = array_compact(
        array(
            *(
                build_entry(*column)
                for column in _get_changed_column_types(changes).items()
            )
        )
    )
    return changes.select(col(key).alias("row_key"), inline(entries))
