"""Keyed updates that preserve the table's rows, columns and all values not targeted by the patch.

The join strategy depends on the patch size. Small patches are broadcast. For large patches, a Bloom
filter selects the candidate rows to shuffle, and the remaining rows bypass the join.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, isnotnull, lit, struct, when

from optionbook.functions.market_time import market_close
from optionbook.operators.keyed import (
    BROADCAST_BYTES,
    split_by_bloom_filter,
    materialize_with_size,
)
from optionbook.operators.ledger import is_closed
from optionbook.sources.tables import require_columns

EXPIRATION = "Expiration"
ASSIGNMENT = "Assignment"
EXERCISE = "Exercise"
EXIT_COLUMNS = (
    "is_closed",
    "exit_trigger",
    "exit_und_price",
    "exit_fill_time",
    "exit_trade",
)

# Columns describing a position's current short call. Excludes its symbol and the two formula
# columns, days to expiry and intrinsic value.
SHORT_CALL_COLUMNS = (
    "sc_exp_date",
    "sc_strike_price",
    "sc_qty",
    "sc_book_date",
    "sc_fill_date",
    "sc_book_price",
    "sc_fill_delta",
    "sc_current_ask",
    "sc_current_delta",
    "sc_buy_back_cutoff",
)

Transform = Callable[[DataFrame], DataFrame]


def _apply_patch(
    table: DataFrame,
    patch: DataFrame,
    key: str,
    cells: Mapping[str, Column],
    after_shuffle: Transform | None = None,
) -> DataFrame:
    """Apply the column expressions in ``cells``, which can reference the matching patch row as ``_patch``."""
    require_columns(table, patch.columns)
    patch, size_bytes = materialize_with_size(patch)
    packed_patch = patch.select(
        col(key).alias("_patch_key"),
        struct(*_get_target_columns(patch, key)).alias("_patch"),
    )

    def join_and_update(target_df: DataFrame, patch_df: DataFrame) -> DataFrame:
        return (
            target_df.join(patch_df, col(key) == col("_patch_key"), "left")
            .withColumns(cells)
            .drop(*packed_patch.columns)
        )

    if size_bytes <= BROADCAST_BYTES:
        return join_and_update(table, broadcast(packed_patch))
    candidates, unmatched = split_by_bloom_filter(table, patch, key)
    return unmatched.union(
        after_shuffle(join_and_update(candidates, packed_patch))
        if after_shuffle
        else join_and_update(candidates, packed_patch)
    )


def _get_target_columns(patch: DataFrame, key: str) -> list[str]:
    return [name for name in patch.columns if name != key]


def validate_patch(table: DataFrame, patch: DataFrame, key: str) -> None:
    """Raise if a manually built patch has unknown columns, unknown keys or duplicate keys."""
    require_columns(table, patch.columns)
    existing_keys = table.select(key, lit(True).alias("known"))
    invalid_keys = (
        patch.groupBy(key)
        .count()
        .join(existing_keys, key, "left")
        .filter("count > 1 OR known IS NULL")
        .take(10)
    )
    if invalid_keys:
        raise ValueError(
            f"The patch has unknown or repeated keys, such as {[row[key] for row in invalid_keys]}"
        )


def update_rows(
    table: DataFrame, patch: DataFrame, key: str, only_where: Column | None = None
) -> DataFrame:
    """Update matching rows with the patch's values, including nulls. The patch must have one row per key."""
    should_update = (
        isnotnull("_patch") if only_where is None else isnotnull("_patch") & only_where
    )
    update_exprs = {
        c: when(should_update, col(f"_patch.`{c}`")).otherwise(col(f"`{c}`"))
        for c in _get_target_columns(patch, key)
    }
    return _apply_patch(table, patch, key, update_exprs)


def update_slice(
    table: DataFrame, block: DataFrame, start_row: int, columns: Sequence[str] = ()
) -> DataFrame:
    """Overwrite each portfolio's rows from ``start_row`` with its rows in ``block``, limited to ``columns`` if given.

    The block's ``row_pos`` is zero-based. The entire block is rejected if any row falls outside its sheet.
    """
    position_key = struct("portfolio_id", "row_pos").alias("_place")
    target_columns = columns or [
        name for name in block.columns if name not in ("portfolio_id", "row_pos")
    ]
    require_columns(block, target_columns, "The block")
    patch = block.withColumn("row_pos", col("row_pos") + start_row).select(
        position_key, *target_columns
    )
    table = table.select("*", position_key)
    validate_patch(table, patch, "_place")
    return update_rows(table, patch, "_place").drop("_place")


def merge_latest_writes(
    writes: DataFrame,
    key: str,
    stamp: Column,
    cells: Mapping[str, tuple[Column, Column]],
) -> DataFrame:
    """Merge writes into a cell-level patch, keeping the highest version (``stamp``) per key and column.

    ``cells`` maps each column to a ``(condition, value)`` pair, where the condition selects the writes that
    update it. Each patch column is a struct of ``stamp`` and ``value``, or null if no write updates it.
    """
    return writes.groupBy(key).agg(
        *(
            F.max(
                when(condition, struct(stamp.alias("stamp"), value.alias("value")))
            ).alias(name)
            for name, (condition, value) in cells.items()
        )
    )


def update_cells(
    table: DataFrame, patch: DataFrame, key: str, after_shuffle: Transform | None = None
) -> DataFrame:
    """Apply a cell-level patch from ``merge_latest_writes``.

    For versioned columns (see ``with_version_columns``), a write applies only if it is newer than the
    stored value, so late, duplicate and out-of-order patches are safe. Any shuffled rows are passed
    to ``after_shuffle``, which can restore their partitioning.
    """
    update_exprs = {}
    for name in _get_target_columns(patch, key):
        patch_field = f"_patch.`{name}`"
        version_column = version_column_name(name)
        should_update = f"{patch_field} IS NOT NULL"
        if version_column in table.columns:
            should_update += f" AND (`{version_column}` IS NULL OR {patch_field}.stamp > `{version_column}`)"
            update_exprs[version_column] = expr(
                f"IF({should_update}, {patch_field}.stamp, `{version_column}`)"
            )
        update_exprs[name] = expr(f"IF({should_update}, {patch_field}.value, `{name}`)")
    return _apply_patch(table, patch, key, update_exprs, after_shuffle)


def version_column_name(name: str) -> str:
    return f"{name}_stamp"


def with_version_columns(
    table: DataFrame, columns: Sequence[str], version_type: str
) -> DataFrame:
    """Add a null version column for each of ``columns``, used by ``update_cells`` to track the latest write."""
    return table.withColumns(
        {version_column_name(name): lit(None).cast(version_type) for name in columns}
    )


def build_exit_patch(exits: DataFrame) -> DataFrame:
    """Build a patch that closes each leg in ``exits`` (``leg_id``, ``exit_trade``, ``und_price``, ``exit_date``)."""
    return exits.select(
        "leg_id",
        lit("Y").alias("is_closed"),
        lit("OPEX").alias("exit_trigger"),
        col("und_price").alias("exit_und_price"),
        market_close(col("exit_date")).alias("exit_fill_time"),
        "exit_trade",
    )


def build_clearing_patch(rows: DataFrame) -> DataFrame:
    """Build a patch that sets the short-call columns to null for each ``row_id`` in ``rows``."""
    return rows.selectExpr(
        "row_id", *(f"NULL AS {name}" for name in SHORT_CALL_COLUMNS)
    )


def close_legs(ledger: DataFrame, exits: DataFrame) -> DataFrame:
    """Close the open legs in ``exits``. Legs that are already closed are left unchanged."""
    return update_rows(
        ledger, build_exit_patch(exits), "leg_id", only_where=~is_closed()
    )


def clear_short_calls(snapshot: DataFrame, rows: DataFrame) -> DataFrame:
    return update_rows(snapshot, build_clearing_patch(rows), "row_id")


def write_status(expected: Column, stored: Column, tolerance: float = 0.001) -> Column:
    """Compare stored and expected values, returning ``ok``, ``missing``, ``not_comparable`` or ``mismatch``."""
    stored_number = stored.try_cast("double")
    return (
        when(stored.isNull(), when(expected.isNull(), "ok").otherwise("missing"))
        .when(expected.isNull() | stored_number.isNull(), "not_comparable")
        .when(F.abs(stored_number - expected) <= tolerance, "ok")
        .otherwise("mismatch")
    )
