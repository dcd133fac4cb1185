"""Validate and apply requested edits to the cells of a ledger leg or to blocks of snapshot rows.

Edits are atomic. ``validate_*`` adds a rejection ``reason`` (null if valid) and the ``unknown_columns``
each edit references; ``apply_*`` expects only edits that passed validation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    coalesce,
    col,
    count,
    exists,
    expr,
    isnull,
    lit,
    size,
    struct,
    when,
)

from optionbook.functions.values import to_date, to_number
from optionbook.operators.keyed import look_up
from optionbook.operators.ledger import is_listed, unknown_names
from optionbook.operators.updates import merge_latest_writes, update_cells
from optionbook.sources.tables import nullify_non_finite

# Maps each editable ledger column to the parser for its new value; None leaves the text unchanged.
EDITABLE_COLUMNS: dict[str, Callable[[Column], Column] | None] = {
    "is_closed": None,
    "exit_trigger": None,
    "exit_trade": None,
    "notes": None,
    "exit_und_price": to_number,
    "exp_date": to_date,
}
EDIT_VERSION_TYPE = "struct<submitted_at: timestamp, edit_id: bigint, place: int>"
BLOCK_COLUMNS = ("position_size", "last_price", "sc_current_ask")


def filter_valid_edits(validated: DataFrame) -> DataFrame:
    return validated.filter("reason IS NULL").drop("reason", "unknown_columns")


def rejected(validated: DataFrame) -> DataFrame:
    return validated.filter("reason IS NOT NULL")


def validate_row_edits(edits: DataFrame, legs: DataFrame) -> DataFrame:
    """Deduplicate edits and flag invalid ones as ``unknown_row``, ``unknown_column`` or ``bad_value``."""

    def is_unparseable(cell: Column) -> Column:
        name = cell["column_name"]
        text = cell["new_value"]
        failures = [
            when(name == column, parse(text).isNull())
            for column, parse in EDITABLE_COLUMNS.items()
            if parse
        ]
        return (text != "") & coalesce(*failures)

    reason = (
        when(col("_known").isNull(), "unknown_row")
        .when(size("unknown_columns") > 0, "unknown_column")
        .when(exists("cells", is_unparseable), "bad_value")
    )
    return (
        edits.distinct()
        .join(legs.selectExpr("leg_id", "true AS _known"), "leg_id", "left")
        .withColumn(
            "unknown_columns",
            unknown_names(col("cells.column_name"), list(EDITABLE_COLUMNS)),
        )
        .select(*edits.columns, reason.alias("reason"), "unknown_columns")
    )


def build_row_edit_patch(edits: DataFrame, key: str = "leg_id") -> DataFrame:
    """Build a patch per row with ``merge_latest_writes``, ordering by submission time, edit ID and cell index."""
    name = col("cell.column_name")
    text = col("cell.new_value")
    return merge_latest_writes(
        edits.selectExpr(
            key, "submitted_at", "edit_id", "posexplode(cells) AS (place, cell)"
        ),
        key=key,
        stamp=struct("submitted_at", "edit_id", "place"),
        cells={
            column: (name == column, parse(text) if parse else text)
            for column, parse in EDITABLE_COLUMNS.items()
        },
    )


def apply_row_edits(legs: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the ledger with the edits applied."""
    return update_cells(legs, build_row_edit_patch(edits), "leg_id")


def locate_row_edits(
    validated: DataFrame, legs: DataFrame, sheet_rows: DataFrame, workbooks: DataFrame
) -> DataFrame:
    """Add to each validated edit the ``row_id`` of the sheet row with its leg's tag, even if the row has moved.

    ``workbooks`` lists each usable workbook's ``present_columns``. Additional rejection reasons are
    ``no_workbook``, ``no_tag``, ``tag_not_found``, ``ambiguous_tag`` and ``missing_column``.
    """
    tag_key = ["portfolio_id", "guid_lookup"]
    rows_by_tag = sheet_rows.groupBy(tag_key).agg(
        F.min("row_id").alias("row_id"), count("*").alias("bearers")
    )
    reason = """CASE WHEN reason IS NOT NULL THEN reason WHEN present_columns IS NULL THEN 'no_workbook'
        WHEN coalesce(guid_lookup, '') = '' THEN 'no_tag' WHEN bearers IS NULL THEN 'tag_not_found'
        WHEN bearers > 1 THEN 'ambiguous_tag'
        WHEN size(array_except(cells.column_name, present_columns)) > 0 THEN 'missing_column' END"""
    located = look_up(
        look_up(validated, legs.select("leg_id", *tag_key), ["leg_id"]),
        rows_by_tag,
        tag_key,
    )
    located = look_up(located, workbooks, ["portfolio_id"]).withColumn(
        "reason", expr(reason)
    )
    return located.select(*validated.columns, "row_id")


def validate_block_edits(blocks: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Deduplicate blocks and flag invalid ones as ``bad_start``, ``overrun`` (of the sheet) or ``unknown_column``."""
    row_counts = snapshot.groupBy("portfolio_id").agg(count("*").alias("_size"))
    reason = """CASE WHEN start_row IS NULL OR start_row < 0 THEN 'bad_start'
        WHEN bigint(start_row) + coalesce(array_size(new_rows), 0) > coalesce(_size, 0) THEN 'overrun'
        WHEN size(unknown_columns) > 0 THEN 'unknown_column' END AS reason"""
    return (
        look_up(blocks.dropDuplicates(["block_id"]), row_counts, ["portfolio_id"])
        .withColumn(
            "unknown_columns", unknown_names(col("column_names"), BLOCK_COLUMNS)
        )
        .selectExpr(*blocks.columns, reason, "unknown_columns")
    )


def validate_blocks_against_workbooks(
    validated: DataFrame, workbooks: DataFrame
) -> DataFrame:
    """Flag validated blocks as ``no_workbook``, or ``missing_column`` if they write outside ``present_columns``."""
    absent = array_except(lit(list(BLOCK_COLUMNS)), "present_columns")
    missing_targets = when(
        size("column_names") > 0, array_intersect("column_names", absent)
    ).otherwise(absent)
    reason = coalesce(
        when(isnull("present_columns"), "no_workbook"),
        "reason",
        when((size(missing_targets) > 0) & (size("new_rows") > 0), "missing_column"),
    )
    return (
        look_up(validated, workbooks, ["portfolio_id"])
        .withColumn("reason", reason)
        .select(validated.columns)
    )


def build_block_edit_patch(blocks: DataFrame, key: str, place: Column) -> DataFrame:
    """Build a patch per row with ``merge_latest_writes``; ``place`` derives ``key`` from ``portfolio_id`` and ``row_pos``."""
    writes = nullify_non_finite(
        blocks.selectExpr("*", "posexplode(new_rows) AS (step, new_row)")
        .selectExpr("*", "new_row.*", "bigint(start_row) + step AS row_pos")
        .withColumn(key, place)
    )
    return merge_latest_writes(
        writes,
        key=key,
        stamp=struct("submitted_at", "block_id"),
        cells={
            name: (is_listed(col("column_names"), name), col(name))
            for name in BLOCK_COLUMNS
        },
    )


def apply_block_edits(snapshot: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the snapshot with the blocks applied. Where blocks overlap, the last write to each cell wins."""
    row_key = struct("portfolio_id", "row_pos")
    patch = build_block_edit_patch(blocks, "_place", row_key)
    return update_cells(snapshot.withColumn("_place", row_key), patch, "_place").drop(
        "_place"
    )
