"""Change detection between consecutive ledger dumps, and replacement of stored legs from the latest dump."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    shiftright,
    struct,
    try_add,
    xxhash64,
)

from optionbook.operators.keyed import (
    get_latest_per_key,
    look_up,
    broadcast_if_small,
    with_running_aggregate,
)
from optionbook.sources.csv_dumps import parse_dump_records
from optionbook.sources.schemas import LEDGER_SHEET_COLUMNS
from optionbook.sources.storage import checkpoint_df

COMPARED_COLUMNS = [
    name for name in LEDGER_SHEET_COLUMNS if name not in ("guid_lookup", "notes")
]
_DUMP_ORDER = ["saved_at", "file_id"]


def diff_versions(dumps: DataFrame) -> DataFrame:
    """Return the rows each dump ``added``, ``removed``, ``changed`` or only ``moved``, keyed by ``guid_lookup``.

    Each record is replicated into up to two comparisons, once as the new version and once as the old,
    so all dumps of all portfolios are compared in a single aggregation.
    """
    dump_pairs = with_running_aggregate(
        dumps.filter("piece_no = 0").select("portfolio_id", *_DUMP_ORDER),
        "previous",
        F.max,
        struct(*_DUMP_ORDER),
        keys=["portfolio_id"],
        order=_DUMP_ORDER,
        blocks=[expr("unix_seconds(saved_at) div 3600")],
        including_own=False,
    )
    comparison_files = (
        dump_pairs.filter("previous IS NOT NULL")
        .selectExpr("file_id AS later_id", "previous.file_id AS previous_file_id")
        .selectExpr("*", "explode(array(later_id, previous_file_id)) AS file_id")
    )
    record_expr = f"struct(record_no, {', '.join(COMPARED_COLUMNS)})"
    column_diff_exprs = ", ".join(
        f"IF(old.{name} <=> new.{name}, NULL, '{name}')" for name in COMPARED_COLUMNS
    )
    changed_columns_expr = f"IF(old IS NULL OR new IS NULL, array(), array_compact(array({column_diff_exprs})))"
    return (
        parse_dump_records(dumps)
        .filter("guid_lookup IS NOT NULL")
        .join(comparison_files, "file_id")
        .groupBy("later_id", "guid_lookup", "portfolio_id", "previous_file_id")
        .agg(
            expr(
                f"min({record_expr}) FILTER (WHERE file_id = previous_file_id) AS old"
            ),
            expr(f"min({record_expr}) FILTER (WHERE file_id = later_id) AS new"),
        )
        .filter("NOT (old <=> new)")
        .selectExpr("*", f"{changed_columns_expr} AS changed_columns")
        .selectExpr(
            "later_id AS file_id",
            "guid_lookup",
            "portfolio_id",
            "previous_file_id",
            """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'
                WHEN size(changed_columns) > 0 THEN 'changed' ELSE 'moved' END AS change_type""",
            "changed_columns",
        )
    )


def with_lineage_columns(legs: DataFrame) -> DataFrame:
    """Add null lineage columns for the source dump's ``file_id`` and ``dump_digest``."""
    return legs.selectExpr(
        "*", "bigint(NULL) AS file_id", "bigint(NULL) AS dump_digest"
    )


def find_ledger_replacements(
    ledger: DataFrame, dumps: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the portfolios whose stored legs did not come from their latest dump, and the replacement legs.

    A dump is identified by its ID, timestamp and content, so an overwritten dump counts as new. New leg IDs
    continue from the maximum stored ID, ordered by portfolio and row position. A header-only dump yields no legs.
    """
    lineage_key = ["portfolio_id", "file_id", "dump_digest"]
    dumps = dumps.withColumn("dump_digest", xxhash64("saved_at", "digest"))
    latest_dumps = get_latest_per_key(
        dumps.select(*lineage_key, "saved_at"),
        ["portfolio_id"],
        [*_DUMP_ORDER, "dump_digest"],
    )
    loaded_dumps = ledger.filter("file_id IS NOT NULL").select(lineage_key).distinct()
    pending_dumps = broadcast_if_small(
        latest_dumps.select(lineage_key).join(loaded_dumps, lineage_key, "left_anti")
    )
    records = parse_dump_records(
        dumps.join(pending_dumps, lineage_key, "left_semi"), skip_bad_shapes=True
    )
    legs = checkpoint_df(
        records.selectExpr(
            "portfolio_id", "record_no AS row_pos", *LEDGER_SHEET_COLUMNS
        )
    )

    leg_counts = (
        legs.groupBy("portfolio_id").count().join(pending_dumps, "portfolio_id")
    )
    blocks = [shiftright("portfolio_id", bits) for bits in (44, 22)]
    id_offsets = with_running_aggregate(
        leg_counts, "through", F.sum, col("count"), [], ["portfolio_id"], blocks
    )
    max_leg_id = ledger.agg(coalesce(F.max("leg_id"), lit(0))).scalar()
    new_leg_id = try_add(max_leg_id, expr("through - count + row_pos + 1")).alias(
        "leg_id"
    )
    legs_with_offsets = look_up(
        legs, broadcast_if_small(id_offsets), ["portfolio_id"], "inner"
    )
    return pending_dumps, legs_with_offsets.select(
        *lineage_key, new_leg_id, "row_pos", *LEDGER_SHEET_COLUMNS
    )
