"""Tests for in-place ledger and snapshot updates. The cross-checks validate the change log against reference SQL."""

from datetime import date
from decimal import Decimal
from threading import Barrier

import pytest

from optionbook.crosscheck import get_job_sql
from optionbook.plans.in_place import (
    STEP_TABLES,
    StoredBooks,
    in_place_undo,
    in_place_update_run,
)
from optionbook.plans.ledgers import open_legs
from optionbook.sources.tables import read_table
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    by,
    get_parquet_mtimes,
    collect_rows,
    query_duckdb,
    crash_before,
    read_parquet_rows,
    utc,
    write_tables,
)

TABLES = {"ledger": ("trade_legs", "leg_id"), "snapshot": ("snapshot_rows", "row_id")}
JUNE = date(2026, 6, 19)
LEGS = [
    {
        "leg_id": n,
        "portfolio_id": n // 10,
        "row_pos": n % 10,
        "symbol": "A",
        "trade_no": n + 1,
        "position_code": "SC",
    }
    for n in range(200)
]
EXPIRED_ROW = {
    "row_id": 1,
    "portfolio_id": 0,
    "row_pos": 0,
    "symbol": "A_4",
    "sc_dte": 0,
    "sc_intrinsic_value": 0.0,
}
EXPIRED_ROW |= {
    "sc_exp_date": JUNE,
    "sc_strike_price": Decimal("12.5"),
    "last_price": 9.0,
}


def edit(edit_id, leg_id, **cells):
    cells = [{"column_name": name, "new_value": value} for name, value in cells.items()]
    return {
        "edit_id": edit_id,
        "leg_id": leg_id,
        "submitted_at": utc("2026-06-19T12:00"),
        "cells": cells,
    }


def read_ledger_and_snapshot(spark, data_dir):
    return {
        name: collect_rows(read_table(spark, str(data_dir), table))
        for name, (table, _) in TABLES.items()
    }


@pytest.fixture(scope="module")
def step_by_step(spark, tmp_path_factory):
    """Run each step separately on the edge-case tables and return the root directory and combined change log."""
    root = tmp_path_factory.mktemp("in_place")
    data_dir = write_tables(root / "data", **make_edge_case_tables())
    logs = (
        in_place_update_run(
            spark, data_dir, str(root / step), str(root / "tables"), [step]
        )
        for step in STEP_TABLES
    )
    return root, [entry for log in logs for entry in collect_rows(log)]


def test_running_steps_separately_matches_single_run(step_by_step):
    root, log = step_by_step
    assert {entry["step_name"] for entry in log} == set(STEP_TABLES)
    assert_same_rows(
        log, query_duckdb(get_job_sql("in_place_update_run"), str(root / "data"))
    )


def test_replaying_change_log_reproduces_stored_tables(spark, step_by_step):
    root, log = step_by_step
    expected = read_ledger_and_snapshot(spark, root / "data")
    rows_by_key = {
        (name, row[key]): row
        for name, (_, key) in TABLES.items()
        for row in expected[name]
    }
    for entry in log:
        values = (
            entry[f"new_{value_type}"]
            for value_type in ("text", "number", "date", "time")
        )
        value = next((value for value in values if value is not None), None)
        rows_by_key[entry["table_name"], entry["row_key"]][entry["column_name"]] = value
    for name, stored_rows in read_ledger_and_snapshot(spark, root / "tables").items():
        assert_same_rows(stored_rows, expected[name])


def test_rejected_edits_and_price_exports_are_quarantined(step_by_step):
    root, _ = step_by_step
    rejected_edits = query_duckdb(get_job_sql("rejected_edits"), str(root / "data"))
    for kind, key in (("row", "edit_id"), ("block", "block_id")):
        expected = by(
            "edit_ref",
            "reason",
            [row for row in rejected_edits if row["edit_kind"] == kind],
        )
        assert (
            by(
                key,
                "reason",
                read_parquet_rows(
                    root / f"{kind}_edits" / f"{kind}_edits" / "quarantine"
                ),
            )
            == expected
        )
    invalid_exports = [
        row
        for row in query_duckdb(get_job_sql("price_export_intake"), str(root / "data"))
        if row["status"] != "ok"
    ]
    quarantine = read_parquet_rows(root / "prices" / "prices" / "quarantine")
    assert by("export_id", "reason", quarantine) == by(
        "export_id", "status", invalid_exports
    )


def test_edit_rewrites_one_partition_and_noop_step_rewrites_none(spark, tmp_path):
    tables_dir = tmp_path / "tables"
    first_dir = write_tables(
        tmp_path / "first",
        trade_legs=LEGS,
        row_edits=[edit(1, 5, notes=None), edit(2, -1, notes="")],
    )
    assert (
        collect_rows(
            in_place_update_run(
                spark, first_dir, tables_dir=str(tables_dir), part_rows=10
            )
        )
        == []
    )

    # Corrupt all ledger files except the target so that any attempt to read them fails.
    leg_files = get_parquet_mtimes(tables_dir / "trade_legs.parquet")
    (target,) = (
        file
        for file in leg_files
        if 77 in by("leg_id", "notes", read_parquet_rows(file))
    )
    for file in leg_files.keys() - {target}:
        file.write_text("spoiled")
    before = get_parquet_mtimes(tables_dir)
    second_dir = write_tables(
        tmp_path / "second", row_edits=[edit(1, 77, notes="", is_closed=None)]
    )
    log = in_place_update_run(
        spark,
        second_dir,
        tables_dir=str(tables_dir),
        steps=["row_edits", "block_edits", "prices"],
    )
    assert by(
        "column_name", ["row_key", "portfolio_id", "old_text", "new_text"], log
    ) == {"notes": (77, 7, None, "")}
    after = get_parquet_mtimes(tables_dir)
    assert len(leg_files) == 20 and {
        file.parent for file, _ in before.items() ^ after.items()
    } == {target.parent}

    assert (
        collect_rows(
            in_place_update_run(
                spark, second_dir, tables_dir=str(tables_dir), steps=["row_edits"]
            )
        )
        == []
    )
    assert get_parquet_mtimes(tables_dir) == after


@pytest.mark.parametrize(
    "stop", ["closeout/ledger_written.json", "closeout/snapshot_written.json"]
)
def test_interrupted_closeout_writes_ledger_before_snapshot_and_resumes(
    spark, tmp_path, stop
):
    data_dir = write_tables(
        tmp_path / "data", trade_legs=LEGS, snapshot_rows=[EXPIRED_ROW]
    )
    tables_dir = tmp_path / "tables"
    args = (spark, data_dir, str(tmp_path / "run"), str(tables_dir), ["closeout"])
    with crash_before(stop), pytest.raises(SimulatedCrash):
        in_place_update_run(*args)
    assert open_legs(spark, str(tables_dir)).count() == 199
    assert by(
        "row_id", "sc_exp_date", read_ledger_and_snapshot(spark, tables_dir)["snapshot"]
    ) == {1: JUNE if "ledger" in stop else None}

    log = collect_rows(in_place_update_run(*args))
    value_columns = [name for name in log[0] if name.startswith(("old_", "new_"))]
    assert {
        entry["column_name"]: {
            name: entry[name] for name in value_columns if entry[name]
        }
        for entry in log
    } == {
        "is_closed": {"new_text": "Y"},
        "exit_trigger": {"new_text": "OPEX"},
        "exit_und_price": {"new_number": 9},
        "exit_fill_time": {"new_time": utc("2026-06-19T20:00")},
        "exit_trade": {"new_text": "Expiration"},
        "sc_exp_date": {"old_date": JUNE},
        "sc_strike_price": {"old_number": 12.5},
    }


def test_undo_restores_only_cells_not_modified_since_the_run(spark, tmp_path):
    edits = [edit(1, 3, exit_trade="typo", notes="first"), edit(2, 150, notes="first")]
    data_dir = write_tables(
        tmp_path / "data", trade_legs=LEGS, snapshot_rows=[EXPIRED_ROW], row_edits=edits
    )
    tables_dir = str(tmp_path / "tables")
    run_dir = str(tmp_path / "run")
    log = in_place_update_run(
        spark, data_dir, run_dir, tables_dir, ["row_edits", "closeout"]
    )
    later_dir = write_tables(
        tmp_path / "later", row_edits=[edit(3, 150, notes="second")]
    )
    in_place_update_run(spark, later_dir, tables_dir=tables_dir, steps=["row_edits"])

    assert in_place_undo(spark, tables_dir, run_dir).count() == log.count() - 1 == 9
    expected = read_ledger_and_snapshot(spark, data_dir)
    expected["ledger"][150]["notes"] = "second"
    for name, stored_rows in read_ledger_and_snapshot(spark, tables_dir).items():
        assert_same_rows(stored_rows, expected[name])
    with pytest.raises(FileNotFoundError):
        in_place_undo(spark, tables_dir, later_dir)


def test_multi_step_undo_rewrites_each_table_once_and_logs_every_step(spark, tmp_path):
    edits = [edit(1, 3, exit_trade="typo")]
    data_dir = write_tables(
        tmp_path / "data", trade_legs=LEGS, snapshot_rows=[EXPIRED_ROW], row_edits=edits
    )
    tables_dir = tmp_path / "tables"
    run_dir = str(tmp_path / "run")
    in_place_update_run(
        spark, data_dir, run_dir, str(tables_dir), ["row_edits", "closeout"]
    )
    before = set(tables_dir.glob("*/_replaced/*_staged"))

    log = in_place_undo(spark, str(tables_dir), run_dir).filter(
        "column_name = 'exit_trade'"
    )
    changes_by_step = by("step_name", ["old_text", "new_text"], log)
    assert changes_by_step == {
        "closeout": ("Expiration", "typo"),
        "row_edits": ("typo", None),
    }
    rewritten_tables = sorted(
        path.parent.parent.name
        for path in set(tables_dir.glob("*/_replaced/*_staged")) - before
    )
    assert rewritten_tables == ["snapshot_rows.parquet", "trade_legs.parquet"]


def test_ledger_and_snapshot_are_updated_concurrently_before_closeout(
    spark, tmp_path, monkeypatch
):
    barrier = Barrier(2, timeout=60)
    edits = [edit(1, 3, is_closed="Y")]

    def with_barrier(step):
        return lambda books: (barrier.wait(), step(books))

    for name in ("row_edits", "block_edits"):
        monkeypatch.setattr(StoredBooks, name, with_barrier(getattr(StoredBooks, name)))
    data_dir = write_tables(
        tmp_path, trade_legs=LEGS, snapshot_rows=[EXPIRED_ROW], row_edits=edits
    )
    assert by("column_name", "step_name", in_place_update_run(spark, data_dir)) == {
        "is_closed": "row_edits"
    }


def test_unknown_step_raises_value_error(spark):
    with pytest.raises(ValueError, match="Unknown step"):
        in_place_update_run(spark, "unused", steps=["prizes"])
