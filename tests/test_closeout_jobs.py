"""Tests for close-out job outputs, crash recovery, idempotency and input validation."""

from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from optionbook.operators.updates import SHORT_CALL_COLUMNS
from optionbook.plans import closeouts, ledgers
from optionbook.sources.tables import NEW_LEDGER, NEW_SNAPSHOT
from tests.support import (
    SimulatedCrash,
    by,
    crash_before,
    read_parquet_rows,
    utc,
    write_tables,
)

EXPIRY = date(2026, 6, 19)


@pytest.fixture
def data_dir(tmp_path):
    legs = [
        {
            "leg_id": leg_id,
            "portfolio_id": 1,
            "row_pos": leg_id,
            "symbol": "AA",
            "trade_no": 1,
            "position_code": "SC",
        }
        | {
            "exp_date": EXPIRY,
            "strike_price": Decimal(10),
            "entry_trade": f"STO 1 C @ {leg_id}",
            "notes": "",
        }
        for leg_id in (1, 2, 3)
    ]
    positions = [
        {
            "row_id": i,
            "portfolio_id": 1,
            "row_pos": i,
            "symbol": symbol,
            "position_size": "100",
            "last_price": 9.5,
        }
        | {
            "sc_symbol": "kept",
            "sc_exp_date": EXPIRY,
            "sc_strike_price": Decimal(10),
            "sc_book_price": 2.1,
        }
        | {"sc_qty": 1, "sc_dte": 0, "sc_intrinsic_value": 0.0}
        for i, symbol in enumerate(["AA_1.1", "AA_x", "AA_1.2"])
    ]
    quotes = [
        {
            "quote_id": 1,
            "ticker": "AA",
            "fetched_at": utc("2026-06-19T20:00"),
            "payload": '{"lastPrice": 11}',
        }
    ]
    input_dir = write_tables(
        tmp_path / "data",
        trade_legs=legs,
        snapshot_rows=positions,
        equity_quotes=quotes,
    )
    ledger_file = f"{input_dir}/trade_legs.parquet/part-0.parquet"
    pq.write_table(
        pq.read_table(ledger_file).append_column("Own col. 1", [["a", "b", "c"]]),
        ledger_file,
    )
    return input_dir


def read_closed_leg_ids(out_dir):
    return {
        leg_id
        for leg_id, flag in by(
            "leg_id", "is_closed", read_parquet_rows(out_dir / NEW_LEDGER)
        ).items()
        if flag == "Y"
    }


def read_cleared_rows(out_dir):
    rows = by("row_id", SHORT_CALL_COLUMNS, read_parquet_rows(out_dir / NEW_SNAPSHOT))
    return {row_id for row_id, values in rows.items() if set(values) == {None}}


@pytest.mark.parametrize("step", [NEW_LEDGER, NEW_SNAPSHOT])
def test_closeout_resumes_after_crash_with_same_output(spark, data_dir, tmp_path, step):
    out = tmp_path / "out"
    with crash_before(step), pytest.raises(SimulatedCrash):
        closeouts.expiry_closeout(spark, data_dir, str(out))
    assert not (out / step).exists() and not (out / NEW_SNAPSHOT).exists()

    assert by(
        "row_id", "leg_id", closeouts.expiry_closeout(spark, data_dir, str(out))
    ) == {0: 2, 1: None, 2: 3}
    assert (read_closed_leg_ids(out), read_cleared_rows(out)) == ({2, 3}, {0, 2})
    ledger = by(
        "leg_id",
        ["Own col. 1", "notes", "exit_und_price", "exit_fill_time"],
        read_parquet_rows(out / NEW_LEDGER),
    )
    assert ledger[1] == ("a", "", None, None) and ledger[2] == (
        "b",
        "",
        9.5,
        utc("2026-06-19T20:00"),
    )
    assert set(
        by("row_id", "sc_symbol", read_parquet_rows(out / NEW_SNAPSHOT)).values()
    ) == {"kept"}

    files = sorted(out.rglob("*"))
    closeouts.expiry_closeout(spark, data_dir, str(out))
    assert sorted(out.rglob("*")) == files


def test_closeout_on_its_own_output_closes_no_legs(spark, data_dir, tmp_path):
    closeouts.expiry_closeout(spark, data_dir, str(tmp_path / "first"))
    input_dirs = [str(tmp_path / "first"), data_dir]
    assert set(
        by("row_id", "leg_id", closeouts.expiry_closeout(spark, input_dirs)).values()
    ) == {None}
    assert by("leg_id", "symbol", ledgers.open_legs(spark, input_dirs)) == {1: "AA"}


def test_missing_columns_fail_before_any_write(spark, data_dir, tmp_path):
    snapshot_file = f"{data_dir}/snapshot_rows.parquet/part-0.parquet"
    pq.write_table(
        pq.read_table(snapshot_file).drop_columns(["sc_qty", "sc_dte"]), snapshot_file
    )
    with pytest.raises(ValueError, match="sc_qty.*sc_dte"):
        closeouts.expiry_closeout(spark, data_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_strict_closeout_failure_writes_audit_but_not_ledger(spark, data_dir, tmp_path):
    with pytest.raises(ValueError, match="in doubt"):
        closeouts.expiry_closeout(spark, data_dir, str(tmp_path), strict=True)
    assert (tmp_path / "audit").exists() and not (tmp_path / NEW_LEDGER).exists()


def test_closeout_until_error_applies_only_rows_before_first_error(
    spark, data_dir, tmp_path
):
    closeouts.expiry_closeout_until_error(spark, data_dir, str(tmp_path))
    assert (read_closed_leg_ids(tmp_path), read_cleared_rows(tmp_path)) == ({2}, {0})


def test_expiry_day_run_closes_at_refreshed_price(spark, data_dir, tmp_path):
    closeouts.expiry_day_run(spark, data_dir, str(tmp_path))
    exits = by(
        "leg_id",
        ["exit_trade", "exit_und_price"],
        read_parquet_rows(tmp_path / NEW_LEDGER),
    )
    assert exits == {1: (None, None), 2: ("Assignment", 11.0), 3: ("Assignment", 11.0)}
    assert set(
        by("row_id", "last_price", read_parquet_rows(tmp_path / NEW_SNAPSHOT)).values()
    ) == {11.0}
    assert read_cleared_rows(tmp_path) == {0, 2}
