"""Test job outputs against hand-calculated results for a small sample dataset."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal as D

import pytest

from optionbook.cli import get_all_jobs
from optionbook.plans import buybacks, closeouts, edits, exports
from optionbook.sections import SECTIONS
from optionbook.sources.tables import NEW_LEDGER, NEW_SNAPSHOT
from tests.support import (
    SimulatedCrash,
    by,
    collect_rows,
    crash_after,
    read_parquet_rows,
    utc,
    write_tables,
)

TODAY, NEXT = date(2026, 6, 19), date(2026, 6, 24)
CLOSE = utc("2026-06-19T20:00")
MAY = utc("2026-06-01T02:00")
CALL = "AA260624C00012000"
PUT = "AA260624P00009000"


def numbered(key, *rows):
    return [
        {key: number, "portfolio_id": 1, "row_pos": number - 1} | row
        for number, row in enumerate(rows, 1)
    ]


def leg(symbol, trade_no, position_code, entry_trade, strike=None, **cells):
    contract = {"exp_date": TODAY, "strike_price": D(strike)} if strike else {}
    trade = {
        "symbol": symbol,
        "trade_no": trade_no,
        "position_code": position_code,
        "entry_trade": entry_trade,
    }
    return trade | {"entry_fill_time": MAY} | contract | cells


def position(symbol, size, expiry, strike, dte, intrinsic, **cells):
    call = {
        "sc_exp_date": expiry,
        "sc_strike_price": D(strike),
        "sc_dte": dte,
        "sc_intrinsic_value": intrinsic,
    }
    return {"symbol": symbol, "position_size": size} | call | cells


def document(export_id, prices, failed_symbols):
    body = {section.key: {"prices": []} for section in SECTIONS}
    body["identity"] = {"wkb": "book.xlsx", "created": f"2026-06-1{export_id}T16:00:00"}
    entries = [{"symbol": symbol, "price": price} for symbol, price in prices.items()]
    body["equity"] = {"prices": entries, "summary": {"failed_symbols": failed_symbols}}
    return {
        "export_id": export_id,
        "portfolio_id": 1,
        "file_name": "book.json",
        "body": json.dumps(body),
    }


def make_row_edit(edit_id, leg_id, hour, **cells):
    updates = [
        {"column_name": name, "new_value": value} for name, value in cells.items()
    ]
    return {
        "edit_id": edit_id,
        "leg_id": leg_id,
        "submitted_at": utc(f"2026-06-19T{hour}:00"),
        "cells": updates,
    }


def block(block_id, start_row, prices, column_names=None):
    rows = [{"last_price": price} for price in prices]
    request = {"block_id": block_id, "portfolio_id": 1, "submitted_at": CLOSE}
    return request | {
        "start_row": start_row,
        "column_names": column_names,
        "new_rows": rows,
    }


SOLD_LEG_FIELDS = {
    "is_closed": "Y",
    "exit_trade": "SELL 10 sh @ 6",
    "exit_fill_time": CLOSE,
    "exit_und_price": 6.0,
}
FETCH = {
    "fetch_id": 1,
    "underlying": "AA",
    "expiry": NEXT,
    "fetched_at": CLOSE,
    "side": "call",
}
INPUT_TABLES = {
    "portfolios": [{"portfolio_id": 1, "snapshot_book": "book.xlsx", "first_row": 5}],
    "trade_legs": numbered(
        "leg_id",
        leg("AA", 1, "SC", "STO 2 Jun-19 $15 C @ 1.50", 15, guid_lookup="tag"),
        leg("AA", 1, "SC", "STO 1 Jun-19 $15 C @ 3", 15, guid_lookup="tag"),
        leg("AA", 2, "SC", "STO 4 Jun-19 $8 C @ N/A", 8, is_closed="y", notes="mine"),
        leg(
            "BB",
            1,
            "LNG",
            "BUY 10 sh @ 4",
            **SOLD_LEG_FIELDS,
            entry_fill_time=utc("2025-06-19T15:00"),
        ),
        leg("BB", 2, "LC", "BTO 1 Jun-19 $4 C @ 1", 4),
        leg("BB", 2, "LP", "BTO 1 Jun-19 $5 P @ 1", 5),
    ),
    "snapshot_rows": numbered(
        "row_id",
        position(
            "AA_1.1",
            "200",
            TODAY,
            15,
            0,
            0.0,
            sc_book_price=2.75,
            sc_qty=1,
            last_price=9.0,
        ),
        position("AA", "lots", TODAY, 8, 0, 2.0, last_price=9.5, sp_symbol=PUT),
        position(
            "AA_7",
            "",
            NEXT,
            12,
            5,
            0.0,
            sc_symbol=f" {CALL}",
            sc_qty=3,
            sc_current_ask=0.3,
        )
        | {"sc_book_date": date(2026, 6, 15), "sc_book_price": 2.0},
        {"symbol": "BB_x", "position_size": "10", "lc_symbol": "junk"},
    ),
    "equity_quotes": [
        {
            "quote_id": 1,
            "ticker": "AA",
            "fetched_at": CLOSE,
            "payload": '{"previousClose": " 10 "}',
        }
    ],
    "minute_bars": [
        {
            "bar_id": 1,
            "ticker": "BB",
            "bar_time": utc("2026-06-19T19:59"),
            "close_price": 5.0,
        }
    ],
    "option_chain": [FETCH | {"seq": 0, "contract_symbol": CALL, "ask": 0.25}] * 2
    + [FETCH | {"seq": 1}],
    "market_holidays": [{"holiday_date": NEXT}] * 10_001,
    "price_exports": [
        document(5, {"AA": 9, "BB_x": 4}, []),
        document(6, {"AA": 9}, ["BB_x"]),
    ]
    + [document(7, {"AA": 9.502, "AA_1.1": 9}, ["BB_x"])],
    "row_edits": [
        make_row_edit(1, 1, 12, notes="later", exit_und_price="1e1"),
        make_row_edit(2, 1, 11, notes="earlier", exp_date=""),
        make_row_edit(3, 3, 11, notes="lost", exp_date="2026-02-30"),
        make_row_edit(4, 3, 11, notes="lost", symbol="ZZ"),
        make_row_edit(5, 99, 11, notes="lost"),
    ],
    "block_edits": [
        block(1, 0, [1, 2], ["last_price"]),
        block(2, 1, [3]),
        block(3, 3, [4, 5]),
        block(4, -1, [6]),
    ],
    "read_requests": [
        {
            "request_id": request_id,
            "portfolio_id": 1,
            "request_kind": "trade",
            "symbol": symbol,
            "trade_no": trade_no,
        }
        for request_id, (symbol, trade_no) in enumerate(
            [("AA", None), ("BB", 1), (" ", 1), ("AA", 0), ("aa", 1)]
        )
    ],
}

# Job name -> (space-separated columns to compare, all expected rows).
EXPECTED = {
    "resolve_trade_keys": (
        "row_id ticker trade_no has_tranche status",
        [
            (1, "AA", 1, True, "ok"),
            (2, "AA", 2, False, "ok"),
            (3, "AA", 7, False, "unknown_trade"),
        ]
        + [(4, None, None, None, "bad_symbol")],
    ),
    "trade_lookup": ("request_id leg_id", [(0, 1), (0, 2), (0, 3), (1, 4)]),
    "trade_lookup_errors": (
        "request_id reason",
        [(2, "blank_symbol"), (3, "bad_trade_no"), (4, "not_found")],
    ),
    "max_trade_numbers": (
        "symbol max_trade_no campaigns legs",
        [("AA", 2, 2, 3), ("BB", 2, 2, 3)],
    ),
    "entry_premiums": (
        "premium follows_at",
        [(1.5, True), (3, True), (4, False), (4, True), (1, True), (1, True)],
    ),
    "campaign_summary": (
        "symbol trade_no sc_legs open_legs closed_at is_newest",
        [("AA", 1, 2, 2, None, False), ("AA", 2, 1, 1, None, True)]
        + [("BB", 1, 0, 0, CLOSE, False), ("BB", 2, 0, 2, None, True)],
    ),
    "campaign_returns": (
        "symbol trade_no invested profit days_held annual_growth",
        [("BB", 1, 40, 20, 365, 0.5)],
    ),
    "monthly_premium_income": (
        "entry_month legs unreadable_legs income",
        [(date(2026, 5, 1), 3, 1, 600)],
    ),
    "duplicate_legs": (
        "leg_id original_leg_id is_identical both_open_calls",
        [(2, 1, False, True)],
    ),
    "exit_price_audit": ("leg_id market_price status", [(4, 5, "off_market")]),
    "open_leg_marks": (
        "leg_id contract_symbol",
        [(1, "AA260619C00015000"), (2, "AA260619C00015000"), (3, "AA260619C00008000")]
        + [(5, "BB260619C00004000"), (6, "BB260619P00005000")],
    ),
    "short_calls_at_expiry": (
        "row_id event_type",
        [(1, "expiration"), (2, "assignment")],
    ),
    "open_leg_candidates": (
        "row_id leg_id candidates matches_by_id",
        [(1, 1, 2, False), (1, 2, 2, False)],
    ),
    "nearest_premium_match": (
        "row_id status leg_id premium_diff",
        [(1, "matched", 2, 0.25)],
    ),
    "expiry_closeout_snapshot": (
        "row_id sc_exp_date sc_qty sc_dte",
        [
            (1, None, None, 0),
            (2, TODAY, None, 0),
            (3, NEXT, 3, 5),
            (4, None, None, None),
        ],
    ),
    "short_call_reconciliation": (
        "trade_no status",
        [(1, "count_differs"), (2, "agreed"), (7, "snapshot_only")],
    ),
    "short_call_symbol_audit": (
        "row_id problems",
        [(1, ["missing"]), (2, ["missing"])],
    ),
    "expiry_exposure": (
        "sc_exp_date strike_value contracts_to_date",
        [(TODAY, 1_500, 1), (NEXT, 3_600, 4)],
    ),
    "option_legs": (
        "row_id section_key canonical_symbol strike",
        [
            (2, "short_puts", PUT, 9),
            (3, "short_calls", CALL, 12),
            (4, "long_calls", None, None),
        ],
    ),
    "option_quote_lookup": (
        "requested status bid ask quoted_at",
        [
            (f" {CALL}", "ok", 0, 0.25, CLOSE),
            (PUT, "not_listed", *[None] * 3),
            ("junk", "unparseable", *[None] * 3),
        ],
    ),
    "chain_quality_report": (
        "line_count redelivered unnamed unpriced one_sided crossed",
        [(2, 1, 1, 1, 1, 0)],
    ),
    "equity_best_price": ("ticker price price_field", [("AA", 10, "previousClose")]),
    "equity_price_ticker_fallback": (
        "price price_source rescued_rows",
        [(10, "quote", 0), (5, "bars", 1)],
    ),
    "pricing_run_summary": (
        "total_symbols failed_symbols success_rate",
        [(2, ["BB"], 0.5), (1, [], 1), (1, [PUT], 0), (0, [], 0), (0, [], 0)],
    ),
    "price_export_sections": (
        "target_column total failed_symbols",
        [
            ("Last Price", 3, ["BB_x"]),
            ("SC Current Ask", 1, []),
            ("SP Current Ask", 1, [PUT]),
        ]
        + [("LC Contract Value", 0, []), ("LP Contract Value", 0, [])],
    ),
    "verification_sample": (
        "section_key sheet_row expected",
        [("equity", 5, 10), ("short_calls", 7, 0.25)],
    ),
    "portfolio_valuation": (
        "share_value unvalued_positions call_cost unvalued_calls",
        [(2_000, 2, 75, 1)],
    ),
    "verify_written_prices": (
        "row_id export_id status",
        [(1, 7, "ok"), (2, 7, "mismatch")],
    ),
    "stale_prices": (
        "symbol last_price priced_at failed_runs",
        [("BB_x", 4, utc("2026-06-15T20:00"), 2)],
    ),
    "export_price_history": (
        "symbol price confirmations valid_to",
        [
            ("AA", 9, 2, utc("2026-06-17T20:00")),
            ("AA", 9.502, 1, None),
            ("AA_1.1", 9, 1, None),
            ("BB_x", 4, 1, None),
        ],
    ),
    "buyback_rule_run": (
        "row_id cutoff_at max_amount buy_back error_code",
        [
            (1, None, None, None, "bad_date"),
            (2, None, None, None, "bad_date"),
            (3, CLOSE, D("0.40"), True, None),
        ],
    ),
    "buyback_schedule": (
        "eval_date cutoff_at max_amount",
        [
            (TODAY, CLOSE, D("0.40")),
            *(
                (date(2026, 6, day), utc("2026-06-23T20:00"), D("0.20"))
                for day in (22, 23)
            ),
        ],
    ),
    "buyback_on_fresh_quotes": ("row_id ask decision", [(3, D("0.25"), "buy_back")]),
    "rejected_edits": (
        "edit_kind edit_ref reason unknown_columns",
        [
            ("row", 3, "bad_value", []),
            ("row", 4, "unknown_column", ["symbol"]),
            ("row", 5, "unknown_row", []),
        ]
        + [("block", 3, "overrun", []), ("block", 4, "bad_start", [])],
    ),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("books"), **INPUT_TABLES)


@pytest.fixture(scope="module")
def results(spark, data_dir):
    def run_job(job):
        return collect_rows(job(spark, data_dir))

    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_job, job)
            for name, job in get_all_jobs().items()
            if name in EXPECTED
        }


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(results, name):
    columns, expected = EXPECTED[name]
    actual = [
        tuple(row[column] for column in columns.split())
        for row in results[name].result()
    ]
    assert all(
        actual.count(row) == expected.count(row) for row in actual + expected
    ), actual


def test_row_edits_write_full_ledger_and_quarantine_and_are_idempotent(
    spark, data_dir, tmp_path
):
    result_df = edits.ledger_row_edits(spark, data_dir, str(tmp_path))
    edited = by("leg_id", ["notes", "exit_und_price", "exp_date"], result_df)
    assert (edited[1], edited[3]) == (("later", 10, None), ("mine", None, TODAY))
    reasons = by("edit_id", "reason", read_parquet_rows(tmp_path / "quarantine"))
    assert reasons == {3: "bad_value", 4: "unknown_column", 5: "unknown_row"}
    entries = by("leg_id", "entry_trade", read_parquet_rows(tmp_path / NEW_LEDGER))
    assert entries == by("leg_id", "entry_trade", INPUT_TABLES["trade_legs"])
    rerun_df = edits.ledger_row_edits(spark, [str(tmp_path), data_dir])
    assert by("leg_id", result_df.columns, rerun_df) == by(
        "leg_id", result_df.columns, result_df
    )


def test_block_edits_write_full_snapshot_and_quarantine(spark, data_dir, tmp_path):
    edits.snapshot_block_edits(spark, data_dir, str(tmp_path))
    snapshot = by(
        "row_id",
        ["position_size", "last_price", "sc_dte"],
        read_parquet_rows(tmp_path / NEW_SNAPSHOT),
    )
    assert snapshot == {
        1: ("200", 1, 0),
        2: (None, 3, 0),
        3: ("", None, 5),
        4: ("10", None, None),
    }
    assert by("block_id", "reason", read_parquet_rows(tmp_path / "quarantine")) == {
        3: "overrun",
        4: "bad_start",
    }


def test_assignment_closeout_clears_position_on_restart_after_ledger_write(
    spark, data_dir, tmp_path
):
    with crash_after(NEW_LEDGER), pytest.raises(SimulatedCrash):
        closeouts.assignment_closeout(spark, data_dir, str(tmp_path))
    assert not (tmp_path / NEW_SNAPSHOT).exists()
    audit = closeouts.assignment_closeout(spark, data_dir, str(tmp_path))
    assert [tuple(row.values()) for row in collect_rows(audit)] == [
        (2, "closed", 3, "OPEX", "Assignment", 9.5, CLOSE)
    ]
    assert {
        leg["leg_id"]
        for leg in read_parquet_rows(tmp_path / NEW_LEDGER)
        if leg["is_closed"] == "Y"
    } == {3, 4}
    snapshot = by(
        "row_id",
        ["sc_exp_date", "position_size"],
        read_parquet_rows(tmp_path / NEW_SNAPSHOT),
    )
    assert snapshot == {
        1: (TODAY, "200"),
        2: (None, "lots"),
        3: (NEXT, ""),
        4: (None, "10"),
    }


def test_long_leg_settlement_skips_settled_legs_on_rerun(spark, data_dir, tmp_path):
    settled_df = closeouts.long_leg_settlement(spark, data_dir, str(tmp_path))
    assert by("leg_id", ["exit_trade", "exit_und_price"], settled_df) == {
        5: ("Exercise", 5),
        6: ("Expiration", 5),
    }
    assert by(
        "leg_id", "notes", read_parquet_rows(tmp_path / NEW_LEDGER)
    ) == dict.fromkeys(range(1, 7)) | {3: "mine"}
    assert (
        collect_rows(closeouts.long_leg_settlement(spark, [str(tmp_path), data_dir]))
        == []
    )


def test_business_day_and_tolerance_are_configurable(spark, data_dir):
    buyback_df = buybacks.buyback_rule_run(
        spark, data_dir, business_day=date(2026, 6, 22)
    )
    assert by("row_id", ["max_amount", "buy_back"], buyback_df)[3] == (D("0.20"), False)
    assert by(
        "row_id",
        "status",
        exports.verify_written_prices(spark, data_dir, tolerance=0.01),
    ) == {1: "ok", 2: "ok"}
