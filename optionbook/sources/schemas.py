"""Input table schemas and the mapping from column names to sheet headers."""

from __future__ import annotations

from collections.abc import Mapping

TABLE_SCHEMAS: dict[str, dict[str, str]] = {
    "portfolios": {
        "portfolio_id": "bigint",
        "ledger_book": "string",
        "snapshot_book": "string",
        "snapshot_sheet": "string",
        "snapshot_table": "string",
        "first_row": "int",
        "selected_areas": "array<struct<top_row:int,row_count:int>>",
    },
    "trade_legs": {
        "leg_id": "bigint",
        "portfolio_id": "bigint",
        "row_pos": "bigint",
        "symbol": "string",
        "trade_no": "bigint",
        "position_code": "string",
        "is_closed": "string",
        "exp_date": "date",
        "strike_price": "decimal(11,3)",
        "entry_trade": "string",
        "entry_fill_time": "timestamp",
        "entry_und_price": "double",
        "exit_trigger": "string",
        "exit_und_price": "double",
        "exit_fill_time": "timestamp",
        "exit_trade": "string",
        "guid_lookup": "string",
        "notes": "string",
    },
    "snapshot_rows": {
        "row_id": "bigint",
        "portfolio_id": "bigint",
        "row_pos": "bigint",
        "symbol": "string",
        "position_size": "string",
        "last_price": "double",
        "sc_symbol": "string",
        "sc_exp_date": "date",
        "sc_strike_price": "decimal(11,3)",
        "sc_qty": "int",
        "sc_book_date": "date",
        "sc_fill_date": "date",
        "sc_book_price": "double",
        "sc_fill_delta": "double",
        "sc_current_ask": "double",
        "sc_current_delta": "double",
        "sc_buy_back_cutoff": "double",
        "sc_intrinsic_value": "double",
        "sc_dte": "int",
        "sp_symbol": "string",
        "sp_current_ask": "double",
        "lc_symbol": "string",
        "lc_contract_value": "double",
        "lp_symbol": "string",
        "lp_contract_value": "double",
        "eval_date_cell": "string",
        "ask_override_cell": "string",
        "is_hidden": "boolean",
        "guid_lookup": "string",
    },
    "option_chain": {
        "fetch_id": "bigint",
        "underlying": "string",
        "expiry": "date",
        "fetched_at": "timestamp",
        "side": "string",
        "seq": "int",
        "contract_symbol": "string",
        "bid": "double",
        "ask": "double",
        "last_price": "double",
        "open_interest": "bigint",
    },
    "equity_quotes": {
        "quote_id": "bigint",
        "ticker": "string",
        "fetched_at": "timestamp",
        "payload": "string",
        "fetch_error": "string",
    },
    "minute_bars": {
        "bar_id": "bigint",
        "ticker": "string",
        "bar_time": "timestamp",
        "open_price": "double",
        "high_price": "double",
        "low_price": "double",
        "close_price": "double",
        "volume": "bigint",
    },
    "price_exports": {
        "export_id": "bigint",
        "portfolio_id": "bigint",
        "file_name": "string",
        "arrived_at": "timestamp",
        "body": "string",
    },
    "book_files": {
        "file_id": "bigint",
        "portfolio_id": "bigint",
        "folder": "string",
        "file_name": "string",
        "saved_at": "timestamp",
        "file_bytes": "binary",
    },
    "row_edits": {
        "edit_id": "bigint",
        "leg_id": "bigint",
        "submitted_at": "timestamp",
        "cells": "array<struct<column_name:string,new_value:string>>",
    },
    "block_edits": {
        "block_id": "bigint",
        "portfolio_id": "bigint",
        "submitted_at": "timestamp",
        "start_row": "int",
        "column_names": "array<string>",
        "new_rows": "array<struct<position_size:string,last_price:double,sc_current_ask:double>>",
    },
    "read_requests": {
        "request_id": "bigint",
        "portfolio_id": "bigint",
        "request_kind": "string",
        "symbol": "string",
        "trade_no": "bigint",
        "column_names": "array<string>",
        "start_row": "int",
        "end_row": "int",
    },
    "market_holidays": {
        "holiday_date": "date",
        "reason": "string",
    },
}
TABLE_SCHEMAS["working_books"] = TABLE_SCHEMAS["book_files"]


def _columns(table: str, names: str) -> dict[str, str]:
    return {name: TABLE_SCHEMAS[table][name] for name in names.split()}


# Columns loaded from saved sheets. A sheet is rejected if it is missing a required column.
LEDGER_SHEET_COLUMNS = _columns(
    "trade_legs",
    "symbol trade_no position_code is_closed exp_date strike_price entry_trade exit_trigger "
    "exit_und_price exit_fill_time exit_trade guid_lookup notes",
)
LEDGER_REQUIRED_COLUMNS = ("symbol", "trade_no", "position_code")
SNAPSHOT_SHEET_COLUMNS = _columns(
    "snapshot_rows",
    "symbol position_size last_price sc_symbol sc_exp_date sc_strike_price sc_qty sc_book_price "
    "sc_intrinsic_value sc_dte sp_symbol lc_symbol lp_symbol",
)
SNAPSHOT_REQUIRED_COLUMNS = ("symbol", "position_size")

_HEADER_OVERRIDES = {
    "trade_no": "ID",
    "position_code": "Position",
    "position_size": "Position",
}
_ABBREVIATIONS = {"sc", "sp", "lc", "lp", "dte", "guid"}


def header_of(column: str) -> str:
    """Return the sheet header for a column, e.g. ``SC Exp Date`` for ``sc_exp_date``.

    A name containing uppercase letters is treated as a header and returned unchanged.
    """
    if column != column.lower():
        return column
    words = (
        word.upper() if word in _ABBREVIATIONS else word.capitalize()
        for word in column.split("_")
    )
    return _HEADER_OVERRIDES.get(column) or " ".join(words)


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format a mapping of column names to data types as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
