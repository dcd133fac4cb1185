"""Tests for reading and writing saved workbooks."""

import json
import re
from datetime import date
from decimal import Decimal

import pytest

from optionbook.crosscheck import get_job_sql
from optionbook.plans import books, closeouts, pricing, write_back
from optionbook.sections import SECTIONS
from optionbook.sources import workbooks
from optionbook.sources.schemas import (
    LEDGER_REQUIRED_COLUMNS,
    LEDGER_SHEET_COLUMNS,
    SNAPSHOT_REQUIRED_COLUMNS,
    SNAPSHOT_SHEET_COLUMNS,
)
from tests.plain_files import (
    parts_of,
    get_sample_sheet_parts,
    read_sample_table_rows,
    read_sheet_cells,
    workbook,
)
from tests.support import (
    assert_same_rows,
    by,
    collect_rows,
    sample_data_dir,
    query_duckdb,
    read_parquet_rows,
    utc,
    write_tables,
)

LEDGER_ROWS = {
    2: [
        "Notes",
        "ID",
        "Position",
        "Symbol",
        "Exp Date",
        "Exit Fill Time",
        "Strike Price",
        "Is Closed",
    ],
    3: [
        "outside",
        3.0,
        7.50,
        ('t="s"', "<v>1</v>"),
        46192.9,
        46192.666666666664,
        "1.0005",
        ('t="s"', "<v>0</v>"),
    ],
    5: [
        None,
        2.5,
        ('t="e"', "<v>#N/A</v>"),
        ('t="str"', "<f>A1</f><v>a_x000D_</v>"),
        "2026-06-19",
        "46192",
        "$4",
    ],
    6: [
        None,
        "4",
        ('s="1"', ""),
        ('t="b"', "<v>1</v>"),
        1e30,
        46040.5,
        ("", "<f>1+1</f><v>2</v>"),
    ],
    9: ["below the table"] * 8,
}
DEFINED_NAMES_XML = """
    <definedName name="Basis">'Bob''s notes'!$B$1</definedName>
    <definedName name="Basis" localSheetId="1">Trades!A3</definedName>
    <definedName name="Error">Trades!$C$5</definedName>
    <definedName name="Absent">Trades!$Z$99</definedName>
    <definedName name="Range">Trades!$A$1:$B$2</definedName>
    <definedName name="Gone">Other!$A$1</definedName>
    <definedName name="Formula">Trades!$A$3*2</definedName>"""
LEDGER_WORKBOOK = workbook(
    LEDGER_ROWS, "LedgerTable", "B2:H7", "Trades", DEFINED_NAMES_XML
)


def write_tables_with_portfolios(tmp_path, count, **tables):
    workbook_config = {
        "ledger_book": "é.xlsx",
        "snapshot_book": "p.xlsm",
        "snapshot_sheet": "P",
        "snapshot_table": "T",
    }
    return write_tables(
        tmp_path / "data",
        portfolios=[{"portfolio_id": n, **workbook_config} for n in range(count)],
        **tables,
    )


def save(root, path, content):
    (root / path).parent.mkdir(parents=True, exist_ok=True)
    (root / path).write_bytes(content)


def test_ledger_ingest_loads_folder_and_quarantines_invalid_workbooks(spark, tmp_path):
    books_dir = tmp_path / "books"
    output_dir = str(tmp_path / "out")
    files = {
        "live/0/É.XLSX": LEDGER_WORKBOOK,
        "live/1/é.xlsx": LEDGER_WORKBOOK[:200],
        "live/2/é.xlsx": LEDGER_WORKBOOK,
        "backup/2/é.xlsx": LEDGER_WORKBOOK,
        "live/4/é.xlsx": workbook(LEDGER_ROWS, "Renamed", "B2:H7", "Trades"),
        "live/5/é.xlsx": workbook(LEDGER_ROWS, "LedgerTable", "D2:H7", "Trades"),
        "live/6/é.xlsx": workbook(LEDGER_ROWS, "LedgerTable", "B2:H7", "Moved"),
        "live/7/é.xlsx": b"",
        "live/8/é.xlsx": LEDGER_WORKBOOK,
        "backup/8/é.xlsx": b"",
        "stray.txt": b"not in any portfolio's folder",
    }
    for path, content in files.items():
        save(books_dir, path, content)
    ledger_df = books.workbook_ledger_ingest(
        spark, write_tables_with_portfolios(tmp_path, 9), output_dir, str(books_dir)
    )

    columns = [
        "trade_no",
        "position_code",
        "symbol",
        "exp_date",
        "exit_fill_time",
        "strike_price",
        "is_closed",
        "notes",
    ]
    assert by("row_pos", columns, ledger_df) == {
        0: (
            3,
            "7.5",
            "AA_1 ",
            date(2026, 6, 19),
            utc("2026-06-19T20:00"),
            Decimal("1.001"),
            "",
            None,
        ),
        1: (None,) * 8,
        2: (None, None, "a\r", date(2026, 6, 19), None, None, None, None),
        3: (4, None, "TRUE", None, utc("2026-01-18T17:00"), Decimal(2), None, None),
        4: (None,) * 8,
    }
    quarantined_rows = read_parquet_rows(f"{output_dir}/quarantine")
    expected_reasons = [
        "unreadable",
        "ambiguous",
        "missing",
        "missing_table",
        "missing_headers",
        "missing_sheet",
    ]
    expected_reasons += ["unreadable", "ambiguous"]
    assert by("portfolio_id", "reason", quarantined_rows) == dict(
        enumerate(expected_reasons, 1)
    )
    assert by("portfolio_id", "detail", quarantined_rows)[5] == "ID, Position"


def test_ingest_rerun_reads_updated_files(spark, tmp_path):
    data_dir = write_tables_with_portfolios(tmp_path, 1)
    books_dir = tmp_path / "books"
    output_dir = str(tmp_path / "out")
    for settings, expiry in [
        ("", date(2026, 6, 19)),
        ('<workbookPr date1904="1"/>', date(2030, 6, 20)),
    ]:
        rows = {1: ["Symbol", "Position", "SC Exp Date"], 2: ["AA", 100, 46192]}
        save(
            books_dir,
            "live/0/p.xlsm",
            workbook(rows, "T", "A1:C2", "P", settings=settings),
        )
        snapshot_df = books.workbook_snapshot_ingest(
            spark, data_dir, output_dir, str(books_dir)
        )
        assert by("sheet_row", ["position_size", "sc_exp_date"], snapshot_df) == {
            2: ("100", expiry)
        }


def test_downstream_jobs_use_imported_tables_and_saved_view(spark, tmp_path):
    rows = {2: ["Symbol", "Position"]} | {
        sheet_row: [f"T{sheet_row}", 1] for sheet_row in range(3, 9)
    }
    view_xml = '<pane activePane="bottomLeft"/><selection sqref="A3"/>'
    view_xml += '<selection pane="bottomLeft" sqref="A4 Z5 B6 A7:C99"/>'
    books_dir = tmp_path / "books"
    import_dir = str(tmp_path / "imported")
    save(
        books_dir,
        "live/0/p.xlsm",
        workbook(rows, "T", "A2:B8", "P", view=view_xml, hidden=(4, 5, 6)),
    )
    save(books_dir, "live/0/é.xlsx", LEDGER_WORKBOOK)
    save(books_dir, "live/1/é.xlsx", b"cut off")
    data_dir = write_tables_with_portfolios(tmp_path, 2)
    report = collect_rows(
        books.workbook_tables_import(spark, data_dir, import_dir, str(books_dir))
    )
    assert {tuple(row.values()) for row in report} == {
        (0, "ledger", 5, None),
        (0, "snapshot", 6, None),
        (1, "ledger", 0, "unreadable"),
        (1, "snapshot", 0, "missing"),
    }
    data_dirs = [import_dir, data_dir]
    assert by(
        "symbol", "row_id", pricing.equity_price_run_selected(spark, data_dirs)
    ).keys() == {"T4", "T7", "T8"}
    assert by(
        "symbol", "row_id", pricing.equity_price_run_visible(spark, data_dirs)
    ).keys() == {"T3", "T7", "T8"}
    assert (
        len(by("leg_id", "row_pos", closeouts.expiry_closeout_ledger(spark, data_dirs)))
        == 5
    )


def test_reads_arbitrary_table_by_header_names(spark):
    content = workbook(
        {1: ["RowLabel", "ValueA"], 2: ["first", 5]}, "Any", "A1:B2", "S"
    )
    schema = "file_id bigint, portfolio_id bigint, file_bytes binary, sheet_name string, table_name string"
    column_types = {"ValueA": "bigint", "RowLabel": "string"}
    files_df = spark.createDataFrame([(1, 1, content, "S", "Any")], schema)
    extracted = workbooks.extract_tables(files_df, list(column_types), [])
    assert by("RowLabel", "ValueA", workbooks.table_rows(extracted, column_types)) == {
        "first": 5
    }


def test_named_values_and_table_inventory(spark, tmp_path):
    books_dir = tmp_path / "books"
    output_dir = str(tmp_path / "out")
    for path, content in {
        "a/1/1~b.XLSM": LEDGER_WORKBOOK,
        "a/1/2~~$b.xlsm": b"lock",
        "a/1/3~b.csv": b"x",
    }.items():
        save(books_dir, path, content)
    named_values = collect_rows(
        books.workbook_named_values(spark, "unused", output_dir, str(books_dir))
    )
    columns = ("scope_sheet", "defined_name", "status", "number_value", "text_value")
    assert {tuple(row[name] for name in columns) for row in named_values} == {
        ("", "Basis", "ok", 2.5, None),
        ("Trades", "Basis", "ok", None, "outside"),
        *(("", name, "empty", None, None) for name in ("Error", "Absent")),
        *(
            ("", name, "not_a_cell", None, None)
            for name in ("Range", "Gone", "Formula")
        ),
    }
    assert by("file_id", "reason", read_parquet_rows(f"{output_dir}/quarantine")) == {
        2: "unreadable"
    }
    inventory_df = books.workbook_table_inventory(spark, "unused", str(books_dir))
    assert by(
        "file_id",
        ["reason", "sheet_name", "table_name", "header_row", "table_rows", "headers"],
        inventory_df,
    ) == {
        1: (None, "Trades", "LedgerTable", 2, 5, LEDGER_ROWS[2][1:]),
        2: ("unreadable", None, None, None, None, None),
    }


def test_price_write_back_preserves_other_cells_and_parts(spark, tmp_path):
    formula = ("", "<f>B2*2</f><v>8</v>")
    rows = {
        1: ["Symbol", "Last Price", "Position", "Value"],
        2: ["AA_1", ('s="2" t="str"', "<f>NOW()</f><v>old</v>"), 100, formula],
        3: ["AA", None, " ", "a\rb & <c>"],
        4: ["AA", 4, ""],
        5: ["ZZ", 5, 100],
    }
    quotes = [
        {
            "quote_id": 1,
            "ticker": "AA",
            "fetched_at": utc("2026-06-19T20:00"),
            "payload": '{"lastPrice": 0.1}',
        }
    ]
    books_dir = tmp_path / "books"
    original = workbook(rows, "T", "A1:D5", "P", DEFINED_NAMES_XML)
    save(books_dir, "live/0/1~p.xlsm", original)
    save(
        books_dir,
        "live/1/2~p.xlsm",
        workbook({1: ["Symbol", "Position"], 2: ["AA", 1]}, "T", "A1:B2", "P"),
    )
    data_dir = write_tables_with_portfolios(tmp_path, 2, equity_quotes=quotes)
    result_rows = collect_rows(
        write_back.workbook_price_write_back(
            spark, data_dir, str(tmp_path / "out"), str(books_dir)
        )
    )

    actual = {
        (row["file_id"], row["row_pos"]): (row["last_price"], row["was_written"])
        for row in result_rows
    }
    expected_writes = {(1, 0): (0.1, True), (1, 1): (0.1, True)}
    assert actual == expected_writes | {
        (1, 2): (4, False),
        (1, 3): (5, False),
        (2, 0): (None, False),
    }
    assert (books_dir / "live/0/1~p.xlsm").read_bytes() == original
    before = parts_of(original)
    after = parts_of((tmp_path / "out/books/live/0/p.xlsm").read_bytes())
    sheet_part = "xl/worksheets/main.xml"
    rels_part = "xl/_rels/workbook.xml.rels"
    assert {name for name in before if before[name] != after.get(name)} == {
        sheet_part,
        rels_part,
        "xl/calcChain.xml",
    }
    assert (
        "calcChain" not in after[rels_part]
        and '<c r="B2" s="2"><v>0.1</v></c>' in after[sheet_part]
    )
    assert formula[1] in after[sheet_part] and re.findall(
        r'r="(\w)3"', after[sheet_part]
    ) == list("ABCD")
    changed_cells = {("B", 2): ("0.1", True), ("B", 3): ("0.1", True)}
    assert (
        read_sheet_cells(after, sheet_part)
        == read_sheet_cells(before, sheet_part) | changed_cells
    )


@pytest.fixture(scope="module")
def sample():
    return sample_data_dir("sf0.01")


def test_sample_ledgers_and_snapshots_match_reference_reader(spark, sample):
    expected_ledger = read_sample_table_rows(
        sample, "ledger", LEDGER_SHEET_COLUMNS, LEDGER_REQUIRED_COLUMNS
    )
    expected_ledger = [
        {name: value for name, value in row.items() if name != "sheet_row"}
        for row in expected_ledger
    ]
    assert_same_rows(books.workbook_ledger_ingest(spark, sample), expected_ledger)
    expected_snapshot = read_sample_table_rows(
        sample, "snapshot", SNAPSHOT_SHEET_COLUMNS, SNAPSHOT_REQUIRED_COLUMNS
    )
    assert_same_rows(books.workbook_snapshot_ingest(spark, sample), expected_snapshot)


def test_sample_named_values_match_reference_reader(spark, sample):
    expected = {}
    for file in read_parquet_rows(f"{sample}/book_files.parquet"):
        parts = parts_of(file["file_bytes"])
        defined_names = re.findall(
            r'"(\w+)">\'([^\']+)\'!\$(\w)\$(\d+)<', parts.get("xl/workbook.xml", "")
        )
        for name, sheet, letters, row in defined_names:
            if cell := read_sheet_cells(
                parts, get_sample_sheet_parts(parts)[sheet]
            ).get((letters, int(row))):
                expected[file["file_id"], name] = (
                    (float(cell[0]), None) if cell[1] else (None, cell[0])
                )
    result_rows = collect_rows(
        books.workbook_named_values(spark, sample).filter("status = 'ok'")
    )
    actual = {
        (row["file_id"], row["defined_name"]): (row["number_value"], row["text_value"])
        for row in result_rows
    }
    assert actual == expected


def test_sample_prices_are_written_back(spark, sample):
    prices = by(
        "ticker", "price", query_duckdb(get_job_sql("equity_best_price"), sample)
    )
    expected = []
    for row in read_sample_table_rows(
        sample, "snapshot", SNAPSHOT_SHEET_COLUMNS, SNAPSHOT_REQUIRED_COLUMNS
    ):
        price = (
            prices.get((row["symbol"] or "").split("_")[0])
            if row["position_size"]
            else None
        )
        price_fields = {
            "last_price": row["last_price"] if price is None else price,
            "was_written": price is not None,
        }
        expected.append(
            {name: row[name] for name in ("file_id", "row_pos", "symbol")}
            | price_fields
        )
    assert_same_rows(write_back.workbook_price_write_back(spark, sample), expected)


def test_workbook_closeout_matches_table_closeout(spark, sample, tmp_path):
    legs = read_sample_table_rows(
        sample, "ledger", LEDGER_SHEET_COLUMNS, (*LEDGER_REQUIRED_COLUMNS, "is_closed")
    )
    positions = read_sample_table_rows(
        sample,
        "snapshot",
        SNAPSHOT_SHEET_COLUMNS,
        ("symbol", "sc_dte", "sc_intrinsic_value"),
    )

    def make_row_key(row, column="sheet_row"):
        return row[column] and row["portfolio_id"] * 10_000 + row[column]

    ledger_portfolio_ids = {leg["portfolio_id"] for leg in legs}
    tables_dir = write_tables(
        tmp_path / "tables",
        trade_legs=[leg | {"leg_id": make_row_key(leg)} for leg in legs],
        snapshot_rows=[
            row | {"row_id": make_row_key(row)}
            for row in positions
            if row["portfolio_id"] in ledger_portfolio_ids
        ],
    )
    expected = by(
        "row_id",
        ["status", "leg_id"],
        query_duckdb(get_job_sql("expiry_closeout"), tables_dir),
    )
    audit_rows = collect_rows(
        write_back.workbook_expiry_closeout(spark, sample, str(tmp_path / "out"))
    )
    assert {
        make_row_key(row): (row["status"], make_row_key(row, "ledger_row"))
        for row in audit_rows
    } == expected
    closed_row_ids = {
        row_id for row_id, (status, _) in expected.items() if status == "closed"
    }
    assert closed_row_ids

    copies_dir = str(tmp_path / "out" / "books")
    expected_ledger = query_duckdb(
        f"SELECT * EXCLUDE (leg_id) FROM ({get_job_sql('expiry_closeout_ledger')})",
        tables_dir,
    )
    assert_same_rows(
        books.workbook_ledger_ingest(spark, sample, books_dir=copies_dir).select(
            *expected_ledger[0]
        ),
        expected_ledger,
    )
    cleared_fields = dict.fromkeys(
        ["sc_exp_date", "sc_strike_price", "sc_qty", "sc_book_price"]
    )
    expected_snapshot = [
        row | cleared_fields if make_row_key(row) in closed_row_ids else row
        for row in positions
    ]
    actual_snapshot = collect_rows(
        books.workbook_snapshot_ingest(spark, sample, books_dir=copies_dir)
    )
    assert_same_rows(
        *(
            [row | {"file_id": None} for row in rows]
            for rows in (actual_snapshot, expected_snapshot)
        )
    )


def test_workbook_export_apply_matches_table_export_apply(spark, sample, tmp_path):
    rows = read_sample_table_rows(
        sample, "snapshot", SNAPSHOT_SHEET_COLUMNS, SNAPSHOT_REQUIRED_COLUMNS
    )
    other_tables = {
        name: read_parquet_rows(f"{sample}/{name}.parquet")
        for name in ("portfolios", "price_exports")
    }
    positions = [
        row | {"row_id": row["file_id"] * 10_000 + row["row_pos"]} for row in rows
    ]
    tables_dir = write_tables(tmp_path, snapshot_rows=positions, **other_tables)
    expected = by(
        "row_id",
        "last_price",
        query_duckdb(get_job_sql("price_export_apply"), tables_dir),
    )
    assert expected != by("row_id", "last_price", positions)
    result_df = write_back.workbook_export_apply(spark, sample).selectExpr(
        "*", "file_id * 10000 + row_pos AS row_id"
    )
    assert by("row_id", "last_price", result_df) == expected


def test_export_apply_writes_only_priced_cells(spark, tmp_path):
    rows = {
        1: ["Symbol", "Position", "Last Price", "LP Symbol", "LP Contract Value"],
        2: ["A", 1, 5, "X", 6],
    }
    save(tmp_path / "books", "live/0/p.xlsm", workbook(rows, "T", "A1:E2", "P"))
    document = {
        section.key: {"prices": [{"symbol": "X", "price": 0}]} for section in SECTIONS
    }
    document["identity"] = {"wkb": "P.xlsm", "created": "2026-06-19T16:00:00"}
    export = {
        "export_id": 1,
        "portfolio_id": 0,
        "file_name": "p.json",
        "body": json.dumps(document),
    }
    data_dir = write_tables_with_portfolios(tmp_path, 1, price_exports=[export])
    result_df = write_back.workbook_export_apply(
        spark, data_dir, books_dir=str(tmp_path / "books")
    )
    assert by(
        "symbol", ["last_price", "lp_contract_value", "cells_written"], result_df
    ) == {"A": (5, 0, 1)}
