"""Tests for writing edits to workbook copies, publishing whole tables, and loading or pricing saved tables."""

import re
from datetime import date
from io import BytesIO
from xml.etree.ElementTree import fromstring
from zipfile import ZipFile

import pytest
from pyspark.sql.functions import col, expr, lit

from optionbook.functions.cell_references import (
    MAX_SHEET_ROWS,
    column_letters,
    column_number,
    shift_formula,
)
from optionbook.plans import books, closeouts, write_back
from optionbook.session import session_setting
from optionbook.sources import workbooks, xlsx
from optionbook.sources.sheet_cells import ParsedWorkbooks
from optionbook.sources.sheet_copies import with_cells_written
from optionbook.sources.tables import NEW_LEDGER, read_table
from tests.plain_files import parts_of, read_sheet_cells, replace_parts, workbook
from tests.support import by, make_df, collect_rows, read_parquet_rows, utc
from tests.test_workbooks import write_tables_with_portfolios

SHEET = "xl/worksheets/main.xml"
NOW = utc("2026-06-19T20:00")


def archived(file_name, *contents):
    metadata = {"folder": "live", "file_name": file_name, "saved_at": NOW}
    return [
        metadata | {"file_id": 10 + n, "portfolio_id": n, "file_bytes": content}
        for n, content in enumerate(contents)
    ]


def shared(cached_value, formula=""):
    return (
        "",
        f'<f t="shared" si="0"{' ref="C2:C9"' * bool(formula)}>{formula}</f><v>{cached_value}</v>',
    )


def extract_formulas(parts):
    assert all(fromstring(part) is not None for part in parts.values())
    return dict(re.findall(r'<c r="(\w+)"[^>]*><f[^>]*>([^<]*)</f>', parts[SHEET]))


def test_shift_formula_shifts_only_relative_references(spark):
    formula = lit(
        """IF(A2&lt;$B2,"A2",SUM('Q1 A2'!C$1:C2,D:D,2:$3))+LOG10($E$5)+T1[A2]"""
    )
    shifted = spark.range(1).select(shift_formula(formula, lit(3), lit(1))).first()[0]
    assert (
        shifted
        == """IF(B5&lt;$B5,"A2",SUM('Q1 A2'!D$1:D5,E:E,5:$3))+LOG10($E$5)+T1[A2]"""
    )


def test_column_letters_and_numbers_round_trip(spark):
    letters_df = spark.range(1, 16_385).withColumn("letters", column_letters(col("id")))
    actual = by(
        "letters",
        ["id", "back"],
        letters_df.withColumn("back", column_number(expr("'$' || letters || '$7'"))),
    )
    assert all(original == round_tripped for original, round_tripped in actual.values())
    assert [actual[letters][0] for letters in ("A", "Z", "AA", "ZZ", "AAA", "XFD")] == [
        1,
        26,
        27,
        702,
        703,
        16_384,
    ]


def test_text_round_trips_in_sheet_with_namespace_prefixes(spark):
    texts = [
        "",
        " ",
        " a\r\n\tb ",
        "<&> &\x00\x1f\uffff",
        "_x0041_",
        "_x0041\x01",
        "😀",
    ]
    files_df = make_df(
        spark,
        "book_files",
        archived("b.xlsx", *[workbook({}, "T", "A1:A2", "P")] * len(texts)),
    )
    cells_df = spark.createDataFrame(
        list(enumerate(texts, 10)), "file_id bigint, content string"
    )
    cells_df = cells_df.selectExpr(
        "*", "1 AS sheet_row", "1 AS sheet_column", "'text' AS kind"
    )
    copies_df = with_cells_written(
        files_df.withColumn("sheet_name", lit("Bob's notes")), cells_df
    )
    actual = by(
        "book",
        ["kind", "text"],
        ParsedWorkbooks(copies_df).rows.select("book", "cells.kind", "cells.text"),
    )
    assert actual == {
        file_id: (["text", "number"], [text, "2.5"])
        for file_id, text in enumerate(texts, 10)
    }


def test_utf16_workbooks_are_readable_and_copies_are_well_formed(spark):
    book = workbook({1: ["Zoë 😀"]}, "T", "A1:B2", "P")
    utf16_parts = {
        name: f'\ufeff<?xml version="1.0" encoding="UTF-16"?>{xml}'
        for name, xml in parts_of(book).items()
    }
    contents = (
        replace_parts(
            book, {name: xml.encode(codec) for name, xml in utf16_parts.items()}
        )
        for codec in ("utf-16-le", "utf-16-be")
    )
    files_df = make_df(spark, "book_files", archived("b.xlsx", *contents)).withColumn(
        "sheet_name", lit("P")
    )
    cell_exprs = (
        "id AS file_id",
        "1 AS sheet_row",
        "2 AS sheet_column",
        "'text' AS kind",
        "'né' AS content",
    )
    copies_df = with_cells_written(
        files_df, spark.range(10, 12).selectExpr(*cell_exprs)
    )
    actual = by(
        "book",
        "text",
        ParsedWorkbooks(copies_df)
        .rows.filter("sheet_name = 'P'")
        .select("book", "cells.text"),
    )
    assert actual == dict.fromkeys((10, 11), ["Zoë 😀", "né"])
    for row in collect_rows(copies_df):
        assert (
            "".join(
                fromstring(ZipFile(BytesIO(row["file_bytes"])).read(SHEET)).itertext()
            )
            == "Zoë 😀né"
        )


def test_chunked_parsing_reads_sheets_and_shared_strings_and_detects_corruption(
    spark, monkeypatch
):
    monkeypatch.setattr(xlsx, "CHUNK_CHARACTERS", 70)
    strings_xml = "<si/>" + "".join(f"<si><t>text {n}</t></si>" for n in range(1, 40))
    rows_xml = "".join(
        f'<row{" r=\"50\"" * (n == 20)}><c/><c t="s"><v>{n}</v></c></row>'
        for n in range(40)
    )

    def make_workbook(sheet_data):
        sheet_xml = f"<worksheet><sheetData>{sheet_data}</sheetData></worksheet>"
        parts = {SHEET: sheet_xml, "xl/sharedStrings.xml": f"<sst>{strings_xml}</sst>"}
        return replace_parts(workbook({}, "T", "B1:B69", "P"), parts)

    # The last two workbooks are deliberately corrupted.
    contents = [
        make_workbook(rows_xml),
        make_workbook(rows_xml.replace("<v>31</v>", "<v>31")),
        make_workbook(rows_xml.replace(">31<", ">99<")),
    ]
    parsed = ParsedWorkbooks(
        make_df(spark, "book_files", archived("b.xlsx", *contents)).withColumn(
            "sheet_name", lit("P")
        )
    )
    actual = by(
        "sheet_row",
        "text",
        parsed.rows.filter("book = 10").select("sheet_row", "cells.text"),
    )
    assert actual == {
        n + (1 if n < 20 else 30): [None, f"text {n}" if n else ""] for n in range(40)
    }
    assert by("book", "detail", parsed.books) == {10: None} | dict.fromkeys(
        [11, 12], "Sheet P cannot be parsed"
    )


def test_block_edits_are_atomic_and_preserve_shared_formulas(spark, tmp_path):
    rows = {
        1: ["Symbol", "Position", "Last Price"],
        2: ["A", 1, shared(2, "B2*$B$2")],
        4: ["C", 3, shared(4)],
    }
    book = workbook(rows | {5: ["D", 4, shared(5)]}, "T", "A1:C5", "P", hidden=(4,))
    edited_columns = ["position_size", "last_price"]
    requests = [
        (0, 0, edited_columns, 2),
        (0, 3, edited_columns, 2),
        (0, 2, None, 1),
        (1, 0, edited_columns, 1),
    ]
    blocks = [
        {
            "block_id": n,
            "portfolio_id": portfolio_id,
            "submitted_at": NOW,
            "start_row": start,
            "column_names": columns,
        }
        | {
            "new_rows": [
                {"position_size": "", "last_price": 7.5},
                {"last_price": float("nan")},
            ][:row_count]
        }
        for n, (portfolio_id, start, columns, row_count) in enumerate(requests)
    ]
    data_dir = write_tables_with_portfolios(
        tmp_path, 2, working_books=archived("p.xlsm", book), block_edits=blocks
    )
    result_df = write_back.workbook_block_edits(
        spark, data_dir, str(output_dir := tmp_path / "out")
    )
    actual = by("row_pos", [*edited_columns, "cells_written"], result_df)
    assert actual == {
        0: ("", 7.5, 2),
        1: (None, None, 2),
        2: ("3", 4, 0),
        3: ("4", 5, 0),
    }
    reasons = by("block_id", "reason", read_parquet_rows(output_dir / "quarantine"))
    assert reasons == {1: "overrun", 2: "missing_column", 3: "no_workbook"}
    assert by(
        "portfolio_id", "reason", read_parquet_rows(output_dir / "unusable_books")
    ) == {1: "missing"}
    output_parts = parts_of((output_dir / "books/live/0/p.xlsm").read_bytes())
    assert (
        extract_formulas(output_parts) == {"C4": "B4*$B$2", "C5": "B5*$B$2"}
        and '<row r="4" hidden="1">' in output_parts[SHEET]
    )


def test_row_edits_match_legs_by_guid_and_write_typed_dates(spark, tmp_path):
    header = ["Symbol", "ID", "Position", "GUID Lookup", "Exp Date", "Notes"]
    rows = {1: header} | {
        n: ["A", 1, "SC", guid, None, "old"]
        for n, guid in enumerate(["twice", "twice", "once"], 2)
    }
    guids = ["once", "once", "twice", "gone", ""]
    legs = [
        {"leg_id": n, "portfolio_id": 0, "row_pos": n, "guid_lookup": guid}
        for n, guid in enumerate(guids)
    ]
    cell_updates = [
        (0, "exp_date", "2026-07-17"),
        (0, "notes", "first"),
        (1, "notes", ""),
        (1, "is_closed", "Y"),
    ]
    cell_updates += [(leg_id, "notes", "lost") for leg_id in (2, 3, 4)]
    edits = [
        {
            "edit_id": n,
            "leg_id": leg_id,
            "submitted_at": NOW,
            "cells": [{"column_name": column, "new_value": value}],
        }
        for n, (leg_id, column, value) in enumerate(cell_updates)
    ]
    files = archived("é.xlsx", workbook(rows, "LedgerTable", "A1:F4", "Trades"))
    data_dir = write_tables_with_portfolios(
        tmp_path, 1, working_books=files, trade_legs=legs, row_edits=edits + edits[:1]
    )
    result_df = write_back.workbook_row_edits(
        spark, data_dir, str(output_dir := tmp_path / "out")
    )
    actual = by("row_pos", ["exp_date", "notes", "edits_applied"], result_df)
    assert actual == {
        0: (None, "old", 0),
        1: (None, "old", 0),
        2: (date(2026, 7, 17), "", 3),
    }
    reasons = by("edit_id", "reason", read_parquet_rows(output_dir / "quarantine"))
    assert reasons == {
        3: "missing_column",
        4: "ambiguous_tag",
        5: "tag_not_found",
        6: "no_tag",
    }
    output_parts = parts_of(next((output_dir / "books/live/0").iterdir()).read_bytes())
    assert '<c r="E4" s="3"><v>46220</v></c>' in output_parts[SHEET]
    assert [
        style.get("numFmtId") for style in fromstring(output_parts["xl/styles.xml"])[1]
    ] == [None, "164", "165", "14"]


def test_publish_resizes_table_and_shifts_only_cells_below_it(spark, tmp_path):
    rows = {
        1: ["Symbol", "ID", "Position", "Mine"],
        2: ["old", 1, "SC", "x"],
        3: ["old", 2, "SC", "x", "beside"],
    }
    defined_names_xml = '<definedName name="Total">Trades!$B$5</definedName>'
    book = workbook(
        rows | {5: ["note", ("", "<f>SUM(B2:B3)</f><v>3</v>")]},
        "LedgerTable",
        "A1:D3",
        "Trades",
        defined_names_xml,
    )
    legs = [
        {"leg_id": 9 - n, "portfolio_id": 0, "row_pos": n // 2, "symbol": "ABCDE"[n]}
        for n in range(5)
    ]
    legs[4]["trade_no"] = 2**60 + 1
    data_dir = write_tables_with_portfolios(
        tmp_path, 3, book_files=archived("é.xlsx", book, book), trade_legs=legs
    )
    result_df = write_back.workbook_ledger_publish(
        spark, data_dir, str(output_dir := tmp_path / "out")
    )
    actual = {
        tuple(row)
        for row in result_df.select(
            "portfolio_id", "sheet_row", "symbol", "trade_no"
        ).collect()
    }
    expected_rows = {
        (0, sheet_row, symbol, None) for sheet_row, symbol in enumerate("BADC", 2)
    }
    assert actual == expected_rows | {(0, 6, "E", 2**60 + 1), (1, 2, None, None)}
    assert by(
        "portfolio_id", "reason", read_parquet_rows(output_dir / "unusable_books")
    ) == {2: "missing"}
    for portfolio_id, last_row in [(0, 6), (1, 2)]:
        output_parts = parts_of(
            next((output_dir / f"books/live/{portfolio_id}").iterdir()).read_bytes()
        )
        cells = read_sheet_cells(output_parts, SHEET)
        assert (cells["E", 3][0], cells["A", last_row + 2][0]) == ("beside", "note")
        assert ">old<" not in output_parts[SHEET] and ">x<" not in output_parts[SHEET]
        assert (
            extract_formulas(output_parts)
            == {f"B{last_row + 2}": f"SUM(B2:B{last_row})"}
            and f"$B${last_row + 2}<" in output_parts["xl/workbook.xml"]
        )


def test_publish_drops_totals_row_and_enforces_sheet_row_limit(spark, tmp_path):
    rows = {1: ["Symbol", "ID", "Position"], 2: ["old"], 3: ["Total"]}
    table_part = "xl/tables/one.xml"
    table_xml = '<table displayName="LedgerTable" ref="A1:C3" totalsRowCount="1"><autoFilter ref="A1:C2"/></table>'
    contents = [
        replace_parts(
            workbook(rows | {MAX_SHEET_ROWS - free_rows: ["note"]}, "", "", "Trades"),
            {table_part: table_xml},
        )
        for free_rows in (2, 1)
    ]
    legs = [
        {"leg_id": n, "portfolio_id": n % 2, "row_pos": n, "symbol": "new"}
        for n in range(8)
    ]
    data_dir = write_tables_with_portfolios(
        tmp_path, 2, book_files=archived("é.xlsx", *contents), trade_legs=legs
    )
    result_df = write_back.workbook_ledger_publish(
        spark, data_dir, str(output_dir := tmp_path / "out")
    )
    assert by("sheet_row", ["portfolio_id", "symbol"], result_df) == dict.fromkeys(
        range(2, 6), (0, "new")
    )
    assert by(
        "portfolio_id", "reason", read_parquet_rows(output_dir / "unusable_books")
    ) == {1: "too_many_rows"}
    (output_parts,) = (
        parts_of(file.read_bytes()) for file in (output_dir / "books").glob("live/*/*")
    )
    assert (
        output_parts[table_part]
        == '<table displayName="LedgerTable" ref="A1:C5"><autoFilter ref="A1:C5"/></table>'
    )
    assert read_sheet_cells(output_parts, SHEET)["A", MAX_SHEET_ROWS] == ("note", False)


def test_arbitrary_table_loads_by_cell_and_by_header(spark, tmp_path):
    rows = {
        2: [None, "When", "Cost (usd.)", "Mixed"],
        3: [
            "outside",
            ('s="1"', "<v>46192.5</v>"),
            ('s="2"', "<v>2.5</v>"),
            ('t="b"', "<v>0</v>"),
        ],
        4: [None, None, ('t="e"', "<v>#N/A</v>"), "12"],
    }
    files = (
        archived("Any.XLSX", workbook(rows, "Any", "B2:D4", "S"))
        + archived("cut.xlsx", b"", b"PK")[1:]
    )
    data_dir = write_tables_with_portfolios(tmp_path, 0, working_books=files)
    cells_df = books.workbook_any_table_load(
        spark, data_dir, str(tmp_path / "out")
    ).orderBy("row_pos", "column_pos")
    local_noon = utc("2026-06-19T16:00")
    assert [tuple(row.values())[-5:] for row in collect_rows(cells_df)] == [
        ("When", "date", None, None, local_noon),
        ("Cost (usd.)", "number", None, 2.5, None),
        ("Mixed", "boolean", "FALSE", None, None),
        ("When", "blank", None, None, None),
        ("Cost (usd.)", "error", "#N/A", None, None),
        ("Mixed", "text", "12", None, None),
    ]
    assert by(
        "file_id", "reason", read_parquet_rows(tmp_path / "out" / "quarantine")
    ) == {11: "unreadable"}
    files_df = read_table(spark, data_dir, "working_books")
    table_df = workbooks.load_table(files_df, "any.xlsx", "S", "Any")
    assert by("row_pos", ["When", "Cost (usd.)", "Mixed"], table_df) == {
        0: (local_noon, 2.5, "FALSE"),
        1: (None, None, "12"),
    }
    with pytest.raises(LookupError, match="no readable table"):
        workbooks.load_table(files_df, "any.xlsx", "S", "Other")


def test_each_workbook_scope_is_priced_as_separate_batch(spark, tmp_path):
    rows = {1: ["Position", "Symbol"], 2: [1, "AA_1"], 3: [1, "BB"], 4: [None, "BB"]}
    book = workbook(
        rows,
        "T",
        "A1:B4",
        "P",
        view='<selection sqref="A2 C1:C9 A3:XFD3 B3"/>',
        hidden=(2,),
    )
    feeds = {
        "equity_quotes": [
            {
                "quote_id": 1,
                "ticker": "AA",
                "fetched_at": NOW,
                "payload": '{"lastPrice": 2}',
            }
        ],
        "minute_bars": [
            {"bar_id": 1, "ticker": "BB", "bar_time": NOW, "close_price": 3.0}
        ],
    }
    data_dir = write_tables_with_portfolios(
        tmp_path, 2, working_books=archived("p.xlsm", book), **feeds
    )
    result_df = books.workbook_scoped_price_run(spark, data_dir, str(tmp_path / "out"))
    assert sorted(
        map(
            tuple,
            result_df.select(
                "price_scope", "sheet_row", "price_source", "price"
            ).collect(),
        )
    ) == [
        ("all", 2, "quote", 2),
        ("all", 3, "quote", None),
        ("selected", 3, "bars", 3),
        ("visible", 3, "bars", 3),
        ("visible", 4, "bars", 3),
    ]
    assert by(
        "portfolio_id", "reason", read_parquet_rows(tmp_path / "out" / "quarantine")
    ) == {1: "missing"}
    with pytest.raises(ValueError, match="Unknown scope"):
        books.workbook_scoped_price_run(spark, data_dir, scopes=["all", "some"])


def test_import_ids_are_deterministic_and_closeout_preserves_custom_columns(
    spark, tmp_path
):
    rows = {
        1: ["Symbol", "Broker", "ID", "Position"],
        2: ["A", "Ours", 1, "SC"],
        3: ["B", None, 1, "SC"],
    }
    files = archived("é.xlsx", *[workbook(rows, "LedgerTable", "A1:D3", "Trades")] * 2)
    import_results = []
    for num_partitions, ordered_files in [(1, files), (5, files[::-1])]:
        data_dir = write_tables_with_portfolios(
            tmp_path / str(num_partitions), 2, book_files=ordered_files
        )
        output_dir = tmp_path / f"imported-{num_partitions}"
        with session_setting(spark, "spark.sql.shuffle.partitions", num_partitions):
            books.workbook_tables_import(spark, data_dir, str(output_dir))
        import_results.append(
            by(
                "leg_id",
                ["portfolio_id", "row_pos"],
                read_parquet_rows(output_dir / NEW_LEDGER),
            )
        )
    assert (
        import_results[0]
        == import_results[1]
        == {0: (0, 0), 1: (0, 1), 2**20: (1, 0), 2**20 + 1: (1, 1)}
    )
    closeouts.expiry_closeout(
        spark, [str(output_dir), data_dir], str(tmp_path / "closed")
    )
    custom_columns = by(
        "leg_id", "own_columns", read_parquet_rows(tmp_path / "closed" / NEW_LEDGER)
    )
    assert (custom_columns[0], custom_columns[1]) == ([("Broker", "Ours")], [])


def test_unedited_rows_are_copied_verbatim(spark):
    book = workbook({1: ["a"], 2: ["b"]}, "T", "A1:A3", "P")
    minimal_row_xml = "<row><c><v>7</v></c><c s='1'/></row>"
    book = replace_parts(
        book,
        {
            SHEET: parts_of(book)[SHEET].replace(
                "</sheetData>", f"{minimal_row_xml}</sheetData>"
            )
        },
    )
    files_df = make_df(spark, "book_files", archived("b.xlsx", book)).withColumn(
        "sheet_name", lit("P")
    )
    cell_exprs = (
        "id AS file_id",
        "2 AS sheet_row",
        "1 AS sheet_column",
        "'text' AS kind",
        "'new' AS content",
    )
    copies_df = with_cells_written(
        files_df, spark.range(10, 11).selectExpr(*cell_exprs)
    )
    assert (
        f"</row>{minimal_row_xml}</sheetData>"
        in parts_of(collect_rows(copies_df)[0]["file_bytes"])[SHEET]
    )
    rows_df = (
        ParsedWorkbooks(copies_df)
        .rows.filter("sheet_name = 'P'")
        .select("sheet_row", "cells.text")
    )
    assert by("sheet_row", "text", rows_df) == {1: ["a"], 2: ["new"], 3: ["7"]}
