"""Test workbook builders and pure-Python reference readers for validating the Spark jobs."""

from __future__ import annotations

import csv
import io
import math
import re
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from html import escape, unescape
from zipfile import BadZipFile, ZipFile
from zoneinfo import ZoneInfo

from optionbook.sources.schemas import LEDGER_SHEET_COLUMNS, header_of
from tests.support import read_parquet_rows

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _links(**targets: str) -> str:
    relationships = "".join(
        f'<Relationship Id="{rel_id}" Type="{DOCUMENT_RELS_NS}/{rel_id.rstrip("0123456789")}" Target="{target}"/>'
        for rel_id, target in targets.items()
    )
    return f'<Relationships xmlns="{PACKAGE_RELS_NS}">{relationships}</Relationships>'


def _render_cell(address: str, value: object) -> str:
    if isinstance(value, tuple):
        return f'<c r="{address}" {value[0]}>{value[1]}</c>'
    if isinstance(value, str):
        return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
    return f'<c r="{address}"><v>{value}</v></c>'


def workbook(
    rows: dict[int, list],
    table_name: str,
    table_range: str,
    sheet_name: str,
    defined_names: str = "",
    settings: str = "",
    view: str = "",
    hidden: tuple[int, ...] = (),
) -> bytes:
    """Build a workbook with rows starting in column A. None omits a cell; a tuple gives its (attributes, inner XML)."""
    rows_xml = "".join(
        f'<row r="{row_no}" hidden="{int(row_no in hidden)}">'
        + "".join(
            _render_cell(f"{chr(65 + column)}{row_no}", value)
            for column, value in enumerate(row)
            if value is not None
        )
        + "</row>"
        for row_no, row in rows.items()
    )
    sheets_xml = f'<sheet name="Bob\'s notes" r:id="worksheet2"/><sheet name="{sheet_name}" r:id="worksheet1"/>'
    parts = {
        "_rels/.rels": _links(officeDocument="xl/workbook.xml"),
        "xl/workbook.xml": f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{DOCUMENT_RELS_NS}">{settings}<sheets>{sheets_xml}</sheets>'
        f"<definedNames>{defined_names}</definedNames></workbook>",
        "xl/_rels/workbook.xml.rels": _links(
            worksheet1="/xl/worksheets/main.xml",
            worksheet2="worksheets/notes.xml",
            sharedStrings="sharedStrings.xml",
            calcChain="calcChain.xml",
            styles="styles.xml",
        ),
        "xl/styles.xml": f'<styleSheet xmlns="{SPREADSHEET_NS}"><numFmts><numFmt numFmtId="164" formatCode="d/m h:mm"/>'
        '<numFmt numFmtId="165" formatCode="[Red]0&quot; usd&quot;"/></numFmts>'
        '<cellXfs count="3"><xf/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>',
        "xl/calcChain.xml": f'<calcChain xmlns="{SPREADSHEET_NS}"/>',
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}"><si><t/></si>'
        '<si><r><t>A</t></r><r><t xml:space="preserve">A_1 </t></r><rPh><t>reading aid</t></rPh></si></sst>',
        "xl/worksheets/main.xml": f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetViews><sheetView>{view}</sheetView></sheetViews>'
        f"<sheetData>{rows_xml}</sheetData></worksheet>",
        "xl/worksheets/notes.xml": f'<x:worksheet xmlns:x="{SPREADSHEET_NS}"><x:sheetData><x:row><x:c/><x:c><x:v>2.5</x:v></x:c>'
        "</x:row></x:sheetData></x:worksheet>",
        "xl/worksheets/_rels/main.xml.rels": _links(table="../tables/one.xml"),
        "xl/tables/one.xml": f'<table xmlns="{SPREADSHEET_NS}" displayName="{table_name}" ref="{table_range}"/>',
    }
    return replace_parts(b"", parts)


def replace_parts(original: bytes, parts: dict[str, str]) -> bytes:
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for name, text in (parts_of(original) | parts).items():
            archive.writestr(name, text)
    return buffer.getvalue()


def parts_of(content: bytes) -> dict[str, str]:
    try:
        with ZipFile(io.BytesIO(content)) as archive:
            return {name: archive.read(name).decode() for name in archive.namelist()}
    except BadZipFile:
        return {}


def read_sheet_cells(
    parts: dict[str, str], part: str
) -> dict[tuple[str, int], tuple[str, bool]]:
    """Return a sheet's populated cells as a mapping from (column letters, row number) to (text, is_number)."""

    def extract_text(xml: str) -> str:
        return unescape("".join(re.findall(r"<t(?: [^>]*)?>([^<]*)</t>", xml)))

    shared_strings = [
        extract_text(item)
        for item in re.findall(
            "<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.S
        )
    ]
    cells = {}
    for column, row, attributes, body in re.findall(
        r'<c r="([A-Z]+)(\d+)"([^>/]*)>(.*?)</c>', parts[part], re.S
    ):
        cell_type = "".join(re.findall(r' t="(\w+)"', attributes))
        values = re.findall("<v>([^<]*)</v>", body)
        if cell_type == "inlineStr":
            cells[column, int(row)] = extract_text(body), False
        elif values and cell_type != "e":
            cells[column, int(row)] = (
                shared_strings[int(values[0])]
                if cell_type == "s"
                else unescape(values[0])
            ), not cell_type
    return cells


def get_sample_sheet_parts(parts: dict[str, str]) -> dict[str, str]:
    """Map sheet names to part paths. Assumes sequentially numbered sheets, as in the sample workbooks."""
    sheet_names = re.findall(r'<sheet name="([^"]*)"', parts.get("xl/workbook.xml", ""))
    return {
        name: f"xl/worksheets/sheet{sheet_no}.xml"
        for sheet_no, name in enumerate(sheet_names, 1)
    }


def cast_text(text: str | None, dtype: str) -> object:
    patterns = {
        "bigint": r"[+-]?\d+",
        "date": r"\d{4}-\d\d-\d\d",
        "timestamp": r".{10}T.{8}(\.\d+)?(Z|[+-]\d\d:\d\d)",
    }
    if text is None or dtype == "string":
        return text
    if not re.fullmatch(
        patterns.get(dtype, r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"), text, re.ASCII
    ):
        return None
    try:
        value = {
            "bigint": int,
            "date": date.fromisoformat,
            "timestamp": datetime.fromisoformat,
        }.get(dtype, float)(text)
    except ValueError:
        return None
    if dtype.startswith("decimal"):
        return (
            Decimal(repr(value)).quantize(Decimal("0.001"), ROUND_HALF_UP)
            if abs(value) < 1e8
            else None
        )
    return None if dtype == "double" and math.isinf(value) else value


def _cast_cell(text: str | None, is_number: bool, dtype: str) -> object:
    if dtype in ("int", "bigint"):
        number = cast_text(text, "double")
        return int(number) if number is not None and number.is_integer() else None
    if dtype == "date" and is_number:
        return date(1899, 12, 30) + timedelta(int(float(text)))
    if dtype == "timestamp":
        epoch = datetime(1899, 12, 30, tzinfo=ZoneInfo("America/New_York"))
        return (
            epoch + timedelta(seconds=round(float(text) * 86_400))
            if is_number
            else None
        )
    return cast_text(text, dtype)


def read_sample_table_rows(
    data_dir: str,
    role: str,
    columns: dict[str, str],
    required: tuple[str, ...],
    files_table: str = "book_files",
) -> list[dict]:
    """Read typed table rows from each portfolio's sample workbook for the given role."""
    files = read_parquet_rows(f"{data_dir}/{files_table}.parquet")
    rows = []
    for portfolio in read_parquet_rows(f"{data_dir}/portfolios.parquet"):
        file_key = (portfolio["portfolio_id"], portfolio[f"{role}_book"].lower())
        matches = [
            file
            for file in files
            if (file["portfolio_id"], file["file_name"].lower()) == file_key
        ]
        parts = parts_of(matches[0]["file_bytes"]) if len(matches) == 1 else {}
        sheet = portfolio.get(f"{role}_sheet", "Trades")
        table = portfolio.get(f"{role}_table", "LedgerTable")
        tables_xml = "".join(
            xml for name, xml in parts.items() if name.startswith("xl/tables/")
        )
        table_range = re.search(
            rf'"{table}" ref="([A-Z]+)(\d+):([A-Z]+)(\d+)"', tables_xml
        )
        if not table_range:
            continue
        cells, header_row = read_sheet_cells(
            parts, get_sample_sheet_parts(parts)[sheet]
        ), int(table_range[2])
        column_by_header = {
            text: column
            for (column, row), (text, _) in cells.items()
            if row == header_row
            and table_range[1].rjust(3) <= column.rjust(3) <= table_range[3].rjust(3)
        }
        if all(header_of(name) in column_by_header for name in required):
            for row in range(header_row + 1, int(table_range[4]) + 1):
                raw_cells = {
                    name: cells.get(
                        (column_by_header.get(header_of(name)), row), (None, False)
                    )
                    for name in columns
                }
                rows.append(
                    {"portfolio_id": file_key[0], "file_id": matches[0]["file_id"]}
                    | {"row_pos": row - header_row - 1, "sheet_row": row}
                    | {
                        name: _cast_cell(*raw_cells[name], dtype)
                        for name, dtype in columns.items()
                    }
                )
    return rows


def dump_records(file: dict) -> list[dict] | None:
    """Parse a ledger dump into typed records, or return None if the file is not a valid dump."""
    try:
        header, *rows = filter(
            None,
            csv.reader(io.StringIO(file["file_bytes"].decode("utf-8-sig"), newline="")),
        )
    except (ValueError, csv.Error):
        return None
    if not file["file_name"].lower().endswith(".csv") or not {
        "Symbol",
        "ID",
        "Position",
    } <= set(header):
        return None
    records = []
    for record_no, fields in enumerate(rows):
        raw_values = (
            dict(zip(header[::-1], fields[::-1])) if len(fields) == len(header) else {}
        )
        values = {
            name: cast_text(raw_values.get(header_of(name)) or None, dtype)
            for name, dtype in LEDGER_SHEET_COLUMNS.items()
        }
        has_cast_error = any(
            value is None and raw_values.get(header_of(name))
            for name, value in values.items()
        )
        status = (
            "bad_shape" if not raw_values else "bad_value" if has_cast_error else "ok"
        )
        metadata = {
            "file_id": file["file_id"],
            "record_no": record_no,
            "portfolio_id": file["portfolio_id"],
        }
        records.append(metadata | {"status": status} | values)
    return records
