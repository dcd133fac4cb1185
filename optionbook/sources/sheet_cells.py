"""Parse the cells of saved workbooks into a DataFrame, using the XML chunks extracted by ``xlsx``.

A sheet's chunks are parsed in parallel. If a workbook's shared string table fits in one chunk, it is attached to each
row chunk; otherwise it is joined to the individual cells. Formulas return their cached value and are never evaluated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    decode,
    element_at,
    exists,
    explode,
    expr,
    from_xml,
    get,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    regexp_substr,
    size,
    struct,
    transform,
    try_add,
    unhex,
    when,
    zeroifnull,
    zip_with,
)

from optionbook.functions.cell_references import (
    MAX_SHEET_COLUMNS,
    MAX_SHEET_ROWS,
    column_number,
    parse_range_bounds,
)
from optionbook.functions.values import once, replace_matches
from optionbook.operators.keyed import (
    look_up,
    broadcast_if_small,
    find_oversized_groups,
    split_groups,
)
from optionbook.sources import xlsx
from optionbook.sources.folders import with_file_bytes
from optionbook.sources.storage import checkpoint_to_parquet, run_concurrently

_XML_OPTIONS = {
    "ignoreNamespace": "true",
    "ignoreSurroundingSpaces": "false",
    "columnNameOfCorruptRecord": "misfit",
}
_TRUE_VALUES = ("1", "true")

_TEXT_SCHEMA = "struct<t: string, r: array<struct<t: string>>>"
_CELL_SCHEMA = (
    f"struct<_r: string, _t: string, _s: string, v: string, is: {_TEXT_SCHEMA}>"
)
_ROWS_SCHEMA = f"row array<struct<_r: int, _hidden: string, c: array<{_CELL_SCHEMA}>>>"
_SHARED_STRINGS_SCHEMA = f"si array<{_TEXT_SCHEMA}>"
_WORKBOOK_SCHEMA = """workbookPr struct<_date1904: string>, sheets struct<sheet: array<struct<_name: string>>>,
    definedNames struct<definedName: array<struct<_name: string, _localSheetId: int, _VALUE: string>>>"""
_STYLES_SCHEMA = """numFmts struct<numFmt: array<struct<_numFmtId: int, _formatCode: string>>>,
    cellXfs struct<xf: array<struct<_numFmtId: int>>>"""
_SHEET_VIEWS_SCHEMA = """sheetView array<struct<
    pane: struct<_activePane: string>, selection: array<struct<_pane: string, _sqref: string>>>>"""

# IDs of the built-in date and time number formats.
_DATE_FORMAT_IDS = [*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)]
_FORMAT_LITERAL_PATTERN = r'(?i)"[^"]*"|[\\_*].|\[(?![hms]+\])[^\]]*\]'
_ESCAPED_CHAR_PATTERN = "_x(?![Dd][89A-Fa-f])[0-9A-Fa-f]{4}_"


def _parse_xml(xml: Column, schema: str) -> Column:
    return from_xml(xml, f"{schema}, misfit string", _XML_OPTIONS)


def _parse_xml_items(xml_column: str, schema: str) -> Column:
    return _parse_xml(concat(lit("<chunk>"), xml_column, lit("</chunk>")), schema)


def _parse_chunks(parts: DataFrame, role: str, schema: str) -> DataFrame:
    chunks = xlsx.spread(
        parts.filter(col("role") == role).drop("label"), "book", "chunk_no"
    )
    # Wrap the expression in a generator so each chunk is parsed once, however often it is referenced.
    return chunks.withColumn("chunk", explode(array(_parse_xml_items("xml", schema))))


def _unescape_text(text: Column) -> Column:
    return replace_matches(
        text,
        _ESCAPED_CHAR_PATTERN,
        lambda code: decode(unhex(code.substr(3, 4)), "UTF-16BE"),
    )


def _extract_text(item: Column) -> Column:
    return _unescape_text(concat_ws("", item["t"], item["r"]["t"]))


def fill_missing_indices(explicit_indices: Column, offset: Column) -> Column:
    """Replace each null row or cell index with the previous index plus one. A leading null becomes ``offset + 1``."""

    def append_index(acc: Column, index: Column) -> Column:
        return array_append(acc, coalesce(index, try_add(element_at(acc, -1), lit(1))))

    def fill_nulls(indices: Column) -> Column:
        filled_indices = F.slice(
            aggregate(indices, array(offset), append_index), 2, size(indices)
        )
        return when(exists(indices, isnull), filled_indices).otherwise(indices)

    return once(explicit_indices, fill_nulls)


def date_styles(styles_xml: Column) -> Column:
    """Return one flag per cell style, indicating whether it formats numbers as dates or times."""

    def flag_date_styles(styles: Column) -> Column:
        def is_date_style(style: Column) -> Column:
            custom_format = get(
                F.filter(
                    styles["numFmts"]["numFmt"],
                    lambda f: f["_numFmtId"] == style["_numFmtId"],
                ),
                0,
            )
            has_date_tokens = regexp_replace(
                custom_format["_formatCode"], _FORMAT_LITERAL_PATTERN, ""
            ).rlike("(?i)[dmyhs]")
            return coalesce(
                has_date_tokens, style["_numFmtId"].isin(_DATE_FORMAT_IDS), lit(False)
            )

        return transform(styles["cellXfs"]["xf"], is_date_style)

    return once(_parse_xml(styles_xml, _STYLES_SCHEMA), flag_date_styles)


def parse_table_definition(table_xml: Column) -> Column:
    """Parse a table's ``table_name`` and ``extent``, which includes the header row."""

    def build_definition(table: Column) -> Column:
        name = coalesce(table["_displayName"], table["_name"])
        return struct(
            name.alias("table_name"), parse_range_bounds(table["_ref"]).alias("extent")
        )

    return once(
        _parse_xml(table_xml, "_displayName string, _name string, _ref string"),
        build_definition,
    )


def parse_selected_ranges(sheet_head: Column) -> Column:
    """Return the ranges selected in the active pane when the sheet was saved, such as ``B2 A5:C9``."""

    def get_active_ranges(view: Column) -> Column:
        def is_active(selection: Column) -> Column:
            pane, active_pane = (
                coalesce(p, lit("topLeft"))
                for p in (selection["_pane"], view["pane"]["_activePane"])
            )
            return pane == active_pane

        return get(F.filter(view["selection"], is_active), 0)["_sqref"]

    views_xml = regexp_substr(sheet_head, lit(r"(?s)<((?:\w+:)?sheetViews)\b.*?</\1>"))
    return once(
        get(_parse_xml(views_xml, _SHEET_VIEWS_SCHEMA)["sheetView"], 0),
        get_active_ranges,
    )


def _parse_shared_strings(parts: DataFrame) -> DataFrame:
    items = _parse_chunks(parts, "strings", _SHARED_STRINGS_SCHEMA).selectExpr(
        "book", "before", "posexplode(chunk.si)"
    )
    return items.select(
        "book",
        expr("before + pos AS string_no"),
        _extract_text(col("col")).alias("shared"),
    )


def _parse_cell(column_index: Column, cell: Column, shared_strings: Column) -> Column:
    """Parse a cell's ``sheet_column`` and ``value``, or return null if it is blank.

    ``lacks_string`` is true if the cell references a string that is missing from ``shared_strings``.
    """
    cell_type, raw_value = cell["_t"], cell["v"]

    def build_cell(
        kind: str, text: Column, is_unresolved: Column | bool = False
    ) -> Column:
        style = zeroifnull(cell["_s"].try_cast("int"))
        value = struct(
            lit(kind).alias("kind"), text.alias("text"), style.alias("style")
        )
        return struct(
            column_index.alias("sheet_column"),
            value.alias("value"),
            lit(is_unresolved).alias("lacks_string"),
        )

    shared_string = get(shared_strings, raw_value.try_cast("int"))
    return (
        when(
            cell_type == "inlineStr",
            when(cell["is"].isNotNull(), build_cell("text", _extract_text(cell["is"]))),
        )
        .when(
            (cell_type == "str") & raw_value.isNotNull(),
            build_cell("text", _unescape_text(raw_value)),
        )
        .when(raw_value.isNull() | (raw_value == ""), None)
        .when(cell_type.isNull() | (cell_type == "n"), build_cell("number", raw_value))
        .when(
            cell_type == "s",
            build_cell(
                "text", coalesce(shared_string, raw_value), shared_string.isNull()
            ),
        )
        .when(cell_type == "e", build_cell("error", raw_value))
        .when(
            cell_type == "b",
            build_cell("boolean", when(raw_value == "0", "FALSE").otherwise("TRUE")),
        )
        .otherwise(build_cell("text", raw_value))
    )


def _parse_rows(parts: DataFrame, shared_strings: Column) -> DataFrame:
    """Return each stored sheet row with its ``cells``, plus a placeholder for each chunk without rows.

    ``is_misfit`` flags malformed chunks, including those that yield only a placeholder.
    """

    def parse_row(row: Column, strings: Column) -> Column:
        column_indices = fill_missing_indices(
            transform(row["c"]["_r"], column_number), lit(0)
        )
        cells = array_compact(
            zip_with(
                column_indices,
                row["c"],
                lambda index, cell: _parse_cell(index, cell, strings),
            )
        )
        return struct(
            row["_hidden"].isin(*_TRUE_VALUES).alias("is_hidden"), cells.alias("cells")
        )

    row_indices = fill_missing_indices(col("chunk.row._r"), col("before"))
    rows = once(
        shared_strings,
        lambda strings: transform("chunk.row", lambda row: parse_row(row, strings)),
    )
    # Columns referenced after a generator are copied to every output row, so avoid referencing the chunk there.
    chunks = _parse_chunks(parts, "rows", _ROWS_SCHEMA).withColumn(
        "is_misfit", isnotnull("chunk.misfit")
    )
    return chunks.select(
        "book",
        "sheet_name",
        "is_misfit",
        inline_outer(arrays_zip(row_indices, rows)).alias("sheet_row", "row"),
    ).select("book", "sheet_name", "is_misfit", "sheet_row", "row.*")


def _resolve_strings_by_lookup(parts: DataFrame) -> DataFrame:
    """Parse the rows of workbooks whose shared strings fit in one chunk, without exploding rows into cells."""
    string_tables = parts.filter("role = 'strings'").selectExpr(
        "book", "xml AS strings"
    )
    shared_strings = transform(
        _parse_xml_items("strings", _SHARED_STRINGS_SCHEMA)["si"], _extract_text
    )
    return _parse_rows(look_up(parts, string_tables, ["book"]), shared_strings)


def _resolve_strings_by_join(parts: DataFrame) -> DataFrame:
    """Parse the rows of workbooks with any number of shared strings, returning one row per cell."""
    cells = _parse_rows(parts, expr("array(string(NULL))")).selectExpr(
        "*", "inline_outer(cells)"
    )
    # Salt the join key of cells without a shared string, or all such cells in a workbook would land in one partition.
    cells = cells.withColumn(
        "string_no", expr("IF(lacks_string, try_cast(value.text AS int), ~sheet_row)")
    )
    value = (
        "struct(value.kind, coalesce(shared, value.text) AS text, value.style) AS value"
    )
    cell = f"struct(sheet_column, {value}, lacks_string AND shared IS NULL AS lacks_string)"
    joined = cells.join(_parse_shared_strings(parts), ["book", "string_no"], "left")
    return joined.withColumn("cells", expr(f"IF(value IS NULL, NULL, array({cell}))"))


def _read_sheet_rows(parts: DataFrame) -> DataFrame:
    if (
        oversized_books := find_oversized_groups(
            parts.filter("role = 'strings'"), ["book"], 1
        )
    ) is None:
        rows = _resolve_strings_by_lookup(parts)
    else:
        lookup_parts, join_parts = split_groups(parts, oversized_books, ["book"])
        rows = _resolve_strings_by_lookup(lookup_parts)
        rows = rows.union(_resolve_strings_by_join(join_parts).select(rows.columns))
    gap = "cell.sheet_column - coalesce(get(cells, n - 1).sheet_column, 0) - 1"
    padded_cell = (
        f"IF({gap} < 0, array(), array_repeat(NULL, {gap}) || array(cell.value))"
    )
    return (
        rows.groupBy("book", "sheet_name", "sheet_row")
        .agg(
            expr("bool_or(is_hidden IS TRUE) AS is_hidden"),
            expr(
                "bool_or(is_misfit OR array_contains(cells.lacks_string, true) IS TRUE) AS is_broken"
            ),
            expr("sort_array(flatten(collect_list(cells))) AS cells"),
        )
        .filter("sheet_row IS NOT NULL OR is_broken")
        .withColumn(
            "cells", expr(f"flatten(transform(cells, (cell, n) -> {padded_cell}))")
        )
    )


def _read_workbook_metadata(parts: DataFrame) -> DataFrame:
    def when_role(role: str, value: Column) -> Column:
        return when(col("role") == role, value)

    xml = col("xml")
    metadata_parts = parts.filter("role NOT IN ('rows', 'strings', 'tail')").withColumn(
        "table", when_role("table", parse_table_definition(xml))
    )
    is_valid_range = f"""(table.extent.bottom BETWEEN table.extent.top AND {MAX_SHEET_ROWS}
        AND table.extent.right BETWEEN table.extent.left AND {MAX_SHEET_COLUMNS}) IS TRUE"""
    error_detail = f"CASE WHEN role = 'error' THEN xml WHEN role = 'table' AND NOT {is_valid_range} THEN part || ' has a bad range' END"
    table = struct("sheet_name", "table.table_name", "table.extent")
    return metadata_parts.groupBy("book", "label").agg(
        F.max(expr(error_detail)).alias("detail"),
        get(
            collect_list(when_role("workbook", _parse_xml(xml, _WORKBOOK_SCHEMA))), 0
        ).alias("workbook"),
        F.max(when_role("styles", date_styles(xml))).alias("date_styles"),
        collect_list(
            when_role(
                "head",
                struct("sheet_name", parse_selected_ranges(xml).alias("selection")),
            )
        ).alias("sheets"),
        collect_list(when_role("table", table)).alias("tables"),
    )


class ParsedWorkbooks:
    """Rows and metadata of workbook files, each read once. If a file specifies a ``sheet_name``, only that sheet is read.

    ``rows`` contains each stored ``sheet_row`` per ``book`` and ``sheet_name``, with its ``is_hidden`` flag and its
    ``cells``, starting at the first column. A cell is either null or a struct of ``kind`` (error, boolean, text or
    number), stored ``text`` and ``style``.

    ``books`` contains each file's ``file_id``, ``portfolio_id`` and input sheet and table names, an error ``detail``
    if it is unreadable, its parsed ``workbook`` part, its ``sheets``, and its ``tables`` with their ``headers``.
    """

    def __init__(self, files: DataFrame):
        label_columns = [
            name
            for name in ("file_id", "portfolio_id", "sheet_name", "table_name")
            if name in files.columns
        ]
        sheet_filter = (
            "coalesce(sheet_name, '')"
            if "sheet_name" in label_columns
            else "string(NULL)"
        )
        book_key = "xxhash64(uri)" if "uri" in files.columns else "file_id"
        keyed_files = with_file_bytes(files).selectExpr(
            "*", f"{book_key} AS book", f"{sheet_filter} AS only_sheet"
        )
        parts = xlsx.unzip_workbooks(
            keyed_files.withColumn("label", struct(*label_columns))
        )
        self.rows, metadata = run_concurrently(
            files.sparkSession,
            lambda: checkpoint_to_parquet(_read_sheet_rows(parts)),
            lambda: broadcast_if_small(_read_workbook_metadata(parts)),
        )
        self.books = broadcast_if_small(self._with_headers(metadata))

    def _with_headers(self, metadata: DataFrame) -> DataFrame:
        is_header = "exists(tables, t -> t.sheet_name = sheet_name AND t.extent.top = sheet_row)"
        header_or_corrupt_rows = self.rows.join(
            metadata.select("book", "tables"), "book"
        ).filter(f"is_broken OR {is_header}")
        headers_and_errors = header_or_corrupt_rows.groupBy("book").agg(
            expr("min(sheet_name) FILTER (WHERE is_broken) AS broken_sheet"),
            expr(
                f"collect_list(struct(sheet_name, sheet_row, cells.text)) FILTER (WHERE {is_header}) AS tops"
            ),
        )
        header_row = "get(filter(tops, r -> r.sheet_name = t.sheet_name AND r.sheet_row = t.extent.top), 0)"
        headers = f"transform(sequence(t.extent.left, t.extent.right), c -> get({header_row}.text, c - 1))"
        table = f"struct(t.sheet_name, t.table_name, t.extent, {headers} AS headers)"
        return (
            metadata.join(headers_and_errors, "book", "left")
            .withColumn(
                "detail",
                expr(
                    "coalesce(detail, 'Sheet ' || broken_sheet || ' cannot be parsed')"
                ),
            )
            .withColumn("tables", expr("IF(detail IS NULL, tables, array())"))
            .select(
                *("book", "label.*", "detail", "workbook", "date_styles", "sheets"),
                col("workbook.workbookPr._date1904")
                .isin(*_TRUE_VALUES)
                .eqNullSafe(True)
                .alias("from_1904"),
                expr(f"transform(tables, t -> {table}) AS tables"),
            )
        )
