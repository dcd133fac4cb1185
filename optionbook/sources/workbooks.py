"""Saved workbooks as a source and a sink: finding them, and their tables and named values.

``files`` has the columns of ``book_files``. A workbook that cannot be read gives a row with a ``reason``
instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    date_from_unix_date,
    expr,
    floor,
    from_utc_timestamp,
    get,
    inline,
    inline_outer,
    lit,
    lower,
    map_from_entries,
    nullif,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    sequence,
    size,
    struct,
    transform,
    try_add,
    try_multiply,
    unix_date,
    unix_micros,
    upper,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from optionbook.functions.cell_references import (
    MAX_SHEET_ROWS,
    column_number,
    row_number,
)
from optionbook.functions.market_time import (
    MARKET_ZONE,
    SECONDS_PER_DAY,
    from_local_seconds,
)
from optionbook.functions.values import parse_strict, to_date, to_integer, to_number
from optionbook.operators.keyed import broadcast_if_small
from optionbook.sources.schemas import (
    LEDGER_REQUIRED_COLUMNS,
    SNAPSHOT_REQUIRED_COLUMNS,
    header_of,
)
from optionbook.sources.sheet_cells import ParsedWorkbooks
from optionbook.sources.storage import checkpoint_df

# For each kind of workbook, the sheet and the table to read, as expressions over ``portfolios``.
TABLE_LOCATIONS = {
    "ledger": ("'Trades' AS sheet_name", "'LedgerTable' AS table_name"),
    "snapshot": ("snapshot_sheet AS sheet_name", "snapshot_table AS table_name"),
}
_REQUIRED_COLUMNS = {
    "ledger": LEDGER_REQUIRED_COLUMNS,
    "snapshot": SNAPSHOT_REQUIRED_COLUMNS,
}

# Day serials count from 1899-12-30. These are the serials of 1970-01-01, of 1904-01-01, and of the
# first and last day of the years 1 to 9999.
_UNIX_EPOCH = 25_569
_EPOCH_1904 = 1_462
_FIRST_SERIAL = -693_593
_LAST_SERIAL = 2_958_465
_EPOCH_OFFSET_EXPR = f"IF(from_1904, {_EPOCH_1904}, 0)"

_FILE_KEYS = ["file_id", "portfolio_id"]
_UNREADABLE_REASON_EXPR = "IF(detail IS NULL, NULL, 'unreadable') AS reason"
_SINGLE_CELL_REF_PATTERN = (
    r"\A\s*(?:'((?:[^']|'')+)'|([^'!]+))!(\$?[A-Za-z]{1,3}\$?[0-9]+)(?::\3)?\s*\z"
)


def find_workbooks(
    portfolios: DataFrame,
    files: DataFrame,
    roles: Sequence[str] = tuple(TABLE_LOCATIONS),
) -> DataFrame:
    """Per portfolio and role, its workbook's ``file_id`` if exactly one file has the name, in any letter case."""
    names = ", ".join(
        f"struct('{role}' AS book_role, lower({role}_book) AS name)" for role in roles
    )
    saved = files.groupBy("portfolio_id", lower("file_name").alias("name")).agg(
        expr("count(*) AS matches"),
        expr("min(file_id) AS file_id"),
        expr("sort_array(collect_list(folder)) AS folders"),
    )
    return (
        portfolios.selectExpr("portfolio_id", f"inline(array({names}))")
        .join(saved, ["portfolio_id", "name"], "left")
        .selectExpr(
            "portfolio_id",
            "book_role",
            "CASE WHEN matches = 1 THEN 'found' WHEN matches > 1 THEN 'ambiguous' ELSE 'missing' END AS status",
            "coalesce(matches, 0) AS matches",
            "IF(matches = 1, file_id, NULL) AS file_id",
            "coalesce(folders, array()) AS folders",
        )
    )


def select_workbooks(
    files: DataFrame, choice: DataFrame, portfolios: DataFrame, role: str
) -> DataFrame:
    """The files that ``choice`` names, with the ``sheet_name`` and ``table_name`` to read for their role."""
    places = portfolios.selectExpr("portfolio_id", *TABLE_LOCATIONS[role])
    chosen = choice.select("portfolio_id", "file_id").join(places, "portfolio_id")
    return files.join(broadcast_if_small(chosen), ["portfolio_id", "file_id"])


def _extract_cell_value(cell: Column) -> Column:
    """A cell's ``text`` and whether it ``is_number``, or null if it is blank or an error."""
    value = struct(
        cell["text"].alias("text"), (cell["kind"] == "number").alias("is_number")
    )
    return when(cell["kind"] != "error", value)


def _extract_body_rows(opened: ParsedWorkbooks, tables: DataFrame) -> DataFrame:
    """The tables' columns with each sheet row below the header and its ``row_pos``, also those that are not stored."""
    sheet = ["book", "sheet_name"]
    stored = opened.rows.join(tables, sheet).filter("sheet_row <= extent.bottom")
    places = tables.selectExpr(
        *sheet,
        "table_name",
        "explode(sequence(extent.top, extent.bottom)) AS sheet_row",
    )
    left_out = places.join(opened.rows, [*sheet, "sheet_row"], "left_anti").join(
        tables, [*sheet, "table_name"]
    )
    rows = stored.unionByName(
        left_out.withColumn("is_hidden", lit(False)), allowMissingColumns=True
    )
    return rows.selectExpr("*", "sheet_row - extent.top - 1L AS row_pos").filter(
        "row_pos >= 0"
    )


def extract_tables(
    books: DataFrame,
    columns: Sequence[str],
    required: Sequence[str],
    with_own_columns: bool = False,
) -> DataFrame:
    """The raw cells of the table ``table_name`` on ``sheet_name`` in each book, found by header.

    ``columns`` are column names, or any other table's headers just as they are written. Each book gives
    one row per table row, and one without a ``row_pos`` that says where the table lies or has the
    ``reason`` why the book is unusable. Use ``table_rows`` and ``table_files`` to part them. With
    ``with_own_columns``, a row's cells under any other header are kept as text in the map ``own_columns``.
    """
    headers, needed = (
        lit(list(map(header_of, names))).cast("array<string>")
        for names in (columns, required)
    )
    place = transform(
        headers,
        lambda header: nullif(array_position("headers", header), lit(0)).cast("int"),
    )
    fault = """CASE WHEN detail IS NOT NULL THEN array('unreadable', detail)
        WHEN size(sheets) = 0 THEN array('missing_sheet', sheet_name)
        WHEN extent IS NULL THEN array('missing_table', table_name)
        WHEN size(missing) > 0 THEN array('missing_headers', array_join(missing, ', ')) END AS fault"""
    opened = ParsedWorkbooks(books)
    layouts = (
        opened.books.selectExpr(
            "*", "get(filter(tables, t -> t.table_name = table_name), 0) AS table"
        )
        .select("*", "table.extent", "table.headers")
        .withColumns({"missing": array_except(needed, "headers"), "places": place})
        .selectExpr(
            "*",
            fault,
            "transform(places, place -> extent.left + place - 1) AS sheet_columns",
        )
    )
    found = [
        "extent.top + 1 AS first_row",
        "sheet_columns",
        "get(sheets, 0).selection AS selection",
        "from_1904",
    ]
    files = layouts.selectExpr(
        *_FILE_KEYS, "fault[0] AS reason", "fault[1] AS detail", *found
    )

    def own_cell(header: Column, index: Column) -> Column:
        text = _extract_cell_value(get("cells", col("extent.left") + index - 1))["text"]
        is_own = (
            text.isNotNull()
            & ~array_contains(headers, header)
            & (array_position("headers", header) > index)
        )
        return when(is_own, struct(header, text))

    own_cells = when(
        lit(with_own_columns), array_compact(transform("headers", own_cell))
    )
    rows = _extract_body_rows(opened, layouts.filter("fault IS NULL")).select(
        *(*_FILE_KEYS, "from_1904", "row_pos", "sheet_row", "is_hidden"),
        map_from_entries(own_cells).alias("own_columns"),
        transform(
            "sheet_columns",
            lambda column: _extract_cell_value(get("cells", column - 1)),
        ).alias("cells"),
    )
    return files.unionByName(rows, allowMissingColumns=True)


def selected_areas(selection: Column, sheet_column: Column) -> Column:
    """The rows in which a saved selection meets one column, as the ``selected_areas`` of ``portfolios``."""

    def meets_column(area: Column) -> Column:
        columns = transform(
            regexp_extract_all(area, lit("[A-Z]{1,3}"), 0), column_number
        )
        return (size(columns) == 0) | sheet_column.between(
            array_min(columns), array_max(columns)
        )

    def rows_of(area: Column) -> Column:
        rows = regexp_extract_all(area, lit("[0-9]{1,7}"), 0).cast("array<int>")
        top = coalesce(array_min(rows), lit(1))
        bottom = coalesce(array_max(rows), lit(MAX_SHEET_ROWS))
        return struct(top.alias("top_row"), (bottom - top + 1).alias("row_count"))

    return transform(
        F.filter(regexp_extract_all(upper(selection), lit(r"\S+"), 0), meets_column),
        rows_of,
    )


def _cast_cell(cell: Column, kind: str) -> Column:
    text = cell["text"]
    if kind in ("bigint", "int"):
        number = to_number(text)
        return coalesce(
            to_integer(text).try_cast(kind),
            when(number % 1 == 0, number.try_cast(kind)),
        )
    if kind not in ("date", "timestamp"):
        return parse_strict(text, kind)
    serial = text.try_cast("double") + expr(_EPOCH_OFFSET_EXPR)
    is_serial = (
        cell["is_number"] & (serial >= _FIRST_SERIAL) & (serial < _LAST_SERIAL + 1)
    )
    if kind == "date":
        day = date_from_unix_date((floor(serial) - _UNIX_EPOCH).cast("int"))
        return when(is_serial, day).otherwise(to_date(text))
    seconds = (
        F.round(serial * SECONDS_PER_DAY).cast("bigint") - _UNIX_EPOCH * SECONDS_PER_DAY
    )
    return when(is_serial, from_local_seconds(seconds))


def table_rows(
    extracted: DataFrame, columns: Mapping[str, str], *others: str
) -> DataFrame:
    """The table rows of ``extract_tables`` with typed columns. A cell that does not fit its type is null."""
    cells = col("cells")
    typed = (
        _cast_cell(cells[index], kind).alias(name)
        for index, (name, kind) in enumerate(columns.items())
    )
    rows = extracted.filter("row_pos IS NOT NULL")
    return rows.select(
        "portfolio_id", "row_pos", "file_id", "sheet_row", *typed, *others
    )


def list_extracted_files(extracted: DataFrame) -> DataFrame:
    """One row per book of ``extract_tables``."""
    layout = ["first_row", "sheet_columns", "selection", "from_1904"]
    return extracted.filter("row_pos IS NULL").select(
        "portfolio_id", "file_id", "reason", "detail", *layout
    )


def unusable_books(lookup: DataFrame, extracted: DataFrame) -> DataFrame:
    """The portfolios whose workbook was not found, or gave no table, with the ``reason`` and any ``detail``."""
    unusable = extracted.filter("reason IS NOT NULL").select(
        "portfolio_id", "file_id", "reason", "detail"
    )
    not_found = lookup.filter("status != 'found'").selectExpr(
        "portfolio_id", "status AS reason"
    )
    return unusable.unionByName(not_found, allowMissingColumns=True)


def extract_tables_for_role(
    files: DataFrame,
    portfolios: DataFrame,
    role: str,
    columns: Mapping[str, str],
    with_own_columns: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """The raw table of every portfolio's workbook of one role, and why there is none where that is so."""
    lookup = checkpoint_df(find_workbooks(portfolios, files, [role]).drop("folders"))
    books = select_workbooks(files, lookup, portfolios, role)
    extracted = checkpoint_df(
        extract_tables(books, list(columns), _REQUIRED_COLUMNS[role], with_own_columns)
    )
    return extracted, unusable_books(lookup, extracted)


def row_key() -> Column:
    """An id for a table row that depends only on its portfolio and position; a hash if they do not fit."""
    packed = try_add(try_multiply("portfolio_id", lit(MAX_SHEET_ROWS)), "row_pos")
    return coalesce(packed, xxhash64("portfolio_id", "row_pos"))


def _filter_workbook_files(files: DataFrame) -> DataFrame:
    return files.filter(col("file_name").rlike(r"(?i)\.xls[xm]\z"))


def list_tables(files: DataFrame) -> DataFrame:
    """One row per named table of each workbook among the files, or one with a ``reason`` if it has none to show."""
    tables = ParsedWorkbooks(_filter_workbook_files(files)).books.select(
        "*", inline_outer("tables")
    )
    reason = "CASE WHEN detail IS NOT NULL THEN 'unreadable' WHEN extent IS NULL THEN 'missing_table' END AS reason"
    place = [
        "sheet_name",
        "table_name",
        "extent.top AS header_row",
        "extent.bottom - extent.top AS table_rows",
    ]
    return tables.selectExpr(
        *_FILE_KEYS, reason, "detail", *place, "array_compact(headers) AS headers"
    )


def extract_all_tables(files: DataFrame) -> DataFrame:
    """Each row of every named table with its ``headers`` and ``cells``, and one without a ``row_pos`` per table.

    A number whose style shows a date is of ``kind`` date. An unreadable file has a row with its ``reason``.
    """

    def cell_in(column: Column) -> Column:
        cell = get("cells", column - 1)
        is_date = (cell["kind"] == "number") & get("date_styles", cell["style"])
        return struct(
            when(is_date, "date").otherwise(cell["kind"]).alias("kind"),
            cell["text"].alias("text"),
        )

    opened = ParsedWorkbooks(_filter_workbook_files(files))
    described = [*_FILE_KEYS, "sheet_name", "table_name", "from_1904", "headers"]
    tables = opened.books.select("*", inline_outer("tables"))
    cells = transform(sequence("extent.left", "extent.right"), cell_in).alias("cells")
    rows = _extract_body_rows(opened, tables).select(*described, "row_pos", cells)
    return tables.selectExpr(*described, _UNREADABLE_REASON_EXPR, "detail").unionByName(
        rows, allowMissingColumns=True
    )


def explode_table_cells(extracted: DataFrame) -> DataFrame:
    """One row per cell of ``extract_all_tables``, with its ``cell_kind`` and the one value column of that kind."""
    kind = coalesce("cell.kind", lit("blank"))
    text = col("cell.text")
    serial = struct(text.alias("text"), (kind == "date").alias("is_number"))
    return extracted.select(
        "*", posexplode("cells").alias("column_pos", "cell")
    ).select(
        *(
            "file_id",
            "sheet_name",
            "table_name",
            "row_pos",
            "column_pos",
            "portfolio_id",
        ),
        get("headers", "column_pos").alias("header"),
        kind.alias("cell_kind"),
        when(kind.isin("text", "error", "boolean"), text).alias("text_value"),
        when(kind == "number", to_number(text)).alias("number_value"),
        _cast_cell(serial, "timestamp").alias("time_value"),
    )


def load_table(files: DataFrame, workbook: str, sheet: str, table: str) -> DataFrame:
    """One table with its ``row_pos`` and a column per header, from the one file of that name in any letter case.

    A column whose values are all numbers, dates or booleans gets that type, and any other is text. Blank
    and error cells are null. Raises ``LookupError`` unless there is exactly one such table.
    """
    named = files.filter(lower("file_name") == workbook.lower())
    if (count := named.count()) != 1:
        raise LookupError(f"{count} workbooks are named {workbook!r}")
    is_wanted = (col("sheet_name") == sheet) & (col("table_name") == table)
    rows = checkpoint_df(extract_all_tables(named).filter(is_wanted))
    if (first := rows.first()) is None:
        raise LookupError(
            f"{workbook!r} has no readable table {table!r} on sheet {sheet!r}"
        )
    filled = explode_table_cells(rows).filter("cell_kind NOT IN ('blank', 'error')")
    kinds = dict(filled.groupBy("column_pos").agg(collect_set("cell_kind")).collect())
    types = {("number",): "double", ("date",): "timestamp", ("boolean",): "boolean"}

    def column(place: int, header: str | None) -> Column:
        cell = col("cells")[place]
        raw = struct(
            when(cell["kind"] != "error", cell["text"]).alias("text"),
            lit(True).alias("is_number"),
        )
        return _cast_cell(raw, types.get(tuple(kinds.get(place, ())), "string")).alias(
            header or f"Column{place + 1}"
        )

    return rows.filter("row_pos IS NOT NULL").select(
        "row_pos", *(column(*item) for item in enumerate(first.headers))
    )


def extract_named_values(files: DataFrame) -> DataFrame:
    """One row per defined name of each workbook among the files, or one with a ``reason`` if it is unreadable."""
    opened = ParsedWorkbooks(_filter_workbook_files(files))
    quoted, plain, address = (
        regexp_extract("_VALUE", _SINGLE_CELL_REF_PATTERN, group) for group in (1, 2, 3)
    )
    named_sheet = lower(concat(replace(quoted, lit("''"), lit("'")), plain))
    sheet = get(
        F.filter("sheets.sheet_name", lambda name: lower(name) == named_sheet), 0
    )
    names = broadcast_if_small(
        opened.books.selectExpr(
            "*",
            "inline_outer(IF(detail IS NULL, workbook.definedNames.definedName, NULL))",
        )
        .filter("_name IS NOT NULL OR detail IS NOT NULL")
        .withColumn(
            "scope_sheet",
            expr("coalesce(get(workbook.sheets.sheet, _localSheetId)._name, '')"),
        )
        .select(
            "book",
            *_FILE_KEYS,
            "detail",
            "scope_sheet",
            "_name",
            sheet.alias("sheet_name"),
            address.alias("address"),
        )
        .withColumn("sheet_row", row_number(col("address")))
    )
    place = ["book", "sheet_name", "sheet_row"]
    found = names.join(opened.rows.join(names, place, "left_semi"), place, "left")
    found = found.selectExpr(
        "*",
        _UNREADABLE_REASON_EXPR,
        "_name AS defined_name",
        "sheet_name IS NOT NULL AS is_cell",
    )
    return found.withColumn(
        "cell", _extract_cell_value(get("cells", column_number(col("address")) - 1))
    ).select(
        "file_id",
        "scope_sheet",
        "defined_name",
        "portfolio_id",
        expr(
            "CASE WHEN NOT is_cell THEN 'not_a_cell' WHEN cell IS NULL THEN 'empty' ELSE 'ok' END AS status"
        ),
        when(col("cell.is_number"), to_number(col("cell.text"))).alias("number_value"),
        when(~col("cell.is_number"), col("cell.text")).alias("text_value"),
        "reason",
        "detail",
    )


def _serialize_cell_value(value: Column, kind: str) -> Column:
    if kind == "date":
        value = unix_date(value).cast("bigint") + _UNIX_EPOCH - expr(_EPOCH_OFFSET_EXPR)
    elif kind == "timestamp":
        days = unix_micros(from_utc_timestamp(value, MARKET_ZONE)) / (
            SECONDS_PER_DAY * 1e6
        )
        value = days + _UNIX_EPOCH - expr(_EPOCH_OFFSET_EXPR)
    return value.cast("string")


def unpivot_patch(
    patch: DataFrame, books: DataFrame, columns: Mapping[str, str]
) -> DataFrame:
    """A patch of ``file_id``, ``sheet_row`` and typed columns as single cells with their ``content`` and ``kind``.

    Columns may also be those of ``updates.last_writes``, in which null leaves a cell alone. ``books`` are
    the ``table_files`` of the same ``columns``. A column that a book lacks is left out.
    """
    cells = []
    for index, (name, kind) in enumerate(columns.items()):
        if name in patch.columns:
            value = col(name)
            place = col("sheet_columns")[index]
            if isinstance(patch.schema[name].dataType, StructType):
                value, place = value["value"], when(value.isNotNull(), place)
            stored_as = {
                "string": "text",
                "date": "date",
                "timestamp": "timestamp",
            }.get(kind, "number")
            cell = struct(
                place, _serialize_cell_value(value.cast(kind), kind), lit(stored_as)
            )
            cells.append(
                cell.cast("struct<sheet_column: int, content: string, kind: string>")
            )
    placed = patch.join(books, "file_id").select(
        "file_id", "sheet_row", inline(array(*cells))
    )
    return placed.filter("sheet_column IS NOT NULL")
