"""Create copies of workbooks with updated cell values or replaced table rows.

Sheet rows affected by a write are exploded into one record per stored cell, holding the cell's original XML. Other
rows are left intact, so everything else is copied verbatim. Row attributes are represented as a cell in column 0.
Upserting values, shifting cells and rendering XML are all DataFrame operations; a task only streams each workbook's
sorted XML fragments into its archive.

``books`` holds the files and the ``sheet_name`` to update, and ``cells`` is the output of ``workbooks.unpivot_patch``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    expr,
    format_string,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    min_by,
    nullif,
    nvl2,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    substring_index,
    when,
    zeroifnull,
)

from optionbook.functions import cell_references as references
from optionbook.functions.cell_references import MAX_SHEET_ROWS
from optionbook.functions.values import once, replace_matches
from optionbook.operators.keyed import look_up, broadcast_if_small
from optionbook.sources import xlsx
from optionbook.sources.folders import with_file_bytes
from optionbook.sources.sheet_cells import (
    date_styles,
    fill_missing_indices,
    parse_table_definition,
)
from optionbook.sources.storage import checkpoint_to_parquet, run_concurrently

_CELL_KEYS = ["book", "sheet_row", "sheet_column"]
_MAX_INT = 2**31 - 1
_IN_TABLE_COLUMNS_EXPR = "sheet_column BETWEEN extent.left AND extent.right"

# Built-in number format IDs for dates and timestamps.
_DATE_FORMAT_ID_EXPR = (
    "CASE value.kind WHEN 'date' THEN 14 WHEN 'timestamp' THEN 22 END"
)
_NEEDS_ESCAPE_PATTERN = (
    r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]|_(?=x[0-9A-Fa-f]{4})"
)
_XML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}
_SHARED_FORMULA_PATTERN = r"<(?:\w+:)?f\b[^>]*\ssi="


def _element_pattern(tag: str) -> str:
    """Return a regex that matches an XML element, capturing its attributes in group 1 and its content in group 2."""
    return rf"(?s)<(?:\w+:)?{tag}\b([^>]*?)\s*(?:/>|>(.*?)</(?:\w+:)?{tag}>)"


def _get_attribute(attributes: Column, name: str) -> Column:
    return nullif(regexp_extract(attributes, rf"""\s{name}=["']([^"']*)""", 1), lit(""))


def _drop_attributes(attributes: Column | str, *names: str) -> Column:
    return regexp_replace(
        attributes, rf"""\s(?:{"|".join(names)})=["'][^"']*["']""", ""
    )


def _build_element(tag: str, attributes: Column, content: Column) -> Column:
    name = concat("prefix", lit(tag))
    return concat(
        lit("<"), name, attributes, lit(">"), content, lit("</"), name, lit(">")
    )


def _escape_text(text: Column) -> Column:
    for character, entity in _XML_ENTITIES.items():
        text = replace(text, lit(character), lit(entity))
    return text


def _transform_element_text(
    xml: Column, tags: str, transform: Callable[[Column], Column]
) -> Column:
    def transform_match(match: Column) -> Column:
        return concat(
            substring_index(match, ">", 1),
            lit(">"),
            transform(regexp_extract(match, "(?s)>(.*)", 1)),
        )

    return replace_matches(
        xml, rf"<(?:\w+:)?(?:{tags})\b[^>]*(?<!/)>[^<]+", transform_match
    )


def _read_parts(books: DataFrame, only_sheet_expr: str) -> DataFrame:
    labelled_books = books.selectExpr(
        "*",
        "file_id AS book",
        "sheet_name AS label",
        f"{only_sheet_expr} AS only_sheet",
    )
    parts = xlsx.unzip_workbooks(with_file_bytes(labelled_books), with_strings=False)
    if failure := parts.filter("role = 'error'").first():
        raise ValueError(f"Could not write to workbook {failure.book}: {failure.xml}")
    return parts.withColumn("is_own", expr("sheet_name <=> label"))


def _extract_rows(parts: DataFrame) -> DataFrame:
    """Return the ``xml`` and ``part`` name for each ``sheet_row`` in each workbook's target sheet."""

    def add_row_numbers(rows: Column) -> Column:
        explicit_indices = F.transform(
            rows,
            lambda row: references.row_number(
                _get_attribute(substring_index(row, ">", 1), "r")
            ),
        )
        return arrays_zip(fill_missing_indices(explicit_indices, col("before")), rows)

    chunks = xlsx.spread(parts.filter("is_own AND role = 'rows'"), "book", "chunk_no")
    rows = once(
        regexp_extract_all("xml", lit(_element_pattern("row")), 0), add_row_numbers
    )
    return chunks.select("book", "part", inline(rows).alias("sheet_row", "xml"))


def _extract_cells(rows: DataFrame) -> DataFrame:
    """Explode sheet rows into cells with their ``attributes`` (excluding the address) and ``content``."""

    def add_column_numbers(attributes: Column) -> Column:
        explicit_indices = F.transform(
            attributes,
            lambda attrs: references.column_number(_get_attribute(attrs, "r")),
        )
        other_attributes = F.transform(
            attributes, lambda attrs: _drop_attributes(attrs, "r")
        )
        return arrays_zip(
            fill_missing_indices(explicit_indices, lit(0)),
            other_attributes,
            regexp_extract_all("xml", pattern, 2),
        )

    pattern = lit(_element_pattern("c"))
    cells = once(regexp_extract_all("xml", pattern, 1), add_column_numbers).cast(
        "array<struct<n: int, a: string, c: string>>"
    )
    row_attributes = _drop_attributes(
        regexp_extract("xml", r"\A<(?:\w+:)?row\b([^>]*?)\s*/?>", 1), "r"
    )
    cells = array_prepend(
        cells, struct(lit(0).alias("n"), row_attributes.alias("a"), lit("").alias("c"))
    )
    return rows.select(
        *_CELL_KEYS[:2], inline(cells).alias(_CELL_KEYS[2], "attributes", "content")
    )


def _split_affected_rows(
    rows: DataFrame, cells: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split existing rows into those that writing ``cells`` may affect and those it cannot.

    Writing to a row that defines a shared formula can also affect the other rows that use that formula.
    """
    written_rows = broadcast_if_small(
        cells.selectExpr(
            "file_id AS book", "sheet_row", "true AS is_written"
        ).distinct()
    )
    rows = checkpoint_to_parquet(rows.join(written_rows, _CELL_KEYS[:2], "left"))
    anchor_rows = rows.filter(
        col("is_written") & col("xml").rlike(rf"{_SHARED_FORMULA_PATTERN}[^>]*(?<!/)>")
    )
    rows = look_up(
        rows,
        broadcast_if_small(
            anchor_rows.selectExpr("book", "true AS may_lose_first").distinct()
        ),
        ["book"],
    )
    is_affected = isnotnull("is_written") | isnotnull("may_lose_first") & col(
        "xml"
    ).rlike(_SHARED_FORMULA_PATTERN)
    return rows.filter(is_affected), rows.filter(~is_affected)


def _upsert_cells(existing_cells: DataFrame, cells: DataFrame) -> DataFrame:
    """Merge existing and new cells into one record per cell address, with the new ``value`` if there is one."""
    updates = cells.selectExpr(
        "file_id AS book",
        "sheet_row",
        "inline(array(struct(sheet_column, attributes), struct(0 AS sheet_column, '' AS attributes)))",
        "struct(content, kind) AS value",
    )
    all_cells = existing_cells.unionByName(updates, allowMissingColumns=True)
    return (
        all_cells.groupBy(_CELL_KEYS)
        .agg(*(F.max(c).alias(c) for c in ("attributes", "content", "value")))
        .fillna("")
    )


def _expand_shared_formulas(cells: DataFrame, should_expand: Column) -> DataFrame:
    """Convert a shared formula to per-cell formulas when its anchor cell matches ``should_expand``.

    Only the anchor (first) cell stores the formula text, so overwriting it would break the other cells.
    """
    formula, attributes, text = (
        regexp_extract("content", _element_pattern("f"), group) for group in range(3)
    )
    cells = cells.withColumn("run", _get_attribute(attributes, "si"))
    anchors = cells.filter(should_expand & isnotnull("run") & (text != "")).groupBy(
        "book", "run"
    )
    anchors = broadcast_if_small(
        anchors.agg(
            F.min(struct("sheet_row", "sheet_column", text.alias("text"))).alias(
                "first"
            )
        )
    )
    offsets = (col(axis) - col("first")[axis] for axis in ("sheet_row", "sheet_column"))
    tag = regexp_extract(formula, r"[\w:]+", 0)
    expanded_formula = format_string(
        "<%1$s>%2$s</%1$s>", tag, references.shift_formula(col("first.text"), *offsets)
    )
    content = when(isnull("first"), col("content")).otherwise(
        replace("content", formula, expanded_formula)
    )
    return (
        look_up(cells, anchors, ["book", "run"])
        .withColumn("content", content)
        .drop("run", "first")
    )


def _resolve_cell_style() -> Column:
    """Return a cell's style index and, if its new value is a date or timestamp, the required number format."""
    style = zeroifnull(_get_attribute(col("attributes"), "s").try_cast("int"))
    return struct(
        style.alias("style"),
        expr(f"IF(value.content IS NULL, NULL, {_DATE_FORMAT_ID_EXPR}) AS format"),
    )


def _summarize_changes(cells: DataFrame, parts: DataFrame) -> DataFrame:
    """Return each workbook's namespace ``prefix``, its ``lost_formulas`` flag and the styles to be ``added``.

    Dates need a date style, as nothing else distinguishes them from numbers.
    """
    written_cells = cells.filter("value IS NOT NULL AND sheet_column > 0")
    had_formula = col("content").rlike(_element_pattern("f"))
    requirements = written_cells.groupBy("book").agg(
        collect_set(_resolve_cell_style()).alias("needed"),
        F.max(had_formula).alias("lost"),
    )
    styles_xml = expr("max(xml) FILTER (WHERE role = 'styles')")
    parts_by_book = parts.filter("role = 'styles' OR is_own AND role = 'head'").groupBy(
        "book"
    )
    metadata = parts_by_book.agg(
        expr("max(part) FILTER (WHERE is_own) AS sheet_part"),
        F.max(regexp_extract("xml", r"<(\w+:)?sheetData", 1)).alias("prefix"),
        date_styles(styles_xml).alias("date_styles"),
    )
    needs_date_style = "n.format IS NOT NULL AND size(date_styles) > 0 AND get(date_styles, n.style) IS NOT TRUE"
    return broadcast_if_small(
        metadata.join(requirements, "book", "left").selectExpr(
            "book",
            "sheet_part",
            "prefix",
            "lost IS TRUE AS lost_formulas",
            "array_size(date_styles) AS style_count",
            f"sort_array(filter(needed, n -> {needs_date_style})) AS added",
        )
    )


def _append_styles(parts: DataFrame, change_summary: DataFrame) -> DataFrame:
    xfs_element, xfs_content = (
        regexp_extract("xml", _element_pattern("cellXfs"), group) for group in (0, 2)
    )

    def derive_style(style_spec: Column) -> Column:
        attributes, content = (
            coalesce(
                get(
                    regexp_extract_all(xfs_content, lit(_element_pattern("xf")), group),
                    style_spec["style"],
                ),
                lit(""),
            )
            for group in (1, 2)
        )
        other_attributes = _drop_attributes(attributes, "numFmtId", "applyNumberFormat")
        return _build_element(
            "xf",
            format_string('%s numFmtId="%d"', other_attributes, style_spec["format"]),
            content,
        )

    count_attribute = format_string(' count="%d"', expr("style_count + size(added)"))
    updated_xfs = _build_element(
        "cellXfs",
        count_attribute,
        concat_ws("", xfs_content, F.transform("added", derive_style)),
    )
    styles = parts.filter("role = 'styles'").join(
        change_summary.filter("size(added) > 0"), "book"
    )
    styles = styles.withColumn("prefix", regexp_extract(xfs_element, r"\A<(\w+:)?", 1))
    return styles.withColumn("xml", replace("xml", xfs_element, updated_xfs)).select(
        parts.columns
    )


def _render_cells(cells: DataFrame) -> DataFrame:
    """Render the ``xml`` of each cell and of each row's opening and closing tags, with ``place`` as the sort key."""
    new_value = col("value.content")
    is_text = expr("value.kind = 'text' AND value.content IS NOT NULL")
    added_style = (
        col("style_count")
        + nullif(array_position("added", col("restyled")), lit(0))
        - 1
    )
    style = nullif(coalesce(added_style, "restyled.style"), lit(0))
    new_attributes = concat_ws(
        "", concat(lit(' s="'), style, lit('"')), when(is_text, ' t="inlineStr"')
    )
    text = _escape_text(
        replace_matches(
            new_value,
            _NEEDS_ESCAPE_PATTERN,
            lambda character: format_string("_x%04X_", F.ascii(character)),
        )
    )
    content = (
        when(isnull("value"), col("content"))
        .when(
            is_text,
            _build_element(
                "is", lit(""), _build_element("t", lit(' xml:space="preserve"'), text)
            ),
        )
        .when(new_value.isNotNull(), _build_element("v", lit(""), new_value))
        .otherwise("")
    )
    address = concat(
        lit(' r="'),
        references.column_letters(col("sheet_column")),
        "sheet_row",
        lit('"'),
    )
    cell = _build_element(
        "c", concat(address, nvl2("value", new_attributes, "attributes")), content
    )
    row_attributes = nvl2(
        "value", _drop_attributes("attributes", "spans"), "attributes"
    )
    opening_tag = format_string(
        '<%srow r="%d"%s>', "prefix", "sheet_row", row_attributes
    )
    row_tags = array(opening_tag, format_string("</%srow>", "prefix"))
    fragments = posexplode(
        when(col("sheet_column") == 0, row_tags).otherwise(array(cell))
    ).alias("is_end", "xml")
    sort_key = f"shiftleft(bigint(sheet_row), 32) + IF(is_end = 1, {_MAX_INT}, sheet_column) AS place"
    rendered = cells.withColumn("restyled", _resolve_cell_style()).select(
        "*", fragments
    )
    return rendered.selectExpr("book", "sheet_part AS part", sort_key, "xml")


def _to_xml_fragments(parts: DataFrame) -> DataFrame:
    return parts.selectExpr(
        "book", "part", f"IF(role = 'tail', {2**63 - 1}, chunk_no) AS place", "xml"
    )


def _copies(
    books: DataFrame,
    cells: DataFrame,
    change_summary: DataFrame,
    parts: DataFrame,
    other_fragments: DataFrame,
) -> DataFrame:
    """Build workbook copies from the target sheet's ``cells`` and ``other_fragments``, such as its head and tail."""
    fragments = other_fragments.union(
        _to_xml_fragments(_append_styles(parts, change_summary))
    )
    label = struct("file_id", "portfolio_id", "folder", "file_name").alias("label")
    originals = (
        with_file_bytes(books)
        .select(col("file_id").alias("book"), label, "file_bytes")
        .join(change_summary, "book")
    )
    return xlsx.zip_workbooks(
        originals, _render_cells(cells.join(change_summary, "book")).union(fragments)
    ).select("label.*", "file_bytes")


def with_cells_written(books: DataFrame, cells: DataFrame) -> DataFrame:
    """Return workbook copies with ``cells`` upserted. Styles are preserved, and null content clears a cell."""
    parts = _read_parts(books, "sheet_name")
    affected_rows, unchanged_rows = _split_affected_rows(_extract_rows(parts), cells)
    merged_cells = checkpoint_to_parquet(
        _upsert_cells(
            _extract_cells(affected_rows), cells.withColumn("attributes", lit(""))
        )
    )
    expanded_cells, change_summary = run_concurrently(
        books.sparkSession,
        lambda: _expand_shared_formulas(merged_cells, isnotnull("value")),
        lambda: _summarize_changes(merged_cells, parts),
    )
    unchanged_rows = unchanged_rows.selectExpr(
        "book", "part", "shiftleft(bigint(sheet_row), 32) AS place", "xml"
    )
    return _copies(
        books,
        expanded_cells,
        change_summary,
        parts,
        unchanged_rows.union(
            _to_xml_fragments(parts.filter("role IN ('head', 'tail')"))
        ),
    )


def _shift_references(xml: Column, is_target_sheet: Column) -> Column:
    """Adjust formulas, defined names and the target sheet's ``ref`` ranges for the table resize."""

    def shift_range(cell_range: Column) -> Column:
        return references.adjust_range(cell_range, col("extent"), col("distance"))

    def shift_if_on_target_sheet(sheet: Column, cell_range: Column) -> Column:
        refers_to_target = coalesce(
            lower(sheet) == lower(_escape_text(col("label"))), is_target_sheet
        )
        return when(refers_to_target, shift_range(cell_range)).otherwise(cell_range)

    xml = _transform_element_text(
        xml,
        "f|definedName",
        lambda formula: references.replace_references(
            formula, shift_if_on_target_sheet
        ),
    )
    return replace_matches(
        xml,
        r'(?<=\sref=")[A-Z0-9:]+(?=[^<>]*>)',
        lambda ref: when(is_target_sheet, shift_range(ref)).otherwise(ref),
    )


def _plan_table_resizes(
    books: DataFrame, parts: DataFrame, existing_cells: DataFrame
) -> DataFrame:
    """Return each table's ``extent`` and last-row offset (``distance``), excluding resizes that overflow the sheet."""
    tables = parts.filter("is_own AND role = 'table'").withColumnRenamed(
        "part", "table_part"
    )
    tables = tables.select(
        "book", "label", "table_part", inline(array(parse_table_definition(col("xml"))))
    )
    tables = tables.join(
        books.selectExpr("file_id AS book", "table_name", "row_count"),
        ["book", "table_name"],
    )
    max_row_by_column = existing_cells.groupBy("book", "sheet_column").agg(
        F.max("sheet_row").alias("sheet_row")
    )
    last_row = f"greatest(max(sheet_row) FILTER (WHERE {_IN_TABLE_COLUMNS_EXPR}), extent.bottom)"
    return broadcast_if_small(
        tables.selectExpr(
            "*", "int(extent.top + greatest(row_count, 1) - extent.bottom) AS distance"
        )
        .join(max_row_by_column, "book", "left")
        .groupBy("book", "label", "table_part", "extent", "distance")
        .agg(expr(last_row).alias("last_row"))
        .filter(f"bigint(last_row) + distance <= {MAX_SHEET_ROWS}")
    )


def _drop_totals_row(table_xml: Column) -> Column:
    """Remove the totals row from the table definition and extend the autofilter to the table's last row.

    The totals row's cells are deleted along with the other old rows.
    """

    def extend_autofilter(xml: Column) -> Column:
        replacement = concat(lit("$1"), regexp_extract(xml, r'\sref="([A-Z0-9:]+)', 1))
        return regexp_replace(
            xml, lit(r'(autoFilter\b[^>]*\sref=")[A-Z0-9:]+'), replacement
        )

    return once(_drop_attributes(table_xml, "totalsRowCount"), extend_autofilter)


def with_tables_replaced(books: DataFrame, cells: DataFrame) -> DataFrame:
    """Return workbook copies in which ``cells`` replace the contents of the table ``table_name``.

    The table is resized to ``row_count`` rows, or one blank row if empty. Cells below it, and references to them,
    shift accordingly; cells beside it do not move. New cells inherit the style of the first replaced cell in their
    column. Workbooks that would exceed the sheet row limit are omitted.
    """
    parts = _read_parts(books, "string(NULL)")
    existing_cells = checkpoint_to_parquet(_extract_cells(_extract_rows(parts)))
    existing_cells, resize_plan = run_concurrently(
        books.sparkSession,
        lambda: _expand_shared_formulas(existing_cells, lit(True)),
        lambda: _plan_table_resizes(books, parts, existing_cells),
    )
    flagged_cells = existing_cells.join(resize_plan, "book").selectExpr(
        "*",
        f"{_IN_TABLE_COLUMNS_EXPR} AND sheet_row BETWEEN extent.top + 1 AND extent.bottom AS is_replaced",
        "sheet_row BETWEEN extent.top + 1 AND extent.bottom + greatest(distance, 0) AS is_level",
    )
    attributes = _drop_attributes(
        when(col("is_level"), _drop_attributes("attributes", "hidden")).otherwise(
            col("attributes")
        ),
        "spans",
    )
    retained_cells = flagged_cells.filter("NOT is_replaced").select(
        "book",
        expr(
            f"sheet_row + IF({_IN_TABLE_COLUMNS_EXPR} AND sheet_row > extent.bottom, distance, 0) AS sheet_row"
        ),
        "sheet_column",
        attributes.alias("attributes"),
        _shift_references(col("content"), lit(True)).alias("content"),
    )
    styles = flagged_cells.filter("is_replaced").groupBy(
        col("book").alias("file_id"), "sheet_column"
    )
    styles = broadcast_if_small(
        styles.agg(min_by("attributes", "sheet_row").alias("attributes"))
    )
    resizable_file_ids = resize_plan.selectExpr("book AS file_id")
    styled_cells = cells.join(resizable_file_ids, "file_id", "left_semi").join(
        styles, ["file_id", "sheet_column"], "left"
    )
    merged_cells = checkpoint_to_parquet(_upsert_cells(retained_cells, styled_cells))

    other_parts = parts.filter(
        "role != 'styles' AND NOT (is_own AND role = 'rows')"
    ).join(resize_plan, ["book", "label"])
    other_parts = other_parts.withColumn(
        "xml", _shift_references(col("xml"), col("is_own"))
    )
    xml = when(expr("part = table_part"), _drop_totals_row(col("xml")))
    xml = xml.when(
        col("is_own"), regexp_replace("xml", _element_pattern("dimension"), "")
    ).otherwise(col("xml"))
    change_summary = _summarize_changes(merged_cells, parts).withColumn(
        "lost_formulas", lit(True)
    )
    books = books.join(resizable_file_ids, "file_id", "left_semi")
    return _copies(
        books,
        merged_cells,
        change_summary,
        parts,
        _to_xml_fragments(other_parts.withColumn("xml", xml)),
    )
