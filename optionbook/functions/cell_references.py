"""Parse and rewrite A1-style cell references, such as ``$B$7`` and ``A1:C9``, standalone or in formulas."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    concat,
    concat_ws,
    conv,
    forall,
    get,
    least,
    lit,
    lpad,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    rtrim,
    split,
    struct,
    substring,
    substring_index,
    transform,
    translate,
    upper,
    when,
)

from optionbook.functions.values import once, replace_matches

MAX_SHEET_ROWS = 1_048_576
MAX_SHEET_COLUMNS = 16_384

# Column letters encode a base-26 offset from the first column of the same length (A, AA or AAA).
_BASE_26 = (digits + ascii_uppercase)[:26]
_FIRST_COLUMNS = [1, 27, 703]

_CORNER = r"(\$?)([A-Z]*)(\$?)([0-9]*)"
_SHEET = r"(?:'(?:[^']|'')+'|[\w.]+)!"
_AREA = r"\$?[A-Z]{1,3}\$?[0-9]+(?::\$?[A-Z]{1,3}\$?[0-9]+)?|\$?[A-Z]{1,3}:\$?[A-Z]{1,3}|\$?[0-9]+:\$?[0-9]+"
# Also match quoted and bracketed text so that its contents are not mistaken for references.
_REFERENCE = rf"""(?U)(?:{_SHEET})?(?<![\w.$])(?:{_AREA})(?![\w.(!\[])|"[^"]*"|'[^']*'|\[[^\]]*\]"""


def column_number(address: Column) -> Column:
    """Return the 1-based column number of an address, or null if it has no letters or more than three."""

    def decode(letters: Column) -> Column:
        offset = conv(
            translate(substring(letters, 1, 3), ascii_uppercase, _BASE_26), 26, 10
        )
        return offset.try_cast("int") + get(lit(_FIRST_COLUMNS), F.length(letters) - 1)

    return once(upper(btrim(address, lit(f"${digits}"))), decode)


def column_letters(number: Column) -> Column:
    def encode(index: Column) -> Column:
        length = (
            when(index < _FIRST_COLUMNS[1], 1)
            .when(index < _FIRST_COLUMNS[2], 2)
            .otherwise(3)
        )
        base26_offset = conv(
            (index - get(lit(_FIRST_COLUMNS), length - 1)).cast("string"), 10, 26
        )
        return when(
            index > 0,
            translate(lpad(base26_offset, length, "0"), _BASE_26, ascii_uppercase),
        )

    return once(number, encode)


def row_number(address: Column) -> Column:
    return regexp_extract(address, "[0-9]+", 0).try_cast("int")


def parse_range_bounds(cell_range: Column) -> Column:
    """Parse a range into a struct of its ``top`` and ``bottom`` rows and ``left`` and ``right`` columns."""
    first, last = (substring_index(cell_range, ":", side) for side in (1, -1))
    bounds = {
        "top": row_number(first),
        "bottom": row_number(last),
        "left": column_number(first),
    }
    return struct(
        *(bound.alias(name) for name, bound in bounds.items()),
        column_number(last).alias("right"),
    )


def replace_references(
    formula: Column, replacer: Callable[[Column, Column], Column]
) -> Column:
    """Rewrite each range in a formula's XML text with ``replacer(sheet, range)``; sheet is null if unqualified."""

    def rewrite_match(match: Column) -> Column:
        prefix, cell_range = (
            regexp_extract(match, rf"(?U)\A({_SHEET})?({_AREA})\z", group)
            for group in (1, 2)
        )
        sheet = replace(
            regexp_replace(nullif(prefix, lit("")), r"\A'|'?!\z", ""),
            lit("''"),
            lit("'"),
        )
        return once(
            cell_range,
            lambda ref: when(ref == "", match).otherwise(
                concat(prefix, replacer(sheet, ref))
            ),
        )

    unescaped = regexp_replace(
        regexp_replace(formula, "&(quot|#34|#x22);", '"'), "&(apos|#39|#x27);", "'"
    )
    return replace_matches(unescaped, _REFERENCE, rewrite_match)


def shift_formula(formula: Column, row_offset: Column, col_offset: Column) -> Column:
    """Shift a formula's relative references down and to the right. Absolute (``$``) references are unchanged."""

    def shift_cell(cell: Column) -> Column:
        col_anchor, letters, row_anchor, row = (
            regexp_extract(cell, _CORNER, group) for group in range(1, 5)
        )
        new_letters = when(
            col_anchor == "", column_letters(column_number(letters) + col_offset)
        ).otherwise(letters)
        new_row = when(cell.rlike(r"\$[0-9]"), row).otherwise(
            (row.try_cast("bigint") + row_offset).cast("string")
        )
        return concat_ws("", col_anchor, new_letters, row_anchor, new_row)

    return replace_references(
        formula, lambda _, ref: array_join(transform(split(ref, ":"), shift_cell), ":")
    )


def adjust_range(
    cell_range: Column, table_bounds: Column, row_offset: Column
) -> Column:
    """Adjust a range after a table's last row moves down. ``table_bounds`` comes from ``parse_range_bounds``.

    A range within the table's columns shifts if it starts below that row, or else expands if it ends on or below it.
    """

    def is_in_table_columns(cell: Column) -> Column:
        return row_number(cell).isNotNull() & column_number(cell).between(
            table_bounds["left"], table_bounds["right"]
        )

    def shift_cell(cell: Column, index: Column) -> Column:
        row = row_number(cell).cast("bigint")
        new_row = when(
            row > table_bounds["bottom"] - index,
            least(row + row_offset, lit(MAX_SHEET_ROWS)),
        ).otherwise(row)
        return concat(rtrim(cell, lit(digits)), new_row)

    corners = split(cell_range, ":")
    return when(
        forall(corners, is_in_table_columns),
        array_join(transform(corners, shift_cell), ":"),
    ).otherwise(cell_range)
