"""Parse manually entered cell values. Invalid input becomes null."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    concat_ws,
    get,
    lit,
    regexp_extract_all,
    split,
    transform,
    when,
    zip_with,
)

MONEY_TYPE = "decimal(18,2)"
STRIKE_TYPE = "decimal(11,3)"

# Every character with the Unicode White_Space property.
WHITE_SPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)
SPACE = r"\p{IsWhite_Space}"
NOT_SPACE = r"\P{IsWhite_Space}"

# Spark's casts alone are too lenient: they parse "5d" as 5.0 and "2026-6" as a date.
NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
INTEGER = r"[+-]?[0-9]+"
DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
LOCAL_DATETIME = DATE + r"T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?"
UTC_OFFSET = r"(?:Z|[+-][0-9]{2}:[0-9]{2})"


def once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating an expensive ``expr`` only once however often ``func`` references it."""
    return get(transform(array(expr), func), 0)


def replace_matches(
    text: Column, pattern: str, replacer: Callable[[Column], Column]
) -> Column:
    """Replace each regex match with ``replacer(match)``. The pattern must not match the empty string."""

    def replace_all(value: Column) -> Column:
        replacements = transform(regexp_extract_all(value, lit(pattern), 0), replacer)
        parts = zip_with(
            split(value, pattern),
            replacements,
            lambda prefix, repl: concat_ws("", prefix, repl),
        )
        return when(value.rlike(pattern), array_join(parts, "")).otherwise(value)

    return once(text, replace_all)


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches the pattern. Unlike ``$``, this does not allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def trimmed(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only whitespace. Never returns null."""
    return ~text.rlike(NOT_SPACE).eqNullSafe(True)


def to_number(text: Column) -> Column:
    """Parse decimal or scientific notation as a finite double."""
    value = text.try_cast("double")
    return when(matches(text, NUMBER) & (F.abs(value) < float("inf")), value)


def to_integer(text: Column) -> Column:
    """Parse digits with an optional sign as a 64-bit integer."""
    return when(matches(text, INTEGER), text.try_cast("bigint"))


def to_date(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date."""
    return when(matches(text, DATE), text.try_cast("date"))


def to_instant(text: Column) -> Column:
    """Parse a ``yyyy-MM-ddTHH:mm:ss`` timestamp with a UTC offset."""
    return when(matches(text, LOCAL_DATETIME + UTC_OFFSET), text.try_cast("timestamp"))


def to_money(amount: Column) -> Column:
    """Round to cents, half away from zero. NaN, infinity and amounts that overflow become null."""
    return amount.try_cast(MONEY_TYPE)


def parse_strict(text: Column, data_type: str) -> Column:
    """Parse text as the given Spark type using the strict parsers above."""
    if data_type == "string":
        return text
    parsers = {
        "bigint": to_integer,
        "int": to_integer,
        "date": to_date,
        "timestamp": to_instant,
        "boolean": trimmed,
    }
    return parsers.get(data_type, to_number)(text).try_cast(data_type)
