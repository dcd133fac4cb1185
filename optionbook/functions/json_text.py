"""Strict JSON parsing: the input must be exactly one complete object."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    size,
    try_parse_json,
    try_variant_get,
    when,
)

from optionbook.functions.values import once

# Randomized so that the input cannot spoof the end marker.
_END_MARKER = f"end_{uuid.uuid4().hex}"
_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}


def parse_json_object(text: Column, fields_ddl: str, must_fit: bool = False) -> Column:
    """Parse a JSON object into a struct with the given fields, or null if it is malformed.

    A type mismatch nulls the affected field, or the whole struct if ``must_fit`` is set.
    Spark's parser ignores anything after the first value, so the text is wrapped in an array
    followed by an end marker, and accepted only if the marker parses as the second element.
    """

    def extract_object(parsed: Column) -> Column:
        items = parsed["items"]
        is_complete = (size(items) == 2) & get(items, 1)[_END_MARKER]
        return when(
            is_complete & parsed["misfit"].isNull() if must_fit else is_complete,
            get(items, 0),
        )

    wrapped = concat(lit('{"items":['), text, lit(f',{{"{_END_MARKER}":true}}]}}'))
    schema = f"struct<items: array<struct<{fields_ddl}, {_END_MARKER}: boolean>>, misfit: string>"
    return once(from_json(wrapped, schema, _OPTIONS), extract_object)


def null_unless_json_string(value: Column, text: Column, path: str) -> Column:
    """Return a parsed string field, or null if the value at ``path`` in the JSON text is not a string.

    Spark reads non-string values into string fields as raw JSON. Only values that are themselves
    valid JSON are therefore ambiguous, and the text is parsed again only for those.
    """
    json_type = schema_of_variant(
        try_variant_get(try_parse_json(text), path, "variant")
    )
    return when(try_parse_json(value).isNull(), value).when(
        json_type == "STRING", value
    )
