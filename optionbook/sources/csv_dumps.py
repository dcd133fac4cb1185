"""Parse CSV dumps of a worksheet into typed records.

Spark's CSV source uses one header for all files and does not preserve a record's position in its file. Each
dump has its own column order and record order matters, so dumps are parsed here with regular expressions,
which still run inside the JVM.

Large dumps are split by byte range. A scan of the splits' quote states locates the first record in each split,
and a running record count numbers the records. Only the tails of records that cross a split boundary are shuffled.
"""

from __future__ import annotations

from codecs import BOM_UTF8
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_remove,
    bit_xor,
    coalesce,
    col,
    concat,
    every,
    explode,
    get,
    isnotnull,
    length,
    lit,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    size,
    startswith,
    struct,
    substr,
    transform,
    try_validate_utf8,
    when,
    xxhash64,
)

from optionbook.functions.values import parse_strict, once
from optionbook.operators.keyed import broadcast_if_small
from optionbook.sources import byte_ranges
from optionbook.sources.byte_ranges import SPLIT_KEY, SPLIT_BYTES, file_order_window
from optionbook.sources.folders import with_file_bytes
from optionbook.sources.schemas import (
    LEDGER_REQUIRED_COLUMNS,
    LEDGER_SHEET_COLUMNS,
    header_of,
)
from optionbook.sources.storage import checkpoint_to_parquet

_QUOTED_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_PATTERN}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = (
    rf"(?:\A\x{{FEFF}})?+(?:\r?\n)*+({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"
)

# The prefix that puts the parser into each state: 0 = a quote would open a quoted section,
# 1 = a quote is a literal character, 2 = inside quotes.
_STATE_PREFIXES = ("", "x", '"')
_FILE_COLUMNS = ["file_id", "portfolio_id", "file_name", "saved_at"]


def _unquote(field: Column) -> Column:
    quoted_text, suffix = (
        regexp_extract(field, rf'(?s)\A"({_QUOTED_PATTERN})"?+(.*)', group)
        for group in (1, 2)
    )
    return when(
        field.startswith('"'), concat(replace(quoted_text, lit('""'), lit('"')), suffix)
    ).otherwise(field)


def _fields(record: Column) -> Column:
    return transform(
        regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1),
        _unquote,
    )


def _extract_records(text: Column) -> Column:
    return array_remove(regexp_extract_all(text, lit(_RECORD_PATTERN), 1), "")


def _compute_state_transitions(piece: Column) -> Column:
    """For each starting state, return the split's exit state and the offset after its first record delimiter, if any."""
    field_pattern = rf'(?:"{_QUOTED_PATTERN}"?+)?+[^,\n]*+'

    def compute_transition(text: Column, prefix: str) -> Column:
        def get_exit_state(last_field: Column) -> Column:
            in_quotes = last_field.rlike(rf'\A"{_QUOTED_PATTERN}\z')
            can_open_quote = last_field.rlike(rf'\A(?:"{_QUOTED_PATTERN}")?\z')
            return when(can_open_quote, 0).when(in_quotes, 2).otherwise(1)

        text = concat(lit(prefix), text)
        first_end = length(
            regexp_substr(text, lit(rf"\A(?:{field_pattern},)*+{field_pattern}\n"))
        ) - len(prefix)
        exit_state = once(
            regexp_replace(text, rf"\A(?:{field_pattern}[,\n])*+", ""), get_exit_state
        )
        return struct(exit_state.alias("exit"), first_end.alias("first_end"))

    has_bom = (col("piece_no") == 0) & startswith(piece, lit(BOM_UTF8))
    content = byte_ranges.decode_single_byte(
        when(has_bom, substr(piece, lit(len(BOM_UTF8) + 1))).otherwise(piece)
    )
    return once(
        content,
        lambda text: array(
            *(compute_transition(text, prefix) for prefix in _STATE_PREFIXES)
        ),
    )


def _align_splits_to_records(files: DataFrame, split_bytes: int) -> DataFrame:
    """Return each split's ``text`` from its first record boundary, completing its last record from later splits."""
    splits, split_states = byte_ranges.scan_splits(
        files, split_bytes, _compute_state_transitions
    )
    start_offsets = split_states.selectExpr(
        *SPLIT_KEY, "IF(piece_no = 0, 0, reading.first_end) AS start"
    )
    preceding_window = file_order_window().rowsBetween(Window.unboundedPreceding, -1)
    record_start_split = F.max(when(isnotnull("start"), col("piece_no"))).over(
        preceding_window
    )
    splits = splits.join(
        broadcast_if_small(start_offsets.withColumn("continues", record_start_split)),
        SPLIT_KEY,
    )
    tail_bytes = byte_ranges.concat_split_bytes(
        F.expr("IF(start IS NULL, piece, substr(piece, 1, start))")
    )
    record_tails = (
        splits.filter("piece_no > 0")
        .groupBy("file_key", "continues")
        .agg(tail_bytes)
        .toDF(*SPLIT_KEY, "ending")
    )
    # Prepend a newline to later splits so a record's first character cannot be mistaken for a byte order mark.
    content_sql = "IF(piece_no = 0, X'', X'0A') || substr(piece, start + 1) || coalesce(ending, X'')"
    aligned_splits = splits.filter("start IS NOT NULL").join(
        broadcast_if_small(record_tails), SPLIT_KEY, "left"
    )
    return aligned_splits.selectExpr(
        *SPLIT_KEY, f"try_validate_utf8(string({content_sql})) AS text"
    )


def _split_dumps(files: DataFrame, split_bytes: int) -> DataFrame:
    splits = _align_splits_to_records(files, split_bytes).withColumn(
        "records", explode(array(_extract_records(col("text"))))
    )
    field_counts = transform(
        "records",
        lambda record: regexp_count(
            concat(lit(","), record), lit(f",{_FIELD_PATTERN}")
        ),
    )
    summary_columns = {
        "first": get("records", 0),
        "widths": field_counts,
        "digest": xxhash64("piece_no", "text"),
    }
    splits = checkpoint_to_parquet(splits.withColumns(summary_columns).drop("records"))

    file_window = file_order_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    headers = splits.groupBy("file_key").agg(
        F.expr("min_by(first, piece_no) FILTER (WHERE first IS NOT NULL) AS first")
    )
    headers = headers.select(
        "file_key", _fields(coalesce("first", lit(""))).alias("header")
    )
    count_exprs = {
        "lines": "array_size(widths)",
        "fitting": "size(filter(widths, width -> width = size(header)))",
    }
    split_counts = splits.join(broadcast_if_small(headers), "file_key").selectExpr(
        *SPLIT_KEY,
        "header",
        "digest",
        *(f"{expr} AS {name}" for name, expr in count_exprs.items()),
    )
    record_offsets = split_counts.select(
        *SPLIT_KEY,
        when(every(isnotnull("lines")).over(file_window), col("header")).alias(
            "header"
        ),
        bit_xor("digest").over(file_window).alias("digest"),
        *(
            (F.sum(name).over(file_order_window()) - col(name)).alias(f"{name}_before")
            for name in count_exprs
        ),
    )
    split_metadata = broadcast_if_small(
        record_offsets.join(files.select("file_key", *_FILE_COLUMNS), "file_key")
    )
    return (
        splits.select(*SPLIT_KEY, "text")
        .join(split_metadata, SPLIT_KEY)
        .drop("file_key")
    )


def validate_dumps(
    files: DataFrame,
    required_columns: Sequence[str] = LEDGER_REQUIRED_COLUMNS,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Return the ``.csv`` files with their ``text``, ``header``, ``missing_headers`` and a ``reason`` if invalid.

    A file larger than ``split_bytes`` spans several rows, each with a subset of its records and all file-level
    metadata, such as the content ``digest``. The first row of a file has ``piece_no`` 0.
    """
    small_files, large_files = byte_ranges.partition_files_by_size(
        files.filter(col("file_name").rlike(r"(?i)\.csv\z")), split_bytes
    )
    dumps = (
        with_file_bytes(small_files)
        .select(
            *_FILE_COLUMNS,
            try_validate_utf8(col("file_bytes").cast("string")).alias("text"),
        )
        .withColumn(
            "header",
            explode(array(_fields(regexp_extract("text", _RECORD_PATTERN, 1)))),
        )
        .selectExpr(
            "*",
            "xxhash64(text) AS digest",
            "0L AS piece_no",
            "0L AS lines_before",
            "0L AS fitting_before",
        )
    )
    if large_files is not None:
        dumps = dumps.unionByName(_split_dumps(large_files, split_bytes))
    missing_headers = array_except(
        lit([header_of(name) for name in required_columns]), "header"
    )
    reason_sql = "CASE WHEN header IS NULL THEN 'not_utf8' WHEN size(missing_headers) > 0 THEN 'missing_headers' END"
    return dumps.withColumn("missing_headers", missing_headers).withColumn(
        "reason", F.expr(reason_sql)
    )


def read_valid_dumps(
    files: DataFrame,
    required_columns: Sequence[str] = LEDGER_REQUIRED_COLUMNS,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    return validate_dumps(files, required_columns, split_bytes).filter("reason IS NULL")


def parse_dump_records(
    dumps: DataFrame,
    column_types: Mapping[str, str] = LEDGER_SHEET_COLUMNS,
    skip_bad_shapes: bool = False,
) -> DataFrame:
    """Parse valid dumps into one typed row per record, with its ``record_no``, raw ``fields`` and ``status``.

    A record with the wrong number of fields is ``bad_shape`` and all its values are null. With
    ``skip_bad_shapes``, these records are dropped before numbering. A record with a field that cannot be
    parsed as its column type is ``bad_value``, and only that value is set to null.
    """
    field_indexes = array(
        *(
            array_position("header", header_of(name)).cast("int") - 1
            for name in column_types
        )
    )
    records = transform(_extract_records(col("text")), _fields)
    offset_column = "fitting_before" if skip_bad_shapes else "lines_before"
    if skip_bad_shapes:
        records = F.filter(records, lambda fields: size(fields) == col("width"))
    raw_values_sql = ", ".join(
        f"IF(size(fields) = width, nullif(get(fields, places[{index}]), ''), NULL) AS `{name}_text`"
        for index, name in enumerate(column_types)
    )
    parse_failed_sql = " OR ".join(
        f"(`{name}_text` IS NOT NULL AND `{name}` IS NULL)" for name in column_types
    )
    return (
        dumps.withColumns(
            {
                "places": field_indexes,
                "width": size("header"),
                "before": col(offset_column),
            }
        )
        .select(
            "file_id",
            "portfolio_id",
            "places",
            "width",
            "before",
            posexplode(records).alias("line", "fields"),
        )
        .filter("before + line > 0")
        .selectExpr("*", f"inline(array(struct({raw_values_sql})))")
        .withColumns(
            {
                name: parse_strict(col(f"`{name}_text`"), data_type)
                for name, data_type in column_types.items()
            }
        )
        .selectExpr(
            "file_id",
            "before + line - 1 AS record_no",
            "portfolio_id",
            f"IF(size(fields) != width, 'bad_shape', IF({parse_failed_sql}, 'bad_value', 'ok')) AS status",
            *(f"`{name}`" for name in column_types),
            "fields",
        )
    )
