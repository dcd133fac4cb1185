"""Extract long arrays from large JSON files so that no file has to be loaded as a single value.

Given a split's initial lexer state and nesting depth, the commas that separate an array's elements can be found
from that split alone. The elements between the first and last such comma form a *run*, which can be parsed
independently. Concatenating the splits with each run replaced by a placeholder gives the file's *outline*. The
outline is small, and the file is valid JSON if and only if its outline and all its runs are valid.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    expr,
    format_string,
    lit,
    substr,
    when,
    zeroifnull,
)

from optionbook.operators.keyed import broadcast_if_small
from optionbook.session import register_pickle_by_value
from optionbook.sources.byte_ranges import (
    SPLIT_KEY,
    file_order_window,
    concat_split_bytes,
    scan_splits,
)
from optionbook.sources.storage import checkpoint_to_parquet

register_pickle_by_value(__name__)

# Randomized so that input data cannot spoof a placeholder.
_RUN_PLACEHOLDER_PREFIX = f"run-{uuid.uuid4().hex}-"

# Lexer state bit flags.
_IN_STRING, _AFTER_BACKSLASH = 1, 2

_ESCAPE_PATTERN = re.compile(rb"\\.", re.DOTALL)
_MEMBER_PATTERN = re.compile(rb'\s*+"[^"]*+"\s*+:')
_DEPTH_DELTAS = np.array(
    [(byte in b"[{") - (byte in b"]}") for byte in range(256)], np.int8
)


def _lex_split(split: bytes, state: int) -> tuple[bytes, np.ndarray, int]:
    """Return the split with escapes masked, its bytes with strings also masked, and the final lexer state."""
    masked = _ESCAPE_PATTERN.sub(
        b"__", b"_" + split[1:] if state & _AFTER_BACKSLASH else split
    )
    byte_values = np.frombuffer(masked, np.uint8)
    in_string = np.logical_xor.accumulate(byte_values == ord('"')) ^ bool(
        state & _IN_STRING
    )
    return (
        masked,
        byte_values * ~in_string,
        _IN_STRING * int(in_string[-1]) + _AFTER_BACKSLASH * masked.endswith(b"\\"),
    )


def _compute_state_transitions(pieces: pa.Array) -> pa.Array:
    def compute_transition(split: bytes, state: int) -> tuple[int, int]:
        _, structure, exit_state = _lex_split(split, state)
        return exit_state, int(_DEPTH_DELTAS[structure].sum())

    transitions = [
        [compute_transition(split.as_py(), state) for state in range(4)]
        for split in pieces
    ]
    return pa.array(
        transitions, pa.list_(pa.struct({"exit": pa.int32(), "deeper": pa.int64()}))
    )


def _find_longest_run(
    split: bytes, state: int, depths: Sequence[int]
) -> tuple[int, int]:
    """Return (start, stop) of the longest run at ``depths`` relative to the split's start, or (0, 0) if none."""
    masked, structure, _ = _lex_split(split, state)
    token_offsets = np.flatnonzero(
        (_DEPTH_DELTAS[structure] != 0) | (structure == ord(","))
    )
    token_depths = np.cumsum(_DEPTH_DELTAS[structure[token_offsets]])
    runs = [(0, 0)]
    for depth in depths:
        is_separator = (token_depths == depth) & (structure[token_offsets] == ord(","))
        commas = token_offsets[is_separator]
        container_ids = np.cumsum(token_depths < depth)[is_separator]
        if len(commas):
            last_commas = commas[
                np.searchsorted(container_ids, container_ids, "right") - 1
            ]
            longest_index = np.argmax(last_commas - commas)
            if not _MEMBER_PATTERN.match(masked, commas[longest_index] + 1):
                runs.append(
                    (int(commas[longest_index]) + 1, int(last_commas[longest_index]))
                )
    return max(runs, key=lambda run: run[1] - run[0])


def parse_run_number(value: Column) -> Column:
    """Parse a run's ``piece_no`` from its placeholder value. Return null for any other value."""
    return when(
        value.startswith(_RUN_PLACEHOLDER_PREFIX),
        substr(value, lit(len(_RUN_PLACEHOLDER_PREFIX) + 1)).try_cast("bigint"),
    )


def extract_outlines_and_runs(
    files_df: DataFrame, split_bytes: int, depths: Sequence[int], placeholder_field: str
) -> tuple[DataFrame, DataFrame]:
    """Return each large file's ``outline``, and each run's ``items`` as JSON text without enclosing brackets.

    Runs are extracted from arrays at the given nesting ``depths``, where the root value has depth 1. A placeholder
    is an object with the single key ``placeholder_field``, whose value is read by ``parse_run_number``.
    """

    def find_runs(
        pieces: pa.Array, states: pa.Array, start_depths: pa.Array
    ) -> pa.Array:
        run_offsets = (
            _find_longest_run(
                split.as_py(), state, [depth - start_depth for depth in depths]
            )
            for split, state, start_depth in zip(
                pieces, states.to_pylist(), start_depths.to_pylist()
            )
        )
        return pa.array(
            run_offsets, pa.struct({"start": pa.int32(), "stop": pa.int32()})
        )

    transitions_udf = arrow_udf(
        _compute_state_transitions, "array<struct<exit: int, deeper: bigint>>"
    )
    splits_df, states_df = scan_splits(files_df, split_bytes, transitions_udf)
    depth = F.sum("reading.deeper").over(
        file_order_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    placeholder = format_string(
        f'{{"{placeholder_field}":"{_RUN_PLACEHOLDER_PREFIX}%d"}}', "piece_no"
    ).cast("binary")
    outline_fragment = concat(
        expr("substr(piece, 1, run.start)"),
        placeholder,
        expr("substr(piece, run.stop + 1)"),
    )
    extracted_df = checkpoint_to_parquet(
        splits_df.join(
            broadcast_if_small(
                states_df.select(*SPLIT_KEY, "state", zeroifnull(depth).alias("depth"))
            ),
            SPLIT_KEY,
        )
        .withColumn(
            "run",
            arrow_udf(find_runs, "start int, stop int")("piece", "state", "depth"),
        )
        .withColumn(
            "rest", when(col("run.stop") > 0, outline_fragment).otherwise(col("piece"))
        )
        .selectExpr(
            *SPLIT_KEY,
            "rest",
            "nullif(string(substr(piece, run.start + 1, run.stop - run.start)), '') AS items",
        )
    )
    outlines_df = extracted_df.groupBy("file_key").agg(
        concat_split_bytes(col("rest")).cast("string").alias("outline")
    )
    return outlines_df, extracted_df.filter("items IS NOT NULL").drop("rest")
