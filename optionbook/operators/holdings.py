"""Rules for matching a position to an open short call, applied to a whole holding at once.

A holding is one ticker in one portfolio. A match depends only on data within its holding, and nearly
all holdings have just a few rows, so a single shuffle collects each into one row of arrays. Legs of
holdings with no positions are filtered out beforehand. Holding sizes are checked first, and the few
that are too large to collect fall back to a distributed plan of joins and aggregations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    inline,
    lit,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from optionbook.functions.symbols import parse_position_symbol, ticker_of
from optionbook.functions.trade_text import parse_premium
from optionbook.functions.values import once
from optionbook.operators.keyed import (
    look_up,
    broadcast_if_small,
    find_oversized_groups,
    split_groups,
)
from optionbook.operators.ledger import is_open_short_call

MAX_HOLDING_ROWS = 1_000

_HOLDING_KEY = ["portfolio_id", "_holding"]
# Legs other than open short calls contribute only a trade number, so they count far less toward the size limit.
_OTHER_LEGS_PER_ROW = 100


def apply_per_holding(
    positions: DataFrame,
    legs: DataFrame,
    gathered: Callable[[DataFrame], DataFrame],
    spread: Callable[[DataFrame, DataFrame], DataFrame],
    holding_rows: int = MAX_HOLDING_ROWS,
) -> DataFrame:
    """Apply ``gathered(holdings)`` to holdings of up to ``holding_rows``, and ``spread(positions, legs)`` to the rest.

    A collected holding has its open ``calls`` and its ``positions`` in sheet order. Each position has
    its original columns in ``cells``, plus ``ticker``, ``trade_no``, ``has_tranche`` and ``is_booked``.
    """
    positions = positions.withColumn(
        "_holding", coalesce(ticker_of(col("symbol")), lit(""))
    )
    holding_keys = broadcast_if_small(positions.select(_HOLDING_KEY).distinct())
    legs = look_up(
        legs.selectExpr("*", "coalesce(symbol, '') AS _holding"),
        holding_keys,
        _HOLDING_KEY,
        "left_semi",
    )
    weights = positions.select(
        *_HOLDING_KEY, lit(_OTHER_LEGS_PER_ROW).alias("weight")
    ).union(
        legs.select(
            *_HOLDING_KEY, when(is_open_short_call(), _OTHER_LEGS_PER_ROW).otherwise(1)
        )
    )
    oversized = find_oversized_groups(
        weights, _HOLDING_KEY, holding_rows * _OTHER_LEGS_PER_ROW, size=F.sum("weight")
    )
    if oversized is None:
        return gathered(_collect_holdings(positions, legs))
    regular_positions, skewed_positions = split_groups(
        positions, oversized, _HOLDING_KEY
    )
    regular_legs, skewed_legs = split_groups(legs, oversized, _HOLDING_KEY)
    return gathered(_collect_holdings(regular_positions, regular_legs)).unionByName(
        spread(skewed_positions.drop("_holding"), skewed_legs)
    )


def _collect_holdings(positions: DataFrame, legs: DataFrame) -> DataFrame:
    cells = struct(*(name for name in positions.columns if name != "_holding")).alias(
        "cells"
    )
    position = struct(
        "row_pos", "row_id", parse_position_symbol(col("symbol")).alias("key"), cells
    )
    premium = parse_premium(col("entry_trade")).alias("premium")
    call = when(
        is_open_short_call(),
        struct("row_pos", "leg_id", premium, "trade_no", "exp_date", "strike_price"),
    )
    trade_no = "IF(p.key IS NULL, NULL, coalesce(p.key.trade_no, array_max(trade_nos)))"
    resolved_positions = f"""transform(sort_array(positions), p -> struct(
        p.cells AS cells, p.key.ticker AS ticker, {trade_no} AS trade_no, p.key.has_tranche AS has_tranche,
        array_contains(trade_nos, {trade_no}) IS TRUE AS is_booked))"""
    return (
        positions.select(*_HOLDING_KEY, position.alias("position"))
        .unionByName(
            legs.filter("trade_no > 0").select(
                *_HOLDING_KEY, "trade_no", call.alias("call")
            ),
            True,
        )
        .groupBy(_HOLDING_KEY)
        .agg(
            collect_list("position").alias("positions"),
            collect_list("call").alias("calls"),
            collect_set("trade_no").alias("trade_nos"),
        )
        .selectExpr("calls", f"{resolved_positions} AS positions")
    )


def choose_call(position: Column, calls: Column) -> Column:
    """Match a collected position against ``calls``, returning a struct of ``status`` and, if ``closed``, the ``call``."""
    cells = position["cells"]
    has_tranche = position["has_tranche"]
    expiry = cells["sc_exp_date"]
    strike = cells["sc_strike_price"]
    price = cells["sc_book_price"]

    def is_candidate(call: Column) -> Column:
        return ~has_tranche | (
            (call["exp_date"] == expiry) & (call["strike_price"] == strike)
        )

    def with_distance(call: Column) -> Column:
        return struct(F.abs(call["premium"] - price).alias("gap"), call.alias("call"))

    def build_choice(campaign_calls: Column, candidates: Column) -> Column:
        nearest = array_min(transform(candidates, with_distance))
        status = (
            when(position["ticker"].isNull(), "bad_symbol")
            .when(expiry.isNull(), "no_contract")
            .when(~position["is_booked"], "unknown_trade")
            .when(size(campaign_calls) == 0, "no_open_leg")
            .when(size(candidates) == 1, "closed")
            .when(~has_tranche, "ambiguous")
            .when(
                array_position(campaign_calls["exp_date"], expiry) == 0,
                "no_expiry_match",
            )
            .when(size(candidates) == 0, "no_strike_match")
            .when(price.isNull(), "no_premium")
            .otherwise("closed")
        )
        return once(
            status,
            lambda s: struct(
                s.alias("status"), when(s == "closed", nearest["call"]).alias("call")
            ),
        )

    campaign = F.filter(calls, lambda call: call["trade_no"] == position["trade_no"])
    return once(
        campaign,
        lambda legs: once(
            F.filter(legs, is_candidate),
            lambda candidates: build_choice(legs, candidates),
        ),
    )


def explode_choices(holdings: DataFrame, choices: Column) -> DataFrame:
    """Explode holdings to one row per position, with its original columns, campaign and flattened ``choices`` entry."""
    pairs = zip_with(
        "positions",
        choices,
        lambda p, choice: struct(p.alias("position"), choice.alias("choice")),
    )
    exploded = holdings.select(inline(pairs))
    return exploded.select(
        "position.cells.*", "position.ticker", "position.trade_no", "choice.*"
    )
