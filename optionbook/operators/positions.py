"""Position snapshot transformations: pricing scopes, expiring calls, trade keys and option legs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    inline,
    lit,
    max_by,
)

from optionbook.functions.symbols import parse_contract, parse_position_symbol
from optionbook.operators.keyed import look_up
from optionbook.operators.ledger import find_campaigns, is_closed, is_open_short_call
from optionbook.sections import OPTION_SECTIONS, Section

SCOPES = ("all", "selected", "visible")

_EXPIRED_CONDITION = "sc_dte <= 0 AND sc_intrinsic_value = 0"
_ASSIGNED_CONDITION = "sc_dte <= 0 AND sc_intrinsic_value > 0"


def where_active(snapshot: DataFrame) -> DataFrame:
    """Return rows with a non-empty position size. A 0 or a space counts as non-empty."""
    return snapshot.filter("position_size != ''")


def where_visible(snapshot: DataFrame) -> DataFrame:
    """Return rows that are neither hidden nor filtered out in the sheet, including inactive rows."""
    return snapshot.filter("NOT is_hidden")


def where_selected(snapshot: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Return rows inside any of their portfolio's selected worksheet areas, including inactive rows."""
    return (
        look_up(
            snapshot,
            portfolios.select("portfolio_id", "first_row", "selected_areas"),
            ["portfolio_id"],
            "inner",
        )
        .filter(
            "exists(selected_areas, a -> first_row + row_pos - a.top_row BETWEEN 0 AND a.row_count - 1L)"
        )
        .select(*snapshot.columns)
    )


def where_in_scope(
    snapshot: DataFrame, scope: str, portfolios: DataFrame | None = None
) -> DataFrame:
    """Return the rows whose shares are priced in the given scope. Only ``selected`` requires ``portfolios``."""
    if scope not in SCOPES:
        raise ValueError(f"Unknown scope {scope!r}; choose one of {SCOPES}")
    if scope == "selected":
        return where_selected(snapshot, portfolios)
    return where_visible(snapshot) if scope == "visible" else where_active(snapshot)


def where_expired(snapshot: DataFrame) -> DataFrame:
    """Return rows whose short call expired worthless, according to the sheet's cached values."""
    return snapshot.filter(_EXPIRED_CONDITION)


def where_assigned(snapshot: DataFrame) -> DataFrame:
    """Return rows whose short call expired in the money, according to the sheet's cached values."""
    return snapshot.filter(_ASSIGNED_CONDITION)


def get_expiry_events(snapshot: DataFrame) -> DataFrame:
    """Return the expired and assigned rows, labelled with an ``event_type``."""
    event_type = expr(f"IF({_EXPIRED_CONDITION}, 'expiration', 'assignment')")
    return snapshot.filter(
        f"({_EXPIRED_CONDITION}) OR ({_ASSIGNED_CONDITION})"
    ).withColumn("event_type", event_type)


def with_trade_keys(snapshot: DataFrame, legs: DataFrame) -> DataFrame:
    """Add each position's ledger campaign: ``ticker``, ``trade_no``, ``has_tranche`` and ``key_status``.

    A symbol without a suffix resolves to the ticker's latest campaign. The status is ``bad_symbol``,
    ``unknown_trade`` or ``ok``; an invalid suffix never falls back to the latest campaign.
    """
    parsed = snapshot.withColumn("_key", parse_position_symbol(col("symbol"))).select(
        "*", "_key.*"
    )
    status = "CASE WHEN ticker IS NULL THEN 'bad_symbol' WHEN newest_no IS NULL THEN 'unknown_trade' ELSE 'ok' END"
    return (
        find_campaigns(parsed.drop("_key"), legs, symbol="ticker")
        .withColumns(
            {"trade_no": coalesce("trade_no", "newest_no"), "key_status": expr(status)}
        )
        .drop("newest_no", "in_ledger")
    )


def position_campaigns(
    snapshot: DataFrame, legs: DataFrame, join: Callable[..., DataFrame] = look_up
) -> DataFrame:
    """Return each position's campaign and ``status`` as in ``with_trade_keys``, plus its leg counts.

    All join and grouping keys start with ``portfolio_id``, so tables bucketed by it need no shuffle.
    """
    leg_filters = {
        "legs": lit(True),
        "open_legs": ~is_closed(),
        "open_short_calls": is_open_short_call(),
    }
    join_keys = ["portfolio_id", "ticker", "asked_no"]
    campaigns = (
        legs.filter("trade_no > 0")
        .groupBy("portfolio_id", col("symbol").alias("ticker"), "trade_no")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in leg_filters.items()
            )
        )
        .selectExpr("*", "explode(array(0, trade_no)) AS asked_no")
        .groupBy(join_keys)
        .agg(
            F.max("trade_no").alias("found_no"),
            *(max_by(name, "trade_no").alias(name) for name in leg_filters),
        )
    )
    parsed = snapshot.select(
        "row_id", "portfolio_id", inline(array(parse_position_symbol(col("symbol"))))
    )
    status = "CASE WHEN ticker IS NULL THEN 'bad_symbol' WHEN found_no IS NULL THEN 'unknown_trade' ELSE 'ok' END"
    return join(
        parsed.selectExpr("*", "coalesce(trade_no, 0) AS asked_no"),
        campaigns,
        join_keys,
    ).selectExpr(
        "row_id",
        "portfolio_id",
        "ticker",
        "coalesce(trade_no, found_no) AS trade_no",
        f"{status} AS status",
        *(f"coalesce({name}, 0) AS {name}" for name in leg_filters),
    )


def explode_sections(
    sections: Sequence[Section], select_list: Callable[[Section], str]
) -> Column:
    """Build a generator expression yielding one row per section, with ``section_key`` and the given SQL select list."""
    structs = ", ".join(
        f"struct('{section.key}' AS section_key, {select_list(section)})"
        for section in sections
    )
    return expr(f"inline(array({structs}))")


def extract_option_legs(
    snapshot: DataFrame, sections: Sequence[Section] = OPTION_SECTIONS
) -> DataFrame:
    """Return one row per non-empty contract cell, parsed where ``is_valid``. Missing leg columns are skipped."""
    columns = set(snapshot.columns)
    cells = explode_sections(
        sections,
        lambda s: f"{s.symbol_column if s.symbol_column in columns else 'string(NULL)'} AS raw_symbol",
    )
    return (
        snapshot.select("row_id", "portfolio_id", "row_pos", cells)
        .filter("raw_symbol != ''")
        .select("*", inline(array(parse_contract(col("raw_symbol")))))
        .withColumn("is_valid", col("underlying").isNotNull())
    )
