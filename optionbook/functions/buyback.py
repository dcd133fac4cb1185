"""The buy-to-close rule for short options, as column functions and as SQL functions.

A short option is worth buying back once most of its premium has been earned: at 20% of the
premium during the first half of its term, and at 10% during the second. The midpoint day belongs
to the first half.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import date_add, datediff, floor, lit, when

from optionbook.functions.market_time import (
    CLOSING_HOUR,
    MARKET_ZONE,
    TradingCalendar,
    market_close,
)
from optionbook.functions.values import MONEY_TYPE, to_date, to_money

FIRST_HALF_SHARE = Decimal("0.20")
SECOND_HALF_SHARE = Decimal("0.10")


def parse_evaluation_date(cell: Column, default: date) -> Column:
    """Parse a cell as a date, using the default if the cell is null, empty or ``0``."""
    return when(cell.isNull() | cell.isin("", "0"), lit(default)).otherwise(
        to_date(cell)
    )


def term_midpoint(booked: Column, expiry: Column) -> Column:
    """Return the last day of the term's first half, not adjusted for weekends or holidays."""
    return date_add(booked, floor(datediff(expiry, booked) / 2).cast("int"))


def buyback_cutoff(
    booked: Column, expiry: Column, as_of: Column, calendar: TradingCalendar
) -> Column:
    """Return when the current limit expires: market close on the midpoint, then on the term's last trading day."""
    midpoint = term_midpoint(booked, expiry)
    cutoff_date = when(as_of <= midpoint, midpoint).when(
        as_of > midpoint, calendar.last_trading_day(expiry)
    )
    return when(booked <= expiry, market_close(cutoff_date))


def buyback_limit(
    booked: Column, expiry: Column, premium: Column, as_of: Column
) -> Column:
    """Return the buyback limit price per share as of the given date."""
    midpoint = term_midpoint(booked, expiry)
    fraction = when(as_of <= midpoint, lit(FIRST_HALF_SHARE)).when(
        as_of > midpoint, lit(SECOND_HALF_SHARE)
    )
    return when(booked <= expiry, to_money(to_money(premium) * fraction))


def buyback_signal(
    limit: Column, ask: Column, ask_override: Column | None = None
) -> Column:
    """Check whether the ask is at or below the limit. A positive override replaces the ask unless it is missing."""
    price = to_money(ask)
    if ask_override is not None:
        price = when(
            price.isNotNull() & (to_money(ask_override) > 0), to_money(ask_override)
        ).otherwise(price)
    return price <= limit


def register_buyback_functions(spark: SparkSession, calendar: TradingCalendar) -> None:
    """Register the rule as temporary SQL functions, which are inlined into query plans and run no Python.

    ``buyback_cutoff(booked, expiry [, on_day])``
    ``buyback_limit(booked, expiry, premium [, on_day])``
    ``buyback_signal(booked, expiry, premium, ask [, on_day [, ask_override]])``
    """
    midpoint = "date_add(booked, CAST(floor(datediff(expiry, booked) / 2) AS INT))"
    weekday = "date_sub(expiry, greatest(weekday(expiry) - 4, 0))"
    cutoff_date = f"""CASE WHEN on_day <= {midpoint} THEN {midpoint}
        WHEN on_day > {midpoint} THEN coalesce(try_element_at({calendar.closures_sql}, {weekday}), {weekday}) END"""
    fraction = f"""CASE WHEN on_day <= {midpoint} THEN {FIRST_HALF_SHARE}
        WHEN on_day > {midpoint} THEN {SECOND_HALF_SHARE} END"""
    on_day_param = "on_day DATE DEFAULT current_date()"
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION buyback_cutoff(booked DATE, expiry DATE, {on_day_param})
        RETURNS TIMESTAMP
        RETURN CASE WHEN booked <= expiry
            THEN try_cast(concat({cutoff_date}, ' {CLOSING_HOUR}:00:00 {MARKET_ZONE}') AS TIMESTAMP) END"""
    )
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION buyback_limit(booked DATE, expiry DATE, premium DOUBLE, {on_day_param})
        RETURNS {MONEY_TYPE}
        RETURN CASE WHEN booked <= expiry THEN try_cast(try_cast(premium AS {MONEY_TYPE}) * {fraction} AS {MONEY_TYPE}) END"""
    )
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION buyback_signal(
            booked DATE, expiry DATE, premium DOUBLE, ask DOUBLE, {on_day_param}, ask_override DOUBLE DEFAULT NULL)
        RETURNS BOOLEAN
        RETURN CASE WHEN try_cast(ask AS {MONEY_TYPE}) IS NOT NULL
            THEN try_cast(if(try_cast(ask_override AS {MONEY_TYPE}) > 0, ask_override, ask) AS {MONEY_TYPE})
                <= buyback_limit(booked, expiry, premium, on_day) END""")
