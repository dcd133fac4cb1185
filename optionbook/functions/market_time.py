"""Trading calendar, market hours and time zone conversions for the New York market."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    date_sub,
    expr,
    floor,
    from_utc_timestamp,
    greatest,
    lit,
    pmod,
    timestamp_seconds,
    to_utc_timestamp,
    try_element_at,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

from optionbook.functions.values import LOCAL_DATETIME, matches

MARKET_ZONE = "America/New_York"
OPENING_HOUR, CLOSING_HOUR = 9.5, 16
SECONDS_PER_DAY = 86_400
SATURDAY = 5


def market_timestamp(day: Column, hour: int) -> Column:
    """Return the timestamp for the given date and hour in market time."""
    return from_local_seconds(
        unix_date(day).cast("bigint") * SECONDS_PER_DAY + hour * 3600
    )


def market_close(day: Column) -> Column:
    """Return 16:00 market time on the given date, not adjusted for weekends or holidays."""
    return market_timestamp(day, CLOSING_HOUR)


def to_local_seconds(instant: Column) -> Column:
    """Convert a timestamp to whole wall-clock seconds since 1970-01-01 in market time."""
    return unix_seconds(from_utc_timestamp(instant, MARKET_ZONE))


def from_local_seconds(seconds: Column) -> Column:
    """Convert market wall-clock seconds to a timestamp; the inverse of ``to_local_seconds``."""
    return to_utc_timestamp(timestamp_seconds(seconds), MARKET_ZONE)


def market_date(instant: Column) -> Column:
    """Return the date of a timestamp in the market time zone."""
    return date_from_unix_date(
        floor(to_local_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def in_regular_session(instant: Column) -> Column:
    """Check whether a timestamp is between 09:30 and 16:00 market time, inclusive."""
    micros_of_day = pmod(
        unix_micros(from_utc_timestamp(instant, MARKET_ZONE)),
        lit(SECONDS_PER_DAY * 10**6),
    )
    return (micros_of_day / (3600 * 10**6)).between(OPENING_HOUR, CLOSING_HOUR)


def on_market_days(instant: Column, start_date: date, end_date: date) -> Column:
    """Check whether a timestamp is in an inclusive range of market dates. Supports predicate pushdown."""
    start = market_timestamp(lit(start_date), 0)
    end = market_timestamp(lit(end_date + timedelta(days=1)), 0)
    return (instant >= start) & (instant < end)


def from_market_time(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss``, with optional fractional seconds, as a timestamp in market time."""
    return when(
        matches(text, LOCAL_DATETIME),
        concat(text, lit(f" {MARKET_ZONE}")).try_cast("timestamp"),
    )


class TradingCalendar:
    """Calendar of weekdays excluding the given holidays, which are embedded in expressions as literals."""

    def __init__(self, holidays: Iterable[date] = ()):
        self.open_before: dict[date, date] = {}
        for holiday in sorted(day for day in set(holidays) if day.weekday() < SATURDAY):
            previous_weekday = holiday - timedelta(
                days=3 if holiday.weekday() == 0 else 1
            )
            self.open_before[holiday] = self.open_before.get(
                previous_weekday, previous_weekday
            )

    @property
    def closures_sql(self) -> str:
        """A SQL map from each holiday to the previous trading day."""
        pairs = ", ".join(
            f"DATE'{holiday}', DATE'{day}'" for holiday, day in self.open_before.items()
        )
        return f"CAST(map({pairs}) AS MAP<DATE, DATE>)"

    def last_trading_day(self, day: Column) -> Column:
        """Return the last trading day on or before the given date."""
        weekday = date_sub(day, greatest(F.weekday(day) - (SATURDAY - 1), lit(0)))
        return coalesce(try_element_at(expr(self.closures_sql), weekday), weekday)

    def is_trading_day(self, day: Column) -> Column:
        return self.last_trading_day(day) == day
