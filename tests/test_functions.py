"""Table-driven tests for column functions."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import call_function, col, struct

from optionbook.functions import buyback, symbols, values
from optionbook.functions.market_time import (
    TradingCalendar,
    from_market_time,
    market_close,
    market_date,
)
from optionbook.functions.quotes import best_price, option_quote
from optionbook.functions.trade_text import (
    premium_follows_at,
    parse_premium,
    parse_quantity,
)
from optionbook.operators.updates import write_status
from tests.support import collect_rows, utc

NAN = float("nan")


def _struct_to_tuple(value):
    return tuple(value.values()) if isinstance(value, dict) else value


@pytest.fixture
def check(spark):
    """Return a helper that checks a function against ``cases``, a map of input (scalar or tuple) to expected output."""

    def assert_cases(function, arg_types, cases):
        names = [f"argument_{index}" for index in range(len(arg_types.split()))]
        schema = ", ".join(
            f"{name} {arg_type}" for name, arg_type in zip(names, arg_types.split())
        )
        df = spark.createDataFrame(
            [key if isinstance(key, tuple) else (key,) for key in cases], schema
        )
        results = collect_rows(df.select(function(*map(col, names)).alias("result")))
        assert (
            dict(zip(cases, (_struct_to_tuple(row["result"]) for row in results)))
            == cases
        )

    return assert_cases


def test_numbers_are_parsed_strictly(check):
    valid = {".5": 0.5, "2.": 2.0, "-1e2": -100.0, "+0": 0.0}
    invalid = [
        "nan",
        "Infinity",
        "5d",
        "$1",
        "1,2",
        " 1",
        "1\n",
        "1e999",
        "٣",
        ".",
        "",
        None,
    ]
    check(values.to_number, "string", valid | dict.fromkeys(invalid))


def test_dates_and_timestamps_are_parsed_strictly(check):
    invalid = [
        "2026-02-30",
        "2026-6-19",
        "2026-06",
        " 2026-06-19",
        "2026-06-19T00",
        "0000-01-01",
    ]
    check(
        values.to_date,
        "string",
        {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid),
    )
    times = {
        "2026-06-19T16:00:00-04:00": utc("2026-06-19T20:00"),
        "2026-06-19T16:00:00": None,
    }
    check(values.to_instant, "string", times)


def test_money_rounds_half_away_from_zero(check):
    cases = {
        1.005: Decimal("1.01"),
        -2.675: Decimal("-2.68"),
        0.004: Decimal("0"),
        NAN: None,
        1e17: None,
    }
    check(values.to_money, "double", cases)


def test_parses_position_symbols(check):
    check(
        symbols.ticker_of,
        "string",
        {"AA": "AA", "AA_17": "AA", "AA_4.1_x": "AA", "_1": "", None: None},
    )
    valid = {
        "B.C": ("B.C", None, False),
        "AA_20": ("AA", 20, False),
        "AA_4.2": ("AA", 4, True),
    }
    valid |= {" a_\t+07 .": (" a", 7, True)}
    invalid = [
        "AA_x",
        "AA_",
        "AA_0",
        "AA_-1",
        "AA_1_2",
        "AA_9223372036854775808",
        "\xa0_1",
        "",
        None,
    ]
    check(symbols.parse_position_symbol, "string", valid | dict.fromkeys(invalid))


def test_parses_and_formats_contract_symbols(check):
    parsed = ("Q1", date(2026, 9, 18), "P", Decimal("42.5"), "Q1260918P00042500")
    invalid = [
        "Q1",
        "NOT-A-CONTRACT",
        "q1260918P00042500",
        "Q1260931P00042500",
        "ABCDEFG260918P00042500",
        None,
    ]
    check(
        symbols.parse_contract,
        "string",
        {parsed[4]: parsed, "\tQ1  260918P00042500 ": parsed} | dict.fromkeys(invalid),
    )
    cases = {
        parsed[:4]: parsed[4],
        ("Q1", date(1999, 9, 18), "P", Decimal(1)): None,
        ("Q1", date(2026, 9, 18), "P", Decimal(100_000)): None,
        ("q", date(2026, 9, 18), "P", Decimal(1)): None,
    }
    check(symbols.format_contract, "string date string decimal(11,3)", cases)


def test_parses_premium_and_quantity_from_trade_text(check):
    cases = {
        "STO 2 Feb-27 $115.00 C @ 10.76": (10.76, True, 2),
        " STO\t3 C\xa0@\xa0.5 ": (0.5, True, 3),
        "STO 4 Jul-17 $42.50 C @ N/A": (4.0, False, 4),
        "STO 1 C @ 1.2 lot 7": (7.0, False, 1),
        "STO 1234567890 C @ 1.2 1e999": (1.2, True, None),
        "STO x@ 3": (3.0, False, None),
        "STO C @1.20": (0.0, False, None),
        "1 " * 5_000 + "@ 9": (9.0, True, 1),
        None: (0.0, False, None),
    }
    check(
        lambda text: struct(
            parse_premium(text), premium_follows_at(text), parse_quantity(text)
        ),
        "string",
        cases,
    )


def test_market_time_follows_daylight_saving(check):
    closes = {
        date(2026, 6, 20): utc("2026-06-20T20:00"),
        date(2025, 1, 17): utc("2025-01-17T21:00"),
    }
    check(market_close, "date", closes)
    days = {
        utc("2026-06-20T03:59:59.999999"): date(2026, 6, 19),
        utc("2026-01-20T04:30"): date(2026, 1, 19),
    }
    check(market_date, "timestamp", days | {utc("2026-06-20T04:00"): date(2026, 6, 20)})
    times = {
        "2026-06-19T16:00:00.25": utc("2026-06-19T20:00:00.25"),
        "2026-06-19T16:00:60": None,
    }
    check(from_market_time, "string", times)


def test_last_trading_day_skips_weekends_and_consecutive_holidays(check):
    calendar = TradingCalendar(
        [date(2026, 6, 18), date(2026, 6, 19), date(2026, 6, 20), date(2026, 6, 22)]
    )
    cases = {date(2026, 6, day): date(2026, 6, 17) for day in range(17, 23)}
    check(
        calendar.last_trading_day,
        "date",
        cases | {date(2026, 6, 23): date(2026, 6, 23)},
    )
    check(
        TradingCalendar().is_trading_day,
        "date",
        {date(2026, 6, 19): True, date(2026, 6, 21): False},
    )


def test_best_price_uses_first_valid_field(check):
    cases = {
        ('{"previousClose": 9, "lastPrice": 0}', None): (0.0, "lastPrice"),
        ('{"lastPrice": "NaN", "last_price": null, "currentPrice": " 2.5 "}', None): (
            2.5,
            "currentPrice",
        ),
        ('{"lastPrice": 1}', "timeout"): None,
        ('{"lastPrice": 1, "cut', None): None,
        ('{"lastPrice": 1}]', None): None,
    }
    check(best_price, "string string", cases)


def test_one_sided_quote_defaults_missing_side_to_zero(check):
    cases = {
        (None, 2.5, None): (True, True, True, Decimal(0), Decimal("2.5"), None),
        (1.75, NAN, 2.0): (True, True, False, Decimal("1.75"), Decimal(0), Decimal(2)),
        (None, None, 2.0): (False, False, False, None, None, None),
    }

    def build_quote_struct(*prices):
        return struct(
            *(column.alias(name) for name, column in option_quote(*prices).items())
        )

    check(build_quote_struct, "double double double", cases)


def test_write_status(check):
    cases = {
        (10.0, "10.0004"): "ok",
        (None, None): "ok",
        (10.0, "10.002"): "mismatch",
        (99.9, None): "missing",
    }
    check(
        write_status,
        "double string",
        cases | {(1.23, "hello"): "not_comparable", (None, "1"): "not_comparable"},
    )


def test_buyback_column_and_sql_functions_match(spark, check):
    calendar = TradingCalendar([date(2026, 3, 20)])
    buyback.register_buyback_functions(spark, calendar)
    term = (date(2026, 3, 2), date(2026, 3, 22))
    midpoint = date(2026, 3, 12)
    after_midpoint = date(2026, 3, 13)
    first_half = (utc("2026-03-12T20:00"), Decimal("0.2"))
    second_half = (utc("2026-03-19T20:00"), Decimal("0.1"))
    cases = {
        (*term, 1.0, 0.20, midpoint, None): (*first_half, True),
        (*term, 1.0, 0.21, midpoint, None): (*first_half, False),
        (*term, 1.0, 0.21, midpoint, 0.15): (*first_half, True),
        (*term, 1.0, 0.21, midpoint, 0.0): (*first_half, False),
        (*term, 1.0, NAN, midpoint, 0.15): (*first_half, None),
        (*term, 0.945, 0.104, after_midpoint, None): (*second_half, True),
        (*term, None, 0.1, after_midpoint, None): (second_half[0], None, None),
        (*term, 1.0, 0.1, None, None): (None, None, None),
        (*reversed(term), 1.0, 0.1, after_midpoint, None): (None, None, None),
    }

    def apply_column_functions(book_date, expiry, premium, ask, day, override):
        limit = buyback.buyback_limit(book_date, expiry, premium, day)
        cutoff = buyback.buyback_cutoff(book_date, expiry, day, calendar)
        return struct(cutoff, limit, buyback.buyback_signal(limit, ask, override))

    def apply_sql_functions(book_date, expiry, premium, ask, day, override):
        return struct(
            call_function("buyback_cutoff", book_date, expiry, day),
            call_function("buyback_limit", book_date, expiry, premium, day),
            call_function(
                "buyback_signal", book_date, expiry, premium, ask, day, override
            ),
        )

    for implementation in (apply_column_functions, apply_sql_functions):
        check(implementation, "date date double double date double", cases)
    current_limit = spark.sql(
        "SELECT buyback_limit(current_date() - 1, current_date() + 9, 1.0) AS amount"
    )
    assert current_limit.first().amount == Decimal("0.20")
