"""Position symbols (``TICKER_tradeno.tranche``) and OCC option symbols (``QZVX260619C00415000``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_format,
    get,
    left,
    length,
    lit,
    lpad,
    regexp_extract,
    regexp_substr,
    replace,
    split,
    struct,
    substring,
    substring_index,
    when,
)

from optionbook.functions.values import SPACE, STRIKE_TYPE, is_blank, matches, once

ROOT = r"[A-Z][A-Z0-9]{0,5}"
_CONTRACT = rf"\A{SPACE}*+({ROOT} *[0-9]{{6}}[CP][0-9]{{8}}){SPACE}*+\z"
_CONTRACT_TAIL = len("260619C00415000")
_SUFFIX = rf"\A{SPACE}*+\+?[0-9]++{SPACE}*+(?:\.|\z)"


def ticker_of(symbol: Column) -> Column:
    """Extract the text before the first underscore, without normalizing it."""
    return substring_index(symbol, "_", 1)


def ticker_to_root(ticker: Column) -> Column:
    """Convert a ticker to its option root by removing dots."""
    return replace(ticker, lit("."))


def parse_position_symbol(symbol: Column) -> Column:
    """Return a struct of ``ticker``, ``trade_no`` and ``has_tranche``; null for a blank ticker or invalid suffix.

    A symbol without a suffix is valid and has a null ``trade_no``. A dot marks a tranche only
    after the underscore, so ``QZV.B`` has none.
    """

    def parse(parts: Column) -> Column:
        ticker, suffix = parts[0], get(parts, 1)
        digits = regexp_substr(substring_index(suffix, ".", 1), lit("[0-9]+"))
        trade_no = when(suffix.rlike(_SUFFIX), digits.try_cast("bigint"))
        has_tranche = (suffix.isNotNull() & suffix.contains(".")).alias("has_tranche")

        def build_position_key(number: Column) -> Column:
            is_valid = ~is_blank(ticker) & (suffix.isNull() | (number > 0))
            return when(
                is_valid,
                struct(ticker.alias("ticker"), number.alias("trade_no"), has_tranche),
            )

        return once(trade_no, build_position_key)

    return once(split(symbol, "_", 2), parse)


def parse_contract(text: Column) -> Column:
    """Return a struct of ``underlying``, ``expiry``, ``option_right``, ``strike`` and ``canonical_symbol``.

    Surrounding whitespace and spaces after the root are allowed. Any other input that is not an
    OCC option symbol with a valid expiry date yields null.
    """

    def parse(symbol: Column) -> Column:
        year, month, day = (substring(symbol, start, 2) for start in (-15, -13, -11))
        expiry = concat(lit("20"), concat_ws("-", year, month, day)).try_cast("date")
        strike = concat_ws(
            ".", substring(symbol, -8, 5), substring(symbol, -3, 3)
        ).cast(STRIKE_TYPE)
        contract = struct(
            left(symbol, length(symbol) - _CONTRACT_TAIL).alias("underlying"),
            expiry.alias("expiry"),
            substring(symbol, -9, 1).alias("option_right"),
            strike.alias("strike"),
            symbol.alias("canonical_symbol"),
        )
        return when((symbol != "") & expiry.isNotNull(), contract)

    return once(replace(regexp_extract(text, _CONTRACT, 1), lit(" ")), parse)


def format_contract(
    root: Column, expiry: Column, option_right: Column, strike: Column
) -> Column:
    """Build the canonical option symbol; null if a component is missing or does not fit the format."""
    strike_thousandths = (strike * 1000).try_cast("bigint")
    return when(
        matches(root, ROOT)
        & F.year(expiry).between(2000, 2099)
        & option_right.isin("C", "P")
        & strike_thousandths.between(0, 99_999_999),
        concat(
            root,
            date_format(expiry, "yyMMdd"),
            option_right,
            lpad(strike_thousandths.cast("string"), 8, "0"),
        ),
    )
