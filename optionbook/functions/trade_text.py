"""Parse trade descriptions such as ``STO 3 Jul-17 $42.50 C @ 1.18``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    create_map,
    get,
    lit,
    regexp_extract_all,
    regexp_substr,
    substring_index,
    try_element_at,
    when,
)

from optionbook.functions.values import (
    NOT_SPACE,
    NUMBER,
    SPACE,
    WHITE_SPACE,
    matches,
    to_money,
)

SHARES_PER_CONTRACT = 100

# Signed cash flow multiplier applied to quantity * premium: stock actions first, then option actions.
CASH_FACTORS = {
    "SELL": 1,
    "BUY": -1,
    "STO": SHARES_PER_CONTRACT,
    "STC": SHARES_PER_CONTRACT,
    "BTO": -SHARES_PER_CONTRACT,
    "BTC": -SHARES_PER_CONTRACT,
}

_NUMBER_TOKEN = rf"(?:\A|{SPACE})((?:@{SPACE}++)?{NUMBER})(?!{NOT_SPACE})"
_SECOND_TOKEN = rf"\A{SPACE}*+{NOT_SPACE}++{SPACE}++([0-9]{{1,9}})(?!{NOT_SPACE})"


def _extract_trailing_premium(text: Column) -> Column:
    """Extract the trailing number after `` @ ``. This fast path avoids a token scan for nearly all descriptions."""
    suffix = substring_index(text, " @ ", -1)
    return when((suffix != text) & matches(suffix, r"[0-9]{1,15}(?:\.[0-9]*)?"), suffix)


def _parse_number_token(token: Column) -> Column:
    return btrim(token, lit("@" + WHITE_SPACE)).cast("double")


def _extract_last_number(text: Column) -> Column:
    """Extract the last finite numeric token, including the preceding ``@`` token if present."""
    tokens = regexp_extract_all(text, lit(_NUMBER_TOKEN), 1)
    return try_element_at(
        F.filter(
            tokens, lambda token: F.abs(_parse_number_token(token)) < float("inf")
        ),
        lit(-1),
    )


def parse_premium(text: Column) -> Column:
    """Parse the last number as the premium, defaulting to 0. If the premium is omitted, this returns the quantity."""
    return coalesce(
        _extract_trailing_premium(text).cast("double"),
        _parse_number_token(_extract_last_number(text)),
        lit(0.0),
    )


def premium_follows_at(text: Column) -> Column:
    """Check whether the parsed premium directly follows an ``@``, which indicates that it is reliable."""
    return when(
        _extract_trailing_premium(text).isNull(),
        _extract_last_number(text).startswith("@").eqNullSafe(True),
    ).otherwise(True)


def parse_quantity(text: Column) -> Column:
    """Parse the second token as the number of contracts; null unless it is one to nine digits."""
    return get(regexp_extract_all(text, lit(_SECOND_TOKEN), 1), 0).cast("bigint")


def parse_action(text: Column) -> Column:
    """Extract the trade action, which is the first token."""
    return regexp_substr(text, lit(f"{NOT_SPACE}+"))


def compute_cash_flow(text: Column) -> Column:
    """Compute a trade's cash flow, negative for outflows; null unless action, quantity and premium all parse."""
    factors = create_map(
        *(lit(part) for entry in CASH_FACTORS.items() for part in entry)
    )
    signed_shares = (
        try_element_at(factors, parse_action(text)) * parse_quantity(text)
    ).cast("decimal(12,0)")
    return when(premium_follows_at(text), signed_shares * to_money(parse_premium(text)))
