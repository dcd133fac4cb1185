"""Extract prices from raw provider responses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    get,
    lit,
    struct,
    transform,
    when,
    zip_with,
)

from optionbook.functions.json_text import parse_json_object
from optionbook.functions.values import once, to_money, to_number, trimmed

# Quote payload fields that may hold the share price, in priority order.
PRICE_FIELDS = (
    "lastPrice",
    "last_price",
    "regularMarketPrice",
    "currentPrice",
    "previousClose",
    "previous_close",
)


def best_price(payload: Column, error: Column) -> Column:
    """Return a struct of ``price`` and ``price_field`` from the highest-priority numeric field, quoted or not.

    Null if the request failed, the payload is not a single JSON object, or no price field is numeric.
    Zero and negative prices are accepted.
    """

    def first_valid_price(parsed: Column) -> Column:
        candidates = zip_with(
            transform(array(*(parsed[name] for name in PRICE_FIELDS)), trimmed),
            lit(list(PRICE_FIELDS)),
            lambda text, name: struct(
                to_number(text).alias("price"), name.alias("price_field")
            ),
        )
        return get(
            F.filter(candidates, lambda candidate: candidate["price"].isNotNull()), 0
        )

    fields_ddl = ", ".join(f"{name}: string" for name in PRICE_FIELDS)
    return once(
        parse_json_object(when(error.isNull(), payload), fields_ddl), first_valid_price
    )


def option_quote(bid: Column, ask: Column, last_price: Column) -> dict[str, Column]:
    """Build the quote columns for an option chain row, with prices rounded to cents.

    A row with neither bid nor ask has no quote. If only one side is missing, it defaults to 0 and the
    quote is flagged ``one_sided``; ``has_ask`` distinguishes a defaulted ask from a quoted zero.
    """
    bid, ask = to_money(bid), to_money(ask)
    has_bid = bid.isNotNull()
    has_ask = ask.isNotNull()
    has_quote = has_bid | has_ask
    zero = to_money(lit(0))
    return {
        "has_quote": has_quote,
        "one_sided": has_bid != has_ask,
        "has_ask": has_ask,
        "bid": when(has_quote, coalesce(bid, zero)),
        "ask": when(has_quote, coalesce(ask, zero)),
        "last_price": when(has_quote, to_money(last_price)),
    }
