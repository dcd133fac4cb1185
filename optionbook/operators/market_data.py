"""Extract current prices from raw feeds of share quotes, minute bars and option chains.

Feeds contain late-arriving and duplicate rows. Rows are selected by event time and arrival
sequence number, so results are unaffected by duplicates or row order.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, max_by, min_by, when

from optionbook.functions.market_time import on_market_days
from optionbook.functions.quotes import best_price, option_quote
from optionbook.operators.keyed import get_latest_per_key, broadcast_if_small
from optionbook.sources.tables import nullify_non_finite

CHAIN_KEY = ["underlying", "expiry"]
LISTED_CONTRACT_KEY = [*CHAIN_KEY, "contract_symbol"]
LINE_KEY = ["fetch_id", "side", "seq"]


def get_latest_quotes(quotes: DataFrame) -> DataFrame:
    """Return the latest quote response for each ticker, even if the fetch failed."""
    return get_latest_per_key(quotes, ["ticker"], ["fetched_at", "quote_id"])


def with_best_price(
    responses: DataFrame, error_column: str = "fetch_error"
) -> DataFrame:
    """Add the ``price`` from each response payload and the ``price_field`` it came from."""
    return responses.select(
        "*", inline(array(best_price(col("payload"), col(error_column))))
    )


def unpivot_bars(wide_bars: DataFrame) -> DataFrame:
    """Unpivot a table with ``bar_time``, ``bar_id`` and one close price column per ticker to long format."""
    bars = wide_bars.unpivot(["bar_time", "bar_id"], None, "ticker", "close_price")
    return nullify_non_finite(
        bars.withColumn("close_price", col("close_price").cast("double"))
    )


def get_closing_prices(bars: DataFrame, day: date) -> DataFrame:
    """Return the last close of each ticker traded on ``day``. Revised bars take precedence unless the close is null."""
    day_bars = bars.filter(on_market_days(col("bar_time"), day, day)).filter(
        "close_price IS NOT NULL"
    )
    closes = get_latest_per_key(
        day_bars.select("ticker", "close_price", "bar_time", "bar_id"),
        ["ticker"],
        ["bar_time", "bar_id"],
    )
    return closes.drop("bar_id")


def extract_quote_prices(responses: DataFrame) -> DataFrame:
    """Return the ``quote`` for each ticker whose provider response contains a price."""
    return (
        with_best_price(responses, "error_text")
        .selectExpr("ticker", "price AS quote")
        .filter("quote IS NOT NULL")
    )


def get_latest_fetch_lines(
    feed: DataFrame, chains: DataFrame | None = None
) -> DataFrame:
    """Return the lines from each chain's latest fetch, optionally restricted to ``chains``.

    Finding the latest fetches scans only four highly compressible columns. The result has one row per
    chain regardless of feed size, so it can usually be broadcast to filter the feed without a shuffle.
    """
    latest_fetches = (
        feed.groupBy(*CHAIN_KEY, "fetched_at")
        .agg(F.max("fetch_id").alias("fetch_id"))
        .groupBy(CHAIN_KEY)
        .agg(max_by("fetch_id", "fetched_at").alias("fetch_id"))
    )
    if chains is not None:
        latest_fetches = latest_fetches.join(chains, CHAIN_KEY, "left_semi")
    return feed.join(
        broadcast_if_small(latest_fetches), ["fetch_id", *CHAIN_KEY], "left_semi"
    )


def extract_option_quotes(lines: DataFrame) -> DataFrame:
    """Deduplicate to one quote per contract, keeping its first line (calls first). Expects one fetch per chain."""
    # A numeric sort key and numeric values let Spark use hash aggregation and avoid a sort.
    sort_key = when(col("side") == "call", 0).otherwise(1 << 32) + col("seq")
    return (
        lines.filter("contract_symbol IS NOT NULL")
        .groupBy(LISTED_CONTRACT_KEY)
        .agg(
            *(
                min_by(name, sort_key).alias(name)
                for name in ("fetch_id", "bid", "ask", "last_price")
            )
        )
        .withColumns(option_quote(col("bid"), col("ask"), col("last_price")))
    )
