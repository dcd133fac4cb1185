"""Data quality metrics for the market data feeds: defects, coverage, spreads and request load."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from optionbook.functions.market_time import market_date
from optionbook.operators.keyed import bitmap_bit_mask, bitmap_word_index
from optionbook.operators.market_data import LINE_KEY

# 2^14 registers give a standard error of 0.8% in 8 KB per sketch.
_SKETCH_BITS = 14
_QUANTILE_ACCURACY = 2_000
_MAX_TRACKED_TICKERS = 10_000

_LINE_COUNT_CONDITIONS = {
    "line_count": "true",
    "unnamed": "contract_symbol IS NULL",
    "unpriced": "bid IS NULL AND ask IS NULL",
    "one_sided": "(bid IS NULL) != (ask IS NULL)",
    "crossed": "bid > ask",
}


def count_chain_defects(feed: DataFrame) -> DataFrame:
    """Count fetches, lines and lines with each defect, per underlying and market date.

    Lines are tracked in a bitmap indexed by ``seq``, 64 per word. Duplicate deliveries set the
    same bit, so they are deduplicated without shuffling the lines themselves.
    """
    group_keys = ["underlying", "fetch_date"]
    feed = feed.withColumn("fetch_date", market_date(col("fetched_at")))
    counts = [
        bit_count(bit_or(bitmap_bit_mask("seq", cond))).alias(name)
        for name, cond in _LINE_COUNT_CONDITIONS.items()
    ]
    sums = [F.sum(name).alias(name) for name in ("deliveries", *_LINE_COUNT_CONDITIONS)]
    totals = (
        feed.groupBy(*group_keys, "fetch_id", "side", bitmap_word_index("seq"))
        .agg(count("*").alias("deliveries"), *counts)
        .groupBy(group_keys)
        .agg(count_distinct("fetch_id").alias("fetches"), *sums)
    )
    listings = feed.groupBy(group_keys).agg(
        count_distinct("fetch_id", "expiry", "contract_symbol").alias("listings")
    )
    return totals.join(listings, group_keys).selectExpr(
        *group_keys,
        "fetches",
        "line_count",
        "deliveries - line_count AS redelivered",
        "unnamed",
        "line_count - unnamed - listings AS relisted",
        "unpriced",
        "one_sided",
        "crossed",
    )


def estimate_contract_coverage(feed: DataFrame) -> DataFrame:
    """Estimate distinct quoted contracts and underlyings per expiry and day, plus cumulative distinct contracts.

    A single pass builds HyperLogLog sketches per expiry and day; cumulative counts come from their unions.
    """
    cumulative_window = Window.partitionBy("expiry").orderBy("fetch_date")
    return (
        feed.filter("contract_symbol IS NOT NULL AND coalesce(bid, ask) IS NOT NULL")
        .groupBy("expiry", market_date(col("fetched_at")).alias("fetch_date"))
        .agg(
            hll_sketch_agg(xxhash64("contract_symbol"), _SKETCH_BITS).alias(
                "contracts"
            ),
            hll_sketch_agg(xxhash64("underlying"), _SKETCH_BITS).alias("underlyings"),
        )
        .select(
            "expiry",
            "fetch_date",
            hll_sketch_estimate("contracts").alias("contracts"),
            hll_sketch_estimate("underlyings").alias("underlyings"),
            hll_sketch_estimate(
                hll_union_agg("contracts").over(cumulative_window)
            ).alias("contracts_to_date"),
        )
    )


def estimate_spread_quantiles(feed: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 bid-ask spread per underlying, as a fraction of the mid price."""
    return (
        feed.filter("bid > 0 AND ask >= bid")
        .selectExpr(
            *LINE_KEY, "underlying", "(ask - bid) / ((ask + bid) / 2) AS spread"
        )
        .distinct()
        .groupBy("underlying")
        .agg(
            count("*").alias("line_count"),
            percentile_approx("spread", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY).alias(
                "q"
            ),
        )
        .selectExpr(
            "underlying",
            "line_count",
            "q[0] AS spread_p50",
            "q[1] AS spread_p90",
            "q[2] AS spread_p99",
        )
    )


def find_frequent_tickers(quotes: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find tickers with at least ``min_share`` of all requests, using a frequent-items sketch.

    The threshold is 90% of ``min_share`` to avoid false negatives from the sketch's approximation error.
    """
    threshold = 0.9 * min_share
    top_k = math.ceil(1 / threshold)
    return (
        quotes.select("quote_id", "ticker")
        .distinct()
        .selectExpr(
            f"approx_top_k(ticker, {top_k}, {max(_MAX_TRACKED_TICKERS, 50 * top_k)}) AS top",
            "count(*) AS total_requests",
        )
        .selectExpr("inline(top) AS (ticker, requests)", "total_requests")
        .filter(col("requests") >= col("total_requests") * threshold)
    )
