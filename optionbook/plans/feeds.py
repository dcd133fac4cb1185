"""Price queries and data quality reports for the market data feeds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from optionbook.operators import feed_quality, market_data
from optionbook.plans.defaults import BUSINESS_DAY
from optionbook.sources.tables import DataDir, read_table


def equity_best_price(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Select the best available price from each ticker's latest raw quote, with no fallback to older quotes."""
    quotes = market_data.get_latest_quotes(read_table(spark, data_dir, "equity_quotes"))
    return market_data.with_best_price(quotes).select(
        "ticker", "quote_id", "price", "price_field"
    )


def last_close(
    spark: SparkSession, data_dir: DataDir, business_day: date = BUSINESS_DAY
) -> DataFrame:
    """Return each ticker's last traded close on the business day, or null if it did not trade."""
    bars = read_table(spark, data_dir, "minute_bars")
    return (
        bars.select("ticker")
        .distinct()
        .join(market_data.get_closing_prices(bars, business_day), "ticker", "left")
    )


def current_option_quotes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build market-wide option quotes, in cents, from each chain's latest fetch."""
    chain_lines = market_data.get_latest_fetch_lines(
        read_table(spark, data_dir, "option_chain")
    )
    return market_data.extract_option_quotes(chain_lines).select(
        *market_data.LISTED_CONTRACT_KEY,
        "fetch_id",
        "has_quote",
        "one_sided",
        "bid",
        "ask",
        "last_price",
    )


def chain_quality_report(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count option feed defects per underlying and day, to help diagnose pricing failures and zero prices."""
    return feed_quality.count_chain_defects(read_table(spark, data_dir, "option_chain"))


def approx_contract_counts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate distinct counts of quoted contracts and underlyings per expiry and day, to track feed coverage."""
    return feed_quality.estimate_contract_coverage(
        read_table(spark, data_dir, "option_chain")
    )


def approx_spread_quantiles(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate spread quantiles per underlying, showing the cost of valuing shorts at the ask and longs at the bid."""
    return feed_quality.estimate_spread_quantiles(
        read_table(spark, data_dir, "option_chain")
    )


def approx_most_requested_tickers(
    spark: SparkSession, data_dir: DataDir, min_share: float = 0.01
) -> DataFrame:
    """Find the most frequent tickers in quote requests, as candidates for a shared cache."""
    return feed_quality.find_frequent_tickers(
        read_table(spark, data_dir, "equity_quotes"), min_share
    )
