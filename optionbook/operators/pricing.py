"""Position pricing: provider requests, one outcome per priced cell, and run summaries.

An outcome has the cell's ``row_id``, ``portfolio_id``, ``row_pos`` and ``section_key``, its raw
``symbol``, the ``lookup_symbol`` that was priced (the ticker, or the trimmed contract), a ``price``
and ``success``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_set,
    count,
    count_distinct,
    expr,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from optionbook.functions.symbols import ticker_of
from optionbook.functions.trade_text import SHARES_PER_CONTRACT
from optionbook.functions.values import to_number, trimmed
from optionbook.operators.keyed import (
    earliest,
    look_up,
    with_sheet_row_number,
    find_oversized_groups,
    with_running_aggregate,
    sheet_block,
    split_groups,
)
from optionbook.operators.market_data import (
    CHAIN_KEY,
    LINE_KEY,
    LISTED_CONTRACT_KEY,
    extract_option_quotes,
)
from optionbook.operators.positions import explode_sections
from optionbook.sections import EQUITY, OPTION_SECTIONS, SECTIONS, SHORT_CALLS
from optionbook.sources.storage import checkpoint_df

OUTCOME_COLUMNS = [
    "row_id",
    "portfolio_id",
    "row_pos",
    "section_key",
    "symbol",
    "lookup_symbol",
    "price",
    "success",
]
SECTION_KEY = ["portfolio_id", "section_key"]
PRICED_SYMBOL_KEY = [*SECTION_KEY, "lookup_symbol"]
MAX_PORTFOLIO_ROWS = 500_000


def with_tickers(positions: DataFrame) -> DataFrame:
    return positions.withColumn("ticker", ticker_of(col("symbol")))


def build_ticker_requests(positions: DataFrame) -> DataFrame:
    """Build one request per distinct ticker, with counts of the rows and portfolios that reference it."""
    return (
        with_tickers(positions.filter("symbol IS NOT NULL"))
        .groupBy("ticker")
        .agg(
            count("*").alias("position_rows"),
            count_distinct("portfolio_id").alias("portfolios"),
        )
    )


def build_chain_requests(legs: DataFrame) -> DataFrame:
    """Build one request per option chain from the valid legs, listing the required ``contracts``."""
    contracts = sort_array(collect_set("canonical_symbol")).alias("contracts")
    return legs.filter("is_valid").groupBy(CHAIN_KEY).agg(contracts)


def find_unquoted_batches(
    positions: DataFrame, quotes: DataFrame, batch_keys: Sequence[str]
) -> DataFrame:
    """Find the batches, such as portfolios, in which no position's ticker has a quote."""
    joined = look_up(with_tickers(positions), quotes, ["ticker"])
    return (
        joined.groupBy(*batch_keys)
        .agg(expr("count(quote) = 0 AS from_bars"))
        .filter("from_bars")
    )


def share_outcomes(
    positions: DataFrame,
    quotes: DataFrame,
    unquoted_batches: DataFrame,
    closes: DataFrame,
) -> DataFrame:
    """Add the share pricing outcome columns and ``price_source`` to each position.

    A batch is priced from quotes if any of its rows has one, and otherwise entirely from the day's
    closing prices, so that the two sources are never mixed within a batch.
    """
    batch_keys = [name for name in unquoted_batches.columns if name != "from_bars"]
    priced = look_up(
        look_up(with_tickers(positions), quotes, ["ticker"]), closes, ["ticker"]
    )
    return look_up(priced, unquoted_batches, batch_keys).selectExpr(
        *positions.columns,
        f"'{EQUITY.key}' AS section_key",
        "ticker AS lookup_symbol",
        "IF(from_bars, close_price, quote) AS price",
        "IF(from_bars, close_price, quote) IS NOT NULL AS success",
        "IF(from_bars, 'bars', 'quote') AS price_source",
    )


def with_quotes(legs: DataFrame, quotes: DataFrame) -> DataFrame:
    """Left join parsed contracts to their quotes. Quote columns are null for unlisted contracts."""
    return look_up(
        legs.withColumn("contract_symbol", col("canonical_symbol")),
        quotes,
        LISTED_CONTRACT_KEY,
    )


def option_outcomes(legs: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return one outcome per valid option leg, priced at the ask for shorts and the bid for longs."""
    uses_ask = col("section_key").isin(
        [section.key for section in OPTION_SECTIONS if section.quote_side == "ask"]
    )
    price = when(uses_ask, col("ask")).otherwise(col("bid")).cast("double")
    symbol = col("raw_symbol")
    return (
        with_quotes(legs.filter("is_valid"), quotes)
        .withColumns(
            {
                "symbol": symbol,
                "lookup_symbol": trimmed(symbol),
                "price": price,
                "success": price.isNotNull(),
            }
        )
        .select(OUTCOME_COLUMNS)
    )


def section_number() -> Column:
    """Return the 1-based index of ``section_key`` in ``SECTIONS``."""
    return array_position(
        lit([section.key for section in SECTIONS]), col("section_key")
    )


def number_outcomes(
    outcomes: DataFrame, portfolio_rows: int = MAX_PORTFOLIO_ROWS
) -> DataFrame:
    """Add ``outcome_no``, each outcome's row number within its portfolio.

    Outcomes are ordered by section, then by symbol in order of first appearance, then by sheet row.
    A portfolio is sorted in a single partition only if it has at most ``portfolio_rows`` outcomes.
    """
    oversized_portfolios = find_oversized_groups(
        outcomes, ["portfolio_id"], portfolio_rows
    )
    if oversized_portfolios is None:
        return _number_by_sorting(outcomes)
    regular_outcomes, skewed_outcomes = split_groups(
        outcomes, oversized_portfolios, ["portfolio_id"]
    )
    return _number_by_sorting(regular_outcomes).unionByName(
        _number_by_offsets(checkpoint_df(skewed_outcomes))
    )


def _number_by_sorting(outcomes: DataFrame) -> DataFrame:
    sort_keys = [section_number(), "symbol_pos", "lookup_symbol", "row_pos", "row_id"]
    window = Window.partitionBy("portfolio_id").orderBy(*sort_keys)
    return (
        outcomes.repartition("portfolio_id")
        .withColumn(
            "symbol_pos", F.min("row_pos").over(Window.partitionBy(PRICED_SYMBOL_KEY))
        )
        .select(
            *outcomes.columns,
            row_number().over(window).cast("bigint").alias("outcome_no"),
        )
    )


def _number_by_offsets(outcomes: DataFrame) -> DataFrame:
    """Number rows within each symbol, then offset them by the row count of all preceding symbols."""
    symbol_stats = outcomes.groupBy(PRICED_SYMBOL_KEY).agg(
        F.min("row_pos").alias("symbol_pos"), count("*").alias("symbol_rows")
    )
    offsets = with_running_aggregate(
        symbol_stats.withColumn("section_no", section_number()),
        "rows_so_far",
        F.sum,
        col("symbol_rows"),
        keys=["portfolio_id"],
        order=["section_no", "symbol_pos", "lookup_symbol"],
        blocks=[struct("section_no", sheet_block("symbol_pos").alias("rows"))],
    )
    numbered = with_sheet_row_number(outcomes, "row_no", PRICED_SYMBOL_KEY, "row_id")
    return look_up(
        numbered, offsets, PRICED_SYMBOL_KEY, "inner", null_keys_match=True
    ).selectExpr(*outcomes.columns, "rows_so_far - symbol_rows + row_no AS outcome_no")


def build_portfolio_sections(portfolios: DataFrame) -> DataFrame:
    """Return five rows per portfolio, one for each section, with the section's sheet headers."""
    headers = explode_sections(
        SECTIONS,
        lambda s: f"'{s.symbol_header}' AS symbol_column, '{s.target_header}' AS target_column",
    )
    return portfolios.select("portfolio_id", headers)


def summarise_symbols(outcomes: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Count distinct priced symbols and list the failed ones per portfolio and section, including empty sections."""
    section_stats = (
        outcomes.filter("lookup_symbol IS NOT NULL")
        .groupBy(*PRICED_SYMBOL_KEY, "success")
        .agg(F.min("row_pos").alias("symbol_pos"))
        .groupBy(SECTION_KEY)
        .agg(
            expr("count(*) AS total"),
            expr("count_if(success) AS updated"),
            expr(
                "sort_array(collect_list(struct(symbol_pos, lookup_symbol)) FILTER (WHERE NOT success)) AS failed"
            ),
        )
    )
    return (
        build_portfolio_sections(portfolios)
        .join(section_stats, SECTION_KEY, "left")
        .selectExpr(
            *SECTION_KEY,
            "coalesce(total, 0) AS total_symbols",
            "coalesce(updated, 0) AS updated_symbols",
            "coalesce(failed.lookup_symbol, array()) AS failed_symbols",
            "coalesce(updated / total, 0) AS success_rate",
        )
    )


def summarise_rows(outcomes: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Return the sheet headers and row-level outcome counts per portfolio and section, as reported in exports."""
    section_stats = (
        outcomes.groupBy(PRICED_SYMBOL_KEY)
        .agg(
            expr("min(row_pos) AS symbol_pos"),
            expr("count(*) AS total"),
            expr("count_if(success) AS succeeded"),
            expr(
                "collect_list(struct(row_pos, coalesce(symbol, '') AS symbol)) FILTER (WHERE NOT success) AS rows"
            ),
        )
        .groupBy(SECTION_KEY)
        .agg(
            expr("sum(total) AS total"),
            expr("sum(succeeded) AS succeeded"),
            expr(
                "sort_array(collect_list(struct(symbol_pos, sort_array(rows).symbol AS symbols))"
                " FILTER (WHERE succeeded < total)) AS failures"
            ),
        )
    )
    return (
        build_portfolio_sections(portfolios)
        .join(section_stats, SECTION_KEY, "left")
        .selectExpr(
            *SECTION_KEY,
            "symbol_column",
            "target_column",
            "coalesce(total, 0) AS total",
            "coalesce(succeeded, 0) AS succeeded",
            "coalesce(total - succeeded, 0) AS failed",
            "coalesce(flatten(failures.symbols), array()) AS failed_symbols",
        )
    )


def get_first_priced_cells(outcomes: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Return the first priced cell per portfolio and section, which is read back to verify a bulk write."""
    priced = outcomes.filter("success").select(
        *SECTION_KEY, "row_id", "row_pos", "price"
    )
    return (
        earliest(priced, SECTION_KEY, ["row_pos", "row_id"])
        .join(portfolios, "portfolio_id")
        .selectExpr(
            *SECTION_KEY,
            "row_id",
            "first_row + row_pos AS sheet_row",
            "price AS expected",
        )
    )


def price_with_ticker_fallback(
    outcomes: DataFrame, quotes: DataFrame, closes: DataFrame
) -> DataFrame:
    """Price each ticker at its quote, falling back to its close, and count the failed share outcomes this recovers."""
    return (
        outcomes.filter("lookup_symbol IS NOT NULL")
        .groupBy(col("lookup_symbol").alias("ticker"))
        .agg(
            count("*").alias("position_rows"),
            expr("count_if(NOT success) AS failed_rows"),
        )
        .join(quotes, "ticker", "left")
        .join(closes, "ticker", "left")
        .selectExpr(
            "ticker",
            "coalesce(quote, close_price) AS price",
            "CASE WHEN quote IS NOT NULL THEN 'quote' WHEN close_price IS NOT NULL THEN 'bars' ELSE 'none' END"
            " AS price_source",
            "position_rows",
            "IF(coalesce(quote, close_price) IS NULL, 0, failed_rows) AS rescued_rows",
        )
    )


def build_chain_fetch_report(legs: DataFrame, responses: DataFrame) -> DataFrame:
    """Report each requested chain's fetch status, its line counts and the number of held contracts it lists."""
    holdings = legs.filter("is_valid").selectExpr(
        *CHAIN_KEY, "canonical_symbol AS contract_symbol", "true AS is_held"
    )
    return (
        responses.select(*LISTED_CONTRACT_KEY, *LINE_KEY)
        .distinct()
        .unionByName(holdings, allowMissingColumns=True)
        .groupBy(LISTED_CONTRACT_KEY)
        .agg(
            expr("max(fetch_id) AS fetch_id"),
            expr("bool_or(is_held) AS is_held"),
            expr("count_if(side = 'call') AS call_lines"),
            expr("count_if(side = 'put') AS put_lines"),
        )
        .groupBy(CHAIN_KEY)
        .agg(
            expr(
                "sort_array(collect_list(contract_symbol) FILTER (WHERE is_held)) AS contracts"
            ),
            expr("IF(count(fetch_id) > 0, 'ok', 'failed') AS status"),
            expr("max(fetch_id) AS fetch_id"),
            expr("sum(call_lines) AS call_lines"),
            expr("sum(put_lines) AS put_lines"),
            expr("count_if(is_held AND fetch_id IS NOT NULL) AS contracts_listed"),
        )
    )


def quote_requested_contracts(
    legs: DataFrame, responses: DataFrame, quoted_at: datetime
) -> DataFrame:
    """Return a full quote for each distinct raw contract symbol, or a ``status`` explaining why there is none."""
    requested = legs.select(
        "raw_symbol", "is_valid", *CHAIN_KEY, "canonical_symbol"
    ).distinct()
    chain_status = responses.groupBy(CHAIN_KEY).agg(
        expr("count(fetch_id) > 0 AS has_chain")
    )
    status = """CASE WHEN NOT is_valid THEN 'unparseable' WHEN has_chain IS NOT TRUE THEN 'no_chain'
        WHEN has_quote IS NULL THEN 'not_listed' WHEN has_quote THEN 'ok' ELSE 'no_prices' END"""
    return (
        look_up(
            with_quotes(requested, extract_option_quotes(responses)),
            chain_status,
            CHAIN_KEY,
        )
        .selectExpr(
            "raw_symbol AS requested",
            f"{status} AS status",
            *(f"double({price}) AS {price}" for price in ("bid", "ask", "last_price")),
            *(f"IF(has_quote, 0, NULL) AS {size}" for size in ("bid_size", "ask_size")),
        )
        .withColumn("quoted_at", when(col("status") == "ok", lit(quoted_at)))
    )


def value_portfolios(
    snapshot: DataFrame, shares: DataFrame, options: DataFrame, portfolios: DataFrame
) -> DataFrame:
    """Value each portfolio's shares and short calls at their outcome prices, and count those left unvalued."""
    holdings = snapshot.select(
        "row_id",
        "portfolio_id",
        "sc_qty",
        to_number(trimmed(col("position_size"))).alias("size"),
    )
    shares = holdings.join(shares.select("row_id", "price"), "row_id").selectExpr(
        "portfolio_id", "true AS is_share", "size * price AS worth"
    )
    calls = (
        holdings.filter("sc_qty > 0")
        .join(
            options.filter(col("section_key") == SHORT_CALLS.key).select(
                "row_id", "price"
            ),
            "row_id",
            "left",
        )
        .selectExpr("portfolio_id", "false", f"{SHARES_PER_CONTRACT}L * sc_qty * price")
    )
    totals = (
        shares.union(calls)
        .groupBy("portfolio_id")
        .agg(
            expr("sum(worth) FILTER (WHERE is_share) AS share_value"),
            expr("count_if(is_share AND worth IS NULL) AS unvalued_positions"),
            expr("sum(worth) FILTER (WHERE NOT is_share) AS call_cost"),
            expr("count_if(NOT is_share AND worth IS NULL) AS unvalued_calls"),
        )
    )
    return (
        portfolios.select("portfolio_id").join(totals, "portfolio_id", "left").fillna(0)
    )
