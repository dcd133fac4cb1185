"""Pricing jobs: read positions, fetch market data from providers, and produce one outcome per priced cell."""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import cached_property
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, lit

from optionbook.functions.market_time import MARKET_ZONE
from optionbook.operators import market_data, pricing
from optionbook.operators.keyed import look_up, broadcast_if_small
from optionbook.operators.positions import extract_option_legs, where_in_scope
from optionbook.plans.defaults import BUSINESS_DAY, RUN_TIME
from optionbook.sections import SHORT_CALLS, get_option_sections
from optionbook.sources.fetching import LiveProvider, Provider, RequestKind
from optionbook.sources.providers import (
    BAR_RESPONSE_SCHEMA,
    BARS,
    CHAINS,
    QUOTES,
    replay_bars,
    replay_chains,
    replay_quotes,
    replay_stored_responses,
)
from optionbook.sources.storage import JobRun, run_concurrently
from optionbook.sources.tables import DataDir, read_table


@dataclass
class PricingPipeline:
    """The lazily built stages of one pricing run.

    With a ``run``, requests go to the providers. By default these replay the recorded feeds or, if ``answers_dir``
    is set, the responses that ``market_data_fetch`` stored there. Responses are persisted so that nothing is
    requested twice, even after a restart. Reports have no run and read the latest feed records directly.
    To price other shares, pass any DataFrame with a ``symbol`` column as ``rows_in_scope``; rows with the same
    values in the ``batch`` columns fall back to minute bars together.
    """

    spark: SparkSession
    data_dir: DataDir
    business_day: date = BUSINESS_DAY
    run: JobRun | None = None
    scope: str = "all"
    leg_types: Sequence[str] | None = None
    quote_provider: Provider | None = None
    chain_provider: Provider | None = None
    bar_provider: Provider | None = None
    rows_in_scope: DataFrame | None = None
    batch: Sequence[str] = ("portfolio_id",)
    answers_dir: str | None = None

    def __post_init__(self) -> None:
        if self.run is None and (
            self.quote_provider or self.chain_provider or self.bar_provider
        ):
            raise ValueError("Providers need a run in which to store their answers")
        if self.rows_in_scope is None:
            selections = self.portfolios if self.scope == "selected" else None
            rows = where_in_scope(self.snapshot, self.scope, selections)
            self.rows_in_scope = rows.select(
                "row_id", "portfolio_id", "row_pos", "symbol"
            )

    def _table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def provider(self, kind: RequestKind) -> Provider:
        if override := {
            QUOTES: self.quote_provider,
            CHAINS: self.chain_provider,
            BARS: self.bar_provider,
        }[kind]:
            return override
        if self.answers_dir:
            return replay_stored_responses(self.spark, self.answers_dir, kind)
        return {
            QUOTES: lambda requests: replay_quotes(self._table("equity_quotes"))(
                requests
            ),
            CHAINS: lambda requests: replay_chains(self._table("option_chain"))(
                requests
            ),
            BARS: lambda requests: replay_bars(
                self._table("minute_bars"), self.business_day
            )(requests),
        }[kind]

    def _ask(self, kind: RequestKind, requests: DataFrame) -> DataFrame:
        provider = self.provider(kind)
        if isinstance(provider, LiveProvider):
            return provider(requests, self.run.path(kind.name))
        return provider(requests)

    @cached_property
    def snapshot(self) -> DataFrame:
        return self._table("snapshot_rows")

    @cached_property
    def portfolios(self) -> DataFrame:
        return self._table("portfolios")

    @cached_property
    def legs(self) -> DataFrame:
        return extract_option_legs(self.snapshot, get_option_sections(self.leg_types))

    @cached_property
    def quote_answers(self) -> DataFrame:
        if self.run is None:
            latest_quotes = market_data.get_latest_quotes(self._table("equity_quotes"))
            return latest_quotes.withColumnRenamed("fetch_error", "error_text")
        return self.run.table(
            "quote_answers",
            lambda: self._ask(
                QUOTES, pricing.build_ticker_requests(self.rows_in_scope)
            ),
        )

    @cached_property
    def chain_answers(self) -> DataFrame:
        if self.run is None:
            return market_data.get_latest_fetch_lines(self._table("option_chain"))
        return self.run.table(
            "chain_answers",
            lambda: self._ask(CHAINS, pricing.build_chain_requests(self.legs)),
        )

    @cached_property
    def quotes(self) -> DataFrame:
        return broadcast_if_small(market_data.extract_quote_prices(self.quote_answers))

    @cached_property
    def unquoted(self) -> DataFrame:
        return broadcast_if_small(
            pricing.find_unquoted_batches(self.rows_in_scope, self.quotes, self.batch)
        )

    @cached_property
    def bar_requests(self) -> DataFrame:
        """One request per ticker in the batches that fall back to minute bars."""
        fallback_rows = look_up(
            self.rows_in_scope, self.unquoted, self.batch, "left_semi"
        )
        return pricing.build_ticker_requests(fallback_rows).withColumn(
            "day", lit(self.business_day)
        )

    @cached_property
    def bar_answers(self) -> DataFrame:
        def fetch() -> DataFrame:
            if self.unquoted.isEmpty():
                return self.spark.range(0).select(
                    *(
                        lit(None).cast(dtype).alias(name)
                        for name, dtype in BAR_RESPONSE_SCHEMA.items()
                    )
                )
            return self._ask(BARS, self.bar_requests)

        return fetch() if self.run is None else self.run.table("bar_answers", fetch)

    @cached_property
    def share_outcomes(self) -> DataFrame:
        closing_prices = broadcast_if_small(
            market_data.get_closing_prices(self.bar_answers, self.business_day)
        )
        return pricing.share_outcomes(
            self.rows_in_scope, self.quotes, self.unquoted, closing_prices
        )

    @cached_property
    def option_outcomes(self) -> DataFrame:
        return pricing.option_outcomes(
            self.legs, market_data.extract_option_quotes(self.chain_answers)
        )

    @cached_property
    def outcomes(self) -> DataFrame:
        shares, options = run_concurrently(
            self.spark, lambda: self.share_outcomes, lambda: self.option_outcomes
        )
        return shares.select(pricing.OUTCOME_COLUMNS).union(options)


def record_timings(run: JobRun) -> None:
    """Record the longest fetch time and the total run time. Responses stored before a restart count as zero."""
    fetch_times = [
        run.step_seconds.get(step, 0.0)
        for step in ("quote_answers", "bar_answers", "chain_answers")
    ]
    run.note(
        "timings",
        lambda: {
            "fetch_seconds": max(fetch_times),
            "total_seconds": time.monotonic() - run.started,
        },
    )


def _build_share_report(outcomes: DataFrame) -> DataFrame:
    return outcomes.selectExpr(
        "row_id",
        "portfolio_id",
        "symbol",
        "lookup_symbol AS ticker",
        "price_source",
        "price",
        "success",
    )


def equity_quote_fetch(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    quote_provider: Provider | None = None,
) -> DataFrame:
    """Fetch one quote for each held ticker. Failures are isolated per ticker. Writes ``quote_answers``."""
    run = JobRun(spark, out_dir, "equity_quote_fetch", data_dir=data_dir)
    pipeline = PricingPipeline(spark, data_dir, run=run, quote_provider=quote_provider)
    return pricing.build_ticker_requests(pipeline.rows_in_scope).join(
        pipeline.quote_answers, "ticker", "left"
    )


def option_chain_fetch(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    chain_provider: Provider | None = None,
) -> DataFrame:
    """Fetch each option chain with a held contract once, and return a fetch report. Writes ``chain_answers``."""
    run = JobRun(spark, out_dir, "option_chain_fetch", data_dir=data_dir)
    pipeline = PricingPipeline(spark, data_dir, run=run, chain_provider=chain_provider)
    return pricing.build_chain_fetch_report(pipeline.legs, pipeline.chain_answers)


def fallback_bar_fetch(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    business_day: date = BUSINESS_DAY,
    quote_provider: Provider | None = None,
    bar_provider: Provider | None = None,
) -> DataFrame:
    """Fetch minute bars once per ticker, only for portfolios whose quotes all failed, and return each ticker's status.

    The status is ``ok``, ``no_close`` (bars but no closing price) or ``failed``. Failures are isolated per ticker.
    Writes ``quote_answers`` and ``bar_answers``.
    """
    run = JobRun(
        spark,
        out_dir,
        "fallback_bar_fetch",
        data_dir=data_dir,
        business_day=business_day,
    )
    pipeline = PricingPipeline(
        spark,
        data_dir,
        business_day,
        run,
        quote_provider=quote_provider,
        bar_provider=bar_provider,
    )
    bar_counts = pipeline.bar_answers.groupBy("ticker").agg(
        count_distinct("bar_id").alias("bars")
    )
    status = "CASE WHEN bars = 0 THEN 'failed' WHEN close_price IS NULL THEN 'no_close' ELSE 'ok' END AS status"
    return (
        pipeline.bar_requests.join(bar_counts, "ticker", "left")
        .join(
            market_data.get_closing_prices(pipeline.bar_answers, business_day),
            "ticker",
            "left",
        )
        .fillna(0, "bars")
        .selectExpr(
            "ticker",
            "position_rows",
            "portfolios",
            status,
            "bars",
            "close_price",
            "bar_time",
        )
    )


def equity_price_run(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    scope: str = "all",
    business_day: date = BUSINESS_DAY,
    quote_provider: Provider | None = None,
    bar_provider: Provider | None = None,
    answers_dir: str | None = None,
) -> DataFrame:
    """Price the shares in a scope: ``all`` active rows, the ``selected`` rows or the ``visible`` rows.

    A portfolio falls back to minute bars only if all its quotes fail, and bars are requested only for its
    tickers. Writes ``quote_answers``, ``bar_answers`` and ``outcomes``.
    """
    run = JobRun(
        spark,
        out_dir,
        "equity_price_run",
        data_dir=data_dir,
        scope=scope,
        business_day=business_day,
    )
    sources = {
        "quote_provider": quote_provider,
        "bar_provider": bar_provider,
        "answers_dir": answers_dir,
    }
    pipeline = PricingPipeline(spark, data_dir, business_day, run, scope, **sources)
    return run.table("outcomes", lambda: _build_share_report(pipeline.share_outcomes))


def equity_price_run_selected(
    spark: SparkSession, data_dir: DataDir, business_day: date = BUSINESS_DAY
) -> DataFrame:
    """Price only the rows that each owner has selected, using the recorded feeds. Writes no output."""
    return _build_share_report(
        PricingPipeline(spark, data_dir, business_day, scope="selected").share_outcomes
    )


def equity_price_run_visible(
    spark: SparkSession, data_dir: DataDir, business_day: date = BUSINESS_DAY
) -> DataFrame:
    """Price only the rows that are not hidden or filtered out, using the recorded feeds. Writes no output."""
    return _build_share_report(
        PricingPipeline(spark, data_dir, business_day, scope="visible").share_outcomes
    )


def equity_price_ticker_fallback(
    spark: SparkSession, data_dir: DataDir, business_day: date = BUSINESS_DAY
) -> DataFrame:
    """Price held tickers with a per-ticker fallback, and count the additional rows that it would price."""
    pipeline = PricingPipeline(spark, data_dir, business_day)
    unpriced = pricing.build_ticker_requests(pipeline.rows_in_scope).join(
        pipeline.quotes, "ticker", "left_anti"
    )
    bars = replay_bars(read_table(spark, data_dir, "minute_bars"), business_day)(
        unpriced
    )
    closing_prices = market_data.get_closing_prices(bars, business_day)
    return pricing.price_with_ticker_fallback(
        pipeline.share_outcomes, pipeline.quotes, closing_prices
    )


def option_price_run(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    leg_types: Sequence[str] | None = None,
    chain_provider: Provider | None = None,
    answers_dir: str | None = None,
) -> DataFrame:
    """Price option legs, optionally filtered by ``leg_types``: shorts at the ask and longs at the bid.

    Writes ``chain_answers``, ``outcomes``, and ``rejected_symbols`` for cells that do not parse.
    """
    run = JobRun(
        spark, out_dir, "option_price_run", data_dir=data_dir, leg_types=leg_types
    )
    sources = {"chain_provider": chain_provider, "answers_dir": answers_dir}
    pipeline = PricingPipeline(spark, data_dir, run=run, leg_types=leg_types, **sources)
    cell_key = ["row_id", "section_key", "portfolio_id"]

    def build_numbered_outcomes() -> DataFrame:
        numbered = pricing.number_outcomes(pipeline.option_outcomes)
        return numbered.selectExpr(
            *cell_key, "outcome_no", "symbol AS raw_symbol", "price", "success"
        )

    rejected = pipeline.legs.filter("NOT is_valid").select(*cell_key, "raw_symbol")
    return run.tables(
        {"outcomes": build_numbered_outcomes, "rejected_symbols": rejected}
    )[0]


def option_quote_lookup(
    spark: SparkSession, data_dir: DataDir, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return a full quote, or a failure reason, for every raw contract symbol entered in any portfolio."""
    pipeline = PricingPipeline(spark, data_dir)
    quoted_at = run_time.replace(tzinfo=ZoneInfo(MARKET_ZONE))
    return pricing.quote_requested_contracts(
        pipeline.legs, pipeline.chain_answers, quoted_at
    )


def pricing_run_summary(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    business_day: date = BUSINESS_DAY,
) -> DataFrame:
    """Summarise a pricing run per portfolio and section, over distinct symbols.

    Writes the provider responses, ``summary`` and ``timings.json``.
    """
    run = JobRun(
        spark,
        out_dir,
        "pricing_run_summary",
        data_dir=data_dir,
        business_day=business_day,
    )
    pipeline = PricingPipeline(spark, data_dir, business_day, run)
    summary = run.table(
        "summary",
        lambda: pricing.summarise_symbols(pipeline.outcomes, pipeline.portfolios),
    )
    record_timings(run)
    return summary


def verification_sample(
    spark: SparkSession, data_dir: DataDir, business_day: date = BUSINESS_DAY
) -> DataFrame:
    """Select one cell per portfolio and price column for read-back verification after a bulk write."""
    pipeline = PricingPipeline(spark, data_dir, business_day)
    return pricing.get_first_priced_cells(pipeline.outcomes, pipeline.portfolios)


def portfolio_valuation(
    spark: SparkSession, data_dir: DataDir, business_day: date = BUSINESS_DAY
) -> DataFrame:
    """Compute each portfolio's share value and short call buyback cost at the latest prices."""
    pipeline = PricingPipeline(
        spark, data_dir, business_day, leg_types=[SHORT_CALLS.key]
    )
    shares, calls = run_concurrently(
        spark, lambda: pipeline.share_outcomes, lambda: pipeline.option_outcomes
    )
    return pricing.value_portfolios(
        pipeline.snapshot, shares, calls, pipeline.portfolios
    )
