"""Prefetch the market data for a pricing run in resumable batches. Stored batches are never requested again."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import date
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from optionbook.operators import pricing
from optionbook.plans.defaults import BUSINESS_DAY
from optionbook.plans.pricing import PricingPipeline
from optionbook.sources.fetching import BATCH_SIZE, BatchedFetch, Provider, RequestKind
from optionbook.sources.providers import BARS, CHAINS, QUOTES, replay_stored_responses
from optionbook.sources.storage import JobRun, checkpoint_df, run_concurrently
from optionbook.sources.tables import DataDir


class _ReportSpec(NamedTuple):
    """SQL expressions for a request's report row: its key and the aggregates over its response rows."""

    request_key: str
    answer_rows: str
    is_ok: str = "answer_rows > 0"
    payload: str = "max(string(NULL))"
    fetch_id: str = "max(bigint(NULL))"


_REPORT_SPECS = {
    QUOTES: _ReportSpec(
        "ticker", "count_if(error_text IS NULL)", payload="max(payload)"
    ),
    CHAINS: _ReportSpec(
        "concat_ws(' ', underlying, expiry)",
        "count(DISTINCT side, seq) FILTER (WHERE side IN ('call', 'put'))",
        is_ok="fetch_id IS NOT NULL",
        fetch_id="max(fetch_id)",
    ),
    BARS: _ReportSpec("ticker", "count(DISTINCT bar_id)"),
}

# Takes the BatchedFetch factory and provider for one request kind, and returns (is_complete, progress).
_FetchStrategy = Callable[
    [Callable[[], BatchedFetch], Provider], tuple[bool, DataFrame]
]


def _build_report(
    kind: RequestKind, responses: DataFrame, progress: DataFrame
) -> DataFrame:
    spec = _REPORT_SPECS[kind]
    agg_columns = ("payload", "fetch_id", "answer_rows")
    summaries = responses.groupBy(*kind.keys).agg(
        *(expr(getattr(spec, name)).alias(name) for name in agg_columns)
    )
    return progress.join(summaries, list(kind.keys), "left").selectExpr(
        f"'{kind.name}' AS request_kind",
        f"{spec.request_key} AS request_key",
        f"CASE WHEN NOT is_stored THEN 'pending' WHEN {spec.is_ok} THEN 'ok' ELSE 'failed' END AS status",
        "payload",
        "fetch_id",
        "coalesce(answer_rows, 0) AS answer_rows",
        *(
            name
            for name in ("stored_before_stop", "times_requested")
            if name in progress.columns
        ),
    )


def _run_fetches(
    pipeline: PricingPipeline, batch_size: int, strategy: _FetchStrategy
) -> DataFrame:
    """Fetch chains and quotes concurrently using ``strategy``. Bars are fetched once the failed quotes are known."""
    spark, run = pipeline.spark, pipeline.run

    def fetch(
        kind: RequestKind, build_requests: Callable[[], DataFrame]
    ) -> tuple[bool, DataFrame]:
        open_fetch = partial(
            BatchedFetch, spark, run.path(kind.name), kind, build_requests, batch_size
        )
        is_complete, progress = strategy(open_fetch, pipeline.provider(kind))
        return is_complete, _build_report(kind, open_fetch().answers, progress)

    def fetch_share_data() -> Iterator[DataFrame]:
        is_complete, quote_report = fetch(
            QUOTES, lambda: pricing.build_ticker_requests(pipeline.rows_in_scope)
        )
        yield quote_report
        if is_complete:
            pipeline.quote_provider = replay_stored_responses(spark, run.uri, QUOTES)
            yield fetch(BARS, lambda: pipeline.bar_requests)[1]

    fetch_chains = partial(
        fetch, CHAINS, lambda: pricing.build_chain_requests(pipeline.legs)
    )
    share_reports, (_, chain_report) = run_concurrently(
        spark, lambda: list(fetch_share_data()), fetch_chains
    )
    return reduce(DataFrame.union, share_reports, chain_report)


def market_data_fetch(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    business_day: date = BUSINESS_DAY,
    batch_size: int = BATCH_SIZE,
    max_batches: int | None = None,
    quote_provider: Provider | None = None,
    chain_provider: Provider | None = None,
    bar_provider: Provider | None = None,
) -> DataFrame:
    """Fetch every quote, chain and fallback bar that a pricing run needs, and return the status of each request.

    Responses are stored in ``out_dir``, which a pricing run takes as its ``answers_dir``. A rerun requests only
    what is not stored yet. ``max_batches`` caps the batches per request kind in one call, e.g. to meet a vendor
    quota; the remaining requests stay ``pending``. A ``failed`` request counts as stored and is not retried on rerun.
    """
    run = JobRun(
        spark,
        out_dir,
        "market_data_fetch",
        data_dir=data_dir,
        business_day=business_day,
    )
    pipeline = PricingPipeline(
        spark,
        data_dir,
        business_day,
        run,
        "all",
        None,
        quote_provider,
        chain_provider,
        bar_provider,
    )

    def fetch_single_pass(
        open_fetch: Callable[[], BatchedFetch], provider: Provider
    ) -> tuple[bool, DataFrame]:
        fetch = open_fetch()
        return fetch.ask(provider, max_batches), fetch.progress

    return _run_fetches(pipeline, batch_size, fetch_single_pass)


def market_data_fetch_resume(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    business_day: date = BUSINESS_DAY,
    batch_size: int = BATCH_SIZE,
    quote_provider: Provider | None = None,
    chain_provider: Provider | None = None,
    bar_provider: Provider | None = None,
) -> DataFrame:
    """Run ``market_data_fetch`` as a recovery test: stop each request kind halfway and resume from stored state only.

    The report adds ``stored_before_stop``, which flags the responses stored before the interruption.
    """
    run = JobRun(
        spark,
        out_dir,
        "market_data_fetch",
        data_dir=data_dir,
        business_day=business_day,
    )
    pipeline = PricingPipeline(
        spark,
        data_dir,
        business_day,
        run,
        "all",
        None,
        quote_provider,
        chain_provider,
        bar_provider,
    )

    def fetch_with_restart(
        open_fetch: Callable[[], BatchedFetch], provider: Provider
    ) -> tuple[bool, DataFrame]:
        stopped = open_fetch()
        stopped.ask(provider, stopped.requests.select("batch").distinct().count() // 2)
        progress_at_stop = checkpoint_df(
            stopped.progress.selectExpr("request_no", "is_stored AS stored_before_stop")
        )
        resumed = open_fetch()
        return resumed.ask(provider), resumed.progress.join(
            progress_at_stop, "request_no"
        )

    return _run_fetches(pipeline, batch_size, fetch_with_restart)
