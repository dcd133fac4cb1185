"""Market data providers: functions that map a DataFrame of distinct requests to a DataFrame of responses.

``replay_*`` providers join requests to a recorded feed. ``live_*`` providers wrap a Python function that makes
a single request, such as a vendor's client, and call it on the executors in batches; see ``fetching``.
``replay_stored_responses`` serves the responses persisted by an earlier fetch.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from datetime import date

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from optionbook.functions.market_time import MARKET_ZONE, on_market_days
from optionbook.functions.quotes import PRICE_FIELDS
from optionbook.operators.keyed import broadcast_if_small
from optionbook.operators.market_data import (
    CHAIN_KEY,
    get_latest_fetch_lines,
    get_latest_quotes,
)
from optionbook.session import register_pickle_by_value
from optionbook.sources.fetching import (
    BatchedFetch,
    LiveProvider,
    Provider,
    RequestKind,
)
from optionbook.sources.schemas import TABLE_SCHEMAS, to_ddl

register_pickle_by_value(__name__)

NO_RESPONSE = "no response"
BAR_RESPONSE_SCHEMA = {
    "ticker": "string",
    "bar_id": "bigint",
    "bar_time": "timestamp",
    "close_price": "double",
    "error_text": "string",
}
CHAIN_PRICE_COLUMNS = ["bid", "ask", "last_price"]
CHAIN_RESPONSE_COLUMNS = [
    *CHAIN_KEY,
    "fetch_id",
    "side",
    "seq",
    "contract_symbol",
    *CHAIN_PRICE_COLUMNS,
    "error_text",
]

QUOTES = RequestKind(
    "quote", ("ticker",), "ticker string, payload string, error_text string"
)
CHAINS = RequestKind(
    "chain",
    tuple(CHAIN_KEY),
    to_ddl(
        {
            c: TABLE_SCHEMAS["option_chain"].get(c, "string")
            for c in CHAIN_RESPONSE_COLUMNS
        }
    ),
)
BARS = RequestKind("bars", ("ticker",), to_ddl(BAR_RESPONSE_SCHEMA))


def replay_quotes(feed: DataFrame) -> Provider:
    """Return a provider of each ``ticker``'s latest recorded ``payload``, or ``error_text`` if that fetch failed."""

    def provider(requests: DataFrame) -> DataFrame:
        return (
            requests.select("ticker")
            .join(get_latest_quotes(feed), "ticker", "left")
            .selectExpr(
                "ticker",
                "IF(fetch_error IS NULL, payload, NULL) AS payload",
                f"IF(quote_id IS NULL, '{NO_RESPONSE}', fetch_error) AS error_text",
            )
        )

    return provider


def replay_chains(feed: DataFrame) -> Provider:
    """Return a provider of the rows from each chain's latest recorded fetch. Chains never fetched yield no rows."""

    def provider(requests: DataFrame) -> DataFrame:
        return (
            get_latest_fetch_lines(feed, requests)
            .selectExpr("*", "string(NULL) AS error_text")
            .select(CHAIN_RESPONSE_COLUMNS)
        )

    return provider


def replay_bars(feed: DataFrame, day: date) -> Provider:
    """Return a provider of each ``ticker``'s recorded bars for ``day``. Tickers without bars yield no rows."""

    def provider(requests: DataFrame) -> DataFrame:
        bars = feed.where(on_market_days(col("bar_time"), day, day))
        requested_bars = bars.join(
            broadcast_if_small(requests.select("ticker")), "ticker", "left_semi"
        )
        return requested_bars.selectExpr("*", "string(NULL) AS error_text").select(
            *BAR_RESPONSE_SCHEMA
        )

    return provider


def replay_stored_responses(
    spark: SparkSession, responses_dir: str, kind: RequestKind
) -> Provider:
    """Return a provider backed by a ``market_data_fetch`` directory. Unfinished requests raise ``LookupError``."""

    def raise_not_fetched() -> DataFrame:
        raise LookupError(f"{responses_dir} has no {kind.name} requests")

    def provider(requests: DataFrame) -> DataFrame:
        fetch = BatchedFetch(
            spark, f"{responses_dir}/{kind.name}", kind, raise_not_fetched
        )
        keys = list(kind.keys)
        requested_keys = broadcast_if_small(requests.select(keys))
        if missing_keys := requested_keys.join(
            fetch.progress.where("is_stored"), keys, "left_anti"
        ).take(5):
            raise LookupError(
                f"{responses_dir} lacks answers to {kind.name} requests, such as {missing_keys}"
            )
        return fetch.answers.join(requested_keys, keys, "left_semi")

    return provider


def _isolate_failures(
    send_request: Callable[[dict], list[dict]],
) -> Callable[[dict], list[dict]]:
    def wrapper(request: dict) -> list[dict]:
        try:
            return send_request(request) or [{"error_text": NO_RESPONSE}]
        except Exception as error:
            return [{"error_text": str(error) or type(error).__name__}]

    return wrapper


def live_quotes(
    fetch: Callable[[str], object],
    max_parallel: int | None = None,
    per_second: float | None = None,
) -> LiveProvider:
    """Return a provider that calls ``fetch(ticker)`` once per ticker.

    ``fetch`` returns the quote as a JSON string, a mapping or an object. An exception fails only that
    ticker. See ``LiveProvider`` for the concurrency and rate limits.
    """

    def send_request(request: dict) -> list[dict]:
        payload = fetch(request["ticker"])
        if not isinstance(payload, str | Mapping | None):
            payload = {name: getattr(payload, name, None) for name in PRICE_FIELDS}
        if isinstance(payload, Mapping):
            # NaN is not valid JSON; the round trip converts it to a string.
            payload = json.dumps(
                json.loads(json.dumps(dict(payload), default=str), parse_constant=str)
            )
        return [] if payload is None else [{"payload": str(payload)}]

    return LiveProvider(
        QUOTES, _isolate_failures(send_request), max_parallel, per_second
    )


def live_bars(
    fetch: Callable[[str, date], pd.DataFrame],
    max_parallel: int | None = None,
    per_second: float | None = None,
) -> LiveProvider:
    """Return a provider that calls ``fetch(ticker, day)`` once per ticker.

    ``fetch`` returns the day's minute bars indexed by timestamp, with a ``Close`` column or, in the
    multi-ticker layout, ``(ticker, "Close")``. Naive timestamps are localized to the market time zone.
    An exception or an unexpected DataFrame layout fails only that ticker.
    """

    def send_request(request: dict) -> list[dict]:
        bars = fetch(request["ticker"], request["day"])
        ticker_bars = (
            bars[request["ticker"]] if isinstance(bars.columns, pd.MultiIndex) else bars
        )
        closes = pd.to_numeric(ticker_bars["Close"], errors="coerce").astype(float)
        times = pd.DatetimeIndex(bars.index)
        times = (
            None if pd.isna(ts) else ts
            for ts in (times if times.tz else times.tz_localize(MARKET_ZONE))
        )
        return [
            {"bar_id": i, "bar_time": ts, "close_price": close}
            for i, (ts, close) in enumerate(zip(times, closes))
        ]

    return LiveProvider(BARS, _isolate_failures(send_request), max_parallel, per_second)


def live_chains(
    fetch: Callable[..., tuple[pd.DataFrame, pd.DataFrame]],
    max_parallel: int | None = None,
    per_second: float | None = None,
) -> LiveProvider:
    """Return a provider that calls ``fetch(underlying, expiry)`` once per chain.

    ``fetch`` returns ``(calls, puts)``. Each must be convertible to a pandas DataFrame with a
    ``contract_symbol`` and any of ``bid``, ``ask`` and ``last_price``. An exception fails only that chain.
    """

    def to_records(side: str, contracts: object) -> list[dict]:
        pdf = pd.DataFrame(contracts).reindex(
            columns=["contract_symbol", *CHAIN_PRICE_COLUMNS]
        )
        prices = {
            name: pd.to_numeric(pdf[name], errors="coerce").astype(float)
            for name in CHAIN_PRICE_COLUMNS
        }
        symbols = pdf["contract_symbol"].astype("string")
        return pdf.assign(
            side=side, seq=range(len(pdf)), contract_symbol=symbols, **prices
        ).to_dict("records")

    def send_request(request: dict) -> list[dict]:
        calls, puts = fetch(request["underlying"], request["expiry"])
        records = to_records("call", calls) + to_records("put", puts) or [{}]
        return [record | {"fetch_id": request["request_no"]} for record in records]

    return LiveProvider(
        CHAINS, _isolate_failures(send_request), max_parallel, per_second
    )
