"""Test that interrupted fetches resume without repeating requests whose responses are already stored."""

import os
import subprocess
import sys
import time
import uuid
from collections import Counter
from pathlib import Path

import pandas as pd
import pytest
from optionbook.plans import pricing
from optionbook.plans.exports import price_refresh
from optionbook.plans.fetches import market_data_fetch
from optionbook.session import build_session
from optionbook.sources import fetching
from optionbook.sources.providers import QUOTES, live_bars, live_quotes
from tests.support import by, collect_rows, write_tables

TICKERS = [f"T{number:02}" for number in range(70)]
POSITIONS = [
    {
        "row_id": n,
        "portfolio_id": n,
        "row_pos": 0,
        "symbol": ticker,
        "position_size": "1",
    }
    for n, ticker in enumerate(TICKERS)
]


class FakeVendor:
    """Fake vendor with no quote for T03. The first quote request for the ``fatal`` ticker kills the worker."""

    def __init__(self, folder, fatal=None, **limits):
        self._folder = folder
        folder.mkdir()

        def fetch_quote(ticker):
            is_first_request = not any(folder.glob(f"{ticker}-*"))
            Path(folder, f"{ticker}-{uuid.uuid4().hex}").write_text(repr(time.time()))
            if ticker == fatal and is_first_request:
                os._exit(1)
            return None if ticker == "T03" else {"lastPrice": 5}

        def fetch_bars(ticker, day):
            Path(folder, f"bars of {ticker}-{uuid.uuid4().hex}").touch()
            return pd.DataFrame({"Close": [4.0]}, [f"{day} 12:00"])

        self.quotes = live_quotes(fetch_quote, **{"max_parallel": 1} | limits)
        self.providers = {
            "quote_provider": self.quotes,
            "bar_provider": live_bars(fetch_bars),
        }

    def requests(self):
        return Counter(file.name.partition("-")[0] for file in self._folder.iterdir())


def make_ticker_requests(spark, count):
    return spark.createDataFrame(
        [(ticker,) for ticker in TICKERS[:count]], "ticker string"
    )


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(tmp_path / "data", snapshot_rows=POSITIONS)


def test_rerun_after_worker_crash_refetches_only_incomplete_batch(
    spark, data_dir, tmp_path
):
    vendor = FakeVendor(tmp_path / "vendor", fatal="T22")

    def fetch():
        return market_data_fetch(
            spark, data_dir, str(tmp_path / "out"), batch_size=10, **vendor.providers
        )

    with pytest.raises(Exception, match="worker exited|EOFException"):
        fetch()
    assert vendor.requests() == dict.fromkeys(TICKERS[:23], 1)
    expected = dict.fromkeys(TICKERS, 1) | dict.fromkeys(TICKERS[20:23], 2)
    for _ in range(2):
        report = collect_rows(fetch())
        quotes = [row for row in report if row["request_kind"] == "quote"]
        assert by("request_key", "times_requested", quotes) == expected
        assert vendor.requests() == expected | {"bars of T03": 1}
    unquoted_rows = [row for row in report if row["request_key"] == "T03"]
    assert by("request_kind", ["status", "answer_rows"], unquoted_rows) == {
        "quote": ("failed", 0),
        "bars": ("ok", 1),
    }


def fetch_with_task_retries(folder):
    spark = build_session(
        "local[1,2]",
        {"spark.sql.shuffle.partitions": "1", "spark.checkpoint.dir": folder},
    )
    vendor = FakeVendor(Path(folder, "vendor"), fatal="T51")
    assert vendor.quotes(make_ticker_requests(spark, 70)).count() == 70
    assert vendor.requests() == dict.fromkeys(TICKERS, 1) | {"T50": 2, "T51": 2}


def test_spark_task_retry_refetches_only_incomplete_batch(tmp_path):
    # Use a subprocess: the shared SparkSession does not retry tasks, and a process can have only one SparkContext.
    script = f"from tests.test_fetching import fetch_with_task_retries; fetch_with_task_retries({str(tmp_path)!r})"
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=Path(__file__).parents[1],
        check=True,
        timeout=300,
    )


def test_task_rerun_skips_completed_batches(spark, tmp_path, monkeypatch):
    store_batches = fetching._store_batches
    vendor = FakeVendor(tmp_path / "vendor", max_parallel=3)
    monkeypatch.setattr(
        fetching,
        "_store_batches",
        lambda *args: [store_batches(*args) for _ in range(2)],
    )
    fetch = fetching.BatchedFetch(
        spark, str(tmp_path / "out"), QUOTES, lambda: make_ticker_requests(spark, 20), 3
    )
    assert fetch.ask(vendor.quotes) and fetch.answers.count() == 20
    assert vendor.requests() == dict.fromkeys(TICKERS[:20], 1)


def test_equity_quote_fetch_persists_completed_batches(spark, data_dir, tmp_path):
    vendor = FakeVendor(tmp_path / "vendor", fatal="T51")
    with pytest.raises(Exception, match="worker exited|EOFException"):
        pricing.equity_quote_fetch(
            spark, data_dir, str(tmp_path / "out"), vendor.quotes
        )
    assert (
        pricing.equity_quote_fetch(
            spark, data_dir, str(tmp_path / "out"), vendor.quotes
        ).count()
        == 70
    )
    assert vendor.requests() == dict.fromkeys(TICKERS, 1) | {"T50": 2, "T51": 2}


def test_batch_quota_leaves_requests_pending_and_blocks_bars_and_pricing(
    spark, data_dir, tmp_path
):
    vendor = FakeVendor(tmp_path / "vendor")
    out_dir = str(tmp_path / "out")
    for request_count in (20, 40):
        report = market_data_fetch(
            spark, data_dir, out_dir, batch_size=10, max_batches=2, **vendor.providers
        )
        statuses = Counter(row["status"] for row in collect_rows(report))
        assert statuses == {
            "ok": request_count - 1,
            "failed": 1,
            "pending": 70 - request_count,
        }
        assert vendor.requests() == dict.fromkeys(TICKERS[:request_count], 1)
    with pytest.raises(LookupError, match="lacks answers"):
        pricing.equity_price_run(spark, data_dir, answers_dir=out_dir)


def test_rate_limit_applies_across_tasks(spark, tmp_path):
    vendor = FakeVendor(tmp_path / "vendor", max_parallel=2, per_second=10)
    fetch = fetching.BatchedFetch(
        spark, str(tmp_path / "out"), QUOTES, lambda: make_ticker_requests(spark, 12), 2
    )
    fetch.ask(vendor.quotes)
    request_times = [
        float(file.read_text()) for file in (tmp_path / "vendor").iterdir()
    ]
    assert max(request_times) - min(request_times) > 0.9


def test_empty_tables_trigger_no_requests(spark, tmp_path):
    def fail_if_called(requests):
        raise AssertionError("nothing should be asked")

    providers = dict.fromkeys(
        ["quote_provider", "chain_provider", "bar_provider"], fail_if_called
    )
    assert (
        collect_rows(market_data_fetch(spark, write_tables(tmp_path), **providers))
        == []
    )
