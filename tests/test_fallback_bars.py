"""Test that minute bars are fetched only for portfolios with no quotes."""

import uuid
from pathlib import Path
from types import SimpleNamespace

import pandas as pd

from optionbook.plans import pricing
from optionbook.sources.providers import live_bars, live_quotes
from tests.support import append_parquet_file, by, utc

QUOTES = live_quotes(
    lambda ticker: SimpleNamespace(last_price=7) if ticker == "QUOTED" else None
)


def snapshot_only(data_dir, holdings):
    rows = [
        {
            "row_id": row_id,
            "portfolio_id": portfolio_id,
            "row_pos": row_id,
            "symbol": symbol,
            "position_size": "1",
        }
        for row_id, (portfolio_id, symbol) in enumerate(holdings)
    ]
    append_parquet_file(data_dir, "snapshot_rows", rows)
    return str(data_dir)


def test_run_without_fallback_needs_no_bars_table_and_reads_quote_attributes(
    spark, tmp_path
):
    data_dir = snapshot_only(tmp_path, [(1, "QUOTED"), (1, "OTHER")])
    outcomes = pricing.equity_price_run(spark, data_dir, quote_provider=QUOTES)
    assert by("symbol", "price", outcomes) == {"QUOTED": 7, "OTHER": None}


def test_bar_fetch_deduplicates_requests_handles_both_layouts_and_isolates_failures(
    spark, tmp_path
):
    holdings = [
        (1, "QUOTED"),
        (1, "SPARED"),
        (1, "ONE"),
        (2, "ONE"),
        (2, "MANY"),
        (2, "DOWN"),
    ]
    holdings += [(3, "ONE_2"), (3, "BLANK")]
    data_dir = snapshot_only(tmp_path / "data", holdings)
    log_dir = tmp_path / "requests"
    log_dir.mkdir()

    def fetch_fake_bars(ticker, day):
        Path(log_dir, f"{ticker}-{uuid.uuid4().hex}").touch()
        column = {"ONE": "Close", "MANY": ("MANY", "Close"), "BLANK": "Close"}[ticker]
        closes = [None] * 3 if ticker == "BLANK" else [1.0, len(ticker), float("nan")]
        return pd.DataFrame(
            {column: closes}, pd.date_range(f"{day} 15:58", periods=3, freq="min")
        )

    providers = {"quote_provider": QUOTES, "bar_provider": live_bars(fetch_fake_bars)}
    for _ in range(2):
        report = pricing.fallback_bar_fetch(
            spark, data_dir, str(tmp_path / "out"), **providers
        )
        assert by(
            "ticker",
            ["portfolios", "status", "bars", "close_price", "bar_time"],
            report,
        ) == {
            "ONE": (2, "ok", 3, 3, utc("2026-06-19T19:59")),
            "MANY": (1, "ok", 3, 4, utc("2026-06-19T19:59")),
            "BLANK": (1, "no_close", 3, None, None),
            "DOWN": (1, "failed", 0, None, None),
        }
    assert sorted(file.name.partition("-")[0] for file in log_dir.iterdir()) == [
        "BLANK",
        "DOWN",
        "MANY",
        "ONE",
    ]
    priced = pricing.equity_price_run(spark, data_dir, **providers).where("success")
    assert by("row_id", "price", priced) == {0: 7, 3: 3, 4: 4, 6: 3}
