"""Test sketches against exact results, solvers against their formula, and models on holdout data."""

import json
import math
from bisect import bisect_left, bisect_right
from decimal import Decimal
from statistics import NormalDist, fmean

import pytest

from optionbook.crosscheck import with_dependency_ctes
from optionbook.plans import feeds, models, snapshots
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    by,
    collect_rows,
    sample_data_dir,
    query_duckdb,
    read_parquet_rows,
    utc,
    write_tables,
)


@pytest.fixture(scope="module")
def odd(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, odd):
    return odd if request.param == "odd" else sample_data_dir("sf0.01")


def test_contract_counts_are_within_five_percent(spark, data_dir):
    exact_sql = with_dependency_ctes("""
        SELECT expiry, day, count(DISTINCT contract_symbol) FILTER (fetch_date = day) AS contracts,
            count(DISTINCT underlying) FILTER (fetch_date = day) AS underlyings,
            count(DISTINCT contract_symbol) AS contracts_to_date
        FROM chain_lines JOIN (SELECT DISTINCT fetch_date AS day FROM chain_lines) ON fetch_date <= day
        WHERE contract_symbol IS NOT NULL AND coalesce(bid, ask) IS NOT NULL
        GROUP BY ALL HAVING contracts > 0""")
    expected = {
        (row.pop("expiry"), row.pop("day")): row
        for row in query_duckdb(exact_sql, data_dir)
    }
    rows = collect_rows(feeds.approx_contract_counts(spark, data_dir))
    actual = {(row.pop("expiry"), row.pop("fetch_date")): row for row in rows}
    assert actual == {
        key: pytest.approx(counts, rel=0.05) for key, counts in expected.items()
    }


def test_spread_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact_sql = with_dependency_ctes("""
        SELECT underlying, list_sort(list((ask - bid) / ((ask + bid) / 2))) AS spreads
        FROM chain_lines WHERE bid > 0 AND ask >= bid GROUP BY ALL""")
    spreads = by("underlying", "spreads", query_duckdb(exact_sql, data_dir))
    rows = collect_rows(feeds.approx_spread_quantiles(spark, data_dir))
    assert by("underlying", "line_count", rows) == {
        name: len(values) for name, values in spreads.items()
    }
    for row in rows:
        values, count = spreads[row["underlying"]], row["line_count"]
        for percent in (50, 90, 99):
            low = math.floor((percent - 0.5) * count / 100)
            high = math.ceil((percent + 0.5) * count / 100)
            assert (
                values[max(low - 1, 0)]
                <= row[f"spread_p{percent}"]
                <= values[min(high, count - 1)]
            )


def test_finds_all_frequent_tickers(spark, data_dir):
    exact_sql = "SELECT ticker, count(DISTINCT quote_id) AS requests FROM equity_quotes GROUP BY ALL"
    counts = by("ticker", "requests", query_duckdb(exact_sql, data_dir))
    total = sum(counts.values())
    actual = by(
        "ticker",
        ["requests", "total_requests"],
        feeds.approx_most_requested_tickers(spark, data_dir),
    )
    assert {
        ticker for ticker, count in counts.items() if count >= 0.01 * total
    } <= actual.keys()
    for ticker, estimate in actual.items():
        assert counts[ticker] >= 0.008 * total and estimate == (
            pytest.approx(counts[ticker], abs=0.002 * total),
            total,
        )


def test_implied_volatility_reproduces_the_ask(spark, tmp_path):
    def price_and_delta(spot, days, volatility):
        std_dev = volatility * math.sqrt(days / 365)
        d1 = math.log(spot / 100) / std_dev + std_dev / 2
        return spot * NormalDist().cdf(d1) - 100 * NormalDist().cdf(
            d1 - std_dev
        ), NormalDist().cdf(d1)

    cases = [
        (spot, days, vol)
        for spot in (95.0, 100.0, 108.0)
        for days in (7, 400)
        for vol in (0.3, 1.0, 4.9)
    ]
    asks = [
        (spot, days, price_and_delta(spot, days, vol)[0]) for spot, days, vol in cases
    ]
    asks += [
        (110.0, 30, 10.0005),
        (110.0, 30, 5.0),
        (100.0, 30, 99.0),
        (100.0, 30, 0.01),
    ]
    asks += [(100.0, 0, 1.0), (float("nan"), 30, 1.0), (100.0, 30, None)]
    positions = [
        {
            "row_id": row,
            "last_price": spot,
            "sc_dte": days,
            "sc_current_ask": ask,
            "sc_strike_price": Decimal(100),
        }
        for row, (spot, days, ask) in enumerate(asks)
    ]
    result = snapshots.short_call_implied_delta(
        spark, write_tables(tmp_path, snapshot_rows=positions)
    )
    expected = [
        ("solved", pytest.approx(c[2], abs=1e-9), pytest.approx(price_and_delta(*c)[1]))
        for c in cases
    ]
    expected += [("no_time_value", None, None)] * 2 + [("out_of_range", None, None)] * 2
    assert by("row_id", ["status", "implied_vol", "call_delta"], result) == dict(
        enumerate(expected)
    )


def test_assignment_risk_ranks_holdout_calls(spark, tmp_path):
    scores = collect_rows(
        models.assignment_risk_model(spark, sample_data_dir("sf0.1"), str(tmp_path))
    )
    expired, assigned = (
        sorted(row["probability"] for row in scores if row["assigned"] == label)
        for label in (0, 1)
    )
    auc = (
        fmean(
            bisect_left(expired, score) + bisect_right(expired, score)
            for score in assigned
        )
        / 2
        / len(expired)
    )
    assert auc > 0.7
    assert fmean(expired + assigned) == pytest.approx(
        len(assigned) / len(expired + assigned), abs=0.05
    )
    report = json.loads((tmp_path / "holdout_quality.json").read_text())
    assert report["area_under_roc"] == pytest.approx(auc, abs=0.005)


@pytest.mark.parametrize("endings", [("Expiration", "Assignment"), ("Expiration",), ()])
def test_assignment_risk_handles_edge_cases_and_missing_history(
    spark, tmp_path, endings
):
    legs = [
        leg
        for leg in make_edge_case_tables()["trade_legs"]
        if leg["is_closed"] != "Y" or leg["exit_trade"] in endings
    ]
    data_dir = write_tables(tmp_path, trade_legs=legs)
    scores = models.assignment_risk_model(spark, data_dir)
    expected_sql = with_dependency_ctes(
        """
        SELECT leg_id, if(is_closed = 'Y', 'holdout', 'open') AS leg_set,
            if(is_closed = 'Y', (exit_trade = 'Assignment')::INT, NULL) AS assigned
        FROM clean_legs
        WHERE position_code = 'SC' AND entry_fill_time IS NOT NULL AND strike_price > 0 AND entry_und_price > 0
            AND if(is_closed = 'Y', exp_date >= DATE '2026-05-01', exp_date IS NOT NULL)"""
    )
    assert_same_rows(
        scores.filter("probability BETWEEN 0 AND 1").drop("probability"),
        query_duckdb(expected_sql, data_dir),
    )


def test_estimated_asks_outperform_median_spread_baseline(spark, tmp_path):
    data_dir = sample_data_dir("sf0.01")
    lines = collect_rows(
        models.missing_ask_model(spark, data_dir, str(tmp_path)).filter("ask >= bid")
    )
    median_sql = "SELECT median(ask - bid) AS spread FROM chain_lines WHERE ask >= bid AND fetch_date < DATE '2026-06-19'"
    median_spread = query_duckdb(with_dependency_ctes(median_sql), data_dir)[0][
        "spread"
    ]
    mae = fmean(abs(line["estimated_ask"] - line["ask"]) for line in lines)
    baseline_mae = fmean(
        abs(line["bid"] + median_spread - line["ask"]) for line in lines
    )
    assert mae < 0.5 * baseline_mae
    expected = {
        "lines": len(lines),
        "mean_absolute_error": mae,
        "baseline_mean_absolute_error": baseline_mae,
    }
    assert json.loads((tmp_path / "errors.json").read_text()) == pytest.approx(expected)


def test_estimated_asks_cover_every_bid_without_target_leakage(spark, odd, tmp_path):
    estimates = models.missing_ask_model(spark, odd)
    lines_sql = "SELECT fetch_id, side, seq, bid, ask FROM chain_lines WHERE bid >= 0 AND fetch_date >= DATE '2026-06-19'"
    valid_estimates = estimates.filter("estimated_ask >= bid").drop("estimated_ask")
    assert_same_rows(
        valid_estimates, query_duckdb(with_dependency_ctes(lines_sql), odd)
    )
    feed = read_parquet_rows(f"{odd}/option_chain.parquet")
    feed = [
        line | {"ask": 99.0} if line["fetched_at"] >= utc("2026-06-19T04:00") else line
        for line in feed
    ]
    perturbed_estimates = models.missing_ask_model(
        spark, write_tables(tmp_path, option_chain=feed)
    )
    assert_same_rows(perturbed_estimates.drop("ask"), estimates.drop("ask"))
