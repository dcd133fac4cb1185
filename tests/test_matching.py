"""Tests for position-to-leg matching against sequential and exhaustive reference implementations."""

from collections import defaultdict
from datetime import date
from decimal import Decimal
from functools import cache
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from optionbook.crosscheck import get_job_sql, with_dependency_ctes
from optionbook.operators import draft, price_axis
from optionbook.operators.closeout import POSITION_COLUMNS, match_positions
from optionbook.operators.draft import allocate_legs, take_turns
from optionbook.operators.match_checks import find_nearest_legs
from optionbook.operators.positions import where_expired
from optionbook.operators.reservations import reserve
from optionbook.plans.snapshots import tranche_best_assignment
from optionbook.sources.tables import read_table
from tests import odd_tables
from tests.support import (
    assert_same_rows,
    by,
    make_df,
    collect_rows,
    sample_data_dir,
    query_duckdb,
    write_tables,
)

JUNE, JULY = date(2026, 6, 19), date(2026, 7, 17)


def match_sequentially(prices, premiums):
    free_legs = list(range(len(premiums)))
    assignments = [None] * len(premiums)
    for bid_index, price in enumerate(prices):
        if len(free_legs) == 1 or (free_legs and price is not None):
            leg = min(
                free_legs, key=lambda leg: (abs(premiums[leg] - (price or 0)), leg)
            )
            free_legs.remove(leg)
            assignments[leg] = bid_index
    return assignments


amounts = st.sampled_from(
    [0.0, -0.0, 0.1, 0.2, 0.3, 1.0, 1.5, 2.0, 1e18, -1e18]
) | st.floats(-5, 5)


@settings(max_examples=300, database=None, deadline=None)
@given(st.lists(amounts | st.none(), max_size=12), st.lists(amounts, max_size=12))
def test_greedy_matching_equals_linear_search(prices, premiums):
    assert take_turns(prices, premiums) == match_sequentially(prices, premiums)


def test_oversized_group_allocation_matches_sequential_result(spark):
    rng = Random(1)
    # (bid count, distinct prices, leg count, distinct premiums) for each group.
    group_sizes = {
        "many legs": (11, 8, 150, 40),
        "few legs": (12, 8, 9, 40),
        "no bids": (0, 8, 30, 40),
        "no legs": (30, 8, 0, 40),
        "small": (4, 8, 3, 40),
        "copied bids": (30, 1, 17, 6),
        "copied legs": (15, 8, 30, 1),
    }
    bids, legs, expected = [], [], {}
    for key, (bid_count, price_count, leg_count, premium_count) in group_sizes.items():
        prices = [
            None if i % 5 == 0 else 1 + rng.randrange(price_count) / 4
            for i in range(bid_count)
        ]
        premiums = [rng.randrange(premium_count) / 2 for _ in range(leg_count)]
        expected |= {
            len(legs) + leg: bid
            for leg, bid in enumerate(match_sequentially(prices, premiums))
        }
        bids += [(key, i, len(bids) + i, price) for i, price in enumerate(prices)]
        legs += [(key, i, len(legs) + i, premium) for i, premium in enumerate(premiums)]
    allocated_df = allocate_legs(
        spark.createDataFrame(
            bids, "key string, row_pos bigint, row_id bigint, price double"
        ),
        spark.createDataFrame(
            legs, "key string, row_pos bigint, leg_id bigint, premium double"
        ),
        ["key"],
        group_rows=20,
    )
    assert (
        by("leg_id", "row_pos", allocated_df.select("leg_id", "taken_by.row_pos"))
        == expected
    )


def make_bids_and_legs(spark, groups):
    """Build bid and leg DataFrames from (prices, premiums) groups, with leg_id = key * 1000 + leg index."""
    bids = [
        (key, n, n, price)
        for key, (prices, _) in enumerate(groups)
        for n, price in enumerate(prices)
    ]
    legs = [
        (key, n, key * 1000 + n, premium)
        for key, group in enumerate(groups)
        for n, premium in enumerate(group[1])
    ]
    return (
        spark.createDataFrame(
            bids, "key int, row_pos bigint, row_id bigint, price double"
        ),
        spark.createDataFrame(
            legs, "key int, row_pos bigint, leg_id bigint, premium double"
        ),
    )


def test_allocating_reserved_legs_per_price_range_matches_sequential_result(
    spark, monkeypatch
):
    monkeypatch.setattr(price_axis, "BUCKET_POINTS", 7)
    rng, groups = Random(2), []
    for _ in range(600):
        step, count = rng.choice([0.1, 0.5]), rng.randint(1, 40)
        premiums = [rng.randrange(rng.choice([4, 30])) * step for _ in range(count)]
        prices = [
            rng.randrange(-4, 64) * step / 2 for _ in range(rng.randint(1, count))
        ]
        prices[0] = rng.choice([prices[0]] * 12 + [-0.0, 1e18, -1e18, 1.7e308])
        premiums[0] = rng.choice([premiums[0]] * 12 + [-0.0, 1e-20, 1e18, -1.7e308])
        groups.append((prices, premiums))
    bids, legs = (
        df.withColumn("stretch", lit(0.0)) for df in make_bids_and_legs(spark, groups)
    )
    legs = legs.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY key, premium ORDER BY row_pos) + 5 AS place",
    )

    price_ranges = defaultdict(lambda: ([], []))
    assignments = [[None] * len(premiums) for _, premiums in groups]
    for side, df in enumerate(reserve(bids, legs, ["key", "stretch"])):
        for row in collect_rows(df.orderBy("row_pos")):
            price_ranges[row["key"], row["stretch"]][side].append(row)
    for (key, _), (range_bids, range_legs) in price_ranges.items():
        bid_indices = match_sequentially(
            [bid["price"] for bid in range_bids], [leg["premium"] for leg in range_legs]
        )
        for leg, bid_index in zip(range_legs, bid_indices):
            assignments[key][leg["row_pos"]] = (
                None if bid_index is None else range_bids[bid_index]["row_pos"]
            )
    assert assignments == [match_sequentially(*group) for group in groups]
    assert len(price_ranges) > 1.5 * len(groups)


@pytest.mark.parametrize(
    ("bid_count", "most_rounds"), [(3_000, 1), (8_000, 5)], ids=["roomy", "crowded"]
)
def test_skewed_contract_converges_quickly_and_prunes_legs_after_first_round(
    spark, monkeypatch, bid_count, most_rounds
):
    rng, leg_counts = Random(3), []
    prices = [round(rng.uniform(0, 50), 2) for _ in range(bid_count)]
    premiums = [round(rng.uniform(0, 100), 2) for _ in range(20_000)]
    monkeypatch.setattr(price_axis, "BUCKET_POINTS", 500)
    monkeypatch.setattr(
        draft,
        "reserve",
        lambda *args: leg_counts.append(args[1].count()) or reserve(*args),
    )
    allocated_df = allocate_legs(
        *make_bids_and_legs(spark, [(prices, premiums)]), ["key"], group_rows=400
    )
    actual = by("leg_id", "row_pos", allocated_df.select("leg_id", "taken_by.row_pos"))
    assert actual == dict(enumerate(take_turns(prices, premiums)))
    assert len(leg_counts) <= most_rounds and all(
        count < bid_count for count in leg_counts[1:]
    )


def test_extreme_prices_in_skewed_contract_break_ties_by_leg_order(spark):
    prices = [1e18, 2.0, -1e18]
    premiums = [Random(n).randrange(40) / 2 for n in range(90)]
    allocated_df = allocate_legs(
        *make_bids_and_legs(spark, [(prices, premiums)]), ["key"], group_rows=20
    )
    actual = by("leg_id", "row_pos", allocated_df.select("leg_id", "taken_by.row_pos"))
    assert (
        actual == dict(enumerate(match_sequentially(prices, premiums)))
        and actual[0] == 0
    )


@pytest.mark.parametrize("holding_rows", [1_000, 0], ids=["gathered", "spread"])
def test_match_positions_reports_each_status(spark, holding_rows):
    calls = {
        1: ("A", 1, 1.75),
        2: ("A", 1, 10.76),
        3: ("B", 2, 1),
        4: ("B", 2, 1),
        5: ("C", 1, 1),
        6: ("C", 1, 3),
    }
    ledger = [
        {
            "leg_id": leg,
            "portfolio_id": 1,
            "row_pos": -leg,
            "symbol": symbol,
            "trade_no": trade_no,
        }
        | {
            "position_code": "SC",
            "exp_date": JUNE,
            "strike_price": Decimal(10),
            "entry_trade": f"STO 1 C @ {premium}",
        }
        for leg, (symbol, trade_no, premium) in calls.items()
    ]
    cases = [
        ("A_1.1", JUNE, 10, 1.80, "closed", 1),
        ("A_1.2", JUNE, 10, 1.70, "closed", 2),
        ("A_1.3", JULY, 10, 1.70, "no_open_leg", None),
        ("B", JUNE, 10, 1.0, "ambiguous", None),
        ("B_2.1", JULY, 10, 1.0, "no_expiry_match", None),
        ("B_2.1", JUNE, None, 1.0, "no_strike_match", None),
        ("B_2.1", JUNE, 10, None, "no_premium", None),
        ("B_2.1", JUNE, 10, 1.0, "closed", 4),
        ("B_2", JULY, 99, None, "closed", 3),
        ("B_2.2", JUNE, 10, 1.0, "no_open_leg", None),
        ("C_1.1", JUNE, 10, 2.0, "closed", 6),
        ("C_1.1", JUNE, 10, None, "closed", 5),
        ("C", JUNE, 10, None, "no_open_leg", None),
        ("C_x", None, 10, 1.0, "bad_symbol", None),
        ("D", None, 10, 1.0, "no_contract", None),
        ("C_2", JUNE, 10, 1.0, "unknown_trade", None),
    ]
    positions = [
        {
            "row_id": row,
            "portfolio_id": 1,
            "row_pos": row,
            "symbol": symbol,
            "sc_exp_date": expiry,
        }
        | {"sc_strike_price": strike and Decimal(strike), "sc_book_price": price}
        for row, (symbol, expiry, strike, price, *_) in enumerate(cases)
    ]
    snapshot = make_df(spark, "snapshot_rows", positions).select(POSITION_COLUMNS)
    audit = match_positions(
        snapshot, make_df(spark, "trade_legs", ledger), holding_rows
    )
    assert by("row_id", ["status", "leg_id"], audit) == {
        row: case[-2:] for row, case in enumerate(cases)
    }


@pytest.fixture(scope="module")
def crowded(tmp_path_factory):
    rng = Random(7)
    tables = {
        "trade_legs": odd_tables.legs(rng, 3_000),
        "snapshot_rows": odd_tables.positions(rng, 4_000),
    }
    return write_tables(tmp_path_factory.mktemp("crowded"), **tables)


def test_closeout_matches_sql_when_large_holdings_are_distributed(spark, crowded):
    expired_df = where_expired(read_table(spark, crowded, "snapshot_rows")).select(
        POSITION_COLUMNS
    )
    audit = match_positions(
        expired_df, read_table(spark, crowded, "trade_legs"), holding_rows=50
    )
    expected = query_duckdb(get_job_sql("expiry_closeout"), crowded)
    assert len({row["status"] for row in expected}) == 9
    assert_same_rows(audit.select(*expected[0]), expected)


@pytest.mark.parametrize(
    "bucket_points", [price_axis.BUCKET_POINTS, 2], ids=["whole axes", "cut axes"]
)
def test_nearest_legs_match_sql_when_large_holdings_are_distributed(
    spark, crowded, monkeypatch, bucket_points
):
    monkeypatch.setattr(price_axis, "BUCKET_POINTS", bucket_points)
    books = (
        read_table(spark, crowded, name) for name in ("snapshot_rows", "trade_legs")
    )
    assert_same_rows(
        find_nearest_legs(*books, holding_rows=50),
        query_duckdb(get_job_sql("nearest_premium_match"), crowded),
    )


def test_hot_key_is_bucketed_by_price_and_range_aggregates_span_buckets(
    spark, monkeypatch
):
    monkeypatch.setattr(price_axis, "BUCKET_POINTS", 100)
    points = price_axis.bucket_by_price(
        spark.range(2_000).selectExpr("'hot' AS key", "double(id) AS price"), ["key"]
    )
    premium = "IF(price % 900 = 50, price, NULL)"
    aggregates = {
        "below": price_axis.RangeAggregate("below", F.max, premium),
        "above": price_axis.RangeAggregate("above", F.min, premium),
    }
    actual = by(
        "price",
        ["below", "above"],
        price_axis.with_range_aggregates(points, ["key"], **aggregates),
    )
    assert [actual[price] for price in (0, 500, 950, 1_999)] == [
        (None, 50),
        (50, 950),
        (50, 1_850),
        (1_850, None),
    ]
    assert max(by("bucket", "count", points.groupBy("bucket").count()).values()) < 250


def min_total_distance(left, right):
    shorter, longer = sorted((sorted(left), sorted(right)), key=len)

    @cache
    def min_cost(i, j):
        if i == len(shorter):
            return 0
        paired_cost = abs(shorter[i] - longer[j]) + min_cost(i + 1, j + 1)
        return (
            min(paired_cost, min_cost(i, j + 1))
            if len(longer) - j > len(shorter) - i
            else paired_cost
        )

    return min_cost(0, 0)


@pytest.mark.parametrize("tables", ["sample", "crowded"])
def test_best_assignment_minimizes_total_gap(spark, crowded, tables):
    data_dir = crowded if tables == "crowded" else sample_data_dir("sf0.01")
    candidate_pairs_sql = with_dependency_ctes("""
        SELECT row_id, leg_id, min(leg_id) OVER (PARTITION BY row_id) AS first_leg,
            sc_book_price::VARCHAR::DECIMAL(30, 3) AS price, premium::VARCHAR::DECIMAL(30, 3) AS premium
        FROM keyed_positions JOIN open_calls USING (portfolio_id, ticker, trade_no)
        WHERE sc_dte <= 0 AND sc_intrinsic_value = 0 AND sc_book_price IS NOT NULL AND has_tranche
            AND exp_date = sc_exp_date AND strike_price = sc_strike_price""")
    groups = defaultdict(lambda: ({}, {}))
    for pair in query_duckdb(candidate_pairs_sql, data_dir):
        prices, premiums = groups[pair["first_leg"]]
        prices[pair["row_id"]], premiums[pair["leg_id"]] = (
            pair["price"],
            pair["premium"],
        )

    result = {
        row["row_id"]: row
        for row in collect_rows(tranche_best_assignment(spark, data_dir))
    }
    assert result.keys() == {
        row_id for prices, _ in groups.values() for row_id in prices
    }
    for prices, premiums in groups.values():
        assignments = {
            row_id: result[row_id]["leg_id"]
            for row_id in prices
            if result[row_id]["leg_id"] is not None
        }
        count = min(len(prices), len(premiums))
        gap = min_total_distance(prices.values(), premiums.values())
        assert len(assignments) == len(set(assignments.values())) == count
        assert (
            sum(
                abs(prices[row_id] - premiums[leg])
                for row_id, leg in assignments.items()
            )
            == gap
        )
        assert {
            (result[row_id]["group_pairs"], result[row_id]["group_gap"])
            for row_id in prices
        } == {(count, gap)}
