"""Reconciliation checks between positions and ledger legs, for review before or after a close-out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lag,
    lead,
    row_number,
    struct,
    transform,
    try_add,
    try_subtract,
    try_sum,
    when,
)

from optionbook.operators.closeout import (
    CAMPAIGN_KEY,
    CONTRACT_KEY,
    EXPIRY_KEY,
    POSITION_COLUMNS,
    open_short_calls,
)
from optionbook.operators.holdings import (
    MAX_HOLDING_ROWS,
    choose_call,
    apply_per_holding,
    explode_choices,
)
from optionbook.operators.keyed import look_up, with_running_aggregate, sheet_block
from optionbook.operators.positions import with_trade_keys
from optionbook.operators.price_axis import (
    RangeAggregate,
    bucket_by_price,
    with_range_aggregates,
)
from optionbook.sources.storage import checkpoint_df

_DECIMAL_TYPE = "decimal(38,3)"


def find_candidate_legs(positions: DataFrame, legs: DataFrame) -> DataFrame:
    """Join each position to every open short call in its campaign and flag expiry, strike and ID matches."""
    calls = open_short_calls(legs).selectExpr(
        *CAMPAIGN_KEY,
        "leg_id",
        "sc_exp_date AS exp_date",
        "sc_strike_price AS strike_price",
    )
    candidate_counts = calls.groupBy(CAMPAIGN_KEY).agg(count("*").alias("candidates"))
    return (
        look_up(
            with_trade_keys(positions, legs), candidate_counts, CAMPAIGN_KEY, "inner"
        )
        .join(calls, CAMPAIGN_KEY)
        .selectExpr(
            "row_id",
            "leg_id",
            "candidates",
            "(exp_date = sc_exp_date) IS TRUE AS same_expiry",
            "(strike_price = sc_strike_price) IS TRUE AS same_strike",
            "NOT has_tranche AND candidates = 1 AS matches_by_id",
        )
    )


def reconcile_short_calls(snapshot: DataFrame, legs: DataFrame) -> DataFrame:
    """Compare snapshot position counts with open short call counts per campaign and contract."""
    snapshot_calls = with_trade_keys(snapshot, legs).selectExpr(
        *CONTRACT_KEY, "true AS is_position"
    )
    ledger_calls = open_short_calls(legs).selectExpr(
        *CONTRACT_KEY, "false AS is_position"
    )
    status_expr = """CASE WHEN open_legs = 0 THEN 'snapshot_only' WHEN position_rows = 0 THEN 'ledger_only'
        WHEN position_rows = open_legs THEN 'agreed' ELSE 'count_differs' END"""
    return (
        snapshot_calls.union(ledger_calls)
        .filter(" AND ".join(f"{key} IS NOT NULL" for key in CONTRACT_KEY))
        .groupBy(CONTRACT_KEY)
        .agg(
            expr("count_if(is_position) AS position_rows"),
            expr("count_if(NOT is_position) AS open_legs"),
        )
        .withColumnsRenamed(
            {"sc_exp_date": "exp_date", "sc_strike_price": "strike_price"}
        )
        .withColumn("status", expr(status_expr))
    )


def _select_tranches(positions: DataFrame, legs: DataFrame) -> DataFrame:
    return (
        with_trade_keys(positions.filter("sc_exp_date IS NOT NULL"), legs)
        .filter("key_status = 'ok' AND has_tranche")
        .selectExpr(*CONTRACT_KEY, "row_id", "row_pos", "sc_book_price AS price")
    )


def find_nearest_legs(
    positions: DataFrame, legs: DataFrame, holding_rows: int = MAX_HOLDING_ROWS
) -> DataFrame:
    """Match each tranche independently to the open leg with the nearest premium; ``claims`` counts matches per leg."""
    positions_with_expiry = positions.filter("sc_exp_date IS NOT NULL").select(
        POSITION_COLUMNS
    )
    matches = checkpoint_df(
        apply_per_holding(
            positions_with_expiry,
            legs,
            _find_nearest_in_holdings,
            _find_nearest_by_contract,
            holding_rows,
        ).selectExpr(
            "row_id",
            "status",
            "leg_id",
            "premium AS parsed_premium",
            "abs(premium - price) AS premium_diff",
        )
    )
    match_counts = matches.groupBy("leg_id").agg(count("*").alias("claims"))
    return look_up(matches, match_counts, ["leg_id"]).select(*matches.columns, "claims")


def _find_nearest_in_holdings(holdings: DataFrame) -> DataFrame:
    tranches = holdings.selectExpr(
        "calls", "filter(positions, p -> p.has_tranche AND p.is_booked) AS positions"
    )
    return explode_choices(
        tranches, transform("positions", lambda p: choose_call(p, col("calls")))
    ).selectExpr(
        "row_id",
        "IF(status = 'closed', 'matched', status) AS status",
        "call.leg_id",
        "call.premium",
        "sc_book_price AS price",
    )


def _find_nearest_by_contract(positions: DataFrame, legs: DataFrame) -> DataFrame:
    tranches = checkpoint_df(_select_tranches(positions, legs))
    calls = checkpoint_df(open_short_calls(legs))
    campaign_counts = calls.groupBy(CAMPAIGN_KEY).agg(count("*").alias("in_campaign"))
    expiry_counts = calls.groupBy(EXPIRY_KEY).agg(count("*").alias("in_expiry"))
    contract_stats = calls.groupBy(CONTRACT_KEY).agg(
        count("*").alias("in_contract"),
        expr("struct(min(leg_id) AS leg_id, min(premium) AS premium) AS lone"),
    )
    enriched_tranches = look_up(
        look_up(
            look_up(tranches, campaign_counts, CAMPAIGN_KEY), expiry_counts, EXPIRY_KEY
        ),
        contract_stats,
        CONTRACT_KEY,
    )
    status_expr = """CASE WHEN in_campaign IS NULL THEN 'no_open_leg' WHEN in_expiry IS NULL THEN 'no_expiry_match'
        WHEN in_contract IS NULL THEN 'no_strike_match' WHEN leg IS NULL THEN 'no_premium' ELSE 'matched' END"""
    return (
        look_up(
            enriched_tranches,
            _find_nearest_by_price(tranches, calls),
            [*CONTRACT_KEY, "price"],
        )
        .selectExpr("*", "IF(in_contract = 1, lone, nearest) AS leg")
        .selectExpr("row_id", f"{status_expr} AS status", "leg.*", "price")
    )


def _find_nearest_by_price(tranches: DataFrame, calls: DataFrame) -> DataFrame:
    """Find the ``nearest`` leg for each distinct book price of a contract.

    Premiums and book prices are deduplicated into points on a shared ``price_axis``, where the nearest
    premium is the next one below or above. The exception is a book price so distant that floating-point
    rounding makes two premiums equidistant; only those prices are compared with every premium.
    """
    leg_expr = "struct(row_pos, leg_id, premium) AS leg"
    points = (
        calls.selectExpr(*CONTRACT_KEY, "premium AS price", leg_expr)
        .unionByName(
            tranches.select(*CONTRACT_KEY, "price").filter("price IS NOT NULL"),
            allowMissingColumns=True,
        )
        .groupBy(*CONTRACT_KEY, "price")
        .agg(F.min("leg").alias("leg"), expr("bool_or(leg IS NULL) AS is_booked"))
    )
    agg_by_side = {"below": F.max, "above": F.min}
    next_premiums = {
        f"next_{side}": RangeAggregate(side, agg_func, "leg.premium")
        for side, agg_func in agg_by_side.items()
    }
    points = with_range_aggregates(
        bucket_by_price(points, CONTRACT_KEY), CONTRACT_KEY, **next_premiums
    )
    candidate_exprs = {
        side: f"IF(leg IS NULL, NULL, struct(price, leg, next_{side} AS beyond))"
        for side in agg_by_side
    }
    points = with_range_aggregates(
        points,
        CONTRACT_KEY,
        **{
            side: RangeAggregate(side, agg_func, candidate_exprs[side])
            for side, agg_func in agg_by_side.items()
        },
    )
    points = points.withColumns(
        {side: coalesce(expr(candidate_exprs[side]), side) for side in agg_by_side}
    )

    has_rounding_tie = " OR ".join(
        f"abs({side}.beyond - price) = abs({side}.price - price)"
        for side in agg_by_side
    )
    book_prices = points.filter("is_booked")
    premiums = points.filter("leg IS NOT NULL").select(*CONTRACT_KEY, "leg")
    return (
        book_prices.selectExpr(
            *CONTRACT_KEY, "price", "explode(array(below.leg, above.leg)) AS leg"
        )
        .unionByName(
            book_prices.filter(has_rounding_tie)
            .select(*CONTRACT_KEY, "price")
            .join(premiums, CONTRACT_KEY)
        )
        .filter("leg IS NOT NULL")
        .groupBy(*CONTRACT_KEY, "price")
        .agg(
            expr(
                "min_by(struct(leg.leg_id, leg.premium), struct(abs(leg.premium - price), leg)) AS nearest"
            )
        )
    )


def match_min_premium_gap(positions: DataFrame, legs: DataFrame) -> DataFrame:
    """Match each contract's tranches to open legs one-to-one, minimising the total premium gap.

    Compute a running sum in price order, with +1 for each leg and -1 for each tranche. Points that
    cross the same level form a chain of alternating legs and tranches, and an optimal matching exists
    that pairs only neighbours within a chain (Karp and Li, "Two special cases of the assignment problem",
    1975). This reduces the assignment problem to running sums and partitions a large group into
    chains with at most two points per distinct price. Every position with a leg in its
    group produces a row; ``group_gap`` is null on overflow.
    """
    tranches_and_legs = (
        _select_tranches(positions, legs)
        .selectExpr(
            *CONTRACT_KEY, "price AS amount", "-1 AS step", "row_pos", "row_id AS id"
        )
        .union(
            open_short_calls(legs).selectExpr(
                *CONTRACT_KEY, "premium", "1", "row_pos", "leg_id"
            )
        )
        .filter(
            "sc_exp_date IS NOT NULL AND sc_strike_price IS NOT NULL AND amount IS NOT NULL"
        )
    )
    decimal_amount = col("amount").try_cast(_DECIMAL_TYPE)
    price = struct(
        coalesce(decimal_amount.cast("double"), "amount").alias("rough"),
        decimal_amount.alias("exact"),
    )
    points = checkpoint_df(tranches_and_legs.withColumn("price", price))
    sort_columns = ["price", "step", "row_pos", "id"]
    blocks = [struct("price", "step"), sheet_block()]
    running_sums = with_running_aggregate(
        points, "height", F.sum, col("step"), CONTRACT_KEY, sort_columns, blocks
    )
    pairs = checkpoint_df(
        _pair_neighbours(
            running_sums.selectExpr("*", "greatest(height, height - step) AS level")
        )
    )
    totals = pairs.groupBy(CONTRACT_KEY).agg(
        count("leg_id").alias("group_pairs"),
        expr("IF(count(gap) = count(leg_id), try_sum(gap), NULL) AS group_gap"),
    )
    return look_up(
        pairs, totals.filter("group_pairs > 0"), CONTRACT_KEY, "inner"
    ).select("row_id", "leg_id", "group_pairs", "group_gap")


def _pair_neighbours(points: DataFrame) -> DataFrame:
    """Pair adjacent points in each chain; odd-length chains exclude the point that minimises the remaining cost.

    With alternating price signs, the cost of excluding a point is, up to a constant, twice the running
    sum at that point minus its own term. Falls back to doubles only if a chain overflows the decimal type.
    """
    chain_window = Window.partitionBy(*CONTRACT_KEY, "level").orderBy("price", "step")
    full_chain_window = chain_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    point = struct("id", "price")
    chain_length = count("*").over(full_chain_window)
    window_funcs = {"place": row_number(), "before": lag(point), "after": lead(point)}

    def compute_exclusion_cost(price_field: str) -> Column:
        signed_price = expr(
            f"IF(place % 2 = 0, price.{price_field}, -price.{price_field})"
        )
        running_sum = try_sum(signed_price).over(chain_window)
        return try_add(running_sum, try_subtract(running_sum, signed_price))

    def find_min_cost_index(price_field: str) -> Column:
        return expr(
            f"min(IF(place % 2 = 1, struct({price_field}_cost, place), NULL))"
        ).over(full_chain_window)["place"]

    excluded_index = when(
        count("exact_cost").over(full_chain_window) == chain_length,
        find_min_cost_index("exact"),
    ).otherwise(find_min_cost_index("rough"))
    gap_expr = f"""coalesce(abs(try_subtract(partner.price.exact, price.exact)),
        try_cast(abs(partner.price.rough - price.rough) AS {_DECIMAL_TYPE})) AS gap"""
    return (
        points.withColumns(
            {name: func.over(chain_window) for name, func in window_funcs.items()}
        )
        .withColumns(
            {
                f"{price_field}_cost": compute_exclusion_cost(price_field)
                for price_field in ("exact", "rough")
            }
        )
        .withColumn("left_out", when(chain_length % 2 == 1, excluded_index))
        .filter("step < 0")
        .selectExpr(
            "*",
            """CASE WHEN place = left_out THEN NULL WHEN place > left_out THEN IF(place % 2 = 0, after, before)
                ELSE IF(place % 2 = 1, after, before) END AS partner""",
        )
        .selectExpr(*CONTRACT_KEY, "id AS row_id", "partner.id AS leg_id", gap_expr)
    )
