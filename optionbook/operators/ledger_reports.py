"""Summaries and audits of trade ledgers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    datediff,
    expr,
    struct,
    substring,
    trunc,
    when,
)

from optionbook.functions.market_time import market_date
from optionbook.functions.symbols import format_contract, ticker_to_root
from optionbook.functions.trade_text import (
    SHARES_PER_CONTRACT,
    compute_cash_flow,
    premium_follows_at,
    parse_premium,
    parse_quantity,
    parse_action,
)
from optionbook.functions.values import to_money
from optionbook.operators.keyed import join_as_of, earliest, look_up, broadcast_if_small
from optionbook.operators.ledger import (
    CAMPAIGN_KEY,
    is_closed,
    is_open_short_call,
    where_closed,
    where_open,
    where_position,
)
from optionbook.operators.updates import ASSIGNMENT, EXERCISE, EXPIRATION
from optionbook.sources.storage import checkpoint_df

_LEG_COUNT_COLUMNS = {
    "SC": "sc_legs",
    "SP": "sp_legs",
    "LC": "lc_legs",
    "LP": "lp_legs",
    "LNG": "share_legs",
}
_HOPS_PER_PASS = 3


def summarise_campaigns(legs: DataFrame) -> DataFrame:
    """Return each campaign's leg counts by position, open and close times, and whether it is the symbol's latest."""
    campaign_legs = legs.filter("symbol IS NOT NULL AND trade_no IS NOT NULL")
    campaigns = campaign_legs.groupBy(CAMPAIGN_KEY).agg(
        count("*").alias("legs"),
        *(
            expr(f"count_if(position_code = '{code}') AS {name}")
            for code, name in _LEG_COUNT_COLUMNS.items()
        ),
        count_if(~is_closed()).alias("open_legs"),
        F.min("entry_fill_time").alias("opened_at"),
        when(bool_and(is_closed()), F.max("exit_fill_time")).alias("closed_at"),
    )
    latest_trade_numbers = campaign_legs.groupBy("portfolio_id", "symbol").agg(
        F.max("trade_no").alias("newest_no")
    )
    return look_up(
        campaigns, latest_trade_numbers, ["portfolio_id", "symbol"]
    ).selectExpr(*campaigns.columns, "trade_no = newest_no AS is_newest")


def summarise_monthly_premiums(legs: DataFrame) -> DataFrame:
    """Aggregate short option premium income and leg outcomes by portfolio and entry month."""
    entry_trade = col("entry_trade")
    collected_premium = when(
        premium_follows_at(entry_trade),
        SHARES_PER_CONTRACT * parse_quantity(entry_trade) * parse_premium(entry_trade),
    )
    entry_month = trunc(market_date(col("entry_fill_time")), "month")
    return (
        where_position(legs, "SC", "SP")
        .filter("entry_fill_time IS NOT NULL")
        .withColumns(
            {
                "entry_month": entry_month,
                "collected": collected_premium,
                "ending": when(is_closed(), col("exit_trade")),
            }
        )
        .groupBy("portfolio_id", "entry_month")
        .agg(
            expr("count(*) AS legs"),
            expr("count_if(collected IS NULL) AS unreadable_legs"),
            expr("count_if(ending = 'Expiration') AS expired_legs"),
            expr("count_if(ending = 'Assignment') AS assigned_legs"),
            expr("coalesce(sum(collected), 0) AS income"),
        )
        .withColumn(
            "income_to_date",
            F.sum("income").over(
                Window.partitionBy("portfolio_id").orderBy("entry_month")
            ),
        )
    )


def find_duplicate_legs(legs: DataFrame) -> DataFrame:
    """Find legs that duplicate an earlier ``guid_lookup`` in their portfolio and compare them with the original."""
    dedup_key = ["portfolio_id", "guid_lookup"]
    tagged_legs = legs.filter("guid_lookup != ''").select(
        *dedup_key,
        "leg_id",
        "row_pos",
        struct(
            *(
                name
                for name in legs.columns
                if name not in ("leg_id", "row_pos", *dedup_key)
            )
        ).alias("cells"),
        is_open_short_call().alias("is_open_call"),
    )
    # Duplicates are rare, so detect them on the key columns before comparing full rows.
    duplicate_keys = tagged_legs.groupBy(dedup_key).count().filter("count > 1")
    duplicate_legs = look_up(
        tagged_legs, broadcast_if_small(duplicate_keys), dedup_key, "left_semi"
    )
    originals = earliest(duplicate_legs, dedup_key, ["row_pos", "leg_id"]).selectExpr(
        *dedup_key, "struct(*) AS original"
    )
    return (
        look_up(duplicate_legs, originals, dedup_key, "inner")
        .filter("leg_id != original.leg_id")
        .selectExpr(
            "leg_id",
            "portfolio_id",
            "original.leg_id AS original_leg_id",
            "cells = original.cells AS is_identical",
            "is_open_call AND original.is_open_call AS both_open_calls",
        )
    )


def trace_roll_chains(legs: DataFrame) -> DataFrame:
    """Trace each short call to the root of its roll chain. A parent's exit time equals its child's entry time.

    Uses pointer jumping: each pass replaces a leg's furthest known ancestor with that ancestor's own,
    so the number of passes is logarithmic in the longest chain. Only rolled legs are iterated over.
    """
    calls = where_position(legs, "SC").filter(
        "symbol IS NOT NULL AND trade_no IS NOT NULL"
    )
    join_keys = [*CAMPAIGN_KEY, "entry_fill_time"]
    closed_calls = where_closed(calls).filter("entry_fill_time < exit_fill_time")
    parents = earliest(
        closed_calls.selectExpr(
            *CAMPAIGN_KEY,
            "exit_fill_time AS entry_fill_time",
            "row_pos",
            "leg_id AS parent_leg_id",
            "entry_fill_time AS parent_entry",
        ),
        join_keys,
        ["row_pos", "parent_leg_id"],
    )
    parent_links = checkpoint_df(
        look_up(
            calls.filter("entry_fill_time IS NOT NULL").select("leg_id", *join_keys),
            parents,
            join_keys,
        ).selectExpr(
            "leg_id",
            "parent_leg_id",
            "coalesce(parent_leg_id, leg_id) AS first_leg_id",
            "IF(parent_leg_id IS NULL, 0L, 1L) AS rolls",
            "coalesce(parent_entry, entry_fill_time) AS started_at",
        )
    )
    rolled_legs = parent_links.filter("rolls > 0")
    has_changes = True
    while has_changes:
        ancestors = rolled_legs.selectExpr(
            "leg_id AS first_leg_id", "struct(first_leg_id, rolls, started_at) AS up"
        )
        for _ in range(_HOPS_PER_PASS):
            rolled_legs = rolled_legs.join(
                ancestors, "first_leg_id", "left"
            ).selectExpr(
                "leg_id",
                "parent_leg_id",
                "coalesce(up.first_leg_id, first_leg_id) AS first_leg_id",
                "rolls + coalesce(up.rolls, 0) AS rolls",
                "coalesce(up.started_at, started_at) AS started_at",
                "up IS NOT NULL AS moved",
            )
        last_hop_metrics = Observation()
        rolled_legs = checkpoint_df(
            rolled_legs.observe(
                last_hop_metrics, count_if("moved").alias("moved")
            ).drop("moved")
        )
        has_changes = last_hop_metrics.get["moved"] > 0
    return parent_links.filter("rolls = 0").unionByName(rolled_legs)


def audit_exit_prices(
    legs: DataFrame, bars: DataFrame, tolerance: float = 0.02
) -> DataFrame:
    """Compare each closed leg's underlying exit price with the latest same-day minute close as of its exit."""
    market_day = market_date(col("at")).alias("day")
    exits = where_closed(legs).selectExpr(
        "leg_id", "symbol AS ticker", "exit_fill_time AS at", "exit_und_price"
    )
    closes = bars.filter("close_price IS NOT NULL").selectExpr(
        "ticker", "bar_time AS at", "struct(bar_time, bar_id, close_price) AS bar"
    )
    exits = exits.select("*", market_day)
    join_keys = ["ticker", "day"]
    closes = look_up(
        closes.select("*", market_day),
        broadcast_if_small(exits.select(join_keys).distinct()),
        join_keys,
        "left_semi",
    )
    status = (
        when(col("bar").isNull(), "no_bar")
        .when(col("exit_und_price").isNull(), "no_exit_price")
        .when(
            expr("abs(exit_und_price - bar.close_price)")
            > col("bar.close_price") * tolerance,
            "off_market",
        )
        .otherwise("ok")
    )
    return join_as_of(exits, closes, join_keys, "at", "bar", F.max).select(
        "leg_id",
        "bar.bar_time",
        col("bar.close_price").alias("market_price"),
        status.alias("status"),
    )


def get_open_option_contracts(legs: DataFrame) -> DataFrame:
    """Return open option legs with their chain key (``underlying``, ``expiry``) and ``contract_symbol``."""
    root = ticker_to_root(col("symbol"))
    contract_symbol = format_contract(
        root, col("exp_date"), substring("position_code", 2, 1), col("strike_price")
    )
    return where_position(where_open(legs), "SC", "SP", "LC", "LP").withColumns(
        {
            "underlying": root,
            "expiry": col("exp_date"),
            "contract_symbol": contract_symbol,
        }
    )


def mark_to_market(contracts: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return the ``premium``, ``mark`` and per-share gain of each leg from ``get_open_option_contracts``."""
    is_short = col("position_code").startswith("S")
    price_change = col("mark") - col("premium")
    return (
        look_up(contracts, quotes, ["underlying", "expiry", "contract_symbol"])
        .select(
            "leg_id",
            "position_code",
            "contract_symbol",
            to_money(parse_premium(col("entry_trade"))).alias("premium"),
            when(is_short, col("ask")).otherwise(col("bid")).alias("mark"),
        )
        .withColumn(
            "gain_per_share",
            to_money(when(is_short, -price_change).otherwise(price_change)),
        )
    )


def compute_closed_campaign_returns(legs: DataFrame) -> DataFrame:
    """Compute ``invested``, ``profit`` and compound ``annual_growth`` for each fully closed campaign.

    All three are null if any leg's entry or exit trade cannot be parsed.
    """
    entry_trade = col("entry_trade")
    exit_trade = col("exit_trade")
    exit_cash = when(exit_trade.isin(EXPIRATION, ASSIGNMENT, EXERCISE), 0).otherwise(
        compute_cash_flow(exit_trade)
    )
    days_held = datediff(
        market_date(F.max("exit_fill_time")), market_date(F.min("entry_fill_time"))
    )
    growth_expr = (
        "pow(double(invested + profit) / double(invested), 365 / days_held) - 1"
    )
    return (
        legs.dropna(subset=CAMPAIGN_KEY)
        .withColumns(
            {
                "entry_cash": compute_cash_flow(entry_trade),
                "is_purchase": parse_action(entry_trade).isin("BUY", "BTO"),
            }
        )
        .withColumn("cash", col("entry_cash") + exit_cash)
        .groupBy(CAMPAIGN_KEY)
        .agg(
            bool_and(is_closed()).alias("is_finished"),
            expr("count_if(cash IS NULL) AS unreadable_legs"),
            expr(
                "IF(count_if(cash IS NULL) = 0, try_sum(IF(is_purchase, -entry_cash, 0)), NULL) AS invested"
            ),
            expr("IF(count_if(cash IS NULL) = 0, try_sum(cash), NULL) AS profit"),
            days_held.alias("days_held"),
        )
        .filter("is_finished")
        .withColumn(
            "growth",
            expr(
                f"IF(invested > 0 AND profit > -invested AND days_held > 0, {growth_expr}, NULL)"
            ),
        )
        .withColumn("annual_growth", expr("IF(growth < double('inf'), growth, NULL)"))
        .drop("is_finished", "growth")
    )
