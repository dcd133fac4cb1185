"""Match each expiring short call position to the ledger leg it closes.

Positions are processed in sheet order, and each leg can be matched at most once:

* A tranche (``QZVX_20.1``) matches the open short call in its campaign that has the same expiry and
  strike and whose premium is nearest its book price.
* A plain position (``QZVX_20`` or ``QZVX``) matches the campaign's only open short call, regardless
  of expiry and strike. It is left unmatched if several are open.

A typical holding is processed with a sequential fold. Holdings too large for one task use a
distributed plan, which works because only tranches of the same contract depend on each other. A plain
position can only match a campaign's last remaining leg, leaving none for later positions. Legs are
therefore allocated to tranches per contract first, and the remaining results are derived by
aggregating the order key (``turn``) at which each leg was allocated.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    col,
    desc,
    expr,
    row_number,
    struct,
)

from optionbook.functions.trade_text import parse_premium
from optionbook.functions.values import once
from optionbook.operators.draft import MAX_GROUP_ROWS, allocate_legs
from optionbook.operators.holdings import (
    MAX_HOLDING_ROWS,
    choose_call,
    apply_per_holding,
    explode_choices,
)
from optionbook.operators.keyed import look_up
from optionbook.operators.ledger import where_open, where_position
from optionbook.operators.positions import with_trade_keys
from optionbook.operators.updates import EXERCISE, EXPIRATION
from optionbook.sources.storage import checkpoint_df

CAMPAIGN_KEY = ["portfolio_id", "ticker", "trade_no"]
EXPIRY_KEY = [*CAMPAIGN_KEY, "sc_exp_date"]
CONTRACT_KEY = [*EXPIRY_KEY, "sc_strike_price"]

POSITION_COLUMNS = [
    "row_id",
    "portfolio_id",
    "row_pos",
    "symbol",
    "sc_exp_date",
    "sc_strike_price",
    "sc_book_price",
]
FATAL_STATUSES = ("bad_symbol", "unknown_trade", "ambiguous")

_MAX_ORDER_SENTINEL = f"struct({2**63 - 1} AS row_pos, {2**63 - 1} AS row_id)"

_STATUS_SQL = """CASE
    WHEN key_status = 'bad_symbol' THEN key_status
    WHEN sc_exp_date IS NULL THEN 'no_contract'
    WHEN key_status = 'unknown_trade' THEN key_status
    WHEN (turn <= campaign_open_until) IS NOT TRUE THEN 'no_open_leg'
    WHEN NOT has_tranche THEN IF(turn = campaign_open_until, 'closed', 'ambiguous')
    WHEN drafted_leg_id IS NOT NULL THEN 'closed'
    WHEN (turn <= expiry_open_until) IS NOT TRUE THEN 'no_expiry_match'
    WHEN (turn <= contract_open_until) IS NOT TRUE THEN 'no_strike_match'
    ELSE 'no_premium' END"""


def open_short_calls(legs: DataFrame) -> DataFrame:
    """Return the ledger's open short calls with their ``premium``, renaming join keys to match the snapshot."""
    return where_position(where_open(legs), "SC").select(
        "leg_id",
        "portfolio_id",
        "row_pos",
        "trade_no",
        col("symbol").alias("ticker"),
        col("exp_date").alias("sc_exp_date"),
        col("strike_price").alias("sc_strike_price"),
        parse_premium(col("entry_trade")).alias("premium"),
    )


def match_positions(
    positions: DataFrame,
    legs: DataFrame,
    holding_rows: int = MAX_HOLDING_ROWS,
    group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Return the positions with their campaign, a match ``status`` and, if ``closed``, the matched ``leg_id``.

    The other statuses are, in order of precedence: ``bad_symbol``, ``no_contract``, ``unknown_trade``,
    ``no_open_leg``, ``ambiguous``, ``no_expiry_match``, ``no_strike_match`` and ``no_premium``. The two
    row limits affect only how the work is distributed, never the result.
    """
    match_by_contract = partial(_match_by_contract, group_rows=group_rows)
    return apply_per_holding(
        positions, legs, _match_sequentially, match_by_contract, holding_rows
    )


def _match_sequentially(holdings: DataFrame) -> DataFrame:
    def match_position(acc: Column, position: Column) -> Column:
        def record_choice(choice: Column) -> Column:
            leg_id = choice["call"]["leg_id"]
            available_calls = F.filter(
                acc["free"], lambda call: ~call["leg_id"].eqNullSafe(leg_id)
            )
            choices = array_append(
                acc["made"],
                struct(choice["status"].alias("status"), leg_id.alias("leg_id")),
            )
            return struct(available_calls.alias("free"), choices.alias("made"))

        return once(choose_call(position, acc["free"]), record_choice)

    initial = expr(
        "struct(calls AS free, CAST(array() AS array<struct<status: string, leg_id: bigint>>) AS made)"
    )
    return explode_choices(
        holdings, aggregate("positions", initial, match_position)["made"]
    )


def _match_by_contract(
    positions: DataFrame, legs: DataFrame, group_rows: int
) -> DataFrame:
    keyed_positions = checkpoint_df(
        with_trade_keys(positions, legs).selectExpr(
            "*", "struct(row_pos, row_id) AS turn"
        )
    )
    eligible = keyed_positions.filter("key_status = 'ok' AND sc_exp_date IS NOT NULL")
    calls = checkpoint_df(
        _allocate_to_tranches(
            eligible.filter("has_tranche"), open_short_calls(legs), group_rows
        )
    )

    allocated = calls.filter(f"taken_at < {_MAX_ORDER_SENTINEL}").selectExpr(
        "taken_at.row_id", "leg_id AS drafted_leg_id"
    )
    audit = look_up(
        keyed_positions,
        _find_last_campaign_legs(eligible.filter("NOT has_tranche"), calls),
        CAMPAIGN_KEY,
    )
    audit = look_up(
        audit,
        calls.groupBy(EXPIRY_KEY).agg(F.max("taken_at").alias("expiry_open_until")),
        EXPIRY_KEY,
    )
    audit = look_up(
        audit,
        calls.groupBy(CONTRACT_KEY).agg(F.max("taken_at").alias("contract_open_until")),
        CONTRACT_KEY,
    )
    return (
        audit.join(allocated, "row_id", "left")
        .withColumn("status", expr(_STATUS_SQL))
        .withColumn(
            "leg_id",
            expr(
                "IF(status = 'closed', IF(has_tranche, drafted_leg_id, last_leg_id), NULL)"
            ),
        )
        .select(*positions.columns, "ticker", "trade_no", "status", "leg_id")
    )


def _allocate_to_tranches(
    tranches: DataFrame, calls: DataFrame, group_rows: int
) -> DataFrame:
    """Return every call with the order key at which it is allocated to a tranche, ignoring plain positions."""
    has_contract_key = "sc_exp_date IS NOT NULL AND sc_strike_price IS NOT NULL"
    bids = tranches.filter(has_contract_key).selectExpr(
        *CONTRACT_KEY, "row_pos", "row_id", "sc_book_price AS price"
    )
    return (
        allocate_legs(bids, calls.filter(has_contract_key), CONTRACT_KEY, group_rows)
        .unionByName(
            calls.filter(f"NOT ({has_contract_key})"), allowMissingColumns=True
        )
        .selectExpr(
            *CONTRACT_KEY,
            "leg_id",
            f"coalesce(taken_by, {_MAX_ORDER_SENTINEL}) AS taken_at",
        )
    )


def _find_last_campaign_legs(plain_positions: DataFrame, calls: DataFrame) -> DataFrame:
    """Return each campaign's last remaining leg and the order key at which it is matched.

    The leg goes to the first plain position processed while it is the only one open, provided that
    position precedes the tranche the leg would otherwise be allocated to.
    """
    reverse_rank = row_number().over(
        Window.partitionBy(CAMPAIGN_KEY).orderBy(desc("taken_at"), "leg_id")
    )
    last_legs = (
        calls.withColumn("place", reverse_rank)
        .filter("place <= 2")
        .groupBy(CAMPAIGN_KEY)
        .agg(
            expr("max(IF(place = 1, leg_id, NULL)) AS last_leg_id"),
            expr("max(IF(place = 2, taken_at, NULL)) AS alone_after"),
            expr("max(taken_at) AS alone_until"),
        )
    )
    first_plain_matches = (
        look_up(plain_positions, last_legs, CAMPAIGN_KEY, "inner")
        .filter("(alone_after IS NULL OR alone_after < turn) AND turn < alone_until")
        .groupBy(CAMPAIGN_KEY)
        .agg(F.min("turn").alias("plain_turn"))
    )
    return last_legs.join(first_plain_matches, CAMPAIGN_KEY, "left").selectExpr(
        *CAMPAIGN_KEY,
        "last_leg_id",
        "coalesce(plain_turn, alone_until) AS campaign_open_until",
    )


def with_progress(audit: DataFrame) -> DataFrame:
    """Add ``progress``: ``handled`` before a portfolio's first fatal status, ``halted`` at it, then ``unreached``.

    No position depends on a later one, so the handled rows match those of a run that stops at that status.
    """
    first_failures = (
        audit.filter(col("status").isin(*FATAL_STATUSES))
        .groupBy("portfolio_id")
        .agg(expr("min(struct(row_pos, row_id)) AS _halt"))
    )
    progress = """CASE WHEN struct(row_pos, row_id) > _halt THEN 'unreached'
        WHEN row_id = _halt.row_id THEN 'halted' ELSE 'handled' END"""
    return look_up(audit, first_failures, ["portfolio_id"]).selectExpr(
        *audit.columns, f"{progress} AS progress"
    )


def summarise_progress(audit: DataFrame) -> DataFrame:
    """Summarise close-out progress per portfolio from the output of ``with_progress``."""
    return audit.groupBy("portfolio_id").agg(
        expr("count(*) AS expired_rows"),
        expr("count_if(progress = 'handled' AND status = 'closed') AS closed_rows"),
        expr("count_if(progress = 'handled' AND status != 'closed') AS skipped_rows"),
        expr("count_if(progress = 'unreached') AS unreached_rows"),
        expr("max(IF(progress = 'halted', row_id, NULL)) AS halted_row_id"),
        expr("max(IF(progress = 'halted', status, NULL)) AS halt_status"),
    )


def build_long_option_exits(
    legs: DataFrame, close_prices: DataFrame, expiry_date: date
) -> DataFrame:
    """Build ``close_legs`` input for open long options expiring on the date, based on each ticker's close price."""
    expiring_legs = (
        where_position(where_open(legs), "LC", "LP")
        .filter(col("exp_date") == expiry_date)
        .filter("strike_price IS NOT NULL")
        .selectExpr(
            "leg_id",
            "symbol AS ticker",
            "position_code",
            "exp_date",
            "double(strike_price) AS strike",
        )
    )
    in_the_money = (
        "IF(position_code = 'LC', close_price > strike, close_price < strike)"
    )
    return look_up(expiring_legs, close_prices, ["ticker"], "inner").selectExpr(
        "leg_id",
        "close_price AS und_price",
        "exp_date AS exit_date",
        f"IF({in_the_money}, '{EXERCISE}', '{EXPIRATION}') AS exit_trade",
    )
