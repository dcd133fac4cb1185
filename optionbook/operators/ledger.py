"""Trade ledger queries: leg filters, trade lookups and positional slices.

A campaign is a group of legs with the same portfolio, symbol and trade number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    size,
    sort_array,
    transform,
    when,
)

from optionbook.functions.values import is_blank
from optionbook.operators.keyed import look_up, broadcast_if_small
from optionbook.sources.storage import checkpoint_df
from optionbook.sources.tables import require_columns

CAMPAIGN_KEY = ["portfolio_id", "symbol", "trade_no"]
SLICE_COLUMNS = ("symbol", "position_code", "is_closed", "entry_trade", "exit_trade")

_PAGE_ROWS = 64
_PAGES_PER_LIST = 65_536


def is_closed() -> Column:
    """Return true only if ``is_closed`` is exactly ``Y``. Null, ``y`` and ``Y `` count as open."""
    return expr("is_closed <=> 'Y'")


def is_open_short_call() -> Column:
    return col("position_code").eqNullSafe("SC") & ~is_closed()


def where_closed(legs: DataFrame) -> DataFrame:
    return legs.filter(is_closed())


def where_open(legs: DataFrame) -> DataFrame:
    return legs.filter(~is_closed())


def where_position(legs: DataFrame, *codes: str) -> DataFrame:
    """Filter to legs that exactly match one of the given position codes (SC, SP, LC, LP or LNG)."""
    return legs.filter(col("position_code").isin(*codes))


def summarise_trade_numbers(legs: DataFrame) -> DataFrame:
    """Return the maximum trade number, campaign count and leg count per portfolio and symbol."""
    return (
        legs.filter(~is_blank(col("symbol")))
        .groupBy(*CAMPAIGN_KEY)
        .count()
        .groupBy("portfolio_id", "symbol")
        .agg(
            F.max("trade_no").alias("max_trade_no"),
            count("trade_no").alias("campaigns"),
            F.sum("count").alias("legs"),
        )
    )


def find_campaigns(df: DataFrame, legs: DataFrame, symbol: str = "symbol") -> DataFrame:
    """Look up each row in the ledger by portfolio, symbol and, optionally, a positive ``trade_no``.

    Adds ``in_ledger``, whether any leg matches, and ``newest_no``, the highest positive
    trade number among the matching legs.
    """
    campaign_index = (
        legs.selectExpr(
            "portfolio_id",
            f"symbol AS {symbol}",
            "IF(trade_no > 0, trade_no, NULL) AS trade_no",
        )
        .selectExpr(
            "*",
            "explode(IF(trade_no IS NULL, array(0L), array(0L, trade_no))) AS _asked",
        )
        .groupBy("portfolio_id", symbol, "_asked")
        .agg(F.max("trade_no").alias("newest_no"), lit(True).alias("in_ledger"))
    )
    keyed_rows = df.selectExpr("*", "coalesce(trade_no, 0) AS _asked")
    return (
        look_up(keyed_rows, campaign_index, ["portfolio_id", symbol, "_asked"])
        .drop("_asked")
        .fillna(False, "in_ledger")
    )


def _request_rejection_reason() -> Column:
    return when(is_blank(col("symbol")), "blank_symbol").when(
        col("trade_no") <= 0, "bad_trade_no"
    )


def resolve_trade_requests(requests: DataFrame, legs: DataFrame) -> DataFrame:
    """Return the legs of each requested campaign, or all legs for the symbol if no trade number is given."""
    valid_requests = requests.filter(_request_rejection_reason().isNull()).select(
        "request_id", *CAMPAIGN_KEY
    )
    symbol_matches = (
        valid_requests.filter("trade_no IS NULL")
        .drop("trade_no")
        .join(legs, ["portfolio_id", "symbol"])
    )
    return valid_requests.join(legs, CAMPAIGN_KEY).unionByName(symbol_matches)


def find_unmatched_trade_requests(requests: DataFrame, legs: DataFrame) -> DataFrame:
    """Return invalid or unmatched requests with a ``reason`` and, for valid requests, a ``message``."""
    message = concat(
        lit("No trades found for symbol '"),
        "symbol",
        lit("'"),
        expr("coalesce(' with ID=' || trade_no, '')"),
    )
    return (
        find_campaigns(requests, legs)
        .withColumn(
            "reason", _request_rejection_reason().when(~col("in_ledger"), "not_found")
        )
        .filter("reason IS NOT NULL")
        .select(
            *requests.columns,
            "reason",
            when(col("reason") == "not_found", message).alias("message"),
        )
    )


def slice_rows(
    df: DataFrame,
    columns: Sequence[str] = (),
    start_row: int = 0,
    end_row: int | None = None,
) -> DataFrame:
    """Return rows ``start_row:end_row`` per portfolio from any sheet table, selecting ``columns`` (default: all)."""
    require_columns(df, columns)
    rows = df
    if min(start_row, end_row or 0) < 0:
        rows = look_up(
            df,
            df.groupBy("portfolio_id").agg(count("*").alias("_size")),
            ["portfolio_id"],
        )
    for bound, comparison in ((start_row, ">="), (end_row, "<")):
        if bound is not None:
            rows = rows.filter(
                f"row_pos {comparison} {bound}" + (" + _size" if bound < 0 else "")
            )
    return rows.select(*(columns or df.columns))


def unknown_names(names: Column, known_names: Sequence[str]) -> Column:
    """Return the sorted, distinct names not in ``known_names``. Null names are reported as empty strings."""
    normalised_names = transform(
        coalesce(names, array()), lambda name: coalesce(name, lit(""))
    )
    return sort_array(array_except(normalised_names, lit(list(known_names))))


def is_listed(names: Column, name: str) -> Column:
    """Return whether an array of column names includes ``name``. A null or empty array matches all names."""
    return names.isNull() | (size(names) == 0) | array_contains(names, name)


def find_invalid_slice_requests(
    requests: DataFrame, allowed_columns: Sequence[str] = SLICE_COLUMNS
) -> DataFrame:
    """Return slice requests for columns outside ``allowed_columns``, listing them in ``unknown_columns``."""
    unknown_columns = unknown_names(col("column_names"), allowed_columns)
    return requests.withColumn("unknown_columns", unknown_columns).filter(
        "size(unknown_columns) > 0"
    )


def resolve_slice_requests(
    requests: DataFrame, df: DataFrame, allowed_columns: Sequence[str] = SLICE_COLUMNS
) -> DataFrame:
    """Return rows ``start_row:end_row`` of each request's portfolio, with unrequested columns set to null.

    Bounds follow Python slice semantics. Rows are bucketed into small pages and each request joins
    only to the pages it overlaps, so the range join scales with result size rather than portfolio size.
    """
    portfolio_sizes = checkpoint_df(
        df.groupBy("portfolio_id").agg(
            expr("count(*) AS _size"), expr("max(row_pos) AS _max")
        )
    )
    valid_requests = requests.filter(
        size(unknown_names(col("column_names"), allowed_columns)) == 0
    )
    # Clamp positions beyond the row count to the last page. These only occur in sheets with gaps.
    first_page, last_page, row_page = (
        f"least({pos_column}, _size) div {_PAGE_ROWS}"
        for pos_column in ("_first", "_last", "row_pos")
    )
    request_pages = (
        valid_requests.join(portfolio_sizes, "portfolio_id")
        .selectExpr(
            "request_id",
            "portfolio_id",
            "column_names",
            "_size",
            "greatest(IF(start_row < 0, start_row + _size, start_row), 0) AS _first",
            "least(IF(end_row < 0, end_row + _size, end_row) - 1, _max) AS _last",
        )
        .filter("_first <= _last")
        .selectExpr(
            "*",
            f"explode(sequence({first_page}, {last_page}, {_PAGES_PER_LIST})) AS _from",
        )
        .selectExpr(
            "*",
            f"explode(sequence(_from, least(_from + {_PAGES_PER_LIST - 1}, {last_page}))) AS _page",
        )
    )
    rows = df.join(
        broadcast_if_small(portfolio_sizes.filter("_max >= _size")),
        "portfolio_id",
        "left",
    )
    rows = rows.selectExpr(
        "portfolio_id", "row_pos", f"{row_page} AS _page", *allowed_columns
    )
    masked_columns = [
        when(is_listed(col("column_names"), name), col(name)).alias(name)
        for name in allowed_columns
    ]
    return (
        request_pages.join(rows, ["portfolio_id", "_page"])
        .filter("row_pos BETWEEN _first AND _last")
        .select("request_id", "row_pos", *masked_columns)
    )
