"""Streaming jobs that maintain tables from the quote, bar and option chain feeds."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    col,
    expr,
    lit,
    pmod,
    unix_date,
    unix_micros,
    when,
    window,
    xxhash64,
)

from optionbook.functions.market_time import (
    SECONDS_PER_DAY,
    in_regular_session,
    market_date,
)
from optionbook.functions.quotes import option_quote
from optionbook.operators.keyed import (
    Aggregate,
    bitmap_bit_mask,
    earliest,
    broadcast_if_small,
    bitmap_word_index,
)
from optionbook.operators.market_data import (
    LINE_KEY,
    LISTED_CONTRACT_KEY,
    with_best_price,
)
from optionbook.operators.short_calls import (
    find_first_asks_within_limit,
    select_monitored_calls,
)
from optionbook.operators.updates import Transform
from optionbook.sources.partitioned import ROWS_PER_PARTITION
from optionbook.sources.storage import JobRun, checkpoint_df
from optionbook.sources.tables import DataDir, read_table, stream_table
from optionbook.streaming.runner import upsert_stream

_NUM_TICKER_PARTITIONS = 16


def _reduce_by_key(aggregate: Aggregate, *keys: str) -> Transform:
    """Build a transform that groups by ``keys`` and applies ``aggregate`` to every other column."""
    return lambda df: df.groupBy(*keys).agg(
        *(aggregate(c).alias(c) for c in df.columns if c not in keys)
    )


def equity_price_stream(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Upsert each ticker's latest valid price into ``prices``. A failed fetch marks it stale but never clears it."""
    run = JobRun(spark, out_dir, "equity_price_stream", data_dir=data_dir)
    quotes = (
        with_best_price(stream_table(spark, data_dir, "equity_quotes"))
        .selectExpr("ticker", "struct(fetched_at, quote_id, price) AS seen")
        .selectExpr("*", "IF(seen.price IS NULL, NULL, seen) AS priced")
    )
    ticker_partition = pmod(xxhash64("ticker"), lit(_NUM_TICKER_PARTITIONS))
    return upsert_stream(
        quotes,
        run,
        "prices",
        _reduce_by_key(F.max, "ticker"),
        ticker_partition,
        poll_seconds,
    ).selectExpr(
        "ticker",
        "priced.price",
        "priced.fetched_at AS priced_at",
        "seen.fetched_at AS last_seen_at",
        "seen.price IS NULL AS is_stale",
    )


def quote_failure_stream(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Track the quote provider's success rate per 15-minute window in ``periods``, and flag outages.

    Unlike latest values, counts would be inflated by duplicate deliveries. To keep them idempotent, ``seen``
    stores a bitmap with one bit per quote ID, and the windows affected by a batch are recounted from
    their daily partitions. A window's counts never decrease, so the maximum is the current value.
    """
    run = JobRun(spark, out_dir, "quote_failure_stream", data_dir=data_dir)
    metric_conditions = {
        "requests": "true",
        "request_errors": "fetch_error IS NOT NULL",
        "unpriced": "fetch_error IS NULL AND price IS NULL",
    }
    bit_masks = with_best_price(stream_table(spark, data_dir, "equity_quotes")).select(
        window("fetched_at", "15 minutes")["start"].alias("period_start"),
        bitmap_word_index("quote_id"),
        *(
            bitmap_bit_mask("quote_id", condition).alias(metric)
            for metric, condition in metric_conditions.items()
        ),
    )
    merge_bitmaps = _reduce_by_key(bit_or, "period_start", "word")
    day = expr(f"unix_seconds(period_start) div {SECONDS_PER_DAY}").alias("day")

    def recount_windows(batch: DataFrame) -> DataFrame:
        bitmaps = checkpoint_df(merge_bitmaps(batch))
        bitmaps.select("*", day).write.partitionBy("day").mode("append").parquet(
            run.path("seen")
        )
        partition_paths = [
            run.path(f"seen/day={row.day}")
            for row in bitmaps.select(day).distinct().collect()
        ]
        stored_bitmaps = (
            spark.read.schema(bitmaps.schema).parquet(*partition_paths)
            if partition_paths
            else bitmaps
        )
        affected_bitmaps = merge_bitmaps(
            stored_bitmaps.join(
                broadcast_if_small(bitmaps.select("period_start").distinct()),
                "period_start",
                "left_semi",
            )
        )
        return affected_bitmaps.groupBy("period_start").agg(
            *(F.sum(bit_count(metric)).alias(metric) for metric in metric_conditions)
        )

    return (
        upsert_stream(
            bit_masks,
            run,
            "periods",
            _reduce_by_key(F.max, "period_start"),
            day,
            poll_seconds,
            derive=recount_windows,
        )
        .selectExpr(
            "*", "(requests - request_errors - unpriced) / requests AS success_rate"
        )
        .selectExpr("*", "success_rate < 0.5 AS is_outage")
    )


def daily_close_stream(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Upsert the latest close and the regular-session close for each ticker and day into ``closes``."""
    run = JobRun(spark, out_dir, "daily_close_stream", data_dir=data_dir)
    bar_time = col("bar_time")
    bar = expr("IF(close_price IS NULL, NULL, struct(bar_time, bar_id, close_price))")
    bars = stream_table(spark, data_dir, "minute_bars").select(
        "ticker",
        market_date(bar_time).alias("bar_date"),
        bar.alias("last_bar"),
        when(in_regular_session(bar_time), bar).alias("session_bar"),
    )
    select_latest_bars = _reduce_by_key(F.max, "ticker", "bar_date")
    return upsert_stream(
        bars, run, "closes", select_latest_bars, unix_date("bar_date"), poll_seconds
    ).selectExpr(
        "ticker",
        "bar_date",
        "last_bar.close_price",
        "last_bar.bar_time",
        "session_bar.close_price AS session_close",
    )


def option_quote_stream(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Upsert each contract's quote into ``quotes``, using its first row in the latest fetch that includes it."""
    run = JobRun(spark, out_dir, "option_quote_stream", data_dir=data_dir)
    option_chain = (
        stream_table(spark, data_dir, "option_chain")
        .filter("contract_symbol IS NOT NULL")
        .drop("open_interest")
    )
    newest_first = [bitwise_not(unix_micros("fetched_at")), bitwise_not("fetch_id")]
    select_latest_quotes = partial(
        earliest, keys=LISTED_CONTRACT_KEY, order=[*newest_first, "side", "seq"]
    )
    return (
        upsert_stream(
            option_chain,
            run,
            "quotes",
            select_latest_quotes,
            expr("unix_date(expiry) div 7"),
            poll_seconds,
        )
        .withColumns(option_quote(col("bid"), col("ask"), col("last_price")))
        .select(
            *LISTED_CONTRACT_KEY, "fetch_id", "fetched_at", "bid", "ask", "one_sided"
        )
    )


def buyback_alert_stream(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Record in ``alerts`` the first time each short call's ask was within its buyback limit."""

    def find_alerts(batch: DataFrame) -> DataFrame:
        return find_first_asks_within_limit(
            select_monitored_calls(read_table(spark, data_dir, "snapshot_rows")), batch
        )

    run = JobRun(spark, out_dir, "buyback_alert_stream", data_dir=data_dir)
    option_chain = stream_table(spark, data_dir, "option_chain").select(
        *LINE_KEY, "fetched_at", "contract_symbol", "ask"
    )
    select_earliest_alerts = partial(earliest, keys=["row_id"], order=["line"])
    row_partition = expr(f"row_id div {ROWS_PER_PARTITION}")
    alerts = upsert_stream(
        option_chain,
        run,
        "alerts",
        select_earliest_alerts,
        row_partition,
        poll_seconds,
        derive=find_alerts,
    )
    return alerts.select(
        "row_id",
        "portfolio_id",
        "line.fetch_id",
        "line.fetched_at",
        "line.ask",
        "max_amount",
    )
