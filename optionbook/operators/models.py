"""Lightweight models for predicting assignment probability and imputing the ask of a one-sided quote."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    broadcast,
    coalesce,
    col,
    count,
    datediff,
    expr,
    greatest,
    least,
    lit,
    log,
    sqrt,
    when,
)

from optionbook.functions.market_time import market_date
from optionbook.functions.trade_text import premium_follows_at, parse_premium
from optionbook.operators.ledger import is_closed, where_position
from optionbook.operators.market_data import LINE_KEY

_FEATURE_COUNT = 5
_MIN_LINES_PER_BAND = 8


def _clip(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))


def _entry_features() -> Column:
    """Build features from a call's log-moneyness at entry, scaled by time to expiry and by premium."""
    spot = col("entry_und_price")
    entry_trade = col("entry_trade")
    days_to_expiry = greatest(
        datediff("exp_date", market_date(col("entry_fill_time"))), lit(1)
    )
    log_moneyness = log(col("strike_price").cast("double")) - log(spot)
    time_scaled = asinh(3 * log_moneyness / sqrt(days_to_expiry / 365))
    premium_scaled = asinh(
        log_moneyness / _clip(parse_premium(entry_trade) / spot, 1e-4, 1.0)
    )
    has_premium = premium_follows_at(entry_trade).cast("double")
    return array(
        time_scaled,
        time_scaled * has_premium,
        premium_scaled * has_premium,
        has_premium,
        log(days_to_expiry),
    )


def build_assignment_examples(legs: DataFrame, holdout_start: date) -> DataFrame:
    """Return short calls with entry-time ``features`` and a ``leg_set`` of train, holdout (by expiry) or open."""
    assigned = when(
        is_closed(),
        expr("CASE exit_trade WHEN 'Assignment' THEN 1 WHEN 'Expiration' THEN 0 END"),
    )
    leg_set = (
        when(~is_closed(), "open")
        .when(col("exp_date") < holdout_start, "train")
        .otherwise("holdout")
    )
    return (
        where_position(legs, "SC")
        .filter(
            "exp_date IS NOT NULL AND entry_fill_time IS NOT NULL AND strike_price > 0 AND entry_und_price > 0"
        )
        .filter(~is_closed() | assigned.isNotNull())
        .select(
            "leg_id",
            leg_set.alias("leg_set"),
            assigned.alias("assigned"),
            _entry_features().alias("features"),
        )
    )


def fit_assignment_model(examples: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression on the training set.

    One all-zero example per class is added as a prior, so a model can be fitted even when the
    training set is empty or contains only one class.
    """
    prior = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        "int(id)", f"array_repeat(0D, {_FEATURE_COUNT})"
    )
    training = (
        examples.filter("leg_set = 'train'").select("assigned", "features").union(prior)
    )
    regression = LogisticRegression(
        labelCol="assigned", regParam=0.01, maxIter=20, tol=1e-4
    )
    return regression.fit(training.withColumn("features", array_to_vector("features")))


def score_assignments(model: LogisticRegressionModel, examples: DataFrame) -> DataFrame:
    """Predict the assignment ``probability`` for every example outside the training set."""
    scoring_examples = examples.filter("leg_set != 'train'").withColumn(
        "features", array_to_vector("features")
    )
    probability = vector_to_array("probability")[1].alias("probability")
    return model.transform(scoring_examples).select(
        "leg_id", "leg_set", "assigned", probability
    )


def holdout_quality(scores: DataFrame) -> dict[str, float | None]:
    """Return the holdout set's size, actual and predicted assignment rates, and area under the ROC curve."""
    holdout = scores.filter("leg_set = 'holdout'")
    metric_exprs = [
        "count(*) AS legs",
        "avg(assigned) AS assigned_share",
        "avg(probability) AS mean_probability",
    ]
    metrics = holdout.selectExpr(*metric_exprs).first().asDict()
    has_both_classes = 0 < (metrics["assigned_share"] or 0) < 1
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol="assigned"
    )
    return {
        **metrics,
        "area_under_roc": evaluator.evaluate(holdout) if has_both_classes else None,
    }


def prepare_bid_lines(feed: DataFrame) -> DataFrame:
    """Deduplicate chain lines that have a bid, adding their bands and, if the ask is valid, their ``spread``.

    Spreads widen with price and narrow with open interest. Both are binned into a fixed number of
    logarithmic bands: 121 for the bid and 33 for open interest, including one for unknown values.
    """
    lines = (
        feed.filter("bid >= 0")
        .select(*LINE_KEY, "bid", "ask", "open_interest")
        .distinct()
    )
    return lines.selectExpr(
        *LINE_KEY,
        "bid",
        "ask",
        "IF(ask >= bid, ask - bid, NULL) AS spread",
        "int(least(3 * log2(1 + 100 * bid), 120)) AS bid_band",
        "IF(open_interest >= 0, int(least(log2(1D + open_interest), 31)), -1) AS interest_band",
    )


def fit_spreads(lines: DataFrame) -> DataFrame:
    """Compute the median spread per band pair, per bid band and overall; a null band marks a rollup total.

    The median minimises absolute error. Spreads are first rounded to three significant digits and
    counted, so medians are computed over small histograms instead of individual lines.
    """
    rounding_unit = "pow(10, floor(log10(greatest(spread, 1e-4))) - 2)"
    return (
        lines.filter("spread IS NOT NULL")
        .groupBy(
            "bid_band",
            "interest_band",
            expr(f"rint(spread / {rounding_unit}) * {rounding_unit} AS spread"),
        )
        .agg(count("*").alias("seen"))
        .rollup("bid_band", "interest_band")
        .agg(
            expr("percentile(spread, 0.5, seen) AS median"),
            F.sum("seen").alias("lines"),
        )
        .filter(f"interest_band IS NULL OR lines >= {_MIN_LINES_PER_BAND}")
    )


def estimate_asks(lines: DataFrame, spreads: DataFrame) -> DataFrame:
    """Add ``estimated_ask`` using the median spread of the most granular bands with enough data.

    The bands cap ``spreads`` at about 4,000 rows, so it is safe to broadcast.
    """
    band_pair_medians = spreads.filter("interest_band IS NOT NULL").selectExpr(
        "bid_band", "interest_band", "median AS by_both"
    )
    bid_band_medians = spreads.filter("interest_band IS NULL").selectExpr(
        "bid_band", "median AS by_bid"
    )
    global_median = (
        spreads.filter("bid_band IS NULL")
        .agg(coalesce(F.max("median"), lit(0.0)))
        .scalar()
    )
    return (
        lines.join(broadcast(band_pair_medians), ["bid_band", "interest_band"], "left")
        .join(broadcast(bid_band_medians), "bid_band", "left")
        .select(
            *lines.columns,
            (col("bid") + coalesce("by_both", "by_bid", global_median)).alias(
                "estimated_ask"
            ),
        )
    )


def evaluate_ask_estimates(
    estimates: DataFrame, training: DataFrame
) -> dict[str, float | None]:
    """Return the mean absolute error of the estimates and of a baseline of bid plus median training spread."""
    median_spread = (
        training.groupBy("spread")
        .count()
        .selectExpr("coalesce(percentile(spread, 0.5, count), 0)")
        .scalar()
    )
    estimates = estimates.withColumn("baseline_ask", col("bid") + median_spread)
    metrics = estimates.filter("spread IS NOT NULL").selectExpr(
        "count(*) AS lines",
        "avg(abs(estimated_ask - ask)) AS mean_absolute_error",
        "avg(abs(baseline_ask - ask)) AS baseline_mean_absolute_error",
    )
    return metrics.first().asDict()
