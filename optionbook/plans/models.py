"""Training and scoring jobs for the assignment risk and missing ask models."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from optionbook.functions.market_time import market_timestamp
from optionbook.operators import models
from optionbook.operators.market_data import LINE_KEY
from optionbook.plans.defaults import BUSINESS_DAY, HOLDOUT_FROM
from optionbook.sources.storage import JobRun
from optionbook.sources.tables import DataDir, read_table


def assignment_risk_model(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    holdout_from: date = HOLDOUT_FROM,
) -> DataFrame:
    """Train a model of short call assignment probability on past expiries, and score the open calls.

    Calls that expired on or after ``holdout_from`` are held out from training and scored. Writes the
    ``model``, the ``scores`` from the reloaded model, and ``holdout_quality.json``.
    """
    run = JobRun(
        spark,
        out_dir,
        "assignment_risk_model",
        data_dir=data_dir,
        holdout_from=holdout_from,
    )
    examples = models.build_assignment_examples(
        read_table(spark, data_dir, "trade_legs"), holdout_from
    )
    if not run.has("model"):
        run.write_whole("model", models.fit_assignment_model(examples).save)
    scores = run.table(
        "scores",
        models.score_assignments(
            LogisticRegressionModel.load(run.path("model")), examples
        ),
    )
    run.note("holdout_quality", lambda: models.holdout_quality(scores))
    return scores


def missing_ask_model(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    business_day: date = BUSINESS_DAY,
) -> DataFrame:
    """Estimate asks for the business day's chain lines from earlier days, as a better imputed value than zero.

    Writes the fitted ``spreads``, the ``estimates``, and ``errors.json``, which compares the estimates with
    a baseline that adds a single median spread to every bid.
    """
    run = JobRun(
        spark,
        out_dir,
        "missing_ask_model",
        data_dir=data_dir,
        business_day=business_day,
    )
    feed = read_table(spark, data_dir, "option_chain")
    is_historical = col("fetched_at") < market_timestamp(lit(business_day), 0)
    training = models.prepare_bid_lines(feed.filter(is_historical))
    spreads = run.table("spreads", models.fit_spreads(training))
    estimates = run.table(
        "estimates",
        models.estimate_asks(
            models.prepare_bid_lines(feed.filter(~is_historical)), spreads
        ),
    )
    run.note("errors", lambda: models.evaluate_ask_estimates(estimates, training))
    return estimates.select(*LINE_KEY, "bid", "ask", "estimated_ask")
