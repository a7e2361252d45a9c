"""Train a conversion propensity model on clicks and evaluate it on the most recent days."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.jobs.ads.attribution import with_converted
from clickmill.operators import logistic
from clickmill.operators.lookup import lookup_join
from clickmill.sinks.append import AppendTable
from clickmill.sources.shop import create_parquet_source
from clickmill.sources.source import Source
from clickmill.workspace import Workspace, scratch

FEATURES = ("gid", "acid", "offer_id")

SCORES = AppendTable(
    "tid BIGINT, ts BIGINT, converted BOOLEAN, probability DOUBLE, baseline DOUBLE"
)
EVALUATION = AppendTable(
    "examples BIGINT, log_loss DOUBLE, baseline_log_loss DOUBLE", format="json"
)

_log = logging.getLogger(__name__)


def learn_propensity(
    spark: SparkSession,
    ad_clicks: Source,
    ad_conversions: Source,
    output: str,
    held_out_days: int = 2,
) -> DataFrame:
    """Fit a conversion model with the latest days held out, score those days, and return the evaluation metrics.

    Writes the `model`, the held-out `scores` and the `evaluation` under `output`. The evaluation compares the
    model's log loss with that of a baseline: the smoothed conversion rate of the click's traffic group.
    """
    clicks = with_converted(ad_clicks.read(spark), ad_conversions.read(spark))
    deduped_clicks = clicks.groupBy("tid", "ts", "day", "converted").agg(
        *(F.min(name).alias(name) for name in FEATURES)
    )
    scores_table = SCORES.at(f"{output}/scores")
    evaluation_table = EVALUATION.at(f"{output}/evaluation")
    with scratch(spark, "propensity_examples") as workspace:
        examples = workspace.save(deduped_clicks.filter("tid IS NOT NULL"))
        latest_days = (
            examples.select("day").distinct().orderBy(F.desc("day")).take(held_out_days)
        )
        is_held_out = F.col("day") >= min(
            (row.day for row in latest_days), default=dt.date.max
        )
        training_set = examples.filter(~is_held_out)
        logistic.fit(training_set, "converted", FEATURES, f"{output}/model")
        predictions = logistic.score(
            examples.filter(is_held_out), FEATURES, f"{output}/model"
        )
        baseline_rates = training_set.groupBy("gid").agg(
            F.expr("(count_if(converted) + 1) / (count(*) + 2) AS baseline")
        )
        scores_table.append(
            lookup_join(predictions, baseline_rates, ["gid"], match_nulls=True).fillna(
                {"baseline": 0.5}
            )
        )
    evaluation_table.append(
        scores_table.read(spark).agg(
            F.count("*").alias("examples"),
            logistic.log_loss("converted", "probability").alias("log_loss"),
            logistic.log_loss("converted", "baseline").alias("baseline_log_loss"),
        )
    )
    return evaluation_table.read(spark)


def conversion_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the stored clicks and return the conversion probability of each click in the last two days."""
    output = Workspace(spark, "learn_propensity").root
    evaluation = learn_propensity(
        spark,
        create_parquet_source(data_dir, "ad_clicks"),
        create_parquet_source(data_dir, "ad_conversions"),
        output,
    )
    _log.info("held-out clicks: %s, log loss: %s, baseline: %s", *evaluation.first())
    return SCORES.at(f"{output}/scores").read(spark).drop("baseline")
