"""Logistic regression on categorical features of any cardinality, fitted with grouped aggregations.

A row's log-odds are the sum of one effect per feature. Features are fitted sequentially: a category's effect
is the log ratio of its observed odds to the odds predicted by the earlier features. Noisier features are shrunk
further towards zero (empirical Bayes), so there is no regularization parameter to tune. The model is stored as
a table rather than a vector on one machine, and sums use exact decimals, so training is deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.operators.lookup import lookup_join
from clickmill.plans.reuse import cached
from clickmill.sinks.append import AppendTable

EFFECTS = AppendTable("feature STRING, value BIGINT, effect DOUBLE")

# Clip log-odds to this bound so that probabilities are never exactly 0 or 1.
_MAX_LOG_ODDS = 15
_PROBABILITY = (
    f"1 / (1 + exp(-least(greatest(log_odds, -{_MAX_LOG_ODDS}), {_MAX_LOG_ODDS})))"
)


def fit(
    training_df: DataFrame, label_col: str, features: Sequence[str], path: str
) -> None:
    """Fit a model of the boolean `label_col` on integer `features` and save it to a new `path`.

    Null is treated as a separate category.
    """
    spark = training_df.sparkSession
    model = EFFECTS.at(path)
    if model.batch_ids(spark):
        raise FileExistsError(f"{path} holds a model already")
    counts = (F.count("*").alias("trials"), F.count_if(label_col).alias("hits"))
    with cached(training_df.groupBy(*features).agg(*counts)) as counts_df:
        intercept = (
            "ln((coalesce(sum(hits), 0) + 1) / (coalesce(sum(trials - hits), 0) + 1))"
        )
        model.write(
            counts_df.selectExpr(
                "'' AS feature", "0L AS value", f"{intercept} AS effect"
            ),
            0,
        )
        fitted = _with_base(counts_df, model)
        for batch_id, feature in enumerate(features, 1):
            with cached(_residuals(fitted, feature)) as residuals:
                cardinality, variance = _estimate_prior(residuals)
                model.write(
                    residuals.withColumns(
                        {"feature": F.lit(feature), "effect": _shrunk_effect(variance)}
                    ),
                    batch_id,
                )
            fitted = _with_effect(
                fitted, model.read_batches(spark, [batch_id]), feature, cardinality
            )


def score(df: DataFrame, features: Sequence[str], path: str) -> DataFrame:
    """Add a `probability` column using the model at `path`. Categories unseen in training have no effect."""
    model = EFFECTS.at(path)
    effects = model.read(df.sparkSession)
    effect_count = effects.count()
    scored = _with_base(df, model)
    for feature in features:
        scored = _with_effect(
            scored, effects.filter(F.col("feature") == feature), feature, effect_count
        )
    return scored.selectExpr(*df.columns, f"{_PROBABILITY} AS probability")


def log_loss(label_col: str, probability_col: str) -> Column:
    """Return an aggregate expression for the mean negative log-likelihood."""
    return F.expr(
        f"avg(-ln(IF({label_col}, {probability_col}, 1 - {probability_col})))"
    )


def _with_base(df: DataFrame, model: AppendTable) -> DataFrame:
    return df.withColumn(
        "log_odds", F.lit(model.read_batches(df.sparkSession, [0]).first().effect)
    )


def _with_effect(
    df: DataFrame, effects: DataFrame, feature: str, max_effect_rows: int
) -> DataFrame:
    effects = effects.selectExpr(f"value AS {feature}", "effect")
    joined = lookup_join(
        df, effects, [feature], match_nulls=True, dimension_rows=max_effect_rows
    )
    return joined.withColumn("log_odds", F.expr("log_odds + coalesce(effect, 0)")).drop(
        "effect"
    )


def _residuals(counts_df: DataFrame, feature: str) -> DataFrame:
    """Return each category's expected hits and misses, residual (`excess`) and residual variance (`weight`)."""
    predicted = counts_df.withColumn("p", F.expr(_PROBABILITY))
    return predicted.groupBy(F.col(feature).cast("bigint").alias("value")).agg(
        _exact_sum("trials * p").alias("expected_hits"),
        _exact_sum("trials * (1 - p)").alias("expected_misses"),
        _exact_sum("hits - trials * p").alias("excess"),
        _exact_sum("trials * p * (1 - p)").alias("weight"),
    )


def _shrunk_effect(prior_variance: float) -> Column:
    """Shrink a category's residual towards zero and convert it to a log odds ratio."""
    signal_to_noise = F.col("weight") * prior_variance
    shrunk_residual = F.col("excess") * signal_to_noise / (1 + signal_to_noise)
    return F.log1p(shrunk_residual / F.col("expected_hits")) - F.log1p(
        -shrunk_residual / F.col("expected_misses")
    )


def _estimate_prior(residuals: DataFrame) -> tuple[int, float]:
    """Return the number of categories and the prior variance of their effects, estimated from overdispersion."""
    sums = residuals.agg(
        F.count("*"), _exact_sum("excess * excess / weight"), _exact_sum("weight")
    )
    cardinality, chi_squared, total_weight = sums.first()
    return cardinality, (
        max(chi_squared - cardinality, 0) / total_weight if cardinality else 0.0
    )


def _exact_sum(value_sql: str) -> Column:
    return F.expr(f"CAST(sum(CAST({value_sql} AS DECIMAL(28, 10))) AS DOUBLE)")
