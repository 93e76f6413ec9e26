"""Shared model utilities: logistic regression on aggregated counts and held-out error metrics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listinglens.sources.filesystem import join
from listinglens.vocabulary import AD_TIERS

# Weight of the pseudo-observations that keep coefficients finite on scarce or separable data.
_PRIOR_WEIGHT = 0.5


def assemble_features(df: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    """Add the ``features`` vector. Nulls are imputed as 0, so features should be zero-centered."""
    values = (
        F.coalesce(value.cast("double"), F.lit(0.0)) for value in features.values()
    )
    return df.withColumn("features", array_to_vector(F.array(*values)))


def fit_logistic(
    counts: DataFrame, features: Mapping[str, Column], run_dir: str
) -> GeneralizedLinearRegressionModel:
    """Fit a logistic regression to ``successes`` out of ``trials``, then save and reload it."""
    num_features = len(features)
    observed = assemble_features(counts, features).select(
        "features", (F.col("successes") / F.col("trials")).alias("label"), "trials"
    )
    # Regularize with pseudo-observations labeled 0.5: one per feature and one for the intercept.
    one_hot = F.transform(
        F.lit(list(range(num_features))), lambda i: (i == F.col("id")).cast("double")
    )
    prior = counts.sparkSession.range(num_features + 1, numPartitions=1).select(
        array_to_vector(one_hot), F.lit(0.5), F.lit(_PRIOR_WEIGHT)
    )
    training = observed.union(prior).persist()
    try:
        regression = GeneralizedLinearRegression(
            family="binomial", weightCol="trials", tol=1e-3
        )
        regression.fit(training).save(join(run_dir, "model"))
    finally:
        training.unpersist()
    return GeneralizedLinearRegressionModel.load(join(run_dir, "model"))


def write_error_metrics(
    held_out: DataFrame,
    run_dir: str,
    actual: Column,
    predicted: Column,
    baseline: Column,
    *keys: str,
) -> None:
    """Write the mean squared error of the model and of the baseline to the ``errors`` table."""
    metrics = held_out.groupBy(*keys).agg(
        F.count("*").alias("examples"),
        F.avg((actual - predicted) ** 2).alias("model_error"),
        F.avg((actual - baseline) ** 2).alias("baseline_error"),
    )
    metrics.write.parquet(join(run_dir, "errors"))


def log_odds(successes: Column, trials: Column) -> Column:
    """Return log-odds, kept finite by add-0.5 smoothing, or null if successes exceed trials."""
    return F.log((successes + 0.5) / (trials - successes + 0.5))


def ad_tier(ad_kind: Column) -> Column:
    """Encode the ad kind as an ordinal by price: 0 for no ad, null for an unknown kind."""
    return F.nullifzero(F.array_position(F.lit(list(AD_TIERS)), ad_kind)) - 1
