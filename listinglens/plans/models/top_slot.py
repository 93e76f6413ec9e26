"""Model the probability that a shop ranks in the top three positions of a first page."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglens.functions.json_text import as_flag, as_number
from listinglens.functions.times import local_time
from listinglens.operators.requests import appearances, filter_first_pages
from listinglens.operators.scans import listings
from listinglens.periods import ALL_DAYS, DayRange, local_today
from listinglens.plans.models.fitting import (
    fit_logistic,
    log_odds,
    write_error_metrics,
    assemble_features,
)
from listinglens.sources.filesystem import join
from listinglens.sources.stored import VersionedOutput
from listinglens.sources.tables import read_log
from listinglens.sources.workspace import resolve_job_dir, materialize
from listinglens.vocabulary import AD_TIERS

TOP_SLOTS = 3

_FLAG_COLUMNS = ("use_quick_pay", "blocked", "shop_opened")
_INPUT_COLUMNS = ("ad_kind", "score", "length", *_FLAG_COLUMNS)


def examples(log: DataFrame) -> DataFrame:
    """Return one row per first-page appearance, with model inputs and the ``top_slot`` label."""
    first_pages = filter_first_pages(listings(log)).withColumn(
        "length", F.size("resultshops")
    )
    shop_appearances = appearances(first_pages, "ad_kind", "shop_score", *_FLAG_COLUMNS)
    return shop_appearances.select(
        "log_dt",
        local_time().alias("local_ts"),
        "shop_no",
        "rank",
        (F.col("rank") <= TOP_SLOTS).alias("top_slot"),
        "ad_kind",
        as_number(F.col("shop_score")).alias("score"),
        "length",
        *(as_flag(F.col(flag)).alias(flag) for flag in _FLAG_COLUMNS),
    )


def predict_top_slots(log: DataFrame, train_until: date, run_dir: str) -> DataFrame:
    """Train on the days through ``train_until`` and predict a ``probability`` for later examples.

    Identical examples are aggregated into counts, so training iterations never rescan the log.
    Pages with at most three shops bypass the model, since every shop on them has a top slot.
    """
    is_training = F.col("log_dt") <= train_until
    training_counts = (
        examples(log.filter(is_training))
        .groupBy(*_INPUT_COLUMNS)
        .agg(F.count("*").alias("trials"), F.count_if("top_slot").alias("successes"))
    )
    training_counts = materialize(training_counts)
    has_competition = F.col("length") > TOP_SLOTS
    features = _build_features(*_fit_score_scaler(training_counts, run_dir))
    model = fit_logistic(training_counts.filter(has_competition), features, run_dir)

    scored = model.transform(
        assemble_features(examples(log.filter(~is_training)), features)
    )
    probability = (
        F.when(has_competition, F.col("prediction")).otherwise(1.0).alias("probability")
    )
    scored = scored.select(
        "log_dt", "local_ts", "shop_no", "rank", "top_slot", probability
    )
    scored = materialize(scored)

    base_rate = training_counts.agg(F.sum("successes") / F.sum("trials")).scalar()
    with_baseline = scored.withColumn("baseline", base_rate)
    actual = F.col("top_slot").cast("double")
    write_error_metrics(
        with_baseline, run_dir, actual, F.col("probability"), F.col("baseline")
    )
    return scored


def _fit_score_scaler(training_counts: DataFrame, run_dir: str) -> tuple[float, float]:
    """Save the median and p5-p95 range of the training scores with the model, and return them."""
    p5, median, p95 = (
        F.percentile_approx("score", quantile) for quantile in (0.05, 0.5, 0.95)
    )
    scale = F.coalesce(F.nullifzero(p95 - p5), F.lit(1.0))
    scaler_params = training_counts.agg(
        F.zeroifnull(median).alias("middle"), scale.alias("width")
    )
    path = join(run_dir, "score_scale")
    scaler_params.write.parquet(path)
    return (
        training_counts.sparkSession.read.schema(scaler_params.schema)
        .parquet(path)
        .first()
    )


def _build_features(median: float, scale: float) -> dict[str, Column]:
    random_log_odds = log_odds(F.lit(TOP_SLOTS), F.col("length"))
    # Signed log transform: nearly linear for typical scores, but keeps outliers from dominating.
    centered = F.col("score") - median
    score = F.signum(centered) * (F.log(F.abs(centered) + scale) - F.log(F.lit(scale)))
    features = {
        "by_chance": random_log_odds,
        "score": score,
        "no_score": score.isNull(),
    }
    features |= {flag: F.col(flag) for flag in _FLAG_COLUMNS}
    for kind in AD_TIERS[1:]:
        has_kind = F.col("ad_kind") == kind
        features[kind] = has_kind
        features[f"{kind} while open"] = has_kind & F.col("shop_opened")
    return features


def top_slot_model(
    spark: SparkSession,
    data_dir: str,
    train_until: date | None = None,
    days: DayRange = ALL_DAYS,
    out_dir: str | None = None,
) -> DataFrame:
    """Train a model of top-three placement, to distinguish expected ranks from anomalous ones.

    By default the last seven days are scored. Each run saves its model and held-out error metrics
    to a new versioned directory.
    """
    train_until = train_until or local_today() - timedelta(days=7)
    run_dir = VersionedOutput(
        spark, resolve_job_dir(spark, out_dir, "top_slot_model")
    ).next_path()
    return predict_top_slots(read_log(spark, data_dir, days), train_until, run_dir)
