"""Seasonal forecast of hourly requests per service.

The forecast is the expected volume for the day of the week times the hour's expected share, which
is estimated separately for working days and weekends. Each estimate is shrunk toward the overall
one when data is scarce. Counts are first clipped to a band around the median for their hour, so
the model does not learn spikes and outages.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listinglens.functions.times import HOUR, floor_time, interval
from listinglens.operators.scans import (
    build_calendar,
    filter_by_event_days,
    filter_traffic,
)
from listinglens.periods import DayRange, local_today
from listinglens.plans.models.fitting import write_error_metrics
from listinglens.sources.filesystem import join
from listinglens.sources.stored import VersionedOutput
from listinglens.sources.tables import read_log_by_event_date
from listinglens.sources.workspace import resolve_job_dir, materialize
from listinglens.vocabulary import SERVICE_TITLES

TRAINING_DAYS = 21

# Prior weights for shrinkage: in days for daily volume, in requests for the hourly share.
_PRIOR_DAYS = 1
_PRIOR_REQUESTS = 1_000

_SLOT_KEYS = ["servicetype", "weekday", "hour"]


def compute_hourly_load(log: DataFrame, days: DayRange) -> DataFrame:
    """Count ``actual`` production requests per service and local hour, filling gaps with zero."""
    hour_ts = floor_time(F.col("local_ts"), HOUR).alias("hour_ts")
    counts = (
        filter_by_event_days(filter_traffic(log), days)
        .groupBy("servicetype", hour_ts)
        .count()
    )
    hour_spine = (
        build_calendar(log.sparkSession, days)
        .withColumn("servicetype", F.explode(F.lit(list(SERVICE_TITLES))))
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .withColumn("weekday", F.weekday("day"))
        .withColumn(
            "hour_ts",
            F.col("day").cast("timestamp_ntz") + interval(HOUR) * F.col("hour"),
        )
    )
    joined = hour_spine.join(counts, ["servicetype", "hour_ts"], "left")
    return joined.select(
        *_SLOT_KEYS, "day", "hour_ts", F.zeroifnull("count").alias("actual")
    )


def fit_weekly_profile(training: DataFrame) -> DataFrame:
    """Fit a ``forecast`` per service, weekday and hour, along with a flat ``baseline``."""
    median = F.median("actual").over(Window.partitionBy("servicetype", "hour"))
    tolerance = median / 2 + 4 * F.sqrt(median + 1)
    clipped = F.least(F.greatest("actual", median - tolerance), median + tolerance)
    slot_totals = (
        training.repartition("servicetype")
        .withColumn("ordinary", clipped)
        .groupBy(*_SLOT_KEYS)
        .agg(
            F.sum("actual").alias("actual"),
            F.sum("ordinary").alias("requests"),
            F.count("*").alias("hours"),
        )
    )

    def sum_over(column: str, *keys: str) -> Column:
        return F.sum(column).over(Window.partitionBy("servicetype", *keys))

    hourly_mean = sum_over("requests") / sum_over("hours")
    prior_hours = 24 * _PRIOR_DAYS
    weekday_requests = sum_over("requests", "weekday") + prior_hours * hourly_mean
    daily_volume = 24 * weekday_requests / (sum_over("hours", "weekday") + prior_hours)

    overall_share = F.zeroifnull(
        F.try_divide(sum_over("requests", "hour"), sum_over("requests"))
    )
    hour_requests = (
        sum_over("requests", "weekend", "hour") + _PRIOR_REQUESTS * overall_share
    )
    hourly_share = hour_requests / (sum_over("requests", "weekend") + _PRIOR_REQUESTS)
    baseline = sum_over("actual") / sum_over("hours")
    slots = slot_totals.withColumn("weekend", F.col("weekday") >= 5)
    return slots.select(
        *_SLOT_KEYS,
        (daily_volume * hourly_share).alias("forecast"),
        baseline.alias("baseline"),
    )


def load_forecast(
    spark: SparkSession,
    data_dir: str,
    training: DayRange | None = None,
    horizon_days: int = 7,
    out_dir: str | None = None,
) -> DataFrame:
    """Forecast hourly requests per service for the days after the training period.

    Training defaults to the last 21 days. Each run saves its model and forecast error metrics to a
    new versioned directory. The metrics are only meaningful if the log covers the forecast days.
    """
    training = training or DayRange.trailing(
        local_today() - timedelta(days=1), TRAINING_DAYS - 1
    )
    if not training.is_bounded or (training.last - training.first).days < 6:
        raise ValueError(
            f"Training needs a bounded range of at least a week, not {training}"
        )
    run_dir = VersionedOutput(
        spark, resolve_job_dir(spark, out_dir, "load_forecast")
    ).next_path()
    days = training.padded(after=horizon_days)
    hourly_load = materialize(
        compute_hourly_load(read_log_by_event_date(spark, data_dir, days), days)
    )
    is_training = training.contains(F.col("day"))

    profile = fit_weekly_profile(hourly_load.filter(is_training))
    profile.write.parquet(join(run_dir, "model"))
    model = spark.read.schema(profile.schema).parquet(join(run_dir, "model"))

    forecasts = hourly_load.filter(~is_training).join(model, _SLOT_KEYS)
    write_error_metrics(
        forecasts,
        run_dir,
        *map(F.col, ("actual", "forecast", "baseline")),
        "servicetype",
    )
    return forecasts.select("servicetype", "hour_ts", "actual", "forecast")
