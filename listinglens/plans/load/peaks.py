"""Daily peak requests per second or minute: overall, per service, and per request family.

Each rollup level is summed per time bucket before taking the maximum, so peaks at different levels
can occur at different times and are not additive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglens.functions.labels import family_title, listing_or_search
from listinglens.functions.times import MINUTE, SECOND, floor_time
from listinglens.operators.counts import bucket_counts, level_totals
from listinglens.operators.ordering import sort_rows
from listinglens.operators.scans import (
    filter_by_partition_hours,
    filter_by_partition_days,
    filter_by_utc_days,
    get_report_days,
    with_local_timestamp,
    filter_traffic,
)
from listinglens.periods import ALL_DAYS, DayRange
from listinglens.sources.tables import read_log
from listinglens.vocabulary import TOTAL_TITLE


def count_local_day_buckets(
    log: DataFrame, days: DayRange, bucket_seconds: int
) -> DataFrame:
    """Count production requests per partition ``day`` and time bucket, excluding invalid hours."""
    traffic = filter_by_partition_hours(
        filter_traffic(filter_by_partition_days(log, days))
    ).withColumnRenamed("log_dt", "day")
    return bucket_counts(traffic, bucket_seconds, "day")


def build_local_day_series(counts: DataFrame) -> DataFrame:
    """Roll up :func:`count_local_day_buckets` by title. Untyped requests get a null title."""
    return level_totals(counts, "day").withColumn(
        "title", _report_title(F.col("family"))
    )


def build_utc_day_series(
    log: DataFrame, days: DayRange, bucket_seconds: int
) -> DataFrame:
    """Count production requests per UTC ``day``, bucket and title, using only two families.

    Untyped requests are titled Search but remain a separate series from actual searches.
    """
    counts = bucket_counts(
        filter_by_utc_days(filter_traffic(log), days), bucket_seconds, "day"
    )
    totals = level_totals(counts, "day", family=listing_or_search)
    return totals.withColumn(
        "title", _report_title(F.coalesce("family", F.lit("Search")))
    )


def highest(series: DataFrame, report_days: DataFrame, **measures: str) -> DataFrame:
    """Return each measure's maximum per day and title. Empty days get a single null total row."""
    max_exprs = (F.max(column).alias(name) for name, column in measures.items())
    peaks = series.groupBy("day", "title").agg(
        *max_exprs, F.lit(True).alias("has_rows")
    )
    title = (
        F.when(F.col("has_rows"), F.col("title")).otherwise(TOTAL_TITLE).alias("title")
    )
    return report_days.join(peaks, "day", "left").select("day", title, *measures)


def compute_rps_and_rpm_peaks(
    per_second_series: DataFrame, report_days: DataFrame
) -> DataFrame:
    """Compute peak ``rps`` and ``rpm`` per day and title from a single per-second series."""
    minute = floor_time(F.col("bucket"), MINUTE).alias("minute")
    per_minute_series = per_second_series.groupBy(
        "day", "title", "service", "family", minute
    ).agg(
        F.max("requests").alias("busiest_second"), F.sum("requests").alias("requests")
    )
    return highest(per_minute_series, report_days, rps="busiest_second", rpm="requests")


def compute_local_day_peaks(
    log: DataFrame, bucket_seconds: int, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Compute the peak requests per bucket for each local day and title, titles ascending."""
    series = build_local_day_series(count_local_day_buckets(log, days, bucket_seconds))
    peaks = highest(series, get_report_days(log, days), peak="requests")
    # Only one row per day and title, so coalesce to skip the sampling pass of a distributed sort.
    return sort_rows(peaks.coalesce(1), "day", "title")


def compute_utc_day_peaks(
    log: DataFrame, bucket_seconds: int, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Compute the peak requests per bucket for each UTC day and title, titles descending."""
    series = build_utc_day_series(log, days, bucket_seconds)
    return sort_rows(
        highest(series, get_report_days(log, days), peak="requests"),
        "day",
        F.desc("title"),
    )


def _report_title(family: Column) -> Column:
    return (
        F.when(F.col("level") == "total", TOTAL_TITLE)
        .when(F.col("level") == "service", F.col("service"))
        .otherwise(family_title(F.col("service"), family))
    )


def peak_rps(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Report peak RPS for each local day: overall, per service and per request family."""
    return compute_local_day_peaks(read_log(spark, data_dir), SECOND, days)


def peak_rpm(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Report peak RPM for each local day: overall, per service and per request family."""
    return compute_local_day_peaks(read_log(spark, data_dir), MINUTE, days)


def peak_rps_utc_day(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Report peak RPS for each UTC day: overall, per service, and listing vs. search."""
    return compute_utc_day_peaks(read_log(spark, data_dir), SECOND, days)


def peak_rpm_utc_day(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Report peak RPM for each UTC day: overall, per service, and listing vs. search."""
    return compute_utc_day_peaks(read_log(spark, data_dir), MINUTE, days)


def bucket_rollup(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Return the per-second series underlying the peak reports, at all three rollup levels."""
    counts = bucket_counts(
        with_local_timestamp(filter_traffic(read_log(spark, data_dir, days))), SECOND
    )
    return level_totals(counts).select(
        F.col("bucket").alias("second_ts"), "level", "service", "family", "requests"
    )
