"""Intermediate counts and labels used to build the load reports from the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglens.functions import labels
from listinglens.functions.times import MINUTE, SECOND
from listinglens.operators.counts import bucket_counts, count_requests, sum_requests
from listinglens.operators.ordering import sort_rows
from listinglens.operators.scans import filter_traffic
from listinglens.periods import ALL_DAYS, DayRange
from listinglens.plans.demand.trends import sort_by_volume
from listinglens.plans.load.peaks import count_local_day_buckets, build_local_day_series
from listinglens.plans.load.usage import usage_daily
from listinglens.sources.stored import overwrite_day_partitions
from listinglens.sources.tables import read_log
from listinglens.sources.workspace import resolve_job_dir
from listinglens.vocabulary import USAGE_LABELS


def type_counts(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Count production requests per day and raw logtype.

    As in the trend reports, rows with a null logtype count as 0.
    """
    counts = count_requests(
        filter_traffic(read_log(spark, data_dir, days)), "log_dt", "logtype"
    )
    return sum_requests(counts, ["log_dt", "logtype"], counting="logtype")


def frequent_types(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS, more_than: int = 0
) -> DataFrame:
    """Return the days and logtypes whose production request count exceeds ``more_than``."""
    return type_counts(spark, data_dir, days).filter(F.col("requests") > more_than)


def types_by_volume(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Return each day's logtypes, sorted by descending request count."""
    return sort_by_volume(type_counts(spark, data_dir, days), "logtype")


def types_against_day_before(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Return daily counts per logtype with the previous day's count, or null if there is none."""
    counts = type_counts(spark, data_dir, days).dropna()
    previous_day_counts = counts.select(
        F.date_add("log_dt", 1).alias("log_dt"),
        "logtype",
        F.col("requests").alias("day_before"),
    )
    return counts.join(previous_day_counts, ["log_dt", "logtype"], "left")


def traffic_kinds(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Count requests by environment, service and logtype, sorted by those keys with nulls last."""
    keys = ("env", "servicetype", "logtype")
    return sort_rows(count_requests(read_log(spark, data_dir, days), *keys), *keys)


def usage_labels(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Map each logtype in the log to its usage label."""
    counts = count_requests(read_log(spark, data_dir, days), "logtype")
    return counts.withColumn("label", labels.relabel(F.col("logtype"), USAGE_LABELS))


def service_titles(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Map each servicetype in the log to its title in the peak reports."""
    counts = count_requests(read_log(spark, data_dir, days), "servicetype")
    return counts.withColumn("service", labels.service_title(F.col("servicetype")))


def local_day_families(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Map each logtype to its request family in the local-day peak reports."""
    counts = count_requests(read_log(spark, data_dir, days), "logtype")
    return counts.withColumn("family", labels.request_family(F.col("logtype")))


def utc_day_families(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Classify each logtype as Listing or Search, as in the UTC-day peak reports."""
    counts = count_requests(read_log(spark, data_dir, days), "logtype")
    family = F.coalesce(labels.listing_or_search(F.col("logtype")), F.lit("Search"))
    return counts.withColumn("family", family)


def family_titles(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Map each combination of servicetype and logtype to its title in the peak reports."""
    counts = count_requests(read_log(spark, data_dir, days), "servicetype", "logtype")
    service = labels.service_title(F.col("servicetype"))
    family = labels.request_family(F.col("logtype"))
    return counts.withColumn("title", labels.family_title(service, family))


def second_counts(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Count production requests per UTC second, raw servicetype and raw logtype."""
    return bucket_counts(filter_traffic(read_log(spark, data_dir, days)), SECOND)


def minute_series(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Return the per-minute series for all three aggregation levels, with peak report titles."""
    series = build_local_day_series(
        count_local_day_buckets(read_log(spark, data_dir), days, MINUTE)
    )
    return series.select(
        "day", F.col("bucket").alias("minute_ts"), "level", "title", "requests"
    )


def record_minutes(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Return the maximum requests per minute for each title across all days."""
    series = minute_series(spark, data_dir, days)
    return series.groupBy("title").agg(F.max("requests").alias("peak"))


def record_minute(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Return the maximum requests per minute for total traffic, or null if there is no traffic."""
    totals = minute_series(spark, data_dir, days).filter(F.col("level") == "total")
    return totals.agg(F.max("requests").alias("peak"))


def publish_usage(
    spark: SparkSession,
    data_dir: str,
    days: DayRange = ALL_DAYS,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the daily usage report to a table partitioned by day."""
    report = usage_daily(spark, data_dir, days)
    return overwrite_day_partitions(
        report, resolve_job_dir(spark, out_dir, "usage"), "day", days
    )
