"""Request counts per day and usage label."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglens.functions.labels import relabel
from listinglens.operators.counts import count_requests, sum_requests
from listinglens.operators.ordering import sort_rows
from listinglens.operators.scans import filter_by_partition_hours, filter_traffic
from listinglens.periods import ALL_DAYS, DayRange
from listinglens.sources.tables import read_log
from listinglens.vocabulary import BASIC_USAGE_LABELS, COURIER_INQUIRY, USAGE_LABELS


def aggregate_usage_by_label(
    counts: DataFrame, labels: Mapping[str, str] = USAGE_LABELS
) -> DataFrame:
    """Aggregate counts by day and logtype into counts by day and label.

    Logtypes that share a label are summed. Shop inquiries and rows with no logtype are excluded.
    """
    label = relabel(F.col("logtype"), labels).alias("label")
    return sum_requests(
        counts.filter(F.col("logtype") != COURIER_INQUIRY), ["day", label]
    )


def usage(log: DataFrame, labels: Mapping[str, str] = USAGE_LABELS) -> DataFrame:
    """Count production requests per partition day and label, sorted by both."""
    counts = count_requests(
        filter_traffic(log), F.col("log_dt").alias("day"), "logtype"
    )
    return sort_rows(aggregate_usage_by_label(counts, labels), "day", "label")


def usage_daily(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Report production requests per day and usage label, excluding invalid partition hours."""
    return usage(filter_by_partition_hours(read_log(spark, data_dir, days)))


def usage_daily_basic(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Report daily production usage without filtering by hour or relabeling curation requests."""
    return usage(read_log(spark, data_dir, days), BASIC_USAGE_LABELS)
