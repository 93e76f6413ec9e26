"""Request log filters. Predicates use raw columns so they are pushed down to the Parquet scan."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglens.functions.times import (
    DAY,
    day_literal,
    interval,
    local_time,
    time_literal,
    to_utc,
)
from listinglens.periods import NO_DAYS, DayRange, TimeWindow
from listinglens.sources.tables import read_log_by_event_date
from listinglens.vocabulary import MARKET_LISTING, PRODUCTION


def filter_traffic(
    log: DataFrame,
    *logtypes: str,
    env: str = PRODUCTION,
    service: str | None = None,
    without: str | None = None,
) -> DataFrame:
    """Filter the log by environment and, optionally, by service and logtypes.

    ``without`` excludes one logtype and also drops rows with a null logtype.
    """
    filtered = log.filter(F.col("env") == env)
    if service is not None:
        filtered = filtered.filter(F.col("servicetype") == service)
    if logtypes:
        filtered = filtered.filter(F.col("logtype").isin(*logtypes))
    if without is not None:
        filtered = filtered.filter(F.col("logtype") != without)
    return filtered


def listings(log: DataFrame) -> DataFrame:
    """Production requests for the main Market listing, by which exposure is measured."""
    return filter_traffic(log, MARKET_LISTING)


def with_local_timestamp(log: DataFrame) -> DataFrame:
    """Drop rows with a null request time and add the local request time as ``local_ts``."""
    return log.filter(F.col("log_date").isNotNull()).withColumn(
        "local_ts", local_time()
    )


def filter_by_event_days(log: DataFrame, days: DayRange) -> DataFrame:
    """Add ``local_ts`` and filter by local event date, regardless of partition date."""

    def day_start_utc(day: date) -> Column:
        return to_utc(day_literal(day).cast("timestamp_ntz"))

    filtered = with_local_timestamp(log)
    if days.first is not None:
        filtered = filtered.filter(F.col("log_date") >= day_start_utc(days.first))
    if days.last is not None:
        filtered = filtered.filter(
            F.col("log_date") < day_start_utc(days.last) + interval(DAY)
        )
    return filtered


def read_log_by_event_days(
    spark: SparkSession, data_dir: str, days: DayRange
) -> DataFrame:
    """Read only the log files that may contain ``days`` and apply :func:`filter_by_event_days`."""
    return filter_by_event_days(read_log_by_event_date(spark, data_dir, days), days)


def filter_by_partition_days(log: DataFrame, days: DayRange) -> DataFrame:
    return log.filter(days.contains(F.col("log_dt")))


def filter_by_partition_hours(
    log: DataFrame, first_hour: int = 0, last_hour: int = 23
) -> DataFrame:
    """Filter by partition hour, inclusive. The defaults drop only null and out-of-range hours."""
    return log.filter(F.col("log_hour").between(first_hour, last_hour))


def filter_by_utc_days(log: DataFrame, days: DayRange) -> DataFrame:
    """Filter by UTC event date and add that date as ``day``.

    A UTC day spans two local days, and only those two partitions are scanned for it.
    """
    utc_day = F.col("log_date").cast("date")
    in_expected_partition = F.datediff("log_dt", utc_day).between(0, 1)
    filtered = filter_by_partition_days(log, days.padded(after=1)).filter(
        days.contains(utc_day) & in_expected_partition
    )
    return filtered.withColumn("day", utc_day)


def filter_by_time_window(
    log: DataFrame, window: TimeWindow, hour_band: bool = False
) -> DataFrame:
    """Filter to rows whose event time and partition date both fall within the window.

    ``hour_band`` also restricts *every* day to the window's start hour through its end hour. This
    can select, say, a week of lunchtimes, but returns no rows if the hours wrap past midnight.
    """
    start, end = map(time_literal, window.utc_bounds)
    filtered = filter_by_partition_days(log, window.days).filter(
        F.col("log_date").between(start, end)
    )
    return (
        filter_by_partition_hours(filtered, window.start.hour, window.end.hour)
        if hour_band
        else filtered
    )


def build_calendar(spark: SparkSession, days: DayRange) -> DataFrame:
    """Build a date spine with one ``day`` row for each date in a bounded range."""
    offsets = spark.range((days.last - days.first).days + 1, numPartitions=1)
    return offsets.select(
        F.date_add(day_literal(days.first), F.col("id").cast("int")).alias("day")
    )


def get_report_days(log: DataFrame, days: DayRange) -> DataFrame:
    """Return every day in a bounded range, or only the days present in the log for an open one."""
    if days.is_bounded:
        return build_calendar(log.sparkSession, days)
    return (
        filter_by_partition_days(log, days)
        .select(F.col("log_dt").alias("day"))
        .distinct()
    )


def get_day_range(
    df: DataFrame, start_col: str, end_col: str | None = None
) -> DayRange:
    """Return the range from min ``start_col`` to max ``end_col``, or ``NO_DAYS`` if there are no dates."""
    bounds = df.agg(F.min(start_col), F.max(end_col or start_col)).first()
    return NO_DAYS if bounds[0] is None else DayRange(*bounds)
