"""Log subsets read by the reports, and the fields extracted from them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglens import vocabulary
from listinglens.functions.times import (
    DAY,
    MINUTE,
    SECOND,
    local_time,
    time_label,
    to_local,
)
from listinglens.operators.counts import count_requests
from listinglens.operators.ordering import sort_rows
from listinglens.operators.requests import (
    elements,
    with_parsed_body_fields,
    with_scanned_body_fields,
)
from listinglens.operators.scans import (
    filter_by_partition_hours,
    filter_by_time_window,
    filter_by_utc_days,
    with_local_timestamp,
    filter_traffic,
)
from listinglens.periods import ALL_DAYS, DayRange, TimeWindow
from listinglens.sources.schemas import LOG_SCHEMA
from listinglens.sources.tables import read_log


def log_of_day(spark: SparkSession, data_dir: str, day: date) -> DataFrame:
    """Return the rows in one local day's partition that have a valid partition hour."""
    return filter_by_partition_hours(read_log(spark, data_dir, DayRange.single(day)))


def log_of_trailing_days(
    spark: SparkSession, data_dir: str, as_of: date, days_back: int = 14
) -> DataFrame:
    """Return the rows in the partitions for ``as_of`` and the preceding ``days_back`` days."""
    return read_log(spark, data_dir, DayRange.trailing(as_of, days_back))


def log_of_utc_day(spark: SparkSession, data_dir: str, day: date) -> DataFrame:
    """Return the rows for one UTC day, read from the two local-day partitions it spans."""
    return filter_by_utc_days(read_log(spark, data_dir), DayRange.single(day)).select(
        *LOG_SCHEMA.names
    )


def requests_in_window(
    spark: SparkSession,
    data_dir: str,
    start: str,
    end: str,
    utc_offset_hours: int = vocabulary.UTC_OFFSET_HOURS,
    hour_band: bool = False,
) -> DataFrame:
    """Return the production requests in a local time range, which may cross midnight."""
    window = TimeWindow.parse(start, end, utc_offset_hours)
    local_ts = to_local(F.col("log_date"), utc_offset_hours).alias("local_ts")
    return filter_by_time_window(
        filter_traffic(read_log(spark, data_dir)), window, hour_band
    ).select(
        "log_dt",
        "log_hour",
        local_ts,
        "servicetype",
        "logtype",
        "request",
        "resultshops",
    )


def service_traffic(
    spark: SparkSession,
    data_dir: str,
    days: DayRange = ALL_DAYS,
    env: str = vocabulary.PRODUCTION,
    service: str = vocabulary.MARKET,
) -> DataFrame:
    """Return the rows for one environment and service."""
    return filter_traffic(read_log(spark, data_dir, days), env=env, service=service)


def usage_traffic(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Return the production rows counted as usage, excluding null logtypes and shop inquiries."""
    return filter_traffic(
        read_log(spark, data_dir, days), without=vocabulary.COURIER_INQUIRY
    )


def request_times(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Return each row's UTC and local timestamps with its partition day and hour."""
    log = read_log(spark, data_dir, days)
    return log.select("log_dt", "log_hour", "log_date", local_time().alias("local_ts"))


def requests_by_time_label(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Count production requests per local second, with day, minute and second labels for pivots."""
    units = {"day": DAY, "minute": MINUTE, "second": SECOND}
    labels = (
        time_label(F.col("local_ts"), unit).alias(name) for name, unit in units.items()
    )
    return count_requests(
        with_local_timestamp(filter_traffic(read_log(spark, data_dir, days))), *labels
    )


def scanned_codes(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Count requests by the neighborhood and category codes scanned from the raw request body."""
    fields = ("neighborhood_cd", "category_cd")
    return count_requests(
        with_scanned_body_fields(read_log(spark, data_dir, days), *fields), *fields
    )


def scanned_pages(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Count requests by the page string scanned from the raw request body."""
    return count_requests(
        with_scanned_body_fields(read_log(spark, data_dir, days), "page"), "page"
    )


def parsed_codes(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Count requests by the neighborhood, category and franchise parsed from the JSON body."""
    fields = ("neighborhood_cd", "category_cd", "franchise_no")
    return count_requests(
        with_parsed_body_fields(read_log(spark, data_dir, days), *fields), *fields
    )


def served_fragments(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Count each shop's result elements by their ad and closure fields, kept as JSON strings."""
    fields = ("ad_kind", "ads_in_service", "temporary_close_date", "close_date")
    result_elements = elements(read_log(spark, data_dir, days), *fields)
    return result_elements.groupBy("shop_no", *fields).agg(
        F.count("*").alias("elements")
    )


def pages_by_offset(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Count requests per page, sorted numerically by page offset."""
    fields = ("page_offset", "page")
    counts = count_requests(
        with_parsed_body_fields(read_log(spark, data_dir, days), *fields), *fields
    )
    return sort_rows(counts, *fields).drop("page_offset")
