"""The eight demand reports, run individually or refreshed together as one dashboard.

All build on :func:`count_demand`, which pre-aggregates the log by code before any join, so busy
neighborhoods do not cause skew. Reports group by name, so codes that share a name are merged, and
duplicate code rows multiply the count. Requests with unknown codes are dropped.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglens import vocabulary
from listinglens.functions.labels import relabel
from listinglens.operators.counts import count_requests, sum_requests
from listinglens.operators.dimensions import RegionRule, categories, regions
from listinglens.operators.ordering import sort_rows
from listinglens.operators.requests import (
    with_parsed_body_fields,
    with_scanned_body_fields,
)
from listinglens.operators.scans import filter_by_partition_days, filter_traffic
from listinglens.periods import DayRange, local_today
from listinglens.sources.stored import ReportTable
from listinglens.sources.tables import read_log, read_tables
from listinglens.sources.workspace import resolve_job_dir, materialize

# Lookback periods, in days before the as-of date.
TWO_WEEKS = 14
ONE_WEEK = 7
SAME_DAY = 0

_TRAFFIC_COLUMNS = ("log_dt", "env", "servicetype", "logtype")


def count_demand(
    log: DataFrame, *body_fields: str, parse_json: bool = False
) -> DataFrame:
    """Count production requests per day, service, logtype and the given request body fields.

    By default the codes are extracted from the raw text, to match the legacy figures.
    ``parse_json`` parses the body as JSON instead, which also counts spaced and quoted codes.
    """
    requests = filter_traffic(log)
    if body_fields:
        requests = (
            with_parsed_body_fields(requests, *body_fields)
            if parse_json
            else with_scanned_body_fields(requests, *body_fields)
        )
    return count_requests(requests, *_TRAFFIC_COLUMNS, *body_fields)


def build_market_logtype_trend(
    counts: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Sum Market requests per day and logtype over two weeks. A null logtype reports 0."""
    market_counts = filter_traffic(
        _filter_trailing_days(counts, as_of, TWO_WEEKS), service=vocabulary.MARKET
    )
    return _sum_by_logtype(market_counts, vocabulary.MARKET_TREND_LABELS)


def build_courier_logtype_trend(
    counts: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Sum Courier requests per day and logtype over two weeks, excluding shop inquiries."""
    recent_counts = _filter_trailing_days(counts, as_of, TWO_WEEKS)
    courier_counts = filter_traffic(
        recent_counts, service=vocabulary.COURIER, without=vocabulary.COURIER_INQUIRY
    )
    return _sum_by_logtype(courier_counts, vocabulary.COURIER_TREND_LABELS)


def build_category_trend(
    counts: DataFrame, codes: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Sum Market demand per day and category over two weeks."""
    return _sum_by_category(_filter_market_demand(counts, as_of, TWO_WEEKS), codes)


def build_province_category_trend(
    counts: DataFrame,
    codes: DataFrame,
    province_nm: str,
    province_cd: str,
    as_of: date | None = None,
) -> DataFrame:
    """Sum Market demand per day and category over one week, for a province name or code."""
    region_counts = _join_regions(
        _filter_market_demand(counts, as_of, ONE_WEEK), codes, RegionRule.BY_PROVINCE
    )
    return _sum_by_category(
        region_counts.filter(matches_province(province_nm, province_cd)), codes
    )


def build_province_trend(
    counts: DataFrame, codes: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Sum Market demand per province and day over one week."""
    region_counts = _join_regions(
        _filter_market_demand(counts, as_of, ONE_WEEK), codes, RegionRule.BY_PROVINCE
    )
    return sum_requests(region_counts, ["province_nm", "log_dt"])


def build_province_snapshot(
    counts: DataFrame, codes: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Sum one day's Market demand per province. A null province name reports 0."""
    region_counts = _join_regions(
        _filter_market_demand(counts, as_of, SAME_DAY), codes, RegionRule.BY_PROVINCE
    )
    return sum_requests(region_counts, ["province_nm"], counting="province_nm")


def build_district_trend(
    counts: DataFrame,
    codes: DataFrame,
    as_of: date | None = None,
    lookback_days: int = TWO_WEEKS,
) -> DataFrame:
    """Sum Courier listing demand per day and district. A null district name reports 0."""
    region_counts = _join_regions(
        _filter_courier_demand(counts, as_of, lookback_days),
        codes,
        RegionRule.BY_DISTRICT,
    )
    return sum_requests(
        region_counts, ["log_dt", "district_nm"], counting="district_nm"
    )


def build_district_snapshot(
    counts: DataFrame, codes: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Sum one day's Courier listing demand per district."""
    return build_district_trend(counts, codes, as_of, SAME_DAY).drop("log_dt")


def build_demand_reports(
    log: DataFrame,
    codes: DataFrame,
    as_of: date,
    province_nm: str = "",
    province_cd: str = "",
    parse_json: bool = False,
) -> dict[str, tuple[DataFrame, str]]:
    """Build all eight reports from one scan, as a mapping of name to (report, label column).

    The three province reports share one join to the regions, as do the two district reports.
    """
    recent_log = _filter_trailing_days(log, as_of, TWO_WEEKS)
    counts = count_demand(
        recent_log, "neighborhood_cd", "category_cd", parse_json=parse_json
    )
    counts = materialize(counts)

    market_counts = _join_regions(
        _filter_market_demand(counts, as_of, ONE_WEEK), codes, RegionRule.BY_PROVINCE
    )
    province_totals = _materialize_totals(
        market_counts, "province_cd", "province_nm", "category_cd"
    )
    courier_counts = _join_regions(
        _filter_courier_demand(counts, as_of, TWO_WEEKS), codes, RegionRule.BY_DISTRICT
    )
    district_totals = _materialize_totals(courier_counts, "district_nm")

    province_category_trend = build_province_category_trend(
        province_totals, codes, province_nm, province_cd, as_of
    )
    return {
        "trend_type_market": (build_market_logtype_trend(counts, as_of), "label"),
        "trend_type_courier": (build_courier_logtype_trend(counts, as_of), "label"),
        "trend_category": (build_category_trend(counts, codes, as_of), "category_nm"),
        "trend_province": (
            build_province_trend(province_totals, codes, as_of),
            "province_nm",
        ),
        "snapshot_province": (
            build_province_snapshot(province_totals, codes, as_of),
            "province_nm",
        ),
        "trend_category_in_province": (province_category_trend, "category_nm"),
        "trend_district": (
            build_district_trend(district_totals, codes, as_of),
            "district_nm",
        ),
        "snapshot_district": (
            build_district_snapshot(district_totals, codes, as_of),
            "district_nm",
        ),
    }


def build_dashboard(
    reports: Mapping[str, tuple[DataFrame, str]], as_of: date
) -> DataFrame:
    """Union the output of :func:`build_demand_reports` as ``report, log_dt, label, requests``."""
    report_dfs = (
        report_df.select(
            F.lit(report_name).alias("report"),
            (
                F.col("log_dt")
                if "log_dt" in report_df.columns
                else F.lit(as_of).alias("log_dt")
            ),
            F.col(label_col).alias("label"),
            "requests",
        )
        for report_name, (report_df, label_col) in reports.items()
    )
    return reduce(DataFrame.unionByName, report_dfs)


def matches_province(province_nm: str, province_cd: str) -> Column:
    """Return a predicate matching the province name or code. An empty string is not a wildcard."""
    return (F.col("province_nm") == province_nm) | (F.col("province_cd") == province_cd)


def sort_by_volume(report: DataFrame, label_col: str) -> DataFrame:
    """Sort a report by day if it has one, then by requests descending, then by label."""
    date_cols = ["log_dt"] if "log_dt" in report.columns else []
    return sort_rows(report, *date_cols, F.desc("requests"), label_col)


def _filter_trailing_days(
    rows: DataFrame, as_of: date | None, lookback_days: int
) -> DataFrame:
    return filter_by_partition_days(
        rows, DayRange.trailing(as_of or local_today(), lookback_days)
    )


def _filter_market_demand(
    counts: DataFrame, as_of: date | None, lookback_days: int
) -> DataFrame:
    recent_counts = _filter_trailing_days(counts, as_of, lookback_days)
    return filter_traffic(
        recent_counts, service=vocabulary.MARKET, without=vocabulary.MARKET_SEARCH
    )


def _filter_courier_demand(
    counts: DataFrame, as_of: date | None, lookback_days: int
) -> DataFrame:
    recent_counts = _filter_trailing_days(counts, as_of, lookback_days)
    return filter_traffic(
        recent_counts, vocabulary.COURIER_LISTING, service=vocabulary.COURIER
    )


def _materialize_totals(region_counts: DataFrame, *keys: str) -> DataFrame:
    return materialize(sum_requests(region_counts, [*_TRAFFIC_COLUMNS, *keys]))


def _join_regions(counts: DataFrame, codes: DataFrame, rule: RegionRule) -> DataFrame:
    """Join regions to neighborhood-level counts. Rolled-up totals already have region columns."""
    if "neighborhood_cd" not in counts.columns:
        return counts
    joined = counts.join(regions(codes, rule), "neighborhood_cd")
    return joined.withColumn("requests", F.col("requests") * F.col("region_copies"))


def _sum_by_logtype(counts: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    totals = sum_requests(counts, ["log_dt", "logtype"], counting="logtype")
    return totals.select(
        "log_dt", relabel(F.col("logtype"), labels).alias("label"), "requests"
    )


def _sum_by_category(counts: DataFrame, codes: DataFrame) -> DataFrame:
    named_categories = categories(codes, either_flag=True).filter(
        F.col("category_nm").isNotNull()
    )
    joined = counts.join(named_categories, "category_cd")
    joined = joined.withColumn("requests", F.col("requests") * F.col("copies"))
    return sum_requests(joined, ["log_dt", "category_nm"])


def trend_type_market(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Report daily Market requests by type for the two weeks up to as-of (default: today)."""
    return sort_by_volume(
        build_market_logtype_trend(count_demand(read_log(spark, data_dir)), as_of),
        "label",
    )


def trend_type_courier(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Report daily Courier requests by type for the two weeks up to as-of (default: today)."""
    return sort_by_volume(
        build_courier_logtype_trend(count_demand(read_log(spark, data_dir)), as_of),
        "label",
    )


def trend_category(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    parse_json: bool = False,
) -> DataFrame:
    """Report daily Market demand by category for the two weeks up to as-of (default: today)."""
    log, codes = read_tables(spark, data_dir, "request_log", "codes")
    counts = count_demand(log, "category_cd", parse_json=parse_json)
    # Only one row per day and category, so coalesce: a distributed sort would aggregate twice.
    return sort_by_volume(
        build_category_trend(counts, codes, as_of).coalesce(1), "category_nm"
    )


def trend_province(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    parse_json: bool = False,
) -> DataFrame:
    """Report daily Market demand by province for the week up to as-of (default: today)."""
    log, codes = read_tables(spark, data_dir, "request_log", "codes")
    counts = count_demand(log, "neighborhood_cd", parse_json=parse_json)
    return sort_by_volume(build_province_trend(counts, codes, as_of), "province_nm")


def snapshot_province(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    parse_json: bool = False,
) -> DataFrame:
    """Report Market demand by province on the as-of date (default: today)."""
    log, codes = read_tables(spark, data_dir, "request_log", "codes")
    counts = count_demand(log, "neighborhood_cd", parse_json=parse_json)
    return sort_by_volume(build_province_snapshot(counts, codes, as_of), "province_nm")


def trend_category_in_province(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    province_nm: str = "",
    province_cd: str = "",
    parse_json: bool = False,
) -> DataFrame:
    """Report one province's daily demand by category for the week up to as-of (default: today)."""
    log, codes = read_tables(spark, data_dir, "request_log", "codes")
    counts = count_demand(log, "neighborhood_cd", "category_cd", parse_json=parse_json)
    trend = build_province_category_trend(
        counts, codes, province_nm, province_cd, as_of
    )
    return sort_by_volume(trend, "category_nm")


def trend_district(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    parse_json: bool = False,
) -> DataFrame:
    """Report daily Courier listing demand by district for two weeks to as-of (default: today)."""
    log, codes = read_tables(spark, data_dir, "request_log", "codes")
    counts = count_demand(log, "neighborhood_cd", parse_json=parse_json)
    return sort_by_volume(build_district_trend(counts, codes, as_of), "district_nm")


def snapshot_district(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    parse_json: bool = False,
) -> DataFrame:
    """Report Courier listing demand by district on the as-of date (default: today)."""
    log, codes = read_tables(spark, data_dir, "request_log", "codes")
    counts = count_demand(log, "neighborhood_cd", parse_json=parse_json)
    return sort_by_volume(build_district_snapshot(counts, codes, as_of), "district_nm")


def demand_dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    province_nm: str = "",
    province_cd: str = "",
    parse_json: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish all eight demand reports for the as-of date (default: today).

    The table is partitioned by as-of date and report. Only this date's partitions are overwritten.
    """
    as_of = as_of or local_today()
    log, codes = read_tables(spark, data_dir, "request_log", "codes")
    reports = build_demand_reports(
        log, codes, as_of, province_nm, province_cd, parse_json
    )
    dashboard = build_dashboard(reports, as_of).withColumn("as_of", F.lit(as_of))

    table = ReportTable.like(
        dashboard,
        resolve_job_dir(spark, out_dir, "demand_dashboard"),
        "as_of",
        "report",
    )
    partition_filter = F.col("as_of") == as_of
    table.publish(
        dashboard,
        table.read().filter(partition_filter).select("as_of", "report").distinct(),
    )
    return table.read().filter(partition_filter).drop("as_of")
