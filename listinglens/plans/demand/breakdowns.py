"""Demand breakdowns: by region level, week over week, against supply, and by unmet demand.

Unlike the trend reports, these parse the body as JSON, group by code and deduplicate code rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listinglens import vocabulary
from listinglens.functions.documents import has_results
from listinglens.functions.labels import REGION_LEVELS, first_matching_label
from listinglens.operators.counts import count_requests, sum_requests
from listinglens.operators.dimensions import (
    SEGMENT_KEYS,
    RegionRule,
    categories,
    eligible_shops,
    regions,
)
from listinglens.operators.ordering import RunningAggregate, with_running
from listinglens.operators.requests import (
    filter_first_pages,
    explode_shops_with_total_row,
    with_parsed_body_fields,
)
from listinglens.operators.scans import (
    filter_by_partition_days,
    get_report_days,
    filter_traffic,
)
from listinglens.periods import ALL_DAYS, DayRange
from listinglens.sources.stored import publish_day_partitions
from listinglens.sources.tables import read_log, read_table, read_tables
from listinglens.sources.workspace import resolve_job_dir, materialize

MAIN_LISTING_LOGTYPES = (vocabulary.MARKET_LISTING, vocabulary.COURIER_LISTING)

_OFFSETS_PER_BLOCK = 100_000


def build_market_cube(log: DataFrame, codes: DataFrame) -> DataFrame:
    """Aggregate daily Market demand overall and at each region level, by category and in total."""
    market_requests = filter_traffic(
        log, service=vocabulary.MARKET, without=vocabulary.MARKET_SEARCH
    )
    counts = _count_with_regions(
        market_requests, codes, ["category_cd"], ["log_dt"]
    ).join(categories(codes, either_flag=True), "category_cd", "left_semi")
    region_cols = [f"{level}_cd" for level in REGION_LEVELS]
    grouping_sets = [
        ["log_dt", *region, *category]
        for region in [[], *([col_name] for col_name in region_cols)]
        for category in ([], ["category_cd"])
    ]
    cube = counts.groupingSets(grouping_sets, "log_dt", *region_cols, "category_cd")
    level_conditions = {
        level: F.col(f"{level}_cd").isNotNull() for level in REGION_LEVELS
    }
    return cube.agg(F.sum("requests").alias("requests")).select(
        "log_dt",
        F.coalesce(first_matching_label(level_conditions), F.lit("all")).alias("level"),
        F.coalesce(*region_cols).alias("region_cd"),
        "category_cd",
        "requests",
    )


def compute_week_over_week(log: DataFrame, codes: DataFrame) -> DataFrame:
    """Compare each district's daily listing requests with a week earlier, zero-filling gaps."""
    counts = _count_with_regions(
        filter_traffic(log, *MAIN_LISTING_LOGTYPES), codes, [], ["log_dt"]
    )
    counts = materialize(sum_requests(counts, ["district_cd", "log_dt"]))
    period_dates = counts.agg(F.sequence(F.min("log_dt"), F.max("log_dt"))).scalar()
    districts = (
        counts.select("district_cd").distinct().withColumn("period", period_dates)
    )
    date_spine = districts.select("district_cd", F.explode("period").alias("log_dt"))
    daily_counts = date_spine.join(counts, ["district_cd", "log_dt"], "left").fillna(
        {"requests": 0}
    )

    district_window = Window.partitionBy("district_cd").orderBy("log_dt")
    prev_week_requests = F.lag("requests", 7).over(district_window)
    has_full_week = F.row_number().over(district_window) >= 7
    return daily_counts.withColumns(
        {
            "week_before": prev_week_requests,
            "week_ratio": F.try_divide("requests", prev_week_requests),
            "mean_7d": F.when(
                has_full_week,
                F.avg("requests").over(district_window.rowsBetween(-6, 0)),
            ),
        }
    )


def compute_supply_gap(log: DataFrame, shops: DataFrame, codes: DataFrame) -> DataFrame:
    """Compare listing requests with active shops for each district and category that has either."""
    demand = _count_with_regions(
        filter_traffic(log, *MAIN_LISTING_LOGTYPES), codes, ["category_cd"], []
    ).join(categories(codes), "category_cd", "left_semi")
    supply = eligible_shops(shops, codes).filter(F.col("district_cd").isNotNull())
    combined = demand.select(
        *SEGMENT_KEYS, "requests", F.lit(0).alias("shops")
    ).unionByName(
        supply.select(
            *SEGMENT_KEYS, F.lit(0).alias("requests"), F.lit(1).alias("shops")
        )
    )
    return combined.groupBy(*SEGMENT_KEYS).agg(
        F.sum("requests").alias("requests"),
        F.sum("shops").alias("active_shops"),
        F.try_divide(F.sum("requests"), F.sum("shops")).alias("requests_per_shop"),
    )


def find_empty_results(log: DataFrame) -> DataFrame:
    """Find the neighborhood and category pairs whose first page returned no shops at least once."""
    keys = ["neighborhood_cd", "category_cd"]
    requests = filter_first_pages(
        filter_traffic(log, *MAIN_LISTING_LOGTYPES), *keys
    ).dropna(subset=keys)
    daily_counts = requests.groupBy(*keys, "log_dt").agg(
        F.count("*").alias("requests"),
        F.count_if(F.array_size("resultshops") == 0).alias("empty_lists"),
        F.count_if(F.col("resultshops").isNull()).alias("null_lists"),
    )
    no_result_count = F.col("empty_lists") + F.col("null_lists")
    totals = daily_counts.groupBy(*keys).agg(
        *(
            F.sum(name).alias(name)
            for name in ("requests", "empty_lists", "null_lists")
        ),
        (F.sum(no_result_count) / F.sum("requests")).alias("no_result_rate"),
        F.count_if(no_result_count > 0).alias("days_affected"),
    )
    return totals.filter(F.col("days_affected") > 0)


def compute_page_depths(log: DataFrame) -> DataFrame:
    """Count requests per logtype and page offset, with the share at or beyond each offset."""
    keys = ["logtype", "page_offset"]
    requests = with_parsed_body_fields(filter_traffic(log), "page_offset").dropna(
        subset=keys
    )
    counts = requests.groupBy(*keys).agg(
        F.count("*").alias("requests"),
        F.count_if(~has_results()).alias("without_results"),
    )
    # Offsets are client-supplied, so their cardinality per logtype is unbounded.
    counts = materialize(counts)
    requests = F.col("requests")
    offset_block = F.floor(F.col("page_offset") / _OFFSETS_PER_BLOCK)
    cumulative = with_running(
        counts,
        ["logtype"],
        ["page_offset"],
        offset_block,
        upto=RunningAggregate.total(requests),
    )
    totals = counts.groupBy("logtype").agg(F.sum(requests).alias("total"))
    depth_share = (F.col("total") - F.col("upto") + requests) / F.col("total")
    joined = cumulative.join(totals, "logtype")
    return joined.select(*counts.columns, depth_share.alias("share_this_deep"))


def compute_franchise_demand(log: DataFrame, codes: DataFrame) -> DataFrame:
    """Count requests per franchise and province, with result and neighborhood coverage."""
    keys = ["franchise_no", "neighborhood_cd"]
    requests = with_parsed_body_fields(
        filter_traffic(log, vocabulary.MARKET_FRANCHISE_LISTING), *keys
    )
    exploded = explode_shops_with_total_row(requests.dropna(subset=keys))
    counts = exploded.groupBy(*keys, "shop_no").agg(
        F.count_if(F.col("shop_index") == 0).alias("requests"),
        F.count_if(F.col("shop_index") == 1).alias("answered"),
    )
    region_counts = counts.join(
        regions(codes, RegionRule.LOOSE_CHAIN), "neighborhood_cd"
    )
    neighborhood_count = F.count_distinct("neighborhood_cd")
    served_count = F.count_distinct(
        F.when(F.col("answered") > 0, F.col("neighborhood_cd"))
    )
    return region_counts.groupBy("franchise_no", "province_cd").agg(
        F.sum("requests").alias("requests"),
        F.sum("answered").alias("answered"),
        F.count_distinct("shop_no").alias("shops_shown"),
        neighborhood_count.alias("neighborhoods"),
        (neighborhood_count - served_count).alias("unserved_neighborhoods"),
    )


def _count_with_regions(
    log: DataFrame, codes: DataFrame, body_fields: list[str], log_cols: list[str]
) -> DataFrame:
    """Pre-aggregate by neighborhood, body fields and log columns, then join strict-chain regions."""
    requests = with_parsed_body_fields(log, "neighborhood_cd", *body_fields)
    counts = count_requests(requests, "neighborhood_cd", *body_fields, *log_cols)
    return counts.join(regions(codes, RegionRule.STRICT_CHAIN), "neighborhood_cd")


def demand_cube(
    spark: SparkSession,
    data_dir: str,
    days: DayRange = ALL_DAYS,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish a drill-down table of daily Market demand for every region level and category."""
    log = read_log(spark, data_dir, days)
    cube = build_market_cube(log, read_table(spark, data_dir, "codes"))
    path = resolve_job_dir(spark, out_dir, "demand_cube")
    return filter_by_partition_days(
        publish_day_partitions(cube, path, get_report_days(log, days)), days
    )


def demand_week_over_week(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Report gap-filled daily demand per district, with a week-over-week ratio and 7-day mean."""
    return compute_week_over_week(
        read_log(spark, data_dir, days), read_table(spark, data_dir, "codes")
    )


def demand_supply_gap(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Report listing requests per active shop by district and category to reveal supply gaps."""
    shops, codes = read_tables(spark, data_dir, "shops", "codes")
    return compute_supply_gap(read_log(spark, data_dir, days), shops, codes)


def empty_result_hotspots(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Report where requests returned no shops, which per-shop audits do not reveal."""
    return find_empty_results(read_log(spark, data_dir, days))


def page_depth_profile(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Report pagination depth per request type."""
    return compute_page_depths(read_log(spark, data_dir, days))


def franchise_reach(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Report demand per franchise and province, and how many requests returned a shop."""
    return compute_franchise_demand(
        read_log(spark, data_dir, days), read_table(spark, data_dir, "codes")
    )
