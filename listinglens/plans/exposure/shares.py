"""Exposure distribution across owners and across the shops in each district."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listinglens.functions.text import row_digest
from listinglens.operators.counts import count_requests
from listinglens.operators.dimensions import (
    SEGMENT_KEYS,
    active_shops,
    join_regions,
    active_shops_with_segment,
)
from listinglens.operators.ordering import top_per_group
from listinglens.operators.requests import (
    explode_listed_shops,
    explode_shops_with_total_row,
    with_parsed_body_fields,
    with_shop_ids,
)
from listinglens.operators.scans import listings, filter_traffic
from listinglens.periods import ALL_DAYS, DayRange
from listinglens.sources.tables import read_log, read_table, read_tables
from listinglens.sources.workspace import materialize


def compute_owner_exposure(log: DataFrame, shops: DataFrame) -> DataFrame:
    """Aggregate the exposure of active shops by owner, counting each request once per owner.

    Requests have no ID. Those with the same neighborhood and shops are equivalent here, so they
    are pre-aggregated, and a hash of the shop IDs is used as a grouping key.
    """
    owner_key = "shop_owner_no"
    shop_owners = (
        active_shops(shops).dropna(subset=[owner_key]).select("shop_no", owner_key)
    )
    requests = with_shop_ids(
        with_parsed_body_fields(filter_traffic(log), "neighborhood_cd")
    )
    pages = count_requests(
        requests, "neighborhood_cd", F.sort_array("shop_ids").alias("shop_ids")
    )
    pages = materialize(pages.withColumn("page", row_digest([], "shop_ids")))
    page_shops = pages.withColumn("shop_no", F.explode("shop_ids"))

    shop_appearances = page_shops.groupBy("shop_no").agg(
        F.sum("requests").alias("appearances")
    )
    shop_metrics = (
        shop_owners.join(shop_appearances, "shop_no", "left")
        .groupBy(owner_key)
        .agg(
            F.count("*").alias("active_shops"),
            F.count("appearances").alias("shops_shown"),
            F.sum("appearances").alias("appearances"),
        )
    )
    distinct_page_shops = pages.withColumn(
        "shop_no", F.explode(F.array_distinct("shop_ids"))
    )
    request_metrics = (
        distinct_page_shops.join(shop_owners, "shop_no")
        .groupBy(owner_key, "neighborhood_cd", "page", "requests")
        .agg(F.count("*").alias("shops"))
        .groupBy(owner_key)
        .agg(
            F.sum("requests").alias("requests"),
            F.sum(F.when(F.col("shops") > 1, F.col("requests"))).alias(
                "shared_requests"
            ),
            F.count_distinct("neighborhood_cd").alias("neighborhoods"),
        )
    )
    return shop_metrics.join(request_metrics, owner_key, "left").fillna(0)


def get_top_shops(
    log: DataFrame, shops: DataFrame, codes: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each district's top N active shops by request count, with their request share."""
    requests = join_regions(
        with_parsed_body_fields(filter_traffic(log), "neighborhood_cd"), codes
    )
    counts = materialize(
        count_requests(explode_shops_with_total_row(requests), "district_cd", "shop_no")
    )
    totals = counts.filter(F.col("shop_no").isNull()).select(
        "district_cd", F.col("requests").alias("all_requests")
    )
    shop_counts = counts.join(
        active_shops(shops).select("shop_no", "shop_nm"), "shop_no"
    )
    top_shops = top_per_group(
        shop_counts, "district_cd", [F.desc("requests"), F.asc("shop_no")], top_n
    )
    share = (F.col("requests") / F.col("all_requests")).alias("request_share")
    return top_shops.join(totals, "district_cd").select(
        "district_cd", "place", "shop_no", "shop_nm", "requests", share
    )


def compute_concentration(log: DataFrame, shops: DataFrame) -> DataFrame:
    """Compute the top share, Herfindahl index and Gini coefficient of listing exposure per segment.

    All three are derived from an exposure histogram. In the Gini sum of pairwise differences, a
    shop's exposure is added once per shop below it and subtracted once per shop above it.
    """
    counts = count_requests(explode_listed_shops(listings(log)), "shop_no")
    segment_shops = (
        active_shops_with_segment(shops)
        .dropna(subset=list(SEGMENT_KEYS))
        .join(counts, "shop_no", "left")
    )
    histogram = segment_shops.groupBy(
        *SEGMENT_KEYS, F.zeroifnull("requests").alias("level")
    ).count()

    level = F.col("level")
    shops_at_level = F.col("count")
    segment_window = Window.partitionBy(*SEGMENT_KEYS)
    cumulative_shops = F.sum(shops_at_level).over(segment_window.orderBy(level))
    shops_below = cumulative_shops - shops_at_level
    shops_above = F.sum(shops_at_level).over(segment_window) - cumulative_shops
    weighted = histogram.withColumns(
        {"mass": level * shops_at_level, "lead": shops_below - shops_above}
    )

    bin_exposure = F.col("mass").cast("double")
    total = F.sum("mass").cast("double")
    return weighted.groupBy(*SEGMENT_KEYS).agg(
        F.sum(shops_at_level).alias("active_shops"),
        F.sum("mass").alias("exposure"),
        F.try_divide(F.max(level), total).alias("top_share"),
        F.try_divide(F.sum(bin_exposure * level), total * total).alias("hhi"),
        F.try_divide(
            F.sum(bin_exposure * F.col("lead")), total * F.sum(shops_at_level)
        ).alias("gini"),
    )


def owner_exposure_summary(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Summarize exposure per owner across all their shops, counting each request once."""
    return compute_owner_exposure(
        read_log(spark, data_dir, days), read_table(spark, data_dir, "shops")
    )


def top_shops_by_district(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS, top_n: int = 10
) -> DataFrame:
    """Return the active shops most frequently shown to users in each district."""
    shops, codes = read_tables(spark, data_dir, "shops", "codes")
    return get_top_shops(read_log(spark, data_dir, days), shops, codes, top_n)


def exposure_concentration(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Measure exposure concentration among competing shops in each district and category."""
    return compute_concentration(
        read_log(spark, data_dir, days), read_table(spark, data_dir, "shops")
    )
