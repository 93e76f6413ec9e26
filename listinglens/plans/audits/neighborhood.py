"""Neighborhood audit of the legacy log, whose result lists contain only shop numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglens.functions.documents import has_results
from listinglens.operators.audit import Audit
from listinglens.operators.dimensions import RegionRule, eligible_shops, regions
from listinglens.operators.joins import semi_join
from listinglens.operators.requests import with_scanned_body_fields
from listinglens.operators.scans import (
    filter_by_time_window,
    with_local_timestamp,
    filter_traffic,
)
from listinglens.operators.verdicts import verdicts
from listinglens.periods import TimeWindow
from listinglens.plans.audits.forms import PlacePatterns, ShopPatterns
from listinglens.sources.tables import read_tables
from listinglens.vocabulary import (
    COURIER_LISTING,
    MARKET_FRANCHISE_LISTING,
    MARKET_LISTING,
)

_LOGTYPES = (MARKET_LISTING, MARKET_FRANCHISE_LISTING, COURIER_LISTING)
_PLACE_COLUMNS = ("neighborhood_cd", "category_cd")
_SHOP_COLUMNS = ("shop_nm", "shop_no")
_REGION_COLUMNS = ("province_nm", "province_cd", "neighborhood_nm", "neighborhood_cd")
_CATEGORY_COLUMNS = ("category_nm", "category_cd")


def build_neighborhood_audit(
    legacy_log: DataFrame,
    shops: DataFrame,
    codes: DataFrame,
    shop_patterns: ShopPatterns = ShopPatterns(),
    place_patterns: PlacePatterns = PlacePatterns(),
) -> Audit:
    """Build an audit matching non-empty listing requests to shops on neighborhood and category."""
    shops_with_region = eligible_shops(shops, codes).withColumnsRenamed(
        {"rgn3_cd": "neighborhood_cd", "rgn1_cd": "province_cd"}
    )
    shops_with_region = shops_with_region.join(
        regions(codes, RegionRule.BY_PROVINCE).select(*_REGION_COLUMNS),
        ["neighborhood_cd", "province_cd"],
    )
    selected_shops = place_patterns.apply(
        shop_patterns.apply(shops_with_region)
    ).select(*_SHOP_COLUMNS, *_REGION_COLUMNS, *_CATEGORY_COLUMNS)

    def build_requests() -> DataFrame:
        requests = with_local_timestamp(filter_traffic(legacy_log, *_LOGTYPES)).filter(
            has_results()
        )
        requests = with_scanned_body_fields(requests, *_PLACE_COLUMNS, "page").select(
            *_PLACE_COLUMNS,
            "logtype",
            "local_ts",
            "page",
            F.col("resultshops").alias("results"),
        )
        if (shop_patterns, place_patterns) != (ShopPatterns(), PlacePatterns()):
            requests = semi_join(requests, selected_shops, _PLACE_COLUMNS)
        return requests.withColumn("shop_ids", F.col("results"))

    return Audit(build_requests, selected_shops, _PLACE_COLUMNS)


def get_neighborhood_exposure(audit: Audit) -> DataFrame:
    """Return the verdict for each pair from :func:`build_neighborhood_audit`, in report order."""
    # A shop has one neighborhood and one category, so neither needs to be a sort key.
    sorted_verdicts = audit.pairing().in_shop_order(verdicts, _SHOP_COLUMNS, regions=())
    return sorted_verdicts.select(
        *_SHOP_COLUMNS,
        "shown",
        "rank",
        *_REGION_COLUMNS,
        "local_ts",
        *_CATEGORY_COLUMNS,
        "page",
        "results",
    )


def exposure_neighborhood(
    spark: SparkSession,
    data_dir: str,
    start: str,
    end: str,
    shop_patterns: ShopPatterns = ShopPatterns(),
    place_patterns: PlacePatterns = PlacePatterns(),
) -> DataFrame:
    """Report whether each legacy log request in a shop's neighborhood and category showed it."""
    log, shops, codes = read_tables(spark, data_dir, "legacy_log", "shops", "codes")
    filtered_log = filter_by_time_window(log, TimeWindow.parse(start, end))
    return get_neighborhood_exposure(
        build_neighborhood_audit(
            filtered_log, shops, codes, shop_patterns, place_patterns
        )
    )
