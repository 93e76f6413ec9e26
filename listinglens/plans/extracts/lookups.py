"""Extracts of the code, region and shop dimensions used by the reports and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglens.functions.labels import region_by_level, region_by_name
from listinglens.functions.text import equals_if_provided
from listinglens.operators import dimensions
from listinglens.operators.dimensions import REGION_COLUMNS, RegionRule
from listinglens.plans.audits.forms import ShopPatterns
from listinglens.plans.demand.trends import matches_province
from listinglens.sources.tables import read_table, read_tables
from listinglens.vocabulary import NEIGHBORHOOD_CODE_GROUP


def code_list(
    spark: SparkSession, data_dir: str, list_id: str = NEIGHBORHOOD_CODE_GROUP
) -> DataFrame:
    """Return the codes in one code group, with each code's row count in the code table."""
    return dimensions.code_list(read_table(spark, data_dir, "codes"), list_id)


def demand_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories in the demand reports: those with either in-use flag set."""
    return dimensions.categories(read_table(spark, data_dir, "codes"), either_flag=True)


def regions_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the neighborhoods included in the province reports."""
    return _read_accepted_regions(spark, data_dir, RegionRule.BY_PROVINCE).drop(
        "district_cd", "district_nm"
    )


def regions_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the neighborhoods included in the district reports."""
    return _read_accepted_regions(spark, data_dir, RegionRule.BY_DISTRICT).drop(
        "province_cd", "province_nm"
    )


def regions_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the neighborhoods included in the district audits."""
    return _read_accepted_regions(spark, data_dir, RegionRule.STRICT_CHAIN)


def regions_loose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the neighborhoods included in the any-region audits."""
    return _read_accepted_regions(spark, data_dir, RegionRule.LOOSE_CHAIN)


def province_neighborhoods(
    spark: SparkSession, data_dir: str, province_nm: str = "", province_cd: str = ""
) -> DataFrame:
    """Return the neighborhoods in the province with the given name or code."""
    return regions_province(spark, data_dir).filter(
        matches_province(province_nm, province_cd)
    )


def user_region_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each neighborhood's location in audit format: a map of region names to codes."""
    user_region = region_by_name().alias("user_region")
    return regions_loose(spark, data_dir).select("neighborhood_cd", user_region)


def active_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shops that are in use and not blocked."""
    return dimensions.active_shops(read_table(spark, data_dir, "shops"))


def shops_with_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shops eligible for the district audits, with their category names."""
    shops = dimensions.eligible_shops(*read_tables(spark, data_dir, "shops", "codes"))
    return shops.select(
        "shop_no", "shop_nm", "district_cd", "category_cd", "category_nm"
    )


def shops_by_value(
    spark: SparkSession, data_dir: str, owner_no: str = "", shop_no: str = ""
) -> DataFrame:
    """Filter active shops by a form's exact-match owner and shop filters."""
    return active_shops(spark, data_dir).filter(
        equals_if_provided(F.col("shop_owner_no"), owner_no)
        & equals_if_provided(F.col("shop_no"), shop_no)
    )


def shops_by_pattern(
    spark: SparkSession, data_dir: str, patterns: ShopPatterns = ShopPatterns()
) -> DataFrame:
    """Filter active shops by a form's patterns."""
    return patterns.apply(active_shops(spark, data_dir))


def shop_region_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's location in audit format: a map of region levels to codes."""
    shop_region = region_by_level(F.col("rgn1_cd"), F.col("rgn2_cd"), F.col("rgn3_cd"))
    return read_table(spark, data_dir, "shops").select(
        "shop_no", shop_region.alias("shop_region")
    )


def _read_accepted_regions(
    spark: SparkSession, data_dir: str, rule: RegionRule
) -> DataFrame:
    return dimensions.regions(read_table(spark, data_dir, "codes"), rule).select(
        *REGION_COLUMNS
    )
