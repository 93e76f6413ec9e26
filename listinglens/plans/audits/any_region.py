"""Audit one owner's shops against franchise listing requests from all regions.

Every request is cross joined with every selected shop, so the form must specify an owner or a shop.
The franchise number comes from the request and is not matched against the shop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglens.functions.labels import region_by_level, region_by_name
from listinglens.operators.audit import Audit
from listinglens.operators.dimensions import (
    REGION_COLUMNS,
    RegionRule,
    active_shops,
    join_regions,
)
from listinglens.operators.pairing import PairTransform
from listinglens.operators.requests import with_parsed_body_fields, with_shop_ids
from listinglens.operators.verdicts import (
    absences,
    pairs_listing_others,
    verdicts,
    with_details,
)
from listinglens.plans.audits.forms import AuditForm
from listinglens.plans.audits.menus import FORM_MENUS
from listinglens.sources.tables import read_tables
from listinglens.vocabulary import MARKET_FRANCHISE_LISTING

_INPUT_TABLES = ("request_log", "shops", "codes")
_BODY_FIELDS = ("franchise_no", "page", "page_offset")
_SHOP_REGION_COLUMNS = ("rgn1_cd", "rgn2_cd", "rgn3_cd")
_SUBJECT_COLUMNS = ("shop_nm", "shop_no", "franchise_no")
_SECONDARY_SORT_KEYS = (*reversed(REGION_COLUMNS), "page_offset", "shop_no")


def build_any_region_audit(
    log: DataFrame,
    shops: DataFrame,
    codes: DataFrame,
    form: AuditForm,
    *extra_columns: str,
) -> Audit:
    """Build an audit of the form's requests against all of its shops, keeping ``extra_columns``."""
    if not (form.owner_no or form.shop_no):
        raise ValueError("An audit over all regions needs an owner_no or a shop_no")
    if form.category_cd or form.category_nm:
        raise ValueError("An audit over all regions has no category filter")
    filtered_log = form.requests(log, MARKET_FRANCHISE_LISTING)
    columns = (
        "local_ts",
        *REGION_COLUMNS,
        *_BODY_FIELDS,
        "shop_ids",
        *extra_columns,
        *form.list_column,
    )
    # A constant join key puts all regions in one segment, which is split like any other skewed key.
    constant_segment = F.lit(0).alias("segment")

    def build_requests() -> DataFrame:
        with_regions = join_regions(
            with_parsed_body_fields(filtered_log, "neighborhood_cd", *_BODY_FIELDS),
            codes,
            RegionRule.LOOSE_CHAIN,
        )
        requests = with_shop_ids(
            with_regions.filter(form.accepts("neighborhood_cd", "neighborhood_nm"))
        )
        return (
            with_details(requests) if "details" in extra_columns else requests
        ).select(*columns, constant_segment)

    selected_shops = form.chosen_shops(active_shops(shops)).select(
        "shop_no",
        "shop_nm",
        F.col("ct_cd").alias("shop_category_cd"),
        *_SHOP_REGION_COLUMNS,
        constant_segment,
    )
    return Audit(build_requests, selected_shops, ["segment"])


def get_any_region_exposure(
    log: DataFrame, shops: DataFrame, codes: DataFrame, form: AuditForm
) -> DataFrame:
    """Return shown status, rank and matching element per shop, franchise, neighborhood, time and page."""
    form = form.held_to(FORM_MENUS["exposure_any_region"])
    audit = build_any_region_audit(log, shops, codes, form, "details")
    return _sort_with_region_maps(audit, verdicts).select(
        *_SUBJECT_COLUMNS,
        "shop_category_cd",
        "shop_region",
        "shown",
        "rank",
        "local_ts",
        "page",
        "user_region",
        "detail",
        *form.list_column,
    )


def get_any_region_reported_misses(
    log: DataFrame, shops: DataFrame, codes: DataFrame, form: AuditForm
) -> DataFrame:
    """Return the requests whose result list was anything other than just the shop."""
    form = form.held_to(FORM_MENUS["missed_any_region"])
    audit = build_any_region_audit(log, shops, codes, form)
    return _sort_with_region_maps(audit, pairs_listing_others).select(
        *_SUBJECT_COLUMNS,
        "shop_region",
        "shown",
        "local_ts",
        "page",
        "user_region",
        *form.list_column,
    )


def get_any_region_absences(
    log: DataFrame, shops: DataFrame, codes: DataFrame, form: AuditForm
) -> DataFrame:
    """Return the requests whose results did not contain the shop, with the user's region codes."""
    request_shop_join = build_any_region_audit(log, shops, codes, form).pairing()
    user_region_columns = ("province_cd", "district_cd", "neighborhood_cd")
    return request_shop_join.in_time_order(absences, *_SECONDARY_SORT_KEYS).select(
        *_SUBJECT_COLUMNS, "local_ts", "page", *user_region_columns, *form.list_column
    )


def _sort_with_region_maps(audit: Audit, transform: PairTransform) -> DataFrame:
    # Map columns cannot be grouped or sorted, so add them last.
    sorted_pairs = audit.pairing().in_time_order(transform, *_SECONDARY_SORT_KEYS)
    return sorted_pairs.withColumns(
        {
            "shop_region": region_by_level(*map(F.col, _SHOP_REGION_COLUMNS)),
            "user_region": region_by_name(),
        }
    )


def exposure_any_region(
    spark: SparkSession, data_dir: str, form: AuditForm
) -> DataFrame:
    """Report whether each franchise listing request, from any region, showed an owner's shops."""
    return get_any_region_exposure(*read_tables(spark, data_dir, *_INPUT_TABLES), form)


def missed_any_region(spark: SparkSession, data_dir: str, form: AuditForm) -> DataFrame:
    """Run the legacy not-shown report for an owner, which flags any list containing another shop."""
    return get_any_region_reported_misses(
        *read_tables(spark, data_dir, *_INPUT_TABLES), form
    )


def missed_any_region_absent(
    spark: SparkSession, data_dir: str, form: AuditForm
) -> DataFrame:
    """Report true misses: franchise listing requests, from any region, that omitted an owner's shop."""
    return get_any_region_absences(*read_tables(spark, data_dir, *_INPUT_TABLES), form)
