"""Audit shops against the listing requests in their own district and category.

Region columns describe the user's location; category columns describe the shop's category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listinglens.operators.audit import Audit
from listinglens.operators.dimensions import (
    REGION_COLUMNS,
    SEGMENT_KEYS,
    eligible_shops,
    with_segment,
)
from listinglens.operators.joins import semi_join
from listinglens.operators.requests import with_shop_ids
from listinglens.operators.verdicts import (
    absences,
    pairs_listing_others,
    verdicts,
    with_details,
)
from listinglens.plans.audits.forms import AuditForm
from listinglens.plans.audits.menus import FORM_MENUS
from listinglens.sources.tables import read_tables
from listinglens.vocabulary import MARKET_LISTING

_INPUT_TABLES = ("request_log", "shops", "codes")
_BODY_FIELDS = ("page", "page_offset")
_SHOP_COLUMNS = ("shop_no", "shop_nm")
_PLACE_COLUMNS = (
    "category_cd",
    "category_nm",
    "province_nm",
    "district_nm",
    "neighborhood_cd",
    "neighborhood_nm",
)
_REGION_SORT_KEYS = ("province_cd", "district_cd", "neighborhood_cd")
_REGION_NAME_COLUMNS = ("province_nm", "district_nm", "neighborhood_nm")
_SECONDARY_SORT_KEYS = ("category_cd", *_REGION_SORT_KEYS, "page_offset", "shop_no")


def build_district_audit(
    log: DataFrame,
    shops: DataFrame,
    codes: DataFrame,
    form: AuditForm,
    *extra_columns: str,
) -> Audit:
    """Build an audit of the form's requests against eligible shops, keeping ``extra_columns``."""
    selected_shops = form.chosen_shops(eligible_shops(shops, codes))
    selected_shops = selected_shops.filter(form.accepts("category_cd", "category_nm"))
    filtered_log = form.requests(log, MARKET_LISTING)
    columns = (
        "local_ts",
        "category_cd",
        *REGION_COLUMNS,
        *_BODY_FIELDS,
        "shop_ids",
        *extra_columns,
    )

    def build_requests() -> DataFrame:
        segment_requests = with_segment(filtered_log, codes, *_BODY_FIELDS)
        segment_requests = segment_requests.filter(
            form.accepts("neighborhood_cd", "neighborhood_nm", "category_cd")
        )
        if form.narrows_shops:
            segment_requests = semi_join(segment_requests, selected_shops, SEGMENT_KEYS)
        parsed_requests = with_shop_ids(segment_requests)
        parsed_requests = (
            with_details(parsed_requests)
            if "details" in extra_columns
            else parsed_requests
        )
        return parsed_requests.select(*columns, *form.list_column)

    return Audit(
        build_requests,
        selected_shops.select(*_SHOP_COLUMNS, *SEGMENT_KEYS, "category_nm"),
        SEGMENT_KEYS,
    )


def get_district_exposure(
    log: DataFrame, shops: DataFrame, codes: DataFrame, form: AuditForm
) -> DataFrame:
    """Return the verdict, rank and matching element per shop, time and request text, by shop."""
    form = form.held_to(FORM_MENUS["exposure_district"])
    request_shop_join = build_district_audit(
        log, shops, codes, form, "request", "details"
    ).pairing()
    sorted_verdicts = request_shop_join.in_shop_order(
        verdicts,
        ["shop_no"],
        _REGION_SORT_KEYS,
        "page_offset",
        region_names=_REGION_NAME_COLUMNS,
        unused=["request"],
    )
    return sorted_verdicts.select(
        *_SHOP_COLUMNS,
        "shown",
        "rank",
        *_PLACE_COLUMNS,
        "local_ts",
        "page",
        "detail",
        *form.list_column,
    )


def get_district_reported_misses(
    log: DataFrame, shops: DataFrame, codes: DataFrame, form: AuditForm
) -> DataFrame:
    """Return the requests that listed anything other than the audited shop, sorted by time."""
    form = form.held_to(FORM_MENUS["missed_district"])
    request_shop_join = build_district_audit(log, shops, codes, form).pairing()
    return request_shop_join.in_time_order(
        pairs_listing_others, *_SECONDARY_SORT_KEYS
    ).select(
        "local_ts", *_SHOP_COLUMNS, "shown", *_PLACE_COLUMNS, "page", *form.list_column
    )


def get_district_absences(
    log: DataFrame, shops: DataFrame, codes: DataFrame, form: AuditForm
) -> DataFrame:
    """Return the requests whose results did not include the shop, sorted by time."""
    request_shop_join = build_district_audit(log, shops, codes, form).pairing()
    return request_shop_join.in_time_order(absences, *_SECONDARY_SORT_KEYS).select(
        "local_ts", *_SHOP_COLUMNS, *_PLACE_COLUMNS, "page", *form.list_column
    )


def exposure_district(spark: SparkSession, data_dir: str, form: AuditForm) -> DataFrame:
    """Report whether each request in a shop's district and category showed it, where and how."""
    return get_district_exposure(*read_tables(spark, data_dir, *_INPUT_TABLES), form)


def missed_district(spark: SparkSession, data_dir: str, form: AuditForm) -> DataFrame:
    """Run the existing district not-shown report, which flags any list containing another shop."""
    return get_district_reported_misses(
        *read_tables(spark, data_dir, *_INPUT_TABLES), form
    )


def missed_district_absent(
    spark: SparkSession, data_dir: str, form: AuditForm
) -> DataFrame:
    """Report true misses: requests in a shop's district and category that did not list it."""
    return get_district_absences(*read_tables(spark, data_dir, *_INPUT_TABLES), form)
