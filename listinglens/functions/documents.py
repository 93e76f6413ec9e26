"""Parsers for the log's JSON request bodies and result elements, and helpers for result lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from listinglens.functions.json_text import JsonParser, FieldCapture
from listinglens.functions.text import full_match
from listinglens.functions.times import parse_day

# The layouts use atomic groups and possessive quantifiers so a mismatch fails without backtracking.
_ID = "[1-9][0-9]*"
_FLAG = "(?>true|false)"
_AD_KIND = "[A-Z]+"
_DATE = "[-0-9]+"
_PLAIN_TEXT = r'[^"\\\x00-\x1f]++'


def _request_field_patterns(slot: FieldCapture) -> dict[str, str]:
    offset = slot("page_offset", f"(?>0|{_ID})")
    size = slot("page_size", _ID)
    return {
        "subRegionId4User": slot("neighborhood_cd", _ID),
        "categoryId": slot("category_cd", _ID),
        "franchiseNumber": slot("franchise_no", _ID),
        "keyword": f'"{slot("keyword", _PLAIN_TEXT)}"',
        "appVersion": '"[0-9.]*"',
        "page": slot("page", rf'\{{"from":{offset},"size":{size}\}}'),
    }


def _element_field_patterns(slot: FieldCapture) -> dict[str, str]:
    def period_pattern(name: str, closure_type: str) -> str:
        start = slot(f"{closure_type}_start", _DATE)
        finish = slot(f"{closure_type}_finish", _DATE)
        return slot(name, rf'\{{"startAt":"{start}","finishAt":(?:"{finish}"|null)\}}')

    return {
        "shopNumber": slot("shop_no", _ID),
        "shopAd": rf'(?>\{{"adKind":"{slot("ad_kind", _AD_KIND)}"\}}|null)',
        "shopAdsInService": slot(
            "ads_in_service", rf'\[(?:"{_AD_KIND}"(?:,"{_AD_KIND}")*+)?+\]'
        ),
        "shopScore": slot("shop_score", f"{_ID}[.][0-9]+"),
        "temporaryCloseDate": period_pattern("temporary_close_date", "temporary"),
        "closeDate": period_pattern("close_date", "regular"),
        "useQuickPay": slot("use_quick_pay", _FLAG),
        "blocked": slot("blocked", _FLAG),
        "shopOpened": slot("shop_opened", _FLAG),
    }


REQUEST_PARSER = JsonParser(
    paths={
        "neighborhood_cd": "subRegionId4User",
        "category_cd": "categoryId",
        "franchise_no": "franchiseNumber",
        "keyword": "keyword",
        "page": "page",
        "page_offset": "page.from",
        "page_size": "page.size",
    },
    members=_request_field_patterns,
    usual_orders=[
        "subRegionId4User categoryId? franchiseNumber? keyword? appVersion page?",
        "page subRegionId4User categoryId? franchiseNumber? keyword? appVersion",
    ],
)

ELEMENT_PARSER = JsonParser(
    paths={
        "shop_no": "shopNumber",
        "ad_kind": "shopAd.adKind",
        "ads_in_service": "shopAdsInService",
        "shop_score": "shopScore",
        "temporary_close_date": "temporaryCloseDate",
        "temporary_start": "temporaryCloseDate.startAt",
        "temporary_finish": "temporaryCloseDate.finishAt",
        "close_date": "closeDate",
        "regular_start": "closeDate.startAt",
        "regular_finish": "closeDate.finishAt",
        "use_quick_pay": "useQuickPay",
        "blocked": "blocked",
        "shop_opened": "shopOpened",
    },
    members=_element_field_patterns,
    usual_orders=[
        "shopNumber shopAd shopAdsInService shopScore temporaryCloseDate? closeDate?"
        " useQuickPay blocked shopOpened"
    ],
)

CLOSURE_FIELDS = (
    "temporary_start",
    "temporary_finish",
    "regular_start",
    "regular_finish",
)


def as_offset(field: Column) -> Column:
    """Cast a page offset to an integer, or null unless it consists of one to nine digits."""
    return F.when(full_match(field, "[0-9]{1,9}"), field.try_cast("int"))


def list_length(results: Column) -> Column:
    """Return the length of a result list, or 0 if it is null."""
    return F.coalesce(F.array_size(results), F.lit(0))


def has_results() -> Column:
    """Check whether a log row's result list is neither null nor empty."""
    return list_length(F.col("resultshops")) > 0


def shop_of(element: Column) -> Column:
    """Extract a result element's shop number, or null if it is missing or the JSON is malformed."""
    return ELEMENT_PARSER.main_field(element, "shop_no")


def shop_ids(results: Column) -> Column:
    """Extract each element's shop number, keeping a null in place of each missing one."""
    return F.transform(results, shop_of)


def distinct_shops(results: Column) -> Column:
    """Return the distinct non-null shop numbers in a result list."""
    return F.array_distinct(F.array_compact(shop_ids(results)))


def last_position(ids: Column, shop_no: Column) -> Column:
    """Return the last 1-based position of ``shop_no`` in ``ids``, or null if it is absent."""
    reverse_position = F.array_position(F.reverse(ids), shop_no)
    return F.when(F.array_contains(ids, shop_no), F.size(ids) - reverse_position + 1)


def max_element_per_shop(ids: Column, results: Column) -> Column:
    """Replace each element with the lexicographically largest element for the same shop."""

    def max_for_shop(shop_no: Column) -> Column:
        matches = F.zip_with(
            ids, results, lambda id_, element: F.when(id_ == shop_no, element)
        )
        return F.array_max(matches)

    has_duplicates = F.size(F.array_distinct(ids)) < F.size(ids)
    return F.when(has_duplicates, F.transform(ids, max_for_shop)).otherwise(results)


def contains_only_shop(ids: Column, shop_no: Column) -> Column:
    """Check whether ``ids`` contains the shop and no other entries, including nulls."""
    return (list_length(ids) > 0) & (list_length(F.array_remove(ids, shop_no)) == 0)


def closures() -> Column:
    """Build an element's two ``closure, start_date, finish_date`` structs from ``CLOSURE_FIELDS``.

    A null finish date means the period is open-ended. The start date is null if the period is
    missing or has an invalid date.
    """

    def build_period(closure_type: str) -> Column:
        start = F.col(f"{closure_type}_start")
        finish = F.col(f"{closure_type}_finish")
        is_finish_valid = finish.isNull() | parse_day(finish).isNotNull()
        return F.struct(
            F.lit(closure_type).alias("closure"),
            F.when(is_finish_valid, parse_day(start)).alias("start_date"),
            parse_day(finish).alias("finish_date"),
        )

    return F.array(build_period("temporary"), build_period("regular"))


def period_contains(period: Column, day: Column) -> Column:
    """Check whether a period from :func:`closures` includes ``day``."""
    return day.between(period["start_date"], F.coalesce(period["finish_date"], day))
