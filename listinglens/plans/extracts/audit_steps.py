"""Intermediate audit steps, aggregated per shop to show audit sizes and results."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglens.functions.times import local_time
from listinglens.operators.counts import count_requests, sum_requests
from listinglens.operators.dimensions import active_shops
from listinglens.operators.requests import appearances, with_parsed_body_fields
from listinglens.operators.scans import listings
from listinglens.periods import ALL_DAYS, DayRange
from listinglens.plans.audits.any_region import build_any_region_audit
from listinglens.plans.audits.district import build_district_audit
from listinglens.plans.audits.forms import ALL_TIME, AuditForm
from listinglens.plans.audits.neighborhood import build_neighborhood_audit
from listinglens.plans.audits.tickets import build_form_report
from listinglens.sources.tables import read_log, read_table, read_tables
from listinglens.vocabulary import MARKET_LISTING, SUPPORT_HEADINGS

_INPUT_TABLES = ("request_log", "shops", "codes")
_LEGACY_INPUT_TABLES = ("legacy_log", "shops", "codes")


def audited_requests(
    spark: SparkSession,
    data_dir: str,
    form: AuditForm = replace(ALL_TIME, full_list=True),
) -> DataFrame:
    """Return a form's distinct requests with counts; grouping is coarser without ``full_list``."""
    requests = form.requests(read_log(spark, data_dir), MARKET_LISTING)
    return count_requests(requests, "local_ts", "request", *form.list_column)


def ticket_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets by their requested day, hour and UTC bounds."""
    bound_columns = [
        f"{bound}_{part}"
        for bound in ("start", "end")
        for part in ("day", "hour", "utc")
    ]
    forms = build_form_report(read_table(spark, data_dir, "audit_tickets"))
    return forms.groupBy(*bound_columns).agg(F.count("*").alias("tickets"))


def neighborhood_audit_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct legacy log requests that each shop is audited against."""
    return build_neighborhood_audit(
        *read_tables(spark, data_dir, *_LEGACY_INPUT_TABLES)
    ).sizes()


def legacy_verdict_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct legacy log requests that did and did not show each shop."""
    return build_neighborhood_audit(
        *read_tables(spark, data_dir, *_LEGACY_INPUT_TABLES)
    ).verdict_counts()


def district_audit_size(
    spark: SparkSession, data_dir: str, form: AuditForm = ALL_TIME
) -> DataFrame:
    """Count the distinct requests that each shop is audited against, per neighborhood."""
    return build_district_audit(
        *read_tables(spark, data_dir, *_INPUT_TABLES), form
    ).sizes("neighborhood_cd")


def owner_audit_size(spark: SparkSession, data_dir: str, form: AuditForm) -> DataFrame:
    """Count the distinct requests that an owner's shops are audited against, per district."""
    return build_any_region_audit(
        *read_tables(spark, data_dir, *_INPUT_TABLES), form
    ).sizes("district_cd")


def verdict_counts(
    spark: SparkSession, data_dir: str, form: AuditForm = ALL_TIME
) -> DataFrame:
    """Count each shop's deduplicated requests in the district audit by verdict and rank."""
    return build_district_audit(
        *read_tables(spark, data_dir, *_INPUT_TABLES), form
    ).verdict_counts("rank")


def matched_elements(
    spark: SparkSession, data_dir: str, form: AuditForm = ALL_TIME
) -> DataFrame:
    """Return the result elements that match each shop in the district audit, with counts."""
    audit = build_district_audit(
        *read_tables(spark, data_dir, *_INPUT_TABLES), form, "details"
    )
    return audit.verdict_counts("detail").dropna().drop("shown")


def reported_miss_counts(
    spark: SparkSession, data_dir: str, form: AuditForm = ALL_TIME
) -> DataFrame:
    """Count each shop's deduplicated requests flagged by the existing not-shown rule."""
    counts = build_district_audit(
        *read_tables(spark, data_dir, *_INPUT_TABLES), form
    ).verdict_counts("alone")
    return sum_requests(counts.filter(~F.col("alone")), ["shop_no"])


def shown_shops(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Return every listing appearance of an active shop, with its name, time, page and rank."""
    shop_appearances = appearances(
        with_parsed_body_fields(listings(read_log(spark, data_dir, days)), "page")
    )
    active_appearances = shop_appearances.join(
        active_shops(read_table(spark, data_dir, "shops")), "shop_no"
    )
    return active_appearances.select(
        "shop_no", "shop_nm", local_time().alias("local_ts"), "page", "rank"
    )


def shown_shops_for_support(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Return listing appearances of active shops with the Korean column names support staff use."""
    return shown_shops(spark, data_dir, days).withColumnsRenamed(SUPPORT_HEADINGS)
