"""Job presets for the January 2024 reports, with fixed dates and audit forms.

The underlying jobs default to today or require a form. Each preset takes only the session and the
data directory, which makes the reports reproducible, and doubles as a usage example for its job.
"""

from __future__ import annotations

import uuid
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from listinglens.periods import ALL_DAYS, DayRange
from listinglens.plans.audits import any_region, detail, district, neighborhood
from listinglens.plans.audits.forms import AuditForm, ShopPatterns
from listinglens.plans.demand import trends
from listinglens.plans.extracts import audit_steps, lookups, slices
from listinglens.plans.load import backfill, digests, retention
from listinglens.plans.models import load_forecast as forecast
from listinglens.plans.models import top_slot
from listinglens.plans.publishing import named_reports, sheets
from listinglens.sources.workspace import resolve_job_dir

AS_OF_DATE = date(2024, 1, 20)
HOME_PROVINCE_NAME = "Avrelia"
FRANCHISE_OWNER_NO = "7001"
TRAINING_DAYS = DayRange(date(2024, 1, 1), date(2024, 1, 21))

FOUR_WEEK_FORM = AuditForm(
    "2024-01-01 00:00:00", "2024-01-28 23:59:59", full_list=False
)
LUNCH_HOURS_FORM = AuditForm(
    "2024-01-15 11:30:00", "2024-01-21 13:29:59", hour_band=True
)
OWNER_COMPLAINT_FORM = AuditForm(
    "2024-01-01 10:30:00", "2024-01-28 22:15:00", owner_no=FRANCHISE_OWNER_NO
)
KITCHEN_SHOP_PATTERNS = ShopPatterns(shop_no=" [1-4] ", shop_nm="Kitchen|House|식당")


def digest_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the load digest message for every day in the log."""
    return digests.digest_text(spark, data_dir, ALL_DAYS)


def digest_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak load columns for every day in the log."""
    return digests.digest_fields(spark, data_dir, ALL_DAYS)


def report_backfill_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a backfill restart: load two weeks, resume for all days, then republish one day."""
    out_dir = resolve_job_dir(spark, None, "backfill_drill")
    backfill.report_backfill(spark, data_dir, DayRange(last=date(2024, 1, 14)), out_dir)
    backfill.report_backfill(spark, data_dir, ALL_DAYS, out_dir)
    rerun_day = DayRange.single(date(2024, 1, 10))
    return backfill.report_backfill(spark, data_dir, rerun_day, out_dir, redo=True)


def retire_old_log_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the retention job after week three and week four, then repeat the last run."""
    out_dir = resolve_job_dir(spark, None, "retention_drill")
    for day in (21, 28, 28):
        reports_df = retention.retire_log_days(
            spark, data_dir, date(2024, 1, day), out_dir=out_dir
        )
    return reports_df


def trend_type_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count market requests per day and type, up to the as-of date."""
    return trends.trend_type_market(spark, data_dir, AS_OF_DATE)


def trend_type_courier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count courier requests per day and type, up to the as-of date."""
    return trends.trend_type_courier(spark, data_dir, AS_OF_DATE)


def trend_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report market demand per day and category, up to the as-of date."""
    return trends.trend_category(spark, data_dir, AS_OF_DATE)


def trend_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report market demand per day and province, up to the as-of date."""
    return trends.trend_province(spark, data_dir, AS_OF_DATE)


def snapshot_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report market demand per province on the as-of date."""
    return trends.snapshot_province(spark, data_dir, AS_OF_DATE)


def trend_category_in_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the home province's demand per day and category, up to the as-of date."""
    return trends.trend_category_in_province(
        spark, data_dir, AS_OF_DATE, HOME_PROVINCE_NAME
    )


def trend_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report courier demand per day and district, up to the as-of date."""
    return trends.trend_district(spark, data_dir, AS_OF_DATE)


def snapshot_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report courier demand per district on the as-of date."""
    return trends.snapshot_district(spark, data_dir, AS_OF_DATE)


def demand_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all eight demand reports for the as-of date."""
    return trends.demand_dashboard_refresh(
        spark, data_dir, AS_OF_DATE, HOME_PROVINCE_NAME
    )


def exposure_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the exposure of all shops over the last two weeks of the legacy log."""
    time_range = ("2023-12-18 00:00:00", "2023-12-31 23:59:59")
    return neighborhood.exposure_neighborhood(spark, data_dir, *time_range)


def exposure_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the exposure of all shops over four weeks of listings in their district."""
    return district.exposure_district(
        spark, data_dir, replace(FOUR_WEEK_FORM, hour_band=True)
    )


def missed_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the legacy not-shown report for one week of lunch hours, including the full lists."""
    return district.missed_district(
        spark, data_dir, replace(LUNCH_HOURS_FORM, full_list=True)
    )


def missed_district_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the listings that each shop was absent from over four weeks."""
    return district.missed_district_absent(spark, data_dir, FOUR_WEEK_FORM)


def exposure_any_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the exposure of the franchise owner's shops over four weeks of franchise listings."""
    form = replace(FOUR_WEEK_FORM, owner_no=FRANCHISE_OWNER_NO, hour_band=True)
    return any_region.exposure_any_region(spark, data_dir, form)


def missed_any_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the legacy not-shown report for the owner's complaint, limited to opening hours."""
    return any_region.missed_any_region(
        spark, data_dir, replace(OWNER_COMPLAINT_FORM, hour_band=True)
    )


def missed_any_region_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the listings that the owner's shops were absent from in the complaint period."""
    return any_region.missed_any_region_absent(spark, data_dir, OWNER_COMPLAINT_FORM)


def exposure_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every listing appearance over four weeks, with its attributes."""
    return detail.exposure_detail(
        spark, data_dir, replace(FOUR_WEEK_FORM, hour_band=True)
    )


def support_sheets_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export spreadsheets of four weeks of appearances and of demand for the as-of date."""
    form = replace(FOUR_WEEK_FORM, hour_band=True)
    return sheets.support_sheets_export(
        spark, data_dir, form, AS_OF_DATE, HOME_PROVINCE_NAME
    )


def catalog_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the month's peaks, category demand and district audit to a new database."""
    table_names = named_reports.TableNames(f"listing_{uuid.uuid4().hex}")
    form = replace(FOUR_WEEK_FORM, hour_band=True)
    return named_reports.catalog_report_run(
        spark, data_dir, table_names, form, AS_OF_DATE
    )


def shop_pattern_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often shops matching ``KITCHEN_SHOP_PATTERNS`` were listed."""
    return detail.shop_pattern_exposure(spark, data_dir, KITCHEN_SHOP_PATTERNS)


def load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the fourth week's load, training on the first three weeks."""
    return forecast.load_forecast(spark, data_dir, TRAINING_DAYS)


def top_slot_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the fourth week's top slots, training on the first three weeks."""
    return top_slot.top_slot_model(spark, data_dir, TRAINING_DAYS.last)


def scan_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log for the as-of date."""
    return slices.log_of_day(spark, data_dir, AS_OF_DATE)


def scan_trailing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log for the two weeks up to the as-of date."""
    return slices.log_of_trailing_days(spark, data_dir, AS_OF_DATE)


def scan_utc_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log for the as-of date, interpreted as a UTC day."""
    return slices.log_of_utc_day(spark, data_dir, AS_OF_DATE)


def scan_local_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the requests for one week of lunch hours."""
    time_range = (LUNCH_HOURS_FORM.start, LUNCH_HOURS_FORM.end)
    return slices.requests_in_window(spark, data_dir, *time_range, hour_band=True)


def scan_overnight_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the requests for one overnight window, which an hour band would filter out entirely."""
    return slices.requests_in_window(
        spark, data_dir, "2024-01-10 22:00:00", "2024-01-11 02:59:59"
    )


def owner_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active shops that exactly match the franchise owner's number."""
    return lookups.shops_by_value(spark, data_dir, owner_no=FRANCHISE_OWNER_NO)


def kitchen_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active shops that match ``KITCHEN_SHOP_PATTERNS``."""
    return lookups.shops_by_pattern(spark, data_dir, KITCHEN_SHOP_PATTERNS)


def home_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the home province's neighborhoods by province name."""
    return lookups.province_neighborhoods(spark, data_dir, HOME_PROVINCE_NAME)


def owner_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the candidate requests for an audit of the franchise owner's shops."""
    form = replace(FOUR_WEEK_FORM, owner_no=FRANCHISE_OWNER_NO)
    return audit_steps.owner_audit_size(spark, data_dir, form)
