"""Shop appearance reports: the detailed audit, the CSV export and the lookup by pattern."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglens.functions.documents import ELEMENT_PARSER
from listinglens.functions.times import local_time, to_local
from listinglens.operators.dimensions import active_shops, eligible_shops, join_regions
from listinglens.operators.joins import broadcast_if_small
from listinglens.operators.ordering import with_global_row_number, sort_rows
from listinglens.operators.requests import (
    appearances,
    explode_listed_shops,
    with_parsed_body_fields,
    with_json_fields,
)
from listinglens.operators.scans import (
    listings,
    filter_by_partition_days,
    filter_traffic,
)
from listinglens.periods import ALL_DAYS, DayRange
from listinglens.plans.audits.forms import AuditForm, ShopPatterns
from listinglens.plans.audits.menus import FORM_MENUS
from listinglens.sources.csv_files import read_csv, write_csv
from listinglens.sources.stored import VersionedOutput
from listinglens.sources.tables import read_log, read_table, read_tables
from listinglens.sources.workspace import resolve_job_dir, materialize
from listinglens.vocabulary import MARKET_LISTING, SUPPORT_HEADINGS

SERVED_ATTRIBUTES = (
    "ad_kind",
    "ads_in_service",
    "shop_score",
    "temporary_close_date",
    "close_date",
    "use_quick_pay",
    "blocked",
    "shop_opened",
)


def get_appearance_details(
    log: DataFrame, shops: DataFrame, codes: DataFrame, form: AuditForm
) -> DataFrame:
    """Return one row per appearance of a selected shop, with the attributes served to the user.

    Rows are not deduplicated: duplicate log, region code or category code rows multiply the output.
    The form's category code filter must match both the request's and the shop's category.
    """
    form = form.held_to(FORM_MENUS["exposure_detail"])
    parsed_log = with_parsed_body_fields(
        form.requests(log, MARKET_LISTING), "neighborhood_cd", "category_cd", "page"
    )
    requests = (
        join_regions(parsed_log, codes)
        .filter(form.accepts("neighborhood_cd", "neighborhood_nm", "category_cd"))
        .withColumnRenamed("category_cd", "request_category_cd")
    )
    selected_shops = form.chosen_shops(eligible_shops(shops, codes))
    selected_shops = selected_shops.filter(form.accepts("category_cd", "category_nm"))
    if form.narrows_shops:
        # The join is highly selective, so it is cheaper to parse the attributes after it.
        shop_appearances = appearances(requests).join(
            broadcast_if_small(selected_shops), "shop_no"
        )
        shop_appearances = with_json_fields(
            shop_appearances, ELEMENT_PARSER, "element", *SERVED_ATTRIBUTES
        )
    else:
        shop_appearances = appearances(requests, *SERVED_ATTRIBUTES).join(
            selected_shops, "shop_no"
        )
    copy_index = F.explode(
        F.sequence(F.lit(1), F.col("copies") * F.col("region_copies"))
    )
    details = shop_appearances.withColumn("copy", copy_index).select(
        "rank",
        "shop_no",
        "shop_nm",
        F.col("category_cd").alias("shop_category_cd"),
        F.col("category_nm").alias("shop_category_nm"),
        "request_category_cd",
        "local_ts",
        "neighborhood_cd",
        "neighborhood_nm",
        "page",
        *SERVED_ATTRIBUTES,
        *form.list_column,
    )
    # A global sort reads its input twice, first to sample it. Materialize to parse elements once.
    return sort_rows(materialize(details), "rank", "local_ts")


def build_export_lines(log: DataFrame, shops: DataFrame) -> DataFrame:
    """Return all listing appearances of active shops, numbered by shop, time, page and rank."""
    requests = with_parsed_body_fields(listings(log), "page", "page_offset").withColumn(
        "local_ts", local_time()
    )
    sort_keys = ("shop_no", "local_ts", "page_offset", "page", "rank")
    shop_appearances = (
        appearances(requests)
        .join(active_shops(shops), "shop_no")
        .select("shop_nm", *sort_keys)
    )
    lines = with_global_row_number(shop_appearances, sort_keys, "line_no")
    return lines.select("line_no", "shop_no", "shop_nm", "local_ts", "page", "rank")


def count_listings_per_shop(
    selected_shops: DataFrame, legacy_log: DataFrame, log: DataFrame
) -> DataFrame:
    """Count the production requests in each log that listed each shop, and find the latest time."""
    legacy_events = filter_traffic(legacy_log).withColumn(
        "shop_no", F.explode(F.array_distinct("resultshops"))
    )
    current_events = explode_listed_shops(filter_traffic(log))
    events = legacy_events.select(
        "shop_no", "log_date", F.lit(True).alias("legacy")
    ).unionByName(
        current_events.select("shop_no", "log_date", F.lit(False).alias("legacy"))
    )
    totals = events.groupBy("shop_no").agg(
        F.count_if("legacy").alias("legacy_requests"),
        F.count_if(~F.col("legacy")).alias("current_requests"),
        to_local(F.max("log_date")).alias("last_listed"),
    )
    shop_totals = selected_shops.select("shop_no", "shop_nm", "shop_owner_no").join(
        totals, "shop_no", "left"
    )
    return shop_totals.fillna(0, ["legacy_requests", "current_requests"])


def exposure_detail(spark: SparkSession, data_dir: str, form: AuditForm) -> DataFrame:
    """Report every appearance of a shop, with its ad kind, score, closure dates and flags."""
    return get_appearance_details(
        *read_tables(spark, data_dir, "request_log", "shops", "codes"), form
    )


def audit_export_sorted(
    spark: SparkSession,
    data_dir: str,
    days: DayRange = ALL_DAYS,
    out_dir: str | None = None,
) -> DataFrame:
    """Export all listing appearances as CSV files whose file name order matches the line order.

    Each export is written to a new versioned directory. The returned rows are read back from it.
    """
    lines = build_export_lines(
        read_log(spark, data_dir, days), read_table(spark, data_dir, "shops")
    )
    export_dir = VersionedOutput(
        spark, resolve_job_dir(spark, out_dir, "audit_export")
    ).next_path()
    write_csv(lines, export_dir, SUPPORT_HEADINGS)
    return read_csv(spark, export_dir, lines.schema)


def shop_pattern_exposure(
    spark: SparkSession,
    data_dir: str,
    patterns: ShopPatterns = ShopPatterns(),
    days: DayRange = ALL_DAYS,
) -> DataFrame:
    """Find active shops by regex on owner, number and name, and count how often each was listed."""
    shops, legacy_log, log = read_tables(
        spark, data_dir, "shops", "legacy_log", "request_log"
    )
    selected_shops = patterns.apply(active_shops(shops))
    return count_listings_per_shop(
        selected_shops,
        filter_by_partition_days(legacy_log, days),
        filter_by_partition_days(log, days),
    )
