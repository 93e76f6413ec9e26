"""Batch validation and processing of submitted audit tickets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglens.functions.labels import first_matching_label
from listinglens.functions.text import equals_if_provided, is_provided
from listinglens.functions.times import day_literal, parse_time, to_local, to_utc
from listinglens.operators.dimensions import SEGMENT_KEYS, categories, with_segment
from listinglens.operators.joins import semi_join
from listinglens.operators.pairing import RequestShopJoin
from listinglens.operators.requests import with_shop_ids
from listinglens.operators.scans import (
    get_day_range,
    filter_by_partition_days,
    with_local_timestamp,
)
from listinglens.operators.verdicts import verdicts, deduplicate_and_flag_ties
from listinglens.periods import ALL_DAYS, DayRange
from listinglens.plans.audits.menus import FORM_MENUS
from listinglens.sources.filesystem import join
from listinglens.sources.stored import ReportTable
from listinglens.sources.tables import read_table, read_tables
from listinglens.sources.workspace import resolve_job_dir, materialize

STATUS_OK = "ok"
SHOP_EXCLUSION_REASONS = (
    "other_owner",
    "not_in_use",
    "blocked",
    "inactive_category",
    "other_category",
)

_TRAFFIC_COLUMNS = ("log_dt", "env", "logtype")
_PLACE_COLUMNS = ("neighborhood_cd", "neighborhood_nm")
AUDIT_JOIN_KEYS = (*_TRAFFIC_COLUMNS, *SEGMENT_KEYS)


def validate_tickets(tickets: DataFrame) -> DataFrame:
    """Add each ticket's local ``start`` and ``end`` (null if invalid) and its ``status``."""
    start, end = F.col("start"), F.col("end")
    validation_error = first_matching_label(
        {
            "bad_time": start.isNull() | end.isNull(),
            "reversed": start > end,
            "no_shop": ~is_provided(F.col("owner_no")) & ~is_provided(F.col("shop_no")),
        }
    )
    parsed_times = {
        name: parse_time(F.trim(f"{name}_text")) for name in ("start", "end")
    }
    return tickets.withColumns(parsed_times).withColumns(
        {
            "status": F.coalesce(validation_error, F.lit(STATUS_OK)),
            "start_day": start.cast("date"),
            "end_day": end.cast("date"),
            "opened_day": _opened_day(),
        }
    )


def build_form_report(tickets: DataFrame) -> DataFrame:
    """Return each ticket's status, scan bounds and whether a daily hour band would drop hours."""
    start, end = F.col("start"), F.col("end")
    covers_whole_days = (F.hour(start) == 0) & (F.hour(end) == 23)
    loses_hours = (F.col("start_day") != F.col("end_day")) & ~covers_whole_days
    return validate_tickets(tickets).select(
        "ticket_id",
        "status",
        "start_day",
        F.hour(start).alias("start_hour"),
        to_utc(start).alias("start_utc"),
        "end_day",
        F.hour(end).alias("end_hour"),
        to_utc(end).alias("end_utc"),
        F.when(start <= end, loses_hours).alias("band_loses_hours"),
    )


def build_menu_report(tickets: DataFrame) -> DataFrame:
    """Return the effective choices and first validation error for each ticket and audit."""
    validation_results = (
        F.struct(
            F.lit(audit_name).alias("audit"),
            *(choice.alias(field) for field, choice in menu.choices().items()),
            F.coalesce(menu.refusal(), F.lit(STATUS_OK)).alias("status"),
        )
        for audit_name, menu in FORM_MENUS.items()
    )
    return tickets.select("ticket_id", F.inline(F.array(*validation_results)))


def filter_by_opened_days(tickets: DataFrame, days: DayRange) -> DataFrame:
    """Return the tickets opened on the given local days."""
    return tickets.filter(days.contains(_opened_day()))


def with_menu_defaults(forms: DataFrame) -> DataFrame:
    return forms.withColumns(FORM_MENUS["exposure_district"].choices())


def answers(
    forms: DataFrame, log: DataFrame, shops: DataFrame, codes: DataFrame
) -> DataFrame:
    """Run the district audit for all valid forms from :func:`validate_tickets` in one log scan.

    Requests without results count as misses.
    """
    form_shops = resolve_form_shops(with_menu_defaults(forms), shops, codes)
    return (
        compute_ticket_verdicts(*build_audit_scope(form_shops, log, codes))
        .filter("in_place")
        .drop("in_place")
    )


def resolve_form_shops(
    forms: DataFrame, shops: DataFrame, codes: DataFrame
) -> DataFrame:
    """Materialize one row per valid form and shop, joined by shop number or, if absent, by owner.

    ``obstacle`` is the first of ``SHOP_EXCLUSION_REASONS`` that applies, or null if the shop can
    be audited.
    """
    filter_columns = (
        "shop_no",
        "category_cd",
        "category_nm",
        "neighborhood_cd",
        "neighborhood_nm",
    )
    forms = forms.withColumnsRenamed({name: f"asked_{name}" for name in filter_columns})
    active_categories = categories(codes).withColumn("category_active", F.lit(True))
    shops = shops.withColumnsRenamed({"rgn2_cd": "district_cd", "ct_cd": "category_cd"})
    has_shop_no = is_provided(F.col("asked_shop_no"))
    by_shop = forms.filter(has_shop_no).join(
        shops, F.trim("asked_shop_no") == F.col("shop_no")
    )
    by_owner = forms.filter(~has_shop_no).join(
        shops, F.trim("owner_no") == F.col("shop_owner_no")
    )
    form_shops = by_shop.unionByName(by_owner).join(
        active_categories, "category_cd", "left"
    )

    eligibility_checks = (
        equals_if_provided(F.col("shop_owner_no"), F.col("owner_no")),
        F.col("use_yn") == "Y",
        F.col("block_yn") == "N",
        F.col("category_active"),
        _matches_form_filter("category_cd") & _matches_form_filter("category_nm"),
    )
    failure_conditions = (~check.eqNullSafe(True) for check in eligibility_checks)
    exclusion_reason = first_matching_label(
        dict(zip(SHOP_EXCLUSION_REASONS, failure_conditions, strict=True))
    ).alias("obstacle")
    menu_columns = ("env", "logtype", "full_list")
    window_columns = ("start", "end", "start_day", "end_day")
    place_columns = ("asked_neighborhood_cd", "asked_neighborhood_nm", *SEGMENT_KEYS)
    return materialize(
        form_shops.select(
            "ticket_id",
            "opened_day",
            "shop_no",
            *menu_columns,
            *window_columns,
            *place_columns,
            exclusion_reason,
        )
    )


def build_audit_scope(
    form_shops: DataFrame, log: DataFrame, codes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the requests relevant to the eligible ``form_shops``, and those shops exploded by day.

    ``form_shops`` is the output of :func:`resolve_form_shops`. Exploding each form's window into
    days turns the range join into an equi-join on ``AUDIT_JOIN_KEYS``. Request bodies are parsed
    only for traffic that a form selects, and result lists only within that form's segments.
    """
    audited_shops = form_shops.filter(F.col("obstacle").isNull())
    log = filter_by_partition_days(
        log, get_day_range(audited_shops, "start_day", "end_day")
    )
    shop_days = _explode_window_days(audited_shops, get_day_range(log, "log_dt"))
    segment_requests = with_segment(
        semi_join(with_local_timestamp(log), shop_days, _TRAFFIC_COLUMNS), codes
    )
    requests = with_shop_ids(
        semi_join(segment_requests, shop_days, AUDIT_JOIN_KEYS)
    ).select(
        *AUDIT_JOIN_KEYS,
        *_PLACE_COLUMNS,
        "local_ts",
        "request",
        "shop_ids",
        "resultshops",
    )
    return deduplicate_and_flag_ties(requests), shop_days


def compute_ticket_verdicts(requests: DataFrame, shop_days: DataFrame) -> DataFrame:
    """Compute the verdicts for the output of :func:`build_audit_scope`.

    ``in_place`` flags rows that match the form's neighborhood filters. Tied requests are merged
    after the join, because merging depends on the ticket's days and its ``full_list`` flag.
    """
    pairs = RequestShopJoin.of(
        requests, shop_days, AUDIT_JOIN_KEYS, is_stored=True
    ).pairs()
    pair_verdicts = verdicts(
        pairs.filter(F.col("local_ts").between(F.col("start"), F.col("end")))
    )
    pair_verdicts = pair_verdicts.withColumns(
        {
            "results": F.when(F.col("full_list") == "Y", F.col("resultshops")),
            "in_place": (
                _matches_form_filter(_PLACE_COLUMNS[0])
                & _matches_form_filter(_PLACE_COLUMNS[1])
            ).eqNullSafe(True),
        }
    )
    group_keys = [
        "ticket_id",
        "opened_day",
        "shop_no",
        "local_ts",
        "request",
        "in_place",
    ]
    merged = pair_verdicts.filter("tied").groupBy(*group_keys, "results")
    merged = merged.agg(
        F.max_by("shown", "rank").alias("shown"), F.max("rank").alias("rank")
    )
    untied = pair_verdicts.filter(~F.col("tied")).select(
        *group_keys, "shown", "rank", "results"
    )
    return untied.unionByName(merged)


def _matches_form_filter(name: str) -> Column:
    return equals_if_provided(F.col(name), F.col(f"asked_{name}"))


def _explode_window_days(form_shops: DataFrame, log_days: DayRange) -> DataFrame:
    """Explode each window by ``log_dt``, clamped to ``log_days`` to guard against mistyped years."""
    first_day = F.greatest("start_day", day_literal(log_days.first))
    last_day = F.least("end_day", day_literal(log_days.last))
    return form_shops.filter(first_day <= last_day).withColumn(
        "log_dt", F.explode(F.sequence(first_day, last_day))
    )


def _opened_day() -> Column:
    return to_local(F.col("opened_at")).cast("date")


def ticket_form_check(
    spark: SparkSession, data_dir: str, opened: DayRange = ALL_DAYS
) -> DataFrame:
    """Validate manually entered forms and convert their local times to day, hour and UTC bounds."""
    return build_form_report(
        filter_by_opened_days(read_table(spark, data_dir, "audit_tickets"), opened)
    )


def ticket_menu_check(
    spark: SparkSession, data_dir: str, opened: DayRange = ALL_DAYS
) -> DataFrame:
    """Validate each form's choices against the allowed values of the five existing audits."""
    return build_menu_report(
        filter_by_opened_days(read_table(spark, data_dir, "audit_tickets"), opened)
    )


def ticket_audit_batch(
    spark: SparkSession,
    data_dir: str,
    opened: DayRange = ALL_DAYS,
    out_dir: str | None = None,
) -> DataFrame:
    """Process the audit tickets opened on the given days, each with its own window and filters.

    Results are written to the ``answers`` table, and invalid forms to ``set_aside`` with a reason.
    Both are partitioned by opening day and sorted by ticket, so that single-ticket reads are cheap.
    A rerun overwrites all stored rows for its tickets, even if a ticket's new result is empty.
    """
    job_dir = resolve_job_dir(spark, out_dir, "ticket_audits")
    forms = validate_tickets(
        filter_by_opened_days(read_table(spark, data_dir, "audit_tickets"), opened)
    )
    is_valid = F.col("status") == STATUS_OK

    def write_table(table_name: str, df: DataFrame) -> ReportTable:
        table = ReportTable.like(
            df, join(job_dir, table_name), "opened_day", sort_by=["ticket_id"]
        )
        table.replace_keys(df, forms.select("ticket_id", "opened_day"), "ticket_id")
        return table

    reason = F.col("status").alias("reason")
    write_table(
        "set_aside", forms.filter(~is_valid).select("ticket_id", "opened_day", reason)
    )
    inputs = read_tables(spark, data_dir, "request_log", "shops", "codes")
    stored_answers = write_table(
        "answers", answers(forms.filter(is_valid), *inputs)
    ).read()
    return stored_answers.filter(opened.contains(F.col("opened_day"))).drop(
        "opened_day"
    )
