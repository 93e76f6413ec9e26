"""Summarize each ticket in one row: its audit outcome, or the first reason the audit is empty."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglens.functions.labels import first_matching_label
from listinglens.functions.text import is_provided, composite_key
from listinglens.operators.joins import semi_join
from listinglens.operators.ranges import count_requests_in_ranges
from listinglens.periods import ALL_DAYS, DayRange
from listinglens.plans.audits.tickets import (
    AUDIT_JOIN_KEYS,
    SHOP_EXCLUSION_REASONS,
    STATUS_OK,
    build_audit_scope,
    validate_tickets,
    resolve_form_shops,
    filter_by_opened_days,
    compute_ticket_verdicts,
    with_menu_defaults,
)
from listinglens.sources.tables import read_table, read_tables
from listinglens.vocabulary import ENVIRONMENTS, LOGTYPES, SHOWN

_COUNT_COLUMNS = ("segment_requests", "audited_requests", "shown_requests")


def diagnose_tickets(
    tickets: DataFrame, log: DataFrame, shops: DataFrame, codes: DataFrame
) -> DataFrame:
    """Return each ticket's number of audited ``shops``, request counts and ``diagnosis``.

    The counts are summed over the audited shops. ``audited_requests`` is the row count of the
    ticket's audit, ``shown_requests`` counts the rows that show the shop, and ``segment_requests``
    is the row count without the neighborhood filter. If no shop can be audited, the diagnosis is
    the exclusion reason of the shop that got furthest through the eligibility checks.
    """
    forms = with_menu_defaults(validate_tickets(tickets))
    form_shops = resolve_form_shops(
        forms.filter(F.col("status") == STATUS_OK), shops, codes
    )
    reason_position = F.array_position(
        F.lit(list(SHOP_EXCLUSION_REASONS)), F.col("obstacle")
    )
    shop_summary = form_shops.groupBy("ticket_id").agg(
        F.count_if(F.col("obstacle").isNull()).alias("shops"),
        F.max_by("obstacle", reason_position).alias("obstacle"),
    )
    requests, shop_days = build_audit_scope(form_shops, log, codes)
    counts = (
        _count_untied_requests(requests.filter(~F.col("tied")), shop_days)
        .unionByName(_count_tied_requests(requests.filter("tied"), shop_days))
        .groupBy("ticket_id")
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
    )

    segment_count, audited_count, shown_count = map(F.col, _COUNT_COLUMNS)
    is_known_traffic = F.col("env").isin(*ENVIRONMENTS) & F.col("logtype").isin(
        *LOGTYPES
    )
    not_found_reason = F.when(is_provided(F.col("shop_no")), "unknown_shop").otherwise(
        "unknown_owner"
    )
    diagnosis = F.coalesce(
        F.nullif("status", F.lit(STATUS_OK)),
        F.when(F.col("shops") == 0, F.coalesce("obstacle", not_found_reason)),
        first_matching_label(
            {
                "unknown_env_or_logtype": (segment_count == 0) & ~is_known_traffic,
                "no_demand": segment_count == 0,
                "no_demand_in_neighborhood": audited_count == 0,
                "never_shown": shown_count == 0,
                "partly_shown": shown_count < audited_count,
                "always_shown": shown_count == audited_count,
            }
        ),
    )
    joined = forms.join(shop_summary, "ticket_id", "left").join(
        counts, "ticket_id", "left"
    )
    metric_columns = ["shops", *_COUNT_COLUMNS]
    return joined.fillna(0, metric_columns).select(
        "ticket_id", *metric_columns, diagnosis.alias("diagnosis")
    )


def _count_tied_requests(requests: DataFrame, shop_days: DataFrame) -> DataFrame:
    """Count the few tied requests with a full audit, as their merging depends on the ticket."""
    in_neighborhood = F.col("in_place")
    flags = (F.lit(True), in_neighborhood, in_neighborhood & (F.col("shown") == SHOWN))
    indicators = (
        flag.cast("long").alias(name)
        for name, flag in zip(_COUNT_COLUMNS, flags, strict=True)
    )
    return compute_ticket_verdicts(requests, shop_days).select("ticket_id", *indicators)


def _count_untied_requests(requests: DataFrame, shop_days: DataFrame) -> DataFrame:
    """Count untied requests by ``subject`` key and time range, without building request-shop pairs.

    Each of the three counts has its own key. A key identifies one day's traffic in a segment,
    optionally restricted by neighborhood code, neighborhood name and listed shop. A request counts
    towards every key that it matches.
    """
    wildcard = F.lit(None).cast("string")

    def build_subject_key(*filter_values: Column) -> Column:
        return composite_key(
            *(F.col(name).cast("string") for name in AUDIT_JOIN_KEYS), *filter_values
        )

    raw_filters = (F.col(f"asked_neighborhood_{suffix}") for suffix in ("cd", "nm"))
    neighborhood_filters = [
        F.when(is_provided(value), F.trim(value)) for value in raw_filters
    ]
    metric_keys = F.array(
        build_subject_key(wildcard, wildcard, wildcard),
        build_subject_key(*neighborhood_filters, wildcard),
        build_subject_key(*neighborhood_filters, F.col("shop_no")),
    )
    stop = (F.col("end") + F.expr("INTERVAL 1 MICROSECOND")).alias("stop")
    exploded_keys = F.posexplode(metric_keys).alias("question", "subject")
    ranges = shop_days.select("ticket_id", "start", stop, exploded_keys)

    listed_shops = requests.withColumn(
        "shop_no", F.explode(F.array_distinct("shop_ids"))
    )
    listed_shops = semi_join(listed_shops, shop_days, ["shop_no"])
    events = listed_shops.unionByName(requests, allowMissingColumns=True)
    matching_keys = [
        build_subject_key(code, name, F.col("shop_no"))
        for code in (wildcard, F.col("neighborhood_cd"))
        for name in (wildcard, F.col("neighborhood_nm"))
    ]
    keyed_events = events.select(
        F.explode(F.array_distinct(F.array(*matching_keys))).alias("subject"),
        F.col("local_ts").alias("time"),
        F.lit(1).alias("requests"),
    )
    metrics = (
        F.when(F.col("question") == index, F.col("requests")).alias(name)
        for index, name in enumerate(_COUNT_COLUMNS)
    )
    return count_requests_in_ranges(keyed_events, ranges, "subject").select(
        "ticket_id", *metrics
    )


def ticket_diagnosis(
    spark: SparkSession, data_dir: str, opened: DayRange = ALL_DAYS
) -> DataFrame:
    """Report how often each ticket's shop was shown, or why its audit returns no rows."""
    tickets = filter_by_opened_days(
        read_table(spark, data_dir, "audit_tickets"), opened
    )
    return diagnose_tickets(
        tickets, *read_tables(spark, data_dir, "request_log", "shops", "codes")
    )
