"""Compare the exposure of each ticket's shop with that of its peers.

The comparison uses the production listing requests in the ticket's time window, regardless of which
partition stores them, and ignores the form's other fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglens.functions.text import composite_key
from listinglens.operators.dimensions import SEGMENT_KEYS, active_shops_with_segment
from listinglens.operators.joins import salted_join
from listinglens.operators.ranges import count_requests_in_ranges
from listinglens.operators.requests import explode_listed_shops
from listinglens.operators.scans import (
    get_day_range,
    listings,
    read_log_by_event_days,
    with_local_timestamp,
)
from listinglens.periods import ALL_DAYS, DayRange
from listinglens.plans.audits.tickets import validate_tickets, filter_by_opened_days
from listinglens.sources.tables import read_tables
from listinglens.sources.workspace import materialize


def compare_with_peers(
    tickets: DataFrame, log: DataFrame, shops: DataFrame
) -> DataFrame:
    """Compare each ticket's shop with the shops in its segment by listing count in the window.

    Counts are computed once per segment and window. Each ticket is then joined to a histogram of
    those counts rather than to every peer.
    """
    # A shop without a district or category has no peers, so it gets its own peer group.
    has_segment = F.col("district_cd").isNotNull() & F.col("category_cd").isNotNull()
    group_key = F.when(has_segment, _composite_key(*SEGMENT_KEYS)).otherwise(
        _composite_key("shop_no")
    )
    group_members = active_shops_with_segment(shops).select(
        "shop_no", group_key.alias("peer_group")
    )
    complaints = _get_valid_complaints(tickets).join(group_members, "shop_no")

    window_keys = ["peer_group", "start", "stop"]
    windows = complaints.select(*window_keys).distinct()
    ranges = materialize(salted_join(group_members, windows, ["peer_group"]))
    event_columns = {"time": F.col("local_ts"), "requests": F.lit(1)}
    events = explode_listed_shops(with_local_timestamp(listings(log))).withColumns(
        event_columns
    )
    counts = materialize(count_requests_in_ranges(events, ranges))

    ticket_counts = complaints.join(
        counts.withColumnRenamed("requests", "listings"), [*window_keys, "shop_no"]
    )
    histogram = counts.groupBy(*window_keys, "requests").agg(
        F.count("*").alias("shops")
    )
    request_count = F.col("requests")
    listing_count = F.col("listings")
    shop_count = F.col("shops")
    peer_count = F.sum(shop_count) - 1
    grouped = ticket_counts.join(histogram, window_keys).groupBy(
        "ticket_id", "shop_no", "listings"
    )
    return grouped.agg(
        peer_count.alias("peers"),
        F.sum(F.when(request_count > listing_count, shop_count).otherwise(0)).alias(
            "peers_ahead"
        ),
        F.try_divide(
            F.sum(request_count * shop_count) - listing_count, peer_count
        ).alias("peer_mean"),
    )


def _get_valid_complaints(tickets: DataFrame) -> DataFrame:
    """Return tickets with a valid time window, as the half-open interval ``[start, stop)``."""
    forms = validate_tickets(tickets).withColumn("shop_no", F.trim("shop_no"))
    valid_forms = forms.filter(F.col("start") <= F.col("end"))
    stop = (F.col("end") + F.expr("INTERVAL 1 MICROSECOND")).alias("stop")
    return valid_forms.select(
        "ticket_id", "shop_no", "start", stop, "start_day", "end_day"
    )


def _composite_key(*columns: str) -> Column:
    return composite_key(*map(F.col, columns))


def ticket_peer_comparison(
    spark: SparkSession, data_dir: str, opened: DayRange = ALL_DAYS
) -> DataFrame:
    """Report whether each ticket's shop was listed less often than its local competitors."""
    tickets, shops = read_tables(spark, data_dir, "audit_tickets", "shops")
    tickets = filter_by_opened_days(tickets, opened)
    days = get_day_range(_get_valid_complaints(tickets), "start_day", "end_day")
    return compare_with_peers(
        tickets, read_log_by_event_days(spark, data_dir, days), shops
    )
