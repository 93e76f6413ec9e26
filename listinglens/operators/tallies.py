"""Aggregate exposure for every shop without joining individual requests to shops.

All shops in a segment are eligible for the same requests. Requests are therefore counted once per
segment and appearances once per shop, and a shop's misses are the difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listinglens.functions.documents import has_results, last_position
from listinglens.operators.dimensions import SEGMENT_KEYS, with_segment
from listinglens.operators.joins import prevent_broadcast
from listinglens.operators.requests import explode_shops_with_total_row
from listinglens.operators.scans import listings


def get_nonempty_listings(log: DataFrame, codes: DataFrame, *fields: str) -> DataFrame:
    """Return listing requests with non-empty results, adding their segment and given body fields."""
    return with_segment(listings(log).filter(has_results()), codes, *fields)


def aggregate_daily_exposure(
    requests: DataFrame, across_pages: bool = False
) -> DataFrame:
    """Aggregate the request count, best rank and rank sum per day, segment and shown shop.

    The row with a null ``shop_no`` counts all requests for that day and segment. Ranks are relative
    to the page unless ``across_pages`` is set, in which case only requests with a ``page_offset``
    have a rank and count towards ``ranked_requests``.
    """
    exploded = explode_shops_with_total_row(requests)
    rank = last_position(F.col("shop_ids"), F.col("shop_no"))
    ranked = exploded.withColumn(
        "rank", F.col("page_offset") + rank if across_pages else rank
    )
    return ranked.groupBy("log_dt", *SEGMENT_KEYS, "shop_no").agg(
        F.count("*").alias("requests"),
        F.min("rank").alias("best_rank"),
        F.sum("rank").alias("rank_sum"),
        F.count("rank").alias("ranked_requests"),
    )


def build_shop_daily_exposure(daily_exposure: DataFrame, shops: DataFrame) -> DataFrame:
    """Return ``eligible_requests`` and ``shown_requests`` per shop and day with segment traffic.

    ``daily_exposure`` is read twice and should be materialized. If ``shops`` has a ``log_dt`` column,
    each row is a snapshot of the shop for that day only. Shop-by-day tables are never broadcast.
    """
    is_total = F.col("shop_no").isNull()
    segment_totals = daily_exposure.filter(is_total).select(
        "log_dt", *SEGMENT_KEYS, F.col("requests").alias("eligible_requests")
    )
    shown_counts = daily_exposure.filter(~is_total).withColumnRenamed(
        "requests", "shown_requests"
    )
    if "log_dt" in shops.columns:
        shop_days = prevent_broadcast(shops).join(
            segment_totals, ["log_dt", *SEGMENT_KEYS]
        )
    else:
        shop_days = shops.join(segment_totals, list(SEGMENT_KEYS))
    shop_days = shop_days.join(
        prevent_broadcast(shown_counts), ["shop_no", "log_dt", *SEGMENT_KEYS], "left"
    )
    return shop_days.fillna({"shown_requests": 0})
