"""Streaming tables for support staff: each shop's last impression and missing-shop alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglens.functions.times import micros
from listinglens.operators.dimensions import SEGMENT_KEYS, eligible_shops
from listinglens.operators.requests import (
    appearances,
    explode_shops_with_total_row,
    with_parsed_body_fields,
)
from listinglens.operators.scans import with_local_timestamp, filter_traffic
from listinglens.operators.tallies import get_nonempty_listings
from listinglens.sources.filesystem import join
from listinglens.sources.schemas import LOG_SCHEMA
from listinglens.sources.stored import create_empty_df
from listinglens.sources.tables import read_tables
from listinglens.sources.workspace import resolve_job_dir
from listinglens.streaming.runner import (
    LayeredTotals,
    TriggerConfig,
    maintain_aggregate_table,
    one,
)

_LAST_SEEN_JOB = "live_last_seen"


def find_active_alerts(
    totals_df: DataFrame, shops: DataFrame, min_requests: int
) -> DataFrame:
    """Return, per day, the eligible shops that appeared in none of their segment's requests.

    ``totals_df`` has one row per day, segment and shown shop, plus a total row with a null shop
    that counts all requests for the day and segment.
    """
    demand_df = totals_df.filter(
        F.col("shop_no").isNull() & (F.col("requests") >= min_requests)
    )
    expected_df = shops.select("shop_no", *SEGMENT_KEYS).join(
        demand_df.drop("shop_no"), list(SEGMENT_KEYS)
    )
    join_keys = ["shop_no", "day", *SEGMENT_KEYS]
    return expected_df.join(
        totals_df.select(*join_keys), join_keys, "left_anti"
    ).select(
        "shop_no",
        "day",
        F.col("requests").alias("missed_requests"),
        F.col("first_ts").alias("first_missed"),
        F.col("last_ts").alias("last_missed"),
    )


def read_last_seen(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the table maintained by :func:`stream_shop_last_seen`, even while the stream runs."""
    return _read_latest_impressions(
        _get_impression_totals(spark, join(out_dir, _LAST_SEEN_JOB))
    )


def _extract_impressions(log_df: DataFrame) -> DataFrame:
    local_ts = F.col("local_ts")
    neighborhood = F.col("neighborhood_cd")
    # The minimum of this struct is the latest impression. Ties go to the largest rank number,
    # then to the smallest neighborhood code, nulls last.
    sort_key = F.struct(
        (-micros(local_ts)).alias("negated_time"),
        (-F.col("rank")).alias("negated_rank"),
        neighborhood.isNull().alias("nowhere"),
        neighborhood,
    )
    return appearances(
        with_parsed_body_fields(
            with_local_timestamp(filter_traffic(log_df)), "neighborhood_cd"
        )
    ).select(
        "shop_no",
        one().alias("appearances"),
        local_ts.alias("first_seen"),
        local_ts.alias("last_seen"),
        sort_key.alias("latest"),
    )


def _get_impression_totals(spark: SparkSession, folder: str) -> LayeredTotals:
    aggregations = {
        "appearances": F.sum,
        "first_seen": F.min,
        "last_seen": F.max,
        "latest": F.min,
    }
    return LayeredTotals.like(
        _extract_impressions(create_empty_df(spark, LOG_SCHEMA)), folder, aggregations
    )


def _read_latest_impressions(totals: LayeredTotals) -> DataFrame:
    latest_columns = {
        "last_rank": -F.col("latest.negated_rank"),
        "last_neighborhood_cd": F.col("latest.neighborhood_cd"),
    }
    return totals.read().withColumns(latest_columns).drop("latest")


def stream_shop_last_seen(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain a lookup table of when, where and at what rank each shop was last shown.

    Each micro-batch upserts its shops as a small sorted layer of the table; layers are compacted
    as they accumulate. Read the table with :func:`read_last_seen`.
    """
    job_dir = resolve_job_dir(spark, out_dir, _LAST_SEEN_JOB)
    totals = _get_impression_totals(spark, job_dir)
    pace.run(
        _extract_impressions(pace.read(spark, data_dir, "request_log")),
        job_dir,
        totals.add,
    )
    return _read_latest_impressions(totals)


def stream_missing_shop_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    min_requests: int = 3,
) -> DataFrame:
    """Maintain alerts for shops absent from all of a day's listings; an impression clears the alert."""
    shops_df, codes_df = read_tables(spark, data_dir, "shops", "codes")
    requests_df = get_nonempty_listings(
        with_local_timestamp(pace.read(spark, data_dir, "request_log")), codes_df
    )
    local_ts = F.col("local_ts")
    events_df = explode_shops_with_total_row(requests_df).select(
        local_ts.cast("date").alias("day"),
        *SEGMENT_KEYS,
        "shop_no",
        one().alias("requests"),
        local_ts.alias("first_ts"),
        local_ts.alias("last_ts"),
    )
    return maintain_aggregate_table(
        events_df,
        resolve_job_dir(spark, out_dir, "live_missing_shops"),
        pace,
        "day",
        {"requests": F.sum, "first_ts": F.min, "last_ts": F.max},
        lambda totals_df: find_active_alerts(
            totals_df, eligible_shops(shops_df, codes_df), min_requests
        ),
    )
