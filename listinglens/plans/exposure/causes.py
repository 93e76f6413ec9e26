"""Attribute first-page misses to causes without joining every request to every shop.

First pages with the same segment, day and page cause (empty, full or neither) form a *series* with
a running request count. An *interval* is the part of a series during which a shop's state is
constant. Its misses are its requests (the difference of two running counts) minus those that showed
the shop. The first miss is the interval's first request or, if that request showed the shop, the
first one that dropped it. The last miss is derived symmetrically.

Pages are sorted before their shop lists are exploded, and per-shop metrics are pre-aggregated
before the shuffle, so shuffle size scales with pages and intervals rather than list entries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglens.functions.documents import as_offset, list_length
from listinglens.functions.times import to_local
from listinglens.operators.counts import count_requests, sum_requests
from listinglens.operators.dimensions import SEGMENT_KEYS, eligible_shops, with_segment
from listinglens.operators.joins import prevent_broadcast, semi_join, salted_join
from listinglens.operators.ordering import RunningAggregate, with_running
from listinglens.operators.requests import explode_shops_with_total_row
from listinglens.operators.scans import (
    listings,
    filter_by_partition_days,
    get_report_days,
    with_local_timestamp,
)
from listinglens.operators.shop_changes import changes, hour_bucket, latest
from listinglens.periods import ALL_DAYS, DayRange
from listinglens.sources.stored import publish_day_partitions
from listinglens.sources.tables import read_log, read_tables
from listinglens.sources.workspace import resolve_job_dir, materialize

_SERIES_KEYS = [*SEGMENT_KEYS, "log_dt", "page_cause"]
_TIMESTAMP_KEYS = [*_SERIES_KEYS, "local_ts"]
_INTERVAL_KEYS = [*_SERIES_KEYS, "shop_no", "start"]

# Interval metrics and the functions that merge their partial aggregates. Positions are running
# request counts within a series.
_METRIC_AGGREGATORS = {
    "shown": F.sum,
    "shown_from": F.min,
    "shown_to": F.max,
    "first_dropped": F.min,
    "last_lacking": F.max,
}
_BOUND_COLUMNS = ("asked_from", "asked_to", "first_asked", "last_asked")


def attribute_miss_causes(
    log: DataFrame, shops: DataFrame, updates: DataFrame, codes: DataFrame
) -> DataFrame:
    """Count ``misses`` per eligible shop, partition day and ``cause``, with first and last times.

    The first matching cause applies. At request time, the shop was ``deleted``, ``inactive``, or
    had ``moved`` to another district or category; or the page had ``no_results`` or reached the
    requested page size (``page_full``). Otherwise the miss is ``unexplained``.
    """
    eligible = eligible_shops(shops, codes).select("shop_no", *SEGMENT_KEYS)
    first_pages = _get_first_pages_with_cause(log, codes).filter(
        F.col("log_dt").isNotNull()
    )
    requests = explode_shops_with_total_row(first_pages).filter(
        F.col("shop_no").isNull()
    )
    listed_shops = F.array_distinct(F.array_compact(F.coalesce("shop_ids", F.array())))
    pages = materialize(
        count_requests(
            requests.withColumn("listed", listed_shops), *_TIMESTAMP_KEYS, "listed"
        )
    )
    intervals = materialize(
        _clip_intervals_to_series(
            pages, _build_state_intervals(shops, updates, eligible)
        )
    )

    boundaries = _get_interval_boundaries(intervals)
    events = pages.unionByName(
        sum_requests(boundaries, _TIMESTAMP_KEYS), allowMissingColumns=True
    )
    timeline = materialize(_build_timeline(events))
    pre_boundary = _explode_page_metrics(
        timeline.filter(F.col("cut").isNull())
    ).withColumn("start", F.col("first"))
    post_boundary = _aggregate_page_metrics(
        _explode_page_metrics(timeline.filter(F.col("cut").isNotNull()))
    )
    post_boundary = _with_interval_start(
        semi_join(post_boundary, eligible, eligible.columns), boundaries
    )

    partial_metrics = pre_boundary.unionByName(post_boundary).unionByName(
        _compute_interval_bounds(boundaries, timeline), allowMissingColumns=True
    )
    metrics = partial_metrics.groupBy(*_INTERVAL_KEYS).agg(
        *_build_metric_aggregates(),
        *(F.max(name).alias(name) for name in _BOUND_COLUMNS),
    )
    misses = _count_interval_misses(
        intervals.join(prevent_broadcast(metrics), _INTERVAL_KEYS, "left")
    )
    return misses.groupBy("shop_no", "log_dt", "cause").agg(
        F.sum("misses").alias("misses"),
        F.min("first_missed").alias("first_missed"),
        F.max("last_missed").alias("last_missed"),
    )


def _get_first_pages_with_cause(log: DataFrame, codes: DataFrame) -> DataFrame:
    requests = with_segment(
        with_local_timestamp(listings(log)), codes, "page_offset", "page_size"
    )
    result_count = list_length(F.col("resultshops"))
    cause = (
        F.when(result_count == 0, "no_results")
        .when(as_offset(F.col("page_size")) <= result_count, "page_full")
        .otherwise("unexplained")
    )
    return requests.filter(F.col("page_offset") == 0).withColumn("page_cause", cause)


def _build_state_intervals(
    shops: DataFrame, updates: DataFrame, eligible: DataFrame
) -> DataFrame:
    """Build local ``[since, until)`` intervals with any shop-level ``cause``; null is unbounded."""
    changed_at = F.col("changed_at")
    state = F.col("state")
    state_changes = latest(changes(shops, updates), "shop_no", "changed_at").join(
        eligible, "shop_no"
    )
    is_active = state.use_yn.eqNullSafe("Y") & state.block_yn.eqNullSafe("N")
    district, category = map(F.col, SEGMENT_KEYS)
    is_in_segment = state.rgn2_cd.eqNullSafe(district) & state.ct_cd.eqNullSafe(
        category
    )
    cause = (
        F.when(state.isNull(), "deleted")
        .when(~is_active, "inactive")
        .when(~is_in_segment, "moved")
    )
    state_changes = state_changes.select(
        *eligible.columns, to_local(changed_at).alias("since"), cause.alias("cause")
    )
    since = F.col("since")
    until = RunningAggregate.least_after(since)
    return with_running(
        state_changes, ["shop_no"], ["since"], hour_bucket(since), until=until
    )


def _clip_intervals_to_series(
    pages: DataFrame, state_intervals: DataFrame
) -> DataFrame:
    """Clip state intervals to each overlapping series. ``stop`` is null if the series ends first."""
    first_ts, last_ts, since, until = map(F.col, ("first", "last", "since", "until"))
    series = pages.groupBy(*_SERIES_KEYS).agg(
        F.min("local_ts").alias("first"),
        F.max("local_ts").alias("last"),
        F.sum("requests").alias("requests"),
    )
    overlaps = (since.isNull() | (since <= last_ts)) & (
        until.isNull() | (until > first_ts)
    )
    overlapping = salted_join(
        materialize(state_intervals), series, SEGMENT_KEYS
    ).filter(overlaps)
    clipped_bounds = {
        "start": F.greatest(since, first_ts),
        "stop": F.when(until <= last_ts, until),
    }
    return overlapping.withColumns(clipped_bounds).drop("since", "until")


def _get_interval_boundaries(intervals: DataFrame) -> DataFrame:
    """Return a zero-request row for each interval endpoint that falls inside its series."""
    endpoints = intervals.withColumn("local_ts", F.explode(F.array("start", "stop")))
    interior_endpoints = endpoints.filter(F.col("local_ts") > F.col("first"))
    return interior_endpoints.select(
        *_INTERVAL_KEYS, "local_ts", F.lit(0).alias("requests")
    )


def _build_timeline(events: DataFrame) -> DataFrame:
    """Add the running count (``so_far``), adjacent pages and latest boundary (``cut``) to events.

    Events are pages and boundaries. A boundary has a null shop list, so it sorts before pages with
    the same timestamp, and the new state applies to those pages.
    """
    local_ts = F.col("local_ts")
    requests = F.col("requests")
    return with_running(
        events,
        _SERIES_KEYS,
        ["local_ts", "listed"],
        hour_bucket(local_ts),
        weight=1 + list_length(F.col("listed")),
        time_after=RunningAggregate.least_after(F.when(requests > 0, local_ts)),
        so_far=RunningAggregate.total(requests),
        first=RunningAggregate(local_ts, F.min, F.least, including_own=True),
        cut=RunningAggregate.greatest_before(F.when(requests == 0, local_ts)),
        before=RunningAggregate.greatest_before(
            F.when(requests > 0, F.struct(local_ts, "listed"))
        ),
    )


def _explode_page_metrics(timeline: DataFrame) -> DataFrame:
    """Explode each page into one row of metrics per shop listed on it or on the previous page."""
    current_shops = F.col("listed")
    prev_shops = F.coalesce("before.listed", F.array())
    pages = timeline.filter(F.col("requests") > 0).withColumn(
        "new", F.array_except(current_shops, prev_shops)
    )
    all_shops = F.concat(
        "new",
        F.array_intersect(current_shops, prev_shops),
        F.array_except(prev_shops, current_shops),
    )
    exploded = pages.select("*", F.posexplode(all_shops).alias("index", "shop_no"))
    is_new = F.col("index") < F.size("new")
    is_shown = F.col("index") < F.size(current_shops)
    metric_cols = {
        "shown": F.when(is_shown, F.col("requests")).otherwise(0),
        "shown_from": F.when(is_shown, F.col("so_far") - F.col("requests")),
        "shown_to": F.when(is_shown, F.col("so_far")),
        "first_dropped": F.when(~is_shown, F.col("local_ts")),
        "last_lacking": F.when(is_new, F.col("before.local_ts")),
    }
    return exploded.withColumns(metric_cols).select(
        *_SERIES_KEYS, "shop_no", "first", "cut", *metric_cols
    )


def _build_metric_aggregates() -> list[Column]:
    return [
        agg_func(name).alias(name) for name, agg_func in _METRIC_AGGREGATORS.items()
    ]


def _aggregate_page_metrics(page_metrics: DataFrame) -> DataFrame:
    return page_metrics.groupBy(*_SERIES_KEYS, "shop_no", "first", "cut").agg(
        *_build_metric_aggregates()
    )


def _with_interval_start(metrics: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Add the shop's own interval ``start`` to metrics that follow any shop's boundary (``cut``)."""
    start, boundary_ts = F.col("start"), F.col("cut")
    interval_starts = boundaries.filter(F.col("local_ts") == start).select(
        *_INTERVAL_KEYS, start.alias("cut")
    )
    # Start rows have a null ``shown``, so they sort before the metrics for the same boundary.
    forward_filled = with_running(
        metrics.unionByName(interval_starts, allowMissingColumns=True),
        ["shop_no", "log_dt", "page_cause"],
        ["cut", "shown"],
        hour_bucket(boundary_ts),
        own_start=RunningAggregate.greatest_before(start),
    )
    interval_start = F.coalesce("own_start", "first").alias("start")
    return forward_filled.filter(start.isNull()).select(
        *metrics.columns, interval_start
    )


def _compute_interval_bounds(boundaries: DataFrame, timeline: DataFrame) -> DataFrame:
    """Return the position and nearest request time for each interval endpoint inside its series."""
    joined = prevent_broadcast(boundaries).join(
        timeline.filter(F.col("requests") == 0), _TIMESTAMP_KEYS
    )
    is_start = F.col("local_ts") == F.col("start")
    return joined.select(
        *_INTERVAL_KEYS,
        F.when(is_start, F.col("so_far")).alias("asked_from"),
        F.when(~is_start, F.col("so_far")).alias("asked_to"),
        F.when(is_start, F.col("time_after")).alias("first_asked"),
        F.when(~is_start, F.col("before.local_ts")).alias("last_asked"),
    )


def _count_interval_misses(intervals: DataFrame) -> DataFrame:
    """Count misses per interval, dropping those with none. Bounds default to the series bounds."""
    start_position = F.zeroifnull("asked_from")
    end_position = F.coalesce("asked_to", "requests")
    first_ts = F.coalesce("first_asked", "first")
    last_ts = F.coalesce("last_asked", "last")
    is_shown_at_start = F.col("shown_from") == start_position
    is_shown_at_end = F.col("shown_to") == end_position
    return intervals.withColumns(
        {
            "cause": F.coalesce("cause", "page_cause"),
            "misses": end_position - start_position - F.zeroifnull("shown"),
            "first_missed": F.when(is_shown_at_start, F.col("first_dropped")).otherwise(
                first_ts
            ),
            "last_missed": F.when(is_shown_at_end, F.col("last_lacking")).otherwise(
                last_ts
            ),
        }
    ).filter(F.col("misses") > 0)


def miss_causes(
    spark: SparkSession,
    data_dir: str,
    days: DayRange = ALL_DAYS,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish each shop's first-page misses by cause, overwriting the given day partitions."""
    log = read_log(spark, data_dir, days)
    misses = attribute_miss_causes(
        log, *read_tables(spark, data_dir, "shops", "shop_updates", "codes")
    )
    path = resolve_job_dir(spark, out_dir, "miss_causes")
    return filter_by_partition_days(
        publish_day_partitions(misses, path, get_report_days(log, days)), days
    )
