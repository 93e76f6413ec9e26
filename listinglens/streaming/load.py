"""Streaming metrics in local time: requests per minute, daily peaks, district demand, outages."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listinglens import vocabulary
from listinglens.functions.documents import has_results
from listinglens.functions.labels import service_title
from listinglens.functions.times import MINUTE, SECOND, floor_time, micros_between
from listinglens.operators.counts import sum_requests
from listinglens.operators.dimensions import RegionRule, join_regions
from listinglens.operators.requests import with_parsed_body_fields
from listinglens.operators.scans import with_local_timestamp, filter_traffic
from listinglens.sources.filesystem import join
from listinglens.sources.stored import ReportTable, create_small_df, create_empty_df
from listinglens.sources.tables import read_table
from listinglens.sources.workspace import resolve_job_dir
from listinglens.streaming.runner import (
    TriggerConfig,
    RunningTotals,
    maintain_aggregate_table,
    one,
)


def daily_peaks(seconds: DataFrame) -> DataFrame:
    """Find each day's peak second and minute, per service and overall, from per-second counts."""
    title = F.explode(F.array(F.lit(vocabulary.TOTAL_TITLE), "service"))
    seconds = sum_requests(
        seconds.withColumn("title", title), ["day", "title", "second"]
    )
    minute = floor_time(F.col("second"), MINUTE).alias("minute")
    minutes_df = seconds.groupBy("day", "title", minute).agg(
        F.min(_peak_sort_key("second")).alias("best_second"),
        F.sum("requests").alias("requests"),
    )
    peak_second = F.min("best_second")
    peak_minute = F.min(_peak_sort_key("minute"))
    return minutes_df.groupBy("day", "title").agg(
        (-peak_second["negated"]).alias("peak_rps"),
        peak_second["time"].alias("peak_second"),
        (-peak_minute["negated"]).alias("peak_rpm"),
        peak_minute["time"].alias("peak_minute"),
    )


def find_traffic_gaps(
    buckets: DataFrame, previous: dict[str, str], longer_than_minutes: int
) -> DataFrame:
    """Find long gaps ending on each ``service_day``, using each bucket's first and last request.

    ``previous`` maps a service day to the most recent earlier one with requests. That day's last
    request is carried forward, so a window partition never holds more than one day of buckets.
    """
    day_pairs = [
        {"service_day": prev_day, "next_day": day} for day, prev_day in previous.items()
    ]
    day_pairs_df = create_small_df(
        buckets.sparkSession, day_pairs, "service_day STRING, next_day STRING"
    )
    last_request_df = buckets.groupBy("service_day").agg(
        F.max("last_ts").alias("last_ts")
    )
    carryover_df = last_request_df.join(day_pairs_df, "service_day").select(
        day_pairs_df.next_day.alias("service_day"), "last_ts"
    )

    window = Window.partitionBy("service_day").orderBy("last_ts")
    gaps_df = buckets.unionByName(carryover_df, allowMissingColumns=True).select(
        "service_day",
        "servicetype",
        F.lag("last_ts").over(window).alias("silent_from"),
        F.col("first_ts").alias("silent_to"),
    )
    gap_micros = micros_between(F.col("silent_from"), F.col("silent_to"))
    long_gaps_df = gaps_df.filter(gap_micros > longer_than_minutes * MINUTE * 1_000_000)
    return long_gaps_df.withColumn(
        "silent_ms", F.call_function("div", gap_micros, F.lit(1_000))
    )


def _get_previous_service_days(
    service_days: list[str], updated_days: set[str]
) -> dict[str, str]:
    """Map each sorted ``<service>_<day>`` to that service's previous day, if either was updated."""
    return {
        day: prev_day
        for prev_day, day in pairwise(service_days)
        if updated_days & {prev_day, day}
        and prev_day.rpartition("_")[0] == day.rpartition("_")[0]
    }


def _peak_sort_key(time: str) -> Column:
    return F.struct((-F.col("requests")).alias("negated"), F.col(time).alias("time"))


def _local_day() -> Column:
    return F.col("local_ts").cast("date").alias("day")


def stream_minute_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain per-minute request counts by service and log type, updating them for late data."""
    events_df = with_local_timestamp(
        filter_traffic(pace.read(spark, data_dir, "request_log"))
    ).select(
        _local_day(),
        floor_time(F.col("local_ts"), MINUTE).alias("minute_ts"),
        "servicetype",
        "logtype",
        one().alias("requests"),
        (~has_results()).cast("long").alias("without_results"),
    )
    job_dir = resolve_job_dir(spark, out_dir, "live_minute_load")
    measures = {"requests": F.sum, "without_results": F.sum}
    return maintain_aggregate_table(events_df, job_dir, pace, "day", measures).drop(
        "day"
    )


def stream_daily_peaks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain each day's peak requests per second and per minute."""
    events_df = with_local_timestamp(
        filter_traffic(pace.read(spark, data_dir, "request_log"))
    ).select(
        _local_day(),
        service_title(F.col("servicetype")).alias("service"),
        floor_time(F.col("local_ts"), SECOND).alias("second"),
        one().alias("requests"),
    )
    job_dir = resolve_job_dir(spark, out_dir, "live_daily_peaks")
    return maintain_aggregate_table(
        events_df, job_dir, pace, "day", {"requests": F.sum}, daily_peaks
    )


def stream_district_demand(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain Courier demand per district over one-hour windows that slide every 15 minutes."""
    log_df = pace.read(spark, data_dir, "request_log")
    requests_df = with_local_timestamp(
        filter_traffic(log_df, vocabulary.COURIER_LISTING, service=vocabulary.COURIER)
    )
    codes_df = read_table(spark, data_dir, "codes")
    enriched_df = join_regions(
        with_parsed_body_fields(requests_df, "neighborhood_cd"),
        codes_df,
        RegionRule.BY_DISTRICT,
    )
    events_df = enriched_df.withColumn(
        "span", F.window("local_ts", "60 minutes", "15 minutes")
    ).select(
        F.col("span.start").cast("date").alias("day"),
        F.col("span.start").alias("span_start"),
        "district_cd",
        "district_nm",
        one().alias("requests"),
    )
    job_dir = resolve_job_dir(spark, out_dir, "live_district_demand")
    return maintain_aggregate_table(
        events_df, job_dir, pace, "day", {"requests": F.sum}
    ).drop("day")


def stream_silence_gaps(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    longer_than_minutes: int = 10,
) -> DataFrame:
    """Maintain a table of outages: periods in which a service logged no requests.

    Buckets are as wide as the gap threshold, so no outage fits inside one, and the state only needs
    each bucket's first and last request time. Each batch recomputes the days it has rows for, plus
    the next day with requests after each.
    """
    requests_df = with_local_timestamp(
        filter_traffic(pace.read(spark, data_dir, "request_log"))
    )
    event_time = F.col("local_ts")
    events_df = requests_df.filter(
        F.col("servicetype").isin(*vocabulary.SERVICE_TITLES)
    ).select(
        F.concat_ws("_", "servicetype", event_time.cast("date")).alias("service_day"),
        "servicetype",
        floor_time(event_time, longer_than_minutes * MINUTE).alias("bucket"),
        event_time.alias("first_ts"),
        event_time.alias("last_ts"),
    )
    job_dir = resolve_job_dir(spark, out_dir, "live_silence_gaps")
    measures = {"first_ts": F.min, "last_ts": F.max}
    totals = RunningTotals(join(job_dir, "totals"), "service_day", measures)
    template_df = find_traffic_gaps(
        create_empty_df(spark, events_df.schema), {}, longer_than_minutes
    )
    table = ReportTable.like(template_df, join(job_dir, "table"), "service_day")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updated_df = totals.add(batch_df, batch_id)
        updated_days = set(table.partitions_of(updated_df))
        previous_days = _get_previous_service_days(
            totals.partitions(spark), updated_days
        )
        buckets_df = totals.read(
            updated_df, {*updated_days, *previous_days, *previous_days.values()}
        )
        is_affected = F.col("service_day").isin([*updated_days, *previous_days])
        gaps_df = find_traffic_gaps(
            buckets_df, previous_days, longer_than_minutes
        ).filter(is_affected)
        table.publish(
            gaps_df, buckets_df.filter(is_affected).select("service_day").distinct()
        )

    pace.run(events_df, job_dir, process_batch)
    return table.read().drop("service_day")
