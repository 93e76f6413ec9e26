"""Load metrics for capacity planning, based on local event time rather than the log partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listinglens.functions.times import (
    HOUR,
    MINUTE,
    bucket_number,
    bucket_start,
    interval,
    micros,
)
from listinglens.operators.counts import count_requests
from listinglens.operators.joins import broadcast_if_small
from listinglens.operators.ordering import top_per_group
from listinglens.operators.requests import with_parsed_body_fields
from listinglens.operators.scans import (
    read_log_by_event_days,
    with_local_timestamp,
    filter_traffic,
)
from listinglens.periods import ALL_DAYS, DayRange

MINUTES_PER_DAY = 1_440
BASELINE_MINUTES = 60


def compute_sliding_peaks(log: DataFrame) -> DataFrame:
    """Compute the 60-second sliding-window peak and the clock-minute peak per day and service.

    Data is partitioned by service and hour. The last minute of each hour is replicated into the
    next partition so that windows crossing the hour boundary are complete.
    """
    local_ts = F.col("local_ts")
    timestamp_counts = count_requests(
        with_local_timestamp(filter_traffic(log)), "servicetype", "local_ts"
    )
    event_hour = bucket_number(local_ts, HOUR)
    overlap_hour = bucket_number(local_ts + interval(MINUTE), HOUR)
    replicated = timestamp_counts.withColumn(
        "hour", F.explode(F.sequence(event_hour, overlap_hour))
    )

    # Subtracting two cumulative sums takes linear time; Spark recomputes a sliding frame per row.
    hour_window = Window.partitionBy("servicetype", "hour").orderBy("micros")
    cumulative_window = hour_window.rangeBetween(Window.unboundedPreceding, 0)
    expired_window = hour_window.rangeBetween(
        Window.unboundedPreceding, -MINUTE * 1_000_000
    )
    expired_requests = F.zeroifnull(F.sum("requests").over(expired_window))
    sliding_counts = (
        replicated.withColumn("micros", micros(local_ts))
        .withColumn(
            "load", F.sum("requests").over(cumulative_window) - expired_requests
        )
        .filter(F.col("hour") == event_hour)
    )

    day = local_ts.cast("date").alias("day")
    minute = bucket_number(local_ts, MINUTE).alias("minute")
    peak_sort_key = F.struct((-F.col("load")).alias("negated_load"), local_ts)
    minute_stats = sliding_counts.groupBy("servicetype", "hour", day, minute).agg(
        F.min(peak_sort_key).alias("best"), F.sum("requests").alias("requests")
    )
    return minute_stats.groupBy("day", "servicetype").agg(
        (-F.min("best")["negated_load"]).alias("peak"),
        F.min("best")["local_ts"].alias("peak_end"),
        F.max("requests").alias("clock_peak"),
    )


def compute_minute_percentiles(log: DataFrame) -> DataFrame:
    """Compute exact requests-per-minute percentiles per day and service, including idle minutes."""
    minute_counts = _count_by_minute(log, "servicetype")
    day = bucket_start(F.col("minute"), MINUTE).cast("date").alias("day")
    daily_counts = minute_counts.groupBy(day, "servicetype").agg(
        F.sort_array(F.collect_list("requests"), asc=False).alias("busiest_first"),
        F.sum("requests").alias("requests"),
    )
    percentiles = {"p50": 50, "p95": 95, "p99": 99, "peak": 100}
    return daily_counts.select(
        "day",
        "servicetype",
        *(
            F.zeroifnull(
                F.get("busiest_first", MINUTES_PER_DAY * (100 - pct) // 100)
            ).alias(name)
            for name, pct in percentiles.items()
        ),
        (F.col("requests") / MINUTES_PER_DAY).alias("mean_rpm"),
        (MINUTES_PER_DAY - F.size("busiest_first")).cast("long").alias("idle_minutes"),
    )


def detect_spikes(log: DataFrame, factor: float = 5, floor: int = 3) -> DataFrame:
    """Find runs of consecutive minutes whose traffic spikes above the trailing one-hour mean.

    A spike minute has at least ``floor`` requests and more than ``factor`` times that mean.
    Traffic would have to grow by a factor of 10^16 to stay above twice its trailing mean for a
    whole day, so each day's partition only needs that day and the two adjacent days.
    """
    if factor < 2:
        raise ValueError(
            f"A spike is at least twice its baseline, but factor is {factor}"
        )
    minute = F.col("minute")
    requests = F.col("requests")
    event_day = F.floor(minute / MINUTES_PER_DAY)
    replicated = _count_by_minute(log).withColumn(
        "day", F.explode(F.sequence(event_day - 1, event_day + 1))
    )

    day_window = Window.partitionBy("day").orderBy("minute")
    trailing_sum = F.zeroifnull(
        F.sum(requests).over(day_window.rangeBetween(-BASELINE_MINUTES, -1))
    )
    spike_minutes = replicated.withColumn("hour_before", trailing_sum).filter(
        (requests >= floor)
        & (requests * BASELINE_MINUTES > F.col("hour_before") * factor)
    )
    spikes = (
        spike_minutes.withColumn("run", minute - F.row_number().over(day_window))
        .groupBy("day", "run")
        .agg(
            F.min(minute).alias("first"),
            F.max(minute).alias("last"),
            F.sum(requests).alias("requests"),
            F.max(requests).alias("peak_rpm"),
            (F.min_by("hour_before", minute) / BASELINE_MINUTES).alias("baseline"),
        )
    )
    return spikes.filter(
        F.col("day") == F.floor(F.col("first") / MINUTES_PER_DAY)
    ).select(
        bucket_start(F.col("first"), MINUTE).alias("first_minute"),
        bucket_start(F.col("last"), MINUTE).alias("last_minute"),
        "requests",
        "peak_rpm",
        "baseline",
    )


def find_peak_sources(log: DataFrame, places: int = 5) -> DataFrame:
    """Return the top (neighborhood, logtype) pairs by request count in each day's peak minute.

    Peak minutes are found from timestamps alone, so only their request bodies need to be parsed.
    """
    day = bucket_start(F.col("minute"), MINUTE).cast("date")
    minute_counts = (
        _count_by_minute(log)
        .withColumnRenamed("requests", "peak")
        .withColumn("day", day)
    )
    peak_minutes = top_per_group(
        minute_counts, "day", [F.desc("peak"), F.asc("minute")], 1
    ).drop("place")

    traffic = with_local_timestamp(filter_traffic(log)).withColumn(
        "minute", bucket_number(F.col("local_ts"), MINUTE)
    )
    peak_requests = with_parsed_body_fields(
        traffic.join(broadcast_if_small(peak_minutes), "minute"), "neighborhood_cd"
    )
    source_cols = ("neighborhood_cd", "logtype")
    counts = count_requests(peak_requests, "day", "minute", "peak", *source_cols)
    sort_order = [F.desc("requests"), *map(F.asc_nulls_last, source_cols)]
    return top_per_group(counts, "day", sort_order, places).select(
        "day",
        bucket_start(F.col("minute"), MINUTE).alias("peak_minute"),
        "place",
        *source_cols,
        "requests",
        (F.col("requests") / F.col("peak")).alias("peak_share"),
    )


def _count_by_minute(log: DataFrame, *keys: str) -> DataFrame:
    minute = bucket_number(F.col("local_ts"), MINUTE).alias("minute")
    return count_requests(with_local_timestamp(filter_traffic(log)), *keys, minute)


def peak_sliding_minute(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Report the peak 60-second window per day and service, even if it spans two clock minutes."""
    peaks = compute_sliding_peaks(
        read_log_by_event_days(spark, data_dir, days.padded(before=1))
    )
    return peaks.filter(days.contains(F.col("day")))


def peak_minute_sources(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS, places: int = 5
) -> DataFrame:
    """Report the top sources of each day's peak minute, to tell local bursts from broad load."""
    return find_peak_sources(read_log_by_event_days(spark, data_dir, days), places)


def load_percentiles(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Report requests-per-minute percentiles per day and service."""
    return compute_minute_percentiles(read_log_by_event_days(spark, data_dir, days))


def load_spikes(
    spark: SparkSession,
    data_dir: str,
    days: DayRange = ALL_DAYS,
    factor: float = 5,
    floor: int = 3,
) -> DataFrame:
    """Report runs of consecutive minutes with traffic far above the trailing one-hour mean."""
    log = read_log_by_event_days(spark, data_dir, days.padded(before=1, after=1))
    return detect_spikes(log, factor, floor).filter(
        days.contains(F.col("first_minute").cast("date"))
    )
