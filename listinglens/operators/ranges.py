"""Count events per key across many time ranges without a range join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listinglens.functions.times import HOUR, bucket_number
from listinglens.operators.joins import semi_join
from listinglens.operators.ordering import RunningAggregate, with_running
from listinglens.sources.workspace import materialize


def count_requests_in_ranges(
    events: DataFrame, ranges: DataFrame, key: str = "shop_no", with_first: bool = False
) -> DataFrame:
    """Add ``requests`` to each range: the request count for its key in ``[start, stop)``.

    ``events`` must have the key, ``time`` and ``requests`` columns. ``with_first`` also adds
    ``first_time``, the earliest event time in the range.

    A range join would be quadratic for a popular shop. Instead, the range boundaries are unioned
    with the events and sorted by time, and each count is the difference between the running totals
    at the two boundaries.
    """
    time, requests = F.col("time"), F.col("requests")
    boundaries = ranges.select(key, F.explode(F.array("start", "stop")).alias("time"))
    timeline = (
        semi_join(events, ranges, [key])
        .select(key, "time", "requests", F.lit(False).alias("is_end"))
        .unionByName(
            boundaries.withColumns({"requests": F.lit(0), "is_end": F.lit(True)})
        )
        .groupBy(key, "time")
        .agg(F.sum(requests).alias("requests"), F.max("is_end").alias("is_end"))
    )
    aggregates = {"so_far": RunningAggregate.total(requests)}
    if with_first:
        aggregates["first_time"] = RunningAggregate.least_after(
            F.when(requests > 0, time), including_own=True
        )
    timeline = with_running(
        timeline, [key], ["time"], bucket_number(time, HOUR), **aggregates
    )
    boundary_totals = timeline.filter("is_end").withColumn(
        "so_far", F.col("so_far") - requests
    )
    boundary_totals = materialize(boundary_totals.drop("requests", "is_end"))

    start_totals = boundary_totals.withColumnsRenamed(
        {"time": "start", "so_far": "before_start"}
    )
    stop_totals = boundary_totals.select(
        key, time.alias("stop"), F.col("so_far").alias("before_stop")
    )
    range_counts = (
        ranges.join(start_totals, [key, "start"])
        .join(stop_totals, [key, "stop"])
        .withColumn("requests", F.col("before_stop") - F.col("before_start"))
        .drop("before_start", "before_stop")
    )
    if with_first:
        range_counts = range_counts.withColumn(
            "first_time", F.when(requests > 0, F.col("first_time"))
        )
    return range_counts
