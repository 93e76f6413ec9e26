"""Detect shops that were listed while in an invalid state or closed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglens.functions.documents import CLOSURE_FIELDS, closures, period_contains
from listinglens.functions.labels import first_matching_label
from listinglens.functions.times import to_local
from listinglens.operators.joins import broadcast_if_small
from listinglens.operators.ordering import RunningAggregate, with_running
from listinglens.operators.requests import appearances
from listinglens.operators.scans import with_local_timestamp, filter_traffic
from listinglens.operators.shop_changes import changes, hour_bucket, latest
from listinglens.periods import ALL_DAYS, DayRange
from listinglens.sources.tables import read_log, read_tables


def find_invalid_state_appearances(
    log: DataFrame, shops: DataFrame, updates: DataFrame
) -> DataFrame:
    """Find appearances of shops that were unknown, deleted, not in use or blocked at request time.

    Most shops are always valid and are filtered out first. The rest go through an as-of join:
    appearances and changes are unioned and sorted by time, and each appearance is matched to the
    latest change at or before its timestamp.
    """
    invalid_reason = first_matching_label(
        {
            "deleted": F.col("state").isNull(),
            "not_in_use": ~F.col("state.use_yn").eqNullSafe("Y"),
            "blocked": ~F.col("state.block_yn").eqNullSafe("N"),
        }
    )
    all_changes = changes(shops, updates)
    ever_invalid_shops = (
        all_changes.filter(invalid_reason.isNotNull()).select("shop_no").distinct()
    )
    always_valid_shops = broadcast_if_small(
        shops.select("shop_no").join(ever_invalid_shops, "shop_no", "left_anti")
    )

    states = latest(
        all_changes.join(always_valid_shops, "shop_no", "left_anti"),
        "shop_no",
        "changed_at",
    )
    states = states.select(
        "shop_no",
        F.col("changed_at").alias("time"),
        F.struct("changed_at", invalid_reason.alias("problem")).alias("change"),
    )
    shop_appearances = appearances(with_local_timestamp(filter_traffic(log))).join(
        always_valid_shops, "shop_no", "left_anti"
    )
    # Group by a struct: plain columns would reuse the join's partitioning, leaving hot keys unsplit.
    appearance_key = F.struct("shop_no", F.col("log_date").alias("time")).alias(
        "sighting"
    )
    shop_appearances = (
        shop_appearances.groupBy(appearance_key).count().select("sighting.*", "count")
    )

    # Change rows have a null count, so they sort before appearances with the same timestamp.
    timeline = with_running(
        shop_appearances.unionByName(states, allowMissingColumns=True),
        ["shop_no"],
        ["time", "count"],
        hour_bucket(F.col("time")),
        in_force=RunningAggregate.greatest_before(F.col("change")),
    )
    labeled_timeline = timeline.withColumn(
        "problem",
        F.when(F.col("in_force").isNull(), "unknown").otherwise(
            F.col("in_force.problem")
        ),
    )
    return (
        labeled_timeline.dropna(subset=["count", "problem"])
        .groupBy("shop_no", "problem")
        .agg(
            F.sum("count").alias("appearances"),
            to_local(F.min("time")).alias("first_seen"),
            to_local(F.max("time")).alias("last_seen"),
        )
    )


def find_closed_shop_appearances(log: DataFrame) -> DataFrame:
    """Count appearances dated within the result element's own closure periods, per period."""
    shop_appearances = appearances(
        with_local_timestamp(filter_traffic(log)), "shop_opened", *CLOSURE_FIELDS
    )
    shop_appearances = shop_appearances.dropna(how="all", subset=list(CLOSURE_FIELDS))
    # Aggregate first so dates are checked once per shop, day and set of closure values.
    day = F.col("local_ts").cast("date").alias("day")
    daily_counts = shop_appearances.groupBy("shop_no", day, *CLOSURE_FIELDS).agg(
        F.count("*").alias("appearances"),
        F.count_if(F.col("shop_opened") == "true").alias("marked_open"),
    )
    return (
        daily_counts.withColumn("period", F.explode(closures()))
        .filter(period_contains(F.col("period"), F.col("day")))
        .groupBy("shop_no", "period.closure", "period.start_date", "period.finish_date")
        .agg(*(F.sum(name).alias(name) for name in ("appearances", "marked_open")))
    )


def appearances_against_shop_state(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Report shops listed while unknown, deleted, not in use or blocked, by point-in-time state."""
    shops, updates = read_tables(spark, data_dir, "shops", "shop_updates")
    return find_invalid_state_appearances(
        read_log(spark, data_dir, days), shops, updates
    )


def appearances_while_closed(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Report shops listed during their closure periods, and how often they were marked open."""
    return find_closed_shop_appearances(read_log(spark, data_dir, days))
