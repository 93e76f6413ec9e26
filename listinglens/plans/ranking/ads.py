"""Ad kind reports derived from the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listinglens.functions.json_text import as_number
from listinglens.operators.requests import appearances, explode_ranked_appearances
from listinglens.operators.scans import listings, filter_traffic
from listinglens.periods import ALL_DAYS, DayRange
from listinglens.sources.tables import read_log
from listinglens.vocabulary import NO_AD


def aggregate_ad_kinds_by_rank(log: DataFrame) -> DataFrame:
    """Aggregate listing appearances, distinct shops and mean score by overall rank and ad kind."""
    ranked_appearances = explode_ranked_appearances(
        listings(log), "ad_kind", "shop_score"
    )
    counts = ranked_appearances.groupBy("overall_rank", "ad_kind").agg(
        F.count("*").alias("appearances"),
        F.count_distinct("shop_no").alias("distinct_shops"),
        F.avg(as_number(F.col("shop_score"))).alias("mean_score"),
    )
    rank_total = F.sum("appearances").over(Window.partitionBy("overall_rank"))
    share = (F.col("appearances") / rank_total).alias("rank_share")
    return counts.select(
        "overall_rank", "ad_kind", "appearances", "distinct_shops", share, "mean_score"
    )


def get_dominant_daily_ad_kinds(log: DataFrame) -> DataFrame:
    """Return the most frequent ``ad_kind`` and total ``appearances`` per shop and day.

    Pre-aggregating leaves only a few rows per shop and day, so popular shops cause no skew. The
    counts are repartitioned by shop once, and downstream per-shop windows reuse that partitioning.
    """
    shop_appearances = appearances(filter_traffic(log), "ad_kind").fillna(
        {"ad_kind": NO_AD}
    )
    counts = (
        shop_appearances.groupBy("shop_no", "log_dt", "ad_kind")
        .count()
        .repartition("shop_no")
    )
    most_frequent = F.min(F.struct(-F.col("count"), "ad_kind"))["ad_kind"]
    return counts.groupBy("shop_no", "log_dt").agg(
        most_frequent.alias("ad_kind"), F.sum("count").alias("appearances")
    )


def build_ad_kind_spells(log: DataFrame) -> DataFrame:
    """Group each shop's days into runs of one ad kind. Days with no appearances do not end a run."""
    shop_window = Window.partitionBy("shop_no").orderBy("log_dt")
    is_change = ~F.col("ad_kind").eqNullSafe(F.lag("ad_kind").over(shop_window))
    shop_days = get_dominant_daily_ad_kinds(log).withColumn("is_change", is_change)
    spells = (
        shop_days.withColumn("spell", F.count_if("is_change").over(shop_window))
        .groupBy("shop_no", "spell", "ad_kind")
        .agg(
            F.min("log_dt").alias("first_day"),
            F.max("log_dt").alias("last_day"),
            F.count("*").alias("days_seen"),
            F.sum("appearances").alias("appearances"),
        )
    )
    return spells.select(
        "shop_no", "first_day", "last_day", "ad_kind", "days_seen", "appearances"
    )


def ad_kind_rank_profile(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Report the distribution of ad kinds at each rank, with ranks counted across pages."""
    return aggregate_ad_kinds_by_rank(read_log(spark, data_dir, days))


def ad_kind_spells(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Report the date ranges during which each shop was served with each ad kind."""
    return build_ad_kind_spells(read_log(spark, data_dir, days))
