"""Ranking stability: weekly rank changes, first-page churn and score inversions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listinglens.functions.documents import ELEMENT_PARSER
from listinglens.functions.json_text import as_number
from listinglens.functions.times import week_start
from listinglens.operators.requests import (
    filter_first_pages,
    explode_listed_shops,
    explode_ranked_appearances,
)
from listinglens.operators.scans import listings, filter_traffic
from listinglens.periods import ALL_DAYS, DayRange
from listinglens.sources.tables import read_log


def compute_weekly_median_ranks(log_df: DataFrame) -> DataFrame:
    """Compute each shop's exact weekly median overall rank and its week-over-week change.

    The median comes from a histogram, so its cost depends only on a shop's distinct ranks.
    """
    week = week_start(F.col("log_dt")).alias("week_start")
    histogram_df = (
        explode_ranked_appearances(listings(log_df))
        .groupBy("shop_no", week, "overall_rank")
        .count()
    )
    weekly_df = (
        histogram_df.repartition("shop_no")
        .groupBy("shop_no", "week_start")
        .agg(
            F.sum("count").alias("appearances"),
            F.percentile("overall_rank", 0.5, F.col("count")).alias("median_rank"),
        )
    )
    shop_window = Window.partitionBy("shop_no").orderBy("week_start")
    is_consecutive_week = (
        F.datediff("week_start", F.lag("week_start").over(shop_window)) == 7
    )
    rank_change = F.col("median_rank") - F.lag("median_rank").over(shop_window)
    return weekly_df.withColumn("rank_change", F.when(is_consecutive_week, rank_change))


def compute_first_page_churn(log_df: DataFrame) -> DataFrame:
    """Count first-page shops kept, entered and dropped each day, per neighborhood and category."""
    group_keys = ["neighborhood_cd", "category_cd"]
    first_page_df = explode_listed_shops(
        filter_first_pages(listings(log_df), *group_keys).dropna(subset=group_keys)
    )
    # Emit each appearance twice: for its own day (age 0) and for the next day (age 1).
    exploded_df = first_page_df.withColumn("age", F.explode(F.lit([0, 1])))
    presence_df = exploded_df.groupBy(
        *group_keys, F.date_add("log_dt", "age").alias("log_dt"), "shop_no"
    ).agg((F.min("age") == 0).alias("today"), (F.max("age") == 1).alias("yesterday"))
    today = F.col("today")
    yesterday = F.col("yesterday")
    churn_df = presence_df.groupBy(*group_keys, "log_dt").agg(
        F.count_if(today & yesterday).alias("kept"),
        F.count_if(~yesterday).alias("entered"),
        F.count_if(~today).alias("dropped"),
        (F.count_if(today & yesterday) / F.count("*")).alias("similarity"),
        (F.bool_or(today) & F.bool_or(yesterday)).alias("comparable"),
    )
    return churn_df.filter("comparable").drop("comparable")


def count_score_inversions(log_df: DataFrame) -> DataFrame:
    """Count how often a list entry ranks above a comparable entry with a higher score.

    Two entries of a list are comparable if they are different shops with the same ad kind and
    open flag. Pairs are counted with array functions rather than exploded into rows.
    """
    requests_df = filter_traffic(log_df).filter(
        F.col("logtype").isNotNull() & (F.array_size("resultshops") > 1)
    )
    entries_df = requests_df.select(
        "log_dt",
        "logtype",
        _extract_scored_entries(F.col("resultshops")).alias("entries"),
    )

    def collect_scores_above(entry: Column, index: Column) -> Column:
        def is_comparable(other: Column) -> Column:
            return (
                other["ad_kind"].eqNullSafe(entry["ad_kind"])
                & other["shop_opened"].eqNullSafe(entry["shop_opened"])
                & (other["shop_no"] != entry["shop_no"])
            )

        entries_above = F.filter(F.slice("entries", 1, index), is_comparable)
        return F.struct(
            entry["ad_kind"].alias("ad_kind"),
            entry["score"].alias("score"),
            entries_above["score"].alias("scores_above"),
        )

    comparisons_df = entries_df.select(
        "log_dt", "logtype", F.inline(F.transform("entries", collect_scores_above))
    )
    # After sorting, the zero-based index of the entry's score is the number of lower scores.
    sorted_scores = F.sort_array(F.array_append("scores_above", F.col("score")))
    inversion_count = F.array_position(sorted_scores, F.col("score")) - 1
    totals_df = comparisons_df.groupBy("log_dt", "logtype", "ad_kind").agg(
        F.sum(F.size("scores_above")).alias("pairs"),
        F.sum(inversion_count).alias("inverted"),
    )
    inversion_rate = F.col("inverted") / F.col("pairs")
    return totals_df.filter(F.col("pairs") > 0).withColumn(
        "inversion_rate", inversion_rate
    )


def _extract_scored_entries(results: Column) -> Column:
    """Parse a result list into structs, keeping entries with a shop number and a ``score``."""
    string_fields = ("shop_no", "ad_kind", "shop_opened")

    def to_typed_struct(fields: Column) -> Column:
        score = as_number(fields["shop_score"]).alias("score")
        return F.struct(*(fields[name].alias(name) for name in string_fields), score)

    parsed = F.transform(
        results,
        lambda element: ELEMENT_PARSER.fields(element, *string_fields, "shop_score"),
    )
    entries = F.transform(parsed, to_typed_struct)
    return F.filter(
        entries, lambda entry: entry["shop_no"].isNotNull() & entry["score"].isNotNull()
    )


def shop_rank_shifts(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Report each shop's weekly median rank, to detect drops before owners complain."""
    return compute_weekly_median_ranks(read_log(spark, data_dir, days))


def list_churn(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Report day-over-day first-page churn per neighborhood and category."""
    return compute_first_page_churn(read_log(spark, data_dir, days))


def rank_score_inversions(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Report how often shops outrank comparable, higher-scoring shops, per day and logtype."""
    return count_score_inversions(read_log(spark, data_dir, days))
