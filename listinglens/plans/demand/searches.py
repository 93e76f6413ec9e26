"""Weekly search term volumes and the results those searches return."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listinglens.functions.documents import list_length
from listinglens.functions.times import week_start
from listinglens.operators.requests import (
    filter_first_pages,
    explode_shops_with_total_row,
)
from listinglens.operators.scans import filter_traffic
from listinglens.periods import ALL_DAYS, DayRange
from listinglens.sources.tables import read_log
from listinglens.vocabulary import COURIER_SEARCH, MARKET_SEARCH

_TERM_WEEK_KEYS = ("term", "week_start")


def normalize_search_term(keyword: Column) -> Column:
    """Trim a keyword, collapse its whitespace and lowercase its ASCII letters."""
    collapsed = F.trim(F.regexp_replace(keyword, r"[ \t\r\n]+", " "))
    return F.translate(collapsed, string.ascii_uppercase, string.ascii_lowercase)


def aggregate_weekly_terms(log: DataFrame) -> DataFrame:
    """Aggregate searches, zero-result searches and the top shop per term and calendar week.

    Only first pages count, since later pages continue the same search. Searches and shops are
    counted in one pass before any shuffle, so a popular term reaches the window as one row per week.
    """
    first_pages = filter_first_pages(
        filter_traffic(log, MARKET_SEARCH, COURIER_SEARCH), "keyword", "neighborhood_cd"
    )
    searches = first_pages.select(
        normalize_search_term(F.col("keyword")).alias("term"),
        week_start(F.col("log_dt")).alias("week_start"),
        "neighborhood_cd",
        "resultshops",
    ).filter(F.col("term") != "")

    is_total_row = F.col("shop_no").isNull()
    requests = F.col("requests")
    has_no_results = is_total_row & (list_length(F.array_compact("shop_ids")) == 0)
    origin = F.when(is_total_row, F.col("neighborhood_cd")).alias("origin")
    counts = explode_shops_with_total_row(searches).groupBy(
        *_TERM_WEEK_KEYS, "shop_no", origin
    )
    counts = counts.agg(
        F.count("*").alias("requests"), F.count_if(has_no_results).alias("unanswered")
    )

    top_shop = F.min(F.when(~is_total_row, F.struct(-requests, "shop_no")))
    weekly_counts = counts.groupBy(*_TERM_WEEK_KEYS).agg(
        F.sum(F.when(is_total_row, requests)).alias("searches"),
        F.sum("unanswered").alias("unanswered"),
        F.count("origin").alias("neighborhoods"),
        top_shop["shop_no"].alias("top_shop"),
    )
    prev_week_window = (
        Window.partitionBy("term")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    prev_week_searches = F.zeroifnull(F.sum("searches").over(prev_week_window)).alias(
        "week_before"
    )
    return weekly_counts.select(
        *_TERM_WEEK_KEYS,
        "searches",
        "unanswered",
        "neighborhoods",
        prev_week_searches,
        "top_shop",
    )


def search_term_demand(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Report weekly search volume, zero-result searches and the most listed shop for each term.

    Every calendar week that overlaps ``days`` is reported in full.
    """
    report_weeks = days.whole_weeks()
    weekly_terms = aggregate_weekly_terms(
        read_log(spark, data_dir, report_weeks.padded(before=7))
    )
    return weekly_terms.filter(report_weeks.contains(F.col("week_start")))
