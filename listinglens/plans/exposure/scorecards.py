"""Shop exposure metrics: how often each shop was shown in the requests it was eligible for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglens.functions.documents import distinct_shops
from listinglens.functions.times import HOUR, bucket_number
from listinglens.operators.counts import count_requests
from listinglens.operators.dimensions import (
    SEGMENT_KEYS,
    categories,
    eligible_shops,
    active_shops_with_segment,
    with_segment,
)
from listinglens.operators.ordering import RunningAggregate, with_running
from listinglens.operators.requests import explode_listed_shops
from listinglens.operators.scans import (
    listings,
    filter_by_partition_days,
    get_report_days,
    with_local_timestamp,
    filter_traffic,
)
from listinglens.operators.tallies import (
    get_nonempty_listings,
    aggregate_daily_exposure,
    build_shop_daily_exposure,
)
from listinglens.periods import ALL_DAYS, DayRange
from listinglens.plans.audits.district import build_district_audit
from listinglens.plans.audits.forms import ALL_TIME, AuditForm
from listinglens.sources.stored import publish_day_partitions
from listinglens.sources.tables import read_log, read_tables
from listinglens.sources.workspace import resolve_job_dir, materialize
from listinglens.vocabulary import NOT_SHOWN

_HITS_PER_BLOCK = 100_000


def build_daily_scorecards(
    log: DataFrame, shops: DataFrame, codes: DataFrame
) -> DataFrame:
    """Compute eligible requests, shown requests, show rate and rank metrics per shop and day."""
    daily_exposure = materialize(
        aggregate_daily_exposure(get_nonempty_listings(log, codes))
    )
    return build_shop_daily_exposure(
        daily_exposure, eligible_shops(shops, codes)
    ).select(
        "shop_no",
        "log_dt",
        "eligible_requests",
        "shown_requests",
        (F.col("shown_requests") / F.col("eligible_requests")).alias("show_rate"),
        "best_rank",
        F.try_divide("rank_sum", "shown_requests").alias("mean_rank"),
    )


def find_miss_streaks(
    log: DataFrame, shops: DataFrame, codes: DataFrame, min_misses: int = 5
) -> DataFrame:
    """Find streaks of at least ``min_misses`` consecutive first pages missing an eligible shop.

    Each segment's distinct request times are numbered once. A streak is then a gap in that sequence
    between consecutive hits of a shop, so individual misses are never materialized.
    """
    if min_misses < 1:
        raise ValueError(
            f"A spell has at least one miss, but min_misses is {min_misses}"
        )
    requests = with_local_timestamp(
        get_nonempty_listings(log, codes, "page_offset")
    ).filter(F.col("page_offset") == 0)
    listed_shops = distinct_shops(F.col("resultshops")).alias("listed")
    pages = materialize(
        requests.select(*SEGMENT_KEYS, "local_ts", listed_shops).distinct()
    )
    request_times = _number_request_times(pages)
    eligible = eligible_shops(shops, codes).select("shop_no", *SEGMENT_KEYS)

    hits = pages.join(request_times, [*SEGMENT_KEYS, "local_ts"]).withColumn(
        "shop_no", F.explode("listed")
    )
    hits = hits.join(eligible, ["shop_no", *SEGMENT_KEYS], "left_semi").drop("listed")
    hits_with_sentinels = hits.unionByName(
        eligible.join(_build_sentinel_rows(request_times), list(SEGMENT_KEYS))
    ).drop(*SEGMENT_KEYS)
    position = F.col("position")
    hit_pairs = with_running(
        hits_with_sentinels,
        ["shop_no"],
        ["position"],
        F.floor(position / _HITS_PER_BLOCK),
        last_hit=RunningAggregate.greatest_before(F.struct(position, "next_ts")),
    )
    return hit_pairs.select(
        "shop_no",
        F.col("last_hit.next_ts").alias("first_missed"),
        F.col("previous_ts").alias("last_missed"),
        (position - F.col("last_hit.position") - 1).alias("misses"),
        F.col("local_ts").alias("back_at"),
    ).filter(F.col("misses") >= min_misses)


def _number_request_times(pages: DataFrame) -> DataFrame:
    """Number each segment's distinct request times and add the previous and next timestamps."""
    local_ts = F.col("local_ts")
    request_times = with_running(
        pages.select(*SEGMENT_KEYS, "local_ts").distinct(),
        SEGMENT_KEYS,
        ["local_ts"],
        bucket_number(local_ts, HOUR),
        position=RunningAggregate.total(F.lit(1)),
        previous_ts=RunningAggregate.greatest_before(local_ts),
        next_ts=RunningAggregate.least_after(local_ts),
    )
    return materialize(request_times)


def _build_sentinel_rows(request_times: DataFrame) -> DataFrame:
    """Build null-timestamp sentinels at both ends of each segment, used as hits for every shop."""
    local_ts = F.col("local_ts")
    null_ts = F.lit(None).cast("timestamp_ntz")

    def build_sentinel_columns(
        offset: int, previous_ts: Column, next_ts: Column
    ) -> dict[str, Column]:
        position = F.col("position") + offset
        return dict(
            position=position,
            local_ts=null_ts,
            previous_ts=previous_ts,
            next_ts=next_ts,
        )

    start_sentinels = request_times.filter(F.col("previous_ts").isNull()).withColumns(
        build_sentinel_columns(-1, null_ts, local_ts)
    )
    end_sentinels = request_times.filter(F.col("next_ts").isNull()).withColumns(
        build_sentinel_columns(1, local_ts, null_ts)
    )
    return start_sentinels.unionByName(end_sentinels)


def find_never_shown_shops(
    log: DataFrame, shops: DataFrame, codes: DataFrame
) -> DataFrame:
    """Find active shops absent from all production results, with their eligible request counts."""
    shown_shops = explode_listed_shops(filter_traffic(log)).select("shop_no").distinct()
    demand = count_requests(with_segment(listings(log), codes), *SEGMENT_KEYS)
    demand = demand.join(categories(codes), "category_cd", "left_semi")
    never_shown = active_shops_with_segment(shops).join(
        shown_shops, "shop_no", "left_anti"
    )
    return never_shown.join(demand, list(SEGMENT_KEYS), "left").select(
        "shop_no",
        "shop_nm",
        "rgn2_cd",
        "ct_cd",
        F.zeroifnull("requests").alias("eligible_requests"),
    )


def count_false_alarms(
    log: DataFrame, shops: DataFrame, codes: DataFrame, form: AuditForm
) -> DataFrame:
    """Compare each shop's row counts in the form's legacy not-shown and true-miss reports.

    Requests are deduplicated as in those two reports, both without full lists unless the form asks
    for them. The legacy report treats a request as shown only if the shop is its sole result.
    """

    def sum_requests_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("requests")).otherwise(0))

    reported_misses = sum_requests_if(~F.col("alone"))
    true_misses = sum_requests_if(F.col("shown") == NOT_SHOWN)
    counts = build_district_audit(log, shops, codes, form).verdict_counts("alone")
    return counts.groupBy("shop_no").agg(
        F.sum("requests").alias("eligible_requests"),
        reported_misses.alias("reported_misses"),
        true_misses.alias("true_misses"),
        F.try_divide(reported_misses - true_misses, reported_misses).alias(
            "false_alarm_rate"
        ),
    )


def shop_exposure_daily(
    spark: SparkSession,
    data_dir: str,
    days: DayRange = ALL_DAYS,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish every shop's daily scorecard, overwriting the given day partitions."""
    log = read_log(spark, data_dir, days)
    scorecards = build_daily_scorecards(
        log, *read_tables(spark, data_dir, "shops", "codes")
    )
    path = resolve_job_dir(spark, out_dir, "shop_scorecards")
    return filter_by_partition_days(
        publish_day_partitions(scorecards, path, get_report_days(log, days)), days
    )


def shop_missing_spells(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS, min_misses: int = 5
) -> DataFrame:
    """Report the time ranges when each shop was missing from the first page in its district."""
    shops, codes = read_tables(spark, data_dir, "shops", "codes")
    return find_miss_streaks(read_log(spark, data_dir, days), shops, codes, min_misses)


def miss_false_alarms(
    spark: SparkSession, data_dir: str, form: AuditForm = ALL_TIME
) -> DataFrame:
    """Report how much the legacy not-shown report overstates each shop's misses."""
    return count_false_alarms(
        *read_tables(spark, data_dir, "request_log", "shops", "codes"), form
    )


def never_shown_shops(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Report active shops that were never shown, with the demand they missed."""
    shops, codes = read_tables(spark, data_dir, "shops", "codes")
    return find_never_shown_shops(read_log(spark, data_dir, days), shops, codes)
