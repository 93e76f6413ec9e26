"""Daily load digests, published to a table for a chat bot or email job to send."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglens.functions.labels import format_count
from listinglens.functions.times import SECOND
from listinglens.operators.scans import get_report_days
from listinglens.periods import DayRange, local_today
from listinglens.plans.load.peaks import (
    compute_rps_and_rpm_peaks,
    count_local_day_buckets,
    build_local_day_series,
    build_utc_day_series,
)
from listinglens.plans.load.usage import aggregate_usage_by_label
from listinglens.sources.filesystem import join
from listinglens.sources.journal import notice_on_failure
from listinglens.sources.stored import overwrite_day_partitions
from listinglens.sources.tables import read_log
from listinglens.sources.workspace import resolve_job_dir, materialize
from listinglens.vocabulary import RPM_HEADING, RPS_HEADING, USAGE_HEADING


def text_digest(log: DataFrame, days: DayRange) -> DataFrame:
    """Build one ``message`` per local day with usage, peak RPS and peak RPM sections.

    All three sections share a single per-second aggregation of the log.
    """
    counts = materialize(count_local_day_buckets(log, days, SECOND))
    usage = aggregate_usage_by_label(counts).withColumnRenamed("label", "title")
    peaks = compute_rps_and_rpm_peaks(
        build_local_day_series(counts), get_report_days(log, days)
    )
    items = usage.select(
        "day", "title", _format_list_item("requests").alias("usage")
    ).unionByName(
        peaks.select(
            "day",
            "title",
            _format_list_item("rps").alias("rps"),
            _format_list_item("rpm").alias("rpm"),
        ),
        allowMissingColumns=True,
    )
    message_parts = []
    for heading, column in (
        (USAGE_HEADING, "usage"),
        (RPS_HEADING, "rps"),
        (RPM_HEADING, "rpm"),
    ):
        message_parts += [
            F.lit(f"\n{heading}"),
            _join_lines(column, "title ASC NULLS LAST"),
        ]
    return items.groupBy("day").agg(F.concat_ws("\n", *message_parts).alias("message"))


def column_digest(log: DataFrame, days: DayRange) -> DataFrame:
    """Format each UTC day's peaks as four line-aligned text columns."""
    peaks = compute_rps_and_rpm_peaks(
        build_utc_day_series(log, days, SECOND), get_report_days(log, days)
    )
    formatted = peaks.withColumns(
        {metric: format_count(F.col(metric)) for metric in ("rps", "rpm")}
    )
    return formatted.groupBy("day").agg(
        _join_lines("title", "title DESC").alias("rps_titles"),
        _join_lines("rps", "title DESC").alias("rps_values"),
        _join_lines("title", "title DESC").alias("rpm_titles"),
        _join_lines("rpm", "title DESC").alias("rpm_values"),
    )


def _format_list_item(count_col: str) -> Column:
    title = F.coalesce("title", F.lit("None"))
    return F.concat(F.lit(" - "), title, F.lit(": "), format_count(F.col(count_col)))


def _join_lines(column: str, order_by: str) -> Column:
    # Ordered listagg (WITHIN GROUP) is only available in SQL, not in the DataFrame API.
    return F.expr(f"listagg({column}, char(10)) WITHIN GROUP (ORDER BY {order_by})")


def digest_text(
    spark: SparkSession,
    data_dir: str,
    days: DayRange | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish the daily load message with usage and peaks. Defaults to today."""
    days = days or DayRange.single(local_today())
    return _publish_digest(
        spark,
        data_dir,
        days,
        resolve_job_dir(spark, out_dir, "digest_text"),
        text_digest,
    )


def digest_fields(
    spark: SparkSession,
    data_dir: str,
    days: DayRange | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish each UTC day's peaks as aligned text columns. Defaults to yesterday."""
    days = days or DayRange.single(local_today() - timedelta(days=1))
    return _publish_digest(
        spark,
        data_dir,
        days,
        resolve_job_dir(spark, out_dir, "digest_fields"),
        column_digest,
    )


def _publish_digest(
    spark: SparkSession,
    data_dir: str,
    days: DayRange,
    job_dir: str,
    build_digest: Callable[[DataFrame, DayRange], DataFrame],
) -> DataFrame:
    """Overwrite the report partitions for ``days`` in one write; log a failure notice on error."""
    with notice_on_failure(spark, join(job_dir, "failures"), f"Load digest for {days}"):
        digest = build_digest(read_log(spark, data_dir), days)
        return overwrite_day_partitions(digest, join(job_dir, "report"), "day", days)
