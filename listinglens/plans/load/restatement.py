"""Restate the published daily load reports to include late-arriving collector records.

The log is never copied or modified. Late records are stored in a separate table, and each affected
day is recomputed from the union of both. After the first run, only affected days are reprocessed.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from listinglens.functions.times import SECOND
from listinglens.operators.feed import (
    append_new_records,
    validate_and_quarantine,
    exclude_logged_records,
)
from listinglens.operators.filing import PARTITION_COLUMNS
from listinglens.operators.scans import get_day_range, get_report_days
from listinglens.periods import ALL_DAYS
from listinglens.plans.load.peaks import (
    compute_rps_and_rpm_peaks,
    count_local_day_buckets,
    build_local_day_series,
)
from listinglens.plans.load.usage import aggregate_usage_by_label
from listinglens.sources.filesystem import join
from listinglens.sources.journal import ProgressJournal
from listinglens.sources.schemas import LOG_SCHEMA
from listinglens.sources.stored import PartitionedTable, VersionedOutput
from listinglens.sources.tables import read_log, read_log_by_event_date, read_table
from listinglens.sources.workspace import resolve_job_dir, materialize

# Report name -> (dimension column, metric column). Every report also has a day column.
REPORT_COLUMNS = {
    "usage_daily": ("label", "requests"),
    "peak_rps": ("title", "peak"),
    "peak_rpm": ("title", "peak"),
}

_METRIC_KEYS = ("report", "day", "title")
_CHANGE_SCHEMA = "report STRING, day DATE, title STRING, change STRING, old_value BIGINT, new_value BIGINT"
_PUBLISHED_MARKER = "published request_log"


def compute_daily_metrics(log: DataFrame) -> DataFrame:
    """Compute all reports as ``report, day, title, value`` rows from one per-second aggregation."""
    counts = materialize(count_local_day_buckets(log, ALL_DAYS, SECOND))
    return materialize(
        compute_metrics_from_counts(counts, get_report_days(log, ALL_DAYS))
    )


def compute_metrics_from_counts(counts: DataFrame, report_days: DataFrame) -> DataFrame:
    """Compute the daily metrics from stored per-second :func:`count_local_day_buckets` output."""
    peaks = compute_rps_and_rpm_peaks(build_local_day_series(counts), report_days)
    peaks = peaks.withColumnsRenamed({"rps": "peak_rps", "rpm": "peak_rpm"})
    peaks = peaks.unpivot(["day", "title"], None, "report", "value").select(
        *_METRIC_KEYS, "value"
    )
    usage = aggregate_usage_by_label(counts).select(
        F.lit("usage_daily"), "day", "label", "requests"
    )
    return peaks.union(usage)


def find_changed_metrics(old_metrics: DataFrame, new_metrics: DataFrame) -> DataFrame:
    """Return the metrics that are new or changed from ``old_metrics``. Comparison is null-safe."""
    join_key = F.struct(*_METRIC_KEYS).alias("key")
    old_values = old_metrics.select(
        join_key, F.col("value").alias("old_value"), F.lit("changed").alias("change")
    )
    joined = new_metrics.select(join_key, F.col("value").alias("new_value")).join(
        old_values, "key", "left"
    )
    is_new_or_changed = F.col("change").isNull() | ~F.col("old_value").eqNullSafe(
        F.col("new_value")
    )
    change_type = F.coalesce("change", F.lit("new")).alias("change")
    return joined.filter(is_new_or_changed).select(
        "key.*", change_type, "old_value", "new_value"
    )


def get_report_tables(spark: SparkSession, job_dir: str) -> dict[str, PartitionedTable]:
    """Return the day-partitioned output table for each report in ``REPORT_COLUMNS``."""
    tables = {}
    for report, (dimension_col, metric_col) in REPORT_COLUMNS.items():
        schema = StructType.fromDDL(
            f"day DATE, {dimension_col} STRING, {metric_col} BIGINT"
        )
        tables[report] = PartitionedTable(
            spark, join(job_dir, report), schema, ["day"], [dimension_col]
        )
    return tables


def restate_reports(log: DataFrame, late_records: DataFrame, job_dir: str) -> DataFrame:
    """Republish the days that have new late records and return the changed metrics.

    Late records are append-only, so their row count versions both each day and the whole table.
    A version's changes are persisted before any report is overwritten, and days are journaled only
    afterwards, so a restarted run can finish the work without losing the old values.
    """
    spark = log.sparkSession
    tables = get_report_tables(spark, job_dir)
    journal = ProgressJournal(spark, join(job_dir, "journal"))
    late_counts = dict(
        late_records.groupBy(F.col("log_dt").cast("string")).count().collect()
    )
    day_by_step = {
        f"{day} with {row_count} late rows": day
        for day, row_count in late_counts.items()
    }
    pending_steps = sorted(day_by_step.keys() - journal.finished())
    changes = VersionedOutput(
        spark, join(job_dir, "changes", f"late_rows={sum(late_counts.values())}")
    )
    if pending_steps:
        days = [day_by_step[step] for step in pending_steps]
        is_affected_day = F.col("log_dt").isin(
            [F.lit(day).cast("date") for day in days]
        )
        metrics = compute_daily_metrics(
            log.unionByName(late_records).filter(is_affected_day)
        )
        if changes.latest_path() is None:
            changes.write(
                find_changed_metrics(_read_published_metrics(tables, days), metrics)
            )
        _publish_metrics(tables, metrics)
        journal.record(pending_steps)
    return changes.read(StructType.fromDDL(_CHANGE_SCHEMA))


def _read_published_metrics(
    tables: Mapping[str, PartitionedTable], days: list[str]
) -> DataFrame:
    reports = (
        table.read(only=days).select(F.lit(name), "*") for name, table in tables.items()
    )
    return reduce(DataFrame.union, reports).toDF(*_METRIC_KEYS, "value")


def _publish_metrics(
    tables: Mapping[str, PartitionedTable], metrics: DataFrame
) -> None:
    for report, table in tables.items():
        report_rows = metrics.filter(F.col("report") == report).drop("report")
        table.replace(report_rows.toDF(*table.schema.names))


def restate_late_days(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Restate the published usage and peak reports for late records and return the changes.

    The first run in an output directory publishes every day of the request log, which must not
    change afterwards. Each run ingests the feed, quarantines invalid lines and overwrites the days
    that received new rows. It returns the latest change set, so rerunning a feed is idempotent.
    """
    job_dir = resolve_job_dir(spark, out_dir, "restated_load")
    log = read_log(spark, data_dir)
    journal = ProgressJournal(spark, join(job_dir, "journal"))
    if _PUBLISHED_MARKER not in journal.finished():
        _publish_metrics(get_report_tables(spark, job_dir), compute_daily_metrics(log))
        journal.record([_PUBLISHED_MARKER])

    valid_records = validate_and_quarantine(
        read_table(spark, data_dir, "log_feed"), join(job_dir, "quarantine")
    )
    logged_records = read_log_by_event_date(
        spark, data_dir, get_day_range(valid_records, "log_dt")
    )
    late_table = PartitionedTable(
        spark, join(job_dir, "late_rows"), LOG_SCHEMA, PARTITION_COLUMNS
    )
    append_new_records(
        late_table, exclude_logged_records(valid_records, logged_records)
    )
    return restate_reports(log, late_table.read(), job_dir)
