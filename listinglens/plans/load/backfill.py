"""A restartable backfill of the daily request-count report."""

from __future__ import annotations

import logging
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglens.operators.scans import filter_traffic
from listinglens.periods import ALL_DAYS, DayRange
from listinglens.sources.filesystem import join
from listinglens.sources.journal import ProgressJournal
from listinglens.sources.stored import ReportTable
from listinglens.sources.tables import read_log
from listinglens.sources.workspace import resolve_job_dir

logger = logging.getLogger(__name__)


def count_daily_requests(log: DataFrame) -> DataFrame:
    """Count production requests per day, service and logtype, with first and last timestamps."""
    grouped = filter_traffic(log).groupBy(
        F.col("log_dt").alias("day"), "servicetype", "logtype"
    )
    return grouped.agg(
        F.count("*").alias("requests"),
        F.min("log_date").alias("first_ts"),
        F.max("log_date").alias("last_ts"),
    )


def report_backfill(
    spark: SparkSession,
    data_dir: str,
    days: DayRange = ALL_DAYS,
    out_dir: str | None = None,
    redo: bool = False,
    days_per_step: int = 31,
) -> DataFrame:
    """Backfill the request-count report for pending days, or for all given days if ``redo`` is set.

    Days are published in batches of ``days_per_step`` and then checkpointed in a journal. An
    interrupted day is never marked as finished, so a restart overwrites its partial output.
    Returns the full report table.
    """
    job_dir = resolve_job_dir(spark, out_dir, "request_counts")
    log = read_log(spark, data_dir, days)
    table = ReportTable.like(count_daily_requests(log), join(job_dir, "report"), "day")
    journal = ProgressJournal(spark, join(job_dir, "journal"))

    logged_days = log.select(F.col("log_dt").alias("day")).distinct()
    skipped_days = set() if redo else journal.finished()
    pending_days = sorted(
        {row.day.isoformat() for row in logged_days.collect()} - skipped_days
    )
    for batch in batched(pending_days, days_per_step):
        if redo:
            journal.record(batch, finished=False)
        batch_days = [F.lit(day).cast("date") for day in batch]
        counts = count_daily_requests(log.filter(F.col("log_dt").isin(batch_days)))
        table.publish(counts, logged_days.filter(F.col("day").isin(batch_days)))
        journal.record(batch)
        logger.info("Published request counts from %s to %s", batch[0], batch[-1])
    return table.read()
