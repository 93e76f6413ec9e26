"""Ingest the collector feed into the request log with deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglens.functions.documents import list_length
from listinglens.operators.feed import (
    append_new_lines,
    append_new_records,
    validate_and_quarantine,
    parse_lines,
    to_quarantine_records,
    filter_valid_lines,
)
from listinglens.operators.filing import PARTITION_COLUMNS
from listinglens.sources.filesystem import join
from listinglens.sources.journal import ProgressJournal
from listinglens.sources.schemas import LOG_SCHEMA
from listinglens.sources.stored import PartitionedTable
from listinglens.sources.tables import read_table, read_tables
from listinglens.sources.workspace import resolve_job_dir, materialize

_SEED_MARKER = "copied request_log"


class UnaccountedLinesError(RuntimeError):
    """Raised when feed lines are missing or stored more than once after ingestion."""


def ingest_feed(feed: DataFrame, output_dir: str) -> DataFrame:
    """Ingest a feed into the ``log`` and ``quarantine`` tables and return each line's outcome.

    When several lines contain the same record, the first is ingested and the rest are quarantined
    as duplicates. Both tables are append-only, so later feeds can use the same directory.
    """
    lines = materialize(parse_lines(feed))
    records = filter_valid_lines(lines).select(*LOG_SCHEMA.names, "line_id")
    log_table = PartitionedTable.like(
        records, join(output_dir, "log"), *PARTITION_COLUMNS
    )
    append_new_records(log_table, records)

    ingested = log_table.read_beside(records)
    rejected = lines.join(ingested.select("line_id"), "line_id", "left_anti")
    rejected = to_quarantine_records(rejected.fillna({"reason": "repeat"}))
    quarantine_table = PartitionedTable.like(
        rejected, join(output_dir, "quarantine"), "received_day"
    )
    append_new_lines(quarantine_table, rejected)

    outcomes = ingested.withColumn("status", F.lit("landed")).unionByName(
        quarantine_table.read().select("line_id", F.col("reason").alias("status")),
        allowMissingColumns=True,
    )
    validate_line_outcomes(feed, outcomes)
    feed_outcomes = outcomes.join(feed.select("line_id"), "line_id", "left_semi")
    return feed_outcomes.select("line_id", "status", *LOG_SCHEMA.names)


def validate_line_outcomes(feed: DataFrame, outcomes: DataFrame) -> None:
    """Raise :class:`UnaccountedLinesError` unless every line has exactly one outcome."""
    outcome_counts = feed.select("line_id").join(
        outcomes.groupBy("line_id").count(), "line_id", "left"
    )
    mismatches = outcome_counts.filter(~F.col("count").eqNullSafe(1))
    count, example = mismatches.agg(F.count("*"), F.min("line_id")).first()
    if count:
        raise UnaccountedLinesError(
            f"{count} lines are not stored exactly once, such as {example}"
        )


def merge(feed: DataFrame, initial_log: DataFrame, output_dir: str) -> DataFrame:
    """Merge a feed into the ``log`` table and return before and after row counts per day and hour.

    The first run seeds the day partitions from ``initial_log`` without a shuffle. After that,
    writes are append-only and touch only the partitions that receive new rows.
    """
    spark = feed.sparkSession
    log_table = PartitionedTable(spark, join(output_dir, "log"), LOG_SCHEMA, ["log_dt"])
    journal = ProgressJournal(spark, join(output_dir, "journal"))
    if _SEED_MARKER not in journal.finished():
        log_table.replace(initial_log, regroup=False)
        journal.record([_SEED_MARKER])
    counts_before = materialize(
        log_table.read()
        .groupBy(*PARTITION_COLUMNS)
        .agg(F.count("*").alias("rows_before"))
    )

    append_new_records(
        log_table,
        validate_and_quarantine(feed, join(output_dir, "quarantine")),
        misfiled=True,
    )

    merged = log_table.read().select(
        *PARTITION_COLUMNS, list_length(F.col("resultshops")).alias("elements")
    )
    rows_before = F.zeroifnull(F.sum("rows_before"))
    rows_after = F.count("elements")
    return (
        merged.unionByName(counts_before, allowMissingColumns=True)
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            rows_before.alias("rows_before"),
            (rows_after - rows_before).alias("inserted"),
            rows_after.alias("rows_after"),
            F.sum("elements").alias("elements_after"),
        )
    )


def land_log_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest collector lines into a log partitioned by local day and hour; quarantine rejects."""
    return ingest_feed(
        read_table(spark, data_dir, "log_feed"),
        resolve_job_dir(spark, out_dir, "landed_feed"),
    )


def merge_feed_into_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge new, late and replayed collector lines into a stored copy of the request log."""
    feed, log = read_tables(spark, data_dir, "log_feed", "request_log")
    return merge(feed, log, resolve_job_dir(spark, out_dir, "merged_log"))
