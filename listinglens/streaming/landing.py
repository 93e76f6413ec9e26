"""Streaming ingestion of the log collector's feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglens.operators.feed import (
    append_new_records,
    parse_lines,
    to_quarantine_records,
    filter_valid_lines,
)
from listinglens.operators.filing import PARTITION_COLUMNS
from listinglens.sources.filesystem import join
from listinglens.sources.schemas import LOG_SCHEMA
from listinglens.sources.stored import PartitionedTable
from listinglens.sources.workspace import resolve_job_dir, materialize
from listinglens.streaming.runner import TriggerConfig


def stream_land_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Stream collector lines into a deduplicated log partitioned by local day and hour.

    A record always maps to the same hourly partition, so each batch is deduplicated against only
    the partitions it affects. This handles both arbitrarily late duplicates and replayed batches.
    """
    job_dir = resolve_job_dir(spark, out_dir, "live_feed")
    log_table = PartitionedTable(
        spark, join(job_dir, "log"), LOG_SCHEMA, PARTITION_COLUMNS
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines_df = materialize(batch_df)
        rejected_df = to_quarantine_records(lines_df).withColumn(
            "batch_id", F.lit(batch_id).cast("long")
        )
        quarantine_path = join(job_dir, "quarantine")
        PartitionedTable.like(
            rejected_df, quarantine_path, "received_day", "batch_id"
        ).replace(rejected_df)
        append_new_records(log_table, filter_valid_lines(lines_df))

    pace.run(
        parse_lines(pace.read(spark, data_dir, "log_feed")), job_dir, process_batch
    )
    return log_table.read()
