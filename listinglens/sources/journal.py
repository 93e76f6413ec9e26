"""Persistent logs of job progress and failures."""

from __future__ import annotations

import logging
import traceback
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from listinglens.sources import filesystem

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ProgressJournal:
    """Append-only log of a job's finished steps, such as days, so a restart can skip them."""

    spark: SparkSession
    path: str

    def finished(self) -> set[str]:
        if not filesystem.exists(self.spark, self.path):
            return set()
        reader = self.spark.read.schema(
            "step STRING, finished BOOLEAN, noted_at TIMESTAMP"
        )
        latest_status_df = (
            reader.parquet(self.path)
            .groupBy("step")
            .agg(F.max_by("finished", "noted_at"))
        )
        return {step for step, finished in latest_status_df.collect() if finished}

    def record(self, steps: Sequence[str], finished: bool = True) -> None:
        """Mark steps as finished once their output is committed, or unfinished before a rerun."""
        entries_df = self.spark.range(1, numPartitions=1).select(
            F.explode(F.lit(list(steps))).alias("step"),
            F.lit(finished).alias("finished"),
            F.current_timestamp().alias("noted_at"),
        )
        entries_df.write.mode("append").parquet(self.path)


@contextmanager
def notice_on_failure(spark: SparkSession, path: str, subject: str) -> Iterator[None]:
    """Append a failure record to the table at ``path`` if the block raises, then re-raise."""
    try:
        yield
    except Exception as error:
        try:
            failure_df = spark.range(1, numPartitions=1).select(
                F.current_timestamp().alias("failed_at"),
                F.lit(subject).alias("subject"),
                F.lit(f"{type(error).__name__}: {error}").alias("error"),
                F.lit("".join(traceback.format_exception(error))).alias("traceback"),
            )
            failure_df.write.mode("append").parquet(path)
        except Exception:
            logger.exception("Could not record the failure of %s", subject)
        raise
