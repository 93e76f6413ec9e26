"""Log retention: archive expired days and serve their load reports from a summary table.

Each archival run is a numbered batch. It writes manifests of the expired live files, copies their
rows to the archive, verifies the copy and summarizes it, then commits by writing an empty marker
file. Readers ignore uncommitted batches, so a failure at any point cannot lose or duplicate rows.

Files in a committed batch are *released*: they are no longer part of the live log. As elsewhere in
this library, deletion is left to the owner; :meth:`LogRetentionManager.released_files` lists them.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglens.functions.times import SECOND
from listinglens.operators.counts import bucket_counts
from listinglens.operators.scans import filter_by_partition_hours, filter_traffic
from listinglens.periods import local_today
from listinglens.plans.load.restatement import compute_metrics_from_counts
from listinglens.sources import filesystem
from listinglens.sources.filesystem import join
from listinglens.sources.schemas import LOG_SCHEMA
from listinglens.sources.stored import PartitionedTable, create_empty_df
from listinglens.sources.tables import read_log
from listinglens.sources.workspace import resolve_job_dir, materialize

# Matches the longest lookback window of any trend report.
RETENTION_DAYS = 14

_DAY_PARTITION_PREFIX = "log_dt="
_COMMITTED = "_COMMITTED"


class ArchiveMismatchError(RuntimeError):
    """Raised when a day's archived copy differs from the live log. The batch is not committed."""


def summarize_load(log: DataFrame) -> DataFrame:
    """Count requests per second and request type, keeping only what the load reports need."""
    return bucket_counts(log, SECOND, "log_dt", "log_hour", "env")


@dataclass(frozen=True)
class LogRetentionManager:
    """Manage the day-partitioned live log, archive and summary under ``path``. Single writer."""

    spark: SparkSession
    path: str

    def start_from(self, log: DataFrame) -> None:
        """Initialize the live log from ``log``, unless it is already initialized."""
        marker = join(self.path, "_STARTED")
        if not filesystem.exists(self.spark, marker):
            self._live_table.replace(log)
            filesystem.write_new(self.spark, marker, b"")

    def append(self, rows: DataFrame) -> None:
        """Append rows to the live log. Late rows for an archived day go into the next batch."""
        self._live_table.append(rows)

    def retire(self, as_of: date, keep_days: int = RETENTION_DAYS) -> list[date]:
        """Archive the days more than ``keep_days`` before ``as_of`` and return their dates."""
        if keep_days < 0:
            raise ValueError(f"keep_days is {keep_days}, but cannot be negative")
        live_files = self._files(released=False)
        cutoff_date = as_of - timedelta(days=keep_days)
        expired_files = {
            day: files for day, files in live_files.items() if day < cutoff_date
        }
        if not expired_files:
            return []
        batch_id = str(
            max(map(int, filesystem.list_dir(self.spark, self._batches)), default=0) + 1
        )
        for day, files in expired_files.items():
            manifest_path = join(
                self._batches, batch_id, f"{_DAY_PARTITION_PREFIX}{day}"
            )
            filesystem.write_new(self.spark, manifest_path, "\n".join(files).encode())

        expired_rows = self._read_live(expired_files)
        batch_col = F.lit(int(batch_id))
        self._archive_table.append(
            expired_rows.withColumn("batch", batch_col), regroup=False
        )
        archived_rows = self._archive_table.read(only=[batch_id]).drop("batch")
        _check_equal_days(expired_rows, archived_rows)
        self._summary_table.append(
            summarize_load(archived_rows).withColumn("batch", batch_col)
        )
        filesystem.write_new(self.spark, join(self._batches, batch_id, _COMMITTED), b"")
        return sorted(expired_files)

    def live(self) -> DataFrame:
        return self._read_live(self._files(released=False))

    def archive(self) -> DataFrame:
        return self._archive_table.read(only=self._committed()).drop("batch")

    def summary(self) -> DataFrame:
        """Read the archive's :func:`summarize_load` output. Counts are additive across batches."""
        return self._summary_table.read(only=self._committed()).drop("batch")

    def released_files(self) -> list[str]:
        """List the files in the live log directory that are archived and safe to delete."""
        files_per_day = self._files(released=True).values()
        return [
            join(self._live_table.path, file)
            for files in files_per_day
            for file in files
        ]

    def load_reports(self) -> DataFrame:
        """Return all usage and peaks as ``report, day, title, figure``, with no archive scan."""
        counts = materialize(self.summary().unionByName(summarize_load(self.live())))
        counts = counts.withColumnRenamed("log_dt", "day")
        metrics = compute_metrics_from_counts(
            filter_by_partition_hours(filter_traffic(counts)),
            counts.select("day").distinct(),
        )
        return metrics.withColumnRenamed("value", "figure")

    def stored_rows(self) -> DataFrame:
        """Count ``live`` and ``archive`` rows per day, in the :meth:`load_reports` schema."""
        live, archive = (
            df.select(F.col("log_dt").alias("day"), F.lit(storage_tier).alias("title"))
            for storage_tier, df in (("live", self.live()), ("archive", self.archive()))
        )
        grouped = live.union(archive).groupBy(
            F.lit("stored_rows").alias("report"), "day", "title"
        )
        return grouped.agg(F.count("*").alias("figure"))

    @property
    def _batches(self) -> str:
        return join(self.path, "batches")

    @property
    def _live_table(self) -> PartitionedTable:
        return PartitionedTable(
            self.spark, join(self.path, "live"), LOG_SCHEMA, ["log_dt"]
        )

    @property
    def _archive_table(self) -> PartitionedTable:
        return self._by_batch("archive", create_empty_df(self.spark, LOG_SCHEMA))

    @property
    def _summary_table(self) -> PartitionedTable:
        return self._by_batch(
            "summary", summarize_load(create_empty_df(self.spark, LOG_SCHEMA))
        )

    def _by_batch(self, name: str, template: DataFrame) -> PartitionedTable:
        with_batch = template.withColumn("batch", F.lit(0))
        return PartitionedTable.like(
            with_batch, join(self.path, name), "batch", "log_dt"
        )

    def _committed(self) -> list[str]:
        return filesystem.list_subdirs_containing(self.spark, self._batches, _COMMITTED)

    def _files(self, released: bool) -> dict[date, list[str]]:
        """List the released or unreleased data files in the live log directory, grouped by day."""
        root = self._live_table.path
        partitions = {
            n
            for n in filesystem.list_dir(self.spark, root)
            if n.startswith(_DAY_PARTITION_PREFIX)
        }
        archived_files = set()
        for batch_dir in (
            join(self._batches, batch_id) for batch_id in self._committed()
        ):
            for partition in partitions.intersection(
                filesystem.list_dir(self.spark, batch_dir)
            ):
                archived_files.update(
                    filesystem.read_text(
                        self.spark, join(batch_dir, partition)
                    ).splitlines()
                )

        files_by_day = defaultdict(list)
        for partition in sorted(partitions):
            day = date.fromisoformat(partition.removeprefix(_DAY_PARTITION_PREFIX))
            for name in filesystem.list_dir(self.spark, join(root, partition)):
                if (
                    name[0] not in "_."
                    and (join(partition, name) in archived_files) == released
                ):
                    files_by_day[day].append(join(partition, name))
        return files_by_day

    def _read_live(self, files_by_day: dict[date, list[str]]) -> DataFrame:
        if not files_by_day:
            return create_empty_df(self.spark, LOG_SCHEMA)
        root = self._live_table.path
        paths = [join(root, file) for files in files_by_day.values() for file in files]
        reader = self.spark.read.schema(LOG_SCHEMA).option("basePath", root)
        return reader.parquet(*paths).select(LOG_SCHEMA.names)


def _check_equal_days(live: DataFrame, archived: DataFrame) -> None:
    """Raise if any day's row count or order-independent checksum differs between the inputs."""
    checksum = F.sum(F.xxhash64(*LOG_SCHEMA.names).cast("decimal(20)"))
    live_stats, archived_stats = (
        set(df.groupBy("log_dt").agg(F.count("*"), checksum).collect())
        for df in (live, archived)
    )
    if mismatched_days := sorted(
        {str(row.log_dt) for row in live_stats ^ archived_stats}
    ):
        raise ArchiveMismatchError(
            f"The archive differs from the log on {', '.join(mismatched_days)}"
        )


def retire_log_days(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    keep_days: int = RETENTION_DAYS,
    out_dir: str | None = None,
) -> DataFrame:
    """Archive the days past the retention period and return all load reports and row counts.

    Only the first run in an ``out_dir`` initializes the live log from ``request_log``.
    """
    manager = LogRetentionManager(
        spark, resolve_job_dir(spark, out_dir, "retiring_log")
    )
    manager.start_from(read_log(spark, data_dir))
    manager.retire(as_of or local_today(), keep_days)
    return manager.load_reports().unionByName(manager.stored_rows())
