"""Partitioned and versioned Parquet output tables."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from listinglens.functions.json_text import json_literal
from listinglens.periods import ALL_DAYS, DayRange
from listinglens.session import keeping_files_open
from listinglens.sources import filesystem
from listinglens.sources.workspace import materialize

# Each write task buffers one row group per open file.
MAX_OPEN_FILES = 40
ROW_GROUP_BYTES = 16 * 1024 * 1024


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(0).select(*null_columns).filter(F.lit(False))


def create_small_df(
    spark: SparkSession, records: list[dict], schema_ddl: str
) -> DataFrame:
    """Create a single-partition DataFrame from ``records`` without starting Python workers."""
    single_row_df = spark.range(1, numPartitions=1)
    return single_row_df.select(
        F.inline(json_literal(records, f"ARRAY<STRUCT<{schema_ddl}>>"))
    )


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table with one directory per partition, such as a day."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str]
    sort_by: Sequence[str] = ()

    @classmethod
    def like(
        cls, rows: DataFrame, path: str, *partition_by: str, sort_by: Sequence[str] = ()
    ) -> Self:
        """Define a table at ``path`` with the same schema as ``rows``."""
        return cls(rows.sparkSession, path, rows.schema, partition_by, sort_by)

    def exists(self) -> bool:
        return filesystem.exists(self.spark, self.path)

    def read(self, only: Collection[str] | None = None) -> DataFrame:
        """Read the table, or return an empty DataFrame if it has not been written yet.

        ``only`` selects values of the first partition column, as strings. File listing is skipped
        for all other partitions, which matters for streams that read the table in every batch.
        """
        if only is None:
            paths = [self.path] if self.exists() else []
        else:
            requested_dirs = {f"{self.partition_by[0]}={value}" for value in only}
            existing_dirs = requested_dirs.intersection(
                filesystem.list_dir(self.spark, self.path)
            )
            paths = [filesystem.join(self.path, name) for name in sorted(existing_dirs)]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*self.schema.names)

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct top-level partition values in ``rows``, for :meth:`read`."""
        values_df = rows.select(F.col(self.partition_by[0]).cast("string")).distinct()
        return [value for (value,) in values_df.collect()]

    def read_beside(self, rows: DataFrame) -> DataFrame:
        """Read only the partitions present in ``rows``, matching on all partition columns."""
        top_level_key = F.col(self.partition_by[0]).cast("string")
        partition_key = F.concat_ws(
            "/", *(F.col(name).cast("string") for name in self.partition_by)
        )
        partitions = dict(
            rows.select(partition_key, top_level_key).distinct().collect()
        )
        return self.read(only=partitions.values()).filter(
            partition_key.isin(list(partitions))
        )

    def append(self, rows: DataFrame, regroup: bool = True) -> None:
        self._write(rows, regroup, "append")

    def replace(self, rows: DataFrame, regroup: bool = True) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite).

        ``regroup`` rebalances the data so that a small partition gets one file and a large one is
        split across tasks. This shuffle can be skipped for rows that come unshuffled from a table
        with the same partitioning.
        """
        self._write(rows, regroup, "overwrite", partitionOverwriteMode="dynamic")

    def _write(self, rows: DataFrame, regroup: bool, mode: str, **options: str) -> None:
        """Write ``rows``, using concurrent file writers when no sort order is required.

        By default, Spark first sorts each task's rows by partition, uncompressed at many times
        their stored size. With concurrent writers, it sorts only the rows that remain once a task
        has ``MAX_OPEN_FILES`` files open.
        """
        rows = rows.select(*self.schema.names)
        if regroup:
            rows = rows.hint("rebalance", *self.partition_by)
        if self.sort_by:
            rows = rows.sortWithinPartitions(*self.partition_by, *self.sort_by)
        writer = (
            rows.write.partitionBy(*self.partition_by).mode(mode).options(**options)
        )
        if self.sort_by:
            writer.parquet(self.path)
            return
        with keeping_files_open(rows.sparkSession, MAX_OPEN_FILES):
            writer.option("parquet.block.size", ROW_GROUP_BYTES).parquet(self.path)


class ReportTable(PartitionedTable):
    """A partitioned table in which a rerun may leave a partition empty.

    Spark overwrites only the partitions it writes to, so an emptied partition gets a tombstone row
    with nulls in all non-partition columns. :meth:`read` filters these rows out.
    """

    def read(self, only: Collection[str] | None = None) -> DataFrame:
        data_columns = [
            name for name in self.schema.names if name not in self.partition_by
        ]
        return super().read(only).dropna(how="all", subset=data_columns)

    def publish(self, rows: DataFrame, partitions_df: DataFrame) -> None:
        """Overwrite the partitions in ``rows`` and clear any others in ``partitions_df``.

        The rows of ``partitions_df`` must be distinct.
        """
        if self.exists():
            rows = materialize(rows)
            populated_df = rows.select(*self.partition_by).distinct()
            tombstones_df = partitions_df.join(
                populated_df, list(self.partition_by), "left_anti"
            )
            rows = rows.unionByName(tombstones_df, allowMissingColumns=True)
        self.replace(rows)

    def replace_keys(
        self, rows: DataFrame, key_partitions_df: DataFrame, key: str
    ) -> None:
        """Replace all records for the given keys with ``rows``, preserving other keys.

        ``key_partitions_df`` has one row per key to replace, with its target partition. Only the
        previous and target partitions of those keys are rewritten.
        """
        if not self.exists():
            self.replace(rows)
            return
        partition_cols = list(self.partition_by)
        keys_df = key_partitions_df.select(key)
        previous_df = (
            self.read()
            .select(key, *partition_cols)
            .distinct()
            .join(keys_df, key, "left_semi")
        )
        affected_df = materialize(
            previous_df.select(partition_cols)
            .union(key_partitions_df.select(partition_cols))
            .distinct()
        )
        unchanged_df = self.read(only=self.partitions_of(affected_df)).join(
            keys_df, key, "left_anti"
        )
        self.publish(rows.unionByName(unchanged_df), affected_df)


def overwrite_day_partitions(
    rows: DataFrame,
    path: str,
    day_col: str = "log_dt",
    days: DayRange = ALL_DAYS,
    regroup: bool = True,
) -> DataFrame:
    """Overwrite the day partitions present in ``rows``, then read ``days`` back from ``path``."""
    table = PartitionedTable.like(rows, path, day_col)
    table.replace(rows, regroup)
    return table.read().filter(days.contains(F.col(day_col)))


def publish_day_partitions(
    rows: DataFrame, path: str, target_days_df: DataFrame
) -> DataFrame:
    """Replace a report's data for ``target_days_df`` with ``rows`` and return the full table."""
    table = ReportTable.like(rows, path, "log_dt")
    table.publish(rows, target_days_df.toDF("log_dt"))
    return table.read()


@dataclass(frozen=True)
class VersionedOutput:
    """Versioned directories for output that is rewritten in full: a table, model or export.

    Each run writes a new directory, so it can read the previous version while writing, and a
    failed run cannot corrupt existing data.
    """

    spark: SparkSession
    path: str

    def next_path(self) -> str:
        return self._folder(max(self._numbers(), default=0) + 1)

    def latest_path(self) -> str | None:
        """Return the path of the latest version with a ``_SUCCESS`` marker, if any."""
        for version in sorted(self._numbers(), reverse=True):
            if filesystem.exists(
                self.spark, filesystem.join(self._folder(version), "_SUCCESS")
            ):
                return self._folder(version)
        return None

    def read(self, schema: StructType) -> DataFrame:
        """Read the latest committed version, or return an empty DataFrame if there is none."""
        path = self.latest_path()
        return (
            self.spark.read.schema(schema).parquet(path)
            if path
            else create_empty_df(self.spark, schema)
        )

    def write(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as the next version and read it back."""
        path = self.next_path()
        rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        ).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def _numbers(self) -> list[int]:
        names = filesystem.list_dir(self.spark, self.path)
        return [
            int(name[1:]) for name in names if name[:1] == "v" and name[1:].isdigit()
        ]

    def _folder(self, version: int) -> str:
        return filesystem.join(self.path, f"v{version:06d}")
