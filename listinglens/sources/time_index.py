"""A data-skipping index for pruning log files by event date.

Rows can arrive any number of days late, so partition pruning cannot locate a day's requests, and
Spark does not use Parquet statistics for ``TIMESTAMP_NTZ`` columns. This index stores the min and
max local event date of each file. It lives in the shared directory, scans only unindexed files, and
is rebuilt if lost.

Files are identified by path, size and modification time, so an overwritten file is treated as new.
Each update writes a new snapshot, and only the latest is read. A snapshot has one entry per
existing file, like the file listing Spark keeps for any scan.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Collection
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from listinglens.functions.json_text import json_literal
from listinglens.functions.times import to_local
from listinglens.periods import DayRange
from listinglens.sources import filesystem
from listinglens.sources.workspace import shared_dir

_INDEX_SCHEMA = "file LONG, path STRING, first_day DATE, last_day DATE"


def prune_files_by_event_date(
    df: DataFrame, table_id: str, utc_time: Column, days: DayRange
) -> DataFrame:
    """Return all rows from files whose ``utc_time`` range overlaps the local ``days``.

    ``df`` must be a plain file scan, and ``table_id`` is any stable identifier for its source.
    """
    metadata = df.metadataColumn("_metadata")
    file_id = F.xxhash64(
        metadata.file_path, metadata.file_size, metadata.file_modification_time
    )
    matching_file_ids = {
        entry.file
        for entry in _refresh_index_entries(
            df, table_id, file_id, to_local(utc_time).cast("date")
        )
        if entry.first_day and days.overlaps(DayRange(entry.first_day, entry.last_day))
    }
    return df.filter(_is_in_set(file_id, matching_file_ids))


def _refresh_index_entries(
    df: DataFrame, table_id: str, file_id: Column, day: Column
) -> list[Row]:
    """Index new files and return both stored and new entries, persisting only the current ones."""
    spark = df.sparkSession
    table_hash = hashlib.sha256(table_id.encode()).hexdigest()
    index_dir = filesystem.join(shared_dir(spark), "time-index-snapshots", table_hash)
    snapshots, stored_entries = filesystem.list_dir(spark, index_dir), []
    if snapshots:
        # A line partially written by a concurrent job is dropped, and its file is reindexed.
        latest_path = filesystem.join(index_dir, snapshots[-1])
        stored_entries = spark.read.json(
            latest_path, _INDEX_SCHEMA, mode="DROPMALFORMED"
        ).collect()

    unindexed_df = df.filter(
        ~_is_in_set(file_id, {entry.file for entry in stored_entries})
    )
    path = df.metadataColumn("_metadata").file_path
    date_bounds = F.min(day).alias("first_day"), F.max(day).alias("last_day")
    new_entries = (
        unindexed_df.groupBy(file_id.alias("file"), path.alias("path"))
        .agg(*date_bounds)
        .collect()
    )
    by_location = {
        urlsplit(entry.path): entry for entry in stored_entries + new_entries
    }
    input_locations = map(urlsplit, df.inputFiles())
    current_entries = [
        by_location[location] for location in input_locations if location in by_location
    ]
    if set(current_entries) != set(stored_entries):
        json_lines = "".join(
            f"{json.dumps(entry.asDict(), default=str)}\n" for entry in current_entries
        )
        version = int(snapshots[-1].partition("-")[0]) + 1 if snapshots else 1
        snapshot_path = filesystem.join(
            index_dir, f"{version:09d}-{uuid.uuid4().hex}.json"
        )
        filesystem.write_new(spark, snapshot_path, json_lines.encode())
    # Stale entries are harmless, and keeping them makes results independent of Spark's path format.
    return stored_entries + new_entries


def _is_in_set(key: Column, values: Collection[int]) -> Column:
    """Test membership with one literal hash table; ``isin`` would build an expression per value."""
    buckets = [[] for _ in range(len(values) // 8 + 1)]
    for value in values:
        buckets[value % len(buckets)].append(value)
    bucket_index = F.pmod(key, F.lit(len(buckets))).cast("int")
    return F.array_contains(
        json_literal(buckets, "ARRAY<ARRAY<LONG>>")[bucket_index], key
    )
