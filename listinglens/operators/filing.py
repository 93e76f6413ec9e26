"""Deduplicate log rows and partition them for writing in a single shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listinglens.operators.joins import broadcast_if_small
from listinglens.sources.schemas import LOG_SCHEMA
from listinglens.sources.workspace import materialize

PARTITION_COLUMNS = ("log_dt", "log_hour")
ROWS_PER_LANE = 250_000


def deduplicate_by_hour(rows: DataFrame, least: Sequence[str] = ()) -> DataFrame:
    """Deduplicate log rows, keeping the minimum of each extra column listed in ``least``.

    Rows are partitioned by day, hour and a row-hash salt (``lane``), with the number of salt
    buckets scaled to the hour's size. Duplicates are colocated and each task holds whole buckets,
    so write the result without repartitioning. Sizing the buckets reads only the day, hour and
    timestamp of ``rows``, unless a single timestamp would overflow a bucket.

    Rows with more duplicates than fit in a bucket, e.g. from a collector stuck in a retry loop,
    are pre-aggregated map-side so that they are never shuffled to a single task.
    """
    rows = rows.select(*LOG_SCHEMA.names, *least)
    # Wrap the key in a struct so that null hours still match in joins.
    hour_key = F.struct(*PARTITION_COLUMNS)
    row_hash = F.xxhash64(*LOG_SCHEMA.names)
    skewed_hours = _find_skewed_keys(rows, hour_key)
    if skewed_hours.isEmpty():
        return _deduplicate(rows.repartition(*PARTITION_COLUMNS), least)

    timestamp_key = F.struct(*PARTITION_COLUMNS, "log_date")
    skewed_timestamps = _find_skewed_keys(rows, timestamp_key)
    if not skewed_timestamps.isEmpty():
        skewed_hashes = _find_skewed_keys(
            _join_skewed_keys(rows, timestamp_key, skewed_timestamps, "left_semi"),
            row_hash,
        )
        deduplicated = materialize(
            _deduplicate(
                _join_skewed_keys(rows, row_hash, skewed_hashes, "left_semi"), least
            )
        )
        rows = _join_skewed_keys(
            rows, row_hash, skewed_hashes, "left_anti"
        ).unionByName(deduplicated)
        skewed_hours = _find_skewed_keys(rows, hour_key)

    salt = F.when(F.col("lanes").isNotNull(), F.pmod(row_hash, "lanes"))
    salted = _join_skewed_keys(rows, hour_key, skewed_hours, "left").withColumn(
        "lane", salt
    )
    return _deduplicate(salted.repartition(*PARTITION_COLUMNS, "lane"), least, "lane")


def _find_skewed_keys(rows: DataFrame, key: Column) -> DataFrame:
    """Return each skewed ``key`` value (``crowd``) and its number of salt buckets (``lanes``)."""
    num_salts = F.ceil(F.count("*") / ROWS_PER_LANE).alias("lanes")
    return broadcast_if_small(
        rows.groupBy(key.alias("crowd")).agg(num_salts).filter(F.col("lanes") > 1)
    )


def _join_skewed_keys(
    rows: DataFrame, key: Column, skewed_keys: DataFrame, how: str
) -> DataFrame:
    return rows.join(skewed_keys, key == F.col("crowd"), how)


def _deduplicate(
    rows: DataFrame, least: Sequence[str], *partition_keys: str
) -> DataFrame:
    """Deduplicate rows, also grouping by ``partition_keys`` so Spark keeps their partitioning."""
    grouped = rows.groupBy(*LOG_SCHEMA.names, *partition_keys)
    deduplicated = grouped.agg(
        F.count("*"), *(F.min(name).alias(name) for name in least)
    )
    return deduplicated.select(*LOG_SCHEMA.names, *least)
