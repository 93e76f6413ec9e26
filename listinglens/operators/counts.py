"""Aggregate request counts by label and time bucket."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listinglens.functions.labels import request_family, service_title
from listinglens.functions.times import floor_time


def count_requests(rows: DataFrame, *keys: str | Column) -> DataFrame:
    """Return the row count for each combination of keys as ``requests``."""
    return rows.groupBy(*keys).agg(F.count("*").alias("requests"))


def sum_requests(
    counts: DataFrame, keys: Sequence[str | Column], counting: str | None = None
) -> DataFrame:
    """Roll up ``requests`` to coarser keys. Rows with a null ``counting`` column contribute 0."""
    requests = F.col("requests")
    if counting is not None:
        requests = F.when(F.col(counting).isNotNull(), requests).otherwise(0)
    return counts.groupBy(*keys).agg(F.sum(requests).alias("requests"))


def bucket_counts(log: DataFrame, seconds: int, *keys: str) -> DataFrame:
    """Count requests per clock-aligned UTC ``bucket``, servicetype and logtype.

    Rows without a timestamp go to the null bucket. The result has at most one row per bucket and
    type regardless of traffic volume, so labels and rollups are applied after this step.
    """
    bucket = floor_time(F.col("log_date"), seconds).alias("bucket")
    return count_requests(log, *keys, bucket, "servicetype", "logtype")


def level_totals(
    counts: DataFrame, *keys: str, family: Callable[[Column], Column] = request_family
) -> DataFrame:
    """Roll up :func:`bucket_counts` in one pass: overall, by service, and by service and family.

    Requests without a timestamp have a null bucket and contribute 0.
    """
    labelled = counts.withColumns(
        {
            "service": service_title(F.col("servicetype")),
            "family": family(F.col("logtype")),
            "requests": F.when(
                F.col("bucket").isNotNull(), F.col("requests")
            ).otherwise(0),
        }
    )
    total_keys = [*keys, "bucket"]
    service_keys = [*total_keys, "service"]
    family_keys = [*service_keys, "family"]
    level = (
        F.when(F.grouping("service") == 1, "total")
        .when(F.grouping("family") == 1, "service")
        .otherwise("family")
    )
    grouped = labelled.groupingSets(
        [total_keys, service_keys, family_keys], *family_keys
    )
    return grouped.agg(level.alias("level"), F.sum("requests").alias("requests"))
