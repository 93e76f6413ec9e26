"""Broadcast and salted join helpers for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from listinglens.sources.workspace import materialize_with_sums, get_shuffle_partitions

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
ROWS_PER_LANE = 200
# Salt buckets are hash-partitioned, so several per task are needed to balance the load.
SALTS_PER_TASK = 8

# Hash table overhead per row and per value, excluding variable-length data.
_ROW_BYTES = 32
_COLUMN_BYTES = 16


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize rows, measuring their size during the write, and broadcast them if they fit.

    Spark only estimates the size of a derived table, and would shuffle the large side before
    runtime statistics are available. Rows that do not fit get a new shuffle instead, which
    adaptive execution requires in order to split a skewed key on the other side.
    """
    materialized, size_bytes = materialize_with_sums(rows, estimate_row_bytes(rows))
    return (
        F.broadcast(materialized) if size_bytes <= MAX_BROADCAST_BYTES else materialized
    )


def prevent_broadcast(rows: DataFrame) -> DataFrame:
    """Prevent the next join from broadcasting these rows, regardless of Spark's size estimate.

    Spark estimates exploded rows at their pre-explode size, so it could collect an unbounded number
    of them in one process. A sort-merge join is used instead, unless the other side is broadcast
    by :func:`broadcast_if_small`.
    """
    return rows.hint("merge")


def semi_join(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the rows whose keys occur in ``lookup``, as a cheap pre-filter for expensive work."""
    return rows.join(
        broadcast_if_small(lookup.select(*keys).distinct()), list(keys), "left_semi"
    )


def salted_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on keys that may be skewed on *both* sides.

    Adaptive execution detects skew by input size, so it misses keys with small input but huge
    output. Here the ``left`` rows of a skewed key are salted, and its ``right`` rows are replicated
    to every salt bucket. ``left`` is read twice and should be cheap to read.
    """
    max_salts = SALTS_PER_TASK * get_shuffle_partitions(left.sparkSession)
    num_salts = F.least(F.ceil(F.count("*") / ROWS_PER_LANE), F.lit(max_salts)).alias(
        "lanes"
    )
    skewed_keys = broadcast_if_small(
        left.groupBy(*keys).agg(num_salts).filter(F.col("lanes") > 1)
    )
    salted, replicated = salt_both_sides(left, right, keys, skewed_keys)
    return salted.join(replicated, [*keys, "lane"]).drop("lane")


def salt_both_sides(
    left: DataFrame, right: DataFrame, keys: Sequence[str], crowded: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Salt ``left`` and replicate ``right`` across the salts, adding the salt column ``lane``.

    ``crowded`` holds the skewed keys and their number of salt buckets (``lanes``).
    """
    return assign_salt(left, keys, crowded), replicate_across_salts(
        right, keys, crowded
    )


def assign_salt(rows: DataFrame, keys: Sequence[str], crowded: DataFrame) -> DataFrame:
    salt = F.pmod(F.xxhash64(*rows.columns), F.coalesce("lanes", F.lit(1)))
    return rows.join(crowded, list(keys), "left").withColumn("lane", salt).drop("lanes")


def replicate_across_salts(
    rows: DataFrame, keys: Sequence[str], crowded: DataFrame
) -> DataFrame:
    salt = F.explode(F.sequence(F.lit(0), F.coalesce("lanes", F.lit(1)) - 1))
    return rows.join(crowded, list(keys), "left").withColumn("lane", salt).drop("lanes")


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate the broadcast size of each row in bytes."""
    column_sizes = (
        _estimate_value_bytes(rows[field.name], field.dataType) for field in rows.schema
    )
    return sum(column_sizes, F.lit(_ROW_BYTES))


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    overhead = F.lit(_COLUMN_BYTES).cast("long")
    match kind:
        case StringType() | BinaryType():
            return overhead + F.zeroifnull(F.octet_length(value))
        case StructType():
            return sum(
                (
                    _estimate_value_bytes(value[field.name], field.dataType)
                    for field in kind
                ),
                overhead,
            )
        case ArrayType(elementType=element_type):
            total = F.aggregate(
                value,
                overhead,
                lambda acc, item: acc + _estimate_value_bytes(item, element_type),
            )
            return F.coalesce(total, overhead)
        case MapType(keyType=key_type, valueType=value_type):
            key_bytes = _estimate_value_bytes(F.map_keys(value), ArrayType(key_type))
            return key_bytes + _estimate_value_bytes(
                F.map_values(value), ArrayType(value_type)
            )
    return overhead
