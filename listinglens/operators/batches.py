"""Batch request-shop pairs to avoid shuffling or sorting individual pairs.

All shops in a segment share the same request order, so requests are sorted once and packed into
batches, and shops are joined to whole batches. Each shop keeps only its own result list entries.
Batches are exploded into pairs once they are in their final order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listinglens.operators.verdicts import get_merge_keys

REQUESTS_PER_BATCH = 128


def batch_requests(
    requests: DataFrame, group_keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Pack each group's requests into batches numbered by ``order``, with the minimum ``place``."""
    window = Window.partitionBy(*group_keys).orderBy(*map(F.asc_nulls_last, order))
    numbered = requests.withColumn("number", F.row_number().over(window) - 1)
    batches = numbered.groupBy(
        *group_keys, F.floor(F.col("number") / REQUESTS_PER_BATCH).alias("batch")
    )
    member_columns = [
        name for name in get_merge_keys(requests) if name not in (*group_keys, "place")
    ]
    members = F.sort_array(F.collect_list(F.struct("number", *member_columns))).alias(
        "members"
    )
    place = F.min("place").alias("place")
    if "shop_ids" not in requests.columns:
        return batches.agg(place, members)
    # Sort descending so that a lookup finds a shop's last entry when a list has duplicates.
    entries = F.sort_array(
        F.flatten(F.collect_list(_list_entries(requests))), asc=False
    )
    return _with_shop_index(batches.agg(place, members, entries.alias("entries")))


def filter_entries_by_shop(batches: DataFrame) -> DataFrame:
    """Keep only the list entries of the shop that each batch has been joined to."""
    if "entries" not in batches.columns:
        return batches
    position = F.array_position("listed", F.col("shop_no")).cast("int")
    start = F.get("bounds", position - 1)
    end = F.get("bounds", position)
    filtered = batches.withColumn("entries", F.slice("entries", start, end - start))
    return filtered.withColumn("hits", F.col("entries.number")).drop("listed", "bounds")


def explode_batches(batches: DataFrame) -> DataFrame:
    """Explode the output of :func:`filter_entries_by_shop` into pairs, preserving order.

    Each pair's list has a single element: the shop's last entry, with its position in ``ranks``,
    or null if the shop was not listed.
    """
    pairs = batches.select("*", F.inline("members"))
    if "entries" in batches.columns:
        hit_position = F.array_position("hits", F.col("number")).cast("int")
        pairs = pairs.withColumn("entry", F.get("entries", hit_position - 1))
        array_columns = [
            name for name in pairs.schema["entry"].dataType.names if name != "number"
        ]
        pairs = pairs.withColumns(
            {name: F.array(F.col("entry")[name]) for name in array_columns}
        )
    return pairs.drop("batch", "members", "number", "entries", "hits", "entry")


def _with_shop_index(batches: DataFrame) -> DataFrame:
    """Add the distinct shops (``listed``) and their offsets in the sorted entries (``bounds``)."""

    def get_shop_at(index: Column) -> Column:
        return F.get("entries", index)["shop_ids"]

    def get_start_offset(entry: Column, index: Column) -> Column:
        return F.when(~entry["shop_ids"].eqNullSafe(get_shop_at(index - 1)), index + 1)

    with_offsets = batches.withColumn(
        "bounds", F.array_compact(F.transform("entries", get_start_offset))
    )
    listed = F.transform("bounds", lambda position: get_shop_at(position - 1))
    bounds = F.array_append("bounds", F.size("entries") + 1)
    return with_offsets.withColumns({"listed": listed, "bounds": bounds})


def _list_entries(requests: DataFrame) -> Column:
    """Build a struct per list position with the request ``number`` and each list column's value."""

    def build_entry(shop_no: Column, index: Column) -> Column:
        merged_rank = [F.get("ranks", index)] if "ranks" in requests.columns else []
        rank = F.coalesce(*merged_rank, index + 1).alias("ranks")
        detail = (
            [F.get("details", index).alias("details")]
            if "details" in requests.columns
            else []
        )
        return F.struct(shop_no.alias("shop_ids"), "number", rank, *detail)

    return F.transform("shop_ids", build_entry)
