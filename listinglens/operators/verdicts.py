"""Determine whether a request showed a shop.

Each request stores its result list in the ``shop_ids`` array, and each request-shop pair looks up
its shop in that array. This avoids the cross product of requests, list elements and shops.

Requests have no ID, so those that differ only in their result list are merged. This can only happen
to *tied* requests, which share a neighborhood and timestamp. Merging needs no extra pass because it
reuses the shuffle that repartitions or sorts the requests.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listinglens.functions.documents import (
    max_element_per_shop,
    last_position,
    contains_only_shop,
)
from listinglens.operators.joins import assign_salt, broadcast_if_small
from listinglens.sources.workspace import materialize
from listinglens.vocabulary import NO_RANK, NOT_SHOWN, SHOWN

MAX_TIES_IN_ONE_TASK = 50_000

_LIST_COLUMNS = ("shop_ids", "ranks", "details")
# Flatten several lists, sort the entries by shop and value, and keep the last (max) entry per shop.
_MAX_BY_SHOP_SQL = """
    transform(
        array(sort_array(flatten(transform({lists}, list -> transform(
            if(size(list.shop_ids) > 0, list.shop_ids, array(NULL)),
            (shop, i) -> named_struct('shop', shop, 'value', {value})))))),
        entries -> filter(entries, (entry, i) ->
            i = size(entries) - 1 OR NOT entry.shop <=> get(entries, i + 1).shop)
    )[0]
"""


def with_details(requests: DataFrame) -> DataFrame:
    """Add ``details``: for each list position, the element that audits report for that shop."""
    return requests.withColumn("details", _details_column())


def deduplicate_and_flag_ties(requests: DataFrame) -> DataFrame:
    """Deduplicate and materialize requests for cheap reuse, and add a ``tied`` flag."""
    deduplicated = materialize(
        requests.distinct().withColumn("instant", _tie_key_hash())
    )
    tie_flags = deduplicated.groupBy("instant").agg((F.count("*") > 1).alias("tied"))
    flagged = deduplicated.join(
        broadcast_if_small(tie_flags.filter("tied")), "instant", "left"
    )
    return flagged.fillna({"tied": False}).drop("instant")


def get_merge_keys(requests: DataFrame) -> list[str]:
    """Return the columns that must match for requests to be merged."""
    return [name for name in requests.columns if name not in _LIST_COLUMNS]


def merge_tied_requests(requests: DataFrame) -> DataFrame:
    """Merge requests that differ only in their result lists into one row.

    Apply :func:`pre_merge_skewed_ties` first to limit skew. A merged row lists each shop once, plus
    a null for any unparseable element or empty list. The parallel arrays ``details`` and ``ranks``
    hold each shop's maximum detail and position. Unmerged rows keep their lists and have null
    ``ranks``. Merged rows can be merged again.
    """
    if "results" in requests.columns:
        # The result list is part of the output, so only drop exact duplicates.
        return requests.distinct()
    list_columns = [name for name in _LIST_COLUMNS if name in requests.columns]
    return requests.groupBy(*get_merge_keys(requests)).agg(
        *_build_list_aggregates(list_columns)
    )


def pre_merge_skewed_ties(requests: DataFrame, request_count: int) -> DataFrame:
    """Pre-aggregate tie groups that are too large for one task, using sqrt(n) salts for n rows.

    ``requests`` should be materialized.
    """
    if request_count <= MAX_TIES_IN_ONE_TASK:
        return requests
    keyed = requests.withColumn("instant", _tie_key_hash())
    tie_count = F.col("count")
    skewed_keys = (
        keyed.groupBy("instant").count().filter(tie_count > MAX_TIES_IN_ONE_TASK)
    )
    if skewed_keys.isEmpty():
        return requests
    skewed_keys = broadcast_if_small(
        skewed_keys.select("instant", F.ceil(F.sqrt(tie_count)).alias("lanes"))
    )
    pre_merged = merge_tied_requests(
        assign_salt(
            keyed.join(skewed_keys, "instant", "left_semi"), ["instant"], skewed_keys
        )
    )
    non_skewed = keyed.join(skewed_keys, "instant", "left_anti")
    return non_skewed.unionByName(materialize(pre_merged), True).drop("instant", "lane")


def verdicts(pairs: DataFrame) -> DataFrame:
    """Replace each pair's list columns with ``shown`` and the last ``rank`` of its ``shop_no``.

    If :func:`with_details` was applied to the requests, also add the matching element as ``detail``.
    """
    pairs = pairs.withColumn("rank", last_position(F.col("shop_ids"), F.col("shop_no")))
    position = F.col("rank")

    def get_at_shop_position(array_col: str) -> Column:
        return F.get(array_col, position.cast("int") - 1)

    merged_rank = [get_at_shop_position("ranks")] if "ranks" in pairs.columns else []
    output_columns = {
        "shown": F.when(position.isNotNull(), SHOWN).otherwise(NOT_SHOWN),
        "rank": F.coalesce(*merged_rank, position, F.lit(NO_RANK)),
    }
    if "details" in pairs.columns:
        output_columns["detail"] = get_at_shop_position("details")
    return pairs.withColumns(output_columns).drop(*_LIST_COLUMNS)


def absences(pairs: DataFrame) -> DataFrame:
    """Return the true misses: pairs whose result list does not contain the shop."""
    return verdicts(pairs).filter(F.col("shown") == NOT_SHOWN).drop("shown", "rank")


def pairs_listing_others(pairs: DataFrame) -> DataFrame:
    """Return all pairs except those whose list contains only the shop, marked as not shown.

    This is the rule used by the legacy not-shown reports. It produces false positives: a list with
    the shop *and* another shop counts as a miss. Use :func:`absences` for true misses.
    """
    reported_misses = pairs.filter(
        ~contains_only_shop(F.col("shop_ids"), F.col("shop_no"))
    )
    return reported_misses.withColumn("shown", F.lit(NOT_SHOWN)).drop(*_LIST_COLUMNS)


def _tie_key_hash() -> Column:
    return F.xxhash64("local_ts", "neighborhood_cd")


@cache
def _details_column() -> Column:
    return max_element_per_shop(F.col("shop_ids"), F.col("resultshops"))


def _build_list_aggregates(columns: list[str]) -> list[Column]:
    """Build aggregates that merge the list columns. A group with one distinct list keeps it as is."""
    lists_sql = f"collect_set(struct({', '.join(columns)}))"
    rank_sql = "coalesce(get(list.ranks, i), i + 1)" if "ranks" in columns else "i + 1"
    max_ranks_sql = _MAX_BY_SHOP_SQL.format(lists=lists_sql, value=rank_sql)
    merged_exprs = {
        "shop_ids": f"{max_ranks_sql}.shop",
        "ranks": f"{max_ranks_sql}.value",
    }
    if "details" in columns:
        max_details_sql = _MAX_BY_SHOP_SQL.format(
            lists=lists_sql, value="get(list.details, i)"
        )
        merged_exprs["details"] = f"{max_details_sql}.value"
    single_list_exprs = {name: f"{lists_sql}[0].{name}" for name in columns}
    return [
        F.expr(
            f"if(size({lists_sql}) > 1, {merged_expr}, {single_list_exprs.get(name, 'NULL')}) AS {name}"
        )
        for name, merged_expr in merged_exprs.items()
    ]
