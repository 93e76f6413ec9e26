"""Join requests to shops for audits in a single pass, with balanced and sorted output.

Spark sizes tasks by their input, but a few kilobytes of requests can produce millions of pairs. A
global sort would also run the join twice, first to sample it. The pairs are therefore counted up
front, while the requests are materialized. The counts give the number of tasks and each pair's
approximate position in the sorted output, which determines its partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from math import ceil

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from listinglens.functions.times import MINUTE, bucket_number, micros
from listinglens.operators import joins
from listinglens.operators.batches import (
    batch_requests,
    explode_batches,
    filter_entries_by_shop,
)
from listinglens.operators.ordering import RunningAggregate, with_running
from listinglens.operators.verdicts import (
    merge_tied_requests,
    get_merge_keys,
    pre_merge_skewed_ties,
)
from listinglens.sources.workspace import materialize_with_sums, get_shuffle_partitions

# Within these bounds, the task count equals the session's shuffle partition count.
MIN_PAIRS_PER_TASK = 50_000
MAX_PAIRS_PER_TASK = 2_000_000
# Shuffle pairs in batches when there are at least this many requests per segment and region on average.
MIN_REQUESTS_TO_BATCH = 8

_MINUTES_PER_BLOCK = 1_440

PairTransform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class CandidateShops:
    """Materialized shops, with their count per join key (``shared``) in ``pairs_by_key``."""

    shops: DataFrame
    shared: list[str]
    pairs_by_key: DataFrame
    fits_broadcast: bool

    @classmethod
    def of(cls, shops: DataFrame, join_keys: Sequence[str]) -> CandidateShops:
        shops, size_bytes = materialize_with_sums(
            shops, joins.estimate_row_bytes(shops)
        )
        fits_broadcast = size_bytes <= joins.MAX_BROADCAST_BYTES
        counts = _count_pairs_by_key(
            shops.coalesce(1) if fits_broadcast else shops, join_keys
        )
        counts = (
            F.broadcast(counts) if fits_broadcast else joins.broadcast_if_small(counts)
        )
        return cls(shops, list(join_keys), counts, fits_broadcast)

    def paired_with(
        self, requests: DataFrame, is_stored: bool = False
    ) -> RequestShopJoin:
        """Count the pairs and, unless ``is_stored``, materialize the requests that match a shop."""
        requests = requests.join(self.pairs_by_key, self.shared)
        if is_stored:
            counts = requests.agg(F.count("*"), F.zeroifnull(F.sum("pairs"))).first()
        else:
            requests, *counts = materialize_with_sums(requests, F.lit(1), "pairs")
        return RequestShopJoin(
            requests, self.shops, self.shared, *counts, self.fits_broadcast
        )


@dataclass(frozen=True)
class RequestShopJoin:
    """An equi-join of requests and shops on the ``shared`` columns.

    Both sides are materialized, and each request has a ``local_ts`` and its match count, ``pairs``.
    With ``merges_ties``, the counts predate the merge, so they only guide partitioning.
    """

    requests: DataFrame
    shops: DataFrame
    shared: list[str]
    request_count: int
    pair_count: int
    shops_fit_broadcast: bool
    merges_ties: bool = False

    @classmethod
    def of(
        cls,
        requests: DataFrame,
        shops: DataFrame,
        join_keys: Sequence[str],
        is_stored: bool = False,
    ) -> RequestShopJoin:
        """Materialize and measure both sides. ``is_stored`` skips materializing the requests."""
        return CandidateShops.of(shops, join_keys).paired_with(requests, is_stored)

    def merging_ties(self) -> RequestShopJoin:
        """Return a copy that applies :func:`merge_tied_requests` before joining the shops."""
        requests = pre_merge_skewed_ties(self.requests, self.request_count)
        return replace(self, requests=requests, merges_ties=True)

    @property
    def tasks(self) -> int:
        max_useful_tasks = ceil(self.pair_count / MIN_PAIRS_PER_TASK)
        default_tasks = min(
            get_shuffle_partitions(self.requests.sparkSession), max_useful_tasks
        )
        return max(ceil(self.pair_count / MAX_PAIRS_PER_TASK), default_tasks, 1)

    def pairs(self) -> DataFrame:
        """Return all request-shop pairs, unsorted."""
        if not self.shops_fit_broadcast:
            return self._with_shops_by_lane(self._merged(self.requests))
        requests = self.requests.drop("pairs")
        if self.tasks == 1:
            requests = requests.coalesce(1)
        elif self.merges_ties or requests.rdd.getNumPartitions() < self.tasks:
            requests = requests.repartition(self.tasks, *get_merge_keys(requests))
        return self._with_broadcast_shops(requests)

    def in_time_order(self, rule: PairTransform, *keys: str) -> DataFrame:
        """Apply ``rule`` to the pairs and sort by ``local_ts``, then by ``keys``.

        If the shops can be broadcast, the requests are shuffled once and the pairs not at all.
        """
        sort_keys = ("local_ts", *keys)
        if self.tasks == 1:
            return _sort_within_partitions(rule(self.pairs()).coalesce(1), sort_keys)
        requests = self.requests.withColumn(
            "minute", bucket_number(F.col("local_ts"), MINUTE)
        )
        block = F.floor(F.col("minute") / _MINUTES_PER_BLOCK)
        minute_stats = _with_start_offset(
            _aggregate_cell_stats(requests, ["minute"], "pairs"), F.col("minute"), block
        )
        positioned = _with_estimated_position(
            requests, joins.broadcast_if_small(minute_stats), ["minute"]
        )
        if self.shops_fit_broadcast:
            result = rule(self._with_broadcast_shops(self._by_place(positioned)))
        else:
            result = self._by_place(rule(replace(self, requests=positioned).pairs()))
        return _sort_within_partitions(result, sort_keys)

    def in_shop_order(
        self,
        rule: PairTransform,
        shop_keys: Sequence[str],
        regions: Sequence[str],
        *keys: str,
        region_names: Sequence[str] = (),
        unused: Sequence[str] = (),
    ) -> DataFrame:
        """Apply ``rule`` to the pairs and sort by shop, user ``regions``, ``local_ts`` and ``keys``.

        ``shop_keys`` are string columns that identify a shop, and ``keys`` are request columns. The
        rule must evaluate each pair independently, using only the list entries of that pair's shop.
        The ``unused`` columns only act as merge keys and may be dropped from the result.

        Large joins are shuffled once, in batches per shop and region. If the batches would be too
        small, pairs are shuffled individually, without their lists. In that case, if shops and
        regions can be broadcast, two numeric surrogate keys replace their codes and names during
        the shuffle.
        """
        secondary_keys = (*regions, "local_ts", *keys)
        if self.tasks == 1:
            return _sort_within_partitions(
                rule(self.pairs()).coalesce(1), (*shop_keys, *secondary_keys)
            )
        is_small_join = (
            self.request_count * self.tasks <= self.pair_count <= MAX_PAIRS_PER_TASK
        )
        if self.shops_fit_broadcast and is_small_join:
            return self._in_exact_places(rule, shop_keys, secondary_keys)

        # Each window partition holds one segment's neighborhoods, so the code table bounds its size.
        cell_keys = list(dict.fromkeys([*regions, *self.shared]))
        start_offset = _preceding_pair_count(
            Window.partitionBy(*self.shared).orderBy(*cell_keys)
        )
        cell_stats = _aggregate_cell_stats(
            self.requests, [*cell_keys, *region_names], F.lit(1)
        ).withColumn("start", start_offset)
        cell_stats, size_bytes, cell_count = materialize_with_sums(
            cell_stats, joins.estimate_row_bytes(cell_stats), F.lit(1)
        )
        both_fit_broadcast = (
            self.shops_fit_broadcast and size_bytes <= joins.MAX_BROADCAST_BYTES
        )
        demand = _count_pairs_by_key(
            cell_stats.coalesce(1) if both_fit_broadcast else cell_stats,
            self.shared,
            "pairs",
        )
        shops = self._shops_in_order(shop_keys, demand)

        cell_stats = (
            F.broadcast(cell_stats)
            if size_bytes <= joins.MAX_BROADCAST_BYTES
            else cell_stats
        )
        requests = _with_estimated_position(
            self.requests, cell_stats.drop(*region_names), cell_keys
        )
        positioned_join = replace(self, requests=requests, shops=shops)
        if self.request_count >= MIN_REQUESTS_TO_BATCH * cell_count:
            return rule(
                positioned_join._in_batches(
                    [*cell_keys, *region_names], ("local_ts", *keys), unused
                )
            )

        pairs = rule(positioned_join.pairs()).withColumn(
            "place", F.col("shop_start") + F.col("place")
        )
        if both_fit_broadcast:
            compact_pairs = self._by_place(
                pairs.drop(*self.shops.columns, *cell_keys, *region_names)
            )
            result = compact_pairs.join(F.broadcast(shops), "shop_start")
            result = result.join(
                cell_stats.select("start", *cell_keys, *region_names),
                [*self.shared, "start"],
            )
        else:
            result = self._by_place(pairs)
        # The numeric position is consistent with the sort order and resolves most comparisons cheaply.
        return _sort_within_partitions(
            result, ("place", "shop_start", "start", "local_ts", *keys)
        )

    def _in_batches(
        self, cell_keys: Sequence[str], sort_keys: Sequence[str], unused: Sequence[str]
    ) -> DataFrame:
        """Join in batches and return the pairs in shop order.

        Requests must have a ``place`` and shops a ``shop_start``. Skewed cells are split into blocks
        of about one salt bucket's worth of pairs, which are merged and sorted independently.
        """
        blocks_per_pair = self.tasks * joins.SALTS_PER_TASK / self.pair_count
        block = F.floor(F.col("place") * F.col("pairs") * blocks_per_pair)
        requests = self.requests.withColumn("block", block)
        requests = self._merged(
            requests.repartition(self.tasks, "start", "block", *self.shared)
        )
        batches = batch_requests(
            requests.drop(*unused), ["start", "block", *cell_keys], sort_keys
        )
        if self.shops_fit_broadcast:
            batches = batches.join(F.broadcast(self.shops), self.shared)
        else:
            batches = self._with_shops_by_lane(batches)
        batches = batches.withColumn("place", F.col("shop_start") + F.col("place"))
        batches = self._by_place(filter_entries_by_shop(batches))
        return explode_batches(
            _sort_within_partitions(batches, ("shop_start", "start", "block", "batch"))
        )

    def _in_exact_places(
        self,
        rule: PairTransform,
        shop_keys: Sequence[str],
        secondary_keys: Sequence[str],
    ) -> DataFrame:
        """Sort by shop using exact positions. Each segment must fit in one task.

        No region statistics are needed. All shops in a segment share the same request order, so
        only the requests are sorted by string keys. The pairs are sorted by a single numeric key,
        which needs no comparisons.
        """
        shops = self._shops_in_order(
            shop_keys, _count_pairs_by_key(self.requests, self.shared)
        )
        segment_window = Window.partitionBy(*self.shared).orderBy(
            *map(F.asc_nulls_last, secondary_keys)
        )
        requests = self._merged(self.requests.repartition(self.tasks, *self.shared))
        requests = requests.withColumn("place", F.row_number().over(segment_window) - 1)
        pairs = rule(requests.join(F.broadcast(shops), self.shared))
        pairs = pairs.withColumn("place", F.col("shop_start") + F.col("place"))
        return _sort_within_partitions(self._by_place(pairs), ["place"])

    def _shops_in_order(self, keys: Sequence[str], demand: DataFrame) -> DataFrame:
        """Return the matched shops with ``shop_start``, the pair count of all preceding shops."""
        sort_key = F.struct(*(part for key in keys for part in (F.isnull(key), key)))
        if self.shops_fit_broadcast:
            # If the shops can be broadcast, their segments are also small enough for a single task.
            shops = demand.coalesce(1).join(F.broadcast(self.shops), self.shared)
            shops = shops.withColumn(
                "start", _preceding_pair_count(Window.orderBy(sort_key))
            )
        else:
            shops = self.shops.join(demand, self.shared).repartitionByRange(sort_key)
            shops = shops.withColumn("key_range", F.spark_partition_id())
            shops = _with_start_offset(shops, sort_key, F.col("key_range"))
        return shops.select(*self.shops.columns, F.col("start").alias("shop_start"))

    def _merged(self, requests: DataFrame) -> DataFrame:
        requests = requests.drop("pairs")
        return merge_tied_requests(requests) if self.merges_ties else requests

    def _with_broadcast_shops(self, requests: DataFrame) -> DataFrame:
        return self._merged(requests).join(F.broadcast(self.shops), self.shared)

    def _with_shops_by_lane(self, requests: DataFrame) -> DataFrame:
        """Join shops, salting each key by its share of pairs, so only a few keys per task are split."""
        pair_share = F.sum("pairs") / max(self.pair_count, 1)
        salt_count = F.ceil(pair_share * self.tasks * joins.SALTS_PER_TASK)
        skewed_keys = (
            self.requests.groupBy(*self.shared)
            .agg(salt_count.alias("lanes"))
            .filter("lanes > 1")
        )
        salted_sides = joins.salt_both_sides(
            requests, self.shops, self.shared, F.broadcast(skewed_keys)
        )
        join_keys = [*self.shared, "lane"]
        requests, shops = (
            side.repartition(self.tasks, *join_keys) for side in salted_sides
        )
        return requests.join(shops, join_keys).drop("lane")

    def _by_place(self, rows: DataFrame) -> DataFrame:
        """Range-partition by ``place``. Keep ``task`` so grouping by all columns needs no shuffle."""
        partition_id = F.floor(F.col("place") * (self.tasks / self.pair_count))
        rows = rows.withColumn(
            "task", F.least(partition_id, F.lit(self.tasks - 1)).cast("int")
        )
        return rows.repartitionById(self.tasks, "task")


def _count_pairs_by_key(
    rows: DataFrame, keys: Sequence[str], weight: str | None = None
) -> DataFrame:
    return rows.groupBy(*keys).agg(F.sum(weight or F.lit(1)).alias("pairs"))


def _aggregate_cell_stats(
    requests: DataFrame, keys: Sequence[str], pair_count: Column | str
) -> DataFrame:
    """Compute the total ``pairs`` and time span of each cell (requests grouped by ``keys``)."""
    time_micros = micros(F.col("local_ts"))
    return requests.groupBy(*keys).agg(
        F.sum(pair_count).alias("pairs"),
        F.min(time_micros).alias("earliest"),
        (F.max(time_micros) - F.min(time_micros) + 1).alias("duration"),
    )


def _with_estimated_position(
    requests: DataFrame, cell_stats: DataFrame, keys: list[str]
) -> DataFrame:
    """Add each request's cell offset, ``start``, and its estimated output position, ``place``.

    The estimate assumes that a cell's requests are uniformly distributed over time. It is monotonic
    in the sort order, so a poor estimate skews partitions but does not affect correctness.
    """
    elapsed_fraction = (micros(F.col("local_ts")) - F.col("earliest")) / F.col(
        "duration"
    )
    position = (F.col("start") + F.col("width") * elapsed_fraction).alias("place")
    cell_stats = cell_stats.withColumnRenamed("pairs", "width")
    return requests.join(cell_stats, keys).select(*requests.columns, "start", position)


def _preceding_pair_count(window: WindowSpec) -> Column:
    return F.sum("pairs").over(window) - F.col("pairs")


def _with_start_offset(rows: DataFrame, order: Column, block: Column) -> DataFrame:
    """Add ``start``, the distributed exclusive prefix sum of ``pairs``. ``order`` must be unique."""
    keyed = rows.withColumns({"all_rows": F.lit(0), "order": order})
    cumulative = with_running(
        keyed,
        ["all_rows"],
        ["order"],
        block,
        end=RunningAggregate.total(F.col("pairs")),
    )
    return cumulative.select(
        *rows.columns, (F.col("end") - F.col("pairs")).alias("start")
    )


def _sort_within_partitions(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.sortWithinPartitions(*map(F.asc_nulls_last, keys))
