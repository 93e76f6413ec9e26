"""Sorting, ranking and running aggregates that avoid processing a skewed key in a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listinglens.functions.json_text import json_literal
from listinglens.operators.joins import broadcast_if_small
from listinglens.sources.workspace import (
    materialize,
    materialize_with_sums,
    get_shuffle_partitions,
)

# Keys with more rows than this are treated as skewed and sorted across multiple tasks.
MAX_ROWS_PER_WINDOW = 500_000

# monotonically_increasing_id stores the row index within a partition in its lowest 33 bits.
_ROW_BITS = 33

# Spark pads part file numbers to five digits. Beyond that, file name order would break row order.
_MAX_PARTITIONS = 100_000


def sort_rows(rows: DataFrame, *keys: str | Column) -> DataFrame:
    """Sort rows. Keys given by name sort ascending, with nulls last as in all reports."""
    return rows.orderBy(
        *(F.asc_nulls_last(key) if isinstance(key, str) else key for key in keys)
    )


def top_per_group(
    rows: DataFrame, group_key: str, order: Sequence[Column], places: int
) -> DataFrame:
    """Return each group's top rows, ranked in ``place``. Spark limits groups before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(group_key).orderBy(*order))
    return rows.withColumn("place", row_number).filter(F.col("place") <= places)


def with_global_row_number(
    rows: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Sort rows globally and number them from 1. The output partitions follow the sort order.

    Each sorted partition numbers its own rows, offset by the row count of the preceding partitions.
    A tie-breaker lets a large group of equal rows span several partitions.
    """
    with_tiebreaker = materialize(
        rows.withColumn("tie", F.monotonically_increasing_id())
    )
    order = [F.asc_nulls_last(key) for key in (*keys, "tie")]
    partition_limit = (
        [_MAX_PARTITIONS]
        if get_shuffle_partitions(rows.sparkSession) > _MAX_PARTITIONS
        else []
    )
    sorted_rows = with_tiebreaker.repartitionByRange(
        *partition_limit, *order
    ).sortWithinPartitions(*order)
    sorted_rows = materialize(
        sorted_rows.drop("tie").withColumn(name, F.monotonically_increasing_id())
    )

    partition_id = F.shiftright(name, _ROW_BITS).cast("int")
    partition_sizes = dict(sorted_rows.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    offset = json_literal(list(offsets), "ARRAY<LONG>")[partition_id]
    return sorted_rows.withColumn(
        name, offset + F.col(name).bitwiseAND(2**_ROW_BITS - 1)
    )


@dataclass(frozen=True)
class RunningAggregate:
    """A window aggregate over the preceding or following rows with the same key."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    including_own: bool
    over_later_rows: bool = False

    @classmethod
    def total(cls, value: Column) -> RunningAggregate:
        """Build a cumulative sum that includes the current row."""
        return cls(
            F.zeroifnull(value),
            F.sum,
            lambda carry, block_sum: F.zeroifnull(carry) + block_sum,
            True,
        )

    @classmethod
    def greatest_before(cls, value: Column) -> RunningAggregate:
        """Build a maximum over preceding rows: the previous non-null value, if values increase."""
        return cls(value, F.max, F.greatest, including_own=False)

    @classmethod
    def least_after(
        cls, value: Column, including_own: bool = False
    ) -> RunningAggregate:
        """Build a minimum over following rows: the next non-null value, if values increase."""
        return cls(value, F.min, F.least, including_own, over_later_rows=True)

    def over(self, keys: Sequence[str], order: Sequence[str]) -> Column:
        # Reverse the sort for following rows, because Spark recomputes a frame whose start moves.
        direction = F.desc if self.over_later_rows else F.asc
        window = Window.partitionBy(*keys).orderBy(*map(direction, order))
        frame = window.rowsBetween(
            Window.unboundedPreceding, 0 if self.including_own else -1
        )
        return self.aggregate(self.value).over(frame)


def with_running(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    weight: Column | int = 1,
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per key, handling skewed keys.

    A window sorts all rows of a key in one task, so keys are counted first and skewed keys are
    split into blocks, such as hours, that are sorted independently. Only one partial aggregate row
    per block goes through the key-wide window. ``block`` must be non-decreasing in ``order``. Keys
    and blocks must not be null. A wide row, such as one with an array, can count as ``weight`` rows.
    """
    rows, row_count = materialize_with_sums(rows, F.lit(weight))
    if row_count <= MAX_ROWS_PER_WINDOW:
        return rows.withColumns(
            {
                name: running_agg.over(keys, order)
                for name, running_agg in columns.items()
            }
        )

    skew_flags = rows.groupBy(*keys).agg(
        (F.sum(F.lit(weight)) > MAX_ROWS_PER_WINDOW).alias("hot")
    )
    flagged = rows.join(
        broadcast_if_small(skew_flags.filter("hot")), list(keys), "left"
    )
    with_blocks = flagged.withColumn("block", F.when(F.col("hot"), block).otherwise(0))

    block_keys = [*keys, "block"]
    partial_aggs = []
    carry_columns = {}
    result_columns = {}
    for name, running_agg in columns.items():
        partial_aggs.append(running_agg.aggregate(running_agg.value).alias(name))
        cross_block_agg = replace(running_agg, value=F.col(name), including_own=False)
        carry_columns[f"carried_{name}"] = cross_block_agg.over(keys, ["block"])
        result_columns[name] = running_agg.merge(
            F.col(f"carried_{name}"), running_agg.over(block_keys, order)
        )
    block_summaries = with_blocks.filter("hot").groupBy(*block_keys).agg(*partial_aggs)
    block_carries = block_summaries.withColumns(carry_columns).select(
        *block_keys, *carry_columns
    )
    joined = with_blocks.join(block_carries, block_keys, "left")
    return joined.withColumns(result_columns).drop("hot", "block", *carry_columns)
