"""Join a lookup table to wide rows while shuffling as few of those rows as possible.

The lookup table is broadcast if its measured size is within the limit. Otherwise a size-bounded
Bloom filter of its keys is broadcast, and only the rows that pass the filter are shuffled. A
saturated filter slows the join down but never drops a row.
"""

from __future__ import annotations

import operator
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listinglens.llm.columns import unique_column_name
from listinglens.operators import joins
from listinglens.sources.workspace import materialize, materialize_with_sums

# Blocked Bloom filter: each key maps to one block the size of a Spark bitmap. At most 32 MB total.
MAX_FILTER_BLOCKS = 8_192
_BLOCK_BITS = 32_768
_BITS_PER_KEY = 12
_PROBES = 3


def with_lookup(
    rows: DataFrame, key: Column, values: DataFrame, name: str, how: str = "left"
) -> DataFrame:
    """Add column ``name`` to ``rows`` by looking up ``key`` in the key-value table ``values``.

    Unmatched rows get null, or are dropped if ``how`` is ``inner``.
    """
    row_key = unique_column_name(rows, "own_key")
    lookup_key = unique_column_name(rows, "listed_key")
    rows, values = rows.withColumn(row_key, key), values.toDF(lookup_key, name)
    values, count, size_bytes = materialize_with_sums(
        values, F.lit(1), joins.estimate_row_bytes(values)
    )

    def join_lookup(df: DataFrame, values: DataFrame) -> DataFrame:
        return df.join(values, F.col(row_key) == F.col(lookup_key), how).drop(
            row_key, lookup_key
        )

    if size_bytes <= joins.MAX_BROADCAST_BYTES:
        return join_lookup(rows, F.broadcast(values))
    candidates, unmatched = _split_by_bloom_filter(
        rows, row_key, values, lookup_key, count
    )
    if how == "inner":
        return join_lookup(candidates, values)
    return join_lookup(candidates, values).union(
        unmatched.drop(row_key).withColumn(name, F.lit(None))
    )


def _split_by_bloom_filter(
    rows: DataFrame, row_key: str, values: DataFrame, listed: str, count: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches on ``row_key``.

    The Bloom filter is built from the ``count`` keys in the ``listed`` column of ``values``.
    """
    num_blocks = min(ceil(count * _BITS_PER_KEY / _BLOCK_BITS), MAX_FILTER_BLOCKS)
    block_col = unique_column_name(rows, "filter_block")
    bitmap_col = unique_column_name(rows, "filter_bitmap")

    def block_index(key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(num_blocks))

    def bit_positions(key: str) -> list[Column]:
        return [
            F.pmod(F.xxhash64(key, F.lit(n)), F.lit(_BLOCK_BITS))
            for n in range(_PROBES)
        ]

    def is_set(bit: Column) -> Column:
        byte = F.substring(bitmap_col, F.shiftright(bit, 3).cast("int") + 1, 1)
        return F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), bit % 8).eqNullSafe(1)

    keys_by_block = values.select(
        block_index(listed).alias(block_col), listed
    ).repartition(block_col)
    bits = keys_by_block.select(
        block_col, F.explode(F.array(*bit_positions(listed))).alias("bit")
    )
    bitmaps = materialize(
        bits.groupBy(block_col).agg(F.bitmap_construct_agg("bit").alias(bitmap_col))
    )
    joined = rows.join(
        F.broadcast(bitmaps), block_index(row_key) == F.col(block_col), "left"
    )
    might_match = reduce(operator.and_, map(is_set, bit_positions(row_key)))
    return joined.filter(might_match).drop(block_col, bitmap_col), joined.filter(
        ~might_match
    ).drop(block_col, bitmap_col)
