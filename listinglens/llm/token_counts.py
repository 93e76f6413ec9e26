"""Exact corpus token statistics, computed in a single pass from a document length histogram.

A corpus of T tokens has fewer than sqrt(2 T) + 1 distinct document lengths, a few million at most.
The histogram's suffix sums give totals, quantiles and the truncation loss at any context limit.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listinglens.llm.encoding import ID_TYPE, encoder, broadcast_tokenizer
from listinglens.operators.joins import broadcast_if_small
from listinglens.sources.workspace import materialize

_LENGTHS_PER_BLOCK = 256


def length_histogram(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return one row per distinct length in tokens, with the columns of :func:`with_suffix_sums`.

    Texts are encoded in full, without special tokens. Null and empty texts have length 0, duplicate
    rows are counted separately, and empty input returns an empty result. Only ``text`` is read.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for token_ids in encoder(tokenizer_broadcast.value).encode(batch.column(0)):
                byte_lengths = pc.binary_length(token_ids)
                yield pa.record_batch(
                    {"length": pc.divide(byte_lengths, ID_TYPE.itemsize)}
                )

    lengths = docs.select("text").mapInArrow(count_tokens, "length BIGINT")
    return with_suffix_sums(lengths.groupBy("length").agg(F.count("*").alias("docs")))


def with_suffix_sums(counts: DataFrame) -> DataFrame:
    """Add cumulative statistics to a ``length, docs`` histogram, which may sum several corpora.

    * ``docs_at_least``, ``tokens_at_least``: documents of at least this length, and their tokens;
    * ``total_docs``, ``total_tokens``: document and token counts for the whole corpus;
    * ``quantile``: the fraction of documents of this length or shorter;
    * ``truncated_tokens``: the tokens remaining if every document is truncated to this length.
    """
    counts = materialize(
        counts.select(
            "length",
            "docs",
            (F.col("length") * F.col("docs")).alias("tokens"),
            F.floor(F.col("length") / _LENGTHS_PER_BLOCK).alias("block"),
        )
    )
    # Compute running sums at two levels: within each block of lengths, and across blocks. T tokens
    # span at most sqrt(T / 128) + 1 blocks, or about half a million for 30 trillion tokens.
    longest_first = Window.orderBy(F.desc("block"))
    longer_blocks = longest_first.rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = longest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    blocks = (
        counts.groupBy("block").sum("docs", "tokens").toDF("block", "docs", "tokens")
    )
    blocks = blocks.select(
        "block",
        F.zeroifnull(F.sum("docs").over(longer_blocks)).alias("longer_docs"),
        F.zeroifnull(F.sum("tokens").over(longer_blocks)).alias("longer_tokens"),
        F.sum("docs").over(all_blocks).alias("total_docs"),
        F.sum("tokens").over(all_blocks).alias("total_tokens"),
    )
    within_block = Window.partitionBy("block").orderBy(F.desc("length"))
    suffix_sums = counts.join(broadcast_if_small(blocks), "block").select(
        "length",
        "docs",
        (F.col("longer_docs") + F.sum("docs").over(within_block)).alias(
            "docs_at_least"
        ),
        (F.col("longer_tokens") + F.sum("tokens").over(within_block)).alias(
            "tokens_at_least"
        ),
        "total_docs",
        "total_tokens",
    )
    docs_at_most = F.col("total_docs") - F.col("docs_at_least") + F.col("docs")
    tokens_lost = F.col("tokens_at_least") - F.col("length") * F.col("docs_at_least")
    return suffix_sums.select(
        "*",
        (docs_at_most / F.col("total_docs")).alias("quantile"),
        (F.col("total_tokens") - tokens_lost).alias("truncated_tokens"),
    )


def length_quantiles(histogram: DataFrame, shares: Sequence[float]) -> DataFrame:
    """Return ``share, length`` with the smallest length whose quantile is at least each share."""
    if not all(0 <= share <= 1 for share in shares):
        raise ValueError(f"Shares must lie between 0 and 1: {shares}")
    exploded = histogram.withColumn(
        "share", F.explode(F.lit(list(shares)).cast("array<double>"))
    )
    candidates = exploded.filter(F.col("quantile") >= F.col("share"))
    return candidates.groupBy("share").agg(F.min("length").alias("length"))


def truncation_losses(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``limit, docs_cut, tokens_lost, truncated_tokens`` for each context limit."""
    if any(limit < 0 for limit in limits):
        raise ValueError(f"Limits must not be negative: {limits}")
    exploded = histogram.withColumn(
        "limit", F.explode(F.lit(list(limits)).cast("array<bigint>"))
    )
    exceeds_limit = F.col("length") > F.col("limit")
    docs_cut = F.zeroifnull(F.max(F.when(exceeds_limit, F.col("docs_at_least"))))
    tokens_in_cut_docs = F.zeroifnull(
        F.max(F.when(exceeds_limit, F.col("tokens_at_least")))
    )
    tokens_lost = tokens_in_cut_docs - F.col("limit") * docs_cut
    return exploded.groupBy("limit").agg(
        docs_cut.alias("docs_cut"),
        tokens_lost.alias("tokens_lost"),
        (F.max("total_tokens") - tokens_lost).alias("truncated_tokens"),
    )
