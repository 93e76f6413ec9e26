"""Deterministic, size-bounded sampling of labelled rows for model training. Samples depend only on
row values, not on partitioning, so a rerun or retried job fits the same model."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listinglens.operators.joins import broadcast_if_small

_RANDOM_KEY_RANGE = 1 << 53
_ROWS_PER_SHARD = 10


def lot(*columns: Column | str, seed: int = 0) -> Column:
    """Hash the column values and seed to a deterministic pseudorandom key in [0, 1)."""
    return (
        F.pmod(F.xxhash64(*columns, F.lit(seed)), F.lit(_RANDOM_KEY_RANGE))
        / _RANDOM_KEY_RANGE
    )


def bounded_sample(df: DataFrame, max_rows: int, *strata: str) -> DataFrame:
    """Sample at most ``max_rows`` rows of a narrow DataFrame, per stratum if ``strata`` is given.

    Rows are hashed into shards, and each shard keeps the few rows with the smallest random keys.
    Spark applies such small top-k limits before the shuffle. Duplicates of a row hash to the same
    shard, so they cannot crowd out the rest of the sample.
    """
    if max_rows < 1:
        raise ValueError(f"A sample needs room for a row, but max_rows is {max_rows}")
    num_shards = ceil(max_rows / _ROWS_PER_SHARD)
    shard = F.floor(lot(*df.columns, seed=-1) * num_shards)
    rank = F.row_number().over(
        Window.partitionBy(*strata, shard).orderBy(lot(*df.columns))
    )
    ranked = df.withColumn("place", rank)
    return ranked.filter(F.col("place") <= max_rows // num_shards).drop("place")


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int,
    *,
    per_label: bool = False,
) -> DataFrame:
    """Sample up to ``max_examples`` rows of ``doc_id, label, text``, in total or ``per_label``.

    Null ids, null labels and ids with conflicting labels are skipped. If an id has several texts,
    the lexicographically smallest is used, and a null text becomes an empty string. The sample is
    drawn from the labels and broadcast, so only the sampled texts are shuffled, not the corpus.
    """
    consistent_labels = (
        labels.select("doc_id", F.col(label_col).alias("given"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("given").alias("label"), F.max("given").alias("highest"))
        .filter(F.col("label") == F.col("highest"))
        .drop("highest")
    )
    strata = ["label"] if per_label else []
    sampled_labels = broadcast_if_small(
        bounded_sample(consistent_labels, max_examples, *strata)
    )
    texts = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    return texts.groupBy("doc_id", "label").agg(
        F.coalesce(F.min("text"), F.lit("")).alias("text")
    )
