"""Deterministic stratified sampling of the log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglens.functions.text import row_digest
from listinglens.operators.joins import broadcast_if_small
from listinglens.operators.ordering import top_per_group
from listinglens.operators.scans import filter_traffic
from listinglens.periods import ALL_DAYS, DayRange
from listinglens.sources.tables import read_log

_STRATUM_KEYS = ("log_dt", "logtype")
_CONTENT_COLUMNS = ("log_date", "request", "resultshops")


def draw_stratified_sample(
    log_df: DataFrame, size: int = 20, seed: int = 0
) -> DataFrame:
    """Uniformly sample ``size`` production rows per day and logtype.

    Each row gets an exponential sort key derived from its content hash, and the smallest keys are
    selected, so the result is independent of row order and partitioning. Only digests are
    shuffled; a second scan fetches the sampled rows.
    """
    if size < 1:
        raise ValueError(f"The sample size must be positive, but is {size}")
    requests_df = filter_traffic(log_df).select(
        F.struct(*_STRATUM_KEYS).alias("stratum"), *_CONTENT_COLUMNS
    )
    # Prefiltering on this cheap join key lets the second scan skip the digest for nearly all rows.
    requests_df = requests_df.withColumn("key", F.xxhash64("stratum", "log_date"))
    digest = row_digest(["stratum", "log_date", "request"], "resultshops")

    digest_counts_df = requests_df.groupBy(
        "stratum", "key", digest.alias("digest")
    ).count()
    candidates_df = digest_counts_df.withColumn(
        "wait", F.explode(_exponential_order_statistics(size, seed))
    )
    draws_df = top_per_group(
        candidates_df, "stratum", [F.asc("wait"), F.asc("digest")], size
    )
    draws_df = broadcast_if_small(
        draws_df.select("key", "digest", F.col("place").alias("draw"))
    )

    matched_df = (
        requests_df.join(draws_df, "key", "left_semi")
        .distinct()
        .withColumn("digest", digest)
    )
    stratum_sizes_df = requests_df.groupBy("stratum").agg(
        F.count("*").alias("stratum_rows")
    )
    sample_df = matched_df.join(draws_df, ["key", "digest"]).join(
        stratum_sizes_df, "stratum"
    )
    return sample_df.select("stratum.*", "draw", "stratum_rows", *_CONTENT_COLUMNS)


def _exponential_order_statistics(size: int, seed: int) -> Column:
    """Generate the ``size`` smallest exponential variates for a row with ``count`` duplicates.

    The gap between consecutive order statistics is itself exponential, with the number of
    remaining variates as its rate. This weights duplicates correctly without enumerating them.
    """

    def append_next_variate(acc: Column, index: Column) -> Column:
        gap = -F.log(_hash_to_uniform(F.lit(seed), F.col("digest"), index)) / (
            F.col("count") - index
        )
        return F.array_append(acc, F.zeroifnull(F.array_max(acc)) + gap)

    indices = F.sequence(F.lit(0), F.least("count", F.lit(size)) - 1)
    return F.aggregate(indices, F.array().cast("array<double>"), append_next_variate)


def _hash_to_uniform(*values: Column) -> Column:
    """Hash the values to a deterministic uniform number in (0, 1]."""
    return (F.shiftrightunsigned(F.xxhash64(*values), 11) + 1) / 2**53


def sample_requests_stratified(
    spark: SparkSession,
    data_dir: str,
    days: DayRange = ALL_DAYS,
    size: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Draw a reproducible sample of requests per day and logtype, for spot checks of rare types."""
    return draw_stratified_sample(read_log(spark, data_dir, days), size, seed)
