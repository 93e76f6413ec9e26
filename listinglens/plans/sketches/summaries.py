"""Approximate distinct counts, quantiles and heavy hitters using mergeable sketches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglens.functions.json_text import as_number
from listinglens.operators.dimensions import join_regions
from listinglens.operators.requests import appearances, with_parsed_body_fields
from listinglens.operators.scans import listings, get_report_days, filter_traffic
from listinglens.periods import ALL_DAYS, DayRange
from listinglens.sources.stored import publish_day_partitions
from listinglens.sources.tables import read_log, read_table
from listinglens.sources.workspace import resolve_job_dir, materialize

# HyperLogLog with 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
_REGISTER_BITS = 14

# A quantile's rank error is at most n divided by this value.
_QUANTILE_ACCURACY = 1_000
_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def reach_sketches(log_df: DataFrame, codes_df: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the shops shown per user province and day."""
    appearances_df = appearances(
        join_regions(
            with_parsed_body_fields(filter_traffic(log_df), "neighborhood_cd"), codes_df
        )
    )
    # Hash first, because the sketch would otherwise ignore empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("shop_no"), _REGISTER_BITS)
    return appearances_df.groupBy("province_cd", "log_dt").agg(sketch.alias("sketch"))


def estimate_shop_reach(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct shops per province and day, plus an all-days rollup with a null day."""
    group_keys = ["province_cd", "log_dt"]
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_shops")
    return sketches_df.groupingSets([group_keys, ["province_cd"]], *group_keys).agg(
        estimate
    )


def compute_score_quantiles(log_df: DataFrame) -> DataFrame:
    """Compute the count and approximate quantiles of listed scores per category and ad kind."""
    appearances_df = appearances(
        with_parsed_body_fields(listings(log_df), "category_cd"),
        "ad_kind",
        "shop_score",
    )
    scored_df = appearances_df.withColumn("score", as_number(F.col("shop_score")))
    quantiles = F.percentile_approx(
        "score", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    stats_df = scored_df.groupBy("category_cd", "ad_kind").agg(
        F.count("score").alias("scores"),
        *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
    )
    return stats_df.filter(F.col("scores") > 0)


def find_heavy_hitter_shops(log_df: DataFrame, one_in: int = 1_000) -> DataFrame:
    """Find shops with more than 1 / ``one_in`` of all N appearances, in a single pass.

    Each task keeps a Misra-Gries summary of 2 * ``one_in`` counters, regardless of cardinality.
    The merged summaries undercount a shop by less than e = N / (2 * ``one_in``). Shops with an
    estimate of at least e are returned: all with over 2e appearances and none with under e.
    """
    num_counters = 2 * one_in
    summaries_df = _build_misra_gries_summaries(
        appearances(filter_traffic(log_df)).select("shop_no"), num_counters
    )
    merged_df = materialize(
        summaries_df.groupBy("shop_no").agg(F.sum("count").alias("count"))
    )
    total = merged_df.filter(F.col("shop_no").isNull()).agg(F.sum("count")).scalar()
    estimates_df = merged_df.dropna().select(
        "shop_no",
        F.col("count").alias("approx_appearances"),
        total.alias("total_appearances"),
    )
    return estimates_df.filter(
        F.col("approx_appearances") * num_counters >= F.col("total_appearances")
    )


def _build_misra_gries_summaries(shops_df: DataFrame, num_counters: int) -> DataFrame:
    """Emit up to ``num_counters`` counters per partition, plus its row count under a null shop."""

    # Nested so that it is serialized with the task and executors need not import this package.
    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        schema = pa.schema({"shop_no": pa.string(), "count": pa.int64()})
        counters, row_count = schema.empty_table(), 0
        for batch in batches:
            row_count += batch.num_rows
            batch_counts = pa.table(
                pc.value_counts(batch["shop_no"]).flatten(), schema=schema
            )
            grouped = pa.concat_tables([counters, batch_counts]).group_by(
                "shop_no", use_threads=False
            )
            merged = grouped.aggregate([("count", "sum")]).sort_by(
                [("count_sum", "descending")]
            )
            counts = merged["count_sum"]
            if len(counts) > num_counters:
                counts = pc.subtract(counts, counts[num_counters])
            counters = pa.table([merged["shop_no"], counts], schema=schema).slice(
                0, num_counters
            )
        yield from counters.to_batches()
        yield pa.record_batch([[None], [row_count]], schema=schema)

    return shops_df.mapInArrow(summarize_partition, "shop_no STRING, count LONG")


def approx_shop_reach(
    spark: SparkSession,
    data_dir: str,
    days: DayRange = ALL_DAYS,
    out_dir: str | None = None,
) -> DataFrame:
    """Estimate the distinct shops shown per province, by day and over all stored days.

    Only the given days are read from the log. Their sketches are stored alongside those of earlier
    runs, and all estimates are computed from the stored sketches.
    """
    log_df = read_log(spark, data_dir, days)
    sketches_df = reach_sketches(log_df, read_table(spark, data_dir, "codes"))
    path = resolve_job_dir(spark, out_dir, "reach_sketches")
    return estimate_shop_reach(
        publish_day_partitions(sketches_df, path, get_report_days(log_df, days))
    )


def approx_score_quantiles(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Estimate the score distribution of listed shops per category and ad kind."""
    return compute_score_quantiles(read_log(spark, data_dir, days))


def approx_heavy_shops(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS, one_in: int = 1_000
) -> DataFrame:
    """Find shops with a disproportionate share of all list positions, using bounded memory."""
    return find_heavy_hitter_shops(read_log(spark, data_dir, days), one_in)
