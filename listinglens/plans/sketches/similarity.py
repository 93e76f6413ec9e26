"""Find neighborhoods with near-identical sets of listed shops using MinHash LSH."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglens.operators.joins import salted_join
from listinglens.operators.requests import explode_listed_shops, with_parsed_body_fields
from listinglens.operators.scans import listings
from listinglens.periods import ALL_DAYS, DayRange
from listinglens.sources.tables import read_log
from listinglens.sources.workspace import materialize

# Two sets with similarity s share a band with probability 1 - (1 - s^4)^24: 99.86% at 0.7.
_NUM_BANDS = 24
_HASHES_PER_BAND = 4

# Candidates with a lower fraction of matching hashes are pruned before the exact comparison. At
# similarity 0.7 this is over five standard deviations below the expected agreement.
_MIN_SIGNATURE_AGREEMENT = 0.45
MIN_SIMILARITY = 0.6


def find_similar_neighborhoods(log_df: DataFrame) -> DataFrame:
    """Find similar neighborhood pairs and the exact Jaccard similarity of their listed shops.

    Returns all pairs with identical sets, nearly all with similarity of at least 0.7, and none
    below ``MIN_SIMILARITY``. Identical sets are deduplicated first to avoid skewed LSH buckets.
    """
    requests_df = with_parsed_body_fields(listings(log_df), "neighborhood_cd").dropna(
        subset=["neighborhood_cd"]
    )
    listed_shops_df = materialize(
        explode_listed_shops(requests_df)
        .select("neighborhood_cd", "shop_no")
        .distinct()
    )
    minhash_df = materialize(_compute_minhash_signatures(listed_shops_df))
    set_keys = ["size", "checksum", "signature"]
    sets_df = materialize(
        minhash_df.groupBy(*set_keys).agg(F.min("neighborhood_cd").alias("set_id"))
    )

    similar_sets_df = _verify_candidate_pairs(
        _find_candidate_pairs(sets_df), listed_shops_df
    ).unionByName(
        sets_df.select("set_id", "set_id", F.lit(1.0)).toDF(
            "set_a", "set_b", "similarity"
        )
    )
    members_df = materialize(
        minhash_df.join(sets_df, set_keys).select("set_id", "neighborhood_cd")
    )
    pairs_df = similar_sets_df.join(members_df.toDF("set_a", "a"), "set_a")
    pairs_df = salted_join(members_df.toDF("set_b", "b"), pairs_df, ["set_b"])
    return pairs_df.filter(
        (F.col("set_a") != F.col("set_b")) | (F.col("a") < F.col("b"))
    ).select(
        F.least("a", "b").alias("neighborhood_a"),
        F.greatest("a", "b").alias("neighborhood_b"),
        "similarity",
    )


def _compute_minhash_signatures(listed_shops_df: DataFrame) -> DataFrame:
    """Compute the size, checksum and MinHash signature of each neighborhood's shop set."""
    minhash_sql = ", ".join(
        f"min(xxhash64(shop, {seed}))" for seed in range(_NUM_BANDS * _HASHES_PER_BAND)
    )
    return (
        listed_shops_df.withColumn("shop", F.xxhash64("shop_no"))
        .groupBy("neighborhood_cd")
        .agg(
            F.count("*").alias("size"),
            F.bit_xor("shop").alias("checksum"),
            F.expr(f"array({minhash_sql})").alias("signature"),
        )
    )


def _find_candidate_pairs(sets_df: DataFrame) -> DataFrame:
    """Find set pairs that share an LSH band, pruned by size ratio and signature agreement."""
    band_hashes = F.transform(
        F.sequence(
            F.lit(1), F.lit(_NUM_BANDS * _HASHES_PER_BAND), F.lit(_HASHES_PER_BAND)
        ),
        lambda start: F.xxhash64(start, F.slice("signature", start, _HASHES_PER_BAND)),
    )
    bands_df = sets_df.select(F.explode(band_hashes), "set_id", "size")
    left_df, right_df = (
        bands_df.toDF("band", f"set_{side}", f"size_{side}") for side in "ab"
    )
    pairs_df = salted_join(left_df, right_df, ["band"])
    has_similar_size = F.least("size_a", "size_b") >= MIN_SIMILARITY * F.greatest(
        "size_a", "size_b"
    )
    pairs_df = (
        pairs_df.filter((F.col("set_a") < F.col("set_b")) & has_similar_size)
        .drop("band")
        .distinct()
    )

    signatures_df = sets_df.select("set_id", "signature")
    for side in "ab":
        pairs_df = pairs_df.join(
            signatures_df.toDF(f"set_{side}", f"signature_{side}"), f"set_{side}"
        )
    match_count = F.size(F.array_intersect("signature_a", "signature_b"))
    candidates_df = pairs_df.filter(
        match_count >= _MIN_SIGNATURE_AGREEMENT * _NUM_BANDS * _HASHES_PER_BAND
    )
    return candidates_df.select(
        "set_a", "set_b", (F.col("size_a") + F.col("size_b")).alias("sizes")
    )


def _verify_candidate_pairs(
    candidates_df: DataFrame, listed_shops_df: DataFrame
) -> DataFrame:
    """Keep candidate pairs whose exact Jaccard similarity is at least ``MIN_SIMILARITY``."""
    left_shops_df = candidates_df.join(
        listed_shops_df.toDF("set_a", "shop_no"), "set_a"
    )
    intersection_df = left_shops_df.join(
        listed_shops_df.toDF("set_b", "shop_no"), ["set_b", "shop_no"], "left_semi"
    )
    similarity = F.count("*") / (F.col("sizes") - F.count("*"))
    pairs_df = intersection_df.groupBy("set_a", "set_b", "sizes").agg(
        similarity.alias("similarity")
    )
    return pairs_df.filter(F.col("similarity") >= MIN_SIMILARITY).drop("sizes")


def approx_similar_neighborhoods(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Find neighborhood pairs shown nearly the same shops, to identify actual delivery areas."""
    return find_similar_neighborhoods(read_log(spark, data_dir, days))
