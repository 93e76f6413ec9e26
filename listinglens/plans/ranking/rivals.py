"""Shop co-occurrence on result pages: competitors, market components and PageRank prominence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglens.functions.documents import shop_ids
from listinglens.operators.counts import count_requests, sum_requests
from listinglens.operators.graphs import connected_components, page_rank
from listinglens.operators.joins import broadcast_if_small
from listinglens.operators.ordering import top_per_group
from listinglens.operators.requests import with_struct_fields
from listinglens.operators.scans import listings
from listinglens.periods import ALL_DAYS, DayRange
from listinglens.sources.tables import read_log
from listinglens.sources.workspace import materialize

# Split unusually long pages into chunks of this many shops to spread them across tasks.
SHOPS_PER_STRETCH = 100


def find_top_competitors(log_df: DataFrame, places: int = 5) -> DataFrame:
    """Find each shop's most frequently co-listed competitors and how often they outrank it.

    Pairs are generated within a page, so the work per request is bounded by the page size.
    Identical pages are pre-aggregated, each pair is generated in one direction only, and pair
    counts are partially aggregated before the shuffle.
    """
    deduplicated_page = F.reverse(F.array_distinct(F.reverse("page"))).alias("page")
    chunk_offsets = F.sequence(F.lit(0), F.size("page"), F.lit(SHOPS_PER_STRETCH))
    chunks_df = (
        _extract_page_shop_ids(log_df)
        .select(deduplicated_page)
        .withColumn("start", F.explode(chunk_offsets))
    )
    chunks_df = materialize(count_requests(chunks_df, "page", "start"))
    chunk_shops = F.posexplode(F.slice("page", F.col("start") + 1, SHOPS_PER_STRETCH))
    entries_df = chunks_df.select("*", chunk_shops.alias("index", "shop_no"))
    page_counts_df = broadcast_if_small(sum_requests(entries_df, ["shop_no"]))

    lower_shop = F.col("shop_no")
    upper_shop = F.col("upper")
    request_count = F.col("requests")
    shops_above = F.slice("page", 1, F.col("start") + F.col("index"))
    cooccurrences_df = entries_df.withColumn("upper", F.explode(shops_above))
    pairs_df = cooccurrences_df.groupBy(
        F.least(lower_shop, upper_shop).alias("a"),
        F.greatest(lower_shop, upper_shop).alias("b"),
    )
    pairs_df = pairs_df.agg(
        F.sum(request_count).alias("together"),
        F.sum(F.when(upper_shop < lower_shop, request_count).otherwise(0)).alias(
            "a_above"
        ),
        F.sum(F.when(upper_shop > lower_shop, request_count).otherwise(0)).alias(
            "b_above"
        ),
    )
    both_directions = F.stack(F.lit(2), "a", "b", "b_above", "b", "a", "a_above")
    directed_pairs_df = pairs_df.select(
        "together", both_directions.alias("shop_no", "rival_no", "rival_above")
    )

    top_df = top_per_group(
        directed_pairs_df, "shop_no", [F.desc("together"), F.asc("rival_no")], places
    )
    joined_df = top_df.join(page_counts_df.toDF("shop_no", "own_pages"), "shop_no")
    joined_df = joined_df.join(
        page_counts_df.toDF("rival_no", "rival_pages"), "rival_no"
    )
    union_size = F.col("own_pages") + F.col("rival_pages") - F.col("together")
    overlap = (F.col("together") / union_size).alias("overlap")
    return joined_df.select(
        "shop_no", "place", "rival_no", "together", "rival_above", overlap
    )


def find_market_components(log_df: DataFrame) -> DataFrame:
    """Assign each shop to a market: its connected component in the page co-occurrence graph.

    Linking every shop on a page to one hub shop yields the same components as linking all pairs.
    """
    hub = F.array_min("page").alias("target")
    edges_df = (
        _extract_page_shop_ids(log_df)
        .select(hub, "page")
        .select(F.explode("page").alias("source"), "target")
    )
    components_df = materialize(connected_components(edges_df.distinct()))
    markets_df = components_df.groupBy("component").agg(
        F.min("node").alias("market_id"), F.count("*").alias("market_size")
    )
    return components_df.join(broadcast_if_small(markets_df), "component").select(
        F.col("node").alias("shop_no"), "market_id", "market_size"
    )


def prominence(
    log_df: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over a graph that links each shop to the shop listed directly above it."""
    entries_df = _extract_page_shop_ids(log_df).select(
        "page", F.posexplode("page").alias("before", "source")
    )
    # The first shop on a page has no predecessor, so it gets a self-loop with weight 0.
    shop_above = F.coalesce(F.get("page", F.col("before") - 1), "source").alias(
        "target"
    )
    edge_counts_df = entries_df.groupBy("source", shop_above).count()
    weight = F.when(F.col("source") != F.col("target"), F.col("count")).otherwise(0)
    edges_df = edge_counts_df.select("source", "target", weight.alias("weight"))
    return page_rank(edges_df, iterations, damping).toDF("shop_no", "prominence")


def _extract_page_shop_ids(log_df: DataFrame) -> DataFrame:
    """Return each listing request's non-null shop numbers, in order, as the ``page`` array."""
    page = F.array_compact(shop_ids(F.col("resultshops"))).alias("page")
    return with_struct_fields(listings(log_df), F.struct(page)).select("page")


def shop_competitors(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS, places: int = 5
) -> DataFrame:
    """Report each shop's top competitors by shared pages, and how often they outrank it."""
    return find_top_competitors(read_log(spark, data_dir, days), places)


def shop_market_components(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Group shops into markets, connected directly or transitively by shared pages."""
    return find_market_components(read_log(spark, data_dir, days))


def shop_prominence(
    spark: SparkSession,
    data_dir: str,
    days: DayRange = ALL_DAYS,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Score shops with PageRank, where outranking a prominent shop carries more weight."""
    return prominence(read_log(spark, data_dir, days), iterations, damping)
