"""K-means clustering of neighborhoods by their hourly demand profile.

Clusters are initialized by peak hour (lunch, dinner, late night), and iterations can only improve
on that assignment. This keeps cluster IDs and their meaning stable across runs, which the random
initialization of MLlib's k-means would not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglens.functions.json_text import json_literal
from listinglens.operators.counts import count_requests
from listinglens.operators.requests import with_parsed_body_fields
from listinglens.operators.scans import with_local_timestamp, filter_traffic
from listinglens.periods import ALL_DAYS, DayRange
from listinglens.sources.stored import VersionedOutput
from listinglens.sources.tables import read_log
from listinglens.sources.workspace import resolve_job_dir, materialize

NUM_CLUSTERS = 3
_LUNCH_HOURS = (5, 14)
_DINNER_HOURS = (15, 20)

# K-means has converged once at most this fraction of neighborhoods would change cluster.
_CONVERGENCE_TOLERANCE = 0.001

Centroids = dict[int, list[float]]


def build_hourly_profiles(log: DataFrame, min_requests: int) -> DataFrame:
    """Return each neighborhood's ``requests``, their share per local hour, and ``peak_hour``."""
    requests = with_parsed_body_fields(
        with_local_timestamp(filter_traffic(log)), "neighborhood_cd"
    ).dropna(subset=["neighborhood_cd"])
    hourly_counts = count_requests(
        requests, "neighborhood_cd", F.hour("local_ts").alias("hour")
    )
    totals = hourly_counts.groupBy("neighborhood_cd").agg(
        F.sum("requests").alias("requests"),
        F.map_from_entries(F.collect_list(F.struct("hour", "requests"))).alias(
            "by_hour"
        ),
    )
    profile = F.transform(
        F.sequence(F.lit(0), F.lit(23)),
        lambda hour: F.zeroifnull(F.col("by_hour")[hour]) / F.col("requests"),
    )
    peak_hour = (F.array_position("profile", F.array_max("profile")) - 1).cast("int")
    return (
        totals.filter(F.col("requests") >= min_requests)
        .select("neighborhood_cd", "requests", profile.alias("profile"))
        .withColumn("peak_hour", peak_hour)
    )


def cluster_profiles(profiles: DataFrame) -> DataFrame:
    """Run k-means and add each profile's ``cluster`` and its ``distance`` to the centroid."""
    profiles = materialize(profiles)
    peak_hour = F.col("peak_hour")
    cluster = F.when(peak_hour.between(*_LUNCH_HOURS), 0).when(
        peak_hour.between(*_DINNER_HOURS), 1
    )
    cluster = cluster.otherwise(2)
    centroids, _ = _update_centroids(profiles, cluster, cluster)
    if not centroids:
        return profiles.withColumns({"cluster": cluster, "distance": F.lit(0.0)})

    # Every reassignment lowers the sum of squared distances, so the loop terminates.
    while True:
        seeds = _reseed_empty_clusters(profiles, centroids)
        nearest = _nearest_cluster(seeds)
        new_centroids, reassigned_ratio = _update_centroids(profiles, nearest, cluster)
        if reassigned_ratio <= _CONVERGENCE_TOLERANCE and len(seeds) == len(centroids):
            break
        cluster, centroids = nearest, new_centroids

    # Renumber cluster IDs consecutively, in case there are fewer distinct profiles than clusters.
    position = F.array_position(F.lit(list(centroids)), cluster).cast("int")
    distance = F.sqrt(F.element_at(_squared_distances(centroids), position))
    return profiles.withColumns({"cluster": position - 1, "distance": distance})


def compute_cluster_means(clustered: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each cluster's size and unweighted ``mean_profile``."""
    mean = F.expr(f"array({', '.join(f'avg(profile[{hour}])' for hour in range(24))})")
    return clustered.groupBy("cluster").agg(
        F.count("*").alias("neighborhoods"), mean.alias("mean_profile"), *extra_aggs
    )


def _update_centroids(
    profiles: DataFrame, cluster: Column, prev_cluster: Column
) -> tuple[Centroids, float]:
    """Return the centroids for an assignment and the fraction of profiles that changed cluster."""
    assigned = profiles.withColumns({"cluster": cluster, "before": prev_cluster})
    reassigned_count = F.count_if(F.col("cluster") != F.col("before")).alias("moved")
    means = sorted(compute_cluster_means(assigned, reassigned_count).collect())
    total = sum(row.neighborhoods for row in means)
    reassigned_ratio = sum(row.moved for row in means) / total if total else 0.0
    return {row.cluster: row.mean_profile for row in means}, reassigned_ratio


def _reseed_empty_clusters(profiles: DataFrame, centroids: Centroids) -> Centroids:
    """Return the centroids, reseeding each empty cluster with the profile farthest from them."""
    centroids = dict(centroids)
    for cluster_id in sorted(set(range(NUM_CLUSTERS)) - set(centroids)):
        min_sq_distance = F.array_min(_squared_distances(centroids)).alias("gap")
        farthest = profiles.agg(F.max(F.struct(min_sq_distance, "profile"))).first()[0]
        # The mean of identical profiles may differ from them by floating-point error.
        if farthest.gap > 1e-24:
            centroids[cluster_id] = farthest.profile
    return dict(sorted(centroids.items()))


def _nearest_cluster(centroids: Centroids) -> Column:
    candidates = F.zip_with(
        _squared_distances(centroids),
        F.lit(list(centroids)),
        lambda distance, cluster_id: F.struct(
            distance.alias("distance"), cluster_id.alias("cluster")
        ),
    )
    return F.array_min(candidates)["cluster"]


def _squared_distances(centroids: Centroids) -> Column:
    def squared_distance(centroid: Column) -> Column:
        squared_diffs = F.zip_with(
            "profile", centroid, lambda share, mean: (share - mean) ** 2
        )
        return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)

    centroid_array = json_literal(list(centroids.values()), "ARRAY<ARRAY<DOUBLE>>")
    return F.transform(centroid_array, squared_distance)


def neighborhood_demand_clusters(
    spark: SparkSession,
    data_dir: str,
    days: DayRange = ALL_DAYS,
    min_requests: int = 20,
    out_dir: str | None = None,
) -> DataFrame:
    """Cluster neighborhoods by hourly demand profile and save each cluster's centroid and size."""
    clustered = cluster_profiles(
        build_hourly_profiles(read_log(spark, data_dir, days), min_requests)
    )
    VersionedOutput(spark, resolve_job_dir(spark, out_dir, "demand_clusters")).write(
        compute_cluster_means(clustered)
    )
    return clustered.select(
        "neighborhood_cd", "requests", "peak_hour", "cluster", "distance"
    )
