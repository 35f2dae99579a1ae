"""K-means clustering of zones by their hour-of-week pickup profiles."""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbcast.functions.times import HOURS_PER_DAY, HOURS_PER_WEEK
from curbcast.operators.counts import count_by_zone
from curbcast.sources.workspace import materialize
from curbcast.study import PICKUP

Centroid = list[float]


def pickup_profiles(trips: DataFrame) -> DataFrame:
    """Compute each zone's total ``pickups``, hour-of-week ``counts`` and normalized ``profile``."""
    hour_of_week = F.weekday("ts") * HOURS_PER_DAY + F.hour("ts")
    hourly_counts = count_by_zone(trips, {"hour": hour_of_week}, sides=[PICKUP])
    zone_counts = hourly_counts.groupBy("zone_id").agg(
        F.sum("trip_count").alias("pickups"),
        F.map_from_entries(F.collect_list(F.struct("hour", "trip_count"))).alias(
            "by_hour"
        ),
    )
    all_hours = F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1))
    counts = F.transform(
        all_hours, lambda hour: F.zeroifnull(F.try_element_at("by_hour", hour))
    )
    return zone_counts.select("zone_id", "pickups", counts.alias("counts")).withColumn(
        "profile", F.transform("counts", lambda count: count / F.col("pickups"))
    )


def cluster_profiles(
    profiles: DataFrame, clusters: int, max_iterations: int = 1_000
) -> DataFrame:
    """Run weighted k-means, returning ``cluster_id`` (its smallest zone ID) and ``squared_distance`` per zone.

    MLlib's random initialization ignores weights, so noisy low-volume zones attract its centroids, and it may
    leave clusters empty. Here a missing centroid is always seeded from the zone with the largest weighted error.
    Fewer clusters than requested are returned only if there are too few distinct profiles. Zone data stays on the
    executors; only centroids are collected. Raises ``RuntimeError`` if not converged within ``max_iterations``.
    """
    profiles = materialize(profiles)
    centroids = _compute_centroids(profiles.withColumn("cluster", F.lit(1)))
    for _ in range(max_iterations):
        seeded_centroids = _seed_missing_centroids(profiles, centroids, clusters)
        centroids = _compute_centroids(_assign_clusters(profiles, seeded_centroids))
        if centroids == seeded_centroids:
            break
    else:
        raise RuntimeError(
            f"The clusters still moved after {max_iterations} iterations"
        )
    cluster_id = (
        F.min("zone_id").over(Window.partitionBy("cluster")).alias("cluster_id")
    )
    return _assign_clusters(profiles, centroids).select(
        "zone_id", "pickups", cluster_id, "squared_distance"
    )


def _assign_clusters(profiles: DataFrame, centroids: list[Centroid]) -> DataFrame:
    def squared_distance(centroid: Column) -> Column:
        diffs = F.zip_with(
            "profile", centroid, lambda share, centroid_share: share - centroid_share
        )
        return F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)

    distances = F.transform(
        F.from_json(F.lit(json.dumps(centroids)), "array<array<double>>"),
        squared_distance,
    )
    min_distance = F.array_min("distances")
    return profiles.withColumn("distances", distances).withColumns(
        {
            "cluster": F.array_position("distances", min_distance),
            "squared_distance": min_distance,
        }
    )


def _compute_centroids(assignments: DataFrame) -> list[Centroid]:
    """Compute the pickup-weighted mean profile of each non-empty cluster from exact sums of counts."""
    hourly_counts = assignments.select(
        "cluster", F.posexplode("counts").alias("hour", "count")
    )
    totals = sorted(hourly_counts.groupBy("cluster", "hour").sum("count").collect())
    counts = np.array([total for _, _, total in totals]).reshape(-1, HOURS_PER_WEEK)
    return (counts / counts.sum(axis=1, keepdims=True)).tolist()


def _seed_missing_centroids(
    profiles: DataFrame, centroids: list[Centroid], clusters: int
) -> list[Centroid]:
    while len(centroids) < clusters:
        candidates = _assign_clusters(profiles, centroids).filter(
            F.col("squared_distance") > 0
        )
        max_error_zone = candidates.orderBy(
            F.desc(F.col("pickups") * F.col("squared_distance")), "zone_id"
        ).first()
        if max_error_zone is None:
            break
        centroids = [*centroids, max_error_zone.profile]
    return centroids
