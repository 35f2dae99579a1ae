"""Zone dimension operators: feature deduplication, centroids, and joins to trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbcast.functions.geometry import area_and_centroid, parse_shape
from curbcast.operators.joins import broadcast_if_small

_SIDE_PREFIXES = ("pu", "do")


def listed(df: DataFrame, allowlist: DataFrame, *zone_columns: str) -> DataFrame:
    """Filter to rows where every given zone column (``zone_id`` by default) is in the allowlist.

    Uses an inner join because Spark would push a semi join below the upstream count aggregation and
    build a string join key for every trip.
    """
    allowed_ids = allowlist.select("zone_id").distinct()
    filtered = df
    for column in zone_columns or ("zone_id",):
        filtered = filtered.join(allowed_ids.toDF(column), column)
    return filtered.select(*df.columns)


def flag_allowlisted(df: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Add a boolean ``listed`` column indicating whether ``zone_id`` is in the allowlist."""
    flags = allowlist.select("zone_id", F.lit(True).alias("listed")).distinct()
    return (
        df.join(flags, "zone_id", "left")
        .fillna({"listed": False})
        .select(*df.columns, "listed")
    )


def deduplicate_zone_features(zones: DataFrame) -> DataFrame:
    """Deduplicate features by ``zone_id``, keeping the last one in file order."""
    latest_first_window = Window.partitionBy("zone_id").orderBy(F.desc("feature_pos"))
    ranked = zones.filter(F.isnotnull("zone_id")).withColumn(
        "recency", F.row_number().over(latest_first_window)
    )
    return ranked.filter(F.col("recency") == 1).drop("recency")


def get_zones_with_geometry(zones: DataFrame) -> DataFrame:
    """Return zones whose latest feature has a geometry, without falling back to earlier features."""
    return deduplicate_zone_features(zones).filter(F.isnotnull("geometry"))


def get_mapped_zones(zones: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Return the zones shown on maps: those that are allowlisted and have a geometry."""
    return listed(get_zones_with_geometry(zones), allowlist)


def with_centroids(features: DataFrame) -> DataFrame:
    """Add ``area``, ``centroid_x`` and ``centroid_y`` columns computed from ``geometry``."""
    with_measures = features.withColumn(
        "shape", parse_shape(F.col("geometry"))
    ).withColumn("measures", area_and_centroid(F.col("shape")))
    return with_measures.select(
        *features.columns,
        "measures.area",
        F.col("measures.x").alias("centroid_x"),
        F.col("measures.y").alias("centroid_y"),
    )


def attach_feature_positions(trips: DataFrame, mapped: DataFrame) -> DataFrame:
    """Add ``pu_feature_pos`` and ``do_feature_pos`` to cleaned trips, with nulls for unmapped zones.

    A geometry can be thousands of times larger than a trip row, so stored trips hold only a foreign key to it.
    """
    lookup = broadcast_if_small(mapped.select("zone_id", "feature_pos"))
    joined = trips
    for prefix in _SIDE_PREFIXES:
        joined = joined.join(
            lookup.toDF(f"{prefix}_zone", f"{prefix}_feature_pos"),
            f"{prefix}_zone",
            "left",
        )
    leading_columns = [
        "pickup_ts",
        "dropoff_ts",
        "pu_zone",
        "do_zone",
        "pu_feature_pos",
        "do_feature_pos",
    ]
    return joined.select(
        *leading_columns,
        *[name for name in trips.columns if name not in leading_columns],
    )


def attach_geometries(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``pu_geometry`` and ``do_geometry`` by joining on the keys from ``attach_feature_positions``."""
    lookup = broadcast_if_small(zones.select("feature_pos", "geometry"))
    joined = trips
    for prefix in _SIDE_PREFIXES:
        join_key = f"{prefix}_feature_pos"
        joined = joined.join(
            lookup.toDF(join_key, f"{prefix}_geometry"), join_key, "left"
        )
    return joined.select(*trips.columns, "pu_geometry", "do_geometry")


def audit_coverage(
    pair_counts: DataFrame, zones: DataFrame, allowlist: DataFrame
) -> DataFrame:
    """Report trip counts, feature count, and allowlist and mapping status for every zone ID in any input."""
    source_dfs = [
        pair_counts.select(
            F.col("pu_zone").alias("zone_id"), F.col("trip_count").alias("pickups")
        ),
        pair_counts.select(
            F.col("do_zone").alias("zone_id"), F.col("trip_count").alias("dropoffs")
        ),
        allowlist.select("zone_id", F.lit(True).alias("listed")),
    ]
    combined = zones.filter(F.isnotnull("zone_id")).select(
        "zone_id", "feature_pos", F.isnotnull("geometry").alias("has_shape")
    )
    for source_df in source_dfs:
        combined = combined.unionByName(source_df, allowMissingColumns=True)
    is_allowlisted = F.count("listed") > 0
    return combined.groupBy("zone_id").agg(
        is_allowlisted.alias("listed"),
        F.count("feature_pos").alias("feature_count"),
        F.zeroifnull(F.sum("pickups")).alias("pickups"),
        F.zeroifnull(F.sum("dropoffs")).alias("dropoffs"),
        (is_allowlisted & F.max_by("has_shape", "feature_pos").eqNullSafe(True)).alias(
            "mapped"
        ),
    )


def neighbours(centroids: DataFrame, radius: float) -> DataFrame:
    """Return ``(zone_id, neighbour_id)`` pairs with centroids at most ``radius`` apart, including self-pairs.

    Centroids are bucketed into a square grid with cells as wide as the radius, and compared only within
    the same or adjacent cells.
    """
    if radius <= 0:
        raise ValueError("The radius must be positive")
    cell_size = radius * (1 + 1e-9)
    cells = centroids.select(
        "zone_id",
        "centroid_x",
        "centroid_y",
        F.floor(F.col("centroid_x") / cell_size).alias("cell_x"),
        F.floor(F.col("centroid_y") / cell_size).alias("cell_y"),
    )
    candidates = cells.toDF(
        "neighbour_id", "neighbour_x", "neighbour_y", "cell_x", "cell_y"
    )
    for axis in ("cell_x", "cell_y"):
        candidates = candidates.withColumn(
            axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1))
        )
    distance = F.hypot(
        F.col("centroid_x") - F.col("neighbour_x"),
        F.col("centroid_y") - F.col("neighbour_y"),
    )
    return (
        cells.join(candidates, ["cell_x", "cell_y"])
        .filter(distance <= radius)
        .select("zone_id", "neighbour_id")
    )
