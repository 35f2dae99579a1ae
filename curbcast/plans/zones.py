"""Jobs for the zone dimension: geometries, centroids and trip coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.functions.geometry import (
    geometry_type,
    parse_shape,
    shape_stats,
    snap_to_grid,
)
from curbcast.operators.counts import pair_counts
from curbcast.operators.zones import audit_coverage, flag_allowlisted, with_centroids
from curbcast.sources.geojson import write_geojson
from curbcast.sources.stored import overwrite_table
from curbcast.sources.tables import TableReader
from curbcast.sources.workspace import materialize, new_scratch_path
from curbcast.sources.zones import read_zones


def geojson_zone_scan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the zones as GeoJSON and return each feature's polygon, hole and vertex counts and bounding box.

    The file is read back and saved as a table whose ``shape`` column holds nested polygons, rings and vertices.
    """
    tables = TableReader(spark, data_dir)
    output = output or new_scratch_path(spark, "zones")
    write_geojson(
        tables.raw("zone_features"), f"{output}/zones.geojson", ["feature_pos"]
    )

    features = flag_allowlisted(
        read_zones(spark, f"{output}/zones.geojson"), tables.allowlist()
    )
    geometry = F.col("geometry")
    parsed_df = features.withColumns(
        {"shape_type": geometry_type(geometry), "shape": parse_shape(geometry)}
    )
    stored_df = overwrite_table(parsed_df.drop("geometry"), f"{output}/zones")
    return stored_df.withColumns(shape_stats(F.col("shape"))).drop("shape")


def zone_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's planar area, centroid, and the grid-snapped centroid used to bundle its flows."""
    return with_centroids(TableReader(spark, data_dir).zones()).select(
        "feature_pos",
        "zone_id",
        "area",
        "centroid_x",
        "centroid_y",
        snap_to_grid(F.col("centroid_x")).alias("snap_x"),
        snap_to_grid(F.col("centroid_y")).alias("snap_y"),
    )


def zone_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit zone IDs across trips, geometries and the allowlist for typos, duplicate features and unmapped demand."""
    tables = TableReader(spark, data_dir)
    return audit_coverage(
        materialize(pair_counts(tables.trips())), tables.zones(), tables.allowlist()
    )
