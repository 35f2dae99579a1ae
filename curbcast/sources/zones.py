"""Readers for zone features and the allowlist."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.sources.geojson import is_property_missing, read_geojson

ZONE_PROPERTIES = "feature_pos bigint, location_id string, zone_name string, zone string, borough string"


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """Read zones from a GeoJSON file or a Parquet table, one row per feature.

    Columns: ``feature_pos``, ``zone_id`` (a nullable, non-unique string), ``zone_name``, ``borough`` and
    ``geometry`` (a GeoJSON string or null). GeoJSON features are numbered from 0 unless they have a
    ``feature_pos`` property. Raises if the input has no ``location_id``, since no trip could be joined to a geometry.
    """
    if path.lower().endswith((".geojson", ".json")):
        is_id_missing = is_property_missing(spark, path, "location_id")
        features = read_geojson(spark, path, ZONE_PROPERTIES).withColumns(
            {
                "feature_pos": F.coalesce("feature_pos", "position"),
                "zone_name": F.coalesce("zone_name", "zone"),
            }
        )
    else:
        features = spark.read.parquet(path)
        is_id_missing = "location_id" not in map(str.lower, features.columns)
    if is_id_missing:
        raise ValueError(f"The features of {path} have no location_id")
    zone_id = F.col("location_id").cast("string").alias("zone_id")
    return features.select("feature_pos", zone_id, "zone_name", "borough", "geometry")


def read_allowlist(spark: SparkSession, source: str | Iterable[int]) -> DataFrame:
    """Return the ``zone_id`` values to map and forecast, from explicit IDs or a table's ``location_id`` column."""
    if isinstance(source, str):
        ids = spark.read.parquet(source)
    else:
        id_array = F.lit([int(zone) for zone in source]).cast("array<bigint>")
        ids = spark.range(1).select(F.explode(id_array).alias("location_id"))
    return ids.select(F.col("location_id").cast("string").alias("zone_id"))
