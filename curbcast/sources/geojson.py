"""Read and write GeoJSON feature collections.

A collection is one JSON document, so a single task reads or writes it. This is acceptable for zone geometries
and map layers, whose size does not depend on the number of trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.sources.files import FileSystemClient

_COLLECTION_HEADER = '{"type":"FeatureCollection","features":['
_COLLECTION_FOOTER = "]}"


def read_geojson(spark: SparkSession, path: str, properties_ddl: str) -> DataFrame:
    """Return one row per feature with its ``position``, the properties in ``properties_ddl``, and ``geometry``.

    Geometry stays a JSON string because polygons and multipolygons nest differently. Fails on a malformed file.
    """
    schema = (
        f"features array<struct<properties struct<{properties_ddl}>, geometry string>>"
    )
    collection = spark.read.json(path, schema=schema, multiLine=True, mode="FAILFAST")
    features = collection.select(F.posexplode("features").alias("position", "feature"))
    return features.select("position", "feature.properties.*", "feature.geometry")


def is_property_missing(spark: SparkSession, path: str, name: str) -> bool:
    """Return whether the file has features but none has the property. A null value counts as present."""
    schema = "features array<struct<properties map<string, string>>>"
    features = spark.read.json(
        path, schema=schema, multiLine=True, mode="FAILFAST"
    ).select(F.inline("features"))
    total_count, present_count = features.agg(
        F.count("*"), F.count_if(F.map_contains_key("properties", name))
    ).first()
    return total_count > 0 and present_count == 0


def write_geojson(features: DataFrame, path: str, order_by: list[str]) -> None:
    """Create or overwrite a GeoJSON file. ``geometry`` holds a GeoJSON string; other columns become properties."""
    spark = features.sparkSession
    properties = F.struct(*[name for name in features.columns if name != "geometry"])
    feature_json = F.concat(
        F.lit('{"type":"Feature","properties":'),
        F.to_json(properties, {"ignoreNullFields": "false"}),
        F.lit(',"geometry":'),
        F.coalesce("geometry", F.lit("null")),
        F.lit("}"),
    )
    body_df = features.select(
        F.lit(1).alias("part"),
        feature_json.alias("line"),
        F.struct(*order_by).alias("order"),
    )
    header_footer_df = spark.range(1, numPartitions=1).select(
        F.stack(
            F.lit(2),
            F.lit(0),
            F.lit(_COLLECTION_HEADER),
            F.lit(2),
            F.lit(_COLLECTION_FOOTER),
        ).alias("part", "line")
    )
    lines_df = body_df.unionByName(
        header_footer_df, allowMissingColumns=True
    ).repartition(1)
    needs_comma = (F.monotonically_increasing_id() > 1) & (F.col("part") == 1)
    output_df = lines_df.sortWithinPartitions("part", "order").select(
        F.concat(F.when(needs_comma, ",").otherwise(""), "line")
    )
    FileSystemClient(spark).write_single_file(
        path, lambda staging_dir: output_df.write.text(staging_dir, compression="none")
    )
