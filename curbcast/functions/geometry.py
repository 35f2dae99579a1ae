"""Planar geometry on nested arrays.

A *shape* is an array of polygons, a polygon is an array of closed rings (exterior first, then holes), and a
ring is an array of ``[x, y]`` vertices. Pass shapes as plain columns: these expressions reference them repeatedly.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

POLYGON_TYPE = "array<array<array<double>>>"
SNAP_DECIMALS = 4

# Sums accumulated over edges. Only the signed sums change sign with a ring's winding order.
_SIGNED_SUMS = ("twice_area", "moment_x", "moment_y")
_UNSIGNED_SUMS = ("sum_x", "sum_y", "vertices", "length")


def geometry_type(geojson: Column) -> Column:
    return F.from_json(geojson, "type string")["type"]


def parse_shape(geojson: Column) -> Column:
    """Parse a GeoJSON Polygon or MultiPolygon into a shape; return null for any other input."""
    geom_type = geometry_type(geojson)
    polygon = F.from_json(geojson, f"coordinates {POLYGON_TYPE}")["coordinates"]
    polygons = F.from_json(geojson, f"coordinates array<{POLYGON_TYPE}>")["coordinates"]
    return F.when(geom_type == "Polygon", F.array(polygon)).when(
        geom_type == "MultiPolygon", polygons
    )


def shape_stats(shape: Column) -> dict[str, Column]:
    """Return a shape's polygon, hole and vertex counts, and its bounding box."""
    rings = F.flatten(shape)
    vertices = F.flatten(rings)
    xs = F.transform(vertices, lambda vertex: vertex[0])
    ys = F.transform(vertices, lambda vertex: vertex[1])
    return {
        "polygon_count": F.array_size(shape),
        "hole_count": F.array_size(rings) - F.array_size(shape),
        "vertex_count": F.array_size(vertices),
        "min_x": F.array_min(xs),
        "min_y": F.array_min(ys),
        "max_x": F.array_max(xs),
        "max_y": F.array_max(ys),
    }


def area_and_centroid(shape: Column) -> Column:
    """Compute ``struct<area, x, y>`` with the shoelace formula, subtracting holes regardless of winding order.

    Coordinates are taken relative to the shape's first vertex to avoid losing precision for small zones far
    from (0, 0). An area within the rounding error of the coordinates is treated as zero, and the centroid
    then falls back to the mean of the vertices, excluding closing vertices.
    """
    origin = F.get(F.get(F.get(shape, 0), 0), 0)

    def polygon_sums(polygon: Column) -> Column:
        return F.transform(
            polygon,
            lambda ring, ring_index: _ring_sums(ring, origin, is_hole=ring_index > 0),
        )

    def finalize(sums: Column) -> Column:
        tolerance = (
            4
            * sys.float_info.epsilon
            * (F.abs(origin[0]) + F.abs(origin[1]) + sums.length)
            * sums.length
        )
        has_area = F.abs(sums.twice_area) > tolerance

        def centroid_offset(moment: Column, vertex_sum: Column) -> Column:
            vertex_mean = F.try_divide(vertex_sum, sums.vertices)
            return F.when(has_area, moment / (3 * sums.twice_area)).otherwise(
                vertex_mean
            )

        return F.struct(
            F.when(has_area, sums.twice_area / 2).otherwise(0.0).alias("area"),
            (origin[0] + centroid_offset(sums.moment_x, sums.sum_x)).alias("x"),
            (origin[1] + centroid_offset(sums.moment_y, sums.sum_y)).alias("y"),
        )

    return F.aggregate(
        F.flatten(F.transform(shape, polygon_sums)), _zero_sums(), _add_sums, finalize
    )


def _zero_sums() -> Column:
    return F.struct(*[F.lit(0.0).alias(name) for name in _SIGNED_SUMS + _UNSIGNED_SUMS])


def _add_sums(left: Column, right: Column) -> Column:
    return F.struct(
        *[
            (left[name] + right[name]).alias(name)
            for name in _SIGNED_SUMS + _UNSIGNED_SUMS
        ]
    )


def _ring_sums(ring: Column, origin: Column, is_hole: Column) -> Column:
    def edge_terms(start: Column, end: Column) -> Column:
        x0, y0, x1, y1 = (
            vertex[axis] - origin[axis] for vertex in (start, end) for axis in (0, 1)
        )
        cross = x0 * y1 - x1 * y0
        return F.struct(
            cross.alias("twice_area"),
            ((x0 + x1) * cross).alias("moment_x"),
            ((y0 + y1) * cross).alias("moment_y"),
            x0.alias("sum_x"),
            y0.alias("sum_y"),
            F.lit(1.0).alias("vertices"),
            F.hypot(x1 - x0, y1 - y0).alias("length"),
        )

    def normalize_winding(sums: Column) -> Column:
        sign = F.signum(sums.twice_area) * F.when(is_hole, -1.0).otherwise(1.0)
        signed_sums = [(sign * sums[name]).alias(name) for name in _SIGNED_SUMS]
        return F.struct(
            *signed_sums, *[sums[name].alias(name) for name in _UNSIGNED_SUMS]
        )

    edge_count = F.greatest(F.size(ring) - 1, F.lit(0))
    edges = F.zip_with(
        F.slice(ring, 1, edge_count), F.slice(ring, 2, edge_count), edge_terms
    )
    return F.aggregate(edges, _zero_sums(), _add_sums, normalize_winding)


def snap_to_grid(coordinate: Column) -> Column:
    """Snap a coordinate to the flow-bundling grid (about 10 m), rounding half away from zero."""
    return F.round(coordinate, SNAP_DECIMALS)


def line_geojson(from_x: str, from_y: str, to_x: str, to_y: str) -> Column:
    """Serialize the straight line between two points as a GeoJSON LineString."""
    endpoints = F.array(F.array(from_x, from_y), F.array(to_x, to_y))
    return F.to_json(
        F.struct(F.lit("LineString").alias("type"), endpoints.alias("coordinates"))
    )
