"""Flows between zones, computed from trip counts per origin-destination pair."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbcast.functions.geometry import line_geojson, snap_to_grid
from curbcast.functions.numbers import intensity, line_width
from curbcast.operators.counts import PAIR_KEYS, total_trips
from curbcast.operators.zones import with_centroids
from curbcast.sources.workspace import materialize

_SNAPPED_COLUMNS = {"pu_x": "from_x", "pu_y": "from_y", "do_x": "to_x", "do_y": "to_y"}
_IPF_CHECKPOINT_INTERVAL = 5


@dataclass(frozen=True)
class FlowSelection:
    """Flow map filter: the ``top_n`` largest flows with at least ``min_trips`` trips. ``None`` means no limit."""

    top_n: int | None
    min_trips: int

    def __post_init__(self) -> None:
        if self.top_n is not None and self.top_n < 0:
            raise ValueError("top_n must not be negative")


# "overview" and "detailed" suit a year of trips in a large city; "light" suits samples and small cities.
FLOW_PRESETS = {
    "overview": FlowSelection(top_n=100, min_trips=50_000),
    "detailed": FlowSelection(top_n=200, min_trips=30_000),
    "light": FlowSelection(top_n=200, min_trips=10),
}


def filter_interzone(df: DataFrame) -> DataFrame:
    """Filter to rows whose pickup and dropoff zones are non-null and different."""
    return df.filter(F.col("pu_zone") != F.col("do_zone"))


def _flow_sort_order() -> list[Column | str]:
    return [F.desc("trip_count"), *PAIR_KEYS]


def _trip_count_bounds(flows: DataFrame) -> tuple[Column, Column]:
    bounds = flows.select(F.array(F.min("trip_count"), F.max("trip_count"))).scalar()
    return bounds[0], bounds[1]


def with_reverse_counts(pairs: DataFrame) -> DataFrame:
    """Add ``reverse_count``, the trip count in the opposite direction, and the difference ``net_trips``."""
    bidirectional_count = F.sum("trip_count").over(
        Window.partitionBy(F.least(*PAIR_KEYS), F.greatest(*PAIR_KEYS))
    )
    is_self_loop = F.col("pu_zone") == F.col("do_zone")
    reverse_count = F.when(is_self_loop, F.col("trip_count")).otherwise(
        bidirectional_count - F.col("trip_count")
    )
    return pairs.withColumn("reverse_count", reverse_count).withColumn(
        "net_trips", F.col("trip_count") - F.col("reverse_count")
    )


def select_map_flows(pairs: DataFrame, mapped: DataFrame, min_trips: int) -> DataFrame:
    """Select interzone flows with at least ``min_trips`` trips and add their origin and destination centroids.

    Both zones must be in ``mapped`` and appear as an origin in ``pairs``, even if only below ``min_trips``.
    """
    origins = pairs.select(F.col("pu_zone").alias("zone_id"))
    mapped_origins = with_centroids(mapped.join(origins, "zone_id", "left_semi"))
    centroids = materialize(
        mapped_origins.select("zone_id", "centroid_x", "centroid_y")
    ).dropna()
    return (
        filter_interzone(pairs)
        .filter(F.col("trip_count") >= min_trips)
        .join(centroids.toDF("pu_zone", "from_x", "from_y"), "pu_zone")
        .join(centroids.toDF("do_zone", "to_x", "to_y"), "do_zone")
    )


def bundle_flows(
    pairs: DataFrame, mapped: DataFrame, selection: FlowSelection
) -> DataFrame:
    """Aggregate the selected flows into flow map lines. ``pairs`` is read twice, so materialize it first.

    Line width scales with trip count. Flows whose endpoints snap to the same grid points would overlap, so
    they are merged into one bundle with their total ``trip_count``, mean ``linewidth`` and ``flow_count``.
    A bundle takes the zone keys and coordinates of its first flow: the largest when ``top_n`` is set,
    otherwise the first in zone key order.
    """
    flows = select_map_flows(pairs, mapped, selection.min_trips)
    precedence = F.lit(0)
    if selection.top_n is not None:
        flows = flows.orderBy(*_flow_sort_order()).limit(selection.top_n)
        precedence = -F.col("trip_count")
    flows = materialize(flows)
    first_flow_columns = [*PAIR_KEYS, *_SNAPPED_COLUMNS.values()]
    bundles = (
        flows.withColumn(
            "linewidth", line_width(F.col("trip_count"), *_trip_count_bounds(flows))
        )
        .groupBy(
            *[
                snap_to_grid(F.col(source)).alias(snapped)
                for snapped, source in _SNAPPED_COLUMNS.items()
            ]
        )
        .agg(
            total_trips(),
            F.avg("linewidth").alias("linewidth"),
            F.min(F.struct(precedence.alias("precedence"), *first_flow_columns)).alias(
                "lead"
            ),
            F.count("*").alias("flow_count"),
        )
    )
    return bundles.select("*", "lead.*").select(
        *PAIR_KEYS,
        *_SNAPPED_COLUMNS,
        "trip_count",
        "linewidth",
        *_SNAPPED_COLUMNS.values(),
        "flow_count",
    )


def flow_map_layer(
    pairs: DataFrame, mapped: DataFrame, selection: FlowSelection
) -> DataFrame:
    """Build flow bundles with a colour ``intensity`` from 0 (fewest trips) to 1 (most trips)."""
    bundles = materialize(bundle_flows(pairs, mapped, selection).drop("flow_count"))
    return bundles.withColumn(
        "intensity", intensity(F.col("trip_count"), *_trip_count_bounds(bundles))
    )


def with_lines(bundles: DataFrame) -> DataFrame:
    """Add ``geometry``, the GeoJSON line from each bundle's origin to its destination."""
    return bundles.withColumn("geometry", line_geojson(*_SNAPPED_COLUMNS.values()))


def rank_flows(pairs: DataFrame, top_n: int, *group_keys: str) -> DataFrame:
    """Return each group's ``top_n`` pairs by trip count, with ``flow_rank`` and a ``linewidth`` scaled among them."""
    if not group_keys:
        pairs = pairs.orderBy(*_flow_sort_order()).limit(top_n)
    window = Window.partitionBy(*group_keys)
    rank = F.row_number().over(window.orderBy(*_flow_sort_order()))
    ranked = pairs.select(
        *group_keys, rank.alias("flow_rank"), *PAIR_KEYS, "trip_count"
    )
    width = line_width(
        F.col("trip_count"),
        F.min("trip_count").over(window),
        F.max("trip_count").over(window),
    )
    return ranked.filter(F.col("flow_rank") <= top_n).withColumn("linewidth", width)


def top_destinations(flows: DataFrame, top_n: int) -> DataFrame:
    """Return each origin's ``top_n`` destinations from ``flow_counts``, with their share of its outbound trips."""
    origin_window = Window.partitionBy("pu_zone")
    rank_window = origin_window.orderBy(F.desc("trip_count"), "do_zone")
    outbound_trips = F.sum("trip_count").over(origin_window)
    ranked = flows.select(
        "pu_zone",
        F.row_number().over(rank_window).alias("destination_rank"),
        "do_zone",
        "trip_count",
        (F.col("trip_count") / outbound_trips).alias("share"),
        (F.sum("trip_count").over(rank_window) / outbound_trips).alias(
            "cumulative_share"
        ),
    )
    return ranked.filter(F.col("destination_rank") <= top_n)


def balance_flows(
    pairs: DataFrame, origins: DataFrame, destinations: DataFrame, iterations: int
) -> DataFrame:
    """Scale observed flows to new zone totals by iterative proportional fitting.

    ``origins`` and ``destinations`` contain a ``zone_id`` and a positive ``target``; pairs missing either
    target are dropped. Each iteration fits the destinations and then the origins, so the origin targets are
    met exactly. The result adds ``projected_daily_trips``.
    """
    projected_col = "projected_daily_trips"
    od_matrix = (
        pairs.join(
            origins.select("zone_id", "target").toDF("pu_zone", "pu_zone_target"),
            "pu_zone",
        )
        .join(
            destinations.select("zone_id", "target").toDF("do_zone", "do_zone_target"),
            "do_zone",
        )
        .withColumn(projected_col, F.col("trip_count").cast("double"))
    )
    scaling_exprs = [
        F.col(projected_col)
        * F.col(f"{zone_col}_target")
        / F.sum(projected_col).over(Window.partitionBy(zone_col))
        for zone_col in ("do_zone", "pu_zone")
    ]
    for iteration in range(iterations):
        if iteration % _IPF_CHECKPOINT_INTERVAL == 0:
            od_matrix = materialize(od_matrix)
        for scaling_expr in scaling_exprs:
            od_matrix = od_matrix.withColumn(projected_col, scaling_expr)
    return od_matrix.select(*PAIR_KEYS, "trip_count", projected_col)
