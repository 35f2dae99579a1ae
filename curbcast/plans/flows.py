"""Origin-destination flows: trip counts, travel times and graph analyses of the zone network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.functions.times import is_weekend
from curbcast.operators import flows, graph
from curbcast.operators.communities import find_communities
from curbcast.operators.counts import PAIR_KEYS, flow_counts, pair_counts
from curbcast.operators.durations import exact_travel_times
from curbcast.operators.flows import FLOW_PRESETS, FlowSelection
from curbcast.operators.zones import listed, get_mapped_zones
from curbcast.sources.tables import TableReader
from curbcast.sources.workspace import materialize

_LIGHT_PRESET = FLOW_PRESETS["light"]


def od_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the origin-destination matrix: trip counts per ordered zone pair, with reverse-direction counts."""
    return flows.with_reverse_counts(pair_counts(TableReader(spark, data_dir).trips()))


def _load_pairs_and_zones(tables: TableReader) -> tuple[DataFrame, DataFrame]:
    return materialize(pair_counts(tables.trips())), get_mapped_zones(
        tables.zones(), tables.allowlist()
    )


def flow_map(
    spark: SparkSession,
    data_dir: str,
    top_n: int | None = _LIGHT_PRESET.top_n,
    min_trips: int = _LIGHT_PRESET.min_trips,
) -> DataFrame:
    """Return the top flows by trip count as bundled lines between centroids, with width and colour intensity.

    See ``operators.flows.FLOW_PRESETS`` for thresholds suited to the full dataset.
    """
    return flows.flow_map_layer(
        *_load_pairs_and_zones(TableReader(spark, data_dir)),
        FlowSelection(top_n, min_trips),
    )


def flow_map_uncapped(
    spark: SparkSession, data_dir: str, min_trips: int = _LIGHT_PRESET.min_trips
) -> DataFrame:
    """Bundle all mappable flows with at least ``min_trips`` trips into lines, with a flow count per line."""
    return flows.bundle_flows(
        *_load_pairs_and_zones(TableReader(spark, data_dir)),
        FlowSelection(None, min_trips),
    )


def top_destinations_per_zone(
    spark: SparkSession, data_dir: str, top_n: int = 5
) -> DataFrame:
    """Return the top destinations of each pickup zone, with their share of its outbound trips."""
    return flows.top_destinations(
        flow_counts(TableReader(spark, data_dir).trips()), top_n
    )


def top_flows_by_hour(
    spark: SparkSession, data_dir: str, top_n: int = 100
) -> DataFrame:
    """Return the top flows between allowlisted zones per hour of day, separately for weekdays and weekends."""
    tables = TableReader(spark, data_dir)
    time_keys = [
        is_weekend("pickup_ts").alias("is_weekend"),
        F.hour("pickup_ts").alias("hour_of_day"),
    ]
    hourly_flows = flow_counts(
        tables.trips().filter(F.isnotnull("pickup_ts")), *time_keys
    )
    return flows.rank_flows(
        listed(hourly_flows, tables.allowlist(), *PAIR_KEYS),
        top_n,
        "is_weekend",
        "hour_of_day",
    )


def flow_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact minimum, median, 90th-percentile and maximum travel time per zone pair."""
    return exact_travel_times(TableReader(spark, data_dir).trips())


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's PageRank in the flow graph, with edges weighted by trip count."""
    return graph.flow_rank(graph.flow_edges(TableReader(spark, data_dir).trips()))


def zone_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catchment areas: connected components of the graph linking each zone to its top destination."""
    return graph.find_catchments(graph.flow_edges(TableReader(spark, data_dir).trips()))


def flow_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities (service areas): groups of zones with more internal trips than expected."""
    return find_communities(graph.flow_edges(TableReader(spark, data_dir).trips()))
