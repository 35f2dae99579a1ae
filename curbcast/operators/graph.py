"""Algorithms on the flow graph, where zones are nodes and interzone trips are weighted edges.

Each iteration joins a per-zone table with the edges. State is checkpointed to shared storage, so query plans
stay short and losing an executor only requires recomputing the iterations since the last checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbcast.operators.counts import PAIR_KEYS, pair_counts
from curbcast.operators.flows import filter_interzone
from curbcast.operators.joins import broadcast_if_small
from curbcast.sources.workspace import (
    materialize,
    materialize_and_measure,
    materialize_as_table,
)

_RESTART_NODE = "restart"
_PAGERANK_CHECKPOINT_INTERVAL = 8


def flow_edges(trips: DataFrame) -> DataFrame:
    """Materialize trip counts per ordered pair of different zones, excluding trips with a null zone."""
    return materialize(pair_counts(filter_interzone(trips)))


def zone_degrees(edges: DataFrame) -> DataFrame:
    """Compute the weighted out-degree (``trips_out``) and in-degree (``trips_in``) of each zone in ``edges``."""
    count = F.col("trip_count")
    zero = F.lit(0).cast("bigint")
    endpoints = F.stack(F.lit(2), "pu_zone", count, zero, "do_zone", zero, count)
    return (
        edges.select(endpoints.alias("zone_id", "trips_out", "trips_in"))
        .groupBy("zone_id")
        .agg(F.sum("trips_out").alias("trips_out"), F.sum("trips_in").alias("trips_in"))
    )


def flow_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return ``zone_degrees`` with ``score``, the weighted PageRank of each zone. Scores sum to 1.

    The random walk follows an edge with probability ``damping``. Otherwise, or at a dangling node, it restarts
    in a random zone. Restarts go through one virtual node, which avoids a global sum in every iteration and
    preserves the zones' relative scores. Iteration stops when no score changes by more than the relative
    ``tolerance`` between two checkpoints.
    """
    if not 0 <= damping < 1:
        raise ValueError("Damping must be at least 0 and below 1")
    zones = materialize(zone_degrees(edges))
    num_zones = zones.count()
    outbound_trips = F.sum("trip_count").over(Window.partitionBy("pu_zone"))
    restart = F.lit(_RESTART_NODE)
    zone = F.col("zone_id")
    restart_prob = F.when(F.col("trips_out") == 0, 1.0).otherwise(1 - damping)
    # The restart node retains half of its score; otherwise a graph of dangling nodes would oscillate.
    reentry_prob = F.lit(0.5 / max(num_zones, 1))
    stack_args = (
        zone,
        restart,
        restart_prob,
        restart,
        zone,
        reentry_prob,
        restart,
        restart,
        reentry_prob,
        zone,
        zone,
        F.lit(0.0),
    )
    virtual_edges = F.stack(F.lit(4), *stack_args)
    transitions = edges.select(
        *PAIR_KEYS, damping * F.col("trip_count") / outbound_trips
    ).union(zones.select(virtual_edges))
    transitions = broadcast_if_small(
        materialize(transitions.toDF("zone_id", "destination", "chance"))
    )

    scores = zones.select("zone_id", F.lit(1.0).alias("score"))
    num_unconverged = num_zones
    while num_unconverged:
        # Pass each node's last checkpointed score along its self-loop, so the convergence check needs no extra job.
        scores = scores.select("zone_id", "score", F.col("score").alias("previous"))
        for _ in range(_PAGERANK_CHECKPOINT_INTERVAL):
            contributions = scores.join(transitions, "zone_id").groupBy(
                F.col("destination").alias("zone_id")
            )
            previous_score = F.max(
                F.when(zone == F.col("destination"), F.col("previous"))
            ).alias("previous")
            scores = contributions.agg(
                F.sum(F.col("score") * F.col("chance")).alias("score"), previous_score
            )
        exceeds_tolerance = F.abs(
            F.col("score") - F.col("previous")
        ) > tolerance * F.col("score")
        scores, metrics = materialize_and_measure(
            scores, F.count_if(exceeds_tolerance).alias("moving")
        )
        num_unconverged = metrics["moving"]
    total_score = scores.filter(zone != restart).select(F.sum("score")).scalar()
    return zones.join(scores.drop("previous"), "zone_id").withColumn(
        "score", F.col("score") / total_score
    )


def find_catchments(edges: DataFrame) -> DataFrame:
    """Link each origin to its top destination, ``next_zone``, and label the connected components as catchments.

    Following links from any zone leads to its catchment's single cycle (or sink). Pointer doubling reaches
    that cycle, and finds its minimum zone ID, in O(log n) joins for n zones.
    """
    top_destination = F.min(F.struct((-F.col("trip_count")).alias("order"), "do_zone"))[
        "do_zone"
    ]
    links = edges.groupBy(F.col("pu_zone").alias("zone_id")).agg(
        top_destination.alias("next_zone")
    )
    zones = zone_degrees(edges).select("zone_id").join(links, "zone_id", "left")
    zone = F.col("zone_id")
    paths = materialize(
        zones.withColumns(
            {"reach": F.coalesce("next_zone", zone), "lowest": zone, "cycle": zone}
        )
    )

    for _ in range(paths.count().bit_length() + 1):
        successors = paths.select("zone_id", "reach", "lowest").toDF(
            "reach", "onward_reach", "onward_lowest"
        )
        doubled_paths = paths.join(successors, "reach").select(
            "zone_id",
            "next_zone",
            F.col("onward_reach").alias("reach"),
            F.least("lowest", "onward_lowest").alias("lowest"),
            F.col("onward_lowest").alias("cycle"),
        )
        paths = materialize_as_table(doubled_paths)

    catchment_window = Window.partitionBy("cycle")
    return paths.select(
        "zone_id",
        "next_zone",
        F.min("zone_id").over(catchment_window).alias("catchment_id"),
        F.count("*").over(catchment_window).alias("catchment_zones"),
    )
