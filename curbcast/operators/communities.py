"""Community detection for service areas: groups of zones that exchange more trips than their volumes predict.

Modularity is optimized greedily, in the style of the Louvain method (Blondel et al., 2008). Starting from
singleton communities, the search alternates between merging communities and moving individual zones, repeating
each while it improves modularity, until neither does. Moves are applied in batches, but only if they cannot cancel
each other's gain. Gains are exact integers, so every step is a strict improvement and the result is deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbcast.sources.workspace import materialize_and_measure, materialize_as_table


def find_communities(edges: DataFrame) -> DataFrame:
    """Return ``zone_trips``, ``community_id`` (its smallest zone ID) and overall ``modularity`` per graph zone."""
    both_directions = F.stack(
        F.lit(2), "pu_zone", "do_zone", "do_zone", "pu_zone"
    ).alias("zone_id", "partner")
    adjacency = edges.select(both_directions, "trip_count")
    total_degree = adjacency.agg(F.sum("trip_count")).first()[0] or 1
    zone_degrees = adjacency.groupBy("zone_id").agg(
        F.sum("trip_count").alias("zone_trips")
    )
    members = _with_community_sizes(
        zone_degrees.withColumn("community", F.col("zone_id"))
    )

    unit_col, next_unit_col = "community", "zone_id"
    steps_without_gain = 0
    while steps_without_gain < 2:
        moves = _select_compatible_moves(
            _best_moves(
                _with_edge_communities(adjacency, members), unit_col, total_degree
            )
        )
        moves, metrics = materialize_and_measure(moves, F.count("*").alias("moves"))
        if not metrics["moves"]:
            steps_without_gain += 1
            unit_col, next_unit_col = next_unit_col, unit_col
            continue
        steps_without_gain = 0
        member_moves = members.join(moves, F.col(unit_col) == F.col("unit"), "left")
        members = _with_community_sizes(
            member_moves.withColumn("community", F.coalesce("target", "community"))
        )

    internal_trips = F.when(
        F.col("community") == F.col("target"), F.col("trip_count")
    ).otherwise(0)
    term = (
        F.sum(internal_trips) / total_degree - (F.sum("trip_count") / total_degree) ** 2
    )
    modularity_terms = (
        _with_edge_communities(adjacency, members)
        .groupBy("community")
        .agg(term.alias("term"))
    )
    return members.select(
        "zone_id",
        "zone_trips",
        F.min("zone_id").over(Window.partitionBy("community")).alias("community_id"),
        modularity_terms.select(F.greatest(F.sum("term"), F.lit(0.0)))
        .scalar()
        .alias("modularity"),
    )


def _exact(count: Column) -> Column:
    return count.cast("decimal(18,0)")


def _with_community_sizes(members: DataFrame) -> DataFrame:
    size = F.sum("zone_trips").over(Window.partitionBy("community"))
    return materialize_as_table(
        members.select(
            "zone_id", "zone_trips", "community", size.alias("community_trips")
        )
    )


def _with_edge_communities(adjacency: DataFrame, members: DataFrame) -> DataFrame:
    """Join each edge to the ``community`` of its zone and the ``target`` community of its ``partner``."""
    partners = members.drop("zone_trips").toDF("partner", "target", "target_trips")
    return adjacency.join(members, "zone_id").join(partners, "partner")


def _best_moves(
    community_edges: DataFrame, unit_col: str, total_degree: int
) -> DataFrame:
    """Find the target community with the largest positive gain for each unit (a zone or a whole community), if any.

    ``gain`` is the increase in modularity, multiplied by half the square of ``total_degree``.
    """
    unit_edges = (
        community_edges.withColumn("unit", F.col(unit_col))
        .groupBy("unit", "community", "community_trips", "target", "target_trips")
        .agg(F.sum("trip_count").alias("shared"))
    )
    unit_window = Window.partitionBy("unit")
    is_internal = F.col("target") == F.col("community")
    unit_trips = F.sum("shared").over(unit_window)
    cut_weight = F.sum(
        F.when(is_internal & F.lit(unit_col == "zone_id"), F.col("shared")).otherwise(0)
    ).over(unit_window)
    size_change = F.col("target_trips") - (F.col("community_trips") - unit_trips)
    gain = _exact(F.col("shared") - cut_weight) * total_degree - _exact(
        unit_trips
    ) * _exact(size_change)
    return (
        unit_edges.withColumns({"unit_trips": unit_trips, "gain": gain})
        .filter(~is_internal & (F.col("gain") > 0))
        .withColumn(
            "choice", F.row_number().over(unit_window.orderBy(F.desc("gain"), "target"))
        )
        .filter(F.col("choice") == 1)
    )


def _select_compatible_moves(moves: DataFrame) -> DataFrame:
    """Return the ``unit`` and ``target`` of moves that still increase modularity when applied together.

    Within a step, a community is either a source or a target, as determined by its highest-gain move. Units that
    leave or join the same community reduce each other's gain, so each move is penalized for the higher-ranked
    ones. The best move overall is always selected.
    """
    roles = F.stack(
        F.lit(2), "community", F.lit("gives"), "target", F.lit("takes")
    ).alias("party", "role")
    gain_window = Window.partitionBy("party").orderBy(F.desc("gain"), "unit")
    preceding_trips = F.sum(F.when(F.col("allowed"), F.col("unit_trips"))).over(
        gain_window
    ) - F.col("unit_trips")
    return (
        moves.select("unit", "target", "unit_trips", "gain", roles)
        .withColumn("allowed", F.col("role") == F.first("role").over(gain_window))
        .withColumn("charge", _exact(F.col("unit_trips")) * _exact(preceding_trips))
        .groupBy("unit", "target", "gain")
        .agg(F.bool_and("allowed").alias("allowed"), F.sum("charge").alias("charge"))
        .filter(F.col("allowed") & (F.col("gain") > F.col("charge")))
        .select("unit", "target")
    )
