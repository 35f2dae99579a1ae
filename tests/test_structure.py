"""Tests for graph and clustering jobs, verified by brute force."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from curbcast.operators import graph
from curbcast.operators.clusters import cluster_profiles, pickup_profiles
from curbcast.operators.communities import find_communities
from curbcast.plans import flows, series
from curbcast.plans.shared_sql import TRIP_ENDS
from tests.support import query_duckdb, rows
from tests.town import generate_typical_trips, trip


@pytest.fixture
def edges_of(spark):
    def make_edges(counts):
        edge_rows = [
            (str(origin), str(destination), count)
            for (origin, destination), count in counts.items()
        ]
        edges = spark.createDataFrame(
            edge_rows, "pu_zone string, do_zone string, trip_count bigint"
        )
        return edges.coalesce(2).checkpoint()

    return make_edges


def test_pagerank_on_star_graph_with_dangling_nodes(edges_of):
    scores = dict(
        rows(
            graph.flow_rank(edges_of({(0, spoke): 1 for spoke in range(1, 21)})),
            "zone_id",
            "score",
        )
    )
    assert scores["0"] == pytest.approx(1 / 21.85, rel=1e-8)
    assert sum(scores.values()) == pytest.approx(1)


def test_catchments_follow_long_chains_and_cycles(edges_of):
    chain = {(zone, zone + 1): 2 for zone in range(100, 120)}
    cycle = {(200 + step, 200 + (step + 1) % 7): 2 for step in range(7)}
    catchments = graph.find_catchments(
        edges_of({**chain, **cycle, (100, 200): 1, (203, 9): 2})
    )
    assert set(rows(catchments, "catchment_id", "catchment_zones")) == {
        ("100", 21),
        ("200", 7),
        ("9", 1),
    }


def assert_no_better_grouping(result, counts):
    """Assert that the reported modularity is correct and that no single-zone move or community merge increases it."""
    zones = {row.zone_id: position for position, row in enumerate(result)}
    weights = np.zeros((len(zones), len(zones)))
    for (origin, destination), count in counts.items():
        weights[zones[str(origin)], zones[str(destination)]] += count
    weights += weights.T
    assert list(weights.sum(axis=1)) == [row.zone_trips for row in result]
    modularity_matrix = (
        weights / weights.sum()
        - np.outer(weights.sum(axis=0), weights.sum(axis=0)) / weights.sum() ** 2
    )
    labels = np.array([row.community_id for row in result], dtype=object)

    def modularity(assignment):
        return modularity_matrix[assignment[:, None] == assignment].sum()

    assert all(
        row.community_id == min(np.array(list(zones))[labels == row.community_id])
        for row in result
    )
    labels = np.unique(labels, return_inverse=True)[1]
    assert [row.modularity for row in result] == pytest.approx(
        [modularity(labels)] * len(result), abs=1e-12
    )
    merges = [
        np.where(labels == a, b, labels)
        for a, b in itertools.combinations(set(labels), 2)
    ]
    moves = [
        np.where(np.arange(len(zones)) == zone, b, labels)
        for zone in zones.values()
        for b in set(labels)
    ]
    assert max(map(modularity, merges + moves)) <= modularity(labels) + 1e-12


def _random_graph(seed):
    rng = random.Random(seed)
    return {
        tuple(rng.sample(range(14), 2)): rng.choice((1, 1, 5, 10**12))
        for _ in range(30)
    }


@pytest.mark.parametrize(
    "counts",
    [{(1, 2): 3}, {(zone, (zone + 1) % 8): 1 for zone in range(8)}, _random_graph(1)],
    ids=["one edge", "ring of ties", "huge counts"],
)
def test_communities_are_a_local_optimum(edges_of, counts):
    assert_no_better_grouping(find_communities(edges_of(counts)).collect(), counts)


def test_community_detection_finds_service_areas_in_sample_data(spark, sample_dir):
    result = flows.flow_communities(spark, sample_dir).collect()
    od_counts = query_duckdb(
        sample_dir,
        "SELECT pulocationid AS a, dolocationid AS b, count(*) FROM trips WHERE a <> b GROUP BY ALL",
    )
    assert_no_better_grouping(
        result,
        {
            (origin, destination): count
            for origin, destination, count in od_counts.values
        },
    )
    assert result[0].modularity > 0.25


def test_clusters_are_a_fixed_point_of_weighted_k_means(spark, large_sample_dir):
    result = (
        series.zone_profile_clusters(spark, large_sample_dir)
        .toPandas()
        .set_index("zone_id")
        .sort_index()
    )
    hourly_counts = query_duckdb(
        large_sample_dir,
        f"WITH {TRIP_ENDS} SELECT zone_id, isodow(ts) * 24 + hour(ts) AS hour, count(*) AS trips "
        "FROM ends WHERE side = 'pickup' AND ts IS NOT NULL GROUP BY ALL",
    )
    counts = hourly_counts.pivot(
        index="zone_id", columns="hour", values="trips"
    ).fillna(0)
    assert counts.sum(axis=1).to_dict() == result["pickups"].to_dict()

    def squared_distances(members):
        return (
            (
                counts.div(result["pickups"], axis=0)
                - members.sum() / members.values.sum()
            )
            ** 2
        ).sum(axis=1)

    clusters = dict(list(counts.groupby(result["cluster_id"])))
    assert len(clusters) == 4 and all(
        cluster_id == members.index.min() for cluster_id, members in clusters.items()
    )
    min_sq_distances = np.min(
        [squared_distances(members) for members in clusters.values()], axis=0
    )
    np.testing.assert_allclose(result["squared_distance"], min_sq_distances, rtol=1e-9)
    assert result["pickups"] @ min_sq_distances < 0.5 * (
        result["pickups"] @ squared_distances(counts)
    )


def test_cluster_count_is_capped_by_distinct_profiles(spark, folder_with):
    trips = [
        trip("2024-01-01 08:00", 4),
        trip("2024-01-08 08:00", 100),
        trip("2024-01-15 08:00", 100),
    ]
    trips += [trip("2024-01-06 23:00", 7), trip(None, 9)]
    assert rows(series.zone_profile_clusters(spark, folder_with(trips=trips))) == [
        ("100", 2, "100", 0.0),
        ("4", 1, "100", 0.0),
        ("7", 1, "7", 0.0),
    ]


def test_clustering_raises_when_not_converged(trips_of):
    with pytest.raises(RuntimeError, match="still moved"):
        cluster_profiles(
            pickup_profiles(trips_of(generate_typical_trips("2024-01", 200))),
            clusters=3,
            max_iterations=1,
        )


@pytest.mark.parametrize("job", [flows.flow_communities, series.zone_profile_clusters])
def test_empty_input_returns_no_groups(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
