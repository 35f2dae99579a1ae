"""Tests for distributed and task-local union-find."""

from __future__ import annotations

import random

import numpy as np

from curbcast.llm import forest
from curbcast.llm.components import union_find
from tests.llm import brute_force
from tests.support import rows


def test_union_find_handles_long_chains_stars_and_random_edges(table_of):
    rng = random.Random(0)
    shuffled = rng.sample(range(1000, 1100), 100)
    edges = [(node, node + 1) for node in range(-50, 50)] + list(
        zip(shuffled, shuffled[1:])
    )
    edges += [(2999, leaf) for leaf in range(2000, 2500)] + [(7000, 7000), (0, 1)]
    edges += [tuple(rng.sample(range(4000, 4300), 2)) for _ in range(150)]
    expected = brute_force.connected_components(
        {node for edge in edges for node in edge}, edges
    )
    src_nodes, dst_nodes = map(list, zip(*edges))
    actual = rows(union_find(table_of(node=src_nodes, other=dst_nodes)))
    assert actual == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_spanning_edges_preserve_components_in_bounded_memory(monkeypatch):
    monkeypatch.setattr(forest, "_MAX_BUFFERED_LINKS", 200)
    rng = np.random.default_rng(0)
    batches = [rng.integers(0, 30, (2, 100)) for _ in range(20)] + [
        rng.integers(50, 2000, (2, 90)) for _ in range(9)
    ]
    all_edges = np.hstack(batches)
    spanning_edges = np.hstack(list(forest.spanning_edges(batches)))
    assert spanning_edges.shape[1] < 900
    assert brute_force.connected_components(
        all_edges.flat, spanning_edges.T
    ) == brute_force.connected_components(all_edges.flat, all_edges.T)
