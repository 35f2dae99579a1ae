"""Reduce a task's edges to a spanning forest, so a group of n similar rows needs O(n) edges instead of O(n^2)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

Edges = tuple[np.ndarray, np.ndarray]

_MAX_BUFFERED_LINKS = 1 << 20


def spanning_edges(edge_batches: Iterable[Edges]) -> Iterator[Edges]:
    """Yield a reduced edge set with the same connected components as ``edge_batches``, using bounded memory."""
    buffer: list[Edges] = []
    n_buffered = 0
    for edges in edge_batches:
        buffer.append(edges)
        n_buffered += len(edges[0])
        if n_buffered > _MAX_BUFFERED_LINKS:
            buffer = [_to_star_edges(buffer)]
            n_buffered = len(buffer[0][0])
            if n_buffered > _MAX_BUFFERED_LINKS // 2:
                yield buffer.pop()
                n_buffered = 0
    if n_buffered:
        yield _to_star_edges(buffer)


def _to_star_edges(edge_batches: list[Edges]) -> Edges:
    """Return one edge from each non-root node to its root, the smallest node in its connected component."""
    nodes, endpoints = np.unique(
        np.concatenate(edge_batches, axis=1), return_inverse=True
    )
    left, right = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
        left, right = root[left], root[right]
        left, right = left[left != right], right[left != right]
    is_non_root = root != np.arange(len(nodes))
    return nodes[is_non_root], nodes[root[is_non_root]]
