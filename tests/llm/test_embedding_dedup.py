"""Tests comparing the epsilon grid order join with brute-force pairwise cosine similarity."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from curbcast.llm import embedding_dedup, jobs, jobs_sql
from curbcast.llm.embedding_dedup import find_embedding_duplicates
from tests.llm import brute_force
from tests.support import assert_matches_sql, rows

EDGE_CASE_VECTORS = (
    None,
    [],
    [0, 0],
    [0, -0.0],
    [1, None],
    [1, math.nan],
    [1, math.inf],
    [1, -math.inf],
)


def embeddings(table_of, records):
    ids = [vec_id for vec_id, _ in records]
    vectors = [vector for _, vector in records]
    conflicting_cols = dict.fromkeys(
        ("node", "vector", "n_links", "kept", "copies"), pa.array(ids, pa.int64())
    )
    return table_of(
        vec_id=pa.array(ids, pa.int64()),
        embedding=pa.array(vectors, pa.list_(pa.float64())),
        **conflicting_cols,
    )


def test_sample_matches_sql(spark, sample_dir):
    assert_matches_sql(
        jobs.similar_embeddings(spark, sample_dir),
        jobs_sql.SIMILAR_EMBEDDINGS,
        sample_dir,
    )


def test_handles_edge_case_vectors_duplicates_and_transitive_matches(table_of):
    arc = [
        [math.cos(angle), math.sin(angle)]
        for angle in (0, 0.3, 0.6, 0.6 + math.acos(0.95) + 1e-9)
    ]
    vectors = dict(
        enumerate(
            [
                *arc,
                [1e300, 0],
                [1e-300, 0],
                [1, 0, 0],
                [2, 0, 0],
                *EDGE_CASE_VECTORS * 2,
            ]
        )
    )
    vectors |= {50: [1] * 1_500, 51: [1] * 1_499 + [2], 52: [1] * 1_100 + [-1] * 400}
    assert rows(
        find_embedding_duplicates(embeddings(table_of, vectors.items()))
    ) == brute_force.similar_vectors(vectors)


def test_counts_duplicate_rows_and_ignores_null_ids(table_of):
    df = embeddings(table_of, [(1, [1, 0]), (2, [1, 0]), (2, [1, 0]), (None, [1, 0])])
    assert rows(find_embedding_duplicates(df)) == [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (2, 2, 1, False),
    ]


def test_prunes_distant_blocks_without_losing_matches(table_of, monkeypatch):
    close_blocks = embedding_dedup._close_blocks
    counts = []

    def spy_close_blocks(step, boxes, epsilon):
        pairs = close_blocks(step, boxes, epsilon)
        counts.extend([boxes.count(), pairs.count()])
        return pairs

    monkeypatch.setattr(embedding_dedup, "_close_blocks", spy_close_blocks)
    rng = np.random.default_rng(0)
    points = rng.normal(size=(2_000, 3)) @ rng.normal(size=(3, 12)) + rng.normal(
        0, 0.1, (2_000, 12)
    )
    vectors = dict(enumerate(points.tolist()))
    actual = find_embedding_duplicates(
        embeddings(table_of, vectors.items()), min_cosine=0.995, block_bytes=50 * 12 * 8
    )
    assert rows(actual) == brute_force.similar_vectors(vectors, 0.995)
    n_blocks, n_pairs = counts
    assert n_blocks >= 40 and n_pairs < n_blocks**2 / 4


def test_handles_skew_from_exact_and_near_duplicates(table_of):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(2_400, 24))
    points[:800] = points[-1]
    points[800:1_600] = points[-1] + rng.normal(0, 0.25, (800, 24))
    vectors = dict(zip(rng.permutation(2_400).tolist(), points.tolist()))
    assert rows(
        find_embedding_duplicates(embeddings(table_of, vectors.items()))
    ) == brute_force.similar_vectors(vectors)


def test_empty_input_returns_no_rows(table_of):
    assert find_embedding_duplicates(embeddings(table_of, [])).collect() == []
