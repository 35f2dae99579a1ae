"""Tests comparing fuzzy line deduplication with exact pairwise Jaccard similarity."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from curbcast.llm import jobs, line_dedup, staging
from curbcast.llm.line_dedup import remove_repeated_lines
from curbcast.llm.minhash import SKETCH, MinHash
from curbcast.sources.workspace import materialize
from tests.llm import brute_force
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_near_duplicate,
    generate_prose,
    read_texts,
)
from tests.support import rows


class SingleBucketHasher(MinHash):
    """Assigns all lines to one LSH bucket so the result depends only on candidate verification."""

    def band_keys(self, lines):
        return lines.drop("line").withColumn("bands", F.array(F.lit(0).cast("bigint")))


def jaccard(left: str, right: str) -> float:
    a = brute_force.shingles(left)
    b = brute_force.shingles(right)
    return len(a & b) / len(a | b)


def test_sample_dedup_has_high_recall_and_no_false_positives(spark, sample_dir):
    actual, expected = (
        {(doc_id, line) for doc_id, lines in removed for line in lines}
        for removed in (
            rows(jobs.repeated_lines(spark, sample_dir), "doc_id", "removed"),
            brute_force.repeated_lines(read_texts(sample_dir)).items(),
        )
    )
    assert actual <= expected and len(actual) > 0.998 * len(expected) > 500


def test_handles_edge_cases_without_python_udfs_or_cross_joins(
    docs_of, monkeypatch, capsys
):
    run_step = staging._run_step
    monkeypatch.setattr(
        staging,
        "_run_step",
        lambda persist, step: step.explain() or run_step(persist, step),
    )
    line = generate_prose(40)
    long_line = generate_prose(30_000, "long")
    texts = {
        1: f"{line}\n\nMenu\nMenu\n",
        2: f"Menu\n\n{make_near_duplicate(line, 1)}\nmenu",
        3: long_line,
        4: make_near_duplicate(long_line, 9),
        5: None,
    }
    texts |= dict(enumerate(EDGE_CASE_TEXTS * 2, start=10))
    deduped = remove_repeated_lines(docs_of(texts, (1, texts[1]), (None, "Menu")))
    actual = rows(deduped)
    assert actual[:6] == [
        *[(1, f"{line}\n\nMenu\n", [3])] * 2,
        (2, "\nmenu", [0, 2]),
        (3, long_line, []),
        (4, "", [0]),
        (5, "", []),
    ]
    assert {
        doc_id: removed for doc_id, *_, removed in actual
    } == brute_force.repeated_lines(texts)
    deduped.explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_skewed_bucket_finds_and_verifies_all_matches(docs_of, monkeypatch):
    monkeypatch.setattr(line_dedup, "_PIVOT_GROWTH", 12)
    chain = [generate_prose(50)]
    for seed in range(25):
        chain.append(make_near_duplicate(chain[-1], 2, seed))
    lines = chain + [
        make_near_duplicate(generate_prose(30, seed % 3), 1 + seed % 4, seed)
        for seed in range(90)
    ]
    texts = dict(enumerate(lines))
    actual = dict(
        rows(
            remove_repeated_lines(docs_of(texts), SingleBucketHasher()),
            "doc_id",
            "removed",
        )
    )
    assert jaccard(chain[0], chain[-1]) < 0.5 and actual == brute_force.repeated_lines(
        texts
    )


@pytest.fixture(scope="module")
def pairs():
    """Return near-duplicate line pairs of varying length, with similarities above and below the threshold."""
    lines = [generate_prose(3 + seed % 60, seed) for seed in range(3_000)]
    return [
        (line, line[: -max(1, (len(line) - 7) * (14 + seed % 9) // 100)])
        for seed, line in enumerate(lines)
    ]


def test_similarity_is_exact_over_character_shingles(table_of, pairs):
    pairs = [
        *pairs[:300],
        ("abcdefghijkl", "abcdefghijk"),
        ("😀" * 7 + "abcde", "😀" * 7 + "abcd"),
        ("ab\r", "ab"),
    ]
    lines = table_of(
        node=list(range(2 * len(pairs))), line=[line for pair in pairs for line in pair]
    )
    candidates = lines.where("node % 2 = 0").selectExpr("node", "node + 1 AS other")
    similarities = {2 * i: jaccard(*pair) for i, pair in enumerate(pairs)}
    actual = rows(MinHash().verify(candidates, lines), "node", "is_similar")
    assert actual == [
        (node, similarity >= 0.8) for node, similarity in similarities.items()
    ]

    sketches = materialize(MinHash().sketches(lines))
    other_sketches = sketches.toDF("other", *(f"other_{name}" for name in SKETCH))
    sketch_pairs = candidates.join(sketches, "node").join(other_sketches, "other")
    prefiltered_nodes = {
        node
        for (node,) in rows(
            sketch_pairs.where(MinHash().may_be_similar("other_")), "node"
        )
    }
    assert (
        {node for node, is_similar in actual if is_similar}
        <= prefiltered_nodes
        < set(similarities)
    )


def test_banding_finds_pairs_just_above_the_threshold(table_of, pairs):
    lines = [line for pair in pairs if jaccard(*pair) >= 0.8 for line in pair]
    bands = [
        set(keys)
        for _, keys in rows(
            MinHash().band_keys(table_of(node=list(range(len(lines))), line=lines))
        )
    ]
    shares_band = [bool(left & right) for left, right in zip(bands[::2], bands[1::2])]
    assert len(shares_band) > 2_000 and sum(shares_band) > 0.99 * len(shares_band)


def test_empty_input_returns_no_rows(docs_of):
    assert remove_repeated_lines(docs_of({})).collect() == []
