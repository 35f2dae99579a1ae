"""Tests comparing SimHash and its anchor-based candidate search with brute-force pairwise comparison."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from curbcast.llm import covering, jobs, simhash
from tests.event_log import logged_events, max_broadcast_rows
from tests.llm import brute_force
from tests.llm.texts import (
    make_near_duplicate,
    make_edge_case_corpus,
    generate_prose,
    read_texts,
)
from tests.support import rows


def expected_groups(texts, shingle_words=4):
    fingerprint_by_text = {
        text: brute_force.simhash(text, shingle_words) for text in set(texts.values())
    }
    fingerprints = {doc_id: fingerprint_by_text[text] for doc_id, text in texts.items()}
    return sorted(
        (doc_id, fingerprints[doc_id], root)
        for doc_id, root in brute_force.hamming_components(fingerprints, 4).items()
    )


def test_sample_matches_brute_force(spark, sample_dir):
    expected = [
        (doc_id, f"{bits:016x}", root)
        for doc_id, bits, root in expected_groups(read_texts(sample_dir))
    ]
    assert rows(jobs.near_copies(spark, sample_dir)) == expected


def test_handles_edge_case_texts_duplicate_rows_and_null_ids(docs_of):
    texts = {**make_edge_case_corpus(), 100: "ONE", 101: "É A\tb", 102: "é a b"}
    actual = simhash.simhash_groups(docs_of(texts, (100, "ONE"), (None, "one")))
    unsigned = [(doc_id, bits % 2**64, root) for doc_id, _, bits, root in rows(actual)]
    expected = expected_groups(texts)
    assert unsigned == sorted(expected + [row for row in expected if row[0] == 100])


def test_each_word_has_one_anchor_within_one_bit_and_probes_neighbour_anchors(spark):
    word = F.xxhash64("id").bitwiseAND(2**31 - 1)
    neighbour = word.bitwiseXOR(
        F.expr("shiftleft(1L, int(id % 31)) ^ shiftleft(1L, int(id DIV 31 % 31))")
    )
    xor_mask = covering.nearest_anchor(neighbour).bitwiseXOR(word)
    has_unique_anchor = F.size(covering.anchor_xor_masks(word, 1)) == 1
    is_probed = F.array_contains(covering.anchor_xor_masks(word, 3), xor_mask)
    assert spark.range(5_000).filter(has_unique_anchor & is_probed).count() == 5_000


@pytest.mark.parametrize("distance", [0, 3, 4, 5])
def test_groups_pairs_within_hamming_distance_at_any_bit_positions(
    table_of, monkeypatch, distance
):
    monkeypatch.setattr(simhash, "_RESIDENTS_PER_PACK", 8)
    rng = random.Random(distance)

    def flip_bits(bits, count, positions=range(64)):
        return bits ^ sum(1 << position for position in rng.sample(positions, count))

    originals = [rng.getrandbits(64) for _ in range(400)]
    dense_cluster = [
        flip_bits(originals[0], rng.randint(0, 7), range(32, 64)) for _ in range(400)
    ]
    fingerprints = (
        originals
        + [flip_bits(bits, distance + i % 2) for i, bits in enumerate(originals)]
        + dense_cluster
    )
    df = table_of(
        doc_id=list(range(len(fingerprints))),
        fingerprint=np.array(fingerprints, np.uint64).view(np.int64),
    )
    actual = rows(simhash.group_fingerprints(df, distance), "doc_id", "component_id")
    assert dict(actual) == brute_force.hamming_components(
        dict(enumerate(fingerprints)), distance
    )


def test_anchor_probes_are_not_broadcast(spark, tmp_path):
    fingerprints = spark.range(2_000).selectExpr(
        "id AS doc_id", "xxhash64(id DIV 2) ^ (id % 2) AS fingerprint"
    )
    with logged_events(spark, tmp_path / "log") as events:
        actual = rows(
            simhash.group_fingerprints(fingerprints), "doc_id", "component_id"
        )
    assert actual == [(doc_id, doc_id - doc_id % 2) for doc_id in range(2_000)]
    assert max_broadcast_rows(events) <= 2_000


def test_unmatched_fingerprints_are_not_broadcast(spark, tmp_path):
    fingerprints = spark.range(2_000).selectExpr(
        "id AS doc_id", "if(id < 10, id, xxhash64(id)) AS fingerprint"
    )
    with logged_events(spark, tmp_path / "log") as events:
        actual = rows(
            simhash.group_fingerprints(fingerprints), "doc_id", "component_id"
        )
    assert actual == [(doc_id, 0 if doc_id < 10 else doc_id) for doc_id in range(2_000)]
    assert max_broadcast_rows(events) <= 10


def test_drop_near_duplicates_keeps_lowest_id_per_group(docs_of):
    texts = {
        1: make_near_duplicate(generate_prose(3_000), 1),
        2: generate_prose(3_000),
        3: generate_prose(50, "other"),
    }
    deduped = simhash.drop_near_duplicates(docs_of(texts, (1, texts[1])))
    assert rows(deduped) == rows(docs_of({1: texts[1], 3: texts[3]}))


def test_empty_input_returns_no_rows(docs_of):
    assert simhash.simhash_groups(docs_of({})).collect() == []
