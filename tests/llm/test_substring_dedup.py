"""Tests comparing the run-length index and substring deduplication with brute-force sliding-window search."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbcast.llm import excerpts, jobs, substring_dedup
from curbcast.llm.run_index import RunLengthIndex, suffix_array
from curbcast.llm.substring_dedup import remove_repeated_substrings
from tests.llm import brute_force
from tests.llm.texts import (
    make_near_duplicate,
    make_edge_case_corpus,
    generate_prose,
    read_texts,
)
from tests.support import rows

SMALL_ALPHABET_TEXT = st.text("abc", max_size=120)


def encode_symbols(text: str) -> np.ndarray:
    return np.frombuffer(text.encode(), np.uint8).astype(np.uint16) + 1


def index_by_doc_id(records):
    return {
        row.doc_id: (list(map(tuple, row.removed)), bytes(row.kept)) for row in records
    }


@given(SMALL_ALPHABET_TEXT, st.integers(1, 5))
@settings(deadline=None)
def test_suffixes_are_sorted(text, n_repeats):
    text *= n_repeats
    assert list(suffix_array(np.pad(encode_symbols(text), (0, 1)))) == sorted(
        range(len(text) + 1), key=lambda i: text[i:]
    )


@given(SMALL_ALPHABET_TEXT, st.text("abcd", max_size=60), st.integers(1, 12))
@settings(deadline=None)
def test_matching_statistics_return_longest_match_lengths(text, pattern, limit):
    pattern += text[5:40]
    expected = [
        max(
            length
            for length in range(min(limit, len(pattern) - i) + 1)
            if pattern[i : i + length] in text
        )
        for i in range(len(pattern))
    ]
    assert (
        list(
            RunLengthIndex(encode_symbols(text)).matching_statistics(
                encode_symbols(pattern), limit
            )
        )
        == expected
    )


def test_repeated_text_adds_few_runs_to_index():
    assert (
        RunLengthIndex(encode_symbols(generate_prose(200) * 50)).runs
        < RunLengthIndex(encode_symbols(generate_prose(200))).runs + 20
    )


def test_sample_matches_brute_force(spark, sample_dir):
    texts = read_texts(sample_dir)
    assert rows(jobs.repeated_substrings(spark, sample_dir)) == [
        (
            doc_id,
            len(texts[doc_id].encode()),
            sum(b - a for a, b in spans),
            len(spans),
            brute_force.sha256(remaining),
        )
        for doc_id, (spans, remaining) in brute_force.repeated_substrings(texts).items()
    ]


def test_handles_edge_case_texts_and_boundary_conditions(docs_of):
    passage = generate_prose(30, "passage").replace("é", "e")
    texts = {
        **make_edge_case_corpus(),
        100: passage + passage,
        101: f"<{passage[:49]}>",
        102: f"({passage[:50]})",
        103: "x" * 30,
        104: "x" * 30,
        105: "x" * 60,
        106: "é" * 30,
        107: "é" * 25 + "è",
    }
    deduped = remove_repeated_substrings(
        docs_of(texts, (100, texts[100]), (None, passage))
    ).collect()
    actual = index_by_doc_id(deduped)
    assert len(deduped) == len(texts) + 1 and actual == brute_force.repeated_substrings(
        texts
    )
    assert [actual[doc_id][0] for doc_id in (100, 101, 102, 105, 107)] == [
        [],
        [],
        [(1, 51)],
        [],
        [(0, 51)],
    ]


@pytest.mark.parametrize("min_bytes", [9, 50])
def test_deduplicates_frequent_passages_and_spliced_texts_across_shards(
    docs_of, monkeypatch, min_bytes
):
    monkeypatch.setattr(excerpts, "_ANCHORS_PER_BLOCK", 3_000)
    monkeypatch.setattr(excerpts, "_ANCHORS_PER_BUCKET", 5_000)
    monkeypatch.setattr(substring_dedup, "_SHARD_BYTES", 20_000)
    rng = random.Random(min_bytes)
    texts = [generate_prose(60, seed) for seed in range(60)] + [
        generate_prose(80)
    ] * 100
    texts += [make_near_duplicate(generate_prose(80), 3, seed) for seed in range(150)]
    for _ in range(150):
        texts.append(
            "".join(
                text[rng.randrange(200) :][: rng.randrange(20, 150)]
                for text in rng.sample(texts, 4)
            )
        )
    texts_by_id = dict(enumerate(rng.sample(texts, len(texts))))
    actual = index_by_doc_id(
        remove_repeated_substrings(docs_of(texts_by_id), min_bytes).collect()
    )
    assert actual == brute_force.repeated_substrings(texts_by_id, min_bytes)


def test_empty_input_returns_no_rows(docs_of):
    assert remove_repeated_substrings(docs_of({})).collect() == []
