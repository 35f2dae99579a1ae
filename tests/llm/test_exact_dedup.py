"""Tests comparing block-based exact deduplication with grouping by full text."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from curbcast.llm import exact_dedup, jobs, jobs_sql
from curbcast.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.brute_force import sha256
from tests.llm.texts import generate_prose
from tests.support import assert_matches_sql, rows


def test_sample_matches_sql(spark, sample_dir):
    assert_matches_sql(
        jobs.exact_copies(spark, sample_dir), jobs_sql.EXACT_COPIES, sample_dir
    )


def test_keeps_longest_text_and_breaks_ties_by_lowest_id(docs_of):
    texts = {1: "a b", 2: "a\t\nb", 3: " a b", 4: "a b", 5: None, 6: "", 7: "A b"}
    actual = find_exact_duplicates(
        docs_of(texts, (7, "A b"), (1, "other"), (None, "a b"))
    )
    assert rows(actual.drop("text_key")) == [
        (1, 1, 1, True, sha256(b"other")),
        (1, 2, 3, False, sha256(b"ab")),
        (2, 2, 3, True, sha256(b"ab")),
        (3, 2, 3, False, sha256(b"ab")),
        (4, 4, 1, True, sha256("a b".encode())),
        (5, 5, 2, True, sha256(b"")),
        (6, 5, 2, False, sha256(b"")),
        (7, 7, 2, False, sha256(b"Ab")),
        (7, 7, 2, True, sha256(b"Ab")),
    ]


@pytest.mark.parametrize(
    "colliding", [False, True], ids=["checksums", "colliding checksums"]
)
def test_grouping_is_exact_across_partition_and_batch_boundaries(
    spark, monkeypatch, colliding
):
    if colliding:
        monkeypatch.setattr(
            exact_dedup, "_checksum", lambda column: F.xxhash64(column) % 2
        )
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    distinct_texts = [
        "".join(chars)
        for length in range(8)
        for chars in itertools.product("ab", repeat=length)
    ]
    texts = distinct_texts * 2 + ["abab"] * 300
    docs = session.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    actual = rows(
        find_exact_duplicates(docs, block_bytes=2), "doc_id", "keep_id", "group_size"
    )
    assert actual == [
        (doc_id, texts.index(text), texts.count(text))
        for doc_id, text in enumerate(texts)
    ]


def test_distinguishes_long_texts_differing_by_one_character(docs_of):
    long_text = generate_prose(400_000)
    edited_text = long_text[:1_000_000] + "#" + long_text[1_000_001:]
    docs = docs_of(
        {
            1: long_text,
            2: long_text[:-1] + "#",
            3: long_text.replace(" ", "\n"),
            4: edited_text,
        }
    )
    assert rows(
        find_exact_duplicates(docs, block_bytes=1 << 19), "doc_id", "keep_id"
    ) == [(1, 1), (2, 2), (3, 1), (4, 4)]


def test_drop_exact_duplicates_keeps_one_full_row_per_group(docs_of):
    docs = docs_of({1: "x", 2: "x ", 3: None}, (2, "x "), (None, "y"))
    assert rows(drop_exact_duplicates(docs)) == rows(docs_of({2: "x ", 3: None}))


def test_empty_input_returns_no_rows(docs_of):
    assert find_exact_duplicates(docs_of({})).collect() == []
