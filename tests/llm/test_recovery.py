"""Tests for operators under task failures and under data skew from one heavily duplicated row."""

from __future__ import annotations

import pytest
from pyspark import TaskContext

from curbcast.llm import staging, substring_dedup
from curbcast.llm.exact_dedup import find_exact_duplicates
from curbcast.llm.token_files import (
    DocumentEncoder,
    read_token_files,
    write_token_files,
)
from tests.llm.brute_force import token_stream, tokenizer_file
from tests.llm.texts import generate_prose
from tests.support import rows


@pytest.fixture
def lost_tasks(monkeypatch):
    """Fail the first attempt of every task that materializes a step, after it has processed all its batches."""
    run_step = staging._run_step

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("A failure made up for the test")

    def run_step_with_failures(persist, step):
        return run_step(persist, step.mapInArrow(fail_first_attempt, step.schema))

    monkeypatch.setattr(staging, "_run_step", run_step_with_failures)


def test_exact_dedup_keeps_one_row_per_group_after_task_retries(docs_of, lost_tasks):
    texts = {i: generate_prose(20, i % 10) for i in range(30)}
    actual = find_exact_duplicates(
        docs_of(texts, *[(0, texts[0])] * 500).repartition(3)
    )
    assert rows(actual.filter("kept"), "doc_id", "group_size") == [
        (0, 503),
        *((doc_id, 3) for doc_id in range(1, 10)),
    ]
    assert rows(actual, "doc_id", "keep_id") == [(0, 0)] * 500 + [
        (doc_id, doc_id % 10) for doc_id in texts
    ]


def test_ignores_token_files_from_failed_task_attempts(
    spark, docs_of, lost_tasks, tmp_path
):
    texts = {i: generate_prose(i, i) for i in range(40)}
    vocabulary = "word_bpe_49k.json"
    manifest = write_token_files(
        docs_of(texts), DocumentEncoder(tokenizer_file(vocabulary), 2), str(tmp_path)
    )
    assert len(list(tmp_path.glob("*.tokens"))) == 2 * manifest.count()
    actual = {
        row.doc_id: (row.start, row.ids)
        for row in read_token_files(spark, str(tmp_path)).collect()
    }
    assert actual == token_stream(texts, vocabulary, 2)


def test_substring_dedup_searches_duplicate_rows_once(docs_of, monkeypatch):
    searched_ids = []
    repeated_spans = substring_dedup._repeated_spans

    def spy_repeated_spans(step, texts, min_bytes):
        searched_ids.extend(rows(texts, "doc_id"))
        return repeated_spans(step, texts, min_bytes)

    monkeypatch.setattr(substring_dedup, "_repeated_spans", spy_repeated_spans)
    passage = generate_prose(40)
    docs = docs_of({1: passage, 2: f"[{passage}]"}, *[(2, f"<{passage}>")] * 3_000)
    actual = [
        (row.doc_id, bytes(row.kept))
        for row in substring_dedup.remove_repeated_substrings(docs).collect()
    ]
    assert searched_ids == [(1,), (2,), (2,)]
    assert sorted(actual) == [(1, passage.encode()), *[(2, b"<>")] * 3_000, (2, b"[]")]
