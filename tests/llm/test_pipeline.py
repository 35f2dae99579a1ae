"""Tests for each corpus pipeline stage, using a synthetic corpus seeded with toxic and duplicate documents."""

from __future__ import annotations

import pyarrow as pa

import corpus_pipeline
from tests.event_log import logged_events, max_broadcast_rows
from tests.llm.brute_force import tiktoken_encoding
from tests.llm.texts import INSULTS, make_near_duplicate, generate_prose
from tests.support import rows


def run_pipeline_stages(spark, docs, labels, data_dir):
    docs.write.parquet(f"{data_dir}/documents.parquet")
    labels.write.parquet(f"{data_dir}/labels.parquet")
    encoded = corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/stages")
    return [
        *(
            spark.read.parquet(f"{data_dir}/stages/{name}")
            for name, _ in corpus_pipeline.STAGES[:-1]
        ),
        encoded,
    ]


def test_each_stage_filters_expected_rows_and_preserves_the_rest(
    spark, docs_of, table_of, tmp_path
):
    clean = {i: generate_prose(60, i) for i in range(600)} | {
        600: generate_prose(4_000),
        601: " ",
    }
    toxic = {
        i: f"{generate_prose(30, i)} You {INSULTS[i % 3]}." for i in range(1_000, 1_090)
    }
    exact_duplicates = {
        2_000: clean[1],
        2_001: clean[2].replace(" ", ""),
        2_002: None,
        2_003: "",
    }
    near_duplicates = {
        3_000: make_near_duplicate(clean[600], 1),
        3_001: clean[3].replace("k", "K"),
    }
    docs = docs_of(
        clean | toxic | exact_duplicates | near_duplicates,
        (5, clean[5]),
        (None, generate_prose(60, "no id")),
    )
    labelled_ids = [*range(300), *range(1_000, 1_060)]
    labels = table_of(
        doc_id=labelled_ids, toxic=[int(doc_id in toxic) for doc_id in labelled_ids]
    )

    *stage_dfs, encoded = run_pipeline_stages(spark, docs, labels, tmp_path)
    assert all(
        df.schema == docs.schema and set(rows(df)) <= set(rows(docs))
        for df in stage_dfs
    )
    non_toxic_ids, exact_deduped_ids, near_deduped_ids, sampled_ids = (
        [doc_id for (doc_id,) in rows(df, "doc_id")] for df in stage_dfs
    )
    assert non_toxic_ids == [
        None,
        *sorted([*clean, 5, *exact_duplicates, *near_duplicates]),
    ]
    assert exact_deduped_ids == [*clean, *near_duplicates] and near_deduped_ids == list(
        clean
    )
    assert (
        set(sampled_ids) < set(clean) and 0.4 < len(set(sampled_ids)) / len(clean) < 0.6
    )
    assert rows(encoded, "doc_id", "ids") == [
        (doc_id, tiktoken_encoding().encode_ordinary(clean[doc_id]))
        for doc_id in sampled_ids
    ]


def test_empty_corpus_returns_no_rows_at_every_stage(
    spark, docs_of, table_of, tmp_path
):
    labels = table_of(doc_id=pa.array([], pa.int64()), toxic=pa.array([], pa.int32()))
    assert [
        df.count() for df in run_pipeline_stages(spark, docs_of({}), labels, tmp_path)
    ] == [0] * 5


def test_near_dedup_broadcast_is_bounded_by_document_count(spark, docs_of, tmp_path):
    texts = {i: generate_prose(60, i) for i in range(200)}
    docs = docs_of(texts, (200, texts[0].replace("k", "K")))
    with logged_events(spark, tmp_path / "log") as events:
        deduped = rows(
            corpus_pipeline.remove_near_copies(spark, docs, str(tmp_path)),
            "doc_id",
            "text",
        )
    assert deduped == list(texts.items())
    assert max_broadcast_rows(events) <= docs.count()
