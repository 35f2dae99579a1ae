"""Tests for token files, verified against the tokenizers library and direct NumPy reads."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from curbcast.llm import jobs
from curbcast.llm.token_files import (
    DocumentEncoder,
    read_token_files,
    write_token_files,
)
from tests.llm.brute_force import token_stream, tokenizer_file
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_edge_case_corpus,
    generate_prose,
    read_texts,
)
from tests.support import rows

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def encoder():
    return DocumentEncoder(tokenizer_file(WORDS), end_id=2, by_word=True)


def test_sample_export_matches_tokenizers_library(spark, sample_dir):
    assert rows(jobs.token_file_export(spark, sample_dir)) == [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, (start, ids) in token_stream(
            read_texts(sample_dir), WORDS, 2
        ).items()
    ]


def test_by_word_encoding_matches_full_text_encoding_on_edge_cases(
    spark, docs_of, encoder, tmp_path
):
    texts = make_edge_case_corpus()
    output_dir = f"{tmp_path}/with space"
    write_token_files(docs_of(texts, (None, "no id")), encoder, output_dir)
    actual = {
        row.doc_id: (row.start, row.ids)
        for row in read_token_files(spark, output_dir).collect()
    }
    assert actual == token_stream(texts, WORDS, 2)


def test_shards_form_contiguous_stream_and_exclude_failed_attempts(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    texts = dict(
        enumerate(
            [*EDGE_CASE_TEXTS, *(generate_prose(seed, seed) for seed in range(100))]
        )
    )
    docs_df = session.createDataFrame(
        list(texts.items())[::-1], "doc_id int, text string"
    )
    (tmp_path / "shard-000000-lost.tokens").write_bytes(b"left by a made-up failure")
    manifest_df = write_token_files(
        docs_df, DocumentEncoder(tokenizer_file(BYTES), end_id=70_000), str(tmp_path)
    )

    actual = {}
    for shard in manifest_df.orderBy("shard").collect():
        tokens, offsets, doc_ids = (
            np.memmap(tmp_path / f"{shard.name}.{extension}", dtype, "r").tolist()
            for extension, dtype in (
                ("tokens", "<u4"),
                ("offsets", "<u8"),
                ("documents", "<i8"),
            )
        )
        actual |= {
            doc_id: (shard.base + a, tokens[a:b])
            for doc_id, a, b in zip(doc_ids, offsets, offsets[1:])
        }
    assert manifest_df.count() > 4 and list(actual.items()) == list(
        token_stream(texts, BYTES, 70_000).items()
    )
    assert {
        row.doc_id: (row.start, row.ids)
        for row in read_token_files(spark, str(tmp_path)).collect()
    } == actual


def test_write_preserves_duplicate_rows_and_rejects_overwrite(
    spark, docs_of, encoder, tmp_path
):
    docs_df = docs_of({1: None}, (1, None))
    write_token_files(docs_df, encoder, str(tmp_path))
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, encoder, str(tmp_path))
    assert rows(read_token_files(spark, str(tmp_path))) == [
        (1, 0, 1, [2]),
        (1, 1, 1, [2]),
    ]


def test_by_word_encoding_rejects_whitespace_sensitive_tokenizer():
    with pytest.raises(ValueError, match="independently"):
        DocumentEncoder(tokenizer_file(BYTES), end_id=2, by_word=True)


def test_empty_input_writes_no_shards(spark, docs_of, encoder, tmp_path):
    assert write_token_files(docs_of({}), encoder, str(tmp_path)).collect() == []
    assert read_token_files(spark, str(tmp_path)).collect() == []
