"""Tests comparing pre-tokenization with its reference regex and BPE with tiktoken."""

from __future__ import annotations

import itertools

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from curbcast.llm import jobs
from curbcast.llm.arrays import binary_array, flatten
from curbcast.llm.bpe import BytePairCodec, decode_documents, encode_documents
from curbcast.llm.piece_cache import PieceCache
from curbcast.llm.pretokenize import piece_offsets
from tests.llm.brute_force import (
    SPLIT_PATTERN,
    sha256,
    tiktoken_encoding,
    tokenizer_file,
)
from tests.llm.texts import make_edge_case_corpus, read_texts
from tests.support import rows


@pytest.fixture(scope="module")
def codec():
    return jobs.standard_codec()


def test_pretokenizer_matches_regex_on_all_short_strings():
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in itertools.product(" \n1!'xsrel", repeat=length)
    ]
    data, offsets = flatten(pa.array(texts))
    pieces = (
        binary_array(data, piece_offsets(data, offsets)).cast(pa.string()).to_pylist()
    )
    assert pieces == list(
        itertools.chain.from_iterable(map(regex.compile(SPLIT_PATTERN).findall, texts))
    )


def test_unicode_character_classes_match_tiktoken(codec):
    characters = (
        chr(code_point) for code_point in (*range(0xD800), *range(0xE000, 0x33000))
    )
    text = "'s ".join(characters)
    assert codec.encode(pa.array([text])).to_pylist() == [
        tiktoken_encoding().encode_ordinary(text)
    ]


@given(st.lists(st.text() | st.text(" \t\n'stredlmv0é"), min_size=1, max_size=5))
@settings(deadline=None)
def test_arbitrary_text_matches_tiktoken_and_round_trips(codec, texts):
    encoded = codec.encode(pa.array(texts))
    assert encoded.to_pylist() == list(map(tiktoken_encoding().encode_ordinary, texts))
    assert codec.decode(encoded).cast(pa.string()).to_pylist() == texts


def test_sample_matches_tiktoken(spark, sample_dir):
    texts = read_texts(sample_dir)
    ids = {
        doc_id: tiktoken_encoding().encode_ordinary(text)
        for doc_id, text in texts.items()
    }
    assert rows(jobs.byte_pair_round_trip(spark, sample_dir)) == [
        (
            doc_id,
            len(ids[doc_id]),
            sha256(" ".join(map(str, ids[doc_id])).encode()),
            sha256(text.encode()),
        )
        for doc_id, text in sorted(texts.items())
    ]


@pytest.mark.parametrize(
    "vocabulary", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_edge_case_rows_round_trip_with_correct_offsets(docs_of, vocabulary):
    codec = BytePairCodec.from_file(tokenizer_file(vocabulary))
    reference = tiktoken_encoding(vocabulary)
    texts = {**make_edge_case_corpus(), None: "no id"}
    encoded = encode_documents(docs_of(texts, (0, texts[0])), codec)
    actual = encoded.toArrow().to_pylist()
    assert len(actual) == len(texts) + 1
    for row in actual:
        assert row["ids"] == reference.encode_ordinary(texts[row["doc_id"]] or "")
        token_lengths = map(len, reference.decode_tokens_bytes(row["ids"]))
        assert (
            row["offsets"] == list(itertools.accumulate(token_lengths, initial=0))[:-1]
        )
    decoded = {
        doc_id: data.decode()
        for doc_id, data in decode_documents(encoded, codec).collect()
    }
    assert decoded == {doc_id: text or "" for doc_id, text in texts.items()}


def test_invalid_utf8_becomes_replacement_character(spark, codec):
    # The text is intentionally invalid UTF-8.
    docs = spark.sql("SELECT 1 AS doc_id, cast(X'61FF' AS STRING) AS text")
    assert encode_documents(docs, codec, decoded=True).first().decoded.decode() == "a�"


@pytest.mark.parametrize("unknown", [-1, 50_256, None])
def test_decode_rejects_unknown_token_ids(codec, unknown):
    with pytest.raises(ValueError, match="not in the vocabulary"):
        codec.decode(pa.array([[1, unknown]], pa.list_(pa.int32())))


def test_full_cache_retains_oldest_entries_and_encodes_correctly():
    cache = PieceCache("<u2", max_bytes=1_000)
    cache_misses = []
    pieces = [bytes([byte, 7]) for byte in range(50)]
    for _ in range(2):
        ids, _ = cache.encode(
            pa.array(pieces * 2),
            lambda missing: cache_misses.append(missing) or map(list, missing),
        )
        assert list(ids) == list(b"".join(pieces * 2))
    assert cache_misses == [pieces, pieces[5:]]


def test_empty_input_returns_no_rows(docs_of, codec):
    assert decode_documents(encode_documents(docs_of({}), codec), codec).collect() == []
