"""Tests for the quality and toxicity classifiers: behaviour on synthetic text and held-out accuracy."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from curbcast.llm import jobs, quality, toxicity
from curbcast.llm.labelled import LabelledSample, collect_labelled_sample
from curbcast.llm.quality import QualityModel, QualitySettings
from tests.llm.texts import INSULTS, make_edge_case_corpus, generate_prose
from tests.support import rows


def make_sample(texts, labels):
    return LabelledSample(
        pa.array([text.encode() for text in texts]),
        np.array(labels, int),
        np.ones(len(labels)),
    )


@pytest.fixture(scope="module")
def quality_model():
    texts = [
        generate_prose(10 + seed, seed).replace(" ", " " if seed % 2 else "### ")
        for seed in range(80)
    ]
    return quality.fit_quality_model(
        make_sample(texts, np.arange(80) % 2), QualitySettings(steps=80)
    )


@pytest.fixture(scope="module")
def toxicity_model():
    texts = [
        f"{generate_prose(30, i)} You {INSULTS[i % 3] if i % 4 == 0 else 'see'}! {generate_prose(20, -i)}"
        for i in range(200)
    ]
    return toxicity.fit_toxicity_model(make_sample(texts, np.arange(200) % 4 == 0))


@pytest.mark.parametrize(
    ("job", "label", "threshold", "recalls"),
    [
        (jobs.quality_scores, "quality", 0.3, [0.9, 0.99]),
        (jobs.toxicity_scores, "toxic", 0.5, [0.99, 0.8]),
    ],
)
def test_held_out_recall_exceeds_minimum_per_class(
    spark, large_sample_dir, job, label, threshold, recalls
):
    scores = job(spark, large_sample_dir).toArrow().to_pandas()
    assert len(scores) == 10_000 and scores["score"].between(0, 1).all()
    assert list(scores["predicted"]) == list(scores["score"] >= threshold)
    assert list(scores["held_out"]) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores["doc_id"]
    ]
    held_out = scores[scores["held_out"]].merge(
        pd.read_parquet(f"{large_sample_dir}/labels.parquet")
    )
    assert not set(held_out["doc_id"]) & {
        row.doc_id for row in jobs.training_labels(spark, large_sample_dir).collect()
    }
    assert (
        (held_out["predicted"] == held_out[label]).groupby(held_out[label]).mean()
        > recalls
    ).all()


def test_samples_are_bounded_deterministic_and_weighted(docs_of, table_of):
    docs = docs_of({i: f"{i:010d}" for i in range(100)}, (100, "x" * 1_000))
    labels = table_of(doc_id=list(range(101)), toxic=[1] * 10 + [0] * 91)
    row_limited, byte_limited = (
        collect_labelled_sample(df, labels, "toxic", *limits)
        for df, limits in ((docs, (20, 1_000)), (docs.repartition(3), (1_000, 200)))
    )
    assert row_limited.texts == byte_limited.texts and len(row_limited.texts) == 20
    assert np.bincount(row_limited.labels, row_limited.weights) == pytest.approx(
        [18, 2]
    )


def test_sampling_ignores_invalid_labels_and_deduplicates(docs_of, table_of):
    docs = docs_of({1: "a", 2: None, 3: "c", 4: "d"}, (1, "a"), (None, "e"))
    labels = table_of(
        doc_id=[1, 1, 2, 3, 4, 5, None],
        toxic=[0, 1, 0, None, 7, 1, 1],
        text=["clash"] * 7,
    )
    sample = collect_labelled_sample(docs, labels, "toxic", 100, 100)
    assert (sample.texts.to_pylist(), list(sample.labels)) == ([b"a", b""], [1, 0])


@pytest.mark.parametrize(
    ("score", "model"),
    [
        (quality.score_quality, "quality_model"),
        (toxicity.score_toxicity, "toxicity_model"),
    ],
)
def test_edge_case_rows_are_scored_independently(request, docs_of, score, model):
    model = request.getfixturevalue(model)
    texts = {**make_edge_case_corpus(), None: "no id"}
    docs = docs_of(texts, (0, texts[0]))
    scored = score(docs, model)
    assert scored.columns == docs.columns and scored.count() == len(texts) + 1
    for doc_id, actual in rows(scored, "doc_id", "score"):
        assert actual == pytest.approx(
            model.probabilities(pa.array([(texts[doc_id] or "").encode()]))[0], abs=1e-5
        )


@pytest.mark.parametrize(
    ("train", "score", "default"),
    [
        (quality.train_quality_model, quality.score_quality, 0.5),
        (toxicity.train_toxicity_model, toxicity.score_toxicity, 0.0),
    ],
)
def test_empty_input_returns_default_model_and_no_rows(
    docs_of, table_of, train, score, default
):
    model = train(docs_of({}), table_of(doc_id=[1], quality=[1], toxic=[1]))
    assert rows(score(docs_of({1: "text", 2: None}), model), "score") == [
        (default,),
        (default,),
    ]
    assert score(docs_of({}), model).collect() == []


def test_backpropagation_matches_finite_differences():
    model = QualityModel(
        QualitySettings(
            embedding_size=2, filter_width=3, filters=3, chunk_stride=8, hidden_units=2
        )
    )
    rng = np.random.default_rng(0)
    model.weights = {
        name: rng.normal(0, 0.5, values.shape) for name, values in model.weights.items()
    }
    texts = pa.array([b"", b"ab", b"abcdefgh" * 4, generate_prose(8).encode()])
    labels = np.array([0, 1, 0, 1])
    for name, gradient in model.gradients(texts, labels).items():
        original = model.weights[name]
        perturbation = rng.normal(0, 1e-7, gradient.shape)
        losses = []
        for sign in (1, -1, 0):
            model.weights[name] = original + sign * perturbation
            losses.append(
                -np.log(np.abs(1 - labels - model.probabilities(texts))).mean()
            )
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-4
        ), name


def test_overlapping_chunks_detect_pattern_at_any_offset():
    model = QualityModel(
        QualitySettings(
            embedding_size=1, filter_width=3, filters=1, chunk_stride=8, hidden_units=1
        )
    )
    embedding = (np.arange(257) == ord("#"))[:, None].astype(np.float32)
    model.weights |= {
        "embedding": embedding,
        "filters": np.ones((3, 1)),
        "hidden": np.eye(2)[:, 1:],
        "output": np.ones(1),
    }
    scores = model.probabilities(
        pa.array([b"a" * i + b"###" + b"a" * (42 - i) for i in range(43)] + [b"##"])
    )
    assert len(set(scores[:-1])) == 1 and scores[0] > scores[-1]


def test_detects_low_quality_text_after_long_clean_prefix(quality_model):
    clean, noise = generate_prose(5_000), generate_prose(20_000).replace(" ", "### ")
    clean_score, noisy_score = quality_model.probabilities(
        pa.array([clean.encode(), (clean + noise).encode()])
    )
    assert clean_score > 0.9 and noisy_score < 0.1


def test_locates_toxic_sentences_using_only_document_labels(docs_of, toxicity_model):
    clean = "İ " + generate_prose(100_000, "clean")
    texts = {
        1: f"{clean} What a SNÖGGLE you are? {clean}",
        2: "Fine.",
        3: " gormwit\nblatherskite",
        4: None,
    }
    actual = rows(toxicity.find_toxic_sentences(docs_of(texts), toxicity_model))
    assert [row[3] for row in actual] == [
        "What a SNÖGGLE you are? ",
        " gormwit\n",
        "blatherskite",
    ]
    assert all(
        texts[doc_id][start:end] == sentence
        for doc_id, start, end, sentence, _ in actual
    )


def test_document_score_is_noisy_or_of_sentence_scores(toxicity_model):
    weak_model = toxicity.ToxicityModel(
        toxicity_model.features, toxicity_model.weights / 10, bias=-2.0
    )
    *sentence_scores, doc_score = weak_model.probabilities(
        pa.array([b"Hello.", b"You gormwit!", b"Hello. You gormwit!"])
    )
    assert (
        doc_score == pytest.approx(1 - np.prod(1 - np.array(sentence_scores)))
        and 0.1 < sentence_scores[0] < sentence_scores[1] < doc_score
    )


def test_drop_toxic_keeps_long_clean_document_but_drops_it_with_one_insult(
    docs_of, toxicity_model
):
    texts = {1: generate_prose(20_000, "long"), 2: None}
    docs = docs_of(texts, (3, f"{texts[1]} You gormwit."))
    assert rows(toxicity.drop_toxic(docs, toxicity_model)) == rows(docs_of(texts))
