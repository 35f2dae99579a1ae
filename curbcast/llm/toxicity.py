"""A sentence-level toxicity classifier trained on document-level labels.

Uses multiple-instance learning. A logistic model assigns each sentence a probability p, and these are pooled per
document with a noisy-or: P = 1 - prod(1 - p). The loss depends only on P, so training must assign a high probability
to at least one sentence in each toxic document and a low probability to every sentence in a clean one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from curbcast.llm.arrays import lookup_sorted, sequence_indices
from curbcast.llm.characters import WHITE_SPACE
from curbcast.llm.corpus import doc_id, valid_text_bytes
from curbcast.llm.gradients import Adam
from curbcast.llm.labelled import LabelledSample, collect_labelled_sample
from curbcast.llm.tasks import chunk_texts, map_chunks, map_texts
from curbcast.llm.words import Words

THRESHOLD = 0.5

# Each word's features are the full word and its prefixes of these lengths, which generalise to unseen suffixes.
_STEM_LENGTHS = (4, 5, 7)
# A sentence ends after a sentence-break character, or after whitespace that follows terminal punctuation.
_SENTENCE_BREAKS = [ord(char) for char in "\n。！？"]
_TERMINAL_PUNCTUATION = [ord(char) for char in ".!?"]


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings. The training sample is capped at ``max_rows`` texts and ``max_bytes`` in total.

    A feature is a candidate if it occurs in at least ``min_toxic_texts`` toxic texts and its relative document
    frequency is at least ``min_lift`` times as high in toxic texts as in clean ones. ``sparsity`` is the L1 penalty
    per unit of weight, in log-likelihood.
    """

    min_toxic_texts: int = 2
    min_lift: float = 3.0
    sparsity: float = 0.1
    steps: int = 300
    learning_rate: float = 0.3
    max_rows: int = 10_000
    max_bytes: int = 32 << 20


@dataclass(frozen=True)
class _Sentences:
    """Sentence boundaries and hashed word features for a batch of texts. An empty text has no sentences."""

    bounds: np.ndarray
    text_offsets: np.ndarray
    text: np.ndarray
    features: np.ndarray
    feature_sentence: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _Sentences:
        words = Words.of(texts)
        code_points = words.characters.code_points
        text_offsets = words.characters.text_offsets
        is_boundary = np.append(
            False, np.isin(code_points, _SENTENCE_BREAKS, kind="sort")
        )
        after_punctuation = 1 + np.flatnonzero(
            np.isin(code_points[:-1], _TERMINAL_PUNCTUATION, kind="sort")
        )
        after_punctuation = after_punctuation[~np.isin(after_punctuation, text_offsets)]
        is_boundary[
            1 + after_punctuation[np.isin(code_points[after_punctuation], WHITE_SPACE)]
        ] = True
        is_boundary[text_offsets] = True
        bounds = np.flatnonzero(is_boundary)
        features = [
            words.hashes(),
            *(words.hashes(length) + np.uint64(length) for length in _STEM_LENGTHS),
        ]
        sentence_idx = np.tile(sequence_indices(bounds, words.starts), len(features))
        return cls(
            bounds,
            text_offsets,
            sequence_indices(text_offsets, bounds[:-1]),
            np.concatenate(features),
            sentence_idx,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature hashes and their weights. Weights are positive, so benign words cannot offset toxic ones."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self) -> Column:
        """Return the probability that each row's ``text`` is toxic."""
        return map_texts(
            lambda texts: pa.array(self.probabilities(texts)),
            valid_text_bytes(),
            "double",
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        sentences = _Sentences.of(texts)
        return _hazard_to_probability(
            np.bincount(sentences.text, self._hazards(sentences), len(texts))
        )

    def offences(self, docs: pa.RecordBatch, threshold: float) -> pa.RecordBatch:
        sentences = _Sentences.of(docs["data"])
        scores = _hazard_to_probability(self._hazards(sentences))
        toxic_idx = np.flatnonzero(scores >= threshold)
        starts = sentences.bounds[toxic_idx]
        ends = sentences.bounds[toxic_idx + 1]
        text_idx = sentences.text[toxic_idx]
        joined_text = b"".join(docs["data"].to_pylist()).decode()
        return pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(text_idx),
                "start": starts - sentences.text_offsets[text_idx],
                "end": ends - sentences.text_offsets[text_idx],
                "sentence": pa.array(
                    [joined_text[start:end] for start, end in zip(starts, ends)],
                    pa.string(),
                ),
                "score": scores[toxic_idx],
            }
        )

    def _hazards(self, sentences: _Sentences) -> np.ndarray:
        """Return -log(1 - p) for each sentence. On this scale the noisy-or reduces to a sum."""
        in_vocab, feature_idx = lookup_sorted(self.features, sentences.features)
        weight_sums = np.bincount(
            sentences.feature_sentence[in_vocab],
            self.weights[feature_idx],
            len(sentences.text),
        )
        return np.logaddexp(0, weight_sums + self.bias)


def _hazard_to_probability(hazards: np.ndarray) -> np.ndarray:
    return 0.0 - np.expm1(-hazards, dtype=float)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Fit the model to a bounded sample of the documents that ``labels`` marks as toxic (1) or clean (0).

    Features come from the text only. Null labels are ignored and duplicate rows count once. Unless both classes
    are present, the model cannot be trained and scores every text 0.
    """
    return fit_toxicity_model(
        collect_labelled_sample(
            docs, labels, label, settings.max_rows, settings.max_bytes
        ),
        settings,
    )


def fit_toxicity_model(
    sample: LabelledSample, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Minimise the L1-penalised negative log-likelihood using projected gradient descent."""
    if len(set(sample.labels)) < 2:
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), -np.inf)
    features = _select_candidate_features(sample, settings)
    text_idx, sentence_idx, feature_idx = _feature_occurrences(sample, features)

    weights = np.zeros(len(features))
    bias = np.log([sample.labels.sum() / (len(text_idx) + 1)])
    optimiser = Adam({"weights": weights, "bias": bias})
    for _ in range(settings.steps):
        hazards = np.logaddexp(
            0, np.bincount(sentence_idx, weights[feature_idx], len(text_idx)) + bias
        )
        text_probs = _hazard_to_probability(
            np.bincount(text_idx, hazards, len(sample.labels))
        )
        hazard_grad = sample.weights * (
            1 - sample.labels / np.maximum(text_probs, 1e-300)
        )
        logit_grad = hazard_grad[text_idx] * _hazard_to_probability(hazards)
        weight_grad = (
            np.bincount(feature_idx, logit_grad[sentence_idx], len(features))
            + settings.sparsity
        )
        optimiser.step(
            {"weights": weight_grad, "bias": logit_grad.sum(keepdims=True)},
            settings.learning_rate,
        )
        np.maximum(weights, 0, out=weights)
    return ToxicityModel(features[weights > 0], weights[weights > 0], float(bias[0]))


def _select_candidate_features(
    sample: LabelledSample, settings: ToxicitySettings
) -> np.ndarray:
    """Return the sorted features that meet the minimum document frequency and lift in toxic texts."""
    clean_texts, toxic_texts = (
        sample.texts.filter(sample.labels == label) for label in (0, 1)
    )
    features, toxic_counts = np.unique(
        np.concatenate(
            list(map(_distinct_features_per_text, chunk_texts(toxic_texts)))
        ),
        return_counts=True,
    )
    is_frequent = toxic_counts >= settings.min_toxic_texts
    features, toxic_counts = features[is_frequent], toxic_counts[is_frequent]
    clean_matches = (
        lookup_sorted(features, _distinct_features_per_text(texts))[1]
        for texts in chunk_texts(clean_texts)
    )
    clean_counts = sum(
        np.bincount(feature_idx, minlength=len(features))
        for feature_idx in clean_matches
    )
    return features[
        toxic_counts / len(toxic_texts)
        >= settings.min_lift * clean_counts / len(clean_texts)
    ]


def _distinct_features_per_text(texts: pa.Array) -> np.ndarray:
    """Return the feature hashes of all texts, deduplicated within each text."""
    sentences = _Sentences.of(texts)
    text_idx = sentences.text[sentences.feature_sentence].astype(np.uint64)
    return sentences.features[
        np.unique(sentences.features ^ (text_idx << np.uint64(32)), return_index=True)[
            1
        ]
    ]


def _feature_occurrences(
    sample: LabelledSample, features: np.ndarray
) -> list[np.ndarray]:
    """Return the text index of each sentence, then the sentence and feature indices of each feature occurrence."""
    chunk_results, n_texts, n_sentences = [], 0, 0
    for texts in chunk_texts(sample.texts):
        sentences = _Sentences.of(texts)
        in_vocab, feature_idx = lookup_sorted(features, sentences.features)
        chunk_results.append(
            (
                n_texts + sentences.text,
                n_sentences + sentences.feature_sentence[in_vocab],
                feature_idx,
            )
        )
        n_texts = n_texts + len(texts)
        n_sentences = n_sentences + len(sentences.text)
    return list(map(np.concatenate, zip(*chunk_results)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace a ``score`` column with each row's toxicity from 0 to 1. Requires no shuffle.

    Null and empty texts have no sentences and score 0. Duplicate rows are preserved.
    """
    return docs.withColumn("score", model.score())


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return docs.filter(model.score() < threshold)


def find_toxic_sentences(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the sentences that score at least ``threshold``, with their zero-based, half-open character ranges."""
    texts = docs.select(doc_id().alias("doc_id"), valid_text_bytes().alias("data"))
    schema = "doc_id bigint, start bigint, end bigint, sentence string, score double"
    return map_chunks(texts, lambda chunk: model.offences(chunk, threshold), schema)
