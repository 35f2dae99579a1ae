"""Document quality classifier using a small byte-level convolutional network over the full text.

Each text is split into overlapping chunks so that every byte window falls within a chunk. The byte embeddings of
each chunk are convolved with learned filters and max-pooled. The mean and maximum of the pooled activations across
chunks then pass through one hidden layer to produce a probability. The mean captures how much of the text is low
quality, and the maximum captures whether a pattern occurs anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame

from curbcast.llm.arrays import flatten, lengths_to_offsets, concat_ranges
from curbcast.llm.corpus import valid_text_bytes
from curbcast.llm.gradients import Adam, sigmoid
from curbcast.llm.labelled import LabelledSample, collect_labelled_sample
from curbcast.llm.tasks import map_texts

_PADDING = 256
_CHUNKS_PER_PASS = 32


@dataclass(frozen=True)
class QualitySettings:
    """Model and training hyperparameters. Training uses at most ``max_rows`` texts and ``max_bytes`` in total."""

    embedding_size: int = 8
    filter_width: int = 4
    filters: int = 32
    chunk_stride: int = 256
    hidden_units: int = 16
    steps: int = 600
    batch_size: int = 16
    learning_rate: float = 0.02
    max_rows: int = 6_000
    max_bytes: int = 24 << 20
    seed: int = 0


class QualityModel:
    """Byte-level CNN quality classifier. An untrained model scores every text as 0.5."""

    def __init__(self, settings: QualitySettings):
        self.settings = settings
        rng = np.random.default_rng(settings.seed)
        window_dim = settings.filter_width * settings.embedding_size
        pooled_dim = 2 * settings.filters
        initial_weights = {
            "embedding": rng.normal(size=(_PADDING + 1, settings.embedding_size)),
            "filters": rng.normal(size=(window_dim, settings.filters)) / window_dim,
            "hidden": rng.normal(size=(pooled_dim, settings.hidden_units)) / pooled_dim,
            "hidden_bias": np.zeros(settings.hidden_units),
            "output": np.zeros(settings.hidden_units),
            "output_bias": np.zeros(1),
        }
        self.weights = {
            name: values.astype(np.float32) for name, values in initial_weights.items()
        }

    def score(self) -> Column:
        """Return the probability that a row's ``text`` is high quality. Empty text is scored as one padding chunk."""
        return map_texts(
            lambda texts: pa.array(self.probabilities(texts)),
            valid_text_bytes(),
            "double",
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        chunks, offsets = self._cut(texts)
        pooled = np.concatenate(
            [activations.max(axis=2) for activations in self._convolve(chunks)]
        )
        return self._combine(pooled, offsets)[-1].astype(float)

    def gradients(self, texts: pa.Array, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss by backpropagation."""
        weights = self.weights
        num_filters = self.settings.filters
        chunks, offsets = self._cut(texts)
        argmax_positions = np.concatenate(
            [activations.argmax(axis=2) for activations in self._convolve(chunks)]
        )
        windows = sliding_window_view(chunks, self.settings.filter_width, axis=1)
        argmax_bytes = windows[np.arange(len(chunks))[:, None], argmax_positions]
        argmax_inputs = weights["embedding"][argmax_bytes].reshape(
            len(chunks), num_filters, -1
        )
        pooled = np.einsum("cfi,if->cf", argmax_inputs, weights["filters"])
        features, hidden, probabilities = self._combine(pooled, offsets)

        grad_logit = (probabilities - labels) / len(labels)
        grad_hidden = np.outer(grad_logit, weights["output"]) * (1 - hidden**2)
        grad_mean, grad_max = np.hsplit(grad_hidden @ weights["hidden"].T, 2)
        chunk_counts = np.diff(offsets)
        text_idx = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
        is_max = pooled == features[text_idx, num_filters:]
        tie_counts = np.add.reduceat(is_max, offsets[:-1], dtype=int)
        grad_pooled = (grad_mean / chunk_counts[:, None])[text_idx] + is_max * (
            grad_max / tie_counts
        )[text_idx]
        grad_inputs = (grad_pooled[:, :, None] * weights["filters"].T).reshape(
            argmax_bytes.size, -1
        )
        grad_embedding = [
            np.bincount(argmax_bytes.ravel(), column, _PADDING + 1)
            for column in grad_inputs.T
        ]
        return {
            "embedding": np.stack(grad_embedding, axis=1),
            "filters": np.einsum("cfi,cf->if", argmax_inputs, grad_pooled),
            "hidden": features.T @ grad_hidden,
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": hidden.T @ grad_logit,
            "output_bias": grad_logit.sum(keepdims=True),
        }

    def _cut(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Split texts into overlapping chunks and return the chunks with per-text offsets.

        The last chunk is aligned to the end of its text, so only texts shorter than one chunk are padded.
        """
        data, offsets = flatten(texts)
        stride = self.settings.chunk_stride
        chunk_size = stride + self.settings.filter_width - 1
        last_start = np.maximum(np.diff(offsets) - chunk_size, 0)
        chunk_counts = 1 + -(-last_start // stride)
        text_idx = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
        starts = offsets[text_idx] + np.minimum(
            stride * concat_ranges(0 * chunk_counts, chunk_counts), last_start[text_idx]
        )
        chunks = sliding_window_view(np.pad(data, (0, chunk_size)), chunk_size)[
            starts
        ].astype(np.int16)
        chunks[np.arange(chunk_size) >= (offsets[text_idx + 1] - starts)[:, None]] = (
            _PADDING
        )
        return chunks, lengths_to_offsets(chunk_counts)

    def _convolve(self, chunks: np.ndarray) -> Iterator[np.ndarray]:
        """Yield activations of shape (chunk, filter, position) in batches that fit the CPU cache.

        Each chunk is a separate matrix multiplication, small enough to avoid triggering BLAS multithreading.
        """
        filters = self.weights["filters"]
        for start in range(0, len(chunks), _CHUNKS_PER_PASS):
            batch = chunks[start : start + _CHUNKS_PER_PASS]
            embedded = (
                self.weights["embedding"].take(batch, axis=0).reshape(len(batch), -1)
            )
            windows = sliding_window_view(embedded, len(filters), axis=1)[
                :, :: self.settings.embedding_size
            ]
            yield filters.T @ np.ascontiguousarray(windows).swapaxes(1, 2)

    def _combine(
        self, pooled: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's mean- and max-pooled features, hidden activations and predicted probability."""
        mean = (
            np.add.reduceat(pooled, offsets[:-1], dtype=float)
            / np.diff(offsets)[:, None]
        )
        features = np.hstack([mean, np.maximum.reduceat(pooled, offsets[:-1])])
        hidden = np.tanh(
            features @ self.weights["hidden"] + self.weights["hidden_bias"]
        )
        return (
            features,
            hidden,
            sigmoid(hidden @ self.weights["output"] + self.weights["output_bias"]),
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    settings: QualitySettings = QualitySettings(),
) -> QualityModel:
    """Train the model on a bounded sample of the documents that ``labels`` marks as good (1) or bad (0).

    Text is the only input feature. Null labels are ignored and duplicate rows count once. If no documents are
    labelled, the model scores every text as 0.5.
    """
    return fit_quality_model(
        collect_labelled_sample(
            docs, labels, label, settings.max_rows, settings.max_bytes
        ),
        settings,
    )


def fit_quality_model(
    sample: LabelledSample, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Fit the model on class-balanced batches, then adjust the output bias to restore the true class prior."""
    model = QualityModel(settings)
    if not len(sample.labels):
        return model
    rng = np.random.default_rng(settings.seed)
    sampling_weights = 1 / np.bincount(sample.labels)[sample.labels]
    optimiser = Adam(model.weights)
    for step in range(settings.steps):
        batch_indices = rng.choice(
            len(sampling_weights),
            settings.batch_size,
            p=sampling_weights / sampling_weights.sum(),
        )
        learning_rate = settings.learning_rate * (1 - step / settings.steps)
        optimiser.step(
            model.gradients(
                sample.texts.take(batch_indices), sample.labels[batch_indices]
            ),
            learning_rate,
        )
    negative_weight, positive_weight = (
        np.bincount(sample.labels, sample.weights, minlength=2) + 1
    )
    model.weights["output_bias"] += np.log(positive_weight / negative_weight)
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace a ``score`` column with values from 0 to 1, without a shuffle.

    Null and empty texts get the same score, and duplicate rows are preserved.
    """
    return docs.withColumn("score", model.score())
