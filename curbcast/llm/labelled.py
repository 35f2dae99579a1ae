"""Collect a size-limited sample of labelled texts for training the classifiers."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbcast.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    doc_id,
    select_with_document_key,
    text_bytes,
    valid_text_bytes,
)
from curbcast.llm.staging import steps

FOLDS = 5


def held_out() -> Column:
    """Return a boolean column that flags documents in the held-out test split (one fifth of all ids)."""
    return F.crc32(doc_id().cast("string")) % FOLDS == 0


@dataclass(frozen=True)
class LabelledSample:
    """Texts with binary labels. Sample weights have mean 1 and restore the class distribution of all labelled rows."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray


def collect_labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, max_bytes: int
) -> LabelledSample:
    """Collect a deterministic stratified sample of untruncated texts.

    Each class gets up to half of ``max_rows`` and ``max_bytes``. Labels other than 0 and 1 (including null) and labels
    with no matching document are ignored. Duplicate documents count once, and conflicting labels resolve to 1.
    """
    label = F.col(label_col).cast("int")
    valid_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy(doc_id().alias("doc_id"))
        .agg(F.max(label).alias("label"))
    )
    doc_sizes = select_with_document_key(
        docs, F.length(text_bytes()).alias("n_bytes")
    ).filter(F.col("n_bytes") <= max_bytes // 2)
    with steps(docs.sparkSession) as step:
        candidates = step(doc_sizes.join(valid_labels, "doc_id").distinct())
        class_counts = dict(candidates.groupBy("label").count().collect())
        samples = [
            _sample_within_limits(
                candidates.filter(F.col("label") == class_id),
                max_rows // 2,
                max_bytes // 2,
            )
            for class_id in (0, 1)
        ]

    sampled_keys = F.broadcast(
        docs.sparkSession.createDataFrame(pa.concat_tables(samples))
    )
    texts = (
        select_with_document_key(docs, valid_text_bytes().alias("data"))
        .join(sampled_keys, DOCUMENT_KEY_COLUMNS)
        .distinct()
    )
    table = texts.toArrow().sort_by(
        [(name, "ascending") for name in DOCUMENT_KEY_COLUMNS]
    )
    y = table["label"].to_numpy()
    weights = (
        np.array([class_counts.get(0, 0), class_counts.get(1, 0)])[y]
        / np.bincount(y, minlength=2)[y]
    )
    return LabelledSample(
        table["data"].combine_chunks(), y, weights * len(y) / max(weights.sum(), 1)
    )


def _sample_within_limits(
    candidates: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    sample = (
        candidates.orderBy(F.xxhash64(*DOCUMENT_KEY_COLUMNS)).limit(max_rows).toArrow()
    )
    return sample.filter(
        np.cumsum(sample["n_bytes"].to_numpy(), dtype=np.int64) <= max_bytes
    ).drop_columns("n_bytes")
