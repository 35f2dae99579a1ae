"""Corpus sampling that matches target token shares by source, language and topic simultaneously.

Token counts are aggregated per cell, a combination of one category from each margin. Iterative proportional
fitting (raking) then rescales the cells' sampling probabilities one margin at a time until the sample's expected
token counts meet all targets. Only the cell table is collected to the driver, subject to a size limit.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbcast.llm.arrays import sequence_indices, run_starts
from curbcast.llm.corpus import (
    doc_id,
    select_with_document_key,
    deterministic_uniform,
    valid_text_bytes,
)
from curbcast.llm.staging import outcome
from curbcast.llm.tasks import map_texts
from curbcast.llm.words import Words
from curbcast.operators.joins import broadcast_if_small
from curbcast.sources.workspace import collect_bounded

# Target weight per category of a margin, or a function that derives the weights from per-category token counts.
Target = Mapping[str, float] | Callable[[np.ndarray], np.ndarray]

UNKNOWN = "unknown"
MAX_CELLS = 2_000_000

_MIN_KEYWORD_LENGTH = 6
_TOLERANCE = 1e-7
_MAX_SWEEPS = 2_000


def tempered_target(exponent: float) -> Target:
    """Return a target with weights ``tokens ** exponent``: 1 preserves the corpus distribution and 0 is uniform."""
    return lambda tokens: tokens**exponent


def profile_documents(docs: DataFrame, num_topics: int = 8) -> DataFrame:
    """Return ``source``, ``lang``, ``topic`` and ``n_tokens`` for each row with an id, for corpora without topics.

    ``n_tokens`` is the word count. The topic is derived by hashing the text's keyword, its most frequent long
    word, into one of ``num_topics`` buckets. Texts with no long word get a null topic.
    """
    text_stats = map_texts(
        lambda texts: _profile_texts(texts, num_topics),
        valid_text_bytes(),
        "n_tokens bigint, topic bigint",
    )
    profile = select_with_document_key(
        docs, "source", "lang", text_stats.alias("measures")
    )
    topic = F.concat(F.lit("topic"), F.col("measures.topic").cast("string"))
    return outcome(
        profile.withColumns(
            {"topic": topic, "n_tokens": F.col("measures.n_tokens")}
        ).drop("measures")
    )


def _profile_texts(texts: pa.Array, num_topics: int) -> pa.StructArray:
    words = Words.of(texts)
    text_idx = sequence_indices(words.characters.text_offsets, words.starts)
    is_long = words.lengths >= _MIN_KEYWORD_LENGTH
    text_word_keys, counts = np.unique(
        (text_idx << 32 | words.hashes().astype(np.uint32))[is_long], return_counts=True
    )
    ranked_keys = text_word_keys[np.lexsort((-counts, text_word_keys >> 32))]
    keywords = ranked_keys[run_starts(ranked_keys >> 32)]
    topic_ids = np.full(len(texts), -1)
    topic_ids[keywords >> 32] = keywords.astype(np.uint32) % num_topics
    columns = [
        pa.array(np.bincount(text_idx, minlength=len(texts))),
        pa.array(topic_ids, mask=topic_ids < 0),
    ]
    return pa.StructArray.from_arrays(columns, ["n_tokens", "topic"])


@dataclass(frozen=True)
class Calibration:
    """The sampling ``probability`` per ``cell``, and the largest target deviation as a share of the token budget."""

    cells: pa.Table
    gap: float


def calibrate(
    profile: DataFrame, targets: Mapping[str, Target], token_share: float
) -> Calibration:
    """Compute probabilities for sampling ``token_share`` of the total ``n_tokens``; ``targets`` is keyed by column.

    A category with too few tokens to meet its target is included in full, and the remaining budget is split among
    the others by weight. Categories missing from a mapping have weight 0. If the margins conflict, a warning
    reports the gap and the last margin takes precedence.
    """
    if not targets or not 0 < token_share <= 1:
        raise ValueError(
            "Mixing needs at least one margin, and a token share above 0 and up to 1"
        )
    token_sum = (
        F.sum(F.greatest(F.col("n_tokens"), F.lit(0))).cast("double").alias("tokens")
    )
    cell_totals = collect_bounded(
        profile.groupBy(_cell_key(targets).alias("cell")).agg(token_sum),
        MAX_CELLS,
        "cells to mix",
    )
    cell_totals = cell_totals.sort_by("cell")
    cells = cell_totals["cell"].combine_chunks()
    available_tokens = cell_totals["tokens"].to_numpy()

    margins = []
    for margin_values, target in zip(cells.flatten(), targets.values()):
        categories, category_idx = np.unique(
            margin_values.to_numpy(zero_copy_only=False), return_inverse=True
        )
        weights = (
            target(np.bincount(category_idx, available_tokens))
            if callable(target)
            else _target_weights(target, categories)
        )
        margins.append((category_idx, weights))
    probabilities, gap = _rake(
        available_tokens, margins, token_share * available_tokens.sum()
    )
    if gap > 1_000 * _TOLERANCE:
        warnings.warn(
            f"The mixing targets cannot all be met; one is off by {gap:.2%} of the sample",
            stacklevel=2,
        )
    return Calibration(pa.table({"cell": cells, "probability": probabilities}), gap)


def mix(
    profile: DataFrame, targets: Mapping[str, Target], token_share: float, seed: int = 0
) -> DataFrame:
    """Add a calibrated ``probability`` and a ``sampled`` flag to every row; see ``calibrate``.

    Existing columns with those names are replaced. Null categories are treated as "unknown" and null token counts
    as 0, so empty texts are sampled at their cell's rate. The random value depends only on ``doc_id`` and ``seed``:
    duplicate rows all count towards the token totals and get the same flag. Sampling is without replacement and
    does not shuffle the rows.
    """
    sampling_rates = profile.sparkSession.createDataFrame(
        calibrate(profile, targets, token_share).cells
    )
    rows = profile.select(
        F.struct(
            *(
                profile[f"`{name}`"]
                for name in profile.drop("probability", "sampled").columns
            )
        ).alias("row"),
        _cell_key(targets).alias("cell"),
        deterministic_uniform(F.lit(seed), doc_id()).alias("draw"),
    )
    rows_with_rates = rows.join(broadcast_if_small(sampling_rates), "cell")
    return rows_with_rates.select(
        "row.*", "probability", (F.col("draw") < F.col("probability")).alias("sampled")
    )


def _cell_key(targets: Mapping[str, Target]) -> Column:
    return F.struct(
        *(
            F.coalesce(F.col(margin).cast("string"), F.lit(UNKNOWN)).alias(margin)
            for margin in targets
        )
    )


def _target_weights(target: Mapping[str, float], categories: np.ndarray) -> np.ndarray:
    if not all(0 <= weight < np.inf for weight in target.values()):
        raise ValueError("Target weights must be finite and not negative")
    return np.array([target.get(name, 0) for name in categories], float)


def _rake(
    tokens: np.ndarray, margins: list[tuple[np.ndarray, np.ndarray]], budget: float
) -> tuple[np.ndarray, float]:
    """Fit each cell's probability as a product of per-margin factors, capped at 1. Also return the remaining gap."""
    is_eligible = np.all(
        [weights[category_idx] > 0 for category_idx, weights in margins], axis=0
    )
    tokens = tokens * is_eligible
    budget = min(budget, tokens.sum())
    if budget == 0:
        return np.zeros(len(tokens)), 0.0
    quotas = [
        (
            category_idx,
            _allocate_quotas(np.bincount(category_idx, tokens), weights, budget),
        )
        for category_idx, weights in margins
    ]

    log_factors = np.where(is_eligible, np.log(budget / tokens.sum()), -np.inf)
    for _ in range(_MAX_SWEEPS):
        gap = 0.0
        for category_idx, quota in quotas:
            expected = np.bincount(
                category_idx, tokens * np.exp(np.minimum(log_factors, 0))
            )
            gap = max(gap, np.abs(expected - quota).max() / budget)
            log_factors += np.log((quota + _TOLERANCE) / (expected + _TOLERANCE))[
                category_idx
            ]
        if gap < _TOLERANCE:
            break
    return np.exp(np.minimum(log_factors, 0)), float(gap)


def _allocate_quotas(
    available: np.ndarray, weights: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate the budget in proportion to the weights, capping each category at its available tokens."""
    is_capped = available == 0
    while not is_capped.all():
        quotas = (
            weights * (budget - available[is_capped].sum()) / weights[~is_capped].sum()
        )
        if (quotas <= available)[~is_capped].all():
            return np.where(is_capped, available, quotas)
        is_capped |= quotas > available
    return available
