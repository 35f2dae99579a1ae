"""Remove long substrings that occur in an earlier document, using run-length indexes.

A whole corpus cannot be indexed on one machine, so ``excerpts`` first co-locates equal substrings in small shards.
Each shard builds a run-length index of its earliest documents, streams the later ones against it, and marks the
positions whose matching statistic reaches the minimum length. The result is exact.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbcast.llm.arrays import (
    binary_array,
    flatten,
    list_array,
    lengths_to_offsets,
    sequence_indices,
    concat_ranges,
    run_starts,
    true_runs,
)
from curbcast.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    select_with_document_key,
    text_bytes,
)
from curbcast.llm.excerpts import find_shared_excerpts
from curbcast.llm.run_index import PATTERN_SEPARATOR, TEXT_SEPARATOR, RunLengthIndex
from curbcast.llm.staging import outcome, steps
from curbcast.llm.tasks import map_chunks
from curbcast.operators.joins import broadcast_if_small
from curbcast.sources.workspace import Materializer

MIN_BYTES = 50

_SPANS = "doc_id bigint, text_key bigint, start bigint, end bigint"
_CLEANED = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"
_SHARD_BYTES = 1 << 20
_MAX_DOCUMENTS_PER_HOME = 16


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = MIN_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the ``removed`` byte ranges and the ``kept`` bytes for each row with an id.

    A byte is removed if it is part of a substring of ``min_bytes`` UTF-8 bytes that also occurs in a document with
    a smaller id. Substrings are matched against the original input and never span documents. Ranges are half-open,
    maximal and ascending. ``kept`` is binary because a range may end inside a multi-byte character.

    Null and empty texts have zero bytes. Rows with the same id are not deduplicated against each other, so
    repetition within a document is preserved and duplicate rows get the same result.
    """
    if min_bytes < 1:
        raise ValueError("A repeated string needs at least one byte")
    texts = select_with_document_key(docs, text_bytes().alias("data"))
    with steps(docs.sparkSession) as step:
        distinct_texts = _deduplicate_documents(step, texts).withColumn(
            "offset", F.lit(0).cast("bigint")
        )
        spans = _repeated_spans(step, distinct_texts, min_bytes)
        spans = outcome(
            spans.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
                F.collect_list(F.struct("start", "end")).alias("spans")
            )
        )
    return map_chunks(
        texts.join(spans, DOCUMENT_KEY_COLUMNS, "left"), _remove_spans, _CLEANED
    )


def _deduplicate_documents(step: Materializer, texts: DataFrame) -> DataFrame:
    """Drop duplicate rows, which would all be assigned to one block and emit the same spans.

    Candidates are found by id alone, so the text column is not scanned here if all ids are unique.
    """
    duplicate_ids = step(
        texts.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return texts
    duplicate_ids = broadcast_if_small(duplicate_ids)
    deduplicated = step(texts.join(duplicate_ids, "doc_id", "left_semi").distinct())
    return texts.join(duplicate_ids, "doc_id", "left_anti").unionByName(deduplicated)


def _repeated_spans(step: Materializer, texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return possibly overlapping byte ranges that cover all bytes to remove.

    A passage shared by many documents skews its ``home`` key, so skewed keys are reduced first. Identical excerpts
    are deduplicated, keeping the earliest. The remaining ones differ in their context, so they are split again with
    full windows as anchors. That leaves one copy of each part of the ``home`` key's own document.
    """
    excerpts = step(
        find_shared_excerpts(texts, min_bytes, anchor_bytes=(min_bytes + 1) // 2)
    )
    doc_counts = excerpts.groupBy("home").agg(
        F.count_distinct("doc_id").alias("documents")
    )
    skewed_keys = step(doc_counts.filter(F.col("documents") > _MAX_DOCUMENTS_PER_HOME))

    variants, duplicate_spans = _deduplicate_excerpts(
        step, step(excerpts.join(skewed_keys, "home", "left_semi"))
    )
    refined, refined_duplicate_spans = _deduplicate_excerpts(
        step, step(find_shared_excerpts(variants, min_bytes, anchor_bytes=min_bytes))
    )

    candidates = excerpts.join(skewed_keys, "home", "left_anti").unionByName(refined)
    n_shards = math.ceil(
        (candidates.agg(F.sum(F.length("data"))).first()[0] or 1) / _SHARD_BYTES
    )
    by_shard = candidates.withColumn(
        "shard", F.pmod(F.xxhash64("home"), n_shards)
    ).groupBy("shard")
    return (
        by_shard.applyInArrow(
            lambda shard: _find_duplicate_spans(shard, min_bytes), _SPANS
        )
        .union(duplicate_spans)
        .union(refined_duplicate_spans)
    )


def _deduplicate_excerpts(
    step: Materializer, excerpts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the excerpts with no exact duplicate in an earlier document, and the spans (``_SPANS``) of the rest."""
    hashed = excerpts.withColumns(
        {
            "digest": F.unhex(F.sha2("data", 256)),
            "end": F.col("offset") + F.length("data"),
        }
    )
    id_ranges = hashed.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    joined = hashed.join(step(id_ranges.filter("first_id < last_id")), "digest", "left")
    first_occurrences = joined.filter("first_id IS NULL OR doc_id = first_id").select(
        *excerpts.columns
    )
    return step(first_occurrences), joined.filter("doc_id > first_id").select(
        *DOCUMENT_KEY_COLUMNS, F.col("offset").alias("start"), "end"
    )


def _find_duplicate_spans(shard: pa.Table, min_bytes: int) -> pa.Table:
    """Return the duplicate spans in one shard, with schema ``_SPANS``.

    Each pass indexes the remaining segments of the earliest document per ``home`` key and streams the rest against
    them. A matched substring does not need to be indexed, so only unmatched segments carry over to the next pass.
    """
    shard = shard.sort_by([("home", "ascending"), ("doc_id", "ascending")])
    data, offsets = flatten(shard["data"])
    group_keys = shard["home"].to_numpy()
    doc_ids = shard["doc_id"].to_numpy()
    segments = np.stack([offsets[:-1], offsets[1:]])
    matched_spans = [np.empty((2, 0), np.int64)]
    while True:
        excerpt_idx = sequence_indices(offsets, segments[0])
        group_starts = run_starts(group_keys[excerpt_idx])
        is_later = doc_ids[excerpt_idx] > np.repeat(
            doc_ids[excerpt_idx[group_starts]],
            np.diff(group_starts, append=len(excerpt_idx)),
        )
        if not is_later.any():
            break
        is_source = ~is_later & np.isin(
            group_keys[excerpt_idx], group_keys[excerpt_idx[is_later]]
        )
        index = RunLengthIndex(
            _concat_segments(data, segments[:, is_source], TEXT_SEPARATOR)[0]
        )
        pattern, positions, remaining_bytes = _concat_segments(
            data, segments[:, is_later], PATTERN_SEPARATOR
        )
        is_match = index.matching_statistics(pattern, min_bytes) == min_bytes
        matched_spans.append(_windows_to_spans(is_match, positions, min_bytes))
        segments = _windows_to_spans(
            ~is_match & (remaining_bytes >= min_bytes), positions, min_bytes
        )

    spans = np.hstack(matched_spans)
    excerpt_idx = sequence_indices(offsets, spans[0])
    starts, ends = (
        spans - offsets[excerpt_idx] + shard["offset"].to_numpy()[excerpt_idx]
    )
    return pa.table(
        {
            **{name: shard[name].take(excerpt_idx) for name in DOCUMENT_KEY_COLUMNS},
            "start": starts,
            "end": ends,
        }
    )


def _concat_segments(
    data: np.ndarray, segments: np.ndarray, separator: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return segments as delimited symbols, with each symbol's position in ``data`` and bytes left in its segment."""
    starts, ends = segments
    positions = concat_ranges(starts, ends + 1)
    remaining_bytes = np.repeat(ends, ends + 1 - starts) - positions
    symbols = data.take(positions, mode="clip").astype(np.uint16) + 1
    symbols[remaining_bytes == 0] = separator
    return symbols, positions, remaining_bytes


def _windows_to_spans(
    is_window_start: np.ndarray, positions: np.ndarray, window_size: int
) -> np.ndarray:
    starts, ends = true_runs(is_window_start)
    return np.stack([positions[starts], positions[ends - 1] + window_size])


def _remove_spans(docs: pa.RecordBatch) -> pa.RecordBatch:
    data, offsets = flatten(docs["data"])
    row_idx = docs["spans"].value_parent_indices().to_numpy()
    # Pad each text by one position so that ranges in adjacent texts do not merge.
    padded_offsets = offsets + np.arange(len(offsets))
    start_counts, end_counts = (
        np.bincount(
            padded_offsets[row_idx] + bound.to_numpy(), minlength=padded_offsets[-1]
        )
        for bound in docs["spans"].flatten().flatten()
    )
    is_removed = np.cumsum(start_counts - end_counts) > 0
    starts, ends = true_runs(is_removed)
    row_idx = sequence_indices(padded_offsets, starts)
    removed_spans = pa.StructArray.from_arrays(
        [starts - padded_offsets[row_idx], ends - padded_offsets[row_idx]],
        ["start", "end"],
    )
    span_offsets = np.searchsorted(starts, padded_offsets)
    retained_bytes = data[~np.delete(is_removed, padded_offsets[1:] - 1)]
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "n_bytes": np.diff(offsets),
            "removed": list_array(removed_spans, span_offsets),
            "kept": binary_array(
                retained_bytes,
                offsets - lengths_to_offsets(ends - starts)[span_offsets],
            ),
        }
    )
