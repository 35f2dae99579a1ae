"""Shard a corpus so that identical substrings are co-located, without emitting one record per byte.

Each text window has an anchor, the minimum hash of its shorter substrings (a minimiser), so identical windows have
the same anchor. An anchor shared by several documents gets a shard key (``home``): the minimum of their ids.
Adjacent windows with the same shard key form an excerpt. A duplicated passage is therefore shuffled as a unit to
the same shard as its original, while text unique to one document is not emitted. Anchors whose hashes collide
share a shard key, which adds a little work but loses no matches.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbcast.llm.arrays import (
    SliceHasher,
    binary_array,
    flatten,
    lookup_sorted,
    lengths_to_offsets,
    sequence_indices,
    concat_ranges,
    run_starts,
    mix64,
)
from curbcast.llm.corpus import DOCUMENT_KEY_COLUMNS
from curbcast.llm.tasks import ship_library

EXCERPTS = "doc_id bigint, text_key bigint, offset bigint, data binary, home bigint"

# Anchors are packed into one row per (block, bucket) for the shuffle.
_PACKED_ANCHORS = "block bigint, bucket bigint, keys binary, doc_ids binary"
_ANCHORS_PER_BLOCK = 300_000
_ANCHORS_PER_BUCKET = 1_000_000
_WINDOWS_PER_PASS = 1 << 15
# One in this many anchors also forces an excerpt boundary, so near-duplicates share most of their excerpts.
_ANCHORS_PER_EXCERPT = 128


def find_shared_excerpts(texts: DataFrame, window: int, anchor_bytes: int) -> DataFrame:
    """Extract ``EXCERPTS`` from document chunks with ``DOCUMENT_KEY_COLUMNS``, byte ``offset`` and binary ``data``.

    Every window that occurs in two documents is covered by an excerpt, and all its occurrences have the same
    ``home``. Each block of texts emits an anchor at most twice, regardless of how often it occurs.
    """
    ship_library(texts.sparkSession)
    anchors_per_byte = 2 / (window - anchor_bytes + 2)
    estimated_anchors = anchors_per_byte * (
        texts.agg(F.sum(F.length("data"))).first()[0] or 1
    )
    router = _ExcerptRouter(
        window, anchor_bytes, buckets=math.ceil(estimated_anchors / _ANCHORS_PER_BUCKET)
    )
    block_id = F.pmod(
        F.xxhash64("doc_id", "offset"),
        math.ceil(estimated_anchors / _ANCHORS_PER_BLOCK),
    )
    blocks = texts.select(
        *DOCUMENT_KEY_COLUMNS, "offset", "data", block_id.alias("block")
    ).groupBy("block")

    block_anchors = blocks.applyInArrow(
        lambda block: router.list_anchors(block), _PACKED_ANCHORS
    )
    shared_anchors = block_anchors.groupBy("bucket").applyInArrow(
        _find_shared_anchors, _PACKED_ANCHORS
    )
    cogrouped = blocks.cogroup(shared_anchors.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda block, anchors: router.cut_excerpts(block, anchors), EXCERPTS
    )


@dataclass(frozen=True)
class _ExcerptRouter:
    window: int
    anchor_bytes: int
    buckets: int

    def list_anchors(self, texts: pa.Table) -> pa.Table:
        """Return a block's anchors, each with its minimum document id and, if different, its maximum."""
        data, offsets = flatten(texts["data"])
        starts, _, anchors = self._stretches(data, offsets)
        doc_ids = texts["doc_id"].to_numpy()[sequence_indices(offsets, starts)]
        order, group_starts, min_ids, max_ids = _doc_id_bounds_by_key(anchors, doc_ids)
        anchors = anchors[order[group_starts]]
        anchors = np.append(anchors, anchors[min_ids < max_ids])
        doc_ids = np.append(min_ids, max_ids[min_ids < max_ids])

        # Sort by document id within each bucket so that repeated ids compress well in the shuffle.
        order = np.lexsort((doc_ids, anchors >> 32))
        anchors, doc_ids = anchors[order], doc_ids[order]
        bucket_starts = run_starts(anchors >> 32)
        blocks = np.full(len(bucket_starts), texts["block"][0].as_py())
        return _pack_anchors(
            blocks,
            anchors[bucket_starts] >> 32,
            anchors.astype(np.uint32),
            doc_ids,
            bucket_starts,
        )

    def cut_excerpts(self, texts: pa.Table, packed_anchors: pa.Table) -> pa.Table:
        data, offsets = flatten(texts["data"])
        starts, ends, anchors = self._stretches(data, offsets)
        row_indices, keys, doc_ids = _unpack_anchors(packed_anchors)
        shared_anchors = packed_anchors["bucket"].to_numpy()[row_indices] << 32 | keys
        order = np.argsort(shared_anchors)
        is_shared, indices = lookup_sorted(shared_anchors[order], anchors)
        starts = starts[is_shared]
        ends = ends[is_shared]
        anchors = anchors[is_shared]
        shards = doc_ids[order[indices]]

        is_excerpt_start = anchors % _ANCHORS_PER_EXCERPT == 0
        is_excerpt_start |= (
            (starts != np.roll(ends, 1))
            | (shards != np.roll(shards, 1))
            | np.isin(starts, offsets)
        )
        starts = starts[is_excerpt_start]
        ends = ends[np.roll(is_excerpt_start, -1)] + self.window - 1
        text_indices = sequence_indices(offsets, starts)
        return pa.table(
            {
                **{
                    name: texts[name].take(text_indices)
                    for name in DOCUMENT_KEY_COLUMNS
                },
                "offset": texts["offset"].to_numpy()[text_indices]
                + starts
                - offsets[text_indices],
                "data": binary_array(
                    data[concat_ranges(starts, ends)], lengths_to_offsets(ends - starts)
                ),
                "home": shards[is_excerpt_start],
            }
        )

    def _stretches(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and anchor (bucket, then 32-bit key) of each run of same-anchor windows in a text."""
        positions = [np.empty(0, np.int64)]
        minima = [np.empty(0, np.uint64)]
        for start in range(0, len(data) - self.window + 1, _WINDOWS_PER_PASS):
            min_hashes = self._smallest_hashes(
                data[start : start + _WINDOWS_PER_PASS + self.window - 1]
            )
            text_starts = offsets[
                slice(*np.searchsorted(offsets, [start, start + len(min_hashes)]))
            ]
            boundaries = np.sort(np.append(run_starts(min_hashes), text_starts - start))
            positions.append(start + boundaries)
            minima.append(min_hashes[boundaries])

        starts = np.concatenate(positions)
        hashes = mix64(np.concatenate(minima))
        ends = np.minimum(
            np.append(starts, len(data))[1:],
            offsets[sequence_indices(offsets, starts) + 1] - self.window + 1,
        )
        anchors = (
            (hashes >> np.uint64(32)).astype(np.int64) % self.buckets
        ) << 32 | hashes.astype(np.uint32)
        return starts[starts < ends], ends[starts < ends], anchors[starts < ends]

    def _smallest_hashes(self, data: np.ndarray) -> np.ndarray:
        min_hashes = SliceHasher(data).hashes(
            slice(None, -self.anchor_bytes), slice(self.anchor_bytes, None)
        )
        span = 1
        target_span = self.window - self.anchor_bytes + 1
        while span < target_span:
            shift = min(span, target_span - span)
            min_hashes = np.minimum(min_hashes[:-shift], min_hashes[shift:])
            span = span + shift
        return min_hashes


def _find_shared_anchors(bucket: pa.Table) -> pa.Table:
    """Return, per block, the anchors that occur in multiple documents, each with its minimum document id."""
    row_indices, keys, doc_ids = _unpack_anchors(bucket)
    order, group_starts, min_ids, max_ids = _doc_id_bounds_by_key(keys, doc_ids)
    group_ids = np.empty(len(keys), np.int64)
    group_ids[order] = np.repeat(
        np.arange(len(group_starts)), np.diff(group_starts, append=len(keys))
    )
    shared = np.flatnonzero((min_ids < max_ids)[group_ids])
    starts = run_starts(row_indices[shared])
    sources = bucket.select(["block", "bucket"]).take(row_indices[shared[starts]])
    return _pack_anchors(
        sources["block"].to_numpy(),
        sources["bucket"].to_numpy(),
        keys[shared],
        min_ids[group_ids[shared]],
        starts,
    )


def _doc_id_bounds_by_key(
    keys: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Group by key and return the sort order, the group start offsets, and each group's min and max document id."""
    order = np.argsort(keys)
    group_starts = run_starts(keys[order])
    doc_ids = doc_ids[order]
    return (
        order,
        group_starts,
        np.minimum.reduceat(doc_ids, group_starts),
        np.maximum.reduceat(doc_ids, group_starts),
    )


def _pack_anchors(
    blocks: np.ndarray,
    buckets: np.ndarray,
    keys: np.ndarray,
    ids: np.ndarray,
    starts: np.ndarray,
) -> pa.Table:
    bounds = np.append(starts, len(keys))
    packed = (
        binary_array(values.view(np.uint8), bounds * values.itemsize)
        for values in (keys, ids)
    )
    return pa.table([blocks, buckets, *packed], ["block", "bucket", "keys", "doc_ids"])


def _unpack_anchors(packed: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, key and document id of every packed anchor."""
    keys, offsets = flatten(packed["keys"])
    row_indices = np.repeat(
        np.arange(len(packed)), np.diff(offsets) // np.dtype(np.uint32).itemsize
    )
    return (
        row_indices,
        keys.view(np.uint32),
        flatten(packed["doc_ids"])[0].view(np.int64),
    )
