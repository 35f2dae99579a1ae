"""SimHash near-duplicate detection using an anchor-point similarity join (Afrati et al., 2012).

The anchors are the codewords of a covering code. Each fingerprint is bucketed by its nearest anchor and probes all
anchors within the covering radius plus the threshold. By the triangle inequality, this finds all its neighbours.

No 64-bit code is both selective and cheap to probe, so each half of the fingerprint has its own anchors and a
part of the threshold: two fingerprints within 4 bits are within 2 in the low half or within 1 in the high half.
A random pair becomes a candidate with a probability of about 1 in 400,000, and there are no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from curbcast.llm.components import EDGE_SCHEMA, label_components
from curbcast.llm.corpus import select_with_document_key, filter_documents, text_bytes
from curbcast.llm.covering import (
    COVERING_RADIUS,
    WORD_BITS,
    nearest_anchor,
    anchor_xor_masks,
)
from curbcast.llm.forest import spanning_edges
from curbcast.llm.staging import outcome, steps
from curbcast.llm.tasks import map_partitions, map_texts
from curbcast.sources.workspace import Materializer

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_LARGEST_DISTANCE = 7
_RESIDENTS_PER_PACK = 256
_HASHES_PER_COUNT = 1 << 15


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of ``text``: a strict bitwise majority of the XXH64 hashes of its word shingles.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text with too few words forms a single shingle,
    and a text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text, shingle_words) for text in texts.to_pylist()],
            pa.int64(),
        )

    return map_texts(fingerprint_batch, text_bytes(), "bigint")


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.array(
        [xxh64_intdigest(shingle, HASH_SEED) for shingle in shingles], ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_COUNT):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_COUNT].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``text_key``, ``fingerprint`` and ``component_id`` for each row with an id.

    Fingerprints within Hamming distance ``max_distance`` are connected, and each connected component is labelled
    with its smallest ``doc_id``. Null and empty texts have fingerprint 0, so they share a component. Duplicate rows
    are preserved.
    """
    return group_fingerprints(
        select_with_document_key(docs, fingerprint(shingle_words).alias("fingerprint")),
        max_distance,
    )


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Add ``component_id`` to rows of ``doc_id`` and a 64-bit ``fingerprint``, comparing only distinct fingerprints."""
    if not 0 <= max_distance <= _LARGEST_DISTANCE:
        raise ValueError(f"The distance must be from 0 to {_LARGEST_DISTANCE} bits")
    with steps(fingerprints.sparkSession) as step:
        fingerprints = step(fingerprints)
        nodes = step(
            fingerprints.groupBy(F.col("fingerprint").alias("node")).agg(
                F.min("doc_id").alias("first_id")
            )
        )
        components = label_components(
            step, nodes, _find_near_duplicate_edges(step, nodes, max_distance)
        )
        # Force a sort-merge join: at one row per distinct fingerprint, this is small on disk but large to broadcast.
        labelled = fingerprints.join(
            components.withColumnRenamed("node", "fingerprint").hint("merge"),
            "fingerprint",
        )
        return outcome(labelled.select(*fingerprints.columns, "component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return one row per component: the document with the smallest id, with all its columns."""
    return filter_documents(
        docs,
        simhash_groups(docs, shingle_words, max_distance).filter(
            "doc_id = component_id"
        ),
    )


def _find_near_duplicate_edges(
    step: Materializer, nodes: DataFrame, max_distance: int
) -> DataFrame:
    """Return enough edges between near-duplicate fingerprints to preserve the connected components."""
    assignment_dfs, probe_dfs = [], []
    for half in range(min(2, max_distance + 1)):
        word = F.shiftrightunsigned("node", 32 * half).bitwiseAND((1 << WORD_BITS) - 1)
        anchored_nodes = nodes.select(
            "node", word.alias("word"), nearest_anchor(word).alias("home")
        )
        assignment_dfs.append(
            anchored_nodes.select((F.col("home") * 2 + half).alias("anchor"), "node")
        )

        probe_radius = COVERING_RADIUS + (max_distance - half) // 2
        probes = anchored_nodes.withColumn(
            "step", F.explode(anchor_xor_masks(F.col("word"), probe_radius))
        )
        probe_anchor = F.col("word").bitwiseXOR(F.col("step"))
        # Neighbours would each probe the other's bucket, so only one direction is needed.
        probe_dfs.append(
            probes.filter(probe_anchor >= F.col("home")).select(
                (probe_anchor * 2 + half).alias("anchor"), "node"
            )
        )

    buckets = _pack_anchor_buckets(step, reduce(DataFrame.union, assignment_dfs))
    neighbours = F.filter(
        "residents",
        lambda other: F.bit_count(other.bitwiseXOR(F.col("node"))).between(
            1, max_distance
        ),
    )
    # Spark's size estimate ignores the explode, so without the hint it would broadcast all the probes.
    candidates = (
        reduce(DataFrame.union, probe_dfs).hint("merge").join(buckets, "anchor")
    )
    return map_partitions(
        candidates.select("node", neighbours.alias("close")),
        _sparsify_edges,
        EDGE_SCHEMA,
    )


def _pack_anchor_buckets(step: Materializer, assignments: DataFrame) -> DataFrame:
    """Collect each anchor's fingerprints into bounded arrays, salting skewed anchors to spread them across tasks."""
    skewed_anchors = step(
        assignments.groupBy("anchor")
        .count()
        .filter(F.col("count") > _RESIDENTS_PER_PACK)
    )
    salt = F.pmod(F.xxhash64("node"), F.ceil(F.col("count") / _RESIDENTS_PER_PACK))
    grouped = assignments.join(skewed_anchors, "anchor", "left").groupBy("anchor", salt)
    return step(
        grouped.agg(F.collect_list("node").alias("residents")).select(
            "anchor", "residents"
        )
    )


def _sparsify_edges(meetings: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_batches = (
        (
            batch["node"].take(batch["close"].value_parent_indices()).to_numpy(),
            batch["close"].flatten().to_numpy(),
        )
        for batch in meetings
    )
    return (
        pa.record_batch(list(edges), ["node", "other"])
        for edges in spanning_edges(edge_batches)
    )
