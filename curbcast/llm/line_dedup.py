"""Corpus-wide exact and near-duplicate line removal using only DataFrame operations.

Distinct lines are bucketed by MinHash LSH band key to generate candidate pairs. Pairs whose exact Jaccard
similarity meets the threshold become edges. Union-find computes the connected components, and one line is kept
per component.

To avoid generating every pair in a bucket, its lines are first compared with the bucket leader: the most frequent
line, which is usually the original and connects nearly all the others. Only lines still outside the bucket's
largest component are then used as pivots and compared with the rest. The number of pivots grows on each pass until
every pair in the bucket has been connected, compared, or ruled out by the shingle bitmap filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbcast.llm.components import merge_roots, map_to_roots, union_find
from curbcast.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    select_with_document_key,
    text,
    deterministic_uniform,
)
from curbcast.llm.minhash import SKETCH, MinHash
from curbcast.llm.staging import outcome, steps
from curbcast.operators.joins import broadcast_if_small
from curbcast.sources.workspace import Materializer

# Lines are treated as identical when both independent 64-bit hashes match.
_DIGEST = ["digest_0", "digest_1"]
_AS_PIVOT = {name: f"pivot_{name}" for name in ("node", "root", *SKETCH)}
_PIVOT_GROWTH = 2048
_POPULARITY_SHIFT = 56


def remove_repeated_lines(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text`` and the ``removed`` line numbers for each row with an id.

    Lines are split on line feeds and numbered from 0. Each component keeps its first line in the document with
    the smallest id. Blank lines are always kept, so null or empty text yields one empty line. Duplicate rows are
    treated as one document and get the same result. A document with all lines removed is returned with empty text.
    """
    docs = select_with_document_key(docs, text().alias("text"))
    lines = docs.select(
        *DOCUMENT_KEY_COLUMNS,
        F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
    )
    lines = lines.filter((F.ascii("line") > ord(" ")) | F.col("line").rlike(r"\S"))
    lines = lines.withColumns(
        {name: F.xxhash64(F.lit(name), "line") for name in _DIGEST}
    )
    with steps(docs.sparkSession) as materialize:
        distinct_lines = materialize(_distinct_lines(lines, minhash))
        pairs, followers = _generate_candidate_pairs(materialize, distinct_lines)

        # Only exact duplicates and lines in a candidate pair can be removed, and only the latter need their text.
        paired_nodes = materialize(
            pairs.select(F.explode(F.array("node", "other")).alias("paired")).distinct()
        )
        candidates = distinct_lines.join(
            broadcast_if_small(paired_nodes), F.col("node") == F.col("paired"), "left"
        )
        candidates = materialize(
            candidates.filter("copies > 1 OR paired IS NOT NULL").select(
                *_DIGEST, "node", "paired"
            )
        )
        location = F.struct(*DOCUMENT_KEY_COLUMNS, "line_no").alias("place")
        line = F.when(F.isnotnull("paired"), F.col("line"))
        occurrences = materialize(
            lines.join(broadcast_if_small(candidates), _DIGEST).select(
                "node", location, line.alias("line")
            )
        )
        texts = materialize(
            occurrences.filter("line IS NOT NULL")
            .groupBy("node")
            .agg(F.any_value("line").alias("line"))
        )

        roots = _find_component_roots(materialize, pairs, followers, texts, minhash)
        locations = materialize(
            map_to_roots(occurrences.select("node", "place"), roots, "node")
        )
        first_locations = locations.groupBy("node").agg(F.min("place").alias("place"))
        removed = locations.select("place.*").join(
            first_locations.select("place.*"),
            [*DOCUMENT_KEY_COLUMNS, "line_no"],
            "left_anti",
        )
        removed = outcome(
            removed.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
                F.sort_array(F.collect_set("line_no")).alias("removed")
            )
        )

    split_docs = docs.join(removed, DOCUMENT_KEY_COLUMNS, "left")
    split_docs = split_docs.withColumn(
        "lines", F.when(F.isnotnull("removed"), F.split("text", "\n"))
    )
    retained_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed"
    )
    deduped_text = F.coalesce(
        F.array_join(
            F.transform(retained_line_nos, lambda line_no: F.col("lines")[line_no]),
            "\n",
        ),
        "text",
    )
    return split_docs.select(
        "doc_id",
        deduped_text.alias("text"),
        F.coalesce("removed", F.array()).alias("removed"),
    )


def _distinct_lines(lines: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the digest, ``copies``, ``bands`` and a unique ``node`` id for each distinct line.

    Lines with substantially more copies get smaller node ids.
    """
    line_counts = lines.groupBy(*_DIGEST).agg(
        F.count("*").alias("copies"), F.any_value("line").alias("line")
    )
    node_id = F.monotonically_increasing_id() - F.shiftleft(
        F.floor(F.log2("copies")), _POPULARITY_SHIFT
    )
    return minhash.band_keys(line_counts).withColumn("node", node_id)


def _generate_candidate_pairs(
    materialize: Materializer, distinct_lines: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the (line, bucket leader) pairs and the non-leader members of buckets with more than two lines."""
    node_bands = distinct_lines.select("node", F.explode("bands").alias("band"))
    bucket_aggs = (
        F.min("node").alias("leader"),
        F.max("node").alias("last"),
        F.count("*").alias("size"),
    )
    buckets = materialize(
        node_bands.groupBy("band").agg(*bucket_aggs).filter("size > 1")
    )
    large_buckets = broadcast_if_small(
        buckets.filter("size > 2").select("band", "leader")
    )
    followers = materialize(
        node_bands.join(large_buckets, "band").filter("node != leader")
    )
    pairs = _canonicalize_pairs(buckets, "last", "leader").union(
        _canonicalize_pairs(followers, "node", "leader")
    )
    return materialize(pairs.distinct()), followers.select("band", "node")


def _find_component_roots(
    materialize: Materializer,
    pairs: DataFrame,
    followers: DataFrame,
    texts: DataFrame,
    minhash: MinHash,
) -> DataFrame:
    """Return the roots of the connected components formed by similar lines that share a bucket."""
    roots = union_find(materialize(minhash.verify(pairs, texts)).filter("is_similar"))
    pivot_quota = _PIVOT_GROWTH
    members = _select_bucket_pivots(materialize, followers, roots, pivot_quota)
    if members.isEmpty():
        return roots
    sketches = materialize(
        minhash.sketches(texts.join(members, "node", "left_semi").repartition("node"))
    )
    while not members.isEmpty():
        member_sketches = members.join(sketches, "node")
        pivots = (
            member_sketches.filter("is_pivot")
            .drop("is_pivot")
            .withColumnsRenamed(_AS_PIVOT)
        )
        needs_comparison = F.expr(
            "root != pivot_root AND (NOT is_pivot OR node > pivot_node)"
        )
        candidates = member_sketches.join(pivots, "band").filter(
            needs_comparison & minhash.may_be_similar("pivot_")
        )
        edges = materialize(
            minhash.verify(
                materialize(
                    _canonicalize_pairs(candidates, "node", "pivot_node").distinct()
                ),
                texts,
            )
        ).filter("is_similar")
        roots = materialize(
            merge_roots(roots, union_find(map_to_roots(edges, roots, "node", "other")))
        )
        pivot_quota *= _PIVOT_GROWTH
        members = _select_bucket_pivots(
            materialize,
            members.filter("NOT is_pivot").select("band", "node"),
            roots,
            pivot_quota,
        )
    return roots


def _canonicalize_pairs(rows: DataFrame, left_col: str, right_col: str) -> DataFrame:
    return rows.select(
        F.greatest(left_col, right_col).alias("node"),
        F.least(left_col, right_col).alias("other"),
    )


def _select_bucket_pivots(
    materialize: Materializer, pending: DataFrame, roots: DataFrame, pivot_quota: int
) -> DataFrame:
    """Return the members of buckets that span multiple components.

    In each bucket, about ``pivot_quota`` lines outside the largest component are flagged as pivots.
    """
    members = materialize(
        map_to_roots(pending.withColumn("root", F.col("node")), roots, "root")
    )
    component_sizes = members.groupBy("band", "root").count().groupBy("band")
    num_outside_largest = (F.sum("count") - F.max("count")).alias("outsiders")
    unresolved_buckets = materialize(
        component_sizes.agg(
            F.max_by("root", "count").alias("main_root"), num_outside_largest
        ).filter("outsiders > 0")
    )
    is_sampled = (
        deterministic_uniform("node", F.lit(pivot_quota)) * F.col("outsiders")
        < pivot_quota
    )
    is_pivot = (F.col("root") != F.col("main_root")) & is_sampled
    return materialize(
        members.join(unresolved_buckets, "band").select(
            "band", "node", "root", is_pivot.alias("is_pivot")
        )
    )
