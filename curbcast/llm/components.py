"""Connected components by distributed union-find, using only DataFrame operations.

Each iteration attaches every node to its smallest neighbour, compresses the resulting paths by pointer jumping, and
replaces edge endpoints with their roots. The number of nodes with edges at least halves every two iterations.
All steps are pre-aggregated minima or joins of materialized tables, so a large component never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbcast.llm.staging import compact_partitions, outcome, steps
from curbcast.sources.stored import empty_df
from curbcast.sources.workspace import Materializer

EDGE_SCHEMA = "node bigint, other bigint"
ROOT_SCHEMA = "node bigint, root bigint"

_JUMPS_PER_STEP = 3


def union_find(edges: DataFrame) -> DataFrame:
    """Map each non-root node to the smallest node in its component (``EDGE_SCHEMA`` in, ``ROOT_SCHEMA`` out)."""
    spark = edges.sparkSession
    with steps(spark) as materialize:
        roots = empty_df(spark, ROOT_SCHEMA)
        edges = materialize(_canonicalize_edges(edges))
        total_edges = remaining_edges = edges.count()
        while remaining_edges:
            parents = materialize(
                compact_partitions(
                    edges.groupBy("node").agg(F.min("other").alias("root")),
                    remaining_edges,
                )
            )
            new_roots = _compress_paths(materialize, parents, remaining_edges)
            roots = merge_roots(roots, new_roots)
            edges = materialize(
                compact_partitions(
                    _canonicalize_edges(
                        map_to_roots(edges, new_roots, "node", "other")
                    ),
                    remaining_edges,
                )
            )
            remaining_edges = edges.count()
        return outcome(compact_partitions(roots, total_edges)) if total_edges else roots


def map_to_roots(df: DataFrame, roots: DataFrame, *columns: str) -> DataFrame:
    """Replace the nodes in ``columns`` with their roots."""
    for column in columns:
        lookup = roots.select(
            F.col("node").alias(column), F.col("root").alias("new_root")
        )
        mapped_df = df.join(lookup, column, "left").withColumn(
            column, F.coalesce("new_root", column)
        )
        df = mapped_df.select(*df.columns)
    return df


def merge_roots(roots: DataFrame, new_roots: DataFrame) -> DataFrame:
    """Remap existing root assignments through ``new_roots`` and append the new assignments."""
    return map_to_roots(roots, new_roots, "root").unionByName(new_roots)


def label_components(
    materialize: Materializer, nodes: DataFrame, edges: DataFrame
) -> DataFrame:
    """Label each ``node`` with a ``component_id``: the smallest ``first_id`` in its connected component."""
    members = materialize(
        map_to_roots(nodes.withColumn("root", F.col("node")), union_find(edges), "root")
    )
    labels = materialize(
        members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    # Sort-merge join: most nodes are their own root, so a broadcast would send nearly all nodes through the driver.
    return materialize(
        members.join(labels.hint("merge"), "root").drop("root", "first_id")
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.greatest("node", "other").alias("node"), F.least(
        "node", "other"
    ).alias("other")
    return edges.filter(F.col("node") != F.col("other")).select(*endpoints).distinct()


def _compress_paths(
    materialize: Materializer, parents: DataFrame, expected_rows: int
) -> DataFrame:
    while True:
        ancestors = parents
        for _ in range(_JUMPS_PER_STEP):
            ancestors = map_to_roots(
                ancestors.withColumn("before", F.col("root")), parents, "root"
            )
        ancestors = materialize(compact_partitions(ancestors, expected_rows))
        parents = ancestors.drop("before")
        if ancestors.filter(F.col("root") != F.col("before")).isEmpty():
            return parents
