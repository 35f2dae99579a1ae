"""Serialization of tree models to and from tables.

A model table has one row per tree: ``tree_id``, ``side``, ``round_no`` and ``nodes``, an array of
``struct<feature, threshold, yes_node, no_node, leaf>``. Models trained here and externally supplied models
share this schema, so they use the same scoring code.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from curbcast.models.layout import FeatureLayout
from curbcast.models.trees import NODE_FIELDS, TreeEnsemble
from curbcast.sources.stored import overwrite_table
from curbcast.sources.workspace import collect_bounded
from curbcast.study import SIDES, Side

# Every scoring task holds the full models in memory. 500 complete trees of depth 10 have about a million nodes.
MAX_MODEL_NODES = 4_000_000

Models = dict[str, TreeEnsemble]

_NODE_SCHEMA = (
    "side string, round_no int, tree_id bigint, position int, "
    "feature string, threshold double, yes_node int, no_node int, leaf double"
)
_LAYOUT_SCHEMA = "feature_order array<string>, zones array<string>, log_scale boolean"


def read_models(
    trees: DataFrame, sides: Sequence[Side] = SIDES, log_scale: bool = False
) -> Models:
    """Deserialize a model table into models keyed by side name. A side without trees scores 0."""
    side_names = [side.name for side in sides]
    nodes_df = (
        trees.where(F.col("side").isin(side_names))
        .select(
            "side",
            "round_no",
            "tree_id",
            F.posexplode("nodes").alias("position", "node"),
        )
        .select("*", "node.*")
        .drop("node")
    )
    nodes = collect_bounded(nodes_df, MAX_MODEL_NODES, "nodes in the model").to_pandas()
    return {
        name: TreeEnsemble(nodes[nodes["side"] == name], log_scale)
        for name in side_names
    }


def model_table(spark: SparkSession, models: Models) -> DataFrame:
    """Serialize models to a table (the inverse of ``read_models``), reassigning tree IDs to be unique across sides."""
    nodes = pd.concat(
        {side: model.nodes for side, model in models.items()}, names=["side"]
    ).reset_index("side")
    nodes["tree_id"] = (
        nodes.groupby(["side", "round_no", "tree_id"]).ngroup().to_numpy()
    )
    nodes_df = spark.createDataFrame(
        pa.Table.from_pandas(nodes, preserve_index=False), _NODE_SCHEMA
    )
    sorted_nodes = F.sort_array(
        F.collect_list(F.struct("position", F.struct(*NODE_FIELDS).alias("node")))
    )
    return nodes_df.groupBy("tree_id", "side", "round_no").agg(
        sorted_nodes.node.alias("nodes")
    )


def save_layout(
    spark: SparkSession, layout: FeatureLayout, path: str, log_scale: bool = False
) -> None:
    record = {
        "feature_order": [layout.names],
        "zones": [layout.zones],
        "log_scale": [log_scale],
    }
    overwrite_table(
        spark.createDataFrame(pa.table(record), _LAYOUT_SCHEMA), f"{path}/layout"
    )


def load_layout(spark: SparkSession, path: str) -> FeatureLayout:
    return FeatureLayout(tuple(_read_layout(spark, path).zones))


def _read_layout(spark: SparkSession, path: str) -> Row:
    return spark.read.schema(_LAYOUT_SCHEMA).parquet(f"{path}/layout").first()


def save_model(
    spark: SparkSession,
    model: TreeEnsemble,
    layout: FeatureLayout,
    side: Side,
    path: str,
) -> None:
    """Write the model table to ``trees`` and the feature order, zones and log-scale flag to ``layout``."""
    overwrite_table(model_table(spark, {side.name: model}), f"{path}/trees")
    save_layout(spark, layout, path, model.log_scale)


def load_model(spark: SparkSession, side: Side, path: str) -> Models:
    """Load a model written by ``save_model``, ready for scoring."""
    return read_models(
        spark.read.parquet(f"{path}/trees"),
        [side],
        bool(_read_layout(spark, path).log_scale),
    )
