"""Stochastic gradient boosting of daily counts (Friedman, 2002), using MLlib to fit the trees.

The base score is the mean of all training counts. In each round, MLlib fits one tree to the current residuals,
and that tree is added, scaled by the learning rate. A custom loop is needed because MLlib's ``GBTRegressor``
applies no shrinkage to its first tree and has no patience setting for early stopping.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbcast.models.layout import FeatureLayout
from curbcast.models.store import Models
from curbcast.models.trees import NODE_COLUMNS, TreeEnsemble
from curbcast.session import run_concurrently
from curbcast.sources.workspace import materialize, materialize_and_measure
from curbcast.study import SIDES, TRAIN, VALIDATION, Side

_ROWS_PER_TASK = 6_000
_NODE_LINE = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


@dataclass(frozen=True)
class BoostingSettings:
    """Squared-error boosting settings. Training stops after ``patience`` rounds without a lower validation error.

    With ``log_scale``, the target is log(1 + count) and errors are measured on that scale. This keeps a single
    outlier day from dominating the loss without clipping any counts.
    """

    max_trees: int = 500
    max_depth: int = 10
    learning_rate: float = 0.05
    row_sample: float = 0.8
    column_sample: float = 0.8
    patience: int = 50
    min_leaf_rows: int = 5
    max_bins: int = 256
    log_scale: bool = False
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.max_trees, self.patience) < 1:
            raise ValueError("max_trees and patience must be at least 1")
        if not 0 < self.learning_rate <= 1:
            raise ValueError(
                "learning_rate must lie in (0, 1], or a tree would overshoot"
            )


FULL_BOOSTING = BoostingSettings()
# Leak-free features carry too little signal to benefit from deep trees, so their models are smaller.
LIGHT_BOOSTING = BoostingSettings(
    max_trees=25,
    max_depth=6,
    learning_rate=0.3,
    patience=4,
    min_leaf_rows=20,
    log_scale=True,
)


@dataclass(frozen=True)
class BoostedModel:
    """Ensemble truncated at the best boosting round, with its training metrics.

    Tree 0 is a single leaf holding the base score, so a score is just a sum of leaf values. ``curve`` has
    ``round_no``, ``train_rmse`` and ``validation_rmse`` for every subsequent tree, including discarded ones.
    """

    ensemble: TreeEnsemble
    layout: FeatureLayout
    curve: pd.DataFrame
    best_round: int
    train_rows: int
    validation_rows: int
    training_mean: float

    @property
    def validation_rmse(self) -> float:
        return float(self.curve["validation_rmse"].iloc[self.best_round - 1])

    @property
    def ensemble_of_means(self) -> TreeEnsemble:
        """Ensemble that predicts mean counts. Log-scale models are bias-corrected by adding half the error variance."""
        if not self.ensemble.log_scale:
            return self.ensemble
        nodes = self.ensemble.nodes.copy()
        nodes.loc[0, "leaf"] += (
            self.curve["train_rmse"].iloc[self.best_round - 1] ** 2 / 2
        )
        return TreeEnsemble(nodes, log_scale=True)


def train_boosted_trees(
    features: DataFrame, settings: BoostingSettings = FULL_BOOSTING
) -> BoostedModel:
    """Train a model on one side's training split, with early stopping on the validation split.

    Zones are one-hot encoded. Without validation rows, all ``max_trees`` are kept. ``features`` is read several
    times, so it should be stored or materialized. The rows never leave the executors or the JVM.
    """
    is_train = F.col("split") == TRAIN
    label = F.log1p("trip_count") if settings.log_scale else F.col("trip_count")
    df = features.where(F.col("split").isin(TRAIN, VALIDATION))
    # Decimal sums are order-independent, so the model does not depend on the input partitioning.
    train_rows, validation_rows, train_mean, label_sum = df.agg(
        F.count_if(is_train),
        F.count_if(~is_train),
        F.avg(F.when(is_train, F.col("trip_count"))),
        F.sum(F.when(is_train, label).cast("decimal(28,12)")),
    ).first()
    if train_rows == 0:
        raise ValueError(
            "There are no training rows: no trips lie in the training period"
        )
    base_score = float(label_sum) / train_rows

    layout = FeatureLayout.one_hot(df)
    # A deterministic row order makes MLlib's seeded sampling, and therefore the model, reproducible.
    df = materialize(
        layout.encode(df)
        .repartition(math.ceil(train_rows / _ROWS_PER_TASK), "zone_id", "trip_date")
        .sortWithinPartitions("zone_id", "trip_date")
        .select(
            "split",
            F.col("features").alias("features", metadata={}),
            (label - base_score).alias("residual"),
        )
    )
    trees, errors, best_round = (
        [[{"position": 0, "feature": None, "leaf": base_score}]],
        [],
        0,
    )
    while (
        len(errors) < settings.max_trees
        and len(errors) - best_round < settings.patience
    ):
        fitted = _fit_tree(df.where(is_train), settings, round_no=len(trees))
        trees.append(extract_tree_nodes(fitted, layout.names, settings.learning_rate))
        df, rmse = _update_residuals(df, fitted, settings.learning_rate)
        errors.append(rmse)
        if (
            best_round == 0
            or validation_rows == 0
            or rmse[VALIDATION] < errors[best_round - 1][VALIDATION]
        ):
            best_round = len(errors)

    nodes = [
        {"round_no": i, "tree_id": i, **node}
        for i, tree in enumerate(trees[: best_round + 1])
        for node in tree
    ]
    ensemble = TreeEnsemble(
        pd.DataFrame(nodes, columns=NODE_COLUMNS), settings.log_scale
    )
    curve = pd.DataFrame(errors, columns=[TRAIN, VALIDATION], dtype=float).add_suffix(
        "_rmse"
    )
    curve.insert(0, "round_no", (curve.index + 1).astype("int32"))
    return BoostedModel(
        ensemble, layout, curve, best_round, train_rows, validation_rows, train_mean
    )


def train_per_side(
    features: DataFrame, settings: BoostingSettings, for_means: bool = False
) -> Models:
    """Train one model per side concurrently. Set ``for_means`` if the predictions will be averaged."""

    def train(side: Side) -> TreeEnsemble:
        model = train_boosted_trees(
            features.where(F.col("side") == side.name), settings
        )
        return model.ensemble_of_means if for_means else model.ensemble

    return {
        side.name: model
        for side, model in zip(
            SIDES, run_concurrently(features.sparkSession, train, SIDES)
        )
    }


def require_rows(
    features: DataFrame, splits: Sequence[str], sides: Sequence[Side] = SIDES
) -> None:
    """Fail fast before training by raising ``ValueError`` unless every side has rows in all ``splits``."""
    present = set(map(tuple, features.select("side", "split").distinct().collect()))
    for split in splits:
        for side in sides:
            if (side.name, split) not in present:
                raise ValueError(
                    f"There are no {'training' if split == TRAIN else split} rows for {side.name}s"
                )


def _fit_tree(
    train_df: DataFrame, settings: BoostingSettings, round_no: int
) -> RandomForestRegressionModel:
    """Fit a single-tree random forest, since plain decision trees cannot subsample rows and columns."""
    return RandomForestRegressor(
        labelCol="residual",
        numTrees=1,
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        minInstancesPerNode=settings.min_leaf_rows,
        bootstrap=False,
        subsamplingRate=settings.row_sample,
        featureSubsetStrategy=str(float(settings.column_sample)),
        seed=hash((settings.seed, round_no)),
    ).fit(train_df)


def _update_residuals(
    df: DataFrame, tree: RandomForestRegressionModel, learning_rate: float
) -> tuple[DataFrame, dict[str, float]]:
    """Subtract the tree's scaled predictions from the residuals, checkpoint, and compute RMSE per split in one job."""
    residual = F.col("residual") - learning_rate * F.col("prediction")
    updated = tree.transform(df).select("split", "features", residual.alias("residual"))

    def compute_rmse(split: str) -> Column:
        return F.sqrt(
            F.avg(F.when(F.col("split") == split, F.col("residual") ** 2))
        ).alias(split)

    return materialize_and_measure(
        updated, compute_rmse(TRAIN), compute_rmse(VALIDATION)
    )


def extract_tree_nodes(
    tree: RandomForestRegressionModel, feature_names: Sequence[str], weight: float = 1.0
) -> list[dict]:
    """Extract the nodes of an MLlib tree over continuous features, scaling leaf values by ``weight``.

    The debug string lists nodes depth-first at full precision, and reading it triggers no Spark job. MLlib splits
    on ``value <= t``, which is converted to the equivalent ``value < nextafter(t, inf)``.
    """
    nodes: list[dict] = []
    _read_subtree(
        iter(_NODE_LINE.findall(tree.toDebugString)), feature_names, weight, nodes
    )
    if len(nodes) != tree.totalNumNodes:
        raise RuntimeError("Could not read the MLlib tree")
    return nodes


def _read_subtree(
    lines: Iterator[tuple[str, str, str]],
    feature_names: Sequence[str],
    weight: float,
    nodes: list[dict],
) -> int:
    feature_index, threshold, leaf_value = next(lines)
    node = {"position": len(nodes), "feature": None}
    nodes.append(node)
    if leaf_value:
        node["leaf"] = weight * float(leaf_value)
    else:
        node["feature"] = feature_names[int(feature_index)]
        node["threshold"] = math.nextafter(float(threshold), math.inf)
        node["yes_node"] = _read_subtree(lines, feature_names, weight, nodes)
        node["no_node"] = _read_subtree(lines, feature_names, weight, nodes)
    return node["position"]
