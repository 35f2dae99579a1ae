"""Batch scoring and evaluation of tree models on observed feature rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbcast.functions.numbers import (
    mean_absolute_error,
    r_squared,
    root_mean_squared_error,
)
from curbcast.models.store import Models
from curbcast.operators.counts import SERIES_KEYS
from curbcast.operators.features import (
    FEATURES,
    LEAK_FREE_CONFIG,
    daily_features,
    training_mean,
)
from curbcast.session import repartition_across_cores
from curbcast.study import TEST, Study

_ZONE = "zone"


def score(features: DataFrame, models: Models) -> DataFrame:
    """Add an unrounded, unclipped ``prediction`` to each row using the model for its ``side``."""

    @F.pandas_udf("double")
    def predict(batch: pd.DataFrame) -> pd.Series:
        scores = np.empty(len(batch))
        for side, indices in batch.groupby("side").indices.items():
            scores[indices] = models[side].predict(batch.iloc[indices])
        return pd.Series(scores)

    return features.withColumn("prediction", predict(F.struct(*SERIES_KEYS, *FEATURES)))


def require_same_scores(scored: DataFrame, reloaded_models: Models) -> None:
    """Raise ``RuntimeError`` unless the reloaded models reproduce the existing ``prediction`` values."""
    rescored = score(
        scored.withColumnRenamed("prediction", "expected"), reloaded_models
    )
    if not rescored.where(
        F.abs(F.col("prediction") - F.col("expected")) > 1e-9 * (1 + F.abs("expected"))
    ).isEmpty():
        raise RuntimeError("A saved model does not reproduce its predictions")


def count_node_visits(features: DataFrame, models: Models) -> DataFrame:
    """Count the ``rows`` reaching each node by ``side``, ``round_no`` and ``node_no``, pre-aggregating per task."""

    def count_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        visits: dict[str, np.ndarray] = {}
        for batch in batches:
            for side, rows in batch.groupby("side"):
                visits[side] = visits.get(side, 0) + models[side].count_visits(rows)
        for side, rows in visits.items():
            node_keys = (
                models[side]
                .nodes[["round_no", "position"]]
                .rename(columns={"position": "node_no"})
            )
            yield node_keys.assign(side=side, rows=rows)

    inputs = features.select(*SERIES_KEYS, *FEATURES)
    partial_counts = inputs.mapInPandas(
        count_partition, "side string, round_no int, node_no int, rows bigint"
    )
    return partial_counts.groupBy("side", "round_no", "node_no").agg(
        F.sum("rows").alias("rows")
    )


def regression_metrics(scored: DataFrame, *keys: str) -> DataFrame:
    """Compute ``test_rows``, ``mae``, ``rmse`` and ``r2`` of ``prediction`` against ``trip_count``, per group."""
    return scored.groupBy(*keys).agg(
        F.count("*").alias("test_rows"),
        mean_absolute_error().alias("mae"),
        root_mean_squared_error().alias("rmse"),
        r_squared().alias("r2"),
    )


def baseline_predictions(daily_counts: DataFrame, study: Study) -> DataFrame:
    """Return each test row's ``prediction`` from four naive baselines (``method``) that use only earlier counts."""
    features = daily_features(daily_counts, study, LEAK_FREE_CONFIG).withColumn(
        "zone_mean", training_mean(study)
    )
    methods = {
        "trip_count_lag1": "lag1",
        "trip_count_lag7": "lag7",
        "rolling_avg": "prior_week",
    }
    return (
        features.where(F.col("split") == TEST)
        .withColumnsRenamed(methods)
        .unpivot(
            [*SERIES_KEYS, "trip_date", "trip_count"],
            ["zone_mean", *methods.values()],
            "method",
            "prediction",
        )
    )


def validation_curve(features: DataFrame, models: Models) -> DataFrame:
    """Compute ``validation_rmse`` on ``features`` per ``side`` and ``round_no``, using the trees up to that round.

    Each row traverses each tree once, and each batch emits only one partial sum per boosting round.
    """

    def sum_squared_errors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for side, rows in batch.groupby("side"):
                errors = models[side].predict_by_round(rows) - rows[
                    ["trip_count"]
                ].to_numpy(float)
                sums = {
                    "round_no": models[side].rounds,
                    "squared": np.square(errors).sum(axis=0),
                }
                yield pd.DataFrame(sums).assign(side=side, rows=len(rows))

    inputs = features.select(*SERIES_KEYS, *FEATURES, "trip_count")
    partial_sums = inputs.mapInPandas(
        sum_squared_errors, "side string, round_no int, squared double, rows bigint"
    )
    # Repartition by side so every round is summed in the same order and equal errors stay exactly equal.
    by_round = partial_sums.repartition("side").groupBy("side", "round_no")
    return by_round.agg(
        F.sqrt(F.sum("squared") / F.sum("rows")).alias("validation_rmse")
    )


def apply_early_stopping(curve: DataFrame, patience: int) -> DataFrame:
    """Truncate each side's curve after ``patience`` steps without a strictly lower error, and flag ``is_best``."""
    side_window = Window.partitionBy("side")
    running_window = side_window.orderBy("round_no")
    best_step = F.min(F.struct("validation_rmse", "step")).over(running_window)["step"]
    last_step = F.min(
        F.when(F.col("step") - F.col("best_step") >= patience, F.col("step"))
    ).over(side_window)
    return (
        curve.withColumn("step", F.row_number().over(running_window))
        .withColumn("best_step", best_step)
        .withColumn("last_step", F.coalesce(last_step, "step"))
        .where(F.col("step") <= F.col("last_step"))
        .select(
            *curve.columns,
            (F.col("step") == F.max("best_step").over(side_window)).alias("is_best"),
        )
    )


def ablation_importance(features: DataFrame, models: Models) -> DataFrame:
    """Compute the RMSE with and without ablating each ``feature``, per ``side``.

    A numeric feature is replaced by its mean over the side's rows, and "zone" by a zone ID unseen by the
    model. ``features`` is read twice, so materialize it first.
    """
    means = features.groupBy("side").agg(
        *[F.avg(name).alias(f"mean_{name}") for name in FEATURES]
    )
    ablated_feature = F.col("feature")
    variants = (
        repartition_across_cores(features.join(means, "side"), *SERIES_KEYS)
        .withColumn("feature", F.explode(F.lit([None, *FEATURES, _ZONE])))
        .withColumns(
            {
                n: F.when(ablated_feature == n, F.col(f"mean_{n}")).otherwise(F.col(n))
                for n in FEATURES
            }
        )
        .withColumn(
            "zone_id",
            F.concat(F.when(ablated_feature == _ZONE, "not ").otherwise(""), "zone_id"),
        )
    )
    errors = (
        score(variants, models)
        .groupBy("side", "feature")
        .agg(root_mean_squared_error().alias("rmse"))
    )
    base_rmse = F.max(F.when(F.isnull(ablated_feature), F.col("rmse"))).over(
        Window.partitionBy("side")
    )
    comparison = errors.select(
        "side",
        "feature",
        base_rmse.alias("base_rmse"),
        F.col("rmse").alias("blanked_rmse"),
    )
    return comparison.where(F.isnotnull(ablated_feature))
