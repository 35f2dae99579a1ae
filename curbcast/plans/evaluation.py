"""Jobs that evaluate the stored tree model (``model_trees``) on observed features."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.models.scoring import (
    ablation_importance,
    regression_metrics,
    score,
    apply_early_stopping,
    validation_curve,
)
from curbcast.models.store import Models, read_models
from curbcast.operators.counts import SERIES_KEYS, daily_zone_counts
from curbcast.operators.demand import ALL
from curbcast.operators.features import (
    LEAK_FREE_CONFIG,
    STANDARD_CONFIG,
    daily_features,
)
from curbcast.session import repartition_across_cores
from curbcast.sources.tables import TableReader
from curbcast.sources.workspace import materialize
from curbcast.study import SIDES, STUDY, TEST, VALIDATION, Study

log = logging.getLogger(__name__)


def _load_features_and_models(
    tables: TableReader, split: str, study: Study
) -> tuple[DataFrame, Models]:
    features = daily_features(
        repartition_across_cores(
            daily_zone_counts(tables.trips(), study.period), *SERIES_KEYS
        ),
        study,
    )
    return features.filter(F.col("split") == split), read_models(
        tables.raw("model_trees")
    )


def stored_model_test_scores(
    spark: SparkSession, data_dir: str, study: Study = STUDY, model: str | None = None
) -> DataFrame:
    """Return the stored model's prediction and the observed count for each zone and day in the test split."""
    features, models = _load_features_and_models(
        TableReader(spark, data_dir, model), TEST, study
    )
    return score(features, models).select(
        *SERIES_KEYS, "trip_date", "trip_count", "prediction"
    )


def stored_model_metrics(
    spark: SparkSession, data_dir: str, study: Study = STUDY, model: str | None = None
) -> DataFrame:
    """Compute the stored model's test MAE, RMSE and R squared per zone, and pooled per side as zone "all"."""
    scored = stored_model_test_scores(spark, data_dir, study, model)
    with_pooled = scored.withColumn(
        "zone_id", F.explode(F.array("zone_id", F.lit(ALL)))
    )
    metrics = materialize(regression_metrics(with_pooled, *SERIES_KEYS))
    evaluated_sides = metrics.agg(F.collect_set("side")).first()[0]
    for side in SIDES:
        if side.name not in evaluated_sides:
            log.warning(
                "There are no %s test rows, so that side is not evaluated", side.name
            )
    return metrics


def stored_model_leakage(
    spark: SparkSession, data_dir: str, study: Study = STUDY, model: str | None = None
) -> DataFrame:
    """Compare the stored model's test metrics on features with and without target leakage.

    The target day's count is unavailable at forecast time, so the leak-free metrics reflect production performance.
    """
    tables = TableReader(spark, data_dir, model)
    daily_counts = repartition_across_cores(
        materialize(daily_zone_counts(tables.trips(), study.period)), *SERIES_KEYS
    )
    leaky_df, leak_free_df = (
        daily_features(daily_counts, study, config).withColumn(
            "sees_the_day", F.lit(config.rolling_includes_day)
        )
        for config in (STANDARD_CONFIG, LEAK_FREE_CONFIG)
    )
    scored = score(
        leaky_df.union(leak_free_df).filter(F.col("split") == TEST),
        read_models(tables.raw("model_trees")),
    )
    return regression_metrics(scored, "side", "sees_the_day")


def early_stopping_curve(
    spark: SparkSession,
    data_dir: str,
    patience: int = 50,
    study: Study = STUDY,
    model: str | None = None,
) -> DataFrame:
    """Return the stored model's validation error per boosting round, up to the early stopping point."""
    return apply_early_stopping(
        validation_curve(
            *_load_features_and_models(
                TableReader(spark, data_dir, model), VALIDATION, study
            )
        ),
        patience,
    )


def stored_model_feature_importance(
    spark: SparkSession, data_dir: str, study: Study = STUDY, model: str | None = None
) -> DataFrame:
    """Measure feature importance from the stored model's test error with each feature ablated in turn."""
    features, models = _load_features_and_models(
        TableReader(spark, data_dir, model), TEST, study
    )
    return ablation_importance(materialize(features), models)
