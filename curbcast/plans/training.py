"""Model training and forecasting jobs for trip demand."""

from __future__ import annotations

import itertools
import logging
import math
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbcast.functions.numbers import root_mean_squared_error
from curbcast.functions.times import month_start
from curbcast.models import linear, rollout, uncertainty
from curbcast.models.boosting import (
    FULL_BOOSTING,
    LIGHT_BOOSTING,
    BoostingSettings,
    require_rows,
    train_boosted_trees,
    train_per_side,
)
from curbcast.models.scoring import regression_metrics, score
from curbcast.models.store import load_model, save_model
from curbcast.operators.counts import (
    PAIR_KEYS,
    SERIES_KEYS,
    daily_pair_counts,
    daily_zone_counts,
    hourly_zone_counts,
)
from curbcast.operators.features import (
    INFERENCE_CONFIG,
    LEAK_FREE_CONFIG,
    STANDARD_CONFIG,
    FeatureConfig,
    daily_features,
)
from curbcast.operators.series import fill_missing_days
from curbcast.operators.zones import listed
from curbcast.plans.features import build_training_table
from curbcast.session import run_concurrently, repartition_across_cores
from curbcast.sources.forecast_csv import forecast_csv_path, write_forecast_csv
from curbcast.sources.geojson import write_geojson
from curbcast.sources.stored import overwrite_table
from curbcast.sources.tables import TableReader
from curbcast.sources.workspace import materialize, new_scratch_path
from curbcast.study import (
    DROPOFF,
    PICKUP,
    SIDES,
    STUDY,
    TEST,
    TRAIN,
    VALIDATION,
    DateRange,
    Side,
    Study,
)

log = logging.getLogger(__name__)

TUNING_FOLDS = (date(2024, 7, 1), date(2024, 8, 1))


def _materialize_features(
    tables: TableReader,
    study: Study,
    config: FeatureConfig,
    sides: Sequence[Side] = SIDES,
) -> DataFrame:
    return materialize(
        daily_features(
            daily_zone_counts(tables.trips(), study.period, sides), study, config
        )
    )


def forecast_map_path(output: str, side: Side, horizon: DateRange) -> str:
    return forecast_csv_path(output, side, horizon).removesuffix(".csv") + ".geojson"


def train_and_forecast(
    features: DataFrame,
    zones: DataFrame,
    allowlist: DataFrame,
    side: Side,
    output: str,
    settings: BoostingSettings = FULL_BOOSTING,
    study: Study = STUDY,
) -> DataFrame:
    """Train one side's model on stored or materialized features, evaluate it, and forecast the horizon recursively.

    Writes the ``model``, the forecast CSV, and the forecast map (as GeoJSON and as the ``map_layer`` table) to
    ``output``. Returns ``history_mean`` and ``pred_trip_count`` per allowlisted zone. Every row also includes the
    test metrics computed over all zones.
    """
    side_features = features.where(F.col("side") == side.name)
    model = train_boosted_trees(side_features, settings)
    save_model(
        features.sparkSession, model.ensemble, model.layout, side, f"{output}/model"
    )
    models = {side.name: model.ensemble}

    metrics_df = regression_metrics(
        score(side_features.where(F.col("split") == TEST), models)
    )
    metrics = metrics_df.first()
    log.info(
        "The %s model keeps %d of %d trees: %s",
        side.name,
        model.best_round,
        len(model.curve),
        metrics.asDict(),
    )
    if metrics.test_rows == 0:
        log.warning(
            "There are no %s test rows, so the model is not evaluated", side.name
        )

    means = materialize(
        rollout.horizon_means(
            rollout.forecast_horizon(
                listed(side_features, allowlist), models, study.horizon
            )
        )
    )
    write_forecast_csv(means, side, forecast_csv_path(output, side, study.horizon))
    map_layer = overwrite_table(
        rollout.forecast_layer(means, zones), f"{output}/map_layer"
    )
    write_geojson(
        map_layer, forecast_map_path(output, side, study.horizon), ["feature_pos"]
    )
    return means.drop("side").withColumns(
        {f.name: F.lit(metrics[f.name]).cast(f.dataType) for f in metrics_df.schema}
    )


def _forecast(
    tables: TableReader,
    side: Side,
    output: str | None,
    settings: BoostingSettings,
    study: Study,
) -> DataFrame:
    features = materialize(build_training_table(tables.trips(), study, [side]))
    output = output or new_scratch_path(tables.spark, f"{side.name}-forecast")
    return train_and_forecast(
        features, tables.zones(), tables.allowlist(), side, output, settings, study
    )


def pickup_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: BoostingSettings = FULL_BOOSTING,
    study: Study = STUDY,
) -> DataFrame:
    """Train and evaluate a boosted model, then forecast each zone's mean daily pickups over the horizon."""
    return _forecast(TableReader(spark, data_dir), PICKUP, output, settings, study)


def dropoff_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: BoostingSettings = FULL_BOOSTING,
    study: Study = STUDY,
) -> DataFrame:
    """Train and evaluate a boosted model, then forecast each zone's mean daily dropoffs over the horizon."""
    return _forecast(TableReader(spark, data_dir), DROPOFF, output, settings, study)


def boosted_model_training(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    side: Side = PICKUP,
    settings: BoostingSettings = FULL_BOOSTING,
    study: Study = STUDY,
) -> DataFrame:
    """Train a model with early stopping, save it, verify it by reloading, and return its learning curve."""
    features = _materialize_features(
        TableReader(spark, data_dir), study, STANDARD_CONFIG, [side]
    )
    require_rows(features, [TRAIN, VALIDATION], [side])
    model = train_boosted_trees(features, settings)

    output = output or new_scratch_path(spark, "model")
    save_model(spark, model.ensemble, model.layout, side, output)
    scored = score(
        features.where(F.col("split") == VALIDATION), load_model(spark, side, output)
    )
    if settings.log_scale:
        scored = scored.withColumns(
            {name: F.log1p(name) for name in ("trip_count", "prediction")}
        )
    reloaded_rmse = scored.agg(root_mean_squared_error()).first()[0]
    if not math.isclose(
        reloaded_rmse, model.validation_rmse, rel_tol=1e-9, abs_tol=1e-9
    ):
        raise RuntimeError(
            f"The saved model has validation error {reloaded_rmse}, not {model.validation_rmse}"
        )

    curve = model.curve.assign(
        is_best=model.curve["round_no"] == model.best_round,
        train_rows=model.train_rows,
        validation_rows=model.validation_rows,
    )
    return spark.createDataFrame(pa.Table.from_pandas(curve, preserve_index=False))


def boosted_model_tuning(
    spark: SparkSession,
    data_dir: str,
    depths: Sequence[int] = (4, 10),
    learning_rates: Sequence[float] = (0.05, 0.2),
    folds: Sequence[date] = TUNING_FOLDS,
    trees: int = 40,
    study: Study = STUDY,
) -> DataFrame:
    """Grid search the pickup model's depth and learning rate, returning validation errors with the best pair flagged.

    Each fold validates on one month and trains on all earlier rows. Each trial trains up to ``trees`` trees
    and is scored at its best iteration. Trials run concurrently.
    """
    features = _materialize_features(
        TableReader(spark, data_dir), study, LEAK_FREE_CONFIG, [PICKUP]
    )

    def run_trial(trial: tuple[int, float, date]) -> dict:
        depth, rate, month = trial
        settings = replace(
            FULL_BOOSTING,
            max_trees=trees,
            patience=trees,
            max_depth=depth,
            learning_rate=rate,
        )
        split = F.when(F.col("trip_date") < month, TRAIN).when(
            month_start("trip_date") == month, VALIDATION
        )
        fold_df = features.withColumn("split", split)
        model = train_boosted_trees(fold_df, settings)
        baseline_df = fold_df.where(F.col("split") == VALIDATION).withColumn(
            "prediction", F.lit(model.training_mean)
        )
        return {
            "max_depth": depth,
            "learning_rate": rate,
            "fold_month": month,
            "train_rows": model.train_rows,
            "validation_rows": model.validation_rows,
            "baseline_rmse": baseline_df.agg(root_mean_squared_error()).first()[0],
            "validation_rmse": model.validation_rmse,
        }

    trials = pd.DataFrame(
        run_concurrently(
            spark, run_trial, itertools.product(depths, learning_rates, folds)
        )
    )
    param_cols = ["max_depth", "learning_rate"]
    mean_errors = trials.groupby(param_cols)["validation_rmse"].mean().dropna()
    if mean_errors.empty:
        raise ValueError("There are no validation rows in any fold")
    trials["chosen"] = trials[param_cols].eq(mean_errors.idxmin()).all(axis=1)
    return spark.createDataFrame(
        pa.Table.from_pandas(
            trials.astype({"max_depth": "int32"}), preserve_index=False
        )
    )


def leak_free_model_scores(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingSettings = LIGHT_BOOSTING,
    study: Study = STUDY,
) -> DataFrame:
    """Return next-day predictions for the test split, using features without target leakage."""
    features = _materialize_features(
        TableReader(spark, data_dir), study, LEAK_FREE_CONFIG
    )
    scored = score(
        features.where(F.col("split") == TEST), train_per_side(features, settings)
    )
    return scored.select(*SERIES_KEYS, "trip_date", "trip_count", "prediction")


def full_history_refit_forecast(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingSettings = replace(LIGHT_BOOSTING, max_trees=40),
    study: Study = STUDY,
) -> DataFrame:
    """Refit on the full period, forecast from the following day, and return mean daily demand per zone and month."""
    tables = TableReader(spark, data_dir)
    daily_counts = materialize(daily_zone_counts(tables.trips(), study.period))
    features = materialize(
        daily_features(daily_counts, study, INFERENCE_CONFIG)
    ).withColumn("split", F.lit(TRAIN))
    forecast_range = DateRange(
        study.period.last_day + timedelta(days=1), study.horizon.last_day
    )
    models = train_per_side(features, settings, for_means=True)
    forecasts = rollout.forecast_horizon(
        listed(daily_counts, tables.allowlist()), models, forecast_range
    )
    return (
        rollout.explode_daily_predictions(forecasts)
        .where(F.col("forecast_date") >= study.horizon.first_day)
        .groupBy(*SERIES_KEYS, "month", "history_mean")
        .agg(F.avg("prediction").alias("pred_trip_count"))
    )


def year_ahead_forecast_bands(
    spark: SparkSession,
    data_dir: str,
    coverage: float = 0.8,
    top_n: int = 10,
    draws: int = 400,
    settings: BoostingSettings = LIGHT_BOOSTING,
    study: Study = STUDY,
) -> DataFrame:
    """Return each zone's monthly and overall recursive forecast, with prediction intervals and hotspot probability.

    Early stopping is not used, so the dates that calibrate the intervals do not influence model selection.
    """
    tables = TableReader(spark, data_dir)
    features = _materialize_features(tables, study, LEAK_FREE_CONFIG)
    daily_counts = materialize(
        listed(features, tables.allowlist()).select(
            *SERIES_KEYS, "trip_date", "trip_count"
        )
    )
    models = train_per_side(
        features.where(F.col("split") == TRAIN), settings, for_means=True
    )
    return uncertainty.horizon_bands(
        daily_counts, models, study, coverage, top_n, draws
    )


def next_day_prediction_intervals(
    spark: SparkSession, data_dir: str, coverage: float = 0.8, study: Study = STUDY
) -> DataFrame:
    """Predict each zone's next-day pickups over the test split, with prediction intervals at the target ``coverage``."""
    daily_counts = materialize(
        daily_zone_counts(TableReader(spark, data_dir).trips(), study.period, [PICKUP])
    )
    intervals = uncertainty.next_day_intervals(
        materialize(linear.predict_next_day(daily_counts, SERIES_KEYS, study)), coverage
    )
    return intervals.select(
        "zone_id", "trip_date", "trip_count", "lower_bound", "prediction", "upper_bound"
    )


def hourly_demand_model(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Predict pickups one hour ahead for each allowlisted zone and each hour of the test split."""
    tables = TableReader(spark, data_dir)
    hourly_counts = listed(
        hourly_zone_counts(tables.trips(), study.period.holds, [PICKUP]),
        tables.allowlist(),
    )
    scored = linear.predict_next_hour(materialize(hourly_counts), study)
    return scored.where(F.col("split") == TEST).select(
        "zone_id", "hour_start", "trip_count", "prediction"
    )


def flow_demand_model(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Predict trips one day ahead for each zone pair seen in training and each day of the test split."""
    daily_counts = materialize(
        daily_pair_counts(TableReader(spark, data_dir).trips(), study.period)
    )
    with_first_date = repartition_across_cores(daily_counts, *PAIR_KEYS).withColumn(
        "first_date", F.min("trip_date").over(Window.partitionBy(*PAIR_KEYS))
    )
    filled_counts = fill_missing_days(
        with_first_date.where(F.col("first_date") < study.validation_start),
        study.period,
        PAIR_KEYS,
    )
    scored = linear.predict_next_day(filled_counts, PAIR_KEYS, study)
    return scored.where(F.col("split") == TEST).select(
        *PAIR_KEYS, "trip_date", "trip_count", "prediction"
    )
