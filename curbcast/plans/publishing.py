"""Jobs that train models and publish the results: forecast maps, model exports and model promotion."""

from __future__ import annotations

import hashlib
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.functions.geometry import geometry_type, parse_shape, shape_stats
from curbcast.functions.times import date_of
from curbcast.models.boosting import (
    FULL_BOOSTING,
    LIGHT_BOOSTING,
    BoostingSettings,
    require_rows,
    train_per_side,
)
from curbcast.models.registry import ModelRegistry
from curbcast.models.scoring import count_node_visits, require_same_scores, score
from curbcast.models.store import model_table, read_models
from curbcast.operators.counts import SERIES_KEYS, count_by_zone
from curbcast.operators.features import LEAK_FREE_CONFIG, daily_features
from curbcast.plans.features import build_training_table
from curbcast.plans.training import forecast_map_path, train_and_forecast
from curbcast.session import run_concurrently
from curbcast.sources.geojson import read_geojson
from curbcast.sources.inputs import fingerprint
from curbcast.sources.monthly import union_by_name
from curbcast.sources.stored import overwrite_table
from curbcast.sources.tables import TableReader
from curbcast.sources.workspace import materialize, new_scratch_path
from curbcast.study import (
    SIDES,
    SPLITS,
    STUDY,
    TEST,
    TRAIN,
    VALIDATION,
    DateRange,
    Side,
    Study,
)

# Retraining fits on all of 2024, selects the number of trees on January, and compares the models on February.
RETRAINING_STUDY = replace(
    STUDY,
    period=DateRange(STUDY.period.first_day, STUDY.follow_up.last_day),
    validation_start=date(2025, 1, 1),
    test_start=date(2025, 2, 1),
)

_MAP_ID_SCHEMA = "side string, feature_pos bigint, zone_id string, zone_name string"
_MAP_VALUE_SCHEMA = "history_mean double, pred_trip_count double, intensity double"


def forecast_maps_publish(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: BoostingSettings = FULL_BOOSTING,
    study: Study = STUDY,
) -> DataFrame:
    """Write both forecast maps as GeoJSON under ``output/SIDE`` and return the features read back from the files."""
    tables = TableReader(spark, data_dir)
    output = output or new_scratch_path(spark, "forecast-maps")
    features_df = materialize(build_training_table(tables.trips(), study))

    def publish_map(side: Side) -> DataFrame:
        side_dir = f"{output}/{side.name}"
        train_and_forecast(
            features_df,
            tables.zones(),
            tables.allowlist(),
            side,
            side_dir,
            settings,
            study,
        )
        return read_geojson(
            spark,
            forecast_map_path(side_dir, side, study.horizon),
            f"{_MAP_ID_SCHEMA}, {_MAP_VALUE_SCHEMA}",
        )

    published_df = union_by_name(
        run_concurrently(spark, publish_map, SIDES)
    ).withColumn("shape", parse_shape(F.col("geometry")))
    return published_df.select(
        "side",
        "feature_pos",
        "zone_id",
        "zone_name",
        geometry_type(F.col("geometry")).alias("shape_type"),
        shape_stats(F.col("shape"))["vertex_count"].alias("vertex_count"),
        "history_mean",
        "pred_trip_count",
        "intensity",
    )


def fitted_model_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: BoostingSettings = FULL_BOOSTING,
    study: Study = STUDY,
) -> DataFrame:
    """Train and export both models, and return each exported tree node with the number of training rows that reach it.

    The trees are written to ``output/model_trees.parquet``. Pass that path as ``model`` to any job that uses a stored model.
    """
    if settings.log_scale:
        raise ValueError(
            "The leaves of a stored model must add up to a count, not to its logarithm"
        )
    features_df = materialize(
        build_training_table(TableReader(spark, data_dir).trips(), study)
    )
    require_rows(features_df, [TRAIN, VALIDATION])
    fitted_models = train_per_side(features_df, settings)

    trees_df = overwrite_table(
        model_table(spark, fitted_models),
        TableReader(spark, output or new_scratch_path(spark, "models")).path(
            "model_trees"
        ),
    )
    stored_models = read_models(trees_df)
    require_same_scores(
        score(features_df.filter(F.col("split") == TEST), fitted_models), stored_models
    )

    visits_df = count_node_visits(
        features_df.filter(F.col("split") == TRAIN), stored_models
    ).withColumnRenamed("rows", "train_rows")
    nodes_df = trees_df.select(
        "side", "round_no", F.posexplode("nodes").alias("node_no", "node")
    )
    join_keys = ["side", "round_no", "node_no"]
    return nodes_df.join(visits_df, join_keys).select(
        *join_keys, "node.*", "train_rows"
    )


def model_retrain_promotion(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: BoostingSettings = LIGHT_BOOSTING,
    study: Study = RETRAINING_STUDY,
    model: str | None = None,
) -> DataFrame:
    """Return stored and retrained model predictions for the latest month, and promote each side's lower-MSE model.

    ``output`` is a ``ModelRegistry`` path. Version IDs are hashes of the inputs, so a rerun skips training and adds nothing.
    """
    tables = TableReader(spark, data_dir, model)
    trips_df = union_by_name([tables.trips(), tables.trips("later_trips")])
    daily_counts_df = count_by_zone(
        trips_df, {"trip_date": date_of("ts")}, study.period.holds_date_of
    )
    features_df = materialize(daily_features(daily_counts_df, study, LEAK_FREE_CONFIG))
    require_rows(features_df, SPLITS)

    registry = ModelRegistry(spark, output or new_scratch_path(spark, "registry"))
    stored_version = _make_version_id(
        "stored", fingerprint(spark, tables.path("model_trees"))
    )
    trip_fingerprints = [
        fingerprint(spark, tables.path(name)) for name in ("trips", "later_trips")
    ]
    versions = {
        "stored": stored_version,
        "new": _make_version_id(
            "retrained", stored_version, trip_fingerprints, settings, study
        ),
    }
    if versions["new"] in registry.errors():
        retrained_models = registry.load({side.name: versions["new"] for side in SIDES})
    else:
        retrained_models = train_per_side(features_df, settings)

    evaluation_df = features_df.filter(F.col("split") == TEST)
    mse_by_role = {}
    for role, models in (
        ("stored", read_models(tables.raw("model_trees"))),
        ("new", retrained_models),
    ):
        registry.save(versions[role], models)
        scored_df = materialize(score(evaluation_df, models))
        mse_by_role[role] = dict(
            scored_df.groupBy("side")
            .agg(F.avg((scored_df.prediction - scored_df.trip_count) ** 2))
            .collect()
        )
        evaluation_df = scored_df.withColumnRenamed("prediction", f"{role}_prediction")

    promoted_sides = [
        side
        for side, mse in mse_by_role["new"].items()
        if mse < mse_by_role["stored"][side]
    ]
    serving_versions = {
        side.name: versions["new" if side.name in promoted_sides else "stored"]
        for side in SIDES
    }
    evaluation_df = evaluation_df.withColumn(
        "promoted", F.col("side").isin(promoted_sides)
    )
    serving_prediction = F.when(F.col("promoted"), F.col("new_prediction")).otherwise(
        F.col("stored_prediction")
    )
    require_same_scores(
        evaluation_df.withColumn("prediction", serving_prediction),
        registry.load(serving_versions),
    )
    registry.record(
        {versions[role]: mse_by_role[role] for role in versions}, serving_versions
    )
    return evaluation_df.select(
        *SERIES_KEYS,
        "trip_date",
        "trip_count",
        "stored_prediction",
        "new_prediction",
        "promoted",
    )


def _make_version_id(prefix: str, *inputs: object) -> str:
    return f"{prefix}-{hashlib.sha256(repr(inputs).encode()).hexdigest()[:12]}"
