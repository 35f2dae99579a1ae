"""Tests for publishing forecast maps, exporting fitted models as tree tables, and model promotion."""

from __future__ import annotations

import json

import numpy as np
import pytest

from curbcast.models.boosting import BoostingSettings
from curbcast.models.registry import ModelRegistry
from curbcast.plans import evaluation, publishing
from curbcast.plans.features import demand_features
from tests import town
from tests.support import crash_before_journal, get_file_mtimes, rows
from tests.town import leaf, make_model_rows, generate_typical_trips

TINY_MODEL_SETTINGS = BoostingSettings(max_trees=3, max_depth=3, learning_rate=0.3)


def test_forecast_maps_are_published_as_geojson_with_all_features_per_zone(
    spark, town_dir, tmp_path
):
    published = publishing.forecast_maps_publish(
        spark, town_dir, str(tmp_path), TINY_MODEL_SETTINGS
    )
    zone_features = {
        position: (name, geometry and json.loads(geometry))
        for position, _, name, _, geometry in town.ZONES
    }
    for side, positions in (
        ("pickup", [0, 2, 3, 5, 6, 9, 10, 11]),
        ("dropoff", [0, 2, 3, 5, 7, 9, 11]),
    ):
        features = json.loads(
            (tmp_path / side / f"{side}_forecast_2025.geojson").read_text()
        )["features"]
        named_geometries = [
            (feature["properties"]["zone_name"], feature["geometry"])
            for feature in features
        ]
        assert named_geometries == [zone_features[position] for position in positions]
        columns = "feature_pos", "pred_trip_count", "intensity"
        file_rows = [
            tuple(feature["properties"][name] for name in columns)
            for feature in features
        ]
        assert file_rows == rows(published.where(f"side = '{side}'"), *columns)
        assert all(
            intensity == pytest.approx(prediction / 5000)
            for _, prediction, intensity in file_rows
        )
    shapes = rows(
        published.where("side = 'pickup' AND feature_pos IN (5, 10)"),
        "shape_type",
        "vertex_count",
    )
    assert shapes == [(None, None), ("MultiPolygon", 10)]


def test_exported_leaf_values_are_residuals_scaled_by_learning_rate(
    spark, town_dir, tmp_path
):
    nodes = publishing.fitted_model_export(
        spark, town_dir, str(tmp_path), TINY_MODEL_SETTINGS
    ).toPandas()
    nodes = nodes.set_index(["side", "round_no", "node_no"]).sort_index()
    features = demand_features(spark, town_dir).toPandas().assign(prediction=0.0)

    def traverse(tree, node_no, samples):
        node = tree.loc[node_no]
        train_samples = samples[samples["split"] == "train"]
        assert node["train_rows"] == len(train_samples) > 0
        if node["feature"] is None:
            features.loc[samples.index, "prediction"] += node["leaf"]
            return [
                (
                    node["leaf"],
                    train_samples["trip_count"] - train_samples["prediction"],
                )
            ]
        values = samples.get(
            node["feature"], "loc_" + samples["zone_id"] == node["feature"]
        )
        yes_mask = values < node["threshold"]
        return traverse(tree, node["yes_node"], samples[yes_mask]) + traverse(
            tree, node["no_node"], samples[~yes_mask]
        )

    for (side, round_no), tree in nodes.groupby(["side", "round_no"]):
        for value, residuals in traverse(
            tree.loc[side, round_no], 0, features[features["side"] == side]
        ):
            if round_no == 0:
                assert value == pytest.approx(residuals.mean())
            else:
                assert (
                    residuals.min() - 1e-9
                    <= value / TINY_MODEL_SETTINGS.learning_rate
                    <= residuals.max() + 1e-9
                )

    scores = evaluation.stored_model_test_scores(
        spark, town_dir, model=f"{tmp_path}/model_trees.parquet"
    ).toPandas()
    merged = scores.merge(features, on=["side", "zone_id", "trip_date"])
    np.testing.assert_allclose(merged["prediction_x"], merged["prediction_y"])


def test_export_fails_without_validation_rows(spark, folder_with, tmp_path):
    with pytest.raises(ValueError, match="no validation rows"):
        publishing.fitted_model_export(
            spark,
            folder_with(trips=generate_typical_trips("2024-03", 50)),
            str(tmp_path),
            TINY_MODEL_SETTINGS,
        )
    assert get_file_mtimes(tmp_path) == {}


def test_promotion_requires_strictly_better_model_and_is_idempotent(
    spark, folder_with, tmp_path
):
    # Every day has one trip, so the stored pickup model is inaccurate and the stored dropoff model has zero error.
    trips = [
        town.trip(f"{month}-{day:02d} 08:00")
        for month in ("2024-05", "2025-01", "2025-02")
        for day in (3, 4)
    ]
    stored_model = [make_model_rows([leaf(7)])[0], make_model_rows([leaf(1)])[1]]
    data_dir = folder_with(trips=trips[:2], later_trips=trips[2:], model=stored_model)
    registry = ModelRegistry(spark, str(tmp_path))
    with crash_before_journal():
        publishing.model_retrain_promotion(
            spark, data_dir, str(tmp_path), TINY_MODEL_SETTINGS
        )
    assert registry.in_service() == {}

    comparison = rows(
        publishing.model_retrain_promotion(
            spark, data_dir, str(tmp_path), TINY_MODEL_SETTINGS
        ).drop("trip_date")
    )
    assert (
        comparison
        == [("dropoff", "24", 1, 1.0, 1.0, False)] * 2
        + [("pickup", "4", 1, 7.0, 1.0, True)] * 2
    )
    serving = registry.in_service()
    assert registry.errors() == {
        serving["dropoff"]: {"pickup": 36.0, "dropoff": 0.0},
        serving["pickup"]: {"pickup": 0.0, "dropoff": 0.0},
    }

    mtimes = get_file_mtimes(tmp_path)
    assert (
        rows(
            publishing.model_retrain_promotion(
                spark, data_dir, str(tmp_path), TINY_MODEL_SETTINGS
            ).drop("trip_date")
        )
        == comparison
    )
    assert get_file_mtimes(tmp_path) == mtimes


def test_promotion_fails_without_january_validation_rows(spark, town_dir, tmp_path):
    with pytest.raises(ValueError, match="no validation rows"):
        publishing.model_retrain_promotion(
            spark, town_dir, str(tmp_path), TINY_MODEL_SETTINGS
        )
    assert get_file_mtimes(tmp_path) == {}


def test_retrained_models_outperform_naive_lag_baseline(spark, large_sample_dir):
    comparison = (
        publishing.model_retrain_promotion(spark, large_sample_dir)
        .toPandas()
        .sort_values("trip_date")
    )
    comparison["previous"] = comparison.groupby(["side", "zone_id"])[
        "trip_count"
    ].shift()
    for _, side_rows in comparison.dropna().groupby("side"):
        mae = (
            side_rows[["new_prediction", "previous"]]
            .sub(side_rows["trip_count"], axis=0)
            .abs()
            .mean()
        )
        assert mae["new_prediction"] < mae["previous"]
