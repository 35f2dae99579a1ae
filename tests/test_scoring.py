"""Tests for scoring, early stopping and recursive forecasting, using trees small enough to verify by hand."""

from __future__ import annotations

import math
from datetime import date

import pyarrow as pa
import pytest

from curbcast.models import rollout
from curbcast.models.scoring import regression_metrics, score, apply_early_stopping
from curbcast.models.store import read_models
from curbcast.operators.features import daily_features
from curbcast.plans import evaluation, forecasts
from curbcast.study import STUDY, DateRange
from tests.support import rows
from tests.town import TREE_TYPES, make_split_node, leaf, make_model_rows, trip


@pytest.fixture
def models_of(spark):
    def build_models(*trees):
        return read_models(
            spark.createDataFrame(
                pa.Table.from_pylist(make_model_rows(*trees), pa.schema(TREE_TYPES))
            )
        )

    return build_models


def stump(feature, threshold, yes_value, no_value):
    return [make_split_node(feature, threshold, 1, 2), leaf(yes_value), leaf(no_value)]


def test_value_equal_to_threshold_takes_the_no_branch(two_series, models_of):
    models = models_of(
        stump("trip_count_lag1", 70, 1, 2),
        stump("loc_13", 0.5, 0, 100),
        stump("loc_99", 0.5, 0, 1000),
    )
    scores = dict(
        rows(
            score(daily_features(two_series, STUDY), models), "trip_count", "prediction"
        )
    )
    assert (scores[70], scores[80], scores[3]) == (1, 2, 101)


def test_side_without_trees_predicts_zero(two_series, models_of):
    assert set(
        rows(score(daily_features(two_series, STUDY), models_of()), "prediction")
    ) == {(0.0,)}


@pytest.mark.parametrize(
    ("tree", "complaint"),
    [
        (stump("rainfall", 1, 0, 0), "rainfall"),
        ([make_split_node("month", 1, 0, 1), leaf(0)], "cycle"),
    ],
    ids=["unknown feature", "cycle"],
)
def test_invalid_models_are_rejected(models_of, tree, complaint):
    with pytest.raises(ValueError, match=complaint):
        models_of(tree)


def test_recursive_forecast_appends_each_prediction_to_history(two_series, models_of):
    models = models_of(
        stump("trip_count_lag1", 50, -4, 6), stump("rolling_avg", 49, 0, 0.5)
    )
    forecast_paths = rollout.forecast_horizon(
        two_series, models, DateRange(date(2025, 1, 1), date(2025, 1, 6))
    )
    daily_predictions = rollout.explode_daily_predictions(forecast_paths)
    actual = rows(
        daily_predictions,
        "zone_id",
        "step",
        "trip_count_lag1",
        "trip_count_lag7",
        "rolling_avg",
        "prediction",
    )
    assert actual[:2] == [("13", 0, 5, 4, 4, -4), ("13", 1, -4, 4, 4, -4)]
    assert actual[4:6] == [("13", 4, -4, 4, 4, -4), ("13", 5, -4, 3, -12 / 7, -4)]
    assert actual[6:8] == [("4", 0, 80, 20, 50, 6.5), ("4", 1, 6.5, 30, 336.5 / 7, -4)]
    assert rows(
        rollout.horizon_means(forecast_paths),
        "zone_id",
        "history_mean",
        "pred_trip_count",
    ) == [
        ("13", 4, -4),
        ("4", 45, -2.25),
    ]


def test_reversed_horizon_is_logged_and_returns_empty_forecast(spark, town_dir, caplog):
    forecast = forecasts.recursive_daily_forecast(
        spark, town_dir, date(2025, 2, 1), date(2025, 1, 1)
    )
    assert forecast.collect() == [] and "Nothing to forecast" in caplog.text


def test_csv_export_is_idempotent(spark, town_dir, tmp_path):
    def export():
        forecasts.forecast_csv_export(spark, town_dir, str(tmp_path))
        return {path.name: path.read_text() for path in tmp_path.glob("*.csv")}

    first_export = export()
    assert export() == first_export
    assert first_export["pickup_forecast_2025.csv"].startswith(
        "PULocationID,pred_trip_count\n0,"
    )
    assert first_export["dropoff_forecast_2025.csv"].startswith(
        "DOLocationID,pred_trip_count\n0,"
    )


def test_regression_metrics(spark):
    records = [
        ("a", 1, 1.0),
        ("a", 2, 2.0),
        ("a", 3, 3.0),
        ("a", 4, 6.0),
        ("b", 5, 4.0),
        ("b", 5, 7.0),
    ]
    scored = spark.createDataFrame(
        records, "zone_id string, trip_count bigint, prediction double"
    )
    varying_metrics, constant_metrics = rows(regression_metrics(scored, "zone_id"))
    assert varying_metrics == ("a", 4, 0.5, 1.0, pytest.approx(0.2))
    assert constant_metrics == ("b", 2, 1.5, math.sqrt(2.5), None)


def test_side_without_test_rows_is_logged(spark, folder_with, caplog):
    metrics = evaluation.stored_model_metrics(
        spark, folder_with(trips=[trip("2024-09-06 23:55")])
    )
    assert rows(metrics, "side", "zone_id") == [("dropoff", "24"), ("dropoff", "all")]
    assert "no pickup test rows" in caplog.text


@pytest.mark.parametrize(("patience", "visited", "best"), [(2, 4, 2), (3, 6, 5)])
def test_early_stopping_patience_counts_rounds_without_strict_improvement(
    spark, patience, visited, best
):
    errors = [
        ("pickup", round_no, rmse)
        for round_no, rmse in enumerate([5.0, 4.0, 4.5, 4.0, 3.0, 3.0], start=1)
    ]
    curve = spark.createDataFrame(
        errors, "side string, round_no int, validation_rmse double"
    )
    actual = rows(apply_early_stopping(curve, patience), "round_no", "is_best")
    assert actual == [
        (round_no, round_no == best) for round_no in range(1, visited + 1)
    ]
