"""Tests for model training on the synthetic town dataset and held-out accuracy on the sample datasets."""

from __future__ import annotations

import math
from dataclasses import replace
from datetime import date, datetime

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from curbcast.models.boosting import (
    FULL_BOOSTING,
    BoostingSettings,
    train_boosted_trees,
    extract_tree_nodes,
)
from curbcast.models.layout import FeatureLayout
from curbcast.models.trees import NODE_COLUMNS, TreeEnsemble
from curbcast.operators.features import FEATURES
from curbcast.plans import training
from curbcast.plans.features import demand_features
from curbcast.plans.shared_sql import (
    DAILY_COUNTS,
    IN_PERIOD,
    KEYED_TRIPS,
    LEAK_FREE,
    ALLOWLISTED_ZONES,
    ends,
)
from curbcast.session import run_concurrently
from curbcast.sources.workspace import materialize
from tests.support import query_duckdb, rows
from tests.town import generate_typical_trips, trip

SMALL_BOOSTING_SETTINGS = BoostingSettings(
    max_trees=6, max_depth=3, learning_rate=0.2, patience=3, max_bins=32
)


def rank_correlation(left: pd.Series, right: pd.Series) -> float:
    return left.rank().corr(right.rank())


def rmse(actual, predicted) -> float:
    return math.sqrt(np.mean((actual - predicted) ** 2))


@pytest.fixture(scope="module")
def town_features(spark, town_dir):
    return materialize(demand_features(spark, town_dir).where("side = 'pickup'"))


def test_exported_tree_predictions_match_mllib(town_features):
    layout = FeatureLayout.one_hot(town_features.where("split = 'train'"))
    encoded_df = layout.encode(town_features)
    tree = RandomForestRegressor(
        labelCol="trip_count", numTrees=1, maxDepth=8, seed=1
    ).fit(encoded_df)
    scored = tree.transform(encoded_df).drop("features").toPandas()
    nodes = pd.DataFrame(
        extract_tree_nodes(tree, layout.names), columns=NODE_COLUMNS
    ).assign(round_no=1, tree_id=1)
    np.testing.assert_allclose(
        TreeEnsemble(nodes).predict(scored), scored["prediction"], rtol=1e-12
    )


@pytest.fixture
def days_of(spark):
    """Return a factory that builds training rows from daily counts per zone, with all non-zone features set to zero."""

    def make_training_df(counts):
        records = [
            (zone, date(2024, 1, 1 + day), count)
            for zone in counts
            for day, count in enumerate(counts[zone])
        ]
        df = spark.createDataFrame(
            records, "zone_id string, trip_date date, trip_count bigint"
        )
        return materialize(
            df.withColumns(
                {"split": F.lit("train"), **dict.fromkeys(FEATURES, F.lit(0))}
            )
        )

    return make_training_df


def test_each_tree_reduces_residuals_by_learning_rate(days_of):
    settings = BoostingSettings(max_trees=6, max_depth=1, row_sample=1, column_sample=1)
    model = train_boosted_trees(days_of({"4": [10] * 8, "7": [30] * 8}), settings)
    nodes = model.ensemble.nodes
    assert list(nodes.loc[nodes["round_no"] == 0, "leaf"]) == [20]
    assert set(nodes["feature"].dropna()) <= {"loc_4", "loc_7"}
    np.testing.assert_allclose(model.curve["train_rmse"], 10 * 0.95 ** np.arange(1, 7))


@pytest.mark.parametrize(
    ("log_scale", "expected"), [(False, 2**18), (True, 2**4.8 - 1)]
)
def test_training_does_not_clip_outliers(days_of, log_scale, expected):
    settings = BoostingSettings(
        max_trees=1, learning_rate=1, row_sample=1, column_sample=1, log_scale=log_scale
    )
    outlier = 2**20 - 1 if log_scale else 5 * 2**18 - 4
    train_df = days_of({"4": [1, 1, 1, 1, outlier], "7": [1] * 5})
    predictions = train_boosted_trees(train_df, settings).ensemble.predict(
        train_df.orderBy("zone_id").toPandas()
    )
    np.testing.assert_allclose(predictions, [expected] * 5 + [1] * 5)


@pytest.mark.parametrize("learning_rate", [0.2, 0.8])
def test_early_stopping_respects_patience_and_keeps_best_model(
    town_features, learning_rate
):
    settings = replace(
        SMALL_BOOSTING_SETTINGS, max_trees=200, learning_rate=learning_rate
    )
    model = train_boosted_trees(town_features, settings)
    assert model.best_round == model.curve["validation_rmse"].idxmin() + 1
    assert len(model.curve) == model.best_round + settings.patience
    assert model.ensemble.nodes["round_no"].max() == model.best_round
    for split in ("train", "validation"):
        subset = town_features.where(f"split = '{split}'").toPandas()
        recomputed = [
            rmse(subset["trip_count"], scores)
            for scores in model.ensemble.predict_by_round(subset).T[1:]
        ]
        np.testing.assert_allclose(
            recomputed, model.curve[f"{split}_rmse"][: model.best_round]
        )


def test_training_does_not_depend_on_partitioning(town_features):
    first, second = (
        train_boosted_trees(town_features.repartition(n), SMALL_BOOSTING_SETTINGS)
        for n in (1, 5)
    )
    pd.testing.assert_frame_equal(first.ensemble.nodes, second.ensemble.nodes)


def test_settings_reject_excessive_learning_rate():
    with pytest.raises(ValueError, match="overshoot"):
        BoostingSettings(learning_rate=2)


@pytest.mark.parametrize(
    ("month", "missing"), [("2024-03", "validation"), ("2024-07", "training")]
)
def test_training_raises_on_empty_split(spark, folder_with, month, missing):
    with pytest.raises(ValueError, match=f"no {missing} rows"):
        training.boosted_model_training(
            spark,
            folder_with(trips=generate_typical_trips(month, 50)),
            settings=SMALL_BOOSTING_SETTINGS,
        )


def test_saved_model_is_truncated_at_best_round(spark, town_dir, tmp_path):
    curve = training.boosted_model_training(
        spark, town_dir, str(tmp_path), settings=SMALL_BOOSTING_SETTINGS
    ).toPandas()
    assert list(curve["round_no"]) == list(range(1, len(curve) + 1))
    assert list(curve.index[curve["is_best"]]) == [curve["validation_rmse"].idxmin()]
    assert (
        max(pq.read_table(tmp_path / "trees")["round_no"].to_pylist())
        == curve["validation_rmse"].idxmin() + 1
    )
    assert (
        pq.read_table(tmp_path / "layout")["feature_order"][0][0].as_py() == "dayofweek"
    )


def test_forecast_without_test_rows_warns_and_still_publishes(
    spark, folder_with, tmp_path, caplog
):
    data_dir = folder_with(
        trips=[trip("2024-01-05 08:00", 4, 24), trip("2024-01-05 08:00", 4, 31)]
    )
    forecast_df = training.dropoff_forecast(
        spark, data_dir, str(tmp_path), SMALL_BOOSTING_SETTINGS
    )
    assert rows(forecast_df) == [("24", 1.0, 1.0, 0, None, None, None)]
    assert "no dropoff test rows" in caplog.text
    assert (
        tmp_path / "dropoff_forecast_2025.csv"
    ).read_text() == "DOLocationID,pred_trip_count\n24,1.0\n"
    layer_df = spark.read.parquet(f"{tmp_path}/map_layer")
    assert rows(layer_df, "feature_pos", "intensity") == [(3, 1 / 5000), (9, 1 / 5000)]


@pytest.fixture(scope="module")
def full_forecasts(spark, sample_dir):
    jobs = {"pickup": training.pickup_forecast, "dropoff": training.dropoff_forecast}
    return dict(
        zip(
            jobs,
            run_concurrently(
                spark, lambda job: job(spark, sample_dir).toPandas(), jobs.values()
            ),
        )
    )


@pytest.mark.parametrize("side", ["pickup", "dropoff"])
def test_full_model_meets_r2_threshold_and_preserves_zone_ranking(
    full_forecasts, sample_dir, side
):
    assert FULL_BOOSTING == BoostingSettings(
        500, 10, 0.05, row_sample=0.8, column_sample=0.8, patience=50
    )
    forecast = full_forecasts[side].sort_values("zone_id")
    observed = query_duckdb(
        sample_dir,
        f"WITH {DAILY_COUNTS} SELECT zone_id, avg(trip_count) AS mean FROM daily "
        f"WHERE side = '{side}' AND zone_id IN {ALLOWLISTED_ZONES} GROUP BY ALL ORDER BY zone_id",
    )
    assert list(forecast["zone_id"]) == list(observed["zone_id"])
    np.testing.assert_allclose(forecast["history_mean"], observed["mean"])
    assert forecast["r2"].nunique() == 1 and forecast["r2"].iloc[0] > 0.6
    assert rank_correlation(forecast["pred_trip_count"], forecast["history_mean"]) > 0.8


def test_tuning_selects_lowest_mean_validation_rmse(spark, sample_dir):
    trials = training.boosted_model_tuning(
        spark, sample_dir, depths=(1, 3), trees=5
    ).toPandas()
    assert len(trials) == 8
    mean_rmse = trials.groupby(["max_depth", "learning_rate"])[
        "validation_rmse"
    ].transform("mean")
    assert list(trials["chosen"]) == list(mean_rmse == mean_rmse.min())
    assert (trials["validation_rmse"] < trials["baseline_rmse"]).all()
    july_fold = trials.iloc[0]
    august_fold = trials.iloc[1]
    assert (
        august_fold["train_rows"]
        == july_fold["train_rows"] + july_fold["validation_rows"]
    )


def test_leak_free_models_beat_lag1_baseline(spark, large_sample_dir):
    scores = (
        training.leak_free_model_scores(spark, large_sample_dir).toArrow().to_pandas()
    )
    inputs = query_duckdb(
        large_sample_dir, f"WITH {LEAK_FREE} FROM leak_free WHERE split = 'test'"
    )
    joined = scores.merge(inputs, validate="one_to_one")
    assert len(joined) == len(scores) == len(inputs)
    for _, group in joined.groupby("side"):
        mae = (
            group[["prediction", "trip_count_lag1"]]
            .sub(group["trip_count"], axis=0)
            .abs()
            .mean()
        )
        assert mae["prediction"] < mae["trip_count_lag1"]


def test_refit_forecast_is_close_to_historical_mean(spark, sample_dir):
    forecast = training.full_history_refit_forecast(spark, sample_dir).toPandas()
    by_zone = forecast.groupby(["side", "zone_id"])
    assert all(sorted(months) == list(range(1, 13)) for _, months in by_zone["month"])
    for _, group in by_zone.mean().groupby("side"):
        assert rank_correlation(group["pred_trip_count"], group["history_mean"]) > 0.9
        assert 0.8 < group["pred_trip_count"].sum() / group["history_mean"].sum() < 1.25


def test_year_ahead_bands_cover_most_monthly_actuals(spark, large_sample_dir):
    bands = training.year_ahead_forecast_bands(spark, large_sample_dir).toPandas()
    assert (
        bands["pred_trip_count"]
        .between(bands["lower_bound"], bands["upper_bound"])
        .all()
    )
    np.testing.assert_allclose(
        bands.groupby(["side", "period"])["hotspot_chance"].sum(), [10] * 26
    )
    widths = (
        ((bands["upper_bound"] + 1) / (bands["lower_bound"] + 1))
        .groupby(bands["period"])
        .mean()
    )
    assert (
        widths["2025-01"] < widths["2025-06"] < widths["2025-12"]
        and widths["all"] < widths["2025-12"]
    )
    actual = query_duckdb(
        large_sample_dir,
        "SELECT side, zone_id, strftime(ts, '%Y-%m') AS period, count(*) / count(DISTINCT ts::DATE) AS actual "
        f"FROM {ends('later_trips')} WHERE ts < '2025-03-01' GROUP BY ALL",
    )
    joined = bands.merge(actual)
    assert len(joined) > 200
    assert (
        0.65
        < joined["actual"].between(joined["lower_bound"], joined["upper_bound"]).mean()
        < 0.95
    )


def test_next_day_intervals_are_calibrated_and_beat_constant_interval(
    spark, large_sample_dir
):
    intervals = training.next_day_prediction_intervals(
        spark, large_sample_dir
    ).toPandas()
    actual = intervals["trip_count"]
    lower = intervals["lower_bound"]
    upper = intervals["upper_bound"]
    assert intervals["prediction"].between(lower, upper).all()
    assert 0.75 < actual.between(lower, upper).mean() < 0.92

    def interval_score(low, high):
        return (high - low + 10 * (actual.clip(low, high) - actual).abs()).mean()

    history = query_duckdb(
        large_sample_dir,
        f"WITH {DAILY_COUNTS} FROM daily WHERE side = 'pickup' AND trip_date < '2024-09-07'",
    )
    assert interval_score(lower, upper) < 0.4 * interval_score(
        *history["trip_count"].quantile([0.1, 0.9])
    )


def test_hourly_model_beats_weekly_lag_and_zone_mean_baselines(spark, large_sample_dir):
    scored = (
        training.hourly_demand_model(spark, large_sample_dir)
        .toArrow()
        .to_pandas()
        .sort_values("hour_start")
    )
    counts_by_zone = scored.groupby("zone_id")["trip_count"]
    assert set(counts_by_zone.size()) == {85 * 24} and (scored["prediction"] >= 0).all()
    model_rmse = rmse(scored["trip_count"], scored["prediction"])
    assert model_rmse < 0.8 * rmse(scored["trip_count"], counts_by_zone.shift(168))
    assert model_rmse < 0.8 * rmse(
        scored["trip_count"], counts_by_zone.transform("mean")
    )


def test_flow_model_beats_weekly_lag_and_global_mean_baselines(spark, sample_dir):
    scored = (
        training.flow_demand_model(spark, sample_dir)
        .toArrow()
        .to_pandas()
        .sort_values("trip_date")
    )
    counts_by_pair = scored.groupby(["pu_zone", "do_zone"])["trip_count"]
    train_pairs = query_duckdb(
        sample_dir,
        f"WITH {KEYED_TRIPS} SELECT count(*) FILTER (pickup_ts >= '2024-09-07') AS tested FROM keyed "
        f"WHERE pickup_ts {IN_PERIOD} GROUP BY pu_zone, do_zone HAVING min(pickup_ts) < '2024-06-15'",
    )
    assert set(counts_by_pair.size()) == {85} and sorted(
        counts_by_pair.sum()
    ) == sorted(train_pairs["tested"])
    model_rmse = rmse(scored["trip_count"], scored["prediction"])
    assert (scored["prediction"] >= 0).all()
    assert (
        model_rmse < rmse(scored["trip_count"], counts_by_pair.shift(7))
        and model_rmse < scored["trip_count"].std()
    )


@pytest.mark.parametrize(
    "job",
    [
        training.hourly_demand_model,
        training.flow_demand_model,
        training.next_day_prediction_intervals,
    ],
)
def test_predictions_are_robust_to_duplicate_training_trips(spark, folder_with, job):
    base_trips = [
        row
        for month in range(1, 11)
        for row in generate_typical_trips(f"2024-{month:02d}", 600)
    ]
    base, spiked = (
        job(spark, folder_with(trips=trips)).toArrow().to_pandas()
        for trips in (base_trips, base_trips + [trip("2024-03-12 10:00")] * 3000)
    )
    assert rmse(spiked["trip_count"], spiked["prediction"]) < 1.05 * rmse(
        base["trip_count"], base["prediction"]
    )


def test_refit_forecast_is_robust_to_single_day_spike(spark, folder_with):
    base_trips = [
        row
        for month in range(1, 12)
        for row in generate_typical_trips(f"2024-{month:02d}", 420)
    ]
    data_dir = folder_with(trips=base_trips + [trip("2024-03-12 10:00")] * 20_000)
    forecast = training.full_history_refit_forecast(spark, data_dir).toPandas()
    assert forecast["pred_trip_count"].between(0.5, 12).all()


def test_next_day_prediction_increases_with_spike_size(spark, folder_with):
    trips = [
        trip(f"2024-03-{day:02d} 10:00") for day in range(1, 29) for _ in range(day)
    ] + [trip("2024-09-11 10:00")]
    small_spike_df, large_spike_df = (
        training.next_day_prediction_intervals(
            spark, folder_with(trips=trips + [trip("2024-09-10 10:00")] * size)
        )
        for size in (500, 5000)
    )
    assert (
        rows(small_spike_df, "trip_date", "prediction")[-1]
        < rows(large_spike_df, "trip_date", "prediction")[-1]
    )


@pytest.mark.parametrize(
    "job", [training.hourly_demand_model, training.flow_demand_model]
)
def test_empty_input_returns_no_predictions(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    ("job", "options", "time"),
    [
        (
            training.leak_free_model_scores,
            {"settings": SMALL_BOOSTING_SETTINGS},
            "trip_date",
        ),
        (training.next_day_prediction_intervals, {}, "trip_date"),
        (training.hourly_demand_model, {}, "hour_start"),
        (training.flow_demand_model, {}, "trip_date"),
    ],
    ids=["daily", "intervals", "hourly", "flows"],
)
def test_current_and_future_counts_do_not_leak_into_predictions(
    spark, folder_with, job, options, time
):
    months = ("2024-03", "2024-07", "2024-09")
    base_trips = [
        row for month in months for row in generate_typical_trips(month, 300)
    ] + [trip("2024-09-20 10:00")]
    spike_trips = [trip("2024-09-20 10:00")] * 40 + [trip("2024-09-25 10:00")] * 40
    base, spiked = (
        job(spark, folder_with(trips=trips), **options)
        .drop("trip_count")
        .toArrow()
        .to_pandas()
        for trips in (base_trips, base_trips + spike_trips)
    )
    joined = base.merge(spiked, on=list(base.select_dtypes(exclude="float").columns))
    up_to_spike = joined[time] <= (
        date(2024, 9, 20) if time == "trip_date" else datetime(2024, 9, 20, 10)
    )
    np.testing.assert_allclose(
        joined[up_to_spike].filter(like="_x"),
        joined[up_to_spike].filter(like="_y"),
        atol=1e-7,
    )
    assert not np.allclose(joined["prediction_x"], joined["prediction_y"])
