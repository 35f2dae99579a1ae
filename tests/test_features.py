"""Tests for training tables and feature encoding."""

from __future__ import annotations

import logging
import math
from datetime import date

from pyspark.sql import functions as F

from curbcast.models.layout import FeatureLayout
from curbcast.models.store import load_layout
from curbcast.operators.features import FEATURES, LEAK_FREE_CONFIG, daily_features
from curbcast.plans import features
from curbcast.study import STUDY, Study
from tests.support import rows
from tests.town import trip

LAG_COLUMNS = ("trip_count_lag1", "trip_count_lag7", "rolling_avg")


def test_lags_use_row_offsets_and_default_to_series_mean(two_series):
    assert rows(
        daily_features(two_series, STUDY), "zone_id", "trip_count", *LAG_COLUMNS
    ) == [
        ("13", 3, 4, 4, 4),
        ("13", 5, 3, 4, 4),
        ("4", 10, 45, 45, 45),
        ("4", 20, 10, 45, 45),
        ("4", 30, 20, 45, 45),
        ("4", 40, 30, 45, 45),
        ("4", 50, 40, 45, 45),
        ("4", 60, 50, 45, 45),
        ("4", 70, 60, 45, 40),
        ("4", 80, 70, 10, 50),
    ]


def test_leak_free_features_exclude_current_and_future_days(two_series):
    study = Study(validation_start=date(2024, 1, 3), test_start=date(2024, 1, 7))
    perturbed_count = F.when(F.col("trip_date") == date(2024, 1, 9), 999).otherwise(
        F.col("trip_count")
    )
    before, after = (
        rows(
            daily_features(series_df, study, LEAK_FREE_CONFIG),
            "zone_id",
            "trip_date",
            *LAG_COLUMNS,
        )
        for series_df in (
            two_series,
            two_series.withColumn("trip_count", perturbed_count),
        )
    )
    assert before == after
    assert before[2][2:] == (15, 15, 15) and before[-1][2:] == (70, 10, 40)


def test_time_range_and_split_sizes_are_logged(spark, folder_with, caplog):
    trips = [
        trip("2024-01-05 08:00", seconds=None),
        trip("2024-10-01 09:00", seconds=None),
        trip("2031-01-01 00:00"),
    ]
    with caplog.at_level(logging.INFO, "curbcast"):
        features.demand_features(spark, folder_with(trips=trips))
    assert caplog.messages == [
        "pickup times run from 2024-01-05 08:00:00 to 2024-10-01 09:00:00; rows: train 1, validation 0, test 1",
        "dropoff times run from None to None; rows: train 0, validation 0, test 0",
    ]


def test_saved_layout_includes_zones_seen_only_in_test_split(
    spark, folder_with, tmp_path
):
    trips = [trip("2024-01-06 08:00", 24), trip("2024-10-01 09:00", 100)]
    features.feature_vectors(spark, folder_with(trips=trips), str(tmp_path))
    layout = load_layout(spark, f"{tmp_path}/pickup")
    assert layout.names[:5] == ["dayofweek", "is_weekend", "loc_100", "loc_24", "month"]
    vectors = (
        spark.read.parquet(f"{tmp_path}/pickup/vectors").orderBy("trip_date").collect()
    )
    assert [(list(row.features.toArray()), row.label) for row in vectors] == [
        ([5, 1, 0, 1, 1, 1, 1, 1], 1.0),
        ([1, 0, 1, 0, 10, 1, 1, 1], 1.0),
    ]


def test_encoding_handles_unknown_zones_and_invalid_values(spark):
    schema = ", ".join(f"{name} string" for name in ("zone_id", *FEATURES))
    df = spark.createDataFrame(
        [("999", "1.5", "x", None, str(math.nan), "2", "3")], schema
    )
    assert list(FeatureLayout(("4",)).encode(df).first().features.toArray()) == [
        1.5,
        0,
        0,
        0,
        3,
        0,
        2,
    ]
