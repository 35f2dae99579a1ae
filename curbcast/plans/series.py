"""Lightweight statistical analyses of zone time series: baselines, anomalies, trends and clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbcast.models.scoring import baseline_predictions, regression_metrics
from curbcast.operators.clusters import cluster_profiles, pickup_profiles
from curbcast.operators.counts import daily_zone_counts
from curbcast.operators.series import (
    fill_missing_days,
    find_anomalies,
    fit_trends,
    smooth_and_forecast,
)
from curbcast.sources.tables import TableReader
from curbcast.study import STUDY, Study


def daily_zone_series(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Count trips per side, zone and date in the study period. These series are the input to every forecast."""
    return daily_zone_counts(TableReader(spark, data_dir).trips(), study.period)


def baseline_forecast_metrics(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Compute test metrics for four naive next-day forecasts, the baselines that a fitted model has to beat."""
    predictions_df = baseline_predictions(
        daily_zone_series(spark, data_dir, study), study
    )
    return regression_metrics(predictions_df, "side", "method")


def demand_anomalies(
    spark: SparkSession,
    data_dir: str,
    weeks: int = 4,
    threshold: float = 3.0,
    study: Study = STUDY,
) -> DataFrame:
    """Find days when a zone's demand spiked or dropped relative to the same weekday in the preceding weeks."""
    return find_anomalies(
        fill_missing_days(daily_zone_series(spark, data_dir, study), study.period),
        weeks,
        threshold,
    )


def zone_trend_models(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Fit a weekday-adjusted linear trend per zone and project the daily mean for the forecast year."""
    trends_df = fit_trends(
        fill_missing_days(daily_zone_series(spark, data_dir, study), study.period),
        study,
    )
    return trends_df.withColumnRenamed(
        "horizon_mean", f"mean_{study.horizon.first_day.year}"
    )


def seasonal_smoothing_forecast(
    spark: SparkSession,
    data_dir: str,
    level_gain: float = 0.2,
    weekday_gain: float = 0.1,
    days: int = 7,
    study: Study = STUDY,
) -> DataFrame:
    """Forecast the next ``days`` days per zone by exponential smoothing with weekly seasonality; no training is needed."""
    gap_filled_df = fill_missing_days(
        daily_zone_series(spark, data_dir, study), study.period
    )
    return smooth_and_forecast(
        gap_filled_df, study.period, study.test_start, level_gain, weekday_gain, days
    )


def zone_profile_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 4
) -> DataFrame:
    """Cluster zones by weekly pickup profile, such as office, residential or nightlife."""
    return cluster_profiles(
        pickup_profiles(TableReader(spark, data_dir).trips()), clusters
    )
