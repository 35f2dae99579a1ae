"""Recursive multi-step forecasting, in which each day's prediction feeds the next day's lag features.

Days must be predicted sequentially, but series are independent. Spark therefore aggregates each series into one
*seed* row and distributes the seeds across executors, and each task forecasts its seeds together over the horizon.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbcast.functions.numbers import array_mean, intensity
from curbcast.functions.times import DAYS_PER_WEEK, calendar_features
from curbcast.models.store import Models
from curbcast.operators.counts import SERIES_KEYS
from curbcast.session import repartition_across_cores
from curbcast.study import DateRange

log = logging.getLogger(__name__)

# Minimum and maximum of the forecast map's colour scale, in daily trips.
FORECAST_SCALE = (0, 5000)


def collect_series_history(daily_counts: DataFrame, *keys: str) -> DataFrame:
    """Aggregate ``history`` (counts in date order), ``last_date`` and ``history_mean`` by series and ``keys``.

    A history has at most one count per day, so its length does not depend on the number of trips.
    """
    sorted_counts = F.sort_array(F.collect_list(F.struct("trip_date", "trip_count")))
    return daily_counts.groupBy(*SERIES_KEYS, *keys).agg(
        sorted_counts.trip_count.alias("history"),
        F.max("trip_date").alias("last_date"),
        F.avg("trip_count").alias("history_mean"),
    )


def _last_week(history: Column) -> Column:
    return F.slice(
        history,
        F.greatest(F.size(history) - DAYS_PER_WEEK + 1, F.lit(1)),
        DAYS_PER_WEEK,
    )


def next_day_lag_features(history: Column) -> dict[str, Column]:
    """Build the next day's lag features. With under a week of history, the weekly ones use ``history_mean``."""
    week = _last_week(history).cast("array<double>")
    has_full_week = F.size(history) >= DAYS_PER_WEEK
    return {
        "trip_count_lag1": F.try_element_at(week, F.lit(-1)),
        "trip_count_lag7": F.when(has_full_week, F.get(week, 0)).otherwise(
            F.col("history_mean")
        ),
        "rolling_avg": F.when(has_full_week, array_mean(week)).otherwise(
            F.col("history_mean")
        ),
    }


def roll_forward(seeds: DataFrame, models: Models, days: int) -> DataFrame:
    """Add ``path``, an array of unclipped predictions for ``days`` days starting at each seed's ``first_day``.

    The first day is treated as immediately following the history, regardless of any gap between them.
    """

    @F.pandas_udf("array<double>")
    def predict_paths(batch: pd.DataFrame) -> pd.Series:
        paths = np.empty((len(batch), days))
        for side, indices in batch.groupby("side").indices.items():
            paths[indices] = models[side].roll_forward(batch.iloc[indices], days)
        return pd.Series(list(paths))

    inputs = seeds.withColumn(
        "recent", _last_week(F.col("history")).cast("array<double>")
    ).drop("history")
    # Mark this expensive UDF nondeterministic so the optimizer does not duplicate it in downstream filters.
    path = predict_paths.asNondeterministic()(
        F.struct(*SERIES_KEYS, "recent", "history_mean", "first_day")
    )
    return repartition_across_cores(inputs, *SERIES_KEYS).withColumn("path", path)


def forecast_horizon(
    daily_counts: DataFrame, models: Models, horizon: DateRange
) -> DataFrame:
    """Forecast one ``path`` over the horizon per series. An empty horizon logs a warning and returns no rows."""
    seeds = collect_series_history(daily_counts).withColumn(
        "first_day", F.lit(horizon.first_day)
    )
    if horizon.days == 0:
        log.warning(
            "Nothing to forecast: there are no days from %s to %s",
            horizon.first_day,
            horizon.last_day,
        )
        seeds = seeds.limit(0)
    return roll_forward(seeds, models, horizon.days)


def forecast_from_origins(
    daily_counts: DataFrame, models: Models, origins: Sequence[date], days: int
) -> DataFrame:
    """Forecast one ``path`` per series and origin (``first_day``), using only history before that origin."""
    with_origins = daily_counts.withColumn(
        "first_day", F.explode(F.lit(list(origins)).cast("array<date>"))
    )
    history = with_origins.where(F.col("trip_date") < F.col("first_day"))
    return roll_forward(collect_series_history(history, "first_day"), models, days)


def explode_daily_predictions(forecasts: DataFrame) -> DataFrame:
    """Explode each ``path`` into daily rows: zero-based ``step``, ``forecast_date``, ``prediction`` and features."""
    exploded = forecasts.select("*", F.posexplode("path").alias("step", "prediction"))
    extended_history = F.concat("recent", F.slice("path", 1, F.col("step")))
    return (
        exploded.withColumns(
            {
                "forecast_date": F.date_add("first_day", "step"),
                "week": _last_week(extended_history),
            }
        )
        .withColumns(
            {
                **calendar_features("forecast_date"),
                **next_day_lag_features(F.col("week")),
            }
        )
        .drop("recent", "path", "week")
    )


def horizon_means(forecasts: DataFrame) -> DataFrame:
    """Return each series' ``history_mean`` and mean daily prediction (``pred_trip_count``)."""
    return forecasts.select(
        *SERIES_KEYS, "history_mean", array_mean(F.col("path")).alias("pred_trip_count")
    )


def with_actuals(predictions: DataFrame, daily_counts: DataFrame) -> DataFrame:
    """Join the actual ``trip_count`` for each ``forecast_date``, filling days without trips with 0."""
    actuals = daily_counts.select(
        *SERIES_KEYS, F.col("trip_date").alias("forecast_date"), "trip_count"
    )
    return predictions.join(actuals, [*SERIES_KEYS, "forecast_date"], "left").fillna(
        {"trip_count": 0}
    )


def monthly_hotspots(predictions: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` zones by mean prediction per ``side`` and ``month``, with ``growth`` relative to history."""
    means = predictions.groupBy(*SERIES_KEYS, "month", "history_mean").agg(
        F.avg("prediction").alias("pred_trip_count")
    )
    rank_window = Window.partitionBy("side", "month").orderBy(
        F.desc("pred_trip_count"), "zone_id"
    )
    return means.select(
        "side",
        "month",
        F.row_number().over(rank_window).alias("hotspot_rank"),
        "zone_id",
        "pred_trip_count",
        "history_mean",
        (F.col("pred_trip_count") / F.col("history_mean")).alias("growth"),
    ).where(F.col("hotspot_rank") <= top_n)


def forecast_layer(
    means: DataFrame, zones: DataFrame, scale: tuple[float, float] = FORECAST_SCALE
) -> DataFrame:
    """Join forecasts to their zones' map features and add ``intensity`` on a fixed colour scale."""
    intensity_col = intensity(F.col("pred_trip_count"), *map(F.lit, scale)).alias(
        "intensity"
    )
    output_cols = (
        "feature_pos",
        "zone_id",
        "zone_name",
        "geometry",
        "history_mean",
        "pred_trip_count",
    )
    return means.join(zones, "zone_id").select("side", *output_cols, intensity_col)
