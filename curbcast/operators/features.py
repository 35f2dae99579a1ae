"""Feature engineering for count series: calendar, lag and rolling features, and chronological splits."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbcast.functions.times import (
    DAYS_PER_WEEK,
    HOURS_PER_DAY,
    HOURS_PER_WEEK,
    calendar_features,
    hour_start,
)
from curbcast.operators.counts import SERIES_KEYS, total_trips
from curbcast.operators.series import hour_number
from curbcast.study import SIDES, SPLITS, TRAIN, DateRange, Side, Study

FEATURES = (
    "dayofweek",
    "month",
    "is_weekend",
    "trip_count_lag1",
    "trip_count_lag7",
    "rolling_avg",
)


@dataclass(frozen=True)
class FeatureConfig:
    """Controls whether features may use same-day or future data."""

    rolling_includes_day: bool
    fill_from_training_only: bool


# The rolling mean includes the target, and this leakage makes test scores optimistic.
STANDARD_CONFIG = FeatureConfig(
    rolling_includes_day=True, fill_from_training_only=False
)
# Validation and test features use only past counts.
LEAK_FREE_CONFIG = FeatureConfig(
    rolling_includes_day=False, fill_from_training_only=True
)
# For the final fit on all rows: features are defined the same way as at inference time.
INFERENCE_CONFIG = FeatureConfig(
    rolling_includes_day=False, fill_from_training_only=False
)


def training_mean(study: Study, keys: Sequence[str] = SERIES_KEYS) -> Column:
    """Return each series' mean count over its training rows, or 0 if it has none."""
    training_count = F.when(
        F.col("trip_date") < study.validation_start, F.col("trip_count")
    )
    return F.zeroifnull(F.avg(training_count).over(Window.partitionBy(*keys)))


def daily_features(
    daily: DataFrame,
    study: Study,
    config: FeatureConfig = STANDARD_CONFIG,
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Build the daily feature table: the keys, ``trip_date``, ``trip_count``, ``FEATURES`` and ``split``.

    Lags and the seven-row rolling mean are row-based, so they skip missing days. Apply ``series.fill_missing_days``
    first to make them calendar-based. Features with too little history are imputed with the series mean, so none is null.
    """
    series_window = Window.partitionBy(*keys)
    date_window = series_window.orderBy("trip_date")
    fill_value = (
        training_mean(study, keys)
        if config.fill_from_training_only
        else F.avg("trip_count").over(series_window)
    )
    frame_end = 0 if config.rolling_includes_day else -1
    rolling_mean = F.avg("trip_count").over(
        date_window.rowsBetween(frame_end - DAYS_PER_WEEK + 1, frame_end)
    )
    history_features = {
        "trip_count_lag1": F.lag("trip_count", 1).over(date_window),
        "trip_count_lag7": F.lag("trip_count", DAYS_PER_WEEK).over(date_window),
        "rolling_avg": F.when(
            F.row_number().over(date_window) + frame_end >= DAYS_PER_WEEK, rolling_mean
        ),
    }
    return daily.select(*keys, "trip_date", "trip_count").withColumns(
        {
            **calendar_features("trip_date"),
            **{
                name: F.coalesce(value.cast("double"), fill_value)
                for name, value in history_features.items()
            },
            "split": study.split(),
        }
    )


def hourly_features(zone_hours: DataFrame, period: DateRange) -> DataFrame:
    """Build time-based lag features for each hour with a trip. Lags that fall before the period are null.

    Range frames over the hour number look up earlier hours directly, so empty hours need no rows.
    """
    hour_window = Window.partitionBy(*SERIES_KEYS).orderBy("hour_no")

    def sum_trips_between(frame_start: int, frame_end: int) -> Column:
        return F.zeroifnull(
            F.sum("trip_count").over(hour_window.rangeBetween(frame_start, frame_end))
        )

    def null_if_before_period(lookback_hours: int, value: Column) -> Column:
        return F.when(F.col("hour_no") >= lookback_hours, value)

    # Subtract running sums: Spark updates them in constant time, but recomputes a sliding frame for every row.
    unbounded = Window.unboundedPreceding
    prior_week_trips = sum_trips_between(unbounded, -1) - sum_trips_between(
        unbounded, -HOURS_PER_WEEK - 1
    )
    return zone_hours.withColumn("hour_no", hour_number(period)).select(
        *SERIES_KEYS,
        hour_start(F.col("trip_date"), F.col("hour_of_day")).alias("hour_start"),
        "trip_count",
        "hour_of_day",
        F.weekday("trip_date").alias("dayofweek"),
        *[
            null_if_before_period(hours, sum_trips_between(-hours, -hours)).alias(
                f"lag_{hours}h"
            )
            for hours in (1, HOURS_PER_DAY, HOURS_PER_WEEK)
        ],
        null_if_before_period(HOURS_PER_WEEK, prior_week_trips / HOURS_PER_WEEK).alias(
            "prior_week_avg"
        ),
    )


def summarise_splits(
    daily: DataFrame, study: Study, sides: Sequence[Side] = SIDES
) -> DataFrame:
    """Summarise the size, zone count and time range of every split, including empty ones.

    ``daily`` must include ``first_ts`` and ``last_ts``. ``unseen_zones`` counts zones absent from the training split.
    """
    zone_stats = daily.groupBy(*SERIES_KEYS, study.split().alias("split")).agg(
        F.count("*").alias("row_count"),
        total_trips(),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )
    is_unseen = ~F.bool_or(F.col("split") == TRAIN).over(
        Window.partitionBy(*SERIES_KEYS)
    )
    all_splits = (
        daily.sparkSession.range(1, numPartitions=1)
        .select(F.explode(F.lit([side.name for side in sides])).alias("side"))
        .withColumn("split", F.explode(F.lit(list(SPLITS))))
    )
    return (
        zone_stats.withColumn("unseen", is_unseen)
        .unionByName(all_splits, allowMissingColumns=True)
        .groupBy("side", "split")
        .agg(
            F.zeroifnull(F.sum("row_count")).alias("row_count"),
            F.zeroifnull(F.sum("trip_count")).alias("trip_count"),
            F.count("zone_id").alias("zone_count"),
            F.count_if("unseen").alias("unseen_zones"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
    )
