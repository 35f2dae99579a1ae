"""Time series of counts: gap filling, anomaly detection, trends and smoothing.

A series has at most one row per day or hour of the study period, regardless of trip volume. Window partitions
are therefore small and similar in size, even for the busiest zone.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbcast.functions.numbers import array_mean
from curbcast.functions.times import DAYS_PER_WEEK, HOURS_PER_DAY, date_spine
from curbcast.operators.counts import SERIES_KEYS
from curbcast.session import repartition_across_cores
from curbcast.study import DateRange, Study


def day_number(period: DateRange) -> Column:
    """Return the number of days from the start of the period to ``trip_date``."""
    return F.datediff("trip_date", F.lit(period.first_day))


def hour_number(period: DateRange) -> Column:
    """Return the wall-clock hours from the start of the period to ``hour_of_day`` on ``trip_date``."""
    return day_number(period) * HOURS_PER_DAY + F.col("hour_of_day")


def fill_missing_steps(
    counts: DataFrame, keys: Sequence[str], step: Column, num_steps: int
) -> DataFrame:
    """Fill gaps so each series has every ``step`` from 0 to ``num_steps - 1``, with ``trip_count`` 0 on new rows.

    Each row is exploded to cover the gap after it, and the first row of a series also covers the gap before it.
    This avoids a calendar join, and downstream windows over the same keys reuse this shuffle.
    """
    step_window = Window.partitionBy(*keys).orderBy("seen")
    observed_step = F.col("seen")
    step_ranges = repartition_across_cores(
        counts.select(*keys, step.alias("seen"), "trip_count"), *keys
    ).withColumns(
        {
            "first": F.when(F.row_number().over(step_window) == 1, 0).otherwise(
                observed_step
            ),
            "last": F.lead(observed_step, default=num_steps).over(step_window) - 1,
        }
    )
    filled = step_ranges.withColumn("step", F.explode(F.sequence("first", "last")))
    count = F.when(F.col("step") == observed_step, F.col("trip_count")).otherwise(0)
    return filled.select(*keys, "step", count.alias("trip_count"))


def fill_missing_days(
    daily: DataFrame, period: DateRange, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Fill gaps so each series covers every day of the period, with ``trip_count`` 0 on missing days."""
    filled = fill_missing_steps(daily, keys, day_number(period), period.days)
    return filled.select(
        *keys,
        F.date_add(F.lit(period.first_day), "step").alias("trip_date"),
        "trip_count",
    )


def find_anomalies(filled_daily: DataFrame, weeks: int, threshold: float) -> DataFrame:
    """Find days in gap-filled series that deviate from the same weekday's mean over the previous ``weeks`` weeks.

    The standard deviation of a count is roughly the square root of its mean, so ``score`` is measured in that unit.
    Adding 1 under the square root keeps a single trip in an idle zone from being flagged as a spike.
    """
    date_window = Window.partitionBy(*SERIES_KEYS).orderBy("trip_date")
    weekly_lags = [
        F.lag("trip_count", DAYS_PER_WEEK * week).over(date_window)
        for week in range(1, weeks + 1)
    ]
    return (
        filled_daily.withColumn("expected", sum(weekly_lags) / weeks)
        .withColumn(
            "score",
            (F.col("trip_count") - F.col("expected")) / F.sqrt(F.col("expected") + 1),
        )
        .filter(F.abs("score") >= threshold)
        .withColumn("direction", F.when(F.col("score") > 0, "spike").otherwise("drop"))
    )


def weekday_day_counts(date_range: DateRange) -> Column:
    """Return an array of how often each weekday occurs in a date range, starting with Monday."""
    weekdays = [day.weekday() for day in date_range.dates()]
    return F.lit([weekdays.count(weekday) for weekday in range(DAYS_PER_WEEK)])


def fit_trends(filled_daily: DataFrame, study: Study) -> DataFrame:
    """Fit each gap-filled series by least squares, with one intercept per weekday and a shared ``slope``.

    Centring counts and days within each weekday removes the intercepts and leaves a simple linear regression,
    so all series can be fitted with window sums. ``horizon_mean`` is the mean prediction over the horizon.
    """
    series_window = Window.partitionBy(*SERIES_KEYS)
    weekday_window = Window.partitionBy(*SERIES_KEYS, "weekday")
    weekday_stats = filled_daily.withColumns(
        {"weekday": F.weekday("trip_date"), "day": day_number(study.period)}
    )
    weekday_stats = weekday_stats.withColumns(
        {
            "weekday_count": F.avg("trip_count").over(weekday_window),
            "weekday_day": F.avg("day").over(weekday_window),
            "weekday_rows": F.count("*").over(weekday_window),
        }
    )
    dy = F.col("trip_count") - F.col("weekday_count")
    dt = F.col("day") - F.col("weekday_day")
    slope = F.zeroifnull(
        F.try_divide(
            F.sum(dy * dt).over(series_window), F.sum(dt * dt).over(series_window)
        )
    )
    fitted = weekday_stats.withColumn("slope", slope)

    horizon = study.horizon
    horizon_midpoint = (horizon.first_day - study.period.first_day).days + (
        horizon.days - 1
    ) / 2
    midpoint_prediction = F.col("weekday_count") + F.col("slope") * (
        horizon_midpoint - F.col("weekday_day")
    )
    weight = F.try_divide(
        weekday_day_counts(horizon)[F.col("weekday")],
        F.col("weekday_rows") * horizon.days,
    )
    return fitted.groupBy(*SERIES_KEYS).agg(
        F.avg("trip_count").alias("mean_daily"),
        F.max("slope").alias("slope"),
        F.sqrt(F.avg((dy - F.col("slope") * dt) ** 2)).alias("rmse"),
        F.sum(midpoint_prediction * weight).alias("horizon_mean"),
    )


def smooth_and_forecast(
    filled_daily: DataFrame,
    period: DateRange,
    test_start: date,
    level_gain: float,
    weekday_gain: float,
    horizon_days: int,
) -> DataFrame:
    """Forecast ``horizon_days`` days after the period using exponential smoothing with additive weekly seasonality.

    The first week initializes the level and the weekday offsets. Each later day's error then updates the level,
    scaled by ``level_gain``, and that weekday's offset, scaled by ``weekday_gain``. ``test_mae`` is the mean
    absolute one-day-ahead error from ``test_start`` onward.
    """
    if period.days < DAYS_PER_WEEK:
        raise ValueError("Smoothing needs a period of at least one week")

    def build_state(level: Column, offsets: Column, test_error: Column) -> Column:
        return F.struct(
            level.alias("level"),
            offsets.alias("offsets"),
            test_error.alias("test_error"),
        )

    # Rotate the offsets so that the first one always applies to the next day.
    def update_state(state: Column, day: Column) -> Column:
        error = day.trip_count - (state.level + state.offsets[0])
        rotated_offsets = F.array_append(
            F.slice(state.offsets, 2, DAYS_PER_WEEK - 1),
            state.offsets[0] + weekday_gain * error,
        )
        abs_test_error = F.when(day.trip_date >= test_start, F.abs(error)).otherwise(
            0.0
        )
        return build_state(
            state.level + level_gain * error,
            rotated_offsets,
            state.test_error + abs_test_error,
        )

    histories = filled_daily.groupBy(*SERIES_KEYS).agg(
        F.sort_array(F.collect_list(F.struct("trip_date", "trip_count"))).alias(
            "history"
        )
    )
    first_week = F.slice("history", 1, DAYS_PER_WEEK).trip_count
    remaining_days = F.slice("history", DAYS_PER_WEEK + 1, period.days)
    level = array_mean(first_week)
    initial_state = build_state(
        level, F.transform(first_week, lambda count: count - level), F.lit(0.0)
    )
    test_days = DateRange(
        max(test_start, period.first_day + timedelta(DAYS_PER_WEEK)), period.last_day
    ).days

    forecast_start = F.lit(period.last_day + timedelta(days=1))
    forecast_rows = histories.select(
        *SERIES_KEYS,
        F.aggregate(remaining_days, initial_state, update_state).alias("final"),
    ).withColumn(
        "forecast_date",
        F.explode(
            date_spine(forecast_start, F.date_add(forecast_start, horizon_days - 1))
        ),
    )
    offset = F.col("final.offsets")[
        F.datediff("forecast_date", forecast_start) % DAYS_PER_WEEK
    ]
    return forecast_rows.select(
        *SERIES_KEYS,
        "forecast_date",
        (F.col("final.level") + offset).alias("prediction"),
        F.try_divide("final.test_error", F.lit(test_days)).alias("test_mae"),
    )
