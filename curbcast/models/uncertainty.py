"""Prediction intervals calibrated on the errors of the same forecasting method on held-out dates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbcast.functions.times import month_label
from curbcast.models.rollout import (
    explode_daily_predictions,
    forecast_from_origins,
    forecast_horizon,
    with_actuals,
)
from curbcast.models.store import Models
from curbcast.operators.counts import SERIES_KEYS
from curbcast.operators.demand import ALL
from curbcast.sources.workspace import materialize
from curbcast.study import TEST, VALIDATION, DateRange, Study

_MIN_ERRORS_PER_CLASS = 30
_SIZE_CLASSES = 3
_DAYS_PER_MONTH = 30
_BACKTEST_STRIDE_DAYS = 14
_SAMPLING_QUANTILES = [(step + 0.5) / 50 for step in range(50)]


def _interval_quantiles(coverage: float) -> list[float]:
    if not 0 < coverage < 1:
        raise ValueError("Coverage must lie between 0 and 1")
    return [(1 - coverage) / 2, (1 + coverage) / 2]


def _with_quantiles(
    df: DataFrame,
    errors: DataFrame,
    error_col: str,
    levels: Sequence[float],
    group_cols: Sequence[str] = ("side",),
) -> DataFrame:
    """Add ``error_col`` as an array of that column's quantiles in ``errors``, by ``group_cols`` and ``size_class``.

    A size class with too few errors falls back to its whole group. If the group has none, the quantiles are 0.
    """
    quantiles = F.percentile_approx(error_col, list(levels))
    has_min_samples = F.count(error_col) >= _MIN_ERRORS_PER_CLASS
    by_class = errors.groupBy(*group_cols, "size_class").agg(
        F.when(has_min_samples, quantiles).alias("of_class")
    )
    by_group = errors.groupBy(*group_cols).agg(quantiles.alias("of_pool"))
    return (
        df.join(by_class, [*group_cols, "size_class"], "left")
        .join(by_group, list(group_cols), "left")
        .withColumn(
            error_col,
            F.coalesce("of_class", "of_pool", F.array_repeat(F.lit(0.0), len(levels))),
        )
        .drop("of_class", "of_pool")
    )


def next_day_intervals(predictions: DataFrame, coverage: float) -> DataFrame:
    """Return the test rows with ``lower_bound`` and ``upper_bound``, calibrated on the validation rows.

    Errors are scaled by sqrt(prediction + 1) and binned by prediction magnitude. Bounds are rounded because
    counts are integers, but may be fractional where they are widened to include the prediction.
    """
    prediction = F.col("prediction")
    scale = F.sqrt(prediction + 1)
    binned = predictions.withColumn("size_class", F.floor(F.log2(prediction + 1)))
    errors = binned.filter(F.col("split") == VALIDATION).withColumn(
        "error", (F.col("trip_count") - prediction) / scale
    )
    calibrated = _with_quantiles(
        binned.filter(F.col("split") == TEST),
        errors,
        "error",
        _interval_quantiles(coverage),
    )
    lower, upper = (
        F.round(prediction + scale * F.col("error")[tail]) for tail in (0, 1)
    )
    bounds = {
        "lower_bound": F.least(F.greatest(lower, F.lit(0.0)), prediction),
        "upper_bound": F.greatest(upper, prediction),
    }
    return calibrated.withColumns(bounds).drop("size_class", "error")


def horizon_bands(
    daily_counts: DataFrame,
    models: Models,
    study: Study,
    coverage: float,
    top_n: int,
    num_draws: int,
    seed: int = 0,
) -> DataFrame:
    """Estimate prediction intervals and hotspot probabilities per series and ``period`` (horizon month or "all").

    The models, which must not have seen data after the training dates, are backtested on the later dates with a
    new forecast origin every two weeks. Predicted and actual means are compared over single months for the
    monthly periods, and over several months for "all". The magnitude of these relative errors is fitted as a
    function of lead time and extrapolated to the horizon. Their quantiles among zones of similar volume then give
    ``lower_bound`` and ``upper_bound`` around ``pred_trip_count``.

    ``hotspot_chance`` is the fraction of ``num_draws`` Monte Carlo draws in which the zone ranks in the ``top_n``
    when each forecast is perturbed by a sampled error. Error common to all zones cannot change their ranking, so
    it is removed before sampling. ``daily_counts`` is read several times, so materialize it first.
    """
    series_means = daily_counts.groupBy(*SERIES_KEYS).agg(
        F.avg("trip_count").alias("level")
    )
    size_class = F.ntile(_SIZE_CLASSES).over(
        Window.partitionBy("side").orderBy("level", "zone_id")
    )
    size_classes = series_means.select(*SERIES_KEYS, size_class.alias("size_class"))

    errors = materialize(
        _backtest_errors(daily_counts, models, study).join(
            size_classes, list(SERIES_KEYS)
        )
    )
    error_growth = materialize(_fit_error_growth(errors))
    scale = F.coalesce(
        F.col("base") + F.col("slope") * F.sqrt("days_ahead"), F.lit(0.0)
    )
    scaled_errors = {name: F.try_divide(name, scale) for name in ("error", "own_error")}
    errors = materialize(errors.join(error_growth, "side").withColumns(scaled_errors))

    days_ahead = F.datediff("forecast_date", F.lit(study.period.last_day))
    forecasts = (
        explode_daily_predictions(forecast_horizon(daily_counts, models, study.horizon))
        .withColumn(
            "period", F.explode(F.array(month_label("forecast_date"), F.lit(ALL)))
        )
        .groupBy(
            *SERIES_KEYS,
            "period",
            "history_mean",
            (F.col("period") == ALL).alias("spans_months"),
        )
        .agg(
            F.avg("prediction").alias("pred_trip_count"),
            F.greatest(F.avg(days_ahead), F.lit(1)).alias("days_ahead"),
        )
        .join(size_classes, list(SERIES_KEYS))
        .join(error_growth, "side", "left")
    )
    forecasts = _with_quantiles(
        forecasts,
        errors,
        "error",
        _interval_quantiles(coverage),
        ["side", "spans_months"],
    )
    forecasts = _with_quantiles(
        forecasts, errors, "own_error", _SAMPLING_QUANTILES, ["side", "spans_months"]
    )

    prediction = F.col("pred_trip_count")
    lower, upper = (
        F.expm1(_clipped_log1p(prediction) + scale * F.col("error")[tail])
        for tail in (0, 1)
    )
    idx = F.pmod(
        F.xxhash64(F.lit(seed), *SERIES_KEYS, "period", "draw"),
        F.lit(len(_SAMPLING_QUANTILES)),
    ).cast("int")
    samples = forecasts.withColumn(
        "draw", F.explode(F.sequence(F.lit(1), F.lit(num_draws)))
    ).select(
        *SERIES_KEYS,
        "period",
        "history_mean",
        F.least(F.greatest(lower, F.lit(0.0)), prediction).alias("lower_bound"),
        prediction,
        F.greatest(upper, prediction).alias("upper_bound"),
        "draw",
        (_clipped_log1p(prediction) + scale * F.col("own_error")[idx]).alias("outcome"),
    )
    rank = F.row_number().over(
        Window.partitionBy("side", "period", "draw").orderBy(
            F.desc("outcome"), "zone_id"
        )
    )
    return (
        samples.withColumn("leads", (rank <= top_n).cast("int"))
        .groupBy(
            *SERIES_KEYS,
            "period",
            "history_mean",
            "lower_bound",
            "pred_trip_count",
            "upper_bound",
        )
        .agg(F.avg("leads").alias("hotspot_chance"))
    )


def _clipped_log1p(count: Column) -> Column:
    return F.log1p(F.greatest(count, F.lit(0.0)))


def _backtest_errors(
    daily_counts: DataFrame, models: Models, study: Study
) -> DataFrame:
    """Compute each backtest forecast's log ``error`` per month, and overall if it ``spans_months``."""
    holdout = DateRange(study.validation_start, study.period.last_day)
    forecasts = forecast_from_origins(
        daily_counts, models, holdout.dates()[::_BACKTEST_STRIDE_DAYS], holdout.days
    )
    spans_months = F.date_add("first_day", 2 * _DAYS_PER_MONTH) <= holdout.last_day
    error = _clipped_log1p(F.avg("trip_count")) - _clipped_log1p(F.avg("prediction"))
    # The models only cover days with trips, so evaluate them on those days.
    return (
        with_actuals(explode_daily_predictions(forecasts), daily_counts)
        .filter(F.col("trip_count") > 0)
        .withColumn(
            "month_no",
            F.explode(F.array(F.floor(F.col("step") / _DAYS_PER_MONTH), F.lit(None))),
        )
        .filter(F.isnotnull("month_no") | spans_months)
        .groupBy(
            *SERIES_KEYS,
            "first_day",
            "month_no",
            F.isnull("month_no").alias("spans_months"),
        )
        .agg(error.alias("error"), F.avg(F.col("step") + 1).alias("days_ahead"))
        .withColumn(
            "shared_error",
            F.avg("error").over(Window.partitionBy("side", "first_day", "month_no")),
        )
        .withColumn("own_error", F.col("error") - F.col("shared_error"))
    )


def _fit_error_growth(errors: DataFrame) -> DataFrame:
    """Fit the absolute monthly error per side as ``base`` + ``slope`` * sqrt(days ahead), as in a random walk."""
    abs_error = F.abs("error")
    sqrt_days = F.sqrt("days_ahead")
    slope = F.least(
        F.greatest(F.regr_slope(abs_error, sqrt_days), F.lit(0.0)),
        F.avg(abs_error) / F.avg(sqrt_days),
    )
    monthly_errors = errors.filter(~F.col("spans_months")).groupBy("side")
    return monthly_errors.agg(
        (F.avg(abs_error) - slope * F.avg(sqrt_days)).alias("base"),
        slope.alias("slope"),
    )
