"""One-step-ahead models for long or high-cardinality series: ridge regression on lag and rolling features.

Hourly and per-pair series are mostly small counts around a slowly drifting level. A linear combination of rolling
means predicts them well, extrapolates to levels unseen in training, and can be fitted in a single pass.

A single volume spike would dominate both the rolling means and a least-squares fit. The models therefore use
``log_count``, which is log(1 + count). This limits the influence of outliers without clipping any counts.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from curbcast.functions.times import (
    DAYS_PER_WEEK,
    HOURS_PER_DAY,
    HOURS_PER_WEEK,
    hour_start,
    is_weekend,
)
from curbcast.operators.series import fill_missing_steps, hour_number
from curbcast.study import TRAIN, VALIDATION, Study

# Candidate L2 penalties, relative to each feature's mean square.
RIDGE_PENALTIES = (1e-6, 1e-4, 1e-3, 1e-2, 1e-1)


def fit_and_predict(
    df: DataFrame, feature_cols: Sequence[str], study: Study
) -> DataFrame:
    """Fit to ``log_count`` and replace ``feature_cols`` with ``split`` and a non-negative count ``prediction``.

    One aggregation computes the second-moment matrix of the features and target for each split. The training
    moments give the weights for each penalty and the validation moments give their error, so tuning needs no
    extra scan. The best weights are applied as a column expression. ``df`` is evaluated twice in total.
    """
    terms = [
        F.lit(1.0),
        *[F.col(name).cast("double") for name in (*feature_cols, "log_count")],
    ]
    row_idx, col_idx = np.triu_indices(len(terms))
    df = df.withColumn("split", study.split())
    products = F.array(*[F.avg(terms[i] * terms[j]) for i, j in zip(row_idx, col_idx)])
    moments = {}
    for split, means in (
        df.filter(F.col("split").isin(TRAIN, VALIDATION))
        .groupBy("split")
        .agg(products)
        .collect()
    ):
        moments[split] = np.empty((len(terms), len(terms)))
        moments[split][row_idx, col_idx] = moments[split][col_idx, row_idx] = means
    if not moments and df.isEmpty():
        return df.withColumn("prediction", F.lit(0.0)).drop(*feature_cols)
    if TRAIN not in moments:
        raise ValueError(
            "There are no training rows: no trips lie in the training period"
        )

    def compute_validation_mse(weights: np.ndarray) -> float:
        residual_coefs = np.append(weights, -1.0)
        return residual_coefs @ moments.get(VALIDATION, moments[TRAIN]) @ residual_coefs

    weights = min(
        (_solve_ridge(moments[TRAIN], penalty) for penalty in RIDGE_PENALTIES),
        key=compute_validation_mse,
    )
    prediction = sum(float(weight) * term for weight, term in zip(weights, terms))
    return df.withColumn("prediction", _log_to_mean_count(prediction)).drop(
        *feature_cols
    )


def _solve_ridge(moments: np.ndarray, penalty: float) -> np.ndarray:
    """Solve for the unpenalized intercept and the weights. The target is the last row and column of ``moments``."""
    gram, target = moments[:-1, :-1], moments[:-1, -1]
    penalties = np.diag([0.0, *(penalty * gram.diagonal()[1:])])
    return np.linalg.lstsq(gram + penalties, target, rcond=None)[0]


def _with_log_count(df: DataFrame) -> DataFrame:
    return df.withColumn("log_count", F.log1p("trip_count"))


def _log_to_mean_count(log_count: Column) -> Column:
    """Invert the log transform. The second term corrects the downward bias from averaging on the log scale."""
    uncorrected = F.expm1(F.greatest(log_count, F.lit(0.0)))
    return uncorrected + uncorrected / (2 * uncorrected + 2)


def _trailing_mean(
    window: WindowSpec, num_rows: int | None = None, value_col: str = "log_count"
) -> Column:
    """Return the mean over the preceding ``num_rows`` rows (all by default), or 0 if there are none."""
    start = Window.unboundedPreceding if num_rows is None else -num_rows
    return F.zeroifnull(F.avg(value_col).over(window.rowsBetween(start, -1)))


def predict_next_day(
    daily_counts: DataFrame, keys: Sequence[str], study: Study
) -> DataFrame:
    """Predict each row of the daily series from its weekday and the series' earlier counts."""
    series_window = Window.partitionBy(*keys).orderBy("trip_date")
    weekday_window = Window.partitionBy(*keys, F.weekday("trip_date")).orderBy(
        "trip_date"
    )
    features = {
        "last_count": F.lag("log_count", 1, 0).over(series_window),
        "week_mean": _trailing_mean(series_window, DAYS_PER_WEEK),
        "month_mean": _trailing_mean(series_window, 4 * DAYS_PER_WEEK),
        "series_mean": _trailing_mean(series_window),
        "weekday_mean": _trailing_mean(weekday_window),
    }
    weekday_factor = (F.col("weekday_mean") + 1) / (F.col("series_mean") + 1)
    # Weekday seasonality is noisy in low-volume series; the +1 smoothing shrinks their factor towards 1.
    scaled = {
        f"{name}_for_weekday": F.col(name) * weekday_factor
        for name in ("week_mean", "series_mean")
    }
    df = _with_log_count(daily_counts.select(*keys, "trip_date", "trip_count"))
    return fit_and_predict(
        df.withColumns(features).withColumns(scaled), [*features, *scaled], study
    )


def predict_next_hour(hourly_counts: DataFrame, study: Study) -> DataFrame:
    """Predict every hour of the period for each zone of one side, using seasonality and earlier counts."""
    period = study.period
    gap_filled = (
        fill_missing_steps(
            hourly_counts, ["zone_id"], hour_number(period), period.days * HOURS_PER_DAY
        )
        .withColumn("hour_start", hour_start(F.lit(period.first_day), F.col("step")))
        .withColumn("trip_date", F.col("hour_start").cast("date"))
    )

    def zone_window(*partition_cols: Column) -> WindowSpec:
        return Window.partitionBy("zone_id", *partition_cols).orderBy("step")

    seasonal_window = zone_window(
        F.col("step") % HOURS_PER_DAY, is_weekend("trip_date")
    )
    seasonal_means = {
        "usual": _trailing_mean(seasonal_window),
        "usual_lately": _trailing_mean(seasonal_window, 2 * DAYS_PER_WEEK),
        "usual_for_weekday": _trailing_mean(
            zone_window(F.col("step") % HOURS_PER_WEEK)
        ),
    }

    def scale_to_recent_level(hours: int) -> Column:
        level_ratio = (_trailing_mean(zone_window(), hours) + 1) / (
            _trailing_mean(zone_window(), hours, "usual") + 1
        )
        return F.col("usual") * level_ratio

    scaled = {
        f"at_{hours}h_pace": scale_to_recent_level(hours)
        for hours in (1, 3, HOURS_PER_DAY)
    }
    df = (
        _with_log_count(gap_filled)
        .withColumns(seasonal_means)
        .withColumns(scaled)
        .drop("step")
    )
    return fit_and_predict(df, [*seasonal_means, *scaled], study)
