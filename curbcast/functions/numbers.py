"""Scaling functions for map styling, and regression metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Flow map line widths for the lowest and highest counts. The default applies when all counts are equal.
MIN_LINE_WIDTH = 0.5
MAX_LINE_WIDTH = 5.0
DEFAULT_LINE_WIDTH = 1.0


def intensity(value: Column, low: Column, high: Column) -> Column:
    """Min-max scale a value to a colour intensity, clamped to [0, 1]; return 0 if ``low`` equals ``high``."""
    scaled = F.coalesce(F.try_divide(value - low, high - low), F.lit(0.0))
    return F.least(F.greatest(scaled, F.lit(0.0)), F.lit(1.0))


def line_width(count: Column, low: Column, high: Column) -> Column:
    """Linearly interpolate a flow's line width between the lowest and highest counts."""
    extra_width = F.try_divide(
        (MAX_LINE_WIDTH - MIN_LINE_WIDTH) * (count - low), high - low
    )
    return F.coalesce(MIN_LINE_WIDTH + extra_width, F.lit(DEFAULT_LINE_WIDTH))


def array_mean(values: Column) -> Column:
    """Return the mean of an array, summed from left to right, or null if it is empty."""
    return F.try_divide(
        F.aggregate(values, F.lit(0.0), lambda total, value: total + value),
        F.size(values),
    )


def mean_absolute_error(
    actual: str = "trip_count", predicted: str = "prediction"
) -> Column:
    return F.avg(F.abs(F.col(actual) - F.col(predicted)))


def mean_squared_error(
    actual: str = "trip_count", predicted: str = "prediction"
) -> Column:
    error = F.col(actual).cast("double") - F.col(predicted)
    return F.avg(error * error)


def root_mean_squared_error(
    actual: str = "trip_count", predicted: str = "prediction"
) -> Column:
    return F.sqrt(mean_squared_error(actual, predicted))


def r_squared(actual: str = "trip_count", predicted: str = "prediction") -> Column:
    """Return the coefficient of determination, or null if the actual values are all equal."""
    unexplained_fraction = F.try_divide(
        mean_squared_error(actual, predicted), F.var_pop(actual)
    )
    return F.when(F.min(actual) < F.max(actual), 1 - unexplained_fraction)
