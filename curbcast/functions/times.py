"""Expressions for wall-clock timestamps and calendar fields.

Trip timestamps have no time zone. ``date_trunc``, ``timestampdiff`` and ``date_format`` would first convert them
to the session time zone, which may have DST gaps, so these helpers avoid those functions.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
SATURDAY = DAY_NAMES.index("Saturday")
DAYS_PER_WEEK = len(DAY_NAMES)
HOURS_PER_DAY = 24
HOURS_PER_WEEK = DAYS_PER_WEEK * HOURS_PER_DAY


def wall_clock(moment: date | str) -> Column:
    """Return a ``timestamp_ntz`` literal, interpreting a date as midnight."""
    return F.lit(str(moment)).cast("timestamp_ntz")


def date_of(time_col: str) -> Column:
    return F.col(time_col).cast("date")


def month_start(time_col: str) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return F.trunc(date_of(time_col), "month")


def month_label(date_col: str) -> Column:
    """Format a date as ``YYYY-MM``."""
    return F.format_string("%04d-%02d", F.year(date_col), F.month(date_col))


def hour_start(day: Column, hour: Column) -> Column:
    """Return the timestamp ``hour`` hours after midnight on ``day``."""
    return day.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), hour)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock difference in fractional seconds."""
    return (end - start).cast("decimal(20,6)").cast("double")


def is_weekend(date_col: str) -> Column:
    """Return 1 for Saturday and Sunday, otherwise 0."""
    return (F.weekday(date_col) >= SATURDAY).cast("int")


def day_name(weekday_col: str) -> Column:
    """Return the English name for a weekday number (Monday is 0)."""
    return F.lit(list(DAY_NAMES))[F.col(weekday_col)]


def calendar_features(date_col: str) -> dict[str, Column]:
    """Return the demand models' calendar features, computed identically for past and future dates."""
    return {
        "dayofweek": F.weekday(date_col),
        "month": F.month(date_col),
        "is_weekend": is_weekend(date_col),
    }


def date_spine(start_date: Column, end_date: Column) -> Column:
    """Return the array of dates from ``start_date`` to ``end_date`` inclusive, empty if ``end_date`` is earlier."""
    days = F.datediff(end_date, start_date)
    offsets = F.when(days >= 0, F.sequence(F.lit(0), days)).otherwise(
        F.array().cast("array<int>")
    )
    return F.transform(offsets, lambda offset: F.date_add(start_date, offset))
