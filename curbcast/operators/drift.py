"""Data drift detection: compare new monthly files with a baseline to see when models need retraining."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbcast.functions.keys import zone_number
from curbcast.operators.counts import PAIR_KEYS

_DIMENSIONS = ("pickup_zone", "dropoff_zone", "flow", "weekday_hour")
_CATEGORY_KEYS = ["dimension", "major", "minor"]


def measure_drift(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Compute new and lost category counts and ``distance`` from the baseline, per ``file_month`` and ``dimension``.

    ``distance`` is the total variation distance between the two distributions: the share of trips that would have
    to change category to make them equal. It is the sum of the positive share differences, so categories missing
    from a month need no rows. Trips without a pickup timestamp are excluded, and an empty baseline gives no rows.
    """
    expected = _category_distribution(baseline).toDF(
        *_CATEGORY_KEYS, "usual_trips", "usual_share"
    )
    totals = expected.groupBy("dimension").agg(
        F.sum("usual_trips").alias("baseline_trips"), F.count("*").alias("known")
    )
    is_new = F.isnull("usual_trips")
    joined = (
        _category_distribution(current, "file_month")
        .join(expected, _CATEGORY_KEYS, "left")
        .join(totals, "dimension")
    )
    drift = joined.groupBy("file_month", "dimension", "baseline_trips").agg(
        F.sum("count").alias("month_trips"),
        F.count_if(is_new).alias("new_categories"),
        F.sum(F.when(is_new, F.col("count")).otherwise(0)).alias("new_trips"),
        (F.max("known") - F.count_if(~is_new)).alias("lost_categories"),
        F.sum(
            F.greatest(F.col("share") - F.zeroifnull("usual_share"), F.lit(0.0))
        ).alias("distance"),
    )
    return drift.withColumn("dimension", F.lit(list(_DIMENSIONS))[F.col("dimension")])


def _category_distribution(trips: DataFrame, *keys: str) -> DataFrame:
    """Compute the ``count`` and ``share`` of every category in one scan. A category is a pair of integers."""
    origin, destination = map(zone_number, PAIR_KEYS)
    weekday = F.weekday("pickup_ts").cast("bigint")
    hour = F.hour("pickup_ts").cast("bigint")
    categories = [
        (origin, origin),
        (destination, destination),
        (origin, destination),
        (weekday, hour),
    ]
    exprs = [expr for i, pair in enumerate(categories) for expr in (F.lit(i), *pair)]
    filtered = trips.filter(F.isnotnull("pickup_ts"))
    counts = filtered.select(
        *keys, F.stack(F.lit(len(categories)), *exprs).alias(*_CATEGORY_KEYS)
    ).groupBy(*keys, *_CATEGORY_KEYS)
    total = F.sum("count").over(Window.partitionBy(*keys, "dimension"))
    return counts.count().withColumn("share", F.col("count") / total)
