"""Trip duration and concurrency metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbcast.functions.keys import zone_keys, zone_pair
from curbcast.functions.times import (
    HOURS_PER_DAY,
    hour_start,
    seconds_between,
    wall_clock,
)
from curbcast.operators.counts import PAIR_KEYS, total_trips, trip_count
from curbcast.operators.joins import broadcast_if_small
from curbcast.sources.workspace import materialize
from curbcast.study import DateRange

# Output column -> quantile as (numerator, denominator).
TRAVEL_TIME_QUANTILES = {"median_seconds": (1, 2), "p90_seconds": (9, 10)}

_BANDS_PER_DOUBLING = 16
_SLICES_PER_BAND = 4096
_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_MINUTE = 60 * _MICROS_PER_SECOND
_MICROS_PER_HOUR = 60 * _MICROS_PER_MINUTE


def trips_with_positive_duration(trips: DataFrame) -> DataFrame:
    """Filter to trips that end after they start and add their duration as ``seconds``."""
    start = F.col("pickup_ts")
    end = F.col("dropoff_ts")
    return trips.filter(end > start).withColumn("seconds", seconds_between(start, end))


def exact_travel_times(trips: DataFrame) -> DataFrame:
    """Compute the exact minimum, median, 90th-percentile and maximum duration per zone pair.

    Sorting each pair's trips would send a hot key to a single task. Instead, the first scan builds a histogram
    of narrow duration bands, which gives each quantile's band and its rank within that band. The second scan
    counts trips per distinct duration in those bands only. Neither scan shuffles individual trips.
    """
    band = F.floor(F.log2("seconds") * _BANDS_PER_DOUBLING).alias("band")
    banded_trips = trips_with_positive_duration(trips).select(
        *zone_pair(), band, "seconds"
    )

    pair_window = Window.partitionBy(*PAIR_KEYS)
    cumulative_trips = F.sum("band_trips").over(pair_window.orderBy("band"))
    histogram = (
        banded_trips.groupBy(*PAIR_KEYS, "band")
        .agg(
            F.count("*").alias("band_trips"),
            F.min("seconds").alias("low"),
            F.max("seconds").alias("high"),
        )
        .select(
            *PAIR_KEYS,
            "band",
            "band_trips",
            (cumulative_trips - F.col("band_trips")).alias("shorter_trips"),
            F.sum("band_trips").over(pair_window).alias("pair_trips"),
            F.min("low").over(pair_window).alias("min_seconds"),
            F.max("high").over(pair_window).alias("max_seconds"),
        )
    )
    ranks_in_band = {
        name: F.expr(
            f"(pair_trips * {numerator} + {denominator - 1}) div {denominator} - shorter_trips"
        )
        for name, (numerator, denominator) in TRAVEL_TIME_QUANTILES.items()
    }
    has_quantile = F.exists(
        F.array(*ranks_in_band.values()),
        lambda rank: rank.between(1, F.col("band_trips")),
    )
    quantile_bands = broadcast_if_small(materialize(histogram.filter(has_quantile)))

    counts = (
        banded_trips.join(quantile_bands, [*PAIR_KEYS, "band"], "left_semi")
        .groupBy(*PAIR_KEYS, "band", "seconds")
        .agg(trip_count())
    )
    durations = _with_cumulative_band_counts(materialize(counts)).join(
        quantile_bands, [*PAIR_KEYS, "band"]
    )

    def duration_at_rank(rank: Column) -> Column:
        last_rank = F.col("last_place")
        return F.max(
            F.when(
                rank.between(last_rank - F.col("trip_count") + 1, last_rank),
                F.col("seconds"),
            )
        )

    summary = durations.groupBy(*PAIR_KEYS).agg(
        F.max("pair_trips").alias("trip_count"),
        F.max("min_seconds").alias("min_seconds"),
        *[duration_at_rank(rank).alias(name) for name, rank in ranks_in_band.items()],
        F.max("max_seconds").alias("max_seconds"),
    )
    return summary.withColumns(zone_keys(*PAIR_KEYS))


def _with_cumulative_band_counts(counts: DataFrame) -> DataFrame:
    """Add ``last_place``, the number of trips in the same pair and band with a duration of at most ``seconds``.

    The running sum is computed within narrow slices of a band and then across slices, which spreads a skewed band
    over many tasks. For ten-minute trips, a slice spans about 6,000 microseconds and has at most that many rows.
    """
    band_keys = [*PAIR_KEYS, "band"]
    slice_keys = [*PAIR_KEYS, "band", "slice"]
    sliced = counts.withColumn(
        "slice", F.floor(F.log2("seconds") * (_BANDS_PER_DOUBLING * _SLICES_PER_BAND))
    )
    offset = F.sum("trip_count").over(
        Window.partitionBy(*band_keys).orderBy("slice")
    ) - F.col("trip_count")
    slice_offsets = (
        sliced.groupBy(*slice_keys)
        .agg(total_trips())
        .select(*slice_keys, offset.alias("before"))
    )
    running_count = F.sum("trip_count").over(
        Window.partitionBy(*slice_keys).orderBy("seconds")
    )
    return sliced.join(slice_offsets, slice_keys).withColumn(
        "last_place", F.col("before") + running_count
    )


def concurrent_trips(trips: DataFrame, period: DateRange) -> DataFrame:
    """Compute ``active_trips``, ``peak_trips`` and ``busy_seconds`` for each hour with an active trip.

    Uses a sweep line: each trip emits +1 at pickup and -1 at dropoff, however many hours it spans. Events are
    summed per timestamp and rolled up into minutes and then hours, each relative to the concurrency at the
    start of the interval. The final, unpartitioned running sum processes only one row per hour of the period.
    """
    start = F.col("pickup_ts")
    end = F.col("dropoff_ts")
    is_pickup = F.col("change") > 0
    events = (
        trips.filter(
            period.holds("pickup_ts") & period.holds("dropoff_ts") & (end > start)
        )
        .withColumn("change", F.explode(F.lit([1, -1])))
        .select(F.when(is_pickup, start).otherwise(end).alias("moment"), "change")
    )
    # Add a zero-change event at each hour boundary, so hours without events still get a row and initial concurrency.
    boundary_events = trips.sparkSession.range(period.days * HOURS_PER_DAY).select(
        hour_start(F.lit(period.first_day), F.col("id").cast("int")), F.lit(0)
    )
    elapsed_seconds = seconds_between(wall_clock(period.first_day), F.col("moment"))
    event_totals = (
        events.union(boundary_events)
        .groupBy("moment")
        .agg(F.sum("change").alias("change"), F.count_if(is_pickup).alias("trip_count"))
        .withColumn(
            "start", F.rint(elapsed_seconds * _MICROS_PER_SECOND).cast("bigint")
        )
    )
    micros_into_hour = F.col("start") % _MICROS_PER_HOUR
    intervals = event_totals.withColumns(
        {
            "peak": F.col("change"),
            # A trip that ends exactly at the start of an hour is not active in that hour.
            "trip_count": F.when(micros_into_hour == 0, F.col("change")).otherwise(
                F.col("trip_count")
            ),
            "busy": F.col("change").cast("double")
            * (_MICROS_PER_HOUR - micros_into_hour),
        }
    )
    hourly = _merge_intervals(
        _merge_intervals(intervals, _MICROS_PER_MINUTE), _MICROS_PER_HOUR
    )

    initial_concurrency = F.sum("change").over(Window.orderBy("start")) - F.col(
        "change"
    )
    busy_micros = initial_concurrency.cast("double") * _MICROS_PER_HOUR + F.col("busy")
    hour_index = (F.col("start") / _MICROS_PER_HOUR).cast("int")
    return hourly.select(
        hour_start(F.lit(period.first_day), hour_index).alias("hour_start"),
        (initial_concurrency + F.col("trip_count")).alias("active_trips"),
        (initial_concurrency + F.col("peak")).alias("peak_trips"),
        (busy_micros / _MICROS_PER_SECOND).alias("busy_seconds"),
    ).filter(F.col("active_trips") > 0)


def _merge_intervals(intervals: DataFrame, length_micros: int) -> DataFrame:
    """Roll up consecutive time intervals into intervals of ``length_micros`` microseconds."""
    prior_change = F.sum("change").over(
        Window.partitionBy("parent").orderBy("start")
    ) - F.col("change")
    return (
        intervals.withColumn("parent", F.col("start") - F.col("start") % length_micros)
        .withColumn("peak", prior_change + F.col("peak"))
        .groupBy("parent")
        .agg(
            F.sum("change").alias("change"),
            F.max("peak").alias("peak"),
            total_trips(),
            F.sum("busy").alias("busy"),
        )
        .withColumnRenamed("parent", "start")
    )
