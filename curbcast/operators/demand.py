"""Temporal and spatial demand metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbcast.functions.keys import zone_key, zone_number
from curbcast.functions.times import (
    HOURS_PER_DAY,
    date_of,
    date_spine,
    day_name,
    hour_start,
    month_label,
)
from curbcast.operators.counts import SERIES_KEYS, count_by_grouping_sets, total_trips
from curbcast.operators.zones import deduplicate_zone_features, neighbours
from curbcast.study import DROPOFF, PICKUP, SIDES, DateRange, Side

AVERAGE, TOTAL = METRICS = ("average", "total")
ALL = "all"
HOUR_COLUMNS = tuple(f"h{hour:02d}" for hour in range(HOURS_PER_DAY))


def weekday_hour_means(hourly_counts: DataFrame, *keys: str) -> DataFrame:
    """Average hourly counts by ``weekday`` and ``hour_of_day``.

    Returns ``trip_count``, ``active_dates`` and their ratio, ``demand``. Hours without trips have no input row,
    so they are excluded from the mean rather than counted as 0.
    """
    grouped = hourly_counts.groupBy(
        *keys, F.weekday("trip_date").alias("weekday"), "hour_of_day"
    )
    totals = grouped.agg(total_trips(), F.count("*").alias("active_dates"))
    return totals.withColumn("demand", F.col("trip_count") / F.col("active_dates"))


def weekly_matrix(hourly_counts: DataFrame) -> DataFrame:
    """Pivot mean hourly counts into a heatmap table: one row per weekday, always with columns ``h00`` to ``h23``."""
    hourly_means = [
        F.avg(F.when(F.col("hour_of_day") == hour, F.col("trip_count"))).alias(name)
        for hour, name in enumerate(HOUR_COLUMNS)
    ]
    matrix = hourly_counts.groupBy(F.weekday("trip_date").alias("weekday")).agg(
        *hourly_means
    )
    return matrix.select(
        "weekday", day_name("weekday").alias("day_name"), *HOUR_COLUMNS
    )


def missing_hours(hourly_counts: DataFrame, period: DateRange) -> DataFrame:
    """Find the hours in ``period`` missing from ``hourly_counts``, with their weekday-hour mean as ``usual_rides``.

    ``hourly_counts`` is read twice, so materialize it first.
    """
    dates = date_spine(F.lit(period.first_day), F.lit(period.last_day))
    return (
        hourly_counts.sparkSession.range(1)
        .select(F.explode(dates).alias("trip_date"))
        .withColumn(
            "hour_of_day", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1)))
        )
        .join(hourly_counts, ["trip_date", "hour_of_day"], "left_anti")
        .withColumn("weekday", F.weekday("trip_date"))
        .join(weekday_hour_means(hourly_counts), ["weekday", "hour_of_day"], "left")
        .select(
            hour_start(F.col("trip_date"), F.col("hour_of_day")).alias("hour_start"),
            F.col("demand").alias("usual_rides"),
        )
    )


def weekly_profiles(hourly_counts: DataFrame) -> DataFrame:
    """Compute each series' ``share`` of trips per hour of the week and flag its peak hour (the earliest on ties)."""
    series_window = Window.partitionBy(*SERIES_KEYS)
    peak_window = series_window.orderBy(F.desc("trip_count"), "weekday", "hour_of_day")
    return weekday_hour_means(hourly_counts, *SERIES_KEYS).withColumns(
        {
            "share": F.col("trip_count") / F.sum("trip_count").over(series_window),
            "is_peak": F.row_number().over(peak_window) == 1,
        }
    )


def active_day_count(counts: DataFrame) -> Column:
    """Return the number of distinct non-null ``trip_date`` values as a scalar subquery."""
    return counts.select(F.count_distinct("trip_date")).scalar()


def zone_totals(counts: DataFrame, side: Side) -> DataFrame:
    """Sum ``trip_count`` per ``zone_id`` from any counts keyed by the side's zone column."""
    return counts.groupBy(zone_key(side.zone).alias("zone_id")).agg(total_trips())


def metric_column(side: Side, metric: str) -> str:
    """Return the name of the ``zone_demand`` column for a metric."""
    if metric not in METRICS:
        raise ValueError(f"Unknown metric {metric!r}; choose from {', '.join(METRICS)}")
    return f"total_{side.name}s" if metric == TOTAL else f"avg_daily_{side.name}s"


def zone_demand_layer(
    totals: DataFrame, num_days: Column, mapped: DataFrame, side: Side
) -> DataFrame:
    """Return each zone's total and daily average, with its ``geometry`` if the zone is in ``mapped``."""
    return totals.join(mapped.select("zone_id", "geometry"), "zone_id", "left").select(
        "zone_id",
        F.col("trip_count").alias(metric_column(side, TOTAL)),
        F.try_divide("trip_count", num_days).alias(metric_column(side, AVERAGE)),
        "geometry",
    )


def zone_demand(trips: DataFrame, mapped: DataFrame, side: Side) -> DataFrame:
    """Build the demand map layer for one side, covering every zone with a trip.

    Both sides average over the number of distinct pickup dates, so pickups and dropoffs are comparable.
    """
    by_zone, by_day = count_by_grouping_sets(
        trips, {"zone_id": zone_number(side.zone)}, {"trip_date": date_of("pickup_ts")}
    )
    totals = by_zone.withColumn("zone_id", zone_key("zone_id"))
    return zone_demand_layer(totals, active_day_count(by_day), mapped, side)


def zone_metric(layer: DataFrame, side: Side, metric: str = AVERAGE) -> DataFrame:
    """Select one metric from a zone demand layer as ``pickup_count`` or ``dropoff_count``."""
    return layer.select(
        "zone_id",
        F.col(metric_column(side, metric)).alias(f"{side.name}_count"),
        "geometry",
    )


def demand_inside_period(trips: DataFrame, period: DateRange) -> DataFrame:
    """Compute each series' daily average over all trips and over trips picked up within ``period``.

    Each out-of-range date adds a day to the denominator, so a few bad timestamps lower all unfiltered averages.
    """
    in_period = period.holds("pickup_ts")
    by_day, *by_side = count_by_grouping_sets(
        trips,
        {"trip_date": date_of("pickup_ts"), "inside": in_period},
        *[
            {side.zone: zone_number(side.zone), f"{side.name}_inside": in_period}
            for side in SIDES
        ],
    )
    pickups, dropoffs = (
        counts.toDF("zone_id", "inside", "trip_count").withColumn(
            "side", F.lit(side.name)
        )
        for side, counts in zip(SIDES, by_side)
    )
    totals = (
        pickups.union(dropoffs)
        .groupBy("side", zone_key("zone_id").alias("zone_id"))
        .agg(
            F.sum("trip_count").alias("all_trips"),
            F.sum(F.when(F.col("inside"), F.col("trip_count")).otherwise(0)).alias(
                "period_trips"
            ),
        )
    )
    return totals.select(
        *SERIES_KEYS,
        "all_trips",
        active_day_count(by_day).alias("all_days"),
        "period_trips",
        active_day_count(by_day.filter("inside")).alias("period_days"),
    ).withColumns(
        {
            "all_average": F.try_divide("all_trips", "all_days"),
            "period_average": F.try_divide("period_trips", "period_days"),
        }
    )


def hourly_imbalance(hourly_counts: DataFrame) -> DataFrame:
    """Compute net arrivals (dropoffs minus pickups) per zone and hour, and their running total since midnight."""

    def sum_trips(side: Side) -> Column:
        return F.sum(
            F.when(F.col("side") == side.name, F.col("trip_count")).otherwise(0)
        )

    day_window = Window.partitionBy("zone_id", "trip_date").orderBy("hour_of_day")
    # Repartition by zone and date so that the aggregation and the window share one shuffle.
    imbalance = (
        hourly_counts.repartition("zone_id", "trip_date")
        .groupBy("zone_id", "trip_date", "hour_of_day")
        .agg(sum_trips(PICKUP).alias("pickups"), sum_trips(DROPOFF).alias("dropoffs"))
        .withColumn("net_arrivals", F.col("dropoffs") - F.col("pickups"))
    )
    return imbalance.select(
        "zone_id",
        hour_start(F.col("trip_date"), F.col("hour_of_day")).alias("hour_start"),
        "pickups",
        "dropoffs",
        "net_arrivals",
        F.sum("net_arrivals").over(day_window).alias("running_net"),
    )


def rank_zones_by_month(monthly_counts: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` zones per ``side`` and ``trip_month``, with their previous month's rank and count."""
    month_window = Window.partitionBy("side", "trip_month")
    ranked = monthly_counts.select(
        "side",
        "trip_month",
        F.row_number()
        .over(month_window.orderBy(F.desc("trip_count"), "zone_id"))
        .alias("hotspot_rank"),
        "zone_id",
        "trip_count",
        (F.col("trip_count") / F.sum("trip_count").over(month_window)).alias("share"),
    )
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("trip_month")
    is_consecutive = F.lag("trip_month").over(series_window) == F.add_months(
        "trip_month", -1
    )
    return ranked.withColumns(
        {
            "previous_rank": F.when(
                is_consecutive, F.lag("hotspot_rank").over(series_window)
            ),
            "previous_count": F.when(
                is_consecutive, F.lag("trip_count").over(series_window)
            ),
        }
    ).filter(F.col("hotspot_rank") <= top_n)


def roll_up_boroughs(daily_counts: DataFrame, zones: DataFrame) -> DataFrame:
    """Roll up daily counts to zone, borough and city level, both by month and over the whole period."""
    enriched = (
        daily_counts.join(
            deduplicate_zone_features(zones).select("zone_id", "borough"),
            "zone_id",
            "left",
        )
        .fillna({"borough": "unknown"})
        .withColumns({"period": month_label("trip_date"), "zone": F.col("zone_id")})
    )
    grouping_sets = [
        ["side", *location_cols, *time_cols]
        for location_cols in (["borough", "zone_id"], ["borough"], [])
        for time_cols in (["period"], [])
    ]
    level = F.when(F.grouping("borough") == 1, "city").when(
        F.grouping("zone_id") == 1, "borough"
    )
    totals = enriched.groupingSets(
        grouping_sets, "side", "borough", "zone_id", "period"
    ).agg(
        level.otherwise("zone").alias("level"),
        total_trips(),
        F.count_distinct("zone").alias("active_zones"),
        F.count_distinct("trip_date").alias("active_days"),
    )
    return totals.fillna(ALL, ["borough", "zone_id", "period"]).select(
        "side",
        "level",
        "borough",
        "zone_id",
        "period",
        "trip_count",
        "active_zones",
        "active_days",
    )


def mask_times_without_zone(trips: DataFrame) -> DataFrame:
    """Set a side's timestamp to null where its zone is null, so that counts skip it instead of using zone "0"."""
    return trips.withColumns(
        {side.time: F.when(F.isnotnull(side.zone), F.col(side.time)) for side in SIDES}
    )


def hotspot_scores(
    hour_of_day_counts: DataFrame, centroids: DataFrame, radius: float
) -> DataFrame:
    """Compute the Getis-Ord Gi* statistic for every zone with a centroid, per ``side`` and ``hour_of_day``.

    This is a z-score comparing the trips in a zone's neighbourhood with those of the same number of average zones.
    """
    grid = (
        centroids.select(
            F.explode(F.lit([side.name for side in SIDES])).alias("side"), "zone_id"
        )
        .withColumn(
            "hour_of_day", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1)))
        )
        .join(hour_of_day_counts, [*SERIES_KEYS, "hour_of_day"], "left")
        .fillna({"trip_count": 0})
    )
    zone_trips = F.when(F.col("zone_id") == F.col("neighbour_id"), F.col("trip_count"))
    neighbourhood_counts = (
        grid.withColumnRenamed("zone_id", "neighbour_id")
        .join(neighbours(centroids, radius), "neighbour_id")
        .groupBy("side", "hour_of_day", "zone_id")
        .agg(
            F.max(zone_trips).alias("trip_count"),
            F.count("*").cast("int").alias("neighbours"),
            F.sum("trip_count").alias("nearby_trips"),
        )
    )
    city_window = Window.partitionBy("side", "hour_of_day")
    n = F.count("*").over(city_window)
    k = F.col("neighbours")
    excess = F.col("nearby_trips") - k * F.avg("trip_count").over(city_window)
    standard_error = F.stddev_pop("trip_count").over(city_window) * F.sqrt(
        F.try_divide(k * (n - k), n - 1)
    )
    return neighbourhood_counts.withColumn(
        "score", F.try_divide(excess, standard_error)
    )
