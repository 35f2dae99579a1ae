"""Jobs that analyse pickup and dropoff demand by time and zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.functions.times import month_start
from curbcast.operators import demand
from curbcast.operators.counts import (
    city_hourly_counts,
    count_by_zone,
    daily_zone_counts,
    hourly_zone_counts,
)
from curbcast.operators.durations import concurrent_trips
from curbcast.operators.zones import (
    get_mapped_zones,
    get_zones_with_geometry,
    with_centroids,
)
from curbcast.sources.tables import TableReader
from curbcast.sources.workspace import materialize
from curbcast.study import DROPOFF, PICKUP, STUDY, Side, Study


def hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count citywide pickups per calendar hour, omitting hours with no pickups."""
    return city_hourly_counts(TableReader(spark, data_dir).trips()).select(
        "trip_date",
        "hour_of_day",
        F.weekday("trip_date").alias("weekday"),
        F.col("trip_count").alias("rides"),
    )


def weekly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean citywide pickups for each weekday and hour of the day: the weekly heatmap's table."""
    return demand.weekly_matrix(
        city_hourly_counts(TableReader(spark, data_dir).trips())
    )


def empty_hours(spark: SparkSession, data_dir: str, study: Study = STUDY) -> DataFrame:
    """Return study period hours with no pickups and their typical ride counts. High counts suggest missing data."""
    trips = TableReader(spark, data_dir).trips().filter(study.period.holds("pickup_ts"))
    return demand.missing_hours(materialize(city_hourly_counts(trips)), study.period)


def _zone_demand(tables: TableReader, side: Side) -> DataFrame:
    return demand.zone_demand(
        tables.trips(), get_mapped_zones(tables.zones(), tables.allowlist()), side
    )


def pickup_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total and daily average pickups per zone, with geometries for mapped zones.

    Use ``operators.demand.zone_metric`` to select one of the two metrics.
    """
    return _zone_demand(TableReader(spark, data_dir), PICKUP)


def dropoff_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total and daily average dropoffs per zone, with geometries for mapped zones.

    Use ``operators.demand.zone_metric`` to select one of the two metrics.
    """
    return _zone_demand(TableReader(spark, data_dir), DROPOFF)


def period_zone_demand(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Compare daily zone averages in the study period with unfiltered averages, which out-of-range dates dilute."""
    return demand.demand_inside_period(
        TableReader(spark, data_dir).trips(), study.period
    )


def zone_weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's pickup and dropoff demand by weekday and hour, and flag its peak hour."""
    return demand.weekly_profiles(
        hourly_zone_counts(TableReader(spark, data_dir).trips())
    )


def zone_hourly_imbalance(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Compare dropoffs with pickups per zone and hour to show vehicle surpluses and shortages through the day."""
    return demand.hourly_imbalance(
        hourly_zone_counts(TableReader(spark, data_dir).trips(), study.period.holds)
    )


def monthly_hotspot_ranks(
    spark: SparkSession, data_dir: str, top_n: int = 10, study: Study = STUDY
) -> DataFrame:
    """Rank each month's busiest pickup and dropoff zones, including their rank in the previous month."""
    monthly = count_by_zone(
        TableReader(spark, data_dir).trips(),
        {"trip_month": month_start("ts")},
        study.period.holds,
    )
    return demand.rank_zones_by_month(monthly, top_n)


def borough_demand_rollup(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Roll up monthly and overall trip counts by zone, borough and city into a single drill-down table."""
    tables = TableReader(spark, data_dir)
    return demand.roll_up_boroughs(
        daily_zone_counts(tables.trips(), study.period), tables.zones()
    )


def spatial_hotspot_scores(
    spark: SparkSession, data_dir: str, radius: float = 0.015
) -> DataFrame:
    """Score the spatial clustering of demand within ``radius`` degrees of each zone, by hour of day."""
    tables = TableReader(spark, data_dir)
    centroids = with_centroids(get_zones_with_geometry(tables.zones())).select(
        "zone_id", "centroid_x", "centroid_y"
    )
    counts = count_by_zone(
        demand.mask_times_without_zone(tables.trips()), {"hour_of_day": F.hour("ts")}
    )
    return demand.hotspot_scores(counts, materialize(centroids), radius)


def trips_in_progress(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Measure hourly vehicle usage: active trips, peak concurrent trips and total trip time."""
    return concurrent_trips(TableReader(spark, data_dir).trips(), study.period)
