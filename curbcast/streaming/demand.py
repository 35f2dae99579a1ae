"""Streaming demand aggregations. Results are independent of file order and batch boundaries."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.functions.keys import zone_key, zone_number
from curbcast.functions.times import date_of, date_spine
from curbcast.operators.counts import (
    PAIR_KEYS,
    SERIES_KEYS,
    city_hourly_counts,
    daily_zone_counts,
    pair_counts,
    total_trips,
    trip_count,
)
from curbcast.operators.demand import weekday_hour_means
from curbcast.operators.flows import FlowSelection, filter_interzone, rank_flows
from curbcast.operators.zones import listed
from curbcast.sources.stored import SnapshotTable
from curbcast.streaming.job import RunningCountJob
from curbcast.study import DateRange


class DailyCountStream(RunningCountJob):
    """Maintains daily pickup and dropoff counts per zone. Each batch upserts the totals that changed."""

    def __init__(self, spark: SparkSession, job_dir: str, period: DateRange):
        super().__init__(spark, job_dir)
        self._period = period
        schema = "side string, zone_id string, trip_date date, trip_count bigint"
        self._table = SnapshotTable(spark, f"{job_dir}/daily_counts", schema)

    def counts(self, trips: DataFrame) -> DataFrame:
        return daily_zone_counts(trips, self._period)

    def publish(self, counts: DataFrame, batch_id: int) -> None:
        self._table.upsert(counts, [*SERIES_KEYS, "trip_date"], f"batch {batch_id}")

    def result(self) -> DataFrame:
        return self._table.read()


class WeeklyDemandStream(RunningCountJob):
    """Maintains mean rides per weekday and hour. State is keyed by calendar hour, so each date is counted once."""

    output_mode = "complete"

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        schema = "weekday int, hour_of_day int, rides bigint, active_dates bigint, demand double"
        self._table = SnapshotTable(spark, f"{job_dir}/weekly_demand", schema)

    def counts(self, trips: DataFrame) -> DataFrame:
        return city_hourly_counts(trips)

    def publish(self, counts: DataFrame, batch_id: int) -> None:
        self._table.replace(
            weekday_hour_means(counts).withColumnRenamed("trip_count", "rides"),
            f"batch {batch_id}",
        )

    def result(self) -> DataFrame:
        return self._table.read()


class TopFlowStream(RunningCountJob):
    """Maintains a leaderboard of flows between allowlisted zones.

    State covers every zone pair, so a pair's total is exact when it enters the top N.
    """

    output_mode = "complete"

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        allowlist: DataFrame,
        selection: FlowSelection,
    ):
        if selection.top_n is None:
            raise ValueError("A leaderboard needs a top_n")
        super().__init__(spark, job_dir)
        self._allowlist = allowlist
        self._selection = selection
        schema = "flow_rank int, pu_zone string, do_zone string, trip_count bigint, linewidth double"
        self._table = SnapshotTable(spark, f"{job_dir}/leaderboard", schema)

    def counts(self, trips: DataFrame) -> DataFrame:
        return pair_counts(trips)

    def publish(self, counts: DataFrame, batch_id: int) -> None:
        frequent_flows = filter_interzone(counts).filter(
            F.col("trip_count") >= self._selection.min_trips
        )
        leaderboard = rank_flows(
            listed(frequent_flows, self._allowlist, *PAIR_KEYS), self._selection.top_n
        )
        self._table.replace(leaderboard, f"batch {batch_id}")

    def result(self) -> DataFrame:
        return self._table.read()


class SlidingPeakStream(RunningCountJob):
    """Counts pickups per zone in sliding windows and maintains each day's peak window.

    Trips are pre-aggregated into short tumbling windows (*slots*), which are summed into sliding windows. Only the
    days affected by a batch are recomputed.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        period: DateRange,
        length_minutes: int = 60,
        slide_minutes: int = 15,
    ):
        super().__init__(spark, job_dir)
        self._period = period
        self._slot = F.window(
            "pickup_ts", f"{math.gcd(length_minutes, slide_minutes)} minutes"
        )["start"]
        self._window = F.window(
            "slot", f"{length_minutes} minutes", f"{slide_minutes} minutes"
        )["start"]
        earliest_start = F.col("slot") - F.make_dt_interval(
            mins=F.lit(length_minutes - 1)
        )
        self._window_dates = date_spine(earliest_start.cast("date"), date_of("slot"))
        self._slots = SnapshotTable(
            spark,
            f"{job_dir}/slots",
            "zone_id string, slot timestamp_ntz, trip_count bigint",
        )
        peak_ddl = (
            "peak_start timestamp_ntz, peak_pickups bigint, active_windows bigint"
        )
        self._peaks = SnapshotTable(
            spark,
            f"{job_dir}/daily_peaks",
            f"zone_id string, window_date date, {peak_ddl}",
        )

    def counts(self, trips: DataFrame) -> DataFrame:
        period_trips = trips.filter(self._period.holds("pickup_ts"))
        slots = period_trips.select(
            zone_number("pu_zone").alias("zone_id"), self._slot.alias("slot")
        )
        return (
            slots.groupBy("zone_id", "slot")
            .agg(trip_count())
            .withColumn("zone_id", zone_key("zone_id"))
        )

    def publish(self, counts: DataFrame, batch_id: int) -> None:
        self._slots.upsert(counts, ["zone_id", "slot"], f"batch {batch_id}")
        day_keys = ["zone_id", "window_date"]
        affected_days = counts.select(
            "zone_id", F.explode(self._window_dates).alias("window_date")
        ).distinct()
        earliest_peak_start = F.min(
            F.struct((-F.col("trip_count")).alias("order"), "start")
        )["start"]
        peaks = (
            self._slots.read()
            .withColumn("window_date", F.explode(self._window_dates))
            .join(affected_days, day_keys, "left_semi")
            .withColumn("start", self._window)
            .filter(date_of("start") == F.col("window_date"))
            .groupBy(*day_keys, "start")
            .agg(total_trips())
            .groupBy(*day_keys)
            .agg(
                earliest_peak_start.alias("peak_start"),
                F.max("trip_count").alias("peak_pickups"),
                F.count("*").alias("active_windows"),
            )
        )
        self._peaks.upsert(peaks, day_keys, f"batch {batch_id}")

    def result(self) -> DataFrame:
        return self._peaks.read()
