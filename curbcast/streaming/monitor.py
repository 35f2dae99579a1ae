"""Alerts for zones whose pickups surge above their baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.functions.times import date_of
from curbcast.operators.counts import count_by_zone
from curbcast.operators.series import weekday_day_counts
from curbcast.sources.stored import SnapshotTable
from curbcast.sources.workspace import materialize
from curbcast.streaming.job import BatchLog, RunningCountJob
from curbcast.study import PICKUP, DateRange

_KEY = ["zone_id", "trip_date"]
_ALERT_SCHEMA = "zone_id string, trip_date date, pickups bigint, baseline double"


def weekday_baselines(trips: DataFrame, period: DateRange) -> DataFrame:
    """Compute mean pickups per zone and ``weekday`` over the period, including days with no trips."""
    counts = count_by_zone(trips, {"weekday": F.weekday("ts")}, period.holds, [PICKUP])
    baseline = F.col("trip_count") / weekday_day_counts(period)[F.col("weekday")]
    return counts.select("zone_id", "weekday", baseline.alias("baseline"))


class SurgeMonitorStream(RunningCountJob):
    """Compares daily pickups on the ``watched`` dates with ``weekday_baselines``.

    A day is a surge when its pickups reach both ``min_pickups`` and ``surge_factor`` times its baseline. ``alerts``
    stores one row per zone and date, with the count at the time the surge was first detected.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        baselines: DataFrame,
        watched: DateRange,
        min_pickups: int = 5,
        surge_factor: float = 2.0,
    ):
        super().__init__(spark, job_dir)
        self._baselines = baselines
        self._watched = watched
        self._is_surge = F.col("pickups") >= F.greatest(
            F.lit(min_pickups), surge_factor * F.col("baseline")
        )
        self._days = SnapshotTable(
            spark, f"{job_dir}/days", f"{_ALERT_SCHEMA}, is_surge boolean"
        )
        self.alerts = BatchLog(spark, f"{job_dir}/alerts", _ALERT_SCHEMA)

    def counts(self, trips: DataFrame) -> DataFrame:
        return count_by_zone(
            trips, {"trip_date": date_of("ts")}, self._watched.holds_date_of, [PICKUP]
        )

    def publish(self, counts: DataFrame, batch_id: int) -> None:
        daily_pickups = materialize(
            counts.select(
                *_KEY,
                F.col("trip_count").alias("pickups"),
                F.weekday("trip_date").alias("weekday"),
            )
            .join(self._baselines, ["zone_id", "weekday"], "left")
            .fillna({"baseline": 0.0})
            .select(*_KEY, "pickups", "baseline", self._is_surge.alias("is_surge"))
        )
        previous_alerts = self.alerts.read(before_batch=batch_id)
        self.alerts.write(
            daily_pickups.filter("is_surge").join(previous_alerts, _KEY, "left_anti"),
            batch_id,
        )
        self._days.upsert(daily_pickups, _KEY, f"batch {batch_id}")

    def result(self) -> DataFrame:
        return self._days.read()
