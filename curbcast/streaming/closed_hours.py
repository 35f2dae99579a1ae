"""Hourly pickup counts that are finalized after a grace period."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.functions.times import wall_clock
from curbcast.sources.monthly import union_by_name
from curbcast.sources.stored import SnapshotTable
from curbcast.streaming.job import BatchLog, MonthByMonthJob, TripLog

_SCHEMA = "hour_start timestamp_ntz, on_time_trips bigint, late_trips bigint, closed_in_step bigint"


class ClosedHourStream(MonthByMonthJob):
    """Publishes each hourly count once and routes late-arriving trips to a separate table.

    A monthly file closes all hourly windows that end at least ``grace_days`` before the start of that month. The
    cutoff advances with the file month rather than event time, so a future-dated trip cannot close a window.
    ``closed_hours`` stores the final counts and ``late_trips`` the trips that arrived after their window closed.
    """

    def __init__(self, spark: SparkSession, job_dir: str, grace_days: int = 3):
        super().__init__(spark, job_dir)
        self._grace = timedelta(days=grace_days)
        self._hours = SnapshotTable(spark, f"{job_dir}/hours", _SCHEMA)
        self.closed_hours = BatchLog(
            spark,
            f"{job_dir}/closed_hours",
            "hour_start timestamp_ntz, on_time_trips bigint",
        )
        self.late_trips = TripLog(spark, f"{job_dir}/late_trips")

    def take_in(self, trips: DataFrame, month: date, step: int) -> None:
        cutoff = max(str(month - self._grace), self._hours.notes().get("open_from", ""))
        is_late = F.col("pickup_ts") < wall_clock(cutoff)
        self.late_trips.append(trips.filter(is_late), month, step)

        increments = trips.filter(F.isnotnull("pickup_ts")).select(
            F.window("pickup_ts", "1 hour")["start"].alias("hour_start"),
            (~is_late).cast("int").alias("on_time_trips"),
            is_late.cast("int").alias("late_trips"),
        )
        closing_step = F.when(F.col("hour_start") < wall_clock(cutoff), step)
        hourly_counts = (
            union_by_name([self._hours.read(), increments])
            .groupBy("hour_start")
            .agg(
                F.sum("on_time_trips").alias("on_time_trips"),
                F.sum("late_trips").alias("late_trips"),
                F.coalesce(F.min("closed_in_step"), closing_step).alias(
                    "closed_in_step"
                ),
            )
        )
        self._hours.replace(hourly_counts, f"step {step}", open_from=cutoff)
        self.closed_hours.write(
            self._hours.read().filter(F.col("closed_in_step") == step), step
        )

    def result(self) -> DataFrame:
        return (
            self._hours.read()
            .withColumn("is_closed", F.isnotnull("closed_in_step"))
            .drop("closed_in_step")
        )
