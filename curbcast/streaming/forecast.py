"""Streaming job that forecasts next-day pickups after each monthly file."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.functions.times import calendar_features, date_of, wall_clock
from curbcast.models.rollout import collect_series_history, next_day_lag_features
from curbcast.models.scoring import score
from curbcast.models.store import Models
from curbcast.operators.counts import SERIES_KEYS, count_by_zone, total_trips
from curbcast.operators.zones import listed
from curbcast.sources.stored import Journal, SnapshotTable
from curbcast.streaming.job import BatchLog, MonthByMonthJob
from curbcast.study import PICKUP

_HISTORY_SCHEMA = "side string, zone_id string, trip_date date, trip_count bigint"
_FORECAST_SCHEMA = (
    "file_month date, zone_id string, forecast_date date, "
    "trip_count_lag1 double, trip_count_lag7 double, rolling_avg double, prediction double"
)


class NextDayForecastStream(MonthByMonthJob):
    """Forecasts the first day of the next month for every allowlisted zone once a month's files arrive.

    A zone's history spans ``first_day`` to the end of that month and includes all files ingested so far. Each month
    triggers only one forecast; its late-arriving files contribute to subsequent forecasts.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        allowlist: DataFrame,
        models: Models,
        first_day: date,
    ):
        super().__init__(spark, job_dir)
        self._allowlist = allowlist
        self._models = models
        self._start = wall_clock(first_day)
        self._history = SnapshotTable(spark, f"{job_dir}/history", _HISTORY_SCHEMA)
        self._forecasts = BatchLog(spark, f"{job_dir}/forecasts", _FORECAST_SCHEMA)
        self._journal = Journal(spark, f"{job_dir}/issued")

    def take_in(self, trips: DataFrame, month: date, step: int) -> None:
        new_counts = count_by_zone(
            trips,
            {"trip_date": date_of("ts")},
            lambda ts: F.col(ts) >= self._start,
            [PICKUP],
        )
        history = (
            self._history.read()
            .unionByName(new_counts)
            .groupBy(*SERIES_KEYS, "trip_date")
            .agg(total_trips())
        )
        self._history.replace(history, f"step {step}")

        issued_months = self._journal.last().get("months", [])
        if str(month) in issued_months:
            return
        observed = listed(self._history.read(), self._allowlist).filter(
            F.col("trip_date") <= F.last_day(F.lit(month))
        )
        features = (
            collect_series_history(observed)
            .withColumns(
                {
                    "file_month": F.lit(month),
                    "forecast_date": F.add_months(F.lit(month), 1),
                }
            )
            .withColumns(
                {
                    **calendar_features("forecast_date"),
                    **next_day_lag_features(F.col("history")),
                }
            )
        )
        self._forecasts.write(score(features, self._models), step)
        self._journal.append({"months": [*issued_months, str(month)]})

    def result(self) -> DataFrame:
        return self._forecasts.read()
