"""Backfills that replay the data directory's monthly files through the streaming jobs in order, with restarts.

``runs`` is the number of file batches; the job stops after each and resumes for the next. ``None`` replays one month
per run. The results are the same either way, since jobs with per-file semantics always process each month separately.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from curbcast.models.store import read_models
from curbcast.operators.flows import FLOW_PRESETS, FlowSelection
from curbcast.operators.zones import get_mapped_zones
from curbcast.sources.tables import TableReader
from curbcast.sources.workspace import materialize
from curbcast.streaming.closed_hours import ClosedHourStream
from curbcast.streaming.demand import (
    DailyCountStream,
    SlidingPeakStream,
    TopFlowStream,
    WeeklyDemandStream,
)
from curbcast.streaming.forecast import NextDayForecastStream
from curbcast.streaming.job import backfill
from curbcast.streaming.monitor import SurgeMonitorStream, weekday_baselines
from curbcast.streaming.trips import TripDedupStream, TripLoadStream
from curbcast.study import PICKUP, STUDY, Study

_LOADED_COLUMNS = (
    "file_month",
    "pickup_ts",
    "dropoff_ts",
    "pu_zone",
    "do_zone",
    "pu_feature_pos",
    "do_feature_pos",
    "passenger_count",
    "trip_distance",
    "total_amount",
)


def stream_trip_load(
    spark: SparkSession, data_dir: str, output: str | None = None, runs: int | None = 2
) -> DataFrame:
    """Append each incoming trip to a trip table exactly once and return the table's main columns."""
    tables = TableReader(spark, data_dir)
    mapped_zones_df = materialize(
        get_mapped_zones(tables.zones(), tables.allowlist()).select(
            "zone_id", "feature_pos"
        )
    )
    return backfill(
        tables.raw("trips"),
        partial(TripLoadStream, mapped=mapped_zones_df),
        runs,
        output,
    ).select(*_LOADED_COLUMNS)


def stream_trip_dedup(
    spark: SparkSession, data_dir: str, output: str | None = None, runs: int | None = 2
) -> DataFrame:
    """Deduplicate incoming trips and return the received, kept and dropped counts per file and zone."""
    return backfill(
        TableReader(spark, data_dir).raw("trips"), TripDedupStream, runs, output
    )


def stream_daily_zone_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    runs: int | None = 2,
    study: Study = STUDY,
) -> DataFrame:
    """Incrementally compute daily pickup and dropoff counts per zone."""
    job_factory = partial(DailyCountStream, period=study.period)
    return backfill(
        TableReader(spark, data_dir).essentials("trips"), job_factory, runs, output
    )


def stream_closed_hour_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    runs: int | None = 2,
    grace_days: int = 3,
) -> DataFrame:
    """Count on-time and late pickups per hour; late records are those that arrive after the hourly window closes."""
    return backfill(
        TableReader(spark, data_dir).raw("trips"),
        partial(ClosedHourStream, grace_days=grace_days),
        runs,
        output,
    )


def stream_weekly_demand(
    spark: SparkSession, data_dir: str, output: str | None = None, runs: int | None = 2
) -> DataFrame:
    """Incrementally compute mean rides per weekday and hour."""
    return backfill(
        TableReader(spark, data_dir).essentials("trips"),
        WeeklyDemandStream,
        runs,
        output,
    )


def stream_top_flows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    runs: int | None = 2,
    selection: FlowSelection = FLOW_PRESETS["light"],
) -> DataFrame:
    """Incrementally rank the top flows between allowlisted zones."""
    tables = TableReader(spark, data_dir)
    job_factory = partial(
        TopFlowStream, allowlist=tables.allowlist(), selection=selection
    )
    return backfill(tables.essentials("trips"), job_factory, runs, output)


def stream_sliding_zone_demand(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    runs: int | None = 2,
    study: Study = STUDY,
) -> DataFrame:
    """Incrementally compute the peak one-hour sliding window per zone and day."""
    job_factory = partial(SlidingPeakStream, period=study.period)
    return backfill(
        TableReader(spark, data_dir).essentials("trips"), job_factory, runs, output
    )


def stream_next_day_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    runs: int | None = 2,
    study: Study = STUDY,
    model: str | None = None,
) -> DataFrame:
    """Forecast next-day pickups with the stored model after each monthly file."""
    tables = TableReader(spark, data_dir, model)
    models = read_models(tables.raw("model_trees"), [PICKUP])
    job_factory = partial(
        NextDayForecastStream,
        allowlist=tables.allowlist(),
        models=models,
        first_day=study.period.first_day,
    )
    return backfill(tables.essentials("trips"), job_factory, runs, output)


def stream_demand_monitor(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    runs: int | None = 2,
    study: Study = STUDY,
) -> DataFrame:
    """Compare daily pickups in ``later_trips`` with each zone's weekday baseline and flag surges."""
    tables = TableReader(spark, data_dir)
    baselines_df = materialize(weekday_baselines(tables.trips(), study.period))
    job_factory = partial(
        SurgeMonitorStream, baselines=baselines_df, watched=study.follow_up
    )
    return backfill(tables.essentials("later_trips"), job_factory, runs, output)
