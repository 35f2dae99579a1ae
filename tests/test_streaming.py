"""Tests for streaming jobs across micro-batches: side outputs, backlogs, and batch replay after a failure."""

from __future__ import annotations

import os
import random
import uuid
from datetime import date, datetime
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from curbcast.models.store import read_models
from curbcast.operators.zones import get_mapped_zones
from curbcast.plans import streams
from curbcast.sources.tables import TableReader
from curbcast.streaming.closed_hours import ClosedHourStream
from curbcast.streaming.demand import WeeklyDemandStream
from curbcast.streaming.forecast import NextDayForecastStream
from curbcast.streaming.job import TripStreamJob
from curbcast.streaming.monitor import SurgeMonitorStream
from curbcast.streaming.trips import TripDedupStream, TripLoadStream
from curbcast.study import STUDY
from tests.event_log import logged_events, max_broadcast_rows
from tests.support import assert_matches_sql, equivalent_sql, rows
from tests.town import DRIFTED_TRIP_TYPES, TRIP_TYPES, trip, trip_table


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "inbox"


def write_inbox_file(inbox, month, *trips, types=TRIP_TYPES):
    partition_dir = inbox / f"file_month={month}-01"
    partition_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        trip_table(trips, types).drop_columns("file_month"),
        partition_dir / f"{uuid.uuid4().hex}.parquet",
    )


@pytest.fixture
def deliver(spark, inbox, tmp_path):
    """Return a helper that writes one inbox file, processes it with a new job instance, and returns that job."""

    def run(job_factory, month, *trips, types=TRIP_TYPES):
        write_inbox_file(inbox, month, *trips, types=types)
        job = job_factory(spark, f"{tmp_path}/job")
        job.catch_up(str(inbox))
        return job

    return run


def test_closed_hours_are_published_once_and_late_trips_go_to_side_output(deliver):
    early = datetime(2024, 1, 28, 23)
    boundary = datetime(2024, 1, 29)
    job = deliver(
        ClosedHourStream,
        "2024-01",
        trip(str(early)),
        trip(str(boundary)),
        trip("2031-01-01 00:00"),
    )
    assert rows(job.closed_hours.read()) == []

    job = deliver(ClosedHourStream, "2024-02", trip(str(early), 7), trip(str(boundary)))
    assert rows(job.closed_hours.read()) == [(early, 1)]

    deliver(ClosedHourStream, "2024-03", trip(None))
    job = deliver(ClosedHourStream, "2024-01", trip(str(boundary), 9))
    assert rows(job.closed_hours.read()) == [(early, 1), (boundary, 2)]
    assert rows(job.late_trips.read(), "pickup_ts", "pu_zone", "total_amount") == [
        (early, 7, 10.0),
        (boundary, 9, 10.0),
    ]
    assert rows(job.result()) == [
        (early, 1, 1, True),
        (boundary, 2, 1, True),
        (datetime(2031, 1, 1), 1, 0, False),
    ]


def test_duplicates_are_detected_in_any_later_file(deliver):
    typical = trip("2024-01-05 08:00")
    future_dated = trip("2024-06-01 08:00")
    null_time = trip(None)
    null_tip, nan_tip, zero_tip = (
        trip("2024-01-06 08:00", tip_amount=tip) for tip in (None, float("nan"), 0.0)
    )
    deliver(
        TripDedupStream,
        "2024-01",
        typical,
        typical,
        future_dated,
        null_time,
        null_tip,
        nan_tip,
    )
    deliver(TripDedupStream, "2024-01", typical)
    refund = {**typical, "total_amount": -10.0}
    job = deliver(
        TripDedupStream,
        "2024-06",
        typical,
        future_dated,
        null_time,
        null_tip,
        nan_tip,
        zero_tip,
        refund,
    )
    assert rows(job.result()) == [
        (date(2024, 1, 1), "4", 7, 5, 2),
        (date(2024, 6, 1), "4", 7, 2, 5),
    ]
    june_trips = job.kept.read().filter("file_month = '2024-06-01'")
    assert rows(june_trips, "total_amount", "tip_amount") == [
        (-10.0, None),
        (10.0, 0.0),
    ]


def test_dedup_reads_full_rows_only_from_files_with_candidate_duplicates(
    deliver, tmp_path
):
    duplicate_trip = trip("2024-02-05 08:00")
    deliver(TripDedupStream, "2024-01", trip("2024-01-05 08:00"))
    deliver(TripDedupStream, "2024-02", duplicate_trip)
    deliver(TripDedupStream, "2024-03", trip("2024-03-05 08:00"))

    # Simulate corruption: January's file is unreadable, and only the hash column of March's file is readable.
    january_path, _, march_path = sorted((tmp_path / "job" / "kept").rglob("*.parquet"))
    hashes = pq.ParquetFile(march_path).read(["row_hash"])
    pq.write_table(hashes.append_column("total_amount", [["not a number"]]), march_path)
    january_path.write_bytes(b"not Parquet")
    march_path.with_name(f".{march_path.name}.crc").unlink()

    job = deliver(TripDedupStream, "2024-04", duplicate_trip, trip("2024-03-06 08:00"))
    assert rows(job.kept.read().filter("file_month = '2024-04-01'"), "pickup_ts") == [
        (datetime(2024, 3, 6, 8),)
    ]


def test_dedup_broadcasts_only_out_of_month_trips_and_duplicates(
    spark, deliver, tmp_path
):
    late_trip = trip("2024-01-05 08:00")
    february_trips = [
        trip("2024-02-05 08:00", total_amount=float(amount)) for amount in range(500)
    ]
    deliver(TripDedupStream, "2024-01", late_trip, february_trips[0])
    with logged_events(spark, tmp_path / "log") as events:
        job = deliver(TripDedupStream, "2024-02", late_trip, *february_trips)
    assert rows(job.result()) == [
        (date(2024, 1, 1), "4", 2, 2, 0),
        (date(2024, 2, 1), "4", 501, 499, 2),
    ]
    assert max_broadcast_rows(events) <= 2


def test_streams_preserve_columns_and_values_under_schema_drift(
    spark, town_dir, inbox, tmp_path
):
    tables = TableReader(spark, town_dir)
    weekly = WeeklyDemandStream(spark, f"{tmp_path}/a")
    dedup = TripDedupStream(spark, f"{tmp_path}/b")
    load = TripLoadStream(
        spark, f"{tmp_path}/c", get_mapped_zones(tables.zones(), tables.allowlist())
    )
    original_trip = trip("2024-11-30 08:00", passenger_count=2, payment_type=1)
    write_inbox_file(inbox, "2024-11", original_trip)
    for job in (weekly, dedup, load):
        job.catch_up(str(inbox))

    drifted_trips = [
        trip("2024-12-02 08:00", passenger_count=1.5, district_fee=fee)
        for fee in (0, 1, 1)
    ]
    write_inbox_file(
        inbox, "2024-12", original_trip, *drifted_trips, types=DRIFTED_TRIP_TYPES
    )
    write_inbox_file(inbox, "2024-12", original_trip)
    for job in (weekly, dedup, load):
        job.catch_up(str(inbox))
    assert rows(weekly.result(), "rides") == [(3,), (3,)]
    assert rows(dedup.kept.read(), "passenger_count", "district_fee") == [
        (1.5, 0),
        (1.5, 1),
        (2, None),
    ]
    assert rows(load.result(), "passenger_count", "district_fee") == [
        (1.5, 0),
        (1.5, 1),
        (1.5, 1),
        *[(2, 0)] * 3,
    ]


@pytest.mark.parametrize(
    "name",
    ["stream_next_day_forecast", "stream_closed_hour_counts", "stream_trip_dedup"],
)
def test_complete_months_are_processed_in_order_regardless_of_batch_size(
    spark, town_dir, inbox, tmp_path, name
):
    tables = TableReader(spark, town_dir)
    tables.raw("trips").repartition(3).write.partitionBy("file_month").parquet(
        str(inbox)
    )
    rng = random.Random(0)
    for file in inbox.rglob("*.parquet"):
        os.utime(file, (rng.randrange(10**9),) * 2)
    models = read_models(tables.raw("model_trees"))
    job = {
        "stream_next_day_forecast": partial(
            NextDayForecastStream,
            allowlist=tables.allowlist(),
            models=models,
            first_day=STUDY.period.first_day,
        ),
        "stream_closed_hour_counts": ClosedHourStream,
        "stream_trip_dedup": TripDedupStream,
    }[name](spark, f"{tmp_path}/job")
    job.catch_up(str(inbox), max_bytes_per_batch=1)
    assert_matches_sql(job.result(), equivalent_sql(getattr(streams, name)), town_dir)


def test_surge_emits_one_alert(spark, deliver):
    baselines = spark.createDataFrame(
        [("4", 0, 3.0)], "zone_id string, weekday int, baseline double"
    )
    make_monitor = partial(
        SurgeMonitorStream, baselines=baselines, watched=STUDY.follow_up
    )
    monday_trip = trip("2024-12-02 08:00")
    assert (
        rows(deliver(make_monitor, "2024-12", *[monday_trip] * 5).alerts.read()) == []
    )
    deliver(make_monitor, "2025-01", monday_trip)
    job = deliver(make_monitor, "2025-02", monday_trip)
    assert rows(job.alerts.read()) == [("4", date(2024, 12, 2), 6, 3.0)]
    assert rows(job.result()) == [("4", date(2024, 12, 2), 7, 3.0, True)]


def test_size_limit_splits_backlog_into_batches(spark, inbox, tmp_path):
    for month in ("2024-03", "2024-01", "2024-02"):
        write_inbox_file(inbox, month, trip("2024-01-01 08:00"))
    job = WeeklyDemandStream(spark, f"{tmp_path}/job")
    job.catch_up(str(inbox), max_bytes_per_batch=1, state_partitions=3)
    assert (
        len(list((tmp_path / "job" / "checkpoint" / "state" / "0").glob("[0-9]"))) == 3
    )
    assert len(list((tmp_path / "job" / "checkpoint" / "commits").glob("[0-9]"))) == 3
    assert rows(job.result()) == [(0, 8, 3, 1, 3.0)]


@pytest.fixture
def every_batch_fails_once(monkeypatch):
    """Fail each micro-batch once after its writes complete, so that Spark replays it on restart."""
    original_foreach_batch = DataStreamWriter.foreachBatch
    original_catch_up = TripStreamJob.catch_up
    failed_batch_ids = set()

    def fail_after_writing(writer, batch_handler):
        def process_then_fail(batch, batch_id):
            batch_handler(batch, batch_id)
            if batch_id not in failed_batch_ids:
                failed_batch_ids.add(batch_id)
                raise OSError("made-up failure")

        return original_foreach_batch(writer, process_then_fail)

    def catch_up_with_retry(job, inbox):
        with pytest.raises(StreamingQueryException, match="made-up failure"):
            original_catch_up(job, inbox)
        original_catch_up(job, inbox)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", fail_after_writing)
    monkeypatch.setattr(TripStreamJob, "catch_up", catch_up_with_retry)


@pytest.mark.usefixtures("every_batch_fails_once")
@pytest.mark.parametrize(
    "job",
    [
        streams.stream_trip_load,
        streams.stream_trip_dedup,
        streams.stream_daily_zone_counts,
        streams.stream_closed_hour_counts,
        streams.stream_weekly_demand,
        streams.stream_top_flows,
        streams.stream_sliding_zone_demand,
        streams.stream_next_day_forecast,
        streams.stream_demand_monitor,
    ],
)
def test_replaying_multi_month_batches_is_idempotent(spark, town_dir, job):
    assert_matches_sql(job(spark, town_dir, runs=2), equivalent_sql(job), town_dir)
