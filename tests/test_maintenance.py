"""Tests for stored tables under duplicate, stale and interrupted updates."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from curbcast.maintenance.daily_counts import DailyCountTable
from curbcast.maintenance.trip_table import TripTable
from curbcast.plans import forecasts, maintenance
from curbcast.sources.monthly import write_monthly_inputs
from curbcast.sources.tables import TableReader
from curbcast.study import STUDY
from tests.support import crash_before_journal, get_file_mtimes, rows
from tests.town import trip, trip_table

JANUARY = date(2024, 1, 1)
MARCH = date(2024, 3, 1)


@pytest.fixture
def delivery(trips_of):
    return lambda delivery_no, *trips: trips_of(trips).withColumn(
        "delivery_no", F.lit(delivery_no)
    )


def test_only_newer_deliveries_overwrite_and_only_their_partitions(
    spark, delivery, tmp_path
):
    table = TripTable(spark, str(tmp_path))
    assert table.apply(
        delivery(0, trip("2024-01-05 08:00", 1), trip("2024-03-05 08:00", 2))
    ) == [JANUARY, MARCH]
    january_mtimes = get_file_mtimes(tmp_path / "file_month=2024-01-01")

    latest_delivery = delivery(2, trip("2024-01-09 08:00", 3, month="2024-03"))
    assert table.apply(latest_delivery) == [MARCH]
    assert table.apply(latest_delivery) == []
    assert table.apply(delivery(1, trip("2024-03-05 08:00", 4))) == []
    assert rows(table.read(), "file_month", "delivery_no", "pu_zone") == [
        (JANUARY, 0, 1),
        (MARCH, 2, 3),
    ]
    assert get_file_mtimes(tmp_path / "file_month=2024-01-01") == january_mtimes


def test_schema_drift_preserves_new_columns_and_widened_types(
    spark, folder_with, tmp_path
):
    drifted_trip = trip("2024-12-02 08:00", passenger_count=1.5, district_fee=0.75)
    tables = TableReader(
        spark,
        folder_with(
            trips=[trip("2024-11-02 08:00", airport_fee=2.0)],
            later_trips=[drifted_trip],
        ),
    )
    table = TripTable(spark, str(tmp_path))
    for name in ("trips", "later_trips"):
        table.apply(tables.trips(name).withColumn("delivery_no", F.lit(0)))
    stored = rows(table.read(), "passenger_count", "airport_fee", "district_fee")
    assert stored == [(None, 2.0, None), (1.5, None, 0.75)]


def test_rerun_completes_interrupted_partition_overwrite(spark, delivery, tmp_path):
    TripTable(spark, str(tmp_path)).apply(delivery(0, trip("2024-03-05 08:00", 1)))
    march_trips = [trip("2024-03-05 08:00", 2), trip("2024-03-05 08:00", 3)]
    with crash_before_journal():
        TripTable(spark, str(tmp_path)).apply(delivery(1, march_trips[0]))

    resumed = TripTable(spark, str(tmp_path))
    assert resumed.apply(delivery(1, *march_trips)) == [MARCH]
    assert rows(resumed.read(), "pu_zone") == [(2,), (3,)]


def test_monthly_file_is_counted_exactly_once_across_retries_and_crashes(
    spark, tmp_path
):
    trips = [trip("2024-01-05 08:00"), trip("2024-01-05 09:00", month="2024-03")]
    january_path, march_path = write_monthly_inputs(
        spark.createDataFrame(trip_table(trips)), f"{tmp_path}/in"
    )
    table = DailyCountTable(spark, f"{tmp_path}/table")
    assert table.add_file(january_path)
    with crash_before_journal():
        table.add_file(march_path)

    resumed = DailyCountTable(spark, f"{tmp_path}/table")
    assert resumed.deliveries() == {JANUARY: 0}
    assert [
        resumed.add_file(path) for path in (january_path, march_path, march_path)
    ] == [False, True, False]
    assert rows(resumed.read()) == [
        ("dropoff", "24", date(2024, 1, 5), 2, JANUARY, MARCH),
        ("pickup", "4", date(2024, 1, 5), 2, JANUARY, MARCH),
    ]


def test_restating_a_month_preserves_counts_from_other_files(spark, delivery, tmp_path):
    def pickup(day, zone, month="2024-01"):
        return trip(f"2024-01-{day:02d} 08:00", zone, seconds=None, month=month)

    table = DailyCountTable(spark, str(tmp_path), STUDY.period)
    table.restate(
        delivery(0, pickup(5, 1), pickup(5, 1, "2024-03"), pickup(6, 2), pickup(7, 3))
    )
    redelivery = delivery(1, pickup(7, 3), pickup(8, 4))
    with crash_before_journal():
        table.restate(redelivery)

    changes = rows(
        table.restate(redelivery), "zone_id", "old_count", "new_count", "change_type"
    )
    assert changes == [
        ("1", 2, 1, "update"),
        ("2", 1, 0, "delete"),
        ("4", 0, 1, "insert"),
    ]
    assert rows(table.read(), "zone_id", "trip_count") == [("1", 1), ("3", 1), ("4", 1)]
    assert (
        rows(
            table.restate(redelivery),
            "zone_id",
            "old_count",
            "new_count",
            "change_type",
        )
        == changes
    )
    assert table.restate(delivery(0, pickup(9, 9))).collect() == []


@pytest.mark.parametrize(
    "job",
    [
        maintenance.reissued_month_replace,
        maintenance.daily_counts_upsert,
        maintenance.daily_counts_restatement,
        maintenance.feature_table_refresh,
        forecasts.forecast_refresh_upsert,
    ],
)
def test_rerun_is_idempotent_and_writes_no_files(spark, town_dir, tmp_path, job):
    result = rows(job(spark, town_dir, str(tmp_path)))
    mtimes = get_file_mtimes(tmp_path)
    assert rows(job(spark, town_dir, str(tmp_path))) == result != []
    assert get_file_mtimes(tmp_path) == mtimes
