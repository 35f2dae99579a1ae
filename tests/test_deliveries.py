"""Tests for incremental monthly ingestion: new files, schema drift, in-place corrections and crash recovery."""

from __future__ import annotations

from datetime import date

import pyarrow.parquet as pq
import pytest

from curbcast import cli
from curbcast.plans.deliveries import DeliveryRun
from curbcast.sources.inputs import Inputs
from tests.support import crash_before_journal, get_file_mtimes, rows
from tests.town import DRIFTED_TRIP_TYPES, TRIP_TYPES, trip, trip_table

NOVEMBER = date(2024, 11, 1)
DECEMBER = date(2024, 12, 1)


@pytest.fixture
def publish(tmp_path, town_dir):
    """Provide a function that writes a monthly file and returns Inputs covering all files written so far."""

    def write_month(month, *trips, types=TRIP_TYPES):
        pq.write_table(
            trip_table(trips, types).drop_columns("file_month"),
            tmp_path / f"trips_{month}.parquet",
        )
        return Inputs(
            sorted(map(str, tmp_path.glob("trips_*"))),
            f"{town_dir}/zone_features.parquet",
        )

    return write_month


def test_only_changed_months_are_reprocessed_even_after_crash(spark, publish, tmp_path):
    output_dir = tmp_path / "out"
    run = DeliveryRun(spark, str(output_dir))
    assert run.take_in(
        publish("2024-11", trip("2024-11-05 08:00", 4, airport_fee=2.0))
    ) == [NOVEMBER]
    november_mtimes = get_file_mtimes(output_dir / "trips" / "file_month=2024-11-01")

    drifted_trip = trip("2024-12-05 08:00", 7, passenger_count=1.5, district_fee=0.75)
    assert run.take_in(publish("2024-12", drifted_trip, types=DRIFTED_TRIP_TYPES)) == [
        DECEMBER
    ]
    assert rows(run.trips(), "passenger_count", "airport_fee", "district_fee") == [
        (0, 2.0, 0),
        (1.5, 0, 0.75),
    ]

    corrected = publish("2024-12", *[trip("2024-12-06 08:00", 9)] * 2)
    with crash_before_journal(after_records=2):
        run.take_in(corrected)
    assert run.take_in(corrected) == [DECEMBER]
    assert rows(run.reports()["pickup_average"], "zone_id", "pickup_count") == [
        ("4", 0.5),
        ("9", 1.0),
    ]
    assert (
        get_file_mtimes(output_dir / "trips" / "file_month=2024-11-01")
        == november_mtimes
    )

    all_mtimes = get_file_mtimes(output_dir)
    cli.main(
        [
            "update",
            "--trips",
            *corrected.trips,
            "--zones",
            corrected.zones,
            "--output",
            str(output_dir),
        ]
    )
    assert get_file_mtimes(output_dir) == all_mtimes


def test_one_invalid_file_fails_run_before_any_write(spark, publish, tmp_path):
    publish("2024-11", trip("2024-11-05 08:00"))
    bad_types = {
        name: dtype for name, dtype in TRIP_TYPES.items() if name != "pulocationid"
    }
    with pytest.raises(ValueError, match="pulocationid"):
        DeliveryRun(spark, f"{tmp_path}/out").take_in(
            publish("2024-12", trip("2024-12-05 08:00"), types=bad_types)
        )
    assert not (tmp_path / "out").exists()
