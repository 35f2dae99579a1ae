"""Tests for the files written by the loading jobs."""

from __future__ import annotations

import bisect
import json

import pyarrow.parquet as pq
import pytest

from curbcast.operators.ordering import sort_trips
from curbcast.plans import loading
from curbcast.study import DROPOFF, PICKUP, STUDY
from tests import town
from tests.support import rows
from tests.town import generate_typical_trips, trip


def test_loaded_trips_join_latest_geometry_for_listed_zones(
    spark, folder_with, tmp_path
):
    trips = [
        trip("2024-01-05 08:00", 24, 13),
        trip("2024-03-05 08:00", 31, 4),
        trip("2024-03-06 08:00", 55, None),
    ]
    loading.load_trips(spark, folder_with(trips=trips), str(tmp_path))
    assert {path.name for path in (tmp_path / "trips").glob("file_month=*")} == {
        "file_month=2024-01-01",
        "file_month=2024-03-01",
    }
    geometries = {
        position: geometry and json.loads(geometry)
        for position, *_, geometry in town.ZONES
    }
    actual = rows(
        loading.LoadedTrips.open(spark, str(tmp_path)).with_shapes(),
        "pu_zone",
        "pu_geometry",
        "do_geometry",
    )
    assert [
        (zone, *[text and json.loads(text) for text in trip_geometries])
        for zone, *trip_geometries in actual
    ] == [
        ("24", geometries[9], None),
        ("31", None, geometries[0]),
        ("55", None, geometries[11]),
    ]


def test_quarantined_text_records_preserve_original_fields(spark, town_dir, tmp_path):
    loading.text_trip_ingest(spark, town_dir, str(tmp_path))
    assert pq.read_table(tmp_path / "typed_trips/status=loaded")[
        "record_no"
    ].to_pylist() == [0, 3]
    originals = (
        pq.read_table(tmp_path / "typed_trips/status=quarantined")
        .sort_by("record_no")["original"]
        .to_pylist()
    )
    assert [tuple(fields.values()) for fields in originals] == list(
        town.EDGE_CASE_TEXT_TRIPS[2:]
    )


def test_each_trip_is_valid_or_quarantined_with_first_failed_rule(
    spark, folder_with, tmp_path
):
    cases = {
        "missing_time": trip(None, None),
        "missing_zone": trip("2031-01-01 08:00", None),
        "outside_period": trip("2024-11-30 23:59:59.5", seconds=-1),
        "ends_before_start": trip("2024-01-05 08:00", 55, seconds=-1),
        "unknown_zone": trip("2024-01-05 08:00", 4, 55),
        "valid": trip("2024-01-05 08:00", 13, 31, seconds=0),
    }
    trips = [
        {**row, "store_and_fwd_flag": expected_status}
        for expected_status, row in cases.items()
    ]
    loading.trip_validation_quarantine(spark, folder_with(trips=trips), str(tmp_path))
    quarantined, valid = map(
        pq.read_table, sorted(tmp_path.glob("validated_trips/outcome=*"))
    )
    assert (
        valid["store_and_fwd_flag"].to_pylist() == ["valid"]
        and valid.num_columns == len(town.TRIP_TYPES) + 1
    )
    assert quarantined.num_rows == 5 and quarantined["verdict"].equals(
        quarantined["store_and_fwd_flag"]
    )


@pytest.mark.parametrize("side", [PICKUP, DROPOFF], ids=lambda side: side.name)
def test_export_is_globally_sorted_in_filename_order(spark, town_dir, tmp_path, side):
    loading.sorted_trip_export(spark, town_dir, str(tmp_path), side)
    files = sorted(tmp_path.glob(f"trips_by_{side.name}/part-*"))
    exported = [row for file in files for row in pq.read_table(file).to_pylist()]
    keys = [(row[side.time], row[side.zone]) for row in exported]
    assert keys == sorted(keys)
    assert [row["sort_rank"] for row in exported] == [
        bisect.bisect_left(keys, key) + 1 for key in keys
    ]


def test_sort_splits_skewed_keys_across_partitions_and_preserves_ranks(trips_of):
    skewed_trips = [trip("2024-03-05 12:00", 24)] * 600 + [
        trip("2024-03-05 12:00", 100)
    ] * 300
    trips_df = trips_of(
        [
            *generate_typical_trips("2024-01", 500),
            *generate_typical_trips("2024-03", 400),
            *skewed_trips,
        ]
    )
    partitions = (
        sort_trips(trips_df, PICKUP, STUDY.period, rows_per_part=100)
        .rdd.glom()
        .collect()
    )
    keys = [(row.pickup_ts, row.pu_zone) for part in partitions for row in part]
    assert len(keys) == 1800 and keys == sorted(keys)
    assert [row.sort_rank for part in partitions for row in part] == [
        bisect.bisect_left(keys, key) + 1 for key in keys
    ]
    assert max(map(len, partitions)) <= 250
