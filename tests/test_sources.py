"""Tests for reading and writing monthly files, GeoJSON, CSV and stored tables."""

from __future__ import annotations

import json
import math
from datetime import date, datetime
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from curbcast.sources.forecast_csv import read_forecast_csv, write_forecast_csv
from curbcast.sources.geojson import write_geojson
from curbcast.sources.monthly import read_monthly_inputs, write_monthly_inputs
from curbcast.sources.stored import Journal, SnapshotTable
from curbcast.sources.tables import TableReader
from curbcast.sources.workspace import (
    collect_bounded,
    materialize,
    materialize_as_table,
    new_scratch_path,
    get_checkpoint_dir,
)
from curbcast.sources.zones import read_allowlist, read_zones
from curbcast.study import DROPOFF, MANHATTAN_ZONES, PICKUP
from tests.support import assert_same_rows, rows
from tests.town import (
    TRIP_TYPES,
    make_polygon_geojson,
    make_square_ring,
    trip,
    trip_table,
)


def write_monthly_file(output_dir: Path, month: str, table: pa.Table) -> str:
    path = output_dir / f"yellow_tripdata_{month}.parquet"
    pq.write_table(table.drop_columns("file_month"), path)
    return str(path)


def test_monthly_inputs_round_trip(spark, town_dir, tmp_path):
    tables = TableReader(spark, town_dir)
    paths = write_monthly_inputs(tables.raw("trips"), str(tmp_path))
    assert Path(paths[1]).name == "yellow_tripdata_2024-03.parquet"
    assert sorted(map(str, tmp_path.iterdir())) == paths
    assert_same_rows(
        read_monthly_inputs(spark, paths).toArrow(), tables.trips().toArrow()
    )


def test_months_with_schema_drift_are_unioned_by_name_in_any_order(spark, tmp_path):
    narrow = trip_table(
        [trip("2024-01-05 08:00", passenger_count=2)],
        {**TRIP_TYPES, "pulocationid": pa.int32()},
    )
    drifted_types = {
        "new_fee": pa.float64(),
        **dict.fromkeys(
            ("dolocationid", "pulocationid", "passenger_count"), pa.float64()
        ),
        **dict.fromkeys(
            ("tpep_dropoff_datetime", "tpep_pickup_datetime"), pa.timestamp("us", "UTC")
        ),
        "file_month": pa.date32(),
    }
    drifted = trip_table(
        [trip("2024-03-10 02:30", 7.0, math.nan, passenger_count=1.5, new_fee=0.75)],
        drifted_types,
    )
    paths = [
        write_monthly_file(
            tmp_path, "2024-01", narrow.rename_columns({"pulocationid": "PULocationID"})
        ),
        write_monthly_file(tmp_path, "2024-02", drifted),
    ]
    for ordered_paths in (paths, paths[::-1]):
        trips = read_monthly_inputs(spark, ordered_paths)
        assert dict(trips.dtypes)["pu_zone"] == "bigint"
        actual = rows(
            trips,
            "file_month",
            "pickup_ts",
            "pu_zone",
            "do_zone",
            "passenger_count",
            "new_fee",
            "vendorid",
        )
        assert actual == [
            (date(2024, 1, 1), datetime(2024, 1, 5, 8), 4, 24, 2.0, None, 1),
            (date(2024, 2, 1), datetime(2024, 3, 10, 2, 30), 7, None, 1.5, 0.75, None),
        ]


def test_invalid_monthly_inputs_raise_descriptive_errors(spark, tmp_path):
    table = trip_table([trip("2024-01-05 08:00")])
    with pytest.raises(FileNotFoundError, match="2024-02"):
        read_monthly_inputs(
            spark,
            [
                write_monthly_file(tmp_path, "2024-01", table),
                f"{tmp_path}/trips_2024-02.parquet",
            ],
        )
    with pytest.raises(ValueError, match="2024-03.*dolocationid"):
        read_monthly_inputs(
            spark,
            [
                write_monthly_file(
                    tmp_path, "2024-03", table.drop_columns("dolocationid")
                )
            ],
        )
    with pytest.raises(ValueError, match="does not end in a month"):
        read_monthly_inputs(spark, [write_monthly_file(tmp_path, "spring", table)])


def test_geojson_round_trips_as_single_valid_file(spark, town_dir, tmp_path):
    tables = TableReader(spark, town_dir)
    path = tmp_path / "zones.geojson"
    write_geojson(tables.raw("zone_features").limit(0), str(path), ["feature_pos"])
    assert json.loads(path.read_text()) == {"type": "FeatureCollection", "features": []}

    write_geojson(tables.raw("zone_features"), str(path), ["feature_pos"])
    positions = [
        feature["properties"]["feature_pos"]
        for feature in json.loads(path.read_text())["features"]
    ]
    assert positions == sorted(positions)

    def parse_zone_rows(zones):
        return [(*row[:-1], row[-1] and json.loads(row[-1])) for row in rows(zones)]

    assert parse_zone_rows(read_zones(spark, str(path))) == parse_zone_rows(
        tables.zones()
    )


def test_external_geojson_features_are_indexed_in_file_order(spark, tmp_path):
    geometry = json.loads(make_polygon_geojson(make_square_ring(0, 0, 1)))
    features = [
        {
            "geometry": geometry,
            "properties": {"location_id": "4", "zone": "Mill", "shape_area": 1.0},
        },
        {"properties": {"location_id": 4, "borough": "Sud"}, "geometry": None},
    ]
    path = tmp_path / "zones.geojson"
    path.write_text(
        json.dumps({"features": features, "type": "FeatureCollection"}, indent=2)
    )
    assert rows(read_zones(spark, str(path)).drop("geometry")) == [
        (0, "4", "Mill", None),
        (1, "4", None, "Sud"),
    ]


def test_allowlist_from_ids(spark):
    assert rows(read_allowlist(spark, [24, 100])) == [("100",), ("24",)]
    assert read_allowlist(spark, []).count() == 0
    assert read_allowlist(spark, MANHATTAN_ZONES).distinct().count() == 58


def test_forecast_csv_is_overwritten_as_single_sorted_file(spark, tmp_path):
    path = tmp_path / "out" / "forecast.csv"
    means = [("24", 0.1), ("246", -2.0), ("239", 1 / 3)]
    forecast = spark.createDataFrame(means, "zone_id string, pred_trip_count double")
    write_forecast_csv(forecast.limit(0), DROPOFF, str(path))
    assert path.read_text() == "DOLocationID,pred_trip_count\n"

    write_forecast_csv(forecast, PICKUP, str(path))
    assert path.read_text().split() == [
        "PULocationID,pred_trip_count",
        f"239,{1 / 3}",
        "24,0.1",
        "246,-2.0",
    ]
    assert [
        file.name for file in path.parent.iterdir() if not file.name.startswith(".")
    ] == ["forecast.csv"]
    assert rows(read_forecast_csv(spark, PICKUP, str(path)).drop("side")) == rows(
        forecast
    )


def test_snapshot_table_applies_each_upsert_exactly_once_after_crash(
    spark, tmp_path, monkeypatch
):
    def make_df(*pairs):
        return spark.createDataFrame(list(pairs), "key string, value int")

    table = SnapshotTable(spark, str(tmp_path), "key string, value int")
    assert rows(table.read()) == []
    assert table.upsert(make_df(("a", 1), ("b", 1)), ["key"], "first")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Journal, "append", Mock(side_effect=OSError))
        table.upsert(make_df(("b", 2), ("c", 2)), ["key"], "second")
    assert rows(table.read()) == [("a", 1), ("b", 1)]

    assert table.upsert(make_df(("b", 2), ("c", 2)), ["key"], "second")
    assert not table.upsert(make_df(("a", 9)), ["key"], "first")
    assert rows(table.read()) == [("a", 1), ("b", 2), ("c", 2)]


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert new_scratch_path(spark, "x") != new_scratch_path(spark, "x")


@pytest.mark.parametrize("keep", [materialize, materialize_as_table])
def test_materialized_dataframe_is_independent_of_source_and_not_cached(
    spark, tmp_path, keep
):
    source = tmp_path / "ids.parquet"
    pq.write_table(pa.table({"id": [1, 2]}), source)
    materialized = keep(spark.read.parquet(str(source)))
    pq.write_table(pa.table({"id": [9]}), source)
    assert not materialized.is_cached and rows(materialized) == [(1,), (2,)]


def test_checkpoint_dir_is_required_on_a_cluster():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


def test_collect_bounded_raises_over_limit_instead_of_truncating(spark):
    assert collect_bounded(spark.range(3), 3, "ids").num_rows == 3
    with pytest.raises(ValueError, match="more than 3 ids"):
        collect_bounded(spark.range(4), 3, "ids")
