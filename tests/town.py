"""Test data for a fictional town. All trips, names and malformed text records are synthetic."""

from __future__ import annotations

import json
import math
import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

MONEY_COLUMNS = (
    "fare_amount",
    "extra",
    "tip_amount",
    "tolls_amount",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
)
TRIP_TYPES = {
    "vendorid": pa.int64(),
    "tpep_pickup_datetime": pa.timestamp("us"),
    "tpep_dropoff_datetime": pa.timestamp("us"),
    "passenger_count": pa.int64(),
    "trip_distance": pa.float64(),
    "ratecodeid": pa.int64(),
    "store_and_fwd_flag": pa.string(),
    "pulocationid": pa.int64(),
    "dolocationid": pa.int64(),
    "payment_type": pa.int32(),
    **dict.fromkeys(MONEY_COLUMNS, pa.float64()),
    "file_month": pa.date32(),
}
DRIFTED_TRIP_TYPES = {
    "district_fee": pa.float64(),
    **{
        name: dtype
        for name, dtype in reversed(TRIP_TYPES.items())
        if name != "airport_fee"
    },
    "passenger_count": pa.float64(),
    "payment_type": pa.int64(),
}
TEXT_FIELDS = (
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "pulocationid",
    "dolocationid",
    "passenger_count",
    "trip_distance",
    "total_amount",
)
ZONE_TYPES = {
    "feature_pos": pa.int64(),
    "location_id": pa.int64(),
    **dict.fromkeys(("zone_name", "borough", "geometry"), pa.string()),
}
NODE_TYPE = pa.struct(
    {
        "feature": "string",
        "threshold": "float64",
        "yes_node": "int32",
        "no_node": "int32",
        "leaf": "float64",
    }
)
TREE_TYPES = {
    "tree_id": pa.int64(),
    "side": pa.string(),
    "round_no": pa.int32(),
    "nodes": pa.list_(NODE_TYPE),
}


def trip(
    pickup: str | None,
    origin: int | None = 4,
    destination: int | None = 24,
    seconds: float | None = 600,
    **other,
) -> dict:
    """Build a trip record. ``file_month`` is the pickup month unless overridden by ``month`` (e.g. "2024-03")."""
    pickup_ts = datetime.fromisoformat(pickup) if pickup else None
    dropoff_ts = (
        (pickup_ts or datetime(2024, 1, 2)) + timedelta(seconds=seconds)
        if seconds is not None
        else None
    )
    month = other.pop("month", None) or (pickup or "2024-01")[:7]
    return {
        "vendorid": 1,
        "tpep_pickup_datetime": pickup_ts,
        "tpep_dropoff_datetime": dropoff_ts,
        "pulocationid": origin,
        "dolocationid": destination,
        "total_amount": 10.0,
        "file_month": date.fromisoformat(f"{month}-01"),
        **other,
    }


def trip_table(rows: Sequence[dict], column_types: dict = TRIP_TYPES) -> pa.Table:
    return pa.Table.from_pylist(list(rows), pa.schema(column_types))


def make_square_ring(x: float, y: float, size: float) -> list[list[float]]:
    """Return a closed square ring, ordered counter-clockwise from the lower-left corner."""
    return [[x, y], [x + size, y], [x + size, y + size], [x, y + size], [x, y]]


def make_polygon_geojson(*rings: list) -> str:
    return json.dumps({"type": "Polygon", "coordinates": rings})


def make_multipolygon_geojson(*polygons: list) -> str:
    return json.dumps({"coordinates": polygons, "type": "MultiPolygon"}, indent=1)


ZONES = (
    (
        0,
        4,
        "Old Mill",
        "Sud",
        make_polygon_geojson(
            make_square_ring(-9.0, 40.0, 0.01), make_square_ring(-8.997, 40.003, 0.004)
        ),
    ),
    (
        2,
        7,
        "Mill Pond, an enclave",
        "Sud",
        make_polygon_geojson(make_square_ring(-8.997, 40.003, 0.004)[::-1]),
    ),
    (
        3,
        24,
        "Superseded shape",
        "Nord",
        make_polygon_geojson(make_square_ring(-8.5, 40.5, 0.01)),
    ),
    (
        5,
        100,
        'Île "Deux"',
        "Côte",
        make_multipolygon_geojson(
            [make_square_ring(-8.98, 40.0, 0.004)],
            [make_square_ring(-8.97, 40.0, 0.002)[::-1]],
        ),
    ),
    (
        6,
        13,
        "Shape withdrawn below",
        "Sud",
        make_polygon_geojson(make_square_ring(-9.0, 40.02, 0.01)),
    ),
    (
        7,
        9,
        "Dropoffs only",
        None,
        make_polygon_geojson(make_square_ring(-9.01, 40.0, 0.01)),
    ),
    (8, None, None, "Sud", make_polygon_geojson(make_square_ring(-9.1, 40.0, 0.01))),
    (
        9,
        24,
        "Back\\slash\nand new line",
        "Sud",
        make_polygon_geojson(make_square_ring(-8.99, 40.0, 0.01)),
    ),
    (10, 13, "No shape", "Côte", None),
    (
        11,
        0,
        "Pier without area",
        "Côte",
        make_polygon_geojson(
            [[-9.0, 39.99], [-8.997, 39.993], [-8.994, 39.996], [-9.0, 39.99]]
        ),
    ),
    (
        40,
        31,
        "Not listed",
        "Nord",
        make_polygon_geojson(make_square_ring(-8.9, 40.1, 0.01)),
    ),
)
ALLOWLIST = (0, 4, 7, 9, 13, 24, 55, 77, 100, 1288)


def leaf(value: float) -> dict:
    return {"leaf": value}


def make_split_node(
    feature: str, threshold: float, yes_node: int, no_node: int
) -> dict:
    return {
        "feature": feature,
        "threshold": threshold,
        "yes_node": yes_node,
        "no_node": no_node,
    }


def make_model_rows(*trees: list[dict]) -> list[dict]:
    """Build model table rows using the same trees for pickups and dropoffs."""
    return [
        {
            "tree_id": offset + round_no,
            "side": side,
            "round_no": round_no,
            "nodes": nodes,
        }
        for side, offset in (("pickup", 1000), ("dropoff", 0))
        for round_no, nodes in enumerate(trees, start=1)
    ]


def _random_model() -> list[dict]:
    """Build trees whose thresholds often equal feature values, then enough no-op trees to trigger early stopping."""
    rng = random.Random(1)
    splits = [
        ("dayofweek", 3),
        ("month", 10),
        ("is_weekend", 1),
        ("loc_4", 0.5),
        ("loc_24", 1),
        ("loc_7", 0),
    ]
    splits += [
        (name, threshold)
        for name in ("trip_count_lag1", "trip_count_lag7", "rolling_avg")
        for threshold in (1, 1.5, 2, 3)
    ]
    trees = [[leaf(0.25)]]
    for _ in range(15):
        root_split, child_split = rng.sample(splits, 2)
        leaves = [leaf(rng.randrange(-4, 20) / 64) for _ in range(3)]
        trees.append(
            [
                make_split_node(*root_split, 4, 1),
                make_split_node(*child_split, 3, 2),
                *leaves,
            ]
        )
    return make_model_rows(*trees, *[[leaf(0.0)]] * 55)


def write_tables(
    data_dir: Path,
    trips: Sequence[dict] = (),
    later_trips: Sequence[dict] = (),
    reissued_trips: Sequence[dict] = (),
    text_trips: Sequence[Sequence[str | None]] = (),
    zones: Sequence[tuple] = ZONES,
    allowlist: Sequence[int] = ALLOWLIST,
    model: Sequence[dict] | None = None,
) -> str:
    """Write all input tables to ``data_dir`` as Parquet and return the directory path."""
    text_types = {"record_no": pa.int64(), **dict.fromkeys(TEXT_FIELDS, pa.string())}
    tables = {
        "trips": (trips, TRIP_TYPES),
        "later_trips": (later_trips, DRIFTED_TRIP_TYPES),
        "reissued_trips": (reissued_trips, {**TRIP_TYPES, "delivery_no": pa.int32()}),
        "text_trips": (
            [dict(zip(text_types, (3 * i, *row))) for i, row in enumerate(text_trips)],
            text_types,
        ),
        "zone_features": (
            [dict(zip(ZONE_TYPES, row)) for row in reversed(zones)],
            ZONE_TYPES,
        ),
        "zone_allowlist": (
            [{"location_id": zone} for zone in allowlist],
            {"location_id": pa.int64()},
        ),
        "model_trees": (_random_model() if model is None else model, TREE_TYPES),
    }
    for name, (rows, column_types) in tables.items():
        pq.write_table(
            pa.Table.from_pylist(list(rows), pa.schema(column_types)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def generate_typical_trips(
    month: str, count: int, seed: int = 0, **other
) -> list[dict]:
    """Generate random trips across one month, skewed so that about a third start in the same zone."""
    rng = random.Random(f"{month} {seed}")
    return [
        trip(
            f"{month}-{rng.randint(1, 28):02d} {rng.randrange(24):02d}:{rng.randrange(0, 60, 5):02d}",
            rng.choice((4, 4, 4, 4, 24, 24, 100, 7, 13, 31, 55, 0, None)),
            rng.choice((4, 24, 24, 100, 7, 9, 0, None)),
            rng.choice((300, 600, 600, 601, 900.25, 3600, 7200)),
            passenger_count=rng.choice((None, 0, 1, 2)),
            trip_distance=rng.choice((None, math.nan, 1.5, 90_000.0)),
            store_and_fwd_flag=rng.choice((None, "N", "Y")),
            **other,
        )
        for _ in range(count)
    ]


EDGE_CASE_TRIPS = (
    trip(None),
    trip(None, None, None, None),
    trip(None, None, None, None, month="2024-11"),
    trip("2023-12-31 23:59:59", month="2024-01"),
    trip("2024-01-01 00:00:00", seconds=0),
    trip("2024-01-20 10:00:00", seconds=200 * 86_400),
    trip("2024-02-26 23:59:59.999999", month="2024-03"),
    trip("2024-02-27 00:00:00", month="2024-03"),
    trip("2024-03-10 01:30:00", seconds=7200),
    trip("2024-03-10 02:30:00", -3, 2**40),
    trip("2024-06-14 23:59:59.5", seconds=0.5),
    trip("2024-09-06 23:59:59.5", 24, seconds=-60),
    trip("2024-11-03 01:30:00", 77, seconds=3600),
    trip("2024-11-20 12:00:00", 77, seconds=None, month="2024-06"),
    trip("2024-11-20 12:00:00", 77, seconds=None),
    trip("2024-11-30 23:59:59", seconds=0.25),
    trip("2024-11-30 23:59:59.5"),
    trip("1899-12-31 23:30:00", month="2024-03"),
    trip("2031-05-17 06:00:00", month="2024-01"),
)

EDGE_CASE_TEXT_TRIPS = (
    (
        "2024-03-10 02:30:00",
        "2024-03-10T02:40:00.5",
        "41",
        "00041",
        "1",
        "1.5",
        "-1.2E+1",
    ),
    (
        "  2024-02-29 ",
        "0001-01-01 00:00:00.000001",
        " 41.0 ",
        "9" * 18,
        "+2",
        "1e999",
        "1e-999",
    ),
    (
        "2023-02-29 10:00:00",
        "2024-01-01 24:00:00",
        "41.5",
        "9" * 19,
        "NaN",
        "Infinity",
        "10.32d",
    ),
    ("0000-01-01", "2024-01-01 23:59:60", "-41", "４１", "1,5", "$9", ".5"),
    (
        "2024-01-01 10:00:00\n",
        "2024-01-01 10:00:00\u00a0",
        "41\n",
        "\t41",
        "1.",
        "1\n",
        "0x10",
    ),
    (
        "2024-01-01 10:00",
        "2024-01-01 10:00:00.1234567",
        "",
        "n/a",
        "",
        "1" * 5000,
        "1;" * 3000,
    ),
    ("2024-01-01 10:00:00Z", "2024-1-1", "0", "000", "007", "1e", "١"),
    ("2024-01-01", None, None, None, None, None, None),
)


def write_sample_dataset(data_dir: Path) -> str:
    """Write five months of typical, edge-case, duplicate and refunded trips, plus later and reissued deliveries."""
    months = ("2024-01", "2024-03", "2024-06", "2024-09", "2024-11")
    trips = [row for month in months for row in generate_typical_trips(month, 250)]
    duplicates = trips[:20] + [
        {**row, "file_month": date(2024, 9, 1)} for row in trips[10:40]
    ]
    refunds = [{**row, "total_amount": -10.0} for row in trips[300:305]]
    later = generate_typical_trips(
        "2024-12", 400, district_fee=math.nan
    ) + generate_typical_trips("2025-02", 200, district_fee=0.75)
    later += [
        trip("2025-02-28 23:59:59.5", 1288),
        trip("2024-11-05 09:00:00", month="2024-12"),
    ]
    later += [trip(None, month="2025-02")]
    reissued = [
        *generate_typical_trips("2024-03", 100, seed=2, delivery_no=2),
        *generate_typical_trips("2024-03", 50, seed=1, delivery_no=1),
        *generate_typical_trips("2024-04", 30, delivery_no=1),
        trip("2024-01-05 09:00:00", month="2024-04", delivery_no=1),
    ]
    return write_tables(
        data_dir,
        [*trips, *duplicates, *refunds, *EDGE_CASE_TRIPS],
        later,
        reissued,
        EDGE_CASE_TEXT_TRIPS,
    )
