"""Tests for column expressions against hand-computed values."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from curbcast.functions.geometry import line_geojson, snap_to_grid
from curbcast.functions.numbers import intensity, line_width
from curbcast.functions.parsing import parse_number, parse_time, parse_zone_key
from curbcast.functions.times import date_spine, hour_start, seconds_between, wall_clock
from curbcast.operators.zones import with_centroids
from curbcast.study import STUDY, DateRange, Study
from tests.town import make_multipolygon_geojson, make_polygon_geojson, make_square_ring


def evaluate_expression(spark, expression):
    return spark.range(1).select(expression).first()[0]


def apply_to_strings(spark, function, texts):
    return [
        row[0]
        for row in spark.createDataFrame([(t,) for t in texts], "t string")
        .select(function("t"))
        .collect()
    ]


def compute_area_and_centroid(spark, geometry):
    return tuple(
        with_centroids(spark.createDataFrame([(geometry,)], "geometry string"))
        .drop("geometry")
        .first()
    )


@pytest.mark.parametrize(
    ("geometry", "expected"),
    [
        (
            make_polygon_geojson(make_square_ring(0, 0, 4), make_square_ring(1, 1, 1)),
            (15, 61 / 30, 61 / 30),
        ),
        (
            make_polygon_geojson(
                make_square_ring(0, 0, 4)[::-1], make_square_ring(1, 1, 1)
            ),
            (15, 61 / 30, 61 / 30),
        ),
        (
            make_multipolygon_geojson(
                [make_square_ring(10, 0, 2)], [make_square_ring(14, 0, 1)[::-1]]
            ),
            (5, 11.7, 0.9),
        ),
        (
            make_polygon_geojson(
                [[-74.1, 40.1], [-74.2, 40.3], [-74.6, 41.1], [-74.1, 40.1]]
            ),
            (0, -74.3, 40.5),
        ),
        (None, (None, None, None)),
    ],
    ids=["hole", "clockwise outline", "islands", "no area", "no geometry"],
)
def test_area_and_centroid(spark, geometry, expected):
    assert compute_area_and_centroid(spark, geometry) == pytest.approx(
        expected, abs=1e-12
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(x=st.floats(-180, 180), y=st.floats(-90, 90), side=st.floats(1e-5, 1))
def test_translating_polygon_translates_centroid(spark, x, y, side):
    area, centroid_x, centroid_y = compute_area_and_centroid(
        spark, make_polygon_geojson(make_square_ring(x, y, side))
    )
    assert area == pytest.approx(side**2, rel=1e-7)
    assert (centroid_x, centroid_y) == pytest.approx(
        (x + side / 2, y + side / 2), abs=1e-12
    )


def test_snap_to_grid_rounds_half_away_from_zero(spark):
    assert evaluate_expression(
        spark, F.array(snap_to_grid(F.lit(40.71225)), snap_to_grid(F.lit(-73.98765)))
    ) == [40.7123, -73.9877]


def test_flow_line_runs_from_origin_to_destination(spark):
    endpoints_df = spark.createDataFrame(
        [(1.0, 2.0, 3.0, 4.0)], "a double, b double, c double, d double"
    )
    line = json.loads(endpoints_df.select(line_geojson("a", "b", "c", "d")).first()[0])
    assert line == {"type": "LineString", "coordinates": [[1, 2], [3, 4]]}


def test_line_width_and_intensity_scaling(spark):
    def apply_scale(scale_fn, *values):
        return evaluate_expression(spark, scale_fn(*map(F.lit, values)))

    assert [apply_scale(line_width, count, 10, 50) for count in (10, 20, 50)] == [
        0.5,
        1.625,
        5.0,
    ]
    assert apply_scale(line_width, 7, 7, 7) == 1.0
    assert [apply_scale(intensity, value, 0, 5000) for value in (-3, 1250, 9000)] == [
        0.0,
        0.25,
        1.0,
    ]
    assert apply_scale(intensity, 7, 7, 7) == 0.0


def test_parsers_require_entire_field_to_be_valid(spark):
    # The malformed values are synthetic test data.
    times = [
        " 2024-03-10 02:30:00 ",
        "2024-02-29",
        "2024-01-01T10:00:00.25",
        "2023-02-29",
        "2024-03",
        "2024-01-01\n",
    ]
    valid = [
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 2, 29),
        datetime(2024, 1, 1, 10, 0, 0, 250_000),
    ]
    assert apply_to_strings(spark, parse_time, times) == [*valid, None, None, None]
    assert apply_to_strings(
        spark, parse_zone_key, ["00041", "41.0", "41.5", "４１", None]
    ) == ["41", "41", "0", "0", "0"]
    assert apply_to_strings(
        spark, parse_number, ["1.5", "-2e2", "x", "NaN", "1e999", "3d", None]
    ) == [1.5, -200, 0, 0, 0, 0, 0]


def test_period_ends_at_last_whole_second(spark):
    times = [
        "2023-12-31 23:59:59",
        "2024-01-01 00:00:00",
        "2024-11-30 23:59:59",
        "2024-11-30 23:59:59.5",
    ]
    df = spark.range(1).select(F.explode(F.array(*map(wall_clock, times))).alias("t"))
    actual = df.select(
        STUDY.period.holds("t"), STUDY.period.holds_date_of("t")
    ).collect()
    assert list(map(tuple, actual)) == [
        (False, False),
        (True, True),
        (True, True),
        (False, True),
    ]


def test_split_boundaries(spark):
    days = [date(2024, 6, 14), date(2024, 6, 15), date(2024, 9, 6), date(2024, 9, 7)]
    df = spark.createDataFrame([(day,) for day in days], "trip_date date")
    assert [row[0] for row in df.select(STUDY.split()).collect()] == [
        "train",
        "validation",
        "validation",
        "test",
    ]


def test_inconsistent_study_dates_are_rejected():
    with pytest.raises(ValueError, match="period"):
        Study(period=DateRange(date(2024, 2, 1), date(2024, 1, 1)))
    with pytest.raises(ValueError, match="test split"):
        Study(test_start=date(2024, 2, 1))


def test_timestamp_arithmetic_ignores_daylight_saving(spark):
    assert evaluate_expression(
        spark, hour_start(F.lit(date(2024, 3, 10)), F.lit(2))
    ) == datetime(2024, 3, 10, 2)
    seconds_across_dst = seconds_between(
        wall_clock("2024-03-10 01:00"), wall_clock("2024-03-10 03:00:00.5")
    )
    assert evaluate_expression(spark, seconds_across_dst) == 7200.5


@pytest.mark.parametrize(
    ("last_day", "days"),
    [(date(2025, 12, 31), 365), (date(2025, 1, 1), 1), (date(2024, 1, 1), 0)],
)
def test_date_spine_is_inclusive_and_empty_for_reversed_range(spark, last_day, days):
    spine = evaluate_expression(
        spark, date_spine(F.lit(date(2025, 1, 1)), F.lit(last_day))
    )
    assert spine == DateRange(date(2025, 1, 1), last_day).dates() and len(spine) == days
