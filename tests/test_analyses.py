"""Tests for the descriptive analyses against hand-computed results."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from curbcast.operators.demand import zone_metric
from curbcast.operators.flows import FLOW_PRESETS, FlowSelection
from curbcast.plans import demand, flows, reports
from curbcast.sources.inputs import Inputs
from curbcast.sources.tables import TableReader
from curbcast.study import DROPOFF
from tests.support import rows
from tests.town import trip


def test_weekly_means_exclude_hours_without_trips(spark, folder_with):
    mondays = ["2024-01-01 08:00"] * 3 + ["2024-01-08 08:30", "2024-01-15 09:00", None]
    (monday,) = demand.weekly_demand(
        spark, folder_with(trips=map(trip, mondays))
    ).collect()
    assert tuple(monday) == (0, "Monday", *[None] * 8, 2.0, 1.0, *[None] * 14)


def test_dropoff_averages_divide_by_distinct_pickup_dates(spark, folder_with):
    trips = [
        trip("2024-01-01 12:00", 4, 55),
        trip("2024-01-01 23:55", 4, 55),
        trip("2024-01-05 12:00", 4, 55),
    ]
    demand_df = demand.dropoff_zone_demand(spark, folder_with(trips=trips))
    assert rows(
        zone_metric(demand_df, DROPOFF), "zone_id", "dropoff_count", "geometry"
    ) == [("55", 1.5, None)]
    assert rows(zone_metric(demand_df, DROPOFF, "total"), "dropoff_count") == [(3,)]
    with pytest.raises(ValueError, match="median"):
        zone_metric(demand_df, DROPOFF, "median")


@pytest.fixture
def flow_dir(folder_with):
    """Create a dataset where zones 4 and 7 share a centroid, 9 has no pickups, and 31 is unlisted."""
    counts = {
        (24, 24): 100,
        (24, 9): 60,
        (24, 7): 50,
        (24, 31): 40,
        (7, 24): 20,
        (24, 4): 10,
        (4, 24): 2,
        (31, 24): 1,
    }
    return folder_with(
        trips=[
            trip("2024-01-05 08:00", *pair)
            for pair, n in counts.items()
            for _ in range(n)
        ]
    )


def test_flow_map_filters_ranks_and_scales_widths_before_bundling(spark, flow_dir):
    columns = ("pu_zone", "do_zone", "trip_count", "linewidth", "intensity")
    assert rows(flows.flow_map(spark, flow_dir), *columns) == [
        ("24", "7", 60, 2.75, 1.0),
        ("7", "24", 20, 1.625, 0.0),
    ]
    assert rows(flows.flow_map(spark, flow_dir, top_n=1), *columns) == [
        ("24", "7", 50, 1.0, 0.0)
    ]
    assert rows(flows.flow_map(spark, flow_dir, min_trips=51)) == []


def test_uncapped_bundles_use_first_zone_ids(spark, flow_dir):
    bundles_df = flows.flow_map_uncapped(spark, flow_dir)
    assert rows(bundles_df, "pu_zone", "do_zone", "trip_count", "flow_count") == [
        ("24", "4", 60, 2),
        ("7", "24", 20, 1),
    ]


def test_flow_ranking_breaks_ties_by_zone_id_lexicographically(spark, folder_with):
    trips = [trip("2024-01-05 08:00", 24, 100), trip("2024-01-05 08:00", 100, 24)]
    assert rows(
        flows.flow_map(spark, folder_with(trips=trips), top_n=1, min_trips=1), "pu_zone"
    ) == [("100",)]


def test_full_size_flow_presets():
    assert FLOW_PRESETS["detailed"] == FlowSelection(200, 30_000)
    assert FLOW_PRESETS["overview"] == FlowSelection(100, 50_000)


def test_trips_in_progress_treats_dropoff_time_as_exclusive(spark, folder_with):
    trips = [
        trip("2024-01-05 08:30", seconds=2.5 * 3600),
        trip("2024-01-05 08:40", seconds=600),
        trip("2024-01-05 08:50", seconds=600),
    ]
    assert rows(demand.trips_in_progress(spark, folder_with(trips=trips))) == [
        (datetime(2024, 1, 5, 8), 3, 2, 3000.0),
        (datetime(2024, 1, 5, 9), 1, 1, 3600.0),
        (datetime(2024, 1, 5, 10), 1, 1, 3600.0),
    ]


def test_travel_time_quantiles_are_observed_values(spark, folder_with):
    durations = [-5, 0, *[600 + tenths / 10 for tenths in range(11)]]
    df = flows.flow_travel_times(
        spark,
        folder_with(trips=[trip("2024-01-05 08:00", seconds=s) for s in durations]),
    )
    assert rows(df) == [("4", "24", 11, 600.0, 600.5, 600.9, 601.0)]


def test_travel_time_quantiles_are_exact_in_dense_bucket(spark, folder_with):
    durations = sorted(600 + i % 700 / 1_000 for i in range(1_001))
    df = flows.flow_travel_times(
        spark,
        folder_with(trips=[trip("2024-01-05 08:00", seconds=s) for s in durations]),
    )
    assert rows(df, "median_seconds", "p90_seconds") == [
        pytest.approx((durations[500], durations[900]), abs=1e-7)
    ]


def test_reports_resolve_by_number_title_or_name():
    assert reports.resolve_report_names([1, " Flow Map\n", "WEEKLY_DEMAND"]) == [
        "weekly_demand",
        "flow_map",
    ]
    assert reports.resolve_report_names(["2", "dropoff_total"]) == [
        "pickup_average",
        "dropoff_total",
    ]
    assert reports.resolve_report_names("Dropoff Zone Heatmap", " Total ") == [
        "dropoff_total"
    ]
    assert reports.resolve_report_names(3, ["total", "average"]) == [
        "dropoff_total",
        "dropoff_average",
    ]


@pytest.mark.parametrize(
    ("analyses", "metrics"), [(["1", "5"], ["total"]), (["1", "2"], ["median"])]
)
def test_unknown_analysis_or_metric_fails_before_any_write(
    spark, town_dir, tmp_path, analyses, metrics
):
    with pytest.raises(ValueError, match="Unknown"):
        reports.publish_reports(
            spark,
            Inputs.of(TableReader(spark, town_dir)),
            str(tmp_path),
            analyses,
            metrics,
        )
    assert not list(tmp_path.iterdir())


def test_publishing_reports_is_idempotent(spark, town_dir, tmp_path):
    first = rows(
        reports.demand_reports_publish(spark, town_dir, str(tmp_path)),
        "report",
        "row_count",
        "value_max",
    )
    second = rows(
        reports.demand_reports_publish(spark, town_dir, str(tmp_path)),
        "report",
        "row_count",
        "value_max",
    )
    assert second == first
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        report for report, *_ in first
    ]


def test_exported_flow_lines_connect_zone_centroids(spark, flow_dir, tmp_path):
    reports.map_layers_export(spark, flow_dir, str(tmp_path))
    top_flow, _ = json.loads((tmp_path / "flow_map.geojson").read_text())["features"]
    start, end = top_flow["geometry"]["coordinates"]
    assert (*start, *end) == pytest.approx((-8.985, 40.005, -8.995, 40.005))
