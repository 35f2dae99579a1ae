"""Test jobs on small synthetic inputs against hand-calculated results. 1 January 2024 is a Monday."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest

from curbcast.plans import (
    deliveries,
    demand,
    evaluation,
    features,
    flows,
    forecasts,
    loading,
    series,
    streams,
    zones,
)
from curbcast.study import STUDY
from tests.support import rows
from tests.town import (
    make_split_node,
    leaf,
    make_model_rows,
    make_polygon_geojson,
    make_square_ring,
    trip,
)

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
APRIL = date(2024, 4, 1)


def pickups(time: str, count: int = 1, zone: int | None = 4, **overrides) -> list[dict]:
    """Build trips with a null dropoff time so they count only as pickups."""
    return [trip(time, zone, seconds=None, **overrides)] * count


def between(
    od_counts: dict[tuple, int], time: str | None = "2024-01-01 08:00"
) -> list[dict]:
    return [
        trip(time, *pair) for pair, count in od_counts.items() for _ in range(count)
    ]


def approx_rows(*expected: tuple) -> list:
    return [pytest.approx(row, abs=1e-9) for row in expected]


@pytest.fixture
def run(spark, folder_with):
    return lambda job, trips, **tables: job(spark, folder_with(trips=trips, **tables))


def test_od_counts_include_reverse_and_net_counts(run):
    trips = between({(4, 24): 3, (24, 4): 1, (7, 7): 2}) + between(
        {(None, 4): 1}, time=None
    )
    expected = [
        ("0", "4", 1, 0, 1),
        ("24", "4", 1, 3, -2),
        ("4", "24", 3, 1, 2),
        ("7", "7", 2, 2, 0),
    ]
    assert rows(run(flows.od_counts, trips)) == expected


def test_top_destinations_break_ties_lexicographically_and_report_share_of_all_outbound_trips(
    run,
):
    trips = between(
        {(4, 4): 9, (4, 9): 3, (4, 24): 2, (4, 100): 2, (4, 1): 1, (4, 2): 1, (4, 3): 1}
    )
    destinations_df = run(flows.top_destinations_per_zone, trips)
    assert rows(
        destinations_df, "destination_rank", "do_zone", "share", "cumulative_share"
    ) == approx_rows(
        (1, "9", 0.3, 0.3),
        (2, "100", 0.2, 0.5),
        (3, "24", 0.2, 0.7),
        (4, "1", 0.1, 0.8),
        (5, "2", 0.1, 0.9),
    )


def test_flows_are_ranked_and_scaled_per_hour(run):
    monday_trips = between({(4, 24): 5, (24, 4): 3, (100, 4): 1, (4, 4): 9, (4, 31): 9})
    assert rows(
        run(
            flows.top_flows_by_hour,
            monday_trips + between({(7, 4): 2}, "2024-01-06 08:59"),
        )
    ) == [
        (0, 8, 1, "4", "24", 5, 5.0),
        (0, 8, 2, "24", "4", 3, 2.75),
        (0, 8, 3, "100", "4", 1, 0.5),
        (1, 8, 1, "7", "4", 2, 1.0),
    ]


def test_zone_audit_reports_allowlist_geometry_and_trip_coverage(run):
    polygon = make_polygon_geojson(make_square_ring(0, 0, 1))
    zone_rows = [
        (0, 4, "", "", polygon),
        (1, 13, "", "", polygon),
        (2, 13, "", "", None),
        (3, 31, "", "", polygon),
    ]
    audit_df = run(
        zones.zone_coverage_audit,
        between({(4, None): 2}),
        zones=zone_rows,
        allowlist=[4, 13, 1288],
    )
    assert rows(audit_df) == [
        ("0", False, 0, 0, 2, False),
        ("1288", True, 0, 0, 0, False),
        ("13", True, 2, 0, 0, False),
        ("31", False, 1, 0, 0, False),
        ("4", True, 1, 2, 0, True),
    ]


def test_out_of_period_date_affects_only_unfiltered_average(run):
    trips = (
        between({(4, 24): 4})
        + between({(7, 24): 1}, "2031-01-01 08:00")
        + between({(4, 24): 1}, None)
    )
    assert rows(run(demand.period_zone_demand, trips)) == [
        ("dropoff", "24", 6, 2, 4, 1, 3.0, 4.0),
        ("pickup", "4", 5, 2, 4, 1, 2.5, 4.0),
        ("pickup", "7", 1, 2, 0, 1, 0.5, 0.0),
    ]


def test_weekly_profile_breaks_peak_ties_by_earliest_hour_of_week(run):
    trips = (
        pickups("2024-01-01 09:00", 3)
        + pickups("2024-01-15 09:30")
        + pickups("2024-01-02 05:00", 4)
    )
    assert rows(run(demand.zone_weekly_profile, trips)) == [
        ("pickup", "4", 0, 9, 4, 2, 2.0, 0.5, True),
        ("pickup", "4", 1, 5, 4, 1, 4.0, 0.5, False),
    ]


def test_running_imbalance_resets_at_midnight(run):
    trips = [*pickups("2024-01-01 22:10", 2), trip("2024-01-01 23:55", 4, 4)]
    assert rows(run(demand.zone_hourly_imbalance, trips)) == [
        ("4", datetime(2024, 1, 1, 22), 2, 0, -2, -2),
        ("4", datetime(2024, 1, 1, 23), 1, 0, -1, -3),
        ("4", datetime(2024, 1, 2, 0), 0, 1, 1, 1),
    ]


def test_hotspots_report_previous_month_rank_outside_top_ten(run):
    jan_trips = [
        row for zone in range(10, 21) for row in pickups("2024-01-05 08:00", zone=zone)
    ]
    df = run(
        demand.monthly_hotspot_ranks,
        jan_trips + pickups("2024-02-05", 2, 20) + pickups("2024-04-05", 1, 20),
    )
    assert df.count() == 12
    assert rows(df.filter("zone_id = '20'")) == [
        ("pickup", FEBRUARY, 1, "20", 2, 1.0, 11, 1),
        ("pickup", APRIL, 1, "20", 1, 1.0, None, None),
    ]


def test_rollup_counts_distinct_days_and_zones_at_each_level(run):
    trips = (
        pickups("2024-01-05", 2) + pickups("2024-01-05", 1, 24) + pickups("2024-02-01")
    )
    rollup_df = run(
        demand.borough_demand_rollup, trips + pickups("2024-01-05", 1, 55)
    ).drop("side")
    assert rows(rollup_df.filter("period = 'all' AND level != 'zone'")) == [
        ("borough", "Sud", "all", "all", 4, 2, 2),
        ("borough", "unknown", "all", "all", 1, 1, 1),
        ("city", "all", "all", "all", 5, 3, 2),
    ]
    assert rows(rollup_df.filter("zone_id = '4'"), "period", "trip_count") == [
        ("2024-01", 2),
        ("2024-02", 1),
        ("all", 3),
    ]


def test_neighbouring_high_demand_zones_form_hotspot(run):
    zone_rows = [
        (zone, zone, "", "", make_polygon_geojson(make_square_ring(x, 0, 0.001)))
        for zone, x in ((1, 0), (2, 0.01), (3, 0.5))
    ]
    trips = pickups("2024-01-01 08:00", 3, 1) + pickups("2024-01-01 08:00", 3, 2)
    scores_df = run(demand.spatial_hotspot_scores, trips, zones=zone_rows).filter(
        "score IS NOT NULL"
    )
    # The counts 3, 3 and 0 have a mean of 2 and a population standard deviation of sqrt(2).
    sqrt2 = math.sqrt(2)
    assert rows(scores_df) == approx_rows(
        ("pickup", 8, "1", 3, 2, 6, sqrt2),
        ("pickup", 8, "2", 3, 2, 6, sqrt2),
        ("pickup", 8, "3", 0, 1, 0, -sqrt2),
    )


def test_empty_hours_report_typical_count_for_weekday_and_hour(run):
    empty_hours_df = run(
        demand.empty_hours,
        pickups("2024-01-01 08:00", 2) + pickups("2024-01-15 08:59", 4),
    )
    assert empty_hours_df.count() == 335 * 24 - 2
    monday_rows = rows(empty_hours_df.filter("usual_rides IS NOT NULL"))
    assert len(monday_rows) == 48 - 2 and monday_rows[0] == (
        datetime(2024, 1, 8, 8),
        3.0,
    )


def test_lateness_is_measured_in_days_before_file_month(run):
    times = [
        "2024-03-10 08:00",
        "2031-01-01 08:00",
        "2024-02-29 23:59",
        "2024-02-20 00:00",
        None,
    ]
    profile_df = run(
        loading.late_arrival_profile, [trip(time, month="2024-03") for time in times]
    )
    assert rows(profile_df) == [(0, 2, 0.5), (1, 1, 0.75), (10, 1, 1.0)]


def test_split_summary_reports_unseen_zones_and_includes_empty_splits(run):
    trips = (
        pickups("2024-06-14 23:59:59", 2)
        + pickups("2024-09-07")
        + pickups("2024-11-30 23:59:59", 1, 7)
    )
    summary_df = run(features.split_summary, trips + pickups("2024-11-30 23:59:59.5"))
    train_end = datetime(2024, 6, 14, 23, 59, 59)
    assert rows(summary_df)[3:] == [
        (
            "pickup",
            "test",
            2,
            2,
            2,
            1,
            datetime(2024, 9, 7),
            datetime(2024, 11, 30, 23, 59, 59),
        ),
        ("pickup", "train", 1, 2, 1, 0, train_end, train_end),
        ("pickup", "validation", 0, 0, 0, 0, None, None),
    ]


def test_gap_filled_lags_use_calendar_days(run):
    filled_df = run(
        features.gap_filled_features,
        pickups("2024-01-01", 7) + pickups("2024-01-08", 14),
    )
    daily_rows = rows(
        filled_df,
        "trip_date",
        "trip_count",
        "trip_count_lag1",
        "trip_count_lag7",
        "rolling_avg",
    )
    mean = 21 / 335
    assert len(daily_rows) == 335
    assert [daily_rows[day][1:] for day in (0, 1, 6, 7)] == approx_rows(
        (7, mean, mean, mean), (0, 7, mean, mean), (0, 0, mean, 1), (14, 0, 7, 2)
    )


def test_hourly_lags_use_time_offsets_and_are_null_before_period_start(run):
    counts = {
        "2024-01-01 00:30": 2,
        "2024-01-07 00:00": 5,
        "2024-01-07 23:59": 14,
        "2024-01-08 00:00": 1,
    }
    df = run(
        features.hourly_zone_features,
        [row for time, count in counts.items() for row in pickups(time, count)],
    )
    assert [
        row[1:]
        for row in rows(
            df, "hour_start", "lag_1h", "lag_24h", "lag_168h", "prior_week_avg"
        )
    ] == [
        (None, None, None, None),
        (0, 0, None, None),
        (0, 0, None, None),
        (14, 5, 2, 0.125),
    ]


def test_flow_lags_skip_days_without_trips(run):
    trips = between({(4, 24): 1}, "2024-06-14 23:59") + between(
        {(4, 24): 3, (24, 4): 5}, "2024-06-22 08:00"
    )
    assert rows(run(features.flow_daily_features, trips)) == [
        ("24", "4", date(2024, 6, 22), 5, 5, 6, 1, 5.0, 5.0, 5.0, "validation"),
        ("4", "24", date(2024, 6, 14), 1, 4, 6, 0, 2.0, 2.0, 2.0, "train"),
        ("4", "24", date(2024, 6, 22), 3, 5, 6, 1, 1.0, 2.0, 2.0, "validation"),
    ]


def test_baselines_predict_from_earlier_rows(run):
    # Daily counts are 1 to 3 in training, 4 to 7 in validation, and 10 on the only test day.
    days = ["01-01", "01-02", "01-03", "07-01", "07-02", "07-03", "07-04"]
    trips = [
        row
        for count, day in enumerate(days, start=1)
        for row in pickups(f"2024-{day}", count)
    ]
    metrics_df = run(
        series.baseline_forecast_metrics, trips + pickups("2024-10-01", 10)
    )
    assert rows(metrics_df, "method", "mae", "rmse", "r2") == [
        ("lag1", 3, 3, None),
        ("lag7", 9, 9, None),
        ("prior_week", 6, 6, None),
        ("zone_mean", 8, 8, None),
    ]


def test_anomalies_require_absolute_score_of_at_least_three(run):
    monday_trips = [
        row for day in (1, 8, 15, 22) for row in pickups(f"2024-01-{day:02d}", 10)
    ]
    anomalies_df = run(
        series.demand_anomalies,
        monday_trips + pickups("2024-05-01", 3) + pickups("2024-05-02", 2),
    )
    assert rows(
        anomalies_df, "trip_date", "trip_count", "expected", "score", "direction"
    ) == approx_rows(
        (date(2024, 1, 29), 0, 10, -10 / math.sqrt(11), "drop"),
        (date(2024, 5, 1), 3, 0, 3, "spike"),
    )


def test_trend_model_recovers_linear_trend_with_weekly_seasonality(run):
    counts = {
        day: index + 5 * (day.weekday() == 0)
        for index, day in enumerate(STUDY.period.dates())
    }
    trends_df = run(
        series.zone_trend_models,
        [row for day, count in counts.items() for row in pickups(str(day), count)],
    )
    # The study period has 48 Mondays. 2025 has 52, and its midpoint is at day index 548.
    assert rows(trends_df) == approx_rows(
        ("pickup", "4", 167 + 5 * 48 / 335, 1, 0, 548 + 5 * 52 / 365)
    )


def test_smoothing_updates_level_and_seasonal_component_from_last_residual(run):
    trips = [
        row for day in STUDY.period.dates() for row in pickups(str(day))
    ] + pickups("2024-11-30", 10)
    forecast = rows(
        run(series.seasonal_smoothing_forecast, trips),
        "forecast_date",
        "prediction",
        "test_mae",
    )
    assert forecast == approx_rows(
        *[(date(2024, 12, day), 4 if day == 7 else 3, 10 / 85) for day in range(1, 8)]
    )


def test_ablation_increases_error_only_for_features_used_by_model(run):
    model = make_model_rows(
        [make_split_node("loc_4", 0.5, 1, 2), leaf(0), leaf(1)],
        [make_split_node("month", 10, 1, 2), leaf(0), leaf(2)],
    )
    trips = pickups("2024-09-10") + pickups("2024-11-10", 3)
    importance_df = run(evaluation.stored_model_feature_importance, trips, model=model)
    assert importance_df.count() == 7
    assert rows(importance_df.filter("blanked_rmse > 0")) == approx_rows(
        ("pickup", "month", 0, math.sqrt(2)), ("pickup", "zone", 0, 1)
    )


def test_leak_free_features_do_not_leak_target_through_imputation(run):
    # The mean is 5 over the full series and 1 over the training split.
    model = make_model_rows([make_split_node("rolling_avg", 3, 1, 2), leaf(1), leaf(9)])
    leakage_df = run(
        evaluation.stored_model_leakage,
        pickups("2024-01-10") + pickups("2024-10-10", 9),
        model=model,
    )
    assert rows(leakage_df, "sees_the_day", "mae") == [(False, 8.0), (True, 0.0)]


def test_forecast_hotspots_are_ranked_per_month(run):
    model = make_model_rows(
        [
            make_split_node("loc_4", 0.5, 1, 2),
            leaf(3),
            make_split_node("month", 7, 3, 4),
            leaf(3),
            leaf(8),
        ]
    )
    hotspots_df = run(
        forecasts.forecast_hotspots,
        pickups("2024-01-01", 2) + pickups("2024-01-01", 6, 100),
        model=model,
    )
    assert rows(hotspots_df.filter("month IN (6, 7)").drop("side")) == [
        (6, 1, "100", 3.0, 6.0, 0.5),
        (6, 2, "4", 3.0, 2.0, 1.5),
        (7, 1, "4", 8.0, 2.0, 4.0),
        (7, 2, "100", 3.0, 6.0, 0.5),
    ]


def test_forecast_vs_actual_treats_days_without_trips_as_zero(run):
    later_trips = (
        pickups("2025-02-28 23:59:59.5", 5)
        + pickups("2024-12-31", 9)
        + pickups("2025-01-01", 9, 7)
    )
    df = run(
        forecasts.forecast_vs_actual,
        pickups("2024-01-01"),
        later_trips=later_trips,
        model=make_model_rows([leaf(2)]),
    )
    assert rows(df) == approx_rows(
        ("pickup", "4", 5, 118, (58 * 2 + 3) / 59, math.sqrt((58 * 4 + 9) / 59))
    )


def test_backtest_skips_origins_before_first_trip_in_zone(run):
    trips = pickups("2024-10-25") + pickups("2024-11-02", 6)
    errors = rows(
        run(forecasts.rolling_origin_backtest, trips, model=make_model_rows([leaf(2)]))
    )
    # 2 November is at horizon 1 from the last forecast origin and horizon 8 from the previous one.
    expected = {
        day: (3, math.sqrt(10)) if day in (1, 8) else (2, 2) for day in range(1, 29)
    }
    assert errors == approx_rows(
        *[("pickup", day, 2, *mae_and_rmse) for day, mae_and_rmse in expected.items()]
    )


def test_od_projection_matches_forecast_marginals_and_preserves_odds_ratio(run):
    trips = between({(4, 4): 4, (4, 24): 1, (24, 4): 1, (24, 24): 1, (31, 4): 7})
    projected_df = run(
        forecasts.od_matrix_projection, trips, model=make_model_rows([leaf(3)])
    )
    assert rows(projected_df) == approx_rows(
        ("24", "24", 1, 2), ("24", "4", 1, 1), ("4", "24", 1, 1), ("4", "4", 4, 2)
    )


def test_stream_load_fills_missing_values_and_references_latest_zone_geometry(run):
    duplicate = trip(
        "2024-01-05 08:00", 24, 13, passenger_count=2, trip_distance=math.nan
    )
    loaded_df = run(
        streams.stream_trip_load,
        [duplicate, duplicate, trip(None, 31, None, None, month="2024-02")],
    )
    assert rows(loaded_df) == [
        *[
            (
                JANUARY,
                datetime(2024, 1, 5, 8),
                datetime(2024, 1, 5, 8, 10),
                "24",
                "13",
                9,
                None,
                2,
                0.0,
                10.0,
            )
        ]
        * 2,
        (FEBRUARY, None, None, "31", "0", None, 11, 0, 0.0, 10.0),
    ]


def test_drift_is_measured_as_total_variation_distance(run):
    trips = between({(4, 24): 3, (7, 24): 1}) + between({(9, 9): 5}, "2024-06-15 00:00")
    later_trips = between({(4, 24): 1, (None, 24): 3}, "2024-12-02 08:30") + [
        trip(None, month="2024-12")
    ]
    assert rows(
        run(deliveries.demand_drift_report, trips, later_trips=later_trips).drop(
            "file_month"
        )
    ) == [
        ("dropoff_zone", 4, 4, 0, 0, 0, 0.0),
        ("flow", 4, 4, 1, 3, 1, 0.75),
        ("pickup_zone", 4, 4, 1, 3, 1, 0.75),
        ("weekday_hour", 4, 4, 0, 0, 0, 0.0),
    ]
