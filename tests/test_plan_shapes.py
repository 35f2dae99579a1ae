"""Tests for the physical plan properties that determine whether a job scales."""

from __future__ import annotations

import re

import pytest

from curbcast.operators.cleaning import clean_trips, validate_trips
from curbcast.operators.joins import broadcast_if_small
from curbcast.operators.ordering import sort_trips
from curbcast.operators.zones import attach_feature_positions, get_mapped_zones
from curbcast.plans import catalog
from curbcast.sources.tables import TableReader
from curbcast.sources.workspace import materialize, materialize_as_table
from curbcast.study import PICKUP, STUDY

PICKUP_TIME_COLUMNS = {"tpep_pickup_datetime"}
TIME_COLUMNS = {*PICKUP_TIME_COLUMNS, "tpep_dropoff_datetime"}
ZONE_COLUMNS = {"pulocationid", "dolocationid"}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def shuffled_columns(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("name", "columns", "shuffles"),
    [
        ("hourly_counts", PICKUP_TIME_COLUMNS, 1),
        ("weekly_demand", PICKUP_TIME_COLUMNS, 2),
        ("od_counts", ZONE_COLUMNS, 2),
        ("top_destinations_per_zone", ZONE_COLUMNS, 2),
        ("approx_heavy_flows", ZONE_COLUMNS, 2),
        ("flow_daily_features", PICKUP_TIME_COLUMNS | ZONE_COLUMNS, 2),
        ("trips_in_progress", TIME_COLUMNS, 4),
        ("leak_free_features", TIME_COLUMNS | ZONE_COLUMNS, 2),
        ("gap_filled_features", TIME_COLUMNS | ZONE_COLUMNS, 2),
        ("hourly_zone_features", TIME_COLUMNS | ZONE_COLUMNS, 2),
        ("zone_hourly_imbalance", TIME_COLUMNS | ZONE_COLUMNS, 2),
        ("demand_anomalies", TIME_COLUMNS | ZONE_COLUMNS, 2),
        ("zone_trend_models", TIME_COLUMNS | ZONE_COLUMNS, 2),
        ("seasonal_smoothing_forecast", TIME_COLUMNS | ZONE_COLUMNS, 2),
    ],
)
def test_single_pruned_scan_is_partially_aggregated_before_shuffle(
    spark, sample_dir, plan_of, name, columns, shuffles
):
    plan = plan_of(catalog.jobs()[name](spark, sample_dir))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert {field.split(":")[0] for field in read_schema.split(",")} == columns
    assert len(shuffled_columns(plan)) == shuffles
    assert plan.index("[partial_") < plan.index(") Exchange\n")
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "name", ["forecast_seed_history", "top_flows_by_hour", "top_destinations_per_zone"]
)
def test_zone_ids_are_cast_to_string_only_after_aggregation(
    spark, sample_dir, plan_of, name
):
    plan = plan_of(catalog.jobs()[name](spark, sample_dir))
    assert "as string" not in plan[: plan.index("[partial_count")]


def test_period_filter_is_pushed_down_to_scan(spark, sample_dir, plan_of):
    (pushed_filters,) = re.findall(
        r"PushedFilters: (.*)",
        plan_of(catalog.jobs()["daily_zone_series"](spark, sample_dir)),
    )
    assert all(
        f"GreaterThanOrEqual({column}" in pushed_filters for column in TIME_COLUMNS
    )


def test_zone_joins_do_not_shuffle_trips(spark, sample_dir, plan_of):
    tables = TableReader(spark.newSession(), sample_dir)
    tables.spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    enriched = attach_feature_positions(
        clean_trips(tables.trips()),
        get_mapped_zones(tables.zones(), tables.allowlist()),
    )
    for joined in (
        enriched,
        validate_trips(tables.trips(), tables.zones(), STUDY.period),
    ):
        assert not any(
            "pickup_ts" in columns for columns in shuffled_columns(plan_of(joined))
        )


def test_lookup_over_size_limit_is_not_broadcast(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    lookup = materialize(
        session.range(100).selectExpr(
            "id", "repeat('x', 1000) AS text", "array(id) AS ids"
        )
    )
    assert "BroadcastHashJoin" in plan_of(
        session.range(5).join(broadcast_if_small(lookup, 200_000), "id")
    )
    assert "BroadcastHashJoin" not in plan_of(
        session.range(5).join(broadcast_if_small(lookup, 50_000), "id")
    )


@pytest.mark.parametrize(
    "kept", ["true", "file_month = '2024-03-01'", "date(pickup_ts) = '2024-03-05'"]
)
def test_sort_trips_uses_one_shuffle_and_one_sort_regardless_of_skew(
    spark, sample_dir, plan_of, kept
):
    plan = plan_of(
        sort_trips(
            TableReader(spark, sample_dir).trips().where(kept),
            PICKUP,
            STUDY.period,
            rows_per_part=200,
        )
    )
    assert (
        len(re.findall(r"^\(\d+\) \w+Join", plan, re.MULTILINE)) == 1
        and "Left keys [1]: [slot" in plan
    )
    assert (
        len(shuffled_columns(plan)) == 1
        and plan.count(") Sort\n") == 1
        and "SinglePartition" not in plan
    )


def test_iterative_self_join_keeps_accurate_size_estimate(spark, plan_of):
    state = spark.range(1000)
    for _ in range(3):
        state = materialize_as_table(state.join(state, "id"))
    assert "BroadcastHashJoin" in plan_of(state.join(state, "id"))


def test_forecast_plan_has_one_python_udf_node(spark, sample_dir, plan_of):
    assert (
        plan_of(catalog.jobs()["forecast_hotspots"](spark, sample_dir)).count(
            ") ArrowEvalPython"
        )
        == 1
    )
