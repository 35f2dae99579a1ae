"""Tests that partitioned writes avoid buffering a task's rows in a sort."""

from __future__ import annotations

from contextlib import ExitStack

import pytest

from curbcast.plans import catalog
from curbcast.sources import stored
from tests.event_log import logged_events, max_buffered_write_rows, plan_nodes
from tests.support import assert_matches_sql, equivalent_sql, rows
from tests.town import trip

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture
def sorts_before_writing(spark, town_dir, tmp_path):
    """Provide a function that runs a job, checks its result and returns Sort nodes that directly feed file writes."""

    def get_input_node(node):
        (child,) = node["children"]
        return (
            get_input_node(child)
            if child["nodeName"].startswith("WholeStageCodegen")
            else child
        )

    def run_job(name):
        job = catalog.jobs()[name]
        with logged_events(spark, tmp_path / "log") as events:
            assert_matches_sql(job(spark, town_dir), equivalent_sql(job), town_dir)
        input_nodes = [
            get_input_node(node) for node in plan_nodes(events, "WriteFiles")
        ]
        assert input_nodes
        return [
            node["simpleString"] for node in input_nodes if node["nodeName"] == "Sort"
        ]

    return run_job


@pytest.fixture
def small_tasks(spark):
    """Create a session with AQE partition sizes small enough to split a few kilobytes across several tasks."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    return session


def test_write_preserves_rows_when_partitions_exceed_open_file_limit(spark, tmp_path):
    num_partitions = 2 * stored.MAX_OPEN_FILES
    df = spark.range(0, 500, 1, 1).selectExpr(
        "id", f"nullif(id % {num_partitions}, 0) AS part"
    )
    assert rows(stored.overwrite_table(df, f"{tmp_path}/table", ["part"])) == rows(df)


def test_open_file_limit_resets_only_after_last_overlapping_write(spark):
    df = spark.newSession().range(1)
    with ExitStack() as first, ExitStack() as second:
        first.enter_context(stored.table_writer(df, ["id"]))
        second.enter_context(stored.table_writer(df, ["id"]))
        first.close()
        assert df.sparkSession.conf.get(OPEN_FILES_SETTING) == str(
            stored.MAX_OPEN_FILES
        )
    assert df.sparkSession.conf.get(OPEN_FILES_SETTING) == "0"


def test_user_configured_open_file_limit_is_preserved(spark):
    session = spark.newSession()
    session.conf.set(OPEN_FILES_SETTING, "3")
    with stored.table_writer(session.range(1), ["id"]):
        assert session.conf.get(OPEN_FILES_SETTING) == "3"
    assert session.conf.get(OPEN_FILES_SETTING) == "3"


@pytest.mark.parametrize(
    "name",
    [
        "trip_validation_quarantine",
        "union_drifted_months",
        "load_trips",
        "monthly_delivery_run",
        "reissued_month_replace",
        "stream_closed_hour_counts",
        "stream_trip_load",
    ],
)
def test_trips_are_written_without_sorting(sorts_before_writing, name):
    assert sorts_before_writing(name) == []


def test_repartition_skips_shuffle_for_already_clustered_input(spark):
    df = spark.range(0, 500, 1, 10).selectExpr("id", "id DIV 10 AS part")
    assert stored.repartition_for_write(df, "part") is df


def test_repartition_preserves_rows_and_splits_skewed_partition(small_tasks, tmp_path):
    df = small_tasks.range(0, 20_000, 1, 4).selectExpr(
        "id DIV 2 AS id", "if(id % 500 < 50, id % 50, NULL) AS part"
    )
    written_df = stored.overwrite_table(
        stored.repartition_for_write(df, "part"), f"{tmp_path}/table", ["part"]
    )
    assert written_df.exceptAll(df).isEmpty() and df.exceptAll(written_df).isEmpty()
    assert sum("part=7/" in path for path in written_df.inputFiles()) == 1
    assert sum("DEFAULT_PARTITION" in path for path in written_df.inputFiles()) == 4


@pytest.mark.parametrize(
    "name", ["reissued_month_replace", "stream_closed_hour_counts", "stream_trip_load"]
)
def test_interleaved_months_are_not_buffered_in_sort(
    small_tasks, folder_with, tmp_path, name
):
    small_tasks.conf.set(OPEN_FILES_SETTING, "3")
    pickups = [f"2024-{month:02d}-15 08:00" for month in range(1, 5)]
    data_dir = folder_with(
        trips=[
            trip(pickup, seconds=seconds)
            for seconds in range(1_000)
            for pickup in pickups
        ]
    )
    job = catalog.jobs()[name]
    with logged_events(small_tasks, tmp_path / "log") as events:
        assert_matches_sql(job(small_tasks, data_dir), equivalent_sql(job), data_dir)
    assert max_buffered_write_rows(events) <= len(pickups)
