"""End-to-end tests for the study pipeline through the Python API and the CLI."""

from __future__ import annotations

import json
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from curbcast import cli
from curbcast.models.boosting import BoostingSettings
from curbcast.plans import catalog
from curbcast.plans.full_run import STAGES, StudyRun, full_run_with_restart
from curbcast.sources.geojson import write_geojson
from curbcast.sources.inputs import Inputs
from curbcast.sources.monthly import write_monthly_inputs
from curbcast.sources.tables import TableReader
from tests.support import crash_before_journal, equivalent_sql, query_duckdb, rows
from tests.town import trip, trip_table

TINY_MODEL_SETTINGS = BoostingSettings(max_trees=2, max_depth=2)


def test_resumed_run_matches_standalone_jobs(spark, town_dir, tmp_path):
    stages_df = full_run_with_restart(
        spark, town_dir, str(tmp_path), TINY_MODEL_SETTINGS
    )
    progress = rows(stages_df, "stage_no", "stage", "run_no", "row_count")
    row_counts = [
        len(query_duckdb(town_dir, equivalent_sql(catalog.jobs()[stage])))
        for stage in STAGES[:6]
    ]
    seed_counts = query_duckdb(
        town_dir, equivalent_sql(catalog.jobs()["forecast_seed_history"])
    )["side"].value_counts()
    assert progress == list(
        zip(
            range(1, 9),
            STAGES,
            [1] * 6 + [2] * 2,
            [*row_counts, seed_counts["pickup"], seed_counts["dropoff"]],
        )
    )
    assert len(list(tmp_path.glob("published/*/*_forecast_2025.csv"))) == 2


def test_only_committed_stages_count_as_finished(spark, town_dir, tmp_path):
    def make_study_run():
        return StudyRun(spark, Inputs.of(TableReader(spark, town_dir)), str(tmp_path))

    make_study_run().run(stop_after="load_trips")
    loaded_files = set((tmp_path / "load_trips").rglob("*.parquet"))
    with crash_before_journal(after_records=1):
        make_study_run().run(stop_after="weekly_demand")
    assert (tmp_path / "weekly_demand").exists() and make_study_run().finished() == {
        "load_trips": 1
    }

    make_study_run().run(stop_after="weekly_demand")
    assert make_study_run().finished() == {"load_trips": 1, "weekly_demand": 3}
    assert make_study_run().read("weekly_demand").count() == 7
    assert set((tmp_path / "load_trips").rglob("*.parquet")) == loaded_files


def test_schema_is_validated_before_first_stage(spark, town_dir, tmp_path):
    path = tmp_path / "trips.parquet"
    pq.write_table(
        trip_table([trip("2024-01-05 08:00")]).drop_columns("tpep_dropoff_datetime"),
        path,
    )
    with pytest.raises(ValueError, match="tpep_dropoff_datetime"):
        StudyRun(
            spark,
            Inputs([str(path)], f"{town_dir}/zone_features.parquet"),
            f"{tmp_path}/out",
        ).run()
    assert not (tmp_path / "out").exists()


def test_zone_file_without_ids_is_rejected_before_first_stage(
    spark, town_dir, tmp_path
):
    reader = TableReader(spark, town_dir)
    renamed_df = reader.raw("zone_features").withColumnRenamed(
        "location_id", "LocationID"
    )
    write_geojson(renamed_df, f"{tmp_path}/zones.geojson", ["feature_pos"])
    with pytest.raises(ValueError, match="no location_id"):
        StudyRun(
            spark,
            Inputs([reader.path("trips")], f"{tmp_path}/zones.geojson"),
            f"{tmp_path}/out",
        ).run()
    assert not (tmp_path / "out").exists()


def test_changed_inputs_or_settings_invalidate_finished_stages(
    spark, town_dir, tmp_path
):
    reader = TableReader(spark, town_dir)
    StudyRun(spark, Inputs.of(reader), str(tmp_path)).run(stop_after="load_trips")
    assert (
        StudyRun(
            spark, Inputs.of(reader), str(tmp_path), settings=TINY_MODEL_SETTINGS
        ).finished()
        == {}
    )

    extended_inputs = replace(
        Inputs.of(reader), trips=[reader.path("trips"), reader.path("later_trips")]
    )
    resumed_run = StudyRun(spark, extended_inputs, str(tmp_path))
    resumed_run.run(stop_after="load_trips")
    assert resumed_run.finished() == {"load_trips": 2}
    assert (
        resumed_run.read("load_trips").count()
        == reader.trips().count() + reader.trips("later_trips").count()
    )


@pytest.fixture(scope="module")
def input_options(spark, town_dir, tmp_path_factory):
    """Write the town dataset as monthly trip files and a GeoJSON zone file, and return their CLI options."""
    reader = TableReader(spark, town_dir)
    input_dir = tmp_path_factory.mktemp("published")
    write_geojson(
        reader.raw("zone_features"), f"{input_dir}/zones.geojson", ["feature_pos"]
    )
    return [
        "--trips",
        *write_monthly_inputs(reader.raw("trips"), str(input_dir)),
        "--zones",
        f"{input_dir}/zones.geojson",
    ]


def test_reports_command(input_options, tmp_path):
    report_options = [
        "--analyses",
        "2",
        "Flow Map",
        "--metrics",
        "TOTAL",
        "--min-trips",
        "1",
        "--top-n",
        "2",
    ]
    cli.main(
        [
            "reports",
            *input_options,
            "--output",
            str(tmp_path),
            *report_options,
            "--geojson",
        ]
    )
    assert pq.read_table(tmp_path / "flow_map").num_rows == 2
    features = json.loads((tmp_path / "pickup_total.geojson").read_text())["features"]
    assert [feature["properties"]["zone_id"] for feature in features] == [
        "100",
        "24",
        "4",
    ]


def test_forecast_command(input_options, tmp_path):
    model_options = [
        "--max-trees",
        "2",
        "--max-depth",
        "2",
        "--horizon",
        "2026-01-01",
        "2026-01-10",
    ]
    scope_options = ["--sides", "pickup", "--allowlist", "7", "31"]
    cli.main(
        [
            "forecast",
            *input_options,
            "--output",
            str(tmp_path),
            *scope_options,
            *model_options,
        ]
    )
    lines = (tmp_path / "pickup" / "pickup_forecast_2026.csv").read_text().split()
    assert [line.split(",")[0] for line in lines] == ["PULocationID", "31", "7"]


def test_unknown_analysis_exits_with_error_message(input_options, tmp_path, capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.main(
            ["reports", *input_options, "--output", str(tmp_path), "--analyses", "9"]
        )
    assert "Unknown analysis '9'" in capsys.readouterr().err


def test_jobs_are_listed_and_run_by_name(spark, town_dir, tmp_path, capsys):
    cli.main(["jobs"])
    assert "weekly_demand: Mean citywide pickups" in capsys.readouterr().out
    cli.main(["job", "weekly_demand", town_dir, "--output", str(tmp_path)])
    assert pq.read_table(tmp_path / "weekly_demand").num_rows == 7


def test_job_command_retains_published_files(spark, town_dir, tmp_path):
    cli.main(["job", "forecast_csv_export", town_dir, "--output", str(tmp_path)])
    assert (
        len(list(tmp_path.glob("published/forecast_csv_export/*_forecast_2025.csv")))
        == 2
    )
