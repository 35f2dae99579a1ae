"""Load taxi trips, describe their demand and forecast it."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import astuple, replace
from datetime import date

from pyspark.sql import SparkSession

from curbcast.models.boosting import FULL_BOOSTING, BoostingSettings
from curbcast.operators.demand import AVERAGE
from curbcast.operators.flows import FLOW_PRESETS, FlowSelection
from curbcast.plans import catalog
from curbcast.plans.deliveries import DeliveryRun
from curbcast.plans.features import build_training_table
from curbcast.plans.full_run import STAGES, StudyRun
from curbcast.plans.loading import load
from curbcast.plans.reports import (
    ANALYSES,
    describe_reports,
    export_map_layers,
    publish_reports,
)
from curbcast.plans.training import train_and_forecast
from curbcast.session import build_session, run_concurrently
from curbcast.sources.inputs import Inputs
from curbcast.sources.stored import overwrite_table
from curbcast.sources.workspace import materialize
from curbcast.study import MANHATTAN_ZONES, SIDES, STUDY, DateRange, Side, Study


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("curbcast").setLevel(logging.INFO)
    if args.command == "jobs":
        for name, job in catalog.jobs().items():
            print(f"{name}: {catalog.get_job_description(job)}")
        return
    try:
        args.run(build_session(), args)
    except (ValueError, FileNotFoundError) as error:
        parser.exit(2, f"{parser.prog}: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    path_parser = argparse.ArgumentParser(add_help=False)
    path_parser.add_argument(
        "--trips", nargs="+", required=True, help="monthly Parquet files or folders"
    )
    path_parser.add_argument(
        "--zones", required=True, help="a GeoJSON file, or a Parquet table of features"
    )
    path_parser.add_argument(
        "--allowlist",
        nargs="+",
        help="zone ids, or a Parquet table of them (default: Manhattan)",
    )
    path_parser.add_argument(
        "--output", required=True, help="the folder for the results"
    )

    flow_parser = argparse.ArgumentParser(add_help=False)
    flow_parser.add_argument(
        "--flows", choices=FLOW_PRESETS, default="detailed", help="which flows to map"
    )
    flow_parser.add_argument(
        "--top-n", type=int, help="overrides the preset's number of flows"
    )
    flow_parser.add_argument(
        "--min-trips", type=int, help="overrides the preset's smallest flow"
    )

    model_parser = argparse.ArgumentParser(add_help=False)
    date_range_kwargs = {
        "nargs": 2,
        "type": date.fromisoformat,
        "metavar": ("FIRST", "LAST"),
    }
    model_parser.add_argument(
        "--period",
        default=astuple(STUDY.period),
        help="the days to learn from",
        **date_range_kwargs,
    )
    model_parser.add_argument(
        "--horizon",
        default=astuple(STUDY.horizon),
        help="the days to forecast",
        **date_range_kwargs,
    )
    model_parser.add_argument(
        "--validation-start", type=date.fromisoformat, default=STUDY.validation_start
    )
    model_parser.add_argument(
        "--test-start", type=date.fromisoformat, default=STUDY.test_start
    )
    model_parser.add_argument("--max-trees", type=int, default=FULL_BOOSTING.max_trees)
    model_parser.add_argument("--max-depth", type=int, default=FULL_BOOSTING.max_depth)
    model_parser.add_argument(
        "--learning-rate", type=float, default=FULL_BOOSTING.learning_rate
    )

    parser = argparse.ArgumentParser(prog="curbcast", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    command = commands.add_parser(
        "load",
        parents=[path_parser],
        help="clean the trips and store them as one table",
    )
    command.set_defaults(
        run=lambda spark, args: load(spark, _inputs(args), args.output)
    )

    command = commands.add_parser(
        "reports",
        parents=[path_parser, flow_parser],
        help="publish descriptive analyses",
    )
    command.add_argument(
        "--analyses",
        nargs="+",
        default=list(ANALYSES),
        help=f"1 to 4, or {', '.join(ANALYSES)}",
    )
    command.add_argument(
        "--metrics", nargs="+", default=[AVERAGE], help="average, total or both"
    )
    command.add_argument(
        "--geojson", action="store_true", help="also write each map as a GeoJSON file"
    )
    command.set_defaults(run=_reports)

    command = commands.add_parser(
        "forecast",
        parents=[path_parser, model_parser],
        help="fit, test and roll out the models",
    )
    side_names = [side.name for side in SIDES]
    command.add_argument("--sides", nargs="+", choices=side_names, default=side_names)
    command.set_defaults(run=_forecast)

    command = commands.add_parser(
        "run",
        parents=[path_parser, flow_parser, model_parser],
        help="all of the above, resumable",
    )
    command.add_argument("--stop-after", choices=STAGES, default=STAGES[-1])
    command.set_defaults(run=_run_study)

    command = commands.add_parser(
        "update",
        parents=[path_parser, flow_parser],
        help="take in new and reissued monthly files",
    )
    command.set_defaults(run=_run_update)

    commands.add_parser("jobs", help="list the jobs that run on a data folder")

    command = commands.add_parser("job", help="run one of those jobs")
    command.add_argument("name", choices=catalog.jobs(), metavar="NAME")
    command.add_argument("data_dir", help="the folder of Parquet tables")
    command.add_argument(
        "--output",
        help="keep the result in OUTPUT/NAME and its files in OUTPUT/published/NAME",
    )
    command.add_argument(
        "--model", help="a table of trees to use instead of the folder's model_trees"
    )
    command.set_defaults(run=_run_job)
    return parser


def _inputs(args: argparse.Namespace) -> Inputs:
    allowlist = args.allowlist
    if allowlist and len(allowlist) == 1 and not allowlist[0].isdigit():
        return Inputs(args.trips, args.zones, allowlist[0])
    return Inputs(
        args.trips,
        args.zones,
        [int(zone) for zone in allowlist] if allowlist else MANHATTAN_ZONES,
    )


def _flows(args: argparse.Namespace) -> FlowSelection:
    overrides = {
        name: getattr(args, name)
        for name in ("top_n", "min_trips")
        if getattr(args, name) is not None
    }
    return replace(FLOW_PRESETS[args.flows], **overrides)


def _resolve_model_config(args: argparse.Namespace) -> tuple[BoostingSettings, Study]:
    overrides = {
        name: getattr(args, name)
        for name in ("max_trees", "max_depth", "learning_rate")
    }
    study = Study(
        DateRange(*args.period),
        args.validation_start,
        args.test_start,
        DateRange(*args.horizon),
    )
    return replace(FULL_BOOSTING, **overrides), study


def _reports(spark: SparkSession, args: argparse.Namespace) -> None:
    reports = publish_reports(
        spark, _inputs(args), args.output, args.analyses, args.metrics, _flows(args)
    )
    if args.geojson:
        export_map_layers(reports, args.output)
    describe_reports(reports).show(truncate=False)


def _forecast(spark: SparkSession, args: argparse.Namespace) -> None:
    settings, study = _resolve_model_config(args)
    sides = [side for side in SIDES if side.name in args.sides]
    trips, zones, allowlist = _inputs(args).read(spark)
    features = materialize(build_training_table(trips, study, sides))

    def forecast_side(side: Side) -> None:
        train_and_forecast(
            features,
            zones,
            allowlist,
            side,
            f"{args.output}/{side.name}",
            settings,
            study,
        )

    run_concurrently(spark, forecast_side, sides)


def _run_study(spark: SparkSession, args: argparse.Namespace) -> None:
    study_run = StudyRun(
        spark, _inputs(args), args.output, _flows(args), *_resolve_model_config(args)
    )
    study_run.run(args.stop_after)
    study_run.progress().orderBy("stage_no").show(truncate=False)


def _run_update(spark: SparkSession, args: argparse.Namespace) -> None:
    changed_months = DeliveryRun(spark, args.output, _flows(args)).take_in(
        _inputs(args)
    )
    print(
        "Changed months:",
        ", ".join(f"{month:%Y-%m}" for month in changed_months) or "none",
    )


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job, options = catalog.jobs()[args.name], {}
    job_params = inspect.signature(job).parameters
    if args.output and "output" in job_params:
        options["output"] = f"{args.output}/published/{args.name}"
    if args.model:
        if "model" not in job_params:
            raise ValueError(f"{args.name} does not use a stored model")
        options["model"] = args.model
    result = job(spark, args.data_dir, **options)
    if args.output:
        overwrite_table(result, f"{args.output}/{args.name}")
    else:
        result.show()
