"""End-to-end study pipeline that checkpoints every stage and resumes after an interruption."""

from __future__ import annotations

import logging
import threading
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbcast.models.boosting import FULL_BOOSTING, BoostingSettings
from curbcast.operators.cleaning import clean_trips
from curbcast.operators.flows import FLOW_PRESETS, FlowSelection
from curbcast.operators.zones import attach_feature_positions, get_mapped_zones
from curbcast.plans.features import build_training_table
from curbcast.plans.reports import FLOW_MAP, WEEKLY_DEMAND, DemandSummary
from curbcast.plans.training import train_and_forecast
from curbcast.session import run_concurrently
from curbcast.sources.inputs import Inputs
from curbcast.sources.monthly import union_by_name
from curbcast.sources.stored import Journal, repartition_for_write, overwrite_table
from curbcast.sources.tables import TableReader
from curbcast.sources.workspace import new_scratch_path
from curbcast.study import DROPOFF, PICKUP, STUDY, Side, Study

log = logging.getLogger(__name__)

LOAD, FEATURES = "load_trips", "demand_features"

# Stages within a step are independent, so they run concurrently.
STEPS = (
    (LOAD,),
    (WEEKLY_DEMAND, "pickup_zone_demand", "dropoff_zone_demand", FLOW_MAP),
    (FEATURES,),
    ("pickup_forecast", "dropoff_forecast"),
)
STAGES = tuple(stage for step in STEPS for stage in step)


class StudyRun:
    """Run ingestion, the four analyses, feature engineering and both forecasts, writing each to ``output/STAGE``.

    A stage is added to the commit log only after its output is fully written. Uncommitted output from an
    interrupted run is overwritten by the next run. Downstream stages read the stored trips and features, not
    the raw inputs. Forecast models, CSV files and map layers are written to ``output/published/SIDE``.

    The commit log also records the input fingerprint and all settings. Any change to them reruns every stage.
    """

    def __init__(
        self,
        spark: SparkSession,
        inputs: Inputs,
        output: str,
        flows: FlowSelection = FLOW_PRESETS["detailed"],
        settings: BoostingSettings = FULL_BOOSTING,
        study: Study = STUDY,
    ):
        self._spark = spark
        self._output = output
        self._flows = flows
        self._settings = settings
        self._study = study
        self._trips, self._zones, self._allowlist = inputs.read(spark)
        self._basis = [
            inputs.fingerprint(spark),
            repr(flows),
            repr(settings),
            repr(study),
        ]
        self._mapped = get_mapped_zones(self._zones, self._allowlist)
        self._journal = Journal(spark, f"{output}/journal")
        self._lock = threading.Lock()
        self._summary: DemandSummary | None = None

    def finished(self) -> dict[str, int]:
        """Map each completed stage to the number of the run that wrote it."""
        return {stage: metadata["run_no"] for stage, metadata in self._stages().items()}

    def read(self, stage: str) -> DataFrame:
        """Read the output of a completed stage."""
        metadata = self._stages().get(stage)
        if metadata is None:
            raise ValueError(f"Stage {stage} has not finished")
        schema = StructType.fromJson(metadata["schema"])
        return (
            self._spark.read.schema(schema)
            .parquet(f"{self._output}/{stage}")
            .select(*schema.names)
        )

    def run(self, stop_after: str = STAGES[-1]) -> None:
        """Run the pending stages up to and including ``stop_after``."""
        if stop_after not in STAGES:
            raise ValueError(
                f"Unknown stage {stop_after!r}; choose from {', '.join(STAGES)}"
            )
        requested_stages = STAGES[: STAGES.index(stop_after) + 1]
        last_commit = self._journal.last()
        run_state = {
            "run_no": last_commit.get("run_no", 0) + 1,
            "basis": self._basis,
            "stages": self._stages(),
        }
        if last_commit.get("stages") and not run_state["stages"]:
            log.warning(
                "The inputs or settings differ from those of the last run, so all stages are done again"
            )
        self._journal.append(run_state)

        for step in STEPS:
            pending_stages = [
                stage
                for stage in step
                if stage in requested_stages and stage not in run_state["stages"]
            ]
            run_concurrently(
                self._spark,
                lambda stage: self._complete(stage, run_state),
                pending_stages,
            )

    def progress(self) -> DataFrame:
        """Return the ``stage_no``, ``run_no`` and output ``row_count`` of each completed stage."""
        return union_by_name(
            self.read(stage).agg(
                F.lit(stage).alias("stage"),
                F.lit(STAGES.index(stage) + 1).alias("stage_no"),
                F.lit(run_no).alias("run_no"),
                F.count("*").alias("row_count"),
            )
            for stage, run_no in self.finished().items()
        )

    def _stages(self) -> dict[str, dict[str, Any]]:
        """Return the committed stages, or an empty dict if the inputs or settings have changed."""
        last_commit = self._journal.last()
        return last_commit["stages"] if last_commit.get("basis") == self._basis else {}

    def _complete(self, stage: str, run_state: dict[str, Any]) -> None:
        stage_builders = {
            LOAD: lambda: attach_feature_positions(
                clean_trips(repartition_for_write(self._trips, "file_month")),
                self._mapped,
            ),
            WEEKLY_DEMAND: lambda: self._shared_summary().report(
                WEEKLY_DEMAND, self._flows
            ),
            "pickup_zone_demand": lambda: self._shared_summary().zone_demand(PICKUP),
            "dropoff_zone_demand": lambda: self._shared_summary().zone_demand(DROPOFF),
            FLOW_MAP: lambda: self._shared_summary().report(FLOW_MAP, self._flows),
            FEATURES: lambda: build_training_table(self.read(LOAD), self._study),
            "pickup_forecast": lambda: self._forecast(PICKUP),
            "dropoff_forecast": lambda: self._forecast(DROPOFF),
        }
        stage_df = overwrite_table(
            stage_builders[stage](),
            f"{self._output}/{stage}",
            ["file_month"] if stage == LOAD else [],
        )
        with self._lock:
            run_state["stages"][stage] = {
                "run_no": run_state["run_no"],
                "schema": stage_df.schema.jsonValue(),
            }
            self._journal.append(run_state)

    def _shared_summary(self) -> DemandSummary:
        with self._lock:
            if self._summary is None:
                self._summary = DemandSummary.of(self.read(LOAD), self._mapped)
            return self._summary

    def _forecast(self, side: Side) -> DataFrame:
        publish_dir = f"{self._output}/published/{side.name}"
        return train_and_forecast(
            self.read(FEATURES),
            self._zones,
            self._allowlist,
            side,
            publish_dir,
            self._settings,
            self._study,
        )


def full_run_with_restart(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: BoostingSettings = FULL_BOOSTING,
) -> DataFrame:
    """Run the study through the feature stage, resume it for the forecasts and return row counts per stage."""
    inputs = Inputs.of(TableReader(spark, data_dir))
    output = output or new_scratch_path(spark, "study")
    StudyRun(spark, inputs, output, FLOW_PRESETS["light"], settings).run(
        stop_after=FEATURES
    )
    resumed_run = StudyRun(spark, inputs, output, FLOW_PRESETS["light"], settings)
    resumed_run.run()
    return resumed_run.progress()
