"""Monthly incremental load: ingest new, schema-drifted and reissued trip files, then refresh published reports."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.maintenance.monthly_counts import MonthlyCountTable
from curbcast.maintenance.trip_table import (
    TripTable,
    delivery_filter,
    get_latest_deliveries,
)
from curbcast.operators.cleaning import fill_missing_numbers
from curbcast.operators.demand import METRICS
from curbcast.operators.drift import measure_drift
from curbcast.operators.flows import FLOW_PRESETS, FlowSelection
from curbcast.operators.zones import get_mapped_zones
from curbcast.plans.reports import (
    ANALYSES,
    DemandSummary,
    resolve_report_names,
    describe_reports,
)
from curbcast.session import run_concurrently
from curbcast.sources.inputs import Inputs, fingerprint
from curbcast.sources.monthly import empty_trips_df, read_monthly_inputs, union_by_name
from curbcast.sources.stored import Journal, overwrite_table
from curbcast.sources.tables import TableReader
from curbcast.sources.workspace import materialize, new_scratch_path
from curbcast.sources.zones import read_allowlist, read_zones
from curbcast.study import STUDY, Study

# Metadata per input path: its "fingerprint" and a "months" mapping of each month to its latest delivery number.
Sources = Mapping[str, dict]


class DeliveryRun:
    """Maintains the trip table under ``output/trips`` and all six reports under ``output/reports``.

    Inputs without a ``delivery_no`` column default to delivery 0. Each month keeps the rows with its highest
    delivery number across all inputs ingested so far. Inputs are fingerprinted by file size and modification time,
    so an input corrected in place is treated as reissued, and unchanged inputs are skipped without being read.

    Inputs are recorded in the commit log last, so an interrupted run can be retried and overwrites the same months.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        flows: FlowSelection = FLOW_PRESETS["detailed"],
    ):
        self._spark = spark
        self._flows = flows
        self._trips = TripTable(spark, f"{output}/trips")
        self._counts = MonthlyCountTable(spark, f"{output}/counts")
        self._reports = {
            name: f"{output}/reports/{name}"
            for name in resolve_report_names(ANALYSES, METRICS)
        }
        self._journal = Journal(spark, f"{output}/journal")

    def take_in(self, inputs: Inputs) -> list[date]:
        """Ingest inputs and return the changed months. Missing inputs and columns are reported before any write."""
        last_commit = self._journal.last()
        previous_sources = last_commit.get("sources", {})
        sources = {
            **previous_sources,
            **{
                path: self._examine(path, previous_sources.get(path))
                for path in inputs.trips
            },
        }
        commit = {
            "sources": sources,
            "maps": [
                replace(inputs, trips=[]).fingerprint(self._spark),
                repr(self._flows),
            ],
        }
        if commit == last_commit:
            return []
        mapped_zones = get_mapped_zones(
            read_zones(self._spark, inputs.zones),
            read_allowlist(self._spark, inputs.allowlist),
        )

        previous_fingerprints = _latest_fingerprints_by_month(previous_sources)
        changed = {
            month: paths
            for month, paths in _latest_fingerprints_by_month(sources).items()
            if paths != previous_fingerprints.get(month)
        }
        months = sorted(map(date.fromisoformat, changed))
        if months:
            self._replace_months(changed, sources)
            self._counts.replace(
                self._trips.read().filter(F.col("file_month").isin(months)), months
            )
        summary = DemandSummary(
            *map(materialize, (*self._counts.hours_and_pairs(), mapped_zones))
        )
        report_paths = self._reports
        run_concurrently(
            self._spark,
            lambda name: overwrite_table(
                summary.report(name, self._flows), report_paths[name]
            ),
            report_paths,
        )
        self._journal.append(commit)
        return months

    def trips(self) -> DataFrame:
        """Return all stored trips with the schema merged across months and missing numeric values filled with 0."""
        return (
            fill_missing_numbers(self._trips.read())
            if self._trips.deliveries()
            else empty_trips_df(self._spark)
        )

    def reports(self) -> dict[str, DataFrame]:
        return {
            name: self._spark.read.parquet(path) for name, path in self._reports.items()
        }

    def _examine(self, path: str, cached_metadata: dict | None) -> dict:
        current_fingerprint = fingerprint(self._spark, path)
        if cached_metadata and cached_metadata["fingerprint"] == current_fingerprint:
            return cached_metadata
        latest_deliveries = get_latest_deliveries(self._read(path))
        return {
            "fingerprint": current_fingerprint,
            "months": {
                str(month): delivery_no
                for month, delivery_no in latest_deliveries.items()
            },
        }

    def _read(self, path: str) -> DataFrame:
        df = read_monthly_inputs(self._spark, [path])
        return (
            df
            if "delivery_no" in df.columns
            else df.withColumn("delivery_no", F.lit(0))
        )

    def _replace_months(
        self, paths_by_month: Mapping[str, dict], sources: Sources
    ) -> None:
        source_dfs, deliveries = [], {}
        for path, source in sources.items():
            source_months = [
                month for month, paths in paths_by_month.items() if path in paths
            ]
            source_deliveries = {
                date.fromisoformat(month): source["months"][month]
                for month in source_months
            }
            if source_deliveries:
                source_dfs.append(
                    self._read(path).filter(delivery_filter(source_deliveries))
                )
                deliveries.update(source_deliveries)
        self._trips.replace(union_by_name(source_dfs), deliveries)


def _latest_fingerprints_by_month(sources: Sources) -> dict[str, dict[str, str]]:
    """Map each month to ``{path: fingerprint}`` for the inputs that contain its highest delivery number."""
    deliveries_by_month: dict[str, dict[str, int]] = {}
    for path, source in sources.items():
        for month, delivery_no in source["months"].items():
            deliveries_by_month.setdefault(month, {})[path] = delivery_no
    return {
        month: {
            path: sources[path]["fingerprint"]
            for path in deliveries
            if deliveries[path] == max(deliveries.values())
        }
        for month, deliveries in deliveries_by_month.items()
    }


def monthly_delivery_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the initial, later and reissued files, returning trip and report row counts and totals for each run."""
    tables = TableReader(spark, data_dir)
    output = output or new_scratch_path(spark, "deliveries")
    input_paths = [
        tables.path(name) for name in ("trips", "later_trips", "reissued_trips")
    ]
    run_summaries = []
    for run_no in range(1, len(input_paths) + 1):
        run = DeliveryRun(spark, output, FLOW_PRESETS["light"])
        run.take_in(replace(Inputs.of(tables), trips=input_paths[:run_no]))
        trips = run.trips()
        fee = F.col("district_fee") if "district_fee" in trips.columns else F.lit(0.0)
        stats = describe_reports(run.reports()).union(
            trips.agg(F.lit("trips"), F.count("*"), F.sum(fee), F.max(fee))
        )
        run_summaries.append(
            materialize(stats.select(F.lit(run_no).alias("run_no"), "*"))
        )
    return union_by_name(run_summaries).withColumnRenamed("report", "output_name")


def demand_drift_report(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Measure drift in each later file's zone, flow and hour distributions relative to the training period."""
    tables = TableReader(spark, data_dir)
    return measure_drift(
        tables.trips().filter(study.training.holds_date_of("pickup_ts")),
        tables.trips("later_trips"),
    )
