"""The four descriptive analyses, selected by name or number and published from a single scan of the trips."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.functions.geometry import geometry_type
from curbcast.operators import demand
from curbcast.operators.counts import PAIR_KEYS, hours_and_pairs
from curbcast.operators.demand import AVERAGE, HOUR_COLUMNS, METRICS
from curbcast.operators.flows import (
    FLOW_PRESETS,
    FlowSelection,
    flow_map_layer,
    with_lines,
)
from curbcast.operators.zones import get_mapped_zones
from curbcast.session import run_concurrently
from curbcast.sources.geojson import read_geojson, write_geojson
from curbcast.sources.inputs import Inputs
from curbcast.sources.monthly import union_by_name
from curbcast.sources.stored import overwrite_table
from curbcast.sources.tables import TableReader
from curbcast.sources.workspace import materialize, new_scratch_path
from curbcast.study import SIDES, Side

WEEKLY_DEMAND = "weekly_demand"
FLOW_MAP = "flow_map"

# Maps each analysis name to its accepted aliases: a number and a title.
ANALYSES = {
    WEEKLY_DEMAND: ("1", "temporal heatmap"),
    "pickup_zone_demand": ("2", "pickup zone heatmap"),
    "dropoff_zone_demand": ("3", "dropoff zone heatmap"),
    FLOW_MAP: ("4", "flow map"),
}

_ZONE_REPORTS = {
    f"{side.name}_{metric}": (side, metric) for side in SIDES for metric in METRICS
}

Choices = str | int | Iterable[str | int]


def _normalise_choices(choices: Choices) -> list[str]:
    raw_choices = [choices] if isinstance(choices, (str, int)) else choices
    return [str(choice).strip().lower() for choice in raw_choices]


def resolve_report_names(analyses: Choices, metrics: Choices = AVERAGE) -> list[str]:
    """Resolve user choices to distinct report names, ignoring case and surrounding whitespace.

    A zone analysis expands to one report per metric, such as "pickup_total"; those names are also valid choices.
    """
    metrics = _normalise_choices(metrics)
    if not metrics or not set(metrics) <= set(METRICS):
        raise ValueError(
            f"Unknown metric in {metrics}; choose from {', '.join(METRICS)}"
        )
    reports_by_choice = {report: [report] for report in _ZONE_REPORTS}
    for name, aliases in ANALYSES.items():
        metric_reports = [name.replace("zone_demand", metric) for metric in metrics]
        reports_by_choice.update(dict.fromkeys((name, *aliases), metric_reports))

    report_names = []
    for choice in _normalise_choices(analyses):
        if choice not in reports_by_choice:
            raise ValueError(
                f"Unknown analysis {choice!r}; choose 1 to 4 or from {', '.join(ANALYSES)}"
            )
        report_names += reports_by_choice[choice]
    return list(dict.fromkeys(report_names))


@dataclass(frozen=True)
class DemandSummary:
    """Trip counts per hour and per zone pair, the only trip aggregates that the descriptive analyses need."""

    hours: DataFrame
    pairs: DataFrame
    mapped: DataFrame

    @classmethod
    def of(cls, trips_df: DataFrame, mapped: DataFrame) -> DemandSummary:
        return cls(*hours_and_pairs(trips_df), materialize(mapped))

    def zone_demand(self, side: Side) -> DataFrame:
        totals_df = demand.zone_totals(self.pairs, side)
        return demand.zone_demand_layer(
            totals_df, demand.active_day_count(self.hours), self.mapped, side
        )

    def report(self, name: str, flows: FlowSelection) -> DataFrame:
        """Build the report for a name returned by ``resolve_report_names``."""
        if name == WEEKLY_DEMAND:
            return demand.weekly_matrix(self.hours)
        if name == FLOW_MAP:
            return flow_map_layer(self.pairs, self.mapped, flows)
        side, metric = _ZONE_REPORTS[name]
        return demand.zone_metric(self.zone_demand(side), side, metric)


def publish_reports(
    spark: SparkSession,
    inputs: Inputs,
    output: str,
    analyses: Choices = tuple(ANALYSES),
    metrics: Choices = AVERAGE,
    flows: FlowSelection = FLOW_PRESETS["detailed"],
) -> dict[str, DataFrame]:
    """Create or overwrite one directory per report under ``output``, and return the stored reports.

    Choices and inputs are validated before anything is written.
    """
    report_names = resolve_report_names(analyses, metrics)
    trips_df, zones_df, allowlist_df = inputs.read(spark)
    summary = DemandSummary.of(trips_df, get_mapped_zones(zones_df, allowlist_df))
    stored_reports = run_concurrently(
        spark,
        lambda name: overwrite_table(summary.report(name, flows), f"{output}/{name}"),
        report_names,
    )
    return dict(zip(report_names, stored_reports))


def export_map_layers(reports: Mapping[str, DataFrame], output: str) -> dict[str, str]:
    """Write each map report to ``output/REPORT.geojson`` for use in any map viewer, and return the paths.

    Zones are exported as polygons and flow bundles as lines. Zones with null geometry are skipped.
    """
    paths = {
        name: f"{output}/{name}.geojson" for name in reports if name != WEEKLY_DEMAND
    }
    for name, path in paths.items():
        if name == FLOW_MAP:
            write_geojson(with_lines(reports[name]), path, list(PAIR_KEYS))
        else:
            write_geojson(
                reports[name].filter(F.isnotnull("geometry")), path, ["zone_id"]
            )
    return paths


def describe_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Return each report's ``row_count`` and the sum and maximum across its measure columns."""
    return union_by_name(
        _describe_report(name, report_df) for name, report_df in reports.items()
    )


def _describe_report(name: str, report_df: DataFrame) -> DataFrame:
    if name in _ZONE_REPORTS:
        measure_cols = [f"{_ZONE_REPORTS[name][0].name}_count"]
    else:
        measure_cols = HOUR_COLUMNS if name == WEEKLY_DEMAND else ["trip_count"]
    values_df = report_df.select(
        F.posexplode(F.array(*measure_cols).cast("array<double>")).alias(
            "position", "value"
        )
    )
    return values_df.agg(
        F.lit(name).alias("report"),
        F.count_if(F.col("position") == 0).alias("row_count"),
        F.sum("value").alias("value_sum"),
        F.max("value").alias("value_max"),
    )


def demand_reports_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish all six descriptive reports and return summary statistics for each stored report."""
    inputs = Inputs.of(TableReader(spark, data_dir))
    output = output or new_scratch_path(spark, "reports")
    return describe_reports(
        publish_reports(
            spark, inputs, output, metrics=METRICS, flows=FLOW_PRESETS["light"]
        )
    )


def map_layers_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the pickup, dropoff and flow maps as GeoJSON and return the features read back from the files."""
    inputs = Inputs.of(TableReader(spark, data_dir))
    output = output or new_scratch_path(spark, "maps")
    map_analyses = [name for name in ANALYSES if name != WEEKLY_DEMAND]
    paths = export_map_layers(
        publish_reports(
            spark, inputs, output, map_analyses, flows=FLOW_PRESETS["light"]
        ),
        output,
    )
    key_cols = ("zone_id", *PAIR_KEYS)
    measure_cols = ("pickup_count", "dropoff_count", "trip_count")
    properties_schema = ", ".join(
        [
            *[f"{name} string" for name in key_cols],
            *[f"{name} double" for name in measure_cols],
        ]
    )
    return union_by_name(
        read_geojson(spark, path, properties_schema).select(
            F.lit(layer).alias("layer"),
            F.concat_ws(" to ", *key_cols).alias("place"),
            geometry_type(F.col("geometry")).alias("shape_type"),
            F.coalesce(*measure_cols).alias("trips"),
        )
        for layer, path in paths.items()
    )
