"""Trip ingestion: loading, schema merging, parsing, validation and export."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbcast.functions.times import date_of, month_start
from curbcast.operators.cleaning import (
    QUARANTINED,
    VALID,
    clean_trips,
    fill_missing_numbers,
    parse_text_trips,
    validate_trips,
)
from curbcast.operators.counts import total_trips, trip_count
from curbcast.operators.ordering import sort_trips
from curbcast.operators.zones import (
    attach_feature_positions,
    attach_geometries,
    get_mapped_zones,
)
from curbcast.sources.geojson import write_geojson
from curbcast.sources.inputs import Inputs
from curbcast.sources.monthly import (
    read_monthly_inputs,
    union_by_name,
    write_monthly_inputs,
)
from curbcast.sources.stored import repartition_for_write, overwrite_table
from curbcast.sources.tables import TableReader
from curbcast.sources.workspace import materialize, new_scratch_path, resolve_table_path
from curbcast.study import PICKUP, SIDES, STUDY, Side, Study


@dataclass(frozen=True)
class LoadedTrips:
    """Output of ``load``: cleaned trips with geometry keys, and the mapped zones those keys reference."""

    trips: DataFrame
    mapped: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> LoadedTrips:
        return cls(
            spark.read.parquet(f"{path}/trips"), spark.read.parquet(f"{path}/zones")
        )

    def with_shapes(self) -> DataFrame:
        """Return the trips with their zone geometries as GeoJSON strings in ``pu_geometry`` and ``do_geometry``."""
        return attach_geometries(self.trips, self.mapped)


def load(spark: SparkSession, inputs: Inputs, output: str) -> LoadedTrips:
    """Clean all trips and write them under ``output``, partitioned by ``file_month``.

    The trips are only shuffled if a task would receive more months than it can write concurrently.
    """
    trips, zones, allowlist = inputs.read(spark)
    mapped_zones = overwrite_table(
        get_mapped_zones(zones, allowlist), f"{output}/zones"
    )
    cleaned_trips = attach_feature_positions(
        clean_trips(repartition_for_write(trips, "file_month")), mapped_zones
    )
    return LoadedTrips(
        overwrite_table(cleaned_trips, f"{output}/trips", ["file_month"]), mapped_zones
    )


def load_trips(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load monthly trip files and a GeoJSON zone file, and return the cleaned trips with geometry keys.

    The tables in ``data_dir`` are first staged in that layout to match how trip records are published.
    """
    tables = TableReader(spark, data_dir)
    staging_dir = new_scratch_path(spark, "inputs")
    write_geojson(
        tables.raw("zone_features"), f"{staging_dir}/zones.geojson", ["feature_pos"]
    )
    monthly_paths = write_monthly_inputs(tables.raw("trips"), staging_dir)
    inputs = Inputs(
        monthly_paths, f"{staging_dir}/zones.geojson", tables.path("zone_allowlist")
    )
    return load(spark, inputs, output or new_scratch_path(spark, "loaded")).trips


def profile_monthly_files(trips: DataFrame) -> DataFrame:
    """Profile each ``file_month``: row count, time ranges, distinct pickup dates, and out-of-month or null pickups."""
    time_bound_aggs = {
        f"{bound}_{side.name}": (agg_fn, side.time)
        for side in SIDES
        for bound, agg_fn in (("first", F.min), ("last", F.max))
    }
    daily_stats = trips.groupBy(
        "file_month", date_of("pickup_ts").alias("trip_date")
    ).agg(
        trip_count(),
        *[
            agg_fn(time_col).alias(name)
            for name, (agg_fn, time_col) in time_bound_aggs.items()
        ],
    )
    anomaly_conditions = {
        "before_month": month_start("trip_date") < month_start("file_month"),
        "after_month": month_start("trip_date") > month_start("file_month"),
        "no_pickup_time": F.isnull("trip_date"),
    }
    return daily_stats.groupBy("file_month").agg(
        total_trips(),
        *[agg_fn(name).alias(name) for name, (agg_fn, _) in time_bound_aggs.items()],
        F.count("trip_date").alias("pickup_days"),
        *[
            F.sum(F.when(condition, F.col("trip_count")).otherwise(0)).alias(name)
            for name, condition in anomaly_conditions.items()
        ],
    )


def monthly_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the trips as monthly files, then profile each file's row count, time range and out-of-month rows."""
    monthly_paths = write_monthly_inputs(
        TableReader(spark, data_dir).essentials("trips"),
        new_scratch_path(spark, "inputs"),
    )
    return profile_monthly_files(read_monthly_inputs(spark, monthly_paths))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by how many days their pickup precedes ``file_month``, to help choose a grace period.

    ``cumulative_share`` is the share of trips with a pickup time that a grace period of ``days_late`` days accepts.
    """
    days_late = F.greatest(
        F.datediff("file_month", date_of("pickup_ts")), F.lit(0)
    ).alias("days_late")
    counts = (
        TableReader(spark, data_dir)
        .trips()
        .filter(F.isnotnull("pickup_ts"))
        .groupBy(days_late)
        .agg(trip_count())
    )
    # Unpartitioned windows are safe here: there is one row per days_late value, regardless of trip volume.
    cumulative_trips = F.sum("trip_count").over(Window.orderBy("days_late"))
    return counts.withColumn(
        "cumulative_share",
        cumulative_trips / F.sum("trip_count").over(Window.partitionBy()),
    )


def union_drifted_months(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Union earlier and later months into one stored table, reconciling schema drift in columns and types."""
    tables = TableReader(spark, data_dir)
    all_trips = fill_missing_numbers(
        union_by_name([tables.raw("trips"), tables.raw("later_trips")])
    )
    reordered_df = all_trips.select(
        *[name for name in all_trips.columns if name != "file_month"], "file_month"
    )
    return overwrite_table(
        repartition_for_write(reordered_df, "file_month"),
        resolve_table_path(spark, output, "all_months"),
        ["file_month"],
    )


def text_trip_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse text trip records into typed columns, quarantining those with a missing or invalid timestamp.

    A single pass writes typed rows to ``status=loaded`` and rejects, with their raw text, to ``status=quarantined``.
    """
    parsed_trips = parse_text_trips(TableReader(spark, data_dir).trips("text_trips"))
    return overwrite_table(
        parsed_trips, resolve_table_path(spark, output, "typed_trips"), ["status"]
    ).drop("original")


def trip_validation_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None, study: Study = STUDY
) -> DataFrame:
    """Validate trips and count them by file month and validation result.

    A single pass writes every trip, with all its columns and its ``verdict``, to the ``outcome=valid`` or
    ``outcome=quarantined`` partition. Counts are read back and must reconcile with the input row count.
    """
    tables = TableReader(spark, data_dir)
    trips = tables.trips()
    outcome = F.when(F.col("verdict") == VALID, VALID).otherwise(QUARANTINED)
    validated_trips = validate_trips(trips, tables.zones(), study.period).withColumn(
        "outcome", outcome
    )
    stored_trips = overwrite_table(
        validated_trips,
        resolve_table_path(spark, output, "validated_trips"),
        ["outcome"],
    )

    verdict_counts = materialize(
        stored_trips.groupBy("file_month", "verdict").agg(trip_count())
    )
    output_count = verdict_counts.agg(total_trips()).first()[0] or 0
    input_count = trips.count()
    if output_count != input_count:
        raise RuntimeError(
            f"Validation received {input_count} trips but stored {output_count}"
        )
    share = F.col("trip_count") / F.sum("trip_count").over(
        Window.partitionBy("file_month")
    )
    return verdict_counts.withColumn("share", share)


def sorted_trip_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    side: Side = PICKUP,
    study: Study = STUDY,
) -> DataFrame:
    """Export the study period's trips sorted and ranked by time and zone. File names follow the same order."""
    sorted_trips = sort_trips(TableReader(spark, data_dir).trips(), side, study.period)
    return overwrite_table(
        sorted_trips, resolve_table_path(spark, output, f"trips_by_{side.name}")
    )
