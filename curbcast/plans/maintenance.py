"""Incremental table updates from new and reissued files. All jobs are idempotent."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.functions.keys import zone_keys, zone_number
from curbcast.maintenance.daily_counts import DailyCountTable
from curbcast.maintenance.feature_table import FeatureTable
from curbcast.maintenance.trip_table import TripTable
from curbcast.operators.counts import trip_count
from curbcast.sources.monthly import union_by_name, write_monthly_inputs
from curbcast.sources.tables import TableReader
from curbcast.sources.workspace import new_scratch_path
from curbcast.study import STUDY, Study


def _read_original_delivery(tables: TableReader) -> DataFrame:
    return tables.trips().withColumn("delivery_no", F.lit(0))


def reissued_month_replace(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite reissued months in the trip table and return trip counts per month and pickup zone."""
    tables = TableReader(spark, data_dir)
    table = TripTable(spark, output or new_scratch_path(spark, "trip-table"))
    table.apply(_read_original_delivery(tables))
    table.apply(tables.trips("reissued_trips"))
    summary = (
        table.read()
        .groupBy("file_month", zone_number("pu_zone").alias("pu_zone"), "delivery_no")
        .agg(
            trip_count(),
            F.min("pickup_ts").alias("first_pickup"),
            F.max("pickup_ts").alias("last_pickup"),
        )
    )
    return summary.withColumns(zone_keys("pu_zone"))


def daily_counts_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert daily counts per zone one monthly file at a time, including late-arriving rows.

    The first run stops after half of the files. The second resumes from persisted state alone and receives all
    of them, as a scheduled job that lists a directory would.
    """
    tables = TableReader(spark, data_dir)
    output = output or new_scratch_path(spark, "daily-counts")
    all_trips = union_by_name(
        [tables.essentials("trips"), tables.essentials("later_trips")]
    )
    monthly_paths = write_monthly_inputs(all_trips, new_scratch_path(spark, "inputs"))
    for batch_paths in (monthly_paths[: len(monthly_paths) // 2], monthly_paths):
        table = DailyCountTable(spark, output)
        for path in batch_paths:
            table.add_file(path)
    return table.read()


def daily_counts_restatement(
    spark: SparkSession, data_dir: str, output: str | None = None, study: Study = STUDY
) -> DataFrame:
    """Restate the daily counts from reissued files and return the resulting inserts, updates and deletes."""
    tables = TableReader(spark, data_dir)
    table = DailyCountTable(
        spark, output or new_scratch_path(spark, "daily-counts"), study.period
    )
    table.restate(_read_original_delivery(tables))
    return table.restate(tables.trips("reissued_trips"))


def feature_table_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    new_from: date | None = None,
    study: Study = STUDY,
) -> DataFrame:
    """Incrementally refresh the feature table and return it with each row's change type.

    The table is built from the files before ``new_from`` (default: the period's last month) and then
    refreshed with the remaining files.
    """
    trips = TableReader(spark, data_dir).trips()
    new_from = new_from or study.period.last_day.replace(day=1)
    table = FeatureTable(spark, output or new_scratch_path(spark, "features"), study)
    table.refresh(
        trips.filter(F.col("file_month") < new_from), f"files before {new_from}"
    )
    table.refresh(
        trips.filter(F.col("file_month") >= new_from), f"files from {new_from}"
    )
    return table.read()
