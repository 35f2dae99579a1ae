"""Approximate aggregations using sketches and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.functions.keys import zone_key, zone_number
from curbcast.operators import sketches
from curbcast.sources.stored import overwrite_table
from curbcast.sources.tables import TableReader
from curbcast.sources.workspace import resolve_table_path

DURATION_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def approx_distinct_flows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate the number of distinct zone pairs per day, per month and overall from stored daily sketches."""
    daily_sketches = sketches.daily_flow_sketches(TableReader(spark, data_dir).trips())
    return sketches.merge_flow_sketches(
        overwrite_table(
            daily_sketches, resolve_table_path(spark, output, "flow_sketches")
        )
    )


def approx_heavy_flows(
    spark: SparkSession,
    data_dir: str,
    min_share: float = 0.001,
    max_error: float = 0.0002,
) -> DataFrame:
    """Find heavy-hitter zone pairs with at least ``min_share`` of all trips, using bounded memory."""
    return sketches.find_frequent_flows(
        TableReader(spark, data_dir).trips(), min_share, max_error
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 trip durations per pickup zone and hour of day."""
    return sketches.duration_quantiles(
        TableReader(spark, data_dir).trips(), DURATION_QUANTILES
    )


def sampled_zone_demand(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Write a deterministic sample of full trip rows and use it to estimate pickups per zone."""
    sampled_trips = sketches.sample_rows(
        TableReader(spark, data_dir).trips(), fraction, seed
    )
    stored_sample = overwrite_table(
        sampled_trips, resolve_table_path(spark, output, "sampled_trips")
    )
    counts = stored_sample.groupBy(zone_number("pu_zone").alias("zone")).agg(
        F.count("*").alias("sampled_trips")
    )
    estimate = F.round(F.col("sampled_trips") / fraction).cast("bigint")
    return counts.select(
        zone_key("zone").alias("zone_id"),
        "sampled_trips",
        estimate.alias("estimated_pickups"),
    )
