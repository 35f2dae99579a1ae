"""Approximate aggregations with bounded memory, and deterministic sampling."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbcast.functions.keys import zone_key, zone_number, zone_pair
from curbcast.functions.times import date_of, month_label
from curbcast.operators.counts import total_trips, trip_count
from curbcast.operators.demand import ALL
from curbcast.operators.durations import trips_with_positive_duration

# 2**14 HyperLogLog registers give a standard error of 0.8% in at most 16 KB.
HLL_LOG_REGISTERS = 14
# A KLL sketch is exact up to this many values; beyond that, its rank error is at most about 0.1%.
KLL_SIZE = 2_500
# A frequent-items sketch with m counters has a count error of at most 3.5 / m of all items.
_FREQUENT_ITEMS_ERROR_FACTOR = 3.5
_MERGE_GROUPS = 1_024


def daily_flow_sketches(trips: DataFrame) -> DataFrame:
    """Compute the exact ``trip_count`` and ``flows``, a mergeable HLL sketch of zone pairs, per pickup date."""
    flow_sketch = F.hll_sketch_agg(F.xxhash64(*zone_pair()), HLL_LOG_REGISTERS)
    trips_by_date = trips.filter(F.isnotnull("pickup_ts")).groupBy(
        date_of("pickup_ts").alias("trip_date")
    )
    return trips_by_date.agg(trip_count(), flow_sketch.alias("flows"))


def merge_flow_sketches(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct zone pairs (``approx_flows``) per day, per month and overall."""
    labelled = sketches.withColumns(
        {"month": month_label("trip_date"), "day": F.col("trip_date").cast("string")}
    )
    merged = labelled.rollup("month", "day").agg(
        total_trips(), F.hll_union_agg("flows").alias("flows")
    )
    grain = (
        F.when(F.isnotnull("day"), "day")
        .when(F.isnotnull("month"), "month")
        .otherwise(ALL)
    )
    return merged.select(
        grain.alias("grain"),
        F.coalesce("day", "month", F.lit(ALL)).alias("period"),
        "trip_count",
        F.hll_sketch_estimate("flows").alias("approx_flows"),
    )


def find_frequent_flows(
    trips: DataFrame, min_share: float, max_error: float
) -> DataFrame:
    """Find zone pairs with at least ``min_share`` of all trips, using one frequent-items sketch per task.

    The sketches are sized for an error of at most half of ``max_error``, as a share of all trips, and the threshold
    is lowered by the same amount. No heavy hitter is missed, and no pair below ``min_share - max_error`` is reported.
    """
    if not 0 < max_error < min_share <= 1:
        raise ValueError("Expected 0 < max_error < min_share <= 1")
    max_results = math.ceil(1 / (min_share - max_error))
    error_margin = max_error / 2
    num_counters = max(
        math.ceil(_FREQUENT_ITEMS_ERROR_FACTOR / error_margin), max_results
    )
    # Merge in two stages so that no single task has to combine every task's sketch.
    partial_sketches = (
        trips.select(
            F.concat_ws(" ", *zone_pair()).alias("pair"),
            F.spark_partition_id().alias("task"),
        )
        .groupBy(F.col("task") % _MERGE_GROUPS)
        .agg(
            F.expr(f"approx_top_k_accumulate(pair, {num_counters})").alias("sketch"),
            trip_count(),
        )
    )
    # Spark cannot combine zero sketches, so group by a constant: empty input then produces no groups.
    merged = partial_sketches.groupBy(F.lit(ALL)).agg(
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {max_results})"
        ).alias("leaders"),
        F.sum("trip_count").alias("total_trips"),
    )
    top_pairs = merged.select(
        F.inline("leaders").alias("pair", "approx_trips"), "total_trips"
    )
    return top_pairs.filter(
        F.col("approx_trips") / F.col("total_trips") >= min_share - error_margin
    ).select(
        F.substring_index("pair", " ", 1).alias("pu_zone"),
        F.substring_index("pair", " ", -1).alias("do_zone"),
        "approx_trips",
        "total_trips",
    )


def duration_quantiles(trips: DataFrame, quantiles: Mapping[str, float]) -> DataFrame:
    """Estimate the named trip duration quantiles per pickup zone and hour of day, using KLL sketches.

    The rows for zone "all" come from merging the per-zone sketches, so each trip is sketched only once.
    """
    zone_sketches = (
        trips_with_positive_duration(trips)
        .groupBy(
            zone_number("pu_zone").alias("zone_id"),
            F.hour("pickup_ts").alias("hour_of_day"),
        )
        .agg(trip_count(), F.kll_sketch_agg_double("seconds", KLL_SIZE).alias("sketch"))
    )
    merged = (
        zone_sketches.withColumn(
            "zone_id", F.explode(F.array(zone_key("zone_id"), F.lit(ALL)))
        )
        .groupBy("zone_id", "hour_of_day")
        .agg(total_trips(), F.kll_merge_agg_double("sketch", KLL_SIZE).alias("sketch"))
    )
    quantile_columns = {
        name: F.kll_sketch_get_quantile_double("sketch", F.lit(q))
        for name, q in quantiles.items()
    }
    return merged.withColumns(quantile_columns).drop("sketch")


def sample_rows(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample each row of a Parquet scan independently with probability ``fraction``, including duplicate rows.

    Selection is based on a hash of the row's file name, row index and values. Unlike ``DataFrame.sample``,
    it does not depend on how the files are split into tasks, so the sample is the same on any cluster.
    """
    if not 0 < fraction <= 1:
        raise ValueError("The fraction must be above 0 and at most 1")
    num_buckets = 2**53
    row_hash = F.xxhash64(
        F.lit(seed), "_metadata.file_name", "_metadata.row_index", *df.columns
    )
    return df.filter(F.pmod(row_hash, F.lit(num_buckets)) < int(fraction * num_buckets))
