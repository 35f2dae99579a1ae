"""Global sorting and ranking of trips in a single shuffle."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbcast.functions.keys import zone_keys
from curbcast.operators.counts import PAIR_KEYS
from curbcast.operators.joins import broadcast_if_small
from curbcast.sources.workspace import materialize, materialize_and_measure
from curbcast.study import DateRange, Side

ROWS_PER_PARTITION = 5_000_000
# Spark pads part file numbers to five digits; beyond that, file names would not sort in partition order.
MAX_PARTITIONS = 100_000

_COLUMNS = ("pickup_ts", "dropoff_ts", *PAIR_KEYS)
_SAMPLES_PER_PARTITION = 8


def sort_trips(
    trips: DataFrame,
    side: Side,
    period: DateRange,
    rows_per_part: int = ROWS_PER_PARTITION,
) -> DataFrame:
    """Sort the period's trips within and across partitions by the side's timestamp and zone key.

    ``sort_rank`` is 1 plus the number of trips with a smaller sort key. A global ``rank()`` would put all trips in
    one task. Instead, sampled keys define range buckets, a few per partition, and the running sum of bucket counts
    gives each bucket's starting rank and partition. Ranks are then computed within each bucket.

    Each sampled key gets its own bucket, and a hot key that exceeds one partition is almost certain to be sampled.
    Its trips share a rank, so they are salted across the range of positions that they occupy.

    ``trips`` must be read directly from files, so that a retried task assigns the same row IDs.
    """
    period_trips = (
        trips.filter(period.holds(side.time))
        .select(*_COLUMNS)
        .withColumns(zone_keys(*PAIR_KEYS))
    )
    period_trips = period_trips.withColumn("key", F.struct(side.time, side.zone))
    num_rows = max(period_trips.count(), 1)
    num_partitions = min(
        max(
            math.ceil(num_rows / rows_per_part),
            trips.sparkSession.sparkContext.defaultParallelism,
        ),
        MAX_PARTITIONS,
    )
    bucketed = _with_range_buckets(
        period_trips,
        sample_rate=min(1.0, num_partitions * _SAMPLES_PER_PARTITION / num_rows),
    )

    offset = F.sum("count").over(Window.orderBy("slot")) - F.col("count")
    bucket_offsets = materialize(
        bucketed.groupBy("slot").count().withColumn("earlier", offset)
    )
    salt = F.when(
        F.col("slot") % 2 == 1, F.pmod(F.xxhash64("row"), F.col("count"))
    ).otherwise(0)
    bucket_window = Window.partitionBy("part", "earlier").orderBy(side.time, side.zone)
    return (
        bucketed.withColumn("row", F.monotonically_increasing_id())
        .join(broadcast_if_small(bucket_offsets), "slot")
        .withColumn("place", F.col("earlier") + salt)
        .select(
            *_COLUMNS,
            "earlier",
            F.expr(f"int(place div {math.ceil(num_rows / num_partitions)})").alias(
                "part"
            ),
        )
        .repartitionById(num_partitions, "part")
        .withColumn("sort_rank", F.col("earlier") + F.rank().over(bucket_window))
        .sortWithinPartitions("part", "earlier", side.time, side.zone)
        .select("sort_rank", *_COLUMNS)
    )


def _with_range_buckets(df: DataFrame, sample_rate: float) -> DataFrame:
    """Add ``slot``, a bucket ID that increases with ``key``: odd for sampled keys, even for the ranges between them.

    Each row does a binary search in a sorted array of the sampled keys, whose size is limited by ``MAX_PARTITIONS``.
    """
    sampled_keys = df.select("key").sample(sample_rate, seed=0)
    sorted_keys = sampled_keys.agg(F.sort_array(F.collect_set("key")).alias("cuts"))
    bounds, metrics = materialize_and_measure(
        sorted_keys, F.max(F.size("cuts")).alias("count")
    )
    index, key = F.col("cuts_below"), F.col("key")
    df = df.withColumn("cuts_below", F.lit(0))
    for bit in reversed(range(metrics["count"].bit_length())):
        candidate = index + (1 << bit)
        df = df.withColumn(
            "cuts_below",
            F.when(F.get(bounds.scalar(), candidate - 1) < key, candidate).otherwise(
                index
            ),
        )
    return df.withColumn(
        "slot", 2 * index + F.get(bounds.scalar(), index).eqNullSafe(key).cast("int")
    )
