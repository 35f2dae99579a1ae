"""Streaming jobs that load and deduplicate trip records."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from curbcast.functions.keys import zone_key, zone_number
from curbcast.functions.times import month_start
from curbcast.operators.cleaning import clean_trips
from curbcast.operators.joins import broadcast_if_small
from curbcast.operators.zones import attach_feature_positions
from curbcast.sources.monthly import empty_trips_df, union_by_name
from curbcast.sources.workspace import materialize, materialize_and_measure
from curbcast.streaming.job import BatchLog, MonthByMonthJob, TripLog

# Pickups more than this many months from their file month share the null partition with trips that have no pickup time.
_NEAR_MONTHS = 2


class TripLoadStream(MonthByMonthJob):
    """Cleans incoming trips, joins them to zone features, and appends them to a table partitioned by month."""

    def __init__(self, spark: SparkSession, job_dir: str, mapped: DataFrame):
        super().__init__(spark, job_dir)
        self._mapped = mapped
        self._trips = TripLog(spark, f"{job_dir}/trips")

    def take_in(self, trips: DataFrame, month: date, step: int) -> None:
        self._trips.append(self._load(trips), month, step)

    def result(self) -> DataFrame:
        if self._trips.is_empty():
            return self._load(empty_trips_df(self.spark))
        # Schema evolution also introduces nulls where an older or newer file lacks a numeric column.
        trips = self._trips.read()
        return trips.fillna(0, trips.drop("pu_feature_pos", "do_feature_pos").columns)

    def _load(self, trips: DataFrame) -> DataFrame:
        return attach_feature_positions(clean_trips(trips), self._mapped)


class TripDedupStream(MonthByMonthJob):
    """Deduplicates on all columns but ``file_month``, keeping the first occurrence. Missing columns count as null.

    Duplicates can arrive any number of months apart, so ``dropDuplicates`` would have to keep every trip in the
    state store. The ``kept`` table already contains them all, so each month is checked against it instead.

    Duplicates have the same pickup time and ``row_hash``. The table is partitioned by pickup month, so the hash scan
    is pruned to the pickup months of the new records. Full rows are then read only from files with a matching
    hash, and compared column by column.
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.kept = TripLog(spark, f"{job_dir}/kept")
        schema = "file_month date, pu_zone bigint, pickup_month date, received bigint"
        self._receipts = BatchLog(spark, f"{job_dir}/receipts", schema)

    def take_in(self, trips: DataFrame, month: date, step: int) -> None:
        if self.kept.holds(month, step):
            return
        pickup_month = month_start("pickup_ts")
        trip_groups = trips.groupBy(
            "file_month", "pu_zone", pickup_month.alias("pickup_month")
        )
        input_counts = self._receipts.write(
            trip_groups.agg(F.count("*").alias("received")), step
        )

        records = trips.withColumns(
            {"row_hash": _row_hash(trips), "is_new": F.lit(True)}
        )
        if not self.kept.is_empty():
            existing = self.possible_copies(
                records,
                month,
                input_counts.agg(F.collect_set("pickup_month")).first()[0],
            )
            records = union_by_name(
                [
                    records,
                    existing.drop("pickup_month").withColumn("is_new", F.lit(False)),
                ]
            )

        # groupBy treats nulls as equal and NaNs as equal, and partial aggregation drops duplicates before the shuffle.
        grouped = records.groupBy(*records.drop("file_month", "is_new").columns)
        new_records = grouped.agg(F.bool_and("is_new").alias("is_new")).filter("is_new")
        new_records = new_records.withColumn("file_month", F.lit(month))
        partition_month = F.when(
            F.abs(F.months_between(pickup_month, "file_month")) <= _NEAR_MONTHS,
            pickup_month,
        )
        deduplicated = new_records.select(
            *trips.columns, "row_hash", partition_month.alias("pickup_month")
        )
        self.kept.append(deduplicated, month, step, ["pickup_month"])

    def possible_copies(
        self, records: DataFrame, month: date, pickup_months: list[date]
    ) -> DataFrame:
        """Return stored trips sharing a ``row_hash`` with ``records``, the batch for ``month`` over ``pickup_months``.

        Most pickups fall in their file month, and their hashes are always shuffled. The few out-of-month records are
        checked against entire earlier months, so their hashes are broadcast if they fit, to avoid reshuffling those.
        """
        file_hash = F.xxhash64("_metadata.file_path")

        def find_matches(lookup_hashes: DataFrame, months: list[date]) -> DataFrame:
            partition_filter = F.col("pickup_month").isin(months) | F.isnull(
                "pickup_month"
            )
            hashes = self.kept.read(
                lambda df: df.filter(partition_filter).select(
                    "row_hash", file_hash.alias("file")
                )
            )
            return hashes.join(lookup_hashes, "row_hash", "left_semi")

        in_month = month_start("pickup_ts").eqNullSafe(F.lit(month))
        same_month, off_month = (
            records.filter(cond).select("row_hash").distinct()
            for cond in (in_month, ~in_month)
        )
        matches = find_matches(same_month.hint("merge"), [month]).union(
            find_matches(
                broadcast_if_small(materialize(off_month)),
                [m for m in pickup_months if m != month],
            )
        )
        matches, metrics = materialize_and_measure(
            matches, F.collect_set("file").alias("files")
        )
        candidates = self.kept.read(
            lambda df: df.filter(file_hash.isin(list(metrics["files"])))
        )
        return candidates.join(
            broadcast_if_small(matches.select("row_hash")), "row_hash", "left_semi"
        )

    def result(self) -> DataFrame:
        """Return ``received``, ``kept`` and ``dropped`` record counts per ``file_month`` and ``pu_zone``."""
        deduplicated = self.kept.read().select(
            "file_month", "pu_zone", F.lit(True).alias("kept")
        )
        totals = (
            self._receipts.read()
            .unionByName(deduplicated, allowMissingColumns=True)
            .groupBy("file_month", zone_number("pu_zone").alias("pu_zone"))
            .agg(F.sum("received").alias("received"), F.count("kept").alias("kept"))
        )
        return totals.withColumns(
            {
                "pu_zone": zone_key("pu_zone"),
                "dropped": F.col("received") - F.col("kept"),
            }
        )


def _row_hash(trips: DataFrame) -> Column:
    """Build a row hash that is stable under column reordering, numeric type widening and added null columns."""

    def hash_field(field: StructField) -> Column:
        value = (
            F.col(field.name).cast("double")
            if isinstance(field.dataType, NumericType)
            else F.col(field.name)
        )
        return F.when(
            F.isnotnull(value), F.xxhash64(F.lit(field.name), value)
        ).otherwise(0)

    return reduce(
        lambda a, b: a.bitwiseXOR(b), map(hash_field, trips.drop("file_month").schema)
    )
