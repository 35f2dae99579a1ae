"""Trip counts for the descriptive reports, stored per monthly file so each month can be replaced independently."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.functions.keys import zone_keys, zone_number
from curbcast.operators.counts import (
    PAIR_KEYS,
    calendar_hour,
    count_by_grouping_sets,
    total_trips,
)
from curbcast.sources.monthly import union_by_name
from curbcast.sources.stored import SnapshotTable

# Each row is keyed by either calendar hour or zone pair; the other two key columns are null.
_SCHEMA = "file_month date, trip_date date, hour_of_day int, pu_zone bigint, do_zone bigint, trip_count bigint"


class MonthlyCountTable:
    """Trip counts by calendar hour and by zone pair for each monthly file."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = SnapshotTable(spark, path, _SCHEMA)

    def replace(self, trips: DataFrame, months: list[date]) -> None:
        """Idempotently overwrite the counts for ``months``. ``trips`` must be the full data for those months."""
        month = F.col("file_month")
        by_pair = {
            **{zone: zone_number(zone) for zone in PAIR_KEYS},
            "pair_month": month,
        }
        hours, pairs = count_by_grouping_sets(
            trips, {**calendar_hour("pickup_ts"), "file_month": month}, by_pair
        )
        unaffected = self._table.read().filter(~month.isin(months))
        counts = union_by_name(
            [unaffected, hours, pairs.withColumnRenamed("pair_month", "file_month")]
        )
        self._table.replace(counts, f"update {len(self._table.changes()) + 1}")

    def hours_and_pairs(self) -> tuple[DataFrame, DataFrame]:
        """Return hourly and zone-pair counts across all months, equivalent to ``counts.hours_and_pairs``."""
        hours, pairs = (
            self._table.read()
            .filter(F.isnotnull(keys[0]))
            .groupBy(*keys)
            .agg(total_trips())
            for keys in (("trip_date", "hour_of_day"), PAIR_KEYS)
        )
        return hours, pairs.withColumns(zone_keys(*PAIR_KEYS))
