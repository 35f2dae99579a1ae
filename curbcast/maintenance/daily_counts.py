"""Daily counts per side and zone, updated incrementally without reprocessing trip files."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.functions.times import date_of
from curbcast.maintenance.trip_table import delivery_filter, get_latest_deliveries
from curbcast.operators.counts import SERIES_KEYS, count_by_zone
from curbcast.sources.monthly import parse_month_from_path, read_monthly_inputs
from curbcast.sources.stored import SnapshotTable, empty_df, overwrite_table
from curbcast.sources.workspace import materialize
from curbcast.study import DateRange

_KEY = (*SERIES_KEYS, "trip_date")
_KEY_SCHEMA = "side string, zone_id string, trip_date date"
_SCHEMA = f"{_KEY_SCHEMA}, trip_count bigint, by_file map<date, bigint>"
_CHANGE_SCHEMA = (
    f"{_KEY_SCHEMA}, old_count bigint, new_count bigint, change_type string"
)


class DailyCountTable:
    """Trip counts per ``side``, ``zone_id`` and ``trip_date``, optionally restricted to ``period``.

    Late-arriving rows mean that several files can contribute to one date. Each row therefore stores per-file
    counts, so a redelivered file can replace its previous version without reading any other trips.
    """

    def __init__(
        self, spark: SparkSession, folder: str, period: DateRange | None = None
    ):
        self._spark = spark
        self._folder = folder
        self._keep = period.holds if period else F.isnotnull
        self._table = SnapshotTable(spark, f"{folder}/counts", _SCHEMA)

    def read(self) -> DataFrame:
        """Return the counts with the ``first_file_month`` and ``last_file_month`` that contributed to each."""
        file_months = F.map_keys("by_file")
        return self._table.read().select(
            *_KEY,
            "trip_count",
            F.array_min(file_months).alias("first_file_month"),
            F.array_max(file_months).alias("last_file_month"),
        )

    def deliveries(self) -> dict[date, int]:
        """Return the ingested delivery number for each month, where 0 is the original file."""
        stored_deliveries = self._table.notes().get("deliveries", {})
        return {
            date.fromisoformat(month): delivery_no
            for month, delivery_no in stored_deliveries.items()
        }

    def add_file(self, path: str) -> bool:
        """Ingest a monthly file unless its month is already ingested. Return whether it was added."""
        month = parse_month_from_path(path)
        if month in self.deliveries():
            return False
        trips = read_monthly_inputs(self._spark, [path]).withColumn(
            "file_month", F.lit(month)
        )
        self._commit(self._merged(trips, replaced=[]), {month: 0}, {})
        return True

    def restate(self, deliveries: DataFrame) -> DataFrame:
        """Ingest complete files, identified by ``file_month`` and ``delivery_no``, replacing older deliveries.

        Returns the change list, which is also stored under ``changes``: every key whose count changed, with
        ``old_count``, ``new_count`` and ``change_type``. Replaying the same deliveries is a no-op and returns
        their original change list. Any other input with no new deliveries returns an empty change list.
        """
        ingested = self.deliveries()
        incoming = get_latest_deliveries(deliveries)
        new_deliveries = {
            month: delivery_no
            for month, delivery_no in incoming.items()
            if month not in ingested or delivery_no > ingested[month]
        }
        if not new_deliveries:
            return self._change_list(
                self._table.notes()
                .get("change_lists", {})
                .get(_format_deliveries(incoming))
            )

        replaced_months = [month for month in new_deliveries if month in ingested]
        merged = materialize(
            self._merged(
                deliveries.filter(delivery_filter(new_deliveries)), replaced_months
            )
        )
        old_count = F.col("old_count")
        new_count = F.col("trip_count")
        change_type = (
            F.when(old_count == 0, "insert")
            .when(new_count == 0, "delete")
            .otherwise("update")
        )
        changes = merged.filter(old_count != new_count).select(
            *_KEY,
            old_count,
            new_count.alias("new_count"),
            change_type.alias("change_type"),
        )
        # Write the change list before committing: if the run fails here, a retry rewrites it to the same path.
        relative_path = f"changes/{len(self._table.changes()) + 1:08d}"
        overwrite_table(changes, f"{self._folder}/{relative_path}")
        self._commit(
            merged, new_deliveries, {_format_deliveries(incoming): relative_path}
        )
        return self._change_list(relative_path)

    def _change_list(self, relative_path: str | None) -> DataFrame:
        if relative_path is None:
            return empty_df(self._spark, _CHANGE_SCHEMA)
        return self._spark.read.schema(_CHANGE_SCHEMA).parquet(
            f"{self._folder}/{relative_path}"
        )

    def _merged(self, trips: DataFrame, replaced: Sequence[date]) -> DataFrame:
        """Return the stored counts minus the ``replaced`` files' contributions, plus the counts from ``trips``."""
        group_cols = {"trip_date": date_of("ts"), "file_month": F.col("file_month")}
        added_by_file = F.map_from_entries(
            F.collect_list(F.struct("file_month", "trip_count"))
        ).alias("added_by_file")
        added_counts = (
            count_by_zone(trips, group_cols, self._keep)
            .groupBy(*_KEY)
            .agg(F.sum("trip_count").alias("added"), added_by_file)
        )
        stored_counts = self._table.read().withColumn("old_count", F.col("trip_count"))
        if replaced:
            replaced_count = sum(
                F.zeroifnull(F.try_element_at("by_file", F.lit(month)))
                for month in replaced
            )
            remaining_by_file = F.map_filter(
                "by_file", lambda month, _: ~month.isin(replaced)
            )
            stored_counts = stored_counts.withColumns(
                {
                    "trip_count": F.col("trip_count") - replaced_count,
                    "by_file": remaining_by_file,
                }
            )
        return stored_counts.join(added_counts, list(_KEY), "full").select(
            *_KEY,
            F.zeroifnull("old_count").alias("old_count"),
            (F.zeroifnull("trip_count") + F.zeroifnull("added")).alias("trip_count"),
            F.coalesce(
                F.map_concat("by_file", "added_by_file"), "by_file", "added_by_file"
            ).alias("by_file"),
        )

    def _commit(
        self,
        merged: DataFrame,
        new_deliveries: dict[date, int],
        change_lists: dict[str, str],
    ) -> None:
        self._table.replace(
            merged.filter(F.col("trip_count") > 0),
            _format_deliveries(new_deliveries),
            deliveries={
                str(month): delivery_no
                for month, delivery_no in {
                    **self.deliveries(),
                    **new_deliveries,
                }.items()
            },
            change_lists={
                **self._table.notes().get("change_lists", {}),
                **change_lists,
            },
        )


def _format_deliveries(deliveries: dict[date, int]) -> str:
    return ", ".join(
        f"{month} #{delivery_no}" for month, delivery_no in deliveries.items()
    )
