"""Trip table in which a redelivered monthly file overwrites that month's partition."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbcast.sources.monthly import union_by_name
from curbcast.sources.stored import (
    Journal,
    repartition_for_write,
    empty_df,
    read_partitions_by_schema,
    table_writer,
)
from curbcast.sources.workspace import collect_bounded

MAX_MONTHS = 1_200


def get_latest_deliveries(deliveries: DataFrame) -> dict[date, int]:
    """Return the highest ``delivery_no`` for each ``file_month``."""
    latest = deliveries.groupBy("file_month").agg(F.max("delivery_no"))
    months, delivery_nos = collect_bounded(
        latest, MAX_MONTHS, "months in one delivery"
    ).columns
    return dict(sorted(zip(months.to_pylist(), delivery_nos.to_pylist())))


def delivery_filter(delivery_by_month: dict[date, int]) -> Column:
    """Build a predicate for the given deliveries that can be pushed down to the scan."""
    predicate = F.lit(False)
    for delivery_no in sorted(set(delivery_by_month.values())):
        months = [
            month
            for month in delivery_by_month
            if delivery_by_month[month] == delivery_no
        ]
        predicate |= (F.col("delivery_no") == delivery_no) & F.col("file_month").isin(
            months
        )
    return predicate


class TripTable:
    """Plain Parquet table partitioned by ``file_month``, holding the latest delivery for each month.

    Each partition keeps the schema it was delivered with, and ``read`` unions the partitions by column name.

    A delivery is added to the commit log only after its partition is overwritten. If a run fails before that, the
    next run treats the delivery as new and overwrites it again, so no partition stays inconsistent or missing.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = path
        self._journal = Journal(spark, f"{path}/_journal")

    def deliveries(self) -> dict[date, int]:
        """Return the committed delivery number for each month."""
        committed = self._journal.last().get("deliveries", {})
        return {
            date.fromisoformat(month): delivery_no
            for month, delivery_no in committed.items()
        }

    def apply(self, deliveries: DataFrame) -> list[date]:
        """Write each month's latest file in full if the month is new or its ``delivery_no`` exceeds the stored one.

        Other months are left unchanged. Return the months that were written.
        """
        stored = self.deliveries()
        incoming = get_latest_deliveries(deliveries)
        newer = {
            month: number
            for month, number in incoming.items()
            if month not in stored or number > stored[month]
        }
        if newer or not self._journal.last():
            self.replace(deliveries.filter(delivery_filter(newer)), newer)
        return list(newer)

    def replace(self, trips: DataFrame, delivery_by_month: dict[date, int]) -> None:
        """Overwrite month partitions with ``trips``, which must be the full data for the given deliveries."""
        with table_writer(
            repartition_for_write(trips, "file_month"), ["file_month"]
        ) as writer:
            writer.option("partitionOverwriteMode", "dynamic").parquet(
                self._folder, mode="overwrite"
            )
        schema = trips.schema.toNullable()
        commit = self._journal.last() or {
            "deliveries": {},
            "schemas": {},
            "first_schema": schema.jsonValue(),
        }
        for month, delivery_no in delivery_by_month.items():
            commit["deliveries"][str(month)] = delivery_no
            commit["schemas"][f"file_month={month}"] = schema.json()
        self._journal.append(commit)

    def read(self) -> DataFrame:
        commit = self._journal.last()
        if not commit:
            raise FileNotFoundError(f"No delivery has been stored in {self._folder}")
        schema_df = empty_df(self._spark, StructType.fromJson(commit["first_schema"]))
        return union_by_name(
            [
                schema_df,
                *read_partitions_by_schema(
                    self._spark, self._folder, commit["schemas"]
                ),
            ]
        )
