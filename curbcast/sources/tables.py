"""Read input tables from a data directory containing one ``NAME.parquet`` table per input."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from curbcast.sources.schemas import FILE_MONTH, TRIP_COLUMN_NAMES
from curbcast.sources.zones import read_allowlist, read_zones


@dataclass(frozen=True)
class TableReader:
    """Reader for the tables in a data directory. See the README for their schemas.

    ``model`` optionally overrides the path of the ``model_trees`` table.
    """

    spark: SparkSession
    folder: str
    model: str | None = None

    def path(self, name: str) -> str:
        return (
            self.model
            if self.model and name == "model_trees"
            else f"{self.folder}/{name}.parquet"
        )

    def raw(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def trips(self, name: str = "trips") -> DataFrame:
        """Read a trip table with canonical column names, leaving values unchanged."""
        return self.raw(name).withColumnsRenamed(TRIP_COLUMN_NAMES)

    def essentials(self, name: str) -> DataFrame:
        """Read a trip table's timestamp, zone and ``file_month`` columns, keeping their source names."""
        return self.raw(name).select(*TRIP_COLUMN_NAMES, FILE_MONTH.name)

    def zones(self) -> DataFrame:
        return read_zones(self.spark, self.path("zone_features"))

    def allowlist(self) -> DataFrame:
        return read_allowlist(self.spark, self.path("zone_allowlist"))
