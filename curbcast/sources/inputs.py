"""Input paths for a study, and fingerprints for detecting input changes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.sources.files import FileSystemClient
from curbcast.sources.monthly import read_monthly_inputs
from curbcast.sources.tables import TableReader
from curbcast.sources.zones import read_allowlist, read_zones
from curbcast.study import MANHATTAN_ZONES


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Return a metadata-only fingerprint that changes when a file under ``paths`` is added, removed or modified."""
    missing_paths = [path for path in paths if not FileSystemClient(spark).exists(path)]
    if missing_paths:
        raise FileNotFoundError(f"Missing input: {', '.join(missing_paths)}")
    files_df = spark.read.load(
        list(paths), format="binaryFile", recursiveFileLookup=True
    )
    count, checksum = files_df.agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{count} files, checksum {checksum}"


@dataclass(frozen=True)
class Inputs:
    """Source locations of the trips, zone geometries and allowlist.

    ``trips`` lists monthly inputs or tables with a ``file_month`` column. ``zones`` is a GeoJSON file or a
    table of features. ``allowlist`` is a sequence of zone IDs or the path to a table of zone IDs.
    """

    trips: Sequence[str]
    zones: str
    allowlist: str | Sequence[int] = MANHATTAN_ZONES

    @classmethod
    def of(cls, tables: TableReader) -> Inputs:
        return cls(
            [tables.path("trips")],
            tables.path("zone_features"),
            tables.path("zone_allowlist"),
        )

    def read(self, spark: SparkSession) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Read the trips, zones and allowlist, failing fast on missing inputs or columns."""
        return (
            read_monthly_inputs(spark, self.trips),
            read_zones(spark, self.zones),
            read_allowlist(spark, self.allowlist),
        )

    def fingerprint(self, spark: SparkSession) -> str:
        """Return a fingerprint that changes whenever any input changes."""
        allowlist_fingerprint = (
            fingerprint(spark, self.allowlist)
            if isinstance(self.allowlist, str)
            else sorted(self.allowlist)
        )
        return f"{fingerprint(spark, *self.trips, self.zones)}; allow-list {allowlist_fingerprint}"
