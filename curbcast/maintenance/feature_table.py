"""Incrementally refreshed daily feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.operators.counts import SERIES_KEYS, daily_zone_counts, total_trips
from curbcast.operators.features import FEATURES, daily_features
from curbcast.sources.stored import SnapshotTable
from curbcast.sources.workspace import materialize
from curbcast.study import STUDY, Study

CHANGE_TOLERANCE = 1e-9

_KEY = [*SERIES_KEYS, "trip_date"]
_VALUES = ("trip_count", *FEATURES)
_SCHEMA = (
    "side string, zone_id string, trip_date date, trip_count bigint, dayofweek int, month int, is_weekend int, "
    "trip_count_lag1 double, trip_count_lag7 double, rolling_avg double, change_type string"
)


class FeatureTable:
    """Daily features that always match a full rebuild from all ingested trips.

    ``change_type`` records how the last refresh affected a row: "insert", "update" or "none". A late-arriving trip
    changes the lags of later rows, and any trip changes the mean used to impute a series' first rows. Each series
    with new trips is therefore fully recomputed, from its stored counts rather than from earlier files.
    """

    def __init__(self, spark: SparkSession, path: str, study: Study = STUDY):
        self._table = SnapshotTable(spark, path, _SCHEMA)
        self._study = study

    def read(self) -> DataFrame:
        return self._table.read()

    def refresh(self, new_trips: DataFrame, batch_name: str) -> bool:
        """Ingest trips unless ``batch_name`` was already processed. Return whether the batch was new."""
        if batch_name in self._table.changes():
            return False
        existing = self._table.read()
        new_counts = materialize(daily_zone_counts(new_trips, self._study.period))
        affected = existing.join(new_counts, list(SERIES_KEYS), "left_semi")
        unaffected = existing.join(
            new_counts, list(SERIES_KEYS), "left_anti"
        ).withColumn("change_type", F.lit("none"))

        counts = (
            affected.select(*new_counts.columns)
            .union(new_counts)
            .groupBy(*_KEY)
            .agg(total_trips())
        )
        previous = existing.select(*_KEY, F.struct(*_VALUES).alias("before"))
        max_abs_diff = F.greatest(
            *[F.abs(F.col(name) - F.col("before")[name]) for name in _VALUES]
        )
        change_type = F.when(F.isnull("before"), "insert").when(
            max_abs_diff > CHANGE_TOLERANCE, "update"
        )
        recomputed = (
            daily_features(counts, self._study)
            .join(previous, _KEY, "left")
            .select(*_KEY, *_VALUES, change_type.otherwise("none").alias("change_type"))
        )
        return self._table.replace(unaffected.unionByName(recomputed), batch_name)
