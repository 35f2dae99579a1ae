"""Published daily forecast table, upserted on each run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.sources.stored import SnapshotTable
from curbcast.sources.workspace import materialize

_KEY = ["zone_id", "forecast_date"]
_SCHEMA = "zone_id string, forecast_date date, prediction double, run_no int, previous_prediction double"


class ForecastTable:
    """Latest ``prediction`` per zone and date for one side, with its run number and previous value."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = SnapshotTable(spark, path, _SCHEMA)

    def read(self) -> DataFrame:
        return self._table.read()

    def upsert(self, predictions: DataFrame, run_no: int) -> bool:
        """Upsert a run's predictions. Return False without writing if the run was already applied."""
        change_id = f"run {run_no}"
        if change_id in self._table.changes():
            return False
        previous = self.read().select(
            *_KEY, F.col("prediction").alias("previous_prediction")
        )
        updates = materialize(
            predictions.select(*_KEY, "prediction", F.lit(run_no).alias("run_no"))
        )
        return self._table.upsert(updates.join(previous, _KEY, "left"), _KEY, change_id)
