"""Model registry tracking each side's model versions and its active version."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from curbcast.models.store import Models, model_table, read_models
from curbcast.sources.stored import Journal, overwrite_table
from curbcast.study import SIDES


class ModelRegistry:
    """Model tables under ``path/versions``, with a commit log of test errors and active versions.

    A version is registered only once it is committed, so a run that fails partway promotes nothing.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = path
        self._journal = Journal(spark, f"{path}/journal")

    def errors(self) -> dict[str, dict[str, float]]:
        """Return the test MSE of every registered version, by side."""
        return self._journal.last().get("errors", {})

    def in_service(self) -> dict[str, str]:
        """Return the active version for each side."""
        return self._journal.last().get("in_service", {})

    def save(self, version: str, models: Models) -> None:
        """Write a version's model table unless the version is already registered."""
        if version not in self.errors():
            log_scale_sides = [
                side for side, model in models.items() if model.log_scale
            ]
            trees = model_table(self._spark, models)
            overwrite_table(
                trees.withColumn("log_scale", trees["side"].isin(log_scale_sides)),
                f"{self._folder}/versions/{version}",
            )

    def load(self, versions: Mapping[str, str] | None = None) -> Models:
        """Load the given version of each side's model, defaulting to the active versions."""
        models = {}
        for side in SIDES:
            trees = self._spark.read.parquet(
                f"{self._folder}/versions/{(versions or self.in_service())[side.name]}"
            )
            log_scale = not trees.filter(
                trees["log_scale"] & (trees["side"] == side.name)
            ).isEmpty()
            models.update(read_models(trees, [side], log_scale))
        return models

    def record(
        self, errors: Mapping[str, dict[str, float]], active_versions: Mapping[str, str]
    ) -> None:
        """Register saved versions with their errors and set the active versions. No-op if no version is new."""
        if errors.keys() - self.errors().keys():
            self._journal.append(
                {
                    "errors": {**self.errors(), **errors},
                    "in_service": dict(active_versions),
                }
            )
