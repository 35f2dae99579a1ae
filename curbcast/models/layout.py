"""Feature vector layout: the mapping from features to vector indices."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbcast.models.trees import INDICATOR_PREFIX
from curbcast.operators.features import FEATURES
from curbcast.sources.workspace import collect_bounded

MAX_ZONES = 100_000


@dataclass(frozen=True)
class FeatureLayout:
    """Feature vector layout shared by training and forecasting, sorted lexicographically by feature name.

    ``zones`` are one-hot encoded, so vectors are sparse.
    """

    zones: tuple[str, ...]

    @classmethod
    def one_hot(cls, df: DataFrame) -> FeatureLayout:
        """Build a layout with an indicator for every zone in ``df``, dropping none. Unseen zones encode as zeros."""
        zones = collect_bounded(
            df.select("zone_id").distinct(), MAX_ZONES, "zones in one model"
        )
        return cls(tuple(sorted(zones["zone_id"].to_pylist())))

    @property
    def names(self) -> list[str]:
        return sorted([*FEATURES, *(INDICATOR_PREFIX + zone for zone in self.zones)])

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the ``features`` vector column, filling null, NaN and non-numeric values with 0."""
        numeric_exprs = {
            f"{name}_input": F.col(name).try_cast("double") for name in FEATURES
        }
        input_cols = list(numeric_exprs)
        inputs = df.withColumns(numeric_exprs).fillna(0.0, input_cols)
        if self.zones:
            encoder = CountVectorizerModel.from_vocabulary(
                sorted(self.zones), "own_zone", INDICATOR_PREFIX
            )
            inputs = encoder.transform(
                inputs.withColumn("own_zone", F.array("zone_id"))
            )
            input_cols.append(INDICATOR_PREFIX)
        assembler = VectorAssembler(inputCols=sorted(input_cols), outputCol="features")
        return assembler.transform(inputs).select(*df.columns, "features")

    def entries(self, encoded: DataFrame) -> DataFrame:
        """Return one row per non-zero vector entry: ``slot``, ``feature``, ``feature_value`` and ``vector_size``."""
        slot_lookup = pa.table(
            {
                "feature": self.names,
                "slot": pa.array(range(len(self.names)), pa.int32()),
            }
        )
        vector = F.unwrap_udt("features")
        exploded = encoded.select(
            "*", F.posexplode(vector["values"]).alias("entry", "feature_value")
        )
        slot = F.coalesce(F.get(vector["indices"], "entry"), "entry")
        return (
            exploded.filter(F.col("feature_value") != 0)
            .withColumns(
                {
                    "slot": slot,
                    "vector_size": F.coalesce(vector["size"], F.size(vector["values"])),
                }
            )
            .drop("features", "entry")
            .join(encoded.sparkSession.createDataFrame(slot_lookup), "slot")
        )
