"""Join strategy selection for joining lookup tables to trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
_BYTES_PER_FIELD = 16


def broadcast_if_small(
    lookup: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if the lookup table's estimated size is at most ``max_bytes``; else return it unchanged.

    Spark would detect a small table at runtime, but only after it has started shuffling the trips.
    Joins between two aggregates do not need this. In a shuffle join, adaptive query execution handles skewed keys.
    """
    row_bytes = sum(_estimate_field_bytes(field) for field in lookup.schema)
    total_bytes = lookup.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(lookup) if total_bytes <= max_bytes else lookup


def _estimate_field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, (StringType, BinaryType)):
        variable_bytes = F.octet_length(field.name)
    elif isinstance(field.dataType, AtomicType):
        variable_bytes = F.lit(0)
    else:
        variable_bytes = F.octet_length(F.to_json(field.name))
    return F.coalesce(variable_bytes, F.lit(0)).cast("bigint") + _BYTES_PER_FIELD
