"""Zone key expressions.

Output zone keys are decimal strings, so ``"100"`` sorts before ``"24"``. A null zone maps to ``"0"``.
Aggregations group by ``zone_number`` and cast to string only on output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def zone_number(zone: str) -> Column:
    """Cast a zone id or zone key to bigint, mapping null to 0."""
    return F.coalesce(F.col(zone).cast("bigint"), F.lit(0))


def zone_key(zone: str) -> Column:
    """Cast a zone id to a string key, mapping null to ``"0"``."""
    return zone_number(zone).cast("string")


def zone_keys(*zone_columns: str) -> dict[str, Column]:
    """Return string keys for several zone columns, for use with ``withColumns``."""
    return {zone: zone_key(zone) for zone in zone_columns}


def zone_pair() -> list[Column]:
    """Return the grouping columns for an origin-destination pair."""
    return [zone_number(zone).alias(zone) for zone in ("pu_zone", "do_zone")]
