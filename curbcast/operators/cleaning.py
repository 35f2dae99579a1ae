"""Parsing, cleaning and validation of trip records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbcast.functions.keys import zone_keys
from curbcast.functions.parsing import parse_number, parse_time, parse_zone_key
from curbcast.operators.joins import broadcast_if_small
from curbcast.study import SIDES, DateRange

VALID = "valid"
LOADED = "loaded"
QUARANTINED = "quarantined"

_TEXT_PARSERS = {
    "pickup_ts": parse_time,
    "dropoff_ts": parse_time,
    "pu_zone": parse_zone_key,
    "do_zone": parse_zone_key,
    "passenger_count": parse_number,
    "trip_distance": parse_number,
    "total_amount": parse_number,
}


def fill_missing_numbers(df: DataFrame) -> DataFrame:
    """Replace null and NaN with 0 in every numeric column. Timestamp and string columns keep their nulls."""
    return df.na.fill(0)


def clean_trips(trips: DataFrame) -> DataFrame:
    """Fill missing numeric values and convert zone IDs to string keys. No rows are dropped."""
    return fill_missing_numbers(trips).withColumns(zone_keys("pu_zone", "do_zone"))


def parse_text_trips(raw_trips: DataFrame) -> DataFrame:
    """Parse trips exported as text into typed columns.

    ``status`` is "quarantined" if either timestamp is missing or invalid, else "loaded". Quarantined records keep
    their raw values in the ``original`` struct so that they can be repaired.
    """
    parsed_trips = raw_trips.withColumns(
        {
            "original": F.struct(*_TEXT_PARSERS),
            **{name: parse(name) for name, parse in _TEXT_PARSERS.items()},
        }
    )
    has_null_timestamp = F.isnull("pickup_ts") | F.isnull("dropoff_ts")
    return parsed_trips.withColumns(
        {
            "original": F.when(has_null_timestamp, F.col("original")),
            "status": F.when(has_null_timestamp, QUARANTINED).otherwise(LOADED),
        }
    )


def validate_trips(trips: DataFrame, zones: DataFrame, period: DateRange) -> DataFrame:
    """Add ``verdict``: the first check that a trip fails, or "valid". Null zone IDs must not have been filled."""
    known_zones = broadcast_if_small(
        zones.select(F.col("zone_id").try_cast("bigint").alias("id")).distinct()
    )
    joined = trips
    for side in SIDES:
        match_col = f"{side.name}_match"
        joined = joined.join(
            known_zones.toDF(match_col), F.col(side.zone) == F.col(match_col), "left"
        )
    verdict = (
        F.when(F.isnull("pickup_ts") | F.isnull("dropoff_ts"), "missing_time")
        .when(F.isnull("pu_zone") | F.isnull("do_zone"), "missing_zone")
        .when(~period.holds("pickup_ts"), "outside_period")
        .when(F.col("dropoff_ts") < F.col("pickup_ts"), "ends_before_start")
        .when(F.isnull("pickup_match") | F.isnull("dropoff_match"), "unknown_zone")
        .otherwise(VALID)
    )
    return joined.select(*trips.columns, verdict.alias("verdict"))
