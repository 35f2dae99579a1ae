"""Schema definitions for trip files."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The four columns required in every trip file, mapped to their canonical names.
TRIP_COLUMN_NAMES = {
    "tpep_pickup_datetime": "pickup_ts",
    "tpep_dropoff_datetime": "dropoff_ts",
    "pulocationid": "pu_zone",
    "dolocationid": "do_zone",
}

TRIP_FILE_SCHEMA = StructType(
    [
        StructField("vendorid", LongType()),
        StructField("tpep_pickup_datetime", TimestampNTZType()),
        StructField("tpep_dropoff_datetime", TimestampNTZType()),
        StructField("passenger_count", LongType()),
        StructField("trip_distance", DoubleType()),
        StructField("ratecodeid", LongType()),
        StructField("store_and_fwd_flag", StringType()),
        StructField("pulocationid", LongType()),
        StructField("dolocationid", LongType()),
        StructField("payment_type", IntegerType()),
        StructField("fare_amount", DoubleType()),
        StructField("extra", DoubleType()),
        StructField("tip_amount", DoubleType()),
        StructField("tolls_amount", DoubleType()),
        StructField("total_amount", DoubleType()),
        StructField("congestion_surcharge", DoubleType()),
        StructField("airport_fee", DoubleType()),
    ]
)

# The first day of the source file's month. A row's own timestamps may fall in a different month.
FILE_MONTH = StructField("file_month", DateType())
