"""Read and write published forecasts: one CSV file per side, with one row per zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.sources.files import FileSystemClient
from curbcast.study import DateRange, Side


def forecast_csv_path(directory: str, side: Side, horizon: DateRange) -> str:
    return f"{directory}/{side.name}_forecast_{horizon.first_day.year}.csv"


def write_forecast_csv(forecast: DataFrame, side: Side, path: str) -> None:
    """Create or overwrite a CSV of ``zone_id`` and ``pred_trip_count``, sorted lexicographically by zone ID."""
    output_df = (
        forecast.repartition(1)
        .sortWithinPartitions("zone_id")
        .select(F.col("zone_id").alias(side.csv_header), "pred_trip_count")
    )
    FileSystemClient(forecast.sparkSession).write_single_file(
        path,
        lambda staging_dir: output_df.write.csv(
            staging_dir, header=True, compression="none"
        ),
    )


def read_forecast_csv(spark: SparkSession, side: Side, path: str) -> DataFrame:
    """Read a forecast CSV as ``side``, ``zone_id`` and ``pred_trip_count``. Fails on a header mismatch."""
    schema = f"{side.csv_header} string, pred_trip_count double"
    df = spark.read.csv(
        path, schema=schema, header=True, enforceSchema=False, mode="FAILFAST"
    )
    zone_id = F.col(side.csv_header).alias("zone_id")
    return df.select(F.lit(side.name).alias("side"), zone_id, "pred_trip_count")
