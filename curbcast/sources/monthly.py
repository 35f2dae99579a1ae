"""Monthly trip inputs: Parquet files or folders named like ``yellow_tripdata_2024-03.parquet``."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    FractionalType,
    IntegralType,
    StructField,
    StructType,
    TimestampType,
)

from curbcast.session import run_concurrently
from curbcast.sources.files import FileSystemClient
from curbcast.sources.schemas import FILE_MONTH, TRIP_COLUMN_NAMES, TRIP_FILE_SCHEMA
from curbcast.sources.stored import repartition_for_write, empty_df, table_writer

_FILE_MONTH_PATTERN = re.compile(r"(\d{4})-(\d{2})(?:\.parquet)?/?$")


def monthly_path(directory: str, month: date) -> str:
    return f"{directory}/yellow_tripdata_{month.year:04d}-{month.month:02d}.parquet"


def parse_month_from_path(path: str) -> date:
    """Parse the path's ``YYYY-MM`` suffix and return the first day of that month."""
    match = _FILE_MONTH_PATTERN.search(path)
    if not match:
        raise ValueError(
            f"The name of trip input {path} does not end in a month, such as 2024-03.parquet"
        )
    return date(int(match[1]), int(match[2]), 1)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, widening types and filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def read_monthly_inputs(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType = TRIP_FILE_SCHEMA,
    column_names: Mapping[str, str] = TRIP_COLUMN_NAMES,
) -> DataFrame:
    """Read and union the trip inputs, adding ``file_month`` and renaming columns using ``column_names``.

    Only file footers are read eagerly. Raises if an input is missing or lacks a key of ``column_names``.
    Other schema columns may be missing or have wider types, extra columns pass through, and matching is
    case-insensitive. If an input has no ``file_month`` column, the month is parsed from its path.
    """
    fs = FileSystemClient(spark)
    missing_paths = [path for path in paths if not fs.exists(path)]
    if missing_paths:
        raise FileNotFoundError(f"Missing trip input: {', '.join(missing_paths)}")
    input_dfs = run_concurrently(
        spark, lambda path: _read_input(spark, [path], schema, column_names), paths
    )
    dfs_with_month = [
        (
            df
            if FILE_MONTH.name in df.columns
            else df.withColumn(FILE_MONTH.name, F.lit(parse_month_from_path(path)))
        )
        for path, df in zip(paths, input_dfs)
    ]
    schema_df = empty_df(spark, StructType([*schema, FILE_MONTH]))
    return union_by_name([schema_df, *dfs_with_month]).withColumnsRenamed(
        dict(column_names)
    )


def read_month_files(
    spark: SparkSession, paths: Sequence[str], month: date
) -> DataFrame:
    """Read the files for one known month, with the same schema handling as ``read_monthly_inputs``."""
    df = _read_input(spark, paths, TRIP_FILE_SCHEMA, TRIP_COLUMN_NAMES).withColumn(
        FILE_MONTH.name, F.lit(month)
    )
    return union_by_name(
        [empty_trips_df(spark), df.withColumnsRenamed(TRIP_COLUMN_NAMES)]
    )


def empty_trips_df(spark: SparkSession) -> DataFrame:
    """Return an empty DataFrame with the trip schema and canonical column names."""
    return empty_df(
        spark, StructType([*TRIP_FILE_SCHEMA, FILE_MONTH])
    ).withColumnsRenamed(TRIP_COLUMN_NAMES)


def _read_input(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    required_cols: Iterable[str],
) -> DataFrame:
    """Read files with a merged schema, splitting into several scans if column types or name casing conflict."""
    try:
        merged_schema = spark.read.parquet(*paths, mergeSchema=True).schema
    except (AnalysisException, Py4JJavaError):
        if len(paths) == 1:
            raise
        halves = paths[: len(paths) // 2], paths[len(paths) // 2 :]
        return union_by_name(
            _read_input(spark, half, schema, required_cols) for half in halves
        )

    source_types = {field.name.lower(): field.dataType for field in merged_schema}
    missing_cols = [name for name in required_cols if name.lower() not in source_types]
    if missing_cols:
        raise ValueError(
            f"Trip input {paths[0]} lacks required columns: {', '.join(missing_cols)}"
        )

    # Read timezone-aware timestamps as the expected type so wall-clock values don't depend on the session time zone.
    expected_types = {field.name.lower(): field.dataType for field in schema}
    fields = [
        StructField(
            name,
            (
                expected_types.get(name, data_type)
                if isinstance(data_type, TimestampType)
                else data_type
            ),
        )
        for name, data_type in source_types.items()
    ]
    df = spark.read.schema(StructType(fields)).parquet(*paths)

    # Cast timestamps and zone IDs to the expected types; writers without nullable integers emit 4.0 and NaN.
    for name in map(str.lower, required_cols):
        if isinstance(source_types[name], FractionalType) and isinstance(
            expected_types[name], IntegralType
        ):
            df = df.withColumn(name, F.col(name).try_cast(expected_types[name]))
        elif source_types[name] != expected_types[name]:
            df = df.withColumn(name, F.col(name).cast(expected_types[name]))
    return df


def list_partition_months(spark: SparkSession, table_path: str) -> list[date]:
    """List the months of a table partitioned by ``file_month``, in ascending order."""
    return [
        date.fromisoformat(name.partition("=")[2])
        for name in FileSystemClient(spark).names(table_path)
    ]


def month_partition_path(table_path: str, month: date) -> str:
    return f"{table_path}/{FILE_MONTH.name}={month}"


def write_monthly_inputs(trips: DataFrame, output_dir: str) -> list[str]:
    """Split trips into one new input per ``file_month`` in a single write, and return the paths in month order."""
    spark = trips.sparkSession
    fs = FileSystemClient(spark)
    with fs.staging_beside(f"{output_dir}/months") as staging_dir:
        with table_writer(
            repartition_for_write(trips, FILE_MONTH.name), [FILE_MONTH.name]
        ) as writer:
            writer.parquet(staging_dir)
        months = list_partition_months(spark, staging_dir)
        for month in months:
            fs.move(
                month_partition_path(staging_dir, month),
                monthly_path(output_dir, month),
            )
    return [monthly_path(output_dir, month) for month in months]
