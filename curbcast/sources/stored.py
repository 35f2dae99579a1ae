"""Parquet output tables, either written in full or updated incrementally."""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from curbcast.sources.files import FileSystemClient

MAX_OPEN_FILES = 24
ROW_GROUP_BYTES = 32 * 1024 * 1024

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# Up to this many shuffle partitions, Spark writes directly to disk; above it, each task sorts its rows first.
_SHUFFLE_BYPASS_THRESHOLD = 200

_setting_lock = threading.Lock()
_writing_sessions: list[SparkSession] = []


def overwrite_table(
    rows: DataFrame,
    table_path: str,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> DataFrame:
    """Create or overwrite a Parquet table and return a DataFrame that reads it back."""
    with table_writer(rows, partition_by) as writer:
        writer.option("partitionOverwriteMode", "static").parquet(
            table_path, mode="overwrite", compression=compression
        )
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(table_path)
    return stored_df.select(*rows.columns) if partition_by else stored_df


@contextmanager
def table_writer(
    rows: DataFrame, partition_by: Sequence[str]
) -> Iterator[DataFrameWriter]:
    """Yield a writer that writes each row directly to its partition's file. Use it only within the context.

    By default, a task buffers and sorts all its rows first. Here it buffers one encoded row group per open file.
    A task that reaches ``MAX_OPEN_FILES`` partitions sorts its remaining rows; see ``repartition_for_write``.
    """
    if not partition_by:
        yield rows.write
        return
    with _enable_concurrent_writers(rows.sparkSession):
        yield rows.write.partitionBy(*partition_by).option(
            "parquet.block.size", ROW_GROUP_BYTES
        )


def repartition_for_write(rows: DataFrame, partition_col: str) -> DataFrame:
    """Rebalance rows if needed for a write partitioned by ``partition_col``. Scans that column once.

    The shuffle is skipped if every task can keep a file open for each of its partition values. Otherwise rows
    are shuffled by value, and adaptive query execution sizes the tasks, splitting skewed partitions.
    """
    max_open_files = (
        int(rows.sparkSession.conf.get(_OPEN_FILES_SETTING)) or MAX_OPEN_FILES
    )
    values_per_task = (
        rows.select(F.spark_partition_id().alias("task"), partition_col)
        .distinct()
        .groupBy("task")
        .count()
    )
    if values_per_task.filter(F.col("count") >= max_open_files).isEmpty():
        return rows
    return rows.hint("rebalance", _SHUFFLE_BYPASS_THRESHOLD, partition_col)


@contextmanager
def _enable_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output file writers, unless the session already configures a limit.

    Spark reads the setting during both planning and execution, so it stays set until the last overlapping write ends.
    """
    with _setting_lock:
        manages_setting = (
            spark in _writing_sessions or spark.conf.get(_OPEN_FILES_SETTING) == "0"
        )
        if manages_setting:
            spark.conf.set(_OPEN_FILES_SETTING, MAX_OPEN_FILES)
            _writing_sessions.append(spark)
    try:
        yield
    finally:
        if manages_setting:
            with _setting_lock:
                _writing_sessions.remove(spark)
                if spark not in _writing_sessions:
                    spark.conf.unset(_OPEN_FILES_SETTING)


def read_partitions_by_schema(
    spark: SparkSession, table_path: str, schemas: Mapping[str, str]
) -> list[DataFrame]:
    """Read partitions with one scan per distinct schema. ``schemas`` maps each partition to its schema JSON."""
    dfs = []
    for schema_json in dict.fromkeys(schemas.values()):
        schema = StructType.fromJson(json.loads(schema_json))
        paths = [
            f"{table_path}/{partition}"
            for partition in schemas
            if schemas[partition] == schema_json
        ]
        dfs.append(
            spark.read.schema(schema)
            .option("basePath", table_path)
            .parquet(*paths)
            .select(*schema.names)
        )
    return dfs


def empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty and can prune from joins and unions."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select(F.inline(F.lit(None).cast(ArrayType(struct_type))))
        .limit(0)
    )


class Journal:
    """A directory of sequentially numbered JSON records. A job appends one to commit its completed writes."""

    def __init__(self, spark: SparkSession, log_dir: str):
        self._files = FileSystemClient(spark)
        self._folder = log_dir

    def last(self) -> dict[str, Any]:
        """Return the latest commit record, or an empty dict if there is none."""
        filenames = self._files.names(self._folder)
        return (
            self._files.read_record(f"{self._folder}/{filenames[-1]}")
            if filenames
            else {}
        )

    def append(self, record: dict[str, Any]) -> None:
        sequence_number = len(self._files.names(self._folder)) + 1
        self._files.write_record(f"{self._folder}/{sequence_number:08d}.json", record)


class SnapshotTable:
    """A versioned summary table with idempotent updates: each change ID is applied exactly once.

    Parquet cannot be updated in place, so each change writes a snapshot to a new directory and then records
    that directory and the applied change IDs in the commit log. If a run fails before committing, the previous
    snapshot stays current. Readers of older snapshots are unaffected.

    Full rewrites are acceptable for summaries, which scale with zones and dates rather than trips. Only one
    writer at a time is supported. Old snapshots remain until the storage retention policy removes them.
    """

    def __init__(self, spark: SparkSession, table_path: str, schema: str):
        self._spark = spark
        self._folder = table_path
        self._schema = StructType.fromDDL(schema)
        self._journal = Journal(spark, f"{table_path}/journal")

    def changes(self) -> list[str]:
        """Return the applied change IDs, oldest first."""
        return self._journal.last().get("changes", [])

    def notes(self) -> dict[str, Any]:
        """Return the metadata recorded with the latest commit."""
        return self._journal.last().get("notes", {})

    def read(self) -> DataFrame:
        """Read the current snapshot, or return an empty DataFrame if nothing has been committed."""
        version = self._journal.last().get("version")
        if version is None:
            return empty_df(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(
            f"{self._folder}/{version}"
        )

    def replace(self, rows: DataFrame, change_id: str, **notes: Any) -> bool:
        """Commit ``rows`` as a new snapshot unless ``change_id`` was already applied. Return whether it committed."""
        applied_changes = self.changes()
        if change_id in applied_changes:
            return False
        version = f"v{len(applied_changes) + 1:08d}-{uuid.uuid4().hex[:8]}"
        rows.select(*self._schema.names).to(self._schema).write.parquet(
            f"{self._folder}/{version}"
        )
        self._journal.append(
            {
                "version": version,
                "changes": [*applied_changes, change_id],
                "notes": notes,
            }
        )
        return True

    def upsert(self, rows: DataFrame, keys: Sequence[str], change_id: str) -> bool:
        """Insert rows with new keys and replace existing rows with matching keys."""
        unchanged_df = self.read().join(rows, list(keys), "left_anti")
        return self.replace(unchanged_df.unionByName(rows), change_id)
