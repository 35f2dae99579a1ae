"""Shared streaming infrastructure: file ingestion, checkpoint recovery and exactly-once micro-batch writes.

Trip files arrive in a landing directory (the *inbox*), under ``file_month=YYYY-MM-01``. No job sets a watermark:
trips can arrive months late, and a single trip dated years ahead would advance the watermark past all valid ones.
State still stays small, because it stores counts per zone and time rather than individual trips.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from curbcast.sources.files import FileSystemClient
from curbcast.sources.monthly import (
    month_partition_path,
    empty_trips_df,
    read_month_files,
    list_partition_months,
    union_by_name,
)
from curbcast.sources.schemas import FILE_MONTH, TRIP_COLUMN_NAMES, TRIP_FILE_SCHEMA
from curbcast.sources.stored import (
    Journal,
    repartition_for_write,
    empty_df,
    read_partitions_by_schema,
    overwrite_table,
)
from curbcast.sources.workspace import materialize, new_scratch_path

STATE_PARTITIONS = 8

_LISTING_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary, file_month date"


class TripStreamJob(ABC):
    """A streaming query over an inbox. All state is persisted in ``job_dir``, so a new instance can resume from it."""

    def __init__(self, spark: SparkSession, job_dir: str):
        self.spark = spark
        self.folder = job_dir

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result for all files processed so far."""

    @abstractmethod
    def _writer(
        self, inbox: str, max_bytes_per_batch: int | None, state_partitions: int
    ) -> DataStreamWriter:
        """Build the streaming query from source to sink."""

    def start(
        self,
        inbox: str,
        max_bytes_per_batch: int | None = None,
        state_partitions: int = STATE_PARTITIONS,
        **trigger: Any,
    ) -> StreamingQuery:
        """Start or resume the query. ``trigger`` arguments are forwarded to ``DataStreamWriter.trigger``.

        ``max_bytes_per_batch`` and ``state_partitions`` apply only to a ``RunningCountJob`` and do not affect
        results. The number of state partitions is fixed when the job first starts.
        """
        writer = self._writer(inbox, max_bytes_per_batch, state_partitions)
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(
        self,
        inbox: str,
        max_bytes_per_batch: int | None = None,
        state_partitions: int = STATE_PARTITIONS,
    ) -> None:
        """Process the files that have arrived since the last run, then stop."""
        query = self.start(
            inbox, max_bytes_per_batch, state_partitions, availableNow=True
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()


def _inbox_stream_reader(spark: SparkSession) -> DataStreamReader:
    # By default, Spark skips files more than a week older than the newest file it has seen.
    return spark.readStream.option("maxFileAge", "36500d")


class RunningCountJob(TripStreamJob):
    """A job that maintains counts in Spark's state store and publishes a table after every micro-batch.

    Only timestamp and zone columns are read, so schema changes in other columns have no effect.
    """

    output_mode = "update"

    @abstractmethod
    def counts(self, trips: DataFrame) -> DataFrame:
        """Build the streaming aggregation."""

    @abstractmethod
    def publish(self, counts: DataFrame, batch_id: int) -> None:
        """Write the aggregation's output. Must be idempotent, as Spark replays the batch after a failure."""

    def _writer(
        self, inbox: str, max_bytes_per_batch: int | None, state_partitions: int
    ) -> DataStreamWriter:
        reader = _inbox_stream_reader(self._own_session(state_partitions)).schema(
            StructType([*TRIP_FILE_SCHEMA, FILE_MONTH])
        )
        if max_bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
        trips = reader.parquet(inbox).withColumnsRenamed(TRIP_COLUMN_NAMES)

        # Materialize so that state is updated exactly once, however often ``publish`` reads the batch.
        def process_batch(counts: DataFrame, batch_id: int) -> None:
            self.publish(materialize(counts), batch_id)

        return (
            self.counts(trips)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
        )

    def _own_session(self, state_partitions: int) -> SparkSession:
        """Clone the caller's session, since the state partition count comes from the session's shuffle setting."""
        session = self.spark.newSession()
        for key, value in self.spark.conf.getAll.items():
            if session.conf.isModifiable(key):
                session.conf.set(key, value)
        session.conf.set("spark.sql.shuffle.partitions", state_partitions)
        return session


class MonthByMonthJob(TripStreamJob):
    """A job that needs full trip records, or complete months in ascending order.

    The stream contains only the paths of new files, so a micro-batch can cover a backlog of any size. Its months are
    processed sequentially, each with all of its new files, regardless of file size or modification time.
    Deliver a month by moving its complete partition directory into the inbox.
    """

    @abstractmethod
    def take_in(self, trips: DataFrame, month: date, step: int) -> None:
        """Process a month's new files. ``trips`` has the declared schema, widened and extended to match the files.

        ``step`` increases monotonically. After a failure, the failed batch's months are replayed with the same steps.
        """

    def _writer(
        self, inbox: str, max_bytes_per_batch: int | None, state_partitions: int
    ) -> DataStreamWriter:
        files = (
            _inbox_stream_reader(self.spark)
            .format("binaryFile")
            .schema(_LISTING_SCHEMA)
            .load(inbox)
        )
        return files.select("file_month", "path").writeStream.foreachBatch(
            self._work_off
        )

    def _work_off(self, files: DataFrame, batch_id: int) -> None:
        for month, paths in files.toArrow().to_pandas().groupby("file_month")["path"]:
            step = int(f"{batch_id}{month.year:04d}{month.month:02d}{month.day:02d}")
            self.take_in(
                read_month_files(self.spark, sorted(paths), month), month, step
            )


class BatchLog:
    """An append-only table with one partition per micro-batch or step. A replay overwrites its own partition."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._folder = path
        self._schema = StructType.fromDDL(schema)

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch and return a DataFrame over the written data."""
        return overwrite_table(
            df.select(*self._schema.names), f"{self._folder}/batch={batch_id}"
        )

    def read(self, before_batch: int | None = None) -> DataFrame:
        if not FileSystemClient(self._spark).exists(self._folder):
            return empty_df(self._spark, self._schema)
        schema = StructType([*self._schema, StructField("batch", LongType())])
        df = self._spark.read.schema(schema).parquet(self._folder)
        if before_batch is not None:
            df = df.where(F.col("batch") < before_batch)
        return df.select(*self._schema.names)


class TripLog:
    """An append-only table of full trip records, partitioned by ``file_month`` and step, with a schema per step.

    Each step is added to the commit log after it is written. Reads union the committed steps by column name.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = path
        self._journal = Journal(spark, f"{path}/_journal")

    def is_empty(self) -> bool:
        return not self._journal.last()

    def holds(self, month: date, step: int) -> bool:
        return self._part(month, step) in self._journal.last()

    def append(
        self, trips: DataFrame, month: date, step: int, partition_by: Sequence[str] = ()
    ) -> None:
        """Write a step's trips unless the step is already committed."""
        if not self.holds(month, step):
            partition = self._part(month, step)
            overwrite_table(
                trips.drop(FILE_MONTH.name), f"{self._folder}/{partition}", partition_by
            )
            self._journal.append(
                {**self._journal.last(), partition: trips.schema.toNullable().json()}
            )

    def read(
        self, transform: Callable[[DataFrame], DataFrame] = lambda trips: trips
    ) -> DataFrame:
        """Read the committed trips. ``transform`` runs before the union, while file metadata is still available."""
        scans = [
            transform(df)
            for df in read_partitions_by_schema(
                self._spark, self._folder, self._journal.last()
            )
        ]
        return union_by_name(scans or [empty_trips_df(self._spark)])

    @staticmethod
    def _part(month: date, step: int) -> str:
        return f"{FILE_MONTH.name}={month}/step={step}"


def backfill(
    history: DataFrame,
    job_factory: Callable[[SparkSession, str], TripStreamJob],
    num_runs: int | None,
    base_dir: str | None = None,
) -> DataFrame:
    """Backfill a job by replaying a trip table as monthly files in chronological order, and return the result.

    Months are delivered in ``num_runs`` groups, or one at a time if it is ``None``. After each delivery, a new job
    instance on the same directory processes the available files and stops, like a scheduled run. An interrupted
    backfill resumes when rerun with the same ``base_dir``.
    """
    spark = history.sparkSession
    fs = FileSystemClient(spark)
    base_dir = base_dir or new_scratch_path(spark, "stream")
    staging_dir, inbox, job_dir = (
        f"{base_dir}/{name}" for name in ("waiting", "inbox", "job")
    )
    if not fs.exists(inbox):
        overwrite_table(
            repartition_for_write(history, FILE_MONTH.name),
            staging_dir,
            [FILE_MONTH.name],
        )
        fs.make_folder(inbox)

    months = list_partition_months(spark, staging_dir)
    months_per_run = max(1, math.ceil(len(months) / num_runs)) if num_runs else 1
    for start in range(0, max(len(months), 1), months_per_run):
        for month in months[start : start + months_per_run]:
            fs.move(
                month_partition_path(staging_dir, month),
                month_partition_path(inbox, month),
            )
        job_factory(spark, job_dir).catch_up(inbox)
    return job_factory(spark, job_dir).result()
