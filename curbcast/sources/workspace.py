"""Shared storage for checkpoints and for results without an explicit output path."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from curbcast.sources.files import FileSystemClient
from curbcast.sources.stored import overwrite_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Materializer = Callable[[DataFrame], DataFrame]

_setup_lock = threading.Lock()
_run_folders: dict[str, str] = {}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset. It then gets a temporary folder that lasts until Python exits.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_dir or _get_temp_dir(sc.master))
    return configured_dir or sc.getCheckpointDir()


def _get_temp_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="curbcast-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory. Its contents are deleted when the application exits."""
    checkpoint_dir = get_checkpoint_dir(spark)
    with _setup_lock:
        if checkpoint_dir not in _run_folders:
            _run_folders[checkpoint_dir] = FileSystemClient(spark).folder_until_exit(
                checkpoint_dir
            )
    return _unique_path(_run_folders[checkpoint_dir], prefix)


def _unique_path(parent_dir: str, prefix: str) -> str:
    return f"{parent_dir}/{prefix}-{uuid.uuid4().hex[:12]}"


def resolve_table_path(
    spark: SparkSession, output_dir: str | None, table_name: str
) -> str:
    """Return a table's output path. Each table gets its own directory, so overwriting it affects no other data."""
    return (
        f"{output_dir}/{table_name}"
        if output_dir
        else new_scratch_path(spark, table_name)
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_and_measure(
    rows: DataFrame, *aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also return the values of named aggregates observed in the same Spark job."""
    observation = Observation()
    return materialize(rows.observe(observation, *aggregates)), observation.get


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a scratch table, for use in iterative self-joins.

    A checkpoint inherits its plan's size estimate, and a join's estimate is the product of its inputs' estimates.
    Repeated self-joins therefore inflate the estimate until query planning stalls. A table reports its actual size.
    """
    return overwrite_table(rows, new_scratch_path(rows.sparkSession, "state"))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like ``materialize_as_table`` whose tables are deleted when the context exits."""
    with FileSystemClient(spark).staging_beside(
        new_scratch_path(spark, "scratch")
    ) as staging_dir:
        yield lambda rows: overwrite_table(
            rows, _unique_path(staging_dir, "table"), compression="zstd"
        )


def collect_bounded(rows: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect a small result, such as model parameters. Raise above ``max_rows`` to avoid a driver OOM."""
    table = rows.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError(f"There are more than {max_rows:,} {description}")
    return table
