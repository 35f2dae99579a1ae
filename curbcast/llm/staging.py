"""Materialize intermediate tables in shared storage to truncate lineage and survive executor loss.

A materialized table also has accurate size statistics and no output partitioning. Spark can therefore broadcast it
if it is small, and otherwise apply skew-join optimization, which it cannot do for the output of an aggregation.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from curbcast.sources.workspace import (
    Materializer,
    materialize_as_table,
    scratch_tables,
)

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_NARROW_ROWS_PER_TASK = 250_000


@contextmanager
def steps(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes one step of a job. Its tables are kept until the context exits."""
    with scratch_tables(spark) as materialize:
        yield lambda rows: _run_step(materialize, rows)


def outcome(rows: DataFrame) -> DataFrame:
    """Materialize a job's final result, which is kept until the application ends."""
    return _run_step(materialize_as_table, rows)


def _run_step(keep: Materializer, rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and clean up the shuffle files without waiting for garbage collection.

    This limits shuffle disk usage to that of the largest step rather than all steps. It does not affect results.
    """
    conf = rows.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP) == "true":
        return keep(rows)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return keep(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP, "false")


def compact_partitions(rows: DataFrame, expected_rows: int) -> DataFrame:
    """Coalesce a narrow DataFrame based on its expected row count, so iterative jobs do not write small files."""
    return rows.coalesce(max(1, math.ceil(expected_rows / _NARROW_ROWS_PER_TASK)))
