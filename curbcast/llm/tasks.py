"""Run vectorized functions inside Spark tasks on chunks of bounded size."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.llm.arrays import bounded_slices
from curbcast.session import repartition_across_cores
from curbcast.sources.files import FileSystemClient
from curbcast.sources.workspace import new_scratch_path

CHUNK_BYTES = 1 << 20

_PACKAGE = Path(__file__).resolve().parents[1]
_SMALL_BYTES_PER_CORE = 4 << 20

_shipping_lock = threading.Lock()
_shipped_to: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to executors, unless it runs from an archive and so was submitted with the job."""
    sc = spark.sparkContext
    with _shipping_lock:
        if sc.applicationId in _shipped_to or not _PACKAGE.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in _PACKAGE.rglob("*.py"):
                archive.writestr(
                    module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
                )
        path = f"{new_scratch_path(spark, _PACKAGE.name)}.zip"
        FileSystemClient(spark).write_bytes(path, buffer.getvalue())
        sc.addPyFile(path)
        _shipped_to.add(sc.applicationId)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, first making this package importable on executors."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to each chunk produced by ``chunk_batches``."""
    return map_partitions(df, lambda batches: map(func, chunk_batches(batches)), schema)


def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``CHUNK_BYTES`` of binary ``data``. An oversized row gets its own chunk."""
    for batch in batches:
        for chunk_slice in _chunk_slices(batch["data"]):
            yield batch[chunk_slice]


def map_texts(
    func: Callable[[pa.Array], pa.Array], texts: Column, result_type: str
) -> Column:
    """Apply ``func`` as a scalar Arrow UDF, passing it about ``CHUNK_BYTES`` of texts per call."""
    ship_library(SparkSession.active())

    def apply_in_chunks(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(map(func, chunk_texts(values))))

    return F.arrow_udf(apply_in_chunks, result_type)(texts)


def chunk_texts(texts: pa.Array) -> Iterator[pa.Array]:
    return (texts[chunk_slice] for chunk_slice in _chunk_slices(texts))


def _chunk_slices(texts: pa.Array) -> Iterator[slice]:
    return bounded_slices(pc.binary_length(texts).to_numpy(), CHUNK_BYTES)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition across all cores if the input is too small to be split by size. Larger inputs are not shuffled."""
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        repartition_across_cores(df)
        if estimated_bytes < n_cores * _SMALL_BYTES_PER_CORE
        else df
    )
