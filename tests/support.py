"""Helpers for comparing results and injecting job failures."""

from __future__ import annotations

import importlib
import importlib.util
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from curbcast.plans.catalog import Job
from curbcast.sources.stored import Journal


def equivalent_sql(job: Job) -> str | None:
    """Return a job's reference DuckDB query, or None if its result comes from a fitted model, sample or sketch."""
    sql_module = f"{job.__module__}_sql"
    if importlib.util.find_spec(sql_module) is None:
        return None
    return getattr(importlib.import_module(sql_module), job.__name__.upper(), None)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def query_duckdb(data_dir: str, sql: str) -> pd.DataFrame:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).to_arrow_table().to_pandas()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and small floating-point differences."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ], f"columns differ:\n{actual.schema}\nexpected:\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields_floats_last:
        actual_col, expected_col = actual[field.name], expected[field.name]
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"nulls differ in {field.name}"
        if pa.types.is_floating(field.type):
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-8, atol=1e-10, err_msg=field.name
            )
        elif not actual_col.equals(expected_col):
            diff = next(
                pair
                for pair in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if pair[0] != pair[1]
            )
            raise AssertionError(f"{field.name} is {diff[0]!r}, expected {diff[1]!r}")


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    with connect_duckdb(data_dir) as connection:
        assert_same_rows(actual_df.toArrow(), connection.sql(sql).to_arrow_table())


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as plain tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under a directory."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


@contextmanager
def crash_before_journal(after_records: int = 0) -> Iterator[None]:
    """Simulate a crash between a data write and its commit log append, and assert that the block raises."""
    original_append = Journal.append
    successful_appends = []

    def append_or_fail(commit_log: Journal, record: dict) -> None:
        if len(successful_appends) == after_records:
            raise OSError("made-up failure")
        successful_appends.append(original_append(commit_log, record))

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="made-up failure"
    ):
        patch.setattr(Journal, "append", append_or_fail)
        yield
