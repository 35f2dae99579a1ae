"""Fixtures that build DataFrames from synthetic test data."""

from __future__ import annotations

from collections.abc import Callable, Mapping

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.texts import CONFLICTING_COLUMN_NAMES


@pytest.fixture(scope="session")
def table_of(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., DataFrame]:
    """Return a factory that builds a Parquet-backed DataFrame from columns."""

    def make_table(**columns: pa.Array | list) -> DataFrame:
        path = tmp_path_factory.mktemp("table") / "rows.parquet"
        pq.write_table(pa.table(columns), path)
        return spark.read.parquet(str(path))

    return make_table


@pytest.fixture(scope="session")
def docs_of(table_of: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Return a document factory taking texts by ID and extra (id, text) rows. Always adds conflicting column names."""

    def make_docs(texts: Mapping[int, str | None], *extra_rows: tuple) -> DataFrame:
        rows = [*texts.items(), *extra_rows]
        return table_of(
            doc_id=pa.array([doc_id for doc_id, _ in rows], pa.int64()),
            text=pa.array([text for _, text in rows], pa.string()),
            lang=pa.array(
                [("en", None)[(doc_id or 0) % 2] for doc_id, _ in rows], pa.string()
            ),
            source=pa.array(
                [("web", "books", None)[(doc_id or 0) % 3] for doc_id, _ in rows],
                pa.string(),
            ),
            **dict.fromkeys(
                CONFLICTING_COLUMN_NAMES, pa.array(["clash"] * len(rows), pa.string())
            ),
        )

    return make_docs
