"""Shared fixtures: a Spark session, sample data and small synthetic datasets."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from datetime import date

import pytest
from pyspark.sql import DataFrame, SparkSession

from curbcast.session import build_session
from curbcast.sources.tables import TableReader
from tests import town


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a session in a time zone with daylight saving, to expose any dependence on the session time zone.

    Failed tasks are retried, as on a cluster.
    """
    session = build_session(
        {
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a sample of about 40,000 trips."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Return the path to a sample of about 400,000 trips, enough to measure model accuracy."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def town_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small synthetic dataset that covers the edge cases."""
    return town.write_sample_dataset(tmp_path_factory.mktemp("town"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a dataset with the synthetic zones and model but no trips."""
    return town.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def folder_with(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a factory that writes the given rows to a new data directory; see ``town.write_tables``."""
    return lambda **tables: town.write_tables(tmp_path_factory.mktemp("data"), **tables)


@pytest.fixture
def trips_of(
    spark: SparkSession, folder_with: Callable[..., str]
) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from ``town.trip`` rows, using the library's column names."""
    return lambda rows: TableReader(spark, folder_with(trips=rows)).trips()


@pytest.fixture
def two_series(spark: SparkSession) -> DataFrame:
    """Return daily pickups for zone 4 (10, 20, ... 80, with a gap on 5 January) and zone 13 (3 and 5)."""
    zone_4 = [
        ("4", day, 10 * i) for i, day in enumerate((1, 2, 3, 4, 6, 7, 8, 9), start=1)
    ]
    counts = [
        ("pickup", zone, date(2024, 1, day), count)
        for zone, day, count in [*zone_4, ("13", 1, 3), ("13", 2, 5)]
    ]
    return spark.createDataFrame(
        counts[::-1], "side string, zone_id string, trip_date date, trip_count bigint"
    )
