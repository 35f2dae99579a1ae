"""Tests that every job with an exact result matches its equivalent DuckDB SQL on sample, edge-case and empty data."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from curbcast.plans import catalog
from tests.support import assert_matches_sql, equivalent_sql

JOBS = {name: job for name, job in catalog.jobs().items() if equivalent_sql(job)}


@pytest.fixture(scope="module")
def comparisons(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Submit all selected comparisons to a thread pool; small Spark jobs mostly wait, so they run well concurrently."""

    def compare(name: str, data_dir: str) -> None:
        assert_matches_sql(
            JOBS[name](spark, data_dir), equivalent_sql(JOBS[name]), data_dir
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["data"]): pool.submit(
                compare, case["name"], request.getfixturevalue(case["data"])
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["town_dir", "empty_dir", "sample_dir"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_equivalent_sql(comparisons, name, data):
    comparisons[name, data].result()
