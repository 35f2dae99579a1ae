"""Tests that sketch and sample estimates match exact results within their error bounds."""

from __future__ import annotations

import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from curbcast.operators.sketches import find_frequent_flows
from curbcast.plans import estimates
from curbcast.plans.shared_sql import KEYED_TRIPS, PAIR_COUNTS
from tests.support import query_duckdb, rows
from tests.town import TRIP_TYPES, trip


@pytest.fixture(params=["town_dir", "large_sample_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_flows(spark, data_dir):
    exact = query_duckdb(
        data_dir,
        f"""WITH {KEYED_TRIPS} SELECT period, count(*) AS trips, count(DISTINCT (pu_zone, do_zone)) AS flows
        FROM (SELECT *, unnest([strftime(pickup_ts, '%Y-%m-%d'), strftime(pickup_ts, '%Y-%m'), 'all']) AS period
              FROM keyed WHERE pickup_ts IS NOT NULL) GROUP BY ALL""",
    ).set_index("period")
    actual = estimates.approx_distinct_flows(spark, data_dir).collect()
    assert sorted(row.period for row in actual) == sorted(exact.index)
    for row in actual:
        trip_count, flow_count = exact.loc[row.period]
        assert row.grain == {3: "all", 7: "month", 10: "day"}[len(row.period)]
        assert row.trip_count == trip_count and abs(
            row.approx_flows - flow_count
        ) <= max(2, 0.05 * flow_count)


def assert_heavy_flows(spark, data_dir, min_share, max_error):
    exact = {
        (a, b): count
        for a, b, count in query_duckdb(
            data_dir, f"WITH {PAIR_COUNTS} FROM pairs"
        ).values
    }
    total = sum(exact.values())
    actual = rows(estimates.approx_heavy_flows(spark, data_dir, min_share, max_error))
    assert {pair for pair, count in exact.items() if count >= min_share * total} <= {
        row[:2] for row in actual
    }
    for origin, destination, estimate, reported_total in actual:
        assert reported_total == total
        assert exact[origin, destination] >= (min_share - max_error) * total
        assert abs(estimate - exact[origin, destination]) <= max_error * total


def test_heavy_flows(spark, data_dir):
    assert_heavy_flows(spark, data_dir, 0.001, 0.0002)


def test_heavy_flows_with_more_pairs_than_counters(spark, folder_with):
    heavy_hitter_trips = [trip(None, 1, 2)] * 500 + [trip(None, 1, 3)] * 390
    trips = heavy_hitter_trips + [trip(None, zone, zone) for zone in range(4110)]
    assert_heavy_flows(spark, folder_with(trips=trips), 0.1, 0.02)


def test_flow_at_threshold_is_retained_when_merging_saturated_sketches(spark):
    total = 1_200_000
    origin = (
        F.when(F.col("id") % 1000 == 0, -1)
        .when(F.col("id") % 1300 == 1, -2)
        .otherwise(F.col("id"))
    )
    trips_df = spark.range(total, numPartitions=12).select(
        origin.alias("pu_zone"), F.lit(4).alias("do_zone")
    )
    ((zone, _, estimate, _),) = find_frequent_flows(trips_df, 0.001, 0.0002).collect()
    assert zone == "-1" and abs(estimate - 0.001 * total) <= 0.0002 * total


@pytest.mark.parametrize("per_task", [193, 385, 386])
def test_flow_at_threshold_is_retained_when_task_sketches_are_empty(spark, per_task):
    origin = (
        F.when(F.col("id") % per_task == 0, -1).otherwise(F.col("id")).alias("pu_zone")
    )
    sparse_df = spark.range(20 * per_task, numPartitions=20).select(origin)
    threshold_padding_df = spark.range(
        math.ceil(20 * (per_task - 10) / 9), numPartitions=1
    ).select(F.lit(-1))
    trips_df = sparse_df.union(threshold_padding_df).withColumn("do_zone", F.lit(4))
    assert rows(find_frequent_flows(trips_df, 0.1, 0.02), "pu_zone") == [("-1",)]


def test_duration_quantiles(spark, data_dir):
    groups = query_duckdb(
        data_dir,
        f"""WITH {KEYED_TRIPS}
        SELECT zone, hour(pickup_ts), list_sort(list((epoch_us(dropoff_ts) - epoch_us(pickup_ts)) / 1e6))
        FROM (SELECT *, unnest([pu_zone, 'all']) AS zone FROM keyed WHERE dropoff_ts > pickup_ts) GROUP BY ALL""",
    )
    exact = {(zone, hour): durations for zone, hour, durations in groups.values}
    actual = rows(estimates.approx_duration_quantiles(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(exact)
    for zone, hour, n, *quantiles in actual:
        durations = exact[zone, hour]
        assert n == len(durations) and quantiles == sorted(quantiles)
        for level, value in zip(estimates.DURATION_QUANTILES.values(), quantiles):
            min_rank = max(math.floor((level - 0.005) * n), 1)
            max_rank = min(math.ceil((level + 0.005) * n), n)
            assert durations[min_rank - 1] <= value <= durations[max_rank - 1]


def test_sampled_demand(spark, data_dir):
    exact = dict(
        query_duckdb(
            data_dir,
            f"WITH {KEYED_TRIPS} SELECT pu_zone, count(*) FROM keyed GROUP BY ALL",
        ).values
    )
    actual = rows(estimates.sampled_zone_demand(spark, data_dir))
    assert all(
        estimate == 10 * sampled and 1 <= sampled <= exact[zone]
        for zone, sampled, estimate in actual
    )
    estimated = {zone: estimate for zone, _, estimate in actual}
    assert all(
        abs(estimated.get(zone, 0) - count) <= 30 + 15 * math.sqrt(count)
        for zone, count in exact.items()
    )


def test_duplicate_rows_are_sampled_independently(spark, folder_with, tmp_path):
    data_dir = folder_with(trips=[trip("2024-01-05 08:00")] * 4000)
    estimates.sampled_zone_demand(spark, data_dir, str(tmp_path), fraction=0.25)
    sample = pq.read_table(tmp_path / "sampled_trips")
    assert 880 < sample.num_rows < 1120 and sample.num_columns == len(TRIP_TYPES)


def test_sample_depends_on_seed_but_not_input_partitioning(spark, sample_dir):
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    baseline = rows(estimates.sampled_zone_demand(spark, sample_dir))
    assert (
        rows(estimates.sampled_zone_demand(small_split_session, sample_dir)) == baseline
    )
    assert rows(estimates.sampled_zone_demand(spark, sample_dir, seed=1)) != baseline
