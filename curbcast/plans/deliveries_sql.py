"""DuckDB reference queries for ``plans.deliveries``."""

from curbcast.plans.reports_sql import DEMAND_REPORTS_PUBLISH
from curbcast.plans.shared_sql import keyed, zero_fill_sql

_INITIAL_TRIPS = "SELECT *, 0::DOUBLE AS district_fee FROM main.trips"
_EXTENDED_TRIPS = "FROM main.trips UNION ALL BY NAME FROM later_trips"
_CORRECTED_TRIPS = f"""
    FROM ({_EXTENDED_TRIPS}) WHERE file_month NOT IN (SELECT file_month FROM reissued_trips)
    UNION ALL BY NAME
    FROM reissued_trips QUALIFY delivery_no = max(delivery_no) OVER (PARTITION BY file_month)"""

# Each run's reports are fully recomputed from its trip snapshot, using a CTE that shadows the ``trips`` table.
MONTHLY_DELIVERY_RUN = "\nUNION ALL\n".join(
    f"""(WITH trips AS ({trips_sql})
    SELECT {run_no} AS run_no, report AS output_name, row_count, value_sum, value_max FROM ({DEMAND_REPORTS_PUBLISH})
    UNION ALL
    SELECT {run_no}, 'trips', count(*), sum(district_fee), max(district_fee)
    FROM (SELECT {zero_fill_sql("district_fee")} FROM trips))"""
    for run_no, trips_sql in enumerate(
        (_INITIAL_TRIPS, _EXTENDED_TRIPS, _CORRECTED_TRIPS), start=1
    )
)

_CATEGORIES = """unnest(['pickup_zone', 'dropoff_zone', 'flow', 'weekday_hour']) AS dimension,
           unnest([pu_zone, do_zone, pu_zone || ' ' || do_zone, strftime(pickup_ts, '%a %H')]) AS category"""

DEMAND_DRIFT_REPORT = f"""
WITH usual AS (
    SELECT dimension, category, count(*) AS before
    FROM (SELECT {_CATEGORIES} FROM {keyed("trips")} WHERE pickup_ts >= '2024-01-01' AND pickup_ts < '2024-06-15')
    GROUP BY ALL),
later AS (
    SELECT file_month, dimension, category, count(*) AS after
    FROM (SELECT file_month, {_CATEGORIES} FROM {keyed("later_trips")} WHERE pickup_ts IS NOT NULL) GROUP BY ALL),
compared AS (
    SELECT file_month, dimension, coalesce(before, 0) AS old_count, coalesce(after, 0) AS new_count,
           sum(before) OVER whole AS old_total, sum(after) OVER whole AS new_total
    FROM (SELECT *, unnest((SELECT list(DISTINCT file_month) FROM later)) AS file_month FROM usual)
    FULL JOIN later USING (file_month, dimension, category)
    WINDOW whole AS (PARTITION BY file_month, dimension))
SELECT file_month, dimension, old_total::BIGINT AS baseline_trips, new_total::BIGINT AS month_trips,
       count(*) FILTER (old_count = 0) AS new_categories, sum(if(old_count = 0, new_count, 0))::BIGINT AS new_trips,
       count(*) FILTER (new_count = 0) AS lost_categories,
       sum(abs(old_count / old_total - new_count / new_total)) / 2 AS distance
FROM compared WHERE old_total > 0 GROUP BY ALL
"""
