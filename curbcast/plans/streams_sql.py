"""DuckDB reference queries for the final results of ``plans.streams``, each run as a batch over the full table."""

from curbcast.plans.demand_sql import HOURLY_COUNTS
from curbcast.plans.loading_sql import LOAD_TRIPS
from curbcast.plans.shared_sql import (
    DAILY_COUNTS,
    IN_PERIOD,
    KEYED_TRIPS,
    LEAVES,
    ALLOWLISTED_ZONES,
    PAIR_COUNTS,
    REACHED_LEAVES,
    HISTORY_LAG_FEATURES,
    calendar_features_sql,
    keyed,
    line_width_sql,
)

STREAM_TRIP_LOAD = f"""
SELECT file_month, pickup_ts, dropoff_ts, pu_zone, do_zone, pu_feature_pos, do_feature_pos,
       passenger_count, trip_distance, total_amount
FROM ({LOAD_TRIPS})
"""

STREAM_TRIP_DEDUP = f"""
WITH firsts AS (SELECT * EXCLUDE (file_month), min(file_month) AS file_month FROM trips GROUP BY ALL)
SELECT file_month, pu_zone, received, coalesce(new_trips, 0) AS kept, received - kept AS dropped
FROM (SELECT file_month, pu_zone, count(*) AS received FROM {keyed("trips")} GROUP BY ALL)
NATURAL LEFT JOIN (SELECT file_month, pu_zone, count(*) AS new_trips FROM {keyed("firsts")} GROUP BY ALL)
"""

STREAM_DAILY_ZONE_COUNTS = f"WITH {DAILY_COUNTS} FROM daily"

STREAM_CLOSED_HOUR_COUNTS = f"""
WITH {KEYED_TRIPS},
timed AS (
    SELECT file_month, date_trunc('hour', pickup_ts) AS hour_start,
           hour_start + INTERVAL 1 HOUR + INTERVAL 3 DAYS AS closed_by
    FROM keyed WHERE pickup_ts IS NOT NULL)
SELECT hour_start, count(*) FILTER (file_month < closed_by) AS on_time_trips,
       count(*) FILTER (file_month >= closed_by) AS late_trips,
       (SELECT max(file_month) FROM trips) >= closed_by AS is_closed
FROM timed GROUP BY hour_start, closed_by
"""

STREAM_WEEKLY_DEMAND = f"""
SELECT weekday, hour_of_day, sum(hours.rides)::BIGINT AS rides, count(*) AS active_dates,
       avg(hours.rides) AS demand
FROM ({HOURLY_COUNTS}) hours GROUP BY ALL
"""

STREAM_TOP_FLOWS = f"""
WITH {PAIR_COUNTS},
ranked AS (
    SELECT (row_number() OVER (ORDER BY -trip_count, pu_zone, do_zone))::INT AS flow_rank, *
    FROM pairs WHERE pu_zone <> do_zone AND trip_count >= 10 AND pu_zone IN {ALLOWLISTED_ZONES} AND do_zone IN {ALLOWLISTED_ZONES})
SELECT *, {line_width_sql()} AS linewidth FROM ranked WHERE flow_rank <= 200
"""

STREAM_SLIDING_ZONE_DEMAND = f"""
WITH {KEYED_TRIPS},
windows AS (
    SELECT zone_id, opens, count(*) AS pickups
    FROM (SELECT pu_zone AS zone_id,
                 time_bucket(INTERVAL 15 MINUTES, pickup_ts) - to_minutes(unnest([0, 15, 30, 45])) AS opens
          FROM keyed WHERE pickup_ts {IN_PERIOD})
    GROUP BY ALL)
SELECT zone_id, opens::DATE AS window_date, first(opens ORDER BY -pickups, opens) AS peak_start,
       max(pickups) AS peak_pickups, count(*) AS active_windows
FROM windows GROUP BY ALL
"""

STREAM_NEXT_DAY_FORECAST = f"""
WITH RECURSIVE {KEYED_TRIPS}, {LEAVES},
known AS (
    SELECT arrived, pu_zone AS zone_id, pickup_ts::DATE AS trip_date, count(*) AS trip_count
    FROM keyed JOIN (SELECT DISTINCT file_month AS arrived FROM trips) ON file_month <= arrived
    WHERE pickup_ts >= '2024-01-01' AND pickup_ts < arrived + INTERVAL 1 MONTH AND pu_zone IN {ALLOWLISTED_ZONES}
    GROUP BY ALL),
seeds AS (
    SELECT 'pickup' AS side, arrived AS file_month, zone_id, (arrived + INTERVAL 1 MONTH)::DATE AS forecast_date,
           list(trip_count ORDER BY trip_date) AS history, avg(trip_count) AS history_mean
    FROM known GROUP BY ALL)
SELECT file_month, zone_id, forecast_date, trip_count_lag1, trip_count_lag7, rolling_avg, sum(leaf) AS prediction
FROM (SELECT *, {calendar_features_sql("forecast_date")}, {HISTORY_LAG_FEATURES} FROM seeds) {REACHED_LEAVES}
GROUP BY ALL
"""

STREAM_DEMAND_MONITOR = f"""
WITH usual AS (
    SELECT pu_zone AS zone, isodow(pickup_ts) AS weekday, count(*) AS trips
    FROM {keyed("trips")} WHERE pickup_ts {IN_PERIOD} GROUP BY ALL),
days AS (
    SELECT pu_zone AS zone_id, pickup_ts::DATE AS trip_date, count(*) AS pickups
    FROM {keyed("later_trips")} WHERE pickup_ts >= '2024-12-01' AND pickup_ts < '2025-03-01' GROUP BY ALL)
SELECT days.*, coalesce(trips / if(weekday = 7, 47, 48), 0) AS baseline,
       pickups >= 5 AND pickups >= 2 * baseline AS is_surge
FROM days LEFT JOIN usual ON zone = zone_id AND weekday = isodow(trip_date)
"""
