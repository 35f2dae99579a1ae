"""DuckDB SQL reference queries for ``plans.maintenance``, using full recomputation instead of incremental updates."""

from curbcast.plans.shared_sql import FEATURES, daily, ends, features, keyed

_LATEST_DELIVERIES = """(
    FROM (SELECT *, 0 AS delivery_no FROM trips UNION ALL BY NAME FROM reissued_trips)
    QUALIFY delivery_no = max(delivery_no) OVER (PARTITION BY file_month))"""

REISSUED_MONTH_REPLACE = f"""
SELECT file_month, pu_zone, delivery_no, count(*) AS trip_count,
       min(pickup_ts) AS first_pickup, max(pickup_ts) AS last_pickup
FROM {keyed(_LATEST_DELIVERIES)} GROUP BY ALL
"""

DAILY_COUNTS_UPSERT = f"""
SELECT side, zone_id, ts::DATE AS trip_date, count(*) AS trip_count,
       min(file_month) AS first_file_month, max(file_month) AS last_file_month
FROM {ends("(FROM trips UNION ALL BY NAME FROM later_trips)")} WHERE ts IS NOT NULL GROUP BY ALL
"""

DAILY_COUNTS_RESTATEMENT = f"""
SELECT side, zone_id, trip_date,
       coalesce(original.trip_count, 0) AS old_count, coalesce(restated.trip_count, 0) AS new_count,
       CASE WHEN old_count = 0 THEN 'insert' WHEN new_count = 0 THEN 'delete' ELSE 'update' END AS change_type
FROM {daily("trips")} original FULL JOIN {daily(_LATEST_DELIVERIES)} restated USING (side, zone_id, trip_date)
WHERE old_count <> new_count
"""

_EARLIER_FEATURES = features(daily("(FROM trips WHERE file_month < '2024-11-01')"))

FEATURE_TABLE_REFRESH = f"""
WITH {FEATURES}
SELECT features.* EXCLUDE (split),
       CASE WHEN earlier.trip_count IS NULL THEN 'insert'
            WHEN features.trip_count <> earlier.trip_count
              OR abs(features.trip_count_lag1 - earlier.trip_count_lag1) > 1e-9
              OR abs(features.trip_count_lag7 - earlier.trip_count_lag7) > 1e-9
              OR abs(features.rolling_avg - earlier.rolling_avg) > 1e-9 THEN 'update'
            ELSE 'none' END AS change_type
FROM features LEFT JOIN {_EARLIER_FEATURES} earlier USING (side, zone_id, trip_date)
"""
