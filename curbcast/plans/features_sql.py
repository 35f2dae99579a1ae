"""DuckDB reference queries for ``plans.features``."""

from curbcast.plans.shared_sql import (
    GAP_FILLED_COUNTS,
    TRIP_ENDS,
    FEATURES,
    IN_PERIOD,
    KEYED_TRIPS,
    LEAK_FREE,
    SPLIT,
    features,
)

DEMAND_FEATURES = f"WITH {FEATURES} FROM features"

GAP_FILLED_FEATURES = f"WITH {GAP_FILLED_COUNTS} FROM {features('complete')}"

LEAK_FREE_FEATURES = f"WITH {LEAK_FREE} SELECT * EXCLUDE (zone_mean) FROM leak_free"

FLOW_DAILY_FEATURES = f"""
WITH {KEYED_TRIPS},
daily AS (
    SELECT pu_zone, do_zone, pickup_ts::DATE AS trip_date, count(*) AS trip_count
    FROM keyed WHERE pickup_ts {IN_PERIOD} GROUP BY ALL)
FROM {features("daily", "pu_zone, do_zone")}
"""

SPLIT_SUMMARY = f"""
WITH {TRIP_ENDS},
kept AS (
    SELECT *, ts::DATE AS trip_date, {SPLIT} AS split,
           min(ts) OVER (PARTITION BY side, zone_id) >= '2024-06-15' AS is_unseen
    FROM ends WHERE ts {IN_PERIOD})
SELECT side, split, count(DISTINCT zone_id || ' ' || trip_date) AS row_count, count(ts) AS trip_count,
       count(DISTINCT zone_id) AS zone_count, count(DISTINCT zone_id) FILTER (is_unseen) AS unseen_zones,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT side, unnest(['train', 'validation', 'test']) AS split FROM unnest(['pickup', 'dropoff']) s(side))
LEFT JOIN kept USING (side, split) GROUP BY side, split
"""

HOURLY_ZONE_FEATURES = f"""
WITH {TRIP_ENDS},
hours AS (
    SELECT side, zone_id, date_trunc('hour', ts) AS hour_start,
           date_diff('hour', TIMESTAMP '2024-01-01', ts) AS hour_no, count(*) AS trip_count
    FROM ends WHERE ts {IN_PERIOD} GROUP BY ALL)
SELECT side, zone_id, hour_start, trip_count,
       hour(hour_start)::INT AS hour_of_day, (isodow(hour_start) - 1)::INT AS dayofweek,
       if(hour_no >= 1, coalesce(hour_ago, 0), NULL) AS lag_1h,
       if(hour_no >= 24, coalesce(day_ago, 0), NULL) AS lag_24h,
       if(hour_no >= 168, coalesce(week_ago, 0), NULL) AS lag_168h,
       if(hour_no >= 168, coalesce(sum(trip_count) OVER prior_week, 0) / 168, NULL) AS prior_week_avg
FROM hours
NATURAL LEFT JOIN (SELECT side, zone_id, hour_no + 1 AS hour_no, trip_count AS hour_ago FROM hours)
NATURAL LEFT JOIN (SELECT side, zone_id, hour_no + 24 AS hour_no, trip_count AS day_ago FROM hours)
NATURAL LEFT JOIN (SELECT side, zone_id, hour_no + 168 AS hour_no, trip_count AS week_ago FROM hours)
WINDOW prior_week AS (PARTITION BY side, zone_id ORDER BY hour_no RANGE BETWEEN 168 PRECEDING AND 1 PRECEDING)
"""

FEATURE_VECTORS = f"""
WITH {FEATURES},
entries AS (
    SELECT *,
           unnest(['dayofweek', 'month', 'is_weekend', 'trip_count_lag1', 'trip_count_lag7', 'rolling_avg',
                   'loc_' || zone_id]) AS feature,
           unnest([dayofweek, month, is_weekend, trip_count_lag1, trip_count_lag7, rolling_avg,
                   1]) AS feature_value
    FROM features),
slots AS (
    SELECT side, feature, (row_number() OVER (PARTITION BY side ORDER BY feature) - 1)::INT AS slot,
           (count(*) OVER (PARTITION BY side))::INT AS vector_size
    FROM (SELECT DISTINCT side, feature FROM entries))
SELECT side, zone_id, trip_date, slot, feature, feature_value, vector_size, trip_count::DOUBLE AS label, split
FROM entries JOIN slots USING (side, feature) WHERE feature_value <> 0
"""
