"""DuckDB reference queries for ``plans.series``."""

from curbcast.plans.shared_sql import (
    GAP_FILLED_COUNTS,
    DAILY_COUNTS,
    LEAK_FREE,
    METRICS,
)

DAILY_ZONE_SERIES = f"WITH {DAILY_COUNTS} FROM daily"

BASELINE_FORECAST_METRICS = f"""
WITH {LEAK_FREE}
SELECT side, method, {METRICS}
FROM (SELECT side, trip_count, unnest(['zone_mean', 'lag1', 'lag7', 'prior_week']) AS method,
             unnest([zone_mean, trip_count_lag1, trip_count_lag7, rolling_avg]) AS prediction
      FROM leak_free WHERE split = 'test')
GROUP BY side, method
"""

DEMAND_ANOMALIES = f"""
WITH {GAP_FILLED_COUNTS},
expectations AS (
    SELECT side, zone_id, later_date AS trip_date, avg(trip_count) AS expected
    FROM (SELECT *, trip_date + unnest([7, 14, 21, 28]) AS later_date FROM complete) GROUP BY ALL)
SELECT side, zone_id, trip_date, trip_count, expected, (trip_count - expected) / sqrt(expected + 1) AS score,
       if(score > 0, 'spike', 'drop') AS direction
FROM complete JOIN expectations USING (side, zone_id, trip_date)
WHERE trip_date >= '2024-01-29' AND abs(score) >= 3
"""

ZONE_TREND_MODELS = f"""
WITH {GAP_FILLED_COUNTS},
days AS (SELECT *, trip_date - DATE '2024-01-01' AS t, isodow(trip_date) AS weekday FROM complete),
weekdays AS (
    SELECT side, zone_id, weekday, avg(trip_count) AS mean_count, avg(t) AS mean_t,
           regr_sxy(trip_count, t) AS sxy, regr_sxx(trip_count, t) AS sxx
    FROM days GROUP BY ALL),
fits AS (
    SELECT side, zone_id, weekday, sum(sxy) OVER series / sum(sxx) OVER series AS slope,
           mean_count - slope * mean_t AS constant
    FROM weekdays WINDOW series AS (PARTITION BY side, zone_id)),
next_year AS (
    SELECT side, zone_id, avg(constant + slope * t) AS mean_2025
    FROM fits JOIN range(366, 731) future(t) ON weekday = isodow(DATE '2024-01-01' + t::INT) GROUP BY ALL)
SELECT side, zone_id, avg(trip_count) AS mean_daily, any_value(slope) AS slope,
       sqrt(avg((trip_count - constant - fits.slope * t) ** 2)) AS rmse, any_value(mean_2025) AS mean_2025
FROM days JOIN fits USING (side, zone_id, weekday) JOIN next_year USING (side, zone_id) GROUP BY side, zone_id
"""

SEASONAL_SMOOTHING_FORECAST = f"""
WITH RECURSIVE {GAP_FILLED_COUNTS},
first_weeks AS (
    SELECT side, zone_id, avg(trip_count) AS mean_count, list(trip_count ORDER BY isodow(trip_date)) AS counts
    FROM complete WHERE trip_date < '2024-01-08' GROUP BY ALL),
states AS (
    SELECT side, zone_id, DATE '2024-01-08' AS trip_date, mean_count AS level,
           [n - mean_count FOR n IN counts] AS offsets, 0::DOUBLE AS test_error
    FROM first_weeks
    UNION ALL
    SELECT side, zone_id, trip_date + 1, level + 0.2 * miss,
           [offsets[d] + if(d = isodow(trip_date), 0.1 * miss, 0) FOR d IN range(1, 8)],
           test_error + if(trip_date >= '2024-09-07', abs(miss), 0)
    FROM (SELECT *, trip_count - (level + offsets[isodow(trip_date)]) AS miss
          FROM states JOIN complete USING (side, zone_id, trip_date)))
SELECT side, zone_id, forecast_date, level + offsets[isodow(forecast_date)] AS prediction,
       test_error / 85 AS test_mae
FROM (SELECT *, trip_date + unnest(range(7))::INT AS forecast_date FROM states WHERE trip_date = '2024-12-01')
"""
