"""DuckDB SQL reference queries for ``plans.forecasts``."""

from curbcast.plans.shared_sql import (
    DAILY_COUNTS,
    ERROR_METRICS,
    LEAVES,
    ALLOWLISTED_ZONES,
    PAIR_COUNTS,
    REACHED_LEAVES,
    HISTORY_LAG_FEATURES,
    calendar_features_sql,
    ends,
)

_HISTORY = (
    "list(trip_count ORDER BY trip_date) AS history, avg(trip_count) AS history_mean"
)

# Recursively forecast each row of ``seeds`` from its ``first_day`` through its ``last_day``.
_PREDICTIONS = f"""{LEAVES},
rolled AS (
    SELECT side, zone_id, history_mean, first_day, last_day, first_day AS forecast_date,
           history[-7:]::DOUBLE[] AS history
    FROM seeds
    UNION ALL
    SELECT side, zone_id, history_mean, first_day, last_day, forecast_date + 1,
           list_append(any_value(history)[-7:], sum(leaf))
    FROM (SELECT *, {calendar_features_sql("forecast_date")}, {HISTORY_LAG_FEATURES} FROM rolled WHERE forecast_date <= last_day)
    {REACHED_LEAVES}
    GROUP BY side, zone_id, history_mean, first_day, last_day, forecast_date),
predictions AS (
    SELECT side, zone_id, history_mean, first_day, forecast_date, {calendar_features_sql("forecast_date")}, {HISTORY_LAG_FEATURES},
           lead(history[-1]) OVER (PARTITION BY side, zone_id, first_day ORDER BY forecast_date) AS prediction
    FROM rolled QUALIFY prediction IS NOT NULL)"""


def _forecast_ctes(last_day: str) -> str:
    return f"""{DAILY_COUNTS},
seeds AS (
    SELECT side, zone_id, DATE '2025-01-01' AS first_day, DATE '{last_day}' AS last_day, {_HISTORY}
    FROM daily WHERE zone_id IN {ALLOWLISTED_ZONES} GROUP BY ALL),
{_PREDICTIONS},
means AS (SELECT side, zone_id, avg(prediction) AS pred_trip_count FROM predictions GROUP BY ALL)"""


_YEAR_FORECAST_CTES = _forecast_ctes("2025-12-31")

FORECAST_SEED_HISTORY = f"""
WITH {DAILY_COUNTS},
seeds AS (
    SELECT side, zone_id, max(trip_date) AS last_date, {_HISTORY}
    FROM daily WHERE zone_id IN {ALLOWLISTED_ZONES} GROUP BY ALL)
SELECT side, zone_id, array_to_string(history, ',') AS history, len(history)::INT AS history_days, last_date,
       history_mean, {HISTORY_LAG_FEATURES}
FROM seeds
"""

FORECAST_ZONE_HEALTH = f"""
WITH {DAILY_COUNTS}
SELECT side, zone_id, count(*) AS active_days, min(trip_date) AS first_date, max(trip_date) AS last_date,
       CASE WHEN active_days < 7 THEN 'short'
            WHEN last_date < '2024-11-24' THEN 'stale'
            WHEN first_date >= '2024-06-15' THEN 'untrained'
            WHEN active_days / (last_date - first_date + 1) < 0.5 THEN 'sparse'
            ELSE 'none' END AS concern
FROM daily WHERE zone_id IN {ALLOWLISTED_ZONES} GROUP BY side, zone_id
"""

RECURSIVE_DAILY_FORECAST = f"WITH RECURSIVE {_YEAR_FORECAST_CTES} SELECT * EXCLUDE (history_mean, first_day) FROM predictions"

FORECAST_CSV_EXPORT = f"WITH RECURSIVE {_YEAR_FORECAST_CTES} FROM means"

FORECAST_MAP_LAYER = f"""
WITH RECURSIVE {_YEAR_FORECAST_CTES}
SELECT side, feature_pos, zone_id, geometry, pred_trip_count,
       least(greatest(pred_trip_count / 5000, 0), 1) AS intensity
FROM means JOIN zone_features ON location_id::VARCHAR = zone_id
"""

FORECAST_HOTSPOTS = f"""
WITH RECURSIVE {_YEAR_FORECAST_CTES}
SELECT side, month,
       (row_number() OVER (PARTITION BY side, month ORDER BY -pred_trip_count, zone_id))::INT AS hotspot_rank,
       zone_id, pred_trip_count, history_mean, pred_trip_count / history_mean AS growth
FROM (SELECT side, month, zone_id, history_mean, avg(prediction) AS pred_trip_count FROM predictions GROUP BY ALL)
QUALIFY hotspot_rank <= 10
"""

FORECAST_VS_ACTUAL = f"""
WITH RECURSIVE {_forecast_ctes("2025-02-28")},
actuals AS (
    SELECT side, zone_id, ts::DATE AS forecast_date, count(*) AS trips FROM {ends("later_trips")} GROUP BY ALL)
SELECT side, zone_id, sum(trip_count)::BIGINT AS actual_trips, sum(prediction) AS predicted_trips, {ERROR_METRICS}
FROM (SELECT *, coalesce(trips, 0) AS trip_count FROM predictions NATURAL LEFT JOIN actuals)
GROUP BY side, zone_id
"""

ROLLING_ORIGIN_BACKTEST = f"""
WITH RECURSIVE {DAILY_COUNTS},
seeds AS (
    SELECT side, zone_id, first_day, first_day + 27 AS last_day, {_HISTORY}
    FROM daily JOIN (SELECT DATE '2024-09-07' + 7 * unnest(range(9))::INT AS first_day) ON trip_date < first_day
    WHERE zone_id IN {ALLOWLISTED_ZONES} GROUP BY ALL),
{_PREDICTIONS},
actuals(side, zone_id, forecast_date, trips) AS (FROM daily)
SELECT side, (forecast_date - first_day + 1)::INT AS horizon, count(*) AS forecasts, {ERROR_METRICS}
FROM (SELECT *, coalesce(trips, 0) AS trip_count FROM predictions NATURAL LEFT JOIN actuals)
GROUP BY ALL
"""

FORECAST_REFRESH_UPSERT = f"""
WITH RECURSIVE {DAILY_COUNTS},
extended AS (
    SELECT side, zone_id, ts::DATE AS trip_date, count(*) AS trip_count
    FROM {ends("(FROM trips UNION ALL BY NAME FROM later_trips)")}
    WHERE ts >= '2024-01-01' AND ts < '2025-03-01' GROUP BY ALL),
seeds AS (
    SELECT side, zone_id, first_day, DATE '2025-12-31' AS last_day, {_HISTORY}
    FROM (SELECT *, DATE '2025-01-01' AS first_day FROM daily UNION ALL SELECT *, DATE '2025-03-01' FROM extended)
    WHERE side = 'pickup' AND zone_id IN {ALLOWLISTED_ZONES} GROUP BY ALL),
{_PREDICTIONS}
SELECT zone_id, forecast_date, prediction, if(first_day = '2025-01-01', 1, 2) AS run_no,
       lag(prediction) OVER runs AS previous_prediction
FROM predictions
WINDOW runs AS (PARTITION BY zone_id, forecast_date ORDER BY first_day)
QUALIFY lead(first_day) OVER runs IS NULL
"""

OD_MATRIX_PROJECTION = f"""
WITH RECURSIVE {_YEAR_FORECAST_CTES}, {PAIR_COUNTS},
scaled AS (
    SELECT pairs.*, origin.pred_trip_count AS leaving, destination.pred_trip_count AS arriving,
           0 AS passes, trip_count::DOUBLE AS cell
    FROM pairs
    JOIN means origin ON origin.side = 'pickup' AND origin.zone_id = pu_zone
    JOIN means destination ON destination.side = 'dropoff' AND destination.zone_id = do_zone
    WHERE origin.pred_trip_count > 0 AND destination.pred_trip_count > 0
    UNION ALL
    SELECT pu_zone, do_zone, trip_count, leaving, arriving, passes + 1,
           if(passes % 2 = 0, cell * arriving / sum(cell) OVER (PARTITION BY do_zone),
                              cell * leaving / sum(cell) OVER (PARTITION BY pu_zone))
    FROM scaled WHERE passes < 100)
SELECT pu_zone, do_zone, trip_count, cell AS projected_daily_trips FROM scaled WHERE passes = 100
"""
