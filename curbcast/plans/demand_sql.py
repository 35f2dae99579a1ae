"""DuckDB reference queries for ``plans.demand``."""

from curbcast.plans.shared_sql import (
    CENTROIDS,
    DAILY_COUNTS,
    TRIP_ENDS,
    IN_PERIOD,
    KEYED_TRIPS,
    LATEST_ZONE_FEATURES,
    MAPPED_ZONES,
)

HOURLY_COUNTS = f"""
WITH {KEYED_TRIPS}
SELECT pickup_ts::DATE AS trip_date, hour(pickup_ts)::INT AS hour_of_day,
       (isodow(pickup_ts) - 1)::INT AS weekday, count(*) AS rides
FROM keyed WHERE pickup_ts IS NOT NULL GROUP BY ALL
"""

_HOUR_PIVOT_COLUMNS = ", ".join(
    f"avg(rides) FILTER (hour_of_day = {hour}) AS h{hour:02d}" for hour in range(24)
)

WEEKLY_DEMAND = f"""
SELECT weekday, dayname(trip_date) AS day_name, {_HOUR_PIVOT_COLUMNS} FROM ({HOURLY_COUNTS}) GROUP BY ALL
"""

EMPTY_HOURS = f"""
WITH {KEYED_TRIPS},
seen AS (
    SELECT date_trunc('hour', pickup_ts) AS hour_start, count(*) AS rides
    FROM keyed WHERE pickup_ts {IN_PERIOD} GROUP BY ALL)
SELECT hour_start, avg(rides) OVER (PARTITION BY isodow(hour_start), hour(hour_start)) AS usual_rides
FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 HOUR) every_hour(hour_start)
LEFT JOIN seen USING (hour_start) QUALIFY rides IS NULL
"""


def _zone_demand(side: str) -> str:
    return f"""
WITH {TRIP_ENDS}, {MAPPED_ZONES},
totals AS (SELECT zone_id, count(*) AS total FROM ends WHERE side = '{side}' GROUP BY zone_id)
SELECT zone_id, total AS total_{side}s,
       total / (SELECT nullif(count(DISTINCT tpep_pickup_datetime::DATE), 0) FROM trips) AS avg_daily_{side}s,
       geometry
FROM totals LEFT JOIN mapped USING (zone_id)
"""


PICKUP_ZONE_DEMAND = _zone_demand("pickup")

DROPOFF_ZONE_DEMAND = _zone_demand("dropoff")

PERIOD_ZONE_DEMAND = f"""
WITH {KEYED_TRIPS},
sides AS (
    SELECT 'pickup' AS side, pu_zone AS zone_id, pickup_ts FROM keyed
    UNION ALL
    SELECT 'dropoff', do_zone, pickup_ts FROM keyed),
totals AS (
    SELECT side, zone_id, count(*) AS all_trips,
           (SELECT count(DISTINCT pickup_ts::DATE) FROM keyed) AS all_days,
           count(*) FILTER (pickup_ts {IN_PERIOD}) AS period_trips,
           (SELECT count(DISTINCT pickup_ts::DATE) FROM keyed WHERE pickup_ts {IN_PERIOD}) AS period_days
    FROM sides GROUP BY side, zone_id)
SELECT *, all_trips / nullif(all_days, 0) AS all_average, period_trips / nullif(period_days, 0) AS period_average
FROM totals
"""

ZONE_WEEKLY_PROFILE = f"""
WITH {TRIP_ENDS},
cells AS (
    SELECT side, zone_id, (isodow(ts) - 1)::INT AS weekday, hour(ts)::INT AS hour_of_day,
           count(*) AS trip_count, count(DISTINCT ts::DATE) AS active_dates
    FROM ends WHERE ts IS NOT NULL GROUP BY ALL)
SELECT *, trip_count / active_dates AS demand,
       trip_count / sum(trip_count) OVER (PARTITION BY side, zone_id) AS share,
       row_number() OVER (PARTITION BY side, zone_id ORDER BY -trip_count, weekday, hour_of_day) = 1 AS is_peak
FROM cells
"""

ZONE_HOURLY_IMBALANCE = f"""
WITH {TRIP_ENDS},
hours AS (
    SELECT zone_id, date_trunc('hour', ts) AS hour_start,
           count(*) FILTER (side = 'pickup') AS pickups, count(*) FILTER (side = 'dropoff') AS dropoffs
    FROM ends WHERE ts {IN_PERIOD} GROUP BY ALL)
SELECT *, dropoffs - pickups AS net_arrivals,
       (sum(net_arrivals) OVER (PARTITION BY zone_id, hour_start::DATE ORDER BY hour_start))::BIGINT AS running_net
FROM hours
"""

MONTHLY_HOTSPOT_RANKS = f"""
WITH {TRIP_ENDS},
monthly AS (
    SELECT side, date_trunc('month', ts)::DATE AS trip_month, zone_id, count(*) AS trip_count
    FROM ends WHERE ts {IN_PERIOD} GROUP BY ALL),
ranked AS (
    SELECT side, trip_month,
           (row_number() OVER (PARTITION BY side, trip_month ORDER BY -trip_count, zone_id))::INT AS hotspot_rank,
           zone_id, trip_count, trip_count / sum(trip_count) OVER (PARTITION BY side, trip_month) AS share
    FROM monthly)
SELECT ranked.*, earlier.hotspot_rank AS previous_rank, earlier.trip_count AS previous_count
FROM ranked
LEFT JOIN ranked earlier ON earlier.side = ranked.side AND earlier.zone_id = ranked.zone_id
                        AND earlier.trip_month + INTERVAL 1 MONTH = ranked.trip_month
WHERE ranked.hotspot_rank <= 10
"""

BOROUGH_DEMAND_ROLLUP = f"""
WITH {DAILY_COUNTS}, {LATEST_ZONE_FEATURES},
placed AS (
    SELECT side, zone_id AS zone, coalesce(borough, 'unknown') AS district, trip_date, trip_count AS trips,
           unnest(['zone', 'borough', 'city']) AS level
    FROM daily LEFT JOIN latest USING (zone_id)),
dated AS (SELECT *, unnest([strftime(trip_date, '%Y-%m'), 'all']) AS period FROM placed)
SELECT side, level, if(level = 'city', 'all', district) AS borough, if(level = 'zone', zone, 'all') AS zone_id,
       period, sum(trips)::BIGINT AS trip_count,
       count(DISTINCT zone) AS active_zones, count(DISTINCT trip_date) AS active_days
FROM dated GROUP BY ALL
"""

SPATIAL_HOTSPOT_SCORES = f"""
WITH {LATEST_ZONE_FEATURES}, {CENTROIDS},
points AS (SELECT zone_id, centroid_x AS x, centroid_y AS y FROM latest JOIN centroids USING (feature_pos)),
near AS (
    SELECT a.zone_id, b.zone_id AS neighbour
    FROM points a JOIN points b ON sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2) <= 0.015),
counts(side, hour_of_day, neighbour, trips) AS (
    SELECT 'pickup', hour(tpep_pickup_datetime), pulocationid::VARCHAR, count(*) FROM trips GROUP BY ALL
    UNION ALL
    SELECT 'dropoff', hour(tpep_dropoff_datetime), dolocationid::VARCHAR, count(*) FROM trips GROUP BY ALL),
around AS (
    SELECT side, hour_of_day::INT AS hour_of_day, zone_id,
           coalesce(max(trips) FILTER (neighbour = zone_id), 0) AS trip_count,
           count(*)::INT AS neighbours, coalesce(sum(trips), 0)::BIGINT AS nearby_trips
    FROM (SELECT *, unnest(range(24)) AS hour_of_day
          FROM (SELECT *, unnest(['pickup', 'dropoff']) AS side FROM near))
    LEFT JOIN counts USING (side, hour_of_day, neighbour) GROUP BY ALL),
city AS (
    SELECT side, hour_of_day, count(*) AS n, avg(trip_count) AS m, stddev_pop(trip_count) AS s
    FROM around GROUP BY ALL)
SELECT around.*,
       CASE WHEN s > 0 AND neighbours < n
            THEN (nearby_trips - neighbours * m) / (s * sqrt(neighbours * (n - neighbours) / (n - 1))) END AS score
FROM around JOIN city USING (side, hour_of_day)
"""

TRIPS_IN_PROGRESS = f"""
WITH {KEYED_TRIPS},
spans AS (
    SELECT pickup_ts, dropoff_ts,
           unnest(range(date_trunc('hour', pickup_ts), dropoff_ts, INTERVAL 1 HOUR)) AS hour_start
    FROM keyed WHERE pickup_ts {IN_PERIOD} AND dropoff_ts {IN_PERIOD} AND dropoff_ts > pickup_ts),
pieces AS (
    SELECT hour_start, greatest(pickup_ts, hour_start) AS opens,
           least(dropoff_ts, hour_start + INTERVAL 1 HOUR) AS closes
    FROM spans),
levels AS (
    SELECT hour_start, sum(change) OVER (PARTITION BY hour_start ORDER BY moment) AS under_way
    FROM (SELECT hour_start, unnest([opens, closes]) AS moment, unnest([1, -1]) AS change FROM pieces))
SELECT hour_start, count(*) AS active_trips, any_value(peak)::BIGINT AS peak_trips,
       sum(epoch_us(closes) - epoch_us(opens)) / 1e6 AS busy_seconds
FROM pieces JOIN (SELECT hour_start, max(under_way) AS peak FROM levels GROUP BY ALL) USING (hour_start)
GROUP BY hour_start
"""
