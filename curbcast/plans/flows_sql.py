"""DuckDB SQL reference queries for ``plans.flows``."""

from curbcast.plans.shared_sql import (
    CENTROIDS,
    KEYED_TRIPS,
    ALLOWLISTED_ZONES,
    MAPPED_ZONES,
    PAIR_COUNTS,
    line_width_sql,
)

OD_COUNTS = f"""
WITH {PAIR_COUNTS}
SELECT there.*, coalesce(back.trip_count, 0) AS reverse_count, there.trip_count - reverse_count AS net_trips
FROM pairs there LEFT JOIN pairs back ON back.pu_zone = there.do_zone AND back.do_zone = there.pu_zone
"""


def _flow_bundles_sql(order_by: str, limit: str) -> str:
    return f"""
WITH {PAIR_COUNTS}, {MAPPED_ZONES}, {CENTROIDS},
points AS (FROM mapped JOIN centroids USING (feature_pos) WHERE zone_id IN (SELECT pu_zone FROM pairs)),
chosen AS (
    SELECT pairs.*, a.centroid_x AS start_x, a.centroid_y AS start_y,
           b.centroid_x AS end_x, b.centroid_y AS end_y
    FROM pairs JOIN points a ON a.zone_id = pu_zone JOIN points b ON b.zone_id = do_zone
    WHERE pu_zone <> do_zone AND trip_count >= 10
    ORDER BY {order_by} LIMIT {limit}),
drawn AS (SELECT *, row_number() OVER (ORDER BY {order_by}) AS place, {line_width_sql()} AS width FROM chosen)
SELECT arg_min(pu_zone, place) AS pu_zone, arg_min(do_zone, place) AS do_zone,
       round(start_x, 4) AS pu_x, round(start_y, 4) AS pu_y,
       round(end_x, 4) AS do_x, round(end_y, 4) AS do_y,
       sum(trip_count)::BIGINT AS trip_count, avg(width) AS linewidth,
       arg_min(start_x, place) AS from_x, arg_min(start_y, place) AS from_y,
       arg_min(end_x, place) AS to_x, arg_min(end_y, place) AS to_y, count(*) AS flow_count
FROM drawn GROUP BY pu_x, pu_y, do_x, do_y
"""


FLOW_MAP = f"""
SELECT * EXCLUDE (flow_count, low, high), if(high = low, 0, (trip_count - low) / (high - low)) AS intensity
FROM (SELECT *, min(trip_count) OVER () AS low, max(trip_count) OVER () AS high
      FROM ({_flow_bundles_sql("trip_count DESC, pu_zone, do_zone", "200")}))
"""

FLOW_MAP_UNCAPPED = _flow_bundles_sql("pu_zone, do_zone", "ALL")

TOP_DESTINATIONS_PER_ZONE = f"""
WITH {PAIR_COUNTS},
ranked AS (
    SELECT pu_zone,
           (row_number() OVER (PARTITION BY pu_zone ORDER BY -trip_count, do_zone))::INT AS destination_rank,
           do_zone, trip_count, trip_count / sum(trip_count) OVER (PARTITION BY pu_zone) AS share
    FROM pairs WHERE pu_zone <> do_zone)
SELECT *, sum(share) OVER (PARTITION BY pu_zone ORDER BY destination_rank) AS cumulative_share
FROM ranked WHERE destination_rank <= 5
"""

TOP_FLOWS_BY_HOUR = f"""
WITH {KEYED_TRIPS},
sliced AS (
    SELECT (isodow(pickup_ts) >= 6)::INT AS is_weekend, hour(pickup_ts)::INT AS hour_of_day,
           pu_zone, do_zone, count(*) AS trip_count
    FROM keyed
    WHERE pickup_ts IS NOT NULL AND pu_zone <> do_zone AND pu_zone IN {ALLOWLISTED_ZONES} AND do_zone IN {ALLOWLISTED_ZONES}
    GROUP BY ALL),
ranked AS (
    SELECT is_weekend, hour_of_day,
           (row_number() OVER (PARTITION BY is_weekend, hour_of_day
                               ORDER BY -trip_count, pu_zone, do_zone))::INT AS flow_rank,
           pu_zone, do_zone, trip_count
    FROM sliced)
SELECT *, {line_width_sql("(PARTITION BY is_weekend, hour_of_day)")} AS linewidth FROM ranked WHERE flow_rank <= 100
"""

FLOW_TRAVEL_TIMES = f"""
WITH {KEYED_TRIPS},
sorted AS (
    SELECT pu_zone, do_zone, count(*) AS n,
           list_sort(list((epoch_us(dropoff_ts) - epoch_us(pickup_ts)) / 1e6)) AS durations
    FROM keyed WHERE dropoff_ts > pickup_ts GROUP BY ALL)
SELECT pu_zone, do_zone, n AS trip_count, durations[1] AS min_seconds,
       durations[ceil(n / 2)::BIGINT] AS median_seconds, durations[ceil(9 * n / 10)::BIGINT] AS p90_seconds,
       durations[n] AS max_seconds
FROM sorted
"""

_GRAPH = """edges AS MATERIALIZED (
    SELECT pulocationid::VARCHAR AS origin, dolocationid::VARCHAR AS destination, count(*) AS trips
    FROM trips WHERE pulocationid <> dolocationid GROUP BY ALL),
zones AS MATERIALIZED (
    SELECT zone_id,
           (SELECT coalesce(sum(trips), 0)::BIGINT FROM edges WHERE origin = zone_id) AS trips_out,
           (SELECT coalesce(sum(trips), 0)::BIGINT FROM edges WHERE destination = zone_id) AS trips_in
    FROM (SELECT origin AS zone_id FROM edges UNION SELECT destination FROM edges))"""

# PageRank is proportional to the damped weight of all walks that end in a zone; 0.85 ** 200 is below 1e-14.
ZONE_FLOW_RANK = f"""
WITH RECURSIVE {_GRAPH},
walks AS (
    SELECT zone_id, 0 AS steps, 1::DOUBLE AS weight FROM zones
    UNION ALL
    SELECT destination, steps + 1, sum(0.85 * weight * trips / trips_out)
    FROM walks JOIN zones USING (zone_id) JOIN edges ON origin = zone_id
    WHERE steps < 200 GROUP BY destination, steps)
SELECT zone_id, trips_out, trips_in, sum(weight) / (SELECT sum(weight) FROM walks) AS score
FROM zones JOIN walks USING (zone_id) GROUP BY zone_id, trips_out, trips_in
"""

ZONE_CATCHMENTS = f"""
WITH RECURSIVE {_GRAPH},
links AS (
    SELECT origin AS zone_id, first(destination ORDER BY -trips, destination) AS next_zone FROM edges GROUP BY ALL),
ties(a, b) AS (FROM links UNION SELECT next_zone, zone_id FROM links),
reached AS (
    SELECT zone_id, zone_id AS other FROM zones
    UNION
    SELECT zone_id, b FROM reached JOIN ties ON a = other)
SELECT zone_id, next_zone, min(other) AS catchment_id, count(*) AS catchment_zones
FROM reached LEFT JOIN links USING (zone_id) GROUP BY ALL
"""
