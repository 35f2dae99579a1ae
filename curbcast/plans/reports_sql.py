"""DuckDB reference queries for ``plans.reports``."""

from curbcast.plans.demand_sql import (
    DROPOFF_ZONE_DEMAND,
    PICKUP_ZONE_DEMAND,
    WEEKLY_DEMAND,
)
from curbcast.plans.flows_sql import FLOW_MAP

DEMAND_REPORTS_PUBLISH = f"""
WITH shown(report, measures) AS (
    SELECT 'weekly_demand', [*COLUMNS('^h[0-9]')] FROM ({WEEKLY_DEMAND})
    UNION ALL
    SELECT unnest(['pickup_total', 'pickup_average']), unnest([[total_pickups], [avg_daily_pickups]])
    FROM ({PICKUP_ZONE_DEMAND})
    UNION ALL
    SELECT unnest(['dropoff_total', 'dropoff_average']), unnest([[total_dropoffs], [avg_daily_dropoffs]])
    FROM ({DROPOFF_ZONE_DEMAND})
    UNION ALL
    SELECT 'flow_map', [trip_count] FROM ({FLOW_MAP}))
SELECT report, count(measures) AS row_count,
       sum(list_sum(measures)) AS value_sum, max(list_max(measures)) AS value_max
FROM unnest(['weekly_demand', 'pickup_total', 'pickup_average', 'dropoff_total', 'dropoff_average',
             'flow_map']) requested(report)
LEFT JOIN shown USING (report) GROUP BY report
"""

MAP_LAYERS_EXPORT = f"""
SELECT 'pickup_average' AS layer, zone_id AS place, geometry->>'type' AS shape_type, avg_daily_pickups AS trips
FROM ({PICKUP_ZONE_DEMAND}) WHERE geometry IS NOT NULL
UNION ALL
SELECT 'dropoff_average', zone_id, geometry->>'type', avg_daily_dropoffs
FROM ({DROPOFF_ZONE_DEMAND}) WHERE geometry IS NOT NULL
UNION ALL
SELECT 'flow_map', pu_zone || ' to ' || do_zone, 'LineString', trip_count FROM ({FLOW_MAP})
"""
