"""DuckDB SQL equivalents of the jobs in ``plans.zones``."""

from curbcast.plans.shared_sql import (
    CENTROIDS,
    TRIP_ENDS,
    ALLOWLISTED_ZONES,
    MAPPED_ZONES,
    SHAPES,
)

GEOJSON_ZONE_SCAN = f"""
WITH {SHAPES},
spread AS (SELECT *, flatten(shape) AS rings, flatten(flatten(shape)) AS vertices FROM shapes)
SELECT feature_pos, location_id::VARCHAR AS zone_id, zone_name, borough,
       coalesce(location_id::VARCHAR IN {ALLOWLISTED_ZONES}, false) AS listed, shape_type,
       len(shape)::INT AS polygon_count, (len(rings) - len(shape))::INT AS hole_count,
       len(vertices)::INT AS vertex_count,
       list_min([v[1] FOR v IN vertices]) AS min_x, list_min([v[2] FOR v IN vertices]) AS min_y,
       list_max([v[1] FOR v IN vertices]) AS max_x, list_max([v[2] FOR v IN vertices]) AS max_y
FROM spread
"""

ZONE_CENTROIDS = f"""
WITH {CENTROIDS}
SELECT feature_pos, location_id::VARCHAR AS zone_id, area, centroid_x, centroid_y,
       round(centroid_x, 4) AS snap_x, round(centroid_y, 4) AS snap_y
FROM zone_features LEFT JOIN centroids USING (feature_pos)
"""

ZONE_COVERAGE_AUDIT = f"""
WITH {TRIP_ENDS}, {MAPPED_ZONES},
ids AS (SELECT zone_id FROM ends UNION SELECT zone_id FROM latest UNION {ALLOWLISTED_ZONES})
SELECT zone_id, zone_id IN {ALLOWLISTED_ZONES} AS listed,
       (SELECT count(*) FROM zone_features WHERE location_id::VARCHAR = ids.zone_id) AS feature_count,
       (SELECT count(*) FROM ends WHERE ends.zone_id = ids.zone_id AND side = 'pickup') AS pickups,
       (SELECT count(*) FROM ends WHERE ends.zone_id = ids.zone_id AND side = 'dropoff') AS dropoffs,
       zone_id IN (SELECT zone_id FROM mapped) AS mapped
FROM ids
"""
