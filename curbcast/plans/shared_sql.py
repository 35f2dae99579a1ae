"""Common table expressions shared by the ``*_sql`` modules.

All SQL targets DuckDB, reads the data directory's tables as views, and defines the expected results for the default
parameters. It uses the simplest approach rather than mirroring the Spark job, so that it is an independent check.
"""

IN_PERIOD = (
    "BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-11-30 23:59:59'"
)

SPLIT = """CASE WHEN trip_date < DATE '2024-06-15' THEN 'train'
            WHEN trip_date < DATE '2024-09-07' THEN 'validation' ELSE 'test' END"""

ERROR_METRICS = "avg(abs(trip_count - prediction)) AS mae, sqrt(avg((trip_count - prediction) ** 2)) AS rmse"

METRICS = f"""count(*) AS test_rows, {ERROR_METRICS},
       CASE WHEN min(trip_count) < max(trip_count)
            THEN 1 - avg((trip_count - prediction) ** 2) / var_pop(trip_count) END AS r2"""


def zero_fill_sql(*columns: str) -> str:
    """Build a select list that replaces null and NaN with 0."""
    return ",\n       ".join(
        f"CASE WHEN NOT isnan({name}) THEN {name} ELSE 0 END AS {name}"
        for name in columns
    )


def calendar_features_sql(date_expr: str) -> str:
    """Build a select list of calendar features for a date expression."""
    return f"""(isodow({date_expr}) - 1)::INT AS dayofweek, month({date_expr})::INT AS month,
           (isodow({date_expr}) >= 6)::INT AS is_weekend"""


def keyed(table: str) -> str:
    """Build a subquery that adds the standard timestamp and zone columns to a trip table."""
    return f"""(
    SELECT tpep_pickup_datetime AS pickup_ts, tpep_dropoff_datetime AS dropoff_ts,
           coalesce(pulocationid, 0)::VARCHAR AS pu_zone, coalesce(dolocationid, 0)::VARCHAR AS do_zone, *
    FROM {table})"""


def ends(table: str) -> str:
    """Build a subquery that unpivots each trip into a pickup row and a dropoff row."""
    return f"""(
    SELECT 'pickup' AS side, pu_zone AS zone_id, pickup_ts AS ts, file_month FROM {keyed(table)}
    UNION ALL
    SELECT 'dropoff', do_zone, dropoff_ts, file_month FROM {keyed(table)})"""


def daily(table: str) -> str:
    """Build a subquery that counts trips per side, zone and date in the study period."""
    return f"""(
    SELECT side, zone_id, ts::DATE AS trip_date, count(*) AS trip_count
    FROM {ends(table)} WHERE ts {IN_PERIOD} GROUP BY ALL)"""


def features(series: str, keys: str = "side, zone_id") -> str:
    """Build a subquery that computes the standard calendar, lag and rolling features for daily series."""
    return f"""(
    SELECT {keys}, trip_date, trip_count, {calendar_features_sql("trip_date")},
           coalesce(lag(trip_count, 1) OVER by_date, avg(trip_count) OVER whole) AS trip_count_lag1,
           coalesce(lag(trip_count, 7) OVER by_date, avg(trip_count) OVER whole) AS trip_count_lag7,
           CASE WHEN count(*) OVER week = 7 THEN sum(trip_count) OVER week / 7
                ELSE avg(trip_count) OVER whole END AS rolling_avg,
           {SPLIT} AS split
    FROM {series}
    WINDOW whole AS (PARTITION BY {keys}),
           by_date AS (PARTITION BY {keys} ORDER BY trip_date),
           week AS (PARTITION BY {keys} ORDER BY trip_date ROWS 6 PRECEDING))"""


def line_width_sql(window: str = "()") -> str:
    """Build an expression for a flow's line width by min-max scaling its trip count over ``window``."""
    min_count = f"min(trip_count) OVER {window}"
    max_count = f"max(trip_count) OVER {window}"
    return f"""CASE WHEN {max_count} = {min_count} THEN 1
            ELSE 0.5 + 4.5 * (trip_count - {min_count}) / ({max_count} - {min_count}) END"""


KEYED_TRIPS = f"keyed AS {keyed('trips')}"
TRIP_ENDS = f"ends AS {ends('trips')}"
DAILY_COUNTS = f"daily AS {daily('trips')}"
FEATURES = f"{DAILY_COUNTS},\nfeatures AS {features('daily')}"
PAIR_COUNTS = f"pairs AS (SELECT pu_zone, do_zone, count(*) AS trip_count FROM {keyed('trips')} GROUP BY ALL)"
ALLOWLISTED_ZONES = "(SELECT location_id::VARCHAR FROM zone_allowlist)"

GAP_FILLED_COUNTS = f"""{DAILY_COUNTS},
complete AS (
    SELECT side, zone_id, trip_date, coalesce(trip_count, 0) AS trip_count
    FROM (SELECT side, zone_id, DATE '2024-01-01' + unnest(range(335))::INT AS trip_date
          FROM (SELECT DISTINCT side, zone_id FROM daily))
    LEFT JOIN daily USING (side, zone_id, trip_date))"""

LEAK_FREE = f"""{DAILY_COUNTS},
leak_free AS (
    SELECT side, zone_id, trip_date, trip_count, {calendar_features_sql("trip_date")},
           coalesce(lag(trip_count, 1) OVER by_date, zone_mean) AS trip_count_lag1,
           coalesce(lag(trip_count, 7) OVER by_date, zone_mean) AS trip_count_lag7,
           CASE WHEN count(*) OVER week = 7 THEN avg(trip_count) OVER week ELSE zone_mean END AS rolling_avg,
           {SPLIT} AS split, zone_mean
    FROM daily
    JOIN (SELECT side, zone_id, coalesce(avg(trip_count) FILTER (trip_date < '2024-06-15'), 0) AS zone_mean
          FROM daily GROUP BY ALL) USING (side, zone_id)
    WINDOW by_date AS (PARTITION BY side, zone_id ORDER BY trip_date),
           week AS (PARTITION BY side, zone_id ORDER BY trip_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))"""

LATEST_ZONE_FEATURES = """latest AS (
    SELECT location_id::VARCHAR AS zone_id, * FROM zone_features
    WHERE location_id IS NOT NULL
    QUALIFY feature_pos = max(feature_pos) OVER (PARTITION BY location_id))"""

MAPPED_ZONES = f"""{LATEST_ZONE_FEATURES},
mapped AS (SELECT * FROM latest WHERE geometry IS NOT NULL AND zone_id IN {ALLOWLISTED_ZONES})"""

SHAPES = """shapes AS (
    SELECT *, geometry->>'type' AS shape_type,
           (CASE WHEN (geometry->>'type') = 'Polygon' THEN '[' || (geometry->>'coordinates') || ']'
                 ELSE geometry->>'coordinates' END)::JSON::DOUBLE[][][][] AS shape
    FROM zone_features)"""

CENTROIDS = f"""{SHAPES},
rings AS (
    SELECT feature_pos, origin, polygon_no, generate_subscripts(polygon, 1) AS ring_no, unnest(polygon) AS ring
    FROM (SELECT feature_pos, shape[1][1][1] AS origin,
                 generate_subscripts(shape, 1) AS polygon_no, unnest(shape) AS polygon FROM shapes)),
edges AS (
    SELECT feature_pos, origin, polygon_no, ring_no, a[1] - origin[1] AS x0, a[2] - origin[2] AS y0,
           b[1] - origin[1] AS x1, b[2] - origin[2] AS y1, (x0 * y1 - x1 * y0) / 2 AS triangle
    FROM (SELECT * EXCLUDE (ring), unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM rings)),
weighted AS (
    SELECT *, triangle * if(ring_no = 1, 1, -1)
              * sign(sum(triangle) OVER (PARTITION BY feature_pos, polygon_no, ring_no)) AS weight
    FROM edges),
centroids AS (
    SELECT feature_pos, if(abs(sum(weight)) < 1e-15, 0, sum(weight)) AS area,
           origin[1] + if(area = 0, avg(x0), sum(weight * (x0 + x1) / 3) / area) AS centroid_x,
           origin[2] + if(area = 0, avg(y0), sum(weight * (y0 + y1) / 3) / area) AS centroid_y
    FROM weighted GROUP BY feature_pos, origin)"""

NODES = """nodes AS (
    SELECT side, tree_id, round_no, generate_subscripts(nodes, 1) - 1 AS position, unnest(nodes, recursive := true)
    FROM model_trees)"""

_NUMERIC_FEATURES = (
    "dayofweek",
    "month",
    "is_weekend",
    "trip_count_lag1",
    "trip_count_lag7",
    "rolling_avg",
)

_OPEN_BOUNDS = ", ".join(
    f"'-inf'::DOUBLE AS {name}_from, 'inf'::DOUBLE AS {name}_to"
    for name in _NUMERIC_FEATURES
)
_NARROWED_BOUNDS = ",\n           ".join(
    f"if(feature = '{name}' AND NOT is_yes, greatest({name}_from, threshold), {name}_from), "
    f"if(feature = '{name}' AND is_yes, least({name}_to, threshold), {name}_to)"
    for name in _NUMERIC_FEATURES
)

# Each leaf's decision region: the numeric feature ranges and zone conditions that route a row to it.
LEAVES = f"""{NODES},
boxes AS (
    SELECT tree_id, 0 AS position, []::VARCHAR[] AS only_zones, []::VARCHAR[] AS not_zones, {_OPEN_BOUNDS}
    FROM model_trees
    UNION ALL
    SELECT tree_id, if(is_yes, yes_node, no_node),
           only_zones || CASE WHEN feature LIKE 'loc%' AND (0 < threshold) <> is_yes THEN [feature[5:]] ELSE [] END,
           not_zones || CASE WHEN feature LIKE 'loc%' AND (1 < threshold) <> is_yes THEN [feature[5:]] ELSE [] END,
           {_NARROWED_BOUNDS}
    FROM boxes
    JOIN (SELECT *, unnest([true, false]) AS is_yes FROM nodes WHERE leaf IS NULL) USING (tree_id, position)),
leaves AS MATERIALIZED (
    SELECT side AS leaf_side, round_no, leaf, only_zones[1] AS only_zone, boxes.*
    FROM boxes JOIN nodes USING (tree_id, position)
    WHERE leaf IS NOT NULL AND len(list_distinct(only_zones)) <= 1)"""

_IN_BOUNDS = " AND ".join(
    f"{name} >= {name}_from AND {name} < {name}_to"
    for name in reversed(_NUMERIC_FEATURES)
)

REACHED_LEAVES = f"""JOIN leaves ON side = leaf_side AND {_IN_BOUNDS}
        AND zone_id = coalesce(only_zone, zone_id) AND NOT list_contains(not_zones, zone_id)"""

HISTORY_LAG_FEATURES = """history[-1]::DOUBLE AS trip_count_lag1,
           if(len(history) >= 7, history[-7], history_mean) AS trip_count_lag7,
           if(len(history) >= 7, list_sum(history[-7:]) / 7, history_mean) AS rolling_avg"""
