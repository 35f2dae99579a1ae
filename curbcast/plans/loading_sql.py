"""DuckDB SQL reference queries for ``plans.loading``."""

from curbcast.plans.shared_sql import (
    IN_PERIOD,
    KEYED_TRIPS,
    MAPPED_ZONES,
    zero_fill_sql,
)

_MONEY_COLUMNS = (
    "fare_amount",
    "extra",
    "tip_amount",
    "tolls_amount",
    "total_amount",
    "congestion_surcharge",
)

LOAD_TRIPS = f"""
WITH {KEYED_TRIPS}, {MAPPED_ZONES}
SELECT pickup_ts, dropoff_ts, pu_zone, do_zone,
       origin.feature_pos AS pu_feature_pos, destination.feature_pos AS do_feature_pos,
       {zero_fill_sql("vendorid", "passenger_count", "trip_distance", "ratecodeid")}, store_and_fwd_flag,
       {zero_fill_sql("payment_type", *_MONEY_COLUMNS, "airport_fee")}, file_month
FROM keyed
LEFT JOIN mapped origin ON origin.zone_id = pu_zone
LEFT JOIN mapped destination ON destination.zone_id = do_zone
"""

MONTHLY_FILE_SCAN = f"""
WITH {KEYED_TRIPS}
SELECT file_month, count(*) AS trip_count,
       min(pickup_ts) AS first_pickup, max(pickup_ts) AS last_pickup,
       min(dropoff_ts) AS first_dropoff, max(dropoff_ts) AS last_dropoff,
       count(DISTINCT pickup_ts::DATE) AS pickup_days,
       count(*) FILTER (pickup_ts < file_month) AS before_month,
       count(*) FILTER (pickup_ts >= file_month + INTERVAL 1 MONTH) AS after_month,
       count(*) FILTER (pickup_ts IS NULL) AS no_pickup_time
FROM keyed GROUP BY file_month
"""

LATE_ARRIVAL_PROFILE = f"""
WITH {KEYED_TRIPS},
delays AS (SELECT greatest(file_month - pickup_ts::DATE, 0)::INT AS days_late FROM keyed WHERE pickup_ts IS NOT NULL)
SELECT DISTINCT days_late, count(*) OVER (PARTITION BY days_late) AS trip_count,
       cume_dist() OVER (ORDER BY days_late) AS cumulative_share
FROM delays
"""

UNION_DRIFTED_MONTHS = f"""
SELECT {zero_fill_sql("vendorid")}, tpep_pickup_datetime, tpep_dropoff_datetime,
       {zero_fill_sql("passenger_count", "trip_distance", "ratecodeid")}, store_and_fwd_flag,
       {zero_fill_sql("pulocationid", "dolocationid", "payment_type", *_MONEY_COLUMNS, "airport_fee", "district_fee")},
       file_month
FROM (FROM trips UNION ALL BY NAME FROM later_trips)
"""


def _parse_timestamp_sql(column: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?"
    return f"if(regexp_full_match({column}, '{pattern}') AND {column} >= '0001', try_cast({column} AS TIMESTAMP), NULL)"


def _zone(column: str) -> str:
    return rf"coalesce(try_cast(regexp_extract({column}, '^(\d{{1,18}})(\.0)?$', 1) AS BIGINT), 0)::VARCHAR"


def _parse_number_sql(column: str) -> str:
    pattern = r"[+-]?\d+(\.\d+)?([eE][+-]?\d+)?"
    cast_expr = f"try_cast({column} AS DOUBLE)"
    return f"if(regexp_full_match({column}, '{pattern}') AND isfinite({cast_expr}), {cast_expr}, 0) AS {column}"


TEXT_TRIP_INGEST = f"""
SELECT record_no,
       {_parse_timestamp_sql("tpep_pickup_datetime")} AS pickup_ts,
       {_parse_timestamp_sql("tpep_dropoff_datetime")} AS dropoff_ts,
       {_zone("pulocationid")} AS pu_zone,
       {_zone("dolocationid")} AS do_zone,
       {_parse_number_sql("passenger_count")},
       {_parse_number_sql("trip_distance")},
       {_parse_number_sql("total_amount")},
       if(pickup_ts IS NULL OR dropoff_ts IS NULL, 'quarantined', 'loaded') AS status
FROM (SELECT record_no, trim(COLUMNS(* EXCLUDE (record_no)), ' ') FROM text_trips)
"""

TRIP_VALIDATION_QUARANTINE = f"""
WITH {KEYED_TRIPS},
known AS (SELECT location_id FROM zone_features WHERE location_id IS NOT NULL),
checked AS (
    SELECT file_month,
           CASE WHEN pickup_ts IS NULL OR dropoff_ts IS NULL THEN 'missing_time'
                WHEN pulocationid IS NULL OR dolocationid IS NULL THEN 'missing_zone'
                WHEN pickup_ts NOT {IN_PERIOD} THEN 'outside_period'
                WHEN dropoff_ts < pickup_ts THEN 'ends_before_start'
                WHEN pulocationid NOT IN (FROM known) OR dolocationid NOT IN (FROM known) THEN 'unknown_zone'
                ELSE 'valid' END AS verdict
    FROM keyed)
SELECT file_month, verdict, count(*) AS trip_count,
       count(*) / sum(count(*)) OVER (PARTITION BY file_month) AS share
FROM checked GROUP BY file_month, verdict
"""

SORTED_TRIP_EXPORT = f"""
WITH {KEYED_TRIPS}
SELECT rank() OVER (ORDER BY pickup_ts, pu_zone) AS sort_rank, pickup_ts, dropoff_ts, pu_zone, do_zone
FROM keyed WHERE pickup_ts {IN_PERIOD}
"""
