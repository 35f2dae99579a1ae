"""DuckDB reference queries for ``plans.evaluation``."""

from curbcast.plans.shared_sql import FEATURES, LEAK_FREE, METRICS, NODES

_FEATURE_COLUMNS = (
    "dayofweek",
    "month",
    "is_weekend",
    "trip_count_lag1",
    "trip_count_lag7",
    "rolling_avg",
)
_SPLIT_FEATURE_CASES = " ".join(
    f"WHEN '{name}' THEN {name}" for name in _FEATURE_COLUMNS
)

# Scores each row of ``inputs`` by recursively traversing every tree in the model for its side.
_TREE_TRAVERSAL_CTES = f"""{NODES},
numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM inputs),
walks AS (
    SELECT row_no, tree_id, 0 AS position FROM numbered JOIN model_trees USING (side)
    UNION ALL
    SELECT row_no, tree_id,
           if(CASE feature {_SPLIT_FEATURE_CASES} ELSE (feature = 'loc_' || zone_id)::INT END < threshold,
              yes_node, no_node)
    FROM walks JOIN nodes USING (tree_id, position) JOIN numbered USING (row_no) WHERE leaf IS NULL),
reached AS (SELECT row_no, round_no, leaf FROM walks JOIN nodes USING (tree_id, position) WHERE leaf IS NOT NULL),
scored AS (FROM numbered JOIN (SELECT row_no, sum(leaf) AS prediction FROM reached GROUP BY ALL) USING (row_no))"""

STORED_MODEL_TEST_SCORES = f"""
WITH RECURSIVE {FEATURES}, inputs AS (FROM features WHERE split = 'test'), {_TREE_TRAVERSAL_CTES}
SELECT side, zone_id, trip_date, trip_count, prediction FROM scored
"""

STORED_MODEL_METRICS = f"""
SELECT side, coalesce(scores.zone_id, 'all') AS zone_id, {METRICS}
FROM ({STORED_MODEL_TEST_SCORES}) scores GROUP BY side, ROLLUP (scores.zone_id)
"""

STORED_MODEL_LEAKAGE = f"""
WITH RECURSIVE {FEATURES},
variants AS (
    SELECT *, true AS sees_the_day FROM features
    UNION ALL
    SELECT * EXCLUDE (zone_mean), false FROM (WITH {LEAK_FREE} FROM leak_free)),
inputs AS (FROM variants WHERE split = 'test'), {_TREE_TRAVERSAL_CTES}
SELECT side, sees_the_day, {METRICS} FROM scored GROUP BY side, sees_the_day
"""

EARLY_STOPPING_CURVE = f"""
WITH RECURSIVE {FEATURES}, inputs AS (FROM features WHERE split = 'validation'), {_TREE_TRAVERSAL_CTES},
curve AS MATERIALIZED (
    SELECT side, round_no, row_number() OVER (PARTITION BY side ORDER BY round_no) AS step,
           sqrt(list_avg(list((trip_count - so_far) ** 2 ORDER BY row_no))) AS validation_rmse
    FROM (SELECT row_no, round_no, sum(sum(leaf)) OVER (PARTITION BY row_no ORDER BY round_no) AS so_far
          FROM reached GROUP BY row_no, round_no)
    JOIN numbered USING (row_no) GROUP BY side, round_no),
visits AS (
    SELECT side, step, step AS best_step, validation_rmse AS best_rmse FROM curve WHERE step = 1
    UNION ALL
    SELECT curve.side, curve.step, if(validation_rmse < best_rmse, curve.step, best_step),
           least(validation_rmse, best_rmse)
    FROM visits JOIN curve ON curve.side = visits.side AND curve.step = visits.step + 1
    WHERE visits.step - best_step < 50)
SELECT side, round_no, validation_rmse, step = max(best_step) OVER (PARTITION BY side) AS is_best
FROM visits JOIN curve USING (side, step)
"""

_ABLATED_FEATURES = ", ".join(
    f"if(blanked = '{name}', avg({name}) OVER (PARTITION BY side, blanked), {name}) AS {name}"
    for name in _FEATURE_COLUMNS
)

STORED_MODEL_FEATURE_IMPORTANCE = f"""
WITH RECURSIVE {FEATURES},
inputs AS (
    SELECT side, blanked, trip_count, if(blanked = 'zone', 'none', zone_id) AS zone_id, {_ABLATED_FEATURES}
    FROM (SELECT *, unnest({["nothing", "zone", *_FEATURE_COLUMNS]}) AS blanked FROM features WHERE split = 'test')),
{_TREE_TRAVERSAL_CTES},
errors AS (SELECT side, blanked, sqrt(avg((trip_count - prediction) ** 2)) AS rmse FROM scored GROUP BY ALL)
SELECT side, errors.blanked AS feature, base.rmse AS base_rmse, errors.rmse AS blanked_rmse
FROM errors JOIN errors base USING (side) WHERE base.blanked = 'nothing' AND errors.blanked <> 'nothing'
"""
