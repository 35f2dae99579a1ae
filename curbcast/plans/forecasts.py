"""Forecasts for the allowlisted zones from the stored tree model (``model_trees``)."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.functions.numbers import mean_absolute_error, root_mean_squared_error
from curbcast.functions.times import DAYS_PER_WEEK, date_of
from curbcast.maintenance.forecast_table import ForecastTable
from curbcast.models import rollout
from curbcast.models.store import read_models
from curbcast.operators.counts import (
    SERIES_KEYS,
    count_by_zone,
    daily_zone_counts,
    pair_counts,
)
from curbcast.operators.features import FEATURES
from curbcast.operators.flows import balance_flows
from curbcast.operators.zones import listed
from curbcast.sources.forecast_csv import (
    forecast_csv_path,
    read_forecast_csv,
    write_forecast_csv,
)
from curbcast.sources.monthly import union_by_name
from curbcast.sources.tables import TableReader
from curbcast.sources.workspace import materialize, new_scratch_path
from curbcast.study import PICKUP, SIDES, STUDY, DateRange, Study


def _allowlisted_daily_counts(tables: TableReader, study: Study) -> DataFrame:
    return listed(daily_zone_counts(tables.trips(), study.period), tables.allowlist())


def _forecast_daily_counts(
    tables: TableReader, study: Study, horizon: DateRange | None = None
) -> DataFrame:
    models = read_models(tables.raw("model_trees"))
    return rollout.forecast_horizon(
        _allowlisted_daily_counts(tables, study), models, horizon or study.horizon
    )


def forecast_seed_history(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Return each forecast zone's daily counts in date order, with the initial lag features for its forecast."""
    histories = rollout.collect_series_history(
        _allowlisted_daily_counts(TableReader(spark, data_dir), study)
    )
    return histories.select(
        *SERIES_KEYS,
        F.array_join(F.col("history").cast("array<string>"), ",").alias("history"),
        F.size("history").alias("history_days"),
        "last_date",
        "history_mean",
        *[
            feature.alias(name)
            for name, feature in rollout.next_day_lag_features(F.col("history")).items()
        ],
    )


def forecast_zone_health(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Flag zones whose history is insufficient for a reliable forecast.

    ``concern`` is the first match of: "short" (under a week of counts); "stale" (no trips in the period's last
    week, a gap the forecast ignores); "untrained" (no counts in the training split); "sparse" (trips on under
    half the days in its date range, so the mean over active days overstates demand); otherwise "none".
    """
    series = _allowlisted_daily_counts(TableReader(spark, data_dir), study).groupBy(
        *SERIES_KEYS
    )
    coverage = series.agg(
        F.count("*").alias("active_days"),
        F.min("trip_date").alias("first_date"),
        F.max("trip_date").alias("last_date"),
    )
    concern = (
        F.when(F.col("active_days") < DAYS_PER_WEEK, "short")
        .when(F.date_add("last_date", DAYS_PER_WEEK) <= study.period.last_day, "stale")
        .when(F.col("first_date") >= study.validation_start, "untrained")
        .when(
            2 * F.col("active_days") <= F.datediff("last_date", "first_date"), "sparse"
        )
        .otherwise("none")
    )
    return coverage.withColumn("concern", concern)


def recursive_daily_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date | None = None,
    last_day: date | None = None,
    study: Study = STUDY,
    model: str | None = None,
) -> DataFrame:
    """Return a prediction for each zone and day in the horizon, with its input features."""
    horizon = DateRange(
        first_day or study.horizon.first_day, last_day or study.horizon.last_day
    )
    predictions = rollout.explode_daily_predictions(
        _forecast_daily_counts(TableReader(spark, data_dir, model), study, horizon)
    )
    return predictions.select(*SERIES_KEYS, "forecast_date", *FEATURES, "prediction")


def forecast_csv_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    study: Study = STUDY,
    model: str | None = None,
) -> DataFrame:
    """Write each zone's mean daily prediction to one CSV file per side, then read the files back."""
    output = output or new_scratch_path(spark, "forecast-csv")
    means = materialize(
        rollout.horizon_means(
            _forecast_daily_counts(TableReader(spark, data_dir, model), study)
        )
    )
    csv_paths = {side: forecast_csv_path(output, side, study.horizon) for side in SIDES}
    for side, path in csv_paths.items():
        write_forecast_csv(means.filter(F.col("side") == side.name), side, path)
    return union_by_name(
        read_forecast_csv(spark, side, path) for side, path in csv_paths.items()
    )


def forecast_map_layer(
    spark: SparkSession, data_dir: str, study: Study = STUDY, model: str | None = None
) -> DataFrame:
    """Join each zone's mean daily prediction to all of its geometries and add a colour intensity."""
    tables = TableReader(spark, data_dir, model)
    layer = rollout.forecast_layer(
        rollout.horizon_means(_forecast_daily_counts(tables, study)), tables.zones()
    )
    return layer.drop("zone_name", "history_mean")


def forecast_hotspots(
    spark: SparkSession,
    data_dir: str,
    top_n: int = 10,
    study: Study = STUDY,
    model: str | None = None,
) -> DataFrame:
    """Return the top zones by predicted demand per month, compared with their historical mean."""
    return rollout.monthly_hotspots(
        rollout.explode_daily_predictions(
            _forecast_daily_counts(TableReader(spark, data_dir, model), study)
        ),
        top_n,
    )


def forecast_vs_actual(
    spark: SparkSession, data_dir: str, study: Study = STUDY, model: str | None = None
) -> DataFrame:
    """Evaluate the start of each zone's forecast against the actual counts from ``later_trips``."""
    tables = TableReader(spark, data_dir, model)
    eval_period = DateRange(study.horizon.first_day, study.follow_up.last_day)
    actuals = count_by_zone(
        tables.trips("later_trips"),
        {"trip_date": date_of("ts")},
        eval_period.holds_date_of,
    )
    eval_df = rollout.with_actuals(
        rollout.explode_daily_predictions(
            _forecast_daily_counts(tables, study, eval_period)
        ),
        actuals,
    )
    return eval_df.groupBy(*SERIES_KEYS).agg(
        F.sum("trip_count").alias("actual_trips"),
        F.sum("prediction").alias("predicted_trips"),
        mean_absolute_error().alias("mae"),
        root_mean_squared_error().alias("rmse"),
    )


def rolling_origin_backtest(
    spark: SparkSession,
    data_dir: str,
    days: int = 28,
    study: Study = STUDY,
    model: str | None = None,
) -> DataFrame:
    """Compute forecast error per side and ``horizon``, using weekly forecast origins across the test split."""
    tables = TableReader(spark, data_dir, model)
    daily_counts = materialize(_allowlisted_daily_counts(tables, study))
    last_origin = study.period.last_day - timedelta(days=days - 1)
    origins = DateRange(study.test_start, last_origin).dates()[::DAYS_PER_WEEK]
    forecasts = rollout.forecast_from_origins(
        daily_counts, read_models(tables.raw("model_trees")), origins, days
    )
    eval_df = rollout.with_actuals(
        rollout.explode_daily_predictions(forecasts), daily_counts
    )
    return eval_df.groupBy("side", (F.col("step") + 1).alias("horizon")).agg(
        F.count("*").alias("forecasts"),
        mean_absolute_error().alias("mae"),
        root_mean_squared_error().alias("rmse"),
    )


def forecast_refresh_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    study: Study = STUDY,
    model: str | None = None,
) -> DataFrame:
    """Write the daily pickup forecast, then upsert a refreshed forecast for the days after ``later_trips``."""
    tables = TableReader(spark, data_dir, model)
    trips = tables.trips()
    allowlist = tables.allowlist()
    models = read_models(tables.raw("model_trees"), [PICKUP])
    table = ForecastTable(spark, output or new_scratch_path(spark, "daily-forecast"))

    observed_period = DateRange(study.period.first_day, study.follow_up.last_day)
    remaining_horizon = DateRange(
        observed_period.last_day + timedelta(days=1), study.horizon.last_day
    )
    runs = {
        1: (trips, study.period.holds, study.horizon),
        2: (
            union_by_name([trips, tables.trips("later_trips")]),
            observed_period.holds_date_of,
            remaining_horizon,
        ),
    }
    for run_no, (input_trips, time_filter, horizon) in runs.items():
        daily_counts = listed(
            count_by_zone(
                input_trips, {"trip_date": date_of("ts")}, time_filter, [PICKUP]
            ),
            allowlist,
        )
        table.upsert(
            rollout.explode_daily_predictions(
                rollout.forecast_horizon(daily_counts, models, horizon)
            ),
            run_no,
        )
    return table.read()


def od_matrix_projection(
    spark: SparkSession,
    data_dir: str,
    steps: int = 50,
    study: Study = STUDY,
    model: str | None = None,
) -> DataFrame:
    """Project daily trips per zone pair by iterative proportional fitting of observed flows to both forecasts."""
    tables = TableReader(spark, data_dir, model)
    means = materialize(rollout.horizon_means(_forecast_daily_counts(tables, study)))
    targets = means.withColumnRenamed("pred_trip_count", "target").filter(
        F.col("target") > 0
    )
    origin_targets, destination_targets = (
        targets.filter(F.col("side") == side.name) for side in SIDES
    )
    return balance_flows(
        pair_counts(tables.trips()), origin_targets, destination_targets, steps
    )
