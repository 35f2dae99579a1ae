"""Training tables for the demand models."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.models.layout import FeatureLayout
from curbcast.models.store import save_layout
from curbcast.operators.counts import (
    PAIR_KEYS,
    SERIES_KEYS,
    daily_pair_counts,
    daily_zone_counts,
    hourly_zone_counts,
)
from curbcast.operators.features import (
    LEAK_FREE_CONFIG,
    daily_features,
    hourly_features,
    summarise_splits,
)
from curbcast.operators.series import fill_missing_days
from curbcast.session import run_concurrently
from curbcast.sources.monthly import union_by_name
from curbcast.sources.stored import overwrite_table
from curbcast.sources.tables import TableReader
from curbcast.sources.workspace import materialize, new_scratch_path
from curbcast.study import SIDES, SPLITS, STUDY, Side, Study

log = logging.getLogger(__name__)


def build_training_table(
    trips: DataFrame, study: Study = STUDY, sides: Sequence[Side] = SIDES
) -> DataFrame:
    """Build the standard daily features, logging each side's timestamp range and split sizes after filtering."""
    daily_counts = materialize(
        daily_zone_counts(trips, study.period, sides, time_range=True)
    )
    summary = {
        (row.side, row.split): row
        for row in summarise_splits(daily_counts, study, sides).collect()
    }
    for side in sides:
        split_stats = [summary[side.name, split] for split in SPLITS]
        timestamps = [
            ts
            for row in split_stats
            for ts in (row.first_ts, row.last_ts)
            if ts is not None
        ]
        split_sizes = ", ".join(f"{row.split} {row.row_count}" for row in split_stats)
        first_ts = min(timestamps, default=None)
        last_ts = max(timestamps, default=None)
        log.info(
            "%s times run from %s to %s; rows: %s",
            side.name,
            first_ts,
            last_ts,
            split_sizes,
        )
    return daily_features(daily_counts, study)


def demand_features(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Build the daily pickup and dropoff training table: counts, calendar features, lags, rolling mean and split."""
    return build_training_table(TableReader(spark, data_dir).trips(), study)


def split_summary(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Summarise the size, time range and zone coverage of each side's three splits as a check before training."""
    daily_counts = daily_zone_counts(
        TableReader(spark, data_dir).trips(), study.period, time_range=True
    )
    return summarise_splits(daily_counts, study)


def gap_filled_features(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Build daily features with missing dates filled, so lags are in calendar days even for sparse zones."""
    daily_counts = daily_zone_counts(TableReader(spark, data_dir).trips(), study.period)
    return daily_features(fill_missing_days(daily_counts, study.period), study)


def leak_free_features(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Build daily features without leaking same-day or future counts into validation or test rows."""
    return daily_features(
        daily_zone_counts(TableReader(spark, data_dir).trips(), study.period),
        study,
        LEAK_FREE_CONFIG,
    )


def hourly_zone_features(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Build the hourly training table with one-hour, one-day and one-week lag features."""
    return hourly_features(
        hourly_zone_counts(TableReader(spark, data_dir).trips(), study.period.holds),
        study.period,
    )


def flow_daily_features(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Build the daily training table for all origin-destination pairs."""
    return daily_features(
        daily_pair_counts(TableReader(spark, data_dir).trips(), study.period),
        study,
        keys=PAIR_KEYS,
    )


def feature_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None, study: Study = STUDY
) -> DataFrame:
    """Encode the training table as MLlib vectors with one-hot encoded zones, and return the non-zero entries.

    Each side's ``features`` and ``label`` are written to ``SIDE/vectors``. The feature layout is saved alongside
    them so that ``models.store.load_layout`` can load it to encode future rows consistently.
    """
    output = output or new_scratch_path(spark, "vectors")
    features = materialize(
        daily_features(
            daily_zone_counts(TableReader(spark, data_dir).trips(), study.period), study
        )
    )
    label = F.col("trip_count").cast("double").alias("label")

    def encode_side(side: Side) -> DataFrame:
        side_features = features.filter(F.col("side") == side.name)
        layout = FeatureLayout.one_hot(side_features)
        save_layout(spark, layout, f"{output}/{side.name}")
        vectors = layout.encode(side_features).select(
            *SERIES_KEYS, "trip_date", "features", label, "split"
        )
        return layout.entries(overwrite_table(vectors, f"{output}/{side.name}/vectors"))

    return union_by_name(run_concurrently(spark, encode_side, SIDES)).select(
        *SERIES_KEYS,
        "trip_date",
        "slot",
        "feature",
        "feature_value",
        "vector_size",
        "label",
        "split",
    )
