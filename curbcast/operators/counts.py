"""Base aggregations over trips.

Nearly every analysis starts with one of these. Each is a single scan of a few columns with partial aggregation in
every task, so skewed zones or dates do not increase the shuffle size. Output size scales with zones and dates, not
with trips, and everything downstream works on these aggregates.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbcast.functions.keys import zone_key, zone_keys, zone_number, zone_pair
from curbcast.functions.times import date_of
from curbcast.sources.workspace import materialize
from curbcast.study import SIDES, DateRange, Side

SERIES_KEYS = ("side", "zone_id")
PAIR_KEYS = ("pu_zone", "do_zone")


def trip_count() -> Column:
    return F.count("*").alias("trip_count")


def total_trips() -> Column:
    """Sum ``trip_count`` over pre-aggregated rows."""
    return F.sum("trip_count").alias("trip_count")


def count_by_zone(
    trips: DataFrame,
    group_by: Mapping[str, Column],
    time_filter: Callable[[str], Column] = F.isnotnull,
    sides: Sequence[Side] = SIDES,
    measures: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate ``trip_count`` and any extra ``measures`` by ``side``, ``zone_id`` and the ``group_by`` keys.

    A trip is counted once for each side whose timestamp passes ``time_filter``. ``group_by`` and ``measures`` can
    reference that timestamp as ``ts``. All sides share a single scan, to which ``time_filter`` is also applied.
    """

    def select_by_side(get_column: Callable[[Side], Column]) -> Column:
        return F.coalesce(
            *[
                F.when(F.col("side") == i, get_column(side))
                for i, side in enumerate(sides)
            ]
        )

    trip_ends = (
        trips.filter(reduce(or_, [time_filter(side.time) for side in sides]))
        .withColumn("side", F.explode(F.lit(list(range(len(sides))))))
        .withColumns(
            {
                "zone_id": select_by_side(lambda s: zone_number(s.zone)),
                "ts": select_by_side(lambda s: F.col(s.time)),
            }
        )
        .filter(time_filter("ts"))
    )
    counts = (
        trip_ends.withColumns(dict(group_by))
        .groupBy(*SERIES_KEYS, *group_by)
        .agg(trip_count(), *measures)
    )
    return counts.withColumns(
        {
            "side": select_by_side(lambda s: F.lit(s.name)),
            "zone_id": zone_key("zone_id"),
        }
    )


def daily_zone_counts(
    trips: DataFrame,
    period: DateRange,
    sides: Sequence[Side] = SIDES,
    time_range: bool = False,
) -> DataFrame:
    """Count trips per ``side``, ``zone_id`` and ``trip_date``. Days without trips have no row.

    With ``time_range``, each row also has the ``first_ts`` and ``last_ts`` of its trips.
    """
    measures = (
        [F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")]
        if time_range
        else []
    )
    return count_by_zone(
        trips, {"trip_date": date_of("ts")}, period.holds, sides, measures
    )


def hourly_zone_counts(
    trips: DataFrame,
    time_filter: Callable[[str], Column] = F.isnotnull,
    sides: Sequence[Side] = SIDES,
) -> DataFrame:
    """Count trips per ``side``, ``zone_id``, ``trip_date`` and ``hour_of_day``. Hours without trips have no row."""
    return count_by_zone(trips, calendar_hour("ts"), time_filter, sides)


def calendar_hour(time_col: str) -> dict[str, Column]:
    return {"trip_date": date_of(time_col), "hour_of_day": F.hour(time_col)}


def city_hourly_counts(trips: DataFrame) -> DataFrame:
    """Count citywide pickups per ``trip_date`` and ``hour_of_day``."""
    pickups = trips.filter(F.isnotnull("pickup_ts")).withColumns(
        calendar_hour("pickup_ts")
    )
    return pickups.groupBy("trip_date", "hour_of_day").agg(trip_count())


def pair_counts(trips: DataFrame, *group_by: Column | str) -> DataFrame:
    """Count trips per origin-destination pair (``pu_zone``, ``do_zone``) and any extra ``group_by`` keys."""
    return (
        trips.groupBy(*zone_pair(), *group_by)
        .agg(trip_count())
        .withColumns(zone_keys(*PAIR_KEYS))
    )


def flow_counts(trips: DataFrame, *group_by: Column | str) -> DataFrame:
    """Compute ``pair_counts``, excluding intra-zone trips."""
    return pair_counts(
        trips.filter(zone_number("pu_zone") != zone_number("do_zone")), *group_by
    )


def daily_pair_counts(trips: DataFrame, period: DateRange) -> DataFrame:
    """Count trips per zone pair and pickup date. Days without trips have no row."""
    return pair_counts(
        trips.filter(period.holds("pickup_ts")), date_of("pickup_ts").alias("trip_date")
    )


def count_by_grouping_sets(
    trips: DataFrame, *groupings: Mapping[str, Column]
) -> list[DataFrame]:
    """Return one ``trip_count`` DataFrame per grouping set, all from a single scan. Null keys form their own groups."""
    keyed = trips.select(
        *[key.alias(name) for grouping in groupings for name, key in grouping.items()]
    )
    grouping_flags = [
        (F.grouping(next(iter(keys))) == 0).alias(f"in_{i}")
        for i, keys in enumerate(groupings)
    ]
    grouped = keyed.groupingSets(
        [list(grouping) for grouping in groupings], *keyed.columns
    )
    counts = materialize(grouped.agg(trip_count(), *grouping_flags))
    return [
        counts.filter(f"in_{i}").select(*keys, "trip_count")
        for i, keys in enumerate(groupings)
    ]


def hours_and_pairs(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute ``city_hourly_counts`` and ``pair_counts`` in one scan. All standard reports derive from these."""
    hours, pairs = count_by_grouping_sets(
        trips,
        calendar_hour("pickup_ts"),
        {zone: zone_number(zone) for zone in PAIR_KEYS},
    )
    return hours.filter(F.isnotnull("trip_date")), pairs.withColumns(
        zone_keys(*PAIR_KEYS)
    )
