"""Demand study configuration: trip sides (pickup or dropoff), date ranges and zones."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbcast.functions.times import wall_clock

# Default allowlist of Manhattan taxi zones to map and forecast.
# ID 1288 matches no zone and is reported by the coverage audit.
MANHATTAN_ZONES = (
    4,
    13,
    24,
    41,
    42,
    43,
    45,
    48,
    50,
    68,
    74,
    75,
    79,
    87,
    90,
    100,
    107,
    113,
    114,
    116,
    125,
    137,
    140,
    141,
    142,
    143,
    144,
    148,
    151,
    152,
    158,
    161,
    162,
    163,
    164,
    166,
    170,
    186,
    202,
    209,
    211,
    224,
    229,
    230,
    231,
    232,
    233,
    234,
    236,
    237,
    238,
    239,
    246,
    249,
    261,
    262,
    263,
    1288,
)


@dataclass(frozen=True)
class Side:
    """The pickup or dropoff side of a trip: its timestamp column, zone column and forecast CSV zone header."""

    name: str
    time: str
    zone: str
    csv_header: str


PICKUP = Side("pickup", "pickup_ts", "pu_zone", "PULocationID")
DROPOFF = Side("dropoff", "dropoff_ts", "do_zone", "DOLocationID")
SIDES = (PICKUP, DROPOFF)


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range. It is empty if ``last_day`` is before ``first_day``."""

    first_day: date
    last_day: date

    @property
    def days(self) -> int:
        return max(0, (self.last_day - self.first_day).days + 1)

    def dates(self) -> list[date]:
        return [self.first_day + timedelta(days=offset) for offset in range(self.days)]

    def holds(self, ts_col: str) -> Column:
        """Check that a timestamp is between 00:00:00 on the first day and 23:59:59 on the last (not 23:59:59.5)."""
        return F.col(ts_col).between(
            wall_clock(self.first_day), wall_clock(f"{self.last_day} 23:59:59")
        )

    def holds_date_of(self, ts_col: str) -> Column:
        """Check that a timestamp's date is in the range, through the final microsecond of the last day."""
        end_exclusive = self.last_day + timedelta(days=1)
        return (F.col(ts_col) >= wall_clock(self.first_day)) & (
            F.col(ts_col) < wall_clock(end_exclusive)
        )


TRAIN, VALIDATION, TEST = SPLITS = ("train", "validation", "test")


@dataclass(frozen=True)
class Study:
    """The observation period, its chronological train/validation/test split, and the forecast horizon.

    ``follow_up`` covers the trips that arrive after the period, used as actuals to evaluate forecasts.
    """

    period: DateRange = DateRange(date(2024, 1, 1), date(2024, 11, 30))
    validation_start: date = date(2024, 6, 15)
    test_start: date = date(2024, 9, 7)
    horizon: DateRange = DateRange(date(2025, 1, 1), date(2025, 12, 31))
    follow_up: DateRange = DateRange(date(2024, 12, 1), date(2025, 2, 28))

    def __post_init__(self) -> None:
        if self.period.days == 0:
            raise ValueError("The study period ends before it starts")
        if self.test_start < self.validation_start:
            raise ValueError("The test split starts before the validation split")

    @property
    def training(self) -> DateRange:
        return DateRange(
            self.period.first_day, self.validation_start - timedelta(days=1)
        )

    def split(self, date_col: str = "trip_date") -> Column:
        """Return the split name for a date within the study period."""
        return (
            F.when(F.col(date_col) < self.validation_start, TRAIN)
            .when(F.col(date_col) < self.test_start, VALIDATION)
            .otherwise(TEST)
        )


STUDY = Study()
