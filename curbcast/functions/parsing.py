"""Strict parsers for trip fields that arrive as strings.

Spark's casts accept many invalid field values ("2024-03", "10.32d", "NaN"), so each parser first validates
the whole string against a regex. Surrounding spaces are trimmed, and malformed input never raises an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_OF_DAY_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"
TIMESTAMP_PATTERN = rf"{DATE_PATTERN}([ T]{TIME_OF_DAY_PATTERN})?"
ZONE_PATTERN = r"[0-9]{1,18}(\.0)?"
NUMBER_PATTERN = r"[+-]?[0-9]++(\.[0-9]++)?([eE][+-]?[0-9]++)?"


def _match_or_null(text: str, pattern: str) -> Column:
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(rf"\A(?:{pattern})\z"), trimmed)


def parse_time(text: str) -> Column:
    """Parse an ISO date with an optional time of day; return null for malformed input or invalid dates."""
    return _match_or_null(text, TIMESTAMP_PATTERN).try_cast("timestamp_ntz")


def parse_zone_key(text: str) -> Column:
    """Parse a value like ``41``, ``00041`` or ``41.0`` into a zone key; return ``"0"`` for invalid input."""
    digits = F.substring_index(_match_or_null(text, ZONE_PATTERN), ".", 1)
    return F.coalesce(digits.try_cast("bigint"), F.lit(0)).cast("string")


def parse_number(text: str) -> Column:
    """Parse a finite decimal number with an optional exponent; return 0 for any other input."""
    number = _match_or_null(text, NUMBER_PATTERN).try_cast("double")
    return F.when(F.abs(number) < float("inf"), number).otherwise(0.0)
