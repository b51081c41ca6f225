"""Parse manually entered strings into typed values. Malformed input returns null and never raises.

Spark's built-in casts are more lenient than the file format allows (they accept ``NaN``, ``1d`` and
``2025-1-3``), so every cast is guarded by a regex.
"""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    regexp_replace,
    timestamp_diff,
    timestamp_micros,
    when,
)

# In Java regexes \s and \d are ASCII only. Possessive quantifiers keep matching linear-time.
_INTEGER_PATTERN = r"\A\s*+[+-]?+\d++\s*+\z"
_NUMBER_PATTERN = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d(?::\d\d(?:\.\d++)?)?"


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an optionally signed integer that fits ``data_type``, ignoring outer whitespace."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def parse_decimal(text: Column) -> Column:
    """Parse a number with an optional sign, decimal point and exponent as a double.

    Very large exponents overflow to infinity; see ``finite_or_null``.
    """
    return when(text.rlike(_NUMBER_PATTERN), text.cast("double"))


def finite_or_null(number: Column) -> Column:
    """Return ``number``, or null if it is infinite or NaN."""
    return when(F.abs(number) <= sys.float_info.max, number)


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in strict yyyy-MM-dd format."""
    return when(text.rlike(rf"{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_utc_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp. A missing offset means UTC, regardless of session time zone."""
    # Spark only parses an offset that follows a seconds field, so add one if it is missing.
    text = regexp_replace(text, r"([T ]\d\d:\d\d)(?=[Z+-])", "$1:00")
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    micros = timestamp_diff("MICROSECOND", epoch, text.try_cast("timestamp_ntz"))
    return when(
        text.rlike(rf"{_DATE_PATTERN}(?:{_TIME_PATTERN})?Z?\z"),
        timestamp_micros(micros),
    ).when(
        text.rlike(rf"{_DATE_PATTERN}{_TIME_PATTERN}[+-]\d\d(?::?\d\d)?\z"),
        text.try_cast("timestamp"),
    )
