"""Date and time parsing, plus UTC date and window functions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logloom.schema import DATE, STRING, TIME, TIMESTAMP

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

# An entry is late if its publish time is more than a minute after its event time.
LATE_AFTER_MICROS = 60 * MICROS_PER_SECOND

# JSON options that preserve microsecond precision.
TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
INSTANT_PATTERN = rf"{DATE_PATTERN}T{TIME_PATTERN}(\.\d{{1,9}})?(Z|[+-]\d\d:\d\d)"


def _matches_fully(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def parse_instant(text: Column) -> Column:
    """Parse a timestamp such as 2025-03-03T10:15:00.5+02:00, truncated to microseconds. Return null if invalid."""
    return F.when(_matches_fully(text, INSTANT_PATTERN), text.try_cast("timestamp"))


def parse_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd date. Return null if invalid."""
    return F.when(_matches_fully(text, DATE_PATTERN), text.try_cast("date"))


def is_time_of_day(text: Column) -> Column:
    return _matches_fully(text, TIME_PATTERN)


def infer_temporal_type(text: Column) -> Column:
    """Return DATE, TIME or TIMESTAMP if the string parses as that type, and STRING otherwise."""
    return (
        F.when(parse_date(text).isNotNull(), DATE)
        .when(is_time_of_day(text), TIME)
        .when(parse_instant(text).isNotNull(), TIMESTAMP)
        .otherwise(STRING)
    )


def window_start(timestamp: Column | str, seconds: int) -> Column:
    """Return the start of the epoch-aligned tumbling window containing `timestamp`."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(seconds * MICROS_PER_SECOND))
    )


def utc_day(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def add_minutes(timestamp: Column | str, minutes: float) -> Column:
    return F.timestamp_micros(
        F.unix_micros(timestamp) + round(minutes * 60 * MICROS_PER_SECOND)
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)
