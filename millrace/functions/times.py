"""Strict event time parsing and UTC calendar arithmetic."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    floor,
    lit,
    timestamp_seconds,
    unix_seconds,
    when,
)

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS

# Matches exactly yyyy-MM-dd HH:mm:ss. The subsequent cast rejects invalid calendar dates.
_EVENT_TIME_TEXT = r"\A(?!0000)\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def parse_event_date(col_name: str) -> Column:
    """Parse the date from a ``yyyy-MM-dd HH:mm:ss`` column; null for any other format."""
    return when(col(col_name).rlike(_EVENT_TIME_TEXT), col(col_name).try_cast("date"))


def parse_event_timestamp(col_name: str) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` column as a UTC timestamp; null for any other format."""
    utc_text = concat(col_name, lit("Z"))
    return when(col(col_name).rlike(_EVENT_TIME_TEXT), utc_text.try_cast("timestamp"))


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds for DST-safe arithmetic with ``unix_micros``."""
    return duration // timedelta(microseconds=1)


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and the timestamp."""
    return floor(unix_seconds(timestamp) / period_seconds)


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(period_number(timestamp, DAY_SECONDS).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return timestamp_seconds(period_number(timestamp, HOUR_SECONDS) * HOUR_SECONDS)
