"""UTC date arithmetic and strict parsing of API timestamps."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

# The only timestamp format the API emits, e.g. 2024-01-02T03:04:05Z.
_API_TIME_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z\z"


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be UTC."""
    return dt.replace(tzinfo=UTC) if dt.tzinfo is None else dt.astimezone(UTC)


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal that is independent of the system time zone."""
    return F.lit(to_utc(dt))


def add_duration(time: Column | str, duration: timedelta) -> Column:
    """Add an exact duration to `time`. Adding an interval would depend on the session time zone."""
    return F.timestamp_micros(
        F.unix_micros(time) + duration // timedelta(microseconds=1)
    )


def time_bucket(time: Column | str, width: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of size `width` that contains `time`."""
    return F.floor(F.unix_seconds(time) / width.total_seconds())


def utc_day(time: Column | str) -> Column:
    """Return the UTC date."""
    return F.date_from_unix_date(time_bucket(time, timedelta(days=1)).cast("int"))


def utc_week(time: Column | str) -> Column:
    """Return the Monday of the UTC week."""
    return F.trunc(utc_day(time), "week")


def utc_month(time: Column | str) -> Column:
    """Return the first day of the UTC month."""
    return F.trunc(utc_day(time), "month")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return `end - start` after flooring both to whole seconds. The result may be negative."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return `seconds_between` converted to fractional days."""
    return seconds_between(start, end) / SECONDS_PER_DAY


def parse_api_time(text: Column) -> Column:
    """Strictly parse an API timestamp. Offsets, fractional seconds and invalid dates yield null."""
    return F.regexp_extract(text, _API_TIME_PATTERN, 0).try_cast("timestamp")
