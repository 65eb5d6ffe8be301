"""UTC date and time helpers that are independent of the session and system time zones.

Spark's ``to_date``, ``hour`` and ``date_trunc`` use the session time zone. These helpers use
epoch arithmetic instead, which is also cheaper.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_millis,
    unix_seconds,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
GRAINS = ("day", "week", "month")

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def ensure_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC, treating naive datetimes as already in UTC."""
    return (
        dt.replace(tzinfo=timezone.utc)
        if dt.tzinfo is None
        else dt.astimezone(timezone.utc)
    )


def timestamp_literal(dt: datetime) -> Column:
    return timestamp_micros(lit((ensure_utc(dt) - _EPOCH) // timedelta(microseconds=1)))


def day_start(day: date, days_later: int = 0) -> Column:
    """Return midnight UTC on ``day``, offset by ``days_later`` days."""
    return timestamp_seconds(
        lit(((day - _EPOCH.date()).days + days_later) * SECONDS_PER_DAY)
    )


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index, counted from the epoch, of the fixed-width bucket containing a timestamp."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def date_of(timestamp: Column | str) -> Column:
    return date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))


def hour_of_day(timestamp: Column | str) -> Column:
    return pmod(time_bucket(timestamp, SECONDS_PER_HOUR), lit(24)).cast("int")


def hour_start(timestamp: Column | str) -> Column:
    return timestamp_seconds(
        time_bucket(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday of the week containing a timestamp."""
    return trunc(date_of(timestamp), "week")


def truncate_to_seconds(timestamp: Column | str) -> Column:
    """Drop fractional seconds without rounding."""
    return timestamp_seconds(unix_seconds(timestamp))


def from_timestamp_ntz(column: str) -> Column:
    """Convert a ``timestamp_ntz`` column to a timestamp, interpreting its values as UTC."""
    return timestamp_seconds((col(column) - expr(_EPOCH_NTZ)).cast("decimal(18,6)"))


def to_timestamp_ntz_millis(timestamp: Column | str) -> Column:
    """Convert a timestamp to a UTC ``timestamp_ntz``, truncated to milliseconds."""
    return timestamp_add("MILLISECOND", unix_millis(timestamp), expr(_EPOCH_NTZ))


def period_start(day: Column, grain: str) -> Column:
    """Truncate a date to the start of its day, week (Monday) or month."""
    return day if grain == "day" else trunc(day, grain)
