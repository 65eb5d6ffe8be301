"""Helpers for hour keys, the ``yyyy-MM-dd-H`` stem of each hourly file name.

The hour is not zero-padded, so file names do not sort chronologically; order by ``file_hour``.
"""

from __future__ import annotations

import re
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    nullif,
    raise_error,
    regexp_extract,
    substring,
    substring_index,
    timestamp_seconds,
    unix_date,
)

from forgepulse.functions import utc

# Delay between the start of an hour and the processing of its file.
LAG_HOURS = 2

# Name components of hourly files and their output directories.
KEY_PATTERN = r"\d{4}-\d{2}-\d{2}-\d{1,2}"
ARCHIVE_SUFFIX = ".json.gz"
LANDED_SUFFIX = ".json.parquet"
COUNTS_SUFFIX = ".parquet"
CLEAN_PREFIX = "repo_activity_"

_KEY_IN_PATH = rf"({KEY_PATTERN})[./]"


def hour_key(dt: datetime) -> str:
    dt = utc.ensure_utc(dt)
    return f"{dt.date().isoformat()}-{dt.hour}"


def target_hour_key(run_time: datetime) -> str:
    """Return the key of the hour processed by a run at ``run_time``."""
    return hour_key(utc.ensure_utc(run_time) - timedelta(hours=LAG_HOURS))


def start_of(key: str) -> datetime:
    return utc.ensure_utc(datetime.strptime(key, "%Y-%m-%d-%H"))


def is_hour_in_range(key: str, start: datetime, end: datetime) -> bool:
    """Check whether ``key`` falls between the hours of ``start`` and ``end``, inclusive."""
    return (
        utc.ensure_utc(start).replace(minute=0, second=0, microsecond=0)
        <= start_of(key)
        <= utc.ensure_utc(end)
    )


def hour_key_from_path(path: str) -> str:
    """Extract the hour key from a path's file name or parent directory."""
    match = re.search(_KEY_IN_PATH, "/".join(path.split("/")[-2:]))
    if match is None:
        raise ValueError(f"not an hour file: {path}")
    return match.group(1)


def file_key(file_name: Column | str = "file_name") -> Column:
    return substring_index(file_name, ".", 1)


def file_hour(file_name: Column | str = "file_name") -> Column:
    """Return the start timestamp of the hour in a file name."""
    day = unix_date(substring(file_name, 1, 10).cast("date")).cast("long")
    hour = substring(file_key(file_name), 12, 2).cast("long")
    return timestamp_seconds(day * utc.SECONDS_PER_DAY + hour * utc.SECONDS_PER_HOUR)


def archive_name(timestamp: Column | str) -> Column:
    """Return the archive file name for a timestamp's hour."""
    day = utc.date_of(timestamp).cast("string")
    hour = utc.hour_of_day(timestamp).cast("string")
    return concat(day, lit("-"), hour, lit(ARCHIVE_SUFFIX))


def file_name_from_path(path: Column, suffix: str) -> Column:
    """Build the hourly file name from the key in a path's file name or parent directory; fail if there is none."""
    key = regexp_extract(substring_index(path, "/", -2), _KEY_IN_PATH, 1)
    missing_key_error = raise_error(concat(lit("not an hour file: "), path))
    return concat(coalesce(nullif(key, lit("")), missing_key_error), lit(suffix))


def hours_late(event_time: Column | str) -> Column:
    """Return the number of whole hours from an event's hour to the hour of its source file."""
    return utc.time_bucket(file_hour(), utc.SECONDS_PER_HOUR) - utc.time_bucket(
        event_time, utc.SECONDS_PER_HOUR
    )
