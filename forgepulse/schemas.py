"""Explicit schemas for every dataset the library reads; schema inference is never used."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _struct(required: tuple[str, ...] = (), **field_types: DataType) -> StructType:
    return StructType(
        [
            StructField(name, data_type, name not in required)
            for name, data_type in field_types.items()
        ]
    )


ACCOUNT = _struct(id=LongType(), login=StringType())
REPOSITORY = _struct(id=LongType(), name=StringType())

ARCHIVE_LINE = _struct(line_id=LongType(), file_name=StringType(), line=StringType())
REJECTED_LINE = StructType([*ARCHIVE_LINE, StructField("reason", StringType())])
REDELIVERED_LINE = StructType(
    [*ARCHIVE_LINE, StructField("replaces_line_id", LongType())]
)

# id and created_at remain strings until they have been validated.
RAW_EVENT = _struct(
    id=StringType(),
    type=StringType(),
    actor=ACCOUNT,
    repo=REPOSITORY,
    payload=StringType(),
    public=BooleanType(),
    created_at=StringType(),
    org=ACCOUNT,
)

# In the lake, created_at is timezone-naive UTC and file_name identifies the delivery hour.
LANDED_EVENT = _struct(
    id=LongType(),
    type=StringType(),
    actor=ACCOUNT,
    repo=REPOSITORY,
    payload=StringType(),
    public=BooleanType(),
    created_at=TimestampNTZType(),
    org=ACCOUNT,
    file_name=StringType(),
)

FLAT_EVENT = _struct(
    event_id=LongType(),
    event_type=StringType(),
    actor_id=LongType(),
    actor_login=StringType(),
    repo_id=LongType(),
    repo_name=StringType(),
    created_at=TimestampType(),
)
EVENT_COLUMNS = tuple(FLAT_EVENT.names)

DATED_EVENT = StructType([*FLAT_EVENT, StructField("event_date", DateType())])
CLEAN_EVENT = StructType([*FLAT_EVENT, StructField("folder", StringType())])

WATCH_COUNT = _struct(name=StringType(), watch_count=LongType())
HOURLY_WATCH_COUNT = _struct(
    file_name=StringType(), name=StringType(), watch_count=LongType()
)

# source_hour is the hour a count came from; it is null for counts that predate all merges.
WATCH_TABLE = _struct(
    required=("name", "watch_count"),
    name=StringType(),
    watch_count=LongType(),
    source_hour=TimestampType(),
)

DASHBOARD_REQUEST = _struct(
    request_id=LongType(),
    asked_on=DateType(),
    start_date=DateType(),
    end_date=DateType(),
    event_type=StringType(),
)
