"""Readers for snapshot folders, which contain one ``<name>.parquet`` export per dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgepulse import schemas

SCHEMAS = {
    "archive_lines": schemas.ARCHIVE_LINE,
    "redelivered_lines": schemas.REDELIVERED_LINE,
    "landed_events": schemas.LANDED_EVENT,
    "activity_events": schemas.FLAT_EVENT,
    "watch_counts": schemas.WATCH_COUNT,
    "watch_batches": schemas.HOURLY_WATCH_COUNT,
    "dashboard_requests": schemas.DASHBOARD_REQUEST,
}


def path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(path(folder, name))


def read_events(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, "activity_events")
