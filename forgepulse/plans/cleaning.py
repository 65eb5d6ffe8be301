"""Flatten the events in landed files, writing one output folder per file."""

from __future__ import annotations

import logging
from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    collect_set,
    concat,
    count,
    count_distinct,
    isnull,
    lit,
    when,
)

from forgepulse import schemas
from forgepulse.actions import log_preview
from forgepulse.functions import hours
from forgepulse.functions.events import flat_columns
from forgepulse.layout import Layout
from forgepulse.sources import damage, lake, partitions
from forgepulse.sources.table import Table

logger = logging.getLogger(__name__)

_PREVIEW_ROWS = 5


def clean_folder_name() -> Column:
    """Return a column with the name of each landed row's clean output folder."""
    return concat(lit(hours.CLEAN_PREFIX), hours.file_key()).alias("folder")


def read_flat_events(
    spark: SparkSession, layout: Layout, hour_keys: Collection[str] | None = None
) -> DataFrame:
    """Read the given lake hours (default: all) as flat events with their ``file_name`` and clean ``folder``."""
    return lake.read_lake(spark, layout.lake, hour_keys).select(
        *flat_columns(), "file_name", clean_folder_name()
    )


def write_hour_folders(
    flat_events: DataFrame, base_path: str, hour_keys: Collection[str]
) -> None:
    """Overwrite the given hours' folders with rows from ``read_flat_events``, in one job without a shuffle."""
    folders = [hours.CLEAN_PREFIX + key for key in hour_keys]
    partitions.replace_partitions(
        flat_events.select(*schemas.CLEAN_EVENT.names), base_path, "folder", folders
    )


def resolve_hour_keys(
    spark: SparkSession, layout: Layout, hour_keys: Collection[str] | None
) -> Collection[str]:
    return (
        partitions.list_hour_keys(spark, layout.lake)
        if hour_keys is None
        else hour_keys
    )


def flatten_lake(
    spark: SparkSession, layout: Layout, hour_keys: Collection[str] | None = None
) -> DataFrame:
    """Flatten the given lake hours (default: all), then read back and return the written rows.

    The job fails if any file is unreadable.
    """
    observation = Observation()
    flat_events = read_flat_events(spark, layout, hour_keys).observe(
        observation, collect_set("folder").alias("folders")
    )
    write_hour_folders(
        flat_events, layout.clean, resolve_hour_keys(spark, layout, hour_keys)
    )
    paths = [f"{layout.clean}/folder={name}" for name in observation.get["folders"]]
    stored = (
        spark.read.schema(schemas.CLEAN_EVENT)
        .option("basePath", layout.clean)
        .parquet(*paths)
    )
    clean_events = stored.select("folder", *schemas.EVENT_COLUMNS)
    log_preview(logger, "first clean rows", clean_events, _PREVIEW_ROWS)
    return clean_events


def flatten_readable_files(spark: SparkSession, layout: Layout) -> DataFrame:
    """Flatten all readable lake files, skipping corrupt ones, and return a per-file load report.

    The report includes the ``error`` for each unreadable file and is also saved as ``lake_load_report``.
    """
    errors = damage.find_read_errors(spark, layout.lake)
    for key, error in errors.items():
        if error:
            logger.error("%s%s is unreadable: %s", key, hours.LANDED_SUFFIX, error)
    load_stats = (
        flatten_lake(spark, layout, [key for key, error in errors.items() if not error])
        .groupBy("folder")
        .agg(
            count("*").alias("rows_loaded"),
            count_distinct("event_id").alias("distinct_ids"),
        )
    )
    file_errors = pa.table(
        {
            "file_name": [key + hours.LANDED_SUFFIX for key in errors],
            "error": list(errors.values()),
        }
    )
    status = when(isnull("error"), "loaded").otherwise("unreadable")
    report = (
        spark.createDataFrame(file_errors, "file_name string, error string")
        .withColumn("folder", clean_folder_name())
        .join(load_stats, "folder", "left")
        .select(
            "file_name", status.alias("status"), "rows_loaded", "distinct_ids", "error"
        )
        .fillna(0)
    )
    return Table(spark, layout.table_path("lake_load_report")).replace(report).read()
