"""Restore a deployment from a snapshot, to migrate from another system or test a job.

The event and watch count tables reference the snapshot's files in place, so appending to them does
not require copying their history.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import SparkSession
from pyspark.sql.functions import coalesce, col, lit

from forgepulse.functions import hours, utc
from forgepulse.layout import Layout
from forgepulse.plans.event_table import get_event_table
from forgepulse.plans.watch_counts import get_main_table, get_opening_table
from forgepulse.sources import archive, partitions, snapshot


def archive_files(
    spark: SparkSession,
    folder: str,
    layout: Layout,
    hour_keys: Collection[str] | None = None,
) -> None:
    """Write the snapshot's raw lines for the given hours (default: all) as hourly gzip files."""
    lines = snapshot.read(spark, folder, "archive_lines")
    if hour_keys is not None:
        lines = lines.filter(
            col("file_name").isin([key + hours.ARCHIVE_SUFFIX for key in hour_keys])
        )
    archive.write_lines(lines, layout.archive)


def lake_files(spark: SparkSession, folder: str, layout: Layout) -> None:
    """Write the snapshot's landed events to the lake, partitioned by hour."""
    landed_events = snapshot.read(spark, folder, "landed_events")
    partitions.overwrite_hours(
        partitions.rebalance(landed_events, "file_name"), layout.lake
    )


def event_table(spark: SparkSession, folder: str, layout: Layout) -> None:
    get_event_table(spark, layout).adopt(snapshot.path(folder, "activity_events"))


def event_table_by_hour(spark: SparkSession, folder: str, layout: Layout) -> None:
    """Copy the snapshot's events into the event table with at most one hour per file, simulating hourly appends."""
    hour = coalesce(utc.hour_of_day("created_at"), lit(0))
    table = get_event_table(spark, layout).create_if_absent()
    table.commit(
        table.stage(
            snapshot.read_events(spark, folder).repartitionById(24, hour),
            as_partitioned=True,
        )
    )


def count_table(spark: SparkSession, folder: str, layout: Layout) -> None:
    for table in (get_opening_table(spark, layout), get_main_table(spark, layout)):
        table.adopt(snapshot.path(folder, "watch_counts"))


RESTORE_FUNCTIONS = {
    "events": event_table,
    "counts": count_table,
    "archive": archive_files,
    "lake": lake_files,
}
