"""Maintain the main watch count table.

For each repository name, the table stores the watch count from the latest merged hour in which it had
any watches. Each merge commits a full new table version along with the list of hours merged so far.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from forgepulse import schemas
from forgepulse.actions import log_preview
from forgepulse.functions import hours
from forgepulse.layout import Layout
from forgepulse.operators import upsert
from forgepulse.operators.ranking import order_by_count_desc, with_stored_positions
from forgepulse.plans.landing import land_archive
from forgepulse.sources import lake, partitions
from forgepulse.sources.counts import read_counts
from forgepulse.sources.table import Table

logger = logging.getLogger(__name__)

_PREVIEW_ROWS = 20


def get_main_table(spark: SparkSession, layout: Layout) -> Table:
    return Table(spark, layout.table_path(layout.watch_table), schemas.WATCH_TABLE)


def get_opening_table(spark: SparkSession, layout: Layout) -> Table:
    """Return the table of baseline counts from before any merge.

    A repository name reverts to its baseline count if all its hours are rolled back.
    """
    return Table(
        spark, layout.table_path(f"{layout.watch_table}_opening"), schemas.WATCH_TABLE
    )


def get_staging_table(spark: SparkSession, layout: Layout) -> Table:
    return Table(
        spark, layout.table_path(f"{layout.watch_table}_staging"), schemas.WATCH_TABLE
    )


def run_hourly(
    spark: SparkSession, layout: Layout, run_time: datetime, missing_ok: bool = False
) -> DataFrame:
    """Ingest, count and merge the target hour for ``run_time``, and return the main table.

    Raises ``FileNotFoundError`` if the hour's file is missing. With ``missing_ok``, logs a warning
    instead and leaves the hour for a backfill.
    """
    hour_key = hours.target_hour_key(run_time)
    if hour_key in partitions.list_hour_keys(spark, layout.archive):
        return ingest_and_merge(spark, layout, [hour_key])
    message = f"{hour_key}{hours.ARCHIVE_SUFFIX} is not in {layout.archive}"
    if not missing_ok:
        raise FileNotFoundError(message)
    logger.warning(message)
    return get_main_table(spark, layout).create_if_absent().read()


def backfill(
    spark: SparkSession,
    layout: Layout,
    first: datetime,
    last: datetime,
    hours_per_commit: int = 24,
) -> DataFrame:
    """Backfill pending hours from ``first`` through ``last``, and return the main table.

    Hours are processed in batches of ``hours_per_commit``, in parallel within each batch. A restart
    skips hours that the table has already recorded as merged.
    """
    table = get_main_table(spark, layout).create_if_absent()
    pending_hours = (
        partitions.list_hour_keys(spark, layout.archive) - table.version().inputs
    )
    target_hours = sorted(
        (hour for hour in pending_hours if hours.is_hour_in_range(hour, first, last)),
        key=hours.start_of,
    )
    for offset in range(0, len(target_hours), hours_per_commit):
        ingest_and_merge(
            spark, layout, target_hours[offset : offset + hours_per_commit]
        )
    return table.read()


def rebuild(spark: SparkSession, layout: Layout) -> DataFrame:
    """Populate the main table from all lake hours in one pass, creating the table if needed."""
    landed_events = lake.read_lake(spark, layout.lake)
    hour_keys = partitions.list_hour_keys(
        spark, layout.lake
    ) or partitions.collect_hour_keys(landed_events)
    return publish_and_merge(upsert.count_watches(landed_events), layout, hour_keys)


def stage(counts: DataFrame, layout: Layout) -> DataFrame:
    """Overwrite the staging table with the latest hourly count per repository name, and return the staged rows."""
    return (
        get_staging_table(counts.sparkSession, layout)
        .replace(upsert.get_latest_counts(counts))
        .read()
    )


def merge(staged_counts: DataFrame, layout: Layout) -> DataFrame:
    """Atomically upsert counts into the main table and return it. The counts must be unique by name."""
    table = _prepare_main_table(staged_counts.sparkSession, layout)
    return table.update(
        lambda target: upsert.upsert_counts(target, staged_counts)
    ).read()


def publish_counts(
    counts: DataFrame, layout: Layout, hour_keys: Collection[str]
) -> None:
    """Overwrite the given hour partitions with counts in descending order. An hour may span multiple files."""
    sorted_counts = counts.withColumn("hour", hours.file_key()).orderBy(
        "hour", *order_by_count_desc("watch_count", "name")
    )
    partitions.replace_partitions(sorted_counts, layout.counts, "hour", hour_keys)


def read_published_counts(spark: SparkSession, layout: Layout) -> DataFrame:
    """Read all published counts, adding each row's ``position`` within its hour."""
    counts = spark.read.schema(schemas.HOURLY_WATCH_COUNT).parquet(layout.counts)
    return with_stored_positions(counts, within=["file_name"]).drop("hour")


def ingest_and_merge(
    spark: SparkSession, layout: Layout, hour_keys: Collection[str]
) -> DataFrame:
    """Ingest the given archive hours, merge their watch counts, and return the main table."""
    return publish_and_merge(
        upsert.count_watches(land_archive(spark, layout, hour_keys)), layout, hour_keys
    )


def publish_and_merge(
    counts: DataFrame, layout: Layout, hour_keys: Collection[str]
) -> DataFrame:
    """Overwrite the given hours with ``counts``, upsert them into the main table, and return the table.

    When a previously merged hour is reprocessed, repository names no longer in its counts are rolled back.
    """
    spark = counts.sparkSession
    publish_counts(counts, layout, hour_keys)
    published_hours = partitions.list_hour_keys(spark, layout.counts)
    staged_counts = stage(
        read_counts(spark, layout.counts, published_hours.intersection(hour_keys)),
        layout,
    )
    log_preview(
        logger,
        "most watched",
        staged_counts.orderBy(*order_by_count_desc("watch_count", "name")),
        _PREVIEW_ROWS,
    )
    table = _prepare_main_table(spark, layout)
    merged_hours = table.version().inputs
    reprocessed_hours = merged_hours.intersection(hour_keys)

    def apply_merge(target: DataFrame) -> DataFrame:
        if reprocessed_hours:
            history = read_counts(
                spark,
                layout.counts,
                (published_hours & merged_hours) - reprocessed_hours,
            )
            baseline = get_opening_table(spark, layout).read()
            target = upsert.roll_back_hours(
                target,
                map(hours.start_of, reprocessed_hours),
                staged_counts,
                history,
                baseline,
            )
        return upsert.upsert_counts(target, staged_counts)

    table.update(apply_merge, inputs=hour_keys)
    logger.info("merged %d hours into %s", len(hour_keys), layout.watch_table)
    return table.read()


def _prepare_main_table(spark: SparkSession, layout: Layout) -> Table:
    """Return the main table, saving its baseline counts before the first merge can overwrite them."""
    main_table = get_main_table(spark, layout).create_if_absent()
    opening_table = get_opening_table(spark, layout)
    if not opening_table.exists():
        opening_table.replace(main_table.read().filter("source_hour IS NULL"))
    return main_table
