"""Ingest raw hourly archive files into the lake."""

from __future__ import annotations

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    isnull,
    lit,
    when,
)

from forgepulse import schemas
from forgepulse.actions import run_concurrently
from forgepulse.functions import hours
from forgepulse.layout import Layout
from forgepulse.sources import archive, lake, partitions
from forgepulse.sources.scratch import materialize

logger = logging.getLogger(__name__)


def land_archive(
    spark: SparkSession, layout: Layout, hour_keys: Collection[str] | None = None
) -> DataFrame:
    """Ingest the given archive hours (default: all), quarantine invalid lines, and return the landed events."""
    target_hour_keys = (
        partitions.list_hour_keys(spark, layout.archive)
        if hour_keys is None
        else hour_keys
    )
    return land_lines(
        archive.read_lines(spark, layout.archive, hour_keys), layout, target_hour_keys
    )


def land_lines(
    lines: DataFrame, layout: Layout, hour_keys: Collection[str]
) -> DataFrame:
    """Parse lines, overwrite the given hours in the lake and quarantine, and return the landed events."""
    spark = lines.sparkSession
    with archive.cache_parsed_lines(lines) as parsed:
        run_concurrently(
            spark,
            lambda: lake.write_lake(
                archive.good_events(parsed), layout.lake, hour_keys
            ),
            lambda: quarantine(archive.bad_lines(parsed), layout, hour_keys),
        )
    return lake.read_lake(
        spark,
        layout.lake,
        partitions.list_hour_keys(spark, layout.lake).intersection(hour_keys),
    )


def quarantine_bad_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Quarantine invalid lines without writing to the lake, and return all quarantined lines with their reasons."""
    quarantine(
        archive.bad_lines(archive.parse_lines(lines)),
        layout,
        partitions.collect_hour_keys(lines),
    )
    return read_quarantined_lines(lines.sparkSession, layout)


def quarantine(
    rejected_lines: DataFrame, layout: Layout, hour_keys: Collection[str]
) -> None:
    """Overwrite the quarantine partitions for the given hours with the rejected lines."""
    observation = Observation()
    observed_lines = rejected_lines.observe(observation, count("*").alias("lines"))
    partitions.overwrite_hours(observed_lines, f"{layout.quarantine}/lines", hour_keys)
    if line_count := observation.get.get("lines"):
        logger.warning("%d bad lines are in quarantine for these hours", line_count)


def read_quarantined_lines(spark: SparkSession, layout: Layout) -> DataFrame:
    return (
        spark.read.schema(schemas.REJECTED_LINE)
        .parquet(f"{layout.quarantine}/lines")
        .drop("hour")
    )


def land_valid_files(lines: DataFrame, layout: Layout) -> DataFrame:
    """Ingest only files with no invalid lines, and return a status row for each file.

    ``lines`` must have a ``line_id`` column that orders lines within a file. All files are validated before
    any write, so no rows from a failed file reach the lake. Rows from its earlier deliveries are removed too.
    """
    with archive.cache_parsed_lines(lines) as parsed:
        line_counts = parsed.groupBy("file_name").agg(
            count_if(archive.is_bad_line() | isnull("reason")).alias("line_count")
        )
        errors_by_file = archive.bad_lines(parsed).groupBy("file_name")
        errors_by_file = errors_by_file.agg(
            count("*").alias("bad_lines"), F.min("line_id").alias("first_bad_line")
        )
        file_stats = materialize(
            line_counts.join(errors_by_file, "file_name", "left").fillna(
                0, ["bad_lines"]
            )
        )
        file_stats_rows = file_stats.collect()
        hour_keys = {hours.hour_key_from_path(row.file_name) for row in file_stats_rows}
        failed_files = [row for row in file_stats_rows if row.bad_lines]
        valid_lines = parsed.filter(
            ~col("file_name").isin([row.file_name for row in failed_files])
        )
        lake.write_lake(
            partitions.rebalance(archive.good_events(valid_lines), "file_name"),
            layout.lake,
            hour_keys,
        )
    for row in failed_files:
        logger.error(
            "%s not landed: %d bad lines, first at %d",
            row.file_name,
            row.bad_lines,
            row.first_bad_line,
        )

    return file_stats.join(
        _count_lake_rows(lines.sparkSession, layout, hour_keys), "file_name", "left"
    ).select(
        "file_name",
        when(col("bad_lines") > 0, "failed").otherwise("landed").alias("status"),
        "line_count",
        "bad_lines",
        "first_bad_line",
        coalesce("count", lit(0)).alias("landed_rows"),
    )


def _count_lake_rows(
    spark: SparkSession, layout: Layout, hour_keys: set[str]
) -> DataFrame:
    """Return the lake row ``count`` per archive ``file_name`` for the given hours."""
    landed_events = lake.read_lake(
        spark, layout.lake, hour_keys & partitions.list_hour_keys(spark, layout.lake)
    )
    return landed_events.groupBy(
        concat(hours.file_key(), lit(hours.ARCHIVE_SUFFIX)).alias("file_name")
    ).count()
