"""Correcting already processed hours from redelivered files or individually repaired lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from forgepulse.functions import hours
from forgepulse.functions.events import is_watch
from forgepulse.operators import upsert
from forgepulse.operators.joins import lookup_join
from forgepulse.plans import corrections, landing, restore, watch_counts
from forgepulse.queries import workspace
from forgepulse.queries.sql_parts import (
    FILE_HOUR,
    LINES_CTE,
    build_line_validation_ctes,
)
from forgepulse.sources import archive, lake, partitions, snapshot
from forgepulse.sources.counts import read_counts
from forgepulse.sources.scratch import materialize

_GOOD_AGAIN = (
    f"good_again AS (WITH {build_line_validation_ctes('redelivered_lines')} FROM good)"
)


def archive_redelivery_job(spark: SparkSession, folder: str) -> DataFrame:
    """Process all hourly files, apply the redelivered ones, and compare the main table before and after."""
    layout = workspace.create_from_snapshot(
        spark, folder, restore.count_table, restore.archive_files
    )
    redelivery_layout = workspace.create_empty(spark)
    counts_before = watch_counts.ingest_and_merge(
        spark, layout, partitions.list_hour_keys(spark, layout.archive)
    )
    archive.write_lines(
        snapshot.read(spark, folder, "redelivered_lines"), redelivery_layout.archive
    )
    counts_after = corrections.process_redelivery(
        spark, layout, redelivery_layout.archive
    )
    return (
        counts_before.select("name", col("watch_count").alias("old_count"))
        .join(counts_after, "name", "full")
        .select(
            "name",
            "old_count",
            "watch_count",
            hours.archive_name("source_hour").alias("source_file"),
        )
    )


ARCHIVE_REDELIVERY_JOB_SQL = f"""
WITH {LINES_CTE}, {_GOOD_AGAIN},
states AS (
    SELECT 'before' AS state, * FROM good
    UNION ALL SELECT 'after', * FROM good WHERE file_name NOT IN (SELECT file_name FROM redelivered_lines)
    UNION ALL SELECT 'after', * FROM good_again),
newest AS (
    SELECT state, repo_name AS name, file_name, count(*) AS watches FROM states
    WHERE event_type = 'WatchEvent' AND repo_name IS NOT NULL GROUP BY state, name, file_name, file_hour
    QUALIFY row_number() OVER (PARTITION BY state, name ORDER BY file_hour DESC) = 1)
SELECT name, coalesce(earlier.watches, opening.watch_count) AS old_count,
       coalesce(later.watches, opening.watch_count) AS watch_count, later.file_name AS source_file
FROM watch_counts opening
FULL JOIN (FROM newest WHERE state = 'before') earlier USING (name)
FULL JOIN (FROM newest WHERE state = 'after') later USING (name)
"""


def quarantine_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Process all lines, replay repairs, and report each quarantined line's repair status and resulting counts."""
    layout = workspace.create_from_snapshot(spark, folder, restore.count_table)
    lines = snapshot.read(spark, folder, "archive_lines")
    hour_keys = partitions.collect_hour_keys(lines)
    landed = landing.land_lines(
        partitions.rebalance(lines, "file_name"), layout, hour_keys
    )
    watch_counts.publish_and_merge(upsert.count_watches(landed), layout, hour_keys)
    quarantined = materialize(
        landing.read_quarantined_lines(spark, layout).select("line_id", "file_name")
    )
    # Line IDs are unique across a snapshot's files, so the ID alone identifies each replacement's target file.
    replacements = snapshot.read(spark, folder, "redelivered_lines").drop("file_name")
    replacements = lookup_join(
        replacements,
        quarantined.toDF("replaces_line_id", "file_name"),
        "replaces_line_id",
    )
    corrections.replay_quarantine(replacements, layout)

    hour = hours.file_key().alias("hour")
    repairs = corrections.read_landed_repairs(spark, layout).select(
        col("repaired_line_id").alias("line_id"),
        lit(True).alias("repaired"),
        col("id").alias("event_id"),
        when(is_watch("type"), col("repo.name")).alias("name"),
    )
    file_row_counts = (
        lake.read_lake(spark, layout.lake)
        .groupBy(hour)
        .agg(count("*").alias("file_rows"))
    )
    hourly_counts = read_counts(spark, layout.counts).select(
        hour, "name", col("watch_count").alias("hour_count")
    )
    main_counts = (
        watch_counts.get_main_table(spark, layout)
        .read()
        .select("name", col("watch_count").alias("main_count"))
    )
    return (
        lookup_join(
            quarantined.select("*", hour).join(repairs, "line_id", "left"),
            file_row_counts,
            "hour",
            "left",
        )
        .join(hourly_counts, ["hour", "name"], "left")
        .join(main_counts, "name", "left")
        .select(
            "line_id",
            "file_name",
            "repaired",
            "event_id",
            "name",
            "file_rows",
            "hour_count",
            "main_count",
        )
        .fillna({"repaired": False, "file_rows": 0})
    )


QUARANTINE_REPLAY_SQL = f"""
WITH {LINES_CTE}, {_GOOD_AGAIN},
quarantined AS (SELECT line_id, file_name FROM judged WHERE reason IS NOT NULL),
repairs AS (
    SELECT quarantined.*, event_id, if(event_type = 'WatchEvent', repo_name, NULL) AS name
    FROM good_again JOIN redelivered_lines offer USING (line_id)
    JOIN quarantined ON replaces_line_id = quarantined.line_id
    QUALIFY row_number() OVER (PARTITION BY replaces_line_id ORDER BY offer.line_id DESC) = 1),
lake AS (
    SELECT file_name, if(event_type = 'WatchEvent', repo_name, NULL) AS name FROM good
    UNION ALL SELECT file_name, name FROM repairs),
hourly AS (SELECT file_name, name, count(*) AS hour_count FROM lake GROUP BY ALL),
main AS (SELECT name, arg_max(hour_count, {FILE_HOUR}) AS main_count FROM hourly GROUP BY name)
SELECT line_id, file_name, repairs.line_id IS NOT NULL AS repaired, event_id, name, coalesce(n, 0) AS file_rows,
       hour_count, main_count
FROM quarantined LEFT JOIN repairs USING (line_id, file_name)
LEFT JOIN (SELECT file_name, count(*) AS n FROM lake GROUP BY ALL) USING (file_name)
LEFT JOIN hourly USING (file_name, name) LEFT JOIN main USING (name)
"""
