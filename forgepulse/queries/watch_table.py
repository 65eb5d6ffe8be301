"""Queries that aggregate hourly watch counts and maintain the main count table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from forgepulse.functions import hours
from forgepulse.operators import upsert
from forgepulse.plans import count_files, restore, watch_counts
from forgepulse.queries import workspace
from forgepulse.queries.sql_parts import ACCEPTED_COUNTS_CTE, LANDED_CTE, LINES_CTE
from forgepulse.sources import partitions, snapshot

RUN_TIME = datetime(2025, 3, 31, 11, 20)
STAGED_FILE = "2025-01-05-9.parquet"
PAST_HOUR = datetime(2025, 1, 5, 10)


def _read_count_files_and_main(
    spark: SparkSession, snapshot_dir: str
) -> tuple[DataFrame, DataFrame]:
    return snapshot.read(spark, snapshot_dir, "watch_batches"), snapshot.read(
        spark, snapshot_dir, "watch_counts"
    )


def hourly_watch_job(
    spark: SparkSession, snapshot_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Ingest the target hour for ``run_time``, count its watches, and return the main table after the merge."""
    layout = workspace.create_from_snapshot(spark, snapshot_dir, restore.count_table)
    restore.archive_files(
        spark, snapshot_dir, layout, [hours.target_hour_key(run_time)]
    )
    return watch_counts.run_hourly(spark, layout, run_time, missing_ok=True).select(
        "name", "watch_count"
    )


HOURLY_WATCH_JOB_SQL = f"""
WITH {LINES_CTE},
counted AS (
    SELECT repo_name AS name, count(*) AS watches FROM good
    WHERE file_hour = date_trunc('hour', TIMESTAMP '{RUN_TIME}' - INTERVAL 2 HOUR)
      AND event_type = 'WatchEvent' AND repo_name IS NOT NULL GROUP BY ALL)
SELECT name, coalesce(watches, watch_count) AS watch_count FROM watch_counts FULL JOIN counted USING (name)
"""


def watch_backfill_job(
    spark: SparkSession,
    snapshot_dir: str,
    first: datetime = datetime.min,
    last: datetime = datetime.max,
) -> DataFrame:
    """Backfill pending hourly files and return the main table with the source file of each count."""
    layout = workspace.create_from_snapshot(
        spark, snapshot_dir, restore.count_table, restore.archive_files
    )
    merged_df = watch_counts.backfill(spark, layout, first, last)
    return merged_df.select(
        "name", "watch_count", hours.archive_name("source_hour").alias("source_file")
    )


WATCH_BACKFILL_JOB_SQL = f"""
WITH {LINES_CTE},
newest AS (
    SELECT repo_name AS name, file_name, count(*) AS watches FROM good
    WHERE event_type = 'WatchEvent' AND repo_name IS NOT NULL GROUP BY name, file_name, file_hour
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY file_hour DESC) = 1)
SELECT name, coalesce(watches, watch_count) AS watch_count, file_name AS source_file
FROM watch_counts FULL JOIN newest USING (name)
"""


def watch_table_rebuild(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Rebuild the main table from scratch using only the lake."""
    return watch_counts.rebuild(
        spark, workspace.create_with_snapshot_lake(spark, snapshot_dir)
    ).select("name", "watch_count")


WATCH_TABLE_REBUILD_SQL = f"""
WITH {LANDED_CTE}
SELECT repo_name AS name, count(*) AS watch_count FROM landed
WHERE event_type = 'WatchEvent' AND repo_name IS NOT NULL GROUP BY name, file_hour
QUALIFY row_number() OVER (PARTITION BY name ORDER BY file_hour DESC) = 1
"""


def hourly_watch_counts(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Publish watch counts per repository for each landed hour, in descending order, and read them back."""
    layout = workspace.create_empty(spark)
    landed_df = snapshot.read(spark, snapshot_dir, "landed_events")
    watch_counts.publish_counts(
        upsert.count_watches(landed_df), layout, partitions.collect_hour_keys(landed_df)
    )
    return watch_counts.read_published_counts(spark, layout)


HOURLY_WATCH_COUNTS_SQL = """
SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY watch_count DESC, name) AS position
FROM (SELECT file_name, repo.name AS name, count(*) AS watch_count FROM landed_events
      WHERE type = 'WatchEvent' GROUP BY ALL)
"""


def staging_validation(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Check each count file for null and duplicate names, and count the rows a merge would update or insert."""
    return count_files.validate_count_files(
        *_read_count_files_and_main(spark, snapshot_dir), workspace.create_empty(spark)
    )


STAGING_VALIDATION_SQL = """
SELECT file_name, count(*) AS row_count, count(*) FILTER (name IS NULL) AS null_names,
       count(DISTINCT name) FILTER (copies > 1) AS repeated_names,
       count(name) FILTER (copies = 1 AND main.watch_count IS NOT NULL) AS would_update,
       count(name) FILTER (copies = 1 AND main.watch_count IS NULL) AS would_insert,
       null_names + repeated_names = 0 AS is_valid
FROM (SELECT *, count(*) OVER (PARTITION BY file_name, name) AS copies FROM watch_batches)
LEFT JOIN watch_counts main USING (name) GROUP BY file_name
"""


def watch_upsert(
    spark: SparkSession, snapshot_dir: str, file_name: str = STAGED_FILE
) -> DataFrame:
    """Upsert one count file into the main table and report which names were updated, inserted or kept."""
    counts_df = snapshot.read(spark, snapshot_dir, "watch_batches")
    return count_files.merge_file(
        counts_df,
        file_name,
        workspace.create_from_snapshot(spark, snapshot_dir, restore.count_table),
    )


WATCH_UPSERT_SQL = f"""
WITH {ACCEPTED_COUNTS_CTE}, staged AS (SELECT * FROM accepted WHERE file_name = '{STAGED_FILE}')
SELECT name, coalesce(staged.watch_count, main.watch_count) AS watch_count, main.watch_count AS old_count,
       CASE WHEN main.name IS NULL THEN 'inserted' WHEN staged.name IS NULL THEN 'kept' ELSE 'updated' END AS action
FROM watch_counts main FULL JOIN staged USING (name)
"""


def watch_accumulate(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compute running watch totals, adding each count file exactly once."""
    return count_files.accumulate(
        *_read_count_files_and_main(spark, snapshot_dir), workspace.create_empty(spark)
    )


WATCH_ACCUMULATE_SQL = f"""
WITH {ACCEPTED_COUNTS_CTE}
SELECT name, sum(watch_count)::BIGINT AS watch_count, count(file_name) AS hours_added
FROM (FROM accepted UNION ALL BY NAME FROM watch_counts) GROUP BY name
"""


def watch_change_log(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the change log from merging the hourly count files into the main table in chronological order."""
    return count_files.write_change_log(
        *_read_count_files_and_main(spark, snapshot_dir), workspace.create_empty(spark)
    )


WATCH_CHANGE_LOG_SQL = f"""
WITH {ACCEPTED_COUNTS_CTE},
states AS (
    SELECT name, file_hour AS changed_at,
           lag(watch_count) OVER (PARTITION BY name ORDER BY file_hour NULLS FIRST) AS old_count,
           watch_count AS new_count
    FROM (FROM accepted UNION ALL BY NAME FROM watch_counts))
SELECT *, lead(changed_at) OVER (PARTITION BY name ORDER BY changed_at) AS valid_to
FROM states WHERE changed_at IS NOT NULL AND old_count IS DISTINCT FROM new_count
"""


def watch_counts_at_hour(
    spark: SparkSession, snapshot_dir: str, hour: datetime = PAST_HOUR
) -> DataFrame:
    """Reconstruct the main table from the change log as of ``hour``, including that hour's merge."""
    initial_counts_df = snapshot.read(spark, snapshot_dir, "watch_counts")
    return count_files.counts_as_of(
        watch_change_log(spark, snapshot_dir), initial_counts_df, hour
    )


WATCH_COUNTS_AT_HOUR_SQL = f"""
WITH {ACCEPTED_COUNTS_CTE}
SELECT name, first(watch_count ORDER BY file_hour DESC) AS watch_count
FROM (FROM accepted WHERE file_hour <= TIMESTAMP '{PAST_HOUR}' UNION ALL BY NAME FROM watch_counts) GROUP BY name
"""
