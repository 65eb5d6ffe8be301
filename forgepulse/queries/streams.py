"""Queries that run the streaming jobs by replaying a snapshot as a file stream."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from forgepulse.functions.events import WATCH
from forgepulse.layout import Layout
from forgepulse.plans import event_table, reports, restore
from forgepulse.queries import workspace
from forgepulse.queries.sql_parts import (
    EVENT_COLUMNS,
    EVENTS_CTE,
    LANDED_CTE,
    LINES_CTE,
    VERSION_ORDER,
)
from forgepulse.sources import partitions
from forgepulse.streaming import closed_hours, counts, events

_BATCHES = 3

# Example of a user-supplied Spark SQL query against a deployment's tables.
WATCHES_AT_EVERY_STAGE = """
SELECT repo_name, max(main_count) AS main_count, count_if(stage = 'table') AS table_watches,
       count_if(stage = 'lake') AS lake_watches, count_if(stage = 'timely') AS timely_watches,
       count_if(stage = 'late') AS late_watches
FROM (
    SELECT name AS repo_name, 'main' AS stage, watch_count AS main_count FROM watch_counts
    UNION ALL SELECT repo_name, 'table', NULL FROM activity_events WHERE event_type = :watch
    UNION ALL SELECT repo.name, 'lake', NULL FROM landed_events WHERE type = :watch
    UNION ALL SELECT repo_name, 'timely', NULL FROM timely_events WHERE event_type = :watch
    UNION ALL SELECT repo_name, 'late', NULL FROM late_events WHERE event_type = :watch)
WHERE repo_name IS NOT NULL GROUP BY repo_name
"""


def _compute_batch_size(pending: Collection) -> int:
    """Return the batch size that splits the pending items into ``_BATCHES`` micro-batches, or 1 for small inputs."""
    return -(-len(pending) // _BATCHES) if len(pending) > (_BATCHES - 1) ** 2 else 1


def _prepare_lake_replay(
    spark: SparkSession, snapshot_dir: str, *restore_fns: workspace.RestoreFunction
) -> tuple[Layout, int]:
    layout = workspace.create_from_snapshot(
        spark, snapshot_dir, restore.lake_files, *restore_fns
    )
    return layout, _compute_batch_size(partitions.list_hour_keys(spark, layout.lake))


def stream_archive_ingest(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Stream raw hourly files into a table of flattened events, processing each file exactly once."""
    layout = workspace.create_from_snapshot(spark, snapshot_dir, restore.archive_files)
    batch_size = _compute_batch_size(partitions.list_hour_keys(spark, layout.archive))
    return events.ingest_archive(spark, layout, batch_size).drop("event_date")


STREAM_ARCHIVE_INGEST_SQL = f"WITH {LINES_CTE} SELECT {EVENT_COLUMNS} FROM good"


def stream_hourly_watch_counts(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Incrementally count watches per repository and event hour as files arrive."""
    return counts.watches_by_event_hour(
        spark, *_prepare_lake_replay(spark, snapshot_dir)
    ).drop("event_date")


STREAM_HOURLY_WATCH_COUNTS_SQL = """
SELECT date_trunc('hour', created_at) AS hour_start, repo.name AS name, count(*) AS watch_count
FROM landed_events WHERE type = 'WatchEvent' AND created_at IS NOT NULL GROUP BY ALL
"""


def stream_closed_hour_counts(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Emit each hour's counts once, after a two-hour grace period for late events."""
    return closed_hours.emit_closed_hours(
        spark, *_prepare_lake_replay(spark, snapshot_dir)
    )


def stream_late_events(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the side output of events that arrived more than two hours late."""
    late_df = events.route_late_events(
        spark, *_prepare_lake_replay(spark, snapshot_dir)
    )
    return late_df.select(
        "file_name", "event_id", "event_type", "repo_name", "created_at", "hours_late"
    )


STREAM_LATE_EVENTS_SQL = f"""
WITH {LANDED_CTE} SELECT file_name, event_id, event_type, repo_name, created_at, hours_late FROM landed WHERE hours_late > 2
"""


def stream_dedupe_append(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the events a stream appends to the event table, deduplicated to the first delivery of each new ID."""
    return events.append_new_events(
        spark, *_prepare_lake_replay(spark, snapshot_dir, restore.event_table)
    )


STREAM_DEDUPE_APPEND_SQL = f"""
WITH {LANDED_CTE}
SELECT {EVENT_COLUMNS} FROM landed ANTI JOIN activity_events USING (event_id) WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY file_hour, {VERSION_ORDER}) = 1
"""


def stream_watch_upsert(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Upsert watch counts from a stream of landed hourly files and return the main count table."""
    return counts.merge_watch_counts(
        spark, *_prepare_lake_replay(spark, snapshot_dir, restore.count_table)
    )


STREAM_WATCH_UPSERT_SQL = f"""
WITH {LANDED_CTE},
newest AS (
    SELECT repo_name AS name, file_hour, count(*) AS watches FROM landed
    WHERE event_type = 'WatchEvent' AND repo_name IS NOT NULL GROUP BY name, file_hour
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY file_hour DESC) = 1)
SELECT name, coalesce(watches, watch_count) AS watch_count, file_hour AS source_hour
FROM watch_counts FULL JOIN newest USING (name)
"""


def stream_live_dashboard(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Update daily event type counts and the top ten accounts and repositories as events are appended."""
    layout = workspace.create_from_snapshot(spark, snapshot_dir, restore.event_table)
    table_version = event_table.get_event_table(spark, layout).take_over().version()
    return counts.live_panels(spark, layout, _compute_batch_size(table_version.parts))


STREAM_LIVE_DASHBOARD_SQL = f"""
WITH {EVENTS_CTE}
SELECT event_date, panel,
       row_number() OVER (PARTITION BY event_date, panel ORDER BY count(*) DESC, label)::INT AS position,
       label, count(*) AS count
FROM events UNPIVOT INCLUDE NULLS (label FOR panel IN (event_type AS types, actor_login AS actors, repo_name AS repos))
WHERE created_at IS NOT NULL GROUP BY event_date, panel, label QUALIFY panel = 'types' OR position <= 10
"""


def stream_trending_repos(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Incrementally rank the top repositories by distinct watchers over sliding 24-hour windows."""
    return counts.trending_repos(
        spark, *_prepare_lake_replay(spark, snapshot_dir)
    ).drop("event_date")


STREAM_TRENDING_REPOS_SQL = f"""
WITH {LANDED_CTE},
watched AS (
    SELECT time_bucket(INTERVAL 6 HOUR, created_at) - to_hours(back) AS window_start, repo_name,
           count(DISTINCT actor_id) AS watchers
    FROM landed, (VALUES (0), (6), (12), (18)) steps(back)
    WHERE event_type = 'WatchEvent' AND actor_id IS NOT NULL AND repo_name IS NOT NULL AND created_at IS NOT NULL
    GROUP BY ALL)
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY watchers DESC, repo_name)::INT AS position,
       repo_name, watchers
FROM watched QUALIFY position <= 10
"""


def stored_tables_sql(
    spark: SparkSession, snapshot_dir: str, statement: str = WATCHES_AT_EVERY_STAGE
) -> DataFrame:
    """Run SQL against the batch and streaming tables; by default, count watches per repository at each stage."""
    layout, batch_size = _prepare_lake_replay(
        spark, snapshot_dir, restore.event_table, restore.count_table
    )
    events.route_late_events(spark, layout, batch_size)
    return reports.run_read_only_query(spark, layout, statement, {"watch": WATCH})


STORED_TABLES_SQL_SQL = f"""
WITH {LANDED_CTE},
in_table AS (SELECT repo_name, count(*) AS n FROM activity_events WHERE event_type = 'WatchEvent' GROUP BY ALL),
in_lake AS (
    SELECT repo_name, count(*) AS n, count(*) FILTER (hours_late > 2) AS late FROM landed
    WHERE event_type = 'WatchEvent' GROUP BY ALL)
SELECT repo_name, watch_count AS main_count, coalesce(in_table.n, 0) AS table_watches,
       coalesce(in_lake.n, 0) AS lake_watches, coalesce(in_lake.n - late, 0) AS timely_watches,
       coalesce(late, 0) AS late_watches
FROM (SELECT name AS repo_name, watch_count FROM watch_counts)
FULL JOIN in_table USING (repo_name) FULL JOIN in_lake USING (repo_name) WHERE repo_name IS NOT NULL
"""
