"""Ingesting raw hourly files and maintaining the lake."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json

from forgepulse.analytics import lake_health, payloads
from forgepulse.plans import cleaning, compaction, landing, restore
from forgepulse.queries import workspace
from forgepulse.queries.sql_parts import (
    EVENT_COLUMNS,
    EVENTS_CTE,
    FILE_HOUR,
    JSON_KIND,
    LANDED_CTE,
    LINES_CTE,
)
from forgepulse.sources import lake, snapshot


def archive_landing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest every hourly file as nested Parquet, quarantine invalid lines, and return the landed events."""
    layout = workspace.create_from_snapshot(spark, folder, restore.archive_files)
    nested_fields = ("actor.id", "actor.login", "repo.id", "repo.name", "org.login")
    return landing.land_archive(spark, layout).select(
        "file_name",
        "id",
        "type",
        *[col(path).alias(path.replace(".", "_")) for path in nested_fields],
        from_json("payload", "action string")["action"].alias("payload_action"),
        "public",
        "created_at",
    )


ARCHIVE_LANDING_JOB_SQL = f"""
WITH {LINES_CTE}
SELECT replace(file_name, '.gz', '.parquet') AS file_name, event_id AS id, event_type AS type, actor_id, actor_login,
       repo_id, repo_name, doc->>'$.org.login' AS org_login, doc->>'$.payload.action' AS payload_action,
       (doc->>'public')::BOOLEAN AS public, date_trunc('millisecond', exact_time) AS created_at
FROM good
"""


def archive_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid lines and return them unmodified with their rejection reasons."""
    rejected = landing.quarantine_bad_lines(
        snapshot.read(spark, folder, "archive_lines"), workspace.create_empty(spark)
    )
    return rejected.select("line_id", "file_name", "reason", "line")


ARCHIVE_QUARANTINE_SQL = f"WITH {LINES_CTE} SELECT line_id, file_name, reason, line FROM judged WHERE reason IS NOT NULL"


def archive_strict_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest only the hourly files with no invalid lines and report the status of every file."""
    return landing.land_valid_files(
        snapshot.read(spark, folder, "archive_lines"), workspace.create_empty(spark)
    )


ARCHIVE_STRICT_LANDING_SQL = f"""
WITH {LINES_CTE}
SELECT file_name, if(count(reason) > 0, 'failed', 'landed') AS status, count(line_id) AS line_count,
       count(reason) AS bad_lines, min(line_id) FILTER (reason IS NOT NULL) AS first_bad_line,
       if(count(reason) > 0, 0, count(line_id)) AS landed_rows
FROM (SELECT DISTINCT file_name FROM archive_lines) LEFT JOIN judged USING (file_name)
GROUP BY file_name
"""


def archive_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report the keys and JSON types in the raw files and flag drift from the declared schema."""
    return lake_health.detect_schema_drift(
        snapshot.read(spark, folder, "archive_lines")
    )


ARCHIVE_SCHEMA_DRIFT_SQL = f"""
WITH {LINES_CTE},
top_level AS (SELECT line_id, file_name, member.key AS path, member.value FROM objects, json_each(doc) member),
members AS (
    SELECT * FROM top_level
    UNION ALL
    SELECT line_id, file_name, t.path || '.' || member.key, member.value FROM top_level t, json_each(t.value) member
    WHERE t.path IN ('actor', 'repo', 'org') AND json_type(t.value) = 'OBJECT')
SELECT path, {JSON_KIND} AS kind, count(DISTINCT line_id) AS line_count, count(DISTINCT file_name) AS file_count,
       arg_min(file_name, {FILE_HOUR}) AS first_file,
       path IN ('id', 'type', 'actor', 'repo', 'payload', 'public', 'created_at', 'org',
                'actor.id', 'actor.login', 'repo.id', 'repo.name', 'org.id', 'org.login') AS declared
FROM members GROUP BY path, kind
"""


def payload_schema_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the merged payload schema for each event type."""
    return payloads.payload_schemas(snapshot.read(spark, folder, "landed_events"))


PAYLOAD_SCHEMA_BY_TYPE_SQL = rf"""
WITH RECURSIVE used AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, type AS event_type, payload, count(*) OVER (PARTITION BY type) AS total
    FROM landed_events WHERE json_valid(payload) AND regexp_matches(payload, '^\s*[{{]')),
members AS (
    SELECT row_id, event_type, total, member.key AS path, member.value FROM used, json_each(payload) member
    UNION ALL
    SELECT row_id, event_type, total, m.path || '.' || member.key, member.value
    FROM members m, json_each(m.value) member WHERE json_type(m.value) = 'OBJECT'),
counted AS (
    SELECT event_type, path, {JSON_KIND} AS kind, count(DISTINCT row_id) AS row_count, row_count / total AS share
    FROM members GROUP BY event_type, path, kind, total)
SELECT *, count(*) FILTER (kind <> 'null') OVER (PARTITION BY event_type, path) > 1 AS conflict FROM counted
"""


def flatten_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each landed file into its own output directory and read the results back."""
    return cleaning.flatten_lake(
        spark, workspace.create_with_snapshot_lake(spark, folder)
    )


FLATTEN_LANDED_FILES_SQL = f"""
WITH {LANDED_CTE} SELECT 'repo_activity_' || replace(file_name, '.json.parquet', '') AS folder, {EVENT_COLUMNS} FROM landed
"""


def lake_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Report each landed file's row count, time range and number of rows outside the file's hour."""
    return lake_health.file_inventory(snapshot.read(spark, folder, "landed_events"))


LAKE_FILE_INVENTORY_SQL = f"""
SELECT file_name, file_hour, count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
       min(created_at) AS first_at, max(created_at) AS last_at, count(*) FILTER (created_at < file_hour) AS late_rows,
       count(*) FILTER (created_at >= file_hour + INTERVAL 1 HOUR) AS early_rows,
       count(*) FILTER (created_at IS NULL) AS untimed_rows
FROM (SELECT *, {FILE_HOUR} AS file_hour FROM landed_events) GROUP BY ALL
"""


def missing_hour_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find the hour ranges missing from both the lake and the event table."""
    landed = snapshot.read(spark, folder, "landed_events")
    events = snapshot.read_events(spark, folder)
    return lake_health.find_missing_hours(landed, events)


MISSING_HOUR_FILES_SQL = f"""
WITH {EVENTS_CTE}, {LANDED_CTE},
covered AS (SELECT file_hour AS hour_start FROM landed UNION SELECT date_trunc('hour', created_at) FROM events),
every AS (SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM covered),
missing AS (
    SELECT hour_start, hour_start - to_hours(row_number() OVER (ORDER BY hour_start)) AS run
    FROM every ANTI JOIN covered USING (hour_start))
SELECT min(hour_start) AS first_hour, max(hour_start) AS last_hour, count(*) AS hour_count,
       strftime(first_hour, '%Y-%m-%d-%-H.json.gz') AS first_file, first_hour + INTERVAL 2 HOUR AS run_due
FROM missing GROUP BY run
"""


def event_lateness_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distribution of event arrival delays in the lake, in hours."""
    return lake_health.lateness_profile(snapshot.read(spark, folder, "landed_events"))


EVENT_LATENESS_PROFILE_SQL = f"""
WITH {LANDED_CTE}
SELECT hours_late, count(*) AS row_count, count(*) FILTER (event_type = 'WatchEvent') AS watch_rows,
       sum(row_count) OVER (ORDER BY hours_late) / sum(row_count) OVER () AS cumulative_share
FROM landed WHERE created_at IS NOT NULL GROUP BY hours_late
"""


def lake_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the lake, partitioning by event date and hour, and list the resulting partitions."""
    return lake_health.partition_inventory(
        compaction.compact_lake(
            spark, workspace.create_with_snapshot_lake(spark, folder)
        )
    )


LAKE_COMPACTION_SQL = f"""
WITH {LANDED_CTE}
SELECT event_date, hour(created_at)::INT AS event_hour, count(*) AS row_count, count(DISTINCT event_id) AS distinct_ids,
       count(DISTINCT file_name) AS source_files, count(*) FILTER (hours_late IS DISTINCT FROM 0) AS moved_rows
FROM landed GROUP BY ALL
"""


def lake_external_table(spark: SparkSession, folder: str) -> DataFrame:
    """Query an external table over the lake for activity by organisation, event type and payload action."""
    location = snapshot.path(folder, "landed_events")
    table_name = f"lake_{uuid.uuid5(uuid.NAMESPACE_URL, location).hex}"
    return payloads.organisation_actions(
        lake.register_external_table(spark, table_name, location)
    )


LAKE_EXTERNAL_TABLE_SQL = """
SELECT org.login AS org_login, type AS event_type,
       CASE WHEN json_type(doc, '$.action') = 'VARCHAR' THEN doc->>'$.action' END AS action,
       count(*) AS event_count, count(DISTINCT repo.id) AS repo_count, count(DISTINCT actor.id) AS actor_count
FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS doc FROM landed_events) GROUP BY ALL
"""
