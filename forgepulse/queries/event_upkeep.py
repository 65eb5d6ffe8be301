"""Loading, repairing and auditing the event table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from forgepulse.analytics import table_health
from forgepulse.layout import Layout
from forgepulse.operators.joins import lookup_join
from forgepulse.operators.periods import Period
from forgepulse.plans import compaction, event_table, restore
from forgepulse.queries import workspace
from forgepulse.queries.sql_parts import (
    EVENT_COLUMNS,
    EVENTS_CTE,
    LANDED_CTE,
    NEW_EVENTS_CTE,
    VERSION_ORDER,
)
from forgepulse.sources import snapshot

RELOADED_DAY = date(2025, 3, 28)
COMPACTED = Period(date(2025, 1, 13), date(2025, 3, 27))


def _create_event_workspace(spark: SparkSession, folder: str) -> Layout:
    return workspace.create_with_snapshot_lake(spark, folder, restore.event_table)


def clean_events_job(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the lake, append deduplicated new events, and return the full event table."""
    layout = _create_event_workspace(spark, folder)
    event_table.load_lake(spark, layout)
    return event_table.get_event_table(spark, layout).read().drop("event_date")


CLEAN_EVENTS_JOB_SQL = f"""
WITH {EVENTS_CTE}, {LANDED_CTE}, {NEW_EVENTS_CTE}
SELECT {EVENT_COLUMNS} FROM events UNION ALL SELECT {EVENT_COLUMNS} FROM new_events
"""


def clean_events_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Resume an interrupted load and report each landed file's prior load state and row counts."""
    return event_table.resume_load(spark, _create_event_workspace(spark, folder))


CLEAN_EVENTS_RESUME_SQL = f"""
WITH {LANDED_CTE},
marked AS (
    SELECT file_name, CASE
        WHEN event_id IS NULL THEN 'rejected'
        WHEN row_number() OVER (PARTITION BY event_id ORDER BY file_hour) > 1 THEN 'repeat'
        WHEN event_id IN (SELECT event_id FROM activity_events) THEN 'present'
        ELSE 'appended' END AS fate
    FROM landed),
counted AS (
    SELECT file_name, count(*) AS row_count, count(*) FILTER (fate = 'rejected') AS rejected,
           count(*) FILTER (fate = 'present') AS present, count(*) FILTER (fate = 'appended') AS appended,
           count(*) FILTER (fate = 'repeat') AS repeats
    FROM marked GROUP BY file_name)
SELECT file_name, CASE WHEN appended = 0 THEN 'complete' WHEN present > 0 THEN 'partial' ELSE 'unloaded' END AS state,
       * EXCLUDE (file_name)
FROM counted
"""


def event_table_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the event table, rewriting it with one row per event."""
    return event_table.deduplicate_event_table(
        spark, _create_event_workspace(spark, folder)
    ).drop("event_date")


EVENT_TABLE_DEDUPE_SQL = f"""
WITH {EVENTS_CTE}
SELECT DISTINCT {EVENT_COLUMNS} FROM events
QUALIFY event_id IS NULL OR row_number() OVER (PARTITION BY event_id ORDER BY {VERSION_ORDER}) = 1
"""


def event_table_compaction(
    spark: SparkSession,
    folder: str,
    period: Period = COMPACTED,
    target_bytes: int = compaction.TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact a period's hourly files and report row counts and before/after file counts for every date."""
    layout = workspace.create_from_snapshot(spark, folder, restore.event_table_by_hour)
    table = event_table.get_event_table(spark, layout)
    stats_before = compaction.get_file_stats_by_date(table, table.version().parts)
    events = compaction.compact_events(spark, layout, period, target_bytes)
    stats_after = compaction.get_file_stats_by_date(
        table, table.version().parts
    ).selectExpr("event_date", "files AS files_after")
    occurrence_counts = events.groupBy(*events.columns).count()
    row_counts = occurrence_counts.groupBy("event_date").agg(
        F.sum("count").alias("row_count"), count("*").alias("distinct_rows")
    )
    return lookup_join(
        lookup_join(row_counts, stats_before, "event_date"), stats_after, "event_date"
    ).select(
        "event_date",
        col("event_date")
        .between(period.start, period.end)
        .eqNullSafe(True)
        .alias("chosen"),
        "row_count",
        "distinct_rows",
        col("files").alias("files_before"),
        "files_after",
        col("bytes").alias("bytes_before"),
    )


def event_day_reload(
    spark: SparkSession, folder: str, day: date = RELOADED_DAY
) -> DataFrame:
    """Overwrite one day of the event table from the lake and return the table's hourly row counts."""
    return table_health.hourly_volume(
        event_table.reload_day(spark, _create_event_workspace(spark, folder), day)
    )


EVENT_DAY_RELOAD_SQL = f"""
WITH {EVENTS_CTE}, {LANDED_CTE},
reloaded AS (
    SELECT event_id, created_at FROM events WHERE event_date IS DISTINCT FROM DATE '{RELOADED_DAY}'
    UNION ALL
    SELECT event_id, min(created_at) FROM landed
    WHERE event_date = DATE '{RELOADED_DAY}' AND event_id IS NOT NULL GROUP BY event_id)
SELECT created_at::DATE AS event_date, hour(created_at)::INT AS event_hour, count(*) AS row_count,
       count(DISTINCT event_id) AS distinct_ids
FROM reloaded GROUP BY ALL
"""


def repeat_inflation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much duplicate appends inflate each day's row count."""
    return table_health.repeat_inflation(snapshot.read_events(spark, folder))


REPEAT_INFLATION_REPORT_SQL = f"""
WITH {EVENTS_CTE},
conflicts AS (SELECT event_id FROM (SELECT DISTINCT * FROM events) GROUP BY event_id HAVING count(*) > 1)
SELECT event_date, count(*) AS row_count, count(DISTINCT row({EVENT_COLUMNS})) AS distinct_rows,
       count(DISTINCT event_id) AS distinct_ids, count(*) FILTER (event_id IS NULL) AS null_id_rows,
       count(DISTINCT conflicts.event_id) AS conflicting_ids, row_count / distinct_rows AS inflation
FROM events LEFT JOIN conflicts USING (event_id) GROUP BY event_date
"""


def hourly_load_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Detect hours in the event table with suspected duplicate or partial loads."""
    return table_health.load_anomalies(snapshot.read_events(spark, folder))


HOURLY_LOAD_ANOMALIES_SQL = f"""
WITH {EVENTS_CTE}
SELECT date_trunc('hour', created_at) AS hour_start, count(*) AS row_count, count(DISTINCT event_id) AS distinct_ids,
       median(distinct_ids) OVER (PARTITION BY isodow(hour_start), hour(hour_start)) AS usual_ids,
       CASE WHEN row_count >= 2 * distinct_ids AND distinct_ids >= 3 THEN 'repeated'
            WHEN distinct_ids < least(usual_ids / 2, usual_ids - 4 * sqrt(usual_ids)) THEN 'short' END AS finding
FROM events WHERE event_id IS NOT NULL AND created_at IS NOT NULL GROUP BY hour_start QUALIFY finding IS NOT NULL
"""


def lake_table_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the lake with the event table, counting matching, missing and mismatched events per day."""
    landed = snapshot.read(spark, folder, "landed_events")
    return event_table.reconcile(
        landed, snapshot.read_events(spark, folder), workspace.create_empty(spark)
    )


LAKE_TABLE_RECONCILE_SQL = f"""
WITH {EVENTS_CTE}, {LANDED_CTE},
in_lake AS (
    SELECT event_id, count(*) AS n, min(event_date) AS first_date,
           list_sort(list(DISTINCT to_json(row({EVENT_COLUMNS})))) AS versions
    FROM landed WHERE event_id IS NOT NULL GROUP BY event_id),
in_table AS (
    SELECT event_id, count(*) AS n, min(event_date) AS first_date,
           list_sort(list(DISTINCT to_json(row({EVENT_COLUMNS})))) AS versions
    FROM events WHERE event_id IS NOT NULL GROUP BY event_id)
SELECT least(l.first_date, t.first_date) AS event_date,
       CASE WHEN t.n IS NULL THEN 'lake_only' WHEN l.n IS NULL THEN 'table_only'
            WHEN l.versions = t.versions THEN 'equal' ELSE 'different' END AS status,
       count(*) AS id_count, coalesce(sum(l.n), 0)::BIGINT AS lake_rows, coalesce(sum(t.n), 0)::BIGINT AS table_rows
FROM in_lake l FULL JOIN in_table t USING (event_id) GROUP BY ALL
"""


def event_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each event table column by day, counting null, distinct, and empty or untrimmed values."""
    return table_health.column_profile(snapshot.read_events(spark, folder))


EVENT_COLUMN_PROFILE_SQL = f"""
WITH {EVENTS_CTE},
cells AS (
    SELECT *, column_name IN ('event_type', 'actor_login', 'repo_name') AS is_text
    FROM (SELECT event_date, COLUMNS(* EXCLUDE event_date)::VARCHAR FROM events)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN ({EVENT_COLUMNS})))
SELECT event_date, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count,
       CASE WHEN is_text THEN count(*) FILTER (cell = '' OR cell LIKE ' %' OR cell LIKE '% ') END AS untidy_count,
       CASE WHEN is_text THEN max(length(cell))::INT END AS max_length
FROM cells GROUP BY event_date, column_name, is_text
"""
