"""Queries for dashboard pages, individual panels and their precomputed aggregates."""

from __future__ import annotations

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from forgepulse.analytics import activity, requests
from forgepulse.operators.periods import Period
from forgepulse.plans import dashboards, event_table, restore, summaries
from forgepulse.queries import workspace
from forgepulse.queries.sql_parts import (
    EVENT_COLUMNS,
    EVENTS_CTE,
    LANDED_CTE,
    LINES_CTE,
    NEW_EVENTS_CTE,
    REQUESTS_CTE,
)
from forgepulse.sources import snapshot

TODAY = date(2025, 3, 24)
START, END = date(2025, 2, 10), date(2025, 3, 16)
MONTH = Period(date(2025, 3, 1), date(2025, 3, 31))
AS_OF = datetime(2025, 3, 28, 9)
BASE_URL = "http://code.example/"

_IN_PERIOD = f"event_date BETWEEN DATE '{START}' AND DATE '{END}'"


def activity_dashboard(
    spark: SparkSession,
    folder: str,
    today: date = TODAY,
    start: date | None = None,
    end: date | None = None,
    event_type: str | None = None,
) -> DataFrame:
    """Return all five activity panels, defaulting to month-to-date and its most frequent event type."""
    layout = workspace.create_from_snapshot(spark, folder, restore.event_table)
    return dashboards.ActivityDashboard(spark, layout).panels(
        today, start, end, event_type
    )


ACTIVITY_DASHBOARD_SQL = f"""
WITH {EVENTS_CTE},
shown AS (SELECT * FROM events WHERE event_date BETWEEN date_trunc('month', DATE '{TODAY}') AND DATE '{TODAY}'),
ranked AS (
    SELECT panel, row_number() OVER (PARTITION BY panel ORDER BY count(*) DESC, label)::INT AS position,
           label, count(*) AS count
    FROM shown
    UNPIVOT INCLUDE NULLS (label FOR panel IN (event_type AS types, actor_login AS actors, repo_name AS repos))
    GROUP BY panel, label QUALIFY panel = 'types' OR position <= 10),
trends AS (
    SELECT 'daily' AS panel, event_date FROM shown
    UNION ALL
    SELECT 'type_daily', event_date FROM shown
    WHERE event_type = (SELECT label FROM ranked WHERE panel = 'types' AND position = 1))
SELECT * FROM ranked
UNION ALL
SELECT panel, row_number() OVER (PARTITION BY panel ORDER BY event_date)::INT, event_date::VARCHAR, count(*)
FROM trends GROUP BY panel, event_date
"""


def summary_dashboard(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Return the activity panels that can be served from the daily summary table alone."""
    summary_table = summaries.rebuild_daily_summary(
        snapshot.read_events(spark, folder), workspace.create_empty(spark)
    )
    return activity.build_summary_panels(summary_table.read(), Period.requested(today))


SUMMARY_DASHBOARD_SQL = (
    f"SELECT * FROM ({ACTIVITY_DASHBOARD_SQL}) WHERE panel <> 'actors'"
)


def popularity_dashboard(
    spark: SparkSession, folder: str, base_url: str = BASE_URL
) -> DataFrame:
    """Return the 1,000 most watched repositories with their links, plus watch shares for the top ten."""
    layout = workspace.create_from_snapshot(spark, folder, restore.count_table)
    return dashboards.get_popularity_page(spark, layout, base_url).ranking


POPULARITY_DASHBOARD_SQL = f"""
WITH ranked AS (
    SELECT row_number() OVER (ORDER BY watch_count DESC, name)::INT AS position, name AS repo_name, watch_count,
           '{BASE_URL}' || name AS url
    FROM watch_counts QUALIFY position <= 1000)
SELECT *,
       '<a href="' || url.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;').replace('"', '&quot;')
                         .replace('''', '&#x27;') || '" target="_blank">點我</a>' AS link,
       CASE WHEN position <= 10
            THEN watch_count / nullif(sum(watch_count) FILTER (position <= 10) OVER (), 0) END AS top10_share
FROM ranked
"""


def archive_to_dashboard(
    spark: SparkSession, folder: str, period: Period = MONTH
) -> DataFrame:
    """Run the end-to-end pipeline: ingest hourly files, load the event table, and count a period's events by day and type."""
    layout = workspace.create_from_snapshot(
        spark, folder, restore.archive_files, restore.lake_files, restore.event_table
    )
    return dashboards.ingest_and_serve(spark, layout, period)


ARCHIVE_TO_DASHBOARD_SQL = f"""
WITH {EVENTS_CTE}, {LANDED_CTE}, {LINES_CTE},
added AS (
    SELECT created_at::DATE AS event_date, event_type, true AS is_new
    FROM (SELECT {EVENT_COLUMNS} FROM landed UNION ALL SELECT {EVENT_COLUMNS} FROM good)
    ANTI JOIN events USING (event_id) WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY created_at, event_type) = 1)
SELECT event_date, event_type, count(*) AS count, count(is_new) AS appended
FROM (FROM added UNION ALL BY NAME SELECT event_date, event_type FROM events)
WHERE event_date BETWEEN DATE '{MONTH.start}' AND DATE '{MONTH.end}' GROUP BY ALL
"""


def event_type_distribution(
    spark: SparkSession, folder: str, start: date = START, end: date = END
) -> DataFrame:
    """Count events per type in a period, most frequent first."""
    return activity.type_distribution(
        snapshot.read_events(spark, folder), Period(start, end)
    )


EVENT_TYPE_DISTRIBUTION_SQL = f"""
WITH {EVENTS_CTE}
SELECT event_type, count(*) AS count, row_number() OVER (ORDER BY count(*) DESC, event_type)::INT AS position
FROM events WHERE {_IN_PERIOD} GROUP BY event_type
"""


def top_actors(
    spark: SparkSession, folder: str, start: date = START, end: date = END
) -> DataFrame:
    """Return the top ten logins by event count in a period."""
    return activity.top_by_event_count(
        snapshot.read_events(spark, folder), Period(start, end), "actor_login"
    )


TOP_ACTORS_SQL = f"""
WITH {EVENTS_CTE}
SELECT row_number() OVER (ORDER BY count(*) DESC, actor_login)::INT AS position, actor_login, count(*) AS count
FROM events WHERE {_IN_PERIOD} GROUP BY actor_login QUALIFY position <= 10
"""


def top_repos(
    spark: SparkSession, folder: str, start: date = START, end: date = END
) -> DataFrame:
    """Return the top ten repository names by event count in a period."""
    return activity.top_by_event_count(
        snapshot.read_events(spark, folder), Period(start, end), "repo_name"
    )


TOP_REPOS_SQL = f"""
WITH {EVENTS_CTE}
SELECT row_number() OVER (ORDER BY count(*) DESC, repo_name)::INT AS position, repo_name, count(*) AS count
FROM events WHERE {_IN_PERIOD} GROUP BY repo_name QUALIFY position <= 10
"""


def daily_activity(
    spark: SparkSession, folder: str, start: date = START, end: date = END
) -> DataFrame:
    """Count events per day in a period."""
    return activity.daily_trend(snapshot.read_events(spark, folder), Period(start, end))


DAILY_ACTIVITY_SQL = f"WITH {EVENTS_CTE} SELECT event_date, count(*) AS count FROM events WHERE {_IN_PERIOD} GROUP BY ALL"


def daily_activity_of_type(
    spark: SparkSession,
    folder: str,
    start: date = START,
    end: date = END,
    event_type: str = "WatchEvent",
) -> DataFrame:
    """Count events of the given type per day in a period."""
    return activity.daily_trend(
        snapshot.read_events(spark, folder), Period(start, end), event_type
    )


DAILY_ACTIVITY_OF_TYPE_SQL = f"""
WITH {EVENTS_CTE}
SELECT event_date, count(*) AS count FROM events WHERE {_IN_PERIOD} AND event_type = 'WatchEvent' GROUP BY ALL
"""


def repo_activity_30d(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count events over the last 30 days by repository ID and name."""
    return activity.recent_repo_activity(snapshot.read_events(spark, folder), as_of)


REPO_ACTIVITY_30D_SQL = f"""
WITH {EVENTS_CTE}
SELECT repo_id, repo_name, count(event_id) AS event_count FROM events
WHERE created_at >= TIMESTAMP '{AS_OF}' - INTERVAL 30 DAY GROUP BY ALL
"""


def dashboard_request_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily trend of the selected event type for each dashboard request."""
    return requests.request_trends(
        snapshot.read(spark, folder, "dashboard_requests"),
        snapshot.read_events(spark, folder),
    )


DASHBOARD_REQUEST_TRENDS_SQL = f"""
WITH {EVENTS_CTE}, {REQUESTS_CTE},
chosen AS (
    SELECT request_id, period_start, period_end, coalesce(r.event_type, (
        SELECT e.event_type FROM events e
        WHERE e.event_type IS NOT NULL AND event_date BETWEEN period_start AND period_end
        GROUP BY e.event_type ORDER BY count(*) DESC, e.event_type LIMIT 1)) AS event_type
    FROM requests r)
SELECT request_id, event_date, event_type, count(*) AS count FROM chosen JOIN events USING (event_type)
WHERE event_date BETWEEN period_start AND period_end GROUP BY ALL
"""


def dashboard_request_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Precompute and store the top ten accounts and repositories for each requested period."""
    dashboard_requests = snapshot.read(spark, folder, "dashboard_requests")
    return summaries.precompute_rankings(
        dashboard_requests,
        snapshot.read_events(spark, folder),
        workspace.create_empty(spark),
    )


DASHBOARD_REQUEST_RANKINGS_SQL = f"""
WITH {EVENTS_CTE}, {REQUESTS_CTE},
periods AS (SELECT period_start, period_end, count(*) AS request_count FROM requests GROUP BY ALL),
labels AS (FROM events UNPIVOT INCLUDE NULLS (label FOR panel IN (actor_login AS actors, repo_name AS repos)))
SELECT period_start, period_end, panel,
       row_number() OVER (PARTITION BY period_start, period_end, panel ORDER BY count(*) DESC, label)::INT AS position,
       label, count(*) AS count, request_count
FROM periods JOIN labels ON event_date BETWEEN period_start AND period_end
GROUP BY period_start, period_end, panel, label, request_count QUALIFY position <= 10
"""


def dashboard_result_reuse(spark: SparkSession, folder: str) -> DataFrame:
    """Serve all dashboard requests three times: with a cold result cache, with a warm one, and after a load."""
    layout = workspace.create_with_snapshot_lake(spark, folder, restore.event_table)
    dashboard_requests = snapshot.read(spark, folder, "dashboard_requests")

    def serve_requests(round_number: int) -> DataFrame:
        metrics = requests.summarize_requests(
            *dashboards.ActivityDashboard(spark, layout).serve(dashboard_requests)
        )
        return metrics.select(lit(round_number).alias("round_number"), "*")

    results_before_load = [serve_requests(1), serve_requests(2)]
    event_table.load_lake(spark, layout)
    return reduce(DataFrame.union, [*results_before_load, serve_requests(3)])


DASHBOARD_RESULT_REUSE_SQL = f"""
WITH {EVENTS_CTE}, {LANDED_CTE}, {NEW_EVENTS_CTE}, {REQUESTS_CTE},
asked AS (FROM requests, (VALUES (1), (2), (3)) passes(round_number)),
shown AS (
    SELECT round_number, request_id, asked.event_type AS chosen, known.*
    FROM asked
    JOIN (SELECT *, false AS is_new FROM events UNION ALL BY NAME SELECT *, true AS is_new FROM new_events) known
    ON event_date BETWEEN period_start AND period_end AND (round_number = 3 OR NOT is_new)),
labels AS (
    SELECT round_number, request_id, chosen, panel, label, count(*) AS n, bool_or(is_new) AS gained
    FROM shown UNPIVOT INCLUDE NULLS (label FOR panel IN (event_type, actor_login, repo_name)) GROUP BY ALL)
SELECT round_number, request_id, coalesce(sum(n) FILTER (panel = 'event_type'), 0)::BIGINT AS event_count,
       coalesce(max(n) FILTER (panel = 'event_type' AND label = coalesce(chosen, label)), 0) AS type_count,
       first(label ORDER BY n DESC, label) FILTER (panel = 'actor_login') AS top_actor,
       first(label ORDER BY n DESC, label) FILTER (panel = 'repo_name') AS top_repo,
       round_number > 1 AND NOT coalesce(bool_or(gained), false) AS reused
FROM asked LEFT JOIN labels USING (round_number, request_id) GROUP BY round_number, request_id
"""


def daily_summary_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build the event table's daily summary and refresh it with new events from the lake."""
    landed_events = snapshot.read(spark, folder, "landed_events")
    return summaries.refresh_daily_summary(
        snapshot.read_events(spark, folder),
        landed_events,
        workspace.create_empty(spark),
    )


DAILY_SUMMARY_REFRESH_SQL = f"""
WITH {EVENTS_CTE}, {LANDED_CTE}, {NEW_EVENTS_CTE}
SELECT event_date, event_type, repo_name, count(*) AS event_count, count(file_name) AS added
FROM (FROM events UNION ALL BY NAME FROM new_events) WHERE created_at IS NOT NULL GROUP BY ALL
"""


def calendar_activity_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up activity by day, week and month, per event type and overall, with period-over-period growth."""
    return activity.calendar_rollup(snapshot.read_events(spark, folder))


CALENDAR_ACTIVITY_ROLLUP_SQL = f"""
WITH {EVENTS_CTE},
totals AS (
    SELECT grain, period_start, grouping(event_type) = 1 AS all_types, event_type, count(*) AS event_count,
           count(DISTINCT actor_id) AS actor_count, count(DISTINCT repo_id) AS repo_count
    FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain, date_trunc(grain, event_date)::DATE AS period_start
          FROM events WHERE created_at IS NOT NULL)
    GROUP BY grain, period_start, ROLLUP (event_type))
SELECT t.*, coalesce(p.event_count, 0) AS previous_count, (t.event_count - p.event_count) / p.event_count AS growth
FROM totals t LEFT JOIN totals p
  ON p.grain = t.grain AND p.all_types = t.all_types AND p.event_type IS NOT DISTINCT FROM t.event_type
 AND p.period_start = t.period_start - ('1 ' || t.grain)::INTERVAL
"""


def weekday_hour_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """Return activity for every weekday and hour combination, split into bot and non-bot accounts."""
    return activity.weekly_rhythm(snapshot.read_events(spark, folder))


WEEKDAY_HOUR_PATTERN_SQL = f"""
WITH {EVENTS_CTE},
grid AS (FROM (VALUES ('bot'), ('other')) k(actor_kind), range(1, 8) d(weekday), range(24) h(hour_of_day)),
placed AS (
    SELECT if(ends_with(actor_login, '[bot]'), 'bot', 'other') AS actor_kind, isodow(created_at) AS weekday,
           hour(created_at) AS hour_of_day, actor_id, created_at
    FROM events)
SELECT actor_kind, weekday::INT AS weekday, hour_of_day::INT AS hour_of_day, count(created_at) AS event_count,
       count(DISTINCT actor_id) AS actor_count,
       event_count / nullif(sum(event_count) OVER (PARTITION BY actor_kind), 0) AS share
FROM grid LEFT JOIN placed USING (actor_kind, weekday, hour_of_day) GROUP BY actor_kind, weekday, hour_of_day
"""
