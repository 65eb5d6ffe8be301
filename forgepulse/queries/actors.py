"""Account reports: engagement, retention, sessions and activity patterns."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forgepulse.analytics import behaviour, engagement, names
from forgepulse.plans.summaries import store_report
from forgepulse.queries import workspace
from forgepulse.queries.sql_parts import EVENTS_CTE, HUMAN_EVENTS_CTE
from forgepulse.sources import snapshot

STREAK_DATE = date(2025, 3, 27)

_USED = "used AS (SELECT * FROM events WHERE actor_id IS NOT NULL AND created_at IS NOT NULL)"
_GAPS = """gaps AS (
    SELECT *, epoch(created_at - lag(created_at) OVER (PARTITION BY actor_id ORDER BY created_at)) AS gap
    FROM (SELECT DISTINCT * FROM used))"""


def daily_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily new and active accounts, rolling 7-day and 30-day active accounts, and stickiness (DAU/MAU)."""
    return engagement.daily_engagement(snapshot.read_events(spark, folder))


DAILY_ENGAGEMENT_SQL = f"""
WITH {EVENTS_CTE}, {_USED},
active AS (
    SELECT actor_id, event_date AS active_on, count(*) AS n, min(event_date) OVER (PARTITION BY actor_id) AS first_on
    FROM used GROUP BY actor_id, event_date),
calendar AS (
    SELECT unnest(generate_series(min(active_on), max(active_on), INTERVAL 1 DAY))::DATE AS event_date FROM active)
SELECT event_date, coalesce(sum(n) FILTER (active_on = event_date), 0)::BIGINT AS event_count,
       count(*) FILTER (active_on = event_date) AS active_actors, count(*) FILTER (first_on = event_date) AS new_actors,
       count(DISTINCT actor_id) FILTER (active_on > event_date - 7) AS active_7d,
       count(DISTINCT actor_id) AS active_30d,
       event_count / nullif(active_actors, 0) AS events_per_actor, active_actors / nullif(active_30d, 0) AS stickiness
FROM calendar LEFT JOIN active ON active_on BETWEEN event_date - 29 AND event_date GROUP BY event_date
"""


def actor_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute and store per-account features: event and repository counts, top event type and event timing."""
    features = behaviour.actor_features(snapshot.read_events(spark, folder))
    return store_report(features, workspace.create_empty(spark), "actor_features")


ACTOR_FEATURES_SQL = f"""
WITH {EVENTS_CTE}, {_USED}, {_GAPS}
SELECT actor_id, last(actor_login ORDER BY created_at, actor_login) FILTER (actor_login IS NOT NULL) AS actor_login,
       count(*) AS event_count, count(DISTINCT repo_id) AS repo_count, count(DISTINCT event_date) AS active_days,
       min(created_at) AS first_at, max(created_at) AS last_at,
       first(event_type ORDER BY of_type DESC, event_type) FILTER (event_type IS NOT NULL) AS top_type,
       median(gap) AS median_gap, max(gap) AS max_gap
FROM (SELECT *, count(*) OVER (PARTITION BY actor_id, event_type) AS of_type FROM gaps) GROUP BY actor_id
"""


def actor_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly account retention, with cohorts defined by first-seen week."""
    return engagement.retention_cohorts(snapshot.read_events(spark, folder))


ACTOR_RETENTION_COHORTS_SQL = f"""
WITH {EVENTS_CTE}, {_USED},
active AS (SELECT DISTINCT actor_id, date_trunc('week', event_date)::DATE AS monday FROM used),
expected AS (
    SELECT actor_id, min(monday) AS cohort_week,
           unnest(generate_series(((SELECT max(monday) FROM active) - min(monday)) // 7))::INT AS week_offset
    FROM active GROUP BY actor_id)
SELECT cohort_week, week_offset, count(*) AS cohort_size, count(monday) AS active_actors,
       active_actors / cohort_size AS retention
FROM expected e LEFT JOIN active a ON a.actor_id = e.actor_id AND monday = cohort_week + 7 * week_offset
GROUP BY cohort_week, week_offset
"""


def actor_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each account's events, starting a new session after more than 30 minutes of inactivity."""
    return behaviour.sessions(snapshot.read_events(spark, folder))


ACTOR_SESSIONS_SQL = f"""
WITH {EVENTS_CTE}, {_USED}, {_GAPS}
SELECT actor_id, min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS event_count,
       count(*) FILTER (event_type = 'WatchEvent') AS watch_count, count(DISTINCT repo_id) AS repo_count
FROM (SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY actor_id ORDER BY created_at) AS session FROM gaps)
GROUP BY actor_id, session
"""


def actor_streaks(
    spark: SparkSession, folder: str, as_of: date = STREAK_DATE
) -> DataFrame:
    """Return each account's longest and current streak of consecutive active days."""
    return engagement.streaks(snapshot.read_events(spark, folder), as_of)


ACTOR_STREAKS_SQL = f"""
WITH RECURSIVE {EVENTS_CTE}, {_USED},
active AS (SELECT DISTINCT actor_id, event_date FROM used),
walk AS (
    SELECT actor_id, event_date AS began, event_date, 1::BIGINT AS length FROM active a
    WHERE NOT EXISTS (FROM active b WHERE b.actor_id = a.actor_id AND b.event_date = a.event_date - 1)
    UNION ALL
    SELECT w.actor_id, began, a.event_date, length + 1
    FROM walk w JOIN active a ON a.actor_id = w.actor_id AND a.event_date = w.event_date + 1)
SELECT actor_id, count(DISTINCT began) AS streak_count, max(length) AS longest_days,
       first(began ORDER BY length DESC, began) AS longest_start,
       max(if(event_date = DATE '{STREAK_DATE}', length, 0)) AS current_days
FROM walk GROUP BY actor_id
"""


def event_type_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count, probability and mean elapsed time of each transition between event types."""
    return behaviour.type_transitions(snapshot.read_events(spark, folder))


EVENT_TYPE_TRANSITIONS_SQL = f"""
WITH {EVENTS_CTE}, {_USED},
steps AS (
    SELECT lag(event_type) OVER in_time AS from_type, event_type AS to_type,
           epoch(created_at - lag(created_at) OVER in_time) AS gap
    FROM (SELECT DISTINCT * FROM used WHERE event_type IS NOT NULL)
    WINDOW in_time AS (PARTITION BY actor_id ORDER BY created_at, event_id, event_type))
SELECT from_type, to_type, count(*) AS transition_count,
       transition_count / sum(transition_count) OVER (PARTITION BY from_type) AS probability, avg(gap) AS mean_seconds
FROM steps WHERE from_type IS NOT NULL GROUP BY from_type, to_type
"""


def top_developers_by_week(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most active developers per week, excluding bots and duplicate events."""
    return engagement.top_developers(snapshot.read_events(spark, folder))


TOP_DEVELOPERS_BY_WEEK_SQL = f"""
WITH {EVENTS_CTE}, {HUMAN_EVENTS_CTE},
weekly AS (
    SELECT date_trunc('week', event_date)::DATE AS week_start, actor_id, max(actor_login) AS actor_login,
           count(DISTINCT event_id) AS event_count, count(DISTINCT repo_id) AS repo_count,
           count(DISTINCT event_date) AS active_days
    FROM human_events WHERE event_id IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL)
SELECT week_start, row_number() OVER (PARTITION BY week_start ORDER BY event_count DESC, actor_id)::INT AS position,
       * EXCLUDE (week_start)
FROM weekly QUALIFY position <= 10
"""


def activity_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact statistics of events per account for each event type."""
    return engagement.events_per_actor_statistics(snapshot.read_events(spark, folder))


ACTIVITY_STATISTICS_SQL = """
WITH sorted AS (
    SELECT event_type, count(*) AS x, row_number() OVER (PARTITION BY event_type ORDER BY x) AS i,
           count(*) OVER (PARTITION BY event_type) AS n
    FROM activity_events WHERE actor_id IS NOT NULL GROUP BY event_type, actor_id)
SELECT event_type, n AS actor_count, sum(x)::BIGINT AS event_count, avg(x) AS mean_events, stddev_samp(x) AS sd_events,
       min(x) FILTER (100 * i >= 50 * n) AS p50, min(x) FILTER (100 * i >= 90 * n) AS p90,
       min(x) FILTER (100 * i >= 99 * n) AS p99, max(x) AS max_events, sum((2 * i - n - 1) * x) / (n * sum(x)) AS gini
FROM sorted GROUP BY event_type, n
"""


def actor_login_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's login history (SCD Type 2), since a rename splits an account in rankings by login."""
    return names.login_history(snapshot.read_events(spark, folder))


ACTOR_LOGIN_HISTORY_SQL = f"""
WITH {EVENTS_CTE}, {_USED},
changes AS (
    SELECT actor_id, max(actor_login) AS login, created_at FROM used WHERE actor_login IS NOT NULL
    GROUP BY actor_id, created_at
    QUALIFY login IS DISTINCT FROM lag(login) OVER (PARTITION BY actor_id ORDER BY created_at))
SELECT actor_id, (row_number() OVER in_time)::INT AS version, login AS actor_login, created_at AS valid_from,
       lead(created_at) OVER in_time AS valid_to
FROM changes WINDOW in_time AS (PARTITION BY actor_id ORDER BY created_at)
"""
