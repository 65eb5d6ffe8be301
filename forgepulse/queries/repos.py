"""Reports on repositories: popularity over time, owners, names and audiences."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forgepulse.analytics import names, payloads, popularity, repositories
from forgepulse.plans.summaries import store_report
from forgepulse.queries import workspace
from forgepulse.queries.dashboard import TODAY
from forgepulse.queries.sql_parts import DAILY_WATCHES_CTE, EVENTS_CTE, PAYLOADS_CTE
from forgepulse.sources import snapshot

_SIGHTINGS = """sightings AS (
    SELECT * FROM events WHERE repo_id IS NOT NULL AND repo_name IS NOT NULL AND created_at IS NOT NULL)"""


def watches_per_repo(spark: SparkSession, folder: str) -> DataFrame:
    """Return all-time deduplicated watch counts per repository name, sorted by count descending."""
    return popularity.total_watches(snapshot.read_events(spark, folder))


WATCHES_PER_REPO_SQL = """
SELECT repo_name AS name, count(*) AS watch_count FROM (
    SELECT DISTINCT * FROM activity_events WHERE event_type = 'WatchEvent' AND repo_name IS NOT NULL
    QUALIFY event_id IS NULL OR row_number() OVER (PARTITION BY event_id ORDER BY created_at, repo_name) = 1)
GROUP BY name ORDER BY watch_count DESC, name
"""


def repo_popularity_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily watch counts per repository with rolling seven-day and cumulative totals."""
    return popularity.popularity_trend(snapshot.read_events(spark, folder))


REPO_POPULARITY_TREND_SQL = f"""
WITH {EVENTS_CTE}, {DAILY_WATCHES_CTE}
SELECT d.*, sum(e.watch_count) FILTER (e.event_date > d.event_date - 7)::BIGINT AS watch_7d,
       sum(e.watch_count)::BIGINT AS watch_total
FROM daily d JOIN daily e ON e.repo_name = d.repo_name AND e.event_date <= d.event_date GROUP BY ALL
"""


def trending_repos(spark: SparkSession, folder: str, today: date = TODAY) -> DataFrame:
    """Return the top 100 repositories by week-over-week increase in watch count."""
    return popularity.trending(snapshot.read_events(spark, folder), today)


TRENDING_REPOS_SQL = f"""
WITH {EVENTS_CTE}, {DAILY_WATCHES_CTE},
weeks AS (
    SELECT repo_name, sum(if(DATE '{TODAY}' - event_date BETWEEN 0 AND 6, watch_count, 0))::BIGINT AS recent_count,
           sum(if(DATE '{TODAY}' - event_date BETWEEN 7 AND 13, watch_count, 0))::BIGINT AS previous_count,
           recent_count - previous_count AS gain, gain / nullif(previous_count, 0) AS growth
    FROM daily GROUP BY repo_name)
SELECT row_number() OVER (ORDER BY gain DESC, recent_count DESC, repo_name)::INT AS position, *
FROM weeks WHERE gain > 0 QUALIFY position <= 100
"""


def daily_watch_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Return each day's ten most watched repositories with their previous day's rank."""
    return popularity.daily_leaders(snapshot.read_events(spark, folder))


DAILY_WATCH_LEADERS_SQL = f"""
WITH {EVENTS_CTE}, {DAILY_WATCHES_CTE},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY event_date ORDER BY watch_count DESC, repo_name) AS place,
           watch_count / sum(watch_count) OVER (PARTITION BY event_date) AS day_share
    FROM daily)
SELECT r.event_date, r.place::INT AS position, r.repo_name, r.watch_count, p.place AS previous_position, r.day_share
FROM ranked r LEFT JOIN ranked p ON p.repo_name = r.repo_name AND p.event_date = r.event_date - 1 WHERE r.place <= 10
"""


def watch_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect days when a repository's watch count far exceeds its trailing two-week baseline."""
    return popularity.spikes(snapshot.read_events(spark, folder))


WATCH_SPIKES_SQL = f"""
WITH {EVENTS_CTE}, {DAILY_WATCHES_CTE},
sums AS (
    SELECT d.*, coalesce(sum(e.watch_count), 0) AS s, coalesce(sum(e.watch_count * e.watch_count), 0) AS q
    FROM daily d LEFT JOIN daily e ON e.repo_name = d.repo_name AND d.event_date - e.event_date BETWEEN 1 AND 14
    GROUP BY ALL)
SELECT repo_name, event_date, watch_count, s / 14 AS baseline_mean, sqrt(14 * q - s * s) / 14 AS baseline_sd
FROM sums
WHERE watch_count >= 5 AND event_date >= (SELECT min(event_date) + 14 FROM daily)
  AND 14 * watch_count > s AND (14 * watch_count - s) * (14 * watch_count - s) > 9 * (14 * q - s * s)
"""


def owner_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate repository popularity and activity by owner."""
    return repositories.owner_activity(snapshot.read_events(spark, folder))


OWNER_ACTIVITY_SQL = """
SELECT split_part(repo_name, '/', 1) AS owner, count(DISTINCT repo_name) AS repo_count, count(*) AS event_count,
       count(*) FILTER (event_type = 'WatchEvent') AS watch_count, count(DISTINCT actor_id) AS actor_count,
       first(repo_name ORDER BY repo_watches DESC, repo_rows DESC, repo_name) AS top_repo
FROM (SELECT *, count(*) FILTER (event_type = 'WatchEvent') OVER (PARTITION BY repo_name) AS repo_watches,
             count(*) OVER (PARTITION BY repo_name) AS repo_rows
      FROM activity_events WHERE contains(repo_name, '/'))
GROUP BY owner
"""


def repo_name_history(spark: SparkSession, folder: str) -> DataFrame:
    """Store each repository's name history with validity intervals (SCD Type 2)."""
    history = names.repo_name_history(snapshot.read_events(spark, folder))
    return store_report(history, workspace.create_empty(spark), "repo_name_history")


REPO_NAME_HISTORY_SQL = f"""
WITH {EVENTS_CTE}, {_SIGHTINGS},
changes AS (
    SELECT repo_id, max(repo_name) AS name, created_at FROM sightings GROUP BY repo_id, created_at
    QUALIFY name IS DISTINCT FROM lag(name) OVER (PARTITION BY repo_id ORDER BY created_at))
SELECT repo_id, (row_number() OVER in_time)::INT AS version, name AS repo_name, created_at AS valid_from,
       lead(created_at) OVER in_time AS valid_to
FROM changes WINDOW in_time AS (PARTITION BY repo_id ORDER BY created_at)
"""


def repo_name_handovers(spark: SparkSession, folder: str) -> DataFrame:
    """Find names reused by another repository; counts keyed by these names combine both repositories."""
    return names.name_handovers(snapshot.read_events(spark, folder))


REPO_NAME_HANDOVERS_SQL = f"""
WITH {EVENTS_CTE}, {_SIGHTINGS}
SELECT repo_name, lag(repo_id) OVER in_turn AS from_repo_id, repo_id AS to_repo_id,
       lag(max(created_at)) OVER in_turn AS released_at, min(created_at) AS taken_at
FROM sightings GROUP BY repo_name, repo_id
WINDOW in_turn AS (PARTITION BY repo_name ORDER BY min(created_at), repo_id) QUALIFY from_repo_id IS NOT NULL
"""


def watch_counts_current_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main count table remapped to current repository names."""
    counts = snapshot.read(spark, folder, "watch_counts")
    return names.remap_counts_to_current_names(
        counts, snapshot.read_events(spark, folder)
    )


WATCH_COUNTS_CURRENT_NAMES_SQL = f"""
WITH {EVENTS_CTE}, {_SIGHTINGS},
bearers AS (SELECT repo_name AS name, first(repo_id ORDER BY created_at, repo_id) AS id FROM sightings GROUP BY name),
latest AS (
    SELECT repo_id AS id, last(repo_name ORDER BY created_at, repo_name) AS renamed_to FROM sightings GROUP BY id)
SELECT coalesce(renamed_to, name) AS repo_name, sum(watch_count)::BIGINT AS watch_count, count(*) AS name_count,
       bool_or(coalesce(renamed_to, name) <> name) AS renamed
FROM watch_counts LEFT JOIN bearers USING (name) LEFT JOIN latest USING (id) GROUP BY repo_name
"""


def repo_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per repository with audience size, contributor count and contribution concentration."""
    return repositories.scorecard(snapshot.read_events(spark, folder))


REPO_SCORECARD_SQL = f"""
WITH {EVENTS_CTE},
used AS (SELECT DISTINCT * FROM events WHERE repo_id IS NOT NULL),
people AS (
    SELECT repo_id, count(*) AS made, sum(made) OVER (PARTITION BY repo_id) AS total,
           sum(made) OVER (PARTITION BY repo_id ORDER BY made DESC, actor_id) - made AS by_busier
    FROM used WHERE event_type IN ('PushEvent', 'PullRequestEvent') AND actor_id IS NOT NULL
    GROUP BY repo_id, actor_id),
teams AS (
    SELECT repo_id, count(*) AS size, max(made / total) AS top_share, count(*) FILTER (2 * by_busier < total) AS core
    FROM people GROUP BY repo_id)
SELECT repo_id, count(*) AS event_count, count(DISTINCT event_date) AS active_days,
       count(DISTINCT actor_id) FILTER (event_type = 'WatchEvent') AS watchers,
       count(DISTINCT actor_id) FILTER (event_type = 'ForkEvent') AS forkers,
       coalesce(size, 0) AS contributors, top_share, coalesce(core, 0) AS core_contributors
FROM used LEFT JOIN teams USING (repo_id) GROUP BY ALL
"""


def watch_to_contribution_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the accounts at each stage of a repository's watch, fork and pull request funnel."""
    return repositories.contribution_funnel(snapshot.read_events(spark, folder))


WATCH_TO_CONTRIBUTION_FUNNEL_SQL = """
WITH pairs AS (
    SELECT repo_id, min(epoch(created_at)) FILTER (event_type = 'WatchEvent') AS watched,
           list(epoch(created_at)) FILTER (event_type = 'ForkEvent') AS forks,
           list(epoch(created_at)) FILTER (event_type = 'PullRequestEvent') AS pulls
    FROM activity_events WHERE actor_id IS NOT NULL AND repo_id IS NOT NULL GROUP BY repo_id, actor_id),
forked AS (
    SELECT *, list_min([t FOR t IN forks IF t > watched AND t <= watched + 30 * 86400]) AS forked_at
    FROM pairs WHERE watched IS NOT NULL)
SELECT repo_id, count(*) AS watchers, count(forked_at) AS forked,
       count(list_min([t FOR t IN pulls IF t > forked_at AND t <= watched + 30 * 86400])) AS converted,
       avg(forked_at - watched) AS mean_seconds_to_fork
FROM forked GROUP BY repo_id
"""


def pull_request_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Count opened, merged and declined pull requests per repository from the landed payloads."""
    return payloads.pull_request_throughput(
        snapshot.read(spark, folder, "landed_events")
    )


PULL_REQUEST_THROUGHPUT_SQL = """
WITH documents AS (
    SELECT id, created_at, repo.id AS repo_id, CASE WHEN json_valid(payload) THEN payload END::JSON AS doc,
           doc->'pull_request' AS request
    FROM landed_events WHERE type = 'PullRequestEvent' AND id IS NOT NULL AND repo.id IS NOT NULL),
facts AS (
    SELECT repo_id, if(json_type(doc, 'action') = 'VARCHAR', doc->>'action', NULL) AS action,
           if(json_type(request, 'merged') = 'BOOLEAN', request->>'merged', NULL)::BOOLEAN AS was_merged,
           if(json_type(request, 'additions') LIKE '%BIGINT', request->>'additions', NULL)::BIGINT AS additions,
           if(json_type(request, 'deletions') LIKE '%BIGINT', request->>'deletions', NULL)::BIGINT AS deletions
    FROM documents
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY created_at, repo_id, action, was_merged, additions, deletions) = 1)
SELECT repo_id, count(*) FILTER (action = 'opened') AS opened,
       count(*) FILTER (action = 'closed' AND was_merged) AS merged,
       count(*) FILTER (action = 'closed' AND was_merged IS NOT TRUE) AS declined,
       merged / nullif(merged + declined, 0) AS merge_rate,
       coalesce(sum(additions) FILTER (action = 'closed' AND was_merged), 0)::BIGINT AS lines_added,
       coalesce(sum(deletions) FILTER (action = 'closed' AND was_merged), 0)::BIGINT AS lines_deleted
FROM facts GROUP BY repo_id
"""


def pull_request_merge_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pull request's open, first review and merge times, with its repository's median time to merge."""
    return payloads.merge_times(snapshot.read(spark, folder, "landed_events"))


PULL_REQUEST_MERGE_TIMES_SQL = f"""
WITH {PAYLOADS_CTE},
steps AS (
    SELECT repo_id, try_cast(doc->>'number' AS BIGINT) AS number, type, happened_at, doc->'action' AS action,
           doc->'$.pull_request.merged' AS merged,
           min(happened_at) FILTER (type = 'PullRequestEvent' AND action = '"opened"')
               OVER (PARTITION BY repo_id, number) AS opened_at
    FROM payloads WHERE happened_at IS NOT NULL AND json_type(doc, 'number') LIKE '%BIGINT' AND number IS NOT NULL)
SELECT repo_id, number, opened_at, min(happened_at) FILTER (type = 'PullRequestReviewEvent') AS first_review_at,
       min(happened_at) FILTER (type = 'PullRequestEvent' AND action = '"closed"' AND merged = 'true') AS merged_at,
       date_diff('second', opened_at, merged_at) AS seconds_to_merge,
       median(seconds_to_merge) OVER (PARTITION BY repo_id) AS repo_median_seconds
FROM steps WHERE happened_at >= opened_at GROUP BY repo_id, number, opened_at
"""


def push_commit_table(spark: SparkSession, folder: str) -> DataFrame:
    """Extract and store each repository's commits from push payloads, keeping the earliest push per commit."""
    commits = payloads.commits(snapshot.read(spark, folder, "landed_events"))
    return store_report(commits, workspace.create_empty(spark), "push_commits")


PUSH_COMMIT_TABLE_SQL = f"""
WITH {PAYLOADS_CTE},
listed AS (
    SELECT *, unnest(json_extract(doc, '$.commits[*]')) AS element FROM payloads
    WHERE type = 'PushEvent' AND json_type(doc, 'commits') = 'ARRAY')
SELECT repo_id, element->>'sha' AS sha, happened_at AS pushed_at, id AS event_id, actor.id AS actor_id,
       if(json_type(doc, 'ref') = 'VARCHAR', doc->>'ref', NULL) AS ref,
       if(json_type(element, 'message') = 'VARCHAR', element->>'message', NULL) AS message,
       count(DISTINCT id) OVER (PARTITION BY repo_id, sha) AS push_count
FROM listed WHERE json_type(element, 'sha') = 'VARCHAR'
QUALIFY row_number() OVER (PARTITION BY repo_id, sha ORDER BY pushed_at, event_id, actor_id, ref, message) = 1
"""
