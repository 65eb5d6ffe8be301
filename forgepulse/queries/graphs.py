"""Reports on the graph of accounts and repositories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgepulse.analytics import network
from forgepulse.queries.sql_parts import EVENTS_CTE, HUMAN_EVENTS_CTE
from forgepulse.sources import snapshot

_WATCH_PAIRS = """pairs AS (
    SELECT actor_id, repo_id, epoch(min(created_at)) AS first_at FROM activity_events
    WHERE event_type = 'WatchEvent' AND actor_id IS NOT NULL AND repo_id IS NOT NULL GROUP BY ALL)"""

_PARTNER_LINKS = """links AS (
    SELECT a.actor_id AS node, b.actor_id AS other FROM pairs a JOIN pairs b USING (repo_id)
    WHERE a.actor_id <> b.actor_id AND abs(a.first_at - b.first_at) <= 900 GROUP BY ALL HAVING count(*) >= 3)"""

# Find connected components by propagating the minimum node ID. links(node, other) must hold each edge in both directions.
_COMPONENTS = """components(node, least_node) USING KEY (node) AS (
    SELECT DISTINCT node, node FROM links
    UNION ALL
    SELECT links.other, min(changed.least_node)
    FROM components changed JOIN links USING (node) JOIN recurring.components known ON known.node = links.other
    WHERE changed.least_node < known.least_node GROUP BY links.other)"""


def co_watched_repos(spark: SparkSession, folder: str) -> DataFrame:
    """Return each repository's top ten co-watched repositories, ranked by Jaccard similarity."""
    return network.co_watched(snapshot.read_events(spark, folder))


CO_WATCHED_REPOS_SQL = f"""
WITH {_WATCH_PAIRS},
sized AS (SELECT *, count(*) OVER (PARTITION BY repo_id) AS size FROM pairs),
alike AS (
    SELECT a.repo_id, b.repo_id AS other_repo_id, count(*) AS shared_watchers,
           shared_watchers / (a.size + b.size - shared_watchers) AS jaccard
    FROM sized a JOIN sized b ON a.actor_id = b.actor_id AND a.repo_id <> b.repo_id
    GROUP BY a.repo_id, b.repo_id, a.size, b.size HAVING shared_watchers >= 2)
SELECT repo_id,
       row_number() OVER (PARTITION BY repo_id ORDER BY jaccard DESC, shared_watchers DESC, other_repo_id)::INT
           AS position,
       other_repo_id, shared_watchers, jaccard
FROM alike QUALIFY position <= 10
"""


def repo_influence_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each repository's PageRank in the account-repository watch graph."""
    return network.influence(snapshot.read_events(spark, folder))


REPO_INFLUENCE_RANK_SQL = f"""
WITH RECURSIVE {_WATCH_PAIRS},
links AS (
    SELECT *, count(*) OVER (PARTITION BY node) AS degree, count(DISTINCT node) OVER () AS n
    FROM (SELECT 'a' || actor_id AS node, 'r' || repo_id AS other FROM pairs
          UNION ALL SELECT 'r' || repo_id, 'a' || actor_id FROM pairs)),
scores AS (
    SELECT DISTINCT 0 AS step, node, 1 / n AS score FROM links
    UNION ALL
    SELECT step + 1, other, 0.15::DOUBLE / n + 0.85 * sum(score / degree)
    FROM scores JOIN links USING (node) WHERE step < 20 GROUP BY step, other, n)
SELECT repo_id, count(*) AS watchers, score FROM pairs JOIN scores ON node = 'r' || repo_id AND step = 20 GROUP BY ALL
"""


def collaboration_components(spark: SparkSession, folder: str) -> DataFrame:
    """Group repositories into connected components based on shared contributors."""
    return network.ecosystems(snapshot.read_events(spark, folder))


COLLABORATION_COMPONENTS_SQL = f"""
WITH RECURSIVE {EVENTS_CTE}, {HUMAN_EVENTS_CTE},
pairs AS (
    SELECT DISTINCT actor_id, repo_id FROM human_events
    WHERE event_type IN ('PushEvent', 'PullRequestEvent') AND repo_id IS NOT NULL),
links AS (SELECT DISTINCT a.repo_id AS node, b.repo_id AS other FROM pairs a JOIN pairs b USING (actor_id)),
{_COMPONENTS}
SELECT DISTINCT repo_id, least_node AS component_id, count(DISTINCT repo_id) OVER component AS component_repos,
       count(DISTINCT actor_id) OVER component AS component_actors
FROM pairs JOIN components ON node = repo_id WINDOW component AS (PARTITION BY least_node)
"""


def repo_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Use label propagation to detect communities of repositories that share active accounts."""
    return network.communities(snapshot.read_events(spark, folder))


REPO_COMMUNITIES_SQL = f"""
WITH RECURSIVE {EVENTS_CTE}, {HUMAN_EVENTS_CTE},
edges AS (SELECT actor_id, repo_id, count(*) AS weight FROM human_events WHERE repo_id IS NOT NULL GROUP BY ALL),
links AS (
    SELECT 0 AS turn, repo_id AS node, actor_id AS other, weight FROM edges
    UNION ALL SELECT 1, actor_id, repo_id, weight FROM edges),
spread AS (
    SELECT DISTINCT 0 AS step, repo_id AS node, repo_id AS label FROM edges
    UNION ALL
    SELECT step + 1, other, label FROM spread JOIN links USING (node) WHERE step < 10 AND turn = step % 2
    GROUP BY step, other, label
    QUALIFY row_number() OVER (PARTITION BY other ORDER BY sum(weight) DESC, label DESC) = 1)
SELECT node AS repo_id, label AS community_id, count(*) OVER (PARTITION BY label) AS community_size
FROM spread WHERE step = 10
"""


def coordinated_watch_rings(spark: SparkSession, folder: str) -> DataFrame:
    """Detect rings of accounts that watch the same repositories within a short time window."""
    return network.watch_rings(snapshot.read_events(spark, folder))


COORDINATED_WATCH_RINGS_SQL = f"""
WITH RECURSIVE {_WATCH_PAIRS}, {_PARTNER_LINKS}, {_COMPONENTS}
SELECT node AS actor_id, count(*) AS partner_count, least_node AS ring_id,
       count(*) OVER (PARTITION BY least_node) AS ring_size
FROM links JOIN components USING (node) GROUP BY node, least_node
"""


def organic_watch_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 repositories by distinct watchers, excluding bots and coordinated rings."""
    return network.organic_ranking(snapshot.read_events(spark, folder))


ORGANIC_WATCH_RANKING_SQL = f"""
WITH {_WATCH_PAIRS}, {_PARTNER_LINKS},
suspects AS (SELECT node FROM links UNION SELECT actor_id FROM activity_events WHERE ends_with(actor_login, '[bot]')),
audiences AS (
    SELECT repo_id, count(*) - count(node) AS organic_watchers, count(node) AS suspect_watchers
    FROM pairs LEFT JOIN suspects ON node = actor_id GROUP BY repo_id)
SELECT row_number() OVER (ORDER BY organic_watchers DESC, repo_id)::INT AS position, *
FROM audiences QUALIFY position <= 100
"""
