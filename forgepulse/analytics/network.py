"""Graph analytics over actors and the repositories they watch and contribute to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, unix_seconds

from forgepulse.functions.events import is_contribution
from forgepulse.operators import graph
from forgepulse.operators.filters import (
    get_bot_ids,
    filter_not_null,
    filter_watch_events,
    exclude_bots,
)
from forgepulse.operators.joins import lookup_join
from forgepulse.operators.lockstep import Partnerships, find_partners
from forgepulse.operators.ranking import order_by_count_desc, top_n_rows
from forgepulse.operators.similarity import nearest_items
from forgepulse.sources.scratch import materialize

_PAIR_COLUMNS = ("actor_id", "repo_id")


def watch_pairs(events: DataFrame) -> DataFrame:
    return filter_watch_events(events, *_PAIR_COLUMNS).select(*_PAIR_COLUMNS).distinct()


def co_watched(events: DataFrame, limit: int = 10) -> DataFrame:
    """Find each repository's nearest neighbours by Jaccard similarity, requiring at least two shared watchers."""
    return nearest_items(watch_pairs(events).toDF("member", "item"), limit).select(
        col("item").alias("repo_id"),
        "position",
        col("other").alias("other_repo_id"),
        col("shared").alias("shared_watchers"),
        "jaccard",
    )


def influence(
    events: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute repository PageRank on the bipartite actor-repository watch graph."""
    ranks = graph.bipartite_pagerank(
        watch_pairs(events), *_PAIR_COLUMNS, iterations, damping
    )
    return ranks.withColumnRenamed("degree", "watchers")


def ecosystems(events: DataFrame) -> DataFrame:
    """Find connected components of repositories linked by shared non-bot contributors."""
    pairs = (
        filter_not_null(events, *_PAIR_COLUMNS)
        .filter(is_contribution())
        .select(*_PAIR_COLUMNS)
        .distinct()
    )
    contributions = materialize(exclude_bots(pairs, events))
    # Linking an actor's repositories to the one with the smallest id gives the same components as linking all pairs.
    anchor_repos = contributions.groupBy("actor_id").agg(F.min("repo_id").alias("node"))
    repo_components = graph.connected_components(
        lookup_join(contributions, anchor_repos, "actor_id"), "repo_id", "node"
    )
    actor_counts = (
        repo_components.join(anchor_repos.groupBy("node").count(), "node")
        .groupBy("component")
        .agg(F.sum("count").alias("component_actors"))
    )
    return lookup_join(repo_components, actor_counts, "component").withColumnsRenamed(
        {"node": "repo_id", "component": "component_id", "size": "component_repos"}
    )


def communities(events: DataFrame, iterations: int = 5) -> DataFrame:
    """Detect communities of repositories with shared non-bot actors using weighted label propagation."""
    edges = exclude_bots(
        filter_not_null(events, *_PAIR_COLUMNS)
        .groupBy(*_PAIR_COLUMNS)
        .agg(count("*").alias("weight")),
        events,
    )
    labels = graph.bipartite_communities(
        edges, *_PAIR_COLUMNS, iterations
    ).withColumnRenamed("label", "community_id")
    sizes = labels.groupBy("community_id").agg(count("*").alias("community_size"))
    return lookup_join(labels, sizes, "community_id")


def find_co_watchers(
    events: DataFrame, max_gap: int = 900, min_repos: int = 3
) -> Partnerships:
    """Find actors who first watched at least ``min_repos`` repositories within ``max_gap`` seconds of each other."""
    first_watches = (
        filter_watch_events(events, *_PAIR_COLUMNS, "created_at")
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.min(unix_seconds("created_at")))
    )
    return find_partners(
        first_watches.toDF("member", "item", "second"), max_gap, min_repos
    )


def watch_rings(events: DataFrame, max_gap: int = 900, min_repos: int = 3) -> DataFrame:
    """Detect watch rings as connected components of the actors linked by ``find_co_watchers``."""
    co_watchers = find_co_watchers(events, max_gap, min_repos)
    return (
        co_watchers.counts.withColumnRenamed("member", "node")
        .join(graph.connected_components(co_watchers.links, "member", "other"), "node")
        .withColumnsRenamed(
            {"node": "actor_id", "component": "ring_id", "size": "ring_size"}
        )
    )


def organic_ranking(events: DataFrame, limit: int = 100) -> DataFrame:
    """Return the top repositories by distinct watchers, excluding declared bots and watch ring members."""
    suspect_actors = (
        get_bot_ids(events)
        .union(find_co_watchers(events).counts.select("member"))
        .distinct()
    )
    watcher_counts = (
        lookup_join(
            watch_pairs(events),
            suspect_actors.withColumn("suspect", lit(True)),
            "actor_id",
            "left",
        )
        .groupBy("repo_id")
        .agg(
            count_if(isnull("suspect")).alias("organic_watchers"),
            count("suspect").alias("suspect_watchers"),
        )
    )
    return top_n_rows(
        watcher_counts, limit, order_by_count_desc("organic_watchers", "repo_id")
    ).select("position", *watcher_counts.columns)
