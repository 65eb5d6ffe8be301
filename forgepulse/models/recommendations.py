"""Repository recommendations for each account that has watched at least one repository.

To avoid a cross join of accounts and repositories, a few candidates are generated per account and
ranked by a logistic regression model, trained on which candidates were watched in the last days
before the cutoff. Candidates come from three sources:

- repositories with sustained popularity that the account does not watch yet,
- repositories the account contributes to,
- repositories most watched by its collaborators (accounts with the same primary repository).
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    log1p,
    sequence,
    struct,
    trunc,
    when,
)

from forgepulse.functions import utc
from forgepulse.functions.events import is_watch
from forgepulse.models.regression import fit_logistic_regression
from forgepulse.operators.filters import filter_not_null
from forgepulse.operators.joins import lookup_join
from forgepulse.operators.periods import filter_before
from forgepulse.operators.ranking import (
    order_by_count_desc,
    with_stored_positions,
    top_n_rows,
)
from forgepulse.sources.scratch import materialize

_PAIR_COLUMNS = ["actor_id", "repo_id"]


def recommend(
    events: DataFrame,
    cutoff: date,
    limit: int = 10,
    label_days: int = 14,
    candidates_per_team: int = 10,
) -> DataFrame:
    """Return the top ``limit`` repositories each watcher is most likely to watch on or after ``cutoff``.

    Only repositories that already have a watcher are eligible. Watches in the last ``label_days``
    provide the training labels, and earlier events provide the features. Each team of collaborators
    contributes its ``candidates_per_team`` most watched repositories as candidates.
    """
    label_start = cutoff - timedelta(days=label_days)
    event_date = utc.date_of("created_at")
    is_contribution = ~is_watch()
    interactions = materialize(
        filter_before(filter_not_null(events, *_PAIR_COLUMNS), cutoff)
        .groupBy(*_PAIR_COLUMNS)
        .agg(
            F.min(when(is_watch(), event_date)).alias("watched_on"),
            count_if(is_contribution).alias("work"),
            count_if(is_contribution & (event_date < label_start)).alias(
                "earlier_work"
            ),
        )
    )
    prior_watch_date = when(col("watched_on") < label_start, col("watched_on"))
    prior_interactions = interactions.withColumns(
        {"watched_on": prior_watch_date, "work": col("earlier_work")}
    )
    training_candidates = _generate_candidates(
        prior_interactions, limit, candidates_per_team
    )
    training_df = materialize(
        training_candidates.join(
            interactions.select(*_PAIR_COLUMNS, "watched_on"), _PAIR_COLUMNS, "left"
        )
    )

    popularity = log1p("steady")
    is_contributor = col("works_there")
    features = [
        popularity,
        is_contributor,
        popularity * is_contributor,
        log1p("colleagues"),
    ]
    score = fit_logistic_regression(
        training_df, features, col("watched_on").isNotNull(), penalty=1e-5
    )
    scored = _generate_candidates(interactions, limit, candidates_per_team).withColumn(
        "score", score
    )
    ranked = top_n_rows(
        scored,
        limit,
        [desc("score"), *order_by_count_desc("steady", "repo_id")],
        within=["actor_id"],
    )
    return ranked.select("actor_id", "position", "repo_id", "score")


def _generate_candidates(
    interactions: DataFrame, limit: int, candidates_per_team: int
) -> DataFrame:
    """Return candidate (watcher, watched repository) pairs with their features, excluding existing watches."""
    watches = filter_not_null(interactions, "watched_on")
    watchers = watches.groupBy("actor_id").agg(count("*").alias("watching"))
    ranked_repos = _rank_by_sustained_popularity(watches)
    contributions = interactions.filter(col("work") > 0)
    candidates = (
        _get_popularity_candidates(watches, watchers, ranked_repos, limit)
        .unionByName(
            contributions.select(*_PAIR_COLUMNS, lit(1).alias("works_there")),
            allowMissingColumns=True,
        )
        .unionByName(
            _get_collaborator_candidates(watches, contributions, candidates_per_team),
            allowMissingColumns=True,
        )
        .groupBy(*_PAIR_COLUMNS)
        .agg(
            *[
                coalesce(F.max(name), lit(0)).alias(name)
                for name in ("works_there", "colleagues")
            ]
        )
        .join(watches, _PAIR_COLUMNS, "left_anti")
    )
    return lookup_join(
        lookup_join(candidates, watchers, "actor_id", "left_semi"),
        ranked_repos.drop("position"),
        "repo_id",
    )


def _rank_by_sustained_popularity(watches: DataFrame) -> DataFrame:
    """Rank watched repositories by watcher count, excluding each one's peak week to discount spikes."""
    popularity = (
        watches.groupBy("repo_id", trunc("watched_on", "week"))
        .count()
        .groupBy("repo_id")
        .agg((F.sum("count") - F.max("count")).alias("steady"))
    )
    return with_stored_positions(
        materialize(popularity.orderBy(*order_by_count_desc("steady", "repo_id")))
    )


def _get_popularity_candidates(
    watches: DataFrame, watchers: DataFrame, ranked_repos: DataFrame, limit: int
) -> DataFrame:
    """Return a superset of each watcher's ``limit`` most popular unwatched repositories.

    For an account that watches n repositories, these rank in the top n + ``limit``, each at most
    ``limit`` positions after a watched repository or after the start of the ranking.
    """
    ranked_watches = lookup_join(
        lookup_join(watches, ranked_repos, "repo_id"), watchers, "actor_id"
    )
    watched_positions = ranked_watches.filter(
        col("position") < col("watching") + limit
    ).select("actor_id", "position")
    next_positions = explode(sequence(col("position") + 1, col("position") + limit))
    start_positions = watched_positions.unionByName(
        watchers.select("actor_id", lit(0).alias("position"))
    )
    return lookup_join(
        start_positions.withColumn("position", next_positions), ranked_repos, "position"
    ).select(*_PAIR_COLUMNS)


def _get_collaborator_candidates(
    watches: DataFrame, contributions: DataFrame, limit: int
) -> DataFrame:
    teams = contributions.groupBy("actor_id").agg(
        F.max(struct("work", "repo_id"))["repo_id"].alias("team")
    )
    watch_counts = (
        lookup_join(watches, teams, "actor_id")
        .groupBy("team", "repo_id")
        .agg(count("*").alias("colleagues"))
    )
    top_repos = top_n_rows(
        watch_counts.filter(col("colleagues") > 1),
        limit,
        order_by_count_desc("colleagues", "repo_id"),
        ["team"],
    )
    return lookup_join(teams, top_repos, "team").select(*_PAIR_COLUMNS, "colleagues")
