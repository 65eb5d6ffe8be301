"""Repository, owner and contributor metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping,
    least,
    lit,
    struct,
    substring_index,
    try_divide,
    unix_seconds,
    when,
)

from forgepulse.functions import utc
from forgepulse.functions.events import (
    FORK,
    PULL_REQUEST,
    WATCH,
    event_date,
    is_contribution,
    is_watch,
)
from forgepulse.operators.dedupe import drop_duplicate_events
from forgepulse.operators.filters import filter_not_null
from forgepulse.operators.joins import lookup_join
from forgepulse.sources.scratch import materialize


def owner_activity(events: DataFrame) -> DataFrame:
    """Return activity counts and the top repository per owner (the repository name up to its first slash)."""
    events_with_owner = events.filter(col("repo_name").contains("/"))
    owner = substring_index("repo_name", "/", 1).alias("owner")
    top_repo = F.min(struct(-col("watch_count"), -col("event_count"), "repo_name"))
    owner_stats = (
        events_with_owner.groupBy("repo_name")
        .agg(count("*").alias("event_count"), count_if(is_watch()).alias("watch_count"))
        .groupBy(owner)
        .agg(
            count("*").alias("repo_count"),
            F.sum("event_count").alias("event_count"),
            F.sum("watch_count").alias("watch_count"),
            top_repo["repo_name"].alias("top_repo"),
        )
    )
    actor_counts = events_with_owner.groupBy(owner).agg(
        count_distinct("actor_id").alias("actor_count")
    )
    return owner_stats.join(actor_counts, "owner").select(
        "owner", "repo_count", "event_count", "watch_count", "actor_count", "top_repo"
    )


def scorecard(events: DataFrame) -> DataFrame:
    """Compute event volume, audience and contributor concentration per repository from deduplicated events."""
    repo_window = Window.partitionBy("repo_id")
    tier_total = col("made") * col("contributors")
    higher_tiers_total = (
        F.sum(tier_total).over(repo_window.orderBy(desc("made"))) - tier_total
    )
    contributors_to_reach_half = ceil(
        try_divide(
            F.sum(tier_total).over(repo_window) - 2 * higher_tiers_total,
            2 * col("made"),
        )
    )
    return (
        _contribution_tiers(events)
        .withColumn(
            "needed",
            when(
                contributors_to_reach_half > 0,
                least(contributors_to_reach_half, "contributors"),
            ).otherwise(0),
        )
        .groupBy("repo_id")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in (
                    "event_count",
                    "active_days",
                    "watchers",
                    "forkers",
                    "contributors",
                )
            ],
            try_divide(F.max("made"), F.sum(tier_total)).alias("top_share"),
            F.sum("needed").alias("core_contributors"),
        )
    )


def _contribution_tiers(events: DataFrame) -> DataFrame:
    """Aggregate each repository into tiers of actors with the same contribution count (``made``).

    With n contributions there are at most sqrt(2n) + 1 tiers, which bounds the window partition size.
    Grouping sets aggregate by actor and by day in a single pass; the per-day rows fall into tier 0.
    """
    is_day_group = grouping("actor_id") == 1
    is_actor_group = col("actor_id").isNotNull()
    return (
        drop_duplicate_events(filter_not_null(events, "repo_id"))
        .withColumn("day", event_date())
        .groupingSets(
            [["repo_id", "actor_id"], ["repo_id", "day"]], "repo_id", "actor_id", "day"
        )
        .agg(
            when(is_day_group, count("*")).alias("rows"),
            (is_actor_group & bool_or(is_watch())).alias("watched"),
            (is_actor_group & bool_or(col("event_type") == FORK)).alias("forked"),
            when(is_actor_group, count_if(is_contribution()))
            .otherwise(0)
            .alias("made"),
        )
        .groupBy("repo_id", "made")
        .agg(
            F.sum("rows").alias("event_count"),
            count("day").alias("active_days"),
            count_if("watched").alias("watchers"),
            count_if("forked").alias("forkers"),
            count_if(col("made") > 0).alias("contributors"),
        )
    )


def contribution_funnel(events: DataFrame, days: int = 30) -> DataFrame:
    """Compute each repository's watch -> fork -> pull request funnel, within ``days`` of an actor's first watch."""
    join_keys = ["repo_id", "actor_id"]

    def get_event_times(event_type: str) -> DataFrame:
        matching_events = filter_not_null(events, *join_keys, "created_at").filter(
            col("event_type") == event_type
        )
        return matching_events.select(
            *join_keys, unix_seconds("created_at").alias("at")
        )

    def find_next_step(previous_step: DataFrame, event_type: str) -> DataFrame:
        in_conversion_window = (col("at") > col("reached")) & (
            col("at") <= col("watched") + days * utc.SECONDS_PER_DAY
        )
        later_events = lookup_join(
            get_event_times(event_type), previous_step, join_keys
        ).filter(in_conversion_window)
        return later_events.groupBy(*join_keys, "watched").agg(
            F.min("at").alias("reached")
        )

    watched = (
        get_event_times(WATCH)
        .groupBy(*join_keys)
        .agg(F.min("at").alias("watched"), F.min("at").alias("reached"))
    )
    forked = materialize(find_next_step(watched, FORK))
    converted = find_next_step(forked, PULL_REQUEST)
    step = col("step")
    return (
        watched.withColumn("step", lit(WATCH))
        .unionByName(forked.withColumn("step", lit(FORK)))
        .unionByName(converted.withColumn("step", lit(PULL_REQUEST)))
        .groupBy("repo_id")
        .agg(
            count_if(step == WATCH).alias("watchers"),
            count_if(step == FORK).alias("forked"),
            count_if(step == PULL_REQUEST).alias("converted"),
            avg(when(step == FORK, col("reached") - col("watched"))).alias(
                "mean_seconds_to_fork"
            ),
        )
    )
