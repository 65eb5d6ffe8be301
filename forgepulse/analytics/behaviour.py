"""Per-actor behaviour over time. Events are deduplicated on all columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    median,
    mode,
    struct,
    unix_seconds,
    when,
)

from forgepulse.functions import utc
from forgepulse.functions.events import is_watch
from forgepulse.operators.dedupe import drop_duplicate_events
from forgepulse.operators.filters import filter_not_null
from forgepulse.operators.sequences import with_previous


def _seconds_since_previous() -> Column:
    return unix_seconds("created_at") - unix_seconds("previous.created_at")


def actor_features(events: DataFrame) -> DataFrame:
    """Compute each actor's event volume, repository count, most frequent type and inter-event gaps.

    The exact median keeps one counter per distinct gap. Gaps are whole seconds that sum to the actor's
    time span s, so there are at most sqrt(2s) + 1 distinct values: about 25,000 over ten years.
    """
    valid_events = filter_not_null(events, "actor_id", "created_at")
    is_first_of_day = ~utc.date_of("created_at").eqNullSafe(
        utc.date_of("previous.created_at")
    )
    latest_login = F.max(
        when(col("actor_login").isNotNull(), struct("created_at", "actor_login"))
    )
    features = (
        with_previous(drop_duplicate_events(valid_events), "actor_id", "created_at")
        .groupBy("actor_id")
        .agg(
            latest_login["actor_login"].alias("actor_login"),
            count("*").alias("event_count"),
            count_if(is_first_of_day).alias("active_days"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
            mode("event_type", deterministic=True).alias("top_type"),
            median(_seconds_since_previous()).alias("median_gap"),
            F.max(_seconds_since_previous()).cast("double").alias("max_gap"),
        )
    )
    repo_counts = valid_events.groupBy("actor_id").agg(
        count_distinct("repo_id").alias("repo_count")
    )
    return features.join(repo_counts, "actor_id").select(
        *features.columns[:3], "repo_count", *features.columns[3:]
    )


def sessions(events: DataFrame, max_gap: int = 1800) -> DataFrame:
    """Sessionise each actor's events, splitting on inactivity gaps of more than ``max_gap`` seconds.

    Events in the same ``max_gap``-second time bucket always share a session, so boundaries are computed
    over buckets rather than events. This avoids skew from a bot's long-running session.
    """
    join_keys = ["actor_id", "slot"]
    time_bucket = utc.time_bucket("created_at", max_gap).alias("slot")
    valid_events = filter_not_null(events, "actor_id", "created_at")
    actor_window = Window.partitionBy("actor_id").orderBy("slot")
    gap_seconds = unix_seconds("first_at") - unix_seconds(
        lag("last_at").over(actor_window)
    )
    bucket_sessions = (
        valid_events.groupBy("actor_id", time_bucket)
        .agg(
            F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at")
        )
        .withColumn("pause", gap_seconds)
        .withColumn(
            "opened_at",
            when(col("pause").isNull() | (col("pause") > max_gap), col("first_at")),
        )
        .select(
            *join_keys, F.max("opened_at").over(actor_window).alias("session_start")
        )
    )
    return (
        drop_duplicate_events(valid_events)
        .withColumn("slot", time_bucket)
        .join(bucket_sessions, join_keys)
        .groupBy("actor_id", "session_start")
        .agg(
            F.max("created_at").alias("session_end"),
            count("*").alias("event_count"),
            count_if(is_watch()).alias("watch_count"),
            count_distinct("repo_id").alias("repo_count"),
        )
    )


def type_transitions(events: DataFrame) -> DataFrame:
    """Compute the count, probability and mean gap of type transitions between an actor's consecutive events."""
    deduped_events = drop_duplicate_events(
        filter_not_null(events, "actor_id", "event_type", "created_at")
    )
    tie_breakers = [asc_nulls_last("event_id"), asc("event_type")]
    outgoing_total = F.sum("transition_count").over(Window.partitionBy("from_type"))
    return (
        with_previous(
            deduped_events,
            "actor_id",
            "created_at",
            carry=["event_type"],
            ties=tie_breakers,
        )
        .filter(col("previous").isNotNull())
        .groupBy(
            col("previous.event_type").alias("from_type"),
            col("event_type").alias("to_type"),
        )
        .agg(
            count("*").alias("transition_count"),
            avg(_seconds_since_previous()).alias("mean_seconds"),
        )
        .withColumn("probability", col("transition_count") / outgoing_total)
        .select(
            "from_type", "to_type", "transition_count", "probability", "mean_seconds"
        )
    )
