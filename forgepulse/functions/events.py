"""Event type constants, bot detection and column expressions for flattening landed events."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

from forgepulse.functions import utc

# Event types, matched as exact strings.
WATCH = "WatchEvent"
FORK = "ForkEvent"
PUSH = "PushEvent"
PULL_REQUEST = "PullRequestEvent"
PULL_REQUEST_REVIEW = "PullRequestReviewEvent"
CONTRIBUTION_TYPES = (PUSH, PULL_REQUEST)

# Login suffix of declared bot accounts.
BOT_SUFFIX = "[bot]"


def is_watch(type_column: str = "event_type") -> Column:
    return col(type_column) == WATCH


def is_contribution() -> Column:
    return col("event_type").isin(*CONTRIBUTION_TYPES)


def has_bot_login() -> Column:
    return col("actor_login").isNotNull() & col("actor_login").endswith(BOT_SUFFIX)


def event_date() -> Column:
    """Return the UTC date of a flattened event."""
    return utc.date_of("created_at").alias("event_date")


def flat_columns() -> list[Column]:
    """Return the seven column expressions that flatten a landed event."""
    return [
        col("id").alias("event_id"),
        col("type").alias("event_type"),
        *[
            col(path).alias(path.replace(".", "_"))
            for path in ("actor.id", "actor.login", "repo.id", "repo.name")
        ],
        utc.truncate_to_seconds(utc.from_timestamp_ntz("created_at")).alias(
            "created_at"
        ),
    ]
