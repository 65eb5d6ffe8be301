"""Repository name and login history. Counts are keyed by name, so renames split them and reused names merge them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, bool_or, coalesce, col, count, lit, struct

from forgepulse.operators.filters import filter_not_null
from forgepulse.operators.joins import lookup_join
from forgepulse.operators.sequences import with_next, with_row_number, with_previous
from forgepulse.sources.scratch import materialize


def repo_name_history(events: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of repository names. Reverting to an earlier name starts a new version."""
    return _build_name_history(events, "repo_id", "repo_name")


def login_history(events: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of actor logins. Reverting to an earlier login starts a new version."""
    return _build_name_history(events, "actor_id", "actor_login")


def _name_time_ranges(
    events: DataFrame, key_column: str, name_column: str
) -> DataFrame:
    """Return the first and last event timestamps for each (key, name) pair."""
    grouped = filter_not_null(events, key_column, name_column, "created_at").groupBy(
        key_column, name_column
    )
    return grouped.agg(
        F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at")
    )


def _build_name_history(
    events: DataFrame, key_column: str, name_column: str
) -> DataFrame:
    """Build the name history per key. Most keys have a single name, so only events of renamed keys are sorted."""
    key_summary = materialize(
        _name_time_ranges(events, key_column, name_column)
        .groupBy(key_column)
        .agg(
            count("*").alias("names"),
            F.max(name_column).alias(name_column),
            F.min("first_at").alias("valid_from"),
        )
    )
    unchanged = key_summary.filter(col("names") == 1).select(
        key_column, lit(1).alias("version"), name_column, "valid_from"
    )
    names_by_timestamp = (
        lookup_join(
            filter_not_null(events, key_column, name_column, "created_at"),
            key_summary.filter(col("names") > 1).select(key_column),
            key_column,
            "left_semi",
        )
        .groupBy(key_column, col("created_at").alias("valid_from"))
        .agg(F.max(name_column).alias(name_column))
    )
    changes = materialize(
        with_previous(names_by_timestamp, key_column, "valid_from", carry=[name_column])
        .filter(~col(name_column).eqNullSafe(col("previous")[name_column]))
        .drop("previous")
    )
    versions = with_next(
        with_row_number(changes, key_column, "valid_from", "version"),
        key_column,
        "valid_from",
    )
    renamed = versions.select(
        key_column,
        col("version").cast("int"),
        name_column,
        "valid_from",
        col("next.valid_from").alias("valid_to"),
    )
    return renamed.unionByName(unchanged, allowMissingColumns=True)


def name_handovers(events: DataFrame) -> DataFrame:
    """Find reused names, pairing each repository's first use of a name with the previous repository to adopt it.

    ``released_at`` is the previous repository's last event under the name; it is after ``taken_at`` if they overlap.
    """
    name_ranges = _name_time_ranges(events, "repo_id", "repo_name")
    ranges_with_previous = with_previous(
        name_ranges,
        "repo_name",
        "first_at",
        carry=["repo_id", "last_at"],
        ties=[asc("repo_id")],
    )
    return filter_not_null(ranges_with_previous, "previous").select(
        "repo_name",
        col("previous.repo_id").alias("from_repo_id"),
        col("repo_id").alias("to_repo_id"),
        col("previous.last_at").alias("released_at"),
        col("first_at").alias("taken_at"),
    )


def remap_counts_to_current_names(counts: DataFrame, events: DataFrame) -> DataFrame:
    """Remap counts that predate the events to the latest name of the repository that first used each name."""
    name_ranges = materialize(_name_time_ranges(events, "repo_id", "repo_name"))
    first_repo_by_name = name_ranges.groupBy(col("repo_name").alias("name")).agg(
        F.min(struct("first_at", "repo_id"))["repo_id"].alias("repo_id")
    )
    latest_names = name_ranges.groupBy("repo_id").agg(
        F.max(struct("last_at", "repo_name"))["repo_name"].alias("repo_name")
    )
    return (
        counts.join(
            lookup_join(first_repo_by_name, latest_names, "repo_id"), "name", "left"
        )
        .withColumn("repo_name", coalesce("repo_name", "name"))
        .groupBy("repo_name")
        .agg(
            F.sum("watch_count").alias("watch_count"),
            count("*").alias("name_count"),
            bool_or(col("name") != col("repo_name")).alias("renamed"),
        )
    )
