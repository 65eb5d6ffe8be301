"""Count watch events per hourly file and upsert the counts into a table keyed by repository name."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lag,
    lead,
    lit,
    max_by,
    raise_error,
    when,
)

from forgepulse.functions import hours, utc
from forgepulse.functions.events import is_watch
from forgepulse.operators.filters import filter_not_null
from forgepulse.operators.joins import lookup_join


def count_watches(landed: DataFrame) -> DataFrame:
    """Count watch events per landed file and repository name. Null names form their own group."""
    by_name = landed.filter(is_watch("type")).groupBy(
        "file_name", col("repo.name").alias("name")
    )
    return by_name.agg(count("*").alias("watch_count"))


def get_latest_counts(counts: DataFrame) -> DataFrame:
    """Return the latest hourly count for each name, equivalent to merging the hours in order."""
    hourly_counts = filter_not_null(counts, "name").withColumn(
        "hour", hours.file_hour()
    )
    return hourly_counts.groupBy("name").agg(
        max_by("watch_count", "hour").alias("watch_count"),
        F.max("hour").alias("source_hour"),
    )


def merge_counts(main: DataFrame, staged: DataFrame) -> DataFrame:
    """Merge staged counts into the main table, failing if ``staged`` contains duplicate names.

    A staged count overwrites the stored count rather than incrementing it, unless the stored count is
    from a later hour. This makes merges idempotent and order-independent. Each output row also
    includes its ``old_count`` and an ``action`` of inserted, updated or kept.
    """
    old = main.select(
        "name",
        col("watch_count").alias("old_count"),
        col("source_hour").alias("old_hour"),
    )
    duplicate_error = raise_error(
        concat_ws(" ", "name", lit("is staged more than once"))
    )
    validated_count = when(count("*") == 1, F.max("watch_count")).otherwise(
        duplicate_error
    )
    new = staged.groupBy("name").agg(
        validated_count.alias("new_count"), F.max("source_hour").alias("new_hour")
    )
    should_apply = col("new_count").isNotNull() & (
        col("old_hour").isNull() | (col("new_hour") >= col("old_hour"))
    )
    action = (
        when(col("old_count").isNull(), "inserted")
        .when(should_apply, "updated")
        .otherwise("kept")
    )
    return old.join(new, "name", "full").select(
        "name",
        when(should_apply, col("new_count"))
        .otherwise(col("old_count"))
        .alias("watch_count"),
        when(should_apply, col("new_hour"))
        .otherwise(col("old_hour"))
        .alias("source_hour"),
        "old_count",
        action.alias("action"),
    )


def upsert_counts(main: DataFrame, staged: DataFrame) -> DataFrame:
    """Return the upserted main table, applying ``merge_counts`` only to the staged names.

    If the staged table is small enough to broadcast, the unmatched rows of the main table are copied
    without a shuffle. Otherwise the matched and unmatched rows share a single shuffle.
    """
    staged_names = staged.select("name")
    merged = merge_counts(lookup_join(main, staged_names, "name", "left_semi"), staged)
    return lookup_join(main, staged_names, "name", "left_anti").unionByName(
        merged.select(*main.columns)
    )


def roll_back_hours(
    main: DataFrame,
    hour_starts: Iterable[datetime],
    staged: DataFrame,
    history: DataFrame,
    baseline: DataFrame,
) -> DataFrame:
    """Roll back counts from the given hours before merging their ``staged`` corrections.

    Each name reverts to its latest count in ``history`` (all other hours), falling back to ``baseline``,
    and is deleted if it is in neither. Only names missing from their corrected hour are looked up.
    """
    in_corrected_hours = col("source_hour").isin(
        [utc.timestamp_literal(start) for start in hour_starts]
    )
    stale_names = (
        main.filter(in_corrected_hours)
        .join(staged, ["name", "source_hour"], "left_anti")
        .select("name")
    )
    if stale_names.isEmpty():
        return main
    previous_counts = get_latest_counts(history.join(stale_names, "name", "left_semi"))
    restored = merge_counts(
        baseline.join(stale_names, "name", "left_semi"), previous_counts
    )
    return main.join(stale_names, "name", "left_anti").unionByName(
        restored.select(*main.columns)
    )


def validate_names(counts: DataFrame) -> DataFrame:
    """Return one row per count file and name, with its row count (``copies``) and any violated ``rule``."""
    rule = when(col("name").isNull(), "name_required").when(
        col("copies") > 1, "name_unique"
    )
    return (
        counts.groupBy("file_name", "name")
        .agg(count("*").alias("copies"), F.max("watch_count").alias("watch_count"))
        .withColumn("rule", rule)
    )


def get_accepted_counts(counts: DataFrame) -> DataFrame:
    """Return the rows whose name is non-null and unique within its count file."""
    return (
        validate_names(counts)
        .filter(col("rule").isNull())
        .select("file_name", "name", "watch_count")
    )


def get_rejected_counts(counts: DataFrame) -> DataFrame:
    """Return the rows that fail name validation, each with the rule it violates."""
    violations = filter_not_null(validate_names(counts), "rule").select(
        "file_name", "name", "rule"
    )
    return lookup_join(counts, violations, ["file_name", "name"])


def preview_merge(counts: DataFrame, main: DataFrame) -> DataFrame:
    """Report each count file's validation results and the inserts and updates that merging it alone would make."""
    existing_names = main.select("name", lit(True).alias("known"))
    is_accepted = col("rule").isNull()
    return (
        validate_names(counts)
        .join(existing_names, "name", "left")
        .groupBy("file_name")
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum(when(col("name").isNull(), col("copies")).otherwise(0)).alias(
                "null_names"
            ),
            count_if(col("rule") == "name_unique").alias("repeated_names"),
            count_if(is_accepted & col("known").isNotNull()).alias("would_update"),
            count_if(is_accepted & col("known").isNull()).alias("would_insert"),
        )
        .withColumn("is_valid", (col("null_names") == 0) & (col("repeated_names") == 0))
    )


def build_change_log(main: DataFrame, counts: DataFrame) -> DataFrame:
    """Return the changes from merging count files chronologically, with each count's validity interval.

    A name has at most one accepted row per hour, which bounds the size of its window partition.
    """
    name_window = Window.partitionBy("name").orderBy("changed_at")
    hourly_counts = get_accepted_counts(counts).select(
        "name",
        hours.file_hour().alias("changed_at"),
        col("watch_count").alias("new_count"),
    )
    return (
        hourly_counts.join(main.select("name", "watch_count"), "name", "left")
        .withColumn(
            "old_count", coalesce(lag("new_count").over(name_window), "watch_count")
        )
        .filter(~col("old_count").eqNullSafe(col("new_count")))
        .select(
            "name",
            "changed_at",
            "old_count",
            "new_count",
            lead("changed_at").over(name_window).alias("valid_to"),
        )
    )
