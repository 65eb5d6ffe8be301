"""Deterministic deduplication of events that are delivered more than once."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct

from forgepulse.functions.buckets import log_scale_bucket
from forgepulse.operators.joins import lookup_join
from forgepulse.schemas import EVENT_COLUMNS

# Deduplication keeps the version of an event that sorts first by these columns.
VERSION_ORDER = (
    "created_at",
    "event_type",
    "actor_id",
    "actor_login",
    "repo_id",
    "repo_name",
)


def min_row_per_key(
    df: DataFrame, key: str, order_by: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return the key and ``order_by`` columns of the minimum row per key, with nulls sorted last.

    Uses an aggregation, so duplicates are combined map-side before the shuffle. Additional per-key
    aggregates can be passed as ``extra_aggs``.
    """
    sort_fields = [
        field
        for name in order_by
        for field in (isnull(name).alias(f"_no_{name}"), col(name))
    ]
    aliased_aggs = [aggregate.alias(name) for name, aggregate in extra_aggs.items()]
    min_rows = df.groupBy(key).agg(
        F.min(struct(*sort_fields)).alias("least"), *aliased_aggs
    )
    return min_rows.select(key, *[f"least.{name}" for name in order_by], *extra_aggs)


def one_row_per_event(events: DataFrame) -> DataFrame:
    """Deduplicate events by id, or by all event columns when the id is null."""
    deduped_by_id = min_row_per_key(
        events.filter(col("event_id").isNotNull()), "event_id", VERSION_ORDER
    )
    return drop_duplicate_events(events.filter(col("event_id").isNull())).unionByName(
        deduped_by_id
    )


def drop_duplicate_events(events: DataFrame) -> DataFrame:
    """Select the seven event columns and drop exact duplicates."""
    return events.select(*EVENT_COLUMNS).distinct()


def compute_id_ranges(incoming: DataFrame) -> list[tuple[int, int]]:
    """Compute a few narrow ranges that cover all incoming event ids.

    Ids increase roughly with time, so these ranges let an hourly load skip nearly all historical data.
    An old outlier id gets its own range instead of widening the others.
    """
    event_id = col("event_id")
    non_null_ids = incoming.select("event_id").filter(isnotnull("event_id"))
    sample_row = non_null_ids.first()
    bucket = log_scale_bucket(
        event_id, centre=sample_row.event_id if sample_row else 0, growth=16
    )
    return [
        (low, high)
        for _, low, high in non_null_ids.groupBy(bucket)
        .agg(F.min(event_id), F.max(event_id))
        .collect()
    ]


def get_ids_in_ranges(
    stored: DataFrame, ranges: Sequence[tuple[int, int]]
) -> DataFrame:
    """Return the distinct event ids within ``ranges``. The filter is pushed down to the Parquet scan."""
    in_range = reduce(
        operator.or_,
        [col("event_id").between(low, high) for low, high in ranges],
        lit(False),
    )
    return stored.filter(in_range).select("event_id").distinct()


def get_new_events(
    incoming: DataFrame, existing_ids: DataFrame, priority_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the deduplicated incoming events whose id is non-null and not in ``existing_ids``.

    Keeps the version that sorts first by ``priority_cols`` and then by ``VERSION_ORDER``. Existing
    events are removed first, so only new events need to be sorted.
    """
    new_events = lookup_join(
        incoming.filter(isnotnull("event_id")), existing_ids, "event_id", "left_anti"
    )
    return min_row_per_key(
        new_events, "event_id", [*priority_cols, *VERSION_ORDER]
    ).select(*EVENT_COLUMNS)
