"""Load and repair the flat event table, which is partitioned by UTC date.

Loads are idempotent: they append only events whose ids are not already in the table.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, lit, min_by, when

from forgepulse import schemas
from forgepulse.actions import cached, run_concurrently
from forgepulse.analytics import table_health
from forgepulse.functions import hours
from forgepulse.functions.events import event_date, flat_columns
from forgepulse.layout import Layout
from forgepulse.operators import dedupe
from forgepulse.operators.filters import filter_not_null
from forgepulse.operators.periods import Period
from forgepulse.plans import cleaning
from forgepulse.sources import lake
from forgepulse.sources.scratch import materialize
from forgepulse.sources.table import Part, Table


def get_event_table(spark: SparkSession, layout: Layout) -> Table:
    path = layout.table_path(layout.events_table)
    return Table(
        spark,
        path,
        schemas.DATED_EVENT,
        ("event_date",),
        derive=dated,
        bounded="event_id",
    )


def is_part_in_period(part: Part, period: Period) -> bool:
    return (
        period.start.isoformat() <= part.value("event_date") <= period.end.isoformat()
    )


def dated(events: DataFrame) -> DataFrame:
    return events.select(*schemas.EVENT_COLUMNS, event_date())


def get_overlapping_ids(incoming: DataFrame, table: Table) -> DataFrame:
    """Return the stored ids that incoming events could duplicate, skipping parts outside their id ranges."""
    ranges = dedupe.compute_id_ranges(incoming)
    return dedupe.get_ids_in_ranges(
        table.read(lambda part: part.may_hold(ranges)), ranges
    )


def get_events_to_append(
    incoming: DataFrame, table: Table, prefer: Sequence[str] = ()
) -> DataFrame:
    return dedupe.get_new_events(incoming, get_overlapping_ids(incoming, table), prefer)


def load_lake(
    spark: SparkSession, layout: Layout, hour_keys: Collection[str] | None = None
) -> DataFrame:
    """Flatten the given lake hours (default: all), then append and return the new events.

    The lake is read once: its seven flat columns are cached for all three outputs.
    """
    flat_events = cleaning.read_flat_events(spark, layout, hour_keys)
    table = get_event_table(spark, layout).create_if_absent()
    with cached(flat_events):
        *_, appended = run_concurrently(
            spark,
            lambda: cleaning.write_hour_folders(
                flat_events,
                layout.clean,
                cleaning.resolve_hour_keys(spark, layout, hour_keys),
            ),
            lambda: _quarantine_null_ids(flat_events, layout, hour_keys),
            lambda: table.append(get_events_to_append(flat_events, table)),
        )
    return appended


def resume_load(spark: SparkSession, layout: Layout) -> DataFrame:
    """Resume an interrupted load and report each landed file's load state prior to this run.

    Each id is attributed to the oldest file containing it. The resulting table is the same as after ``load_lake``.
    """
    table = get_event_table(spark, layout).create_if_absent()
    flat_events = cleaning.read_flat_events(spark, layout)
    valid_events = filter_not_null(flat_events, "event_id")
    oldest_file = min_by("file_name", hours.file_hour())
    deduplicated = dedupe.min_row_per_key(
        valid_events, "event_id", dedupe.VERSION_ORDER, file_name=oldest_file
    )
    existing_ids = get_overlapping_ids(valid_events, table).withColumn(
        "present", lit(True)
    )
    events = materialize(deduplicated.join(existing_ids, "event_id", "left"))
    missing_events = events.filter(col("present").isNull())
    run_concurrently(
        spark,
        lambda: _quarantine_null_ids(flat_events, layout),
        lambda: table.append(missing_events),
    )
    return _summarise_load_states(flat_events, events)


def _summarise_load_states(flat_events: DataFrame, events: DataFrame) -> DataFrame:
    row_counts = flat_events.groupBy("file_name").agg(
        count("*").alias("row_count"), count_if(isnull("event_id")).alias("rejected")
    )
    id_counts = events.groupBy("file_name").agg(
        count("present").alias("present"), count_if(isnull("present")).alias("appended")
    )
    state = (
        when(col("appended") == 0, "complete")
        .when(col("present") > 0, "partial")
        .otherwise("unloaded")
    )
    duplicate_count = (
        col("row_count") - col("rejected") - col("present") - col("appended")
    )
    return (
        row_counts.join(id_counts, "file_name", "left")
        .fillna(0)
        .withColumns({"state": state, "repeats": duplicate_count})
        .select(
            "file_name",
            "state",
            "row_count",
            "rejected",
            "present",
            "appended",
            "repeats",
        )
    )


def deduplicate_event_table(spark: SparkSession, layout: Layout) -> DataFrame:
    """Atomically rewrite the event table with one row per event, and return it."""
    return get_event_table(spark, layout).update(dedupe.one_row_per_event).read()


def reload_day(spark: SparkSession, layout: Layout, day: date) -> DataFrame:
    """Overwrite one date partition with the lake's events for that date, and return the table."""
    table = get_event_table(spark, layout)
    day_events = filter_not_null(lake.read_lake(spark, layout.lake), "id").filter(
        col("created_at").cast("date") == day
    )
    deduplicated = dedupe.min_row_per_key(
        day_events.select(*flat_columns()), "event_id", dedupe.VERSION_ORDER
    )
    table.replace_partitions(deduplicated, "event_date", [day])
    return table.read()


def reconcile(landed: DataFrame, events: DataFrame, layout: Layout) -> DataFrame:
    """Save the ids that differ between the lake and the event table, and return counts by date and status."""
    comparison = materialize(table_health.compare_with_lake(landed, events))
    mismatch_table = Table(
        events.sparkSession, layout.table_path(f"{layout.events_table}_mismatches")
    )
    mismatch_table.replace(comparison.filter(col("status") != "equal"))
    return table_health.comparison_summary(comparison)


def _quarantine_null_ids(
    flat_events: DataFrame, layout: Layout, hour_keys: Collection[str] | None = None
) -> None:
    hours_to_overwrite = cleaning.resolve_hour_keys(
        flat_events.sparkSession, layout, hour_keys
    )
    cleaning.write_hour_folders(
        flat_events.filter(col("event_id").isNull()),
        f"{layout.quarantine}/events",
        hours_to_overwrite,
    )
