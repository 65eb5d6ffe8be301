"""Streams that incrementally update counts and rankings. Each batch rewrites only the affected dates."""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, row_number, timestamp_seconds
from pyspark.sql.types import StructType

from forgepulse.analytics.activity import DEFAULT_TOP_N, daily_panel_counts
from forgepulse.functions import utc
from forgepulse.functions.events import flat_columns
from forgepulse.layout import Layout
from forgepulse.operators import upsert
from forgepulse.operators.filters import filter_watch_events
from forgepulse.operators.ranking import order_by_count_desc, top_n_rows
from forgepulse.plans import watch_counts
from forgepulse.plans.event_table import get_event_table
from forgepulse.sources.table import Part, Table, compute_state_digest
from forgepulse.streaming import feeds
from forgepulse.streaming.feeds import HOURS_PER_BATCH
from forgepulse.streaming.sinks import daily_partials, get_daily_table

DATES_PER_BATCH = 31

_TRENDING_SLIDE = 6 * utc.SECONDS_PER_HOUR
_LIVE_PANEL_SCHEMA = (
    "event_date date, panel string, position int, label string, count bigint"
)


def merge_watch_counts(
    spark: SparkSession, layout: Layout, per_batch: int = HOURS_PER_BATCH
) -> DataFrame:
    """Merge the watch counts of newly landed hours into the main table, and return the table."""
    table = watch_counts.get_main_table(spark, layout).create_if_absent()

    def process_batch(batch_df: DataFrame, hour_keys: list[str], _: int) -> None:
        watch_counts.publish_and_merge(
            upsert.count_watches(batch_df), layout, hour_keys
        )

    feeds.stream_lake(
        spark,
        layout.lake,
        f"{layout.checkpoints}/merge_into_{layout.watch_table}",
        per_batch,
        process_batch,
    )
    return table.read()


def watches_by_event_hour(
    spark: SparkSession, layout: Layout, per_batch: int = HOURS_PER_BATCH
) -> DataFrame:
    """Maintain watch counts per repository and event hour. Late events update the hour in which they occurred."""
    table_name = "watches_by_event_hour"
    table = get_daily_table(
        spark,
        layout.table_path(table_name),
        "hour_start timestamp_ltz, name string, watch_count bigint",
    )
    checkpoint = f"{layout.checkpoints}/{table_name}"

    def process_batch(batch_df: DataFrame, hour_keys: list[str], _: int) -> None:
        grouped_watches = _get_watches_with_day(batch_df).groupBy(
            "file_name",
            "day",
            utc.hour_start("created_at").alias("hour_start"),
            col("repo_name").alias("name"),
        )
        with daily_partials(grouped_watches.count(), hour_keys, checkpoint) as (
            affected_days,
            read_partials,
        ):
            totals = (
                read_partials(affected_days)
                .groupBy("day", "hour_start", "name")
                .agg(F.sum("count").alias("watch_count"))
            )
            table.replace_partitions(totals, "day", affected_days)

    feeds.stream_lake(spark, layout.lake, checkpoint, per_batch, process_batch)
    return table.read().drop("day")


def live_panels(
    spark: SparkSession, layout: Layout, per_batch: int = DATES_PER_BATCH
) -> DataFrame:
    """Maintain daily event type counts, top accounts and top repositories as the event table changes.

    A date is recomputed from the table's current files after any append, reload or rewrite of its partition.
    """
    event_table = get_event_table(spark, layout).take_over()
    table_name = f"{layout.events_table}_live_panels"
    table = Table(
        spark,
        layout.table_path(table_name),
        StructType.fromDDL(_LIVE_PANEL_SCHEMA),
        ("event_date",),
    ).create_if_absent()
    panel_keys = ["event_date", "panel"]
    sort_order = order_by_count_desc("count", "label")

    def process_batch(dates: list[str], _: int) -> None:
        events = event_table.read_parts(
            event_table.version().parts_with("event_date", dates)
        )
        position = row_number().over(
            Window.partitionBy(*panel_keys).orderBy(*sort_order)
        )
        type_counts = daily_panel_counts(events, ("types",)).withColumn(
            "position", position
        )
        top_counts = top_n_rows(
            daily_panel_counts(events, ("actors", "repos")),
            DEFAULT_TOP_N,
            sort_order,
            within=panel_keys,
        )
        table.replace_partitions(
            type_counts.unionByName(top_counts), "event_date", dates
        )

    def get_date(part: Part) -> str:
        return part.value("event_date")

    fingerprints = {
        day: compute_state_digest(parts)
        for day, parts in groupby(
            sorted(event_table.version().parts, key=get_date), get_date
        )
    }
    feeds.stream_changes(
        spark,
        fingerprints,
        f"{layout.checkpoints}/{table_name}",
        per_batch,
        process_batch,
        announce_removals=True,
    )
    return table.read()


def trending_repos(
    spark: SparkSession, layout: Layout, per_batch: int = HOURS_PER_BATCH
) -> DataFrame:
    """Maintain the top repositories by distinct watchers over 24-hour windows that slide every 6 hours."""
    table_name = "live_trending_repos"
    columns_ddl = (
        "window_start timestamp_ltz, position int, repo_name string, watchers bigint"
    )
    table = get_daily_table(spark, layout.table_path(table_name), columns_ddl)
    checkpoint = f"{layout.checkpoints}/{table_name}"
    bucket_start = timestamp_seconds(
        utc.time_bucket("created_at", _TRENDING_SLIDE) * _TRENDING_SLIDE
    ).alias("step")
    window = F.window(
        "step", f"{utc.SECONDS_PER_DAY} seconds", f"{_TRENDING_SLIDE} seconds"
    )

    def process_batch(batch_df: DataFrame, hour_keys: list[str], _: int) -> None:
        watches = _get_watches_with_day(batch_df, "actor_id", "repo_name")
        distinct_watches = watches.select(
            "file_name", "day", bucket_start, "repo_name", "actor_id"
        ).distinct()
        with daily_partials(distinct_watches, hour_keys, checkpoint) as (
            affected_days,
            read_partials,
        ):
            # A watch falls in windows starting on its date or the day before, and each can extend into the next day.
            start_days = affected_days | {day - 1 for day in affected_days}
            watcher_counts = (
                read_partials(start_days | {day + 1 for day in start_days})
                .select(window["start"].alias("window_start"), "repo_name", "actor_id")
                .withColumn("day", utc.time_bucket("window_start", utc.SECONDS_PER_DAY))
                .filter(col("day").isin(list(start_days)))
                .groupBy("day", "window_start", "repo_name")
                .agg(count_distinct("actor_id").alias("watchers"))
            )
            ranking = top_n_rows(
                watcher_counts,
                DEFAULT_TOP_N,
                order_by_count_desc("watchers", "repo_name"),
                within=["window_start"],
            )
            table.replace_partitions(ranking, "day", start_days)

    feeds.stream_lake(spark, layout.lake, checkpoint, per_batch, process_batch)
    return table.read().drop("day")


def _get_watches_with_day(
    landed_events: DataFrame, *required_columns: str
) -> DataFrame:
    watches = filter_watch_events(
        landed_events.select("file_name", *flat_columns()),
        "created_at",
        *required_columns,
    )
    return watches.withColumn("day", utc.time_bucket("created_at", utc.SECONDS_PER_DAY))
