"""Streams that write events with exactly-once semantics across batches, restarts and redeliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit
from pyspark.sql.types import StructType

from forgepulse import schemas
from forgepulse.actions import run_concurrently
from forgepulse.functions import hours
from forgepulse.functions.events import event_date, flat_columns
from forgepulse.layout import Layout
from forgepulse.plans.event_table import get_event_table, get_events_to_append
from forgepulse.sources import archive, partitions
from forgepulse.sources.table import Table
from forgepulse.streaming import feeds
from forgepulse.streaming.feeds import HOURS_PER_BATCH
from forgepulse.streaming.sinks import DELIVERY_COLUMN, get_delivery_table

_ROUTED_EVENT_SCHEMA = StructType(
    [schemas.LANDED_EVENT["file_name"], *schemas.FLAT_EVENT]
).add("hours_late", "long")
_EVENT_ID_SCHEMA = StructType([schemas.FLAT_EVENT["event_id"]])


def ingest_archive(
    spark: SparkSession, layout: Layout, per_batch: int = HOURS_PER_BATCH
) -> DataFrame:
    """Ingest valid lines from new hourly files into ``streamed_events``, partitioned by date, and return that table."""
    table = get_delivery_table(
        spark, layout.table_path("streamed_events"), schemas.DATED_EVENT, "event_date"
    )
    quarantine_path = f"{layout.quarantine}/streamed_lines"

    def process_batch(batch_df: DataFrame, hour_keys: list[str], _: int) -> None:
        with archive.cache_parsed_lines(batch_df) as parsed:
            valid_events = (
                archive.good_events(parsed)
                .select("file_name", *flat_columns())
                .select("*", event_date())
            )
            run_concurrently(
                spark,
                lambda: partitions.overwrite_hours(
                    archive.bad_lines(parsed), quarantine_path, hour_keys
                ),
                lambda: table.replace_partitions(
                    valid_events, DELIVERY_COLUMN, hour_keys
                ),
            )

    feeds.stream_archive(
        spark,
        layout.archive,
        f"{layout.checkpoints}/ingest_archive",
        per_batch,
        process_batch,
    )
    return table.read().drop(DELIVERY_COLUMN)


def route_late_events(
    spark: SparkSession, layout: Layout, per_batch: int = HOURS_PER_BATCH
) -> DataFrame:
    """Route landed events to ``timely_events`` or ``late_events`` by the lateness threshold; return the latter."""
    timely_table = get_delivery_table(
        spark, layout.table_path("timely_events"), _ROUTED_EVENT_SCHEMA
    )
    late_table = get_delivery_table(
        spark, layout.table_path("late_events"), _ROUTED_EVENT_SCHEMA
    )
    is_late = coalesce(col("hours_late") > hours.LAG_HOURS, lit(False))

    def process_batch(batch_df: DataFrame, hour_keys: list[str], _: int) -> None:
        events = batch_df.select("file_name", *flat_columns()).withColumn(
            "hours_late", hours.hours_late("created_at")
        )
        # Skip rebalancing on-time rows: they are most of the batch and are already partitioned by hour.
        replaced_parts = timely_table.version().parts_with(DELIVERY_COLUMN, hour_keys)
        run_concurrently(
            spark,
            lambda: timely_table.commit(
                timely_table.stage(events.filter(~is_late), as_partitioned=True),
                replaced_parts,
            ),
            lambda: late_table.replace_partitions(
                events.filter(is_late), DELIVERY_COLUMN, hour_keys
            ),
        )

    feeds.stream_lake(
        spark,
        layout.lake,
        f"{layout.checkpoints}/route_late_events",
        per_batch,
        process_batch,
    )
    return late_table.read().drop(DELIVERY_COLUMN)


def append_new_events(
    spark: SparkSession, layout: Layout, per_batch: int = HOURS_PER_BATCH
) -> DataFrame:
    """Append each event's first delivery to the event table; return all events this stream has ever appended.

    Events are deduplicated against the table itself, so duplicates are detected however late
    they arrive, and replaying a batch is idempotent.
    """
    table = get_event_table(spark, layout).create_if_absent()
    checkpoint = f"{layout.checkpoints}/append_to_{layout.events_table}"
    appended_ids = Table(
        spark, f"{checkpoint}/appended", _EVENT_ID_SCHEMA
    ).create_if_absent()

    def append_events(events: DataFrame) -> None:
        parts = table.stage(
            get_events_to_append(
                events.withColumn("hour", hours.file_hour()), table, prefer=["hour"]
            )
        )
        # Record IDs before committing: recording one twice is harmless, but a retry cannot recover an unrecorded ID.
        appended_ids.append(table.read_parts(parts))
        table.commit(parts)

    def process_batch(batch_df: DataFrame, hour_keys: list[str], _: int) -> None:
        events = batch_df.select("file_name", *flat_columns())
        null_id_events = events.filter(isnull("event_id"))
        quarantine_path = f"{layout.quarantine}/streamed_events"
        run_concurrently(
            spark,
            lambda: partitions.overwrite_hours(
                null_id_events, quarantine_path, hour_keys
            ),
            lambda: append_events(events),
        )

    feeds.stream_lake(spark, layout.lake, checkpoint, per_batch, process_batch)
    managed_events = table.read_parts(table.version().parts)
    return managed_events.join(appended_ids.read(), "event_id", "left_semi").select(
        *schemas.EVENT_COLUMNS
    )
