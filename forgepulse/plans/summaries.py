"""Precomputed aggregates that let dashboards avoid scanning the event table."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_if,
    lit,
    struct,
    to_json,
    unix_date,
    xxhash64,
)

from forgepulse import schemas
from forgepulse.analytics.requests import request_rankings
from forgepulse.functions import hours
from forgepulse.functions.events import event_date, flat_columns
from forgepulse.layout import Layout
from forgepulse.operators.dedupe import (
    VERSION_ORDER,
    compute_id_ranges,
    get_ids_in_ranges,
    min_row_per_key,
)
from forgepulse.operators.filters import filter_not_null
from forgepulse.operators.joins import lookup_join
from forgepulse.operators.periods import PERIOD_COLUMNS, Period, filter_by_days
from forgepulse.sources import partitions
from forgepulse.sources.scratch import ScratchFolder
from forgepulse.sources.table import Table

_RANKINGS_TABLE = "period_rankings"


def store_report(report: DataFrame, layout: Layout, table_name: str) -> DataFrame:
    """Overwrite ``table_name`` with the report and return the stored rows."""
    return (
        Table(report.sparkSession, layout.table_path(table_name)).replace(report).read()
    )


def precompute_rankings(
    requests: DataFrame, events: DataFrame, layout: Layout
) -> DataFrame:
    """Store the top accounts and repositories of each requested period for use by ``read_rankings``."""
    rankings = request_rankings(requests, events).sortWithinPartitions(
        *PERIOD_COLUMNS, "panel", "position"
    )
    return store_report(rankings, layout, _RANKINGS_TABLE)


def read_rankings(spark: SparkSession, layout: Layout, period: Period) -> DataFrame:
    rankings = Table(spark, layout.table_path(_RANKINGS_TABLE)).read()
    return rankings.filter(
        (col("period_start") == period.start) & (col("period_end") == period.end)
    )


def get_daily_summary_table(spark: SparkSession, layout: Layout) -> Table:
    """Return the table of event counts per date, type and repository name, partitioned by date."""
    return Table(
        spark,
        layout.table_path(f"{layout.events_table}_daily"),
        partition_by=("event_date",),
    )


def rebuild_daily_summary(events: DataFrame, layout: Layout) -> Table:
    """Rebuild the daily summary from all events, for the initial load or after an event table repair."""
    return get_daily_summary_table(events.sparkSession, layout).replace(
        _summarise(events.withColumn("is_new", lit(False)))
    )


def refresh_daily_summary(
    events: DataFrame,
    landed_events: DataFrame,
    layout: Layout,
    hour_keys: Collection[str] = (),
) -> DataFrame:
    """Incrementally refresh the daily summary of ``events`` with landed events, and return it.

    ``added`` counts landed events that are not yet in ``events``. They stay in a state table until they
    are loaded, so hourly refreshes give the same result as a single refresh. State rows are replaced for
    the hours in ``landed_events`` and for any now-empty hours in ``hour_keys``. Date partitions are
    recomputed rather than incremented, and overwritten only if they changed, so retries are idempotent.
    """
    spark = events.sparkSession
    summary_table = get_daily_summary_table(spark, layout)
    if not summary_table.exists():
        rebuild_daily_summary(events, layout)
    incoming = landed_events.select("file_name", *flat_columns())
    state_table = Table(
        spark,
        f"{layout.checkpoints}/{layout.events_table}_daily/unloaded",
        incoming.schema.toNullable(),
    )
    pending = state_table.create_if_absent().read()
    timestamped_events = filter_not_null(incoming.union(pending), "created_at")
    affected_days = [
        day
        for (day,) in timestamped_events.select(unix_date(event_date()))
        .distinct()
        .collect()
    ]
    candidates = incoming.union(
        pending.filter(
            ~hours.file_key().isin(
                *hour_keys, *partitions.collect_hour_keys(landed_events)
            )
        )
    )
    loaded_ids = get_ids_in_ranges(events, compute_id_ranges(candidates))
    staged_parts = state_table.stage(
        lookup_join(
            filter_not_null(candidates, "event_id"), loaded_ids, "event_id", "left_anti"
        )
    )
    new_events = min_row_per_key(
        state_table.read_parts(staged_parts), "event_id", VERSION_ORDER
    ).withColumn("is_new", lit(True))
    existing_events = filter_by_days(events, affected_days).select(
        *schemas.EVENT_COLUMNS, lit(False).alias("is_new")
    )
    _replace_changed_dates(
        summary_table,
        _summarise(existing_events.unionByName(new_events)),
        affected_days,
    )
    state_table.commit(staged_parts, state_table.version().parts)
    return summary_table.read()


def _summarise(events: DataFrame) -> DataFrame:
    grouped = filter_not_null(events, "created_at").groupBy(
        event_date(), "event_type", "repo_name"
    )
    return grouped.agg(
        count("*").alias("event_count"), count_if("is_new").alias("added")
    )


def _replace_changed_dates(
    summary_table: Table, recomputed: DataFrame, epoch_days: list[int]
) -> None:
    """Overwrite changed date partitions, detected by a nonzero XOR of the recomputed and stored row hashes."""
    date_str = col("event_date").cast("string")
    xor_checksum = bit_xor(xxhash64(to_json(struct("*"))))
    with ScratchFolder(summary_table.spark) as scratch:
        recomputed = scratch.table(recomputed)
        combined = recomputed.unionByName(
            summary_table.read().filter(unix_date("event_date").isin(epoch_days))
        )
        if changed_dates := [
            day
            for day, checksum in combined.groupBy(date_str).agg(xor_checksum).collect()
            if checksum
        ]:
            summary_table.replace_partitions(
                recomputed.filter(date_str.isin(changed_dates)),
                "event_date",
                changed_dates,
            )
