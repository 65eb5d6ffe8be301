"""Data quality reports for the archive and the lake: volume, lateness, schema drift and completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    inline,
    lag,
    min_by,
    parse_json,
    timestamp_seconds,
    try_variant_get,
    unix_date,
)
from pyspark.sql.types import StructType

from forgepulse import schemas
from forgepulse.functions import hours, utc
from forgepulse.functions.events import is_watch
from forgepulse.functions.json_text import key_kinds
from forgepulse.operators.filters import filter_not_null
from forgepulse.operators.json_paths import aggregate_by_shape


def file_inventory(landed: DataFrame) -> DataFrame:
    """Report each landed file's row count, time range and number of rows that belong to another hour."""
    hours_late = col("hours_late")
    return (
        landed.select(
            "file_name", "id", utc.from_timestamp_ntz("created_at").alias("at")
        )
        .withColumn("hours_late", hours.hours_late("at"))
        .groupBy("file_name")
        .agg(
            hours.file_hour().alias("file_hour"),
            count("*").alias("row_count"),
            count_distinct("id").alias("distinct_ids"),
            F.min("at").alias("first_at"),
            F.max("at").alias("last_at"),
            count_if(hours_late > 0).alias("late_rows"),
            count_if(hours_late < 0).alias("early_rows"),
            count_if(hours_late.isNull()).alias("untimed_rows"),
        )
    )


def find_missing_hours(landed: DataFrame, events: DataFrame) -> DataFrame:
    """Find ranges of consecutive hours to backfill, with neither a landed file nor a stored event."""
    landed_hours = (
        landed.select("file_name")
        .distinct()
        .select(utc.time_bucket(hours.file_hour(), utc.SECONDS_PER_HOUR).alias("hour"))
    )
    loaded_hours = filter_not_null(events, "created_at").select(
        utc.time_bucket("created_at", utc.SECONDS_PER_HOUR).alias("hour")
    )
    gap_start = col("before") + 1
    gap_end = col("hour") - 1
    return (
        landed_hours.unionByName(loaded_hours)
        .distinct()
        .withColumn("before", lag("hour").over(Window.orderBy("hour")))
        .filter(gap_start <= gap_end)
        .select(
            timestamp_seconds(gap_start * utc.SECONDS_PER_HOUR).alias("first_hour"),
            timestamp_seconds(gap_end * utc.SECONDS_PER_HOUR).alias("last_hour"),
            (gap_end - gap_start + 1).alias("hour_count"),
            hours.archive_name(
                timestamp_seconds(gap_start * utc.SECONDS_PER_HOUR)
            ).alias("first_file"),
            timestamp_seconds(
                (gap_start + hours.LAG_HOURS) * utc.SECONDS_PER_HOUR
            ).alias("run_due"),
        )
    )


def lateness_profile(landed: DataFrame) -> DataFrame:
    """Count rows by whole hours of lateness, with the cumulative share captured at each lateness threshold."""
    cumulative_share = F.sum("row_count").over(Window.orderBy("hours_late")) / F.sum(
        "row_count"
    ).over(Window.partitionBy())
    return (
        filter_not_null(landed, "created_at")
        .groupBy(
            hours.hours_late(utc.from_timestamp_ntz("created_at")).alias("hours_late")
        )
        .agg(
            count("*").alias("row_count"),
            count_if(is_watch("type")).alias("watch_rows"),
        )
        .withColumn("cumulative_share", cumulative_share)
    )


def partition_inventory(compacted: DataFrame) -> DataFrame:
    """Report each compacted partition's row count and number of rows sourced from another hour's file."""
    partition_hour = unix_date("event_date").cast("long") * 24 + col("event_hour")
    return (
        compacted.withColumn(
            "moved",
            ~partition_hour.eqNullSafe(
                utc.time_bucket(hours.file_hour(), utc.SECONDS_PER_HOUR)
            ),
        )
        .groupBy("event_date", "event_hour")
        .agg(
            count("*").alias("row_count"),
            count_distinct("id").alias("distinct_ids"),
            count_distinct("file_name").alias("source_files"),
            count_if("moved").alias("moved_rows"),
        )
    )


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """Report each JSON path and type in the raw lines, its first file and whether the schema declares the path."""
    structs = {
        field.name: field.dataType
        for field in schemas.RAW_EVENT
        if isinstance(field.dataType, StructType)
    }
    declared_paths = [
        *schemas.RAW_EVENT.names,
        *[
            f"{name}.{key}"
            for name, struct_type in structs.items()
            for key in struct_type.names
        ],
    ]
    event = col("event")
    variants_by_prefix = {
        "": event,
        **{
            f"{name}.": try_variant_get(event, f"$.{name}", "variant")
            for name in structs
        },
    }
    # A top-level key containing a dot can collide with a nested path; deduplicate so the line counts once.
    observed_fields = array_distinct(
        concat(
            *[key_kinds(value, prefix) for prefix, value in variants_by_prefix.items()]
        )
    )
    return (
        aggregate_by_shape(lines, "file_name", "line")
        .withColumn("event", parse_json("example"))
        .select("file_name", "row_count", inline(observed_fields))
        .groupBy("path", "kind")
        .agg(
            F.sum("row_count").alias("line_count"),
            count_distinct("file_name").alias("file_count"),
            min_by("file_name", hours.file_hour()).alias("first_file"),
        )
        .withColumn("declared", col("path").isin(*declared_paths))
    )
