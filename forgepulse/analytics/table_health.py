"""Data quality checks for the event table: duplicates, conflicts, column profiling and lake reconciliation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    least,
    length,
    lit,
    median,
    pmod,
    when,
)
from pyspark.sql.types import StringType

from forgepulse.functions import utc
from forgepulse.functions.events import event_date, flat_columns
from forgepulse.operators.filters import filter_not_null
from forgepulse.schemas import EVENT_COLUMNS, FLAT_EVENT

_TEXT_COLUMNS = [field.name for field in FLAT_EVENT if field.dataType == StringType()]
# In an hour with fewer events, normal duplicate deliveries could double the row count by chance.
_MIN_REPEATED_IDS = 3


def hourly_volume(events: DataFrame) -> DataFrame:
    """Count rows and distinct events per UTC date and hour. Rows with a null timestamp form one group."""
    by_hour = events.groupBy(
        event_date(), utc.hour_of_day("created_at").alias("event_hour")
    )
    return by_hour.agg(
        count("*").alias("row_count"), count_distinct("event_id").alias("distinct_ids")
    )


def load_anomalies(events: DataFrame) -> DataFrame:
    """Flag hours that suggest a duplicate append (``repeated``) or an incomplete load (``short``).

    An hour is repeated if it has at least ``_MIN_REPEATED_IDS`` ids and averages two or more rows per id,
    ignoring null ids. It is short if its id count is under half of ``usual_ids``, the median for that hour
    of the week, and the shortfall exceeds four standard deviations of a Poisson count.
    """
    distinct_ids = col("distinct_ids")
    median_ids = col("usual_ids")
    hour_of_week_window = Window.partitionBy(
        pmod(utc.time_bucket("hour_start", utc.SECONDS_PER_HOUR), lit(7 * 24))
    )
    is_duplicated = (col("row_count") >= 2 * distinct_ids) & (
        distinct_ids >= _MIN_REPEATED_IDS
    )
    is_incomplete = (2 * distinct_ids < median_ids) & (
        (median_ids - distinct_ids) ** 2 > 16 * median_ids
    )
    classified_hours = (
        filter_not_null(events, "event_id", "created_at")
        .groupBy(utc.hour_start("created_at").alias("hour_start"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("event_id").alias("distinct_ids"),
        )
        .withColumn("usual_ids", median(distinct_ids).over(hour_of_week_window))
        .withColumn(
            "finding", when(is_duplicated, "repeated").when(is_incomplete, "short")
        )
    )
    return filter_not_null(classified_hours, "finding")


def repeat_inflation(events: DataFrame) -> DataFrame:
    """Measure, per day, how much duplicate rows inflate the counts and how many ids have conflicting versions."""
    has_id = col("event_id").isNotNull()
    return (
        events.groupBy(*EVENT_COLUMNS)
        .count()
        .groupBy("event_id", event_date())
        .agg(F.sum("count").alias("rows"), count("*").alias("versions"))
        .withColumn(
            "all_versions", F.sum("versions").over(Window.partitionBy("event_id"))
        )
        .groupBy("event_date")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("versions").alias("distinct_rows"),
            count("event_id").alias("distinct_ids"),
            F.sum(when(has_id, 0).otherwise(col("rows"))).alias("null_id_rows"),
            count_if(has_id & (col("all_versions") > 1)).alias("conflicting_ids"),
        )
        .withColumn("inflation", col("row_count") / col("distinct_rows"))
    )


def column_profile(events: DataFrame) -> DataFrame:
    """Profile each column per day: null and distinct counts and, for strings, empty or padded values and max length.

    Each column is scanned and aggregated separately in its native type. A scan task therefore holds at most one
    narrow entry per row of its split, and frequent values are still partially aggregated before the shuffle.
    """
    return reduce(
        DataFrame.unionByName,
        [_profile_column(events, column_name) for column_name in EVENT_COLUMNS],
    )


def _profile_column(events: DataFrame, column_name: str) -> DataFrame:
    value = col(column_name)
    row_count = col("count")
    empty_or_padded_count = max_length = lit(None)
    if column_name in _TEXT_COLUMNS:
        is_empty_or_padded = (value == "") | value.startswith(" ") | value.endswith(" ")
        empty_or_padded_count = F.sum(when(is_empty_or_padded, row_count).otherwise(0))
        max_length = F.max(length(value))
    return (
        events.groupBy(event_date(), value)
        .count()
        .groupBy("event_date")
        .agg(
            lit(column_name).alias("column_name"),
            F.sum(row_count).alias("row_count"),
            F.sum(when(value.isNull(), row_count).otherwise(0)).alias("null_count"),
            count(value).alias("distinct_count"),
            empty_or_padded_count.cast("long").alias("untidy_count"),
            max_length.cast("int").alias("max_length"),
        )
    )


def compare_with_lake(landed: DataFrame, events: DataFrame) -> DataFrame:
    """Return each event id's lake and table row counts and ``status``: equal, different, lake_only or table_only."""
    lake_events = landed.select(*flat_columns(), lit(True).alias("in_lake"))
    table_events = events.select(*EVENT_COLUMNS, lit(False).alias("in_lake"))
    status = (
        when(F.sum("table_rows") == 0, "lake_only")
        .when(F.sum("lake_rows") == 0, "table_only")
        .when(F.min(least("lake_rows", "table_rows")) > 0, "equal")
        .otherwise("different")
    )
    return (
        filter_not_null(lake_events.unionByName(table_events), "event_id")
        .groupBy(*EVENT_COLUMNS)
        .agg(
            count_if("in_lake").alias("lake_rows"),
            count_if(~col("in_lake")).alias("table_rows"),
        )
        .groupBy("event_id")
        .agg(
            utc.date_of(F.min("created_at")).alias("event_date"),
            status.alias("status"),
            F.sum("lake_rows").alias("lake_rows"),
            F.sum("table_rows").alias("table_rows"),
        )
    )


def comparison_summary(comparison: DataFrame) -> DataFrame:
    return comparison.groupBy("event_date", "status").agg(
        count("*").alias("id_count"),
        F.sum("lake_rows").alias("lake_rows"),
        F.sum("table_rows").alias("table_rows"),
    )
