"""Small-file compaction for the lake (by event time) and for the event table's date partitions."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    hour,
    lit,
    pmod,
    regexp_extract,
    xxhash64,
)

from forgepulse.actions import run_concurrently
from forgepulse.layout import Layout
from forgepulse.operators.periods import Period
from forgepulse.plans.event_table import is_part_in_period, get_event_table
from forgepulse.sources import lake, partitions
from forgepulse.sources.table import Part, Table

TARGET_FILE_BYTES = 128 << 20

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class CompactionError(RuntimeError):
    """Raised when the compacted files do not contain the same rows as the source files."""


def compact_lake(spark: SparkSession, layout: Layout) -> DataFrame:
    """Write the lake to ``lake_by_event_hour``, partitioned by event date and hour, and return the table.

    Payloads are normalized to JSON strings. Each hour is written as one file, or as several evenly sized
    files if it is large. The new table is committed only after its rows are verified against the lake.
    """
    landed = lake.read_with_payloads(spark, layout.lake)
    table = Table(
        spark,
        layout.table_path("lake_by_event_hour"),
        partition_by=("event_date", "event_hour"),
    )
    partition_columns = {
        "event_date": col("created_at").cast("date"),
        "event_hour": hour("created_at"),
    }
    return table.replace(
        landed.withColumns(partition_columns), lambda written: _verify(landed, written)
    ).read()


def compact_events(
    spark: SparkSession,
    layout: Layout,
    period: Period | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
    dates_per_commit: int = 100,
) -> DataFrame:
    """Compact the partitions in ``period`` (default: all) with too many files for their size; return the table.

    Each date partition is swapped in a single commit that replaces only the files that were read, so
    concurrent appends are preserved. A retry resumes with the remaining dates.
    """
    table = get_event_table(spark, layout).take_over()
    version = table.version()
    selected_parts = [
        part
        for part in version.parts
        if period is None or is_part_in_period(part, period)
    ]
    target_file_counts = {
        row.date_name: math.ceil(row.bytes / target_bytes)
        for row in get_file_stats_by_date(table, selected_parts).collect()
        if row.files > math.ceil(row.bytes / target_bytes)
    }
    dates = sorted(target_file_counts)
    for start in range(0, len(dates), dates_per_commit):
        files_per_date = {
            name: target_file_counts[name]
            for name in dates[start : start + dates_per_commit]
        }
        old_parts = version.parts_with("event_date", files_per_date)
        new_parts = table.stage(
            _repartition_into_files(table.read_parts(old_parts), files_per_date),
            as_partitioned=True,
        )
        _verify(table.read_parts(old_parts), table.read_parts(new_parts))
        table.commit(new_parts, old_parts)
    return table.read()


def get_file_stats_by_date(table: Table, parts: Sequence[Part]) -> DataFrame:
    """Return ``files``, ``bytes`` and the raw partition value (``date_name``) per ``event_date`` in ``parts``."""
    reader = table.spark.read.format("binaryFile").options(
        **partitions.STRICT_READ_OPTIONS
    )
    date_name = regexp_extract("path", r"event_date=([^/]*)/[^/]*$", 1).alias(
        "date_name"
    )
    return (
        reader.load([f"{table.path}/{part.folder}" for part in parts])
        .groupBy(date_name)
        .agg(count("*").alias("files"), F.sum("length").alias("bytes"))
        .withColumn("event_date", col("date_name").try_cast("date"))
    )


def _repartition_into_files(
    events: DataFrame, files_per_date: dict[str, int]
) -> DataFrame:
    file_counts = create_map(
        *[lit(value) for pair in files_per_date.items() for value in pair]
    )
    date_name = coalesce(col("event_date").cast("string"), lit(_NULL_PARTITION))
    bucket = pmod(xxhash64(*events.columns), file_counts[date_name])
    return events.repartition(
        sum(files_per_date.values()), "event_date", bucket
    ).sortWithinPartitions("event_date", "event_id")


def _verify(source: DataFrame, written: DataFrame) -> None:
    def compute_fingerprint(df: DataFrame) -> Row:
        checksum = F.sum(xxhash64(*source.columns).cast("decimal(28,0)"))
        return df.agg(count("*").alias("rows"), checksum.alias("checksum")).first()

    before, after = run_concurrently(
        source.sparkSession,
        lambda: compute_fingerprint(source),
        lambda: compute_fingerprint(written),
    )
    if before != after:
        raise CompactionError(
            f"the old files have {before} but the new ones have {after}"
        )
