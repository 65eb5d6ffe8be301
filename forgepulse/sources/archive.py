"""Read, write and parse raw hourly files: gzipped JSON Lines with one event per line.

Each hour is either a single file, ``2025-03-31-9.json.gz``, or a directory of part files, ``hour=2025-03-31-9``.
Files are read as text and then parsed with an explicit schema, so that rejected lines can be
preserved verbatim.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    floor,
    isnull,
    lit,
    monotonically_increasing_id,
    when,
)

from forgepulse import schemas
from forgepulse.actions import cached
from forgepulse.functions import hours, json_text, utc
from forgepulse.operators.joins import lookup_join
from forgepulse.sources import partitions

_READ_OPTIONS = {
    **partitions.STRICT_READ_OPTIONS,
    "pathGlobFilter": "*.gz",
    "lineSep": "\n",
}

_LINES_PER_CHUNK = 16_000


def read_lines(
    spark: SparkSession, folder: str, hour_keys: Collection[str] | None = None
) -> DataFrame:
    """Read the given hours (default: all) as ``line``, ``file_name``, ``part`` and an increasing ``line_id``.

    Gzip files are not splittable, so lines are repartitioned in chunks for parallel parsing.
    A retried task reads its files in the same order, so chunk assignment is deterministic.
    """
    text_df = spark.read.options(**_READ_OPTIONS).text(
        partitions.resolve_input_paths(spark, folder, hour_keys)
    )
    lines_df = text_df.select(
        monotonically_increasing_id().alias("line_id"),
        hours.file_name_from_path(
            col("_metadata.file_path"), hours.ARCHIVE_SUFFIX
        ).alias("file_name"),
        col("_metadata.file_name").alias("part"),
        col("value").alias("line"),
    )
    chunked_df = lines_df.withColumn("chunk", floor(col("line_id") / _LINES_PER_CHUNK))
    return partitions.rebalance(chunked_df, "file_name", "chunk").drop("chunk")


def write_lines(lines_df: DataFrame, folder: str) -> None:
    """Write lines as gzipped text, overwriting the hourly partitions derived from ``file_name``."""
    rebalanced_df = partitions.rebalance(
        lines_df.select(hours.file_key().alias("hour"), "line"), "hour"
    )
    writer = rebalanced_df.write.options(
        partitionOverwriteMode="dynamic", compression="gzip"
    )
    writer.mode("overwrite").partitionBy("hour").text(folder)


def add_delivery(spark: SparkSession, source: str, hour_key: str, folder: str) -> None:
    """Copy an hour verbatim from ``source`` as a new delivery that supersedes earlier ones without deleting them."""
    text_df = spark.read.options(**_READ_OPTIONS).text(
        partitions.resolve_input_paths(spark, source, [hour_key])
    )
    text_df.write.text(
        f"{folder}/delivery_{uuid.uuid4().hex}={hour_key}", compression="gzip"
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line into a typed ``event`` struct and add a rejection ``reason``.

    The reason is null for a valid line; otherwise it is the first of these that applies:

    - ``blank``: the line contains only whitespace; it is skipped and not treated as an error.
    - ``not_object``: the line is not exactly one well-formed JSON object.
    - ``bad_field``: a field's value does not match its type in the schema.
    - ``bad_id``: id is present but is not a digit string that fits in a bigint.
    - ``bad_time``: created_at is present but is not a valid ISO-8601 timestamp with a time zone.
    """
    line, raw = col("line"), col("raw")
    raw_id, raw_time = raw["id"], raw["created_at"]
    typed_columns = {
        "id": json_text.digits_to_long(raw_id),
        "time": utc.to_timestamp_ntz_millis(json_text.parse_iso_timestamp(raw_time)),
    }
    payload = json_text.extract_raw_field(line, "payload", raw["payload"])
    event = (
        raw.withField("id", col("id"))
        .withField("created_at", col("time"))
        .withField("payload", payload)
    )
    parse_error = when(~line.rlike(r"(?U)\S"), "blank").when(
        json_text.is_object(line), "bad_field"
    )
    reason = (
        when(raw.isNull(), parse_error.otherwise("not_object"))
        .when(raw_id.isNotNull() & isnull("id"), "bad_id")
        .when(raw_time.isNotNull() & isnull("time"), "bad_time")
    )
    return (
        lines_df.withColumn(
            "frame",
            json_text.parse_with_checksum(line, schemas.RAW_EVENT, carrier="id"),
        )
        .withColumn(
            "raw", json_text.extract_verified_object(col("frame"), line, carrier="id")
        )
        .withColumns(typed_columns)
        .select(
            *lines_df.columns,
            event.alias("event"),
            json_text.prevent_inlining(reason).alias("reason"),
        )
    )


def cache_parsed_lines(lines_df: DataFrame) -> AbstractContextManager[DataFrame]:
    """Cache the ``parse_lines`` output for writes within a ``with`` block. Only rejected lines keep their raw text."""
    return cached(
        parse_lines(lines_df).withColumn("line", when(is_bad_line(), col("line")))
    )


def landed_file_name() -> Column:
    return concat(hours.file_key(), lit(hours.LANDED_SUFFIX)).alias("file_name")


def good_events(parsed: DataFrame) -> DataFrame:
    """Return the valid events from ``parse_lines`` in the lake schema."""
    return parsed.filter(col("reason").isNull()).select("event.*", landed_file_name())


def is_bad_line() -> Column:
    return col("reason").isNotNull() & (col("reason") != "blank")


def bad_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines rejected by ``parse_lines`` verbatim, each with its rejection reason.

    For lines read from files, ``line_id`` becomes the 1-based line number within the hour;
    numbering continues across the hour's part files in file name order.
    """
    rejected_df = parsed.filter(is_bad_line())
    if "part" in parsed.columns:
        part_stats_df = parsed.groupBy("file_name", "part").agg(
            F.max("line_id").alias("last_id"), count("*").alias("lines")
        )
        last_line_number = F.sum("lines").over(
            Window.partitionBy("file_name").orderBy("part")
        )
        offsets_df = part_stats_df.select(
            "file_name", "part", (last_line_number - col("last_id")).alias("shift")
        )
        rejected_df = lookup_join(rejected_df, offsets_df, ["file_name", "part"])
        rejected_df = rejected_df.withColumn("line_id", col("line_id") + col("shift"))
    return rejected_df.select(*schemas.REJECTED_LINE.names)
