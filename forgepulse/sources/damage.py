"""Detect corrupt or unreadable files in the lake."""

from __future__ import annotations

from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, lit, xxhash64

from forgepulse.actions import run_concurrently
from forgepulse.functions import hours
from forgepulse.sources import files, lake, partitions

_DECODED_COLUMNS = ("id", "type", "actor", "repo", "created_at", "file_name")
_FILE_COLUMNS = ["path", "rows"]


def find_read_errors(spark: SparkSession, prefix: str) -> dict[str, str | None]:
    """Map each hour in the lake to its read error, or to None if it is readable.

    Two scans cover all files while ignoring corrupt ones: one gets row counts from the Parquet
    footers, and the other decodes the rows. A file is valid if both counts match. Only hours with
    files that fail this check are reread file by file, to capture errors or confirm they are readable.
    """
    lake_df = lake.scan(spark, [prefix], ignoreCorruptFiles="true")
    valid_files_df = (
        _count_rows_per_file(lake_df, ())
        .drop("checksum")
        .join(_count_rows_per_file(lake_df, _DECODED_COLUMNS), _FILE_COLUMNS)
    )
    hourly_stats_df = valid_files_df.groupBy(
        hours.file_name_from_path(col("path"), "")
    ).agg(F.count("*"), bit_xor("checksum"))
    valid_file_counts = {key: count for key, count, _ in hourly_stats_df.collect()}
    errors: dict[str, str | None] = {}
    files_to_check = []
    for key, path in partitions.list_hour_paths(spark, prefix):
        part_paths = (
            [f"{path}/{name}" for name in files.names(spark, path)]
            if files.is_folder(spark, path)
            else [path]
        )
        errors[key] = None
        if len(part_paths) != valid_file_counts.get(key):
            files_to_check += [(key, part_path) for part_path in part_paths]
    file_errors = run_concurrently(
        spark,
        *[
            partial(_get_read_error, spark, part_path)
            for _, part_path in files_to_check
        ],
    )
    return errors | {
        key: error for (key, _), error in zip(files_to_check, file_errors) if error
    }


def _count_rows_per_file(df: DataFrame, decode_columns: tuple[str, ...]) -> DataFrame:
    by_file = df.select(
        col("_metadata.file_path").alias("path"), *decode_columns
    ).groupBy("path")
    # The checksum exists only to force the scan to decode the columns.
    return by_file.agg(
        F.count("*").alias("rows"),
        bit_xor(xxhash64(lit(0), *decode_columns)).alias("checksum"),
    )


def _get_read_error(spark: SparkSession, path: str) -> str | None:
    if files.is_empty_file(spark, path):
        return f"{path} has zero bytes"
    try:
        _count_rows_per_file(lake.scan(spark, [path]), _DECODED_COLUMNS).collect()
    except Py4JJavaError as exc:
        cause = exc.java_exception
        while cause.getCause() is not None:
            cause = cause.getCause()
        return cause.toString()
    except PySparkException as exc:
        return str(exc)
    return None
