"""Idempotent writes and input path resolution for partitioned Parquet folders."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from forgepulse.functions import hours
from forgepulse.sources import files

# Fail on corrupt or missing files, regardless of the session defaults.
STRICT_READ_OPTIONS = {
    "recursiveFileLookup": "true",
    "ignoreCorruptFiles": "false",
    "ignoreMissingFiles": "false",
}

_HOUR_ENTRY_PATTERN = re.compile(
    rf"(?:\w+=)?({hours.KEY_PATTERN})(?:\.json\.gz|\.json\.parquet|\.parquet)?"
)


def rebalance(rows: DataFrame, *columns: str) -> DataFrame:
    """Repartition by ``columns``, splitting skewed partitions and coalescing small ones."""
    return rows.hint("rebalance", *columns)


def replace_partitions(
    rows: DataFrame,
    folder: str,
    column: str,
    values: Collection[str] = (),
    **options: str,
) -> None:
    """Dynamically overwrite the partitions present in ``rows``. Existing partitions listed in ``values``
    are emptied if they receive no rows."""
    spark = rows.sparkSession
    existing_partitions = {f"{column}={value}" for value in values}.intersection(
        files.names(spark, folder)
    )
    files_by_partition = {
        name: set(files.names(spark, f"{folder}/{name}"))
        for name in existing_partitions
    }
    rows.write.options(partitionOverwriteMode="dynamic", **options).mode(
        "overwrite"
    ).partitionBy(column).parquet(folder)
    for name, previous_files in files_by_partition.items():
        if previous_files.intersection(files.names(spark, f"{folder}/{name}")):
            rows.drop(column).limit(0).write.mode("overwrite").parquet(
                f"{folder}/{name}"
            )


def overwrite_hours(
    rows: DataFrame, folder: str, hour_keys: Collection[str] = (), **options: str
) -> None:
    """Overwrite the hour partitions derived from ``file_name``, emptying any in ``hour_keys`` that receive no rows."""
    replace_partitions(
        rows.withColumn("hour", hours.file_key()), folder, "hour", hour_keys, **options
    )


def collect_hour_keys(rows: DataFrame) -> list[str]:
    """Collect the distinct hour keys from the ``file_name`` column."""
    return [key for (key,) in rows.select(hours.file_key()).distinct().collect()]


def parse_hour_key(name: str) -> str | None:
    """Extract the hour key from a file or folder name, or return None if the name does not match."""
    match = _HOUR_ENTRY_PATTERN.fullmatch(name)
    return match and match.group(1)


def list_hour_paths(spark: SparkSession, folder: str) -> list[tuple[str, str]]:
    """Return the hour key and path of each hourly file or folder directly under ``folder``."""
    return [
        (key, f"{folder}/{name}")
        for name in files.names(spark, folder)
        if (key := parse_hour_key(name))
    ]


def list_hour_keys(spark: SparkSession, folder: str) -> set[str]:
    return {key for key, _ in list_hour_paths(spark, folder)}


def resolve_input_paths(
    spark: SparkSession, folder: str, hour_keys: Collection[str] | None
) -> list[str]:
    """Return the input paths for ``hour_keys``, or for the whole folder if it is None.

    Spark silently skips zero-byte files. An empty hourly file indicates a failed delivery,
    so it raises an error here, as does a requested hour that is missing. If an hour has
    multiple files or folders, the most recently modified one is used.
    """
    hour_paths = list_hour_paths(spark, folder)
    path_counts = Counter(key for key, _ in hour_paths)
    duplicates = [
        (files.last_modified(spark, path), key, path)
        for key, path in hour_paths
        if path_counts[key] > 1
    ]
    latest_paths = dict(hour_paths) | {key: path for _, key, path in sorted(duplicates)}
    requested_keys = latest_paths.keys() if hour_keys is None else set(hour_keys)
    if missing_keys := requested_keys - latest_paths.keys():
        raise FileNotFoundError(
            f"hours missing from {folder}: {', '.join(sorted(missing_keys))}"
        )
    input_paths = [latest_paths[key] for key in sorted(requested_keys)]
    empty_files = [
        path
        for path in input_paths
        if path.endswith((".gz", ".parquet")) and files.is_empty_file(spark, path)
    ]
    if empty_files:
        raise OSError(f"hour files of zero bytes: {', '.join(empty_files)}")
    return (
        [folder]
        if hour_keys is None and len(latest_paths) == len(hour_paths)
        else input_paths
    )
