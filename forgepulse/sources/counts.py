"""Published watch counts: a folder for each hour, or files like ``2025-01-05-9.parquet`` from other tools."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from forgepulse import schemas
from forgepulse.functions import hours
from forgepulse.sources import partitions


def read_counts(
    spark: SparkSession, counts_dir: str, hour_keys: Collection[str] | None = None
) -> DataFrame:
    """Read ``name`` and ``watch_count`` for the given hours (default: all), adding each hour's ``file_name``."""
    paths = partitions.resolve_input_paths(spark, counts_dir, hour_keys)
    counts_df = (
        spark.read.schema(schemas.WATCH_COUNT)
        .options(**partitions.STRICT_READ_OPTIONS)
        .parquet(*paths)
    )
    return counts_df.withColumn(
        "file_name",
        hours.file_name_from_path(col("_metadata.file_path"), hours.COUNTS_SUFFIX),
    )
