"""Read and write the data lake: typed, nested Parquet partitioned by delivery hour.

The library writes each hour as a partition directory, ``hour=2025-03-31-9``, whose rows include ``file_name``.
It also reads single files written by other tools, with names like ``2025-03-31-9.json.parquet``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, to_json
from pyspark.sql.types import DataType, MapType, StringType, StructType

from forgepulse import schemas
from forgepulse.actions import run_concurrently
from forgepulse.functions import hours
from forgepulse.sources import files, partitions
from forgepulse.sources.scratch import materialize

# Each payload type needs a separate scan; above this limit, scans are materialized in batches.
_SCANS_PER_PLAN = 128


def read_lake(
    spark: SparkSession, prefix: str, hour_keys: Collection[str] | None = None
) -> DataFrame:
    """Read the landed events under ``prefix`` for the given hours (default: all).

    Columns are resolved by name, so files may have missing, extra or reordered columns.
    """
    return with_file_name(
        scan(spark, partitions.resolve_input_paths(spark, prefix, hour_keys))
    )


def scan(spark: SparkSession, paths: list[str], **options: str) -> DataFrame:
    """Read Parquet files with the lake schema, without applying any transformations."""
    return (
        spark.read.schema(schemas.LANDED_EVENT)
        .options(**partitions.STRICT_READ_OPTIONS | options)
        .parquet(*paths)
    )


def with_file_name(df: DataFrame) -> DataFrame:
    """Fill in missing ``file_name`` values from the source file path."""
    name_from_path = hours.file_name_from_path(
        col("_metadata.file_path"), hours.LANDED_SUFFIX
    )
    return df.withColumn("file_name", coalesce("file_name", name_from_path))


def read_with_payloads(spark: SparkSession, prefix: str) -> DataFrame:
    """Read the lake with payloads as JSON strings, including those that other tools wrote as structs."""
    return read_with_json_payloads(
        spark,
        partitions.resolve_input_paths(
            spark, prefix, partitions.list_hour_keys(spark, prefix) or None
        ),
    )


def read_with_json_payloads(
    spark: SparkSession, paths: list[str], schema: StructType = schemas.LANDED_EVENT
) -> DataFrame:
    """Read paths grouped by the payload type in their Parquet footers, serializing nested payloads to JSON."""
    paths_by_type = defaultdict(list, {StringType(): []})
    for path, payload_type in zip(
        paths,
        run_concurrently(
            spark, *[partial(_get_payload_type, spark, path) for path in paths]
        ),
    ):
        paths_by_type[payload_type].append(path)

    def read_group(payload_type: DataType | None) -> DataFrame:
        base_schema = StructType([field for field in schema if field.name != "payload"])
        reader = spark.read.schema(
            base_schema.add("payload", payload_type) if payload_type else base_schema
        )
        df = with_file_name(
            reader.options(**partitions.STRICT_READ_OPTIONS).parquet(
                *paths_by_type[payload_type]
            )
        )
        if payload_type != StringType():
            df = df.withColumn(
                "payload",
                to_json("payload") if payload_type else lit(None).cast("string"),
            )
        return df.select(*schema.names)

    scans = [read_group(payload_type) for payload_type in paths_by_type]
    while len(scans) > _SCANS_PER_PLAN:
        scans = [
            *scans[_SCANS_PER_PLAN:],
            materialize(reduce(DataFrame.union, scans[:_SCANS_PER_PLAN])),
        ]
    return reduce(DataFrame.union, scans)


def _get_payload_type(spark: SparkSession, path: str) -> DataType | None:
    """Return the payload type, or None if there are no payloads. Tools that infer types store all-null columns as integers."""
    field_types = {
        field.name: field.dataType for field in files.read_parquet_schema(spark, path)
    }
    return (
        field_types["payload"]
        if isinstance(field_types.get("payload"), (StringType, StructType, MapType))
        else None
    )


def write_lake(
    landed_df: DataFrame, prefix: str, hour_keys: Collection[str] = ()
) -> None:
    """Write events as gzip Parquet, overwriting their hourly partitions and emptying any other ``hour_keys``."""
    partitions.overwrite_hours(landed_df, prefix, hour_keys, compression="gzip")


def register_external_table(spark: SparkSession, name: str, prefix: str) -> DataFrame:
    """Register the lake as an external table without copying data; dropping the table leaves the files intact.

    Registering again picks up newly landed hours. Raises ``ValueError`` if ``name`` is a view or has another location.
    """
    location = files.resolve_uri(spark, prefix)
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(
            name,
            location,
            "parquet",
            schemas.LANDED_EVENT,
            **partitions.STRICT_READ_OPTIONS,
        )
        return spark.table(name)
    table_metadata = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", {"name": name}
    ).collect()
    registered_location = {row.col_name: row.data_type for row in table_metadata}.get(
        "Location", ""
    )
    if (
        not registered_location
        or files.get_fs_and_path(spark, registered_location)[1].toString() != location
    ):
        raise ValueError(
            f"{name} stands for {registered_location or 'a view'}, not for {location}"
        )
    spark.catalog.refreshTable(name)
    return spark.table(name)
