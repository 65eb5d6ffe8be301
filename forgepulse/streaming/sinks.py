"""Sink tables partitioned by delivery hour, so a replayed or corrected hour overwrites its previous output."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_from_unix_date
from pyspark.sql.types import StructType

from forgepulse.functions import hours
from forgepulse.sources.table import Table

DELIVERY_COLUMN = "delivery"


def get_delivery_table(
    spark: SparkSession, path: str, schema: StructType, *partition_by: str
) -> Table:
    """Get or create a table partitioned by ``partition_by`` and the delivery hour derived from ``file_name``."""

    def with_delivery(df: DataFrame) -> DataFrame:
        return df.withColumn(DELIVERY_COLUMN, hours.file_key())

    table_schema = StructType([*schema]).add(DELIVERY_COLUMN, "string").toNullable()
    return Table(
        spark, path, table_schema, (*partition_by, DELIVERY_COLUMN), with_delivery
    ).create_if_absent()


@contextmanager
def daily_partials(
    partials_df: DataFrame, hour_keys: Collection[str], checkpoint: str
) -> Iterator[tuple[set[int], Callable[[Iterable[int]], DataFrame]]]:
    """Replace the stored partial aggregates for ``hour_keys`` with those of the current batch.

    Yields the affected days and a function that reads the partial aggregates for given days across all
    deliveries. The commit happens after the block, so retrying a failed batch yields the same days.

    Aggregations that accept arbitrarily late rows cannot expire their state. Storing it in files instead
    of Spark's state store avoids any processing cost until a batch affects that ``day`` again. Days are
    epoch day numbers because event timestamps can fall outside Python's date range.
    """
    table = get_delivery_table(
        partials_df.sparkSession, f"{checkpoint}/partials", partials_df.schema, "day"
    )
    version = table.version()
    added_parts = table.stage(partials_df)
    removed_parts = version.parts_with(DELIVERY_COLUMN, hour_keys)

    def read_partials(days: Iterable[int]) -> DataFrame:
        requested_days = set(map(str, days))
        current_parts = [*set(version.parts).difference(removed_parts), *added_parts]
        return table.read_parts(
            [part for part in current_parts if part.value("day") in requested_days]
        )

    yield {
        int(part.value("day")) for part in (*added_parts, *removed_parts)
    }, read_partials
    table.commit(added_parts, removed_parts)


def get_daily_table(spark: SparkSession, path: str, columns_ddl: str) -> Table:
    """Get or create a table partitioned by epoch ``day``, with a derived ``event_date`` column."""

    def with_event_date(df: DataFrame) -> DataFrame:
        return df.withColumn("event_date", date_from_unix_date(col("day").cast("int")))

    schema = StructType.fromDDL(f"event_date date, {columns_ddl}, day bigint")
    return Table(spark, path, schema, ("day",), with_event_date).create_if_absent()
