"""Hourly counts that are emitted once, after a fixed watermark delay, and never updated.

One stream pre-aggregates the landed hours into partial counts by event hour. A second stream sums
those counts with a watermark, using the same batch boundaries.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when, window

from forgepulse.functions import hours, utc
from forgepulse.functions.events import is_watch
from forgepulse.layout import Layout
from forgepulse.operators.filters import filter_not_null
from forgepulse.plans.summaries import store_report
from forgepulse.session import configured
from forgepulse.sources import files, partitions
from forgepulse.sources.table import Table
from forgepulse.streaming import feeds
from forgepulse.streaming.feeds import HOURS_PER_BATCH

logger = logging.getLogger(__name__)

_STREAM_NAME = "closed_hours"
_COUNT_COLUMNS = ("event_count", "watch_count")
_DELIVERY_COUNT_SCHEMA = "delivery string, hour_start timestamp_ltz, latest timestamp_ltz, event_count bigint, watch_count bigint"
# Keep this low: the state has only one row per open hour, and every batch writes a file per state partition.
_STATE_PARTITIONS = 2


def emit_closed_hours(
    spark: SparkSession, layout: Layout, per_batch: int = HOURS_PER_BATCH
) -> DataFrame:
    """Append each hour's counts to ``closed_hours`` when the watermark passes it, and return that table.

    An emitted hour is evicted from the state store, so rows that arrive later are dropped. The number
    of dropped rows per hour is stored in ``closed_hours_dropped``.
    """
    delivery_counts_path = _write_delivery_counts(spark, layout, per_batch)
    counts = (
        feeds.in_turn(spark, 1)
        .schema(_DELIVERY_COUNT_SCHEMA)
        .options(**partitions.STRICT_READ_OPTIONS)
        .parquet(delivery_counts_path)
        .withWatermark("latest", f"{hours.LAG_HOURS} hours")
        .groupBy(window("latest", "1 hour"))
        .agg(*_sum_counts())
        .select(col("window.start").alias("hour_start"), *_COUNT_COLUMNS)
        .filter(col("event_count") > 0)
    )
    table = Table(
        spark, layout.table_path(_STREAM_NAME), counts.schema
    ).create_if_absent()

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Always compute the batch, even on replay, because that is what advances the streaming state.
        parts = table.stage(batch_df)
        batch_key = f"batch {batch_id}"
        if batch_key not in table.version().inputs:
            table.commit(parts, inputs=[batch_key])

    with configured(spark, {"spark.sql.shuffle.partitions": str(_STATE_PARTITIONS)}):
        query = feeds.start_batches(
            counts, f"{layout.checkpoints}/{_STREAM_NAME}", append_batch
        )
    query.awaitTermination()

    by_hour = (
        spark.read.schema(_DELIVERY_COUNT_SCHEMA)
        .parquet(delivery_counts_path)
        .groupBy("hour_start")
    )
    delivered_counts = by_hour.agg(F.sum("event_count").alias("delivered"))
    emitted_counts = table.read()
    dropped_counts = store_report(
        _count_dropped_rows(delivered_counts, emitted_counts),
        layout,
        f"{_STREAM_NAME}_dropped",
    )
    total_dropped = dropped_counts.agg(F.sum("dropped_rows")).first()[0]
    if total_dropped:
        logger.warning("%d rows came after their hour had closed", total_dropped)
    return emitted_counts


def _sum_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in _COUNT_COLUMNS]


def _write_delivery_counts(spark: SparkSession, layout: Layout, per_batch: int) -> str:
    """Write one file of partial counts per batch and return the folder. Redelivered hours contribute only deltas."""
    checkpoint = f"{layout.checkpoints}/{_STREAM_NAME}_deliveries"
    folder = f"{checkpoint}/tallies"
    files.make_folder(spark, folder)

    def process_batch(batch_df: DataFrame, hour_keys: list[str], batch_id: int) -> None:
        event_time = utc.from_timestamp_ntz("created_at")
        increments = filter_not_null(batch_df, "created_at").select(
            hours.file_key(),
            utc.hour_start(event_time),
            event_time,
            lit(1),
            when(is_watch("type"), 1).otherwise(0),
        )
        previous_counts = spark.read.schema(
            f"{_DELIVERY_COUNT_SCHEMA}, batch int"
        ).parquet(folder)
        retractions = previous_counts.filter(
            (col("batch") < batch_id) & col("delivery").isin(hour_keys)
        ).drop("batch")
        deltas = retractions.withColumns(
            {name: -col(name) for name in _COUNT_COLUMNS}
        ).union(increments)
        net_counts = deltas.groupBy("delivery", "hour_start").agg(
            F.max("latest").alias("latest"), *_sum_counts()
        )
        net_counts.coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/batch={batch_id}"
        )
        files.set_modified(spark, f"{folder}/batch={batch_id}", batch_id + 1)

    feeds.stream_lake(spark, layout.lake, checkpoint, per_batch, process_batch)
    return folder


def _count_dropped_rows(
    delivered_counts: DataFrame, emitted_counts: DataFrame
) -> DataFrame:
    """Count the delivered rows missing from each closed hour's emitted count.

    Spark's ``numRowsDroppedByWatermark`` cannot be used because it counts aggregates, not input rows.
    """
    is_closed = utc.time_bucket(
        "hour_start", utc.SECONDS_PER_HOUR
    ) + hours.LAG_HOURS < utc.time_bucket("newest", utc.SECONDS_PER_HOUR)
    return (
        delivered_counts.withColumn(
            "newest", F.max("hour_start").over(Window.partitionBy())
        )
        .filter(is_closed)
        .join(emitted_counts, "hour_start", "left")
        .select(
            "hour_start",
            (col("delivered") - coalesce("event_count", lit(0))).alias("dropped_rows"),
        )
        .filter(col("dropped_rows") > 0)
    )
