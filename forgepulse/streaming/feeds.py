"""Change feeds that stream whole hours or dates in chronological order.

Spark's file source reads individual files by modification time, and a rewritten file counts as new
input. These streams read marker files instead: one small file for each new or changed hour, written
in order next to the stream's checkpoint. Each batch reads its hours in full and overwrites the output
of their previous deliveries, so results do not depend on batch size or retries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, xxhash64
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from forgepulse.functions import hours
from forgepulse.sources import archive, files, lake, partitions

HOURS_PER_BATCH = 24

# Receives the batch DataFrame, its hour keys and the batch ID. Called again when a failed batch is retried.
BatchHandler = Callable[[DataFrame, list[str], int], None]

_GONE = "gone"


def stream_archive(
    spark: SparkSession,
    folder: str,
    checkpoint: str,
    per_batch: int,
    handler: BatchHandler,
) -> None:
    """Call ``handler`` with the lines of hourly files that are new or changed since the last run."""

    def process_hours(hour_keys: list[str], batch_id: int) -> None:
        handler(archive.read_lines(spark, folder, hour_keys), hour_keys, batch_id)

    stream_changes(
        spark, _fingerprint_hours(spark, folder), checkpoint, per_batch, process_hours
    )


def stream_lake(
    spark: SparkSession,
    prefix: str,
    checkpoint: str,
    per_batch: int,
    handler: BatchHandler,
) -> None:
    """Call ``handler`` with the events of hours that have landed or been redelivered since the last run."""

    def process_hours(hour_keys: list[str], batch_id: int) -> None:
        handler(lake.read_lake(spark, prefix, hour_keys), hour_keys, batch_id)

    stream_changes(
        spark, _fingerprint_hours(spark, prefix), checkpoint, per_batch, process_hours
    )


def stream_changes(
    spark: SparkSession,
    fingerprints: Mapping[str, str],
    checkpoint: str,
    per_batch: int,
    handler: Callable[[list[str], int], None],
    announce_removals: bool = False,
) -> None:
    """Write a marker for each new or changed key, in ``fingerprints`` order, then process all pending markers."""
    marker_folder = f"{checkpoint}/announcements"
    files.make_folder(spark, marker_folder)
    existing_markers = sorted(files.names(spark, marker_folder))
    previous_fingerprints = dict(name.split("~")[1:] for name in existing_markers)
    if announce_removals:
        fingerprints = dict.fromkeys(previous_fingerprints, _GONE) | dict(fingerprints)
    changes = [
        (key, fingerprint)
        for key, fingerprint in fingerprints.items()
        if previous_fingerprints.get(key) != fingerprint
    ]
    for seq_num, (key, fingerprint) in enumerate(changes, len(existing_markers) + 1):
        files.write_text_atomically(
            spark,
            f"{marker_folder}/{seq_num:010d}~{key}~{fingerprint}",
            key,
            modified=seq_num,
        )

    def process_markers(batch_df: DataFrame, batch_id: int) -> None:
        handler(sorted({key for (key,) in batch_df.collect()}), batch_id)

    start_batches(
        in_turn(spark, per_batch).text(marker_folder), checkpoint, process_markers
    ).awaitTermination()


def in_turn(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Return a stream reader for files whose modification times are sequence numbers."""
    # By default, Spark ignores files more than a week older than the newest one it has seen.
    return spark.readStream.option("maxFileAge", "36500d").option(
        "maxFilesPerTrigger", files_per_batch
    )


def start_batches(
    stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None]
) -> StreamingQuery:
    """Start a ``foreachBatch`` query that stops after processing all currently available files."""
    writer = stream.writeStream.foreachBatch(handler).option(
        "checkpointLocation", f"{checkpoint}/progress"
    )
    return writer.trigger(availableNow=True).start()


def _fingerprint_hours(spark: SparkSession, folder: str) -> dict[str, str]:
    """Hash each hour's file names, sizes and modification times without opening the files. Hours are in time order."""
    reader = spark.read.format("binaryFile").options(**partitions.STRICT_READ_OPTIONS)
    files_df = reader.load(partitions.resolve_input_paths(spark, folder, None))
    fingerprint = F.hex(
        bit_xor(xxhash64("_metadata.file_name", "length", "modificationTime"))
    )
    fingerprints = dict(
        files_df.groupBy(hours.file_name_from_path(col("path"), ""))
        .agg(fingerprint)
        .collect()
    )
    return {key: fingerprints[key] for key in sorted(fingerprints, key=hours.start_of)}
