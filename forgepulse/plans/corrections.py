"""Correct previously processed hours from redelivered files or individually repaired lines.

Every step is idempotent, so a retry completes an interrupted run.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, max_by
from pyspark.sql.types import StructType

from forgepulse import schemas
from forgepulse.actions import run_concurrently
from forgepulse.functions import hours
from forgepulse.layout import Layout
from forgepulse.operators import upsert
from forgepulse.operators.joins import lookup_join
from forgepulse.plans import landing, watch_counts
from forgepulse.sources import archive, lake, partitions
from forgepulse.sources.scratch import ScratchFolder

# Lineage column: a repaired lake row stores the id of the quarantined line it replaces.
_REPAIRED_LINE_COLUMN = "repaired_line_id"
_LINE_KEY = ["file_name", "line_id"]


def process_redelivery(
    spark: SparkSession, layout: Layout, redelivery_dir: str
) -> DataFrame:
    """Process the hourly files in ``redelivery_dir``, superseding earlier deliveries, and return the main table.

    The files are archived first so that later runs cannot revert to the superseded versions.
    """
    hour_keys = sorted(
        partitions.list_hour_keys(spark, redelivery_dir), key=hours.start_of
    )
    run_concurrently(
        spark,
        *[
            partial(archive.add_delivery, spark, redelivery_dir, key, layout.archive)
            for key in hour_keys
        ],
    )
    return watch_counts.ingest_and_merge(spark, layout, hour_keys)


def replay_quarantine(candidates: DataFrame, layout: Layout) -> list[str]:
    """Write repairs of quarantined lines to the lake, correct the counts, and return the affected hour keys.

    Each candidate has a ``line`` and a ``line_id``, and targets the quarantined line ``replaces_line_id`` in the
    hourly file ``file_name``. For each quarantined line, the valid candidate with the highest ``line_id`` is used.
    """
    spark = candidates.sparkSession
    valid = archive.parse_lines(candidates).filter(isnull("reason"))
    latest = valid.groupBy("file_name", "replaces_line_id").agg(
        max_by("event", "line_id").alias("event")
    )
    quarantined = landing.read_quarantined_lines(spark, layout)
    with ScratchFolder(spark) as scratch:
        repairs = scratch.table(
            latest.withColumnRenamed("replaces_line_id", "line_id").join(
                quarantined, _LINE_KEY, "semi"
            )
        )
        hour_keys = sorted(
            key for (key,) in repairs.select(hours.file_key()).distinct().collect()
        )
        if not hour_keys:
            return []
        repaired_rows = repairs.select(
            "event.*",
            archive.landed_file_name(),
            col("line_id").alias(_REPAIRED_LINE_COLUMN),
        )
        join_keys = ["file_name", _REPAIRED_LINE_COLUMN]
        unchanged_rows = lookup_join(
            _read_landed_with_lineage(spark, layout, hour_keys),
            repaired_rows.select(*join_keys),
            join_keys,
            "left_anti",
        )
        unrepaired = scratch.table(
            quarantined.filter(hours.file_key().isin(hour_keys)).join(
                repairs, _LINE_KEY, "anti"
            )
        )
        lake.write_lake(
            scratch.table(unchanged_rows.unionByName(repaired_rows)),
            layout.lake,
            hour_keys,
        )
        counts = upsert.count_watches(lake.read_lake(spark, layout.lake, hour_keys))
        watch_counts.publish_and_merge(counts, layout, hour_keys)
        landing.quarantine(unrepaired, layout, hour_keys)
    return hour_keys


def read_landed_repairs(spark: SparkSession, layout: Layout) -> DataFrame:
    """Return the lake rows written by quarantine replays, each with its ``repaired_line_id``."""
    landed = _read_landed_with_lineage(
        spark, layout, partitions.list_hour_keys(spark, layout.lake)
    )
    return landed.filter(isnotnull(_REPAIRED_LINE_COLUMN))


def _read_landed_with_lineage(
    spark: SparkSession, layout: Layout, hour_keys: Collection[str]
) -> DataFrame:
    paths = partitions.resolve_input_paths(
        spark,
        layout.lake,
        partitions.list_hour_keys(spark, layout.lake).intersection(hour_keys),
    )
    schema = StructType([*schemas.LANDED_EVENT]).add(_REPAIRED_LINE_COLUMN, "long")
    return lake.read_with_json_payloads(spark, paths, schema)
