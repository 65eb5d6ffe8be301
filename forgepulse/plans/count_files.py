"""Load published hourly count files, which may contain null or duplicate repository names.

Each job takes the files as rows of ``file_name``, ``name`` and ``watch_count``. A row is rejected
if its name is null or duplicated within the same file.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from forgepulse.actions import run_concurrently
from forgepulse.functions import utc
from forgepulse.layout import Layout
from forgepulse.operators import upsert
from forgepulse.plans import watch_counts
from forgepulse.sources import partitions
from forgepulse.sources.table import Table


def validate_count_files(
    counts: DataFrame, main: DataFrame, layout: Layout
) -> DataFrame:
    """Quarantine invalid rows and return a dry-run merge report for each file."""
    _quarantine_rejected_counts(counts, layout)
    return upsert.preview_merge(counts, main)


def merge_file(counts: DataFrame, file_name: str, layout: Layout) -> DataFrame:
    """Stage one count file, merge it into the main table, and return the merge outcome for every name."""
    spark = counts.sparkSession
    rows = counts.filter(col("file_name") == file_name)
    accepted = upsert.get_accepted_counts(rows)
    _, staged = run_concurrently(
        spark,
        lambda: _quarantine_rejected_counts(rows, layout),
        lambda: watch_counts.stage(accepted, layout),
    )
    previous_counts = (
        watch_counts.get_main_table(spark, layout).create_if_absent().read()
    )
    watch_counts.merge(staged, layout)
    return upsert.merge_counts(previous_counts, staged).drop("source_hour")


def accumulate(counts: DataFrame, baseline: DataFrame, layout: Layout) -> DataFrame:
    """Add count files to a running totals table, initialized from ``baseline``, and return the table.

    Processed file names are committed together with the totals, so no file is counted twice.
    """
    table = Table(
        counts.sparkSession, layout.table_path(f"{layout.watch_table}_totals")
    )
    if not table.exists():
        table.replace(
            baseline.select(
                "name", "watch_count", lit(0).cast("long").alias("hours_added")
            )
        )
    input_files = {
        row.file_name for row in counts.select("file_name").distinct().collect()
    }
    new_files = sorted(input_files - table.version().inputs)
    if not new_files:
        return table.read()
    rows = counts.filter(col("file_name").isin(new_files))
    _quarantine_rejected_counts(rows, layout)
    increments = upsert.get_accepted_counts(rows).select(
        "name", "watch_count", lit(1).alias("hours_added")
    )
    sums = [F.sum(name).alias(name) for name in ("watch_count", "hours_added")]
    return table.update(
        lambda totals: totals.unionByName(increments).groupBy("name").agg(*sums),
        inputs=new_files,
    ).read()


def write_change_log(
    counts: DataFrame, baseline: DataFrame, layout: Layout
) -> DataFrame:
    """Write and return the hourly change log from merging the count files into ``baseline``."""
    table = Table(
        counts.sparkSession, layout.table_path(f"{layout.watch_table}_changes")
    )
    return table.replace(upsert.build_change_log(baseline, counts)).read()


def counts_as_of(changes: DataFrame, baseline: DataFrame, as_of: datetime) -> DataFrame:
    """Return a point-in-time snapshot of the main table, including every hour starting at or before ``as_of``."""
    as_of_ts = utc.timestamp_literal(as_of)
    effective_changes = changes.filter(
        (col("changed_at") <= as_of_ts)
        & (col("valid_to").isNull() | (col("valid_to") > as_of_ts))
    )
    return baseline.join(effective_changes, "name", "full").select(
        "name", coalesce("new_count", "watch_count").alias("watch_count")
    )


def _quarantine_rejected_counts(counts: DataFrame, layout: Layout) -> None:
    partitions.overwrite_hours(
        upsert.get_rejected_counts(counts),
        f"{layout.quarantine}/counts",
        partitions.collect_hour_keys(counts),
    )
