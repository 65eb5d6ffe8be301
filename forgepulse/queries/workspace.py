"""Temporary workspaces in which queries run their jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import SparkSession

from forgepulse.actions import run_concurrently
from forgepulse.layout import Layout
from forgepulse.sources import snapshot
from forgepulse.sources.scratch import ScratchFolder

RestoreFunction = Callable[[SparkSession, str, Layout], None]


def create_empty(spark: SparkSession) -> Layout:
    return Layout.under(ScratchFolder(spark).path)


def create_from_snapshot(
    spark: SparkSession, snapshot_dir: str, *restore_fns: RestoreFunction
) -> Layout:
    """Create a workspace and populate it from a snapshot using the given restore functions."""
    layout = create_empty(spark)
    run_concurrently(
        spark,
        *[
            partial(restore_fn, spark, snapshot_dir, layout)
            for restore_fn in restore_fns
        ],
    )
    return layout


def create_with_snapshot_lake(
    spark: SparkSession, snapshot_dir: str, *restore_fns: RestoreFunction
) -> Layout:
    """Create a workspace that uses the snapshot's lake in place, for jobs that never write to the lake."""
    return replace(
        create_from_snapshot(spark, snapshot_dir, *restore_fns),
        lake=snapshot.path(snapshot_dir, "landed_events"),
    )
