"""Helpers for Spark actions: concurrent execution, scoped caching and logging row previews."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from forgepulse.session import configured

Result = TypeVar("Result")

_MAX_CONCURRENT_STEPS = 8


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps as concurrent Spark jobs. A failure is raised only after all steps finish."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. Partitions are recomputed on executor loss."""
    # By default, AQE does not coalesce the small and empty partitions of a cached plan.
    with configured(
        df.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def log_preview(
    logger: logging.Logger, title: str, df: DataFrame, num_rows: int
) -> None:
    """Log the first ``num_rows`` rows, skipping the Spark action if INFO logging is disabled."""
    if logger.isEnabledFor(logging.INFO):
        logger.info("%s:\n%s", title, "\n".join(map(str, df.take(num_rows))))
