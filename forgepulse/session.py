"""SparkSession builders with defaults tuned for the library's jobs.

Results do not depend on these settings, so an externally created session also works.
"""

from __future__ import annotations

import sys
import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when every partition of one side is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Unlike the INT96 default, this encoding has statistics that let scans skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Recording a Python call site for every column expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One job generates more classes than the default codegen cache holds, so each batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_SETTINGS_LOCK = threading.Lock()
# For each setting overridden by ``configured``: its original value, followed by the values of active contexts.
_active_overrides: dict[tuple[SparkSession, str], list[str]] = {}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session using the master specified by ``spark-submit`` or ``settings``."""
    merged_settings = {**SESSION_DEFAULTS, **(settings or {})}
    return (
        SparkSession.builder.appName("forgepulse")
        .config(map=merged_settings)
        .getOrCreate()
    )


def local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a local-mode session tuned for a single machine."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        # Listing local files on the driver is faster than launching a listing job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
        # With a single class loader, streams and models share the session's compiled code.
        "spark.sql.artifact.isolation.enabled": "false",
        # Small tasks would spend much of their time zeroing the large default memory pages.
        "spark.buffer.pageSize": "2m",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    }
    return build_session({**local_settings, **(settings or {})})


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the originals when the last overlapping context exits."""
    with _SETTINGS_LOCK:
        for key, value in settings.items():
            _active_overrides.setdefault((spark, key), [spark.conf.get(key)]).append(
                value
            )
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            for key, value in settings.items():
                original, *overrides = _active_overrides.pop((spark, key))
                overrides.remove(value)
                if overrides:
                    _active_overrides[spark, key] = [original, *overrides]
                spark.conf.set(key, overrides[-1] if overrides else original)


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's code by value so that it does not need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
