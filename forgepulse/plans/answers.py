"""Persistent cache of dashboard page results that never serves stale data.

Each result is keyed by a digest of its parameters and input files. Checking for an up-to-date entry
only reads the commit logs of the source and cache tables, so it needs no Spark job.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, isnull, lit, split
from pyspark.sql.types import StructType

from forgepulse.sources.table import ConcurrentWriteError, Table


@dataclass(frozen=True)
class CacheKey:
    """Identifies a cached result by the page's ``parameters`` and the ``state`` of its source data."""

    parameters: tuple
    state: str

    @property
    def topic(self) -> str:
        return hashlib.sha256(repr(self.parameters).encode()).hexdigest()[:32]

    @property
    def key(self) -> str:
        return f"{self.topic}-{self.state}"


class ResultCache:
    """Stores result rows with the given columns, partitioned by the cache key in ``answer``."""

    def __init__(self, spark: SparkSession, path: str, columns: str) -> None:
        schema = StructType.fromDDL(f"{columns}, is_heading boolean, answer string")
        self._table = Table(spark, path, schema, ("answer",)).create_if_absent()

    def unanswered(self, cache_keys: Iterable[CacheKey]) -> list[CacheKey]:
        stored_keys = {part.value("answer") for part in self._table.version().parts}
        return [
            cache_key for cache_key in cache_keys if cache_key.key not in stored_keys
        ]

    def store(self, cache_keys: list[CacheKey], results: DataFrame) -> None:
        """Store results, replacing stale entries. A marker row per key ensures empty results are cached too."""
        keys = split(lit(" ".join(cache_key.key for cache_key in cache_keys)), " ")
        one_row = results.sparkSession.range(1, numPartitions=1)
        markers = one_row.select(
            explode(keys).alias("answer"), lit(True).alias("is_heading")
        )
        cache_rows = results.unionByName(markers, allowMissingColumns=True)
        new_parts = self._table.stage(
            cache_rows.coalesce(len(cache_keys)), as_partitioned=True
        )
        param_digests = {cache_key.topic for cache_key in cache_keys}
        stale_parts = [
            part
            for part in self._table.version().parts
            if part.value("answer").partition("-")[0] in param_digests
        ]
        try:
            self._table.commit(new_parts, stale_parts)
        except ConcurrentWriteError:
            self._table.commit(new_parts)

    def read(self, cache_keys: Iterable[CacheKey]) -> DataFrame:
        """Read cached results, deduplicating entries written by concurrent requests."""
        parts = self._table.version().parts_with(
            "answer", [cache_key.key for cache_key in cache_keys]
        )
        rows = self._table.read_parts(
            list({part.value("answer"): part for part in parts}.values())
        )
        return rows.filter(isnull("is_heading")).drop("is_heading")
