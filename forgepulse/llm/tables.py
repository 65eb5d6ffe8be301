"""Checkpointing for corpus-sized intermediate tables, and a row key for when ``doc_id`` is not unique."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnull, struct, to_json, xxhash64

from forgepulse.llm.batches import columns_except
from forgepulse.session import configured
from forgepulse.sources.scratch import ScratchFolder

_STEP_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def checkpoint_step(df: DataFrame, scratch: ScratchFolder | None = None) -> DataFrame:
    """Checkpoint a DataFrame to shared storage and clean up its upstream shuffle files.

    This bounds a job's disk usage by its largest step, and losing an executor recomputes at most
    the current step. Without a ``scratch`` folder the table is kept until the ``job`` ends or Spark exits.
    """
    with configured(df.sparkSession, _STEP_SETTINGS):
        return (scratch or ScratchFolder(df.sparkSession)).table(df)


def row_hash(docs: DataFrame) -> Column:
    """Return a hash of the entire row, regardless of column types."""
    return xxhash64(
        "text", to_json(struct(isnull("text"), *columns_except(docs, "text")))
    )


def row_key(docs: DataFrame) -> Column:
    """Return a non-null key that matches only for identical rows and sorts by ``doc_id`` with nulls last."""
    # Cast to the type the key has when read back from a table, so joins on it avoid a cast and an extra shuffle.
    return struct(isnull("doc_id"), "doc_id", row_hash(docs)).cast(
        "struct<unnamed:boolean, id:long, hash:long>"
    )
