"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A written table outlives any executor, cuts the lineage of iterative jobs, and gives the planner
its true size, so that it is broadcast only if it really is small.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from forgepulse.sources import files

_running_job: ContextVar[ExitStack | None] = ContextVar("running_job", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to the temp directory only in local mode."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(-cluster)?(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()


class ScratchFolder:
    """A unique temporary folder, deleted when its ``with`` block or enclosing ``job`` ends, or when Spark exits."""

    def __init__(self, spark: SparkSession) -> None:
        self.path = f"{get_checkpoint_folder(spark)}/forgepulse-{uuid.uuid4().hex}"
        self._system, self._location = files.get_fs_and_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)
        if cleanup_stack := _running_job.get():
            cleanup_stack.push(self)

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet in this folder and read it back."""
        path = f"{self.path}/{uuid.uuid4().hex}"
        # Dictionary encoding is slow for IDs and would make the planner underestimate the in-memory size.
        df.write.option("parquet.enable.dictionary", "false").parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` until the enclosing ``job`` ends, or until Spark exits if there is no job."""
    return ScratchFolder(df.sparkSession).table(df)


@contextmanager
def job() -> Iterator[None]:
    """Delete the block's intermediate tables on exit. Write or collect results before leaving the block."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_running_job.reset, _running_job.set(cleanup_stack))
        yield
