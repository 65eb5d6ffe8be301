"""Sort-based exact deduplication: duplicates become adjacent and are compared byte for byte.

Rows are range-partitioned by (text prefix, hash, doc_id). This keeps Spark's boundary sample small
regardless of text length and lets large duplicate groups span multiple partitions, avoiding skew.
Each task sorts by the full text and compares adjacent rows in batches. Runs at batch boundaries are
then merged using one row per run. Hashes only affect partitioning and ordering, never equality.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc_nulls_last,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    struct,
    substring,
    trim,
    xxhash64,
)
from pyspark.sql.types import StructType

from forgepulse.llm.batches import split_batches
from forgepulse.llm.tables import checkpoint_step, row_hash
from forgepulse.operators.joins import lookup_join

Normalizer = Callable[[Column], Column]
KeepStrategy = Literal["smallest", "largest"]

_PREFIX_BYTES = 16
_COMPARE_BATCH_BYTES = 8 << 20
_RESULT_COLUMNS = ("keep_id", "group_size", "kept")


def unchanged(text: Column) -> Column:
    return text


def fold_case_and_spacing(text: Column) -> Column:
    return trim(regexp_replace(lower(text), r"\s+", " "))


def mark_duplicates(
    docs: DataFrame, normalize: Normalizer = unchanged, keep: KeepStrategy = "smallest"
) -> DataFrame:
    """Return all rows without ``text``, adding their group's ``keep_id`` and ``group_size`` and a ``kept`` flag.

    Rows are grouped by text after applying ``normalize``, with null treated as empty. Exactly one row
    per group is kept: the one with the smallest or largest ``doc_id``, depending on ``keep``. Null ids
    sort last, and ties are broken by row hash.
    """
    runs = checkpoint_step(
        _runs(docs, normalize, keep, col("row").dropFields("text", *_RESULT_COLUMNS))
    )
    return _merge_boundary_runs(runs).select("row.*", *_RESULT_COLUMNS)


def drop_exact_duplicates(
    docs: DataFrame, normalize: Normalizer = unchanged, keep: KeepStrategy = "smallest"
) -> DataFrame:
    """Deduplicate by text, returning the original rows that ``mark_duplicates`` flags as ``kept``."""
    run_heads = checkpoint_step(_runs(docs, normalize, keep, col("row")).filter("kept"))
    return _merge_boundary_runs(run_heads).filter("kept").select("row.*")


def _runs(
    docs: DataFrame, normalize: Normalizer, keep: KeepStrategy, payload: Column
) -> DataFrame:
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    content = normalize(coalesce("row.text", lit(""))).cast("binary")
    id_order = (
        asc_nulls_last("doc_id") if keep == "smallest" else desc_nulls_last("doc_id")
    )
    sorted_docs = (
        docs.select(struct("*").alias("row"), "doc_id", row_hash(docs).alias("tie"))
        .withColumns(
            {"leading": substring(content, 1, _PREFIX_BYTES), "hash": xxhash64(content)}
        )
        .repartitionByRange("leading", "hash", id_order, "tie")
        .withColumn("text", content)
        .sortWithinPartitions("leading", "hash", "text", id_order, "tie")
        .select(
            payload.alias("row"),
            "doc_id",
            "hash",
            "text",
            monotonically_increasing_id().alias("position"),
        )
    )
    schema = StructType([sorted_docs.schema["row"]]).add(
        "keep_id", sorted_docs.schema["doc_id"].dataType
    )
    schema = (
        schema.add("group_size", "long")
        .add("kept", "boolean")
        .add("edge", "long")
        .add("content", "binary")
    )
    return sorted_docs.mapInArrow(_compare_adjacent_rows, schema)


def _compare_adjacent_rows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Mark duplicates in each run of equal texts. For runs that may cross a batch boundary, ``edge`` holds
    the position of the run's first row, and that row stores the text in ``content`` for merging.
    """
    for batch in split_batches(batches, _COMPARE_BATCH_BYTES):
        texts = batch["text"]
        hashes = batch["hash"].to_numpy()
        is_run_start = np.concatenate(
            [[True], pc.not_equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)]
        )
        run_starts = np.flatnonzero(is_run_start)
        run_lengths = np.diff(run_starts, append=len(batch))
        run_start_by_row = np.repeat(run_starts, run_lengths)
        is_boundary = (hashes == hashes[0]) | (hashes == hashes[-1])
        yield pa.record_batch(
            {
                "row": batch["row"],
                "keep_id": batch["doc_id"].take(run_start_by_row),
                "group_size": np.repeat(run_lengths, run_lengths),
                "kept": is_run_start,
                "edge": batch["position"].take(
                    pa.array(run_start_by_row, mask=~is_boundary)
                ),
                "content": texts.take(
                    pa.array(run_start_by_row, mask=~(is_boundary & is_run_start))
                ),
            }
        )


def _merge_boundary_runs(runs: DataFrame) -> DataFrame:
    run_heads = runs.filter(col("content").isNotNull())
    groups = run_heads.groupBy("content").agg(
        min_by("keep_id", "edge").alias("keep_id"),
        F.sum("group_size").alias("group_size"),
        F.min("edge").alias("first"),
    )
    group_lookup = lookup_join(
        run_heads.select("edge", "content"), groups, "content"
    ).drop("content")
    boundary_rows = runs.filter(col("edge").isNotNull()).select("row", "kept", "edge")
    merged = boundary_rows.join(group_lookup, "edge").withColumn(
        "kept", col("kept") & (col("edge") == col("first"))
    )
    return (
        runs.filter(col("edge").isNull())
        .select("row", *_RESULT_COLUMNS)
        .union(merged.select("row", *_RESULT_COLUMNS))
    )
