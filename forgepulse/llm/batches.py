"""Helpers for processing text in size-limited Arrow batches to bound Python worker memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, inline, struct
from pyspark.sql.pandas.types import from_arrow_schema

# Vectorised code uses tens of bytes per byte of text and is fastest when that working set fits in the CPU cache.
SLICE_BYTES = 1 << 19

SliceFunction = Callable[..., Iterable]


def slice_bounds(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``max_size``; an oversized item gets its own slice."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        offset = ends[start - 1] if start else 0
        stop = max(
            start + 1, int(np.searchsorted(ends, offset + max_size, side="right"))
        )
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split texts into slices of at most ``max_bytes``. A 32-byte overhead per row also caps the row count."""
    return slice_bounds(pc.binary_length(texts).fill_null(0).to_numpy() + 32, max_bytes)


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their ``text`` column."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], max_bytes):
            yield batch[row_slice]


def iter_rows(
    batches: Iterable[pa.RecordBatch], at_once: int = 1024
) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), at_once):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, at_once).columns)
            )


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema, payload_column: str
) -> Iterator[pa.RecordBatch]:
    """Buffer rows into record batches, estimating batch size from ``payload_column``."""
    payload_index = schema.get_field_index(payload_column)
    buffer = []
    buffer_size = 0
    for row in rows:
        buffer.append(row)
        buffer_size += len(row[payload_index] or b"") + 256
        if buffer_size >= 8 * SLICE_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, buffer_size = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)


def sizes_to_offsets(sizes: Iterable[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def binary_array_from_offsets(
    data: bytes | np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Build a zero-copy binary array from a data buffer and 64-bit offsets."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def columns_except(df: DataFrame, *names: str) -> list[Column]:
    excluded = {name.lower() for name in names}
    return [
        col("`" + name.replace("`", "``") + "`")
        for name in df.columns
        if name.lower() not in excluded
    ]


def map_batches(
    df: DataFrame, func: Callable[[Iterator], Iterator], schema: pa.Schema
) -> DataFrame:
    return df.mapInArrow(lambda batches: func(batches), from_arrow_schema(schema))


def with_computed_columns(
    df: DataFrame,
    func_factory: Callable[[], SliceFunction],
    result_schema: pa.Schema,
    text: Column,
    *extra_inputs: Column,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``result_schema``, sending only ``text`` and ``extra_inputs`` to Python.

    ``func_factory`` is called once per task. It returns a function that takes a slice of each input
    and returns the values of each result column.
    """

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            inputs = batch.flatten()
            for row_slice in text_slices(inputs[0], slice_bytes):
                values = func(*(column[row_slice] for column in inputs))
                yield pa.record_batch(
                    list(values), schema=result_schema
                ).to_struct_array()

    result_struct = arrow_udf(compute, from_arrow_schema(result_schema))(
        struct(text, *extra_inputs)
    )
    # Unlike a projection, a generator is never inlined into a downstream filter, so each row is processed once.
    return df.select(
        *columns_except(df, *result_schema.names), inline(array(result_struct))
    )
