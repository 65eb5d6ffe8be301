"""Link 64-bit fingerprints within a Hamming distance using the pigeonring principle (Qin and Xiao, 2018).

Split the bits into a ring of m segments. If two fingerprints differ in at most d bits, there is a segment
from which every chain of l consecutive segments differs in at most l * d / m bits. With m = d + 1 the
first segment of that chain is equal, so it can serve as the shuffle key. The longer chains prune the
candidate pairs in a bucket, and the full Hamming distance is computed only for the remaining pairs.

Oversized buckets, whether caused by corpus size or by skew from near-duplicates, are split before any
comparison. The bits that vary within the bucket are assigned round-robin to d + 1 new segments, each
of which keys smaller buckets. Any matching pair agrees on at least one of them, so no match is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    bit_and,
    bit_or,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    posexplode,
    xxhash64,
)

from forgepulse.llm.batches import map_batches, run_starts
from forgepulse.llm.tables import checkpoint_step
from forgepulse.operators.joins import lookup_join
from forgepulse.sources.scratch import ScratchFolder

_FINGERPRINT_BITS = 64
_MAX_DISTANCE = 12
_BUCKET_KEYS = ["start", "bucket"]
_EDGE_SCHEMA = pa.schema({"fingerprint": pa.int64(), "other": pa.int64()})


class Ring:
    """Bit masks and Hamming distance thresholds for all chains of segments."""

    def __init__(self, max_distance: int) -> None:
        if not 0 <= max_distance <= _MAX_DISTANCE:
            raise ValueError(f"max_distance must be from 0 to {_MAX_DISTANCE}")
        self.max_distance = max_distance
        self.size = max_distance + 1
        offsets = [
            _FINGERPRINT_BITS * segment // self.size for segment in range(self.size + 1)
        ]
        self.segments = np.array(
            [(1 << stop) - (1 << start) for start, stop in zip(offsets, offsets[1:])],
            np.uint64,
        )
        # _chains[l - 1][s] is the mask of the l segments starting at segment s.
        self._chains = np.bitwise_or.accumulate(
            [np.roll(self.segments, -step) for step in range(self.size)]
        )

    def viable(self, diff_bits: np.ndarray, start_segments: np.ndarray) -> np.ndarray:
        """Return the indices of pairs whose differing bits are within the threshold on every partial chain."""
        candidates = np.arange(len(diff_bits))
        for length in range(2, self.size):
            distances = np.bitwise_count(
                diff_bits[candidates]
                & self._chains[length - 1][start_segments[candidates]]
            )
            candidates = candidates[
                distances <= length * self.max_distance // self.size
            ]
        return candidates


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, bucket_rows: int, scratch: ScratchFolder
) -> DataFrame:
    """Return (fingerprint, other) edges that span the connected components of the distinct fingerprints.

    Each bucket emits fewer edges than it has rows. Its row count is capped at the larger of
    ``bucket_rows`` and 2 ** ``max_distance``.
    """
    ring = Ring(max_distance)
    keys = array(
        *[
            col("fingerprint").bitwiseAND(mask)
            for mask in ring.segments.view(np.int64).tolist()
        ]
    )
    rows = fingerprints.select("fingerprint", posexplode(keys).alias(*_BUCKET_KEYS))
    small_bucket_dfs = []
    while not (
        oversized := checkpoint_step(
            _find_oversized_buckets(rows, ring, bucket_rows), scratch
        )
    ).isEmpty():
        with_masks = checkpoint_step(
            lookup_join(rows, oversized, _BUCKET_KEYS, "left"), scratch
        )
        small_bucket_dfs.append(with_masks.filter(isnull("masks")).drop("masks"))
        sub_bucket = xxhash64(
            "bucket", "mask", col("fingerprint").bitwiseAND(col("mask"))
        )
        rows = with_masks.withColumn("mask", explode("masks")).select(
            "fingerprint", "start", sub_bucket.alias("bucket")
        )
    bucketed = reduce(DataFrame.unionByName, small_bucket_dfs, rows).repartition(
        *_BUCKET_KEYS
    )
    return map_batches(
        bucketed.sortWithinPartitions(*_BUCKET_KEYS, "fingerprint"),
        partial(_link_buckets, ring),
        _EDGE_SCHEMA,
    )


def _find_oversized_buckets(rows: DataFrame, ring: Ring, bucket_rows: int) -> DataFrame:
    varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
    buckets = rows.groupBy(*_BUCKET_KEYS).agg(
        count("*").alias("size"), varying_bits.alias("varying")
    )
    oversized = buckets.filter(col("size") > max(bucket_rows, 1 << ring.max_distance))
    return oversized.select(
        *_BUCKET_KEYS, _split_mask_round_robin(col("varying"), ring.size).alias("masks")
    )


def _split_mask_round_robin(mask: Column, n_masks: int) -> Column:
    """Distribute the set bits of ``mask`` round-robin across ``n_masks`` masks."""
    single_bits = expr(
        f"transform(sequence(0, {_FINGERPRINT_BITS - 1}), place -> shiftleft(1L, place))"
    )

    def assign_bit(masks: Column, bit: Column) -> Column:
        return array_append(F.slice(masks, 2, n_masks - 1), masks[0].bitwiseOR(bit))

    set_bits = F.filter(single_bits, lambda bit: bit.bitwiseAND(mask) != 0)
    return aggregate(
        set_bits, array_repeat(lit(0), n_masks).cast("array<long>"), assign_bit
    )


def _link_buckets(
    ring: Ring, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield spanning edges from sorted rows, buffering each batch's last bucket until it is complete."""
    buffered = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [
                buffered,
                [batch[name].to_numpy() for name in ("start", "bucket", "fingerprint")],
            ]
        )
        in_last_bucket = (rows[:2] == rows[:2, -1:]).all(axis=0)
        buffered = rows[:, in_last_bucket]
        yield _build_spanning_forest(ring, *rows[:, ~in_last_bucket])
    yield _build_spanning_forest(ring, *buffered)


def _build_spanning_forest(
    ring: Ring,
    start_segments: np.ndarray,
    buckets: np.ndarray,
    fingerprints: np.ndarray,
) -> pa.RecordBatch:
    """Compare the rows of each bucket at increasing offsets and merge matching pairs with union-find."""
    bucket_starts = np.union1d(run_starts(start_segments), run_starts(buckets))
    sizes = np.diff(bucket_starts, append=len(buckets))
    bucket_ends = np.repeat(bucket_starts + sizes, sizes)
    bits = fingerprints.astype(np.uint64)
    row_indices = np.arange(len(buckets))
    roots, active = row_indices.copy(), row_indices
    for offset in range(1, sizes.max(initial=0)):
        active = active[active + offset < bucket_ends[active]]
        diff_bits = bits[active] ^ bits[active + offset]
        candidates = ring.viable(diff_bits, start_segments[active])
        matched = active[
            candidates[np.bitwise_count(diff_bits[candidates]) <= ring.max_distance]
        ]
        roots = _union_sets(roots, matched, matched + offset)
    has_parent = roots != row_indices
    return pa.record_batch(
        [fingerprints[has_parent], fingerprints[roots[has_parent]]], schema=_EDGE_SCHEMA
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of each pair, compressing paths so that every row points to the first row of its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        roots[np.maximum(left, right)] = np.minimum(left, right)
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots
