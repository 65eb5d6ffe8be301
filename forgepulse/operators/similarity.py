"""Exact top-k nearest neighbours per item, by Jaccard similarity of the items' member sets.

Generating all item pairs for a member is quadratic in its degree, so *wide* (high-degree) members are
excluded from pair generation. Each is assigned a bit, and an item's *profile* is its bitmap of wide members:

- The remaining members are counted per unordered item pair; intersecting the bitmaps adds the wide ones.
- Items that share only wide members are found by a blockwise bitmap comparison that emits only the top
  candidates. Items with the same profile and size share one query. Only the first ``limit + 1`` items of
  each profile, ordered by size and id, are candidates, since they always outrank the rest of that profile.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from forgepulse.operators.filters import filter_not_null
from forgepulse.operators.joins import lookup_join, salted_join
from forgepulse.operators.ranking import order_by_count_desc, top_n_rows
from forgepulse.session import register_pickle_by_value
from forgepulse.sources.scratch import ScratchFolder, materialize

register_pickle_by_value(__name__)

MIN_SHARED = 2

_BLOCK_PROFILES = 4096
_OFFERS_AT_ONCE = 256
_BEST_OFFERS = (
    "profile array<long>, size long, other_item long, other_size long, shared long"
)


def nearest_items(
    memberships: DataFrame, limit: int, fan_out: int = 512, max_wide: int = 512
) -> DataFrame:
    """Return, for each ``item``, the top ``limit`` ``other`` items that share at least two members with it.

    ``memberships`` must contain distinct ``(member, item)`` rows. Items are ranked by ``jaccard``, then
    ``shared`` members, then id. Wide members are the ``max_wide`` highest-degree members with more than
    ``fan_out`` items. Both parameters only tune performance and never affect the result.
    """
    scored = candidate_pairs(memberships, limit, fan_out, max_wide).select(
        "item",
        col("other_item").alias("other"),
        "shared",
        (col("shared") / (col("size") + col("other_size") - col("shared"))).alias(
            "jaccard"
        ),
    )
    return top_n_rows(
        scored, limit, [desc("jaccard"), desc("shared"), asc("other")], within=["item"]
    )


def candidate_pairs(
    memberships: DataFrame, limit: int, fan_out: int, max_wide: int
) -> DataFrame:
    """Return a superset of each item's top ``limit`` pairs, with set sizes and ``shared`` member counts."""
    with ScratchFolder(memberships.sparkSession) as scratch:
        memberships = scratch.table(memberships)
        sizes = (
            memberships.groupBy("item")
            .agg(count("*").alias("size"))
            .filter(col("size") >= MIN_SHARED)
        )
        degrees = (
            memberships.groupBy("member")
            .agg(count("*").alias("reach"))
            .filter(col("reach") > 1)
        )
        top_members = top_n_rows(
            degrees.filter(col("reach") > fan_out),
            max_wide,
            order_by_count_desc("reach", "member"),
        )
        members = degrees.join(
            top_members.select("member", (col("position") - 1).alias("bit")),
            "member",
            "left",
        )
        eligible = materialize(
            lookup_join(lookup_join(memberships, sizes, "item"), members, "member")
        )
    narrow = eligible.filter(isnull("bit"))
    wide = filter_not_null(eligible, "bit")
    max_bit = wide.agg(F.max("bit")).first()[0]
    if max_bit is None:
        return _symmetrize_pairs(_count_shared_members(narrow, fan_out))

    num_words = max_bit // 64 + 1
    profiles = materialize(
        wide.groupBy("item", "size").agg(_membership_bitmap(num_words).alias("profile"))
    )
    left = profiles.drop("size")
    right = _prefix_other_columns(profiles.drop("size"))
    pair_counts = lookup_join(
        lookup_join(_count_shared_members(narrow, fan_out), left, "item", "left"),
        right,
        "other_item",
        "left",
    )
    overlap = sum(
        bit_count(col("profile")[n].bitwiseAND(col("other_profile")[n]))
        for n in range(num_words)
    )
    return (
        _symmetrize_pairs(
            pair_counts.withColumn("shared", col("shared") + coalesce(overlap, lit(0)))
        )
        .unionByName(_get_wide_member_candidates(profiles, limit))
        .groupBy("item", "size", "other_item", "other_size")
        .agg(F.max("shared").alias("shared"))
    )


def _prefix_other_columns(rows: DataFrame, *kept: str) -> DataFrame:
    return rows.withColumnsRenamed(
        {name: f"other_{name}" for name in rows.columns if name not in kept}
    )


def _membership_bitmap(num_words: int) -> Column:
    word_index = floor(col("bit") / 64)
    bit_mask = expr("shiftleft(1L, bit % 64)")
    return array(
        *[
            bit_or(when(word_index == i, bit_mask).otherwise(0))
            for i in range(num_words)
        ]
    )


def _count_shared_members(memberships: DataFrame, fan_out: int) -> DataFrame:
    """Count the ``shared`` members of each unordered item pair in the given memberships."""
    later_items = F.slice("items", col("pos") + 2, size("items"))
    exploded_pairs = (
        memberships.filter(col("reach") <= fan_out)
        .groupBy("member")
        .agg(sort_array(collect_list(struct("item", "size"))).alias("items"))
        .select("items", posexplode("items"))
        .select("col.*", inline(later_items).alias("other_item", "other_size"))
    )
    skewed = memberships.filter(col("reach") > fan_out).select("member", "item", "size")
    salted_pairs = salted_join(
        skewed, _prefix_other_columns(skewed, "member"), ["member"]
    ).filter("item < other_item")
    pairs = exploded_pairs.unionByName(salted_pairs.drop("member"))
    return pairs.groupBy(*pairs.columns).agg(count("*").alias("shared"))


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit both directions of each pair that shares at least ``MIN_SHARED`` members."""
    names = ["item", "size", "other_item", "other_size"]
    swapped = struct(
        *[col(source).alias(name) for source, name in zip(names[2:] + names[:2], names)]
    )
    return pairs.filter(col("shared") >= MIN_SHARED).select(
        inline(array(struct(*names), swapped)), "shared"
    )


def _get_wide_member_candidates(profiles: DataFrame, limit: int) -> DataFrame:
    """Find each item's top candidates by wide members only, searching for one extra to allow for a self-match."""
    wide_member_count = aggregate(
        "profile", lit(0), lambda acc, word: acc + bit_count(word)
    )
    items = profiles.filter(wide_member_count >= MIN_SHARED)
    queries = items.select("profile", "size").distinct()
    num_blocks = max(1, math.ceil(queries.count() / _BLOCK_PROFILES))
    candidates = top_n_rows(
        items, limit + 1, [asc("size"), asc("item")], within=["profile"]
    ).drop("position")
    top_candidates = (
        queries.withColumn("block", pmod(F.hash("profile", "size"), lit(num_blocks)))
        .unionByName(
            candidates.withColumn(
                "block", explode(sequence(lit(0), lit(num_blocks - 1)))
            ),
            True,
        )
        .repartition(num_blocks, "block")
        .sortWithinPartitions("block", isnotnull("item"), "size", "item")
        .mapInArrow(lambda batches: _search_blocks(limit + 1, batches), _BEST_OFFERS)
    )
    return (
        lookup_join(items, top_candidates, ["profile", "size"])
        .filter("item != other_item")
        .drop("profile")
    )


def _search_blocks(
    keep: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run a top-k search per block. A block's queries must precede its candidates, which are streamed."""

    def split_batches() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = 2 * batch["block"].to_numpy() + batch["item"].is_valid().to_numpy(
                zero_copy_only=False
            )
            boundaries = [0, *(np.flatnonzero(np.diff(keys)) + 1), len(batch)]
            yield from (
                (keys[start], batch[start:stop])
                for start, stop in zip(boundaries, boundaries[1:])
            )

    for key, chunks in groupby(split_batches(), lambda keyed_chunk: keyed_chunk[0]):
        if key % 2 == 0:
            search = _TopKSearch(
                pa.concat_batches([chunk for _, chunk in chunks]), keep
            )
            continue
        for _, candidates in chunks:
            for start in range(0, len(candidates), _OFFERS_AT_ONCE):
                search.consider(candidates.slice(start, _OFFERS_AT_ONCE))
        yield search.result()


def _to_bitmap_matrix(rows: pa.RecordBatch) -> np.ndarray:
    return rows["profile"].flatten().to_numpy().view(np.uint64).reshape(len(rows), -1)


class _TopKSearch:
    """Tracks the running top-k candidates, as (item, size, shared), for each query profile in a block."""

    def __init__(self, queries: pa.RecordBatch, keep: int) -> None:
        self._asking = queries
        self._words = _to_bitmap_matrix(queries)
        self._sizes = queries["size"].to_numpy()
        self._bits = np.bitwise_count(self._words).sum(axis=1, dtype=np.int64)
        self._best = np.zeros((3, len(queries), keep), np.int64)
        self._bars = np.zeros(len(queries))

    def consider(self, candidates: pa.RecordBatch) -> None:
        """Merge candidates into the top k, pruning queries whose size-based upper bound is below their k-th score."""
        words = _to_bitmap_matrix(candidates)
        sizes = candidates["size"].to_numpy()
        max_shared = np.minimum(
            self._bits, int(np.bitwise_count(words).sum(axis=1).max())
        )
        rows = np.flatnonzero(
            max_shared
            / (self._sizes + np.maximum(sizes.min(), max_shared) - max_shared)
            >= self._bars
        )
        shared = np.zeros((len(rows), len(candidates)), np.int32)
        for query_word, candidate_word in zip(self._words[rows].T, words.T):
            shared += np.bitwise_count(query_word[:, None] & candidate_word)
        shared[shared < MIN_SHARED] = 0
        max_jaccard = (shared / (self._sizes[rows, None] + sizes - shared)).max(axis=1)
        can_improve = (max_jaccard > 0) & (max_jaccard >= self._bars[rows])
        rows = rows[can_improve]
        new_entries = np.broadcast_arrays(
            candidates["item"].to_numpy(), sizes, shared[can_improve]
        )
        items, sizes, shared = merged = np.concatenate(
            [self._best[:, rows], new_entries], axis=2
        )
        jaccard = shared / (self._sizes[rows, None] + sizes - shared)
        order = np.lexsort((items, -shared, -jaccard))[:, : self._best.shape[2]]
        self._best[:, rows] = np.take_along_axis(merged, order[None], axis=2)
        self._bars[rows] = np.take_along_axis(jaccard, order[:, -1:], axis=1)[:, 0]

    def result(self) -> pa.RecordBatch:
        rows, ranks = np.nonzero(self._best[2])
        columns = [
            self._asking["profile"].take(rows),
            self._sizes[rows],
            *self._best[:, rows, ranks],
        ]
        return pa.record_batch(
            columns, names=["profile", "size", "other_item", "other_size", "shared"]
        )
