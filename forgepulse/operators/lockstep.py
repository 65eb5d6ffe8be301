"""Lockstep detection: find members that visit the same items at nearly the same times, avoiding pair explosion.

Two members *co-occur* at an item if their visits are close in time, and are *partners* if they co-occur
often enough. A visit is *dense* (the ``crowded`` column) if many other visits are near it, and a
co-occurrence is dense if both visits are. Otherwise they are *sparse*.

- Sparse co-occurrences are few per visit, so they are enumerated and counted pairwise.
- Pairs that qualify on dense co-occurrences alone are found by tiled matrix comparison. Each tile
  yields a partner count per member and a spanning forest that connects the partners.
- *Duplicate* members, whose dense co-occurrences are identical, form a clique and share one row of a tile.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    map_from_arrays,
    map_values,
    map_zip_with,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from forgepulse.operators.filters import filter_not_null
from forgepulse.operators.joins import lookup_join
from forgepulse.session import register_pickle_by_value
from forgepulse.sources.scratch import ScratchFolder, materialize

register_pickle_by_value(__name__)

_CELL_COLUMNS = ["item", "slot"]
_TILE_RESULT_SCHEMA = "member long, other long, partners long"


@dataclass(frozen=True)
class Partnerships:
    """``counts`` holds the ``partner_count`` of each ``member`` with at least one partner. ``links`` holds
    ``(member, other)`` edges with the same connected components as the full partner graph.
    """

    counts: DataFrame
    links: DataFrame


def find_partners(
    visits: DataFrame,
    max_gap: int,
    min_items: int,
    density_threshold: int = 128,
    tile_size: int = 2048,
) -> Partnerships:
    """Find members whose visits are at most ``max_gap`` seconds apart on at least ``min_items`` items.

    ``visits`` has one row per ``member`` and ``item``, with the visit time in ``second``. A visit with
    more than ``density_threshold`` visits nearby is dense. This threshold and ``tile_size`` affect
    only performance, never the result.
    """
    with ScratchFolder(visits.sparkSession) as scratch:
        visits = scratch.table(visits.withColumn("slot", _time_slot(max_gap)))
        eligible_members = (
            visits.groupBy("member").count().filter(col("count") >= min_items)
        )
        visits = lookup_join(visits, eligible_members, "member", "left_semi")
        nearby_count = F.sum("count").over(
            Window.partitionBy("item").orderBy("slot").rangeBetween(-1, 1)
        )
        cells = (
            visits.groupBy(*_CELL_COLUMNS)
            .count()
            .select(*_CELL_COLUMNS, nearby_count.alias("around"))
            .filter("around > 1")
        )
        visits = scratch.table(
            lookup_join(visits, cells, _CELL_COLUMNS).withColumn(
                "crowded", col("around") > density_threshold
            )
        )
        dense_visits = sort_array(collect_list(struct("item", "slot", "second"))).alias(
            "in_crowds"
        )
        signatures = scratch.table(
            _normalize_visit_times(visits.filter("crowded"), max_gap)
            .groupBy("member")
            .agg(dense_visits)
        )
        eligible_signatures = signatures.filter(size("in_crowds") >= min_items)
        representatives = eligible_signatures.groupBy("in_crowds").agg(
            F.min("member").alias("member"), count("*").alias("weight")
        )
        dense_partners = scratch.table(
            _find_dense_partners(representatives, max_gap, min_items, tile_size)
        )
        partners = _find_sparse_partners(visits, signatures, max_gap, min_items)
        partners = materialize(
            partners.union(
                _expand_to_duplicate_members(
                    eligible_signatures, representatives, dense_partners
                )
            )
        )
    counts = partners.groupBy("member").agg(F.sum("partners").alias("partner_count"))
    return Partnerships(
        counts, filter_not_null(partners, "other").select("member", "other")
    )


def _time_slot(max_gap: int) -> Column:
    return floor(col("second") / max(max_gap, 1))


def _normalize_visit_times(visits: DataFrame, max_gap: int) -> DataFrame:
    """Shift each visit to the earliest visit time with the same co-occurrences, so duplicate members compare equal."""
    gap_window = (
        Window.partitionBy("item").orderBy("second").rangeBetween(-max_gap, max_gap)
    )
    time_mapping = (
        visits.select("item", "second")
        .distinct()
        .withColumn(
            "reach",
            struct(F.min("second").over(gap_window), F.max("second").over(gap_window)),
        )
        .select(
            "item",
            "second",
            F.min("second").over(Window.partitionBy("item", "reach")).alias("first"),
        )
    )
    normalized = lookup_join(visits, time_mapping, ["item", "second"]).withColumn(
        "second", col("first")
    )
    return normalized.withColumn("slot", _time_slot(max_gap))


def _expand_to_duplicate_members(
    signatures: DataFrame, representatives: DataFrame, dense_partners: DataFrame
) -> DataFrame:
    """Link each member to its representative and copy that partner count, excluding the self-match."""
    totals = (
        dense_partners.groupBy("member")
        .agg((F.sum("partners") - 1).alias("partners"))
        .filter("partners > 0")
    )
    representative_counts = representatives.join(totals, "member").withColumnRenamed(
        "member", "other"
    )
    member_links = lookup_join(signatures, representative_counts, "in_crowds").select(
        "member", "other", "partners"
    )
    return member_links.union(
        dense_partners.filter("member != other").withColumn("partners", lit(0))
    )


def _explode_adjacent_slots(df: DataFrame) -> DataFrame:
    return df.withColumn("slot", explode(sequence(col("slot") - 1, col("slot") + 1)))


def _find_sparse_partners(
    visits: DataFrame, signatures: DataFrame, max_gap: int, min_items: int
) -> DataFrame:
    """Find pairs that need sparse co-occurrences to reach ``min_items``, emitting one row for each member of a pair."""
    sparse_visits = _explode_adjacent_slots(
        visits.filter(~col("crowded")).select(*_CELL_COLUMNS, "member", "second")
    )
    other_visits = visits.select(
        *_CELL_COLUMNS,
        col("member").alias("other"),
        col("second").alias("other_second"),
        "crowded",
    )
    pairs = (
        sparse_visits.join(other_visits, _CELL_COLUMNS)
        .filter(F.abs(col("second") - col("other_second")) <= max_gap)
        .filter(col("crowded") | (col("member") < col("other")))
        .groupBy(
            least("member", "other").alias("member"),
            greatest("member", "other").alias("other"),
        )
        .count()
    )
    dense_times = signatures.select(
        "member", map_from_arrays("in_crowds.item", "in_crowds.second").alias("times")
    )
    pairs = lookup_join(
        lookup_join(pairs, dense_times, "member", "left"),
        dense_times.toDF("other", "other_times"),
        "other",
        "left",
    )
    gaps = map_values(
        map_zip_with(
            "times", "other_times", lambda _, time, other_time: F.abs(time - other_time)
        )
    )
    dense_count = coalesce(
        array_size(F.filter(gaps, lambda gap: gap <= max_gap)), lit(0)
    )
    partners = pairs.filter(
        (dense_count < min_items) & (dense_count + col("count") >= min_items)
    )
    reverse_entry = struct(col("other").alias("member"), lit(None).alias("other"))
    return partners.select(
        inline(array(struct("member", "other"), reverse_entry)),
        lit(1).alias("partners"),
    )


def _find_dense_partners(
    representatives: DataFrame, max_gap: int, min_items: int, tile_size: int
) -> DataFrame:
    """Find pairs that reach ``min_items`` on dense co-occurrences alone.

    Each pair is counted at the first item where it co-occurs, which cannot be among either member's
    last ``min_items - 1`` items (prefix filtering).
    """
    prefix = F.slice("in_crowds", 1, size("in_crowds") - min_items + 1)
    candidates = representatives.select("*", inline(prefix)).drop("second")
    left = candidates.withColumn("is_host", lit(True))
    right = _explode_adjacent_slots(candidates).withColumn("is_host", lit(False))
    both_sides = left.unionByName(right)
    is_left = col("is_host")
    left_blocks, right_blocks = (
        ceil(count_if(side) / tile_size) for side in (is_left, ~is_left)
    )
    cells = (
        both_sides.groupBy(*_CELL_COLUMNS)
        .agg(left_blocks.alias("hosts"), right_blocks.alias("guests"))
        .filter("hosts > 0")
    )
    block_count = when(is_left, col("hosts"))
    other_block_count = when(is_left, col("guests"))
    block = pmod(xxhash64("member"), block_count.otherwise(col("guests")))
    other_block = col("facing")
    tiled = (
        lookup_join(both_sides, cells, _CELL_COLUMNS)
        .withColumn(
            "facing",
            explode(sequence(lit(0), other_block_count.otherwise(col("hosts")) - 1)),
        )
        .withColumn(
            "tile",
            when(is_left, block * col("guests") + other_block).otherwise(
                other_block * col("guests") + block
            ),
        )
        .select(*_CELL_COLUMNS, "tile", "is_host", "member", "weight", "in_crowds")
    )
    return tiled.groupBy(*_CELL_COLUMNS, "tile").applyInArrow(
        lambda tile: _find_partners_in_tile(tile, max_gap, min_items),
        _TILE_RESULT_SCHEMA,
    )


def _find_partners_in_tile(tile: pa.Table, max_gap: int, min_items: int) -> pa.Table:
    """Compute weighted partner counts for one tile and link each matched member to its component root.

    Each left-side (``is_host``) member sums the weights of its right-side partners, including self-matches.
    """
    left = tile.filter(tile["is_host"])
    right = tile.filter(pc.invert(tile["is_host"]))
    left_ids = left["member"].to_numpy()
    right_ids = right["member"].to_numpy()
    tile_item = tile["item"][0].as_py()
    left_visits = _index_by_item(left)
    right_visits = _index_by_item(right)
    match_counts = np.zeros((len(left), len(right)), np.int32)
    is_first_match = np.ones((len(left), len(right)), bool)
    for item in left_visits.keys() & right_visits.keys():
        (rows, left_times), (columns, right_times) = (
            left_visits[item],
            right_visits[item],
        )
        matches = np.zeros((len(rows), len(right)), bool)
        earliest = left_times[:, None] - max_gap
        latest = left_times[:, None] + max_gap
        matches[:, columns] = (earliest <= right_times) & (right_times <= latest)
        match_counts[rows] += matches
        if item <= tile_item:
            is_first_match[rows] &= matches if item == tile_item else ~matches
    is_partner = is_first_match & (match_counts >= min_items)
    left_roots, right_roots = _find_component_roots(is_partner)
    members = np.append(left_ids, right_ids)
    roots = np.append(left_roots, right_roots)
    counts = np.append(
        is_partner @ right["weight"].to_numpy(), np.zeros_like(right_ids)
    )
    has_partner = roots >= 0
    return pa.table(
        {
            "member": members[has_partner],
            "other": left_ids[roots[has_partner]],
            "partners": counts[has_partner],
        }
    )


def _index_by_item(members: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Build an inverted index from each item to the member row indices and times of its dense visits."""
    signatures = members["in_crowds"].combine_chunks()
    rows = pc.list_parent_indices(signatures).to_numpy()
    visits = signatures.flatten()
    items = visits.field("item").to_numpy()
    seconds = visits.field("second").to_numpy()
    order = np.argsort(items, kind="stable")
    unique_items, offsets = np.unique(items[order], return_index=True)
    return {
        item: (rows[indices], seconds[indices])
        for item, indices in zip(unique_items.tolist(), np.split(order, offsets[1:]))
    }


def _find_component_roots(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label each row and column of a bipartite adjacency matrix with its component's first row, or -1 if isolated."""
    row_roots = np.full(adjacency.shape[0], -1)
    column_roots = np.full(adjacency.shape[1], -1)
    for root in np.flatnonzero(adjacency.any(axis=1)):
        rows = [root] if row_roots[root] < 0 else []
        while len(rows):
            row_roots[rows] = root
            columns = np.flatnonzero(adjacency[rows].any(axis=0) & (column_roots < 0))
            column_roots[columns] = root
            rows = np.flatnonzero(adjacency[:, columns].any(axis=1) & (row_roots < 0))
    return row_roots, column_roots
