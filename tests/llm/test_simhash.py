from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from forgepulse.llm import queries
from forgepulse.llm.pigeonring import Ring, find_spanning_edges
from forgepulse.llm.simhash import drop_near_duplicates, cluster_near_duplicates
from forgepulse.sources.scratch import ScratchFolder
from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents_df,
    force_distributed_execution,
    read_texts,
    with_conflicting_columns,
)
from tests.support import collect_multiset, make_df, collect_rows


def reference_simhash(text: str) -> int:
    words = text.encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def test_query_matches_brute_force(spark, corpus):
    fingerprints = {
        doc_id: reference_simhash(text) for doc_id, text in read_texts(corpus).items()
    }
    component_ids = reference_components(
        fingerprints,
        [
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if hamming_distance(fingerprints[a], fingerprints[b]) <= 4
        ],
    )
    expected = sorted(
        (doc_id, f"{fingerprint:016x}", component_ids[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    )
    assert sorted(collect_rows(queries.simhash_classes(spark, corpus))) == expected


def test_ring_filter_accepts_all_four_bit_differences_and_rejects_random_ones():
    ring = Ring(4)
    four_bit_diffs = np.array(
        [sum(1 << bit for bit in bits) for bits in combinations(range(64), 4)],
        np.uint64,
    )
    passed = np.zeros(len(four_bit_diffs), bool)
    for start, segment in enumerate(ring.segments):
        candidate_indices = np.flatnonzero(four_bit_diffs & segment == 0)
        passed[
            candidate_indices[
                ring.viable(
                    four_bit_diffs[candidate_indices],
                    np.full(len(candidate_indices), start),
                )
            ]
        ] = True
    assert passed.all()
    random_diffs = (
        np.random.default_rng(1).integers(0, 2**64, 10_000, np.uint64)
        & ~ring.segments[0]
    )
    assert len(ring.viable(random_diffs, np.zeros(len(random_diffs), int))) == 0


@pytest.mark.parametrize(
    ("max_distance", "bucket_rows"), [(0, 1), (2, 8), (4, 60), (4, 1024), (7, 1024)]
)
def test_splitting_skewed_buckets_preserves_connected_components(
    spark, max_distance, bucket_rows
):
    rng = random.Random(max_distance)
    centres = [rng.getrandbits(64)] * 20 + [rng.getrandbits(64) for _ in range(20)]
    fingerprints = (
        rng.choice(centres)
        ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5)))
        for _ in range(900)
    )
    nodes = {value - 2**63 for value in fingerprints}
    with force_distributed_execution(spark, batch_rows=100), ScratchFolder(
        spark
    ) as scratch:
        fingerprints_df = make_df(
            spark, [(node,) for node in nodes], "fingerprint long"
        )
        edges = collect_rows(
            find_spanning_edges(fingerprints_df, max_distance, bucket_rows, scratch)
        )
    all_edges = [
        pair
        for pair in combinations(nodes, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert reference_components(nodes, edges) == reference_components(nodes, all_edges)


def test_keeps_one_row_per_cluster_with_null_ids_and_duplicate_rows(spark):
    rows = [
        (None, "a b"),
        (5, "A  b"),
        (5, "A  b"),
        (9, "a b"),
        (5, "other"),
        (None, "alone"),
        (2, None),
        (1, " "),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "fingerprint", "component_id"
    )
    clusters = collect_multiset(
        cluster_near_duplicates(docs_df), "doc_id", "component_id"
    )
    assert clusters == {
        (None, 5): 1,
        (5, 5): 3,
        (9, 5): 1,
        (None, None): 1,
        (2, 1): 1,
        (1, 1): 1,
    }
    deduplicated_df = drop_near_duplicates(docs_df)
    assert collect_multiset(deduplicated_df, "doc_id", "text") == dict.fromkeys(
        [(5, "A  b"), (5, "other"), (None, "alone"), (1, " ")], 1
    )
    assert deduplicated_df.columns == docs_df.columns
    assert_columns_preserved(deduplicated_df)
