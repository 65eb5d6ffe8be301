from __future__ import annotations

import math
import random

import numpy as np
import pytest

from forgepulse.llm import queries
from forgepulse.llm.bloom import BloomFilter
from forgepulse.llm.decontamination import decontaminate, find_contamination
from tests.llm.corpus import (
    assert_columns_preserved,
    assert_matches_sql,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_multiset, make_df, physical_plan, collect_rows


def items(spark, rows):
    return make_df(spark, rows, "item_id long, text string")


def brute_force_decontaminate(
    text: str, benchmark: list[tuple], min_words: int, min_fraction: float
) -> tuple:
    words = text.split()
    hit_positions = set()
    item_ids = set()
    shared_spans = []
    match_ends = set()
    for item_id, item_text in benchmark:
        for start in range(len(words)):
            for stop in range(start + 1, len(words) + 1):
                if f" {' '.join(words[start:stop])} " not in f" {item_text} ":
                    break
                shared_spans.append((start, stop))
                if stop - start >= min(
                    min_words, math.ceil(min_fraction * len(item_text.split()))
                ):
                    hit_positions.update(range(start, stop))
                    item_ids.add(str(item_id))
                    match_ends.add(stop)
    longest_match = max(
        (stop - start for start, stop in shared_spans if stop in match_ends), default=0
    )
    return (
        len(words),
        len(hit_positions),
        longest_match,
        sorted(item_ids),
        [w for i, w in enumerate(words) if i not in hit_positions],
    )


def test_query_matches_reference_sql(spark, corpus):
    result_df = queries.benchmark_contamination(spark, corpus)
    assert "Exchange" not in physical_plan(result_df)
    assert_matches_sql(result_df, corpus, queries.BENCHMARK_CONTAMINATION_SQL)


@pytest.mark.parametrize(
    ("min_words", "share", "shard_bytes"),
    [(6, 1.0, 1 << 20), (8, 0.5, 1 << 20), (6, 1.0, 300)],
)
def test_small_vocabulary_matches_brute_force_across_shard_sizes(
    spark, min_words, share, shard_bytes
):
    rng = random.Random(min_words)
    benchmark = [
        (item_id, generate_text(rng, rng.randint(4, 20), vocabulary=3))
        for item_id in range(25)
    ]
    texts = [generate_text(rng, rng.randint(0, 60), vocabulary=4) for _ in range(150)]
    docs_df = make_documents_df(spark, enumerate(texts))
    result_df = find_contamination(
        docs_df, items(spark, benchmark), min_words, share, shard_bytes
    )
    rows = sorted(
        collect_rows(
            result_df,
            "doc_id",
            "n_words",
            "n_hit",
            "longest_match",
            "item_ids",
            "clean_text",
        )
    )
    assert [(*row[1:5], row[5].split()) for row in rows] == [
        brute_force_decontaminate(t, benchmark, min_words, share) for t in texts
    ]


def test_sharded_benchmark_matches_unsharded(spark, corpus):
    docs_df, benchmark_df = (
        queries.read_table(spark, corpus, name) for name in ("documents", "benchmark")
    )
    unsharded_df, sharded_df = (
        find_contamination(docs_df, benchmark_df, shard_bytes=size).drop("text")
        for size in (1 << 20, 700)
    )
    assert sorted(collect_rows(sharded_df)) == sorted(collect_rows(unsharded_df))


def test_bloom_filter_has_no_false_negatives_and_negligible_false_positives(spark):
    hashes = np.random.default_rng(1).integers(0, 2**64, 200_000, np.uint64)
    inserted_df = make_df(
        spark, zip(hashes[:5000].view(np.int64).tolist()), "hash long"
    )
    assert BloomFilter.of(inserted_df, expected=5000).candidates(
        hashes
    ).tolist() == list(range(5000))


def test_removes_matched_spans_and_preserves_surrounding_text(spark):
    docs_df = make_documents_df(
        spark,
        [(1, "Für  Sie: RED, green\nblue! Ende.\n"), (2, "red green"), (3, "blue")],
    )
    result_df = find_contamination(docs_df, items(spark, [(None, "red green blue")]))
    assert sorted(
        collect_rows(result_df, "doc_id", "spans", "item_ids", "clean_text")
    ) == [
        (1, [{"start": 2, "stop": 5}], [], "Für  Sie: ! Ende.\n"),
        (2, [], [], "red green"),
        (3, [], [], "blue"),
    ]


@pytest.mark.parametrize("shard_bytes", [1 << 20, 3])
def test_drops_heavily_contaminated_documents_and_keeps_edge_case_rows(
    spark, shard_bytes
):
    clean_rows = [(None, None), (1, ""), (1, "a"), (1, "a")]
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark, [*clean_rows, (None, "x a b y"), (1, "a b y"), (1, "c d x y")]
        ),
        "n_hit",
    )
    result_df = decontaminate(
        docs_df,
        items(spark, [(1, "a b"), (1, "a b"), (2, "c d")]),
        shard_bytes=shard_bytes,
    )
    assert result_df.columns == docs_df.columns
    assert collect_multiset(result_df, "doc_id", "text") == collect_multiset(
        make_documents_df(spark, [*clean_rows, (None, "x  y"), (1, " x y")])
    )
    assert_columns_preserved(result_df)


def test_empty_benchmark_yields_no_matches(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [(1, "a b")]), "N_HIT", "spans"
    )
    result_df = find_contamination(docs_df, items(spark, []))
    assert collect_rows(result_df, "n_words", "n_hit", "spans") == [(2, 0, [])]
    assert_columns_preserved(result_df)
