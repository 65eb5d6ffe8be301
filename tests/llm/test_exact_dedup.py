from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from forgepulse.llm import exact_dedup, queries
from forgepulse.llm.exact_dedup import (
    drop_exact_duplicates,
    fold_case_and_spacing,
    mark_duplicates,
)
from tests.llm.corpus import (
    assert_columns_preserved,
    assert_matches_sql,
    make_documents_df,
    force_distributed_execution,
    with_conflicting_columns,
)
from tests.support import collect_multiset, collect_rows


def test_query_matches_reference_sql(spark, corpus):
    assert_matches_sql(
        queries.exact_copies(spark, corpus), corpus, queries.EXACT_COPIES_SQL
    )


@pytest.mark.parametrize("colliding", [False, True])
@pytest.mark.parametrize(("keep", "best"), [("smallest", min), ("largest", max)])
def test_deduplicates_across_partitions_and_batches(
    spark, monkeypatch, keep, best, colliding
):
    if colliding:
        monkeypatch.setattr(F, "xxhash64", lambda *columns: lit(0).cast("long"))
    rng = random.Random(3)
    texts = [
        f"the same long beginning {rng.choice([0, rng.randrange(40), doc_id])}"
        for doc_id in range(400)
    ]
    groups = {
        text: [doc_id for doc_id, other in enumerate(texts) if other == text]
        for text in texts
    }
    expected = [
        (doc_id, best(groups[text]), len(groups[text]), doc_id == best(groups[text]))
        for doc_id, text in enumerate(texts)
    ]
    with force_distributed_execution(spark):
        docs_df = make_documents_df(spark, enumerate(texts))
        assert sorted(collect_rows(mark_duplicates(docs_df, keep=keep))) == expected
        assert sorted(collect_rows(drop_exact_duplicates(docs_df, keep=keep))) == [
            (doc_id, texts[doc_id]) for doc_id, *_, is_kept in expected if is_kept
        ]


def test_skewed_group_is_spread_across_partitions(spark):
    with force_distributed_execution(spark, batch_rows=1000):
        docs_df = spark.range(4000).select(
            col("id").alias("doc_id"), lit("same").alias("text")
        )
        runs_df = exact_dedup._runs(
            docs_df, exact_dedup.unchanged, "smallest", col("row")
        )
        assert (
            max(collect_multiset(runs_df.select(spark_partition_id())).values())
            <= 4000 / 2
        )


def test_handles_normalised_text_null_ids_and_duplicate_rows(spark):
    rows = [
        (None, "A  b"),
        (4, " a B\n"),
        (4, " a B\n"),
        (7, "a b"),
        (None, "x"),
        (None, "X"),
        (2, None),
        (3, " "),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "kept", "Keep_Id", "edge"
    )
    marked_df = mark_duplicates(docs_df, fold_case_and_spacing)
    assert collect_multiset(
        marked_df, "doc_id", "keep_id", "group_size", "kept"
    ) == dict.fromkeys(
        [
            *[(None, 4, 4, False), (4, 4, 4, True), (4, 4, 4, False), (7, 4, 4, False)],
            *[
                (None, None, 2, True),
                (None, None, 2, False),
                (2, 2, 2, True),
                (3, 2, 2, False),
            ],
        ],
        1,
    )
    assert_columns_preserved(marked_df)
    assert collect_multiset(
        drop_exact_duplicates(docs_df, fold_case_and_spacing), "kept"
    ) == {("mine",): 3}
