from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import crc32

from forgepulse.llm import queries
from forgepulse.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.corpus import (
    assert_columns_preserved,
    assert_matches_sql,
    make_documents_df,
    apply_random_edits,
    generate_text,
    force_distributed_execution,
    with_conflicting_columns,
)
from tests.support import collect_multiset, collect_rows


def brute_force_deduplicate(texts: list[str], window: int) -> list[tuple]:
    words_by_doc = [text.encode().split() for text in texts]
    ngrams_by_doc = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in words_by_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    removed_by_doc = [
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for k in range(window)
        }
        for ngrams in ngrams_by_doc
    ]
    cleaned_texts = [
        b" ".join(word for i, word in enumerate(words) if i not in removed_positions)
        for words, removed_positions in zip(words_by_doc, removed_by_doc)
    ]
    return [
        (
            doc_id,
            len(words_by_doc[doc_id]),
            len(removed_by_doc[doc_id]),
            cleaned_texts[doc_id].decode(),
        )
        for doc_id in range(len(texts))
    ]


def test_query_matches_reference_sql(spark, corpus):
    assert_matches_sql(
        queries.repeated_passages(spark, corpus), corpus, queries.REPEATED_PASSAGES_SQL
    )


@pytest.mark.parametrize(
    ("window", "max_variants"),
    [(1, 1024), (3, 1024), (13, 1024), (13, 2), (20, 1), (35, 3)],
)
def test_overlapping_periodic_and_frequent_passages_match_brute_force(
    spark, window, max_variants
):
    rng = random.Random(window)
    base = generate_text(rng, 150)
    shared_passage = generate_text(rng, window - 1).replace("w", "à\u0085")
    texts = [generate_text(rng, rng.randint(0, 90), vocabulary=2) for _ in range(60)]
    texts += [
        apply_random_edits(rng, base, 4).replace(" ", rng.choice([" ", "\n", " \t"]))
        for _ in range(12)
    ]
    texts += [
        f"{generate_text(rng, 20)} {generate_text(rng, 1, 30)} {shared_passage} {generate_text(rng, 20)}"
        for _ in range(30)
    ]
    texts += [
        "a " * window,
        "b " * (window + 1),
        "c d " * window,
        generate_text(rng, 80),
        *[generate_text(rng, 50)] * 40,
    ]
    with force_distributed_execution(spark, batch_rows=50):
        cleaned_df = remove_duplicate_substrings(
            make_documents_df(spark, enumerate(texts)), window, max_variants
        )
        assert sorted(
            collect_rows(cleaned_df, "doc_id", "n_words", "n_removed", "kept_text")
        ) == brute_force_deduplicate(texts, window)


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda text: crc32(text) % 3)
    rng = random.Random(1)
    base = generate_text(rng, 200)
    texts = [
        *(apply_random_edits(rng, base, 9) for _ in range(6)),
        *[generate_text(rng, 90)] * 3,
        *(generate_text(rng, 200) for _ in range(9)),
    ]
    cleaned_df = remove_duplicate_substrings(
        make_documents_df(spark, enumerate(texts)), window=20
    )
    assert sorted(
        collect_rows(cleaned_df, "doc_id", "n_words", "n_removed", "kept_text")
    ) == brute_force_deduplicate(texts, 20)


def test_handles_null_ids_duplicate_rows_and_extra_columns(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (None, "x p q r y p q r"),
        (None, "a  b"),
        (1, None),
    ]
    cleaned_df = remove_duplicate_substrings(
        with_conflicting_columns(make_documents_df(spark, rows), "kept_text", "spans"),
        window=3,
    )
    assert collect_multiset(cleaned_df, "doc_id", "n_removed", "kept_text") == Counter(
        [(1, 3, ""), (1, 3, ""), (None, 6, "x y"), (None, 0, "a b"), (1, 0, "")]
    )
    assert collect_rows(cleaned_df.filter("n_removed = 6"), "spans") == [
        ([{"start": 1, "stop": 4}, {"start": 5, "stop": 8}],)
    ]
    assert_columns_preserved(cleaned_df)
