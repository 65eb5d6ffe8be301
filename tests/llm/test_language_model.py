from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from forgepulse.llm import queries
from forgepulse.llm.backoff_automaton import Smoothing
from forgepulse.llm.language_model import score_corpus
from tests.llm.corpus import (
    make_documents_df,
    assign_fold,
    generate_text,
    force_distributed_execution,
    read_texts,
    with_conflicting_columns,
)
from tests.support import collect_multiset, collect_rows

END_TOKEN = b""


def brute_force_scores(
    texts: dict[int, str], held_out_ids: set[int], order: int
) -> list[tuple]:
    """Compute interpolated scores directly from n-gram counts, without building the backoff automaton."""
    padded_tokens = {
        doc_id: (END_TOKEN, *text.encode().lower().split(), END_TOKEN)
        for doc_id, text in texts.items()
    }
    ngrams_by_doc = {
        doc_id: [tokens[max(0, i + 1 - order) : i + 1] for i in range(1, len(tokens))]
        for doc_id, tokens in padded_tokens.items()
    }
    counts = Counter(
        ngram[k:]
        for doc_id in texts.keys() - held_out_ids
        for ngram in ngrams_by_doc[doc_id]
        for k in range(len(ngram))
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    total_tokens = sum(unigram_counts)
    smoothing = Smoothing()

    def probability(ngram: tuple) -> float:
        if len(ngram) == 1:
            return (counts[ngram] + 0.1) / (
                total_tokens + 0.1 * (len(unigram_counts) + 1)
            )
        prior = smoothing.strength * max(counts[ngram[:-1]], 1) ** smoothing.exponent
        return (counts[ngram] + prior * probability(ngram[1:])) / (
            counts[ngram[:-1]] + prior
        )

    def score(ngrams: list[tuple], max_order: int):
        return pytest.approx(
            sum(math.log10(probability(ngram[-max_order:])) for ngram in ngrams),
            rel=1e-9,
        )

    return [
        (
            doc_id,
            doc_id in held_out_ids,
            len(ngrams),
            sum(counts[ngram[-1:]] > 0 for ngram in ngrams),
            total_tokens,
            score(ngrams, 1),
            score(ngrams, order),
        )
        for doc_id, ngrams in sorted(ngrams_by_doc.items())
    ]


def test_query_matches_brute_force(spark, corpus):
    texts = read_texts(corpus)
    expected = brute_force_scores(
        texts, {doc_id for doc_id in texts if assign_fold(doc_id, 10) == 0}, 3
    )
    assert (
        sorted(collect_rows(queries.language_model_scores(spark, corpus))) == expected
    )


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_brute_force_across_blocks_and_shards(spark, order):
    rng = random.Random(order)
    texts = {
        doc_id: generate_text(rng, rng.choice([0, 1, 2, 30, 300]), rng.choice([3, 300]))
        for doc_id in range(60)
    }
    with force_distributed_execution(spark):
        scores_df = score_corpus(
            make_documents_df(spark, texts.items()),
            col("doc_id") < 15,
            order,
            block_bytes=1500,
        )
        assert sorted(collect_rows(scores_df)) == brute_force_scores(
            texts, set(range(15)), order
        )


def test_held_out_likelihood_exceeds_unigram_baseline(spark, sample_snapshot):
    scores_df = queries.language_model_scores(spark, sample_snapshot).filter("held_out")
    assert scores_df.agg(F.sum("score") > F.sum("base_score")).first()[0]


def test_word_order_seen_in_training_scores_higher(spark):
    rows = [(doc_id, "the cat sat on the mat") for doc_id in range(50)]
    docs_df = make_documents_df(
        spark, [*rows, (-1, "the cat sat on the mat"), (-2, "mat the on sat cat the")]
    )
    scores = dict(
        collect_rows(score_corpus(docs_df, col("doc_id") < 0), "doc_id", "score")
    )
    assert scores[-1] > scores[-2] + 3


def test_handles_null_ids_duplicate_rows_and_empty_training_set(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [(1, "a"), (1, "a"), (None, "a b"), (2, None)]),
        "held_out",
        "block",
    )
    scores = collect_multiset(
        score_corpus(docs_df, col("doc_id") > 5),
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
    )
    assert scores == {
        (1, False, 2, 2, 5): 2,
        (None, True, 3, 2, 5): 1,
        (2, False, 1, 1, 5): 1,
    }
    assert collect_multiset(
        score_corpus(docs_df, lit(True)), "train_tokens", "base_score", "score"
    ) == {(0, 0.0, 0.0): 4}
