from __future__ import annotations

import math
import random

import pytest

from forgepulse.llm import queries, toxicity
from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents_df,
    assign_fold,
    read_rows,
    read_texts,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import make_df, collect_rows


def make_labels_df(spark, rows):
    return make_df(spark, rows, "doc_id long, toxic int")


def generate_examples(count: int) -> tuple[list[tuple], list[tuple]]:
    """Generate synthetic texts and labels. Every fourth text contains the placeholder insult "zqx" and is toxic."""
    rng = random.Random(1)
    benign_texts = [
        " ".join(rng.choices(["good", "morning", "dear", "friend", "see", "you"], k=8))
        for _ in range(count)
    ]
    texts = [
        (doc_id, text + " zqx" * (doc_id % 4 == 0))
        for doc_id, text in enumerate(benign_texts)
    ]
    return texts, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(count)]


def test_held_out_f1_score(spark, large_snapshot):
    labels = dict(read_rows(large_snapshot, "labels", "doc_id", "toxic"))
    predictions = collect_rows(
        queries.toxicity_scores(spark, large_snapshot).filter("held_out"),
        "doc_id",
        "predicted",
    )
    pairs = [
        (labels[doc_id], predicted)
        for doc_id, predicted in predictions
        if doc_id in labels
    ]
    assert 2 * pairs.count((1, 1)) / sum(map(sum, pairs)) >= 0.9


def test_scores_every_document(spark, corpus):
    predictions = collect_rows(queries.toxicity_scores(spark, corpus))
    assert sorted(row[:2] for row in predictions) == sorted(
        (doc_id, assign_fold(doc_id, 4) == 2) for doc_id in read_texts(corpus)
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for _, _, score, predicted in predictions
    )


def test_held_out_labels_do_not_affect_scores(spark, tmp_path_factory):
    texts, labels = generate_examples(200)
    flipped_labels = [
        (doc_id, toxic ^ (assign_fold(doc_id, 4) == 2)) for doc_id, toxic in labels
    ]
    scores = []
    for label_rows in (labels, flipped_labels):
        corpus_dir = write_corpus(
            tmp_path_factory.mktemp("labelled"),
            documents=texts,
            labels=[(doc_id, 1, toxic) for doc_id, toxic in label_rows],
        )
        scores.append(
            dict(
                collect_rows(
                    queries.toxicity_scores(spark, corpus_dir), "doc_id", "score"
                )
            )
        )
    assert scores[0] == pytest.approx(scores[1], abs=1e-4)


def test_features_are_scaled_by_log_count_ratio_and_detected_at_any_position(spark):
    texts, labels = generate_examples(200)
    edge_case_labels = [(None, 1), (1, None), (2, 7), (0, 0), (999, 1)]
    model = toxicity.fit(
        make_documents_df(spark, [*texts, *texts[:9], (None, "zqx")]),
        make_labels_df(spark, labels + edge_case_labels),
    )
    assert model.ratios.tolist() == pytest.approx([math.log(201)] * 6)
    rows = [
        (None, "good morning " * 100_000 + "ZQX!"),
        (1, None),
        (1, None),
        (2, ""),
        (3, "dear friend"),
    ]
    scored_df = toxicity.score_toxicity(
        with_conflicting_columns(make_documents_df(spark, rows), "score", "predicted"),
        model,
    )
    assert collect_rows(scored_df, "doc_id", "predicted") == [
        (None, 1),
        (1, 0),
        (1, 0),
        (2, 0),
        (3, 0),
    ]
    assert_columns_preserved(scored_df)


def test_ranks_toxic_documents_highest_with_small_training_set(spark):
    texts, labels = generate_examples(6)
    docs_df = make_documents_df(spark, texts)
    scores = dict(
        collect_rows(
            toxicity.score_toxicity(
                docs_df, toxicity.fit(docs_df, make_labels_df(spark, labels))
            ),
            "doc_id",
            "score",
        )
    )
    assert set(sorted(scores, key=scores.get)[-2:]) == {0, 4}


def test_single_class_model_predicts_smoothed_prior_of_capped_sample(spark):
    texts, _ = generate_examples(50)
    docs_df = make_documents_df(spark, texts)
    model = toxicity.fit(
        docs_df,
        make_labels_df(spark, [(doc_id, 1) for doc_id, _ in texts]),
        max_examples=9,
    )
    assert [
        score
        for (score,) in collect_rows(toxicity.score_toxicity(docs_df, model), "score")
    ] == pytest.approx([0.91] * 50)
