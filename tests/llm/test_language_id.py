from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pytest
import regex

from forgepulse.llm import queries
from forgepulse.llm.characters import NgramCounter
from forgepulse.llm.language_id import (
    fit_profiles,
    identify_languages,
    filter_by_language_score,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents_df,
    assign_fold,
    read_rows,
    read_texts,
    with_conflicting_columns,
)
from tests.support import collect_multiset, make_df, collect_rows

# Synthetic sentences labelled by language.
SAMPLES = [
    (
        "en",
        "The weather is fine, and the children are playing in the garden with their friends.",
    ),
    ("en", "There is nothing better than reading in the evening."),
    (
        "de",
        "Das Wetter ist schön, und die Kinder spielen mit ihren Freunden im Garten.",
    ),
    ("ru", "Погода хорошая, и дети играют в саду со своими друзьями."),
]


def make_labelled_df(spark, rows):
    return make_df(spark, rows, "lang string, text string")


def ranking(text: str, top_k: int) -> dict[int, int]:
    _, ngrams, counts = NgramCounter(range(1, 5)).count(pa.array([text]))
    return {
        ngram: rank
        for rank, (_, ngram) in enumerate(sorted(zip(-counts, ngrams))[:top_k])
    }


def test_ngram_counts_match_python_reference():
    texts = [*EDGE_CASE_TEXTS, "́", "abc de " * 30_000]
    doc_indices, _, counts = NgramCounter(range(1, 5)).count(pa.array(texts))
    for doc_index, text in enumerate(texts):
        words = (
            regex.findall(r"[\p{L}\p{M}]+", text.lower())
            if regex.search(r"\p{L}", text or "")
            else []
        )
        ngrams = Counter(
            f" {w} "[i : i + n]
            for w in words
            for n in range(1, 5)
            for i in range(len(w) + 3 - n)
        )
        del ngrams[" "]
        assert sorted(counts[doc_indices == doc_index]) == sorted(ngrams.values())


def test_scores_match_out_of_place_distance(spark):
    texts = [
        "the garden",
        "Die Freunde spielen, und die Kinder auch.",
        "дети в саду",
        SAMPLES[0][1],
        "q",
    ]
    profiles = {
        lang: ranking(
            " ".join(t for sample_lang, t in SAMPLES if sample_lang == lang), 100
        )
        for lang in ("de", "en", "ru")
    }
    expected = []
    for doc_id, text in enumerate(texts):
        doc_ranks = ranking(text, 40)
        distance, lang = min(
            (
                sum(
                    abs(ranks[ngram] - rank) if ngram in ranks else 100
                    for ngram, rank in doc_ranks.items()
                ),
                lang,
            )
            for lang, ranks in profiles.items()
        )
        expected.append(
            (doc_id, lang, pytest.approx(1 - distance / (100 * len(doc_ranks))))
        )
    result_df = identify_languages(
        make_documents_df(spark, enumerate(texts)),
        fit_profiles(make_labelled_df(spark, SAMPLES), size=100),
        40,
    )
    assert sorted(collect_rows(result_df, "doc_id", "lang_pred", "score")) == expected
    assert [lang for _, lang, _ in expected] == ["en", "de", "ru", "en", "de"]


def test_held_out_accuracy(spark, sample_snapshot):
    labels = dict(read_rows(sample_snapshot, "documents", "doc_id", "lang"))
    predictions = collect_rows(
        queries.predicted_languages(spark, sample_snapshot).filter("held_out"),
        "doc_id",
        "lang_pred",
    )
    assert (
        sum(labels[doc_id] == lang for doc_id, lang in predictions) / len(predictions)
        >= 0.96
    )


def test_only_texts_without_letters_are_undetermined(spark, corpus):
    expected = [
        (doc_id, assign_fold(doc_id, 4) == 2, not regex.search(r"\p{L}", text))
        for doc_id, text in read_texts(corpus).items()
    ]
    predictions = collect_rows(queries.predicted_languages(spark, corpus))
    assert sorted(
        (doc_id, held_out, lang == "und") for doc_id, held_out, lang, _ in predictions
    ) == sorted(expected)
    assert all(0 <= score <= 1 for *_, score in predictions)


def test_filters_out_unknown_scripts_unless_profiles_are_empty(spark):
    known_rows = [(None, "the garden"), (1, "Kinder"), (1, "Kinder")]
    rows = [*known_rows, (2, None), (3, "42!"), (4, "日本語")]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "score", "lang_pred"
    )
    filtered_df = filter_by_language_score(
        docs_df,
        fit_profiles(
            make_labelled_df(spark, [*SAMPLES, (None, "日本語"), ("xx", None)])
        ),
    )
    assert (
        collect_multiset(filtered_df, "doc_id", "text") == Counter(known_rows)
        and filtered_df.dtypes == docs_df.dtypes
    )
    assert_columns_preserved(filtered_df)
    empty_profiles = fit_profiles(make_labelled_df(spark, []))
    assert collect_multiset(
        identify_languages(docs_df, empty_profiles), "lang_pred", "score"
    ) == {("und", 0.0): 6}
    assert collect_multiset(
        filter_by_language_score(docs_df, empty_profiles), "doc_id", "text"
    ) == Counter([*known_rows, (4, "日本語")])
