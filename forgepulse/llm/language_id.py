"""Language identification using rank-order profiles, based on Cavnar and Trenkle (1994).

A profile lists character n-grams in descending order of frequency. The out-of-place distance is the sum
of each document n-gram's rank difference between the document and language profiles. An n-gram missing
from the language profile incurs a penalty equal to the profile size. The nearest language is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct

from forgepulse.llm.batches import (
    map_batches,
    sizes_to_offsets,
    split_batches,
    text_slices,
    with_computed_columns,
)
from forgepulse.llm.characters import GRAM_BITS, NgramCounter, sum_counts_by_key
from forgepulse.operators.ranking import order_by_count_desc, top_n_rows

UNDETERMINED = "und"
# Cap the number of languages because all profiles are sent to every task.
MAX_LANGUAGES = 1000

_NGRAM_ORDERS = range(1, 5)
_COUNT_BATCH_BYTES = 16 << 20
# Rank each language's n-grams within salted buckets first to limit the rows handled by one task.
_RANKING_SALTS = 16
_COUNTS_SCHEMA = pa.schema(
    {"lang": pa.string(), "gram": pa.int64(), "count": pa.int64()}
)
_RESULT_SCHEMA = pa.schema({"lang_pred": pa.string(), "score": pa.float64()})


@dataclass(frozen=True)
class LanguageProfiles:
    """N-gram ranks with one entry per (language, n-gram) pair, sorted by n-gram."""

    languages: list[str]
    size: int
    grams: np.ndarray
    language_numbers: np.ndarray
    ranks: np.ndarray


def fit_profiles(docs: DataFrame, size: int = 1000) -> LanguageProfiles:
    """Rank each language's ``size`` most frequent n-grams over all documents whose ``lang`` is not null.

    Duplicate rows are counted separately, and frequency ties are broken by n-gram hash.
    """
    labelled = docs.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), "text"
    )
    counts = map_batches(labelled, _count_by_language, _COUNTS_SCHEMA)
    totals = counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    order = order_by_count_desc("count", "gram")
    salt = pmod("gram", lit(_RANKING_SALTS))
    candidates = top_n_rows(
        totals.withColumn("salt", salt), size, order, ["lang", "salt"]
    )
    ranked = (
        top_n_rows(candidates, size, order, ["lang"])
        .limit(MAX_LANGUAGES * size + 1)
        .toArrow()
        .sort_by("gram")
    )
    languages, lang_ids = np.unique(
        np.array(ranked["lang"].to_pylist(), object), return_inverse=True
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    return LanguageProfiles(
        languages.tolist(),
        size,
        ranked["gram"].to_numpy(),
        lang_ids,
        ranked["position"].to_numpy() - 1,
    )


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, doc_profile_size: int = 300
) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its ``score``, defined as 1 - distance / maximum distance.

    A document's profile holds its ``doc_profile_size`` most frequent n-grams. Distance ties are broken
    by language name in ascending order. The prediction is ``und`` with score 0 if the text is null or
    contains no letters, or if there are no profiles.
    """

    def build_predictor():
        counter = NgramCounter(_NGRAM_ORDERS)
        return lambda texts: _find_nearest_profiles(
            profiles, len(texts), *_top_ngrams(*counter.count(texts), doc_profile_size)
        )

    return with_computed_columns(docs, build_predictor, _RESULT_SCHEMA, col("text"))


def filter_by_language_score(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = 0.1
) -> DataFrame:
    """Return the original rows that score at least ``min_score`` for a known language.

    If there are no profiles to score against, only documents with no letters are dropped.
    """
    if not profiles.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    scored = identify_languages(docs.select(struct("*").alias("row"), "text"), profiles)
    return scored.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    ).select("row.*")


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counter = NgramCounter(_NGRAM_ORDERS)
    for batch in split_batches(batches, _COUNT_BATCH_BYTES):
        texts, languages = batch["text"], batch["lang"].dictionary_encode()
        doc_lang_ids = languages.indices.to_numpy()
        partial_counts = (
            counter.count(texts[rows], doc_lang_ids[rows])
            for rows in text_slices(texts)
        )
        keys, counts = sum_counts_by_key(
            (lang_ids << GRAM_BITS | ngrams, counts)
            for lang_ids, ngrams, counts in partial_counts
        )
        lang_ids, ngrams = np.divmod(keys, 1 << GRAM_BITS)
        yield pa.record_batch(
            [languages.dictionary.take(lang_ids), ngrams, counts], schema=_COUNTS_SCHEMA
        )


def _top_ngrams(
    doc_indices: np.ndarray, ngrams: np.ndarray, counts: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each document's top ``limit`` n-grams as (document index, n-gram, rank) arrays.

    The input must be sorted by document index and n-gram.
    """
    positions = np.arange(len(ngrams))
    max_count = counts.max(initial=0)
    position_bits = len(ngrams).bit_length()
    order = np.sort(
        (doc_indices * (max_count + 1) + max_count - counts) << position_bits
        | positions
    ) & ((1 << position_bits) - 1)
    ranks = positions - sizes_to_offsets(np.bincount(doc_indices))[doc_indices]
    in_profile = ranks < limit
    return doc_indices[in_profile], ngrams[order[in_profile]], ranks[in_profile]


def _find_nearest_profiles(
    profiles: LanguageProfiles,
    num_docs: int,
    doc_indices: np.ndarray,
    ngrams: np.ndarray,
    ranks: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nearest language and its score for each document.

    Only n-grams shared with a language profile are visited, since only they reduce the distance from its maximum.
    """
    match_starts = np.searchsorted(profiles.grams, ngrams)
    match_counts = np.searchsorted(profiles.grams, ngrams, side="right") - match_starts
    entry_indices = np.repeat(
        match_starts - sizes_to_offsets(match_counts)[:-1], match_counts
    ) + np.arange(match_counts.sum())
    ngram_scores = np.maximum(
        profiles.size
        - np.abs(profiles.ranks[entry_indices] - np.repeat(ranks, match_counts)),
        0,
    )
    languages = np.array(profiles.languages or [UNDETERMINED], object)
    flat_indices = (
        np.repeat(doc_indices, match_counts) * len(languages)
        + profiles.language_numbers[entry_indices]
    )
    similarities = np.bincount(
        flat_indices, ngram_scores, num_docs * len(languages)
    ).reshape(num_docs, len(languages))
    max_distances = np.bincount(doc_indices, minlength=num_docs) * profiles.size
    predicted = np.where(
        max_distances > 0, languages[similarities.argmax(axis=1)], UNDETERMINED
    )
    return predicted, similarities.max(axis=1) / np.maximum(max_distances, 1)
