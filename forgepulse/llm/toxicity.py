"""A toxicity classifier: logistic regression on naive Bayes features, following Wang and Manning (2012).

Each feature is the presence of a character n-gram, scaled by the log ratio of its document frequencies in
toxic and non-toxic training texts. The scaling gives weight to informative n-grams even with few examples,
and the regression corrects for correlated n-grams that come from the same word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    least,
    lit,
    log,
    udf,
    when,
    xxhash64,
)

from forgepulse.llm.batches import (
    map_batches,
    sizes_to_offsets,
    split_batches,
    text_slices,
    with_computed_columns,
)
from forgepulse.llm.characters import NgramCounter, NgramSet, sum_counts_by_key
from forgepulse.llm.tables import checkpoint_step
from forgepulse.sources.scratch import ScratchFolder

_NGRAM_ORDERS = range(3, 9)
_COUNT_BATCH_BYTES = 16 << 20
_EXAMPLES_PER_TASK = 2000
_FREQUENCY_SCHEMA = pa.schema(
    {"gram": pa.int64(), "label": pa.int64(), "texts": pa.int64()}
)
_NGRAM_INDICES_SCHEMA = pa.schema({"present": pa.list_(pa.int64())})
_SCORE_SCHEMA = pa.schema({"score": pa.float64()})


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted n-grams with their log-count ratios, and the regression coefficients for the scaled features."""

    grams: np.ndarray
    ratios: np.ndarray
    coefficients: np.ndarray
    intercept: float


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_features: int = 20_000,
    min_g_statistic: float = 10.0,
    penalty: float = 5.0,
) -> ToxicityModel:
    """Train on the full text of the documents labelled 0 or 1 in ``labels`` (doc_id, toxic).

    Samples at most ``max_examples`` documents by id hash. Features are the top ``max_features``
    n-grams by G statistic against the label. Each must reach ``min_g_statistic`` or, with very few
    examples, half the statistic of a perfect feature. ``penalty`` is the L2 regularisation strength
    relative to the summed log loss.

    Null ids and other labels are ignored. Duplicate ids are deduplicated to their maximum label and text.
    If no n-gram is informative (e.g. with one class or no examples), the model predicts the smoothed
    fraction of toxic examples for every text.
    """
    with ScratchFolder(docs.sparkSession) as scratch:
        examples = checkpoint_step(
            _build_training_examples(docs, labels, max_examples), scratch
        )
        num_examples, num_toxic = examples.agg(
            F.count("*"), count_if(col("label") == 1)
        ).first()
        examples = examples.repartition(
            max(1, math.ceil(num_examples / _EXAMPLES_PER_TASK))
        )
        ngrams, ratios = _select_informative_ngrams(
            examples, num_toxic, num_examples - num_toxic, max_features, min_g_statistic
        )
        if not len(ngrams):
            return ToxicityModel(
                ngrams,
                ratios,
                ratios,
                math.log((num_toxic + 0.1) / (num_examples - num_toxic + 0.9)),
            )
        indexed_examples = checkpoint_step(
            _with_ngram_indices(examples, ngrams).drop("text"), scratch
        )
        to_vector = udf(
            lambda indices: SparseVector(len(ratios), indices, ratios[indices]),
            VectorUDT(),
            useArrow=False,
        )
        regression = LogisticRegression(
            regParam=penalty / num_examples, standardization=False, maxIter=50, tol=1e-5
        )
        model = regression.fit(
            indexed_examples.select("label", to_vector("present").alias("features"))
        )
    return ToxicityModel(ngrams, ratios, model.coefficients.toArray(), model.intercept)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` (the probability that a text is toxic) and ``predicted`` (1 if ``score >= threshold``).

    A null or empty text has no features and is scored from the intercept alone.
    """

    def make_scorer():
        counter = NgramCounter(_NGRAM_ORDERS)
        vocabulary = NgramSet(model.grams)
        weights = model.ratios * model.coefficients

        def predict_probabilities(texts: pa.Array) -> list[np.ndarray]:
            text_indices, ngrams, _ = counter.count(texts, among=vocabulary)
            logits = model.intercept + np.bincount(
                text_indices, weights[vocabulary.places(ngrams)], len(texts)
            )
            return [np.exp(-np.logaddexp(0, -logits))]

        return predict_probabilities

    scored_docs = with_computed_columns(docs, make_scorer, _SCORE_SCHEMA, col("text"))
    return scored_docs.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    label = col("toxic").cast("int")
    valid_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
    )
    matched_labels = valid_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    return (
        labelled_docs.groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .drop("doc_id")
    )


def _select_informative_ngrams(
    examples: DataFrame,
    num_toxic: int,
    num_nontoxic: int,
    max_features: int,
    min_g_statistic: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top n-grams by G statistic and their log-count ratios, sorted by n-gram."""
    if not num_toxic or not num_nontoxic:
        return np.empty(0, np.int64), np.empty(0)
    num_examples = num_toxic + num_nontoxic
    frequencies = (
        map_batches(examples, _count_texts_by_label, _FREQUENCY_SCHEMA)
        .groupBy("gram")
        .agg(
            F.sum(col("texts") * col("label")).alias("in_toxic"),
            F.sum("texts").alias("in_all"),
        )
    )
    toxic_freq = col("in_toxic")
    total_freq = col("in_all")
    nontoxic_freq = total_freq - toxic_freq
    g_statistic = 2 * (
        _log_likelihood(toxic_freq, num_toxic)
        + _log_likelihood(nontoxic_freq, num_nontoxic)
        - _log_likelihood(total_freq, num_examples)
    )
    # Smooth the rates rather than the counts so rare n-grams are not biased towards the minority class.
    log_ratio = log(
        (toxic_freq / num_toxic + 1 / num_examples)
        / (nontoxic_freq / num_nontoxic + 1 / num_examples)
    )
    threshold = least(
        lit(min_g_statistic), -_log_likelihood(lit(num_toxic), num_examples)
    )
    top_ngrams = (
        frequencies.filter(g_statistic >= threshold)
        .orderBy(g_statistic.desc(), "gram")
        .limit(max_features)
    )
    features = (
        top_ngrams.select("gram", log_ratio.alias("ratio")).toArrow().sort_by("gram")
    )
    return features["gram"].to_numpy(), features["ratio"].to_numpy()


def _log_likelihood(successes: Column, trials: int) -> Column:
    """Return the Bernoulli log-likelihood of ``successes`` in ``trials`` at the observed rate."""
    return sum(
        when(count > 0, count * log(count / trials)).otherwise(0.0)
        for count in (successes, trials - successes)
    )


def _count_texts_by_label(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counter = NgramCounter(_NGRAM_ORDERS)

    def count_ngram_label_pairs(
        examples: pa.RecordBatch,
    ) -> tuple[np.ndarray, np.ndarray]:
        text_indices, ngrams, _ = counter.count(examples["text"])
        return np.unique(
            ngrams << 1 | examples["label"].to_numpy()[text_indices], return_counts=True
        )

    for batch in split_batches(batches, _COUNT_BATCH_BYTES):
        keys, text_counts = sum_counts_by_key(
            count_ngram_label_pairs(batch[rows]) for rows in text_slices(batch["text"])
        )
        yield pa.record_batch(
            [keys >> 1, keys & 1, text_counts], schema=_FREQUENCY_SCHEMA
        )


def _with_ngram_indices(examples: DataFrame, ngrams: np.ndarray) -> DataFrame:
    """Add ``present``, the indices into ``ngrams`` of the n-grams found in each text."""

    def make_indexer():
        counter = NgramCounter(_NGRAM_ORDERS)
        vocabulary = NgramSet(ngrams)

        def get_ngram_indices(texts: pa.Array) -> list[pa.Array]:
            text_indices, matched_ngrams, _ = counter.count(texts, among=vocabulary)
            offsets = sizes_to_offsets(np.bincount(text_indices, minlength=len(texts)))
            return [
                pa.ListArray.from_arrays(offsets, vocabulary.places(matched_ngrams))
            ]

        return get_ngram_indices

    return with_computed_columns(
        examples, make_indexer, _NGRAM_INDICES_SCHEMA, col("text")
    )
