"""Linear models fitted by Spark ML and returned as column expressions, so scoring is plain SQL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, exp, lit


def fit_logistic_regression(
    df: DataFrame, features: Sequence[Column], label: Column, penalty: float
) -> Column:
    """Fit an L2-regularised logistic regression to a boolean label and return the predicted probability.

    Falls back to the smoothed base rate if the training data does not contain both classes.
    """
    training_df = _build_training_data(df, features, label)
    total_count, positive_count = training_df.agg(
        count("*"), count_if(col("label") > 0)
    ).first()
    if positive_count in (0, total_count):
        return lit((positive_count + 1) / (total_count + 2))
    model = LogisticRegression(regParam=penalty, tol=1e-5).fit(training_df)
    return 1 / (
        1 + exp(-_linear_predictor(model.intercept, model.coefficients, features))
    )


def fit_linear_regression(
    df: DataFrame, features: Sequence[Column], label: Column, fallback: Column
) -> Column:
    """Fit a least-squares regression and return its prediction, or ``fallback`` if the label has no variance."""
    training_df = _build_training_data(df, features, label)
    min_label, max_label = training_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return fallback
    model = LinearRegression(regParam=1e-3, solver="normal").fit(training_df)
    return _linear_predictor(model.intercept, model.coefficients, features)


def _build_training_data(
    df: DataFrame, features: Sequence[Column], label: Column
) -> DataFrame:
    vector = array_to_vector(array(*[feature.cast("double") for feature in features]))
    return df.select(vector.alias("features"), label.cast("double").alias("label"))


def _linear_predictor(
    intercept: float, weights: Sequence[float], features: Sequence[Column]
) -> Column:
    return sum(
        (float(weight) * feature for weight, feature in zip(weights, features)),
        lit(intercept),
    )
