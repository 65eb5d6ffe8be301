"""Account models: churn prediction, bot detection and user segmentation."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    cos,
    count_if,
    datediff,
    hypot,
    lit,
    log,
    log1p,
    pmod,
    sin,
    sqrt,
    try_divide,
    unix_seconds,
    weekday,
    when,
    xxhash64,
)

from forgepulse.actions import run_concurrently
from forgepulse.functions import utc
from forgepulse.functions.events import (
    FORK,
    PULL_REQUEST,
    PUSH,
    WATCH,
    event_date,
    has_bot_login,
    is_watch,
)
from forgepulse.models.regression import fit_logistic_regression
from forgepulse.operators.filters import filter_not_null
from forgepulse.operators.periods import Period, filter_by_period
from forgepulse.sources.scratch import materialize

SHARE_COLUMNS = ("push_share", "watch_share", "pull_share", "issue_share")

# Event types whose share of an account's events is used as a behavioural feature.
_FEATURE_EVENT_TYPES = (
    PUSH,
    WATCH,
    FORK,
    PULL_REQUEST,
    "PullRequestReviewEvent",
    "IssuesEvent",
    "IssueCommentEvent",
    "CreateEvent",
    "DeleteEvent",
    "ReleaseEvent",
)


def _share(condition: Column) -> Column:
    return count_if(condition) / F.count("*")


def segments(
    events: DataFrame, count: int = 5, seeds: Sequence[int] = (0, 1, 2)
) -> DataFrame:
    """Cluster accounts by k-means on their shares of pushes, watches, pull requests and issues.

    Most accounts have one of a few feature vectors, so training uses the distinct vectors weighted by
    account count. One model is fitted per seed in ``seeds``, and the one with the lowest training cost is kept.
    """
    event_type = col("event_type")
    conditions = (
        event_type == PUSH,
        is_watch(),
        event_type.startswith("PullRequest"),
        event_type.startswith("Issue"),
    )
    shares = [
        _share(condition).alias(name)
        for name, condition in zip(SHARE_COLUMNS, conditions)
    ]
    accounts = materialize(
        filter_not_null(events, "actor_id").groupBy("actor_id").agg(*shares)
    )
    features = array_to_vector(array(*SHARE_COLUMNS))
    training_data = materialize(accounts.groupBy(*SHARE_COLUMNS).count()).withColumn(
        "features", features
    )
    # Spark's k-means fails if there are fewer distinct initial centroids than requested clusters.
    num_clusters = len(training_data.take(count))
    if num_clusters < 2:
        return accounts.withColumn("segment", lit(0))

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(
            k=num_clusters,
            initSteps=num_clusters,
            seed=seed,
            tol=1e-3,
            weightCol="count",
        ).fit(training_data)

    models = run_concurrently(
        events.sparkSession, *[partial(fit_kmeans, seed) for seed in seeds]
    )
    best_model = min(
        models, key=lambda model: model.summary.trainingCost
    ).setPredictionCol("segment")
    return best_model.transform(accounts.withColumn("features", features)).drop(
        "features"
    )


def segment_centroids(segmented_accounts: DataFrame) -> DataFrame:
    means = [avg(name).alias(name) for name in SHARE_COLUMNS]
    return segmented_accounts.groupBy("segment").agg(F.count("*").alias("size"), *means)


def churn_scores(
    events: DataFrame, cutoff: date, lookback_days: int = 28, horizon_days: int = 14
) -> DataFrame:
    """Predict the churn probability of accounts active in the ``lookback_days`` before ``cutoff``.

    Churn means no activity for ``horizon_days``. The model is trained on a snapshot from ``horizon_days`` earlier,
    whose labels are known by the cutoff. The returned ``churned`` is the actual outcome and is not used in training.
    """
    training_cutoff = cutoff - timedelta(days=horizon_days)
    input_period = Period(
        training_cutoff - timedelta(days=2 * lookback_days),
        cutoff + timedelta(days=horizon_days - 1),
    )
    daily_activity = materialize(
        filter_by_period(filter_not_null(events, "actor_id"), input_period)
        .select("actor_id", event_date())
        .distinct()
    )

    def build_snapshot(as_of: date) -> DataFrame:
        days_ago = datediff(lit(as_of), "event_date")
        in_lookback = days_ago.between(1, lookback_days)
        summary = daily_activity.groupBy("actor_id").agg(
            count_if(in_lookback).alias("active_days"),
            (count_if(days_ago.between(1 - horizon_days, 0)) == 0).alias("churned"),
            count_if(days_ago.between(1, 7)).alias("last_week"),
            count_if(days_ago.between(lookback_days + 1, 2 * lookback_days)).alias(
                "span_before"
            ),
            F.min(when(in_lookback, days_ago)).alias("idle_days"),
        )
        return summary.filter(col("active_days") > 0)

    # Inactivity is a stronger churn signal for an account that is normally active every day.
    days_missed = col("idle_days") * col("active_days") / lookback_days
    features = [
        log1p(column)
        for column in (
            "active_days",
            "last_week",
            "span_before",
            "idle_days",
            days_missed,
        )
    ]
    score = fit_logistic_regression(
        materialize(build_snapshot(training_cutoff)),
        features,
        col("churned"),
        penalty=0.001,
    )
    return build_snapshot(cutoff).select(
        "actor_id", "active_days", "churned", score.alias("churn_score")
    )


def bot_scores(events: DataFrame, num_folds: int = 5) -> DataFrame:
    """Score how closely each account resembles the declared bots in event volume, types and timing.

    Scores are out-of-fold predictions: each account is scored by a model trained on the other folds,
    so its own label cannot leak into its score and a high score on an undeclared account is meaningful.
    """
    accounts = materialize(
        _build_behaviour_features(events).withColumn(
            "fold", pmod(xxhash64("actor_id"), lit(num_folds))
        )
    )
    features = [col(name) for name in accounts.columns if name.startswith("trait_")]

    def score_fold(fold: int) -> Column:
        training_data = accounts.filter(col("fold") != fold)
        return when(
            col("fold") == fold,
            fit_logistic_regression(
                training_data, features, col("declared_bot"), penalty=0.01
            ),
        )

    scores = run_concurrently(
        events.sparkSession, *[partial(score_fold, fold) for fold in range(num_folds)]
    )
    return accounts.select(
        "actor_id", "event_count", "declared_bot", coalesce(*scores).alias("bot_score")
    )


def _build_behaviour_features(events: DataFrame) -> DataFrame:
    """Build each account's label and ``trait_`` feature columns. No feature uses name text or id values."""
    time_of_day_angle = pmod(unix_seconds("created_at"), lit(utc.SECONDS_PER_DAY)) * (
        2 * math.pi / utc.SECONDS_PER_DAY
    )
    aggregations = {
        "rows": F.count("*"),
        "timed": F.count("created_at"),
        "weekend": count_if(weekday(utc.date_of("created_at")) >= 5),
        "clock_x": F.sum(cos(time_of_day_angle)),
        "clock_y": F.sum(sin(time_of_day_angle)),
        **{
            event_type: count_if(col("event_type") == event_type)
            for event_type in _FEATURE_EVENT_TYPES
        },
    }
    features = {
        "volume": log(F.sum("rows")),
        "breadth": log1p(F.count("repo_id")),
        "weekend": try_divide(F.sum("weekend"), F.sum("timed")),
        # Mean resultant length: near 1 if activity clusters at one time of day, near 0 if it is spread evenly.
        "daily_habit": try_divide(
            hypot(F.sum("clock_x"), F.sum("clock_y")), F.sum("timed")
        ),
        **{
            event_type: sqrt(F.sum(event_type) / F.sum("rows"))
            for event_type in _FEATURE_EVENT_TYPES
        },
    }
    return (
        filter_not_null(events, "actor_id")
        .groupBy("actor_id", "repo_id")
        .agg(
            bool_or(has_bot_login()).alias("bot"),
            *[expr.alias(name) for name, expr in aggregations.items()],
        )
        .groupBy("actor_id")
        .agg(
            F.sum("rows").alias("event_count"),
            bool_or("bot").alias("declared_bot"),
            *[
                coalesce(expr, lit(0.0)).alias(f"trait_{name}")
                for name, expr in features.items()
            ],
        )
    )
