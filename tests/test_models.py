"""Tests that evaluate models on held-out data and check their deterministic columns against SQL semantics."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from forgepulse.models import accounts, forecasts, recommendations
from forgepulse.operators.periods import filter_before
from forgepulse.queries import estimated
from forgepulse.queries.estimated import FORECAST_CUTOFF, LEARNING_CUTOFF
from forgepulse.sources import snapshot
from tests.support import make_event, make_df, collect_rows


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.fixture(scope="module")
def awkward(spark, awkward_snapshot):
    return snapshot.read_events(spark, awkward_snapshot)


def get_distinct_day_offsets(cutoff, events_df, *columns) -> set[tuple]:
    """Return distinct tuples of ``columns`` plus the day offset from ``cutoff``, skipping rows with nulls."""
    rows = collect_rows(events_df, *columns, "created_at")
    return {
        (*row[:-1], (row[-1].date() - cutoff).days) for row in rows if None not in row
    }


def assert_no_future_leakage(model, events_df, cutoff, *columns) -> list[tuple]:
    """Assert that using only pre-cutoff events leaves the last of ``columns`` unchanged. Return the full result's rows."""
    full_df = model(events_df, cutoff)
    truncated_df = model(filter_before(events_df, cutoff), cutoff)
    full_predictions, truncated_predictions = (
        {row[:-1]: row[-1] for row in collect_rows(result_df, *columns)}
        for result_df in (full_df, truncated_df)
    )
    assert full_predictions == pytest.approx(truncated_predictions, rel=1e-4)
    assert all(0 <= value < np.inf for value in full_predictions.values())
    return collect_rows(full_df)


@pytest.mark.parametrize(("data", "error_ratio"), [("sample", 1), ("large", 0.7)])
def test_activity_forecast_beats_trailing_mean_baseline(
    spark, request, data, error_ratio
):
    forecast_pdf = estimated.activity_forecast(
        spark, request.getfixturevalue(f"{data}_snapshot")
    ).toPandas()
    assert (forecast_pdf.forecast - forecast_pdf.actual).abs().sum() <= error_ratio * (
        forecast_pdf.baseline - forecast_pdf.actual
    ).abs().sum()


def test_activity_forecast_covers_every_known_type_and_day(awkward):
    model = forecasts.forecast_type_volumes
    rows = assert_no_future_leakage(
        model, awkward, FORECAST_CUTOFF, "event_type", "event_date", "forecast"
    )
    event_counts = Counter(
        (event_type, day)
        for event_type, _, day in get_distinct_day_offsets(
            FORECAST_CUTOFF, awkward, "event_type", "event_id"
        )
    )
    known_types = {
        event_type
        for event_type, day in get_distinct_day_offsets(
            FORECAST_CUTOFF, awkward, "event_type"
        )
        if day < 0
    }
    assert sorted(
        (event_type, (day - FORECAST_CUTOFF).days, actual, baseline)
        for event_type, day, actual, baseline, _ in rows
    ) == [
        (
            event_type,
            day,
            event_counts[event_type, day],
            pytest.approx(
                sum(event_counts[event_type, past_day] for past_day in range(-28, 0))
                / 28
            ),
        )
        for event_type in sorted(known_types)
        for day in range(7)
    ]


@pytest.mark.parametrize(
    "model", [forecasts.forecast_type_volumes, forecasts.forecast_watchers]
)
def test_forecasts_train_on_six_months_of_history(spark, model):
    def forecast(early_watcher_count: int) -> list[float]:
        rows = [
            make_event(
                1000 * days_ago + actor,
                "WatchEvent",
                actor,
                actor % 2,
                f"{FORECAST_CUTOFF - timedelta(days_ago)} 12:00",
            )
            for days_ago in range(1, 183)
            for actor in range(
                early_watcher_count if days_ago > 150 else 10 + days_ago % 11
            )
        ]
        return sorted(
            row[-1]
            for row in collect_rows(model(make_df(spark, rows), FORECAST_CUTOFF))
        )

    assert forecast(10) != pytest.approx(forecast(20), rel=1e-3)


def test_watch_forecast_beats_last_week_baseline(spark, large_snapshot):
    forecast_pdf = estimated.repo_watch_forecast(spark, large_snapshot).toPandas()
    assert ((forecast_pdf.predicted - forecast_pdf.actual) ** 2).sum() < (
        (forecast_pdf.last_week - forecast_pdf.actual) ** 2
    ).sum()


def test_watch_forecast_covers_every_watched_repository(awkward):
    rows = assert_no_future_leakage(
        forecasts.forecast_watchers, awkward, FORECAST_CUTOFF, "repo_id", "predicted"
    )
    watches = get_distinct_day_offsets(
        FORECAST_CUTOFF,
        awkward.filter("event_type = 'WatchEvent'"),
        "repo_id",
        "actor_id",
    )
    watcher_counts = Counter(
        (repo, week)
        for repo, _, week in {(repo, actor, day // 7) for repo, actor, day in watches}
    )
    known_repos = sorted({repo for repo, week in watcher_counts if week < 0})
    assert sorted(row[:3] for row in rows) == [
        (repo, watcher_counts[repo, -1], watcher_counts[repo, 0])
        for repo in known_repos
    ]


def test_churn_scores_meet_auc_threshold(spark, sample_snapshot):
    scores_pdf = estimated.actor_churn_scores(spark, sample_snapshot).toPandas()
    assert scores_pdf.churn_score.between(0, 1).all()
    assert area_under_roc(scores_pdf.churn_score, scores_pdf.churned) >= 0.7


def test_churn_scores_cover_every_recently_active_account(awkward):
    # Add accounts that churn early so the training data contains both classes.
    churned_actor_events = [
        make_event(actor=actor, time=f"2025-02-{actor - 200:02} 10:00")
        for actor in range(201, 220)
    ]
    events_df = awkward.unionByName(make_df(awkward.sparkSession, churned_actor_events))
    rows = assert_no_future_leakage(
        accounts.churn_scores, events_df, LEARNING_CUTOFF, "actor_id", "churn_score"
    )
    actor_days = get_distinct_day_offsets(LEARNING_CUTOFF, events_df, "actor_id")
    active_day_counts = Counter(actor for actor, day in actor_days if -28 <= day < 0)
    retained_actors = {actor for actor, day in actor_days if 0 <= day < 14}
    assert sorted(row[:3] for row in rows) == sorted(
        (actor, n, actor not in retained_actors)
        for actor, n in active_day_counts.items()
    )


def test_bot_scores_detect_declared_bots_without_label_leakage(spark, sample_snapshot):
    events_df = snapshot.read_events(spark, sample_snapshot)
    scores_pdf = accounts.bot_scores(events_df).toPandas().set_index("actor_id")
    assert area_under_roc(scores_pdf.bot_score, scores_pdf.declared_bot) >= 0.85

    bot_id = int(scores_pdf.index[scores_pdf.declared_bot].min())
    masked_login = when(col("actor_id") == bot_id, "undeclared").otherwise(
        col("actor_login")
    )
    rescored = (
        accounts.bot_scores(events_df.withColumn("actor_login", masked_login))
        .filter(col("actor_id") == bot_id)
        .first()
    )
    assert (rescored.declared_bot, rescored.bot_score) == (
        False,
        pytest.approx(scores_pdf.bot_score[bot_id], rel=1e-4),
    )


def test_bot_scores_cover_every_account(awkward):
    logins = [
        row
        for row in collect_rows(awkward, "actor_id", "actor_login")
        if row[0] is not None
    ]
    declared_bots = {
        actor for actor, login in logins if login and login.endswith("[bot]")
    }
    event_counts = Counter(actor for actor, _ in logins)
    rows = collect_rows(accounts.bot_scores(awkward))
    assert sorted(row[:3] for row in rows) == sorted(
        (actor, n, actor in declared_bots) for actor, n in event_counts.items()
    )
    assert all(0 <= row[3] <= 1 for row in rows)


def test_five_segments_explain_most_variance(spark, sample_snapshot):
    segments_pdf = estimated.actor_segments(spark, sample_snapshot).toPandas()
    shares_pdf = segments_pdf[list(accounts.SHARE_COLUMNS)]
    within_cluster_sse = (
        ((shares_pdf - shares_pdf.groupby(segments_pdf.segment).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert set(segments_pdf.segment) == set(range(5))
    assert (
        within_cluster_sse
        <= 0.27 * ((shares_pdf - shares_pdf.mean()) ** 2).to_numpy().sum()
    )


def test_accounts_with_equal_event_shares_get_same_segment(spark):
    types_by_actor = {
        1: ["PushEvent", None],
        2: ["PushEvent", "pushevent"],
        3: ["PullRequestReviewEvent", "IssuesEvent"],
    }
    events = [
        make_event(kind=event_type, actor=actor, time=None)
        for actor, event_types in types_by_actor.items()
        for event_type in event_types
    ]
    first, second, third = sorted(
        collect_rows(
            accounts.segments(make_df(spark, [*events, make_event(actor=None)]))
        )
    )
    assert (first[:5], third[:5]) == ((1, 0.5, 0, 0, 0), (3, 0, 0, 0.5, 0.5))
    assert first[1:] == second[1:]
    assert first[5] != third[5]


def split_known_and_future_pairs(events_df) -> tuple[set, set]:
    watches = get_distinct_day_offsets(
        LEARNING_CUTOFF,
        events_df.filter("event_type = 'WatchEvent'"),
        "actor_id",
        "repo_id",
    )
    known_pairs = {(actor, repo) for actor, repo, day in watches if day < 0}
    return known_pairs, {(actor, repo) for actor, repo, _ in watches} - known_pairs


def test_recommendations_beat_popularity_baseline_on_hits_and_coverage(
    spark, sample_snapshot
):
    known_pairs, future_pairs = split_known_and_future_pairs(
        snapshot.read_events(spark, sample_snapshot)
    )
    watcher_counts = Counter(repo for _, repo in known_pairs)
    popular_repos = sorted(
        watcher_counts, key=lambda repo: (-watcher_counts[repo], repo)
    )
    baseline_pairs = set()
    for actor in {actor for actor, _ in known_pairs}:
        baseline_pairs.update(
            islice(
                (
                    (actor, repo)
                    for repo in popular_repos
                    if (actor, repo) not in known_pairs
                ),
                10,
            )
        )

    recommended_pairs = set(
        collect_rows(
            estimated.repo_recommendations(spark, sample_snapshot),
            "actor_id",
            "repo_id",
        )
    )
    assert len(recommended_pairs & future_pairs) >= len(baseline_pairs & future_pairs)
    assert len({repo for _, repo in recommended_pairs}) >= 2 * len(
        {repo for _, repo in baseline_pairs}
    )


def test_recommends_up_to_ten_unwatched_repositories_per_watcher(awkward):
    heavy_watcher_events = [
        make_event(None, "WatchEvent", 500, repo, "2025-02-01 00:00")
        for repo in range(-2, 21)
    ]
    events_df = awkward.unionByName(make_df(awkward.sparkSession, heavy_watcher_events))
    columns = ("actor_id", "position", "score")
    rows = sorted(
        assert_no_future_leakage(
            recommendations.recommend, events_df, LEARNING_CUTOFF, *columns
        )
    )
    known_pairs, _ = split_known_and_future_pairs(events_df)
    assert {row[0] for row in rows} <= {actor for actor, _ in known_pairs}
    for actor in {actor for actor, _ in known_pairs}:
        unwatched_repos = {
            repo for _, repo in known_pairs if (actor, repo) not in known_pairs
        }
        _, positions, repos, scores = zip(*[row for row in rows if row[0] == actor])
        assert positions == tuple(range(1, min(10, len(unwatched_repos)) + 1))
        assert len(unwatched_repos.intersection(repos)) == len(repos)
        assert list(scores) == sorted(scores, reverse=True)
