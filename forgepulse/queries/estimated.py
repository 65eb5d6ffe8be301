"""Approximate, sampled and ML-based reports, tested against error bounds rather than reference SQL."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forgepulse.analytics import estimates
from forgepulse.models import accounts, forecasts, recommendations
from forgepulse.operators.sampling import stratified_sample
from forgepulse.plans.summaries import store_report
from forgepulse.queries import workspace
from forgepulse.sources import snapshot

FORECAST_CUTOFF = date(2025, 3, 17)
LEARNING_CUTOFF = date(2025, 3, 10)


def _store_daily_sketches(spark: SparkSession, folder: str) -> DataFrame:
    sketches = estimates.daily_sketches(snapshot.read_events(spark, folder))
    return store_report(sketches, workspace.create_empty(spark), "daily_sketches")


def approx_active_actors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct accounts and repositories per day, week and month from stored daily sketches."""
    return estimates.estimate_reach_by_period(_store_daily_sketches(spark, folder))


def approx_request_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct accounts and watchers in each requested period from stored daily sketches."""
    return estimates.estimate_reach_by_request(
        snapshot.read(spark, folder, "dashboard_requests"),
        _store_daily_sketches(spark, folder),
    )


def approx_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequent logins and repository names using fixed memory."""
    return estimates.heavy_hitters(snapshot.read_events(spark, folder))


def approx_activity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the weekly median and upper percentiles of events per repository."""
    return estimates.weekly_repo_quantiles(snapshot.read_events(spark, folder))


def stratified_event_sample(
    spark: SparkSession, folder: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Store a reproducible sample of distinct events, stratified by event type and including every rare type."""
    sample = stratified_sample(
        snapshot.read_events(spark, folder), "event_type", fraction, seed
    )
    return store_report(sample, workspace.create_empty(spark), "event_sample")


def activity_forecast(
    spark: SparkSession, folder: str, cutoff: date = FORECAST_CUTOFF
) -> DataFrame:
    """Forecast daily volume per event type for the seven days starting at the cutoff."""
    return forecasts.forecast_type_volumes(snapshot.read_events(spark, folder), cutoff)


def repo_watch_forecast(
    spark: SparkSession, folder: str, cutoff: date = FORECAST_CUTOFF
) -> DataFrame:
    """Forecast the number of watchers per repository for the week starting at the cutoff."""
    return forecasts.forecast_watchers(snapshot.read_events(spark, folder), cutoff)


def actor_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster accounts into five segments by activity mix and store the centroids."""
    segmented = accounts.segments(snapshot.read_events(spark, folder))
    store_report(
        accounts.segment_centroids(segmented),
        workspace.create_empty(spark),
        "segment_centres",
    )
    return segmented


def actor_churn_scores(
    spark: SparkSession, folder: str, cutoff: date = LEARNING_CUTOFF
) -> DataFrame:
    """Predict each recently active account's probability of inactivity for the two weeks starting at the cutoff."""
    return accounts.churn_scores(snapshot.read_events(spark, folder), cutoff)


def bot_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each account by how closely its behaviour matches that of known bots."""
    return accounts.bot_scores(snapshot.read_events(spark, folder))


def repo_recommendations(
    spark: SparkSession, folder: str, cutoff: date = LEARNING_CUTOFF
) -> DataFrame:
    """Recommend ten repositories for each account to watch, training on events before the cutoff."""
    return recommendations.recommend(snapshot.read_events(spark, folder), cutoff)
