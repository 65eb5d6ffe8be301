"""Materialize a deployment's reports as tables and query its tables with SQL."""

from __future__ import annotations

import threading
from collections.abc import Mapping
from datetime import date, datetime, time

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from forgepulse.analytics import (
    activity,
    behaviour,
    engagement,
    estimates,
    lake_health,
    names,
    network,
    payloads,
    popularity,
    repositories,
    table_health,
)
from forgepulse.layout import Layout
from forgepulse.models import accounts, forecasts, recommendations
from forgepulse.plans.event_table import get_event_table
from forgepulse.plans.summaries import store_report
from forgepulse.sources import files, lake
from forgepulse.sources.table import Table

LAKE_VIEW = "landed_events"

# Temp views are session-scoped, so a query must be resolved before another deployment replaces them.
_SESSION_VIEWS_LOCK = threading.Lock()

LAKE_REPORTS = {
    "lake_file_inventory": lake_health.file_inventory,
    "event_lateness_profile": lake_health.lateness_profile,
    "payload_schema_by_type": payloads.payload_schemas,
    "organisation_actions": payloads.organisation_actions,
    "pull_request_throughput": payloads.pull_request_throughput,
    "pull_request_merge_times": payloads.merge_times,
    "push_commits": payloads.commits,
}

EVENT_REPORTS = {
    "repeat_inflation_report": table_health.repeat_inflation,
    "event_column_profile": table_health.column_profile,
    "hourly_load_anomalies": table_health.load_anomalies,
    "calendar_activity_rollup": activity.calendar_rollup,
    "weekday_hour_pattern": activity.weekly_rhythm,
    "watches_per_repo": popularity.total_watches,
    "repo_popularity_trend": popularity.popularity_trend,
    "daily_watch_leaders": popularity.daily_leaders,
    "watch_spikes": popularity.spikes,
    "owner_activity": repositories.owner_activity,
    "repo_scorecard": repositories.scorecard,
    "watch_to_contribution_funnel": repositories.contribution_funnel,
    "repo_name_history": names.repo_name_history,
    "repo_name_handovers": names.name_handovers,
    "actor_login_history": names.login_history,
    "daily_engagement": engagement.daily_engagement,
    "actor_retention_cohorts": engagement.retention_cohorts,
    "top_developers_by_week": engagement.top_developers,
    "activity_statistics": engagement.events_per_actor_statistics,
    "actor_features": behaviour.actor_features,
    "actor_sessions": behaviour.sessions,
    "event_type_transitions": behaviour.type_transitions,
    "co_watched_repos": network.co_watched,
    "repo_influence_rank": network.influence,
    "collaboration_components": network.ecosystems,
    "repo_communities": network.communities,
    "coordinated_watch_rings": network.watch_rings,
    "organic_watch_ranking": network.organic_ranking,
    "daily_sketches": estimates.daily_sketches,
    "approx_heavy_hitters": estimates.heavy_hitters,
    "approx_activity_quantiles": estimates.weekly_repo_quantiles,
    "actor_segments": accounts.segments,
    "bot_scores": accounts.bot_scores,
}

# These reports need a reference date for their lookback window or forecast horizon.
DATED_REPORTS = {
    "repo_activity_30d": lambda events, as_of: activity.recent_repo_activity(
        events, datetime.combine(as_of, time.min)
    ),
    "trending_repos": popularity.trending,
    "actor_streaks": engagement.streaks,
    "activity_forecast": forecasts.forecast_type_volumes,
    "repo_watch_forecast": forecasts.forecast_watchers,
    "actor_churn_scores": accounts.churn_scores,
    "repo_recommendations": recommendations.recommend,
}

REPORT_NAMES = (*LAKE_REPORTS, *EVENT_REPORTS, *DATED_REPORTS)


def refresh(
    spark: SparkSession, layout: Layout, name: str, today: date | None = None
) -> DataFrame:
    """Compute a report, overwrite the table of the same name, and return the stored rows."""
    if name in LAKE_REPORTS:
        report = LAKE_REPORTS[name](lake.read_with_payloads(spark, layout.lake))
    elif name not in DATED_REPORTS:
        report = EVENT_REPORTS[name](get_event_table(spark, layout).read())
    elif today is not None:
        report = DATED_REPORTS[name](get_event_table(spark, layout).read(), today)
    else:
        raise ValueError(f"{name} needs the date to report on")
    return store_report(report, layout, name)


def get_stored_tables(spark: SparkSession, layout: Layout) -> dict[str, Table]:
    """Return the deployment's existing tables, keyed by name."""
    tables = {
        name: Table(spark, layout.table_path(name))
        for name in files.names(spark, layout.warehouse)
    }
    tables[layout.events_table] = get_event_table(spark, layout)
    return {name: table for name, table in tables.items() if table.exists()}


def get_state_tables(spark: SparkSession, layout: Layout) -> list[Table]:
    """Return the state tables in the checkpoint directories of streaming and refresh jobs."""
    job_dirs = [
        f"{layout.checkpoints}/{name}"
        for name in files.names(spark, layout.checkpoints)
    ]
    tables = [
        Table(spark, f"{job_dir}/{name}")
        for job_dir in job_dirs
        for name in files.names(spark, job_dir)
    ]
    return [table for table in tables if table.exists()]


def register_views(spark: SparkSession, layout: Layout) -> list[str]:
    """Register temp views for the lake and the current version of each table, and return the view names.

    The event table gets two views: one with its seven data columns, and ``<name>_by_date``, which
    also includes the partition column.
    """
    views = {
        name: table.read() for name, table in get_stored_tables(spark, layout).items()
    }
    if layout.events_table in views:
        events = views[layout.events_table]
        views |= {
            layout.events_table: events.drop("event_date"),
            f"{layout.events_table}_by_date": events,
        }
    if files.exists(spark, layout.lake):
        views[LAKE_VIEW] = lake.read_with_payloads(spark, layout.lake)
    for name, df in views.items():
        df.createOrReplaceTempView(f"`{name}`")
    return sorted(views)


def run_read_only_query(
    spark: SparkSession,
    layout: Layout,
    statement: str,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a SQL query over the lake and all stored tables, binding ``parameters`` to its ``:name`` markers.

    Non-query statements are rejected to prevent writes.
    """
    try:
        spark._jsparkSession.sessionState().sqlParser().parseQuery(statement)
    except ParseException as exc:
        raise ValueError(f"not a query: {statement}") from exc
    with _SESSION_VIEWS_LOCK:
        register_views(spark, layout)
        return spark.sql(statement, dict(parameters or {}))
