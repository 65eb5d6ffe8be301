"""Serve data for the dashboard pages. Only results of bounded size are collected to the driver."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from forgepulse.analytics import activity, popularity
from forgepulse.analytics.requests import build_request_panels
from forgepulse.layout import Layout
from forgepulse.operators.joins import lookup_join
from forgepulse.operators.periods import (
    PERIOD_COLUMNS,
    Period,
    with_requested_period,
    filter_by_period,
)
from forgepulse.plans import event_table, landing, watch_counts
from forgepulse.plans.answers import ResultCache, CacheKey
from forgepulse.sources.table import Version, compute_state_digest

logger = logging.getLogger(__name__)

# Column titles and time format of the popularity page.
DISPLAY_TITLES = {
    "repo_name": "Repository",
    "watch_count": "Watch 次數",
    "link": "連結",
}
TIME_FORMAT = "%Y-%m-%d %H:%M:%S"

_PANEL_SCHEMA = "panel string, position int, label string, count bigint"
_RANKING_SCHEMA = "position int, repo_name string, watch_count bigint, url string, link string, top10_share double"
_PAGE_SCHEMA = pa.schema(
    dict.fromkeys(PERIOD_COLUMNS, pa.date32())
    | {"event_type": pa.string(), "answer": pa.string(), "reused": pa.bool_()}
)


class ActivityDashboard:
    """Serves the activity page from cache, recomputing a result only when its period's events have changed."""

    def __init__(self, spark: SparkSession, layout: Layout) -> None:
        self._events = event_table.get_event_table(spark, layout)
        self._answers = ResultCache(
            spark,
            layout.table_path(f"{layout.events_table}_page_answers"),
            _PANEL_SCHEMA,
        )

    def panels(
        self,
        today: date,
        start: date | None = None,
        end: date | None = None,
        event_type: str | None = None,
    ) -> DataFrame:
        """Return the page's panels, defaulting to month-to-date and the period's most frequent event type."""
        period = Period.requested(today, start, end)
        version = self._events.version()
        cache_key = _page_cache_key(version, period, event_type)
        if self._answers.unanswered([cache_key]):
            events = self._events.read(
                lambda part: event_table.is_part_in_period(part, period), version
            )
            panels = activity.build_activity_panels(events, period, event_type)
            self._answers.store(
                [cache_key], panels.withColumn("answer", lit(cache_key.key))
            )
        return self._answers.read([cache_key]).drop("answer")

    def page(
        self,
        today: date,
        start: date | None = None,
        end: date | None = None,
        event_type: str | None = None,
    ) -> dict[str, pd.DataFrame]:
        return to_chart_data(self.panels(today, start, end, event_type))

    def serve(self, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Serve a log of requests, computing all cache misses in one batch.

        Returns the requests with their cache key (``answer``) and cache-hit flag (``reused``), and the panels by key.
        """
        param_columns = [*PERIOD_COLUMNS, "event_type"]
        version = self._events.version()
        resolved_requests = with_requested_period(requests)
        distinct_params = resolved_requests.select(*param_columns).distinct().collect()
        params_by_key = {
            _page_cache_key(version, Period(*row[:2]), row.event_type): row.asDict()
            for row in distinct_params
        }
        cache_misses = set(self._answers.unanswered(params_by_key))
        page_rows = [
            {**row, "answer": cache_key.key, "reused": cache_key not in cache_misses}
            for cache_key, row in params_by_key.items()
        ]
        pages = requests.sparkSession.createDataFrame(
            pa.Table.from_pylist(page_rows, _PAGE_SCHEMA)
        )
        if cache_misses:
            panels = build_request_panels(
                pages.filter(~col("reused")),
                self._events.read(version=version),
                "answer",
            )
            self._answers.store(list(cache_misses), panels)
        return lookup_join(resolved_requests, pages, param_columns), self._answers.read(
            params_by_key
        )


def to_chart_data(panels: DataFrame) -> dict[str, pd.DataFrame]:
    """Convert the non-empty panels to pandas for plotting: ten rows per ranking, one per type or day."""
    rows = panels.toPandas().set_index("position").sort_index()
    return {panel: frame[["label", "count"]] for panel, frame in rows.groupby("panel")}


def _page_cache_key(
    version: Version, period: Period, event_type: str | None
) -> CacheKey:
    parts = [
        part for part in version.parts if event_table.is_part_in_period(part, period)
    ]
    return CacheKey(
        (period.start, period.end, event_type),
        compute_state_digest(parts, version.adopted),
    )


@dataclass(frozen=True)
class PopularityPage:
    """The most watched repositories and the creation time (UTC) of their source table."""

    ranking: DataFrame
    table_created: str
    has_data: bool

    def display_table(self) -> pd.DataFrame:
        rows = self.ranking.orderBy("position").select(*DISPLAY_TITLES)
        return rows.toPandas().rename(columns=DISPLAY_TITLES)


def get_popularity_page(
    spark: SparkSession, layout: Layout, base_url: str
) -> PopularityPage:
    """Return the popularity page from cache, recomputing it if the main table has changed."""
    table = watch_counts.get_main_table(spark, layout)
    version = table.version()
    cache = ResultCache(
        spark, layout.table_path(f"{layout.watch_table}_page_answers"), _RANKING_SCHEMA
    )
    cache_key = CacheKey(
        (base_url,), compute_state_digest(version.parts, version.adopted)
    )
    if cache.unanswered([cache_key]):
        ranking = popularity.most_watched(table.read(version=version), base_url)
        cache.store([cache_key], ranking.withColumn("answer", lit(cache_key.key)))
    ranking = cache.read([cache_key]).drop("answer")
    created_at = version.table_created_at.strftime(TIME_FORMAT)
    page = PopularityPage(ranking, created_at, not ranking.isEmpty())
    logger.info("%s was created %s", layout.watch_table, created_at)
    if not page.has_data:
        logger.warning("%s has no data", layout.watch_table)
    return page


def ingest_and_serve(spark: SparkSession, layout: Layout, period: Period) -> DataFrame:
    """Ingest the archive into the lake, load the event table, and count the period's events by day and type.

    The ``appended`` column is the number of events in each group that this run added.
    """
    landing.land_archive(spark, layout)
    new_counts = activity.daily_type_counts(
        filter_by_period(event_table.load_lake(spark, layout), period)
    )
    stored_events = event_table.get_event_table(spark, layout).read(
        lambda part: event_table.is_part_in_period(part, period)
    )
    total_counts = activity.daily_type_counts(filter_by_period(stored_events, period))
    appended_counts = new_counts.withColumnRenamed("count", "appended")
    return lookup_join(
        total_counts, appended_counts, ["event_date", "event_type"], "left"
    ).fillna(0, ["appended"])
