"""Batch processing of dashboard requests with a single scan of the events on the requested dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, when

from forgepulse.analytics.activity import (
    DEFAULT_TOP_N,
    daily_panel_counts,
    daily_type_counts,
    stack_panels,
)
from forgepulse.operators.filters import filter_not_null
from forgepulse.operators.joins import lookup_join
from forgepulse.operators.periods import (
    PERIOD_COLUMNS,
    join_periods,
    with_requested_period,
    filter_by_periods,
)
from forgepulse.operators.ranking import order_by_count_desc, top_n_rows
from forgepulse.sources.scratch import materialize

_RANKING_KEYS = (*PERIOD_COLUMNS, "request_count", "panel")


def request_trends(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Return daily counts for each request's event type, defaulting to the most frequent type in its period."""
    request_periods = with_requested_period(requests).select(
        "request_id", *PERIOD_COLUMNS, "event_type"
    )
    daily_counts = materialize(
        daily_type_counts(
            filter_not_null(filter_by_periods(events, request_periods), "event_type")
        )
    )
    period_daily_counts = join_periods(
        daily_counts, request_periods.select(*PERIOD_COLUMNS).distinct()
    )
    totals = period_daily_counts.groupBy(*PERIOD_COLUMNS, "event_type").agg(
        F.sum("count").alias("count")
    )
    default_types = top_n_rows(
        totals, 1, order_by_count_desc("count", "event_type"), within=PERIOD_COLUMNS
    ).select(*PERIOD_COLUMNS, col("event_type").alias("default_type"))
    resolved_requests = lookup_join(
        request_periods, default_types, PERIOD_COLUMNS
    ).withColumn("event_type", coalesce("event_type", "default_type"))
    return resolved_requests.join(
        period_daily_counts, [*PERIOD_COLUMNS, "event_type"]
    ).select("request_id", "event_date", "event_type", "count")


def request_rankings(
    requests: DataFrame, events: DataFrame, limit: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the exact top accounts and repositories for each distinct requested period.

    Aggregating every name over every period would multiply the data by the number of periods, so
    names whose overall count is too low to reach a period's top N are pruned first.
    """
    periods = _distinct_periods(with_requested_period(requests))
    return _build_rankings(
        materialize(
            daily_panel_counts(filter_by_periods(events, periods), ("actors", "repos"))
        ),
        periods,
        limit,
    )


def build_request_panels(pages: DataFrame, events: DataFrame, key: str) -> DataFrame:
    """Build all activity page panels for each row of ``pages`` (a ``key``, a period and an ``event_type``)."""
    periods = _distinct_periods(pages)
    is_types_panel = col("panel") == "types"
    daily_counts = materialize(daily_panel_counts(filter_by_periods(events, periods)))
    rankings = _build_rankings(
        daily_counts.filter(~is_types_panel), periods, DEFAULT_TOP_N
    )
    counts = join_periods(daily_counts.filter(is_types_panel), periods).unionByName(
        rankings, allowMissingColumns=True
    )
    page_counts = counts.join(
        pages.withColumnRenamed("event_type", "chosen_type"), list(PERIOD_COLUMNS)
    )
    return stack_panels(page_counts.repartition(key), [key])


def summarize_requests(served_requests: DataFrame, panels: DataFrame) -> DataFrame:
    """Return each request's summary metrics from the panels of its ``answer``. The default type is never null."""

    def get_top_label(panel: str) -> Column:
        return F.max(
            when((col("panel") == panel) & (col("position") == 1), col("label"))
        )

    type_count = when(col("panel") == "types", col("count"))
    metrics = panels.groupBy("answer").agg(
        F.sum(type_count).alias("event_count"),
        F.max(when(isnotnull("label"), type_count)).alias("default_count"),
        get_top_label("actors").alias("top_actor"),
        get_top_label("repos").alias("top_repo"),
    )
    counts_by_type = panels.filter(col("panel") == "types").select(
        "answer", col("label").alias("event_type"), "count"
    )
    return (
        lookup_join(
            lookup_join(served_requests, metrics, "answer", "left"),
            counts_by_type,
            ["answer", "event_type"],
            "left",
        )
        .withColumn(
            "type_count",
            when(isnull("event_type"), col("default_count")).otherwise(col("count")),
        )
        .select(
            "request_id", "event_count", "type_count", "top_actor", "top_repo", "reused"
        )
        .fillna(0, ["event_count", "type_count"])
    )


def _distinct_periods(requests: DataFrame) -> DataFrame:
    return requests.groupBy(*PERIOD_COLUMNS).agg(count("*").alias("request_count"))


def _build_rankings(
    daily_counts: DataFrame, periods: DataFrame, limit: int
) -> DataFrame:
    with_overall = daily_counts.withColumn(
        "overall", F.sum("count").over(Window.partitionBy("panel", "label"))
    )
    lower_bounds = _top_n_lower_bounds(daily_counts, periods, limit)
    join_keys = ["event_date", "panel"]
    meets_lower_bound = col("overall") >= col("bar")
    candidates = lookup_join(
        with_overall,
        lower_bounds.groupBy(*join_keys).agg(F.min("bar").alias("bar")),
        join_keys,
    ).filter(meets_lower_bound)
    rankings = _sum_and_rank(
        lookup_join(candidates.drop("bar"), lower_bounds, join_keys).filter(
            meets_lower_bound
        ),
        limit,
    )
    return rankings.select(
        *PERIOD_COLUMNS, "panel", "position", "label", "count", "request_count"
    )


def _sum_and_rank(daily_counts: DataFrame, limit: int) -> DataFrame:
    totals = daily_counts.groupBy(*_RANKING_KEYS, "label").agg(
        F.sum("count").alias("count")
    )
    return top_n_rows(
        totals, limit, order_by_count_desc("count", "label"), within=_RANKING_KEYS
    )


def _top_n_lower_bounds(
    daily_counts: DataFrame, periods: DataFrame, limit: int
) -> DataFrame:
    """Return a lower bound (``bar``) on each ranking's Nth-highest count, with one row per ranking and day.

    The bound is the Nth-highest total when each label is summed only over the days it is in the daily top N.
    """
    daily_top_n = materialize(
        top_n_rows(
            daily_counts,
            limit,
            order_by_count_desc("count", "label"),
            within=["event_date", "panel"],
        )
    )
    nth_count = F.max(when(col("position") == limit, col("count")).otherwise(0))
    lower_bounds = (
        _sum_and_rank(join_periods(daily_top_n, periods), limit)
        .groupBy(*_RANKING_KEYS)
        .agg(nth_count.alias("bar"))
    )
    return materialize(
        join_periods(daily_top_n.select("event_date").distinct(), lower_bounds)
    )
