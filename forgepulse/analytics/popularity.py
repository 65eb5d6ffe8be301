"""Watch counts and trends, keyed by repository name. Duplicate events are counted unless noted otherwise.

Window functions run over daily counts, so a repository's partition holds at most one row per day.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    date_add,
    desc,
    isnull,
    lit,
    sqrt,
    struct,
    try_divide,
    unix_date,
    when,
)

from forgepulse.functions import links, utc
from forgepulse.functions.events import event_date
from forgepulse.operators.filters import filter_watch_events
from forgepulse.operators.joins import lookup_join
from forgepulse.operators.periods import Period, filter_by_period
from forgepulse.operators.ranking import order_by_count_desc, top_n_rows
from forgepulse.schemas import EVENT_COLUMNS
from forgepulse.sources.scratch import materialize

_SHARE_TOP_N = 10


def most_watched(counts: DataFrame, base_url: str, limit: int = 1000) -> DataFrame:
    """Return the most watched repositories in a count table, with URL, HTML link and share of top-ten watches."""
    repo_counts = counts.select(col("name").alias("repo_name"), "watch_count")
    top10_watch_count = when(col("position") <= _SHARE_TOP_N, col("watch_count"))
    url = concat(lit(base_url), "repo_name")
    return top_n_rows(
        repo_counts, limit, order_by_count_desc("watch_count", "repo_name")
    ).select(
        "position",
        "repo_name",
        "watch_count",
        url.alias("url"),
        links.html_link(url).alias("link"),
        try_divide(
            top10_watch_count, F.sum(top10_watch_count).over(Window.partitionBy())
        ).alias("top10_share"),
    )


def total_watches(events: DataFrame) -> DataFrame:
    """Count watches per repository name, highest first. Duplicate events count once, under their earliest name."""
    fallback_key = when(isnull("event_id"), struct(*EVENT_COLUMNS))
    earliest_name = F.min(struct(isnull("created_at"), "created_at", "repo_name"))[
        "repo_name"
    ]
    deduped = (
        filter_watch_events(events, "repo_name")
        .groupBy("event_id", fallback_key)
        .agg(earliest_name.alias("name"))
    )
    by_name = deduped.groupBy("name")
    return by_name.agg(F.count("*").alias("watch_count")).orderBy(
        *order_by_count_desc("watch_count", "name")
    )


def daily_watches(events: DataFrame) -> DataFrame:
    by_day = filter_watch_events(events, "repo_name", "created_at").groupBy(
        "repo_name", event_date()
    )
    return by_day.agg(F.count("*").alias("watch_count"))


def popularity_trend(events: DataFrame) -> DataFrame:
    """Return daily watch counts per repository, with a rolling sum over seven calendar days and a running total."""
    repo_window = Window.partitionBy("repo_name").orderBy("day")
    return (
        daily_watches(events)
        .withColumn("day", unix_date("event_date"))
        .withColumn(
            "watch_7d", F.sum("watch_count").over(repo_window.rangeBetween(-6, 0))
        )
        .withColumn("watch_total", F.sum("watch_count").over(repo_window))
        .drop("day")
    )


def trending(events: DataFrame, today: date, limit: int = 100) -> DataFrame:
    """Rank repositories by week-over-week gain in watches for the seven days through ``today``."""
    is_recent = col("created_at") >= utc.day_start(today - timedelta(days=6))
    gains = (
        filter_by_period(
            filter_watch_events(events, "repo_name"),
            Period(today - timedelta(days=13), today),
        )
        .groupBy("repo_name")
        .agg(
            count_if(is_recent).alias("recent_count"),
            count_if(~is_recent).alias("previous_count"),
        )
        .withColumn("gain", col("recent_count") - col("previous_count"))
        .filter(col("gain") > 0)
        .withColumn("growth", try_divide("gain", "previous_count"))
    )
    sort_order = [desc("gain"), *order_by_count_desc("recent_count", "repo_name")]
    return top_n_rows(gains, limit, sort_order).select("position", *gains.columns)


def daily_leaders(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return each day's most watched repositories, with their share of watches and previous-day rank.

    To avoid ranking a full day, the previous rank is computed by counting the repositories that sort
    at or ahead of each top repository.
    """
    daily_counts = materialize(daily_watches(events))
    top_repos = materialize(
        top_n_rows(
            daily_counts,
            limit,
            order_by_count_desc("watch_count", "repo_name"),
            within=["event_date"],
        )
    )
    previous_counts = daily_counts.withColumn("event_date", date_add("event_date", 1))
    top_repo_previous_counts = previous_counts.join(
        top_repos, ["event_date", "repo_name"], "left_semi"
    )
    comparison_counts = previous_counts.withColumnsRenamed(
        {"repo_name": "rival", "watch_count": "rival_count"}
    )
    ranks_at_or_above = (col("rival_count") > col("watch_count")) | (
        (col("rival_count") == col("watch_count")) & (col("rival") <= col("repo_name"))
    )
    previous_ranks = (
        lookup_join(comparison_counts, top_repo_previous_counts, "event_date")
        .filter(ranks_at_or_above)
        .groupBy("event_date", "repo_name")
        .agg(F.count("*").alias("previous_position"))
    )
    totals = daily_counts.groupBy("event_date").agg(F.sum("watch_count").alias("total"))
    return (
        top_repos.join(previous_ranks, ["event_date", "repo_name"], "left")
        .join(totals, "event_date")
        .withColumn("day_share", col("watch_count") / col("total"))
        .select(
            "event_date",
            "position",
            "repo_name",
            "watch_count",
            "previous_position",
            "day_share",
        )
    )


def spikes(
    events: DataFrame, days: int = 14, sigmas: int = 3, min_watches: int = 5
) -> DataFrame:
    """Find daily watch counts more than ``sigmas`` standard deviations above the mean of the prior ``days`` days.

    The comparison uses exact integer arithmetic, so a count equal to the threshold is never a spike.
    Days whose baseline window starts before the first recorded watch are excluded.
    """
    daily_counts = daily_watches(events)
    first_date = (
        filter_watch_events(events, "repo_name")
        .agg(utc.date_of(F.min("created_at")))
        .scalar()
    )
    repo_window = Window.partitionBy("repo_name")
    baseline_window = repo_window.orderBy("day").rangeBetween(-days, -1)
    count = col("watch_count").cast("decimal(14,0)")
    # The deviation from the mean is scaled by the number of days, and the variance by its square.
    scaled_deviation = count * days - col("sum")
    scaled_variance = col("squares") * days - col("sum") * col("sum")
    return (
        daily_counts.withColumns(
            {
                "day": unix_date("event_date"),
                "peak": F.max("watch_count").over(repo_window),
            }
        )
        .filter(col("peak") >= min_watches)
        .withColumn(
            "sum",
            coalesce(F.sum("watch_count").over(baseline_window), lit(0)).cast(
                "decimal(16,0)"
            ),
        )
        .withColumn(
            "squares", coalesce(F.sum(count * count).over(baseline_window), lit(0))
        )
        .filter(
            (col("watch_count") >= min_watches)
            & (col("event_date") >= date_add(first_date, days))
        )
        .filter(
            (scaled_deviation > 0)
            & (scaled_deviation * scaled_deviation > scaled_variance * sigmas**2)
        )
        .select(
            *daily_counts.columns,
            (col("sum").cast("double") / days).alias("baseline_mean"),
            (sqrt(scaled_variance) / days).alias("baseline_sd"),
        )
    )
