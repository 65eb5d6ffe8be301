"""Forecasts for the week starting at a cutoff date, trained only on earlier data.

Each result also includes the actual values, as far as the events cover them, for backtesting.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count_distinct,
    date_add,
    datediff,
    explode,
    floor,
    get,
    greatest,
    inline,
    lit,
    map_from_entries,
    pmod,
    shiftright,
    size,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
)

from forgepulse.functions import utc
from forgepulse.models.regression import fit_linear_regression
from forgepulse.operators.filters import filter_not_null, filter_watch_events
from forgepulse.operators.periods import filter_before
from forgepulse.sources.scratch import materialize

_BASELINE_DAYS = 28
# Prior strengths: the event count at which a type's own seasonality or growth weighs as much as the global estimate.
_SEASONALITY_PRIOR = 500
_GROWTH_PRIOR = 5000

_LAG_WEEKS = 6


def _days_since_cutoff(cutoff: date) -> Column:
    return datediff(utc.date_of("created_at"), lit(cutoff))


def forecast_type_volumes(
    events: DataFrame, cutoff: date, half_life_days: float = 56
) -> DataFrame:
    """Forecast daily distinct events for each known event type as a linear trend times weekly seasonality.

    Training uses all days before the cutoff, with weights that halve every ``half_life_days``. Days with a
    total volume below half the median for that weekday in the surrounding weeks are excluded as outages.
    Seasonality and growth of rare types are shrunk towards the global estimates. ``baseline`` is the
    unweighted mean of the last 28 days. The model is fitted on one row per type and day.
    """
    daily_volumes = materialize(
        filter_before(filter_not_null(events, "event_type"), cutoff + timedelta(days=7))
        .groupBy("event_type", _days_since_cutoff(cutoff).alias("day"))
        .agg(count_distinct("event_id").alias("volume"))
    )
    calendar = (
        _build_calendar_features(daily_volumes, half_life_days)
        .agg(collect_list(struct("*")))
        .scalar()
    )
    day = col("day")
    volume = col("volume")
    weight = col("weight")
    type_window = Window.partitionBy("event_type")
    type_weekday_window = Window.partitionBy("event_type", "weekday")

    observed = F.sum(weight * volume).over(type_weekday_window)
    expected = F.sum(weight).over(type_weekday_window) * _weighted_mean(
        volume, type_window
    )
    seasonality = (observed + _SEASONALITY_PRIOR * col("shared_rhythm")) / (
        expected + _SEASONALITY_PRIOR
    )
    weighted_volume = F.sum(weight * volume).over(type_window)
    growth = (
        weighted_volume * _relative_slope(type_window)
        + _GROWTH_PRIOR * col("shared_growth")
    ) / (weighted_volume + _GROWTH_PRIOR)
    trend = _weighted_mean(col("level"), type_window) * (
        1 + growth * (day - _weighted_mean(day, type_window))
    )
    return (
        daily_volumes.groupBy("event_type")
        .agg(
            map_from_entries(collect_list(struct(day, volume))).alias("by_day"),
            F.min(day).alias("first"),
        )
        .filter(col("first") < 0)
        .withColumn("calendar", calendar)
        .select("event_type", "by_day", inline("calendar"))
        .withColumn("volume", coalesce(try_element_at("by_day", day), lit(0)))
        .drop("by_day")
        .withColumn("rhythm", seasonality)
        .withColumn("level", try_divide(volume, "rhythm"))
        .withColumn(
            "baseline",
            avg(when(day.between(-_BASELINE_DAYS, -1), volume)).over(type_window),
        )
        .withColumn("forecast", greatest(trend * col("rhythm"), lit(0.0)))
        .filter(day >= 0)
        .withColumn("event_date", date_add(lit(cutoff), day))
        .select(
            "event_type", "event_date", volume.alias("actual"), "baseline", "forecast"
        )
    )


def _build_calendar_features(
    daily_volumes: DataFrame, half_life_days: float
) -> DataFrame:
    """Return the ``weight`` and the global seasonality and growth for each day with events or near the cutoff."""
    day = col("day")
    total = col("total")
    global_window = Window.partitionBy()
    date_spine = daily_volumes.sparkSession.range(
        -_BASELINE_DAYS, 7, numPartitions=1
    ).select(col("id").cast("int"), lit(0))
    past_total = when((day < 0) & (total > 0), total)
    nearby_weeks_window = (
        Window.partitionBy("weekday")
        .orderBy(day)
        .rangeBetween(-_BASELINE_DAYS, _BASELINE_DAYS)
    )
    nearby_totals = sort_array(collect_list(past_total).over(nearby_weeks_window))
    is_usable = past_total >= get(nearby_totals, shiftright(size(nearby_totals), 1)) / 2
    age_days = F.max(when(col("is_usable"), day)).over(global_window) - day
    seasonality = try_divide(
        _weighted_mean(total, Window.partitionBy("weekday")),
        _weighted_mean(total, global_window),
    )
    return (
        daily_volumes.select(day, "volume")
        .union(date_spine)
        .groupBy(day, pmod(day, lit(7)).alias("weekday"))
        .agg(F.sum("volume").alias("total"))
        .withColumn("is_usable", is_usable)
        .withColumn(
            "weight",
            when(col("is_usable"), F.pow(0.5, age_days / half_life_days)).otherwise(
                0.0
            ),
        )
        .withColumn("shared_rhythm", coalesce(seasonality, lit(1.0)))
        .withColumn("level", total / col("shared_rhythm"))
        .select(
            day,
            "weekday",
            "weight",
            "shared_rhythm",
            _relative_slope(global_window).alias("shared_growth"),
        )
    )


def _weighted_mean(value: Column, window: WindowSpec) -> Column:
    return try_divide(
        F.sum(col("weight") * value).over(window), F.sum("weight").over(window)
    )


def _relative_slope(window: WindowSpec) -> Column:
    """Return the weighted least-squares slope of ``level`` by day, relative to its mean, or 0 with too few days."""
    day = col("day").cast("double")
    level = col("level")
    covariance = _weighted_mean(day * level, window) - _weighted_mean(
        day, window
    ) * _weighted_mean(level, window)
    variance = _weighted_mean(day * day, window) - F.pow(_weighted_mean(day, window), 2)
    return coalesce(
        when(
            variance >= 1,
            try_divide(covariance, variance * _weighted_mean(level, window)),
        ),
        lit(0.0),
    )


def forecast_watchers(events: DataFrame, cutoff: date) -> DataFrame:
    """Forecast each watched repository's distinct watchers for the week starting at ``cutoff``.

    Spikes decay quickly, so the model regresses on both a repository's trimmed mean (its last six
    weeks, excluding the highest and lowest) and its last week. It is trained on every week before
    the cutoff for which the table has watch events in each of the six preceding weeks.
    """
    weekly_watchers = materialize(
        filter_before(
            filter_watch_events(events, "actor_id", "repo_id"),
            cutoff + timedelta(days=7),
        )
        .groupBy("repo_id", floor(_days_since_cutoff(cutoff) / 7).alias("week"))
        .agg(count_distinct("actor_id").alias("watchers"))
    )
    repos = weekly_watchers.groupBy("repo_id").agg(
        map_from_entries(collect_list(struct("week", "watchers"))).alias("by_week"),
        F.min("week").alias("first_week"),
    )
    observed_weeks = {
        week
        for (week,) in weekly_watchers.filter("week < 0")
        .select("week")
        .distinct()
        .collect()
    }
    training_data = _build_weekly_features(
        repos,
        [
            week
            for week in observed_weeks
            if observed_weeks.issuperset(range(week - _LAG_WEEKS, week))
        ],
    )
    trimmed_mean = col("steady")
    last_week = col("last_week")
    prediction = fit_linear_regression(
        training_data, [trimmed_mean, last_week], col("actual"), fallback=last_week
    )
    return _build_weekly_features(repos, [0]).select(
        "repo_id",
        "last_week",
        "actual",
        greatest(prediction, lit(0.0)).alias("predicted"),
    )


def _build_weekly_features(repos: DataFrame, target_weeks: list[int]) -> DataFrame:
    """For each target week, build lag features and actual watcher counts for the repositories watched before it."""

    def get_watcher_count(week: Column) -> Column:
        return coalesce(try_element_at("by_week", week.cast("long")), lit(0))

    target_week = col("target")
    sorted_lags = sort_array(
        array(
            *[get_watcher_count(target_week - lag) for lag in range(1, _LAG_WEEKS + 1)]
        )
    )
    trimmed_lags = [col("lags")[rank] for rank in range(1, _LAG_WEEKS - 1)]
    return (
        repos.withColumn("target", explode(lit(target_weeks).cast("array<int>")))
        .filter(col("first_week") < target_week)
        .withColumns(
            {
                "lags": sorted_lags,
                "last_week": get_watcher_count(target_week - 1),
                "actual": get_watcher_count(target_week),
            }
        )
        .withColumn("steady", sum(trimmed_lags) / len(trimmed_lags))
    )
