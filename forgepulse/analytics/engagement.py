"""Engagement metrics: active actors, retention, streaks and activity distribution.

Events are aggregated to one row per actor and day or week before any window function runs. This
limits skew, as even the busiest actor's partition is bounded by the number of days or weeks.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    explode,
    inline,
    lead,
    least,
    lit,
    make_interval,
    map_from_entries,
    posexplode,
    row_number,
    sequence,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
)

from forgepulse.functions import utc
from forgepulse.functions.events import event_date
from forgepulse.operators.filters import filter_not_null, exclude_bots
from forgepulse.operators.joins import lookup_join
from forgepulse.operators.ranking import order_by_count_desc, top_n_rows
from forgepulse.sources.scratch import materialize

_ACTIVITY_WINDOW_DAYS = {"active_7d": 7, "active_30d": 30}


def daily_engagement(events: DataFrame) -> DataFrame:
    """Compute exact daily, weekly and monthly active actors for every day, plus new actors and stickiness.

    Each active day emits a +1 delta for a rolling window, then a -1 when the window expires or on the
    actor's next active day, whichever comes first. Rolling counts are running sums of these deltas,
    which avoids exploding each row across every day of the window.
    """
    count_columns = ["event_count", "active_actors", "new_actors"]

    def build_delta(day: Column, **values: Column | int) -> Column:
        fields = [
            lit(values.get(name, 0)).cast("long").alias(name)
            for name in [*count_columns, *_ACTIVITY_WINDOW_DAYS]
        ]
        return struct(day.alias("event_date"), *fields)

    window_increments = dict.fromkeys(_ACTIVITY_WINDOW_DAYS, 1)
    deltas = [
        build_delta(
            col("event_date"),
            event_count=col("count"),
            active_actors=1,
            new_actors=col("is_new"),
            **window_increments,
        ),
        *[
            build_delta(least(date_add("event_date", days), "next"), **{name: -1})
            for name, days in _ACTIVITY_WINDOW_DAYS.items()
        ],
    ]
    actor_window = Window.partitionBy("actor_id").orderBy("event_date")
    daily_deltas = (
        filter_not_null(events, "actor_id", "created_at")
        .groupBy("actor_id", event_date())
        .count()
        .withColumns(
            {
                "is_new": row_number().over(actor_window) == 1,
                "next": lead("event_date").over(actor_window),
            }
        )
        .select(inline(array(*deltas)))
        .groupBy(col("event_date").alias("changed_on"))
        .agg(
            *[
                F.sum(name).alias(name)
                for name in [*count_columns, *_ACTIVITY_WINDOW_DAYS]
            ]
        )
    )
    date_window = Window.orderBy("changed_on")
    last_active_day = F.max(when(col("active_actors") > 0, col("changed_on"))).over(
        Window.partitionBy()
    )
    is_change_date = col("event_date") == col("changed_on")
    return (
        daily_deltas.withColumns(
            {name: F.sum(name).over(date_window) for name in _ACTIVITY_WINDOW_DAYS}
        )
        .withColumn(
            "until",
            least(date_sub(lead("changed_on").over(date_window), 1), last_active_day),
        )
        .filter(col("changed_on") <= col("until"))
        .withColumn("event_date", explode(sequence("changed_on", "until")))
        .select(
            "event_date",
            *[
                when(is_change_date, col(name)).otherwise(0).alias(name)
                for name in count_columns
            ],
            *_ACTIVITY_WINDOW_DAYS,
        )
        .withColumn("events_per_actor", try_divide("event_count", "active_actors"))
        .withColumn("stickiness", try_divide("active_actors", "active_30d"))
    )


def retention_cohorts(events: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of actors grouped by their first active week."""
    cohort_activity = (
        filter_not_null(events, "actor_id", "created_at")
        .select("actor_id", utc.week_start("created_at").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("actor_id")))
        .groupBy("cohort_week", "week")
        .count()
    )
    weeks = sequence("cohort_week", "last_week", make_interval(weeks=lit(1)))
    return (
        cohort_activity.groupBy("cohort_week")
        .agg(
            map_from_entries(collect_list(struct("week", "count"))).alias("by_week"),
            F.max("week").alias("last_week"),
        )
        .withColumn("last_week", F.max("last_week").over(Window.partitionBy()))
        .select(
            "cohort_week", "by_week", posexplode(weeks).alias("week_offset", "week")
        )
        .select(
            "cohort_week",
            "week_offset",
            try_element_at("by_week", "cohort_week").alias("cohort_size"),
            coalesce(try_element_at("by_week", "week"), lit(0)).alias("active_actors"),
        )
        .withColumn("retention", col("active_actors") / col("cohort_size"))
    )


def streaks(events: DataFrame, as_of: date) -> DataFrame:
    """Summarise each actor's streaks of consecutive active days: count, longest and current on ``as_of``."""
    # Gaps and islands: the date minus its row number is constant within a streak.
    streak_key = date_sub(
        "event_date",
        row_number().over(Window.partitionBy("actor_id").orderBy("event_date")),
    )
    longest_streak = F.min(struct(-col("days"), "start"))
    current_days = when(
        lit(as_of).between(col("start"), col("end")), datediff(lit(as_of), "start") + 1
    )
    return (
        filter_not_null(events, "actor_id", "created_at")
        .select("actor_id", event_date())
        .distinct()
        .withColumn("run", streak_key)
        .groupBy("actor_id", "run")
        .agg(
            F.min("event_date").alias("start"),
            F.max("event_date").alias("end"),
            count("*").alias("days"),
        )
        .groupBy("actor_id")
        .agg(
            count("*").alias("streak_count"),
            F.max("days").alias("longest_days"),
            longest_streak["start"].alias("longest_start"),
            F.max(current_days.otherwise(0)).cast("long").alias("current_days"),
        )
    )


def top_developers(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return each week's top non-bot actors by distinct event count, computing details only for those actors."""
    key_columns = ["week_start", "actor_id"]
    valid_events = filter_not_null(
        events, "actor_id", "event_id", "created_at"
    ).withColumn("week_start", utc.week_start("created_at"))
    weekly_counts = exclude_bots(
        valid_events.groupBy(*key_columns).agg(
            count_distinct("event_id").alias("event_count")
        ),
        events,
    )
    top_actors = materialize(
        top_n_rows(
            weekly_counts,
            limit,
            order_by_count_desc("event_count", "actor_id"),
            within=["week_start"],
        )
    )
    return (
        lookup_join(valid_events, top_actors, key_columns)
        .select(*top_actors.columns, "actor_login", "repo_id", event_date())
        .distinct()
        .groupBy(*top_actors.columns)
        .agg(
            F.max("actor_login").alias("actor_login"),
            count_distinct("repo_id").alias("repo_count"),
            count_distinct("event_date").alias("active_days"),
        )
        .select(
            "week_start",
            "position",
            "actor_id",
            "actor_login",
            "event_count",
            "repo_count",
            "active_days",
        )
    )


def events_per_actor_statistics(events: DataFrame) -> DataFrame:
    """Compute the exact mean, standard deviation, percentiles and Gini coefficient of events per actor, by type.

    Uses a histogram of per-actor counts to avoid sorting individual actors. Actors with equal counts
    share a bin, and a type with n events has at most sqrt(2n) bins.
    """
    histogram = (
        filter_not_null(events, "actor_id")
        .groupBy("event_type", "actor_id")
        .agg(count("*").alias("value"))
        .groupBy("event_type", "value")
        .agg(count("*").alias("actors"))
    )
    value, frequency, last_rank, n, total = map(
        col, ("value", "actors", "last_rank", "actor_count", "event_count")
    )
    type_window = Window.partitionBy("event_type")
    # Closed-form sum of the Gini weights 2i - n - 1 over the ranks i in a bin.
    gini_weight = frequency.cast("decimal(18,0)") * (2 * last_rank - frequency - n)
    return (
        histogram.withColumns(
            {
                "last_rank": F.sum(frequency).over(type_window.orderBy(value)),
                "actor_count": F.sum(frequency).over(type_window),
                "event_count": F.sum(frequency * value).over(type_window),
            }
        )
        .groupBy("event_type", n, total)
        .agg(
            (total / n).alias("mean_events"),
            sqrt(try_divide(F.sum(frequency * (value - total / n) ** 2), n - 1)).alias(
                "sd_events"
            ),
            *[
                F.min(when(100 * last_rank >= percentile * n, value)).alias(
                    f"p{percentile}"
                )
                for percentile in (50, 90, 99)
            ],
            F.max(value).alias("max_events"),
            (F.sum(gini_weight * value).cast("double") / n / total).alias("gini"),
        )
    )
