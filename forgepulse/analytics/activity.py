"""Event volume by type, actor and repository. Input rows are not deduplicated."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    explode,
    first,
    floor,
    inline,
    lag,
    lit,
    row_number,
    struct,
    try_divide,
    weekday,
    when,
)

from forgepulse.functions import utc
from forgepulse.functions.events import event_date, has_bot_login
from forgepulse.operators.filters import filter_not_null
from forgepulse.operators.periods import Period, filter_since, filter_by_period
from forgepulse.operators.ranking import order_by_count_desc, top_n_rows

DEFAULT_TOP_N = 10

# The ranked panels of the activity page and the columns they group by.
PANEL_COLUMNS = {"types": "event_type", "actors": "actor_login", "repos": "repo_name"}


def type_distribution(events: DataFrame, period: Period) -> DataFrame:
    """Rank event types in a period by descending count. Also provides the type selector's options."""
    return _rank_types(filter_by_period(events, period).groupBy("event_type").count())


def top_by_event_count(
    events: DataFrame, period: Period, column: str, limit: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top values of a column, such as logins or repository names, by event count in a period."""
    counts = filter_by_period(events, period).groupBy(column).count()
    return top_n_rows(counts, limit, order_by_count_desc("count", column)).select(
        "position", column, "count"
    )


def daily_trend(
    events: DataFrame, period: Period, event_type: str | None = None
) -> DataFrame:
    """Count events per day in a period, optionally filtered by type. Days without events are omitted."""
    if event_type is not None:
        events = events.filter(col("event_type") == event_type)
    return (
        filter_by_period(events, period)
        .groupBy(event_date())
        .count()
        .orderBy("event_date")
    )


def daily_type_counts(events: DataFrame) -> DataFrame:
    return (
        filter_not_null(events, "created_at")
        .groupBy(event_date(), "event_type")
        .count()
    )


def daily_panel_counts(
    events: DataFrame, panels: tuple[str, ...] = tuple(PANEL_COLUMNS)
) -> DataFrame:
    """Count events per day, ``panel`` and ``label`` for multiple panels in one pass."""
    labelled = filter_not_null(events, "created_at").select(
        event_date(), _explode_panel_labels(panels)
    )
    return labelled.groupBy("event_date", "panel", "label").count()


def build_activity_panels(
    events: DataFrame, period: Period, event_type: str | None = None
) -> DataFrame:
    """Build the five activity page panels as rows of ``panel``, ``position``, ``label`` and ``count``.

    The ``type_daily`` panel is filtered to ``event_type``, defaulting to the period's most frequent type.
    """
    labelled = filter_by_period(events, period).select(
        event_date(), _explode_panel_labels(PANEL_COLUMNS)
    )
    return _aggregate_panels(labelled, count("*"), event_type)


def build_summary_panels(
    summary: DataFrame, period: Period, event_type: str | None = None
) -> DataFrame:
    """Build all activity panels except ``actors`` from the daily summary instead of the events."""
    period_summary = summary.filter(col("event_date").between(period.start, period.end))
    return _aggregate_panels(
        period_summary.select("*", _explode_panel_labels(("types", "repos"))),
        F.sum("event_count"),
        event_type,
    )


def stack_panels(counts: DataFrame, page_keys: Sequence[str] = ()) -> DataFrame:
    """Build long-format panels per ``page_keys`` group from its top-N rows and type counts by ``event_date``.

    ``counts`` must also include each page's ``chosen_type``; null selects the most frequent type.
    """
    panel, label = col("panel"), col("label")
    total = F.sum("count").over(Window.partitionBy(*page_keys, "panel", "label"))
    top_label = first(label).over(
        Window.partitionBy(*page_keys, "panel").orderBy(
            *order_by_count_desc("total", "label")
        )
    )
    is_type_panel = panel == "types"
    target_panels = array(
        panel,
        when(is_type_panel, "daily"),
        when(is_type_panel & (label == col("chosen_type")), "type_daily"),
    )
    is_ranked = panel.isin(*PANEL_COLUMNS)
    rank_window = Window.partitionBy(*page_keys, "panel").orderBy(
        when(is_ranked, col("count")).desc(), label.asc_nulls_last()
    )
    return (
        counts.withColumn("total", total)
        .withColumn("chosen_type", coalesce("chosen_type", top_label))
        .withColumn("panel", explode(array_compact(target_panels)))
        .groupBy(
            *page_keys,
            "panel",
            when(is_ranked, label)
            .otherwise(col("event_date").cast("string"))
            .alias("label"),
        )
        .agg(F.sum("count").alias("count"))
        .select(
            *page_keys,
            "panel",
            row_number().over(rank_window).alias("position"),
            "label",
            "count",
        )
    )


def _explode_panel_labels(panels: Iterable[str]) -> Column:
    labels = [
        struct(lit(panel).alias("panel"), col(PANEL_COLUMNS[panel]).alias("label"))
        for panel in panels
    ]
    return inline(array(*labels))


def _aggregate_panels(
    labelled: DataFrame, count_expr: Column, event_type: str | None
) -> DataFrame:
    """Aggregate all panels in one pass. Each (day, type) is its own ranking group, so top-N never drops it."""
    day_type_key = when(col("panel") == "types", struct("event_date", "label")).alias(
        "own_day"
    )
    counts = labelled.groupBy("panel", "label", day_type_key).agg(
        count_expr.alias("count")
    )
    top_counts = top_n_rows(
        counts,
        DEFAULT_TOP_N,
        order_by_count_desc("count", "label"),
        within=["panel", "own_day"],
    ).coalesce(1)
    return stack_panels(
        top_counts.select(
            "*",
            "own_day.event_date",
            lit(event_type).cast("string").alias("chosen_type"),
        )
    )


def _rank_types(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "position",
        row_number().over(Window.orderBy(*order_by_count_desc("count", "event_type"))),
    )


def recent_repo_activity(
    events: DataFrame, as_of: datetime, days: int = 30
) -> DataFrame:
    """Count non-null event ids per repository id and name, from ``days`` days before ``as_of`` onwards."""
    recent_events = filter_since(events, utc.ensure_utc(as_of) - timedelta(days=days))
    return recent_events.groupBy("repo_id", "repo_name").agg(
        count("event_id").alias("event_count")
    )


def calendar_rollup(events: DataFrame) -> DataFrame:
    """Count events, actors and repositories per day, week and month, by type and in total, with event growth."""
    totals = (
        _period_counts(events)
        .groupBy("grain", "period_start", "all_types", "event_type")
        .agg(
            F.sum(_value_for_side("actor", "rows")).alias("event_count"),
            F.sum(_value_for_side("actor", "ids")).alias("actor_count"),
            F.sum(_value_for_side("repo", "ids")).alias("repo_count"),
        )
    )
    period_window = Window.partitionBy("grain", "all_types", "event_type").orderBy(
        "period_start"
    )
    previous_day = date_sub("period_start", 1)
    previous_period_start = coalesce(
        *[
            when(col("grain") == g, utc.period_start(previous_day, g))
            for g in utc.GRAINS
        ]
    )
    previous_count = when(
        lag("period_start").over(period_window) == previous_period_start,
        lag("event_count").over(period_window),
    )
    return totals.withColumn(
        "previous_count", coalesce(previous_count, lit(0))
    ).withColumn(
        "growth",
        try_divide(col("event_count") - col("previous_count"), "previous_count"),
    )


def _period_counts(events: DataFrame) -> DataFrame:
    """Compute additive partial counts of ``rows`` and distinct ``ids`` per period and ``side`` (actor or repo).

    An id is counted only on the first day it appears in a period. This makes distinct counts
    additive, so all six rollups can be derived from one row per id, day and type.
    """
    side_structs = [
        struct(lit(side).alias("side"), col(f"{side}_id").alias("id"))
        for side in ("actor", "repo")
    ]
    day = col("event_date")
    last_seen_columns = {
        "seen": lag(day).over(Window.partitionBy("side", "id").orderBy(day)),
        "seen_with_type": lag(day).over(
            Window.partitionBy("side", "id", "event_type").orderBy(day)
        ),
    }

    def build_partial_count(grain: str, all_types: bool) -> Column:
        start = utc.period_start(day, grain)
        last_seen = col("seen" if all_types else "seen_with_type")
        return struct(
            lit(grain).alias("grain"),
            start.alias("period_start"),
            lit(all_types).alias("all_types"),
            when(lit(not all_types), col("event_type")).alias("event_type"),
            count_if(
                col("id").isNotNull() & (last_seen.isNull() | (last_seen < start))
            ).alias("ids"),
        )

    partial_counts = array(
        *[
            build_partial_count(grain, all_types)
            for grain in utc.GRAINS
            for all_types in (False, True)
        ]
    )
    return (
        filter_not_null(events, "created_at")
        .select(event_date(), "event_type", inline(array(*side_structs)))
        .groupBy("side", "id", "event_date", "event_type")
        .count()
        .withColumns(last_seen_columns)
        .groupBy("side", "event_date", "event_type")
        .agg(F.sum("count").alias("rows"), partial_counts.alias("parts"))
        .select("side", "rows", inline("parts"))
    )


def _value_for_side(side: str, column: str) -> Column:
    return when(col("side") == side, col(column))


def weekly_rhythm(events: DataFrame) -> DataFrame:
    """Count events and actors for every weekday (Monday is 1) and hour, split into bots and non-bots."""
    hours_in_week = 7 * 24
    hour_of_week = weekday(utc.date_of("created_at")) * 24 + utc.hour_of_day(
        "created_at"
    )
    cell_index = hour_of_week + when(has_bot_login(), hours_in_week).otherwise(0)
    counts = (
        filter_not_null(events, "created_at")
        .groupBy(cell_index.cast("long").alias("cell"))
        .agg(
            count("*").alias("event_count"),
            count_distinct("actor_id").alias("actor_count"),
        )
    )
    grid = events.sparkSession.range(2 * hours_in_week, numPartitions=1).toDF("cell")
    return (
        grid.join(counts, "cell", "left")
        .fillna(0)
        .select(
            when(col("cell") >= hours_in_week, "bot")
            .otherwise("other")
            .alias("actor_kind"),
            (floor(col("cell") % hours_in_week / 24) + 1).cast("int").alias("weekday"),
            (col("cell") % 24).cast("int").alias("hour_of_day"),
            "event_count",
            "actor_count",
        )
        .withColumn(
            "share",
            try_divide(
                "event_count",
                F.sum("event_count").over(Window.partitionBy("actor_kind")),
            ),
        )
    )
