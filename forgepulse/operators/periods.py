"""Time-based event filters: inclusive date periods, rolling windows, and multiple periods at once."""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime
from functools import reduce
from itertools import accumulate, chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    explode,
    expr,
    lit,
    sequence,
    timestamp_seconds,
    trunc,
    unix_date,
)

from forgepulse.functions import utc

PERIOD_COLUMNS = ("period_start", "period_end")

_MAX_RANGES = 32


@dataclass(frozen=True)
class Period:
    """An inclusive range of UTC dates; empty if ``start`` is after ``end``."""

    start: date
    end: date

    @classmethod
    def requested(
        cls, today: date, start: date | None = None, end: date | None = None
    ) -> Period:
        """Create a period, defaulting missing bounds to month-to-date."""
        return cls(start or today.replace(day=1), end or today)


def filter_by_period(events: DataFrame, period: Period) -> DataFrame:
    """Filter events to a period. The bounds are pushed down to the scan and prune date partitions."""
    if "event_date" in events.columns:
        events = events.filter(col("event_date").between(period.start, period.end))
    created_at = col("created_at")
    return events.filter(
        (created_at >= utc.day_start(period.start))
        & (created_at < utc.day_start(period.end, days_later=1))
    )


def filter_by_periods(events: DataFrame, periods: DataFrame) -> DataFrame:
    """Filter events to the union of ``periods``, merged into a few ranges that are pushed down to the scan.

    The number of ranges is capped, so events in the shortest gaps between periods may be included.
    """
    start, end = (unix_date(name) for name in PERIOD_COLUMNS)
    intervals = sorted(
        periods.filter(start <= end).groupBy(start).agg(F.max(end)).collect()
    )
    if not intervals:
        return events.limit(0)
    running_max_ends = list(accumulate((last for _, last in intervals), max))
    gaps = [
        (last, first)
        for last, (first, _) in zip(running_max_ends, intervals[1:])
        if first > last + 1
    ]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
    )
    boundaries = [
        intervals[0][0],
        *chain.from_iterable(widest_gaps),
        running_max_ends[-1],
    ]
    ranges = list(zip(boundaries[::2], boundaries[1::2]))

    def in_any_range(column: str, day_start: Callable[[int], Column]) -> Column:
        predicates = [
            (col(column) >= day_start(first)) & (col(column) < day_start(last + 1))
            for first, last in ranges
        ]
        return reduce(operator.or_, predicates)

    if "event_date" in events.columns:
        events = events.filter(
            in_any_range("event_date", lambda day: date_from_unix_date(lit(day)))
        )
    return events.filter(
        in_any_range(
            "created_at", lambda day: timestamp_seconds(lit(day * utc.SECONDS_PER_DAY))
        )
    )


def filter_by_days(events: DataFrame, days: list[int]) -> DataFrame:
    """Filter events to the given dates, expressed as days since the epoch (``unix_date``)."""
    start, end = (
        timestamp_seconds(lit(day * utc.SECONDS_PER_DAY))
        for day in (min(days, default=0), max(days, default=0) + 1)
    )
    day = (
        unix_date("event_date")
        if "event_date" in events.columns
        else utc.time_bucket("created_at", utc.SECONDS_PER_DAY)
    )
    return events.filter(
        (col("created_at") >= start) & (col("created_at") < end) & day.isin(days)
    )


def filter_before(events: DataFrame, day: date) -> DataFrame:
    """Keep events dated before ``day``."""
    if "event_date" in events.columns:
        events = events.filter(col("event_date") < day)
    return events.filter(col("created_at") < utc.day_start(day))


def filter_since(events: DataFrame, start_time: datetime) -> DataFrame:
    """Keep events created at or after ``start_time``."""
    if "event_date" in events.columns:
        events = events.filter(col("event_date") >= utc.ensure_utc(start_time).date())
    return events.filter(col("created_at") >= utc.timestamp_literal(start_time))


def with_requested_period(requests: DataFrame) -> DataFrame:
    """Add the period columns to dashboard requests, using the same defaults as ``Period.requested``."""
    return requests.withColumns(
        {
            "period_start": coalesce("start_date", trunc("asked_on", "month")),
            "period_end": coalesce("end_date", "asked_on"),
        }
    )


def join_periods(df: DataFrame, periods: DataFrame) -> DataFrame:
    """Join each row to the periods that contain its ``event_date``.

    Periods are exploded by month, which turns the range join into an equi-join.
    """
    months = sequence(
        trunc("period_start", "month"), col("period_end"), expr("INTERVAL 1 MONTH")
    )
    periods_by_month = periods.filter(
        col("period_start") <= col("period_end")
    ).withColumn("_month", explode(months))
    return (
        df.withColumn("_month", trunc("event_date", "month"))
        .join(periods_by_month, "_month")
        .filter(col("event_date").between(col("period_start"), col("period_end")))
        .drop("_month")
    )
