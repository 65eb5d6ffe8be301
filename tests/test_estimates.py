"""Tests that compare approximate aggregates and samples with exact results computed in plain Python."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict, namedtuple
from datetime import date, timedelta

import pytest

from forgepulse.analytics import estimates
from forgepulse.queries import estimated
from forgepulse.schemas import EVENT_COLUMNS
from forgepulse.sources import snapshot
from tests.support import collect_multiset, make_df, collect_rows

Event = namedtuple("Event", EVENT_COLUMNS)


@pytest.fixture(scope="module", params=["sample", "awkward"])
def folder(request) -> str:
    return request.getfixturevalue(f"{request.param}_snapshot")


@pytest.fixture(scope="module")
def events(spark, folder) -> list[Event]:
    return [Event(*row) for row in collect_rows(snapshot.read_events(spark, folder))]


def get_week_start(day: date) -> date:
    return day - timedelta(days=day.weekday())


def approx_distinct_count(ids):
    exact_count = len(set(ids) - {None})
    return pytest.approx(exact_count, rel=0.05, abs=2 if exact_count else 0)


def test_distinct_counts_by_calendar_period(spark, folder, events):
    events_by_period = defaultdict(list)
    for row in filter(lambda row: row.created_at, events):
        day = row.created_at.date()
        for period in (
            ("day", day),
            ("week", get_week_start(day)),
            ("month", day.replace(day=1)),
        ):
            events_by_period[period].append(row)
    assert sorted(collect_rows(estimated.approx_active_actors(spark, folder))) == [
        (
            *period,
            len(rows),
            approx_distinct_count(r.actor_id for r in rows),
            approx_distinct_count(r.repo_id for r in rows),
        )
        for period, rows in sorted(events_by_period.items())
    ]


def test_distinct_actors_and_watchers_by_requested_period(spark, folder, events):
    expected = []
    for request_id, today, start, end, _ in sorted(
        collect_rows(snapshot.read(spark, folder, "dashboard_requests"))
    ):
        start, end = start or today.replace(day=1), end or today
        rows = [
            row
            for row in events
            if row.created_at and start <= row.created_at.date() <= end
        ]
        watcher_count = approx_distinct_count(
            row.actor_id for row in rows if row.event_type == "WatchEvent"
        )
        expected.append(
            (
                request_id,
                start,
                end,
                approx_distinct_count(row.actor_id for row in rows),
                watcher_count,
            )
        )
    assert (
        sorted(collect_rows(estimated.approx_request_reach(spark, folder))) == expected
    )


def assert_heavy_hitters(actual: list[tuple], dimension: str, values: list) -> None:
    exact_counts = Counter(value for value in values if value is not None)
    total = exact_counts.total()
    estimates_by_label = {
        label: (count, reported_total)
        for row_dimension, label, count, reported_total in actual
        if row_dimension == dimension
    }
    assert {
        label for label, count in exact_counts.items() if count >= 0.002 * total
    } <= estimates_by_label.keys()
    for label, (count, reported_total) in estimates_by_label.items():
        assert reported_total == total
        assert exact_counts[label] >= 0.001 * total >= abs(count - exact_counts[label])


def test_heavy_hitters(spark, folder, events):
    actual = collect_rows(estimated.approx_heavy_hitters(spark, folder))
    assert_heavy_hitters(actual, "actor", [row.actor_login for row in events])
    assert_heavy_hitters(actual, "repo", [row.repo_name for row in events])


def test_heavy_hitters_when_cardinality_far_exceeds_sketch_capacity(spark, monkeypatch):
    monkeypatch.setattr(estimates, "_TASKS_PER_LANE", 2)
    logins = [f"rare{n}" if n % 3 else "hot" for n in range(150_000)]
    logins += ["just in"] * 302 + ["just out"] * 149 + [None] * 999
    events_df = make_df(
        spark,
        [(login, None) for login in logins],
        "actor_login string, repo_name string",
    ).repartition(3)
    assert_heavy_hitters(
        collect_rows(estimates.heavy_hitters(events_df)), "actor", logins
    )


def test_weekly_quantiles(spark, folder, events):
    counts_by_week = defaultdict(Counter)
    for row in events:
        if row.created_at and row.repo_id is not None:
            counts_by_week[get_week_start(row.created_at.date())][row.repo_id] += 1
    actual = collect_rows(estimated.approx_activity_quantiles(spark, folder))
    assert sorted(row[:2] for row in actual) == sorted(
        (week, len(counts_by_repo)) for week, counts_by_repo in counts_by_week.items()
    )
    for week, repo_count, *quantile_estimates in actual:
        sorted_counts = sorted(counts_by_week[week].values())
        rank_tolerance = 0.002 * repo_count + 1
        for quantile, value in zip((0.5, 0.9, 0.99), quantile_estimates):
            assert value in sorted_counts
            assert (
                bisect_left(sorted_counts, value) + 1 - rank_tolerance
                <= quantile * repo_count
                <= bisect_right(sorted_counts, value) + rank_tolerance
            )


def test_stratified_sample_contains_ten_percent_of_each_event_type(
    spark, folder, events
):
    sample = collect_multiset(estimated.stratified_event_sample(spark, folder))
    population = set(events)
    assert sample <= Counter(population)
    counts_by_type = Counter(row.event_type for row in population)
    assert Counter(Event(*row).event_type for row in sample) == {
        event_type: math.ceil(n / 10) for event_type, n in counts_by_type.items()
    }
