"""Boundary-value tests for reports on small inputs. All expected values are calculated by hand."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime, timedelta
from itertools import count
from random import Random
from statistics import median

import pytest

from forgepulse import schemas
from forgepulse.analytics import (
    activity,
    behaviour,
    engagement,
    names,
    network,
    payloads,
    popularity,
    repositories,
    table_health,
)
from forgepulse.operators.periods import Period
from forgepulse.operators.ranking import exact_medians
from tests.support import (
    collect_multiset,
    make_event,
    make_df,
    make_landed_event,
    collect_rows,
)

MONDAY = datetime(2025, 3, 3)


def time_after_monday(seconds: float = 0, **timedelta_kwargs: int) -> datetime:
    return MONDAY + timedelta(seconds=seconds, **timedelta_kwargs)


def test_session_continues_after_gap_of_exactly_30_minutes(spark):
    rows = [
        make_event(n, repo=n % 2, time=time_after_monday(seconds))
        for n, seconds in enumerate([-1, 1799, 1799, 3600, 5400])
    ]
    rows += [
        rows[0],
        make_event(9, "WatchEvent", repo=None, time=time_after_monday(5400)),
    ]
    assert sorted(collect_rows(behaviour.sessions(make_df(spark, rows)))) == [
        (1, time_after_monday(-1), time_after_monday(1799), 3, 0, 2),
        (1, time_after_monday(3600), time_after_monday(5400), 3, 1, 2),
    ]


def test_count_exactly_three_stddevs_above_mean_is_not_a_spike(spark):
    # Seven days of 4 and seven of 0 have a mean of 2 and a standard deviation of 2, so the threshold is 8.
    daily_counts_by_repo = {
        1: [4, 0] * 7 + [8],
        2: [4, 0] * 7 + [9],
        3: [0] * 14 + [4],
        4: [0] * 14 + [5],
        5: [0] * 13 + [50],
    }
    rows = [
        make_event(kind="WatchEvent", repo=repo, time=time_after_monday(days=day))
        for repo, daily_counts in daily_counts_by_repo.items()
        for day, watch_count in enumerate(daily_counts)
        for _ in range(watch_count)
    ]
    actual = sorted(collect_rows(popularity.spikes(make_df(spark, rows))))
    assert actual == [
        ("team/r2", date(2025, 3, 17), 9, 2.0, 2.0),
        ("team/r4", date(2025, 3, 17), 5, 0.0, 0.0),
    ]


def test_funnel_includes_steps_at_exactly_30_days_and_excludes_same_second_steps(spark):
    window_seconds = 30 * 86_400
    offsets_by_actor = {
        1: (window_seconds, window_seconds),
        2: (window_seconds + 1, None),
        3: (0, 5),
        4: (10, window_seconds),
        5: (20, window_seconds + 1),
    }
    rows = [make_event(kind="WatchEvent", actor=2, time=time_after_monday(100))]
    for actor, (fork_offset, pr_offset) in offsets_by_actor.items():
        steps = [
            ("WatchEvent", 0),
            ("ForkEvent", fork_offset),
            ("PullRequestEvent", pr_offset),
        ]
        rows += [
            make_event(kind=event_type, actor=actor, time=time_after_monday(seconds))
            for event_type, seconds in steps
            if seconds is not None
        ]
    assert collect_rows(repositories.contribution_funnel(make_df(spark, rows))) == [
        (1, 5, 3, 1, 864_010.0)
    ]


def test_longest_streak_breaks_ties_by_earliest_start(spark):
    rows = [
        make_event(time=time_after_monday(days=day)) for day in (0, 1, 2, 4, 6, 7, 8)
    ]
    rows += [
        make_event(actor=2, time=time_after_monday(-1, days=7)),
        make_event(actor=2, time=time_after_monday(days=8)),
    ]
    actual = sorted(
        collect_rows(engagement.streaks(make_df(spark, rows), date(2025, 3, 10)))
    )
    assert actual == [(1, 3, 3, date(2025, 3, 3), 2), (2, 2, 1, date(2025, 3, 9), 0)]


def test_percentiles_use_nearest_rank_method(spark):
    # The Gini weights -9, -7, ..., 9 give -25 + 2 * (1 + 3 + 5) + 7 * 4 + 9 * 15 = 156.
    # The squared deviations add up to 168.
    event_counts = [1, 1, 1, 1, 1, 2, 2, 2, 4, 15]
    rows = [
        make_event(actor=actor)
        for actor, event_count in enumerate(event_counts)
        for _ in range(event_count)
    ] + [make_event(kind=None)]
    stats_by_type = {
        row[0]: row[1:]
        for row in collect_rows(
            engagement.events_per_actor_statistics(make_df(spark, rows))
        )
    }
    assert stats_by_type["PushEvent"] == pytest.approx(
        (10, 30, 3.0, (168 / 9) ** 0.5, 1, 4, 15, 15, 0.52)
    )
    assert stats_by_type[None] == (1, 1, 1.0, None, 1, 1, 1, 1, 0.0)


def test_core_contributor_threshold_is_met_at_exactly_half_of_contributions(spark):
    event_ids = count()
    contributions_by_repo = {1: [2, 1, 1], 2: [2, 1, 1, 1], 3: [1, 1, 1, 1]}
    rows = [
        make_event(next(event_ids), actor=actor, repo=repo)
        for repo in contributions_by_repo
        for actor, n in enumerate(contributions_by_repo[repo])
        for _ in range(n)
    ]
    rows += [
        rows[0],
        make_event(kind="WatchEvent", repo=4, time=None),
        make_event(actor=None, repo=4, time=None),
    ]
    assert sorted(collect_rows(repositories.scorecard(make_df(spark, rows)))) == [
        (1, 4, 1, 0, 0, 3, 0.5, 1),
        (2, 5, 1, 0, 0, 4, 0.4, 2),
        (3, 4, 1, 0, 0, 4, 0.25, 2),
        (4, 2, 0, 1, 0, 0, None, 0),
    ]


def test_transitions_order_same_second_events_by_id_then_type(spark):
    events = [
        (2, "a", 0),
        (1, "b", 0),
        (None, "b", 0),
        (None, "B", 0),
        (0, "a", 60),
        (0, "a", 60),
        (5, "a", 70),
    ]
    rows = [
        make_event(event_id, event_type, time=time_after_monday(seconds))
        for event_id, event_type, seconds in events
    ]
    assert sorted(collect_rows(behaviour.type_transitions(make_df(spark, rows)))) == [
        ("B", "b", 1, 1.0, 0.0),
        ("a", "B", 1, 0.5, 0.0),
        ("a", "a", 1, 0.5, 10.0),
        ("b", "a", 2, 1.0, 30.0),
    ]


def test_weeks_start_on_monday_and_growth_uses_previous_calendar_week(spark):
    rows = [make_event(time=time_after_monday(-1))] * 2 + [
        make_event(time=time_after_monday()),
        make_event(kind=None, actor=2, time=time_after_monday(-1, days=7)),
    ]
    weekly_df = activity.calendar_rollup(
        make_df(spark, [*rows, make_event(time=time_after_monday(days=14))])
    ).filter("grain = 'week'")
    columns = (
        "period_start",
        "all_types",
        "event_type",
        "event_count",
        "actor_count",
        "previous_count",
        "growth",
    )
    assert collect_multiset(weekly_df, *columns) == Counter(
        [
            (date(2025, 2, 24), False, "PushEvent", 2, 1, 0, None),
            (date(2025, 2, 24), True, None, 2, 1, 0, None),
            (date(2025, 3, 3), False, "PushEvent", 1, 1, 2, -0.5),
            (date(2025, 3, 3), False, None, 1, 1, 0, None),
            (date(2025, 3, 3), True, None, 2, 2, 2, 0.0),
            (date(2025, 3, 17), False, "PushEvent", 1, 1, 0, None),
            (date(2025, 3, 17), True, None, 1, 1, 0, None),
        ]
    )


def test_hour_with_exactly_half_of_baseline_ids_is_not_flagged_short(spark):
    event_ids, rows = count(), []
    for week, (distinct_count, duplicate_count) in enumerate(
        [(100, 100), (100, 99), (100, 0), (50, 0), (49, 0)]
    ):
        hour_events = [
            make_event(next(event_ids), time=time_after_monday(weeks=week))
            for _ in range(distinct_count)
        ]
        rows += hour_events + hour_events[:duplicate_count]
    actual = sorted(collect_rows(table_health.load_anomalies(make_df(spark, rows))))
    assert actual == [
        (time_after_monday(), 200, 100, 100.0, "repeated"),
        (time_after_monday(weeks=4), 49, 49, 100.0, "short"),
    ]


def test_total_watches_deduplicates_events_keeping_earliest_repo_name(spark):
    rows = [make_event(1, "WatchEvent")] * 3 + [
        make_event(1, "WatchEvent", repo=2, time=time_after_monday())
    ]
    rows += [make_event(None, "WatchEvent")] * 2 + [
        make_event(None, "WatchEvent", actor=2),
        make_event(2),
    ]
    assert collect_rows(popularity.total_watches(make_df(spark, rows))) == [
        ("team/r1", 2),
        ("team/r2", 1),
    ]


def test_reverting_to_previous_login_starts_new_version(spark):
    rows = [
        make_event(actor_login=login, time=time_after_monday(days=day))
        for day, login in enumerate(["a", "a", "b", None, "a"])
    ]
    assert sorted(collect_rows(names.login_history(make_df(spark, rows)))) == [
        (1, 1, "a", time_after_monday(), time_after_monday(days=2)),
        (1, 2, "b", time_after_monday(days=2), time_after_monday(days=4)),
        (1, 3, "a", time_after_monday(days=4), None),
    ]


def test_name_handover_occurs_on_first_use_by_another_repo(spark):
    rows = [
        make_event(repo=repo, repo_name="team/x", time=time_after_monday(days=day))
        for day, repo in enumerate([7, 7, 3, 3])
    ]
    actual = collect_rows(
        names.name_handovers(make_df(spark, [*rows, make_event(repo=7)]))
    )
    assert actual == [
        ("team/x", 7, 3, time_after_monday(days=1), time_after_monday(days=2))
    ]


def test_watch_rings_include_watches_exactly_15_minutes_apart(spark):
    offsets_by_actor = {1: 0, 2: 900, 3: 1800, 4: 2701}
    rows = [
        make_event(
            None, "WatchEvent", actor, repo, time_after_monday(offsets_by_actor[actor])
        )
        for actor in offsets_by_actor
        for repo in (1, 2, 3)
    ]
    rows += [
        make_event(None, "WatchEvent", 5, 3),
        make_event(None, "WatchEvent", 6, 2, actor_login="helper[bot]"),
    ]
    events_df = make_df(spark, rows)
    assert sorted(collect_rows(network.watch_rings(events_df))) == [
        (1, 1, 1, 3),
        (2, 2, 1, 3),
        (3, 1, 1, 3),
    ]
    assert sorted(collect_rows(network.organic_ranking(events_df))) == [
        (1, 3, 2, 3),
        (2, 1, 1, 3),
        (3, 2, 1, 4),
    ]


def test_summary_panels_include_only_dates_within_period(spark):
    rows = [(3, "a", "x", 2), (3, "b", "y", 1), (4, "b", "y", 1), (5, "b", "z", 9)]
    schema = "event_date date, event_type string, repo_name string, event_count bigint"
    summary_df = make_df(
        spark, [(date(2025, 3, day), *rest) for day, *rest in rows], schema
    )
    assert sorted(
        collect_rows(
            activity.build_summary_panels(
                summary_df, Period(date(2025, 3, 3), date(2025, 3, 4))
            )
        )
    ) == [
        *[
            ("daily", 1, "2025-03-03", 3),
            ("daily", 2, "2025-03-04", 1),
            ("repos", 1, "x", 2),
            ("repos", 2, "y", 2),
        ],
        *[
            ("type_daily", 1, "2025-03-03", 2),
            ("types", 1, "a", 2),
            ("types", 2, "b", 2),
        ],
    ]


def test_merge_times_ignore_events_before_pull_request_opened(spark):
    event_ids = count()
    merged_action = (
        '"closed", "pull_request": {"merged": true, "additions": 5, "deletions": 1}'
    )

    def make_pr_event(
        pr_number: object,
        action: str,
        seconds: float,
        event_type: str = "PullRequestEvent",
    ) -> dict:
        return make_landed_event(
            next(event_ids),
            event_type,
            time=time_after_monday(seconds),
            payload=f'{{"number": {pr_number}, "action": {action}}}',
        )

    rows = [
        make_pr_event(1, '"opened"', 10.9),
        make_pr_event(1, merged_action, 9),
        make_pr_event(1, merged_action, 40),
        make_pr_event(1, '"opened"', 20),
    ]
    rows += [
        make_pr_event(1, "null", seconds, "PullRequestReviewEvent")
        for seconds in (9.9, 10.1)
    ]
    rows += [
        make_pr_event(2, '"opened"', 0),
        make_pr_event(2, merged_action, 1),
        make_pr_event(3, '"opened"', 0),
        make_pr_event(3, '"closed"', 5),
    ]
    events_df = make_df(
        spark,
        [
            *rows,
            rows[2],
            make_pr_event('"4"', '"opened"', 0),
            make_pr_event(4.0, '"opened"', 0),
        ],
        schemas.LANDED_EVENT,
    )
    assert sorted(collect_rows(payloads.merge_times(events_df))) == [
        (
            1,
            1,
            time_after_monday(10),
            time_after_monday(10),
            time_after_monday(40),
            30,
            15.5,
        ),
        (1, 2, time_after_monday(), None, time_after_monday(1), 1, 15.5),
        (1, 3, time_after_monday(), None, None, None, 15.5),
    ]
    assert collect_rows(payloads.pull_request_throughput(events_df)) == [
        (1, 6, 3, 1, 0.75, 15, 3)
    ]


def test_commit_is_attributed_to_earliest_push(spark):
    def make_push_event(event_id: int | None, time: datetime | None, ref: str) -> dict:
        commits_json = (
            f'[{{"sha": "a", "message": "in {ref}"}}, {{"sha": "a"}}, {{"sha": 7}}]'
        )
        return make_landed_event(
            event_id,
            "PushEvent",
            time=time,
            payload=f'{{"ref": "{ref}", "commits": {commits_json}}}',
        )

    rows = [
        make_push_event(1, None, "untimed"),
        make_push_event(3, time_after_monday(0.1), "later id"),
        *[make_push_event(2, time_after_monday(0.9), "main")] * 2,
    ]
    commits_df = payloads.commits(
        make_df(
            spark,
            [*rows, make_push_event(None, time_after_monday(), "no id")],
            schemas.LANDED_EVENT,
        )
    )
    assert collect_rows(commits_df) == [
        (1, "a", time_after_monday(), 2, 1, "main", "in main", 3)
    ]


def test_medians_are_exact_across_bucket_boundaries(spark):
    rng = Random(1)
    values_by_group = {
        group: [rng.randrange(-20, 20) for _ in range(1 + group % 12)]
        for group in range(200)
    }
    df = make_df(
        spark,
        [
            (g, value)
            for g, values in values_by_group.items()
            for value in [*values, None]
        ],
        "g int, value long",
    )
    assert dict(collect_rows(exact_medians(df, "g", "value", 2))) == {
        g: median(values) for g, values in values_by_group.items()
    }
