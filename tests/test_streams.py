"""Test that streaming jobs produce the same rows at any batch size and after restarting from a mid-batch failure."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from forgepulse import schemas
from forgepulse.actions import run_concurrently
from forgepulse.functions import hours
from forgepulse.layout import Layout
from forgepulse.plans.event_table import reload_day, get_event_table
from forgepulse.plans.landing import land_archive
from forgepulse.plans.watch_counts import run_hourly
from forgepulse.queries.streams import stream_closed_hour_counts
from forgepulse.sources import lake, snapshot
from forgepulse.sources.table import Table
from forgepulse.streaming import closed_hours, counts, events, feeds
from tests.support import (
    Stopped,
    at,
    collect_multiset,
    deliver,
    make_event,
    make_df,
    land,
    make_landed_event,
    make_archive_line,
    collect_rows,
    write_snapshot,
)

FIRST_HOUR_EVENTS = [
    make_landed_event(1, time="2025-03-20 09:00"),
    make_landed_event(2, time="2025-03-20 09:59", actor=2),
    make_landed_event(None, time=None),
]
SECOND_HOUR_EVENTS = [
    make_landed_event(1, name="team/b", time="2025-03-19 00:00"),
    make_landed_event(3, time="2025-03-20 09:30", actor=3),
    make_landed_event(4, name=None, time="2025-03-21 10:00"),
]


def land_sample_events(layout: Layout) -> None:
    deliver(
        layout,
        "2025-03-31-9",
        [make_archive_line("1"), make_archive_line("1"), make_archive_line("x")],
    )
    deliver(
        layout,
        "2025-03-31-10",
        [make_archive_line("2", time=None), make_archive_line("3")],
    )
    land(layout, "2025-03-20-9", FIRST_HOUR_EVENTS)
    land(layout, "2025-03-21-10", SECOND_HOUR_EVENTS)


def fail_before_first_commit(monkeypatch) -> None:
    """Fail the first micro-batch after it writes all its output but before it is committed to the checkpoint."""
    original_start = feeds.start_batches

    def start_with_failure(stream, checkpoint, process_batch):
        def process_and_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise Stopped

        monkeypatch.setattr(feeds, "start_batches", original_start)
        return original_start(stream, checkpoint, process_and_fail)

    monkeypatch.setattr(feeds, "start_batches", start_with_failure)


def run_with_restart(job, spark, layout, monkeypatch):
    fail_before_first_commit(monkeypatch)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        job(spark, layout, 1)
    return job(spark, layout, 1)


@pytest.mark.parametrize(
    "job",
    [
        events.ingest_archive,
        counts.merge_watch_counts,
        counts.watches_by_event_hour,
        counts.trending_repos,
    ],
)
def test_small_batches_with_restart_match_single_batch(
    spark, layout, tmp_path, monkeypatch, job
):
    baseline_layout = Layout.under(
        str(tmp_path / "undisturbed"), archive=layout.archive, lake=layout.lake
    )
    land_sample_events(layout)
    expected = collect_multiset(job(spark, baseline_layout, 10))
    assert expected
    assert (
        collect_multiset(run_with_restart(job, spark, layout, monkeypatch)) == expected
    )
    assert collect_multiset(job(spark, layout, 1)) == expected


def test_every_row_is_routed_to_exactly_one_output(spark, layout, monkeypatch):
    land_sample_events(layout)
    late_events = run_with_restart(events.route_late_events, spark, layout, monkeypatch)
    assert collect_multiset(late_events, "event_id", "hours_late") == Counter(
        [(1, 58), (3, 25)]
    )
    on_time_events = Table(spark, layout.table_path("timely_events")).read()
    assert collect_multiset(on_time_events, "event_id") == Counter(
        [(1,), (2,), (4,), (None,)]
    )


def test_first_delivery_of_each_event_is_appended_exactly_once(
    spark, layout, monkeypatch
):
    land_sample_events(layout)
    table = get_event_table(spark, layout).replace(make_df(spark, [make_event(4)]))
    appended = run_with_restart(events.append_new_events, spark, layout, monkeypatch)
    assert collect_multiset(appended, "event_id") == Counter([(1,), (2,), (3,)])
    assert collect_multiset(table.read(), "event_id", "repo_name") == Counter(
        [*[(n, "team/a") for n in (1, 2, 3)], (4, "team/r1")]
    )
    assert spark.read.parquet(f"{layout.quarantine}/streamed_events").count() == 1


def test_live_panels_reflect_appends_reloads_and_overwrites(
    spark, layout, tmp_path, monkeypatch
):
    def collect_actor_ranking(panels):
        return sorted(
            collect_rows(
                panels.filter("panel = 'actors'"), "position", "label", "count"
            )
        )

    snapshot_dir = write_snapshot(
        tmp_path / "export",
        activity_events=[make_event(actor=1), make_event(actor=1), make_event(actor=2)],
    )
    table = get_event_table(spark, layout).adopt(
        snapshot.path(snapshot_dir, "activity_events")
    )
    table.append(make_df(spark, [make_event(actor=2), make_event(actor=2)]))
    assert collect_actor_ranking(
        run_with_restart(counts.live_panels, spark, layout, monkeypatch)
    ) == [(1, "user2", 3), (2, "user1", 2)]
    land(
        layout,
        "2025-03-20-12",
        [make_landed_event(1, actor=3), make_landed_event(2, actor=3)],
    )
    for _ in range(2):
        reload_day(spark, layout, date(2025, 3, 20))
        assert collect_actor_ranking(counts.live_panels(spark, layout)) == [
            (1, "user3", 2)
        ]
    table.replace(make_df(spark, [make_event(actor=5, time="2025-03-01 00:00")]))
    assert collect_actor_ranking(counts.live_panels(spark, layout)) == [(1, "user5", 1)]


def test_landed_hours_are_processed_chronologically_at_any_batch_size(
    spark, layout, tmp_path
):
    for hour in range(24):
        lines = [
            make_archive_line(
                str(n), name=f"hour/{hour}", time=f"2025-03-31T{hour:02d}:30:00Z"
            )
            for n in (hour, hour + 1)
        ]
        deliver(layout, f"2025-03-31-{hour}", lines)
    land_archive(spark, layout)

    def check_batch_size(batch_size: int) -> None:
        run_layout = Layout.under(str(tmp_path / str(batch_size)), lake=layout.lake)
        jobs = (closed_hours.emit_closed_hours, events.append_new_events)
        closed, appended = run_concurrently(
            spark, *[partial(job, spark, run_layout, batch_size) for job in jobs]
        )
        assert sorted((start.hour, n) for start, n, _ in collect_rows(closed)) == [
            (hour, 2) for hour in range(21)
        ]
        assert dict(collect_rows(appended, "event_id", "repo_name")) == {
            n: f"hour/{max(n - 1, 0)}" for n in range(25)
        }

    run_concurrently(
        spark, *[partial(check_batch_size, batch_size) for batch_size in (1, 4, 24)]
    )


@pytest.mark.parametrize(
    "job",
    [
        events.ingest_archive,
        events.route_late_events,
        counts.merge_watch_counts,
        counts.watches_by_event_hour,
        counts.trending_repos,
        closed_hours.emit_closed_hours,
    ],
)
def test_redelivered_hour_replaces_previous_delivery(spark, layout, tmp_path, job):
    on_time = make_archive_line(time="2025-03-31T09:10:00Z")
    late = make_archive_line(time="2025-03-31T06:59:00Z")
    retracted = make_archive_line(name="team/withdrawn", time="2025-03-31T08:00:00Z")
    results = []
    for lines in (
        [on_time, late, retracted],
        [on_time, late, retracted],
        [on_time, on_time, late],
    ):
        deliver(layout, "2025-03-31-9", lines)
        run_hourly(spark, layout, at("2025-03-31 11:20"))
        results.append(collect_multiset(job(spark, layout)))
    assert results[0] == results[1]
    land(layout, "2025-03-31-12", [make_landed_event(time="2025-03-31 12:00")])
    baseline_layout = Layout.under(
        str(tmp_path / "undisturbed"), archive=layout.archive, lake=layout.lake
    )
    assert (
        collect_multiset(job(spark, layout))
        == collect_multiset(job(spark, baseline_layout))
        != Counter()
    )


def test_day_is_removed_from_counts_when_its_only_watch_is_retracted(spark, layout):
    land(layout, "2025-03-20-9", [make_landed_event(time="2025-03-01 09:00")])
    assert counts.watches_by_event_hour(spark, layout).count() == 1
    land(layout, "2025-03-20-9", [])
    assert counts.watches_by_event_hour(spark, layout).count() == 0


def test_late_arriving_hour_does_not_overwrite_newer_count(spark, layout):
    land(layout, "2025-03-20-10", [make_landed_event()])
    counts.merge_watch_counts(spark, layout)
    land(
        layout,
        "2025-03-01-9",
        [make_landed_event(), make_landed_event(), make_landed_event(name="team/b")],
    )
    assert dict(
        collect_rows(counts.merge_watch_counts(spark, layout), "name", "watch_count")
    ) == {"team/a": 1, "team/b": 1}


def test_hour_with_multiple_part_files_is_fully_counted(spark, layout):
    rows = [
        make_landed_event(n, file_name="2025-03-20-9.json.parquet") for n in range(6)
    ]
    lake.write_lake(
        make_df(spark, rows, schemas.LANDED_EVENT).repartitionByRange(2, "id"),
        layout.lake,
    )
    assert collect_rows(counts.merge_watch_counts(spark, layout, 1), "watch_count") == [
        (6,)
    ]


def test_late_rows_are_reported_as_dropped_without_updating_closed_hour(spark, layout):
    def run_stream():
        return collect_multiset(closed_hours.emit_closed_hours(spark, layout, 1))

    land(
        layout,
        "2025-03-20-0",
        [make_landed_event(time="2025-03-20 00:10"), make_landed_event(time=None)],
    )
    land(
        layout,
        "2025-03-20-2",
        [
            make_landed_event(kind=None, time="2025-03-20 00:59"),
            make_landed_event(time="2025-03-20 02:59:59"),
        ],
    )
    assert not run_stream()
    land(layout, "2025-03-20-3", [make_landed_event(time="2025-03-20 03:00")])
    expected = Counter([(at("2025-03-20 00:00"), 2, 1)])
    assert run_stream() == expected
    land(layout, "2025-03-20-4", [make_landed_event(time="2025-03-20 00:30")] * 3)
    assert run_stream() == expected
    assert collect_rows(
        Table(spark, layout.table_path("closed_hours_dropped")).read()
    ) == [(at("2025-03-20 00:00"), 3)]


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_closed_hour_counts_include_all_on_time_rows(spark, request, data):
    snapshot_dir = request.getfixturevalue(f"{data}_snapshot")
    watermark_delay = timedelta(hours=hours.LAG_HOURS)
    rows = [
        row
        for row in collect_rows(
            snapshot.read(spark, snapshot_dir, "landed_events"),
            "file_name",
            "created_at",
        )
        if row[1]
    ]
    on_time_counts, total_counts, max_event_time = (
        Counter(),
        Counter(),
        at("2000-01-01"),
    )
    for file_name in sorted(
        {name for name, _ in rows}, key=lambda name: hours.start_of(name.split(".")[0])
    ):
        event_times = [event_time for name, event_time in rows if name == file_name]
        for event_time in event_times:
            hour = event_time.replace(minute=0, second=0, microsecond=0)
            total_counts[hour] += 1
            on_time_counts[hour] += event_time > max_event_time - watermark_delay
        max_event_time = max(max_event_time, *event_times)
    closed_hour_starts = {
        hour
        for hour in total_counts
        if hour + timedelta(hours=1) <= max_event_time - watermark_delay
    }

    emitted_rows = collect_rows(
        stream_closed_hour_counts(spark, snapshot_dir), "hour_start", "event_count"
    )
    emitted_counts = dict(emitted_rows)
    assert len(emitted_counts) == len(emitted_rows)
    assert emitted_counts.keys() <= closed_hour_starts
    assert all(
        on_time_counts[hour] <= emitted_counts.get(hour, 0) <= total_counts[hour]
        for hour in closed_hour_starts
    )


def test_streams_handle_extreme_timestamps(spark, layout):
    times = ["0001-01-01 00:00", "1582-10-10 05:00", "9999-12-31 23:00"]
    land(layout, "2025-03-20-9", [make_landed_event(time=time) for time in times])
    assert collect_multiset(
        counts.watches_by_event_hour(spark, layout), "hour_start"
    ) == Counter((at(time),) for time in times)
    assert counts.trending_repos(spark, layout).count() == 4 * len(times)


@pytest.mark.parametrize(
    "job",
    [counts.merge_watch_counts, counts.watches_by_event_hour, counts.trending_repos],
)
def test_batch_without_watches_leaves_output_unchanged(spark, layout, job):
    land(layout, "2025-03-20-9", FIRST_HOUR_EVENTS)
    before = collect_multiset(job(spark, layout))
    land(layout, "2025-03-20-10", [make_landed_event(kind="PushEvent")])
    assert collect_multiset(job(spark, layout)) == before


@pytest.mark.parametrize("job", [events.ingest_archive, events.append_new_events])
def test_stream_fails_on_zero_byte_file(spark, layout, job):
    for write_input in (deliver, land):
        write_input(layout, "2025-03-20-9", []).write_bytes(b"")
    with pytest.raises(OSError, match="zero bytes"):
        job(spark, layout)
