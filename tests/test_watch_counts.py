"""Test the output, failure recovery and idempotency of the hourly job, backfills and count file loads."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import pytest

from forgepulse import schemas
from forgepulse.plans import count_files, watch_counts
from forgepulse.session import configured
from forgepulse.sources import lake
from forgepulse.sources.counts import read_counts
from tests.support import (
    Stopped,
    at,
    collect_multiset,
    list_data_files,
    deliver,
    make_df,
    make_archive_line,
    collect_rows,
    inject_failure,
)

RUN_TIME = at("2025-03-31 11:20")


def get_counts_by_name(counts_df) -> dict:
    return dict(collect_rows(counts_df, "name", "watch_count"))


def make_watch_lines(*names):
    return [make_archive_line(name=name) for name in names]


def make_hourly_counts_df(spark, *rows):
    rows_with_file_name = [
        (f"2025-01-05-{hour}.parquet", name, count) for hour, name, count in rows
    ]
    return make_df(spark, rows_with_file_name, schemas.HOURLY_WATCH_COUNT)


def test_hourly_job_lands_publishes_stages_and_merges_target_hour(spark, layout):
    deliver(layout, "2025-03-31-8", make_watch_lines("a", "a", "a", "old"))
    deliver(
        layout,
        "2025-03-31-9",
        [
            *make_watch_lines("a", "b", "b", None),
            make_archive_line(kind="PushEvent"),
            make_archive_line("x", name="a"),
        ],
    )
    deliver(layout, "2025-03-31-10", make_watch_lines("not yet"))
    watch_counts.run_hourly(spark, layout, at("2025-03-31 10:00"))
    for _ in range(2):
        assert get_counts_by_name(watch_counts.run_hourly(spark, layout, RUN_TIME)) == {
            "a": 1,
            "b": 2,
            "old": 1,
        }

    assert lake.read_lake(spark, layout.lake, ["2025-03-31-9"]).count() == 5
    assert get_counts_by_name(read_counts(spark, layout.counts, ["2025-03-31-9"])) == {
        "a": 1,
        "b": 2,
        None: 1,
    }
    assert get_counts_by_name(watch_counts.get_staging_table(spark, layout).read()) == {
        "a": 1,
        "b": 2,
    }
    assert collect_rows(spark.read.parquet(f"{layout.quarantine}/lines"), "reason") == [
        ("bad_id",)
    ]
    assert get_counts_by_name(watch_counts.rebuild(spark, layout)) == {
        "a": 1,
        "b": 2,
        "old": 1,
    }


def test_hourly_job_fails_on_missing_hour_unless_missing_ok(spark, layout):
    with pytest.raises(FileNotFoundError, match="2025-03-31-9.json.gz"):
        watch_counts.run_hourly(spark, layout, RUN_TIME)
    assert watch_counts.run_hourly(spark, layout, RUN_TIME, missing_ok=True).isEmpty()


@pytest.mark.parametrize(
    "lines", [[], ["[]", ""], [make_archive_line(kind="PushEvent")]]
)
def test_hour_without_watches_is_recorded_as_merged(spark, layout, lines):
    deliver(layout, "2025-03-31-9", lines)
    assert watch_counts.run_hourly(spark, layout, RUN_TIME).isEmpty()
    assert watch_counts.get_main_table(spark, layout).version().inputs == {
        "2025-03-31-9"
    }


def test_interrupted_backfill_resumes_without_reprocessing_completed_hours(
    spark, layout, monkeypatch
):
    deliver(layout, "2025-03-31-2", make_watch_lines("a", "early"))
    deliver(layout, "2025-03-31-9", make_watch_lines("a", "a", "b"))
    deliver(layout, "2025-03-31-10", make_watch_lines("a", "a", "a"))
    backfill_args = (spark, layout, at("2025-03-31 09:00"), datetime.max)
    inject_failure(monkeypatch, watch_counts, "stage", 2)
    with pytest.raises(Stopped):
        watch_counts.backfill(*backfill_args, hours_per_commit=1)
    assert get_counts_by_name(watch_counts.get_main_table(spark, layout).read()) == {
        "a": 2,
        "b": 1,
    }

    completed_files = list_data_files(f"{layout.lake}/hour=2025-03-31-9")
    assert get_counts_by_name(watch_counts.backfill(*backfill_args)) == {"a": 3, "b": 1}
    assert get_counts_by_name(
        watch_counts.backfill(spark, layout, datetime.min, datetime.max)
    ) == {"a": 3, "b": 1, "early": 1}
    assert completed_files and completed_files <= list_data_files(layout.lake)


def test_published_counts_preserve_rows_and_order_across_part_files(spark, layout):
    watch_counts.publish_counts(
        make_hourly_counts_df(spark, (9, "stale", 1)), layout, ["2025-01-05-9"]
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        hourly_counts = make_hourly_counts_df(
            spark, *[(9, f"r{n}", n) for n in range(1, 201)]
        )
        watch_counts.publish_counts(hourly_counts, layout, ["2025-01-05-9"])
    assert len(list_data_files(layout.counts)) > 1
    published = watch_counts.read_published_counts(spark, layout)
    assert collect_multiset(published, "position", "watch_count") == Counter(
        (201 - n, n) for n in range(1, 201)
    )


def test_count_file_merge_quarantines_invalid_rows(spark, layout):
    hourly_counts = make_hourly_counts_df(
        spark, (9, "a", 1), (9, "twice", 2), (9, "twice", 3), (9, None, 4), (10, "a", 5)
    )
    count_files.merge_file(hourly_counts, "2025-01-05-9.parquet", layout)
    rerun_result = count_files.merge_file(hourly_counts, "2025-01-05-9.parquet", layout)
    assert collect_rows(rerun_result) == [("a", 1, 1, "updated")]
    assert get_counts_by_name(watch_counts.get_main_table(spark, layout).read()) == {
        "a": 1
    }
    assert collect_multiset(
        spark.read.parquet(f"{layout.quarantine}/counts"), "watch_count", "rule"
    ) == Counter([(2, "name_unique"), (3, "name_unique"), (4, "name_required")])


def test_count_file_is_added_to_totals_only_once(spark, layout):
    initial_counts = make_df(spark, [("a", 100)], schemas.WATCH_COUNT)
    count_files.accumulate(
        make_hourly_counts_df(spark, (10, "a", 1)), initial_counts, layout
    )
    hourly_counts = make_hourly_counts_df(
        spark, (10, "a", 1), (9, "a", 10), (9, "b", 2)
    )
    for _ in range(2):
        assert collect_multiset(
            count_files.accumulate(hourly_counts, initial_counts, layout)
        ) == Counter([("a", 111, 2), ("b", 2, 1)])


def test_change_log_reconstructs_counts_as_of_any_hour(spark, layout):
    initial_counts = make_df(spark, [("a", 1)], schemas.WATCH_COUNT)
    changes = count_files.write_change_log(
        make_hourly_counts_df(spark, (2, "a", 1), (9, "b", 2), (10, "a", 3)),
        initial_counts,
        layout,
    )
    states = [
        get_counts_by_name(
            count_files.counts_as_of(
                changes, initial_counts, datetime(2025, 1, 5, hour)
            )
        )
        for hour in (8, 9, 10)
    ]
    assert states == [{"a": 1}, {"a": 1, "b": 2}, {"a": 3, "b": 2}]
