"""Tests that redeliveries and quarantine replays leave no stale data. All malformed lines are synthetic."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import pytest

from forgepulse import schemas
from forgepulse.layout import Layout
from forgepulse.plans import corrections, landing, watch_counts
from forgepulse.sources import lake
from forgepulse.sources.counts import read_counts
from tests.support import (
    Stopped,
    collect_multiset,
    list_data_files,
    deliver,
    make_df,
    make_archive_line,
    collect_rows,
    inject_failure,
)

NINE, TEN = "2025-03-31-9", "2025-03-31-10"


def run_backfill(spark, layout, hour_ten_lines: list[str]) -> None:
    watch_counts.get_main_table(spark, layout).replace(
        make_df(spark, [("opening", 50, None)], schemas.WATCH_TABLE)
    )
    deliver(layout, NINE, [make_archive_line(name="earlier")] * 3)
    deliver(layout, TEN, hour_ten_lines)
    watch_counts.backfill(spark, layout, datetime.min, datetime.max)


def state(spark, layout) -> tuple:
    """Return hour ten's landed repo names, published counts and quarantined line IDs, plus the main table's counts."""
    return (
        sorted(
            name
            for (name,) in collect_rows(
                lake.read_lake(spark, layout.lake, [TEN]), "repo.name"
            )
        ),
        dict(
            collect_rows(
                read_counts(spark, layout.counts, [TEN]), "name", "watch_count"
            )
        ),
        sorted(
            line_id
            for (line_id,) in collect_rows(
                landing.read_quarantined_lines(spark, layout), "line_id"
            )
        ),
        dict(
            collect_rows(
                watch_counts.get_main_table(spark, layout).read(), "name", "watch_count"
            )
        ),
    )


def list_hour_nine_files(layout) -> set:
    return list_data_files(f"{layout.lake}/hour={NINE}") | list_data_files(
        f"{layout.counts}/hour={NINE}"
    )


@pytest.mark.parametrize(
    ("corrected", "landed", "counts", "bad"),
    [
        ([make_archive_line(kind="PushEvent", name="new")], ["new"], {}, []),
        (["", "[]"], [], {}, [2]),
        ([], [], {}, []),
        ([make_archive_line(name="earlier")] * 2, ["earlier"] * 2, {"earlier": 2}, []),
    ],
)
def test_redelivery_fully_replaces_original_delivery(
    spark, layout, tmp_path, monkeypatch, corrected, landed, counts, bad
):
    run_backfill(
        spark,
        layout,
        [make_archive_line(name=name) for name in ("opening", "earlier", "new")]
        + ["{"],
    )
    hour_nine_files = list_hour_nine_files(layout)
    redelivery_layout = Layout.under(str(tmp_path / "corrected"))
    deliver(redelivery_layout, TEN, corrected)
    inject_failure(monkeypatch, watch_counts, "stage", 1)
    with pytest.raises(Stopped):
        corrections.process_redelivery(spark, layout, redelivery_layout.archive)
    corrections.process_redelivery(spark, layout, redelivery_layout.archive)
    assert state(spark, layout) == (
        landed,
        counts,
        bad,
        {"opening": 50, "earlier": 3} | counts,
    )
    assert list_hour_nine_files(layout) == hour_nine_files


def test_hourly_job_retry_uses_latest_delivery(spark, layout, tmp_path):
    run_backfill(spark, layout, [make_archive_line(name="first")])
    redelivery_layout = Layout.under(str(tmp_path / "corrected"))
    deliver(redelivery_layout, TEN, [make_archive_line(name="second")])
    corrections.process_redelivery(spark, layout, redelivery_layout.archive)
    for expected_name in ("second", "third"):
        main_df = watch_counts.run_hourly(spark, layout, datetime(2025, 3, 31, 12))
        assert dict(collect_rows(main_df, "name", "watch_count")) == {
            "opening": 50,
            "earlier": 3,
            expected_name: 1,
        }
        assert landing.land_archive(spark, layout).count() == 4
        deliver(layout, TEN, [make_archive_line(name="third")])


@pytest.mark.parametrize(
    ("owner", "step"), [(watch_counts, "publish_and_merge"), (landing, "quarantine")]
)
def test_interrupted_replay_applies_each_repair_exactly_once(
    spark, layout, monkeypatch, owner, step
):
    run_backfill(spark, layout, ["{", make_archive_line(name="a"), "[", "}"])
    hour_nine_files = list_hour_nine_files(layout)
    repairs = [
        (1, make_archive_line(name="outdated"), 1),
        (2, make_archive_line(name="a"), 1),
        (3, "still bad", 1),
    ]
    repairs += [
        (4, make_archive_line(name="was not bad"), 2),
        (5, "still bad", 3),
        (6, make_archive_line(name="earlier"), 4),
        (7, make_archive_line(), 99),
    ]
    repairs_df = make_df(
        spark,
        [
            (line_id, f"{TEN}.json.gz", line, repaired_line_id)
            for line_id, line, repaired_line_id in repairs
        ],
        schemas.REDELIVERED_LINE,
    )
    inject_failure(monkeypatch, owner, step, 1)
    with pytest.raises(Stopped):
        corrections.replay_quarantine(repairs_df, layout)
    assert [corrections.replay_quarantine(repairs_df, layout) for _ in range(2)] == [
        [TEN],
        [],
    ]
    expected_counts = {"a": 2, "earlier": 1}
    assert state(spark, layout) == (
        ["a", "a", "earlier"],
        expected_counts,
        [3],
        {"opening": 50} | expected_counts,
    )
    assert collect_multiset(
        corrections.read_landed_repairs(spark, layout), "repaired_line_id"
    ) == Counter([(1,), (4,)])
    assert list_hour_nine_files(layout) == hour_nine_files
