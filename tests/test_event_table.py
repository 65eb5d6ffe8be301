"""Tests for event table loading and maintenance, and the summaries and dashboards built on the table."""

from __future__ import annotations

import re
from collections import Counter
from datetime import date

import pandas as pd
import pytest

from forgepulse import schemas
from forgepulse.analytics.activity import build_activity_panels
from forgepulse.layout import Layout
from forgepulse.operators.periods import Period
from forgepulse.plans import (
    compaction,
    dashboards,
    event_table,
    restore,
    summaries,
    watch_counts,
)
from forgepulse.queries.event_upkeep import event_table_compaction
from forgepulse.sources import lake, snapshot
from forgepulse.sources.table import Table
from tests.support import (
    Stopped,
    collect_multiset,
    list_data_files,
    make_event,
    executed_plans,
    make_df,
    land,
    make_landed_event,
    collect_rows,
    inject_failure,
    write_snapshot,
)

DAY = date(2025, 3, 20)
DAY_BEFORE = "2025-03-19 23:59:59"


def create_event_table(spark, layout, *events) -> Table:
    return event_table.get_event_table(spark, layout).replace(make_df(spark, events))


def get_sorted_event_ids(events_df) -> list:
    return sorted(event_id for (event_id,) in collect_rows(events_df, "event_id"))


def test_load_creates_table_and_skips_duplicates(spark, layout):
    land(
        layout,
        "2025-03-20-12",
        [make_landed_event(1), make_landed_event(1), make_landed_event(None)],
    )
    assert get_sorted_event_ids(event_table.load_lake(spark, layout)) == [1]
    land(
        layout,
        "2025-03-20-13",
        [make_landed_event(1, time=DAY_BEFORE), make_landed_event(2, time=None)],
    )
    assert get_sorted_event_ids(
        event_table.load_lake(spark, layout, ["2025-03-20-13"])
    ) == [2]
    assert get_sorted_event_ids(event_table.load_lake(spark, layout)) == []
    assert get_sorted_event_ids(event_table.get_event_table(spark, layout).read()) == [
        1,
        2,
    ]
    assert collect_rows(
        spark.read.parquet(f"{layout.quarantine}/events"), "folder"
    ) == [("repo_activity_2025-03-20-12",)]


def test_load_accepts_pandas_file_with_inferred_schema(spark, layout):
    row = make_landed_event(
        7, payload={"size": 1}, repo={"url": "", "name": "team/a", "id": 1}, org=None
    )
    inferred_pdf = pd.DataFrame([row], index=[5]).astype(
        {"created_at": "datetime64[ms]"}
    )
    inferred_pdf.to_parquet(land(layout, "2025-03-20-12", []))
    loaded_df = event_table.load_lake(spark, layout).drop("event_date")
    assert collect_rows(loaded_df) == [
        tuple(make_event(7, "WatchEvent", repo_name="team/a").values())
    ]


def test_resume_load_recovers_from_its_own_interruption(spark, layout, monkeypatch):
    table = create_event_table(spark, layout, make_event(1), make_event(1))
    land(layout, "2025-03-20-9", [make_landed_event(1), make_landed_event(2)])
    land(layout, "2025-03-20-10", [make_landed_event(2), make_landed_event(3)])
    inject_failure(monkeypatch, Table, "append", 1, after=True)
    with pytest.raises(Stopped):
        event_table.resume_load(spark, layout)
    load_status_df = event_table.resume_load(spark, layout)
    assert collect_multiset(load_status_df, "state", "present") == Counter(
        [("complete", 2), ("complete", 1)]
    )
    assert get_sorted_event_ids(table.read()) == [1, 1, 2, 3]


def test_deduplication_does_not_affect_existing_readers(spark, layout):
    original_df = create_event_table(
        spark,
        layout,
        make_event(1),
        make_event(1, time=DAY_BEFORE),
        make_event(2, time=None),
    ).read()
    deduplicated_df = event_table.deduplicate_event_table(spark, layout)
    assert dict(collect_rows(deduplicated_df, "event_id", "event_date")) == {
        1: date(2025, 3, 19),
        2: None,
    }
    assert get_sorted_event_ids(original_df) == [1, 1, 2]


def test_compaction_writes_one_file_per_date_and_preserves_rows(spark, layout):
    create_event_table(spark, layout, make_event(1), make_event(2, time=None)).append(
        make_df(spark, [make_event(1), make_event(3, time=None)])
    )
    compacted_df = compaction.compact_events(spark, layout)
    assert (get_sorted_event_ids(compacted_df), len(compacted_df.inputFiles())) == (
        [1, 1, 2, 3],
        2,
    )
    assert set(compaction.compact_events(spark, layout).inputFiles()) == set(
        compacted_df.inputFiles()
    )


def test_compaction_does_not_affect_readers_concurrent_appends_or_other_partitions(
    spark, layout, monkeypatch
):
    table = create_event_table(
        spark, layout, make_event(1), make_event(2, time=DAY_BEFORE)
    )
    table.append(make_df(spark, [make_event(3), make_event(4, time=DAY_BEFORE)]))
    original_df = table.read()
    inject_failure(monkeypatch, compaction, "_verify", 1)
    with pytest.raises(Stopped):
        compaction.compact_events(spark, layout, Period(DAY, DAY))
    assert set(table.read().inputFiles()) == set(original_df.inputFiles())

    monkeypatch.setattr(
        compaction, "_verify", lambda *_: table.append(make_df(spark, [make_event(5)]))
    )
    compacted_df = compaction.compact_events(spark, layout, Period(DAY, DAY))
    assert (get_sorted_event_ids(original_df), get_sorted_event_ids(compacted_df)) == (
        [1, 2, 3, 4],
        [1, 2, 3, 4, 5],
    )
    assert [
        str(DAY) in path
        for path in set(compacted_df.inputFiles()) & set(original_df.inputFiles())
    ] == [False] * 2


def test_compaction_report_counts_rows_and_files_by_date(spark, tmp_path):
    timestamps = [
        "2025-01-12 01:00",
        "2025-01-12 02:00",
        "2025-01-13 01:00",
        "2025-01-13 01:00",
        "2025-01-13 23:00",
        None,
    ]
    report_df = event_table_compaction(
        spark,
        write_snapshot(
            tmp_path, activity_events=[make_event(time=ts) for ts in timestamps]
        ),
    )
    assert collect_multiset(report_df.drop("bytes_before")) == Counter(
        [
            (date(2025, 1, 12), False, 2, 2, 2, 2),
            (date(2025, 1, 13), True, 3, 2, 2, 1),
            (None, False, 1, 1, 1, 1),
        ]
    )


def test_reload_day_rewrites_only_target_partition(spark, layout):
    create_event_table(
        spark,
        layout,
        make_event(1, time=DAY_BEFORE),
        make_event(2),
        make_event(3, time=None),
    )
    other_partition_files = {
        path
        for path in list_data_files(layout.warehouse)
        if path.parent.name != f"event_date={DAY}"
    }
    land(
        layout,
        "2025-03-21-0",
        [
            make_landed_event(4),
            make_landed_event(4),
            make_landed_event(5, time=DAY_BEFORE),
        ],
    )
    assert get_sorted_event_ids(event_table.reload_day(spark, layout, DAY)) == [1, 3, 4]
    assert len(other_partition_files) == 2
    assert {
        path.parent.name
        for path in list_data_files(layout.warehouse) ^ other_partition_files
    } == {f"event_date={DAY}"}


def test_reload_day_empties_partition_when_day_is_missing_from_lake(spark, layout):
    create_event_table(
        spark,
        layout,
        make_event(1, time=DAY_BEFORE),
        make_event(2),
        make_event(3, time=None),
    )
    land(layout, "2025-03-19-23", [make_landed_event(5, time=DAY_BEFORE)])
    files_before = list_data_files(layout.warehouse)
    assert get_sorted_event_ids(event_table.reload_day(spark, layout, DAY)) == [1, 3]
    assert list_data_files(layout.warehouse) == files_before


def test_reconcile_stores_mismatched_ids(spark, layout):
    land(
        layout,
        "2025-03-20-12",
        [make_landed_event(n, "PushEvent", "team/r1") for n in (1, 2, 3)],
    )
    table_df = make_df(
        spark, [make_event(1), make_event(2, "ForkEvent"), make_event(4)]
    )
    event_table.reconcile(lake.read_lake(spark, layout.lake), table_df, layout)
    mismatches_df = Table(spark, layout.table_path("activity_events_mismatches")).read()
    assert dict(collect_rows(mismatches_df, "event_id", "status")) == {
        2: "different",
        3: "lake_only",
        4: "table_only",
    }


def test_summary_refresh_rewrites_only_partitions_with_new_events(spark, layout):
    events_df = make_df(spark, [make_event(1, time=DAY_BEFORE), make_event(2)])
    summaries.rebuild_daily_summary(events_df, layout)
    files_before = list_data_files(layout.warehouse)
    land(
        layout,
        "2025-03-21-0",
        [
            make_landed_event(1, time=DAY_BEFORE),
            make_landed_event(3, "PushEvent", "team/r1"),
        ],
    )

    def refresh():
        summary_df = summaries.refresh_daily_summary(
            events_df, lake.read_lake(spark, layout.lake), layout
        )
        assert dict(collect_rows(summary_df, "event_date", "event_count")) == {
            date(2025, 3, 19): 1,
            DAY: 2,
        }
        return list_data_files(layout.warehouse)

    files_after = refresh()
    assert {path.parent.name for path in files_before ^ files_after} == {
        f"event_date={DAY}"
    }
    assert refresh() == files_after


def test_incremental_summary_refresh_matches_batch_refresh(spark, layout, tmp_path):
    table = create_event_table(spark, layout, make_event(1))
    land(
        layout,
        "2025-03-20-12",
        [
            make_landed_event(2),
            make_landed_event(3),
            make_landed_event(5, time="2025-03-22 00:00"),
        ],
    )
    land(
        layout,
        "2025-03-20-13",
        [
            make_landed_event(4),
            make_landed_event(3, "ForkEvent"),
            make_landed_event(5, time=DAY_BEFORE),
        ],
    )

    def refresh(target_layout, *hour_keys):
        return summaries.refresh_daily_summary(
            table.read(), lake.read_lake(spark, layout.lake, hour_keys), target_layout
        )

    refresh(layout, "2025-03-20-12")
    batch_df = refresh(
        Layout.under(str(tmp_path / "at once")), "2025-03-20-12", "2025-03-20-13"
    )
    assert collect_multiset(refresh(layout, "2025-03-20-13")) == collect_multiset(
        batch_df
    )
    assert collect_multiset(batch_df, "event_count", "added") == Counter(
        [(1, 0), (2, 2), (1, 1), (1, 1)]
    )
    event_table.load_lake(spark, layout)
    assert collect_multiset(refresh(layout), "event_count", "added") == Counter(
        [(1, 0), (2, 0), (1, 0), (1, 0)]
    )


def test_summary_refresh_drops_unloaded_events_when_hour_is_emptied(spark, layout):
    for rows in ([make_landed_event(1)], []):
        land(layout, "2025-03-20-12", rows)
        landed_df = lake.read_lake(spark, layout.lake)
        summary_df = summaries.refresh_daily_summary(
            make_df(spark, []), landed_df, layout, ["2025-03-20-12"]
        )
        assert summary_df.count() == len(rows)


def test_summary_refresh_handles_minimum_timestamp(spark, layout):
    land(layout, "2025-03-21-0", [make_landed_event(1, time="0001-01-01 00:00")])
    summary_df = summaries.refresh_daily_summary(
        make_df(spark, []), lake.read_lake(spark, layout.lake), layout
    )
    assert collect_rows(summary_df, "event_date", "added") == [(date.min, 1)]


def test_precomputed_rankings_are_looked_up_by_period(spark, layout):
    requests_df = make_df(
        spark,
        [(1, DAY, None, None, None), (2, DAY, DAY, DAY, None)],
        schemas.DASHBOARD_REQUEST,
    )
    summaries.precompute_rankings(
        requests_df,
        make_df(spark, [make_event(actor=1, time=DAY_BEFORE), make_event(actor=2)]),
        layout,
    )
    rankings_df = summaries.read_rankings(spark, layout, Period(DAY, DAY))
    assert collect_multiset(rankings_df, "panel", "label") == Counter(
        [("actors", "user2"), ("repos", "team/r1")]
    )


def test_activity_page_treats_event_type_as_literal(spark, layout):
    sql_injection = "x' OR '1'='1"
    create_event_table(
        spark,
        layout,
        make_event(),
        make_event(),
        make_event(kind=sql_injection, time=DAY_BEFORE),
    )
    dashboard = dashboards.ActivityDashboard(spark, layout)
    assert dashboard.page(DAY)["type_daily"].values.tolist() == [["2025-03-20", 2]]
    assert dashboard.page(DAY, event_type=sql_injection)[
        "type_daily"
    ].values.tolist() == [["2025-03-19", 1]]
    assert dashboard.page(DAY, start=date(2025, 3, 21)) == {}


def test_cache_persists_across_dashboard_instances_until_period_data_changes(
    spark, layout
):
    table = create_event_table(spark, layout, make_event(1), make_event(1))
    land(layout, "2025-03-19-23", [make_landed_event(9, time=DAY_BEFORE)])

    def query_dashboard() -> tuple[int, bool]:
        with executed_plans(spark) as plans:
            panels = collect_rows(
                dashboards.ActivityDashboard(spark, layout).panels(DAY, DAY),
                "panel",
                "count",
            )
        return sum(
            count for panel, count in panels if panel == "daily"
        ), "created_at" in "".join(plans)

    assert [query_dashboard(), query_dashboard()] == [(2, True), (2, False)]
    event_table.load_lake(spark, layout)
    assert query_dashboard() == (2, False)
    table.append(make_df(spark, [make_event(2)]))
    assert query_dashboard() == (3, True)
    event_table.deduplicate_event_table(spark, layout)
    assert query_dashboard() == (2, True)
    event_table.reload_day(spark, layout, DAY)
    assert [query_dashboard(), query_dashboard()] == [(0, True), (0, False)]


def test_batch_computed_panels_match_individually_computed_panels(
    spark, layout, awkward_snapshot
):
    restore.event_table(spark, awkward_snapshot, layout)
    requests_df = snapshot.read(spark, awkward_snapshot, "dashboard_requests")
    dashboard = dashboards.ActivityDashboard(spark, layout)
    dashboard.serve(requests_df)
    files_before = list_data_files(layout.warehouse)
    for _, today, start, end, event_type in collect_rows(requests_df)[:8]:
        expected_df = build_activity_panels(
            snapshot.read_events(spark, awkward_snapshot),
            Period.requested(today, start, end),
            event_type,
        )
        assert collect_multiset(
            dashboard.panels(today, start, end, event_type)
        ) == collect_multiset(expected_df)
    assert list_data_files(layout.warehouse) == files_before


def test_popularity_page_reports_empty_state_and_table_creation_time(spark, layout):
    table = watch_counts.get_main_table(spark, layout).create_if_absent()
    empty_page = dashboards.get_popularity_page(spark, layout, "http://code.example/")
    assert not empty_page.has_data
    assert re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", empty_page.table_created)

    table.replace(make_df(spark, [("a", 1, None), ("b", 3, None)], schemas.WATCH_TABLE))
    page = dashboards.get_popularity_page(spark, layout, "http://code.example/")
    assert (page.has_data, page.table_created) == (True, empty_page.table_created)
    assert page.display_table().iloc[0].to_dict() == {
        "Repository": "b",
        "Watch 次數": 3,
        "連結": '<a href="http://code.example/b" target="_blank">點我</a>',
    }
