"""End-to-end tests that run a deployment through the CLI, as a scheduler would."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial
from pathlib import Path

import pytest

from forgepulse import cli
from forgepulse.actions import run_concurrently
from forgepulse.plans import reports, restore
from forgepulse.queries import workspace
from forgepulse.queries.catalogue import QUERIES
from tests.support import (
    make_event,
    make_landed_event,
    make_archive_line,
    collect_rows,
    write_snapshot,
)


@pytest.fixture
def run(spark, tmp_path):
    """Restore a small snapshot and yield a function that runs a CLI command against it and returns the exit code."""
    lines = [
        make_archive_line("10"),
        make_archive_line("11"),
        make_archive_line("12", name=None),
        make_archive_line("no number", colour="red"),
    ]
    snapshot_dir = write_snapshot(
        tmp_path / "export",
        activity_events=[make_event(1), make_event(1)],
        watch_counts=[("team/a", 7), ("team/old", 1)],
        landed_events=[make_landed_event(2, file_name="2025-03-20-14.json.parquet")],
        archive_lines=[
            (line_id, "2025-03-31-9.json.gz", line)
            for line_id, line in enumerate(lines)
        ],
    )

    def run_command(*args: str) -> int:
        return cli.main(
            [*args, "--root", str(tmp_path / "root"), "--watch-table", "popular"], spark
        )

    assert run_command("restore-snapshot", snapshot_dir) == 0
    yield run_command
    logging.getLogger("forgepulse").setLevel(logging.NOTSET)


@pytest.fixture
def select(run, spark, tmp_path_factory):
    def fetch_rows(query: str) -> list[tuple]:
        output_path = str(tmp_path_factory.mktemp("answer") / "rows")
        assert run("sql", query, "--output", output_path) == 0
        return sorted(collect_rows(spark.read.parquet(output_path)))

    return fetch_rows


def test_popularity_pipeline_end_to_end(run, select, capsys):
    assert run("hourly", "--run-time", "2025-03-31T13:20+02:00") == 0
    assert (
        run("backfill", "--first", "2025-03-31T00:00", "--last", "2025-03-31T23:00")
        == 0
    )
    assert run("popularity-page", "--base-url", "http://code.example/") == 0
    assert "http://code.example/team/old" in capsys.readouterr().out

    assert run("validate-counts") == 1
    for command in (
        ["merge-counts", "--hour", "2025-03-31-9"],
        ["accumulate-counts"],
        ["log-count-changes"],
    ):
        assert run(*command) == 0
    assert run("rebuild-counts") == 0
    assert select("SELECT name, watch_count FROM popular") == [
        ("team/a", 2),
        ("team/old", 1),
    ]
    assert select(
        "SELECT watch_count, new_count FROM popular_totals JOIN popular_changes USING (name)"
    ) == [(2, 2)]


def test_activity_pipeline_end_to_end(run, select, capsys):
    for command in (
        "land",
        "flatten",
        "load-events",
        "resume-load",
        "dedupe-events",
        "refresh-summary",
        "compact",
    ):
        assert run(command) == 0
    assert (
        run("activity-page", "--today", "2025-03-31", "--event-type", "PushEvent") == 0
    )
    assert "type_daily" in capsys.readouterr().out
    assert [
        run("compact-events", "--start", "2025-03-31"),
        run("summary-page", "--today", "2025-03-31"),
    ] == [0, 0]
    assert "team/a" in capsys.readouterr().out
    counts_by_type_sql = "SELECT event_type, sum(event_count) AS n FROM activity_events_daily GROUP BY event_type"
    assert select(counts_by_type_sql) == [("PushEvent", 1), ("WatchEvent", 4)]
    daily_counts_sql = """
        SELECT DATE(created_at) AS event_date, count(*) AS events FROM activity_events
        WHERE DATE(created_at) > '2025-03-20' GROUP BY event_date"""
    assert select(daily_counts_sql) == [(date(2025, 3, 31), 3)]


def test_audits_report_findings_with_expected_exit_codes(run, capsys):
    assert [
        run("land", "--strict"),
        run("reconcile"),
        run("missing-hours"),
        run("schema-drift"),
    ] == [1, 1, 1, 0]
    stdout = capsys.readouterr().out
    assert all(
        finding in stdout
        for finding in ("failed", "lake_only", "2025-03-20-13.json.gz", "colour")
    )


def test_reports_are_materialized_as_tables(run, select):
    assert run("stream", "event-table") == 0
    assert run("report", "event_lateness_profile") == 0
    assert run("report", "owner_activity") == 0
    assert run("report", "trending_repos", "--today", "2025-03-20") == 0
    union_sql = "SELECT event_count FROM owner_activity UNION ALL SELECT gain FROM trending_repos"
    assert select(
        f"{union_sql} UNION ALL SELECT hours_late FROM event_lateness_profile"
    ) == [(1,), (2,), (3,)]
    with pytest.raises(ValueError, match="needs the date"):
        run("report", "trending_repos")


def test_sql_exposes_all_stream_outputs_and_is_read_only(run, select, capsys, tmp_path):
    for name in ("archive", "late-events", "closed-hours"):
        assert run("stream", name) == 0
    expected_counts = {
        "closed_hours": 0,
        "late_events": 0,
        "streamed_events": 3,
        "timely_events": 1,
    }
    row_counts_sql = " UNION ".join(
        f"SELECT '{name}' AS t, count(*) AS n FROM {name}" for name in expected_counts
    )
    assert dict(select(row_counts_sql)) == expected_counts
    assert (
        run(
            "sql",
            "SELECT name FROM popular WHERE name = :name",
            "--parameter",
            "name=x' OR '1'='1",
        )
        == 0
    )
    assert "team/a" not in capsys.readouterr().out
    overwrite_sql = f"WITH t AS (SELECT 1 AS n) INSERT OVERWRITE DIRECTORY '{tmp_path}/new' USING parquet SELECT * FROM t"
    for statement in ("DROP VIEW popular", overwrite_sql):
        with pytest.raises(ValueError, match="not a query"):
            run("sql", statement)


def test_builds_derived_tables_and_lists_old_versions(
    run, select, sample_snapshot, capsys
):
    assert run("sample", "--fraction", "1") == 0
    assert (
        run(
            "precompute-rankings",
            "--requests",
            f"{sample_snapshot}/dashboard_requests.parquet",
        )
        == 0
    )
    assert select(
        "SELECT DISTINCT event_id FROM event_sample JOIN period_rankings ON label = actor_login"
    ) == [(1,)]
    for _ in range(3):
        assert run("current-names") == 0
    assert run("old-versions", "--keep", "1") == 0
    data_dir, log_entry_path = capsys.readouterr().out.splitlines()
    assert log_entry_path.endswith("/warehouse/popular_current_names/log/00000001.json")
    assert Path(data_dir).name in Path(log_entry_path).read_text()


def test_every_report_runs_on_a_deployment(spark, awkward_snapshot):
    layout = workspace.create_with_snapshot_lake(
        spark, awkward_snapshot, restore.event_table
    )
    run_concurrently(
        spark,
        *[
            partial(reports.refresh, spark, layout, name, date(2025, 3, 17))
            for name in reports.REPORT_NAMES
        ],
    )
    assert set(reports.get_stored_tables(spark, layout)) == {
        layout.events_table,
        *reports.REPORT_NAMES,
    }


def test_queries_are_listed_and_run_on_a_snapshot(spark, sample_snapshot, capsys):
    assert cli.main(["queries"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES)
    assert cli.main(["query", "top_repos", sample_snapshot], spark) == 0
    assert "repo_name" in capsys.readouterr().out
