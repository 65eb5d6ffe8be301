"""Tests for landing hourly gzip files in the lake and flattening them into clean folders. All malformed input is synthetic."""

from __future__ import annotations

import json
import logging
from collections import Counter
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from forgepulse import schemas
from forgepulse.analytics import lake_health
from forgepulse.plans import cleaning, compaction, landing, reports
from forgepulse.session import configured
from forgepulse.sources import archive, lake
from forgepulse.sources.table import Table
from tests.support import (
    at,
    collect_multiset,
    list_data_files,
    deliver,
    make_df,
    land,
    make_landed_event,
    make_archive_line,
    collect_rows,
)

IGNORE_CORRUPT_FILES_CONF = {"spark.sql.files.ignoreCorruptFiles": "true"}


def make_archive_lines_df(spark, lines):
    return make_df(
        spark,
        [(line_id, "2025-03-31-9.json.gz", line) for line_id, line in enumerate(lines)],
        schemas.ARCHIVE_LINE,
    )


def test_parse_lines_assigns_first_matching_rejection_reason(spark):
    lines_by_reason = {
        None: [
            "{}",
            f"  {make_archive_line()} ",
            make_archive_line(7),
            make_archive_line(None, time=None),
            make_archive_line(str(2**63 - 1)),
            make_archive_line(extra="x" * 60_000),
        ],
        "blank": ["", " \t", "\u00a0"],
        "not_object": [
            make_archive_line()[:-1],
            make_archive_line() + "x",
            make_archive_line() * 2,
            f"{make_archive_line()},{make_archive_line()}",
            f"[{make_archive_line()}]",
            "null",
            "{}]}",
        ],
        "bad_field": [
            make_archive_line(actor="someone"),
            make_archive_line(public="yes"),
        ],
        "bad_id": [
            make_archive_line(""),
            make_archive_line("1 "),
            make_archive_line(-1),
            make_archive_line(1.0),
            make_archive_line(2**63),
            make_archive_line({"n": 1}),
            make_archive_line("x", time="x"),
        ],
        "bad_time": [
            make_archive_line(time=timestamp)
            for timestamp in (
                "2025-02-29T00:00:00Z",
                "2025-03-31T09:00:00",
                "2025-03-31",
                5,
            )
        ],
    }
    parsed_df = archive.parse_lines(
        make_archive_lines_df(
            spark, [line for lines in lines_by_reason.values() for line in lines]
        )
    )
    assert dict(collect_rows(parsed_df, "line", "reason")) == {
        line: reason for reason, lines in lines_by_reason.items() for line in lines
    }


def test_landing_preserves_nested_fields_and_quarantines_invalid_lines(spark, layout):
    payload = {"action": "opened", "commits": [{"message": 'é "\n'}]}
    valid_line = make_archive_line(
        "12",
        time="2025-03-31T17:00:00.9999+08:00",
        payload=payload,
        org={"id": 4, "login": "o", "url": ""},
    )
    deliver(layout, "2025-03-31-9", [valid_line, "", valid_line[:20]])

    (row,) = landing.land_archive(spark, layout).collect()
    assert (row.id, row.repo.name, row.org.asDict()) == (
        12,
        "team/a",
        {"id": 4, "login": "o"},
    )
    assert (row.created_at, row.file_name) == (
        at("2025-03-31 09:00:00.999"),
        "2025-03-31-9.json.parquet",
    )
    assert json.loads(row.payload) == payload
    assert {
        pq.read_metadata(path).row_group(0).column(0).compression
        for path in list_data_files(layout.lake)
    } == {"GZIP"}
    rejected_df = spark.read.parquet(f"{layout.quarantine}/lines")
    assert collect_rows(rejected_df, "file_name", "line", "reason") == [
        ("2025-03-31-9.json.gz", valid_line[:20], "not_object")
    ]


def test_landing_writes_only_schema_columns_and_preserves_payload_numbers(
    spark, layout
):
    payloads = [
        '{"a":0.12345678901234567890123,"b":[1e400,-1E-400,2.50],"c":"1.0 \\" 2.0","d":123456789012345678901234567890}',
        '{"long":"' + "\\n1.5" * 30_000 + '","n":[' + "1," * 30_000 + "0.10]}",
    ]
    unknown_fields = '"_checksum": "ab12", "unparsed": 1.5, "items": []'
    deliver(
        layout,
        "2025-03-31-9",
        [f'{{{unknown_fields}, "payload": {payload}}}' for payload in payloads],
    )
    assert sorted(collect_rows(landing.land_archive(spark, layout), "payload")) == [
        (payload,) for payload in payloads
    ]
    assert [pq.read_schema(path).names for path in list_data_files(layout.lake)] == [
        schemas.LANDED_EVENT.names
    ]


def test_quarantined_lines_keep_source_line_numbers(spark, layout):
    deliver(layout, "2025-03-31-9", [make_archive_line(), "{", "", "["])
    deliver(layout, "2025-03-31-10", ["}", *[make_archive_line()] * 40_000, "]"])
    landing.land_archive(spark, layout)
    line_numbers = dict(
        collect_rows(landing.read_quarantined_lines(spark, layout), "line", "line_id")
    )
    assert line_numbers == {"{": 2, "[": 4, "}": 1, "]": 40_002}


def test_landing_rerun_overwrites_only_requested_hour_partitions(spark, layout):
    deliver(layout, "2025-03-31-1", [make_archive_line("1")])
    deliver(layout, "2025-03-31-10", [make_archive_line("2")])
    landing.land_archive(spark, layout)
    other_hour_files = list_data_files(f"{layout.lake}/hour=2025-03-31-10")

    deliver(layout, "2025-03-31-1", [make_archive_line("3")])
    assert collect_rows(
        landing.land_archive(spark, layout, ["2025-03-31-1"]), "id"
    ) == [(3,)]
    assert collect_multiset(lake.read_lake(spark, layout.lake), "id") == Counter(
        [(2,), (3,)]
    )
    assert other_hour_files and other_hour_files <= list_data_files(layout.lake)


def test_landing_fails_on_missing_empty_or_truncated_files(spark, layout):
    path = deliver(
        layout, "2025-03-31-9", [make_archive_line(str(n)) for n in range(500)]
    )
    with pytest.raises(FileNotFoundError, match="2025-03-31-8"):
        landing.land_archive(spark, layout, ["2025-03-31-8"])
    path.write_bytes(path.read_bytes()[:-200])
    with configured(spark, IGNORE_CORRUPT_FILES_CONF), pytest.raises(
        Exception, match="FAILED_READ_FILE"
    ):
        landing.land_archive(spark, layout)
    path.write_bytes(b"")
    with pytest.raises(OSError, match="zero bytes"):
        landing.land_archive(spark, layout)
    assert not list_data_files(layout.lake)


def test_strict_landing_rejects_entire_file_with_invalid_line(spark, layout, caplog):
    deliver(
        layout, "2025-03-31-9", [make_archive_line("1"), " ", make_archive_line("1")]
    )
    deliver(layout, "2025-03-31-10", [make_archive_line("2"), make_archive_line("x")])
    status_df = landing.land_valid_files(
        archive.read_lines(spark, layout.archive), layout
    )
    assert collect_multiset(
        status_df, "status", "line_count", "landed_rows"
    ) == Counter([("landed", 2, 2), ("failed", 2, 0)])
    assert {path.parent.name for path in list_data_files(layout.lake)} == {
        "hour=2025-03-31-9"
    }
    assert "2025-03-31-10.json.gz not landed" in caplog.text

    deliver(
        layout, "2025-03-31-9", [make_archive_line("1"), make_archive_line("1"), "{"]
    )
    rerun_status_df = landing.land_valid_files(
        archive.read_lines(spark, layout.archive, ["2025-03-31-9"]), layout
    )
    assert collect_rows(rerun_status_df, "status", "first_bad_line", "landed_rows") == [
        ("failed", 3, 0)
    ]


def test_schema_drift_counts_duplicate_path_once_per_line(spark):
    drift_df = lake_health.detect_schema_drift(
        make_archive_lines_df(
            spark, ['{"org.id": 1, "org": {"id": 2}}', '{"org": [{"id": 3}]}']
        )
    )
    assert collect_multiset(drift_df, "path", "kind", "line_count") == Counter(
        [("org", "object", 1), ("org", "array", 1), ("org.id", "number", 1)]
    )


def test_read_lake_handles_files_with_different_schemas(spark, layout):
    land(layout, "2025-03-28-9", [make_landed_event(1, public=True)])
    drifted_table = pa.table({"stray": [0], "repo": [{"name": "team/b"}], "id": [2]})
    pq.write_table(drifted_table, Path(layout.lake, "2025-03-28-10.json.parquet"))
    assert collect_multiset(
        lake.read_lake(spark, layout.lake), "file_name", "id", "repo.name", "public"
    ) == Counter(
        [
            ("2025-03-28-9.json.parquet", 1, "team/a", True),
            ("2025-03-28-10.json.parquet", 2, "team/b", None),
        ]
    )


def test_flatten_rerun_overwrites_each_folder_and_logs_preview(spark, layout, caplog):
    land(
        layout,
        "2025-03-28-9",
        [
            make_landed_event(n, time="2025-03-28 09:00:00.999", repo=None)
            for n in range(7)
        ],
    )
    cleaning.flatten_lake(spark, layout)
    with caplog.at_level(logging.INFO, "forgepulse"):
        caplog.clear()
        clean_df = cleaning.flatten_lake(spark, layout)
    expected = ("repo_activity_2025-03-28-9", None, at("2025-03-28 09:00:00"))
    assert collect_multiset(clean_df, "folder", "repo_name", "created_at") == {
        expected: 7
    }
    assert caplog.text.count("Row(") == 5


def test_corrupt_files_fail_strict_load_and_are_reported_by_tolerant_load(
    spark, layout
):
    rows = [make_landed_event(n) for n in range(400)]
    land(layout, "2025-03-28-0", rows + rows[:5])
    land(layout, "2025-03-28-1", [])
    land(layout, "2025-03-28-2", rows).write_bytes(b"no Parquet at all")
    partially_corrupt_path = land(layout, "2025-03-28-3", rows, row_group_size=200)
    with partially_corrupt_path.open("r+b") as file:
        file.seek(
            pq.read_metadata(partially_corrupt_path)
            .row_group(1)
            .column(0)
            .dictionary_page_offset
        )
        file.write(b"\xff" * 64)
    with configured(spark, IGNORE_CORRUPT_FILES_CONF), pytest.raises(
        Exception, match="FAILED_READ_FILE"
    ):
        cleaning.flatten_lake(spark, layout)

    land(layout, "2025-03-28-4", rows).write_bytes(b"")
    file_statuses = (
        cleaning.flatten_readable_files(spark, layout).orderBy("file_name").collect()
    )
    assert [
        (row.status, row.rows_loaded, row.distinct_ids, bool(row.error))
        for row in file_statuses
    ] == [
        ("loaded", 405, 400, False),
        ("loaded", 0, 0, False),
        *[("unreadable", 0, 0, True)] * 3,
    ]
    assert collect_multiset(spark.read.parquet(layout.clean), "folder") == {
        ("repo_activity_2025-03-28-0",): 405
    }


def test_compaction_partitions_late_arriving_rows_by_event_hour(spark, layout):
    land(
        layout,
        "2025-03-28-9",
        [
            make_landed_event(1, time="2025-03-28 09:10"),
            make_landed_event(2, time=None),
        ],
    )
    land(
        layout,
        "2025-03-28-10",
        [
            make_landed_event(3, time="2025-03-28 09:59"),
            make_landed_event(4, time="2025-03-28 10:00"),
        ],
    )
    compacted_df = compaction.compact_lake(spark, layout)
    assert dict(collect_rows(compacted_df, "id", "event_hour")) == {
        1: 9,
        2: None,
        3: 9,
        4: 10,
    }
    assert len(compacted_df.inputFiles()) == 3


@pytest.mark.parametrize("scans_per_plan", [2, 128])
def test_struct_payloads_with_mixed_schemas_are_compacted_and_reported_as_json(
    spark, layout, monkeypatch, scans_per_plan
):
    monkeypatch.setattr(lake, "_SCANS_PER_PLAN", scans_per_plan)
    payloads = [
        {"action": "started"},
        {"number": 1, "commits": [{"sha": "a"}]},
        {"number": "one"},
        None,
    ]
    for hour, payload in enumerate(payloads):
        inferred_pdf = pd.DataFrame(
            [make_landed_event(hour, "PushEvent", payload=payload)] * 3, index=[0, 0, 1]
        )
        inferred_pdf.astype({"created_at": "datetime64[ms]"}).to_parquet(
            land(layout, f"2025-03-20-{hour}", [])
        )
    land(layout, "2025-03-20-4", [make_landed_event(4, payload='{"text": true}')])
    compacted_df = compaction.compact_lake(spark, layout)
    payloads_by_id = {
        event_id: json.loads(payload_json or "null")
        for event_id, payload_json in collect_rows(compacted_df, "id", "payload")
    }
    assert (payloads_by_id, compacted_df.count()) == (
        dict(enumerate([*payloads, {"text": True}])),
        13,
    )
    assert collect_rows(
        reports.refresh(spark, layout, "push_commits"), "sha", "push_count"
    ) == [("a", 1)]


def test_compaction_that_loses_rows_is_not_published(spark, layout, monkeypatch):
    land(layout, "2025-03-28-9", [make_landed_event(1), make_landed_event(2)])
    monkeypatch.setattr(
        "forgepulse.sources.partitions.rebalance", lambda df, *_: df.filter("id = 1")
    )
    with pytest.raises(compaction.CompactionError):
        compaction.compact_lake(spark, layout)
    assert not Table(spark, layout.table_path("lake_by_event_hour")).exists()


def test_external_table_picks_up_new_files_and_keeps_data_on_drop(spark, layout):
    first_path = land(layout, "2025-03-28-9", [make_landed_event(1)])
    assert lake.register_external_table(spark, "outside", layout.lake).count() == 1
    land(layout, "2025-03-28-10", [make_landed_event(2)])
    lake.register_external_table(spark, "outside", layout.lake)
    assert collect_rows(
        spark.sql("SELECT repo.name, count(*) FROM outside GROUP BY 1")
    ) == [("team/a", 2)]
    with pytest.raises(ValueError, match="stands for"):
        lake.register_external_table(spark, "outside", str(first_path.parents[1]))
    spark.sql("DROP TABLE outside")
    assert first_path.exists()
