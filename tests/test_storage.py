"""Test versioned table storage and scratch space."""

from __future__ import annotations

from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException

from forgepulse import schemas
from forgepulse.actions import run_concurrently
from forgepulse.plans.event_table import get_event_table
from forgepulse.plans.watch_counts import get_main_table
from forgepulse.sources import scratch, snapshot
from forgepulse.sources.table import ConcurrentWriteError
from tests.support import (
    Stopped,
    collect_multiset,
    list_data_files,
    make_event,
    make_df,
    collect_rows,
    write_snapshot,
)


def counts(spark, **counts_by_name):
    return make_df(
        spark,
        [(name, count, None) for name, count in counts_by_name.items()],
        schemas.WATCH_TABLE.toNullable(),
    )


def stop(_):
    raise Stopped


def test_create_if_absent_preserves_existing_rows_and_creation_time(spark, layout):
    table = get_main_table(spark, layout)
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.create_if_absent().read().isEmpty()
    created_at = table.version().table_created_at
    table.replace(counts(spark, a=1)).create_if_absent()
    assert collect_rows(table.read(), "name") == [("a",)]
    assert table.version().table_created_at == created_at


def test_reader_has_snapshot_isolation_during_updates(spark, layout):
    table = get_main_table(spark, layout).replace(counts(spark, a=1))
    original_df = table.read()
    table.update(lambda df: df.unionByName(counts(spark, b=2)), inputs=["first"])
    table.update(lambda df: df, inputs=["second"])
    assert collect_rows(original_df, "name") == [("a",)]
    assert table.read().count() == 2
    assert table.version().inputs == {"first", "second"}


def test_failed_writes_leave_table_unchanged(spark, layout):
    table = get_main_table(spark, layout).replace(counts(spark, a=1))
    with pytest.raises(SparkRuntimeException, match="watch_count is required"):
        table.replace(counts(spark, b=None))
    with pytest.raises(Stopped):
        table.replace(counts(spark, c=3), verify=stop)
    assert collect_rows(table.read(), "name") == [("a",)]
    assert collect_rows(table.replace(counts(spark, d=4)).read(), "name") == [("d",)]


def test_commit_fails_on_concurrent_write_conflict(spark, layout):
    table = get_main_table(spark, layout).replace(counts(spark, a=1))
    with pytest.raises(ConcurrentWriteError):
        table.replace(
            counts(spark, slow=1), verify=lambda _: table.replace(counts(spark, fast=1))
        )
    assert collect_rows(table.read(), "name") == [("fast",)]


def test_adopted_files_are_read_in_place_and_never_modified(spark, layout, tmp_path):
    existing_events = [
        make_event(1, time="2025-03-01 23:59:59"),
        make_event(2),
        make_event(3, time=None),
    ]
    source = Path(
        snapshot.path(
            write_snapshot(tmp_path / "export", activity_events=existing_events),
            "activity_events",
        )
    )
    original_bytes = source.read_bytes()
    table = get_event_table(spark, layout).adopt(str(source))
    assert not list_data_files(layout.warehouse)

    assert collect_rows(table.append(make_df(spark, [make_event(4)])), "event_id") == [
        (4,)
    ]
    assert collect_multiset(table.read().drop("event_date")) == collect_multiset(
        make_df(spark, [*existing_events, make_event(4)])
    )

    table.replace_partitions(
        make_df(spark, [make_event(5)]), "event_date", ["2025-03-20"]
    )
    assert collect_multiset(table.read(), "event_id") == Counter([(1,), (3,), (5,)])
    assert table.version().adopted is None
    assert source.read_bytes() == original_bytes


def test_adopt_fails_if_source_is_missing_or_table_exists(spark, layout, tmp_path):
    table = get_main_table(spark, layout)
    with pytest.raises(FileNotFoundError):
        table.adopt(str(tmp_path / "nowhere"))
    with pytest.raises(FileExistsError):
        table.create_if_absent().adopt(str(tmp_path))


def test_scratch_folder_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    unrelated_df = scratch.materialize(spark.range(2))
    with scratch.ScratchFolder(spark) as scratch_folder:
        assert Path(scratch_folder.path).parent == Path(
            spark.conf.get("spark.checkpoint.dir")
        )
        assert scratch_folder.table(spark.range(3)).count() == 3
    assert not Path(scratch_folder.path).exists()
    assert unrelated_df.count() == 2


def test_job_cleans_up_only_its_own_scratch_tables_across_all_steps(spark):
    unrelated_df = scratch.materialize(spark.range(2))
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    with pytest.raises(Stopped), scratch.job():
        run_concurrently(spark, lambda: scratch.materialize(spark.range(3)))
        stop(scratch.materialize(spark.range(3)))
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert unrelated_df.count() == 2


def test_checkpoint_dir_is_required_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=sc))


def test_run_concurrently_raises_after_other_steps_finish(spark):
    results = []
    with pytest.raises(Stopped):
        run_concurrently(
            spark, lambda: stop(None), lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
