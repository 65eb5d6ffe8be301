"""Test that jobs return the same rows when shuffle output and cached blocks are lost mid-run."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from forgepulse.queries.catalogue import QUERIES, STATEMENTS
from tests.support import assert_matches_sql


@contextmanager
def losing_executor_state(spark: SparkSession) -> Iterator[list[int]]:
    """Simulate executor loss: drop each shuffle's output once, as soon as any exists, along with all cached blocks."""
    sc = spark._jsc.sc()
    tracker = sc.env().mapOutputTracker()
    block_manager_master = sc.env().blockManager().master()
    lost_shuffle_ids = []
    stop_event = threading.Event()
    first_shuffle_id = sc.newShuffleId() + 1

    def drop_executor_state() -> None:
        while not stop_event.wait(0.005):
            shuffle_ids = map(
                int, tracker.shuffleStatuses().keySet().mkString(" ").split()
            )
            for shuffle_id in [
                sid
                for sid in shuffle_ids
                if sid >= first_shuffle_id and sid not in lost_shuffle_ids
            ]:
                if tracker.getNumAvailableOutputs(shuffle_id):
                    tracker.unregisterAllMapAndMergeOutput(shuffle_id)
                    lost_shuffle_ids.append(shuffle_id)
                    for rdd_id in list(spark._jsc.getPersistentRDDs()):
                        block_manager_master.removeRdd(rdd_id, False)

    thread = threading.Thread(target=drop_executor_state)
    thread.start()
    try:
        yield lost_shuffle_ids
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    "name",
    [
        "archive_landing_job",
        "hourly_watch_job",
        "clean_events_job",
        "repo_influence_rank",
    ],
)
def test_job_recomputes_lost_executor_state(spark, awkward_snapshot, name):
    with losing_executor_state(spark) as lost_shuffle_ids:
        assert_matches_sql(
            QUERIES[name](spark, awkward_snapshot), awkward_snapshot, STATEMENTS[name]
        )
    assert lost_shuffle_ids
