"""Test queries against their reference SQL on sample, edge-case and empty data."""

from __future__ import annotations

import re
from functools import partial

import pytest

from forgepulse.actions import run_concurrently
from forgepulse.queries.catalogue import QUERIES, STATEMENTS
from tests.support import assert_matches_sql, physical_plan


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(
    spark, sample_snapshot, awkward_snapshot, empty_snapshot, name
):
    def check_snapshot(snapshot_dir: str) -> None:
        result = QUERIES[name](spark, snapshot_dir)
        assert not re.search("Cartesian|NestedLoop|EvalPython", physical_plan(result))
        assert_matches_sql(result, snapshot_dir, STATEMENTS[name])

    run_concurrently(
        spark,
        *[
            partial(check_snapshot, snapshot_dir)
            for snapshot_dir in (sample_snapshot, awkward_snapshot, empty_snapshot)
        ],
    )


@pytest.mark.parametrize("name", [name for name in QUERIES if name not in STATEMENTS])
def test_query_without_reference_sql_returns_no_rows_for_empty_input(
    spark, empty_snapshot, name
):
    assert QUERIES[name](spark, empty_snapshot).collect() == []
