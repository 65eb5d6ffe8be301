"""Test data builders and result comparison helpers. All timestamps are naive UTC."""

from __future__ import annotations

import gzip
import json
import os
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forgepulse import schemas
from forgepulse.functions import hours
from forgepulse.layout import Layout
from forgepulse.sources import snapshot

NOON = "2025-03-20 12:00:00"


def at(text: str | datetime | None) -> datetime | None:
    return datetime.fromisoformat(text) if isinstance(text, str) else text


def make_event(
    event_id=None, kind="PushEvent", actor=1, repo=1, time=NOON, **overrides
) -> dict:
    values = (event_id, kind, actor, f"user{actor}", repo, f"team/r{repo}", at(time))
    return {**dict(zip(schemas.EVENT_COLUMNS, values)), **overrides}


def make_landed_event(
    event_id=None, kind="WatchEvent", name="team/a", time=NOON, actor=1, **overrides
) -> dict:
    nested_fields = {
        "actor": {"id": actor, "login": f"user{actor}"},
        "repo": {"id": 1, "name": name},
    }
    return {
        "id": event_id,
        "type": kind,
        **nested_fields,
        "payload": "{}",
        "created_at": at(time),
        **overrides,
    }


def make_archive_line(
    event_id="1",
    kind="WatchEvent",
    name="team/a",
    time="2025-03-31T09:00:00Z",
    **overrides,
) -> str:
    return json.dumps(
        {
            "id": event_id,
            "type": kind,
            "repo": {"id": 1, "name": name},
            "created_at": time,
            **overrides,
        }
    )


def _to_arrow_table(records: Iterable[dict | tuple], schema: StructType) -> pa.Table:
    row_dicts = [
        record if isinstance(record, dict) else dict(zip(schema.names, record))
        for record in records
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def make_df(
    spark: SparkSession,
    records: Iterable[dict | tuple],
    schema: StructType | str = schemas.FLAT_EVENT,
):
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(records, schema), schema)


def write_snapshot(snapshot_dir: Path, **tables: list) -> str:
    snapshot_dir.mkdir(exist_ok=True)
    for name, schema in snapshot.SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema),
            snapshot.path(str(snapshot_dir), name),
        )
    return str(snapshot_dir)


def deliver(layout: Layout, hour: str, lines: list[str]) -> Path:
    """Write a gzipped hourly file to the archive."""
    path = Path(layout.archive, hour + hours.ARCHIVE_SUFFIX)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress("".join(text + "\n" for text in lines).encode()))
    return path


def land(layout: Layout, hour: str, records: list[dict], **write_options) -> Path:
    """Simulate an external write to the lake: one hourly Parquet file without file_name, its mtime set to that hour."""
    path = Path(layout.lake, hour + hours.LANDED_SUFFIX)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(records, schemas.LANDED_EVENT).drop_columns("file_name"),
        path,
        **write_options,
    )
    os.utime(path, (hours.start_of(hour).timestamp(),) * 2)
    return path


def list_data_files(directory: str) -> set[Path]:
    return set(Path(directory).rglob("part-*.parquet"))


def _normalize_timestamps(table: pa.Table) -> pa.Table:
    normalized_columns = [
        c.cast(pa.timestamp("us")) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    return pa.table(normalized_columns, names=table.column_names)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    table = _normalize_timestamps((df.select(*columns) if columns else df).toArrow())
    return [tuple(row.values()) for row in table.to_pylist()]


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(collect_rows(df, *columns))


def run_sql(snapshot_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in snapshot.SCHEMAS:
            connection.read_parquet(snapshot.path(snapshot_dir, name)).create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df: DataFrame, snapshot_dir: str, query: str) -> None:
    """Assert that the schema and rows match the DuckDB result, ignoring row order and floating-point rounding."""
    actual, expected = _normalize_timestamps(df.toArrow()), _normalize_timestamps(
        run_sql(snapshot_dir, query)
    )
    assert actual.schema == expected.schema
    non_float_columns = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in non_float_columns])
        for table in (actual, expected)
    )
    for name in actual.column_names:
        if not actual[name].equals(expected[name]):
            expected_values = expected[name].to_pylist()
            if name not in non_float_columns:
                expected_values = [
                    value if value is None else pytest.approx(value, rel=1e-9)
                    for value in expected_values
                ]
            assert (
                actual[name].to_pylist() == expected_values
            ), f"{name} on {snapshot_dir}"


def physical_plan(df: DataFrame) -> str:
    """Return the formatted plan as a string, since ``explain("formatted")`` only prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plans of all queries run in the block. The yielded list is populated on exit."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark._jsc.sc().listenerBus()

    def get_last_execution_id() -> int:
        listener_bus.waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    spark.range(1).collect()
    plans, baseline_id = [], get_last_execution_id()
    yield plans
    plans += [
        status_store.execution(n + 1).get().physicalPlanDescription()
        for n in range(baseline_id, get_last_execution_id())
    ]


class Stopped(Exception):
    """Raised to simulate a killed job."""


def inject_failure(
    monkeypatch: pytest.MonkeyPatch,
    target: object,
    name: str,
    fail_on_call: int,
    after: bool = False,
) -> None:
    """Patch a function to raise ``Stopped`` on call ``fail_on_call`` (1-based), before or ``after`` it runs."""
    original, calls = getattr(target, name), []

    def failing_wrapper(*args, **kwargs):
        calls.append(args)
        if len(calls) != fail_on_call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise Stopped

    monkeypatch.setattr(target, name, failing_wrapper)
