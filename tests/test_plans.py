"""Test the physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, spark_partition_id, udf, when, xxhash64

from forgepulse import schemas
from forgepulse.analytics import activity, table_health
from forgepulse.operators import dedupe, upsert
from forgepulse.operators.joins import lookup_join
from forgepulse.operators.periods import Period, filter_by_periods
from forgepulse.operators.ranking import top_n_rows
from forgepulse.plans.event_table import load_lake, get_event_table
from forgepulse.queries import dashboard
from forgepulse.session import configured
from forgepulse.sources import archive, lake, snapshot
from forgepulse.sources.scratch import materialize
from tests.support import (
    deliver,
    make_event,
    executed_plans,
    make_df,
    land,
    make_landed_event,
    make_archive_line,
    physical_plan,
    collect_rows,
)


def test_period_and_type_filters_are_pushed_down_and_columns_pruned(
    spark, sample_snapshot
):
    plan = physical_plan(dashboard.daily_activity_of_type(spark, sample_snapshot))
    pushed_filters = re.search(r"PushedFilters: .*", plan).group()
    assert "EqualTo(event_type,WatchEvent)" in pushed_filters
    assert (
        "GreaterThanOrEqual(created_at" in pushed_filters
        and "LessThan(created_at" in pushed_filters
    )
    assert "ReadSchema: struct<event_type:string,created_at:timestamp>" in plan


def test_period_filter_prunes_event_table_partitions(spark, layout):
    events = (
        get_event_table(spark, layout).replace(make_df(spark, [make_event()])).read()
    )
    plan = physical_plan(
        activity.daily_trend(events, Period(date(2025, 3, 1), date(2025, 3, 20)))
    )
    assert re.search(
        r"PartitionFilters: .*event_date#\d+ >= 2025-03-01.*event_date#\d+ <= 2025-03-20",
        plan,
    )


def test_count_watches_prunes_nested_repo_fields(spark, sample_snapshot):
    plan = physical_plan(
        upsert.count_watches(snapshot.read(spark, sample_snapshot, "landed_events"))
    )
    assert (
        "ReadSchema: struct<type:string,repo:struct<name:string>,file_name:string>"
        in plan
    )
    assert "partial_count" in plan


@pytest.mark.parametrize(
    "query", [dashboard.top_actors, dashboard.popularity_dashboard]
)
def test_ranking_avoids_global_sort(spark, sample_snapshot, query):
    with executed_plans(spark) as plans:
        query(spark, sample_snapshot).collect()
    plan = "".join(plans)
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


def test_grouped_ranking_applies_limit_before_shuffle(spark, sample_snapshot):
    ranked = top_n_rows(
        snapshot.read_events(spark, sample_snapshot),
        10,
        [asc("event_id")],
        within=["actor_id"],
    )
    assert "row_number(), 10, Partial" in physical_plan(ranked)


@pytest.mark.parametrize("select", [archive.good_events, archive.bad_lines])
def test_each_line_is_parsed_once_unless_payload_has_fractional_numbers(
    spark, sample_snapshot, select
):
    parsed = archive.parse_lines(snapshot.read(spark, sample_snapshot, "archive_lines"))
    plan = physical_plan(select(parsed))
    conditional_parses = re.findall(
        r"CASE WHEN RLIKE\(\S+payload, \S+ THEN regexp_replace\(from_json\(", plan
    )
    assert (
        plan.count("from_json(") - len(conditional_parses)
        == 1
        >= len(conditional_parses)
    )


def test_parsing_does_not_over_partition_small_hourly_file(spark, layout):
    deliver(layout, "2025-03-31-9", [make_archive_line()])
    many_partitions = configured(spark, {"spark.sql.shuffle.partitions": "2000"})
    with many_partitions, archive.cache_parsed_lines(
        archive.read_lines(spark, layout.archive)
    ) as parsed:
        assert parsed.select(spark_partition_id()).first()[0] == 0


def test_incoming_id_ranges_are_pushed_down_to_existing_id_scan(spark, sample_snapshot):
    incoming = make_df(
        spark, [make_event(event_id) for event_id in (9_000, 9_100, 9_200, 5)]
    )
    plan = physical_plan(
        dedupe.get_ids_in_ranges(
            snapshot.read_events(spark, sample_snapshot),
            dedupe.compute_id_ranges(incoming),
        )
    )
    pushed_ranges = re.findall(
        r"GreaterThanOrEqual\(event_id,(\d+)\),LessThanOrEqual\(event_id,(\d+)\)", plan
    )
    assert sorted(pushed_ranges) == [("5", "5"), ("9000", "9000"), ("9100", "9200")]
    assert "ReadSchema: struct<event_id:bigint>" in plan


def test_load_scans_lake_once_and_skips_files_outside_id_ranges(
    spark, layout, monkeypatch
):
    table = get_event_table(spark, layout).replace(
        make_df(spark, [make_event(1, time="2025-01-01"), make_event(9_000)])
    )
    (out_of_range_file,) = Path(table.path).glob("*/event_date=2025-01-01/*.parquet")
    out_of_range_file.write_bytes(
        b"made-up damage, which fails any job that opens the file"
    )
    land(layout, "2025-03-20-12", [make_landed_event(9_000), make_landed_event(9_001)])
    rows_scanned = spark.sparkContext.accumulator(0)
    count_rows_udf = udf(
        lambda: rows_scanned.add(1) or True, "boolean"
    ).asNondeterministic()
    original_read_lake = lake.read_lake
    monkeypatch.setattr(
        lake,
        "read_lake",
        lambda *args: original_read_lake(*args).filter(count_rows_udf()),
    )
    assert collect_rows(load_lake(spark, layout), "event_id") == [(9_001,)]
    assert rows_scanned.value == 2


def test_existing_events_are_anti_joined_before_deduplication(spark, sample_snapshot):
    events = snapshot.read_events(spark, sample_snapshot)
    plan_tree = physical_plan(
        dedupe.get_new_events(events, events.select("event_id"))
    ).partition("\n\n")[0]
    assert plan_tree.rindex("SortAggregate") < plan_tree.index("LeftAnti")


def test_activity_panels_are_built_in_single_scan(spark, sample_snapshot):
    panels = activity.build_activity_panels(
        snapshot.read_events(spark, sample_snapshot), dashboard.MONTH
    )
    assert physical_plan(panels).count("ReadSchema") == 1


def test_requested_periods_are_pushed_down_as_merged_ranges(spark, layout):
    days = [f"2025-03-{day:02d}" for day in range(1, 12)]
    table = get_event_table(spark, layout).replace(
        make_df(spark, [make_event(n, time=day) for n, day in enumerate(days, 1)])
    )
    periods = [
        (date(2025, 3, start), date(2025, 3, end))
        for start, end in [(2, 5), (3, 4), (6, 6), (9, 10), (11, 1)]
    ]
    filtered = filter_by_periods(
        table.read(), make_df(spark, periods, "period_start date, period_end date")
    )
    assert sorted(event_id for (event_id,) in collect_rows(filtered, "event_id")) == [
        2,
        3,
        4,
        5,
        6,
        9,
        10,
    ]
    assert re.search(
        r"PartitionFilters: .*03-02.*03-07.*03-09.*03-11", physical_plan(filtered)
    )


@pytest.mark.parametrize(
    ("threshold", "join"), [("10m", "BroadcastHashJoin"), ("1", "SortMergeJoin")]
)
def test_upsert_broadcasts_staged_names_only_below_threshold(
    spark, sample_snapshot, threshold, join
):
    target = spark.read.schema(schemas.WATCH_TABLE).parquet(
        snapshot.path(sample_snapshot, "watch_counts")
    )
    staged = materialize(target.limit(5))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert re.search(
            f"{join} LeftAnti", physical_plan(upsert.upsert_counts(target, staged))
        )


def test_lookup_join_with_own_aggregate_splits_skewed_partition(spark):
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000)
    df = spark.range(90_000, numPartitions=8).select(
        key.alias("key"), xxhash64("id").alias("value")
    )
    with configured(spark, skew_conf):
        joined = (
            lookup_join(df, df.groupBy("key").count(), "key")
            .groupBy("key")
            .agg(F.max("value"), F.max("count"))
        )
        joined.collect()
        assert "skew=true" in physical_plan(joined)


def test_column_profile_keeps_one_column_in_memory_at_a_time(spark):
    num_rows, id_col = 200_000, col("id")
    columns = [
        id_col.cast(field.dataType).alias(field.name) for field in schemas.FLAT_EVENT
    ]
    events = spark.range(num_rows, numPartitions=1).select(*columns)
    single_partition_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "1",
    }
    with configured(spark, single_partition_conf):
        profile = table_health.column_profile(events)
        assert sum(row.distinct_count for row in profile.collect()) == num_rows * len(
            columns
        )
    nodes = [profile._jdf.queryExecution().executedPlan()]
    peak_bytes = []
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.metrics().contains("peakMemory"):
            peak_bytes.append(node.metrics().apply("peakMemory").value())
    assert 0 < max(peak_bytes) / num_rows < 200
