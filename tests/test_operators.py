"""Test the generic operators against plain Python results, using data with skewed keys, nulls and ties."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, timedelta
from fractions import Fraction
from itertools import groupby
from random import Random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from forgepulse import schemas
from forgepulse.operators import dedupe, sequences, upsert
from forgepulse.operators.joins import lookup_join, salted_join
from forgepulse.operators.periods import Period, join_periods, filter_by_period
from forgepulse.operators.ranking import (
    order_by_count_desc,
    with_stored_positions,
    top_n_rows,
)
from forgepulse.operators.sampling import stratified_sample
from forgepulse.session import configured
from forgepulse.sources.scratch import materialize
from tests.support import NOON, at, collect_multiset, make_event, make_df, collect_rows


def test_period_filter_includes_full_start_and_end_days(spark):
    times = [
        "2025-03-08 23:59:59",
        "2025-03-09 00:00:00",
        "2025-03-10 23:59:59",
        "2025-03-11 00:00:00",
        None,
    ]
    events = make_df(
        spark, [make_event(event_id, time=time) for event_id, time in enumerate(times)]
    )
    assert collect_rows(
        filter_by_period(events, Period(date(2025, 3, 9), date(2025, 3, 10))),
        "event_id",
    ) == [(1,), (2,)]
    assert filter_by_period(
        events, Period(date(2025, 3, 10), date(2025, 3, 9))
    ).isEmpty()


def test_missing_period_bounds_default_to_month_to_date():
    today = date(2025, 3, 24)
    assert Period.requested(today) == Period(date(2025, 3, 1), today)
    assert Period.requested(today, start=date(2025, 1, 2)) == Period(
        date(2025, 1, 2), today
    )


def test_join_periods_matches_dates_to_all_containing_periods(spark):
    days = [
        date(2024, 12, 31),
        date(2025, 1, 1),
        date(2025, 1, 31),
        date(2025, 3, 1),
        date(2025, 3, 2),
    ]
    periods = [(start, end) for start in [date.min, *days] for end in [*days, date.max]]
    joined = join_periods(
        make_df(spark, [(day,) for day in days], "event_date date"),
        make_df(spark, periods, "period_start date, period_end date"),
    )
    assert collect_multiset(joined) == Counter(
        (day, start, end)
        for day in days
        for start, end in periods
        if start <= day <= end
    )


def test_lookup_join_matches_null_keys(spark):
    df = make_df(spark, [(None, 1), ("a", 2), ("b", 3)], "key string, number int")
    lookup_df = make_df(
        spark, [(None, "none"), ("a", "first")], "key string, label string"
    )
    assert collect_multiset(lookup_join(df, lookup_df, "key", "left")) == Counter(
        [(None, 1, "none"), ("a", 2, "first"), ("b", 3, None)]
    )


def test_salted_join_matches_unsalted_join(spark):
    rows = [(min(i % 7, 3), i) for i in range(60)]
    joined = salted_join(
        make_df(spark, rows[:20], "key int, a int"),
        make_df(spark, rows, "key int, b int"),
        ["key"],
        4,
    )
    assert collect_multiset(joined) == Counter(
        (left_key, a, b)
        for left_key, a in rows[:20]
        for right_key, b in rows
        if left_key == right_key
    )


def test_ranking_breaks_ties_by_code_point_with_nulls_last(spark):
    counts_df = make_df(
        spark,
        [(None, 2), ("b", 2), ("\U0001f680", 2), ("～", 2), ("B", 2), ("z", 3)],
        "label string, n int",
    )
    ranked = top_n_rows(counts_df, 5, order_by_count_desc("n", "label"))
    assert sorted(collect_rows(ranked, "position", "label")) == list(
        enumerate(["z", "B", "b", "～", "\U0001f680"], 1)
    )


def test_stored_positions_are_contiguous_across_files(spark):
    values = Random(0).sample(range(500), 500)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        stored = materialize(
            make_df(spark, [(value,) for value in values], "value int").orderBy("value")
        )
    assert len(stored.inputFiles()) > 1
    assert collect_multiset(with_stored_positions(stored)) == Counter(
        (value, value + 1) for value in values
    )


def test_row_number_lag_and_lead_span_time_buckets(spark):
    rng = Random(0)
    offsets = rng.sample(
        range(-5 * sequences.SLOT_SECONDS, 5 * sequences.SLOT_SECONDS), 150
    )
    rows = [
        (rng.choice([0, 0, 0, rng.randrange(12)]), at(NOON) + timedelta(seconds=offset))
        for offset in offsets
    ]
    expected = Counter()
    for key, group in groupby(sorted(rows), key=lambda row: row[0]):
        times = [None, *[time for _, time in group], None]
        expected.update(
            (key, times[n], n, times[n - 1], times[n + 1])
            for n in range(1, len(times) - 1)
        )

    numbered = sequences.with_row_number(
        make_df(spark, rows, "key int, time timestamp"), "key", "time", "number"
    )
    result = sequences.with_next(
        sequences.with_previous(numbered, "key", "time"), "key", "time"
    )
    assert (
        collect_multiset(
            result.withColumns(
                {name: col(name)["time"] for name in ("previous", "next")}
            )
        )
        == expected
    )


def test_deduplication_keeps_one_intact_row_per_event(spark):
    expected = [
        make_event(1, "B", actor=9, time="2025-03-01 00:00:00"),
        make_event(2, "A", time=None),
        make_event(),
        make_event(actor=None),
    ]
    duplicates = [
        make_event(1, "A", actor=1),
        make_event(1, "A", time=None),
        make_event(2, None, time=None),
        make_event(),
    ]
    assert collect_multiset(
        dedupe.one_row_per_event(make_df(spark, duplicates + expected))
    ) == collect_multiset(make_df(spark, expected))


def counts(spark, *rows):
    return make_df(
        spark,
        [(name, count, at(hour)) for name, count, hour in rows],
        schemas.WATCH_TABLE,
    )


def test_merge_updates_inserts_and_keeps_rows(spark):
    target = counts(
        spark, ("a", 9, None), ("b", 2, None), ("newer", 4, "2025-03-20 13:00")
    )
    staged = counts(spark, ("a", 5, NOON), ("A", 7, NOON), ("newer", 1, NOON))
    assert collect_multiset(
        upsert.merge_counts(target, staged), "name", "watch_count", "action"
    ) == Counter(
        [
            ("a", 5, "updated"),
            ("A", 7, "inserted"),
            ("b", 2, "kept"),
            ("newer", 4, "kept"),
        ]
    )


def test_merge_fails_on_duplicate_staged_names(spark):
    with pytest.raises(SparkRuntimeException, match="a is staged more than once"):
        upsert.merge_counts(
            counts(spark, ("a", 1, None)), counts(spark, ("a", 2, NOON), ("a", 2, NOON))
        ).collect()


@pytest.fixture(scope="module")
def population(spark):
    sizes = {"hot": 6000, "round": 30, "odd": 31, "": 2, None: 1}
    rows = [
        (stratum, number if number else None)
        for stratum, size in sizes.items()
        for number in range(size)
    ]
    return sizes, make_df(spark, rows, "stratum string, number int")


@pytest.mark.parametrize("fraction", ["0.001", "0.1", "0.7", "1"])
def test_sample_has_exact_size_per_stratum(population, fraction):
    sizes, df = population
    sample = collect_multiset(
        stratified_sample(df.unionByName(df), "stratum", float(fraction), seed=3)
    )
    assert sample <= collect_multiset(df)
    sample_sizes = Counter(stratum for stratum, _ in sample)
    assert sample_sizes == {
        stratum: math.ceil(size * Fraction(fraction)) for stratum, size in sizes.items()
    }


def test_sample_is_uniform_and_depends_on_seed_not_partitioning(population):
    _, df = population
    sample = collect_multiset(stratified_sample(df, "stratum", 0.1, seed=1))
    assert sample == collect_multiset(
        stratified_sample(df.repartition(5), "stratum", 0.1, seed=1)
    )
    assert sample != collect_multiset(stratified_sample(df, "stratum", 0.1, seed=2))
    bucket_counts = Counter(
        (number or 0) // 1000 for stratum, number in sample if stratum == "hot"
    )
    assert all(
        abs(bucket_counts[bucket] - 100) <= 2 * math.sqrt(1000) for bucket in range(6)
    )


@pytest.mark.parametrize("fraction", [0, 1.5])
def test_sample_rejects_out_of_range_fraction(population, fraction):
    with pytest.raises(ValueError, match="fraction"):
        stratified_sample(population[1], "stratum", fraction, seed=0)
