"""Approximate aggregations using mergeable, bounded-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    when,
)

from forgepulse.functions import utc
from forgepulse.functions.events import event_date, is_watch
from forgepulse.operators.filters import filter_not_null
from forgepulse.operators.joins import lookup_join
from forgepulse.operators.periods import (
    PERIOD_COLUMNS,
    join_periods,
    with_requested_period,
)
from forgepulse.sources.scratch import materialize

# 2**15 HyperLogLog registers: a standard error of 0.6% in at most 32 KB per sketch.
_HLL_BITS = 15
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000
_TASKS_PER_LANE = 512


def _merge_salt() -> Column:
    """Return a salt for merging per-task sketches in two stages, so no single task has to merge them all."""
    return floor(spark_partition_id() / _TASKS_PER_LANE).alias("lane")


def daily_sketches(events: DataFrame) -> DataFrame:
    """Build one row per day with the event count and HLL sketches of actors, repositories and watchers."""
    id_columns = {
        "actors": col("actor_id"),
        "repos": col("repo_id"),
        "watchers": when(is_watch(), col("actor_id")),
    }
    sketches = [
        hll_sketch_agg(column, _HLL_BITS).alias(name)
        for name, column in id_columns.items()
    ]
    return (
        filter_not_null(events, "created_at")
        .groupBy(event_date(), _merge_salt())
        .agg(count("*").alias("event_count"), *sketches)
        .groupBy("event_date")
        .agg(
            F.sum("event_count").alias("event_count"),
            *[hll_union_agg(name).alias(name) for name in id_columns],
        )
    )


def _estimate_distinct(sketch_column: str) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch_column))


def estimate_reach_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct actors and repositories per day, week and month using only ``daily_sketches``."""
    periods = [
        struct(
            lit(grain).alias("grain"),
            utc.period_start(col("event_date"), grain).alias("period_start"),
        )
        for grain in utc.GRAINS
    ]
    return (
        sketches.select("*", inline(array(*periods)))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("event_count").alias("event_count"),
            _estimate_distinct("actors").alias("actor_estimate"),
            _estimate_distinct("repos").alias("repo_estimate"),
        )
    )


def estimate_reach_by_request(requests: DataFrame, sketches: DataFrame) -> DataFrame:
    """Estimate distinct actors and watchers in each request's period using only ``daily_sketches``."""
    request_periods = with_requested_period(requests).select(
        "request_id", *PERIOD_COLUMNS
    )
    reach = (
        join_periods(sketches, request_periods.select(*PERIOD_COLUMNS).distinct())
        .groupBy(*PERIOD_COLUMNS)
        .agg(
            _estimate_distinct("actors").alias("actor_estimate"),
            _estimate_distinct("watchers").alias("watcher_estimate"),
        )
    )
    return lookup_join(request_periods, reach, PERIOD_COLUMNS, "left").fillna(
        0, ["actor_estimate", "watcher_estimate"]
    )


def heavy_hitters(events: DataFrame, share: float = 0.002) -> DataFrame:
    """Find all logins and repository names in at least ``share`` of the rows, and none below ``share / 2``.

    Each task keeps one frequent-items sketch per column. With 16 / share counters the frequency error
    is below ``share / 4``, so a threshold of ``0.75 * share`` satisfies both guarantees.
    """
    num_counters = lit(math.ceil(16 / share))

    def build_top_k_summary(dimension: str, column: str) -> Column:
        items = call_function("approx_top_k", col(column), num_counters, num_counters)
        return struct(
            lit(dimension).alias("dimension"),
            count(column).alias("rows"),
            items.alias("items"),
        )

    summaries = array(
        build_top_k_summary("actor", "actor_login"),
        build_top_k_summary("repo", "repo_name"),
    )
    partial_summaries = materialize(
        events.groupBy(_merge_salt())
        .agg(summaries.alias("both"))
        .select(inline("both"))
    )
    totals = partial_summaries.groupBy("dimension").agg(
        F.sum("rows").alias("total_rows")
    )
    counts = (
        filter_not_null(partial_summaries.select("dimension", inline("items")), "item")
        .groupBy("dimension", col("item").alias("label"))
        .agg(F.sum("count").alias("count_estimate"))
    )
    return lookup_join(counts, totals, "dimension").filter(
        col("count_estimate") >= 0.75 * share * col("total_rows")
    )


def weekly_repo_quantiles(events: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of events per repository for each week."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx("count", list(quantiles.values()), _QUANTILE_ACCURACY)
    return (
        filter_not_null(events, "repo_id", "created_at")
        .groupBy(utc.week_start("created_at").alias("week_start"), "repo_id")
        .count()
        .groupBy("week_start")
        .agg(
            count("*").alias("repo_count"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )
