"""Analytics over the JSON payloads of landed events. The payload schema varies by event type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    lit,
    struct,
    try_divide,
    try_variant_get,
    unix_seconds,
    when,
)

from forgepulse.functions.events import (
    PULL_REQUEST,
    PULL_REQUEST_REVIEW,
    PUSH,
    flat_columns,
)
from forgepulse.functions.json_text import (
    prevent_inlining,
    parse_object_variant,
    extract_typed_field,
)
from forgepulse.operators.dedupe import min_row_per_key
from forgepulse.operators.filters import filter_not_null
from forgepulse.operators.joins import lookup_join
from forgepulse.operators.json_paths import aggregate_by_shape, count_key_paths
from forgepulse.operators.ranking import exact_medians
from forgepulse.sources.scratch import materialize


def payload_schemas(landed: DataFrame) -> DataFrame:
    """Profile payload key paths per event type: their JSON types, share of rows and type conflicts."""
    shapes = materialize(
        aggregate_by_shape(
            landed.withColumnRenamed("type", "event_type"), "event_type", "payload"
        )
    )
    totals = shapes.groupBy("event_type").agg(F.sum("row_count").alias("total"))
    json_type_count = count_if(col("kind") != "null").over(
        Window.partitionBy("event_type", "path")
    )
    return (
        lookup_join(count_key_paths(shapes, "event_type"), totals, "event_type")
        .withColumns(
            {"share": col("row_count") / col("total"), "conflict": json_type_count > 1}
        )
        .drop("total")
    )


def organisation_actions(landed: DataFrame) -> DataFrame:
    """Count events, repositories and accounts per organisation, event type and payload action."""
    payload = col("payload")
    # Only parse payloads that could contain the key, either literally or as Unicode escapes.
    may_contain_action = payload.contains("action") | payload.contains("\\u")
    action = extract_typed_field(col("parsed"), "action", "string")
    return (
        landed.withColumn(
            "parsed",
            prevent_inlining(when(may_contain_action, parse_object_variant(payload))),
        )
        .groupBy(
            col("org.login").alias("org_login"),
            col("type").alias("event_type"),
            action.alias("action"),
        )
        .agg(
            count("*").alias("event_count"),
            count_distinct("repo.id").alias("repo_count"),
            count_distinct("actor.id").alias("actor_count"),
        )
    )


def pull_request_throughput(landed: DataFrame) -> DataFrame:
    """Count opened, merged and declined pull requests per repository, and the lines changed by merged ones.

    Events are deduplicated by id, keeping the earliest version.
    """
    parsed = col("parsed")
    extracted_columns = {
        "repo_id": col("repo.id"),
        "action": extract_typed_field(parsed, "action", "string"),
        "was_merged": extract_typed_field(parsed, "pull_request.merged", "boolean"),
        "additions": extract_typed_field(parsed, "pull_request.additions", "bigint"),
        "deletions": extract_typed_field(parsed, "pull_request.deletions", "bigint"),
    }
    pr_events = (
        filter_not_null(landed, "id", "repo.id")
        .filter(col("type") == PULL_REQUEST)
        .withColumn("parsed", prevent_inlining(parse_object_variant(col("payload"))))
        .withColumns(extracted_columns)
    )
    is_closed = col("action") == "closed"
    is_merged = is_closed & col("was_merged")

    def sum_merged_lines(column: str) -> Column:
        return coalesce(F.sum(when(is_merged, col(column))), lit(0))

    return (
        min_row_per_key(pr_events, "id", ["created_at", *extracted_columns])
        .groupBy("repo_id")
        .agg(
            count_if(col("action") == "opened").alias("opened"),
            count_if(is_merged).alias("merged"),
            (count_if(is_closed) - count_if(is_merged)).alias("declined"),
            try_divide(count_if(is_merged), count_if(is_closed)).alias("merge_rate"),
            sum_merged_lines("additions").alias("lines_added"),
            sum_merged_lines("deletions").alias("lines_deleted"),
        )
    )


def merge_times(landed: DataFrame) -> DataFrame:
    """Return each pull request's first review and merge since opening, and its repository's median time to merge."""
    parsed = col("parsed")
    event_type = col("event_type")
    created_at = col("created_at")
    action = extract_typed_field(parsed, "action", "string")
    was_merged = extract_typed_field(parsed, "pull_request.merged", "boolean")
    step = (
        when(event_type == PULL_REQUEST_REVIEW, "review")
        .when(action == "opened", "opened")
        .when((action == "closed") & was_merged, "merged")
    )
    events = _with_parsed_payload(
        filter_not_null(landed, "repo.id", "created_at"),
        PULL_REQUEST,
        PULL_REQUEST_REVIEW,
    )
    steps = events.select(
        "repo_id",
        extract_typed_field(parsed, "number", "bigint").alias("number"),
        step.alias("step"),
        created_at,
    )
    steps = materialize(filter_not_null(steps, "number", "step"))
    pr_keys = ["repo_id", "number"]
    open_times = (
        steps.filter(col("step") == "opened")
        .groupBy(*pr_keys)
        .agg(F.min(created_at).alias("opened_at"))
    )

    def get_first_step_time(step_name: str) -> Column:
        return F.min(
            when(
                (col("step") == step_name) & (created_at >= col("opened_at")),
                created_at,
            )
        )

    pull_requests = materialize(
        lookup_join(steps, open_times, pr_keys)
        .groupBy(*pr_keys, "opened_at")
        .agg(
            get_first_step_time("review").alias("first_review_at"),
            get_first_step_time("merged").alias("merged_at"),
        )
        .withColumn(
            "seconds_to_merge", unix_seconds("merged_at") - unix_seconds("opened_at")
        )
    )
    medians = exact_medians(pull_requests, "repo_id", "seconds_to_merge").toDF(
        "repo_id", "repo_median_seconds"
    )
    return lookup_join(pull_requests, medians, "repo_id", "left")


def commits(landed: DataFrame) -> DataFrame:
    """Return one row per repository and commit, with its earliest push and the number of pushes containing it."""
    parsed, commit = col("parsed"), col("commit")
    commit_array = try_variant_get(parsed, "$.commits", "array<variant>")
    pushed_commits = (
        _with_parsed_payload(filter_not_null(landed, "repo.id"), PUSH)
        .withColumn("ref", extract_typed_field(parsed, "ref", "string"))
        .withColumn("commit", explode(commit_array))
        .withColumns(
            {
                name: extract_typed_field(commit, name, "string")
                for name in ("sha", "message")
            }
        )
        .filter(isnotnull("sha"))
        .withColumns({"key": struct("repo_id", "sha"), "pushed_at": col("created_at")})
    )
    sort_columns = ["pushed_at", "event_id", "actor_id", "ref", "message"]
    first_pushes = min_row_per_key(
        pushed_commits, "key", sort_columns, push_count=count_distinct("event_id")
    )
    return first_pushes.select("key.*", *sort_columns, "push_count")


def _with_parsed_payload(landed: DataFrame, *event_types: str) -> DataFrame:
    parsed = prevent_inlining(parse_object_variant(col("payload")))
    return landed.filter(col("type").isin(*event_types)).select(
        *flat_columns(), parsed.alias("parsed")
    )
