"""Ranking operators that use a total order to break ties deterministically."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    desc,
    isnotnull,
    regexp_extract,
    row_number,
    shiftright,
)

from forgepulse.operators.joins import lookup_join


def order_by_count_desc(count_col: str, label_col: str) -> list[Column]:
    """Build a sort order by count descending, then by label in code point order with nulls last."""
    return [desc(count_col), asc_nulls_last(label_col)]


def top_n_rows(
    df: DataFrame, limit: int, order_by: Sequence[Column], within: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``limit`` rows overall or per group, with a 1-based ``position``.

    Spark applies the limit in each task before the shuffle (``TakeOrderedAndProject``, or a
    partial ``WindowGroupLimit``), so no single task receives all the rows of a large group.
    """
    position = row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    if not within:
        return df.orderBy(*order_by).limit(limit).withColumn("position", position)
    return df.withColumn("position", position).filter(col("position") <= limit)


def with_stored_positions(
    parquet_df: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``position`` per group to a Parquet scan of rows written after ``orderBy``.

    A row's position is its index in its file plus the row counts of the group's preceding files. Only
    those counts go through a window, so groups may be of any size. Each file must contain a single group.
    """
    indexed = parquet_df.select(
        "*",
        col("_metadata.file_name").alias("_file"),
        col("_metadata.row_index").alias("_row"),
    )
    part_number = regexp_extract("_file", r"^part-(\d+)", 1).cast("long")
    file_window = Window.partitionBy(*within).orderBy(part_number, "_file")
    offsets = (
        indexed.groupBy(*within, "_file")
        .agg(count("*").alias("_size"))
        .select(
            *within,
            "_file",
            (F.sum("_size").over(file_window) - col("_size")).alias("_offset"),
        )
    )
    position = col("_offset") + col("_row") + 1
    return indexed.join(offsets, [*within, "_file"]).select(
        *parquet_df.columns, position.alias("position")
    )


def exact_medians(
    df: DataFrame, group_col: str, value_col: str, bucket_bits: int = 12
) -> DataFrame:
    """Compute the exact ``median`` of an integer column per group, ignoring nulls.

    A coarse histogram locates the buckets containing the median, and only their distinct values are sorted.
    """
    counts = df.filter(isnotnull(value_col)).groupBy(group_col, value_col).count()
    counts = counts.withColumn("bucket", shiftright(value_col, bucket_bits))
    group_window = Window.partitionBy(group_col)

    def contains_median(cumulative_count: Column, size: Column) -> Column:
        return (2 * cumulative_count >= col("total")) & (
            2 * (cumulative_count - size) <= col("total")
        )

    median_buckets = (
        counts.groupBy(group_col, "bucket")
        .agg(F.sum("count").alias("size"))
        .withColumns(
            {
                "total": F.sum("size").over(group_window),
                "through": F.sum("size").over(group_window.orderBy("bucket")),
            }
        )
        .filter(contains_median(col("through"), col("size")))
    )
    bucket_cumulative_count = F.sum("count").over(
        Window.partitionBy(group_col, "bucket").orderBy(value_col)
    )
    return (
        lookup_join(counts, median_buckets, [group_col, "bucket"])
        .withColumn("through", col("through") - col("size") + bucket_cumulative_count)
        .filter(contains_median(col("through"), col("count")))
        .groupBy(group_col)
        .agg(avg(value_col).alias("median"))
    )
