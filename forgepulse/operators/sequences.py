"""Skew-resistant ``lag``, ``lead`` and ``row_number`` that avoid sorting all of a key's rows in one task.

Rows are bucketed into ten-minute slots and windowed within each slot. A key's slots are then linked
using at most two rows per slot. However skewed a key is, a window partition holds either ten
minutes of its rows or a few rows for every ten minutes of history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    lag,
    lead,
    row_number,
    struct,
    when,
)

from forgepulse.functions import utc

SLOT_SECONDS = 600


def with_previous(
    df: DataFrame,
    key: str,
    time_col: str,
    carry: Sequence[str] = (),
    ties: Sequence[Column] = (),
) -> DataFrame:
    """Add a ``previous`` struct with the time and ``carry`` columns of the key's preceding row, or null if none.

    Rows are ordered by ``time_col``, which must be non-null, and then by the tie-breakers in ``ties``.
    """
    return _with_neighbour(df, key, time_col, carry, [asc(time_col), *ties], "previous")


def with_next(df: DataFrame, key: str, time_col: str) -> DataFrame:
    """Add a ``next`` struct with the time of the key's following row, or null if none."""
    return _with_neighbour(df, key, time_col, (), [desc(time_col)], "next")


def with_row_number(
    df: DataFrame, key: str, time_col: str, output_col: str
) -> DataFrame:
    """Add a 1-based row number per key, ordered by ``time_col``."""
    bucketed = df.withColumn("_slot", utc.time_bucket(time_col, SLOT_SECONDS))
    cumulative_count = F.sum("count").over(Window.partitionBy(key).orderBy("_slot"))
    offsets = (
        bucketed.groupBy(key, "_slot")
        .count()
        .select(key, "_slot", (cumulative_count - col("count")).alias("_offset"))
    )
    slot_row_number = row_number().over(
        Window.partitionBy(key, "_slot").orderBy(time_col)
    )
    return bucketed.join(offsets, [key, "_slot"]).select(
        *df.columns, (col("_offset") + slot_row_number).alias(output_col)
    )


def _with_neighbour(
    df: DataFrame,
    key: str,
    time_col: str,
    carry: Sequence[str],
    order_by: Sequence[Column],
    output_col: str,
) -> DataFrame:
    neighbour = lag(struct(time_col, *carry))
    slot_window = Window.partitionBy(key, "_slot").orderBy(*order_by)
    is_first_in_slot = col("_near").isNull()
    # Null for each slot's first and last rows, so all of a key's boundary rows share one window partition.
    interior_slot = when(~is_first_in_slot & ~col("_closes_slot"), col("_slot"))
    cross_slot_window = Window.partitionBy(key, interior_slot).orderBy(
        *order_by, is_first_in_slot.desc()
    )
    return (
        df.withColumn("_slot", utc.time_bucket(time_col, SLOT_SECONDS))
        .withColumns(
            {
                "_near": neighbour.over(slot_window),
                "_closes_slot": lead(time_col).over(slot_window).isNull(),
            }
        )
        .select(
            *df.columns,
            coalesce("_near", neighbour.over(cross_slot_window)).alias(output_col),
        )
    )
