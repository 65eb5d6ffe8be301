"""Deterministic stratified sampling with exact sample sizes."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, isnull, lit, row_number, xxhash64

from forgepulse.functions.buckets import log_scale_bucket
from forgepulse.operators.joins import lookup_join
from forgepulse.sources.scratch import materialize


def stratified_sample(
    df: DataFrame, stratum_col: str, fraction: float, seed: int
) -> DataFrame:
    """Uniformly sample ``fraction`` of each stratum's distinct rows, rounding the sample size up.

    The rows with the lowest seeded hash of their values are selected, so the sample does not depend
    on input partitioning or order. No stratum is fully sorted: a histogram of the hashes locates the
    cutoff bucket where a stratum reaches its sample size, and only that bucket is ranked.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"fraction must be above 0 and at most 1, not {fraction}")
    columns = df.columns
    # xxhash64 skips nulls, so null flags distinguish rows that have the same values in different columns.
    row_hash = xxhash64(
        lit(seed).cast("long"), *columns, *[isnull(name) for name in columns]
    )
    # With n rows, the cutoff is about sqrt(n) rows from its expected position, so its bucket is about that size.
    bucket = log_scale_bucket(
        col("_ticket"), centre=(fraction - 0.5) * 2.0**64, growth=2
    )
    hashed = df.withColumn("_ticket", row_hash).withColumn("_bucket", bucket)
    cutoff_buckets = materialize(
        _find_cutoff_buckets(hashed.distinct(), stratum_col, Fraction(str(fraction)))
    )
    within_cutoff = col("_bucket") <= col("_last_bucket")
    candidates = materialize(
        lookup_join(hashed, cutoff_buckets, stratum_col)
        .filter(within_cutoff)
        .distinct()
    )

    hash_window = Window.partitionBy(stratum_col).orderBy("_ticket", *columns)
    below_cutoff = candidates.filter(col("_bucket") < col("_last_bucket"))
    at_cutoff = (
        candidates.filter(col("_bucket") == col("_last_bucket"))
        .withColumn("_rank", row_number().over(hash_window))
        .filter(col("_rank") <= col("_places_left"))
    )
    return below_cutoff.select(*columns).unionByName(at_cutoff.select(*columns))


def _find_cutoff_buckets(
    hashed: DataFrame, stratum_col: str, fraction: Fraction
) -> DataFrame:
    """Find the bucket where each stratum reaches its sample size, and the number of rows to take from it."""
    stratum_window = Window.partitionBy(stratum_col)
    stratum_size = F.sum("count").over(stratum_window).cast("decimal(19,0)")
    sample_size = call_function(
        "div",
        stratum_size * fraction.numerator + (fraction.denominator - 1),
        lit(fraction.denominator),
    )
    preceding_count = F.sum("count").over(stratum_window.orderBy("_bucket")) - col(
        "count"
    )
    return (
        hashed.groupBy(stratum_col, "_bucket")
        .count()
        .withColumn("_places_left", sample_size - preceding_count)
        .filter(col("_places_left").between(1, col("count")))
        .select(stratum_col, col("_bucket").alias("_last_bucket"), "_places_left")
    )
