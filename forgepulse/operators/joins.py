"""Joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with one or a few rows per key, using null-safe equality.

    Adaptive query execution splits a skewed key across tasks only if both sides come directly from a
    shuffle and the next operator does not rely on the join's output partitioning. A plain join to an
    aggregate on the same key fails both conditions. Null-safe equality hashes the key differently
    from ``groupBy``, which satisfies both. A lookup table that is small at runtime is still broadcast.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def salted_join(
    probe_df: DataFrame,
    skewed_df: DataFrame,
    on: Sequence[str],
    rows_per_salt: int = 1024,
) -> DataFrame:
    """Run a many-to-many equi-join, salting each key of ``skewed_df`` into buckets of about ``rows_per_salt`` rows.

    The number of salts scales with the key's row count, and ``probe_df`` rows are replicated for every salt.
    """
    salt_counts = skewed_df.groupBy(*on).agg(
        ceil(count("*") / rows_per_salt).alias("_tiles")
    )
    salted = lookup_join(skewed_df, salt_counts, on).withColumn(
        "_tile", pmod(xxhash64(*skewed_df.columns), "_tiles")
    )
    replicated = lookup_join(probe_df, salt_counts, on).withColumn(
        "_tile", explode(sequence(lit(0), col("_tiles") - 1))
    )
    return (
        replicated.drop("_tiles")
        .join(salted.drop("_tiles"), [*on, "_tile"])
        .drop("_tile")
    )
