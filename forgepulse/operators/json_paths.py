"""Profiling of the key paths and value types in a column of JSON objects."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    first,
    lit,
    parse_json,
    schema_of_variant,
)

from forgepulse.functions.json_text import (
    prevent_inlining,
    json_kind,
    variant_to_map,
    parse_object_variant,
)
from forgepulse.sources.scratch import materialize


def aggregate_by_shape(df: DataFrame, group_col: str, json_col: str) -> DataFrame:
    """Aggregate JSON strings to one ``example`` and a ``row_count`` per group and inferred schema (``shape``).

    Strings that are not exactly one JSON object are dropped. Objects with the same schema have the
    same keys and value types, so only the examples need to be traversed.
    """
    json_schema = prevent_inlining(
        schema_of_variant(parse_object_variant(col(json_col)))
    )
    return (
        df.select(group_col, json_col, json_schema.alias("shape"))
        .filter(col("shape").isNotNull())
        .groupBy(group_col, "shape")
        .agg(count("*").alias("row_count"), first(json_col).alias("example"))
    )


def count_key_paths(shapes: DataFrame, group_col: str) -> DataFrame:
    """Count rows per group, dotted key ``path`` and value type (``kind``).

    Nested objects are traversed to any depth; arrays are not traversed.
    """
    base_cols = [group_col, "shape", "row_count"]
    objects = shapes.select(
        *base_cols, lit("").alias("prefix"), parse_json("example").alias("object")
    )
    levels = []
    while True:
        level = objects.select(
            *base_cols, "prefix", explode(variant_to_map(col("object")))
        ).select(
            *base_cols,
            concat("prefix", "key").alias("path"),
            json_kind(col("value")),
            "value",
        )
        levels.append(level.drop("value"))
        nested = level.filter(col("kind") == "object")
        if nested.isEmpty():
            break
        prefix = concat("path", lit(".")).alias("prefix")
        objects = materialize(
            nested.select(*base_cols, prefix, col("value").alias("object"))
        )
    # A key containing a dot can produce the same path as a nested key; deduplicate so the row counts once.
    paths = reduce(DataFrame.unionByName, levels).distinct()
    return paths.groupBy(group_col, "path", "kind").agg(
        F.sum("row_count").alias("row_count")
    )
