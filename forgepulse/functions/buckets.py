"""Log-scale histogram buckets: narrow near a chosen centre, yet few across the full 64-bit range."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, log, signum


def log_scale_bucket(value: Column, centre: float, growth: int) -> Column:
    """Return an order-preserving bucket index. Bucket widths grow by a factor of ``growth`` away from ``centre``.

    The 64-bit range spans about 128 buckets at a growth factor of 2, and about 32 at a factor of 16.
    """
    distance = value.cast("double") - centre
    return (signum(distance) * ceil(log(float(growth), F.abs(distance) + 1))).cast(
        "int"
    )
