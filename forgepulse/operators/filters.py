"""Row filters shared by several reports."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from forgepulse.functions.events import has_bot_login, is_watch
from forgepulse.operators.joins import lookup_join


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all ``columns`` are non-null. Unlike ``dropna``, this is pushed down to the scan."""
    return df.filter(reduce(operator.and_, [col(name).isNotNull() for name in columns]))


def filter_watch_events(events: DataFrame, *required_cols: str) -> DataFrame:
    """Keep watch events where all ``required_cols`` are non-null."""
    return filter_not_null(events, *required_cols).filter(is_watch())


def get_bot_ids(events: DataFrame) -> DataFrame:
    """Return the ``actor_id`` of every account that has a bot login anywhere in ``events``."""
    return (
        filter_not_null(events, "actor_id")
        .filter(has_bot_login())
        .select("actor_id")
        .distinct()
    )


def exclude_bots(df: DataFrame, events: DataFrame) -> DataFrame:
    return lookup_join(df, get_bot_ids(events), "actor_id", "left_anti")
