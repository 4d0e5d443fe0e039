"""Picking the current version of versioned rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from planlines.functions.status import is_active


def max_active_date(history: DataFrame, key: str, date: str = "effective_from",
                    status: str = "status") -> DataFrame:
    """Latest active effective date per key; rows with a NULL date never count."""
    return (history.where(is_active(status) & F.col(date).isNotNull() & F.col(key).isNotNull())
            .groupBy(key).agg(F.max(date).alias(date)))


def latest_active_version(history: DataFrame, key: str, date: str = "effective_from",
                          status: str = "status") -> DataFrame:
    """Active rows whose date equals their key's latest active date; ties all stay.

    ``rank() == 1`` lets Spark plan a partial window-group limit, which keeps
    only each key's top rows on the map side before the shuffle, so a key with
    a very long history ships just its newest rows.
    """
    active = history.where(is_active(status) & F.col(date).isNotNull())
    latest = Window.partitionBy(key).orderBy(F.col(date).desc())
    return (active.withColumn("_rank", F.rank().over(latest))
            .where(F.col("_rank") == 1).drop("_rank"))
