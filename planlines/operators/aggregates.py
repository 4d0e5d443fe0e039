"""Whole-row deduplication and row counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows of ``columns`` (all by default) with exact repeats removed; NULLs compare equal.

    Spark plans this as a partial aggregate before the shuffle, so repeats
    collapse on the map side and a heavily repeated row costs one shuffled row
    per partition.
    """
    return (df.select(*columns) if columns else df).distinct()


def count_by(df: DataFrame, key: str, name: str = "rows") -> DataFrame:
    """Rows per value of ``key``; NULL is a value of its own."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def row_digest(columns: list[str]) -> Column:
    """32 bytes that tell rows apart on ``columns``, NULLs comparing equal.

    Wide rows that are only compared or counted travel as their digest.  Each
    value is led by its length, so no two rows give the same text.
    """
    texts = [F.col(c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.char_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))
