"""Joining option groups back to their lines."""

from __future__ import annotations

import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An open end date is matched as this date in the default mode, so a NULL end
# and a real 1900-01-01 end meet each other.
OPEN_END_SENTINEL = "1900-01-01 00:00:00"

SENTINEL = "sentinel"
NULL_SAFE = "null_safe"


def open_end_sentinel(c):
    return F.coalesce(c, F.lit(OPEN_END_SENTINEL).cast("timestamp_ntz"))


def _within(a: Column, b: Column) -> Column:
    """Equality that Spark tests on pairs of rows instead of shuffling both sides by it."""
    return (a >= b) & (a <= b)


def join_open_ended(lines: DataFrame, groups: DataFrame, keys: list[str], end: str,
                    mode: str = SENTINEL, how: str = "inner",
                    placed_by: list[str] | None = None) -> DataFrame:
    """Join on plain equality of ``keys`` (NULL never matches) and on ``end``.

    ``sentinel`` compares ends with NULL read as 1900-01-01 on both sides;
    ``null_safe`` matches NULL with NULL only.  Group columns other than the
    keys are appended to the line columns.

    ``placed_by`` names those of the ``keys`` by which rows meet; the others
    and the end are compared within them.  Sides that are already partitioned
    by exactly these columns then join without a shuffle or a sort.
    """
    g = groups.select(*[F.col(k).alias(f"_g_{k}") for k in keys + [end]],
                      *[c for c in groups.columns if c not in keys + [end]])
    if placed_by:
        g = g.hint("shuffle_hash")
    equal = {k: operator.eq if k in (placed_by or keys) else _within for k in keys}
    cond = [equal[k](F.col(k), F.col(f"_g_{k}")) for k in keys]
    same_end = _within if placed_by else operator.eq
    if mode == SENTINEL:
        cond.append(same_end(open_end_sentinel(F.col(end)), open_end_sentinel(F.col(f"_g_{end}"))))
    elif mode == NULL_SAFE:
        both_open = F.col(end).isNull() & F.col(f"_g_{end}").isNull()
        cond.append(both_open | _within(F.col(end), F.col(f"_g_{end}")) if placed_by
                    else F.col(end).eqNullSafe(F.col(f"_g_{end}")))
    else:
        raise ValueError(f"unknown end-date mode {mode!r}")
    joined = lines.join(g, cond, how)
    return joined.drop(*[f"_g_{k}" for k in keys + [end]])


def attach_path(df: DataFrame, paths: DataFrame, key: str = "service_id",
                paths_key: str = "service_id", path: str = "name_path") -> DataFrame:
    """Left-join each row to the path of its key.

    A key with no path (unreachable, or absent from ``paths``) gets NULL and
    keeps its row; a key with several paths (tied names) gets one row per path.
    ``paths`` holds ``paths_key`` and ``path``; a broadcast hint on it is kept.
    """
    if paths_key == key:
        return df.join(paths, key, "left")
    return df.join(paths, F.col(key) == F.col(paths_key), "left").drop(paths_key)
