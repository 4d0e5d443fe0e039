"""Comparing a Spark result with the same result stated in SQL and run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        v = v.normalize()
        return format(v, "f")
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table in ``folder``."""
    con = duckdb.connect()
    for path in sorted(glob.glob(f"{folder}/*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def assert_same_rows(spark_df, con, sql: str) -> None:
    got = bag(tuple(r) for r in spark_df.collect())
    want = bag(con.execute(sql).fetchall())
    if got != want:
        only_got, only_want = got - want, want - got
        raise AssertionError(
            f"spark {sum(got.values())} rows, sql {sum(want.values())} rows; "
            f"{sum(only_got.values())} only in spark, e.g. {list(only_got)[:2]}; "
            f"{sum(only_want.values())} only in sql, e.g. {list(only_want)[:2]}")
