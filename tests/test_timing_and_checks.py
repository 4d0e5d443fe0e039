"""Run timings, table checks, reconciliation and the table sinks."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType
from planlines.plans import diagnostics
from planlines.sources.schemas import RUN_LOG
from planlines.sources.tables import (append_table, ensure_table, materialize, read_table,
                                      replace_table, table_exists, write_clustered)

# Step durations recorded for four runs of the job; each triple adds up to its total.
RECORDED_RUNS = [
    ((1_416_371, 98_163, 245_139), 1_759_673, ("80.49", "5.58", "13.93")),
    ((16_664, 2_052, 3_829), 22_545, ("73.91", "9.10", "16.98")),
    ((13_351, 1_794, 3_609), 18_754, ("71.19", "9.57", "19.24")),
    ((1_359_077, 103_265, 244_111), 1_706_453, ("79.64", "6.05", "14.31")),
]


def _run_log(spark):
    rows = []
    start = dt.datetime(2025, 6, 13, 9, 0, 0)
    for run_id, (steps, _, _) in enumerate(RECORDED_RUNS):
        ts = start + dt.timedelta(days=run_id)
        rows.append((run_id, "start", ts))
        for name, ms in zip(("lines", "groups", "final"), steps):
            ts = ts + dt.timedelta(milliseconds=ms)
            rows.append((run_id, name, ts))
            rows.append((run_id, name, ts))       # a checkpoint written twice
    rows.append((99, "start", start))             # a run that stopped at once
    return spark.createDataFrame(rows, RUN_LOG)


def test_reconcile_variants(spark):
    old = spark.createDataFrame([(1, None), (1, None), (2, "b")], "a bigint, b string")
    new = spark.createDataFrame([(1, None), (3, "c")], "a bigint, b string")
    (row,) = diagnostics.reconcile_variants(old, new, ["a", "b"]).collect()
    assert row.asDict() == {"old_rows": 3, "new_rows": 2, "old_distinct": 2,
                            "new_distinct": 2, "only_old": 1, "only_new": 1}
    (same,) = diagnostics.reconcile_variants(old, old, ["a", "b"]).collect()
    assert same["only_old"] == same["only_new"] == 0


SMALL = StructType([StructField("k", LongType()), StructField("v", StringType())])


def test_replace_and_append_versions(spark, scratch):
    first = spark.createDataFrame([(1, "a")], SMALL)
    assert not table_exists(spark, scratch, "t")
    replace_table(first, scratch, "t")
    append_table(spark.createDataFrame([(2, "b")], SMALL), scratch, "t")
    assert sorted(r["k"] for r in read_table(spark, scratch, "t").collect()) == [1, 2]
    replace_table(spark.createDataFrame([(3, "c")], SMALL), scratch, "t")
    assert [r["k"] for r in read_table(spark, scratch, "t").collect()] == [3]
    assert table_exists(spark, scratch, "t")


def test_materialize_refuses_to_overwrite(spark, scratch):
    df = spark.createDataFrame([(1, "a")], SMALL)
    materialize(df, f"{scratch}/m")
    with pytest.raises(Exception):
        materialize(df, f"{scratch}/m")


def test_ensure_table_keeps_rows(spark, scratch):
    path = f"{scratch}/ensured"
    assert ensure_table(spark, path, SMALL).count() == 0
    spark.createDataFrame([(1, "a")], SMALL).write.mode("append").parquet(path)
    assert ensure_table(spark, path, SMALL).count() == 1


def test_write_clustered_orders_each_file(spark, scratch):
    df = spark.createDataFrame([(i, str(i)) for i in range(100, 0, -1)], SMALL)
    out = write_clustered(df, f"{scratch}/c", ["k"], partitions=4)
    per_file = out.withColumn("f", F.input_file_name()).groupBy("f").agg(
        F.min("k").alias("lo"), F.max("k").alias("hi")).orderBy("lo").collect()
    assert len(per_file) == 4
    assert all(a["hi"] < b["lo"] for a, b in zip(per_file, per_file[1:]))
    assert out.count() == 100


def test_row_count_audit(spark, scratch):
    replace_table(spark.createDataFrame([], SMALL), scratch, "option_groups")
    rows = {(r["namespace"], r["table"]): (r["state"], r["rows"]) for r in
            diagnostics.row_count_audit(spark, [scratch, scratch]).collect()}
    assert rows == {(scratch, "provision_lines"): ("missing", None),
                    (scratch, "option_groups"): ("present", 0),
                    (scratch, "final_options"): ("missing", None)}


def test_compared_rows_travel_as_digests(spark):
    old = spark.createDataFrame([("a", None), (None, "a"), ("1:a", "b"), ("1", ":ab")], "a string, b string")
    compared = diagnostics.reconcile_variants(old, old.where("a IS NULL"), ["a", "b"])
    assert "hashpartitioning(_row" in compared._jdf.queryExecution().executedPlan().toString()
    (row,) = compared.collect()
    assert (row["old_distinct"], row["new_distinct"], row["only_old"], row["only_new"]) == (4, 1, 3, 0)
