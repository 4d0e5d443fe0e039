"""Staging rules, exports in order, table audits and streams over folders of files."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from planlines.plans import diagnostics, provisions, report
from planlines.sources.schemas import STAGING_COLUMNS, TEXT_LOOKUP, CODE_LOOKUP
from planlines.sources.tables import load_sources
from tests.builders import table


def test_staging_reports_planted_violations_and_keeps_rows(spark, data_dir, scratch):
    rows = report.keyed_staging(load_sources(spark, os.path.join(data_dir, "sf0.001"))).limit(3).cache()
    stored, none = report.store_keyed_staging(rows.dropDuplicates(["record_id"]), f"{scratch}/staging")
    first = stored.count()
    assert stored.columns == STAGING_COLUMNS
    # A repeated key and an overlong text, made up for the test.
    planted = rows.limit(1).withColumn("option_text", F.lit("x" * 251))
    stored, broken = report.store_keyed_staging(planted, f"{scratch}/staging")
    assert stored.count() == first + 1
    found = {(r["rule"], r["column"]): r["violations"] for r in broken.collect()}
    assert found[("unique", "record_id")] >= 2 and found[("max_length", "option_text")] >= 1


def test_exports_come_back_in_order(spark, data_dir):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        folder = os.path.join(data_dir, "sf0.001")
        lines = report.lines_export_sorted_query(spark, folder).select("template_type").collect()
        final = report.final_export_sorted_query(spark, folder).select("Product Id").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    templates = [(r[0] is not None, (r[0] or "").encode()) for r in lines]
    assert templates == sorted(templates)
    assert [r[0] for r in final] == sorted(r[0] for r in final)


def test_the_final_export_keeps_its_lines_while_it_groups_and_sorts_them(spark, data_dir, monkeypatch):
    kept, option_groups = [], report.option_groups

    def watched(lines, sep=""):
        kept.append(lines.storageLevel.useDisk)
        return option_groups(lines, sep)

    monkeypatch.setattr(report, "option_groups", watched)
    report.final_export_sorted_query(spark, os.path.join(data_dir, "sf0.001"))
    assert kept == [True]


def test_audit_counts_a_plain_table(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/provision_lines.parquet")
    rows = {r["table"]: (r["state"], r["rows"]) for r in diagnostics.row_count_audit(spark, [scratch]).collect()}
    assert rows == {"provision_lines": ("present", 3), "option_groups": ("missing", None),
                    "final_options": ("missing", None)}


def test_text_labels_conflict_only_within_their_pair(spark):
    texts = [{"kind": "value", "set_id": s, "value_id": v, "label": label, "status": "A"}
             for s, v, label in ((1, 1001, "a"), (2, 1, "b"), (3, 1, "c"), (3, 1, "d"))]
    found = provisions.code_label_conflicts(table(spark, CODE_LOOKUP, []), table(spark, TEXT_LOOKUP, texts))
    assert [tuple(r) for r in found.collect()] == [("text_value", 3001, 2)]
