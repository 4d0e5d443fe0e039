"""The three report stages on small, hand-built tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from planlines.functions.text import render_option_text
from planlines.operators.concat import ordered_concat
from planlines.operators.joins import NULL_SAFE, SENTINEL
from planlines.plans import report
from planlines.sources.schemas import FINAL_COLUMNS, LINE_COLUMNS
from tests.builders import BASE_CODES, fact, label_rows, sources


def _count(df) -> int:
    return df.count()


# --- stage 1: which changes keep, drop or multiply a line -----------------------

def test_base_line_decodes_every_label(spark):
    (line,) = report.provision_lines(sources(spark)).collect()
    assert line["template_type"] == "Plan"
    assert line["product_type"] == "Group"
    assert line["service_name"] == "Medical"
    assert line["network_name"] == "In Network"       # trimmed
    assert line["provision_type"] == "Copay"          # trimmed
    assert line["value_string"] == "20.00"
    assert line["option_text"] == "Benefit Copay Adult 20.00 dollars per 1 visit"
    assert report.provision_lines(sources(spark)).columns == LINE_COLUMNS


@pytest.mark.parametrize("change, expected", [
    (dict(facts=[fact(status="I")]), 0),
    (dict(facts=[fact(status=" A")]), 0),
    (dict(product=[]), 0),
    (dict(product_history=[]), 0),
    (dict(product_history=[{"product_id": 1, "template_code": 1, "status": "I"}]), 0),
    (dict(codes=[r for r in BASE_CODES if r["domain"] != "template_type"]
          + label_rows("template_type", [(1, "Plan", "I")])), 0),
    (dict(product_history=[{"product_id": 1, "template_code": 1, "status": "A"},
                           {"product_id": 1, "template_code": 1, "status": "a"}]), 1),
    (dict(product_history=[{"product_id": 1, "template_code": 1, "status": "A"},
                           {"product_id": 1, "template_code": 2, "status": "A"}],
          codes=BASE_CODES + label_rows("template_type", [(2, "Other")])), 2),
    (dict(facts=[fact(), fact(record_id=2)]), 1),
])
def test_inner_joins_drop_or_multiply(spark, change, expected):
    assert _count(report.provision_lines(sources(spark, **change))) == expected


@pytest.mark.parametrize("change, column, value", [
    (dict(product_type=[{"code": 1, "category_code": 1, "status": "I"}]), "product_type", None),
    (dict(codes=[r for r in BASE_CODES if r["domain"] != "product_category"]
          + label_rows("product_category", [(1, "Group", "I")])), "product_type", None),
    (dict(facts=[fact(network_code=None)]), "network_name", None),
    (dict(facts=[fact(network_code=77)]), "network_name", None),
    (dict(codes=[r for r in BASE_CODES if r["domain"] != "network"]
          + label_rows("network", [(1, "In", " A")])), "network_name", None),
    (dict(codes=[r for r in BASE_CODES if r["domain"] != "provision_type"]
          + label_rows("provision_type", [(1, " Copay ", " A")])), "provision_type", "Copay"),
    (dict(facts=[fact(service_id=42)]), "service_name", None),
])
def test_left_lookups_keep_the_line(spark, change, column, value):
    rows = report.provision_lines(sources(spark, **change)).collect()
    assert len(rows) == 1
    assert rows[0][column] == value


def test_two_active_labels_multiply(spark):
    codes = BASE_CODES + label_rows("qualifier", [(1, "Child")])
    got = sorted(r["qualifier"] for r in report.provision_lines(sources(spark, codes=codes))
                 .collect())
    assert got == ["Adult", "Child"]


def test_keyed_staging_keeps_records_and_reduces_to_lines(spark):
    src = sources(spark, facts=[fact(), fact(record_id=2)])
    staging = report.keyed_staging(src)
    assert staging.count() == 2
    assert sorted(r["record_id"] for r in staging.collect()) == [1, 2]
    lines = report.provision_lines(src)
    assert staging.select(*LINE_COLUMNS).distinct().exceptAll(lines).count() == 0
    assert lines.exceptAll(staging.select(*LINE_COLUMNS).distinct()).count() == 0


# --- stages 2 and 3: grouping and the join back ---------------------------------

def _line(applies_to, ptype, end, order, text):
    return (1, applies_to, ptype, dt.datetime(2020, 1, 1),
            None if end is None else dt.datetime.fromisoformat(end), order, text)


GROUP_LINES = [
    ("a", _line(10, "Copay", None, 2, "y;")),
    ("b", _line(10, "Copay", None, None, "x;")),
    ("c", _line(10, "Copay", None, 3, None)),
    ("d", _line(None, "Copay", None, 1, "p")),
    ("e", _line(11, None, None, 1, "q")),
    ("f", _line(12, "Limit", None, 1, "m")),
    ("g", _line(12, "Limit", "1900-01-01", 1, "n")),
    ("h", _line(12, "Limit", "2021-01-01", 1, "k")),
]
_SCHEMA = ("product_id bigint, applies_to_id bigint, provision_type string, "
           "effective_from timestamp_ntz, effective_to timestamp_ntz, "
           "applies_to_order bigint, option_text string")


@pytest.fixture()
def group_lines(spark):
    df = spark.createDataFrame([row for _, row in GROUP_LINES], _SCHEMA)
    # Pad the other report columns with NULL so the stages see full lines.
    return df.select(*[F.col(c) if c in df.columns else F.lit(None).alias(c)
                       for c in LINE_COLUMNS], F.lit(0).alias("_pad")).drop("_pad")


def test_groups_concatenate_in_order_with_nulls_first(group_lines):
    groups = {(r["applies_to_id"], r["provision_type"], r["effective_to"]): r["options"]
              for r in report.option_groups(group_lines).collect()}
    assert len(groups) == 6
    assert groups[(10, "Copay", None)] == "x;y;"
    assert groups[(None, "Copay", None)] == "p"
    assert groups[(11, None, None)] == "q"
    assert groups[(12, "Limit", None)] == "m"
    assert groups[(12, "Limit", dt.datetime(1900, 1, 1))] == "n"


@pytest.mark.parametrize("mode, expected", [
    (SENTINEL, Counter({"x;y;": 3, "m": 2, "n": 2, "k": 1})),
    (NULL_SAFE, Counter({"x;y;": 3, "m": 1, "n": 1, "k": 1})),
])
def test_join_back_modes(group_lines, mode, expected):
    final = report.final_options(group_lines, report.option_groups(group_lines), mode)
    assert final.columns == FINAL_COLUMNS
    assert Counter(r["options"] for r in final.collect()) == expected


def test_ordered_concat_separator_and_repeats(spark):
    df = spark.createDataFrame(
        [(1, 2, "b"), (1, 1, "a"), (1, 1, "a"), (1, None, None), (2, 1, "z")],
        "k bigint, o bigint, t string")
    got = {r["k"]: r["options"] for r in ordered_concat(df, ["k"], "t", "o", sep=", ").collect()}
    assert got == {1: ", a, a, b", 2: "z"}
    got = {r["k"]: r["options"] for r in ordered_concat(df, ["k"], "t", "o").collect()}
    assert got == {1: "aab", 2: "z"}


# --- wording ----------------------------------------------------------------------

def _render(spark, **values):
    cols = ["line_type", "provision_type", "qualifier", "value_type_code", "value",
            "value_unit", "value_min", "value_max", "value_text", "value_increment",
            "period_type_code", "period_number", "period_unit", "period_min", "period_max",
            "period_text", "applies_to", "depends_on", "period_increment"]
    types = {"value_type_code": "bigint", "period_type_code": "bigint",
             "value": "decimal(11,2)", "value_min": "decimal(11,2)",
             "value_max": "decimal(11,2)", "value_increment": "decimal(14,2)",
             "period_number": "smallint", "period_min": "smallint", "period_max": "smallint",
             "period_increment": "decimal(5,2)"}
    row = spark.range(1).select(*[F.lit(values.get(c)).cast(types.get(c, "string")).alias(c)
                                  for c in cols])
    return row.select(render_option_text().alias("t")).first()["t"]


def test_default_wording(spark):
    assert _render(spark, provision_type="Copay", value_type_code=1, value="20.00",
                   value_unit="dollars", period_type_code=1, period_number=1,
                   period_unit="visit") == "Copay 20.00 dollars per 1 visit"
    assert _render(spark, provision_type="Deductible", value_type_code=2, value_min="100",
                   value_max="500", value_unit="dollars", value_increment="50") \
        == "Deductible 100.00 to 500.00 dollars by 50.00"
    assert _render(spark, provision_type="Referral", value_type_code=3,
                   value_text="Required") == "Referral Required"
    assert _render(spark, provision_type=" Copay ", value_type_code=9, value="1") == "Copay"
    assert _render(spark) is None


# --- filters and export order -------------------------------------------------------

def test_filters_apply_before_grouping(spark):
    src = sources(spark, facts=[fact(), fact(record_id=2, provision_id=101, service_id=2,
                                             applies_to_order=2, value="30.00")],
                  service=[{"service_id": 1, "parent_id": None},
                           {"service_id": 2, "parent_id": 1}],
                  service_history=[
                      {"service_id": 1, "name": "Medical", "status": "A",
                       "effective_from": "2019-01-01"},
                      {"service_id": 2, "name": "Lab", "status": "A",
                       "effective_from": "2019-01-01"}])
    whole = report.provision_report(src)
    assert {r["options"] for r in whole.collect()} == {
        "Benefit Copay Adult 20.00 dollars per 1 visit"
        "Benefit Copay Adult 30.00 dollars per 1 visit"}
    only = report.provision_report(src, service_id=2).collect()
    assert [r["options"] for r in only] == ["Benefit Copay Adult 30.00 dollars per 1 visit"]
    assert report.provision_report(src, provision_type="Copay", product_id=1).count() == 2
    assert report.provision_report(src, product_type="Nothing").count() == 0


def test_export_sort_order(spark):
    src = sources(spark, facts=[fact(record_id=i, provision_id=100 + i, applies_to_id=100 + i,
                                     applies_to_order=5 - i) for i in range(5)]
                  + [fact(record_id=9, provision_id=99, applies_to_id=None)])
    rows = report.lines_export_sorted(report.provision_lines(src)).collect()
    keys = [r["applies_to_id"] for r in rows]
    assert keys == [None, 100, 101, 102, 103, 104]


def test_report_rerun_replaces_tables(spark, scratch):
    src = sources(spark)
    first = report.provision_report(src, target=scratch).collect()
    second = report.provision_report(src, target=scratch).collect()
    assert first == second
    tables = report.read_report(spark, scratch)
    assert tables["provision_lines"].count() == 1
    assert tables["option_groups"].count() == 1
    assert tables["final_options"].count() == 1
    steps = [r["step"] for r in spark.read.parquet(f"{scratch}/run_log").collect()]
    assert Counter(steps) == Counter({"start": 2, "lines": 2, "groups": 2, "final": 2})


def test_final_export_reading_order_and_names(spark):
    src = sources(spark, facts=[fact(record_id=i, provision_id=100 + i, applies_to_id=100 + i,
                                     applies_to_order=1, product_id=1 + i % 2)
                                for i in range(6)],
                  product=[{"product_id": 1, "product_type_code": 1},
                           {"product_id": 2, "product_type_code": 1}],
                  product_history=[{"product_id": p, "template_code": 1, "status": "A"}
                                   for p in (1, 2)])
    rows = report.final_export_sorted(report.provision_report(src)).collect()
    assert rows[0].__fields__[:4] == ["Product Id", "Template Type", "Product Type", "Options"]
    keys = [(r["Product Id"], r["Applies To Id"]) for r in rows]
    assert keys == sorted(keys) and len(keys) == 6


def test_null_safe_final_builds_each_string_once(group_lines):
    plan = report.report_from_lines(group_lines, NULL_SAFE)._jdf.queryExecution().toString()
    assert "Window" not in plan


def test_custom_renderer_and_separator(spark):
    src = sources(spark, facts=[fact(), fact(record_id=2, provision_id=101, applies_to_order=2,
                                             value="30.00")])

    def terse(c):
        return F.concat_ws("=", c["provision_type"], c["value"].cast("string"))

    lines = report.provision_lines(src, renderer=terse)
    # The renderer sees labels as they are stored; the report's own column is trimmed.
    assert sorted(r["option_text"] for r in lines.collect()) == [" Copay =20.00", " Copay =30.00"]
    assert {r["provision_type"] for r in lines.collect()} == {"Copay"}
    (group,) = report.option_groups(lines, sep=" | ").collect()
    assert group["options"] == " Copay =20.00 |  Copay =30.00"


def test_attach_path_keeps_rows_and_multiplies_on_ties(spark):
    from planlines.operators.joins import attach_path
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "service_id bigint, v string")
    paths = spark.createDataFrame([(1, "x"), (1, "y"), (2, None)],
                                  "service_id bigint, name_path string")
    got = Counter((r["service_id"], r["name_path"]) for r in attach_path(rows, paths).collect())
    assert got == Counter({(1, "x"): 1, (1, "y"): 1, (2, None): 1, (3, None): 1})


def test_report_does_not_depend_on_input_layout(spark, data_dir):
    import os

    from planlines.sources.tables import Sources, load_sources
    from tests.oracle import bag
    base = load_sources(spark, os.path.join(data_dir, "sf0.001"))
    shuffled = Sources(*[getattr(base, name).repartition(5).sortWithinPartitions(
        F.rand(seed=7)) for name in Sources.__dataclass_fields__])
    assert bag(tuple(r) for r in report.provision_report(shuffled).collect()) == \
        bag(tuple(r) for r in report.provision_report(base).collect())


@settings(max_examples=15, deadline=None)
@given(rows=st.lists(st.tuples(st.integers(0, 3), st.one_of(st.none(), st.integers(-2, 2)),
                               st.one_of(st.none(), st.sampled_from(["a", "b", "é", "A", " ", ""]))),
                     min_size=1, max_size=25),
       sep=st.sampled_from(["", ";", " | "]))
def test_ordered_concat_matches_brute_force(spark, rows, sep):
    df = spark.createDataFrame(rows, "k bigint, o bigint, t string")
    got = {r["k"]: r["options"] for r in ordered_concat(df, ["k"], "t", "o", sep=sep).collect()}
    want = {}
    for key in {k for k, _, _ in rows}:
        pieces = [(o, t or "") for k, o, t in rows if k == key]
        pieces.sort(key=lambda p: (p[0] is not None, p[0] if p[0] is not None else 0,
                                   p[1].encode("utf-8")))
        want[key] = sep.join(t for _, t in pieces)
    assert got == want
