"""Estimates checked against exact counts, and the incremental refresh against a rebuild."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from planlines.plans import diagnostics, report
from planlines.sources.tables import load_sources, read_table
from tests.oracle import bag


@pytest.fixture(scope="module")
def built(spark, data_dir):
    sources = load_sources(spark, os.path.join(data_dir, "sf0.01"))
    lines = report.provision_lines(sources).cache()
    groups = report.option_groups(lines)
    final = report.final_options(lines, groups).cache()
    yield lines, final
    lines.unpersist()
    final.unpersist()


def test_services_per_product_within_five_percent(built):
    lines, _ = built
    exact = {r["product_id"]: r["n"] for r in lines.groupBy("product_id").agg(
        F.count_distinct("service_id").alias("n")).collect()}
    estimate = {r["product_id"]: r["services_estimate"]
                for r in diagnostics.approx_services_per_product(lines).collect()}
    assert set(estimate) == set(exact)
    for product, n in exact.items():
        assert abs(estimate[product] - n) <= 0.05 * n


def test_busiest_services_within_one_percent(built):
    lines, _ = built
    counts = Counter(r["service_id"] for r in lines.select("service_id").collect())
    ranked = sorted(counts.values(), reverse=True)
    kth = ranked[min(20, len(ranked)) - 1]
    got = diagnostics.approx_lines_per_service(lines).collect()
    assert len(got) == min(20, len(counts))
    for row in got:
        exact = counts[row["service_id"]]
        assert abs(row["lines_estimate"] - exact) <= 0.01 * exact
        assert exact >= kth * 0.99


def test_option_length_quantiles_within_one_percent_rank(built):
    _, final = built
    lengths: dict[str, list[int]] = {}
    for r in final.select("provision_type", F.char_length("options").alias("n")).collect():
        lengths.setdefault(r["provision_type"], []).append(r["n"])
    got = {r["provision_type"]: r for r in
           diagnostics.approx_option_length_quantiles(final).collect()}
    assert set(got) == set(lengths)
    for ptype, values in lengths.items():
        values.sort()
        row = got[ptype]
        assert row["rows"] == len(values)
        for q, name in ((0.5, "p50"), (0.9, "p90")):
            target = q * len(values)
            ranks = [i + 1 for i, v in enumerate(values) if v == row[name]]
            assert ranks, f"{name} of {ptype} is not a length in the group"
            slack = max(1.0, 0.01 * len(values))
            assert min(abs(rank - target) for rank in ranks) <= slack + 1


def _same_tables(spark, left, right):
    for table in ("provision_lines", "option_groups", "final_options"):
        a, b = read_table(spark, left, table), read_table(spark, right, table)
        assert bag(tuple(r) for r in a.select(*b.columns).collect()) == bag(tuple(r) for r in b.collect())
