"""The physical plans of the report stages have the shape we rely on at scale."""

from __future__ import annotations

import os

import pytest

from planlines.plans import report, services
from planlines.sources.tables import load_sources


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def stages(spark, data_dir):
    sources = load_sources(spark, os.path.join(data_dir, "sf0.001"))
    lines = report.provision_lines(sources)
    groups = report.option_groups(lines)
    return lines, groups, report.final_options(lines, groups)


def test_no_python_and_no_pairwise_joins(stages):
    for df in stages:
        plan = _plan(df)
        for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin",
                    "CartesianProduct"):
            assert bad not in plan, bad


def test_code_tables_are_broadcast(stages):
    lines, _, _ = stages
    plan = _plan(lines)
    # Ten single-key code lookups, two relationship roles and two text lookups.
    assert plan.count("BroadcastHashJoin") >= 14


def test_scans_read_only_the_columns_used(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    plan = _plan(services.max_active_service_date_query(spark, folder))
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "service_id" in schema and "effective_from" in schema
    assert "name" not in schema


def test_status_filter_sits_on_the_fact_scan(stages):
    lines, _, _ = stages
    plan = _plan(lines).splitlines()
    scans = [i for i, line in enumerate(plan)
             if "FileScan parquet" in line and "applies_to_order" in line]
    assert scans, "no scan of the fact table"
    above = " ".join(plan[max(0, scans[0] - 3):scans[0]])
    assert "Filter" in above and "rtrim" in above


def test_grouping_and_join_back_shuffle_on_group_keys(stages):
    _, groups, final = stages
    assert "ObjectHashAggregate" in _plan(groups) or "SortAggregate" in _plan(groups) \
        or "HashAggregate" in _plan(groups)
    assert "SortMergeJoin" in _plan(final) or "BroadcastHashJoin" in _plan(final)


def test_large_dimensions_take_the_shuffled_join(spark, data_dir):
    """With a zero broadcast bound, products and paths shuffle-join and give the same lines."""
    from planlines.session import MAX_BROADCAST_BYTES_CONF
    from tests.oracle import bag

    sources = load_sources(spark, os.path.join(data_dir, "sf0.001"))
    broadcast_lines = bag(tuple(r) for r in report.provision_lines(sources).collect())
    spark.conf.set(MAX_BROADCAST_BYTES_CONF, "0")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = report.provision_lines(sources)
        shuffled_lines = bag(tuple(r) for r in lines.collect())
        plan = _plan(lines)
    finally:
        spark.conf.unset(MAX_BROADCAST_BYTES_CONF)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan
    assert shuffled_lines == broadcast_lines


def _moves_above_the_fact(plan: str) -> int:
    """How many exchanges the rows of the fact pass: those above its scan in the tree of the plan."""
    lines = [line for line in plan.splitlines() if line.strip()]
    depths = [len(line) - len(line.lstrip(" :+-*")) for line in lines]
    at = next(i for i, line in enumerate(lines) if "FileScan parquet" in line and "applies_to_order" in line)
    found, depth = 0, depths[at]
    for i in range(at - 1, -1, -1):
        if depths[i] < depth:
            depth, found = depths[i], found + ("Exchange " in lines[i])
    return found


def test_large_dimensions_come_to_the_fact_which_moves_once(spark, data_dir):
    from planlines.session import JOINS_IN_PLACE, MAX_BROADCAST_BYTES_CONF, conf_set, kept_on_disk

    large = {MAX_BROADCAST_BYTES_CONF: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    sources = load_sources(spark, os.path.join(data_dir, "sf0.001"))
    with conf_set(spark, large):
        # Code tables stay small; only products and services are too many to copy.
        dims = report.build_dimensions(sources)
        dims.lookups.max_bytes = 1 << 20
        lines = report.provision_lines(sources, dims)
        with conf_set(spark, JOINS_IN_PLACE):
            assert _moves_above_the_fact(_plan(lines)) == 1
        with kept_on_disk(lines) as kept:
            final = report.report_from_lines(kept)
            assert not _moves(_plan(final).split("InMemoryRelation")[0])
            rows = final.localCheckpoint()
    expected = report.report_from_lines(report.provision_lines(sources))
    assert rows.exceptAll(expected).count() == expected.exceptAll(rows).count() == 0


def test_code_tables_are_broadcast_by_their_bytes(spark):
    from planlines.operators.lookups import Lookups, lookup_active, PROVISION_CODE_LOOKUPS, table_bytes
    from tests.builders import sources
    src = sources(spark)
    size = table_bytes(src.code_lookup)
    assert size > 64 * src.code_lookup.count()
    for limit, hinted in ((size, True), (size - 1, False)):
        lookups = Lookups(src.code_lookup, src.text_lookup, limit)
        plan = lookup_active(src.provision_history, lookups, PROVISION_CODE_LOOKUPS[:1])._jdf.queryExecution()
        assert ("strategy=broadcast" in plan.analyzed().toString()) == hinted


def test_the_fact_is_shuffled_once_before_its_codes_become_texts(stages):
    for df in stages:
        plan = _plan(df)
        assert "hashpartitioning" in plan
        assert "ENSURE_REQUIREMENTS" not in plan


def _moves(plan: str) -> list[int]:
    """Lines of a plan that move rows between tasks, broadcasts of small tables left out."""
    return [i for i, line in enumerate(plan.splitlines()) if "Exchange " in line and "partitioning(" in line]


def test_staging_rows_travel_to_their_record_order_before_their_labels_are_attached(spark, data_dir):
    with report.staging_rows(load_sources(spark, os.path.join(data_dir, "sf0.001")), by_record=True) as staging:
        plan = _plan(staging.orderBy("record_id")).split("InMemoryRelation")[0]
    moves = _moves(plan)
    assert len(moves) == 1 and "rangepartitioning(record_id" in plan.splitlines()[moves[0]]
    # Nine codes, two relationship roles and two texts are looked up above the exchange.
    assert "\n".join(plan.splitlines()[:moves[0]]).count("BroadcastHashJoin") >= 13


def test_staging_rows_leave_the_session_as_it_was(spark, data_dir):
    from planlines.session import JOINS_IN_PLACE, conf_set

    with conf_set(spark, dict.fromkeys(JOINS_IN_PLACE, "true")):
        with report.staging_rows(load_sources(spark, os.path.join(data_dir, "sf0.001"))) as staging:
            assert {key: spark.conf.get(key) for key in JOINS_IN_PLACE} == JOINS_IN_PLACE
            staging.count()
        assert {spark.conf.get(key) for key in JOINS_IN_PLACE} == {"true"}


def test_staging_rows_are_written_once(spark, data_dir, monkeypatch):
    from planlines.plans import diagnostics
    from planlines.sources.schemas import STAGING_COLUMNS
    written, cut_lineage = [], report.cut_lineage

    def watched(df, *metrics):
        written.append(df.columns)
        return cut_lineage(df, *metrics)

    for module in (report, diagnostics):
        monkeypatch.setattr(module, "cut_lineage", watched)
    folder = os.path.join(data_dir, "sf0.001")
    report.keyed_staging_query(spark, folder)
    result = diagnostics.reconcile_staging_lines_query(spark, folder).first()
    assert result["only_in_staging"] == result["only_in_lines"] == 0 < result["lines_rows"]
    assert written and STAGING_COLUMNS not in written


def test_lines_in_reading_order_move_each_fact_row_once(spark, data_dir):
    sources = load_sources(spark, os.path.join(data_dir, "sf0.001"))
    ordered = report.provision_lines_in_order(sources)
    moves = _moves(_plan(ordered))
    assert len(moves) == 1 and "rangepartitioning" in _plan(ordered).splitlines()[moves[0]]
    expected = report.lines_export_sorted(report.provision_lines(sources))
    assert ordered.exceptAll(expected).count() == expected.exceptAll(ordered).count() == 0
    keys = report.LINES_EXPORT_ORDER
    assert ordered.select(keys).collect() == expected.select(keys).collect()


def test_an_export_comes_back_as_it_was_sorted(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for query in (report.lines_export_sorted_query, report.final_export_sorted_query):
        rows = query(spark, folder)
        assert not _moves(_plan(rows).split("InMemoryRelation")[0])
        rows.unpersist()


def test_small_summaries_are_written_while_lines_are_joined_in_place(spark, data_dir, monkeypatch):
    from planlines.plans import diagnostics
    from planlines.session import JOINS_IN_PLACE, conf_set
    settings, cut_lineage = [], diagnostics.cut_lineage

    def watched(df):
        settings.append({key: spark.conf.get(key) for key in JOINS_IN_PLACE})
        return cut_lineage(df)

    monkeypatch.setattr(diagnostics, "cut_lineage", watched)
    folder = os.path.join(data_dir, "sf0.001")
    with conf_set(spark, dict.fromkeys(JOINS_IN_PLACE, "true")):
        found = diagnostics.approx_lines_per_service_query(spark, folder).collect()
        assert found == diagnostics.approx_lines_per_service(report.provision_lines(load_sources(spark, folder))).collect()
    assert settings == [JOINS_IN_PLACE]
