"""Current versions and leaf-to-root service paths."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from planlines.functions.status import is_active, is_active_trimmed
from planlines.operators.hierarchy import (HierarchyTooDeep, hierarchy_paths,
                                           hierarchy_paths_by_level)
from planlines.operators.versions import latest_active_version, max_active_date
from planlines.plans import services
from tests.builders import table


def _rows(df, *cols):
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


def test_status_rules(spark):
    statuses = ["A", "A ", " A", "a", "I", "I ", "i", "P", "T", "A\t", None]
    df = spark.createDataFrame([(s,) for s in statuses], "status string")
    got = {r["status"]: (r["plain"], r["trimmed"]) for r in df.select(
        "status", is_active("status").alias("plain"),
        is_active_trimmed("status").alias("trimmed")).collect()}
    assert got["A"] == (True, True)
    assert got["A "] == (True, True)
    assert got["a"] == (True, True)
    assert got[" A"] == (False, True)      # a leading space only passes the trimmed rule
    assert got["A\t"] == (False, False)    # a tab is not a space
    assert got["I"] == (False, False)
    assert got[None] == (None, None)


# Service tree of the worked example: ties, newer inactive rows, cut-off
# subtrees, a two-node cycle, an unknown parent, a NULL name and a NULL date.
TREE = [
    {"service_id": 1, "parent_id": None, "structure_code": 1},
    {"service_id": 2, "parent_id": 1, "structure_code": 1},
    {"service_id": 3, "parent_id": 2, "structure_code": 1},
    {"service_id": 4, "parent_id": 1, "structure_code": 1},
    {"service_id": 5, "parent_id": 4, "structure_code": 1},
    {"service_id": 6, "parent_id": 7, "structure_code": 1},
    {"service_id": 7, "parent_id": 6, "structure_code": 1},
    {"service_id": 8, "parent_id": 99, "structure_code": 1},
    {"service_id": 9, "parent_id": 1, "structure_code": 1},
    {"service_id": 10, "parent_id": 1, "structure_code": None},
]


def _h(sid, name, status, year):
    return {"service_id": sid, "name": name, "status": status,
            "effective_from": None if year is None else f"{year}-01-01"}


HISTORY = [
    _h(1, "Medical", "A", 2019),
    _h(2, "Visit", "A", 2019), _h(2, "Office", "A ", 2020), _h(2, "Retired", "I", 2021),
    _h(3, "Lab", "A", 2020), _h(3, "Lab", "A", 2020), _h(3, "Labs", "a", 2020),
    _h(4, "Dental", "I", 2020),
    _h(5, "Crown", "A", 2020),
    _h(6, "Left", "A", 2020), _h(7, "Right", "A", 2020),
    _h(8, "Stray", "A", 2020),
    _h(9, None, "A", 2020),
    _h(10, "Undated", "A", None),
]


@pytest.fixture()
def tree(spark):
    return table(spark, "service", TREE), table(spark, "service_history", HISTORY)


def test_latest_version_keeps_ties_and_ignores_newer_inactive(tree):
    _, history = tree
    latest = services.latest_active_service_version(history)
    names = _rows(latest, "service_id", "name")
    assert names[(2, "Office")] == 1 and (2, "Retired") not in names
    assert names[(3, "Lab")] == 1 and names[(3, "Labs")] == 1
    assert not any(k[0] in (4, 10) for k in names)
    dates = {r["service_id"]: r["effective_from"]
             for r in max_active_date(history, "service_id").collect()}
    assert 10 not in dates and 4 not in dates


def test_latest_active_version_equals_max_date_joined_back(spark, tree):
    _, history = tree
    by_rank = latest_active_version(history, "service_id").select(
        "service_id", "name", "effective_from")
    top = max_active_date(history, "service_id")
    joined = (history.where(is_active("status")).join(top, ["service_id", "effective_from"])
              .select("service_id", "name", "effective_from"))
    assert _rows(by_rank, "service_id", "name") == _rows(joined, "service_id", "name")


def test_paths_of_the_worked_example(tree):
    service, history = tree
    paths = services.service_paths(service, history)
    got = _rows(paths, "service_id", "name_path", "id_path")
    assert got == Counter({
        (1, "Medical", "1"): 1,
        (2, "Office -> Medical", "2 -> 1"): 1,
        (3, "Lab -> Office -> Medical", "3 -> 2 -> 1"): 1,
        (3, "Labs -> Office -> Medical", "3 -> 2 -> 1"): 1,
        (9, None, "9 -> 1"): 1,
    })


def test_unreachable_services_name_their_cause(tree):
    service, history = tree
    paths = services.service_paths(service, history)
    got = dict(_rows(services.unreachable_services(service, history, paths),
                     "service_id", "cause"))
    assert got == {(5, "dangling"): 1, (6, "cycle"): 1, (7, "cycle"): 1, (8, "dangling"): 1}


def test_depth_limit_raises(spark):
    chain = [(i, None if i == 0 else i - 1, f"n{i}") for i in range(8)]
    nodes = spark.createDataFrame(chain, "service_id bigint, parent_id bigint, name string")
    assert hierarchy_paths(nodes, max_depth=7).agg(F.max("depth")).first()[0] == 7
    with pytest.raises(HierarchyTooDeep):
        hierarchy_paths(nodes, max_depth=6).count()
    with pytest.raises(HierarchyTooDeep):
        hierarchy_paths_by_level(nodes, max_depth=6).count()


def _forest(draw_parents, names):
    return [(i, p, n) for i, (p, n) in enumerate(zip(draw_parents, names))]


@settings(max_examples=12, deadline=None)
@given(st.data())
def test_doubling_walk_equals_level_walk(spark, data):
    size = data.draw(st.integers(min_value=1, max_value=30))
    parents = data.draw(st.lists(st.one_of(st.none(), st.integers(0, size + 2)),
                                 min_size=size, max_size=size))
    names = data.draw(st.lists(st.sampled_from(["a", "b", "é", "x y", None]),
                               min_size=size, max_size=size))
    rows = _forest(parents, names)
    # A few nodes get a second, tied name.
    extra = data.draw(st.lists(st.integers(0, size - 1), max_size=3))
    rows += [(i, parents[i], "tie") for i in extra]
    random.Random(size).shuffle(rows)
    nodes = spark.createDataFrame(rows, "service_id bigint, parent_id bigint, name string")
    cols = ("service_id", "name_path", "id_path", "depth")
    assert _rows(hierarchy_paths(nodes), *cols) == _rows(hierarchy_paths_by_level(nodes), *cols)


def test_paths_do_not_depend_on_partitioning(spark, tree):
    service, history = tree
    base = _rows(services.service_paths(service, history), "service_id", "name_path")
    spread = _rows(services.service_paths(service.repartition(3), history.repartition(5)),
                   "service_id", "name_path")
    assert base == spread
