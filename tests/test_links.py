"""Validity timelines and linked groups against brute force."""

from __future__ import annotations

import datetime as dt
import random

from planlines.operators.components import connected_groups
from planlines.plans.links import linked_provision_groups, provision_timeline
from tests.builders import table

DAY = dt.date(2020, 1, 1)


def day(n):
    return None if n is None else (DAY + dt.timedelta(days=n)).isoformat()


def timeline_by_day(versions, days):
    """``versions`` as (record, first, last); ``days`` past every start and end."""
    out = []
    for now in range(days + 1):
        covering = [(first, record) for record, first, last in versions if first <= now and (last is None or now <= last)]
        record = max(covering)[1] if covering else None
        if record is not None and out and out[-1][2] == record and out[-1][1] == now - 1:
            out[-1][1] = now
        elif record is not None:
            out.append([now, now, record])
    return {(DAY + dt.timedelta(days=a), None if b == days else DAY + dt.timedelta(days=b), r) for a, b, r in out}


def test_timeline_equals_a_walk_over_the_days(spark):
    rng = random.Random(1)
    facts, want, record = [], set(), 0
    for provision in range(120):
        versions = []
        for _ in range(rng.randint(1, 9)):
            record += 1
            first = rng.randint(0, 12)
            versions.append((record, first, rng.choice([None, first + rng.randint(-2, 10)])))
        facts += [{"record_id": r, "provision_id": provision, "status": "A", "effective_from": day(first),
                   "effective_to": day(last)} for r, first, last in versions]
        want |= {(provision, *stretch) for stretch in timeline_by_day(versions, 30)}
    rng.shuffle(facts)
    got = provision_timeline(table(spark, "provision_history", facts)).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_timeline_of_open_ends_times_and_inactive_rows(spark):
    facts = [{"record_id": 1, "provision_id": 1, "status": "A", "effective_from": "2020-01-01 18:00:00",
              "effective_to": "1900-01-01"},
             {"record_id": 2, "provision_id": 1, "status": "A", "effective_from": "2020-03-01 23:00:00",
              "effective_to": "2020-03-01 01:00:00"},
             {"record_id": 3, "provision_id": 1, "status": "I", "effective_from": "2020-04-01"}]
    got = [tuple(r) for r in provision_timeline(table(spark, "provision_history", facts)).orderBy("valid_from").collect()]
    date = dt.date
    assert got == [(1, date(2020, 1, 1), date(2020, 2, 29), 1), (1, date(2020, 3, 1), date(2020, 3, 1), 2),
                   (1, date(2020, 3, 2), None, 1)]
    assert provision_timeline(table(spark, "provision_history", [])).count() == 0


def union_find(nodes, links):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {n: root(n) for n in nodes}


def test_groups_equal_union_find(spark):
    rng = random.Random(2)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(230)]
    links += [(i, i + 1) for i in range(500, 560)] + [(560, 500)]      # a long chain that closes to a loop
    links += [(700, i) for i in range(600, 900)]                       # one hub
    rows = [*links, *links[:20], (None, 3), (4, None)]
    got = connected_groups(spark.createDataFrame(rows, "a long, b long"), "a", "b").collect()
    nodes = {n for a, b in links if a != b for n in (a, b)}
    assert {r["node"]: r["group_id"] for r in got} == union_find(nodes, links)
    assert len(got) == len(nodes)
    assert connected_groups(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def test_provisions_link_in_four_ways_but_not_to_unknown_ones(spark):
    facts = [{"provision_id": 1, "applies_to_id": 1}, {"provision_id": 2, "applies_to_id": 1},
             {"provision_id": 3, "depends_on_id": 2}, {"provision_id": 4, "inter_dependent_id": 3},
             {"provision_id": 5, "limit_for_id": 4}, {"provision_id": 6, "limit_for_id": 99},
             {"provision_id": 7, "limit_for_id": 99}, {"provision_id": 7}, {"provision_id": 8, "limit_for_id": 9},
             {"provision_id": 9, "status": "I"}]
    rows = [{"record_id": i, "status": "A", **f} for i, f in enumerate(facts)]
    got = {tuple(r) for r in linked_provision_groups(table(spark, "provision_history", rows)).collect()}
    assert got == {*((i, 1, 5) for i in range(1, 6)), (6, 6, 1), (7, 7, 1), (8, 8, 1)}
