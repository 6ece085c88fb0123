"""Rebuild order, reachability and outdated tables against plain graph walks."""

from __future__ import annotations

import datetime as dt
import random
from math import log2

import pytest

from lineweave import jobs as J
from lineweave.operators import rebuild as R

SCHEMA = "source_table string, target_table string"


def reach(steps):
    ahead = {}
    for a, b in steps:
        ahead.setdefault(a, set()).add(b)
        ahead.setdefault(b, set())
    found = {}
    for table in ahead:
        seen, stack = set(), [table]
        while stack:
            for near in ahead[stack.pop()] - seen:
                seen.add(near)
                stack.append(near)
        found[table] = seen
    return found


def plain_order(steps):
    found = reach(steps)
    group = {t: min([t] + [o for o in found[t] if t in found[o]]) for t in found}
    size = {g: sum(group[t] == g for t in found) for g in group.values()}
    outside = {(group[a], group[b]) for a, b in steps if group[a] != group[b]}
    level = dict.fromkeys(size, 0)
    for _ in level:
        for a, b in outside:
            level[b] = max(level[b], level[a] + 1)
    return {(t, group[t], size[group[t]], level[group[t]]) for t in found}


def random_steps():
    rng = random.Random(7)
    steps = [(f"t{rng.randrange(30):02}", f"t{rng.randrange(30):02}") for _ in range(34)]
    return steps + [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("d", "e"), ("e", "d"), ("x", "x"), ("Ä", "a"), ("a", "b")]


CHAIN = [(f"t{i:02}", f"t{i + 1:02}") for i in range(11)]


@pytest.mark.parametrize("steps", [random_steps(), CHAIN, []], ids=["random", "chain", "empty"])
def test_order_and_index(spark, steps):
    table = spark.createDataFrame(steps, SCHEMA)
    order = R.rebuild_order(table).collect()
    assert len(order) == len(plain_order(steps)) and {tuple(r) for r in order} == plain_order(steps)
    index = {r.table_name: (set(r.reaches), set(r.reached_by), len(r.reaches) + len(r.reached_by)) for r in R.reachability_index(table).collect()}
    found = reach(steps)
    assert index.keys() == found.keys()
    assert all(bool(index[a][0] & index[b][1]) == (b in found[a]) for a in found for b in found if a != b)
    assert all(len(down) + len(up) == size for down, up, size in index.values())
    if steps == CHAIN:
        assert sum(size for *_, size in index.values()) <= 4 * len(found) * (1 + log2(len(found)))


def test_outdated_tables(spark):
    at = lambda hour: dt.datetime(2026, 3, 1, hour)
    rows = [("a", 1, at(1), "raw1", []), ("a", 2, at(5), "raw1", ["x"]), ("a", 3, at(2), "raw2", []), ("a", 4, at(3), "b", ["raw1", "raw2", "b"]),
            ("a", 5, at(6), "c", ["b", "unknown"]), ("a", 6, at(7), "d", ["c", "raw2"]), ("a", 7, at(4), "fresh", ["raw2"]),
            ("a", 8, at(8), "p", ["q"]), ("a", 9, at(8), "q", ["p"]), ("b", 1, at(9), "late", ["d"]), ("b", 2, at(9), "late", [])]
    writes = spark.createDataFrame(rows, "app_id string, execution_id long, captured_at timestamp_ntz, target_table string, sources array<string>")
    assert {tuple(r) for r in R.outdated_tables(writes).collect()} == {("b", at(3), 1, 0), ("c", at(6), 0, 1), ("d", at(7), 0, 2)}


def test_jobs_agree_with_table_impact(spark, odd_dir):
    affected = {(r.table_name, r.affected_table) for r in J.table_impact(spark, odd_dir).collect()}
    index = {r.table_name: (set(r.reaches), set(r.reached_by)) for r in J.table_reachability_index(spark, odd_dir).collect()}
    assert affected and {(a, b) for a in index for b in index if a != b and index[a][0] & index[b][1]} == {(a, b) for a, b in affected if a != b}
    steps = [(r.source_table, r.target_table) for r in J.table_lineage(spark, odd_dir).collect()]
    assert {tuple(r) for r in J.table_rebuild_order(spark, odd_dir).collect()} == plain_order(steps)
    assert J.outdated_tables(spark, odd_dir).count() > 0
