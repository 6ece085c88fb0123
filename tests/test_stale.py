"""Entities left behind in the catalog, and the domain of flows that report it on some rows only."""

from __future__ import annotations

import datetime as dt

from lineweave.operators import graph as G
from lineweave.operators import stale as ST

SCHEMA = ("flow_id long, domain string, node_id int, depth int, op string, columns array<string>, condition string, "
          "by_name boolean, allow_missing_col boolean, captured_at timestamp_ntz")


def _nodes(spark, flows):
    """One chain of nodes per flow: (flow_id, domains of its nodes, kinds, day of capture)."""
    return spark.createDataFrame(
        [(flow, domain, i, i + 1, op, None, None, None, None, day and dt.datetime(2026, 1, day))
         for flow, domains, ops, day in flows for i, (domain, op) in enumerate(zip(domains, ops))], SCHEMA)


def _stale(nodes):
    rows = ST.stale_catalog_entities(G.lineage_nodes(nodes, "x"), ST.flow_times(nodes), "x").collect()
    return {(r.qualified_name, r.last_flow_id) for r in rows}


def test_only_what_the_latest_flow_lacks_is_stale(spark):
    nodes = _nodes(spark, [(1, "aa", ["Project", "Filter"], 2), (2, "a", ["Project"], 3), (3, "aa", ["Filter", "Filter"], 1),
                           (4, "b", ["Project"], 1)])
    assert _stale(nodes) == {("x_Filter_2_0@a", 1), ("x_spark_data_1_0-2_0@a", 1), ("x_Filter_1_0@a", 3)}


def test_equal_times_go_by_id_and_missing_ones_come_first(spark):
    nodes = _nodes(spark, [(1, "a", ["Project"], 1), (2, "a", ["Filter"], 1), (9, "a", ["Union"], None)])
    assert _stale(nodes) == {("x_Project_1_0@a", 1), ("x_Union_1_0@a", 9)}


def test_a_flow_has_one_domain(spark):
    nodes = _nodes(spark, [(1, [None, "a", "b"], ["Project", "Filter", "LocalRelation"], 1)])
    names = {r.qualified_name for r in G.lineage_nodes(nodes, "x").collect()}
    assert names == {"x_Project_1_0@b", "x_Filter_2_0@b", "x_LocalRelation_3_0@b"}
