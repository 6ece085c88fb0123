"""Lineage structure and entities on hand-built plan shapes and random trees."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F

from lineweave.operators import entities as E
from lineweave.operators import export as X
from lineweave.operators import graph as G
from lineweave.operators import stats as ST
from shapes import (NODE_SCHEMA, SURVIVING_LABELS, TRICKY_TEXT, brute_force, chain, node_rows, random_shape,
                    shape_rows, wide_union)


@pytest.fixture(scope="module")
def shapes_df(spark):
    return spark.createDataFrame(shape_rows(), NODE_SCHEMA)


@pytest.fixture(scope="module")
def qualified(shapes_df):
    return G.lineage_nodes(shapes_df, "pico").cache()


def _by_flow(rows, key):
    out = {}
    for r in sorted(rows, key=lambda r: (r["flow_id"], r["node_id"])):
        out.setdefault(r["flow_id"], []).append(r[key])
    return out


def test_surviving_labels_per_shape(qualified):
    labels = _by_flow(qualified.collect(), "label")
    for shape, expected in SURVIVING_LABELS.items():
        assert labels.get(shape, []) == expected, shape


def test_car_query_names_inputs_and_outputs(qualified):
    processes = {r["node_id"]: r for r in E.process_rows(qualified.where("flow_id = 0"), "pico").collect()}
    d = "s0.example"
    assert processes[2]["qualified_name"] == f"pico_Filter_3_0@{d}"
    assert processes[2]["name"] == "pico_filter_3_0"
    assert processes[0]["outputs"] == [f"pico_spark_data_output@{d}"]
    assert processes[3]["inputs"] == [f"pico_spark_data_4_0-5_0@{d}", f"pico_spark_data_4_0-5_1@{d}"]
    assert processes[4]["inputs"] == [f"pico_spark_data_input@{d}"]
    assert processes[6]["name"] == f"pico_local_relation_6_0@{d}"
    assert processes[4]["name"] == f"pico_logicalRelation_5_0@{d}"


def test_car_query_requests_order(qualified):
    tables = X.build_tables(qualified.where("flow_id = 0"), "pico")
    requests = sorted(X.export_requests(tables, "pico").collect(), key=lambda r: r["seq"])
    assert [r["seq"] for r in requests] == list(range(1, 23))
    assert [r["phase"] for r in requests] == [1, 2] + [3] * 6 + [4] * 7 + [5] + [6] * 6
    assert requests[0]["qualified_name"] == "pico_spark_data_output@s0.example"
    assert {r["endpoint"] for r in requests[-6:]} == {"relationship"}
    sent = set()
    for r in requests:
        body = json.loads(r["body"])
        for ref in _references(body):
            assert ref in sent, (r["seq"], ref)
        sent.add(r["qualified_name"])


def _references(obj):
    if isinstance(obj, dict):
        if "uniqueAttributes" in obj:
            yield obj["uniqueAttributes"]["qualifiedName"]
        for v in obj.values():
            yield from _references(v)
    elif isinstance(obj, list):
        for v in obj:
            yield from _references(v)


def test_union_flags_not_swapped(qualified):
    unions = {r["flow_id"]: r for r in E.processes_of_kind(E.process_rows(qualified, "pico"), "Union").collect()}
    assert (unions[2]["is_all"], unions[2]["by_name"]) == (False, True)
    assert (unions[3]["is_all"], unions[3]["by_name"]) == (True, True)


def test_name_collisions_kept(qualified):
    names = [r["qualified_name"] for r in qualified.where("flow_id = 2").collect()]
    assert len(names) == 7 and len(set(names)) == 5
    edges = [r["qualified_name"] for r in E.edge_datasets(qualified.where("flow_id = 2"), "pico").collect()]
    assert len(edges) == 6 and len(set(edges)) == 5


def test_json_escaping_round_trips(qualified):
    tables = X.build_tables(qualified.where("flow_id = 6"), "pico")
    bodies = [json.loads(r["body"]) for r in X.render_payloads(tables, "pico").where("kind = 'process'").collect()]
    attributes = {b["entity"]["attributes"]["qualifiedName"]: b["entity"]["attributes"] for b in bodies}
    assert attributes["pico_Project_1_0@s6.example"]["columns"] == [TRICKY_TEXT, "plain"]
    assert attributes["pico_Filter_2_0@s6.example"]["condition"] == TRICKY_TEXT


def test_invariants_hold(qualified):
    tables = X.build_tables(qualified, "pico")
    checks = ST.flow_invariants(qualified, tables.processes, X.datasets_table(tables), tables.relationships,
                                X.export_requests(tables, "pico")).collect()
    assert len(checks) == 6 and all(r["ok"] for r in checks)
    assert ST.unresolved_references(X.export_requests(tables, "pico")).count() == 0


def test_deep_chain_and_wide_union(spark):
    rows = node_rows(1, chain(150)) + node_rows(2, wide_union(12))
    q = G.lineage_nodes(spark.createDataFrame(rows, NODE_SCHEMA), "pico")
    assert q.where("flow_id = 1").count() == 150
    union = E.process_rows(q.where("flow_id = 2"), "pico").where("node_id = 0").first()
    assert union["inputs"] == [f"pico_spark_data_1_0-2_{i}@d.example" for i in range(12)]
    ancestors = ST.node_ancestors(q.where("flow_id = 1"))
    assert ancestors.count() == 150 * 149 // 2
    sizes = {(r["flow_id"], r["node_id"]): r["subtree_size"] for r in ST.subtree_sizes(q).collect()}
    assert sizes[(1, 0)] == 150 and sizes[(1, 149)] == 1 and sizes[(2, 0)] == 13


def test_random_trees_match_brute_force(spark):
    rng = random.Random(7)
    shapes = {flow: random_shape(rng, rng.randint(1, 40)) for flow in range(60)}
    rows = [row for flow, shape in shapes.items() for row in node_rows(flow, shape)]
    df = spark.createDataFrame(rows, NODE_SCHEMA).repartition(5)
    labelled = G.label_nodes(G.link_nodes(G.valid_nodes(df)))
    got = {(r["flow_id"], r["node_id"]): r for r in G.with_pruned_flag(labelled).collect()}
    sizes = {(r["flow_id"], r["node_id"]): r for r in ST.subtree_sizes(G.prune_unsupported(labelled)).collect()}
    for flow, shape in shapes.items():
        expected = brute_force(shape)
        for node_id, e in expected.items():
            r = got[(flow, node_id)]
            assert (r["parent_id"], r["child_index"], r["label"], not r["pruned"]) == \
                (e["parent"], e["child_index"], e["label"], e["alive"]), (flow, node_id)
        alive = [n for n, e in expected.items() if e["alive"]]
        for n in alive:
            below = [m for m in alive if _is_descendant_or_self(expected, m, n)]
            leaves = [m for m in below if not any(expected[k]["parent"] == m for k in alive)]
            assert sizes[(flow, n)]["subtree_size"] == len(below)
            assert sizes[(flow, n)]["n_sources"] == len(leaves)


def _is_descendant_or_self(tree, node, ancestor):
    while node is not None:
        if node == ancestor:
            return True
        node = tree[node]["parent"]
    return False


def test_validation_statuses(spark):
    rows = (node_rows(1, [(1, "Project"), (2, "LogicalRelation")])
            + node_rows(2, [(1, "Project"), (3, "LogicalRelation")])                      # depth jumps by two
            + [r for r in node_rows(3, [(1, "Project"), (2, "Filter"), (3, "LogicalRelation")]) if r[2] != 1]
            + node_rows(4, [(1, "Project")]) + [(4, "d.example", 0, 1, "Filter", None, None, None, None)]
            + node_rows(5, [(1, "Project")], domain=None)
            + node_rows(6, [(1, "Project")]) * 2)                                          # exact repeat
    statuses = {r["flow_id"]: r["status"] for r in
                G.validate_flows(G.dedup_plan_nodes(spark.createDataFrame(rows, NODE_SCHEMA))).collect()}
    assert statuses == {1: "ok", 2: "bad_depth", 3: "gap", 4: "conflict", 5: "no_domain", 6: "ok"}


def test_partitioning_does_not_change_results(spark, shapes_df):
    one = sorted(map(tuple, G.lineage_nodes(shapes_df.coalesce(1), "pico").collect()), key=str)
    many = sorted(map(tuple, G.lineage_nodes(shapes_df.repartition(7), "pico").collect()), key=str)
    assert one == many


def test_unique_labels_are_unique(qualified):
    relabelled = G.unique_labels(qualified.drop("qualified_name"), "pico")
    per_flow = relabelled.groupBy("flow_id").agg(F.count("*").alias("n"), F.countDistinct("qualified_name").alias("u"))
    assert all(r["n"] == r["u"] for r in per_flow.collect())


def test_export_invariants_on_random_trees(spark):
    rng = random.Random(11)
    rows = [row for flow in range(80) for row in node_rows(flow, random_shape(rng, rng.randint(1, 30)),
                                                             domain=f"r{flow % 5}.example")]
    qualified = G.lineage_nodes(spark.createDataFrame(rows, NODE_SCHEMA).repartition(3), "pico").cache()
    tables = X.build_tables(qualified, "pico")
    requests = X.export_requests(tables, "pico").cache()
    checks = ST.flow_invariants(qualified, tables.processes, X.datasets_table(tables), tables.relationships,
                                requests).collect()
    assert checks and all(r["ok"] for r in checks)
    assert ST.unresolved_references(requests).count() == 0
    per_flow = requests.groupBy("flow_id").agg(F.min("seq").alias("lo"), F.max("seq").alias("hi"),
                                               F.countDistinct("seq").alias("n"), F.count("*").alias("rows"))
    assert all(r["lo"] == 1 and r["hi"] == r["n"] == r["rows"] for r in per_flow.collect())
