"""Inputs that are rare in ordinary tables: very long fields, corrupt depths, odd JSON, files out of order. All are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from lineweave import jobs as J
from lineweave.operators import graph as G
from lineweave.operators import stats as ST
from lineweave.operators import tables as T
from lineweave.plans import capture as P
from lineweave.plans import scan as SCAN
from lineweave.sources.cars import quarantine_car_lines, scan_car_files
from lineweave.sources.typedefs import scan_typedefs, supertype_closure
from lineweave.streaming import captures as SC
from shapes import NODE_SCHEMA, node_rows


def test_csv_fields(spark):
    long = "x, " * 400_000
    body = f'model,manufacturer\n"{long}",Audi\n5" a,b" c\na,b\r\r\n"say ""hi"", you",\n"",c\r\n1,2,3'
    files = spark.createDataFrame([(1, body)], "file_id long, body string")
    found = [(r.model, r.manufacturer) for r in scan_car_files(files).collect()]
    assert found == [(long, "Audi"), ('5" a', 'b" c'), ("a", "b\r"), ('say "hi", you', None), (None, "c"), ("1", "2")]
    assert [(r.line_no, r.n_fields) for r in quarantine_car_lines(files).collect()] == [(7, 3)]


def test_corrupt_depths_are_counted_as_invalid(spark):
    rows = node_rows(1, [(1, "Project"), (2, "LogicalRelation")]) + node_rows(2, [(1, "Project"), (2_000_000_000, "Filter"), (2, "Filter")])
    counts = ST.domain_flow_counts(spark.createDataFrame(rows, NODE_SCHEMA)).collect()
    assert sum(r.n_flows for r in counts) == 2
    assert sum(r.n_valid_flows for r in counts) == 1
    assert sum(r.n_surviving_nodes for r in counts) == 2


def test_odd_type_definition_documents(spark):
    big = "1" * 50
    docs = [(1, '[{"a":1,"a":2}]'), (2, "[1] x"), (3, f"[{big}, 1e400, 1.10]"), (4, "[NaN]"), (5, " "), (6, "{}"), (7, "[]"), (8, None), (9, '["é\\u0000"]')]
    found = {}
    for r in scan_typedefs(spark.createDataFrame(docs, "doc_id long, doc string")).collect():
        found.setdefault(r.doc_id, []).append((r.ordinal, r.body or r.error))
    assert found == {1: [(0, '{"a":2}')], 2: [(None, "invalid_json")], 3: [(0, big), (1, "1e400"), (2, "1.10")], 4: [(None, "invalid_json")],
                     5: [(None, "invalid_json")], 6: [(None, "not_array")], 9: [(0, '"é\\u0000"')]}


def test_long_chain_of_types(spark):
    defs = [{"name": f"t{i}", "superTypes": [f"t{i + 1}"]} for i in range(70)]
    scanned = scan_typedefs(spark.createDataFrame([(1, json.dumps([{"entityDefs": defs}]))], "doc_id long, doc string"))
    found = supertype_closure(scanned)
    assert found.count() == 70 * 71 // 2
    assert found.agg(F.max("distance")).first()[0] == 70


def test_union_by_name_minds_case(spark):
    left, right = spark.createDataFrame([("m", "x")], ["model", "maker"]), spark.createDataFrame([("y", "n")], ["maker", "model"])
    assert [tuple(r) for r in T.union_by_name(left, right).collect()] == [("m", "x"), ("n", "y")]
    with pytest.raises(ValueError):
        T.union_by_name(left, right.withColumnRenamed("maker", "Maker"))


def test_details_of_scanned_nodes(spark, small_dir):
    plan = "Project [a#1, (b#3 = Brand#12) AS same#4]\n+- Aggregate [a#1, f(b#3, 1)], [a#1, b#3, count(1) AS c#2L]\n   +- Relation [a#1,b#3] parquet"
    schema, at = spark.read.parquet(f"{small_dir}/plans.parquet").schema, dt.datetime(2026, 3, 1)
    table = spark.createDataFrame([(1, "d", "app", at, at, plan)], schema)
    columns = {r.node_id: r.columns for r in SCAN.plan_scan(P.dedup_captures(table)).collect()}
    assert columns == {0: ["a", "(b = Brand#12) AS same"], 1: ["a", "b", "count(1) AS c"], 2: ["a", "b"]}


def test_streams_do_not_depend_on_file_order(spark, small_dir, tmp_path):
    plans = spark.read.parquet(f"{small_dir}/plans.parquet")
    repeated = plans.join(plans.groupBy("flow_id").count().where("count > 1"), "flow_id", "left_semi")
    landing = str(tmp_path / "landing")
    for day in sorted((r[0] for r in plans.select(F.to_date("received_at")).distinct().collect()), reverse=True)[:40:4] + [None]:
        part = plans.where(F.to_date("received_at") == F.lit(day)) if day else repeated.orderBy(F.desc("received_at"))
        part.coalesce(1).write.mode("append").parquet(landing)
    landed = spark.read.schema(plans.schema).parquet(landing)
    earliest = {(r.flow_id, r.t) for r in landed.groupBy("flow_id").agg(F.min("received_at").alias("t")).collect()}
    files = (spark, landing, plans.schema)
    kept = SC.stream_plan_dedup(*files, str(tmp_path / "a"), str(tmp_path / "a_checkpoint"), max_files_per_trigger=1).collect()
    assert {(r.flow_id, r.received_at) for r in kept} == earliest and len(kept) == len(earliest)
    counted = SC.stream_domain_activity_windows(*files, str(tmp_path / "b"), str(tmp_path / "b_checkpoint"), max_files_per_trigger=1)
    expected = SC.window_counts(SC.window_members(P.dedup_captures(landed)))
    assert sorted(map(str, counted.collect())) == sorted(map(str, expected.collect()))


def test_approximate_reports_are_near_the_exact_values(spark, small_dir):
    nodes = G.lineage_nodes(spark.read.parquet(f"{small_dir}/plan_nodes.parquet"), "p")
    exact = {r.domain: r for r in nodes.groupBy("domain").agg(
        F.countDistinct("qualified_name").alias("names"), F.countDistinct("flow_id").alias("flows")).collect()}
    found = J.approx_distinct_names_per_domain(spark, small_dir).collect()
    assert {r.domain for r in found} == exact.keys()
    assert all(r.n_flows == exact[r.domain].flows and abs(r.est_names - exact[r.domain].names) <= 1 + .05 * exact[r.domain].names for r in found)
    depths = sorted(r.max_depth for r in J.flow_shape_stats(spark, small_dir).collect())
    row = J.approx_depth_quantiles(spark, small_dir).first()
    assert row.n_flows == len(depths)
    assert [row.p50, row.p90, row.p99] == [depths[-(-len(depths) * p // 100) - 1] for p in (50, 90, 99)]


def test_broken_references_are_found(spark, small_dir):
    requests = J.export_requests(spark, small_dir)
    flow = requests.agg(F.min("flow_id")).first()[0]
    assert ST.unresolved_references(requests).isEmpty()
    dropped = requests.where(f"flow_id = {flow} and seq = 1").first()
    broken = ST.unresolved_references(requests.where(f"flow_id != {flow} or seq > 1")).collect()
    assert broken and {r.flow_id for r in broken} == {flow}, dropped
    dealt = ST.unresolved_references(requests.where(f"flow_id != {flow} or seq > 1"), 13).collect()
    assert sorted(map(str, dealt)) == sorted(map(str, broken))
