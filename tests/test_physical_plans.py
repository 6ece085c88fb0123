"""Properties of the physical plans the jobs rely on at scale, read from `explain()` output."""

from __future__ import annotations

import contextlib
import io
import os
import re

from lineweave import jobs as J
from lineweave import session
from lineweave.operators import export as X
from lineweave.operators import graph as G
from lineweave.session import materialize_by_flow


def explained(df) -> str:
    printed = io.StringIO()
    with contextlib.redirect_stdout(printed):
        df.explain()
    return printed.getvalue()


def test_lineage_chain_shuffles_once(spark, small_dir):
    nodes = spark.read.parquet(os.path.join(small_dir, "plan_nodes.parquet"))
    plan = explained(G.lineage_nodes(nodes, "pico"))
    assert plan.count("Exchange ") == 1 and "hashpartitioning(flow_id" in plan


def test_larger_node_tables_are_dealt_to_more_tasks(spark, small_dir, monkeypatch):
    nodes = spark.read.parquet(os.path.join(small_dir, "plan_nodes.parquet"))
    monkeypatch.setattr(session, "ROWS_PER_TASK", 50)
    n = -(-nodes.count() // 50)
    assert n > 8
    assert re.search(rf"hashpartitioning\(flow_id#\d+L?, {n}\)", explained(G.lineage_nodes(nodes, "pico")))


def test_names_of_more_requests_are_dealt_to_more_tasks(spark, small_dir, monkeypatch):
    nodes = spark.read.parquet(os.path.join(small_dir, "plan_nodes.parquet"))
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    n = -(-nodes.count() // 100)
    assert n > 8
    plan = explained(J.reference_resolution_check(spark, small_dir))
    assert re.findall(r"hashpartitioning\(flow_id#\d+L?, [^()]*?(\d+)\)", plan) == [str(n)]


def test_entity_tables_read_bucketed_nodes_without_shuffle(spark, small_dir, tmp_path):
    nodes = spark.read.parquet(os.path.join(small_dir, "plan_nodes.parquet"))
    qualified = materialize_by_flow(G.lineage_nodes(nodes, "pico"), str(tmp_path / "nodes"))
    plan = explained(X.export_requests(X.build_tables(qualified, "pico"), "pico"))
    assert "Exchange " not in plan


def test_car_filter_reaches_the_scan(spark, small_dir):
    plan = explained(J.merge_filter_stamp(spark, small_dir))
    assert "Exchange " not in plan
    assert "PushedFilters: [IsNotNull(p_brand), Not(EqualTo(p_brand,Brand#1))]" in plan
    assert "ReadSchema: struct<p_name:string,p_brand:string>" in plan


def test_reports_on_captures_do_not_read_plan_text(spark, small_dir):
    plan = explained(J.daily_domain_activity(spark, small_dir))
    assert "plan_text" not in plan
