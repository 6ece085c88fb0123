"""Lineage of a query at hand."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from lineweave import jobs as J
from lineweave.operators.publish import dry_run_transport
from lineweave.plans import live as L

KINDS = [("Project", "1_0"), ("Project", "2_0"), ("Filter", "3_0"), ("Union", "4_0"), ("Project", "5_0"), ("LogicalRelation", "6_0"),
         ("Project", "5_1"), ("LocalRelation", "6_0")]


def test_requests_of_the_parts_query(spark, small_dir):
    rows = sorted(J.live_query_export(spark, small_dir, "d").collect(), key=lambda r: r.seq)
    assert [r.seq for r in rows] == list(range(1, 35))
    p = "pico"
    types = [f"{p}_spark_{t}_type" for t in ("data", "process", "project", "filter", "union", "LocalRelation", "LogicalRelation", "flow")] + [f"{p}_x_{p}"]
    assert [(r.phase, r.endpoint, r.type_name, r.qualified_name) for r in rows[:9]] == [(0, "types/typedefs", t, None) for t in types]
    assert [r.qualified_name for r in rows if r.phase == 4] == [f"{p}_{op}_{label}@d" for op, label in KINDS]
    assert [sum(r.phase == phase for r in rows) for phase in range(7)] == [9, 1, 1, 7, 8, 1, 7]
    assert all(isinstance(json.loads(r.body), dict) for r in rows)


def test_any_query_is_captured_whole_and_not_run(spark):
    stop = F.raise_error(F.lit("this query must not run")).cast("int")
    query = spark.range(3).select(*[F.col("id").alias(f"c{i}") for i in range(60)]).where(F.col("c1") > stop)
    limit = spark.conf.get("spark.sql.debug.maxToStringFields")
    text = L.capture_query(query, "d").first().plan_text
    assert "more fields" not in text and "c59#" in text
    assert spark.conf.get("spark.sql.debug.maxToStringFields") == limit


def test_query_is_published_after_its_types(spark, small_dir):
    query = spark.read.parquet(f"{small_dir}/part.parquet").select("p_name")
    answers = L.publish_query(query, "d", dry_run_transport).collect()
    assert len(answers) == 9 + 3 * 2 + 1 and all(a.status == 200 for a in answers)
