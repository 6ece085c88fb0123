"""Printed plan captures: section extraction, status, scanning and the whole text-based export."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import tempfile

import pytest
from pyspark.sql import functions as F

from lineweave.operators import tables as T
from lineweave.plans import capture as P
from lineweave.plans import export as PX
from lineweave.plans import scan as S
from lineweave.sources import cars as C

SCHEMA = ("flow_id long, domain string, app_name string, captured_at timestamp_ntz, "
          "received_at timestamp_ntz, plan_text string")
T0 = dt.datetime(2026, 3, 1, 12, 0)

SUBQUERY_PLAN = """Project [a#1, coalesce(b#2, c#3) AS d#4]
+- Filter a#1 IN (list#9 [])
   :  +- Project [a#5]
   :     +- Relation [a#5] csv
   +- Union false, true
      :- Relation [a#1,b#2,c#3] csv
      +- LocalRelation [a#6, b#7, c#8]
"""

EXTENDED = ("== Parsed Logical Plan ==\n'Project ['x]\n+- 'UnresolvedRelation [t]\n\n"
            "== Analyzed Logical Plan ==\nx: string, p_brand: string\nProject [x#1, p_brand#3]\n"
            "+- Filter NOT (p_brand#3 = Brand#12)\n   +- Relation db.t[x#1,p_brand#3] parquet\n\n"
            "== Optimized Logical Plan ==\nRelation db.t[x#1,p_brand#3] parquet\n\n== Physical Plan ==\n*(1) Scan\n")


def capture(flow_id, text, received=T0, domain="d.example"):
    return (flow_id, domain, "app", T0, received, text)


@pytest.fixture(scope="module")
def captures(spark):
    rows = [capture(1, SUBQUERY_PLAN), capture(2, EXTENDED),
            capture(3, "Project [a#1, ... 5 more fields]\n+- Relation [a#1] csv"),
            capture(4, "Project [concat(a#1, (x)\n+- Relation [a#1] csv"),
            capture(5, None), capture(6, "  \n\t"),
            capture(2, EXTENDED, received=T0 + dt.timedelta(hours=5))]
    return spark.createDataFrame(rows, SCHEMA)


def test_dedup_keeps_first_received(captures):
    firsts = P.dedup_captures(captures).collect()
    assert len(firsts) == 6
    assert {r["received_at"] for r in firsts if r["flow_id"] == 2} == {T0}


def test_sections_and_status(captures):
    firsts = P.dedup_captures(captures)
    sections = {r["flow_id"]: r for r in P.extract_sections(firsts).collect()}
    assert set(sections) == {1, 2, 3, 4}
    assert sections[2]["schema_line"] == "x: string, p_brand: string"
    assert sections[2]["analyzed_text"].split("\n")[0] == "Project [x#1, p_brand#3]"
    assert sections[1]["schema_line"] is None
    status = {r["flow_id"]: (r["status"], r["n_lines"]) for r in P.plan_scan_status(firsts).collect()}
    assert status == {1: ("ok", 7), 2: ("ok", 3), 3: ("truncated", 2), 4: ("malformed", 2),
                      5: ("empty", None), 6: ("empty", None)}


def test_scan_drops_subqueries(captures):
    nodes = {(r["flow_id"], r["node_id"]): r for r in S.plan_scan(P.dedup_captures(captures)).collect()}
    flow1 = [(nodes[(1, i)]["depth"], nodes[(1, i)]["op"]) for i in range(5)]
    assert flow1 == [(1, "Project"), (2, "Filter"), (3, "Union"), (4, "LogicalRelation"), (4, "LocalRelation")]
    assert (1, 5) not in nodes
    assert nodes[(1, 0)]["columns"] == ["a", "coalesce(b, c) AS d"]
    assert (nodes[(1, 2)]["by_name"], nodes[(1, 2)]["allow_missing_col"]) == (False, True)
    assert nodes[(2, 1)]["condition"] == "NOT (p_brand = Brand#12)"
    assert nodes[(2, 2)]["columns"] == ["x", "p_brand"]
    assert (3, 0) in nodes and (4, 0) not in nodes


def test_top_level_split(spark):
    df = spark.createDataFrame([("a, f(b, c) AS d, [e, g], h",), ("",), ("x",)], "t string")
    got = [r["s"] for r in df.select(S.split_top_level(F.col("t")).alias("s")).collect()]
    assert got == [["a", "f(b, c) AS d", "[e, g]", "h"], [], ["x"]]


def test_live_plan_of_the_car_query(spark):
    """The analyzed plan Spark prints for the car query scans into the expected kinds and depths."""
    folder = tempfile.mkdtemp(prefix="cars-")
    with open(f"{folder}/cars.csv", "w") as f:
        f.write("model,manufacturer\nModel S,Tesla\n")
    source = C.read_csv(spark, folder)
    local = C.local_table(spark, [("i8", "BMW"), ("A4", "Audi")])
    query = T.stamp_processed_time(T.select_columns(T.filter_not_equal(source.union(local), "manufacturer", "Audi"),
                                                    ["model", "manufacturer"]))
    printed = io.StringIO()
    with contextlib.redirect_stdout(printed):
        query.explain(extended=True)
    plans = spark.createDataFrame([capture(7, printed.getvalue())], SCHEMA)
    nodes = sorted(S.plan_scan(plans).collect(), key=lambda r: r["node_id"])
    kinds = [(r["depth"], r["op"]) for r in nodes]
    assert kinds[0] == (1, "Project")
    assert (3, "Filter") in kinds and any(op == "Union" for _, op in kinds)
    assert any(op == "LogicalRelation" for _, op in kinds)
    qualified = {r["op"]: r["qualified_name"] for r in PX.lineage_from_captures(plans, "pico").collect()}
    assert qualified["Filter"] == "pico_Filter_3_0@d.example"
    assert qualified["Union"] == "pico_Union_4_0@d.example"
    assert qualified["LocalRelation"] == "pico_LocalRelation_5_1@d.example"


def test_text_export_counts(spark, captures, tmp_path):
    requests = PX.plan_text_lineage_export(captures, str(tmp_path / "out"), "pico")
    per_flow = {r["flow_id"]: r["n"] for r in requests.groupBy("flow_id").agg(F.count("*").alias("n")).collect()}
    # flow 1 keeps 5 nodes, flow 2 three and flow 3 two; 4 is malformed, 5 and 6 are empty
    assert per_flow == {1: 16, 2: 10, 3: 7}
    status = {r["flow_id"]: r["status"] for r in (spark.read.parquet(str(tmp_path / "out" / "scan_status")).collect())}
    assert status[4] == "malformed"


def _kept_by_rule(depths):
    """A line is kept when it is at most one deeper than the last kept line."""
    kept, last = [], None
    for d in depths:
        if last is None or d <= last + 1:
            kept.append(d)
            last = d
    return kept


def test_subquery_rule_matches_brute_force_on_random_plans(spark):
    import random
    rng = random.Random(5)
    plans, expected = [], {}
    for flow in range(120):
        depths, depth = [1], 1
        for _ in range(rng.randint(0, 40)):
            depth = rng.choice([depth + 1, depth + 2, rng.randint(1, depth)]) if depth > 1 else depth + rng.choice([1, 2])
            depths.append(depth)
        text = "\n".join(("Project [a#1]" if d == 1 else ":  " * (d - 2) + "+- Project [a#1]") for d in depths)
        plans.append(capture(100 + flow, text))
        expected[100 + flow] = _kept_by_rule(depths)
    nodes = S.scan_lines(S.scannable(spark.createDataFrame(plans, SCHEMA))).collect()
    got = {}
    for r in sorted(nodes, key=lambda r: (r["flow_id"], r["node_id"])):
        got.setdefault(r["flow_id"], []).append(r["depth"])
    assert got == expected
