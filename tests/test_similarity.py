"""Near-duplicate plan groups against measuring all pairs, and shape clusters."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from lineweave import jobs as J
from lineweave.operators import graph as G
from lineweave.operators import similarity as SIM
from lineweave.operators import stats as ST
from lineweave.plans import capture as P
from shapes import NODE_SCHEMA, node_rows


def brute_force(rows):
    """Groups of flows by pairwise similarity of their five-word sequences."""
    sets = {}
    for r in rows:
        words = re.sub(r"#\d+L?", "", " ".join(r.analyzed)).split()
        sets[r.flow_id] = frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))
    flows, root = sorted(sets), {f: f for f in sets}

    def find(f):
        while root[f] != f:
            f = root[f]
        return f

    for i, a in enumerate(flows):
        for b in flows[i + 1:]:
            common = len(sets[a] & sets[b])
            if common >= .8 * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    groups = {}
    for f in flows:
        groups.setdefault(find(f), []).append(f)
    return {(g, len(members)) for g, members in groups.items() if len(members) > 1}


def test_groups_equal_all_pairs(spark, small_dir):
    captures = P.dedup_captures(spark.read.parquet(f"{small_dir}/plans.parquet"))
    few = captures.orderBy("flow_id").limit(40)
    # Made up for the test: a chain of copies, each with one more column renamed.
    base = "== Analyzed Logical Plan ==\na: int\nProject [" + ", ".join(f"column_{i}#{i} AS c{i}#{100 + i}" for i in range(40)) + "]\n+- Relation [a#1] parquet\n"
    made, text = [], base
    for i in range(25):
        made.append((-100 + i, "d", "app", T0, T0, text + "\n== Optimized Logical Plan ==\nx"))
        text = text.replace(f"column_{i}#", f"renamed_{i}#")
    captures = few.unionByName(spark.createDataFrame(made, few.schema))
    usable = P.with_scan_status(captures).where("status in ('ok', 'truncated')").select("flow_id", "analyzed").collect()
    found = {(r.group_id, r.n_flows) for r in SIM.near_duplicate_groups(captures).collect()}
    assert found == brute_force(usable)
    assert (-100, 25) in found


def test_every_valid_flow_gets_a_cluster(spark, small_dir):
    clusters = J.flow_shape_clusters(spark, small_dir)
    assert clusters.select("flow_id").distinct().count() == clusters.count() == J.flow_shape_stats(spark, small_dir).count()


SCHEMA = ("flow_id long, domain string, app_name string, captured_at timestamp_ntz, "
          "received_at timestamp_ntz, plan_text string")
T0 = dt.datetime(2026, 3, 1)


def plan(n_columns: int, extra: str = "", table: str = "t") -> str:
    lines = ["Project [" + ", ".join(f"c{i}#{i}" for i in range(3)) + "]"]
    lines += [f"+- Project [c{i}#{i + 10}]" if i == 0 else f"   " * i + f"+- Project [c{i}#{i + 20}]"
              for i in range(n_columns)]
    lines.append("   " * n_columns + f"+- Relation {table}[c0#1] parquet{extra}")
    return "\n".join(lines)


def test_near_duplicates_grouped(spark):
    base = plan(30)
    edited = base.replace("c7#27", "c7b#27")            # one line of thirty-two changed
    renumbered = base.replace("#", "#9")                # same plan, other attribute ids
    other = plan(30, table="elsewhere").replace("Project", "Aggregate")
    rows = [(1, "a", "x", T0, T0, base), (2, "b", "y", T0, T0, edited), (3, "c", "x", T0, T0, renumbered),
            (4, "d", "z", T0, T0, other)]
    groups = SIM.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(g["group_id"], g["n_flows"], g["n_domains"], g["n_apps"]) for g in groups] == [(1, 3, 3, 2)]


def test_identical_shapes_share_a_cluster(spark):
    shape_a = [(1, "Project"), (2, "Filter"), (3, "LogicalRelation")]
    shape_b = [(1, "Union")] + [(2, "LocalRelation")] * 6
    rows = [r for f in range(10) for r in node_rows(f, shape_a if f % 2 else shape_b)]
    valid = G.valid_nodes(spark.createDataFrame(rows, NODE_SCHEMA))
    clusters = {r["flow_id"]: r["cluster"] for r in SIM.shape_clusters(valid, ST.flow_shape_stats(valid), k=2).collect()}
    assert len({clusters[f] for f in range(1, 10, 2)}) == 1 and len({clusters[f] for f in range(0, 10, 2)}) == 1
    assert clusters[0] != clusters[1]


def test_sketches_rule_out_unlike_plans_only(spark):
    """Sets that share 90 of 110 entries are similar and pass; sets that share 40 of 160 are dropped before they are fetched."""
    tokens = lambda start: F.transform(F.sequence(F.lit(0), F.lit(99)), lambda i: F.xxhash64(F.col("id"), i + start))
    sketched = lambda start: SIM.sketch(SIM.minhash_signature(tokens(start), 72))
    passed = spark.range(1000).select(*[SIM.may_be_similar(sketched(0), sketched(start), 72).cast("int").alias(name) for start, name in ((10, "like"), (60, "unlike"))])
    assert tuple(passed.agg(F.sum("like"), F.sum("unlike") < 100).first()) == (1000, True)


def test_many_copies_need_few_links(spark):
    rows = [(i, "d", "app", T0, T0, plan(30, extra=f" day={i}")) for i in range(3000)]
    captures = spark.createDataFrame(rows, SCHEMA).repartition(8)
    words = captures.select(F.split("plan_text", r"\s+").alias("words"))
    assert SIM.similar_pairs(SIM.distinct_plans(words).checkpoint()).count() < 24 * len(rows)
    assert [(g.group_id, g.n_flows) for g in SIM.near_duplicate_groups(captures).collect()] == [(0, 3000)]
