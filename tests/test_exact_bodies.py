"""Exact request bodies against a plain writer of JSON."""

from __future__ import annotations

import json

from lineweave.operators import export as X
from lineweave.operators import graph as G
from lineweave.operators.exact_bodies import exact_payloads
from shapes import NODE_SCHEMA, TRICKY_TEXT, node_rows, shape_rows


def written(value):
    """JSON as the format asks for it, built from parsed values."""
    if isinstance(value, dict):
        return "{" + ",".join(f"{written(k)}:{written(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(written, value)) + "]"
    if not isinstance(value, str):
        return json.dumps(value)
    short = {'"': '\\"', "\\": "\\\\", "\b": "\\b", "\f": "\\f", "\n": "\\n", "\r": "\\r", "\t": "\\t"}
    return '"' + "".join(short.get(c, f"\\u{ord(c):04X}" if c < " " else c) for c in value) + '"'


def test_text_and_order(spark):
    odd = TRICKY_TEXT + "\x00\x1f\b\f\r\t/\x7f <é😀>"
    rows = shape_rows() + node_rows(90, [(1, "Project"), (2, "Filter"), (3, "LocalRelation")], details={
        0: {"columns": [odd, None, ""]}, 1: {"condition": odd}, 2: {"columns": []}})
    tables = X.build_tables(G.lineage_nodes(spark.createDataFrame(rows, NODE_SCHEMA), "p"), "p")
    found, usual = exact_payloads(tables, "p").collect(), X.render_payloads(tables, "p").collect()
    key = lambda r: (r.flow_id, r.kind, r.node_id or -1, r.qualified_name or "", r.type_name)
    assert sorted(map(key, found)) == sorted(map(key, usual))
    plain = {key(r): json.loads(r.body) for r in usual}
    for r in found:
        body = json.loads(r.body)
        assert r.body == written(body)
        if r.kind == "relationship":
            assert list(body) == ["typeName", "end2", "end1"] and body == plain[key(r)]
            continue
        attributes, expected = body["entity"]["attributes"], plain[key(r)]["entity"]["attributes"]
        order = ["domain", "qualifiedName", "name", "description", "relatedEntities", "columns", "condition", "isAll", "byName", "inputs", "outputs"]
        assert list(attributes) == [k for k in order if k in attributes]
        same = lambda a: {k: v for k, v in a.items() if k != "description" and not k.startswith("related")}
        assert same(attributes) == same(expected)
    project = next(r.body for r in found if r.flow_id == 90 and r.kind == "process" and r.node_id == 0)
    assert '"description":"This is an project for the p_spark_project_type","columns":["name = \\"x\\\\y\\"\\nAND' in project and ',null,""]' in project
    flow = next(json.loads(r.body) for r in found if r.flow_id == 90 and r.kind == "flow")["entity"]["attributes"]
    assert flow["description"] == "A description for the spark_flow" and len(flow["relatedEntities"]) == 3
