"""Type-definition documents: scanning, attributes, order, inheritance and request numbering."""

from __future__ import annotations

import json

import pytest

from lineweave.sources import typedefs as D


@pytest.fixture(scope="module")
def docs(spark):
    own = D.default_typedef_docs(spark, "pico").first()["doc"]
    # Made-up documents: an empty array, an object, cut-off JSON, blank text, NULL, mixed elements,
    # and a cycle in superTypes.
    cyclic = json.dumps([{"entityDefs": [{"name": "a", "superTypes": ["b"]}]},
                         {"entityDefs": [{"name": "b", "superTypes": ["a", "Base"]}]}])
    rows = [(1, own), (2, "[]"), (3, '{"a": 1}'), (4, "[{"), (5, "  \n"), (6, None),
            (7, '[1, "x", {"k": [1, 2]}, null]'), (8, cyclic)]
    return spark.createDataFrame(rows, "doc_id long, doc string")


@pytest.fixture(scope="module")
def scanned(docs):
    return D.scan_typedefs(docs).cache()


def test_scan(scanned):
    rows = {(r["doc_id"], r["ordinal"]): r for r in scanned.collect()}
    assert sorted(k[1] for k in rows if k[0] == 1) == list(range(9))
    assert not any(k[0] in (2, 6) for k in rows)
    assert rows[(3, None)]["error"] == "not_array"
    assert rows[(4, None)]["error"] == "invalid_json" and rows[(5, None)]["error"] == "invalid_json"
    assert [json.loads(rows[(7, i)]["body"]) for i in range(4)] == [1, "x", {"k": [1, 2]}, None]
    own = json.loads(rows[(1, 8)]["body"])
    assert own["relationshipDefs"][0]["name"] == "pico_x_pico"


def test_attributes_and_order(scanned):
    attrs = {(r["type_name"], r["attribute"]) for r in D.attribute_catalog(scanned).where("doc_id = 1").collect()}
    assert ("pico_spark_union_type", "isAll") in attrs and ("pico_spark_flow_type", "relatedPicoSparkEntities") in attrs
    order = {r["name"]: r for r in D.order_check(scanned).where("doc_id = 1").collect()}
    assert all(r["ok"] for r in order.values()) and len(order) == 9
    assert order["pico_x_pico"]["n_refs"] == 2 and order["pico_spark_data_type"]["n_refs"] == 0


def test_supertype_closure(scanned):
    pairs = {(r["doc_id"], r["type_name"], r["ancestor"]): r["distance"] for r in D.supertype_closure(scanned).collect()}
    assert pairs[(1, "pico_spark_filter_type", "Process")] == 2
    assert pairs[(8, "a", "a")] == 2 and pairs[(8, "a", "Base")] == 2 and pairs[(8, "b", "b")] == 2


def test_registration_numbers(scanned):
    rows = D.registration_requests(scanned).collect()
    good = sorted((r["doc_id"], r["ordinal"], r["seq"]) for r in rows if r["error"] is None)
    assert [s for _, _, s in good] == list(range(1, len(good) + 1))
    assert all(r["seq"] is None and r["endpoint"] is None for r in rows if r["error"] is not None)


def test_hard_texts_do_not_stop_other_documents(spark):
    # Made up for the test: a lone surrogate, texts that look like markers for numbers, and long numbers.
    rows = [(1, r'["\ud800", {"entityDefs": [{"name": "\udc00x"}]}]'), (2, r'["\u0000number:x"]'), (3, "[1.000000000000000000001, 12345678901234567890, 1e400]"), (4, "[{}]")]
    scanned = D.scan_typedefs(spark.createDataFrame(rows, "doc_id long, doc string"))
    found = {(r.doc_id, r.ordinal): r.body for r in scanned.collect()}
    assert found == {(1, 0): r'"\ud800"', (1, 1): r'{"entityDefs":[{"name":"\udc00x"}]}', (2, 0): r'"\u0000number:x"', (3, 0): "1.000000000000000000001",
                     (3, 1): "12345678901234567890", (3, 2): "1e400", (4, 0): "{}"}
    assert D.registration_requests(scanned).count() == 7
    assert D.attribute_catalog(scanned).count() == 0
