"""The catalog sink, with transports that open no socket."""

from __future__ import annotations

import sys

import pytest
from pyspark import cloudpickle

from lineweave.operators import export as X
from lineweave.operators import graph as G
from lineweave.operators import publish as PUB
from lineweave.sources import typedefs as D
from shapes import NODE_SCHEMA, shape_rows
from test_physical_plans import explained

# Python workers cannot import this test module, so its transports travel by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def always_ok(endpoint, body):
    return 200, "ok"


def fails_once(endpoint, body):
    failing = '"name":"pico_filter_3_0"' in body and "s0.example" in body
    return (500, "server error") if failing else (200, "ok")


def raises_for_flow_two(endpoint, body):
    if "s2.example" in body:
        raise ConnectionError("made-up network failure")
    return 200, "ok"


@pytest.fixture(scope="module")
def requests(spark):
    qualified = G.lineage_nodes(spark.createDataFrame(shape_rows(), NODE_SCHEMA), "pico")
    return X.export_requests(X.build_tables(qualified, "pico"), "pico").cache()


@pytest.fixture(scope="module")
def typedef_requests(spark):
    return D.registration_requests(D.scan_typedefs(D.default_typedef_docs(spark, "pico")))


def test_all_sent_in_order(requests, typedef_requests):
    responses = PUB.publish(typedef_requests, requests, always_ok).collect()
    assert len(responses) == 9 + requests.count()
    assert sorted(r["seq"] for r in responses if r["flow_id"] is None) == list(range(1, 10))
    assert all(r["status"] == 200 and r["error"] is None for r in responses)


def test_server_error_is_recorded_and_later_requests_sent(requests, typedef_requests):
    responses = [r for r in PUB.publish_flows(requests, fails_once).collect() if r["flow_id"] == 0]
    assert len(responses) == 22
    assert [r["seq"] for r in responses if r["status"] == 500] == [11]


def test_exception_stops_only_that_flow(requests):
    responses = PUB.publish_flows(requests, raises_for_flow_two).collect()
    flow_two = [r for r in responses if r["flow_id"] == 2]
    assert len(flow_two) == requests.where("flow_id = 2").count()
    by_seq = sorted(flow_two, key=lambda r: r["seq"])
    assert by_seq[0]["error"].startswith("ConnectionError")
    assert all(r["error"].startswith("not sent") and r["status"] is None for r in by_seq[1:])
    assert len([r for r in responses if r["flow_id"] == 0]) == 22


def test_flows_share_a_stream_and_keep_apart(spark):
    """Many small flows reach the transport in large batches; the failure of one does not touch its neighbours."""
    rows = [(f, "s2.example" if f % 3 == 0 else "d", seq, "entity", "s2.example" if (f % 3, seq) == (0, 2) else "body")
            for f in range(3000) for seq in (3, 1, 2)]
    requests = spark.createDataFrame(rows, "flow_id long, domain string, seq int, endpoint string, body string")
    sent = PUB.publish_flows(requests, raises_for_flow_two)
    assert "FlatMapGroups" not in explained(sent)  # which would set up one call for every flow
    found = {(r.flow_id, r.seq): (r.status, r.error) for r in sent.collect()}
    assert len(found) == 9000
    for (flow, seq), answer in found.items():
        failing = {2: (None, "ConnectionError: made-up network failure"), 3: (None, "not sent: request 2 failed")}
        assert answer == (failing.get(seq, (200, None)) if flow % 3 == 0 else (200, None))


class _Reply:
    status = 201

    def __enter__(self):
        return self

    def __exit__(self, *exc):
        return False

    def read(self):
        return b'{"guid": "1"}'


def test_http_transport_builds_authenticated_json_posts():
    sent = []

    def fake_open(request, timeout):
        sent.append(request)
        return _Reply()

    # Made-up address and login for the test; no connection is opened.
    transport = PUB.HttpTransport("http://catalog.invalid/api/atlas/v2/", "reader", "secret", opener=fake_open)
    assert transport("entity", '{"entity": {}}') == (201, '{"guid": "1"}')
    request = sent[0]
    assert request.full_url == "http://catalog.invalid/api/atlas/v2/entity" and request.get_method() == "POST"
    assert request.get_header("Content-type") == "application/json"
    assert request.get_header("Accept") == "application/json"
    assert request.get_header("Authorization") == "Basic cmVhZGVyOnNlY3JldA=="
    assert request.data == b'{"entity": {}}'
