"""Catalog sink: send type definitions, then every flow's requests, over a caller-supplied transport.

A transport is a picklable function `(endpoint, body) -> (status, response_text)`; it holds the
address and credentials itself, so neither is stored in any table. Type definitions are sent
first, in `seq` order, from a single task, and that step finishes before any flow starts. Flows
are then sent in parallel, each in one task and in `seq` order. A status is recorded, never
raised on; an exception from the transport is recorded as the request's error and stops that
flow only. Retried tasks resend, so delivery is at least once: call `publish` once and keep the
returned responses.
"""

from __future__ import annotations

import base64
import sys
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ship this module's functions to Python workers by value, so executors need not install the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Transport = Callable[[str, str], tuple[int, str]]

RESPONSE_SCHEMA = ("flow_id long, domain string, seq int, endpoint string, status int, "
                   "response string, error string")
RESPONSE_COLUMNS = ["flow_id", "domain", "seq", "endpoint", "status", "response", "error"]


def dry_run_transport(endpoint: str, body: str) -> tuple[int, str]:
    """A transport that sends nothing and accepts every request; for trial runs and tests."""
    return 200, '{"dryRun":true,"endpoint":"%s","bytes":%d}' % (endpoint, len(body.encode("utf-8")))


class HttpTransport:
    """POSTs each body as JSON to `<base_url>/<endpoint>` with HTTP Basic authentication.

    `base_url` usually ends in '/api/atlas/v2'. The object is picklable, so executors send in
    parallel; credentials live only in the object the caller builds, never in a table. HTTP error
    statuses are returned as results, not raised. `opener` replaces `urllib.request.urlopen`
    (for proxies, TLS settings or tests).
    """

    def __init__(self, base_url: str, user: str, password: str, timeout: float = 30.0,
                 opener: Callable | None = None):
        self.base_url = base_url.rstrip("/")
        self.authorization = "Basic " + base64.b64encode(f"{user}:{password}".encode("utf-8")).decode("ascii")
        self.timeout = timeout
        self.opener = opener

    def request(self, endpoint: str, body: str) -> urllib.request.Request:
        return urllib.request.Request(
            f"{self.base_url}/{endpoint}", data=body.encode("utf-8"), method="POST",
            headers={"Content-Type": "application/json", "Accept": "application/json",
                     "Authorization": self.authorization})

    def __call__(self, endpoint: str, body: str) -> tuple[int, str]:
        opener = self.opener or urllib.request.urlopen
        try:
            with opener(self.request(endpoint, body), timeout=self.timeout) as response:
                return response.status, response.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as error:
            return error.code, error.read().decode("utf-8", "replace")


def _send_flows(transport: Transport):
    """Sends rows that arrive flow by flow and in order; after a failure of the transport the flow's other requests are recorded as not sent."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flow, failed = None, None
        for batch in batches:
            answers = []
            for flow_id, seq, endpoint, body in zip(*(batch[c].to_pylist() for c in ("flow_id", "seq", "endpoint", "body"))):
                if flow_id != flow:
                    flow, failed = flow_id, None
                if failed is not None:
                    answers.append((None, None, f"not sent: request {failed} failed"))
                    continue
                try:
                    status, text = transport(endpoint, body)
                    answers.append((int(status), text, None))
                except Exception as exc:  # the transport's failure is the recorded result
                    answers.append((None, None, f"{type(exc).__name__}: {exc}"))
                    failed = seq
            status, response, error = zip(*answers) if answers else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in ("flow_id", "domain", "seq", "endpoint")), pa.array(status, pa.int32()),
                 pa.array(response, pa.string()), pa.array(error, pa.string())], names=RESPONSE_COLUMNS)
    return send


def _send_typedefs(transport: Transport):
    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = list(batches)
        rows = pd.concat(frames, ignore_index=True) if frames else pd.DataFrame(columns=["seq", "endpoint", "body"])
        out = []
        for row in rows.sort_values("seq").itertuples(index=False):
            try:
                status, text = transport(row.endpoint, row.body)
                out.append((None, None, row.seq, row.endpoint, int(status), text, None))
            except Exception as exc:  # recorded, and the remaining definitions are still sent
                out.append((None, None, row.seq, row.endpoint, None, None, f"{type(exc).__name__}: {exc}"))
        yield pd.DataFrame(out, columns=RESPONSE_COLUMNS).astype({"seq": "int32", "status": "Int32"})
    return send


def publish_typedefs(typedef_requests: DataFrame, transport: Transport) -> DataFrame:
    """Send the numbered type-definition requests (rows without error) in seq order from one task."""
    ready = typedef_requests.where(F.col("error").isNull()).select(
        F.lit(None).cast("long").alias("flow_id"), F.lit(None).cast("string").alias("domain"),
        "seq", "endpoint", "body")
    return ready.repartition(1).sortWithinPartitions("seq").mapInPandas(_send_typedefs(transport), RESPONSE_SCHEMA)


def publish_flows(requests: DataFrame, transport: Transport) -> DataFrame:
    """Send each flow's requests in seq order; tasks run in parallel and send one flow after another."""
    rows = requests.select("flow_id", "domain", F.col("seq").cast("int").alias("seq"), "endpoint", "body")
    in_order = rows.repartition("flow_id").sortWithinPartitions("flow_id", "seq")
    return in_order.mapInArrow(_send_flows(transport), RESPONSE_SCHEMA)


def publish(typedef_requests: DataFrame, requests: DataFrame, transport: Transport) -> DataFrame:
    """Send type definitions, wait for them, then send all flows; returns every response.

    The type-definition responses are materialised with a checkpoint before the flows start, so
    the catalog knows every type before any entity refers to it. If a type definition fails, by an
    exception or a status of 400 or more, no flow is sent and each of its requests is recorded as such.
    """
    typedef_responses = publish_typedefs(typedef_requests, transport).checkpoint()
    if not typedef_responses.where("error is not null or status >= 400").isEmpty():
        held_back = requests.select("flow_id", "domain", "seq", "endpoint", F.lit(None).cast("int").alias("status"),
                                    F.lit(None).cast("string").alias("response"),
                                    F.lit("not sent: a type definition failed").alias("error"))
        return typedef_responses.unionByName(held_back)
    flow_responses = publish_flows(requests, transport).checkpoint()
    return typedef_responses.unionByName(flow_responses)
