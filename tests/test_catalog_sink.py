"""The catalog as an output format, with made-up catalogs that open no connection."""

from __future__ import annotations

import json
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from lineweave.operators.catalog_sink import catalog_format, in_sending_order, sent_requests

# Python workers cannot import this test module, so its functions travel by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def faulty(row):
    if row.flow_id == 7 and row.seq == 3:
        raise ConnectionError("made-up network failure")
    return (503, "busy") if row.flow_id in (2, 66) and row.seq == 2 else (201, row.body)


def healthy(row):
    return 200, row.body


def send(requests, catalog, record, run):
    requests.sparkSession.dataSource.register(catalog_format(catalog, catalog.__name__))
    requests.write.format(catalog.__name__).options(record=record, run=run).mode("append").save()


def test_reruns_send_only_what_is_missing(spark, tmp_path):
    record = f"file://{tmp_path}/answers"
    requests = in_sending_order(spark.range(100).select(F.col("id").alias("flow_id"), F.explode(F.sequence(F.lit(1), F.lit(9))).alias("seq"))
                                .unionByName(spark.range(1, 4).select(F.lit(None).cast("long").alias("flow_id"), F.col("id").cast("int").alias("seq")))
                                .withColumns({"endpoint": F.lit("entity"), "body": F.lit("é")}))
    send(requests, faulty, record, 1)
    first = {(r.flow_id, r.seq): r for r in sent_requests(spark, record).collect()}
    assert len(first) == 903 - 7 - 7 - 6  # nothing of a flow is sent after a failure
    assert first[2, 2].status == 503 and first[7, 3].status is None and first[2, 2].accepted_run is None
    send(requests, healthy, record, 2)
    second = {(r.flow_id, r.seq): r for r in sent_requests(spark, record).collect()}
    late = {(f, s) for f, start in ((2, 2), (66, 2), (7, 3)) for s in range(start, 10)}
    assert len(second) == 903 and {k for k, r in second.items() if r.accepted_run == 2} == late
    assert {k for k, r in second.items() if r.n_sent == 2} == {(2, 2), (66, 2), (7, 3)}
    assert all(200 <= r.status < 300 for r in second.values())
    send(requests, healthy, record, 3)
    assert json.loads((tmp_path / "answers/_runs/3.json").read_text()) == {"accepted": 0, "refused": 0}
    assert spark.read.parquet(record).count() == 906


def test_fast_catalog_leaves_few_files(spark, tmp_path):
    requests = spark.range(20_000).select(F.lit(1).cast("long").alias("flow_id"), F.col("id").cast("int").alias("seq"), F.lit("entity").alias("endpoint"), F.lit("").alias("body"))
    send(in_sending_order(requests), healthy, f"{tmp_path}/fast", 1)
    assert sent_requests(spark, f"{tmp_path}/fast").count() == 20_000
    assert len(list(tmp_path.glob("fast/bucket=1/*.parquet"))) <= 3


def test_nothing_to_send_and_wrong_order(spark, tmp_path):
    empty = spark.createDataFrame([], "flow_id long, seq int, endpoint string, body string")
    send(empty, healthy, f"{tmp_path}/none", 1)
    assert sent_requests(spark, f"{tmp_path}/none").count() == 0
    backwards = spark.createDataFrame([(1, 2, "entity", ""), (1, 1, "entity", "")], "flow_id long, seq int, endpoint string, body string").coalesce(1)
    with pytest.raises(Exception, match="out of order"):
        send(backwards, healthy, f"{tmp_path}/wrong", 1)
