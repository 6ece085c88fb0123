"""The standing table of lineage processes: replaced, vanished and unreadable rows."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from lineweave.plans.capture import dedup_captures
from lineweave.streaming import upsert as U

SCHEMA = "flow_id long, node_id int, type_name string, qualified_name string, name string, inputs array<string>, outputs array<string>"


def batch(spark, rows, flows):
    return (spark.createDataFrame([(f, n, "t", q, "n", [], []) for f, n, q in rows], SCHEMA),
            spark.createDataFrame([(f,) for f in flows], "flow_id long"))


def current(spark, folder):
    return sorted((r.flow_id, r.node_id, r.qualified_name) for r in U.read_standing(spark, folder).collect())


def test_batches_in_any_order_give_the_whole_table(spark, small_dir, tmp_path):
    plans = spark.read.parquet(f"{small_dir}/plans.parquet")
    late_first, early = plans.where(F.dayofmonth("received_at") >= 15), plans.where(F.dayofmonth("received_at") < 15)
    for part in (late_first, early, late_first):  # the last one is a rerun
        U.upsert_by_flow(*U.standing_rows(part, "pico"), str(tmp_path / "standing"))
    standing = U.read_standing(spark, str(tmp_path / "standing"))
    expected = U.standing_rows(dedup_captures(plans), "pico")[0]
    assert standing.count() == expected.count()
    assert standing.exceptAll(expected).count() == 0
    assert standing.groupBy("flow_id", "node_id").count().where("count > 1").count() == 0


def test_flows_are_replaced_or_vanish(spark, tmp_path):
    folder = str(tmp_path / "t")
    U.upsert_by_flow(*batch(spark, [(1, 0, "a"), (1, 1, "b"), (2, 0, "c")], [1, 2, 3]), folder)
    U.upsert_by_flow(*batch(spark, [(1, 0, "new")], [1, 2]), folder)
    assert current(spark, folder) == [(1, 0, "new")]
    U.upsert_by_flow(*batch(spark, [], [1]), folder)
    assert current(spark, folder) == []
    U.upsert_by_flow(*batch(spark, [(3, 0, "d")], [3]), folder)
    U.compact(spark, folder, str(tmp_path / "compacted"))
    assert current(spark, str(tmp_path / "compacted")) == [(3, 0, "d")]


def test_an_unreadable_table_is_an_error(spark, tmp_path):
    (tmp_path / "t").mkdir()
    with pytest.raises(AnalysisException):
        U.upsert_by_flow(*batch(spark, [(1, 0, "a")], [1]), str(tmp_path / "t"))
