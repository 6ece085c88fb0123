"""Continuous jobs: restarts from a checkpoint, replayed batches, late captures."""

from __future__ import annotations

import datetime as dt
import os
import shutil

from pyspark.sql import Window
from pyspark.sql import functions as F

from lineweave.plans import export as PX
from lineweave.plans.capture import dedup_captures
from lineweave.sources.cars import scan_car_files
from lineweave.streaming import captures as SC
from lineweave.streaming import cars as SCARS
from lineweave.streaming.batches import read_all


def _split_into_files(df, folder, order_col, parts):
    """Write `df` as `parts` Parquet files in `order_col` order, returning their paths."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"part-{i}")
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(paths, landing, upto):
    """Land the first `upto` part files, each with a later modification time than the one before."""
    os.makedirs(landing, exist_ok=True)
    for number, path in enumerate(paths[:upto]):
        for name in sorted(os.listdir(path)):
            target = os.path.join(landing, os.path.basename(path) + name)
            if name.endswith(".parquet") and not os.path.exists(target):
                shutil.copy(os.path.join(path, name), target)
                os.utime(target, (1_700_000_000 + 60 * number, 1_700_000_000 + 60 * number))


def test_plan_dedup_survives_restart(spark, small_dir, tmp_path):
    plans = spark.read.parquet(f"{small_dir}/plans.parquet")
    paths = _split_into_files(plans, str(tmp_path / "parts"), "received_at", 3)
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _stage(paths, landing, 2)
    SC.stream_plan_dedup(spark, landing, plans.schema, out, ckpt, max_files_per_trigger=1)
    _stage(paths, landing, 3)
    result = SC.stream_plan_dedup(spark, landing, plans.schema, out, ckpt, max_files_per_trigger=1)
    expected = dedup_captures(plans)
    assert result.count() == expected.count() == result.select("flow_id").distinct().count()
    assert result.exceptAll(expected.select(*result.columns)).count() == 0


def test_replayed_lineage_batch_writes_nothing_twice(spark, small_dir, tmp_path):
    plans = dedup_captures(spark.read.parquet(f"{small_dir}/plans.parquet"))
    handler = SC.LineageBatches(str(tmp_path / "out"))
    handler(plans, 0)
    first = read_all(spark, str(tmp_path / "out" / "lineage" / "requests")).count()
    handler(plans, 0)
    assert read_all(spark, str(tmp_path / "out" / "lineage" / "requests")).count() == first > 0


def test_stream_lineage_exports_each_flow_once(spark, small_dir, tmp_path):
    plans = spark.read.parquet(f"{small_dir}/plans.parquet")
    paths = _split_into_files(plans, str(tmp_path / "parts"), "received_at", 2)
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _stage(paths, landing, 1)
    SC.plan_stream_lineage(spark, landing, plans.schema, out, ckpt, max_files_per_trigger=1)
    _stage(paths, landing, 2)
    requests = SC.plan_stream_lineage(spark, landing, plans.schema, out, ckpt, max_files_per_trigger=1)
    assert requests.groupBy("flow_id", "seq").count().where("count > 1").count() == 0
    expected = PX.plan_text_lineage_export(plans, str(tmp_path / "batch"), "pico")
    assert requests.count() == expected.count()
    assert requests.exceptAll(expected.select(*requests.columns)).count() == 0


def test_window_lateness_rule(spark):
    t = dt.datetime(2026, 3, 1, 10, 30)
    rows = [(1, "d", "a", t, t + dt.timedelta(hours=2, minutes=30), "p"),   # window closes 11:00; 13:30 is on time
            (2, "d", "a", t, t + dt.timedelta(hours=2, minutes=31), "p"),   # one minute too late
            (3, None, "b", t, t, "p")]
    df = spark.createDataFrame(rows, "flow_id long, domain string, app_name string, captured_at timestamp_ntz, "
                                     "received_at timestamp_ntz, plan_text string")
    counts = {(r["domain"], r["window_start"]): (r["n_flows"], r["n_apps"])
              for r in SC.window_counts(SC.window_members(df)).collect()}
    start = dt.datetime(2026, 3, 1, 10, 0)
    assert counts == {("d", start): (1, 1), (None, start): (1, 1)}


def test_car_ingest_restart(spark, small_dir, tmp_path):
    files = spark.read.parquet(f"{small_dir}/car_files.parquet")
    paths = _split_into_files(files, str(tmp_path / "parts"), "file_id", 2)
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _stage(paths, landing, 1)
    SCARS.car_file_stream_ingest(spark, landing, files.schema, out, ckpt)
    _stage(paths, landing, 2)
    SCARS.car_file_stream_ingest(spark, landing, files.schema, out, ckpt)
    result = SCARS.car_file_stream_ingest(spark, landing, files.schema, out, ckpt)
    expected = scan_car_files(files)
    assert result.count() == expected.count()
    assert result.exceptAll(expected).count() == 0
