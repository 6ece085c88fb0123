"""Plan captures, table lineage and column lineage from Spark event logs."""

from __future__ import annotations

import datetime as dt
import json

from lineweave.operators import table_lineage as TL

SQL = "org.apache.spark.sql.execution.ui."
LANDED = dt.datetime(2026, 3, 2)


def test_impact_follows_long_chains_and_cycles(spark):
    steps = [(f"t{i:02}", f"t{i + 1:02}") for i in range(12)] + [("x", "y"), ("y", "x"), ("z", "z")]
    found = {tuple(r) for r in TL.table_impact(spark.createDataFrame(steps, "source_table string, target_table string")).collect()}
    chain = {(f"t{i:02}", f"t{j:02}", j - i) for i in range(13) for j in range(i + 1, 13)}
    assert found == chain | {("x", "y", 1), ("y", "x", 1), ("x", "x", 2), ("y", "y", 2), ("z", "z", 1)}
