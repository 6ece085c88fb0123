"""Columns that no query uses, on plans written for the test."""

from __future__ import annotations

from lineweave.operators.table_lineage import table_writes
from lineweave.operators.unused_columns import unused_columns, used_columns


def test_what_a_plan_uses():
    plan = """Project [a#1, 5 AS five#9]
+- Filter ((b#2L > 1) AND NOT exists#8 [xd#4])
   :     +- Project [k#5]
   :        +- Filter (m#6 = Brand#7)
   :           +- Relation lake.other[k#5,m#6,Brand#77,n#7] csv
   +- Relation lake.t[a#1,b#2L,b#2,c#3,d#4] parquet"""
    assert used_columns(plan.split("\n")) == {("lake.t", "a"), ("lake.t", "b"), ("lake.other", "k"), ("lake.other", "m")}
    assert used_columns(["Relation lake.t[a#1,b#2L] parquet"]) == {("lake.t", "a"), ("lake.t", "b")}  # put out as they are
    assert used_columns(["Project [a#1]", "+- Relation [a#1] csv"]) == set()


def test_unused_columns(spark):
    def write(number, table, columns):
        return "app", number, f"2026-03-{number:02d} 10:00:00", "succeeded", f"InsertIntoHadoopFsRelationCommand file:/x, Append, `{table}`, [{columns}]\n+- LocalRelation"

    def read(number, plan, status="succeeded"):
        return "app", number, "2026-03-20 10:00:00", status, plan

    rows = [write(1, "t", "a, b, gone"), write(2, "t", "a, b, c, B"), write(3, "t", "a, ... 30 more fields"), write(4, "alone", "x, x, y"),
            write(5, "cut", "p, q"), write(6, "broken", "r"),
            read(10, "Project [a#1]\n+- Relation t[a#1,b#2,c#3,B#4] parquet"), read(11, "Aggregate [b#6], [count(1) AS n#9]\n+- Relation t[a#5,b#6] parquet", "failed"),
            read(12, "Project [p#1, ... 30 more fields]\n+- Relation cut[p#1,q#2] parquet"), read(13, "Filter ((r\n+- Relation broken[r#1] parquet", "unfinished"),
            read(14, None), read(15, "")]
    captures = (spark.createDataFrame(rows, "app_id string, execution_id long, at string, status string, plan_text string")
                .selectExpr("app_id", "execution_id", "cast(at as timestamp_ntz) as captured_at", "status", "plan_text"))
    found = sorted(tuple(r) for r in unused_columns(captures, table_writes(captures)).collect())
    assert found == [("alone", "x", 0), ("alone", "y", 0), ("t", "B", 2), ("t", "c", 2)]
