"""Lineage between tables, taken from the writes that applications made.

A write is an analyzed plan whose first line is a write command. That line names the table and its columns;
the relations further down are what it was made from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineweave.plans.capture import analyzed_lines, is_blank

WRITE_COMMAND = "InsertIntoHadoopFsRelationCommand"
WRITE_ORDER = ("captured_at", "app_id", "execution_id")


def named_sources(lines: Column) -> Column:
    """The tables that a plan reads, subqueries included."""
    return F.array_distinct(F.regexp_extract_all(F.array_join(lines, "\n"), F.lit(r"\bRelation ([^\[\n]+)\["), 1))


def table_writes(captures: DataFrame) -> DataFrame:
    """Successful writes: app_id, execution_id, captured_at, target_table, `command` (the first line), `sources` and the plan's `lines`."""
    plans = (captures.where((F.col("status") == "succeeded") & ~is_blank(F.col("plan_text")))
             .select("app_id", "execution_id", "captured_at", analyzed_lines(F.col("plan_text")).alias("lines"))
             .withColumn("command", F.get("lines", F.lit(0))).where(F.col("command").startswith(WRITE_COMMAND)))
    name = F.regexp_extract("command", r"`[^`]+`(?:\.`[^`]+`)*", 0)
    return plans.select("app_id", "execution_id", "captured_at", F.replace(name, F.lit("`"), F.lit("")).alias("target_table"),
                        "command", named_sources(F.col("lines")).alias("sources"), "lines").where("target_table != ''")


def table_lineage(writes: DataFrame) -> DataFrame:
    """One row per pair of tables of which a write read the first and filled the second."""
    return (writes.select(F.explode("sources").alias("source_table"), "target_table", "captured_at")
            .groupBy("source_table", "target_table")
            .agg(F.count(F.lit(1)).alias("n_executions"), F.min("captured_at").alias("first_at"), F.max("captured_at").alias("last_at")))


def table_impact(lineage: DataFrame) -> DataFrame:
    """Every table that another one reaches over any number of steps, with the fewest steps as `distance`.

    Each round follows one more step from the pairs found last, and ends when no new pair appears.
    """
    steps = lineage.select(F.col("source_table").alias("via"), F.col("target_table").alias("affected_table")).distinct().checkpoint()
    newest = steps.select(F.col("via").alias("table_name"), "affected_table", F.lit(1).alias("distance"))
    found, distance = newest, 1
    while not newest.isEmpty():
        distance += 1
        reached = (newest.select("table_name", F.col("affected_table").alias("via")).join(steps, "via")
                   .select("table_name", "affected_table").distinct())
        newest = (reached.join(found, ["table_name", "affected_table"], "left_anti")
                  .withColumn("distance", F.lit(distance)).checkpoint())
        found = found.unionByName(newest)
    return found


def written_columns(writes: DataFrame) -> DataFrame:
    """The writes with `columns`, the names they fill; writes with cut column lists are left out."""
    listed = F.regexp_extract("command", r"^.*, \[(.*)\]$", 1)
    return (writes.where(~F.regexp_like(listed, F.lit(r"\.\.\. \d+ more fields")))
            .withColumn("columns", F.array_remove(F.split(listed, ", ", -1), "")))


def with_previous_write(writes: DataFrame, column: str) -> DataFrame:
    """Every write but a table's first, with `before`: app_id, execution_id and `column` of the table's write before it.

    Writes are compared within a day first; only each day's last one is carried over to the table's next day,
    so a table that is written all the time is shared among tasks.
    """
    row = F.struct("app_id", "execution_id", column)
    known = writes.select("target_table", *WRITE_ORDER, column, F.coalesce(F.to_date("captured_at"), F.to_date(F.lit("1970-01-01"))).alias("day"))
    days = known.groupBy("target_table", "day").agg(F.max_by(row, F.struct(*WRITE_ORDER)).alias("last"))
    carried = days.select("target_table", "day", F.lag("last").over(Window.partitionBy("target_table").orderBy("day")).alias("carried"))
    within = F.lag(row).over(Window.partitionBy("target_table", "day").orderBy(*WRITE_ORDER))
    return (known.withColumn("within", within).join(carried, ["target_table", "day"])
            .withColumn("before", F.coalesce("within", "carried")).where("before is not null").drop("day", "within", "carried"))


def table_schema_changes(writes: DataFrame) -> DataFrame:
    """Columns that a table gained or lost from one write to the next. Writes with cut column lists are skipped."""
    compared = with_previous_write(written_columns(writes), "columns")

    def only_in(one: str, other: str, change: str) -> Column:
        return F.transform(F.array_except(one, other), lambda c: F.struct(c.alias("column_name"), F.lit(change).alias("change")))

    changes = F.concat(only_in("columns", "before.columns", "added"), only_in("before.columns", "columns", "removed"))
    return (compared.select("target_table", "app_id", "execution_id", F.explode(changes).alias("c"), "captured_at")
            .select("target_table", "app_id", "execution_id", "c.*", F.col("captured_at").alias("changed_at")))
