"""Keep a standing table of lineage processes current, one flow at a time.

Every batch is appended to the standing table as a numbered part, with one marker row for each flow that it
contains, also for those without processes. A reader takes each flow from the newest part that has it, so a
re-delivered flow replaces its old rows, a flow that no longer has any disappears, and a batch costs no more
than its own size. `compact` rewrites the table without what was replaced.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineweave import DEFAULT_PREFIX
from lineweave.operators.entities import process_rows
from lineweave.plans.capture import dedup_captures
from lineweave.plans.export import lineage_from_captures

STANDING_COLUMNS = ("flow_id", "node_id", "type_name", "qualified_name", "name", "inputs", "outputs")


def standing_rows(plans: DataFrame, prefix: str = DEFAULT_PREFIX) -> tuple[DataFrame, DataFrame]:
    """(process rows, flow_ids) of a batch of plan captures."""
    captures = dedup_captures(plans)
    rows = process_rows(lineage_from_captures(captures, prefix), prefix).select(*STANDING_COLUMNS)
    return rows, captures.select("flow_id")


def _parts(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The whole table, or None if there is none yet; any other trouble with reading it is an error."""
    try:
        return spark.read.parquet(table_dir)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def upsert_by_flow(rows: DataFrame, flows: DataFrame, table_dir: str) -> None:
    """Replace, in the standing table at `table_dir`, all rows of `flows` with `rows`. One writer at a time."""
    table = _parts(rows.sparkSession, table_dir)
    part = 0 if table is None else (table.agg(F.max("part")).first()[0] or 0) + 1
    markers = flows.select("flow_id").distinct()
    (rows.select(*STANDING_COLUMNS).unionByName(markers, allowMissingColumns=True)
     .write.mode("overwrite").parquet(f"{table_dir}/part={part}"))


def read_standing(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current rows: each flow's from the newest part that has it."""
    table = spark.read.parquet(table_dir)
    newest = table.where("node_id is null").groupBy("flow_id").agg(F.max("part").alias("part"))
    return table.where("node_id is not null").join(newest, ["flow_id", "part"]).select(*STANDING_COLUMNS)


def compact(spark: SparkSession, table_dir: str, target_dir: str) -> None:
    """Write the current rows as a standing table of one part to the new folder `target_dir`."""
    current = read_standing(spark, table_dir)
    upsert_by_flow(current, current, target_dir)
