"""Columns of written tables that no query uses, so that they can be dropped."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from lineweave.operators.column_lineage import ATTRIBUTE_ID, PREFIX, RELATION, mentioned, split_lists, trace_columns
from lineweave.operators.table_lineage import WRITE_ORDER, named_sources, written_columns
from lineweave.plans.capture import STATUS_OK, with_scan_status


def used_columns(lines: list[str]) -> set[tuple[str, str]]:
    """The (table, column) pairs that a plan mentions outside the relations that provide them, or puts out."""
    provided, others = [], []
    for line in lines:
        text = line[PREFIX.match(line).end():]
        relation = RELATION.match(text)
        if relation:
            provided += [(a, frozenset([(relation[1], ATTRIBUTE_ID.sub("", a))])) for a in split_lists(relation[2]) if ATTRIBUTE_ID.search(a)]
        else:
            others.append(text)
    put_out = frozenset().union(*[sources for _, sources in trace_columns(lines)])
    return {(table, column) for table, column in mentioned("\n".join(others), provided) | put_out if table}


_PAIRS = pa.list_(pa.struct([("table_name", pa.string()), ("column_name", pa.string())]))


@arrow_udf(from_arrow_type(_PAIRS))
def _used(plans: pa.Array) -> pa.Array:
    rows = [[{"table_name": t, "column_name": c} for t, c in used_columns(plan.as_py())] if plan.is_valid else [] for plan in plans]
    return pa.array(rows, _PAIRS)


def unused_columns(captures: DataFrame, writes: DataFrame) -> DataFrame:
    """table_name, column_name and n_readers of the columns in each table's latest write that no capture uses.

    Every capture that reads a table counts, whether it succeeded or not. One whose plan is cut or damaged may
    use anything, so none of its tables' columns is reported. n_readers is 0 for a table that nothing reads.
    """
    whole = F.col("status") == STATUS_OK
    readers = (with_scan_status(captures.select("plan_text")).select(whole.alias("whole"), "analyzed", named_sources(F.col("analyzed")).alias("tables"))
               .where(F.size("tables") > 0))
    # Each reader gives one row without a column per table, which counts it, and one per column that it uses.
    read = F.transform("tables", lambda t: F.struct(t.alias("table_name"), F.lit(None).cast("string").alias("column_name")))
    used = _used(F.when(F.col("whole"), F.col("analyzed")))
    usage = (readers.select("whole", F.explode(F.concat(read, used)).alias("u")).groupBy("u.table_name")
             .agg(F.count_if(F.col("u.column_name").isNull()).alias("n_readers"), F.min("whole").alias("known"),
                  F.collect_set("u.column_name").alias("used")))
    latest = written_columns(writes).groupBy("target_table").agg(F.max_by("columns", F.struct(*WRITE_ORDER)).alias("columns"))
    columns = latest.select(F.col("target_table").alias("table_name"), F.explode(F.array_distinct("columns")).alias("column_name"))
    return (columns.join(usage, "table_name", "left").where("n_readers is null or (known and not array_contains(used, column_name))")
            .select("table_name", "column_name", F.coalesce("n_readers", F.lit(0)).alias("n_readers")))
