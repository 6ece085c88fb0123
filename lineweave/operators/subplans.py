"""Parts of query plans that many executions repeat, as candidates for storing their result once."""

from __future__ import annotations

import hashlib
import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from lineweave.plans.capture import STATUS_OK, with_scan_status

# Ship this module's functions to Python workers by value, so executors need not install the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PREFIX, _ID = re.compile(r"[ :+\-]*"), re.compile(r"#[0-9]+L?")
_PARTS = pa.struct([("plan", pa.string()), ("parts", pa.list_(pa.struct([("node_id", pa.int32()), ("part", pa.string()), ("n_lines", pa.int32())])))])

_RESULT = StructType().add("plan", StringType()).add("parts", ArrayType(
    StructType().add("node_id", IntegerType()).add("part", StringType()).add("n_lines", IntegerType())))


def _digest(lines: list[str]) -> str:
    return hashlib.sha256("\n".join(lines).encode("utf-8")).hexdigest()


def parts_of(analyzed: list[str]) -> dict:
    """`plan`, the digest of a plan's lines without attribute ids, and `parts`, each different part where it occurs first."""
    margins = [_PREFIX.match(line).end() for line in analyzed]
    lines = [_ID.sub("", line) for line in analyzed]
    ends, open_lines = [len(lines)] * len(lines), []
    for at, margin in enumerate(margins):
        while open_lines and margins[open_lines[-1]] >= margin:
            ends[open_lines.pop()] = at
        open_lines.append(at)
    parts, node_id, last = {}, 0, None
    for at, margin in enumerate(margins):
        if last is not None and margin // 3 > last + 1:
            continue  # within a subquery, which is part of its node
        last = margin // 3
        part = _digest([line[margin:] for line in lines[at:ends[at]]])
        parts.setdefault(part, {"node_id": node_id, "part": part, "n_lines": ends[at] - at})
        node_id += 1
    return {"plan": _digest(lines), "parts": list(parts.values())}


@arrow_udf(_RESULT)
def _parts(analyzed: pa.Array) -> pa.Array:
    return pa.array([parts_of(lines) for lines in analyzed.to_pylist()], _PARTS)


def plan_parts(captures: DataFrame) -> DataFrame:
    """Each different part of a plan: app_id, execution_id, `node_id` where it occurs first, `part`, `n_lines` and `plan`.

    A part is a node with everything below it, subqueries included. `part` is a digest of its lines, moved to the
    left edge and without attribute ids, so equal parts have equal digests wherever they stand; `plan` is the same
    for the whole plan. Digests are made within the plan's row; no text leaves it.
    """
    whole = with_scan_status(captures).where(F.col("status") == STATUS_OK)
    digests = whole.select("app_id", "execution_id", _parts("analyzed").alias("d"))
    return (digests.select("app_id", "execution_id", "d.plan", F.explode("d.parts").alias("p"))
            .select("app_id", "execution_id", "p.node_id", "plan", "p.part", "p.n_lines"))


def shared_subplans(captures: DataFrame) -> DataFrame:
    """Parts that two or more executions contain, named by their first occurrence.

    Output: app_id, execution_id, node_id, n_lines, n_executions and n_plans, the number of different whole plans
    among these. Executions of the same plan are counted before the shuffle, so a popular part stays small.
    """
    place = F.struct("app_id", "execution_id", F.col("node_id").cast("int").alias("node_id"))
    by_plan = plan_parts(captures).groupBy("part", "plan").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("first"), F.max("n_lines").alias("n_lines"))
    return (by_plan.groupBy("part").agg(F.sum("n").alias("n_executions"), F.count(F.lit(1)).alias("n_plans"), F.min("first").alias("first"),
                                        F.max("n_lines").cast("int").alias("n_lines"))
            .where("n_executions > 1").select("first.*", "n_lines", "n_executions", "n_plans"))
