"""What changed in the plan that fills a table since the table was last written.

Two plans are aligned as ordered trees. A change removes a node, whose children take its place, inserts one, which
is the reverse, or replaces a node's text; the list returned is a shortest one. Spark finds the pairs of plans that
differ, and each pair is aligned within its own row.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from lineweave.operators.table_lineage import with_previous_write
from lineweave.plans.capture import STATUS_MALFORMED, scan_status
from lineweave.plans.scan import kept_flags

CHANGES = pa.list_(pa.struct([("change", pa.string()), ("old_node", pa.int32()), ("new_node", pa.int32()), ("old_text", pa.string()),
                              ("new_text", pa.string()), ("depth", pa.int32()), ("n_below", pa.int32())]))

Plan = list[tuple[int, str]]  # depth and text of each node, parents before children


def _children_first(plan: Plan) -> tuple[list[int], list[int]]:
    """Node numbers with children before parents, and for each place in that order the place of the first leaf below.

    A root above all nodes, numbered -1, comes last, so that plans may have several top nodes.
    """
    order, first, open_nodes = [], [], [(-1, 0, 0)]

    def close(depth: int) -> None:
        while open_nodes and open_nodes[-1][1] >= depth:
            node, _, start = open_nodes.pop()
            order.append(node)
            first.append(start)

    for node, (depth, _) in enumerate(plan):
        close(depth)
        open_nodes.append((node, depth, len(order)))
    close(0)
    return order, first


def align(old: Plan, new: Plan) -> dict[int, int]:
    """The old node that each kept or replaced node of the new plan stands for, with the fewest changes in all."""
    (a, a_first), (b, b_first) = _children_first(old), _children_first(new)
    text = lambda plan, node: plan[node][1] if node >= 0 else None
    a_text, b_text = [text(old, n) for n in a], [text(new, n) for n in b]
    apart: dict[tuple[int, int], int] = {}  # changes between the subtrees that end at two places

    def compare(i: int, j: int) -> list[list[int]]:
        """Changes between all leading parts of two subtrees."""
        i0, j0 = a_first[i], b_first[j]
        cost = [list(range(j - j0 + 2))]
        for x in range(i0, i + 1):
            above, row = cost[-1], [x - i0 + 1]
            for y in range(j0, j + 1):
                at = y - j0
                fewest = min(above[at + 1], row[at]) + 1
                if a_first[x] == i0 and b_first[y] == j0:
                    fewest = apart[x, y] = min(fewest, above[at] + (a_text[x] != b_text[y]))
                else:
                    fewest = min(fewest, cost[a_first[x] - i0][b_first[y] - j0] + apart[x, y])
                row.append(fewest)
            cost.append(row)
        return cost

    # The last place with a given first leaf covers all smaller subtrees that start there.
    for i in sorted({leaf: at for at, leaf in enumerate(a_first)}.values()):
        for j in sorted({leaf: at for at, leaf in enumerate(b_first)}.values()):
            compare(i, j)

    same, pending = {}, [(len(a) - 1, len(b) - 1)]
    while pending:
        i, j = pending.pop()
        cost, i0, j0 = compare(i, j), a_first[i], b_first[j]
        x, y = i - i0 + 1, j - j0 + 1
        while x and y:
            p, q = i0 + x - 1, j0 + y - 1
            whole = a_first[p] == i0 and b_first[q] == j0
            if whole and cost[x][y] == cost[x - 1][y - 1] + (a_text[p] != b_text[q]):
                same[b[q]] = a[p]
                x, y = x - 1, y - 1
            elif not whole and cost[x][y] == cost[a_first[p] - i0][b_first[q] - j0] + apart[p, q]:
                pending.append((p, q))
                x, y = a_first[p] - i0, b_first[q] - j0
            elif cost[x][y] == cost[x - 1][y] + 1:
                x -= 1
            else:
                y -= 1
    same.pop(-1)
    return same


def changes_between(old: Plan, new: Plan) -> list[tuple]:
    """A shortest list of changes from one plan to another: removed nodes first, then the new plan's in order."""
    same = align(old, new)
    kept = set(same.values())
    found = [("removed", n, None, text, None, None, None) for n, (_, text) in enumerate(old) if n not in kept]
    for n, (depth, text) in enumerate(new):
        if n not in same:
            end = next((m for m in range(n + 1, len(new)) if new[m][0] <= depth), len(new))
            found.append(("inserted", None, n, None, text, depth, end - n - 1))
        elif old[same[n]][1] != text:
            found.append(("replaced", same[n], n, old[same[n]][1], text, None, None))
    return found


@arrow_udf(from_arrow_type(CHANGES))
def _changes(old: pa.Array, new: pa.Array) -> pa.Array:
    plan = lambda value: [(n["depth"], n["text"]) for n in value.as_py()]
    names = [f.name for f in CHANGES.value_type]
    return pa.array([[dict(zip(names, c)) for c in changes_between(plan(o), plan(n))] for o, n in zip(old, new)], CHANGES)


def plan_changes(writes: DataFrame) -> DataFrame:
    """One row per write whose plan differs from that of its table's previous write, with a shortest list of changes.

    Attribute ids and the plans of subqueries are not compared. Writes with damaged plans are passed over.
    """
    line = lambda text: F.struct((F.length(F.regexp_extract(text, r"^[ :+\-]*", 0)) / 3 + 1).cast("int").alias("depth"),
                                 F.regexp_replace(F.regexp_replace(text, r"^[ :+\-]*", ""), r"#\d+L?", "").alias("text"))
    nodes = writes.where(scan_status(F.col("command"), F.col("lines")) != STATUS_MALFORMED).withColumn("all", F.transform("lines", line))
    flagged = F.arrays_zip(F.col("all").alias("node"), kept_flags(F.col("all.depth")).alias("kept"))
    plans = nodes.withColumn("plan", F.transform(F.filter(flagged, lambda z: z["kept"]), lambda z: z["node"]))
    changed = with_previous_write(plans, "plan").where("plan != before.plan").withColumn("changes", _changes("before.plan", "plan"))
    return changed.select("target_table", "app_id", "execution_id", F.col("before.app_id").alias("previous_app_id"),
                          F.col("before.execution_id").alias("previous_execution_id"), F.size("changes").alias("n_changes"), "changes")
