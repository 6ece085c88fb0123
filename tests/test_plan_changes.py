"""Changes between plans: the fewest possible, and enough to turn the old plan into the new one."""

from __future__ import annotations

import random
from functools import cache

from lineweave.operators.plan_changes import changes_between, plan_changes
from lineweave.operators.table_lineage import table_writes


def forest(plan):
    """The plan as nested (text, children) tuples."""
    trees, at = [], 0
    while at < len(plan):
        end = next((i for i in range(at + 1, len(plan)) if plan[i][0] <= plan[at][0]), len(plan))
        trees.append((plan[at][1], forest(plan[at + 1:end])))
        at = end
    return tuple(trees)


def size(trees):
    return sum(1 + size(children) for _, children in trees)


@cache
def fewest(a, b):
    """The definition of the distance: what happens to the last tree of either side."""
    if not a or not b:
        return size(a) + size(b)
    (x, below_x), (y, below_y) = a[-1], b[-1]
    return min(fewest(a[:-1] + below_x, b) + 1, fewest(a, b[:-1] + below_y) + 1,
               fewest(a[:-1], b[:-1]) + fewest(below_x, below_y) + (x != y))


def apply(old, changes):
    """The old plan after the changes."""
    removed = {c[1] for c in changes if c[0] == "removed"}
    replaced = {c[1]: c[4] for c in changes if c[0] == "replaced"}
    kept, above = [], []
    for n, (depth, text) in enumerate(old):
        while above and above[-1][0] >= depth:
            above.pop()
        if n not in removed:
            kept.append((1 + sum(not gone for _, gone in above), replaced.get(n, text)))
        above.append((depth, n in removed))
    inserted = {c[2]: c for c in changes if c[0] == "inserted"}
    plan, rest = [], iter(kept)
    for at in range(len(kept) + len(inserted)):
        if at in inserted:
            plan.append((inserted[at][5], inserted[at][4]))
        else:
            depth, text = next(rest)
            plan.append((depth + sum(n < at <= n + c[6] for n, c in inserted.items()), text))
    return plan


def random_plan(rng, most):
    plan, depth = [], 0
    for _ in range(rng.randint(0, most)):
        depth = rng.randint(1, depth + 1)
        plan.append((depth, rng.choice("abc")))
    return plan


def test_changes_are_fewest_and_sufficient():
    rng = random.Random(5)
    for _ in range(400):
        old, new = random_plan(rng, 8), random_plan(rng, 8)
        changes = changes_between(old, new)
        assert len(changes) == fewest(forest(old), forest(new)), (old, new)
        assert apply(old, changes) == new


def test_long_chain_and_wide_union():
    chain = [(d, f"Project {d}") for d in range(1, 400)]
    longer = chain[:200] + [(201, "Filter")] + [(d + 1, t) for d, t in chain[200:]]
    assert changes_between(chain, longer) == [("inserted", None, 200, None, "Filter", 201, 199)]
    wide = [(1, "Union")] + [(2, f"Relation {n}") for n in range(200)]
    assert changes_between(wide, wide[:100] + wide[101:]) == [("removed", 100, None, "Relation 99", None, None, None)]


def test_writes_are_compared_with_the_one_before(spark):
    def write(number, day, table, *below, status="succeeded"):
        plan = "\n".join([f"InsertIntoHadoopFsRelationCommand file:/x, Append, `lake`.`{table}`, [a]", *below])
        return "app", number, f"2026-03-{day:02d} 10:00:00", status, plan

    relation = "Relation s[a#{}] parquet"
    rows = [write(1, 1, "t", "+- " + relation.format(1)), write(2, 1, "t", "+- " + relation.format(77)),
            write(3, 4, "t", "+- Filter (a#5 > exists#6)", "   :     +- Relation other[b#6] csv", "   +- " + relation.format(5)),
            write(4, 5, "t", "+- broken ((", "   +- Relation"), write(5, 5, "t", "+- nothing", status="failed"),
            write(6, 6, "t", "+- Filter (a#8 > exists#9)", "   +- " + relation.format(8)), write(7, 6, "u", "+- x"), write(8, 7, "t", "+- x")]
    captures = (spark.createDataFrame(rows, "app_id string, execution_id long, at string, status string, plan_text string")
                .selectExpr("app_id", "execution_id", "cast(at as timestamp_ntz) as captured_at", "status", "plan_text"))
    found = {r.execution_id: r for r in plan_changes(table_writes(captures)).collect()}
    assert {n: (r.previous_execution_id, r.n_changes) for n, r in found.items()} == {3: (2, 1), 8: (6, 2)}
    assert [tuple(c) for c in found[3].changes] == [("inserted", None, 1, None, "Filter (a > exists)", 2, 1)]
