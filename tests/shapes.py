"""Small plan trees built for tests, written as pre-order lists of (depth, op)."""

from __future__ import annotations

import random

NODE_SCHEMA = ("flow_id long, domain string, node_id int, depth int, op string, columns array<string>, "
               "condition string, by_name boolean, allow_missing_col boolean")

# The car query's analyzed plan: two Projects, a Filter, a Union of a CSV scan and an in-memory table.
CAR_QUERY = [(1, "Project"), (2, "Project"), (3, "Filter"), (4, "Union"), (5, "LogicalRelation"), (5, "Project"),
        (6, "LocalRelation")]

SHAPES = {
    0: CAR_QUERY,
    1: [(1, "LogicalRelation")],
    2: [(1, "Union"), (2, "Project"), (3, "Filter"), (4, "LocalRelation"), (2, "Project"), (3, "Filter"),
        (4, "LocalRelation")],
    3: [(1, "Union"), (2, "Aggregate"), (3, "LogicalRelation"), (2, "Project"), (3, "LocalRelation"),
        (2, "LogicalRelation")],
    4: [(1, "Sort"), (2, "Project"), (3, "LogicalRelation")],
    5: [(1, "Filter"), (2, "Join"), (3, "LogicalRelation"), (3, "LogicalRelation")],
    6: [(1, "Project"), (2, "Filter"), (3, "LogicalRelation")],
}

SURVIVING_LABELS = {
    0: ["1_0", "2_0", "3_0", "4_0", "5_0", "5_1", "6_0"],
    1: ["1_0"],
    2: ["1_0", "2_0", "3_0", "4_0", "2_1", "3_0", "4_0"],
    3: ["1_0", "2_1", "3_0", "2_2"],
    4: [],
    5: ["1_0"],
    6: ["1_0", "2_0", "3_0"],
}

# Made-up expression text for escaping tests: a quote, a backslash, a newline and non-ASCII.
TRICKY_TEXT = 'name = "x\\y"\nAND größe <> \'z\''


def node_rows(flow_id: int, shape: list[tuple[int, str]], domain: str = "d.example", details=None) -> list[tuple]:
    details = details or {}
    rows = []
    for node_id, (depth, op) in enumerate(shape):
        columns, condition, by_name, allow_missing = None, None, None, None
        if op in ("Project", "LogicalRelation", "LocalRelation"):
            columns = [f"c{node_id}", f"k{depth}"]
        if op == "Filter":
            condition = f"(c{node_id} > {depth})"
        if op == "Union":
            by_name, allow_missing = False, False
        override = details.get(node_id, {})
        rows.append((flow_id, domain, node_id, depth, op, override.get("columns", columns),
                     override.get("condition", condition), override.get("by_name", by_name),
                     override.get("allow_missing_col", allow_missing)))
    return rows


def shape_rows() -> list[tuple]:
    """Every shape as its own flow (flow_id = shape number), with distinguishing details."""
    rows = []
    for number, shape in SHAPES.items():
        details = {}
        if number == 2:
            details = {0: {"by_name": True, "allow_missing_col": False}}
        if number == 3:
            details = {0: {"by_name": True, "allow_missing_col": True}}
        if number == 6:
            details = {0: {"columns": [TRICKY_TEXT, "plain"]}, 1: {"condition": TRICKY_TEXT}}
        rows += node_rows(number, shape, domain=f"s{number}.example", details=details)
    return rows


def chain(length: int) -> list[tuple[int, str]]:
    return [(depth, "Project") for depth in range(1, length)] + [(length, "LogicalRelation")]


def wide_union(children: int) -> list[tuple[int, str]]:
    return [(1, "Union")] + [(2, "LocalRelation")] * children


def random_shape(rng: random.Random, size: int) -> list[tuple[int, str]]:
    """A random valid pre-order tree: depth starts at 1 and rises by at most one per node."""
    ops = ["Project", "Filter", "Union", "LogicalRelation", "LocalRelation", "Join", "Aggregate", "project"]
    shape, depth = [], 1
    for i in range(size):
        if i > 0:
            depth = rng.randint(2, depth + 1)
        shape.append((depth, rng.choice(ops)))
    return shape


def brute_force(shape: list[tuple[int, str]]) -> dict[int, dict]:
    """Parent, child index, label and survival of every node, by walking the list with a stack."""
    supported = {"Project", "Filter", "Union", "LogicalRelation", "LocalRelation"}
    stack, result, children = [], {}, {}
    for node_id, (depth, op) in enumerate(shape):
        while stack and stack[-1][1] >= depth:
            stack.pop()
        parent = stack[-1][0] if stack else None
        index = children.get(parent, 0)
        children[parent] = index + 1
        alive = op in supported and (parent is None or result[parent]["alive"])
        result[node_id] = {"parent": parent, "child_index": index, "label": f"{depth}_{index}", "alive": alive}
        stack.append((node_id, depth))
    return result
