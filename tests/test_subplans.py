"""Shared parts of plans against plain dictionaries."""

from __future__ import annotations

import re
import time
from collections import defaultdict
from lineweave.operators.subplans import parts_of


def plain_parts(rows):
    found = defaultdict(list)
    for r in rows:
        lines = [re.sub(r"#\d+L?", "", line) for line in r.analyzed]
        margin = [len(re.match(r"[ :+\-]*", line)[0]) for line in r.analyzed]
        node, last = 0, None
        for at, line in enumerate(lines):
            if last is not None and margin[at] // 3 > last + 1:
                continue
            last = margin[at] // 3
            end = next((i for i in range(at + 1, len(lines)) if margin[i] <= margin[at]), len(lines))
            part = "\n".join(x[margin[at]:] for x in lines[at:end])
            found[part].append((r.app_id, r.execution_id, node, end - at, "\n".join(lines)))
            node += 1
    out = set()
    for places in found.values():
        executions = {p[:2] for p in places}
        if len(executions) > 1:
            out.add((*min(places)[:4], len(executions), len({p[4] for p in places})))
    return out


def test_long_plan_takes_time_in_proportion():
    """A plan with thousands of flat branches: comparing each line with every other one would take minutes."""
    lines = ["Union false, false"] + [f":- Relation t{i % 3000}[a#{i}] parquet" for i in range(30_000)]
    begun = time.perf_counter()
    found = parts_of(lines)["parts"]
    assert [(p["node_id"], p["n_lines"]) for p in found] == [(0, 30_001)] + [(i, 1) for i in range(1, 3001)]
    assert time.perf_counter() - begun < 5
