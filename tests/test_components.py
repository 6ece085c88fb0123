"""Connected components against a plain union-find."""

from __future__ import annotations

import random

from lineweave.operators.components import connected_components


def union_find(edges):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {x: find(x) for x in root}


def components(spark, edges):
    table = spark.createDataFrame(edges, "a long, b long")
    return {r.node: r.component for r in connected_components(table, "a", "b").collect()}


def test_random_graphs(spark):
    dice = random.Random(5)
    edges = [(dice.randrange(300), dice.randrange(300)) for _ in range(170)]
    edges = [(a, b) for a, b in edges if a != b]
    assert components(spark, edges) == union_find(edges)


def test_long_chain_and_star(spark):
    chain = [(i, i + 1) for i in range(70)]
    star = [(1000, 1000 + i) for i in range(1, 50)]
    found = components(spark, chain + star)
    assert all(found[i] == 0 for i in range(71))
    assert all(found[1000 + i] == 1000 for i in range(50))


def test_nulls_loops_and_no_edges(spark):
    assert components(spark, [(None, 1), (2, None), (3, 3)]) == {}
    assert components(spark, []) == {}
