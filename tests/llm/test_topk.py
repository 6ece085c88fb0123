"""Exact top-k search against scoring and sorting everything."""

from __future__ import annotations

import math
import random

import pytest

from lineweave.llm import topk as T
from lineweave.session import read_table


def brute_force(vectors, queries, k=10):
    usable = lambda v: v is not None and all(x is not None and math.isfinite(x) for x in v)
    whole = [(i, [math.floor(1024 * x) for x in v]) for i, v in vectors if i is not None and usable(v)]
    asked = {i: v for i, v in whole if queries(i)}
    out = set()
    for q, a in asked.items():
        scored = sorted((-sum(x * y for x, y in zip(a, v)), i) for i, v in whole if i != q)[:k]
        out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scored, 1)}
    return out


def found(table, queries):
    return {tuple(r) for r in T.top_k(table, table.where(queries)).collect()}


@pytest.mark.parametrize("block", [T.QUERIES_AT_ONCE, 2])
def test_ties_and_odd_vectors(spark, monkeypatch, block):
    monkeypatch.setattr(T, "QUERIES_AT_ONCE", block)
    dice = random.Random(3)
    rows = [(i, [dice.choice([-1.5, 0.0, 0.25, 1.0]) for _ in range(3)]) for i in range(400)]
    rows += [(i, [1.0, 1.0, 1.0]) for i in range(400, 900)]
    rows += [(900, None), (1000, [1.0, None, 0.0]), (1001, [float("nan"), 0.0, 0.0]), (1100, [float("inf"), 0.0, 0.0]),
             (None, [9.0, 9.0, 9.0]), (1200, [2e5, 0.5, -3e5])]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, score string")
    assert found(table, "vec_id % 100 = 0") == brute_force(rows, lambda i: i % 100 == 0)


def test_few_candidates(spark):
    rows = [(0, [1.0]), (1, [2.0]), (2, [-3.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert found(table, "vec_id = 0") == brute_force(rows, lambda i: i == 0)
    assert found(table.where("vec_id = 0"), "true") == set()
    assert found(table.limit(0), "true") == set()


def test_few_scores_just_above_a_crowded_range(spark):
    # Scores run up to 2 ** 20, so the first division makes ranges of 2,049; one of them starts at 180,822.
    start, width = 180_822, 2_049
    scores = [-2 ** 20, *range(start, start + 1000, 10), *range(start + width, start + width + 400, 100), *range(500_000, 500_005)]
    rows = [(0, [1 / 1024]), *((i, [score / 1024]) for i, score in enumerate(scores, 1))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    best = found(table, "vec_id = 0")
    assert len(best) == 10 and best == brute_force(rows, lambda i: i == 0)


def test_embeddings(spark, small_dir):
    vectors = [(r.vec_id, r.embedding) for r in read_table(spark, small_dir, "embeddings").collect()]
    assert {tuple(r) for r in T.nearest_vectors(spark, small_dir).collect()} == brute_force(vectors, lambda i: i % 100 == 0)
