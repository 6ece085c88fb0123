"""Mined negatives against scores of all pairs."""

from __future__ import annotations

import random
from math import floor, isfinite

import numpy as np

from lineweave.llm import hard_negatives as H

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def plain_negatives(rows, anchor_ids):
    usable = [(i, [floor(256 * float(np.float32(x))) for x in v], label) for i, v, label, *_ in rows
              if None not in (i, v, label) and all(x is not None and isfinite(x) for x in v)]
    out = set()
    for i, v, label in usable:
        if i not in anchor_ids:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, w, other in usable if j != i)
        for p, j, _ in [s for s in scored if s[2] == label][:5]:
            inside = [s for s in scored if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p][:10]
            out |= {(i, j, rank, k, -p, -n) for rank, (n, k, _) in enumerate(inside, 1)}
    return out


def test_negatives_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(H, "ANCHORS_AT_ONCE", 12)  # several blocks
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    rows = [(i, [c + rng.gauss(0, 0.2) for c in centres[i % 5]], rng.randrange(3), "x") for i in range(400)]
    rows += [(400 + i, [1.0, 0.0, 0.0, 0.0, 0.0, 0.0], i % 2, "tie") for i in range(60)]
    rows += [(500, None, 1, ""), (501, [1.0, None], 1, ""), (502, [float("nan")], 1, ""), (503, [float("inf")], 2, ""), (504, [1.0], None, ""),
             (505, [], 1, ""), (506, [2.0], 1, ""), (507, [2.0] * 9, 2, ""), (None, [1.0], 1, "")]
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(5)
    asked = {i for i in range(0, 520) if i % 17 == 0 or i > 499}
    found = H.hard_negatives(vectors, vectors.where("vec_id % 17 = 0 or vec_id > 499")).collect()
    expected = plain_negatives(rows, asked)
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_large_components_stay_exact(spark):
    rows = [(i, [2.0 ** 22, float(i), 1.0], i % 2, "") for i in range(40)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = H.hard_negatives(vectors, vectors.where("vec_id < 3"), window=(0, 100)).collect()
    assert found and all(r.negative_score == 2 ** 60 + 65536 * (r.anchor_id * r.negative_id + 1) for r in found)


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert H.hard_negatives(empty, empty).count() == 0


def test_tree_is_the_shortest():
    points = np.array([[0.0], [10], [1], [3], [11]])
    parent, distance, levels = H.spanning_tree(points)
    assert parent.tolist() == [0, 3, 0, 2, 1] and np.allclose(distance, [0, 7, 1, 2, 1])
    assert [level.tolist() for level in levels] == [[0], [2], [3], [1], [4]]
