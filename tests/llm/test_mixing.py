"""Budgets against plain water-filling, and what is selected for them."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from lineweave.llm import mixing as M
from lineweave.session import read_table


def fill(nodes, budget):
    """Share a budget among name -> (weight, room), giving what one cannot take to the others, step by step."""
    given, open_nodes = dict.fromkeys(nodes, 0.0), {n for n, (w, room) in nodes.items() if w > 0 and room > 0}
    while open_nodes and budget > 1e-6:
        total = sum(nodes[n][0] for n in open_nodes)
        full = {n for n in open_nodes if nodes[n][1] <= budget * nodes[n][0] / total + 1e-9}
        if not full:
            return given | {n: budget * nodes[n][0] / total for n in open_nodes}
        for n in full:
            given[n] = nodes[n][1]
        budget -= sum(given[n] for n in full)
        open_nodes -= full
    return given


def expected_budgets(tokens, budget, weights, epochs):
    weigh = lambda level, value: weights.get(level, {}).get(value, 1.0)
    room = {k: t * epochs * all(weigh(l, v) > 0 for l, v in zip(M.LEVELS, k)) for k, t in tokens.items()}
    given = {(): budget}
    for depth, level in enumerate(M.LEVELS):
        below = defaultdict(dict)
        for key, r in room.items():
            node = key[:depth + 1]
            below[node[:-1]][node] = (weigh(level, node[-1]), below[node[:-1]].get(node, (0, 0))[1] + r)
        given = {n: b for parent, nodes in below.items() for n, b in fill(nodes, given[parent]).items()}
    return given


@pytest.mark.parametrize("budget", [10, 5_000, 40_000, 10 ** 7])
def test_budgets_equal_plain_water_filling(spark, budget):
    dice = random.Random(budget)
    tokens = {(f"d{d}", lang, f"d{d}{s}"): dice.randrange(1, 3000) for d in range(3) for lang in "xyz" for s in range(3)}
    weights = {"domain": {"d1": 5.0, "d2": 0.5}, "lang": {"x": 3.0, "z": 0.0}, "source": {"d01": 7.0}}
    table = spark.createDataFrame([(*k, t) for k, t in tokens.items()], "_domain string, _lang string, _source string, tokens long")
    found = {(r._domain, r._lang, r._source): r.budget for r in M.source_budgets(table, budget, weights, 2).collect()}
    expected = expected_budgets(tokens, budget, weights, 2)
    assert found == {k: pytest.approx(v, abs=1e-3) for k, v in expected.items()}


@pytest.mark.parametrize("slice_documents", [M.SLICE_DOCUMENTS, 7])
def test_every_source_gives_the_longest_prefix_that_fits(spark, small_dir, monkeypatch, slice_documents):
    monkeypatch.setattr(M, "SLICE_DOCUMENTS", slice_documents)
    documents = read_table(spark, small_dir, "documents")
    rows, tokens = documents.collect(), Counter()
    size = {r.doc_id: max(1, -(-len(r.text.encode()) // 4)) for r in rows}
    for r in rows:
        tokens["src", r.lang, r.source] += size[r.doc_id]
    budgets = expected_budgets(tokens, sum(tokens.values()), M.WEIGHTS, M.MAX_EPOCHS)
    seen = defaultdict(list)
    for r in M.mix(documents).select("row.*", "epoch").collect():
        seen["src", r.lang, r.source].append((r.epoch, r.doc_id))
    for key, budget in budgets.items():
        own = {r.doc_id for r in rows if (r.lang, r.source) == key[1:]}
        epochs = int(budget / tokens[key] + 1e-9)
        assert {d for e, d in seen[key] if e < epochs} == (own if epochs else set())
        assert Counter(d for e, d in seen[key] if e < epochs) == Counter({d: epochs for d in own if epochs})
        spent, left_out = sum(size[d] for _, d in seen[key]), own - {d for e, d in seen[key] if e == epochs}
        assert spent <= budget + 1e-3
        assert not left_out or spent + max(size[d] for d in own) >= budget


def test_odd_rows(spark):
    schema = "doc_id long, text string, lang string, source string, _tokens string, `a.b` int"
    rows = [(1, None, None, None, "x", 1), (1, None, None, None, "x", 1), (2, "", "en", "web1", "x", 1), (None, "word " * 9000, "en", "web2", "x", 1)]
    table = spark.createDataFrame(rows, schema)
    everything = M.mix(table, budget=10 ** 9, max_epochs=2)
    assert everything.select("row.*").columns == table.columns
    assert Counter(r.row.doc_id for r in everything.collect()) == {1: 4, 2: 2, None: 2}
    assert M.mix(table, budget=0).collect() == []
    assert M.mix(table.limit(0)).collect() == []
