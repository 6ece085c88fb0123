"""Groups of similar documents against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from lineweave.llm import minhash_forest as M
from lineweave.session import read_table


def plain_set(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(blank, " ")
    words = [w for w in lowered.split(" ") if w]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_groups(rows):
    """(n_shingles, smallest id reachable) of each id, from all pairs of sets."""
    sets = {i: plain_set(t) for i, t in rows}
    ids, root = sorted(sets), {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in ids:
        for b in ids:
            if a < b and sets[a] and sets[b] and 100 * min(len(sets[a]), len(sets[b])) >= 85 * max(len(sets[a]), len(sets[b])):
                if find(a) != find(b) and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    low, high = sorted((find(a), find(b)))
                    root[high] = low
    return {i: (len(sets[i]), find(i)) for i in ids}


def changed(words, n, rng):
    out = list(words)
    for at in rng.sample(range(len(out)), n):
        out[at] = f"w{rng.randrange(10 ** 6)}"
    return " ".join(out)


def collected(found):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()}


def test_places_are_all_read_before_any_is_repeated():
    for depth, orders in M.DEPTHS:
        places = M.order_places(depth, orders)
        assert places.shape == (orders, depth)
        first = places[:M.PLACES // depth].ravel()
        assert len(set(first.tolist())) == len(first)


def test_similarity_is_exact_at_the_threshold():
    numbers = np.arange(200, dtype=np.uint64)
    assert M.similar(numbers[:85], numbers[:100]) and not M.similar(numbers[:84], numbers[:100])
    assert M.similar(numbers[:185], numbers[15:200]) and not M.similar(numbers[:184], numbers[15:200])


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    texts = [None, "", " \n", "One two", "one TWO", "one two three", "a b c d e", "a b c d e f", "\xa0 x", "x " * 300_000]
    for _ in range(40):  # groups of copies with few to many changed words, some linked only through others
        base = [f"w{rng.randrange(3000)}" for _ in range(rng.choice((6, 40, 150, 400)))]
        texts += [changed(base, rng.randrange(0, max(2, len(base) // 40)), rng) for _ in range(6)]
    base = [f"v{rng.randrange(3000)}" for _ in range(150)]
    texts += [changed(base, rng.randrange(0, 6), rng) for _ in range(150)]
    return list(enumerate(texts))


def test_groups_equal_brute_force(spark, rows):
    documents = spark.createDataFrame([(i, t, "x", 7) for i, t in rows], "doc_id long, text string, id string, n int").repartition(5)
    assert collected(M.near_duplicates(documents)) == plain_groups(rows)


def test_crowded_regions_lose_nothing(spark, rows, monkeypatch):
    monkeypatch.setattr(M, "FEW", 4)
    documents = spark.createDataFrame(rows[-150:], "doc_id long, text string").repartition(3)
    assert collected(M.near_duplicates(documents, crowded=8)) == plain_groups(rows[-150:])


def test_repeated_and_missing_ids_and_empty_table(spark):
    schema = "doc_id long, text string"
    rows = [(None, "a b c d e"), (3, "a b c d e"), (3, "a b c d e"), (2, "x y z"), (2, None), (None, "q")]
    found = sorted(map(tuple, M.near_duplicates(spark.createDataFrame(rows, schema)).collect()), key=str)
    assert found == sorted([(None, 1, 3), (3, 1, 3), (3, 1, 3), (2, 1, 2), (2, 0, 2), (None, 1, None)], key=str)
    assert M.near_duplicates(spark.createDataFrame([], schema)).count() == 0


def test_supplied_documents(spark, data_root):
    folder = f"{data_root}/odd"
    rows = [(r.doc_id, r.text) for r in read_table(spark, folder, "documents").collect()]
    found = M.document_groups(spark, folder).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == plain_groups(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
