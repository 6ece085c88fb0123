"""Fingerprints and links against plain definitions."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from lineweave.llm import simhash as S
from lineweave.session import read_table


def plain_fingerprint(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(blank, " ")
    words = [w for w in lowered.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_classes(rows):
    """Smallest id reachable from each (id, fingerprint) over pairs within two bits."""
    prints = sorted({f for _, f in rows})
    values, root = np.array(prints, np.uint64), {f: f for f in prints}

    def find(f):
        while root[f] != f:
            f = root[f]
        return f

    for f in prints:
        for near in values[np.bitwise_count(values ^ np.uint64(f)) <= 2].tolist():
            root[find(near)] = find(f)
    smallest = {}
    for i, f in rows:
        smallest[find(f)] = min(i, smallest.get(find(f), i))
    return {(i, f): smallest[find(f)] for i, f in rows}


def test_fingerprint_equals_definition():
    texts = [None, "", " \n", "One", "one TWO", "Ä ß É", "a\xa0b\x1cc d", "a b c " * 500, *(chr(i) * 2 + " x y z" for i in range(65, 300, 7))]
    assert [S.fingerprint(t) for t in texts] == [plain_fingerprint(t) for t in texts]


def test_close_words_share_a_codeword():
    dice = random.Random(6)
    for _ in range(3000):
        word = dice.randrange(1 << 23)
        other = word
        for bit in dice.sample(range(23), dice.randrange(3)):
            other ^= 1 << bit
        near, real = S.near_codewords(np.array([word, other]))
        assert set(near[0][real[0]]) & set(near[1][real[1]])


@pytest.mark.parametrize("crowded", [S.CROWDED, 1])
def test_links_equal_all_pairs(spark, monkeypatch, crowded):
    monkeypatch.setattr(S, "CROWDED", crowded)
    dice = random.Random(crowded)
    prints = [dice.getrandbits(64) for _ in range(80)]
    for _ in range(500):  # chains of small changes, and many around one value
        f = dice.choice(prints[-20:] + prints[:3])
        for bit in dice.sample(range(64), dice.randrange(1, 5)):
            f ^= 1 << bit
        prints.append(f)
    signed = spark.createDataFrame([(f - (f >> 63 << 64),) for f in set(prints)], "fp long")
    links = [(r.a % 2 ** 64, r.b % 2 ** 64) for r in S._links(signed).collect()]
    assert all((a ^ b).bit_count() <= 2 for a, b in links if crowded > 1)
    numbered = [(i, f) for i, f in enumerate(sorted(set(prints)))]
    expected, root = plain_classes(numbered), {f: f for f in prints}

    def find(f):
        while root[f] != f:
            f = root[f]
        return f

    for a, b in links:
        root[find(a)] = find(b)
    groups = lambda name: {frozenset(f for _, f in numbered if name(f) == k) for k in {name(f) for _, f in numbered}}
    assert groups(find) == groups({f: c for (_, f), c in expected.items()}.get)


def test_documents(spark, data_root):
    documents = read_table(spark, f"{data_root}/sf0.01", "documents")
    expected = plain_classes([(r.doc_id, plain_fingerprint(r.text)) for r in documents.collect()])
    found = S.simhash_classes(spark, f"{data_root}/sf0.01").collect()
    assert {(r.doc_id, int(r.fingerprint, 16)): r.component_id for r in found} == expected
    assert len(found) == documents.count()


def test_odd_rows(spark):
    rows = [(5, None, 1), (4, "", 1), (3, "same words here now", 1), (2, "Same words HERE now", 1), (2, "Same words HERE now", 1),
            (2, " ", 1), (None, "same words here now", 1), (None, "nobody else says this", 1)]
    found = S.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fp int")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 2), (2, 2), (2, 2), (2, 2), (3, 2), (4, 2), (5, 2)]
    assert S.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
