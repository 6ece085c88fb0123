"""The prefix trie against plain dictionaries."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256

from lineweave.llm import prefix_trie as T

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def path(letters):
    """Prefixes of a word, as an unhashed stand-in for prefix hashes."""
    return [letters[:d].encode() for d in range(len(letters) + 1)]


def test_fattest_has_most_trailing_zeros():
    for low in range(40):
        for high in range(low + 1, 41):
            best = max(range(low + 1, high + 1), key=lambda n: n & -n)
            assert T.fattest(low, high) == best


def test_trie_counts_every_prefix_once():
    rng = random.Random(1)
    for letters, longest in (("ab", 9), ("abc", 5), ("a", 70)):
        trie, expected, least = T.ZFastTrie(), Counter(), {}
        for conv_id in range(300):
            word = "".join(rng.choice(letters) for _ in range(rng.randrange(longest)))
            trie.insert(path(word), [1] * len(word), 1, conv_id)
            for d in range(len(word) + 1):
                expected[word[:d].encode()] += 1
                least.setdefault(word[:d].encode(), conv_id)
        found = list(trie.expanded())
        assert len(found) == len(expected) == trie.size
        assert {(n, above, depth, count, first) for n, above, depth, _, count, first in found} == {
            (n, n[:-1] if n else None, len(n), count, least[n]) for n, count in expected.items()}


def test_nodes_of_a_small_table(spark, monkeypatch):
    monkeypatch.setattr(T, "NODES_AT_ONCE", 3)  # tasks pass on several tries
    # Made up for the test: shared, repeated, null and missing turns.
    rows = [(1, 0, "user", "hi", ""), (1, 1, "assistant", "hello", ""), (2, 5, "user", "hi", ""), (2, 9, "assistant", "hello", ""),
            (3, 0, "user", "hi", ""), (3, 1, "assistant", "no", ""), (4, None, None, None, ""), (4, 0, "user", "hi", ""), (None, 0, "user", "hi", ""),
            (6, 0, "user", "hi", ""), (6, 0, "user", "hi", "")]
    found = T.prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(3), spark.createDataFrame([(5,), (1,), (5,), (None,)], "conv_id long"))
    ends = lambda *ids: sha256(",".join(map(str, ids)).encode()).hexdigest()
    assert sorted(map(tuple, found.collect())) == [
        (1, 0, None, 6, 2, 4, 11, ends(5)), (1, 1, 1, 4, 3, 3, 11, ends()), (1, 2, 1, 2, 0, 1, 5, ends(1, 2)), (3, 2, 1, 1, 0, 1, 0, ends(3)),
        (4, 1, 1, 1, 1, 1, 0, ends()), (4, 2, 4, 1, 0, 1, 0, ends(4)), (6, 2, 1, 1, 0, 1, 0, ends(6))]
    assert T.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
