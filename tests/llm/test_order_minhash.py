"""Order-sensitive fingerprints against a plain version, and how they react to edits."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import xxhash
from pyspark.sql import functions as F

from lineweave.llm import order_minhash as O


def int_hash(value, seed):
    """XXH64 of four bytes."""
    return xxhash.xxh64_intdigest(value.to_bytes(4, "little"), seed)


def spark_hash(values, seed=42):
    """Spark's chained 64-bit hash of strings, longs and, as (value,), integers; a null leaves the hash as it is."""
    for v in values:
        if isinstance(v, tuple):
            seed = int_hash(v[0], seed)
        elif v is not None:
            data = v.encode() if isinstance(v, str) else (v % 2 ** 64).to_bytes(8, "little")
            seed = xxhash.xxh64_intdigest(data, seed)
    return seed


def plain_fingerprint(text):
    words = re.sub(" +", " ", re.sub("[\t\n\x0b\x0c\r]", " ", text or "").strip(" ")).split(" ")
    slots, seen = defaultdict(list), Counter()
    for i in range(max(1, len(words) - 2)):
        phrase = spark_hash([words[j] if j < len(words) else None for j in range(i, i + 3)]) >> 26
        h = spark_hash([phrase - (phrase >> 37 << 38), (seen[phrase],)]) >> 26
        seen[phrase] += 1
        slots[h >> 32].append((h, i))
    out = {}
    for slot, found in slots.items():
        content = [h - (h >> 37 << 38) for h, i in sorted(sorted(found)[:2], key=lambda x: x[1])]
        out[slot] = f"{slot << 32 | spark_hash(content) >> 32:010X}"
    return " ".join(out[s] for s in sorted(out, key=lambda s: s - (s >> 5 << 6)))


def test_equals_plain_version(spark):
    dice = random.Random(8)
    texts = [None, "", " \n ", "one", "one two", "a b c", "a b c " * 60, "x\ty\x0bz\x0c\r\n w", "é ß 日本 語 🙂"]
    texts += [" ".join(dice.choice("abcdefgh") * dice.randrange(1, 3) for _ in range(dice.randrange(1, 900))) for _ in range(40)]
    table = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "i int, text string, fingerprint int")
    for r in table.select("i", O.fingerprint("text").alias("f")).collect():
        assert r.f == plain_fingerprint(texts[r.i]), texts[r.i]
    assert table.limit(0).select(O.fingerprint("text")).collect() == []


def test_likeness_falls_with_edits_and_moves(spark):
    dice = random.Random(9)
    words = [f"w{dice.randrange(5000)}" for _ in range(1200)]
    one_edit, many_edits = words[:600] + ["new"] + words[601:], [w if dice.random() < .97 else "new" for w in words]
    moved, other = words[600:] + words[:600], [f"v{w}" for w in words]
    row = [" ".join(w) for w in (words, one_edit, many_edits, moved, other)]
    table = spark.createDataFrame([row], ["a", "b", "c", "d", "e"])
    prints = table.select(*[O.fingerprint(c).alias(c) for c in table.columns])
    same, one, many, move, none = prints.select(*[O.likeness("a", F.col(c)) for c in table.columns]).first()
    assert same == 1 and one > .9 and one > many > .5 and none == 0
    assert move < .75  # the same phrases, but half of the pairs now stand the other way round


def test_a_repeated_phrase_does_not_hide_order(spark):
    # One phrase fills most of each text, so only its occurrence numbers leave room for the others.
    dice = random.Random(3)
    words = [f"w{dice.randrange(5000)}" for _ in range(300)]
    row = [" ".join(["again"] * 3000 + w) for w in (words, words[150:] + words[:150])] + [" ".join(["again"] * 1500)]
    table = spark.createDataFrame([row], ["a", "b", "c"]).select(*[O.fingerprint(c).alias(c) for c in "abc"])
    moved, shorter = table.select(O.likeness("a", "b"), O.likeness("a", "c")).first()
    assert .5 < moved < 1 and shorter < .6
