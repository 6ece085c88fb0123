"""Removal of repeated byte strings against a brute-force count of all windows."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256

import pytest

from lineweave.llm import repeats as R


def covered_by_repeats(texts, length):
    """Byte positions of each text that a repeated window covers."""
    windows = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    return [{j for i in range(len(t) - length + 1) if windows[t[i:i + length]] > 1 for j in range(i, i + length)}
            for t in texts]


def made_up_texts(seed, n=60):
    """Random texts with copies, edited copies, runs of one letter and a passage that many share."""
    dice = random.Random(seed)
    word = lambda: "".join(dice.choice("abé") for _ in range(dice.randrange(1, 6)))
    passage = " ".join(word() for _ in range(30))
    texts = [None, "", "ab", "a" * 150, "a" * 90, "ab" * 70]
    while len(texts) < n:
        text = " ".join(word() for _ in range(dice.randrange(1, 80)))
        kind = dice.random()
        if kind < .3:
            at = dice.randrange(len(text))
            text = text[:at] + passage + text[at:]
        elif kind < .6 and texts[-1]:
            at = dice.randrange(len(texts[-1]))
            text = texts[-1][:at] + "X" + texts[-1][at + dice.randrange(2):]
        texts.append(text)
    return texts


@pytest.mark.parametrize("length", [2, 7, 40])
def test_two_stage_sort_finds_every_repeated_window(length):
    texts = [(t or "").encode() for t in made_up_texts(length)]
    windows = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    expected = [[i for i in range(len(t) - length + 1) if windows[t[i:i + length]] > 1] for t in texts]
    assert R.repeated_windows(texts, length) == expected


@pytest.mark.parametrize("crowded", [R.CROWDED, 2])
def test_against_brute_force(spark, crowded, monkeypatch):
    monkeypatch.setattr(R.repeated_spans, "__defaults__", (R.LENGTH, crowded))
    texts = made_up_texts(3)
    rows = [(i // 2 if i < 8 else i, t, "clash") for i, t in enumerate(texts)] + [(50, texts[50], "clash")]
    found = R.without_repeats(spark.createDataFrame(rows, "doc_id long, text string, spans string"), length=40).collect()
    data = [(t or "").encode() for _, t, _ in rows]
    expected = []
    for (doc, _, _), whole, gone in zip(rows, data, covered_by_repeats(data, 40)):
        expected.append((doc, len(whole), len(gone), bytes(b for j, b in enumerate(whole) if j not in gone)))
    got = [(r.doc_id, r.n_bytes, sum(s.end - s.start for s in r.spans), bytes(r.kept)) for r in found]
    assert sorted(got) == sorted(expected)
    assert any(n for _, _, n, _ in got)


def test_empty_table(spark):
    assert R.without_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_remaining_text_of_stored_documents(spark, tmp_path):
    shared = "é" * 250  # 500 bytes, so the removed run starts and ends inside the text
    texts = {1: f"one {shared} ends", 2: f"two {shared} stops", 3: None, 4: "é alone"}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in R.repeated_passages(spark, str(tmp_path)).collect()}
    assert {i: r.kept_text for i, r in found.items()} == {1: "oneends", 2: "twostops", 3: "", 4: "é alone"}
    assert all(r.kept_sha256 == sha256(r.kept_text.encode()).hexdigest() for r in found.values())
