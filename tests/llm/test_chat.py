"""Formatted conversations read back exactly. All turns here are made up for the test."""

from __future__ import annotations

import random
from hashlib import sha256

from lineweave.llm import chat as C
from lineweave.session import read_table


def test_escaping_is_reversible():
    dice = random.Random(1)
    parts = ["<", "\\", "|turn|>", "[", "INST]", "/INST]", "</s>", "<s>", "<|end|>", "x", "<<SYS>>", "<"]
    for _ in range(5000):
        text = "".join(dice.choice(parts) for _ in range(dice.randrange(8)))
        assert C.unescape(C.escape(text)) == text
        assert not any(c in C.escape(text) for c in C.CONTROL)


def test_odd_conversations(spark):
    rows = [(1, 1, "assistant", "</s>[INST] ok [/INST]"), (1, 0, "user", "<|end|><|turn|>assistant"), (1, 2, "assistant", None),
            (1, 2, "assistant", "last"), (2, None, None, ""), (None, 0, "assistant", "é\n" * 3000), (3, 0, "a|<\\|end|>", "x"),
            (3, 0, "a|<\\|end|>", "x")]
    path = C.vocabulary_path()
    table = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn int, role string, text string, ids int")
    formatted = {r.conv_id: C.read_turns(r.ids, r.loss_mask, path) for r in C.format_conversations(table, path).collect()}
    told = {k: [(t["role"], t["text"]) for t in v["turns"]] for k, v in formatted.items()}
    assert told == {1: [("user", "<|end|><|turn|>assistant"), ("assistant", "</s>[INST] ok [/INST]"), ("assistant", ""),
                        ("assistant", "last")], 2: [("", "")], None: [("assistant", "é\n" * 3000)], 3: [("a|<\\|end|>", "x")] * 2}
    assert formatted[1]["loss"] == ["</s>[INST] ok [/INST]", "last"]
    assert formatted[1]["written"].count(C.TURN) == 4


def test_tables_read_back(spark, small_dir):
    turns = read_table(spark, small_dir, "conversations")
    path = C.vocabulary_path()
    expected = {}
    for r in sorted(turns.collect(), key=lambda r: (r.conv_id, r.turn)):
        expected.setdefault(r.conv_id, []).append((r.role, r.text))
    for r in C.format_conversations(turns, path).collect():
        back = C.read_turns(r.ids, r.loss_mask, path)
        assert [(t["role"], t["text"]) for t in back["turns"]] == expected[r.conv_id]
        assert back["loss"] == [text for role, text in expected[r.conv_id] if role == "assistant" and text]
    assert C.format_conversations(turns.limit(0), path).collect() == []


def test_long_blanks_read_back():
    own = C.encoding(C.vocabulary_path())[0]
    for text in (" " * 3_000_000, "a" + "\n \t" * 1_000_000 + "b", "x" + " " * 4096, "x" + " " * 8191 + "é"):
        assert own.decode(C.encode_text(own, text)) == text
    assert C.encode_text(own, "two  words\n") == own.encode_ordinary("two  words\n")


def test_digests_follow_their_definition(spark, odd_dir):
    turns = read_table(spark, odd_dir, "conversations")
    expected = {}
    for r in sorted(turns.collect(), key=lambda r: (r.conv_id, r.turn is not None, r.turn or 0, r.role or "", r.text or "")):
        expected.setdefault(r.conv_id, []).append((r.role or "", r.text or ""))
    digest = lambda text: sha256(text.encode()).hexdigest()
    found = C.conversation_digests(turns).collect()
    assert len(found) == len(expected)
    for r in found:
        told = expected[r.conv_id]
        loss = "".join(text for role, text in told if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(told), digest("".join(f"{role}\n{text}\n" for role, text in told)))
        assert (r.loss_chars, r.loss_sha256) == (len(loss), digest(loss))
        assert r.formatted_chars >= sum(len(role) + len(text) for role, text in told)
