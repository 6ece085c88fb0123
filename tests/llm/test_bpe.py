"""Token ids against the tokenizers library on whole texts."""

from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from lineweave.llm import bpe
from lineweave.session import read_table

# Made up for the test: control strings, odd blanks, combining marks, capital sigmas and very long words.
ODD = [None, "", " \n\t", "a", "it's We'LL 12 ½ x²", "a<|endoftext|>B<|startoftext|>", "<|endoftext", "İΣΑΣ Ǆ ẞ",
       "é ́e  x y\x1cz\x85w", "a" * 5000, "é" * 300 + "ß" * 300, "日本語 한국어 🙂👩‍👩‍👧", "x\r\ny\x0bz",
       "thinginthe" * 400, "!!!???...,,,", "ÅÅÅ", "a  b   c"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(bpe.vocabulary_path())


def test_equals_the_library(spark, library):
    rows = [(i, t, [1]) for i, t in enumerate(ODD)] + [(0, None, [1])]
    path = bpe.vocabulary_path()
    found = bpe.tokenized(spark.createDataFrame(rows, "doc_id long, text string, ids array<int>"), path)
    back = found.select("doc_id", "ids", bpe.decode("ids", path).alias("decoded")).collect()
    assert len(back) == len(rows)
    for row in back:
        expected = library.encode(ODD[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == expected, ODD[row.doc_id][:40]
        assert row.decoded == library.decode(expected, skip_special_tokens=False)


def test_documents_equal_the_library(spark, library, small_dir):
    documents = read_table(spark, small_dir, "documents").select("doc_id", "text")
    found = {r.doc_id: r.ids for r in bpe.tokenized(documents, bpe.vocabulary_path()).collect()}
    assert found == {r.doc_id: library.encode(r.text, add_special_tokens=False).ids for r in documents.collect()}


def test_forgetting_pieces_changes_nothing(monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED", 3)
    text = "one two three four five six one two"
    own = bpe.PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    assert own.encode(text).tolist() == Tokenizer.from_file(bpe.vocabulary_path()).encode(text, add_special_tokens=False).ids
    assert len(own) <= 3


def test_long_pieces_are_not_remembered():
    own = bpe.encoder(bpe.vocabulary_path())
    own.encode("ab" * 500 + " short")
    assert "short" in own and max(map(len, own)) <= bpe.LONGEST_REMEMBERED


def test_empty_table(spark):
    assert bpe.tokenized(spark.createDataFrame([], "doc_id long, text string"), bpe.vocabulary_path()).collect() == []
