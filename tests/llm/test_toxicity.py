"""The clause grammar, and scores on documents whose labels were not learned from. All insults are made up for the test."""

from __future__ import annotations

from lineweave.llm import toxicity as T


def matches(words):
    symbols = [next((k for k, v in T.WORDS.items() if w in v.split()), "other") for w in words.lower().split()]
    return [m for m in T.GRAMMAR.run(symbols) if m in T.KINDS]


def test_grammar_tells_how_an_insult_is_used():
    assert matches("what an idiot") == ["insult"]
    assert matches("you are an idiot") == ["insult aimed"]
    assert matches("not an idiot") == ["insult negated"]
    assert matches("never mind all that now idiot") == ["insult"]
    assert matches("someone wrote kill") == ["threat reported"]
    assert matches("he said you are not an idiot") == ["insult negated reported aimed"]


def test_composition_equals_running_one_after_the_other():
    a = T.transducer("xy", (0, 1), 0, lambda s, c: (1 - s, c.upper() if s else c))
    b = T.transducer("xyXY", (0, 1), 0, lambda s, c: (c == "X", c * 2 if s else c))
    for text in ("xxyyx", "", "yxyxyxxx", "x"):
        assert T.compose(a, b).run(text) == b.run(a.run(text))


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    scores = T.toxicity_scores(spark, folder).collect()
    judged = [(labels[r.doc_id], r.predicted) for r in scores if r.held_out and r.doc_id in labels]
    assert sum(a == b for a, b in judged) >= 0.95 * len(judged)
    assert any(label for label, _ in judged)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in scores)


def test_odd_rows(spark):
    rows = [(1, "you idiot! idiot! moron! stupid scum", 3), (2, None, 3), (3, "", 3), (None, "fine", 3), (1, "x" * 100_000, 3)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, _toxic int")
    for labels in ([], [(1, None), (None, 1), (9, 1)], [(1, 1), (1, 0), (2, 0), (3, 0)]):
        model = T.train(documents, spark.createDataFrame(labels, "doc_id long, toxic int"))
        scores = [r.s for r in documents.select(model.score("text").alias("s")).collect()]
        assert len(scores) == 5 and scores[0] > max(scores[1:4])
    assert documents.limit(0).select(model.score("text")).collect() == []
