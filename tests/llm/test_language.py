"""Page languages on texts that the model has not seen, with declarations that lie."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lineweave.llm import language as L
from lineweave.session import read_table


@pytest.fixture(scope="module")
def split(spark, data_root):
    documents = read_table(spark, f"{data_root}/sf0.01", "documents")
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 0
    return L.text_model(documents.where(~held)), documents.where(held)


def test_held_out_texts_with_false_declarations(spark, split):
    model, documents = split
    # Made up for the test: every third page declares another language than it is written in.
    declared = F.when(F.col("doc_id") % 3 == 0, F.lit("xx-YY")).otherwise(F.col("lang"))
    pages = documents.select(F.col("doc_id").alias("page_id"), "lang", F.concat(F.lit("https://h.example.org/"), "doc_id").alias("url"),
                             F.concat(F.lit("<html class=a lang='"), declared, F.lit("'><script>und der die</script><p>"), "text").alias("html"))
    found = L.identify(pages.drop("lang"), model).join(pages.select("page_id", F.col("lang").alias("true")), "page_id").collect()
    assert sum(r.lang == r.true for r in found) >= 0.97 * len(found)


def test_surroundings_decide_without_text(spark, split):
    german = "Der die und nicht schlich einer verheit kungen. " * 5
    rows = [(i, f"http://a.example.de/{i}", f"<html lang=de>{german}") for i in range(30)]
    rows += [(100 + i, f"http://b.example.com/{i}", "<html lang=en>The and of that thing was there with the other. ") for i in range(30)]
    rows += [(200, "http://a.example.de/x", "<html></html>"), (201, None, None), (201, "", ""), (None, "http://b.example.com/", "<html lang=en>")]
    found = L.identify(spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, lang string"), split[0]).collect()
    assert len(found) == len(rows)
    by_id = {r.page_id: r for r in found}
    assert (by_id[200].lang, by_id[200].text_lang) == ("de", None)
    assert by_id[None].lang == "en"
    assert all(0 < r.probability <= 1 for r in found)


def test_empty_tables(spark, split):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert L.identify(pages, split[0]).collect() == []
    nothing = L.text_model(spark.createDataFrame([], "text string, lang string"))
    one = spark.createDataFrame([(1, "http://a.b", "x")], pages.schema)
    assert [tuple(r) for r in L.identify(one, nothing).collect()] == [(1, None, None, None)]


def plain_probability(pages, model):
    """Language and probability of every page, from the definition: counts without the page's own vote, then Bayes' rule."""
    languages, table = model
    n, read = len(languages), []
    for _, host, declared, text in pages:
        found = L._sequences(text)
        logs = table[found].mean(axis=0) if len(found) else np.zeros(n)
        logs = (logs - logs.max()) * min(len(found), L.ENOUGH)
        keys = {"host": host, "domain": ".".join(host.split(".")[-2:]), "suffix": host.split(".")[-1], "declared": declared}
        read.append((logs, int(logs.argmax()) if len(found) else None, keys))
    votes = Counter((key, value, guess) for _, guess, keys in read for key, value in keys.items() if guess is not None)
    overall = Counter(guess for _, guess, _ in read if guess is not None)
    judged = []
    for logs, guess, keys in read:
        def share(key, i, above):
            own = [votes[key, keys[key], j] - (j == guess) for j in range(n)]
            return (own[i] + L.BORROWED * above) / (sum(own) + L.BORROWED)

        scores = []
        for i in range(n):
            all_pages = (overall[i] + 1) / (sum(overall.values()) + n)
            scores.append(logs[i] + math.log(share("host", i, share("domain", i, all_pages)))
                          + sum(math.log(share(key, i, all_pages) / all_pages) for key in ("declared", "suffix") if keys[key]))
        best = int(np.argmax(scores))
        judged.append((languages[best], 1 / sum(math.exp(s - scores[best]) for s in scores)))
    return judged


def test_a_hundred_languages_equal_plain_version(spark, monkeypatch):
    monkeypatch.setattr(L, "HELD", 7)
    dice = random.Random(5)
    words = {f"l{i:02}": ["".join(dice.choices("abcdefghijklmnop", k=5)) for _ in range(12)] for i in range(100)}
    documents = [(lang, " ".join(dice.choices(known, k=60))) for lang, known in words.items() for _ in range(2)]
    model = L.text_model(spark.createDataFrame(documents, "lang string, text string"))
    assert model[0] == sorted(words)
    pages = []
    for i in range(80):
        lang = f"l{dice.randrange(9) * 11:02}"
        pages.append((i, f"{dice.choice('ab')}.{dice.choice('xy')}.{dice.choice(['de', 'fr'])}", dice.choice(["", "de", "fr"]),
                      " ".join(dice.choices(words[lang], k=dice.choice([0, 1, 2, 30])))))
    html = [(i, f"http://{host}/", f"<html lang='{declared}'>{text}" if declared else text) for i, host, declared, text in pages]
    found = {r.page_id: r for r in L.identify(spark.createDataFrame(html, "page_id long, url string, html string"), model).collect()}
    for i, (lang, probability) in enumerate(plain_probability(pages, model)):
        assert found[i].lang == lang and found[i].probability == pytest.approx(probability)
