"""The whole pipeline on small tables, and each stage on odd rows."""

from __future__ import annotations

import corpus_pipeline as P
from lineweave.session import read_table


def test_runs_over_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    tokens = P.run(spark, folder)
    labels = {r.doc_id: r.toxic for r in read_table(spark, folder, "labels").collect()}
    ids = {r.doc_id for r in tokens.collect()}
    assert len(ids) > 500
    assert sum(labels.get(i) == 1 for i in ids) <= 5


def test_stages_take_odd_rows(spark, small_dir):
    schema = "doc_id long, text string, lang string, source string, n_chars long, component_id string, row int, _tokens int"
    rows = [(1, "plain words that say little", "en", "s1", 27, "x", 1, 1), (1, "plain words that say little", "en", "s1", 27, "x", 1, 1),
            (2, "plain words that say little", None, None, None, None, None, None), (None, None, None, None, None, None, None, None),
            (3, "", "de", "s2", 0, "x", 1, 1), (4, "long " * 50_000, "de", "s2", 250_000, "x", 1, 1)]
    docs = spark.createDataFrame(rows, schema)
    for _, stage in P.STAGES[:-1]:
        assert stage(spark, docs, small_dir).columns == docs.columns
        assert stage(spark, docs.limit(0), small_dir).collect() == []
    kept = P.drop_near_duplicates(spark, docs, small_dir).collect()
    assert sorted((r.doc_id or 0) for r in kept) == [0, 1, 3, 4]
    assert P.STAGES[-1][1](spark, docs, small_dir).count() == len(rows)
