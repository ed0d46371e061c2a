"""Stages of the corpus pipeline on documents without labels, with odd columns, and on empty tables. The texts are made up."""

from __future__ import annotations

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_lines string, N_Removed int, copies int, copy string, times int"


def run_stages(spark, docs, folder):
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("q1", "who wrote the long letter that the old keeper of the tower never sent")], "item_id string, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    return corpus_pipeline.run(spark, folder)


def test_unlabelled_documents_with_columns_named_like_those_of_the_stages(spark, scratch):
    words = ["amber", "birch", "cedar", "delta", "ember", "fjord", "grove", "heron", "inlet", "jetty"]
    texts = ["\n".join(f"{w}{doc} " * (k + 2) for k, w in enumerate(words)) for doc in range(12)]
    docs = spark.createDataFrame([(doc, text, None, f"s{doc % 2}", f"lines {doc}", doc, -doc, "old", 7) for doc, text in enumerate(texts)], SCHEMA)
    mixed = run_stages(spark, docs, scratch)
    assert mixed.columns == ["doc_id", "text", "lang", "source", "n_lines", "N_Removed", "copies", "times", "copy"]
    rows = mixed.collect()
    assert len({r.doc_id for r in rows}) > 6
    assert all(r.text == texts[r.doc_id] and (r.n_lines, r.N_Removed, r.copies, r.times) == (f"lines {r.doc_id}", r.doc_id, -r.doc_id, 7) for r in rows)
    assert {r.copy for r in rows} <= {1, 2}


def test_no_documents(spark, scratch):
    assert run_stages(spark, spark.createDataFrame([], SCHEMA), scratch).collect() == []
