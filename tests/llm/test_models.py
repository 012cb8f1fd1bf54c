"""Toxicity and language models, judged on documents that they did not learn from."""

import os

import pytest
from pyspark.sql import functions as F

from basketry.llm import language, toxicity
from basketry.llm.queries import document_languages, toxic_documents


@pytest.mark.parametrize(("folder", "least"), [("sf0.01", 0.5), ("sf0.1", 0.9)])
def test_toxic_documents_held_out(spark, data_root, folder, least):
    data_dir = os.path.join(data_root, folder)
    scored = toxic_documents(spark, data_dir)
    truth = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    rows = scored.filter("held_out").join(truth, "doc_id").collect()
    caught = [r.predicted for r in rows if r.toxic]
    assert sum(caught) >= least * len(caught)
    assert sum(r.predicted for r in rows if not r.toxic) <= 0.01 * len(rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    assert scored.count() == spark.read.parquet(f"{data_dir}/documents.parquet").count()


def test_toxicity_of_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(3, 1), (5, 0), (4, None), (99, 1)], "doc_id long, toxic int")
    model = toxicity.fit(odd_docs, labels)
    scored = toxicity.score(odd_docs, model)
    assert scored.columns == [c for c in odd_docs.columns if c != "score"] + ["score"]
    rows = scored.collect()
    assert len(rows) == odd_docs.count()
    assert len({r.score for r in rows if r.doc_id in (0, 1, 2, 4)}) == 1
    assert toxicity.score(no_docs, model).count() == 0
    assert {r.score for r in toxicity.score(odd_docs, toxicity.fit(odd_docs, labels.limit(0))).collect()} == {0.5}


def test_document_languages_held_out(spark, medium_dir):
    found = document_languages(spark, medium_dir)
    truth = spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "lang")
    rows = found.filter("held_out").join(truth, "doc_id").collect()
    assert sum(r.lang_pred == r.lang for r in rows) >= 0.97 * len(rows)


def test_mixed_texts_show_their_languages(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    model = language.fit(docs)
    long = docs.filter("n_chars between 2000 and 4000 and lang in ('en', 'de')").groupBy("lang").agg(F.max("text").alias("text"))
    texts = {r.lang: r.text for r in long.collect()}
    mixed = spark.createDataFrame([("en", texts["en"]), ("both", texts["en"][:2000] + " " + texts["de"][:2000])], "name string, text string")
    shares = {r.name: r.lang_shares for r in language.identify(mixed, model).collect()}
    assert set(shares["en"]) == {"en"}
    assert set(shares["both"]) == {"en", "de"}
    assert abs(shares["both"]["en"] - 0.5) < 0.15


def test_language_of_odd_rows(odd_docs, no_docs):
    model = language.fit(odd_docs)
    assert model.languages == ["en"]
    rows = {r.doc_id: r for r in language.identify(odd_docs, model).collect()}
    assert {rows[i].lang_pred for i in (0, 1, 2, 4)} == {"und"}
    assert {rows[i].lang_pred for i in (3, 5, 6, 7, 8, None)} == {"en"}
    assert rows[0].score == 0 and rows[8].score == 1
    assert language.identify(no_docs, model).count() == 0
    untrained = language.identify(odd_docs, language.fit(no_docs)).collect()
    assert {r.lang_pred for r in untrained} == {"und"}
