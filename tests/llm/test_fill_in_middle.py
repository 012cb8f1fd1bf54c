"""Cuts in the middle of texts, against a pattern that lists every word."""

import hashlib
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry.llm.fill_in_middle import WaveletMatrix, fill_in_middle, restore
from basketry.llm.queries import rearranged_documents

WORD = re.compile(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")


def expected(key, text):
    """The same rules, one text at a time."""
    text = text or ""
    digest = hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()
    first, second, chosen, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    words = WORD.findall(text)
    a, b = sorted((first % (len(words) + 1), second % (len(words) + 1)))
    prefix, middle, suffix = "".join(words[:a]), "".join(words[a:b]), "".join(words[b:])
    if not text or re.search("<[PSM]>", text) or chosen % 100 >= 50:
        return len(words), "plain", None, None, text
    if order % 100 < 80:
        return len(words), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(words), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def check(docs, result):
    texts = {(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()}
    by_key = {}
    for key, text in texts:
        by_key.setdefault(key, []).append(expected(key, text))
    for r in result.collect():
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) in by_key[r.doc_id]


def test_counts_and_places_in_a_wavelet_matrix():
    items = np.random.default_rng(1).integers(0, 5, 1000).astype(np.uint8)
    matrix, places = WaveletMatrix(items, 3), np.arange(1001)
    for value in range(5):
        counts = np.concatenate([[0], np.cumsum(items == value)])
        assert (matrix.rank(value, places) == counts).all()
        wanted = np.arange(1, counts[-1] + 1)
        found = matrix.select([value], wanted, np.zeros_like(wanted), np.full_like(wanted, 1000))
        assert (found == np.flatnonzero(items == value) + 1).all()
    assert WaveletMatrix(items[:0], 3).rank(1, np.zeros(2, np.int64)).tolist() == [0, 0]


def test_odd_texts(spark, odd_docs, no_docs):
    # Made up for the test: marks in a text, halves of marks, white space at either end.
    texts = ["a <P> b", "a <P b> c<", "  lead", "trail  ", "\n", "x", "é ü\U0001f600 ß", "a b c"] * 20
    more = spark.createDataFrame(list(enumerate(texts, 100)), "doc_id long, text string")
    for docs in (odd_docs, more):
        result = fill_in_middle(docs)
        assert result.count() == docs.count()
        check(docs, result)
        back = result.select(restore(F.col("output"), F.col("form")).alias("t"))
        assert sorted(r.t for r in back.collect()) == sorted(r.text or "" for r in docs.collect())
    assert fill_in_middle(no_docs).count() == 0
    clashing = odd_docs.withColumn("n", F.lit("mine")).withColumn("form", F.lit(1))
    assert fill_in_middle(clashing).columns.count("n") == 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_documents(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    check(docs, fill_in_middle(docs))
    rows = rearranged_documents(spark, data_dir).collect()
    assert len(rows) == docs.count()
    assert {r.form for r in rows} == {"plain", "spm", "psm"}
    digests = {r.doc_id: hashlib.sha256((r.text or "").encode()).hexdigest() for r in docs.collect()}
    assert all(r.restored_sha256 == digests[r.doc_id] for r in rows)
