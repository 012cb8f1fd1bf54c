"""Benchmark hits against a search for every run in every text."""

import re

from basketry.llm.contamination import benchmark_hits, contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def searched(docs, items, window=13):
    runs = {}
    for item, text in items:
        found = words(text)
        size = min(window, len(found))
        for i in range(len(found) - size + 1 if found else 0):
            runs.setdefault(tuple(found[i : i + size]), set()).add(str(item))
    sizes = {len(r) for r in runs}
    out = []
    for doc, text in docs:
        found, hit, ids = words(text), set(), set()
        for size in sizes:
            for i in range(len(found) - size + 1):
                if of := runs.get(tuple(found[i : i + size])):
                    hit.update(range(i, i + size))
                    ids |= of
        out.append((doc, len(found), len(hit), sorted(ids)))
    return sorted(out, key=str)


def answered(hits, key="doc_id"):
    return sorted(((r[key], r.n_words, r.n_hit, list(r["items"])) for r in hits.collect()), key=str)


def test_shipped_tables(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    items = spark.read.parquet(f"{medium_dir}/benchmark.parquet")
    expected = searched(docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect())
    assert any(n for _, _, n, _ in expected)
    assert answered(benchmark_hits(docs, items)) == expected


def test_short_items_and_odd_rows(spark, odd_docs, no_docs):
    rows = [(1, "Quick brown FOX"), (2, "word"), (3, None), (4, "!!"), (5, "the lazy dog " * 6), (6, "dog the quick brown fox jumps over"), (6, "two words")]
    items = spark.createDataFrame(rows, "item_id int, text string")
    expected = searched([(r.doc_id, r.text) for r in odd_docs.collect()], rows)
    hits = benchmark_hits(odd_docs, items)
    assert answered(hits) == expected
    for row in hits.collect():
        assert sum(s.end - s.start for s in row.spans) == row.n_hit
    assert benchmark_hits(no_docs, items).count() == 0
    assert {r.n_hit for r in benchmark_hits(odd_docs, items.limit(0)).collect()} == {0}


def test_a_twentieth_of_the_words_is_contaminated(spark):
    rows = spark.createDataFrame([(20, 1), (21, 1), (5, 0), (0, 0)], "n_words int, n_hit int")
    assert [r[0] for r in rows.select(contaminated()).collect()] == [True, False, False, False]
