"""The corpus pipeline on the shipped documents and on odd rows. All secrets are made up."""

from pyspark.sql import functions as F

import corpus_pipeline
from basketry.llm.rows import numbered


def test_stages_keep_clean_documents_and_act_on_others(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    item = spark.read.parquet(f"{medium_dir}/benchmark.parquet").filter("length(text) > 100").first().text
    clean = "Every sentence here was written by hand for this test, and it holds nothing that a stage would object to."
    rows = [
        (-1, clean),
        (-2, f"{clean}  "),
        (-3, item),
        (-4, "1234 !!"),
        (-5, "Quite another text, of which only the login token = 'abcdef0123456789abcdef01' must go before training begins."),
    ]
    added = spark.createDataFrame([(k, t, "en", "test", len(t)) for k, t in rows], docs.schema)
    kept, counts = docs.union(added), []
    for _, stage in corpus_pipeline.STAGES:
        kept = stage(spark, kept.checkpoint(), medium_dir)
        counts.append(kept.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.8 * docs.count()
    left = {r.doc_id: r for r in kept.filter("doc_id < 0").collect()}
    assert set(left) == {-2, -5}
    assert left[-5].text == "Quite another text, of which only the login [secret]' must go before training begins."
    assert left[-5].n_chars == len(left[-5].text)
    assert kept.columns == [*docs.columns, "tokens"]


def test_run_and_odd_rows(spark, odd_dir, odd_docs, no_docs):
    result = corpus_pipeline.run(spark, odd_dir)
    assert 0 < result.count() == result.filter(F.size("tokens") > 0).count()
    for docs in (odd_docs, no_docs):
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, docs, odd_dir)
            assert out.columns == docs.columns + ["tokens"] * (name == "tokens")
            assert out.count() <= docs.count()


def test_dropped_rows_are_the_same_however_files_are_split(spark, odd_docs, tmp_path):
    """A row keeps its mark when a later scan reads its file in other parts."""
    path = str(tmp_path / "docs")
    odd_docs.write.parquet(path)
    marks = []
    for size in ("128m", "1k"):
        before = spark.conf.get("spark.sql.files.maxPartitionBytes")
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            rows = numbered(spark.read.parquet(path)).select("doc_id", "text", "_row").collect()
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        assert len({r["_row"] for r in rows}) == len(rows)
        marks.append({(r["_row"], r.doc_id, r.text) for r in rows})
    assert marks[0] == marks[1]
