"""Quality counts against plain Python, and the verdicts against labelled documents."""

import re
from collections import Counter

from basketry.llm.quality import LANGUAGE_WEIGHT, MEASURES, SPREADS, judge, measure


def counted(text):
    text = text or ""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    runs = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines), len(lines) - len(set(lines)), len(repeated)


def test_counts_of_every_document(spark, medium_dir, odd_docs):
    repeats = spark.createDataFrame([(1, "a b c a b c a b\n\n a\na b c\na b c\n a"), (2, "a a a a"), (3, "#|x")], "doc_id long, text string")
    for docs in (spark.read.parquet(f"{medium_dir}/documents.parquet"), odd_docs, repeats):
        got = Counter(tuple(r) for r in measure(docs, ["doc_id"]).collect())
        assert got == Counter((r.doc_id, *counted(r.text)) for r in docs.collect())


def test_good_documents_are_kept_and_bad_ones_dropped(spark, medium_dir):
    judged = judge(spark.read.parquet(f"{medium_dir}/documents.parquet"))
    rows = judged.join(spark.read.parquet(f"{medium_dir}/labels.parquet"), "doc_id").filter("not base_failed").collect()
    good, bad = ([r.kept for r in rows if r.quality == q] for q in (1, 0))
    assert sum(good) >= 0.98 * len(good)
    assert sum(bad) <= 0.2 * len(bad)


def test_limits_are_those_of_exact_quantiles(spark, medium_dir):
    """Limits and verdicts again, from the sorted measures of each group and its language."""
    rows = judge(spark.read.parquet(f"{medium_dir}/documents.parquet")).collect()
    passed = [r for r in rows if not r.base_failed and all(r[name] <= m.most for name, m in MEASURES.items())]
    verdicts = {r.doc_id: True for r in passed}
    lengths = set()
    for group in {(r.lang, r.source) for r in passed}:
        own = [r for r in passed if (r.lang, r.source) == group]
        wide = [r for r in passed if r.lang == group[0]]
        for name, m in MEASURES.items():
            weighted = sorted([(round(r[name] / m.step), 1) for r in own] + [(round(r[name] / m.step), LANGUAGE_WEIGHT / len(wide)) for r in wide])
            low, usual, high = (
                next(value for i, (value, _) in enumerate(weighted) if sum(w for v, w in weighted if v <= value) >= q * (len(own) + LANGUAGE_WEIGHT) - 1e-6)
                for q in (0.125, 0.5, 0.875)
            )
            away = max(SPREADS * min(usual - low, high - usual) * m.step, m.least)
            least, most = usual * m.step - away if m.both else 0, min(usual * m.step + away, m.most)
            assert all(abs(r[f"most_{name}"] - most) < 1e-9 and abs(r[f"least_{name}"] - least) < 1e-9 for r in own)
            for r in own:
                verdicts[r.doc_id] &= least - 1e-12 <= r[name] <= most + 1e-12
        lengths.add((own[0].least_word_length, own[0].most_word_length))
    assert {r.doc_id for r in rows if r.kept} == {key for key, kept in verdicts.items() if kept}
    assert len(lengths) > 20


def kept_by_share(spark, *groups):
    """How many texts are kept of each group of ``(source, texts, symbols for 100 other characters)``, all made up."""
    rows = [(k, " ".join(f"{k:02}{i:03}{n:05}" for i in range(60)) + " " + "#" * (6 * share), "en", source) for k, (source, texts, share) in enumerate(groups) for n in range(texts)]
    judged = judge(spark.createDataFrame(rows, "doc_id int, text string, lang string, source string"))
    kept = {r.doc_id: r["count"] for r in judged.filter("kept").groupBy("doc_id").count().collect()}
    return [kept.get(k, 0) for k in range(len(groups))]


def test_common_junk_does_not_raise_its_limit(spark):
    assert kept_by_share(spark, ("web", 480, 0), ("web", 120, 60)) == [480, 0]
    assert kept_by_share(spark, ("web", 240, 0), ("web", 360, 60)) == [240, 0]


def test_small_sources_have_limits_of_their_own(spark):
    assert kept_by_share(spark, ("web", 600, 0), ("code", 60, 9), ("code", 6, 40)) == [600, 60, 0]


def test_odd_rows(odd_docs, no_docs):
    rows = judge(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert all(r.base_failed and not r.kept for r in rows)
    assert judge(no_docs).count() == 0
