"""Find benchmark passages in documents by winnowing.

Of every run of ``window`` words, only the smallest hash of its five-word grams is kept
as a fingerprint. A run that occurs in both a document and a benchmark item gives the same
fingerprint in both, so joining the fingerprints misses no shared run. Around each hit the
document's runs are then compared with those of the benchmark, word for word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.text_arrays import Texts, fold_ascii, gram_hashes, map_texts, separator_table, text_blocks, word_hashes
from basketry.operators.joins import bounded
from basketry.sources.storage import cut_lineage

WINDOW_WORDS = 13
GRAM_WORDS = 5

#: All ASCII characters but digits and letters; other characters belong to words.
SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())


def _winnow(hashes: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest gram hash of every run of ``window`` words, and where each text's values start."""
    size = min(GRAM_WORDS, window)
    grams = gram_hashes(hashes, size)
    count = max(0, len(hashes) - window + 1)
    least = grams[:count].copy()
    for step in range(1, window - size + 1):
        np.minimum(least, grams[step : step + count], out=least)
    ends = np.repeat(offsets[1:], np.diff(offsets))[:count]
    fresh = np.arange(window, window + count) <= ends
    same = (least[1:] == least[:-1]) & fresh[:-1] & (ends[1:] == ends[:-1])
    fresh[1:] &= ~same
    before = np.concatenate([[0], np.cumsum(fresh)])
    return least[fresh].view(np.int64), before[np.minimum(offsets, count)]


def _fingerprints(texts: DataFrame, lengths: list[int], keep: list[str]) -> DataFrame:
    """``keep``, ``n_words`` and, for each of ``lengths``, an array of fingerprints ``prints_<length>``."""

    def compute(block: Texts) -> dict[str, object]:
        words = block.words(separator_table(SEPARATORS))
        hashes = word_hashes(fold_ascii(block.data), words)
        found: dict[str, object] = {"n_words": words.counts}
        for length in lengths:
            values, offsets = _winnow(hashes, words.offsets, length)
            found[f"prints_{length}"] = pa.LargeListArray.from_arrays(offsets, values)
        return found

    fields = ", ".join(["n_words long", *(f"prints_{n} array<long>" for n in lengths)])
    return map_texts(texts, compute, fields, keep=keep)


def _listed(prints: DataFrame, lengths: list[int]) -> DataFrame:
    """All fingerprints of a row in one array of ``length`` and ``print``."""

    def of_length(n: int) -> Column:
        return F.transform(f"prints_{n}", lambda p: F.struct(F.lit(n).alias("length"), p.alias("print")))

    listed = F.concat(*(of_length(n) for n in lengths))
    return prints.withColumn("prints", listed).drop(*(f"prints_{n}" for n in lengths))


def _windows(texts: DataFrame, keep: list[str], around: str | None = None) -> DataFrame:
    """Runs of words: ``keep``, ``length``, ``start`` (word number) and ``run`` (the words, one space between).

    Without ``around``, all runs of the row's own ``length``. Otherwise ``around`` names an
    array of ``length`` and ``print``, and only runs that hold such a fingerprint are given.
    """
    size = len(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column(size + 1).to_pylist()
            for block in text_blocks(batch.column(size)):
                words = block.words(separator_table(SEPARATORS))
                data = fold_ascii(block.data)
                hashes = word_hashes(data, words)
                rows, lengths, starts, runs = [], [], [], []
                for i in range(len(block)):
                    first, last = words.offsets[i], words.offsets[i + 1]
                    bounds = list(zip(words.starts[first:last].tolist(), words.ends[first:last].tolist()))
                    for length, at in _run_starts(hashes[first:last], wanted[block.first_row + i]):
                        for start in at.tolist():
                            rows.append(block.first_row + i)
                            lengths.append(length)
                            starts.append(start)
                            runs.append(b" ".join(data[a:b].tobytes() for a, b in bounds[start : start + length]).decode())
                arrays = [batch.column(i).take(pa.array(rows, pa.int64())) for i in range(size)]
                arrays += [pa.array(lengths, pa.int32()), pa.array(starts, pa.int64()), pa.array(runs, pa.string())]
                yield pa.RecordBatch.from_arrays(arrays, names=[*keep, "length", "start", "run"])

    schema = ", ".join([*(f"`{c}` {texts.schema[c].dataType.simpleString()}" for c in keep), "length int, start long, run string"])
    return texts.select(*keep, "text", around or "length").mapInArrow(run, schema)


def _run_starts(hashes: np.ndarray, wanted: int | list[dict]) -> Iterator[tuple[int, np.ndarray]]:
    if isinstance(wanted, int):
        yield wanted, np.arange(len(hashes) - wanted + 1)
        return
    for length in sorted({x["length"] for x in wanted}):
        size = min(GRAM_WORDS, length)
        prints = np.array([x["print"] for x in wanted if x["length"] == length], np.int64)
        hits = np.flatnonzero(np.isin(gram_hashes(hashes, size).view(np.int64), prints))
        starts = np.unique((hits[:, None] - np.arange(length - size + 1)).ravel())
        yield length, starts[(starts >= 0) & (starts + length <= len(hashes))]


def benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", item: str = "item_id", window: int = WINDOW_WORDS
) -> DataFrame:
    """Which words of each document also stand in the benchmark, in runs of ``window`` words.

    Words are runs of ASCII letters (A-Z lower-cased), digits and all other non-ASCII
    characters. A benchmark item shorter than ``window`` counts as one run; an item without
    words as none. Returns one row per document: ``key``, ``n_words``, ``n_hit`` (words
    inside any occurrence of a run), ``spans`` (array of ``start`` and ``end`` word numbers,
    merged, end exclusive) and ``items`` (sorted ids, as strings, of the items with
    occurring runs). Repeated documents are answered one by one; null texts have no words.
    """
    text = F.coalesce("text", F.lit(""))
    items = benchmark.select(F.col(item).cast("string").alias("item"), text.alias("text"))
    counted = _fingerprints(items, [], ["item", "text"]).filter("n_words > 0")
    items = cut_lineage(counted.select("item", "text", F.least("n_words", F.lit(window)).cast("int").alias("length")))
    lengths = sorted(r[0] for r in items.select("length").distinct().collect())

    # Rows that share a key but not the text are different documents.
    docs = docs.select(F.col(key).alias("key"), F.xxhash64("text").alias("mark"), text.alias("text"))
    if not lengths:
        plain = _fingerprints(docs, [], ["key"])
        return plain.select(F.col("key").alias(key), "n_words", *_no_hits())

    known = _listed(_fingerprints(items, lengths, ["length"]), lengths)
    known = known.select("length", F.explode("prints").alias("p")).filter("p.length = length").select("p.*").distinct()
    known = bounded(cut_lineage(known)).withColumn("known", F.lit(True))

    # One more row for each document carries its word count past the join.
    listed = _listed(_fingerprints(docs, lengths, ["key", "mark"]), lengths)
    itself = F.array(F.struct(F.lit(0).alias("length"), F.col("mark").alias("print")))
    listed = listed.select("key", "mark", "n_words", F.inline(F.concat(itself, "prints")))
    found = cut_lineage(listed.join(known, ["length", "print"], "left").filter("known or length = 0"))

    near = found.filter("known").groupBy("key", "mark").agg(F.collect_set(F.struct("length", "print")).alias("near"))
    near = bounded(cut_lineage(near)).withColumnsRenamed({"key": "near_key", "mark": "near_mark"})
    candidates = docs.join(near, docs["key"].eqNullSafe(F.col("near_key")) & (docs["mark"] == F.col("near_mark")))
    runs = _windows(candidates.dropDuplicates(["key", "mark"]), ["key", "mark"], "near")
    shared = _windows(items, ["item"]).groupBy("length", "run").agg(F.collect_set("item").alias("items"))
    runs = runs.join(bounded(cut_lineage(shared)), ["length", "run"])

    hits = runs.groupBy("key", "mark").agg(
        F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("end")))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    hits = hits.select(F.col("key").alias("hit_key"), F.col("mark").alias("hit_mark"), _merged("spans").alias("spans"), "items")
    counts = found.filter("length = 0").select("key", "mark", "n_words")
    joined = counts.join(hits, counts["key"].eqNullSafe(F.col("hit_key")) & (counts["mark"] == F.col("hit_mark")), "left")
    none = dict(zip(("n_hit", "spans", "items"), _no_hits()))
    covered = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return joined.select(
        F.col("key").alias(key),
        "n_words",
        F.coalesce(covered, none["n_hit"]).alias("n_hit"),
        F.coalesce("spans", none["spans"]).alias("spans"),
        F.coalesce("items", none["items"]).alias("items"),
    )


def _no_hits() -> list[Column]:
    spans = F.array().cast("array<struct<start:bigint,end:bigint>>")
    return [F.lit(0).cast("long").alias("n_hit"), spans.alias("spans"), F.array().cast("array<string>").alias("items")]


def _merged(spans: str) -> Column:
    """Sorted spans with those that touch or overlap made one."""

    def add(done, span):
        last = F.try_element_at(done, F.lit(-1))
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        before = F.slice(done, 1, F.size(done) - 1)
        apart = (F.size(done) == 0) | (last["end"] < span["start"])
        return F.when(apart, F.concat(done, F.array(span))).otherwise(F.concat(before, F.array(longer)))

    return F.aggregate(spans, F.array().cast("array<struct<start:bigint,end:bigint>>"), add)


def contaminated(n_words: str = "n_words", n_hit: str = "n_hit") -> Column:
    """True if at least a twentieth of a document's words stand in the benchmark."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))
