"""Phrases of two neighbouring words: how often they occur, and how much more often than by chance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions import text as tx
from basketry.operators.joins import bounded
from basketry.sources.storage import cut_lineage


def phrase_pairs(texts: DataFrame, column: str = "text") -> DataFrame:
    """One row per two neighbouring normalized words of a line: ``first_word`` and ``second_word``."""
    lines = texts.select(F.explode(tx.split_lines(F.lower(F.col(column)))).alias("line"))
    words = F.filter(F.transform(tx.split_unicode("line"), lambda t: F.btrim(t, F.lit(tx.END_PUNCTUATION))), lambda w: w != "")
    lines = lines.select(words.alias("words")).where(F.size("words") > 1)
    after = F.slice("words", 2, F.size("words"))
    # The last word has no follower, which leaves its second_word null.
    pairs = F.zip_with("words", after, lambda a, b: F.struct(a.alias("first_word"), b.alias("second_word")))
    return lines.select(F.inline(pairs)).where(F.col("second_word").isNotNull())


def count_phrases(pairs: DataFrame) -> DataFrame:
    """Every different phrase with its ``count`` and ``lift``.

    The lift is the count over that expected if first and second words were drawn apart.
    Occurrences are added up before anything is joined, so a word that is part of a third
    of all phrases is one row there.
    """
    counts = cut_lineage(pairs.groupBy("first_word", "second_word").count())
    firsts = counts.groupBy("first_word").agg(F.sum("count").alias("_first"))
    seconds = counts.groupBy("second_word").agg(F.sum("count").alias("_second"))
    total = counts.agg(F.sum("count")).first()[0] or 0
    expected = F.col("_first").cast("double") * F.col("_second")
    return (
        counts.join(bounded(firsts), "first_word")
        .join(bounded(seconds), "second_word")
        .select("first_word", "second_word", "count", (F.col("count") * F.lit(float(total)) / expected).alias("lift"))
    )
