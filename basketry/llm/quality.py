"""Quality rules whose limits follow the texts: what is unusual for a language and source fails.

Each text is measured, quantile sketches of the measures are kept for every language and
source, and each group's limits are read from its sketch. A sketch counts texts by the
rounded measure. So sketches can be merged, whatever the order, and the fewer texts a group
has, the more its limits lean on those of its whole language.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.sources.storage import cut_lineage

SYMBOLS = "#*$%&|<>"
ASCII_SPACE = " \t\n\x0b\x0c\r"

#: What every text must pass first: enough words, and not mostly repeats.
LEAST_WORDS = 50
MOST_REPEATED = 0.5

@dataclass(frozen=True)
class Measure:
    """How a measure is judged.

    ``step`` is what it is rounded to in sketches. A text may lie ``least`` from the median of its
    group in any case, but not above ``most``; ``both`` also limits measures far below the median.
    """

    step: float
    least: float
    most: float = float("inf")
    both: bool = False


#: Most texts have no symbols and no repeats at all, so those limits mostly follow from ``least``.
MEASURES = {
    "word_length": Measure(0.01, 0.5, both=True),
    "symbol_share": Measure(0.001, 0.05, 0.3),
    "dup_line_share": Measure(0.001, 0.35, 0.7),
    "repeat_share": Measure(0.001, 0.3, 0.45),
}

#: The texts of a language count together as much in each of its sources as so many texts of the source itself.
LANGUAGE_WEIGHT = 20

#: Texts may lie so many spreads from the median. A spread is the distance to what an eighth of
#: the texts lie beyond, on the side where that is nearer, so junk on one side doesn't widen it.
SPREADS = 5


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def measure(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """``keep`` and the counts that the rules need; null counts as an empty text.

    ``n_words`` (runs of anything but ASCII white space), ``word_chars`` (characters in
    words), ``n_symbols``, ``n_lines`` (with a word), ``n_dup_lines`` (equal to an earlier
    line) and ``n_repeat_words`` (in runs of three words that occur twice or more).
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(whole, "[\\x20\\x09-\\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(whole, "\n"), lambda line: _without(line, ASCII_SPACE) != "")
    rows = docs.select(*keep, whole.alias("_text"), words.alias("_words"), lines.alias("_lines"))

    n = F.size("_words")
    starts = F.when(n > 2, F.sequence(F.lit(0), n - 3))
    runs = F.transform(starts, lambda i: F.struct(F.xxhash64(*(F.get("_words", i + k) for k in range(3))).alias("run"), i.alias("at")))
    rows = rows.withColumn("_runs", F.sort_array(runs))

    def repeated(run: Column, i: Column) -> Column:
        return (F.get("_runs", i - 1)["run"] == run["run"]) | (F.get("_runs", i + 1)["run"] == run["run"])

    inside = F.flatten(F.transform(F.filter("_runs", repeated), lambda r: F.array(*(r["at"] + k for k in range(3)))))
    whole = F.col("_text")
    return rows.select(
        *keep,
        n.cast("long").alias("n_words"),
        F.length(_without(whole, ASCII_SPACE)).cast("long").alias("word_chars"),
        (F.length(whole) - F.length(_without(whole, SYMBOLS))).cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.size(F.array_distinct(inside)), F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def _limits(measured: DataFrame, language: str, source: str) -> DataFrame:
    """One row for each language and source with ``least_<measure>`` and ``most_<measure>``."""
    rounded = [F.struct(F.lit(name).alias("measure"), F.round(F.col(name) / m.step).cast("int").alias("bucket")) for name, m in MEASURES.items()]
    rows = measured.select(F.col(language).alias("_language"), F.col(source).alias("_source"), F.inline(F.array(*rounded)))
    sketches = rows.groupBy("_language", "_source", "measure", "bucket").agg(F.count(F.lit(1)).alias("texts"))

    # Every source also gets its language's sketch, scaled down.
    whole = sketches.groupBy(F.col("_language").alias("_of"), "measure", "bucket").agg(F.sum("texts").alias("texts"))
    share = F.col("texts") * LANGUAGE_WEIGHT / F.sum("texts").over(Window.partitionBy("_of", "measure"))
    groups = sketches.select("_language", "_source").distinct()
    wide = groups.join(whole.withColumn("texts", share), F.col("_language").eqNullSafe(F.col("_of"))).select(sketches.columns)
    by = ["_language", "_source", "measure"]
    blended = sketches.unionByName(wide).groupBy(*by, "bucket").agg(F.sum("texts").alias("texts"))

    group = Window.partitionBy(*by)
    upto = F.sum("texts").over(group.orderBy("bucket")) / F.sum("texts").over(group)
    # Sums of fractions may fall short by their last digits.
    low, usual, high = (F.min(F.when(F.col("upto") >= q - 1e-9, F.col("bucket"))).alias(n) for q, n in ((0.125, "low"), (0.5, "usual"), (0.875, "high")))
    found = blended.withColumn("upto", upto).groupBy(*by).agg(low, usual, high)
    spread = SPREADS * F.least(F.col("usual") - F.col("low"), F.col("high") - F.col("usual"))

    def limits(name: str, m: Measure) -> list[Column]:
        middle, away = F.col("usual") * m.step, F.greatest(spread * m.step, F.lit(m.least))
        least = middle - away if m.both else F.lit(0.0)
        here = F.col("measure") == name
        most = F.least(middle + away, F.lit(m.most))
        return [F.max(F.when(here, least)).alias(f"least_{name}"), F.max(F.when(here, most)).alias(f"most_{name}")]

    return found.groupBy("_language", "_source").agg(*(limit for name, m in MEASURES.items() for limit in limits(name, m)))


def judge(docs: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang", source: str = "source") -> DataFrame:
    """One row for each text: ``key``, the counts of ``measure``, ``base_failed`` and ``kept``.

    A text fails the base rules with fewer than ``LEAST_WORDS`` words or more than half of
    them in repeats. The others are kept if every measure lies within the limits of their
    language and source, which are returned too; null languages and sources are groups too.
    """
    counted = measure(docs.select(key, text, language, source), [key, language, source], text)
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))

    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole)), F.lit(0.0))

    measured = counted.withColumns(
        {
            "base_failed": failed,
            "word_length": share("word_chars", "n_words"),
            "symbol_share": share("n_symbols", "word_chars"),
            "dup_line_share": share("n_dup_lines", "n_lines"),
            "repeat_share": share("n_repeat_words", "n_words"),
        }
    )
    measured = cut_lineage(measured)
    possible = ~F.col("base_failed")
    for name, m in MEASURES.items():
        possible &= F.col(name) <= m.most
    # What fails everywhere is no part of what is usual somewhere.
    limits = _limits(measured.filter(possible), language, source)
    same = F.col(language).eqNullSafe(F.col("_language")) & F.col(source).eqNullSafe(F.col("_source"))
    usual = possible
    for name in MEASURES:
        usual &= F.coalesce(F.col(name).between(F.col(f"least_{name}"), F.col(f"most_{name}")), F.lit(True))
    judged = measured.join(limits, same, "left").withColumn("kept", usual)
    return judged.drop("_language", "_source")
