"""Word counts of the text feed as of any past day, and its top words over any span of days.

Both store one summary for each micro-batch and UTC day of ``received_at``, and merge the
summaries of older batches. Days may come late, in parts or out of order.

* Counts: a row for each day and word. A row with an empty word marks a day with texts, also
  where none of them has a word.
* Top words: a frequent-items sketch for each day, with a fixed number of counters however
  many different words there are. Sketches of several days can be combined.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.functions import text as tx
from basketry.streaming import runner

#: Counters of a day's sketch; a count is off by at most some 3.5 / COUNTERS of all words.
COUNTERS = 16_384


def _day_words(texts: DataFrame) -> DataFrame:
    """``(day, word)`` for every normalized word, and one empty word for every text."""
    tokens = F.coalesce(tx.split_unicode(F.lower("text")), F.array().cast("array<string>"))
    found = texts.select(F.to_date("received_at").alias("day"), F.explode(F.array_append(tokens, F.lit(""))).alias("token"))
    return found.select("day", F.btrim("token", F.lit(tx.END_PUNCTUATION)).alias("word"))


def _day_counts(texts: DataFrame) -> DataFrame:
    return _day_words(texts).groupBy("day", "word").agg(F.count(F.lit(1)).alias("n"))


def _added_up(stored: DataFrame) -> DataFrame:
    return stored.groupBy("day", "word").agg(F.sum("n").alias("n"), F.max("batch_id").alias("batch_id"))


def run_word_history(texts: DataFrame, output_dir: str, checkpoint_dir: str) -> None:
    """Consumes everything available in ``texts`` and stores its word counts by day."""
    runner.run_to_end(texts.select("received_at", "text"), output_dir, checkpoint_dir, "append", _day_counts, _added_up)


def _stored_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    stored = runner.stored_batches(spark, output_dir)
    return spark.createDataFrame([], "day date, word string, n long") if stored is None else stored.select("day", "word", "n")


def counts_as_of(spark: SparkSession, output_dir: str, day: date) -> DataFrame:
    """``(word, count)`` over all texts received up to the end of ``day``."""
    words = _stored_counts(spark, output_dir).where((F.col("day") <= F.lit(day)) & (F.col("word") != ""))
    return words.groupBy("word").agg(F.sum("n").alias("count"))


def counts_by_month(spark: SparkSession, output_dir: str) -> DataFrame:
    """``(month, word, count)`` as of the end of each month with texts, for all words received by then."""
    monthly = _stored_counts(spark, output_dir).groupBy(F.trunc("day", "month").alias("month"), "word").agg(F.sum("n").alias("n"))
    # One row a month reaches the driver.
    months = F.array(*(F.lit(r.month) for r in monthly.where("word = ''").select("month").distinct().orderBy("month").collect())).cast("array<date>")
    so_far = Window.partitionBy("word").orderBy("month")
    running = monthly.where("word != ''").select(
        "word", "month", F.sum("n").over(so_far).alias("count"), F.lead("month").over(so_far).alias("next")
    )
    holds = F.filter(months, lambda m: (m >= F.col("month")) & (F.col("next").isNull() | (m < F.col("next"))))
    return running.select(F.explode(holds).alias("month"), "word", "count")


def _day_sketches(texts: DataFrame) -> DataFrame:
    words = _day_words(texts).where("word != ''")
    return words.groupBy("day").agg(F.expr(f"approx_top_k_accumulate(word, {COUNTERS})").alias("sketch"))


def _combined_days(stored: DataFrame) -> DataFrame:
    sketch = F.expr(f"approx_top_k_combine(sketch, {COUNTERS})").alias("sketch")
    return stored.groupBy("day").agg(sketch, F.max("batch_id").alias("batch_id"))


def run_day_sketches(texts: DataFrame, output_dir: str, checkpoint_dir: str) -> None:
    """Consumes everything available in ``texts`` and stores a sketch of its words by day."""
    runner.run_to_end(texts.select("received_at", "text"), output_dir, checkpoint_dir, "append", _day_sketches, _combined_days)


def top_words(spark: SparkSession, output_dir: str, k: int, first: date | None = None, last: date | None = None, by: str = "month") -> DataFrame:
    """The ``k`` most frequent words of each ``by`` (a unit such as month or year) within a span of days, from sketches alone.

    Columns: the start of the unit, under its name, ``word`` and ``est_count``.
    """
    stored = runner.stored_batches(spark, output_dir)
    if stored is None:
        return spark.createDataFrame([], f"`{by}` date, word string, est_count double")
    days = stored.where(F.lit(first is None) | (F.col("day") >= F.lit(first))).where(F.lit(last is None) | (F.col("day") <= F.lit(last)))
    sketches = days.groupBy(F.trunc("day", by).alias(by)).agg(F.expr(f"approx_top_k_combine(sketch, {COUNTERS})").alias("sketch"))
    found = sketches.select(by, F.expr(f"inline(approx_top_k_estimate(sketch, {int(k)}))"))
    return found.select(by, F.col("item").alias("word"), F.col("count").cast("double").alias("est_count"))
