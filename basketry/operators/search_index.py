"""An inverted index: which messages hold a word, how often, and how telling it is there.

The index has one row for each word and message. It is stored in buckets by the hash of the
word, sorted by word within each file, so that looking a word up opens the files of one
bucket only. A word in very many messages is spread over several files and tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions import text as tx

BUCKETS = 64

#: Messages of one word that go to one task and file.
MESSAGES_PER_FILE = 5_000_000


def word_index(messages: DataFrame) -> DataFrame:
    """``(word, id, count, messages, weight)`` for messages with a unique ``id`` and a ``text``.

    ``count`` is how often the word occurs in the message, ``messages`` how many hold it, and
    ``weight`` is ``count x ln(N / messages)`` with N the number of all messages, also those
    without words. So a word that is everywhere weighs nothing.
    """
    total = messages.count()
    tokens = messages.select("id", F.explode(tx.split_unicode(F.lower("text"))).alias("token"))
    words = tokens.select("id", F.btrim("token", F.lit(tx.END_PUNCTUATION)).alias("word")).where("word != ''")
    found = words.groupBy("word", "id").agg(F.count(F.lit(1)).alias("count"))
    spread = found.groupBy("word").agg(F.count(F.lit(1)).alias("messages"))
    weight = F.col("count") * F.log(F.lit(float(total)) / F.col("messages"))
    return found.join(spread, "word").select("word", "id", "count", "messages", weight.alias("weight"))


def _bucket(word: Column, buckets: Column) -> Column:
    return F.pmod(F.xxhash64(word), buckets).cast("int")


def write_index(index: DataFrame, folder: str, buckets: int = BUCKETS, messages_per_file: int = MESSAGES_PER_FILE) -> None:
    """Store an index for ``look_up`` in ``folder``, which must not exist yet."""
    share = F.pmod(F.hash("id"), F.ceil(F.col("messages") / messages_per_file))
    placed = index.withColumn("buckets", F.lit(buckets)).withColumn("bucket", _bucket(F.col("word"), F.lit(buckets)))
    placed = placed.repartition("bucket", share).sortWithinPartitions("buckets", "bucket", "word", "id")
    placed.write.partitionBy("buckets", "bucket").parquet(folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The whole stored index."""
    stored = spark.read.schema("word string, id long, count long, messages long, weight double, buckets int, bucket int").parquet(folder)
    return stored.drop("buckets", "bucket")


def look_up(spark: SparkSession, folder: str, words: Sequence[str]) -> DataFrame:
    """The index rows of some words, written in any case and with end punctuation or without."""
    stored = spark.read.parquet(folder)
    wanted = [tx.normalize_word(F.lit(word)) for word in words]
    here = F.lit(False)
    for word in wanted:
        here |= _bucket(word, F.col("buckets")) == F.col("bucket")
    return stored.where(here & F.col("word").isin(*wanted)).drop("buckets", "bucket")


def search(spark: SparkSession, folder: str, words: Sequence[str], k: int = 20) -> DataFrame:
    """The ``k`` messages in which the words weigh most together: ``(id, words, weight)``."""
    found = look_up(spark, folder, words).groupBy("id").agg(F.count(F.lit(1)).alias("words"), F.sum("weight").alias("weight"))
    return found.orderBy(F.col("weight").desc(), "id").limit(k)
