"""Text jobs over the ``texts`` feed: word counts, lines, tokens, top words and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import messages, phrases, search_index, sketches, words
from basketry.sources import schemas, tables
from basketry.sources.large_csv import read_large_csv
from basketry.sources.storage import cut_lineage, new_work_dir
from basketry.sources.text_files import read_text_files


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.spread(tables.read_texts(spark, data_dir).select("id", "text"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact whitespace-separated tokens and their counts, case and punctuation kept."""
    return words.word_count(_texts(spark, data_dir))


def word_count_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of lower-cased, end-trimmed words split at Unicode whitespace."""
    return words.word_count(_texts(spark, data_dir), normalized=True)


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-blank lines of every text with their 1-based position."""
    return words.text_lines(_texts(spark, data_dir))


def text_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact tokens of every text with their 1-based position."""
    return words.text_tokens(_texts(spark, data_dir))


def top_words(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent normalized words, ranked."""
    return words.top_words(word_count_normalized(spark, data_dir), k)


def word_count_custom_normalizer(
    spark: SparkSession, data_dir: str, normalizer: words.Normalizer = words.default_normalizer
) -> DataFrame:
    """Normalized word count with a caller-supplied Python word normalizer."""
    return words.word_count_with_normalizer(_texts(spark, data_dir), normalizer)


def word_count_custom_tokenizer(
    spark: SparkSession, data_dir: str, tokenizer: words.Tokenizer = words.default_tokenizer
) -> DataFrame:
    """Normalized word count with a caller-supplied Python tokenizer."""
    return words.word_count_with_tokenizer(_texts(spark, data_dir), tokenizer)


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct normalized words (HyperLogLog++, 1% standard error)."""
    return sketches.approx_distinct(
        words.normalized_words(_texts(spark, data_dir)), "word", "distinct_words"
    )


def approx_top_words(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent normalized words from a frequent-items sketch."""
    occurrences = words.normalized_words(_texts(spark, data_dir))
    return sketches.frequent_items(occurrences, k, max_error=0.0005)


def word_count_text_files(spark: SparkSession, folder: str, normalized: bool = False) -> DataFrame:
    """Word counts over a folder of UTF-8 text files, each file read whole as one text."""
    texts = tables.spread(read_text_files(spark, folder))
    return words.word_count(texts, normalized=normalized)


def text_search_index(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Store the search index of all messages, each in its latest version, and read it back.

    ``search_index.look_up`` and ``search_index.search`` answer from the stored ``folder``.
    """
    folder = folder or new_work_dir(spark, "search-index")
    latest = cut_lineage(messages.latest_messages(messages.received(tables.read_texts(spark, data_dir))).select("id", "text"))
    search_index.write_index(search_index.word_index(latest), folder)
    return search_index.read_index(spark, folder)


def texts_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """The text feed from CSV files of any size, whose texts may hold line breaks."""
    return read_large_csv(spark, path, schemas.TEXTS, {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"})


def text_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every phrase of two neighbouring words, with how much more often than by chance it occurs."""
    return phrases.count_phrases(phrases.phrase_pairs(_texts(spark, data_dir)))
