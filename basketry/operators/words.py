"""Word statistics over a text column.

Tokenizing, lower-casing and trimming run as built-in expressions inside whole
stage code generation; ``explode`` streams tokens without materializing a text's
array twice, and ``groupBy(word).count()`` combines on the map side, so a word as
frequent as ``the`` costs each task one row per partition.

Caller-supplied Python functions are the slow path and are kept small:

* a custom normalizer is applied to the *distinct* raw tokens only (a normalizer
  is a function of the token, so counting tokens first and normalizing the
  vocabulary gives the same counts with far fewer Python calls);
* a custom tokenizer sees each text once, and its tokens leave it in Arrow batches.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.functions import text as tx

Normalizer = Callable[[str], "str | None"]
Tokenizer = Callable[[str], "Iterable[str] | None"]

#: Tokens of a custom tokenizer handed on together.
TOKENS_AT_ONCE = 10_000

# Python functions below run on Python workers. They are built inside factories
# so that Spark ships them by value and workers need not import this package.


def _rule_normalizer() -> Normalizer:
    trim = tx.END_PUNCTUATION

    def normalize(token: str) -> str:
        """The built-in word rule in plain Python: lower-case, then trim ``.,!?`` at both ends."""
        return token.lower().strip(trim)

    return normalize


def _whitespace_tokenizer() -> Tokenizer:
    # Python form of everything between runs of Unicode whitespace.
    pattern = re.compile(
        "[^\t-\r\x1c-\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"
    )

    def tokenize(text: str) -> Iterator[str]:
        """Yield the pieces between runs of Unicode whitespace."""
        for found in pattern.finditer(text):
            yield found.group()

    return tokenize


default_normalizer = _rule_normalizer()
default_tokenizer = _whitespace_tokenizer()


def exact_words(texts: DataFrame, column: str = "text") -> DataFrame:
    """One row per exact token occurrence, column ``word``."""
    tokens = texts.select(F.explode(tx.split_ascii(column)).alias("word"))
    return tokens.where(F.col("word") != "")


def normalized_words(texts: DataFrame, column: str = "text") -> DataFrame:
    """One row per normalized word occurrence, column ``word``.

    The whole text is lower-cased before splitting: no whitespace character is
    cased or case-ignorable, so context-dependent mappings such as the final
    sigma come out as they would token by token.
    """
    tokens = texts.select(F.explode(tx.split_unicode(F.lower(F.col(column)))).alias("token"))
    words = tokens.select(F.btrim("token", F.lit(tx.END_PUNCTUATION)).alias("word"))
    return words.where(F.col("word") != "")


def count_words(words: DataFrame) -> DataFrame:
    """``(word, count)`` over a one-column DataFrame of word occurrences."""
    return words.groupBy("word").count()


def word_count(texts: DataFrame, column: str = "text", normalized: bool = False) -> DataFrame:
    """Exact token counts, or normalized word counts when ``normalized``."""
    words = normalized_words(texts, column) if normalized else exact_words(texts, column)
    return count_words(words)


def text_tokens(texts: DataFrame) -> DataFrame:
    """``(id, position, token)`` per exact token, position 1-based among non-empty tokens."""
    exploded = texts.select("id", F.posexplode(tx.exact_tokens("text")).alias("pos", "token"))
    return exploded.select("id", (F.col("pos") + 1).cast("int").alias("position"), "token")


def text_lines(texts: DataFrame) -> DataFrame:
    """``(id, line_no, line)`` per non-blank line; ``line_no`` counts blank lines too."""
    exploded = texts.where(F.col("text") != "").select(
        "id", F.posexplode(tx.split_lines("text")).alias("pos", "line")
    )
    return exploded.where(~tx.is_blank("line")).select(
        "id", (F.col("pos") + 1).cast("int").alias("line_no"), "line"
    )


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words (count descending, word ascending), ranked 1..k."""
    order = [F.col("count").desc(), F.col("word").asc()]
    top = counts.orderBy(*order).limit(k)
    # ``limit`` after ``orderBy`` plans as a top-k; the numbering sees at most k rows.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "word", "count")


def _normalizer_udf(normalizer: Normalizer) -> Callable[[Column], Column]:
    @F.pandas_udf(T.StringType())
    def apply(tokens: pd.Series) -> pd.Series:
        return tokens.map(lambda t: None if t is None else normalizer(t))

    return apply


def word_count_with_normalizer(
    texts: DataFrame, normalizer: Normalizer | Callable[[Column], Column] | None = None,
    column: str = "text",
) -> DataFrame:
    """Unicode-whitespace tokens mapped through ``normalizer``; empty or null results dropped.

    ``normalizer`` is either a plain Python ``str -> str`` function (run in Arrow
    batches over the distinct tokens) or a ``Column -> Column`` expression builder
    marked with ``normalizer.is_column_function = True``. ``None`` uses the
    built-in rule as native expressions.
    """
    raw = texts.select(F.explode(tx.split_unicode(column)).alias("token")).where(
        F.col("token") != ""
    )
    if normalizer is None:
        apply = tx.normalize_word
    elif getattr(normalizer, "is_column_function", False):
        apply = normalizer
    else:
        apply = _normalizer_udf(normalizer)
    vocabulary = raw.groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    mapped = vocabulary.select(apply(F.col("token")).alias("word"), "n")
    kept = mapped.where(F.col("word").isNotNull() & (F.col("word") != ""))
    return kept.groupBy("word").agg(F.sum("n").alias("count"))


def custom_tokens(texts: DataFrame, tokenizer: Tokenizer, column: str = "text") -> DataFrame:
    """``(token)``: what the Python function ``tokenizer`` makes of every text that isn't null.

    It may return a list or yield token by token. Tokens are handed on in batches, so of a very
    long text whose tokens are yielded only some are held at once.
    """
    at_once = TOKENS_AT_ONCE

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (tokenizer(text.as_py()) for batch in batches for text in batch.column(0))
        tokens = chain.from_iterable(some for some in found if some is not None)
        while held := list(islice(tokens, at_once)):
            yield pa.RecordBatch.from_arrays([pa.array(held, pa.string())], names=["token"])

    return texts.where(F.col(column).isNotNull()).select(column).mapInArrow(run, "token string")


def word_count_with_tokenizer(
    texts: DataFrame, tokenizer: Tokenizer | None = None, column: str = "text"
) -> DataFrame:
    """Tokens from ``tokenizer`` (see :func:`custom_tokens`), normalized by the built-in rule."""
    tokens = custom_tokens(texts, tokenizer or default_tokenizer, column)
    words = tokens.select(tx.normalize_word("token").alias("word"))
    return count_words(words.where(F.col("word").isNotNull() & (F.col("word") != "")))
