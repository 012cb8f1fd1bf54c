"""Language identification for texts that may mix languages.

Every word is taken to be drawn from one of the learned languages. Expectation-maximisation
finds the shares of the languages that make a text's words likeliest; a language stays in
the set only if it raises the likelihood by more than the penalty for one more language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.samples import sample_per_label
from basketry.llm.text_arrays import Texts, Words, map_texts, separator_table, text_blocks

UNDETERMINED = "und"

#: Labelled texts of each language that the n-gram counts are taken from.
TEXTS_PER_LANGUAGE = 4000

_BUCKETS = 1 << 16
_STEPS = 8

#: Letters are the ASCII ones and everything beyond ASCII; case is ignored for A to Z.
_NO_LETTERS = bytes(c for c in range(128) if not chr(c).isalpha())
_FOLDED = np.array([32 if c in _NO_LETTERS else ord(chr(c).lower()) if c < 128 else c for c in range(256)], np.uint32)


@dataclass
class LanguageModel:
    """``log_shares[gram, language]``: how likely each language uses a hashed gram of three bytes."""

    languages: list[str]
    log_shares: np.ndarray


def _grams(data: np.ndarray) -> np.ndarray:
    """The bucket of the three bytes around each byte."""
    codes = np.full(len(data) + 2, 32, np.uint32)
    codes[1:-1] = _FOLDED[data]
    packed = codes[:-2] << np.uint32(16) | codes[1:-1] << np.uint32(8) | codes[2:]
    return packed * np.uint32(2654435761) >> np.uint32(16)


def fit(labelled: DataFrame, text: str = "text", language: str = "lang", size: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn from a bounded sample: about ``size`` texts of each value of ``language``.

    Rows without a language or a text are left out. The counts that reach the driver are
    bounded by the number of languages.
    """
    rows = labelled.select(F.col(language).alias("lang"), F.col(text).alias("text")).dropna()
    rows = sample_per_label(rows, "lang", size, ["text"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            for block in text_blocks(batch.column(1)):
                grams, inside = _grams(block.data), ~separator_table(_NO_LETTERS)[block.data]
                for i, lang in enumerate(langs[block.first_row : block.first_row + len(block)]):
                    part = slice(block.offsets[i], block.offsets[i + 1])
                    found = np.bincount(grams[part][inside[part]], minlength=_BUCKETS)
                    totals[lang] = totals.get(lang, 0) + found
        for lang, found in totals.items():
            at = np.flatnonzero(found)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(at), "gram": at.astype(np.int32), "n": found[at]})

    counts = rows.mapInArrow(count, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.full((_BUCKETS, len(languages)), 0.5)
    table[counts["gram"], np.searchsorted(languages, counts["lang"])] += counts["n"]
    return LanguageModel(languages, np.log(table / table.sum(0)).astype(np.float32))


def _sums(values: np.ndarray, starts: np.ndarray, filled: np.ndarray) -> np.ndarray:
    """Sums of the rows from each start to the next, 0 where nothing is ``filled``."""
    sums = np.zeros((len(filled), *values.shape[1:]))
    if filled.any():
        sums[filled] = np.add.reduceat(values, starts[filled], axis=0)
    return sums


def _mixtures(scores: np.ndarray, words: Words) -> np.ndarray:
    """The languages' shares of each text, from the log-likelihood of every word in every language."""
    n, size = words.counts, scores.shape[1]
    filled, starts, of = n > 0, words.offsets[:-1], words.texts
    top = scores.max(1, keepdims=True) if size else scores
    odds = np.exp(scores - top)
    shares = np.full((len(n), size), 1 / max(1, size))
    best, best_score = shares, np.full(len(n), -np.inf)
    penalty = np.log(np.maximum(n, 2))
    for left in range(size, 0, -1):
        for _ in range(_STEPS if left > 1 else 0):
            part = odds * shares[of]
            part /= part.sum(1, keepdims=True)
            shares = _sums(part, starts, filled) / np.maximum(n, 1)[:, None]
        likelihood = _sums(np.log(np.maximum((odds * shares[of]).sum(1), 1e-30)), starts, filled)
        score = likelihood - left * penalty
        better = score > best_score
        best, best_score = np.where(better[:, None], shares, best), np.where(better, score, best_score)
        # The least language leaves; the others keep their proportions.
        weakest = np.where(shares > 0, shares, np.inf).argmin(1)
        shares = shares.copy()
        shares[np.arange(len(n)), weakest] = 0
        total = shares.sum(1, keepdims=True)
        shares = np.where(total > 0, shares / np.where(total > 0, total, 1), best)
    return best


def identify(docs: DataFrame, model: LanguageModel, keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_shares`` to each row.

    ``lang_shares`` maps the languages of the text to their shares of its words,
    ``lang_pred`` is the one with the largest share, and ``score`` that share. A text that is
    null or has no letter is undetermined: ``und``, score 0 and no shares.
    """
    languages = np.array(model.languages, object)

    def compute(block: Texts) -> dict[str, object]:
        words = block.words(separator_table(_NO_LETTERS))
        if not len(words.starts) or not len(languages):
            return {"lang_pred": [UNDETERMINED] * len(block), "score": [0.0] * len(block), "lang_shares": [[]] * len(block)}
        likely = model.log_shares[_grams(block.data)]
        likely[separator_table(_NO_LETTERS)[block.data]] = 0
        shares = _mixtures(np.add.reduceat(likely, words.starts, axis=0), words)
        most = shares.argmax(1)
        named = [[(lang, share) for lang, share in zip(languages, row) if share > 0] for row in shares.tolist()]
        return {"lang_pred": languages[most], "score": shares.max(1).clip(0, 1), "lang_shares": named}

    found = map_texts(
        docs.withColumn("_letters", F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))),
        compute,
        "lang_pred string, score double, lang_shares map<string, double>",
        text,
        [*(docs.columns if keep is None else keep), "_letters"],
    )
    letters = F.col("_letters")
    return found.withColumns(
        {
            "lang_pred": F.when(letters, F.col("lang_pred")).otherwise(UNDETERMINED),
            "score": F.when(letters, F.col("score")).otherwise(0.0),
            "lang_shares": F.when(letters, F.col("lang_shares")).otherwise(F.create_map().cast("map<string, double>")),
        }
    ).drop("_letters")
