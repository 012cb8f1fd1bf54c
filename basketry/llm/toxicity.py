"""Toxicity scores by logistic regression over hashed words, word pairs and skip-grams.

The weights are learned by FTRL-proximal updates: every coordinate has its own learning
rate, and the L1 term holds most weights at exactly zero, so that the model is small
enough to go to every task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.samples import sample_rows
from basketry.llm.text_arrays import Texts, fold_ascii, map_texts, mix, separator_table, word_hashes
from basketry.sources.storage import cut_lineage

#: Labelled texts that are learned from, and how many each learner takes at most.
LABELLED_TEXTS = 20_000
TEXTS_PER_LEARNER = 5_000

_BITS = 20
_BETA, _L1, _L2 = 1.0, 5.0, 1.0

#: Learning rates for many and for few texts: where a telling word is in few texts, its weight has few updates to grow.
_SLOWEST, _FASTEST, _TEXTS_BY_RATE = 0.5, 2.0, 1_500

#: A learner goes round its texts until it has seen this many, but at most so often.
_VISITS, _MOST_ROUNDS = 15_000, 50

#: Bytes of a word's beginning that are a feature too, as words are inflected.
_STEMS = (4, 5, 6)

_SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())


@dataclass
class ToxicityModel:
    """``weights`` by hashed feature, nearly all zero, and the ``bias``."""

    weights: np.ndarray
    bias: float


def _features(block: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words, their stems, neighbouring pairs and pairs with one word between; and the text of each."""
    words = block.words(separator_table(_SEPARATORS))
    data, of = fold_ascii(block.data), words.texts
    hashes = word_hashes(data, words)
    found, texts = [hashes], [of]
    for size in _STEMS:
        longer = words.ends - words.starts > size
        found.append((word_hashes(data, words, size) + np.uint64(size))[longer])
        texts.append(of[longer])
    for gap, factor in ((1, 3), (2, 5)):
        same = of[gap:] == of[:-gap]
        found.append(mix(hashes[:-gap] * np.uint64(factor) + hashes[gap:])[same])
        texts.append(of[gap:][same])
    return (np.concatenate(found) >> np.uint64(64 - _BITS)).astype(np.int32), np.concatenate(texts)


def _learn(rows: list[np.ndarray], labels: np.ndarray) -> tuple[np.ndarray, float]:
    """FTRL-proximal updates, one text at a time. The last coordinate is the bias."""
    z, n = np.zeros((1 << _BITS) + 1), np.zeros((1 << _BITS) + 1)
    alpha = min(_FASTEST, max(_SLOWEST, _TEXTS_BY_RATE / len(rows)))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        held = np.abs(z[at]) <= _L1
        found = -(z[at] - np.sign(z[at]) * _L1) / ((_BETA + np.sqrt(n[at])) / alpha + _L2)
        return np.where(held, 0, found)

    order = np.random.default_rng(7)
    for _ in range(min(_MOST_ROUNDS, -(-_VISITS // len(rows)))):
        for i in order.permutation(len(rows)):
            at = np.append(rows[i], 1 << _BITS)
            w = weights(at)
            slope = 1 / (1 + np.exp(-w.sum().clip(-35, 35))) - labels[i]
            z[at] += slope - (np.sqrt(n[at] + slope**2) - np.sqrt(n[at])) / alpha * w
            n[at] += slope**2
    found = weights(slice(None))
    return found[:-1], float(found[-1])


def fit(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", size: int = LABELLED_TEXTS
) -> ToxicityModel:
    """Learn from a bounded sample: about ``size`` of the rows of ``labels`` that say 0 or 1.

    Learners work side by side, each on its part of the sample, and their weights are
    averaged. Without any labelled text the model scores every text 0.5.
    """
    chosen = labels.select(F.col(key).alias("_key"), F.col(label).cast("double").alias("label")).filter("label in (0, 1)")
    chosen = sample_rows(chosen, size, ["_key"])
    rows = docs.select(F.col(key).alias("_key"), text).join(F.broadcast(chosen), "_key")

    def features(block: Texts) -> dict[str, object]:
        found, texts = _features(block)
        pairs = np.unique(np.stack([texts, found], 1), axis=0)
        offsets = np.searchsorted(pairs[:, 0], np.arange(len(block) + 1))
        return {"features": pa.LargeListArray.from_arrays(offsets, pairs[:, 1].astype(np.int32))}

    rows = cut_lineage(map_texts(rows, features, "features array<int>", text, ["_key", "label"]))
    learners = max(1, -(-rows.count() // TEXTS_PER_LEARNER))

    def learn(part: pa.Table) -> pa.Table:
        part = part.sort_by("_key")
        lists = part["features"].combine_chunks()
        rows = np.split(lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy())[:-1])
        weights, bias = _learn(rows, part["label"].to_numpy())
        at = np.flatnonzero(weights)
        return pa.table({"feature": np.append(at, 1 << _BITS).astype(np.int32), "weight": np.append(weights[at], bias)})

    parts = rows.groupBy(F.pmod(F.xxhash64("_key"), F.lit(learners)).alias("learner"))
    found = parts.applyInArrow(learn, "feature int, weight double").groupBy("feature").agg(F.sum("weight").alias("weight")).toPandas()
    weights = np.zeros((1 << _BITS) + 1)
    weights[found["feature"]] = found["weight"] / learners
    return ToxicityModel(weights[:-1].astype(np.float32), float(weights[-1]))


def score(docs: DataFrame, model: ToxicityModel, keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """Add ``score``, the probability from 0 to 1 that the text is toxic.

    A feature counts once for each text. Empty and null texts get the score of a text
    without known features.
    """

    def compute(block: Texts) -> dict[str, object]:
        features, texts = _features(block)
        known = np.flatnonzero(model.weights[features])
        pairs = np.unique(np.stack([texts[known], features[known]], 1), axis=0)
        sums = np.bincount(pairs[:, 0], model.weights[pairs[:, 1]], len(block)) + model.bias
        return {"score": 1 / (1 + np.exp(-sums.clip(-35, 35)))}

    return map_texts(docs, compute, "score double", text, keep)
