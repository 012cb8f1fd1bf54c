"""Near-duplicate texts by SimHash: fingerprints that differ in a few bits are linked.

A fingerprint has eight bytes, so two that differ in at most three bits agree in at
least five of them, position by position. The index therefore lists every fingerprint
under each choice of five byte positions with their bytes: a pair that meets there has
reached the guaranteed number of matches, and only its bit distance is left to verify.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.components import connected_components
from basketry.llm.text_arrays import ASCII_SPACE, Texts, fold_ascii, map_texts, separator_table
from basketry.sources.storage import cut_lineage

SHINGLE_WORDS = 3
MAX_BITS = 3

#: Fingerprints compared pair by pair under one index entry; entries with more are divided first.
ENTRY_SIZE = 512

_SEED = 42


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``key`` and ``fingerprint`` (64 bits as a signed long) of every row.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. Every shingle
    of ``shingle_words`` words counts, repeats too; a shorter text is one shingle. A bit is
    set if more than half of the shingles' XXH64 hashes have it. A text without words, or
    null, has fingerprint 0.
    """

    def compute(block: Texts) -> dict[str, object]:
        return {"fingerprint": _fingerprints(block, shingle_words)}

    return map_texts(docs, compute, "fingerprint long", text, [key])


def _fingerprints(block: Texts, size: int) -> np.ndarray:
    words = block.words(separator_table(ASCII_SPACE))
    found = np.zeros(len(block), np.int64)
    if not len(words.starts):
        return found
    # The same words with one space between them, so that a shingle is a slice.
    lengths = words.ends - words.starts + 1
    stops = np.cumsum(lengths)
    data = np.full(stops[-1], ord(" "), np.uint8)
    inside = np.ones(stops[-1], bool)
    inside[stops - 1] = False
    covered = np.zeros(len(block.data) + 1, np.int8)
    covered[words.starts] += 1
    covered[words.ends] -= 1
    data[inside] = fold_ascii(block.data)[np.cumsum(covered[:-1], dtype=np.int8).astype(bool)]
    joined, begins = data.tobytes(), stops - lengths
    digest = xxhash.xxh64_intdigest
    for i in np.flatnonzero(words.counts):
        first, last = words.offsets[i], words.offsets[i + 1]
        width = min(size, last - first)
        slices = zip(begins[first : last - width + 1].tolist(), (stops[first + width - 1 : last] - 1).tolist())
        hashes = np.array([digest(joined[a:b], _SEED) for a, b in slices], ">u8")
        ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
        found[i] = np.packbits(2 * ones > len(hashes)).view(">i8")[0]
    return found


def _choices(parts: list[int], matches: int) -> list[int]:
    """One 64-bit mask for every choice of ``matches`` of the given groups of bits."""
    return [sum(chosen) for chosen in combinations(parts, matches)]


def _open_parts(mask: int, width: int) -> list[int]:
    """The bits that ``mask`` leaves open, in groups of ``width``."""
    bits = [1 << i for i in range(64) if not mask >> i & 1]
    return [sum(bits[i : i + width]) for i in range(0, len(bits), width)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _shared_entries(listed: DataFrame) -> DataFrame:
    """Index entries (``mask`` and the bits under it) with two fingerprints or more, and their ``size``."""
    entry = F.col("fingerprint").bitwiseAND(F.col("mask"))
    listed = listed.select("fingerprint", "mask", entry.alias("bits"))
    return listed.withColumn("size", F.count("*").over(Window.partitionBy("bits", "mask"))).filter("size > 1")


def _close_pairs(entries: DataFrame, max_bits: int) -> DataFrame:
    low, high = (entries.select("mask", "bits", F.col("fingerprint").alias(c)) for c in ("low", "high"))
    pairs = low.join(high, ["mask", "bits"]).filter("low < high")
    return pairs.filter(F.bit_count(F.col("low").bitwiseXOR(F.col("high"))) <= max_bits).select("low", "high")


def similar_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs of different ``fingerprint`` values at most ``max_bits`` (1 to 7) bits apart: ``low``, ``high``.

    An index entry with more than ``ENTRY_SIZE`` fingerprints is divided by the same rule
    over the bits it leaves open, taken in eight parts. At three bits that leaves nine bits
    open, so no entry grows with the input.
    """
    matches = 8 - max_bits
    masks = _choices([0xFF << (8 * i) for i in range(8)], matches)
    finer = [(_signed(m), _signed(m | f)) for m in masks for f in _choices(_open_parts(m, max_bits), matches)]
    finer = prints.sparkSession.createDataFrame(finer, "mask long, finer long")
    listed = prints.select("fingerprint").distinct()
    listed = listed.select("fingerprint", F.explode(F.array(*[F.lit(_signed(m)) for m in masks])).alias("mask"))
    entries = cut_lineage(_shared_entries(listed))
    large = entries.filter(F.col("size") > ENTRY_SIZE).join(finer, "mask")
    divided = _shared_entries(large.select("fingerprint", F.col("finer").alias("mask")).distinct())
    small = entries.filter(F.col("size") <= ENTRY_SIZE)
    return _close_pairs(small, max_bits).union(_close_pairs(divided, max_bits)).distinct()


def near_duplicate_groups(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """Group texts whose fingerprints are linked, directly or through others.

    Returns one row per input row: ``key``, ``fingerprint`` (long) and ``component_id``, the
    smallest key of the group. Equal fingerprints are compared once, however many rows
    have them. Repeated rows stay; a null key gets its group's id, which is null only if
    all keys of the group are.
    """
    prints = cut_lineage(fingerprints(docs, key, text, shingle_words))
    first = prints.groupBy("fingerprint").agg(F.min(key).alias("first_key"))
    linked = connected_components(similar_fingerprints(first, max_bits))
    linked = linked.select(F.col("node").alias("fingerprint"), "root")
    rooted = first.join(linked, "fingerprint", "left")
    rooted = rooted.select("fingerprint", "first_key", F.coalesce("root", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_key").alias("component_id"))
    groups = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select(key, "fingerprint", "component_id")
