"""Fill-in-the-middle examples: a text cut in three, with its middle moved to the end.

The cuts fall between words. They are found by a wavelet matrix over the classes of a
text's bytes: counts of single classes up to a place (ranks) add up to counts of words or
of characters, and bisection on such counts finds the place where a given word ends. One
matrix serves all texts of a block, so the work is done in a few numpy calls.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.llm.text_arrays import ASCII_SPACE, Texts, separator_table, text_blocks

#: Marks before the prefix, the suffix and the middle. A text that holds one stays as it is.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

#: Byte classes: white space, and bytes of words by whether they begin a character and whether they end the word.
_SPACE, _BEGINS, _CONTINUES, _BEGINS_LAST, _CONTINUES_LAST = range(5)
_WORD_ENDS = (_BEGINS_LAST, _CONTINUES_LAST)
_CHARACTERS = (_SPACE, _BEGINS, _BEGINS_LAST)
_CLASS_BITS = 3


class WaveletMatrix:
    """Counts of every class in any beginning of a sequence of small numbers.

    Level by level, from the highest bit, the items with a 0 are put before those with a 1.
    Only the bits are kept, 64 to a word, with the count of ones before each word.
    """

    def __init__(self, classes: np.ndarray, bits: int) -> None:
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (classes >> bit & 1).astype(bool)
            words = np.zeros(len(ones) // 64 + 1, np.uint64)
            packed = np.packbits(ones, bitorder="little")
            words.view(np.uint8)[: len(packed)] = packed
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self.levels.append((bit, words, before, len(ones) - int(before[-1])))
            classes = np.concatenate([classes[~ones], classes[ones]])

    def rank(self, value: int, places: np.ndarray) -> np.ndarray:
        """How many items before each of ``places`` equal ``value``."""
        bounds = np.stack([np.zeros_like(places), places])
        for bit, words, before, zeros in self.levels:
            word = bounds >> 6
            inside = words[word] & ((np.uint64(1) << (bounds & 63).astype(np.uint64)) - np.uint64(1))
            ones = before[word] + np.bitwise_count(inside)
            bounds = zeros + ones if value >> bit & 1 else bounds - ones
        return bounds[1] - bounds[0]

    def count(self, values: Sequence[int], places: np.ndarray) -> np.ndarray:
        """How many items before each of ``places`` are among ``values``."""
        return sum(self.rank(value, places) for value in values)

    def select(self, values: Sequence[int], wanted: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The smallest places from ``low`` to ``high`` before which ``wanted`` items are among ``values``."""
        while np.any(low < high):
            half = (low + high) // 2
            enough = self.count(values, half) >= wanted
            low, high = np.where(enough, low, np.minimum(half + 1, high)), np.where(enough, half, high)
        return low


def _byte_classes(block: Texts) -> np.ndarray:
    space = separator_table(ASCII_SPACE)[block.data]
    last = ~space
    last[:-1] &= space[1:]
    ends = block.offsets[1:][np.diff(block.offsets) > 0] - 1
    last[ends] = ~space[ends]
    classes = np.where((block.data & 0xC0) == 0x80, np.uint8(_CONTINUES), np.uint8(_BEGINS))
    classes[last] += _BEGINS_LAST - _BEGINS
    classes[space] = _SPACE
    return classes


def _cut(block: Texts, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text its number of words, and the byte places and character counts of both cuts.

    ``draws`` has two numbers for each text; modulo the number of words plus one, they say
    after how many words to cut. White space at the end of a text counts as a word.
    """
    matrix = WaveletMatrix(_byte_classes(block), _CLASS_BITS)
    start, end = block.offsets[:-1], block.offsets[1:]
    before = matrix.count(_WORD_ENDS, start)
    words = matrix.count(_WORD_ENDS, end) - before
    trailing = np.zeros(len(block), bool)
    filled = end > start
    trailing[filled] = separator_table(ASCII_SPACE)[block.data[end[filled] - 1]]
    pieces = words + trailing
    after = np.sort(draws % (pieces + 1)[:, None], axis=1)
    places = np.stack([matrix.select(_WORD_ENDS, before + after[:, i], start, end) for i in (0, 1)], 1)
    places = np.where(after == 0, start[:, None], np.where(after > words[:, None], end[:, None], places))
    characters = np.stack([matrix.count(_CHARACTERS, p) for p in (start, places[:, 0], places[:, 1])], 1)
    return pieces, places, np.diff(characters, axis=1)


def _arranged(block: Texts, places: np.ndarray, forms: list[str]) -> list[bytes]:
    data, marks = block.data.tobytes(), [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
    texts = []
    for form, start, first, second, end in zip(forms, block.offsets.tolist(), *places.T.tolist(), block.offsets[1:].tolist()):
        if form == "plain":
            texts.append(data[start:end])
            continue
        prefix, suffix, middle = (m + data[a:b] for m, a, b in zip(marks, (start, second, first), (first, end, second)))
        texts.append((prefix + suffix if form == "psm" else suffix + prefix) + middle)
    return texts


def fill_in_middle(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    keep: Sequence[str] | None = None,
    percent: int = 50,
    suffix_first: int = 80,
    seed: int = 42,
) -> DataFrame:
    """Add ``output``, the text in its new order, with ``form``, ``n`` and the sizes of its parts.

    About ``percent`` of the texts are cut, and ``suffix_first`` percent of those have the
    suffix in front (form ``spm``, otherwise ``psm``). All others are ``plain``, as are empty
    texts and those that hold a mark; null counts as empty. ``n`` is the number of words,
    ``prefix_chars`` and ``middle_chars`` count characters (null if plain). Everything follows
    from ``seed`` and the key, so equal keys with equal texts give equal results; a null key is
    a key like any other. Result columns replace columns of ``docs`` with the same name. A text
    is held whole by one task, with about ten bytes for each of its own.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(f"`{key}`").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    plain = (whole == "") | (draws[2] % 100 >= percent)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        plain |= F.contains(whole, F.lit(mark))
    form = F.when(plain, "plain").when(draws[3] % 100 < suffix_first, "spm").otherwise("psm")

    added = T.StructType.fromDDL("n long, form string, prefix_chars long, middle_chars long, output string")
    kept = [c for c in (docs.columns if keep is None else keep) if c not in added.names]
    out = T.StructType([docs.schema[c] for c in kept] + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, second, forms, texts = batch.columns[len(kept) :]
            draws = np.stack([first.to_numpy(), second.to_numpy()], 1)
            for block in text_blocks(texts):
                here = slice(block.first_row, block.first_row + len(block))
                n, places, sizes = _cut(block, draws[here])
                names = forms[here].to_pylist()
                uncut = np.array([name == "plain" for name in names])
                arrays = [column[here] for column in batch.columns[: len(kept)]]
                arrays += [pa.array(n), forms[here], *(pa.array(size, mask=uncut) for size in sizes.T)]
                arrays.append(pa.array(_arranged(block, places, names), pa.binary()).cast(pa.string()))
                yield pa.RecordBatch.from_arrays(arrays, names=out.names)

    columns = [F.col(f"`{c}`") for c in kept]
    return docs.select(*columns, *(d.alias(f"_{i}") for i, d in enumerate(draws[:2])), form.alias("_form"), whole.alias("_text")).mapInArrow(run, out)


def restore(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")

    def joined(*order: int) -> Column:
        return F.concat(*(F.get(parts, F.lit(i)) for i in order))

    return F.when(form == "psm", joined(1, 3, 2)).when(form == "spm", joined(2, 3, 1)).otherwise(output)
