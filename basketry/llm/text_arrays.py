"""Whole Arrow columns of text as flat numpy arrays: word bounds, word hashes, n-gram hashes.

The operators of this package work on millions of texts per task. Handling the UTF-8
bytes of many texts at once keeps that work in numpy instead of a Python loop per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

#: Bytes of text handled at once; temporary arrays take about thirty times as much.
BLOCK_BYTES = 200_000

ASCII_SPACE = b" \t\n\x0b\x0c\r"

_MULTIPLIER = 0x9E3779B97F4A7C15
_U64 = np.uint64


def fold_ascii(data: np.ndarray) -> np.ndarray:
    """Lower-case the letters A to Z in UTF-8 bytes."""
    return _lower_table()[data]


@cache
def _lower_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[ord("A") : ord("Z") + 1] += 32
    return table


@cache
def separator_table(separators: bytes) -> np.ndarray:
    """Look-up table over byte values: true for the given separators."""
    table = np.zeros(256, bool)
    table[list(separators)] = True
    return table


@dataclass
class Texts:
    """Some consecutive rows: their UTF-8 bytes and where each text starts (one entry more than texts)."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def column(self) -> pa.Array:
        """The texts as an Arrow array again."""
        buffers = [None, pa.py_buffer(np.ascontiguousarray(self.offsets, np.int64)), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_string(), len(self), buffers)

    def words(self, separators: np.ndarray) -> Words:
        """The maximal runs of bytes that are not separators; a word never spans two texts."""
        inside = ~separators[self.data]
        starts, ends = inside.copy(), inside.copy()
        starts[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        cuts = self.offsets[(self.offsets > 0) & (self.offsets < len(self.data))]
        starts[cuts] = inside[cuts]
        ends[cuts - 1] = inside[cuts - 1]
        first = np.flatnonzero(starts)
        return Words(first, np.flatnonzero(ends) + 1, np.searchsorted(first, self.offsets))


@dataclass
class Words:
    """Byte bounds of words, and for each text the index of its first word (one entry more than texts)."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def texts(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)


def text_blocks(column: pa.Array | pa.ChunkedArray, block_bytes: int = BLOCK_BYTES) -> Iterator[Texts]:
    """Split a string column into blocks of whole texts; null counts as empty.

    A block holds about ``block_bytes``; a longer text is a block of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield Texts(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


@cache
def _byte_codes() -> np.ndarray:
    return np.random.default_rng(20).integers(1, 2**63, 256, dtype=_U64) | _U64(1)


#: Bytes hashed at once, and the length of the table of powers.
_STEP = 1 << 16


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, _U64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=_U64)


@cache
def _step_powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd multiplier modulo 2^64, and of its inverse, within a step."""
    return _powers(_MULTIPLIER, _STEP), _powers(pow(_MULTIPLIER, -1, 2**64), _STEP)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that any of their bits can be used alone."""
    values = (values ^ (values >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> _U64(27))) * _U64(0x94D049BB133111EB)
    return values ^ (values >> _U64(31))


def word_hashes(data: np.ndarray, words: Words, first: int | None = None) -> np.ndarray:
    """A 64-bit hash of every word's bytes, or of its ``first`` bytes, the same wherever the word stands.

    Bytes are summed with powers of their place, step by step; a word's sum, divided by the
    power of its start, is its hash. Only the sums at the words' bounds are kept.
    """
    ends = words.ends if first is None else np.minimum(words.ends, words.starts + first)
    powers, inverses = _step_powers()
    steps = len(data) // _STEP + 1
    scales = _powers(pow(_MULTIPLIER, _STEP, 2**64), steps)
    sums = np.zeros(len(ends), _U64)
    total = np.zeros(1, _U64)
    running = np.zeros(_STEP + 1, _U64)
    for step in range(steps):
        start = step * _STEP
        part = data[start : start + _STEP]
        np.cumsum(_byte_codes()[part] * powers[: len(part)], out=running[1 : len(part) + 1])
        for places, sign in ((words.starts, -1), (ends, 1)):
            here = slice(*np.searchsorted(places, [start, start + _STEP]))
            found = total + running[places[here] - start] * scales[step]
            sums[here] = sums[here] + found if sign > 0 else sums[here] - found
        total += running[len(part)] * scales[step : step + 1]
    back = _powers(pow(_MULTIPLIER, -_STEP, 2**64), steps)
    return mix(sums * inverses[words.starts % _STEP] * back[words.starts // _STEP])


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of ``size`` consecutive items, by position of the first."""
    count = max(0, len(hashes) - size + 1)
    total = np.zeros(count, _U64)
    for step in range(size):
        total = total * _U64(_MULTIPLIER) + hashes[step : step + count]
    return mix(total)


def _as_arrow(values: object, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)


def map_texts(
    docs: DataFrame,
    compute: Callable[[Texts], dict[str, object]],
    fields: str,
    column: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add columns that ``compute`` derives from blocks of whole texts.

    ``fields`` is their schema as a DDL string. The result has the columns ``keep`` (all
    by default); one whose name is among ``fields`` is replaced.
    """
    added = T.StructType.fromDDL(fields)
    kept = [c for c in (docs.columns if keep is None else keep) if c not in added.names]
    out = T.StructType([docs.schema[c] for c in kept] + added.fields)
    texts = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{column}`").alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = batch.column(len(kept))
            for block in text_blocks(whole):
                values = compute(block)
                rows = batch.slice(block.first_row, len(block))
                arrays = [rows.column(i) for i in range(len(kept))]
                arrays += [_as_arrow(values[f.name], to_arrow_type(f.dataType)) for f in added.fields]
                yield pa.RecordBatch.from_arrays(arrays, names=out.names)

    return texts.mapInArrow(run, out)
