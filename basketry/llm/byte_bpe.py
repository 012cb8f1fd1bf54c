"""Byte-level BPE over whole tables: every distinct piece of text is encoded once.

A text is split into pieces by the vocabulary's pattern, and each piece is encoded by
itself. Documents are dealt into blocks. Each block asks for its distinct pieces; the
pieces of all blocks meet by hash, where each is encoded once; and the answers go back to
the block, which puts the ids in the places where the pieces stood. So the text crosses
the network once, and besides it only distinct pieces and their ids do, all compressed.
"""

from __future__ import annotations

import base64
import os
import unicodedata
from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from zstandard import compress, decompress

from basketry.llm.text_arrays import Texts, Words, text_blocks, word_hashes

#: How the vocabulary splits a text; ``split_pieces`` gives the same pieces for many texts at once.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)

#: The characters that ``\s`` stands for.
_WHITE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file, ``byte_bpe_50k.tiktoken`` in ``TOKENIZER_DIR`` by default."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


@cache
def _classes() -> np.ndarray:
    kinds = {"L": _LETTER, "N": _NUMBER}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], _OTHER) for c in range(0x110000)], np.uint8)
    table[_WHITE] = _SPACE
    return table


def split_pieces(block: Texts) -> Words:
    """Byte bounds of the pieces that ``PATTERN`` finds in each text."""
    points = np.frombuffer(block.data.tobytes().decode().encode("utf-32-le"), np.uint32)
    widths = 1 + (points >= 0x80).astype(np.int64) + (points >= 0x800) + (points >= 0x10000)
    at_byte = np.concatenate([[0], np.cumsum(widths)])
    if not len(points):
        return Words(at_byte[:0], at_byte[:0], np.zeros(len(block) + 1, np.int64))
    first = np.zeros(len(points) + 1, bool)
    first[np.searchsorted(at_byte, block.offsets)] = True
    kinds = _classes()[points]

    # Runs of one kind of character within a text; a piece starts where a run does, except:
    runs = np.flatnonzero(first[:-1] | np.concatenate([[True], kinds[1:] != kinds[:-1]]))
    ends = np.append(runs[1:], len(points))
    starts = np.zeros(len(points) + 1, bool)
    starts[runs] = True
    # The last white space before other characters is a piece, which a blank shares with them.
    inner = ends[(kinds[runs] == _SPACE) & ~first[ends]]
    starts[inner - 1] = True
    blank = inner[points[inner - 1] == ord(" ")]
    starts[blank] = False
    # An apostrophe that starts a piece takes a following s, t, m, d, re, ve or ll with it.
    quotes = runs[(ends - runs == 1) & (points[runs] == ord("'")) & starts[runs] & ~first[ends]]
    quotes = quotes[kinds[quotes + 1] == _LETTER]
    padded = np.append(points, [0, 0])
    one, two = padded[quotes + 1], padded[quotes + 2]
    short = np.isin(one, [ord(c) for c in "stmd"])
    same_text = ~first[quotes + 2]
    pairs = [(one == ord(a)) & (two == ord(b)) & same_text for a, b in ("re", "ve", "ll")]
    taken = np.where(short, 1, np.where(np.any(pairs, axis=0), 2, 0)) if len(quotes) else np.zeros(0, np.int64)
    quotes, taken = quotes[taken > 0], taken[taken > 0]
    after = quotes + 1 + taken
    starts[quotes + 1] = False
    rest = after[(kinds[np.minimum(after, len(points) - 1)] == _LETTER) & ~first[after]]
    starts[rest] = True

    found = np.flatnonzero(starts[:-1])
    bounds = at_byte[np.append(found, len(points))]
    return Words(bounds[:-1], bounds[1:], np.searchsorted(bounds[:-1], block.offsets))


class _Vocabulary:
    """Token bytes by id, and their encoder, as each task builds them from the ranks."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.encoder = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.tokens = np.full(max(ranks.values()) + 1, b"", object)
        for token, rank in ranks.items():
            self.tokens[rank] = token


#: Lists of pieces or ids travel as one value with this between them: a byte that UTF-8 never uses, or the first free id.
_BETWEEN = b"\xff"


#: Texts decoded at once, to hold few of them in memory.
_ROWS_DECODED = 200


def _id_type(ranks: dict[bytes, int]) -> tuple[np.dtype, int]:
    free = max(ranks.values()) + 1
    return np.min_scalar_type(free), free


def _group_of(hashes: np.ndarray, groups: int) -> np.ndarray:
    """The group where a piece is encoded; it never falls as the hash rises."""
    return ((hashes >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)).astype(np.int64)


def _packed(rows: pa.RecordBatch) -> pa.Table:
    """The rows of each block as one compressed value."""
    blocks, at = np.unique(rows["block"].to_numpy(), return_inverse=True)
    values = []
    for i in range(len(blocks)):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema) as out:
            out.write_batch(rows.take(pa.array(np.flatnonzero(at == i))))
        values.append(compress(sink.getvalue()))
    return pa.table({"block": blocks.astype(np.int32), "rows": pa.array(values, pa.binary())})


def _unpacked(packed: pa.Table) -> Iterator[pa.RecordBatch]:
    for value in packed["rows"]:
        yield from pa.ipc.open_stream(decompress(value.as_py()))


def _asked(packed: pa.Table, groups: int) -> pa.Table:
    """A block's distinct pieces, sorted by hash, as one row for each group."""
    seen: set[int] = set()
    pieces: list[bytes] = []
    found = [np.zeros(0, np.uint64)]
    for rows in _unpacked(packed):
        for block in text_blocks(rows["text"]):
            words = split_pieces(block)
            hashes, at = np.unique(word_hashes(block.data, words), return_index=True)
            fresh = np.array([h not in seen for h in hashes.tolist()], bool)
            data, at = block.data.tobytes(), at[fresh]
            found.append(hashes[fresh])
            seen.update(found[-1].tolist())
            pieces += [data[a:b] for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist())]
    known = np.concatenate(found)
    order = np.argsort(known)
    group, cuts = np.unique(_group_of(known[order], groups), return_index=True)
    joined = [compress(_BETWEEN.join([pieces[i] for i in part.tolist()])) for part in np.split(order, cuts)[1:]]
    block = np.full(len(group), packed["block"][0].as_py(), np.int32)
    return pa.table({"block": block, "at": group.astype(np.int32), "pieces": pa.array(joined, pa.binary())})


def _answered(asked: pa.Table, ranks: dict[bytes, int]) -> pa.Table:
    """The ids of all pieces of one group, each distinct piece encoded once."""
    kind, free = _id_type(ranks)
    encode = _Vocabulary(ranks).encoder.encode_ordinary
    known: dict[bytes, list[int]] = {}
    answers = []
    for joined in asked["pieces"]:
        ids: list[int] = []
        for piece in decompress(joined.as_py()).split(_BETWEEN):
            if (own := known.get(piece)) is None:
                own = known[piece] = [*encode(piece.decode()), free]
            ids += own
        answers.append(compress(np.array(ids, kind).tobytes()))
    return pa.table({"block": asked["block"], "at": asked["at"], "ids": pa.array(answers, pa.binary())})


def _assembled(packed: pa.Table, answers: pa.Table, ranks: dict[bytes, int]) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """The rows of a block with the ids of their texts: those of the pieces, in the order of the pieces."""
    kind, free = _id_type(ranks)
    ids = np.frombuffer(b"".join(decompress(a) for a in answers.sort_by("at")["ids"].to_pylist()), kind)
    ends = np.flatnonzero(ids == free)
    begins = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends
    parts = []
    for rows in _unpacked(packed):
        for block in text_blocks(rows["text"]):
            split = split_pieces(block)
            parts.append((rows.slice(block.first_row, len(block)), split.offsets, word_hashes(block.data, split)))
    distinct = np.unique(np.concatenate([np.zeros(0, np.uint64), *(np.unique(hashes) for _, _, hashes in parts)]))
    for rows, offsets, hashes in parts:
        piece = np.searchsorted(distinct, hashes)
        sizes = ends[piece] - begins[piece]
        before = np.concatenate([[0], np.cumsum(sizes)])
        take = np.repeat(begins[piece] - before[:-1], sizes) + np.arange(before[-1])
        yield rows, pa.ListArray.from_arrays(before[offsets].astype(np.int32), ids[take].astype(np.int32))


def encode(
    docs: DataFrame, ranks: dict[bytes, int], keep: list[str] | None = None, text: str = "text", blocks: int | None = None
) -> DataFrame:
    """Add ``tokens``, the ids of the whole text without special tokens; null counts as empty.

    ``blocks`` is the number of parts that documents are dealt into, by default
    ``spark.sql.shuffle.partitions``; one task holds the text of one block.
    """
    spark = docs.sparkSession
    blocks = blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    kept = [c for c in (docs.columns if keep is None else keep) if c != "tokens"]
    names = [f"c{i}" for i in range(len(kept))]
    columns = [F.col(f"`{c}`").alias(n) for c, n in zip(kept, names)]
    dealt = docs.select(*columns, F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("text", *_hashable(dealt, names)), F.lit(blocks)).cast("int"))
    schema = ", ".join([*(f"{n} {dealt.schema[n].dataType.simpleString()}" for n in names), "tokens array<int>"])
    shared = spark.sparkContext.broadcast(ranks)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            yield from _packed(rows).to_batches()

    def assemble(packed: pa.Table, answers: pa.Table) -> pa.Table:
        parts = _assembled(packed, answers, shared.value)
        return pa.concat_tables(pa.table([*rows.columns[: len(names)], tokens], [*names, "tokens"]) for rows, tokens in parts)

    dealt = dealt.mapInArrow(pack, "block int, rows binary").repartition(blocks, "block")
    asked = dealt.groupBy("block").applyInArrow(lambda t: _asked(t, blocks), "block int, at int, pieces binary")
    answers = asked.groupBy("at").applyInArrow(lambda t: _answered(t, shared.value), "block int, at int, ids binary")
    found = dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(assemble, schema)
    return found.select(*(F.col(n).alias(c) for n, c in zip(names, kept)), "tokens")


def _hashable(rows: DataFrame, names: list[str]) -> list[str]:
    return [n for n in names if "map<" not in rows.schema[n].dataType.simpleString()]


def decode(encoded: DataFrame, ranks: dict[bytes, int], digests: bool = False) -> DataFrame:
    """Replace ``tokens`` by ``decoded``, the bytes that the ids stand for; null gives none.

    With ``digests``, give instead ``n_tokens``, ``ids_sha256`` (of the ids as little-endian
    unsigned 32-bit integers) and ``decoded_sha256``, to compare tables without their texts.
    """
    spark = encoded.sparkSession
    shared = spark.sparkContext.broadcast(ranks)
    kept = [c for c in encoded.columns if c not in ("tokens", "decoded")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _Vocabulary(shared.value).tokens
        for batch in (b.slice(i, _ROWS_DECODED) for b in batches for i in range(0, b.num_rows, _ROWS_DECODED)):
            lists = batch.column(len(kept))
            ids, ends = lists.flatten().to_numpy(), np.cumsum(pc.fill_null(lists.value_lengths(), 0).to_numpy())
            rows = np.split(ids, ends[:-1]) if len(ends) else []
            texts = [b"".join(tokens[row]) for row in rows]
            if digests:
                own = [sha256(row.astype("<u4").tobytes()).hexdigest() for row in rows]
                found = [pa.array([len(row) for row in rows], pa.int64()), pa.array(own), pa.array([sha256(t).hexdigest() for t in texts])]
            else:
                found = [pa.array(texts, pa.binary())]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], *found], names=out.names)

    added = "n_tokens long, ids_sha256 string, decoded_sha256 string" if digests else "decoded binary"
    out = T.StructType([encoded.schema[c] for c in kept] + T.StructType.fromDDL(added).fields)
    return encoded.select(*(f"`{c}`" for c in kept), "tokens").mapInArrow(run, out)
