"""Faults in conversations, and the cheapest edits that repair their structure.

A conversation is all rows with one key, in the order of ``turn`` (nulls first; ties by role,
then by a digest of role and text). A turn's first fault counts:

* blank - the text has nothing but ASCII white space;
* duplicate - an earlier turn has the same role and text;
* truncated - the text doesn't end with ``.``, ``!`` or ``?``.

``audit`` finds the faults and the edits (see ``edit_paths``), and ``repair`` carries them out.
A null role or text stands for one blank, so the text is blank and the role can't stay. A null
key is a key like any other.

Texts cross the network only once, for the repair; faults are found where the rows are read.
Both steps go through sorted rows one by one. A conversation of any length takes a byte a turn,
and its edit strings as far as they may still change.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from basketry.llm.edit_paths import DELETE, INSERT, KEEP, EditPaths

_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_AUDIT = [*(T.StructField(c, T.LongType()) for c in _COUNTS), T.StructField("audit", T.StringType())]

#: First letters of the roles of neighbouring turns, where these may follow each other.
_ALLOWED = ("su", "ua", "au")

#: Rows taken from Arrow, or put into it, at once.
_ROWS = 1_000


def _filled(name: str) -> Column:
    return F.coalesce(F.col(f"`{name}`"), F.lit(" "))


def _turns(turns: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """The rows as ``key, turn, role, text`` and a ``digest`` that stands for role and text."""
    named = turns.select(
        F.col(f"`{key}`").alias("key"), F.col(f"`{turn}`").cast("long").alias("turn"), _filled(role).alias("role"), _filled(text).alias("text")
    )
    digest = F.sha2(F.concat_ws(":", F.length("role").cast("string"), "role", "text"), 256)
    return named.withColumn("digest", F.unhex(digest))


def _in_order(*columns: str) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in columns]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for first in range(0, batch.num_rows, _ROWS):
            yield from zip(*(column.to_pylist() for column in batch.slice(first, _ROWS).columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    size = 0
    for row in rows:
        held.append(row)
        size += sum(len(value) for value in row if isinstance(value, str))
        if len(held) == _ROWS or size > 1 << 24:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


class _Audit:
    """The counts and edits of one conversation, whose turns are added in order."""

    def __init__(self) -> None:
        self.counts = dict.fromkeys(_COUNTS, 0)
        self.paths = EditPaths()
        self.first = self.last = self.role = None
        self.different = 0

    def add(self, turn: int | None, role: str, fault: str | None) -> None:
        if turn is not None:
            self.first = turn if self.first is None else self.first
            self.different += turn != self.last
            self.last = turn
        if fault:
            self.counts[fault] += 1
        if self.role is not None and self.role + role not in _ALLOWED:
            self.counts["illegal"] += 1
        self.role = role
        self.paths.add(role, fault in ("blank", "duplicate"), fault == "truncated")

    def result(self) -> tuple:
        if self.last is not None:
            self.counts["gaps"] = self.last - self.first + 1 - self.different
        self.counts["cost"], edits = self.paths.result()
        return (*self.counts.values(), edits)


def _audits(rows: Iterator[tuple]) -> Iterator[tuple]:
    current, audit = None, None
    for key, turn, role, fault, present in rows:
        if audit is None or key != current:
            if audit:
                yield (current, *audit.result())
            current, audit = key, _Audit()
        if present:
            audit.add(turn, role, fault)
    if audit:
        yield (current, *audit.result())


def audit(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    key: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """One row for each conversation: its key, counts of faults, and ``audit``, the edits.

    ``gaps`` are the numbers missing between the first and the last turn, ``illegal`` the
    neighbours whose roles may not follow each other. ``audit`` has the first letters of Keep,
    Rerole, Delete and Insert in order, and ``cost`` is their cost. With ``conversations``, a
    table with the same key, those without any turn are listed too, with zeros.
    """
    trimmed = F.rtrim("text", F.lit(" \t\n\x0b\x0c\r"))
    rows = _turns(turns, key, turn, role, text).select(
        "key",
        "turn",
        "role",
        "digest",
        F.when(trimmed == "", "blank").when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), "truncated").alias("fault"),
        F.lit(True).alias("present"),
    )
    if conversations is not None:
        listed = conversations.select(F.col(f"`{key}`").alias("key")).distinct().withColumn("present", F.lit(False))
        rows = rows.unionByName(listed, allowMissingColumns=True)
    # Partitioned by the key alone, which serves the search for duplicates as well.
    same = Window.partitionBy("key", "digest").orderBy(*_in_order("turn"))
    repeated = (F.row_number().over(same) > 1) & ~F.col("fault").eqNullSafe("blank")
    rows = rows.repartition("key").withColumn("fault", F.when(repeated, "duplicate").otherwise(F.col("fault")))
    rows = rows.sortWithinPartitions(*_in_order("key", "turn", "role", "digest"))
    out = T.StructType([T.StructField(key, turns.schema[key].dataType), *_AUDIT])
    schema = to_arrow_schema(out)
    first_letters = rows.select("key", "turn", F.substring("role", 1, 1), "fault", "present")
    return first_letters.mapInArrow(lambda batches: _batches(_audits(_rows(batches)), schema), out)


def _repaired(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The turns that the edits leave, as ``(audited row, place, role, text)``; place 0 opens each conversation."""
    audited, edits, at, place = None, "", 0, 0

    def inserted() -> Iterator[tuple]:
        nonlocal at, place, user_next
        while edits[at : at + 1] == INSERT:
            yield audited, (place := place + 1), "user" if user_next else "assistant", ""
            at, user_next = at + 1, not user_next

    user_next = True
    for audit_row, role, text in rows:
        if audit_row is not None:
            audited, edits, at, place, user_next = audit_row, audit_row["audit"], 0, 0, True
            yield audited, 0, "", ""
            yield from inserted()
            continue
        edit, at = edits[at], at + 1
        if edit != DELETE:
            if edit != KEEP:
                role = "user" if user_next else "assistant"
            place += 1
            yield audited, place, role, text
            user_next = role[:1] != "u"
        yield from inserted()


def _sorted_with_audits(turns: DataFrame, audits: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """Every conversation's audit followed by its turns, in one partition."""
    heads = audits.select(F.col(f"`{key}`").alias("key"), F.struct(*(f"`{c}`" for c in audits.columns)).alias("audited"))
    both = _turns(turns, key, turn, role, text).unionByName(heads, allowMissingColumns=True)
    both = both.withColumn("is_turn", F.col("audited").isNull()).repartition("key")
    return both.sortWithinPartitions(*_in_order("key", "is_turn", "turn", "role", "digest")).select("audited", "role", "text")


def repair(
    turns: DataFrame, audits: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """The turns of the repaired conversations, numbered from 1 in ``turn``; inserted ones have an empty text.

    ``audits`` is what ``audit`` found in the same ``turns``.
    """
    out = T.StructType([T.StructField(key, turns.schema[key].dataType), *T.StructType.fromDDL(f"`{turn}` long, `{role}` string, `{text}` string").fields])
    schema = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(((found[key], *row) for found, *row in _repaired(_rows(batches)) if row[0]), schema)

    return _sorted_with_audits(turns, audits, key, turn, role, text).mapInArrow(run, out)


def with_digests(
    turns: DataFrame, audits: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """``audits`` with ``repaired_sha256``, the digest of the repaired turns as lines ``role:text``."""
    out = T.StructType([*audits.schema.fields, T.StructField("repaired_sha256", T.StringType())])
    schema = to_arrow_schema(out)

    def digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        audited = digest = None
        for found, place, role, text in _repaired(rows):
            if not place:
                if audited:
                    yield (*audited.values(), digest.hexdigest())
                audited, digest = found, sha256()
            else:
                digest.update(f"{'' if place == 1 else chr(10)}{role}:{text}".encode())
        if audited:
            yield (*audited.values(), digest.hexdigest())

    return _sorted_with_audits(turns, audits, key, turn, role, text).mapInArrow(lambda b: _batches(digests(_rows(b)), schema), out)
