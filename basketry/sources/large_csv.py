"""Reading CSV files in parallel although quoted fields may hold line breaks.

Whether a line break ends a record depends on all the quotes before it. So the quotes of each
range of a file are counted first, by many tasks; the counts before a range tell whether it
begins inside a quoted field. Then all ranges are cut into records side by side, and the few
records that span several ranges are put together. The result does not depend on where the
ranges begin, even inside a text that itself looks like records.

The file is read three times: for the quotes, for the pieces at the ranges' ends and for the
records. Only those pieces and a few numbers for each range are stored or sent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.sources import csv
from basketry.sources.storage import cut_lineage

#: Records handed on at once, and bytes after which fewer are.
_ROWS, _BYTES = 2_000, 1 << 24


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line with its ``file`` and the place in it where the line's ``range`` begins."""
    raw = spark.read.option("lineSep", "\n").text(path)
    file, start = F.xxhash64("_metadata.file_path"), F.col("_metadata.file_block_start")
    return raw.select(file.alias("file"), start.alias("range"), F.col("value").cast("binary").alias("line"))


def _by_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices of lines of one range each. A range's lines come together and in the order of the file."""
    for batch in batches:
        keys = np.stack([batch.column(i).to_numpy() for i in (0, 1)])
        cuts = np.flatnonzero(np.any(keys[:, 1:] != keys[:, :-1], axis=0)) + 1
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            if end > start:
                yield batch.slice(start, end - start)


def _quotes_before(lines: pa.Array) -> np.ndarray:
    """The number of quotes before each line, and at last that of all."""
    return np.concatenate([[0], np.cumsum(pc.count_substring(lines, '"').to_numpy(zero_copy_only=False), dtype=np.int64)])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each range its quotes, and whether a record begins in it even if it begins inside quotes."""
    found: dict[tuple[int, int], tuple[int, bool]] = {}
    for lines in _by_range(batches):
        key = lines.column(0)[0].as_py(), lines.column(1)[0].as_py()
        quotes, begins = found.get(key, (0, False))
        counts = quotes + _quotes_before(lines.column(2))
        found[key] = int(counts[-1]), begins or bool(np.any(counts[:-1] % 2))
    columns = zip(*((*key, *values) for key, values in found.items())) if found else [()] * 4
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _COUNTS.types)], schema=_COUNTS)


_COUNTS = pa.schema([("file", pa.int64()), ("range", pa.int64()), ("quotes", pa.int64()), ("begins", pa.bool_())])
_RECORDS = pa.schema([("file", pa.int64()), ("owner", pa.int64()), ("range", pa.int64()), ("first", pa.bool_()), ("record", pa.binary())])
_RECORDS_DDL = "file long, owner long, range long, first boolean, record binary"


def _records(batches: Iterator[pa.RecordBatch], whole: bool) -> Iterator[tuple]:
    """The records that lie in one range, or, if not ``whole``, the pieces of all others.

    ``owner`` is the range in which the record begins, and ``first`` marks the first record of a file.
    """
    key = owner = None
    held: list[bytes] = []
    first, quotes = False, 0
    for lines in _by_range(batches):
        here = lines.column(0)[0].as_py(), lines.column(1)[0].as_py()
        if here != key:
            if held and not whole:
                yield key[0], owner, key[1], first, b"\n".join(held)
            key, held, quotes = here, [], lines.column(3)[0].as_py()
            if quotes is None:
                raise ValueError("the file was split in another way than before; set spark.sql.files.minPartitionNum")
            owner, first = (lines.column(4)[0].as_py(), False) if quotes % 2 else (here[1], here[1] == 0)
        counts = quotes + _quotes_before(lines.column(2))
        quotes, texts, start = int(counts[-1]), lines.column(2), 0
        # A record ends with every line up to which the quotes are even.
        for end in (np.flatnonzero(counts[1:] % 2 == 0) + 1).tolist():
            if whole == (owner == here[1]):
                yield here[0], owner, here[1], first, b"\n".join([*held, *texts[start:end].to_pylist()])
            held, owner, first, start = [], here[1], False, end
        held += texts[start:].to_pylist()
    if held and not whole:
        yield key[0], owner, key[1], first, b"\n".join(held)


def _batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    size = 0
    for row in rows:
        held.append(row)
        size += len(row[-1])
        if len(held) == _ROWS or size > _BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), _RECORDS.types)], schema=_RECORDS)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), _RECORDS.types)], schema=_RECORDS)


def read_large_csv(spark: SparkSession, path: str, schema: T.StructType, options: dict[str, str] | None = None) -> DataFrame:
    """Reads CSV files with a header like ``csv.read_csv``, each by as many tasks as it has ranges.

    A record ends at a line feed outside quotes; a carriage return before it is left out.
    ``options`` are further options of Spark's CSV reader, such as time formats. One record
    must fit a task. Quotes are counted everywhere, so a field that holds one must be quoted.
    """
    lines = _lines(spark, path)
    counts = lines.mapInArrow(_counted, "file long, range long, quotes long, begins boolean")
    earlier = Window.partitionBy("file").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("quotes").over(earlier), F.lit(0))
    ranges = counts.withColumn("before", before)
    owner = F.max(F.when((F.col("before") % 2 == 0) | F.col("begins"), F.col("range"))).over(earlier)
    # Some numbers for each range of spark.sql.files.maxPartitionBytes: a few megabytes for 100 TB.
    ranges = F.broadcast(cut_lineage(ranges.select("file", "range", "before", owner.alias("owner"))))
    known = lines.join(ranges, ["file", "range"], "left").select("file", "range", "line", "before", "owner")

    pieces = cut_lineage(known.mapInArrow(lambda b: _batches(_records(b, whole=False)), _RECORDS_DDL))
    text = F.col("record").cast("string")
    parts = F.array_sort(F.collect_list(F.struct("range", text.alias("text"))))
    joined = pieces.groupBy("file", "owner").agg(F.bool_or("first").alias("first"), F.array_join(F.transform(parts, lambda p: p["text"]), "\n").alias("text"))
    whole = known.mapInArrow(lambda b: _batches(_records(b, whole=True)), _RECORDS_DDL).select("first", text.alias("text"))
    records = whole.unionByName(joined.select("first", "text")).where("not first").select(F.regexp_replace("text", r"\r\z", "").alias("text"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parsed = F.from_csv("text", fields, {k: v for k, v in csv.READ_OPTIONS.items() if k not in ("header", "enforceSchema")} | (options or {}))
    return csv.with_empty_texts(records.where("text != ''").select(parsed.alias("row")).select("row.*"), schema)
