"""Web archives (WARC 1.1): writing pages as records, and reading the records back.

Writing: a page is a ``response`` record with its payload in chunked transfer framing. Of
pages with equal payloads only one is; the others are ``revisit`` records that refer to it.
A record longer than a segment is written in parts, the later ones as ``continuation`` records.

Reading: files are split at the marks between records, so that many tasks share a file. Parts
are grouped by the identifier of the record they belong to, put in order and checked against
its total length; then the framing is taken off.
"""

from __future__ import annotations

from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from basketry.llm.rows import numbered
from basketry.operators.joins import bounded
from basketry.sources.storage import cut_lineage

SEGMENT_BYTES = 16_384
_CHUNK_BYTES = 4_096

_END = b"\r\n\r\n"
_VERSION = b"WARC/1."

#: Where files are split: the last line end before a record, and the record's beginning. No part of it is
#: like its own beginning, so it is found wherever a read buffer ends, also behind further line ends.
_MARK = b"\r\n" + _VERSION

_SEGMENT_FIELD = "WARC-Segment-Number"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"

#: Records handed on at once.
_ROWS = 200


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == _ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for first in range(0, batch.num_rows, _ROWS):
            yield from zip(*(column.to_pylist() for column in batch.slice(first, _ROWS).columns))


def _chunked(payload: bytes) -> Iterator[bytes]:
    """Chunked framing. A mark that the payload would give behind a chunk's line of size is broken up by a chunk's end."""
    start = 0
    while start < len(payload):
        end = min(start + _CHUNK_BYTES, len(payload))
        mark = (b"\r\n" + payload[start:end]).find(_MARK)
        if mark >= 0:
            # The chunk ends with the first letter of the version.
            end = start + mark + 1
        yield b"%x\r\n%b\r\n" % (end - start, payload[start:end])
        start = end
    yield b"0" + _END


def _segments(block: bytes, size: int) -> Iterator[bytes]:
    """Parts of about ``size``, none of which gives a mark behind a line end."""
    start = 0
    while start < len(block):
        end = start + size
        end += block.startswith(_VERSION, end)
        yield block[start:end]
        start = end


def _record(fields: dict[str, str | None], block: bytes) -> bytes:
    """A record without its end, which the files have as line separator."""
    fields["Content-Length"] = str(len(block))
    named = (f"{name}: {' '.join(value.split())}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + "".join(named).encode() + b"\r\n" + block


def _records_of(row: tuple, date: str, size: int) -> Iterator[bytes]:
    name, key, url, refers_to, digest, payload = row
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<urn:uuid:{name}>",
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": "sha1:" + b32encode(bytes.fromhex(digest)).decode(),
        "X-Source-Key": key,
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to:
        yield _record(fields | {"WARC-Refers-To": f"<urn:uuid:{refers_to}>", "WARC-Profile": _PROFILE}, _HTTP.encode() + b"\r\n")
        return
    block = _HTTP.encode() + b"Transfer-Encoding: chunked\r\n\r\n" + b"".join(_chunked(payload))
    if len(block) <= size:
        yield _record(fields, block)
        return
    parts = list(_segments(block, size))
    for number, part in enumerate(parts, 1):
        if number > 1:
            origin = fields["WARC-Record-ID"] if number == 2 else fields["WARC-Segment-Origin-ID"]
            fields = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": f"<urn:uuid:{name}#{number}>",
                "WARC-Date": date,
                "WARC-Segment-Origin-ID": origin,
                "WARC-Segment-Total-Length": str(len(block)) if number == len(parts) else None,
            }
        yield _record(fields | {_SEGMENT_FIELD: str(number)}, part)


def write_archives(
    pages: DataFrame,
    folder: str,
    key: str = "page_id",
    url: str = "url",
    payload: str = "html",
    revisit_bytes: int = 0,
    segment_bytes: int = SEGMENT_BYTES,
    fetched_at: datetime | None = None,
) -> None:
    """Write a record for each page to new archives in ``folder``, which must not exist yet.

    Of pages with equal payloads of at least ``revisit_bytes``, the one with the largest key is
    the response (nulls are smallest, and of equal keys one row is chosen). Null payloads are
    empty. Every row has a record of its own, also where key and payload are repeated.
    """
    date = (fetched_at or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    place = F.md5(F.concat_ws(":", "_row.file", "_row.row"))
    body = F.coalesce(F.col(f"`{payload}`").cast("binary"), F.lit(b""))
    rows = numbered(pages).select(
        F.regexp_replace(place, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5").alias("name"),
        F.col(f"`{key}`").alias("key"),
        F.col(f"`{url}`").cast("string").alias("url"),
        F.sha1(body).alias("digest"),
        body.alias("payload"),
    )
    largest = F.max(F.struct("key", "name"))["name"].alias("response")
    repeated = rows.where(F.octet_length("payload") >= revisit_bytes).groupBy("digest").agg(largest, F.count(F.lit(1)).alias("rows"))
    repeated = cut_lineage(repeated.where("rows > 1").select("digest", "response"))
    refers_to = F.when(F.col("response") != F.col("name"), F.col("response"))
    rows = rows.join(bounded(repeated), "digest", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = ((record,) for row in _rows(batches) for record in _records_of(row, date, segment_bytes))
        return _batches(records, pa.schema([("record", pa.binary())]))

    records = rows.select("name", F.col("key").cast("string"), "url", refers_to, "digest", "payload").mapInArrow(run, "record binary")
    records.select(F.col("record").cast("string")).write.option("lineSep", _END.decode()).text(folder)


def _parsed(piece: bytes) -> tuple[dict[str, str], bytes]:
    """The fields, by lower-case name, and the block of a record as it stands between two marks."""
    head, _, rest = piece.partition(_END)
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    size = int(fields["content-length"])
    if len(rest) < size or rest[size:].strip(b"\r\n"):
        raise ValueError(f"record {fields.get('warc-record-id')} has {len(rest)} bytes instead of {size}")
    return fields, rest[:size]


def _payload(block: bytes) -> bytes:
    """The body of an HTTP message without its chunked framing; a body that isn't framed as its header says stays as it is."""
    head, _, body = block.partition(_END)
    if b"transfer-encoding: chunked" not in head.lower():
        return body
    data, at = [], 0
    while True:
        line = body.find(b"\r\n", at)
        try:
            size = int(body[at:line].partition(b";")[0], 16)
        except ValueError:
            return body
        if line < 0 or line + 2 + size > len(body):
            return body
        if not size:
            return b"".join(data)
        data.append(body[line + 2 : line + 2 + size])
        at = line + 2 + size + 2


def _result(fields: dict[str, str], block: bytes | None) -> tuple:
    kind, claimed = fields.get("warc-type"), fields.get("warc-payload-digest")
    payload = None
    if block is not None and kind != "revisit":
        payload = _payload(block) if fields.get("content-type", "").startswith("application/http") else block
    digest = None if payload is None else "sha1:" + b32encode(sha1(payload).digest()).decode()
    intact = block is not None and (digest is None or claimed in (None, digest))
    names = ("warc-record-id", "warc-type", "x-source-key", "warc-target-uri", "warc-refers-to")
    return (*map(fields.get, names), payload, (digest or claimed or "").removeprefix("sha1:") or None, intact)


def _assembled(parts: list[dict]) -> tuple:
    """A record from its parts in order; without a block if any is missing."""
    fields = dict(parts[0]["fields"])
    block = b"".join(part["block"] for part in parts)
    numbers = [part["number"] for part in parts]
    total = dict(parts[-1]["fields"]).get("warc-segment-total-length")
    whole = numbers == [1] and "warc-segment-number" not in fields or numbers == [*range(1, len(parts) + 1)] and total == str(len(block))
    return _result(fields, block if whole else None)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archives in ``folder``, plain or gzipped, each in one row.

    ``payload`` is what the server sent, without framing; null for revisits. ``payload_digest``
    is its SHA-1 in base32, or the stated one for revisits. ``intact`` is false, instead of an
    error, where the payload doesn't match its stated digest, or parts are missing; then the
    payload is null. ``key`` is the source key of pages written by ``write_archives``. A record
    with a line in its block that begins like a record, with ``WARC/1.``, raises an error; archives
    written here have none. One task holds a whole payload.
    """
    pieces = spark.read.option("lineSep", _MARK.decode()).text(folder).where("value != ''")
    out = T.StructType(
        [T.StructField(name, T.StringType()) for name in ("record_id", "record_type", "key", "url", "refers_to")]
        + [T.StructField("payload", T.BinaryType()), T.StructField("payload_digest", T.StringType()), T.StructField("intact", T.BooleanType())]
    )
    schema = to_arrow_schema(out)
    part = T.StructType.fromDDL("origin string, number int, fields map<string, string>, block binary")
    part_schema = to_arrow_schema(part)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches((_result(*_parsed(piece)) for (piece,) in _rows(batches)), schema)

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (_parsed(piece) for (piece,) in _rows(batches))
        named = (
            (f.get("warc-segment-origin-id", f.get("warc-record-id")), int(f.get("warc-segment-number", 1)), list(f.items()), block)
            for f, block in found
        )
        return _batches(named, part_schema)

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches((_assembled(row) for (row,) in _rows(batches)), schema)

    # Most records come in one part and need no shuffle. Those that merely mention the field go the longer way.
    in_parts = F.contains("value", F.lit(_SEGMENT_FIELD))
    value = F.col("value").cast("binary")
    segments = pieces.where(in_parts).select(value).mapInArrow(parts, part)
    grouped = segments.groupBy("origin").agg(F.collect_list(F.struct("number", "fields", "block")).alias("parts"))
    ordered = grouped.select(F.array_sort("parts", lambda a, b: a["number"] - b["number"]).alias("parts"))
    return pieces.where(~in_parts).select(value).mapInArrow(whole, out).unionByName(ordered.mapInArrow(assemble, out))
