"""Pages written as web archives and read back."""

import gzip
import hashlib
import os
from base64 import b32encode

import pytest

from basketry.llm.queries import archived_pages
from basketry.llm.warc import read_archives, write_archives

MARK = "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"

#: Made up for the test: nothing, marks between records within pages, framing as text, odd letters, and long pages.
PAGES = [
    None,
    "",
    "<p>short</p>",
    MARK,
    MARK * 500,
    "WARC/1." * 3000,
    "0\r\n\r\nWARC-Segment-Number: 2\r\n",
    "é\U0001f600" * 9000,
    "\r\n" * 9000,
    "x" * 40_000,
]


def digest(text):
    return b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def page_rows(spark, texts, parts=3):
    rows = [(i, f"http://a.example/{i}\r\n x", t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "page_id long, url string, html string").repartition(parts)


@pytest.mark.parametrize("segment_bytes", [7, 1000, 16_384])
def test_pages_come_back(spark, tmp_path, segment_bytes):
    texts = PAGES if segment_bytes > 100 else [t if t is None else t[:200] for t in PAGES]
    write_archives(page_rows(spark, texts), f"{tmp_path}/out", segment_bytes=segment_bytes, revisit_bytes=1)
    rows = read_archives(spark, f"{tmp_path}/out").collect()
    assert {int(r.key): bytes(r.payload).decode() for r in rows} == {i: t or "" for i, t in enumerate(texts)}
    assert all(r.intact and r.record_type == "response" and r.payload_digest == digest(texts[int(r.key)]) for r in rows)
    assert {r.url for r in rows} == {f"http://a.example/{i} x" for i in range(len(texts))}


@pytest.mark.parametrize("text", ["WARC/1.1\r\n", "\r\nWARC/1.1\r\n", "x\r\nWARC/1.", "\r\n\r\nWARC/1.\r\nWARC/1."])
def test_pages_that_begin_like_records(spark, tmp_path, text):
    texts = [text, "x" * 4095 + text, "x" * 4094 + text, text * 2]
    write_archives(page_rows(spark, texts, 1), f"{tmp_path}/out")
    rows = read_archives(spark, f"{tmp_path}/out").collect()
    assert sorted(bytes(r.payload).decode() for r in rows) == sorted(texts) and all(r.intact for r in rows)


def test_records_are_found_wherever_a_read_buffer_ends(spark, tmp_path):
    """Buffers of 64 KB end at every place between two records, whose blocks end with line ends themselves."""
    os.mkdir(f"{tmp_path}/archives")
    head = b"WARC/1.1\r\nWARC-Record-ID: <%d>\r\nWARC-Type: resource\r\nContent-Length: %05d\r\n\r\n"
    for shift in range(16):
        size = 65_536 + 8 - shift - len(head % (1, 0)) - 4
        block = b"x" * (size - 4) + b"\r\n\r\n"
        with open(f"{tmp_path}/archives/{shift}.warc", "wb") as file:
            file.write(head % (1, size) + block + b"\r\n\r\n" + head % (2, 6) + b"second\r\n\r\n")
    rows = read_archives(spark, f"{tmp_path}/archives").collect()
    assert sorted(r.record_id for r in rows) == ["<1>"] * 16 + ["<2>"] * 16 and all(r.intact for r in rows)


def test_equal_pages_are_revisits(spark, tmp_path):
    pages = page_rows(spark, ["a", "b", "a", "a", None, ""])
    odd = spark.createDataFrame([(None, None, "a"), (3, None, "a"), (None, None, "only")], pages.schema)
    write_archives(pages.union(odd), f"{tmp_path}/out")
    rows = read_archives(spark, f"{tmp_path}/out").collect()
    assert len(rows) == 9
    kept = {bytes(r.payload): r for r in rows if r.record_type == "response"}
    assert {text: r.key for text, r in kept.items()} == {b"a": "3", b"b": "1", b"": "5", b"only": None}
    revisits = [r for r in rows if r.record_type == "revisit"]
    assert {(r.payload, r.refers_to) for r in revisits if r.payload_digest == digest("a")} == {(None, kept[b"a"].record_id)}
    assert len({r.record_id for r in rows}) == 9


def test_missing_and_changed_parts_are_told(spark, tmp_path):
    write_archives(page_rows(spark, ["x" * 3000, "y" * 3000, "short"], 1), f"{tmp_path}/out", segment_bytes=1000)
    (name,) = (f for f in os.listdir(f"{tmp_path}/out") if f.endswith(".txt"))
    with open(f"{tmp_path}/out/{name}", "rb") as file:
        records = file.read().split(b"\r\n\r\nWARC/1.1")
    lost = next(i for i, r in enumerate(records) if b"Segment-Number: 2" in r and b"xxx" in r)
    del records[lost]
    changed = b"\r\n\r\nWARC/1.1".join(records).replace(b"short", b"other")
    os.mkdir(f"{tmp_path}/changed")
    with gzip.open(f"{tmp_path}/changed/a.warc.gz", "wb") as file:
        file.write(changed)
    rows = {r.key: r for r in read_archives(spark, f"{tmp_path}/changed").collect()}
    assert {key: r.intact for key, r in rows.items()} == {"0": False, "1": True, "2": False}
    assert rows["0"].payload is None and bytes(rows["1"].payload) == b"y" * 3000


def test_empty_table(spark, tmp_path):
    write_archives(page_rows(spark, ["a"]).limit(0), f"{tmp_path}/out")
    assert read_archives(spark, f"{tmp_path}/out").count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_all_pages(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").collect()
    largest = {}
    for page in pages:
        largest[digest(page.html)] = max(largest.get(digest(page.html), -1), page.page_id)
    rows = archived_pages(spark, data_dir).collect()
    expected = {
        (p.page_id, len((p.html or "").encode()), (d := digest(p.html)), "response", None)
        if largest[digest(p.html)] == p.page_id
        else (p.page_id, len((p.html or "").encode()), (d := digest(p.html)), "revisit", largest[d])
        for p in pages
    }
    assert {tuple(r) for r in rows} == expected and len(rows) == len(pages)
