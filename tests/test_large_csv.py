"""One CSV file read by many tasks, wherever their ranges begin."""

from __future__ import annotations

import csv as plain_csv
import io
import random

import pytest
from pyspark.sql import types as T

from basketry.sources import csv, schemas, tables
from basketry.sources.large_csv import read_large_csv
from basketry.streaming.runner import session_setting

from .conftest import rows_of

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("note", T.StringType())])


def made_up_file(rows, seed, end="\n"):
    """Texts with quotes, commas, breaks and whole records inside; null is an empty field without quotes."""
    chance = random.Random(seed)
    pieces = ["a", ",", '"', "\n", "\r\n", "\n7,fake,record\n", '"\n8,"x', " ", "é\U0001f600", "word " * 9]
    out = ["id,text,note"]
    expected = []
    for i in range(rows):
        text = chance.choice([None, "", "".join(chance.choices(pieces, k=chance.randint(1, 8)))])
        note = chance.choice([None, "plain"])
        out.append(f"{i},{'' if text is None else chr(34) + text.replace(chr(34), chr(34) * 2) + chr(34)},{note or ''}")
        expected.append((i, text, note))
    return end.join(out) + chance.choice(["", end]), expected


@pytest.mark.parametrize(("size", "end"), [(1, "\n"), (7, "\r\n"), (40, "\n"), (333, "\n"), (100_000, "\r\n")])
def test_ranges_may_begin_anywhere(spark, tmp_path, size, end):
    text, expected = made_up_file(25 if size < 40 else 200, size, end)
    (tmp_path / "one.csv").write_bytes(text.encode())
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", str(size)), session_setting(spark, "spark.sql.files.openCostInBytes", "0"):
        found = read_large_csv(spark, f"{tmp_path}/one.csv", SCHEMA)
        assert sorted(map(tuple, found.collect()), key=lambda r: r[0]) == expected
    assert len(list(plain_csv.reader(io.StringIO(text, newline="")))) == len(expected) + 1


def test_several_files_equal_the_usual_reader(spark, odd_dir, tmp_path):
    lines = tables.read_order_lines(spark, odd_dir)
    csv.write_csv(lines.repartition(3), f"{tmp_path}/orders")
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "5000"):
        found = read_large_csv(spark, f"{tmp_path}/orders", schemas.ORDER_LINES)
        assert found.rdd.getNumPartitions() > 8
        assert rows_of(found) == rows_of(csv.read_csv(spark, f"{tmp_path}/orders", schemas.ORDER_LINES)) == rows_of(lines)


def test_odd_files(spark, tmp_path):
    for name, text, expected in [
        ("empty", "", []),
        ("header", "id,text,note\n", []),
        ("short", "id,text,note\n1\n\n2,b,c,d\nx,\"y\"", [(1, None, None), (2, "b", "c"), (None, "y", None)]),
        ("open", 'id,text,note\n1,a,b\n2,"never closed\n3,c,d\n', [(1, "a", "b"), (2, "never closed\n3,c,d", None)]),
    ]:
        (tmp_path / f"{name}.csv").write_text(text)
        found = read_large_csv(spark, f"{tmp_path}/{name}.csv", SCHEMA).collect()
        assert sorted(map(tuple, found), key=lambda r: (r[0] is None, r[0])) == expected, name
