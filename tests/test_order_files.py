"""Raw order files and CSV folders: parsing against Python's csv module, exact round trips."""

from __future__ import annotations

import csv as pycsv
import datetime as dt
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from basketry.operators import ingest, order_csv
from basketry.plans import order_files, retail
from basketry.sources import csv, schemas
from basketry.sources.storage import new_work_dir

from .conftest import rows_of

INT = re.compile(r"^-?[0-9]+$")
DATE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def py_int(text):
    if text and INT.match(text):
        v = int(text)
        if -(2**31) <= v < 2**31:
            return v
    return None


def py_date(text):
    if text and DATE.match(text):
        try:
            return dt.date.fromisoformat(text)
        except ValueError:
            return None
    return None


def py_check(file_path, line_no, line):
    """Brute-force parse of one raw line; None for header and empty lines."""
    text = line[:-1] if line.endswith("\r") else line
    if line_no == 1 or text == "":
        return None
    fields = next(pycsv.reader([text]))
    def get(i):
        return (fields[i] or None) if i < len(fields) else None

    parsed = (file_path, line_no, get(0), get(1), get(2), py_int(get(3)), py_date(get(4)))
    if len(fields) != 5:
        reason = "field_count"
    elif None in parsed[2:5]:
        reason = "missing_key"
    elif parsed[5] is None:
        reason = "bad_quantity"
    elif parsed[6] is None:
        reason = "bad_date"
    else:
        reason = None
    return parsed, reason


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_parse_and_quarantine_match_python(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    raw = spark.read.parquet(f"{data_dir}/order_csv.parquet").collect()
    parsed, failing = Counter(), Counter()
    for r in raw:
        out = py_check(r.file_path, r.line_no, r.line)
        if out is None:
            continue
        parsed[out[0]] += 1
        if out[1] is not None:
            failing[(r.file_path, r.line_no, r.line, out[1])] += 1
    assert rows_of(order_files.order_csv_parse(spark, data_dir)) == parsed
    assert rows_of(order_files.order_csv_quarantine(spark, data_dir)) == failing


def test_parser_edge_lines(spark):
    # Made-up export lines covering quoting, padding and malformed values.
    lines = [
        "order_id,user_id,product_id,quantity,order_date",
        'o1,"u,1",p1,"3",2023-01-02\r',
        'o2,"say ""hi""", P2 ,007,2024-02-29',
        "o3,u3,p3,-2147483648,2023-02-30",
        "o4,u4,p4,2147483648,2023-01-01",
        "",
        "#### truncated ####",
        "o6,u6,p6,3.0,2023-01-01 10:00:00",
        "o7,,p7,1,2023-01-01,extra",
        "o8,u8,p8,1",
        ",u9,p9,1,2023-01-01",
    ]
    raw = spark.createDataFrame(
        [("f.csv", i + 1, line) for i, line in enumerate(lines)], "file_path string, line_no int, line string"
    )
    checked = {r.line_no: r for r in order_csv.checked_lines(raw).collect()}
    assert sorted(checked) == [2, 3, 4, 5, 7, 8, 9, 10, 11]
    assert (checked[2].user_id, checked[2].quantity, checked[2].reason) == ("u,1", 3, None)
    assert checked[3].user_id == 'say "hi"' and checked[3].product_id == " P2 "
    assert checked[3].quantity == 7 and checked[3].order_date == dt.date(2024, 2, 29)
    assert checked[4].quantity == -(2**31) and checked[4].reason == "bad_date"
    assert checked[5].quantity is None and checked[5].reason == "bad_quantity"
    assert checked[7].reason == "field_count" and checked[7].order_id == "#### truncated ####"
    assert checked[8].reason == "bad_quantity" and checked[8].order_date is None
    assert checked[9].reason == "field_count" and checked[9].user_id is None
    assert checked[10].reason == "field_count" and checked[10].order_date is None
    assert checked[11].reason == "missing_key" and checked[11].order_id is None
    assert checked[11].user_id == "u9" and checked[11].quantity == 1


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_csv_round_trip_loses_nothing(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    original = spark.read.parquet(f"{data_dir}/order_lines.parquet")
    assert rows_of(order_files.csv_round_trip(spark, data_dir)) == rows_of(original)


def test_profile_export_reads_back_equal(spark, odd_dir):
    target = new_work_dir(spark, "export-test")
    expected = rows_of(retail.user_profile(spark, odd_dir))
    assert rows_of(order_files.user_profile_export(spark, odd_dir, output=target)) == expected
    assert rows_of(order_files.user_profile_export(spark, odd_dir, output=target)) == expected


def test_tricky_strings_survive_csv(spark):
    # Made-up names exercising quotes, commas, padding, line breaks and empty strings.
    rows = [("u1", ' "quoted", name ', 1, "  lead"), ("u2", "", None, None), ("u3", "a\nb", 3, "Zürich")]
    df = spark.createDataFrame(rows, schemas.USERS)
    target = new_work_dir(spark, "csv-test")
    csv.write_csv(df, target)
    assert rows_of(csv.read_csv(spark, target, schemas.USERS)) == rows_of(df)


def test_ingest_twice_adds_lines_once(spark, small_dir):
    table_dir = new_work_dir(spark, "ingest-test")
    raw = spark.read.parquet(f"{small_dir}/order_csv.parquet")
    first = ingest.ingest_run(spark, raw, table_dir)
    second = ingest.ingest_run(spark, raw, table_dir)
    assert first is not None and second is None
    base = spark.read.parquet(f"{small_dir}/order_lines.parquet")
    result = ingest.order_lines_after_ingest(base, spark, table_dir)
    valid = order_csv.valid(order_csv.checked_lines(raw))
    assert result.count() == base.count() + valid.count()
    assert ingest.quarantined_lines(spark, table_dir).count() == order_csv.quarantine(
        order_csv.checked_lines(raw)
    ).count()


def test_open_quotes_and_doubled_carriage_returns(spark):
    # Made-up lines: a quote that is never closed, two carriage returns, one inside a quoted number.
    lines = ["header", '"o1,u1,p1,3,2023-01-02', "o2,u2,p2,3,2023-01-02\r\r", 'o3,u3,p3,"3\r",2023-01-02', "o4,u4,p4,3,2023-01-02\r"]
    raw = spark.createDataFrame([("f.csv", i + 1, x) for i, x in enumerate(lines)], "file_path string, line_no int, line string")
    reasons = {r.line_no: r.reason for r in order_csv.checked_lines(raw).collect()}
    assert reasons == {2: "field_count", 3: "bad_date", 4: "bad_quantity", 5: None}


def test_lines_by_export_day(spark, odd_dir):
    rows = order_files.order_lines_by_export_day(spark, odd_dir).collect()
    raw = spark.read.parquet(f"{odd_dir}/order_csv.parquet").collect()
    checks = [(r.file_path, py_check(r.file_path, r.line_no, r.line)) for r in raw]
    lines = Counter(path for path, out in checks if out)
    failing = Counter(path for path, out in checks if out and out[1])
    assert {(r.file_path, r.lines, r.valid, r.quarantined) for r in rows} == {
        (path, lines[path], lines[path] - failing[path], failing[path]) for path in {r.file_path for r in raw}
    }
    assert all(f"dt={r.export_day}/" in r.file_path for r in rows)
    made_up = spark.createDataFrame([("a/dt=2023-02-30/x", 1, "h"), ("xdt=2023-02-01/x", 1, "h")], "file_path string, line_no int, line string")
    assert [tuple(r)[:1] + tuple(r)[2:] for r in order_csv.lines_by_export_day(made_up).collect()] == [(None, 0, 0, 0)] * 2


def test_csv_files_do_not_grow_with_the_table(spark, tmp_path):
    lines = spark.range(95).select(F.col("id").cast("string").alias("user_id"), F.lit("n").alias("name"), F.lit(1).alias("age"), F.lit("c").alias("city"))
    csv.write_csv(lines.coalesce(1), f"{tmp_path}/users", rows_per_file=10)
    assert sum(path.suffix == ".csv" for path in (tmp_path / "users").iterdir()) == 10
    assert rows_of(csv.read_csv(spark, f"{tmp_path}/users", schemas.USERS)) == rows_of(lines)
