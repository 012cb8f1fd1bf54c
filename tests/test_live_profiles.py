"""Profiles from export files as they arrive, and the log of what each export day changed."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from basketry.operators import order_csv, profile_store, profiles
from basketry.plans import incremental, streams
from basketry.sources import tables
from basketry.streaming import live_profiles, order_ingest

from .conftest import rows_of

HEADER = "order_id,user_id,product_id,quantity,order_date"


@pytest.fixture
def shop(spark, tmp_path):
    """A small shop with two export files, made up for the test: ``(users, products, order lines, folder of exports)``."""
    users = spark.createDataFrame([("u1", "A", 30, "X"), ("u2", "B", 40, "Y"), ("u3", "C", 50, None)], "user_id string, name string, age int, city string")
    products = spark.createDataFrame([("p1", "P", "Books", 2.5), ("p2", "Q", "Toys", 10.0)], "product_id string, product_name string, category string, price float")
    lines = [("o0", "u1", "p1", 1, dt.date(2023, 1, 1))]
    lines = spark.createDataFrame(lines, "order_id string, user_id string, product_id string, quantity int, order_date date")
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(f"{HEADER}\no1,u1,p2,2,2023-01-02\nbroken\no1,u1,p2,2,2023-01-02\n")
    (tmp_path / "in" / "b.csv").write_text(f"{HEADER}\nonly broken\n")
    return users, products, lines, tmp_path / "in"


def run(spark, shop, tmp_path):
    *tables_, folder = shop
    files = order_ingest.raw_file_stream(spark, str(folder), files_per_batch=2)
    live_profiles.run_live_profiles(files, *tables_, f"{tmp_path}/out", f"{tmp_path}/checkpoint")


def check_tables_agree(spark, shop, out):
    """The profiles are those of the first lines and the order lines table, and each file is in both tables or in neither."""
    users, products, lines, _ = shop
    valid, failed = live_profiles.order_lines(spark, out), live_profiles.quarantine(spark, out)
    expected = profiles.user_profiles(users, products, lines.unionByName(valid.select(*order_csv.ORDER_FIELDS)))
    assert rows_of(live_profiles.current(spark, out)) == rows_of(expected)
    return valid.count(), failed.count()


def test_a_crash_between_any_two_writes_loses_and_doubles_nothing(spark, shop, tmp_path, monkeypatch):
    write, out = DataFrameWriter.parquet, f"{tmp_path}/out"
    users, products, lines, _ = shop
    profile_store.initialize(spark, f"{out}/profiles", users, products, lines)
    crashes = 0
    while True:
        left = crashes

        def dies(self, path, *args, **kwargs):
            nonlocal left
            if not left:
                raise RuntimeError("made up for the test: the job is lost here")
            left -= 1
            return write(self, path, *args, **kwargs)

        monkeypatch.setattr(DataFrameWriter, "parquet", dies)
        try:
            run(spark, shop, tmp_path)
            break
        except StreamingQueryException:
            crashes += 1
            monkeypatch.setattr(DataFrameWriter, "parquet", write)
            assert check_tables_agree(spark, shop, out) == (0, 0)
    monkeypatch.setattr(DataFrameWriter, "parquet", write)
    assert crashes >= 5
    assert check_tables_agree(spark, shop, out) == (2, 2)


def test_new_files_are_taken_in_once(spark, shop, tmp_path):
    run(spark, shop, tmp_path)
    assert check_tables_agree(spark, shop, f"{tmp_path}/out") == (2, 2)
    before = rows_of(live_profiles.current(spark, f"{tmp_path}/out"))
    run(spark, shop, tmp_path)
    assert rows_of(live_profiles.current(spark, f"{tmp_path}/out")) == before
    (shop[-1] / "c.csv").write_text(f"{HEADER}\r\no2,u3,p1,3,2022-05-05\r\no3,unknown,p1,1,2023-01-01")
    run(spark, shop, tmp_path)
    assert check_tables_agree(spark, shop, f"{tmp_path}/out") == (4, 2)


def test_job_equals_profiles_over_all_lines(spark, odd_dir, tmp_path):
    raw = tables.read_order_csv(spark, odd_dir).orderBy("file_path", "line_no").collect()
    texts = {}
    for row in raw:
        texts.setdefault(row.file_path, []).append(row.line)
    waves = sorted(texts)[::2], sorted(texts)[1::2]
    for wave in waves:
        for name in wave:
            path = tmp_path / "in" / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes("\n".join(texts[name]).encode())
        got = streams.live_profiles_from_exports(spark, odd_dir, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    valid = order_csv.valid(order_csv.checked_lines(tables.read_order_csv(spark, odd_dir).dropDuplicates(["file_path", "line_no"])))
    lines = tables.read_order_lines(spark, odd_dir).unionByName(valid.select(*order_csv.ORDER_FIELDS))
    assert rows_of(got) == rows_of(profiles.user_profiles(tables.read_users(spark, odd_dir), tables.read_products(spark, odd_dir), lines))


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_change_log_is_a_chain(spark, request, folder, tmp_path):
    data_dir = request.getfixturevalue(folder)
    store = f"{tmp_path}/store"
    rows = incremental.user_profile_incremental_touched(spark, data_dir, store).collect()
    assert len({(r.export_day, r.user_id) for r in rows}) == len(rows)
    lines = tables.read_order_lines(spark, data_dir)
    users, products = tables.read_users(spark, data_dir), tables.read_products(spark, data_dir)

    def totals(found):
        return {r.user_id: (r.total_orders, r.total_spent) for r in found.select("user_id", "total_orders", "total_spent").collect()}

    now = totals(profiles.user_profiles(users, products, lines))
    for r in sorted(rows, key=lambda r: r.export_day or dt.date.max):
        assert now[r.user_id] == (r.total_orders_before, r.total_spent_before)
        now[r.user_id] = r.total_orders, r.total_spent
    assert now == totals(profile_store.current(spark, store))
    parsed = order_csv.parse_order_lines(tables.read_order_csv(spark, data_dir))
    day = F.to_date(F.regexp_extract("file_path", "dt=([0-9-]{10})/", 1))
    counts = parsed.join(users.select("user_id").distinct(), "user_id").groupBy(day.alias("day"), "user_id").count()
    assert {(r.export_day, r.user_id, r.new_lines) for r in rows} == {tuple(r) for r in counts.collect()}
    assert incremental.user_profile_incremental_touched(spark, data_dir, store).count() == len(rows)
