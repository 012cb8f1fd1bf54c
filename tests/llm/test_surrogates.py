"""Surrogates keep form, identity and difference. All people and addresses here are made up."""

import re

from pyspark.sql import functions as F

from basketry.llm.surrogates import pseudonymize, surrogates


def replaced(spark, *texts, key="k"):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    return [r.text for r in pseudonymize(rows, key).orderBy("doc_id").collect()]


def test_forms_are_kept(spark):
    text = "Write to Jo.Doe7@mail.example.com or +1 (555) 555-0199, card 4000 1234 5678 9010, host 10.0.0.12."
    (new,) = replaced(spark, text)
    assert re.fullmatch(r"Write to [A-Z][a-z]\.[A-Z][a-z]{2}\d@[a-z]{4}\.[a-z]{7}\.com or \+1 \(\d{3}\) \d{3}-\d{4}, card \d{4} \d{4} \d{4} \d{4}, host [\d.]+\.", new)
    for old in ("Jo.Doe7", "mail.example", "555-0199", "4000 1234 5678 9010", "10.0.0.12"):
        assert old not in new


def test_national_phone_and_other_card_forms(spark):
    # Made-up numbers.
    private = ["(555) 123-4567", "555-123-4567", "1-555-123-4567", "555.123.4567", "030 1234567", "030/1234567", "(030) 123 45 67"]
    private += ["01 23 45 67 89", "0049 30 1234567", "8 (495) 123-45-67", "612 34 56 78", "3782 822463 10005"]
    for old, new in zip(private, replaced(spark, *(f"Call {p}." for p in private))):
        assert re.sub(r"\d", "0", new) == re.sub(r"\d", "0", f"Call {old}.") and old not in new
    plain = ["On 05.12.2023 14.30", "2023-01-05 10-20-30", "(2019) 2020", "0.25 1234", "01/12/2023 and 12 of 300", "1 000 000"]
    assert replaced(spark, *plain) == plain


def test_time_stamps_and_versions_stay(spark):
    plain = ["at 1700000000123", "order 4000000000001", "version 1.2.3.4", "section 1.999.3.4"]
    assert replaced(spark, *plain) == plain
    # Made up, with a valid checksum.
    (card, host) = replaced(spark, "378282246310005", "192.168.10.254")
    assert card != "378282246310005" and re.fullmatch(r"\d{15}", card)
    assert host != "192.168.10.254" and all(0 < int(n) < 255 for n in host.split("."))


def test_names_keep_gender_script_and_references(spark):
    first, second, third = replaced(
        spark,
        "Frau Anna Weber met Mr. Weber. Anna left; WEBER and Annabel stayed.",
        "Herr Weber, Mr Tom Weber",
        "Госпожа Анна Петрова",
    )
    given, surname = re.match(r"Frau (\w+a) (\w+) met", first).groups()
    assert first == f"Frau {given} {surname} met Mr. {surname}. {given} left; WEBER and Annabel stayed."
    assert re.fullmatch(rf"Herr {surname}, Mr \w\wo {surname}", second)
    assert re.fullmatch(r"Госпожа [А-Я][а-я]{2}а [А-Я][а-я]{6}", third) and "Петрова" not in third
    assert replaced(spark, "Frau Anna Weber", key="other") != [f"Frau {given} {surname}"]


def test_no_two_values_share_a_surrogate(spark):
    values = spark.range(700).select(F.format_string("10.0.%d.%d", F.col("id") % 10, F.floor(F.col("id") / 10)).alias("value"), F.lit("address").alias("kind"))
    rows = surrogates(values, "k").collect()
    old, new = {r["value"] for r in rows}, {r.surrogate for r in rows}
    assert len(old) == len(new) == 700 and not old & new
    digits = spark.createDataFrame([(str(i), "number") for i in range(10)], "value string, kind string")
    new = {r.surrogate for r in surrogates(digits, "k").collect()}
    assert len(new) == 10 and all(re.fullmatch(r"\d{2,}", n) for n in new)


def test_short_forms_never_run_out(spark):
    names = "Al Ed Li Jo Cy Bo Ty Oz Om Ib Ib Ig Ug Ace Aj Xi Yu Wu Ив Ян Ավ".split()
    texts = replaced(spark, *(f"Mr {name} Smith" for name in names), "Write to 李@李.example.com")
    given = dict(zip(names, (re.fullmatch(r"Mr (\w+) \w+", t)[1] for t in texts)))
    assert len(set(given.values())) == len(given) and not set(given.values()) & set(names)
    assert all(re.search("[oн]$", new) for new in given.values())
    assert "李" not in texts[-1]
    every = spark.range(10000).select(F.regexp_replace(F.format_string("%04d", "id"), "(.)(.)(.)(.)", "$1.$2.$3.$4").alias("value"), F.lit("address").alias("kind"))
    new = {r.surrogate for r in surrogates(every, "k").collect()}
    assert len(new) == 10000 and all(re.fullmatch(r"(\d{1,3}\.){3}\d{1,3}", n) for n in new)


def test_every_document(spark, medium_dir, odd_docs, no_docs):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    old = {r.doc_id: r.text for r in docs.collect()}
    rows = pseudonymize(docs, "k").collect()
    assert len(rows) == len(old)
    changed = [r for r in rows if r.n_replaced]
    assert changed and all(r.text == old[r.doc_id] for r in rows if not r.n_replaced)
    private = re.compile(r"\S+@\S+\.com|\+\d+ \(\d+\) \d+-\d+|\b\d{16}\b")
    for r in changed:
        before, after = private.findall(old[r.doc_id]), private.findall(r.text)
        assert len(before) == len(after) and not set(before) & set(after)
    odd = pseudonymize(odd_docs, "k")
    assert sorted(map(str, odd.select(odd_docs.columns[:2]).collect())) == sorted(map(str, odd_docs.select(odd_docs.columns[:2]).collect()))
    assert pseudonymize(no_docs, "k").count() == 0
