"""Secrets in made-up texts, and the base patterns against a plain search of every document."""

import random
import re
import string

from basketry.llm.queries import documents_with_secrets
from basketry.llm.secrets import find_secrets, find_spans, random_spans

# All credentials here are invented for the tests.
RANDOM = "q7Rk2ZpL9vXw4TbN8mYc3HdF"


def kinds(text):
    return [kind for kind, _, _ in find_spans(text)]


def test_known_forms():
    assert kinds("Password: hunter22") == ["assign"]
    assert kinds("password: short") == []
    assert kinds('api_key="abc_def-123" then APIKEY = zzzzzz') == ["assign", "assign"]
    assert kinds("toKen: abcdefgh, ſecret = abcdefgh") == []
    assert kinds("AKIA" + "ABCD1234" * 2) == ["access"]
    assert kinds("AKIA" + "A" * 15) == []
    assert kinds("x " + "deadbeef" * 3) == ["hex"]
    assert find_spans("é token = abcdef012345abcdef012345") == [("assign", 2, 34), ("hex", 10, 34)]


def test_random_strings_but_not_words_numbers_or_allowed_forms():
    assert find_spans(f"see {RANDOM}.") == [("entropy", 4, 4 + len(RANDOM))]
    assert kinds("Donaudampfschifffahrtsgesellschaft") == []
    assert kinds("1234567890123456789012") == []
    assert kinds("0C1D2E3F-1a2b-4c5d-8e9f-A1B2C3D4E5F6") == []
    assert kinds(f"sha512-{RANDOM}") == []
    assert kinds("https://example.org/blog/2023/05/17/how-we-moved-12-tables-in-3-days?page=2&sort=newest-first#part4") == []
    assert kinds(f"https://{RANDOM}.{RANDOM}.example.org/") == []
    assert find_spans(f"secret={RANDOM}") == [("assign", 0, 7 + len(RANDOM))]


def test_ordinary_code_has_no_secrets():
    code = """
        const row2 = document.getElementById2ForTheCurrentUser(com_example_project1_MainActivity2);
        sys.path.insert(0, "/usr/local/lib/python3/site-packages/x")
        class XMLHttpRequest2EventTargetListener(test_user_profile_incremental_2023_07_01_case3): ...
        import org/apache/commons/lang3/tuple/Pair from "node_modules/core-js2/internals/array-from"
    """
    assert find_spans(code) == []


def test_random_strings_are_seldom_taken_for_words():
    """Strings drawn for the test from letters and digits."""
    chance = random.Random(2)
    drawn = ["".join(chance.choices(string.ascii_letters + string.digits, k=32)) for _ in range(2000)]
    assert sum(bool(find_spans(text)) for text in drawn) >= 0.97 * len(drawn)


def test_secrets_in_and_after_addresses():
    for text in (
        "https://{}@host.example/r.git",
        "https://bot:{}@host.example/r.git",
        "https://hooks.example/services/T01/B02/{}",
        "https://files.example/a/report.pdf?expires=1700000000&sig={}&v=2",
        '{{"url":"https://a.example/x","k":"{}"}}',
        "(https://a.example/x),{}",
    ):
        start = text.format("\0").index("\0")
        assert find_spans(text.format(RANDOM)) == [("entropy", start, start + len(RANDOM))]


def test_random_parts_of_long_strings():
    string = "a" * 50 + RANDOM + "b" * 50
    ((start, end),) = random_spans(string)
    assert 40 < start <= 55 and 69 <= end < 85
    assert len(list(random_spans(RANDOM + "a" * 60 + RANDOM))) == 2


def test_every_document(spark, medium_dir):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{medium_dir}/documents.parquet").collect()}
    rows = documents_with_secrets(spark, medium_dir).collect()
    assert len(rows) == len(docs)
    for row in rows:
        text = docs[row.doc_id]
        assigned = re.findall(r"(?ai)(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", text)
        assert row.n_assign == sum(len(x) >= 6 for x in assigned)
        assert row.n_hex == len(re.findall(r"[0-9a-f]{24,}", text))
    assert sum(r.n_assign for r in rows)


def test_odd_rows_and_redaction(spark, odd_docs, no_docs):
    rows = find_secrets(odd_docs, mark="[secret]").collect()
    assert len(rows) == odd_docs.count()
    assert all(r.secrets == [] and r.redacted is None for r in rows)
    assert find_secrets(no_docs).count() == 0
    texts = spark.createDataFrame([(f"é token = abcdef012345abcdef012345; {RANDOM}",)], "text string")
    assert find_secrets(texts, mark="[secret]").first().redacted == "é [secret]; [secret]"
