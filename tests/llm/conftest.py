"""Documents that hold the cases every operator must answer."""

import pytest

#: Made up for the tests: no text, no words, one word, odd spaces and letters, a long text, repeats.
TEXTS = [
    None,
    "",
    " \t\n",
    "word",
    "...!!! ###",
    "Two words",
    "tab\tand\x0bother\x0cspaces\r\nhere",
    " no-break em space 中文 İstanbul \U0001f600",
    "the quick brown fox jumps over the lazy dog " * 3000,
    "the quick brown fox jumps over the lazy dog",
    "the quick brown fox jumps over the lazy dog",
    "A\x00B \x1c separators \x85 inside",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """``TEXTS`` in two partitions, with a null key, a repeated row and columns named like results."""
    rows = [(i, t, None if i == 3 else "en", "s", len(t or ""), "x", "y") for i, t in enumerate(TEXTS)]
    rows += [rows[5], (None, "a row without a key", None, None, None, None, None)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, n_words string, score string"
    return spark.createDataFrame(rows, schema).repartition(2)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
