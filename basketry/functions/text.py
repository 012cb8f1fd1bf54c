"""Splitting and normalizing text with built-in Spark expressions.

Two token rules exist side by side:

* exact tokens split at runs of the six ASCII whitespace characters and keep the
  token as written (case and punctuation);
* normalized words split at runs of Unicode whitespace, lower-case the token with
  full Unicode rules (Java's, which agree with Python's ``str.lower``) and trim
  ``.,!?`` from both ends.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of the six ASCII whitespace characters: tab, LF, VT, FF, CR and space.
ASCII_WHITESPACE = r"[\t-\r ]+"

# The Unicode whitespace set, as a character-class body: U+0009-U+000D,
# U+001C-U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F,
# U+205F and U+3000.
UNICODE_WHITESPACE_CHARS = (
    r"\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
)
UNICODE_WHITESPACE = "[" + UNICODE_WHITESPACE_CHARS + "]+"

# Line breaks: CR LF as one break, and each of LF, VT, FF, CR, U+001C-U+001E,
# U+0085, U+2028 and U+2029.
LINE_BREAK = r"\r\n|[\n-\r\x1c-\x1e\x{85}\x{2028}\x{2029}]"

# Characters removed from both ends of a normalized word.
END_PUNCTUATION = ".,!?"


def as_column(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_ascii(text: str | Column) -> Column:
    """Pieces of ``text`` between ASCII whitespace runs; may hold empty strings at the ends."""
    return F.split(as_column(text), ASCII_WHITESPACE)


def split_unicode(text: str | Column) -> Column:
    """Pieces of ``text`` between Unicode whitespace runs; may hold empty strings at the ends."""
    return F.split(as_column(text), UNICODE_WHITESPACE)


def exact_tokens(text: str | Column) -> Column:
    """Array of the non-empty exact tokens of ``text``, in order."""
    return F.filter(split_ascii(text), lambda t: t != "")


def unicode_tokens(text: str | Column) -> Column:
    """Array of the non-empty Unicode-whitespace tokens of ``text``, in order."""
    return F.filter(split_unicode(text), lambda t: t != "")


def normalize_word(token: str | Column) -> Column:
    """Full Unicode lower-casing, then ``.,!?`` trimmed from both ends."""
    return F.btrim(F.lower(as_column(token)), F.lit(END_PUNCTUATION))


def split_lines(text: str | Column) -> Column:
    """Lines of ``text`` without their breaks; a final break leaves an empty last piece."""
    return F.split(as_column(text), LINE_BREAK)


def is_blank(line: str | Column) -> Column:
    """True when ``line`` holds only Unicode whitespace (or nothing)."""
    return ~as_column(line).rlike("[^" + UNICODE_WHITESPACE_CHARS + "]")
