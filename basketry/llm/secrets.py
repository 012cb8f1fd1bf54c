"""Find secrets in texts: known forms of credentials, and strings too random to be words.

Known forms are found by pattern. Other long strings are scanned with a sliding window:
the Shannon entropy of its characters is kept up to date from counts as it moves, and
compared with a limit that depends on the kinds of characters in it. Strings of known
harmless forms are let pass.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log2

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from basketry.llm.text_arrays import Texts, map_texts

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEXADECIMAL = re.compile(r"[0-9a-f]+")

#: In the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "entropy")

#: Characters in the sliding window; shorter strings are not scanned.
WINDOW = 20
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

#: Bits a character from which a window is a secret. Letters or digits alone never are: they
#: are words and numbers.
HEX_BITS = 3.0
MIXED_BITS = 3.7

#: A web address: scheme, user info, host, path, and query with fragment. Quotes, commas and brackets end it.
_ADDRESS_END = r"""\s"'`<>,()\[\]{}|\\"""
ADDRESS = rf"\b((?:https?|ftp)://)([^{_ADDRESS_END}/?#]*@)?([^{_ADDRESS_END}/?#@]*/?)([^{_ADDRESS_END}?#]*)([^{_ADDRESS_END}]*)"

#: Ordinary words and numbers in an address, as in ``page2`` and ``3rd``.
_ADDRESS_WORD = re.compile(r"[A-Za-z]+[0-9]{0,4}|[0-9]+[A-Za-z]{0,2}")

#: Harmless strings: identifiers in UUID form, digests named as such, and the ordinary parts of addresses.
ALLOWED = (
    r"\b[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}\b",
    r"\b(md5|sha1|sha256|sha384|sha512)[:-][A-Za-z0-9+/=]+",
    ADDRESS,
)

#: Identifiers and paths come apart at their word borders; random strings give few pieces that read like words.
_PIECE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")
_WORD = re.compile(r"(?=.*[aeiouyAEIOUY])(?!.*[^aeiouyAEIOUY]{5})[A-Za-z]{3,}")
_WORD_SHARE = 0.75

#: Finds every text that may hold a span; it is much faster than the patterns it stands for.
_ANY = r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=])|AKIA[A-Z0-9]{16}|[0-9a-f]{24}|[A-Za-z0-9+/_=-]{20}"""

_PLOGP = [0.0, *(n * log2(n) for n in range(1, WINDOW + 1))]


def _limit(letters: int, beyond_hex: int, digits: int) -> float:
    if not letters or not digits:
        return float("inf")
    return MIXED_BITS if beyond_hex else HEX_BITS


def random_spans(string: str) -> Iterator[tuple[int, int]]:
    """Maximal parts of ``string`` whose every window has more entropy than words have."""
    counts: dict[str, int] = {}
    total, letters, beyond_hex, digits, start, end = 0.0, 0, 0, 0, None, 0
    for i, new in enumerate(string):
        for char, step in ((string[i - WINDOW], -1), (new, 1)) if i >= WINDOW else ((new, 1),):
            n = counts.get(char, 0)
            counts[char] = n + step
            total += _PLOGP[n + step] - _PLOGP[n]
            letters += step * char.isalpha()
            digits += step * char.isdigit()
            beyond_hex += step * (char not in "0123456789abcdefABCDEF")
        if i + 1 >= WINDOW and log2(WINDOW) - total / WINDOW >= _limit(letters, beyond_hex, digits):
            if start is not None and i + 1 - WINDOW > end:
                yield start, end
                start = None
            start, end = i + 1 - WINDOW if start is None else start, i + 1
    if start is not None:
        yield start, end


def _ordinary_parts(address: re.Match) -> Iterator[tuple[int, int]]:
    """Scheme, host, separators, and the parts of path and query that are made of words."""
    yield address.span(1)
    yield address.span(3)
    for group, separators in ((4, "/"), (5, "?#&;=")):
        for part in re.finditer(f"[{separators}]+|[^{separators}]+", address[group]):
            if part[0][0] in separators or all(map(_ADDRESS_WORD.fullmatch, re.findall("[A-Za-z0-9+=]+", part[0]))):
                yield address.start(group) + part.start(), address.start(group) + part.end()


def _made_of_words(string: str) -> bool:
    """Whether a string is an ordinary identifier or path, such as ``getElementById2``."""
    pieces = _PIECE.findall(string)
    return sum(len(p) for p in pieces if _WORD.fullmatch(p)) >= _WORD_SHARE * sum(map(len, pieces))


def _candidates(text: str, allowed: tuple[str, ...]) -> Iterator[tuple[int, int]]:
    """Long strings to scan, without the allowed parts of the text."""
    long = [m.span() for m in CANDIDATE.finditer(text)]
    if not long:
        return
    harmless = sorted(s for p in allowed for m in re.finditer(p, text) for s in (_ordinary_parts(m) if p == ADDRESS else [m.span()]))
    at = 0
    for start, end in long:
        while at < len(harmless) and harmless[at][0] < end:
            if harmless[at][0] - start >= WINDOW:
                yield start, harmless[at][0]
            start = max(start, harmless[at][1])
            if harmless[at][1] > end:
                break
            at += 1
        if end - start >= WINDOW:
            yield start, end


def find_spans(text: str, allowed: tuple[str, ...] = ALLOWED) -> list[tuple[str, int, int]]:
    """Kind, start and end (in characters, end exclusive) of every secret, by start, then kind.

    Strings found by entropy that overlap one of a known form are not listed again.
    """
    spans = [("assign", *m.span()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 6]
    spans += [("access", *m.span()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 20]
    spans += [("hex", *m.span()) for m in HEXADECIMAL.finditer(text) if len(m[0]) >= 24]
    strings = [(start, text[start:end]) for start, end in _candidates(text, allowed)]
    candidates = [(start + a, start + b) for start, string in strings if not _made_of_words(string) for a, b in random_spans(string)]
    if candidates:
        known = sorted((a, b) for _, a, b in spans)
        reach = np.maximum.accumulate([b for _, b in known]) if known else []
        for start, end in candidates:
            before = np.searchsorted([a for a, _ in known], end)
            if not before or reach[before - 1] <= start:
                spans.append(("entropy", start, end))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def _without(text: str, spans: list[tuple[str, int, int]], mark: str) -> str:
    parts, done = [], 0
    for _, start, end in spans:
        if start >= done:
            parts += [text[done:start], mark]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def find_secrets(
    docs: DataFrame, text: str = "text", keep: list[str] | None = None, allowed: tuple[str, ...] = ALLOWED, mark: str | None = None
) -> DataFrame:
    """Add ``secrets``, an array of ``kind``, ``start`` and ``end`` as in ``find_spans``.

    With ``mark``, also add ``redacted``: the text with ``mark`` in place of each secret, or
    null if it has none. Null texts have no secrets.
    """

    def compute(block: Texts) -> dict[str, object]:
        texts = block.column()
        spans: list[list] = [[] for _ in range(len(block))]
        redacted: list[str | None] = [None] * len(block)
        for i in np.flatnonzero(pc.match_substring_regex(texts, _ANY).to_numpy(zero_copy_only=False)):
            whole = texts[int(i)].as_py()
            spans[i] = find_spans(whole, allowed)
            if spans[i] and mark is not None:
                redacted[i] = _without(whole, spans[i], mark)
        found = [[{"kind": k, "start": a, "end": b} for k, a, b in row] for row in spans]
        return {"secrets": found} | ({"redacted": redacted} if mark is not None else {})

    fields = "secrets array<struct<kind: string, start: long, end: long>>" + (", redacted string" if mark is not None else "")
    return map_texts(docs, compute, fields, text, keep)
