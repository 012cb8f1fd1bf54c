"""Faults and repairs of conversations, against a search through all edits."""

import random
import re
from hashlib import sha256

import pytest

from basketry.llm import edit_paths
from basketry.llm.conversations import audit, repair, with_digests
from basketry.llm.edit_paths import EditPaths

SCHEMA = "conv_id long, turn long, role string, text string"


def every_edit(turns):
    """The cheapest edits of all, and of these the first in ASCII order."""
    best = None

    def go(at, cost, roles, edits):
        nonlocal best
        for new in ("", "u", "a", "ua", "au"):
            spent, now, text = cost + 3 * len(new), roles + new, edits + "I" * len(new)
            if at == len(turns):
                if re.fullmatch("(s?(ua)+)?", now) and (best is None or (spent, text) < best):
                    best = spent, text
                continue
            if best and spent > best[0]:
                continue
            initial, must_go, truncated = turns[at]
            go(at + 1, spent + 4, now, text + "D")
            if not must_go:
                go(at + 1, spent + 3 * truncated, now + initial, text + "K")
                for role in "ua":
                    go(at + 1, spent + 3 * truncated + 3, now + role, text + "R")

    go(0, 0, "", "")
    return best


def some_turns(random, most):
    return [(random.choice("suauat"), random.random() < 0.25, random.random() < 0.25) for _ in range(random.randint(0, most))]


@pytest.mark.parametrize("settle", [1, 2, 512])
def test_edits_are_the_cheapest_and_first(monkeypatch, settle):
    monkeypatch.setattr(edit_paths, "_SETTLE_EVERY", settle)
    chance = random.Random(settle)
    for _ in range(300):
        turns = some_turns(chance, 5)
        paths = EditPaths()
        for turn in turns:
            paths.add(*turn)
        assert paths.result() == every_edit(turns)


def test_colliding_hashes_change_nothing(monkeypatch):
    monkeypatch.setattr(edit_paths, "_PRIME", 3)
    chance = random.Random(9)
    for _ in range(300):
        turns = some_turns(chance, 5)
        paths = EditPaths()
        for turn in turns:
            paths.add(*turn)
        assert paths.result() == every_edit(turns)


def plain_audit(rows):
    """One conversation's row, by the rules as they are written."""
    rows = [(t, r or " ", x or " ") if x != "" else (t, r or " ", "") for t, r, x in rows]
    seen, turns, faults = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        last = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        fault = "blank" if not last else "duplicate" if (role, text) in seen else None if last in ".!?" else "truncated"
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        turns.append((role[:1], fault in ("blank", "duplicate"), fault == "truncated"))
    cost, edits = every_edit(turns)
    roles = "".join(t[0] + "|" for t in turns).split("|")[:-1]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    known = {t for t, _, _ in rows if t is not None}
    gaps = max(known) - min(known) + 1 - len(known) if known else 0
    left, repaired = list(rows), []
    for edit in edits:
        role, text = ("", "") if edit == "I" else left.pop(0)[1:]
        if edit == "D":
            continue
        if edit != "K":
            role = "assistant" if repaired and repaired[-1][0][:1] == "u" else "user"
        repaired.append((role, text))
    digest = sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest()
    return (gaps, *faults.values(), illegal, cost, edits, digest), repaired


def test_conversations_with_every_fault(spark):
    """Made up for the test: short turns with blanks, repeats, cut ends, odd roles and nulls in all columns."""
    chance = random.Random(4)
    talks = {}
    for key in [None, *range(60)]:
        numbers = sorted(chance.sample(range(9), chance.randint(1, 5)))
        talks[key] = [
            (n, chance.choice(["system", "user", "assistant", "user", "assistant", "tool", None, ""]), chance.choice(["Yes.", "No", "Oh! ", "", " \t", None, "Why?\n"]))
            for n in numbers
        ]
        if chance.random() < 0.3:
            talks[key][0] = (None, *talks[key][0][1:])
    rows = [(key, *turn) for key, turns in talks.items() for turn in turns]
    chance.shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
    listed = spark.createDataFrame([(k,) for k in [*talks, 1000, 1000]], "conv_id long")
    found = with_digests(turns, audit(turns, listed)).collect()
    expected = {key: plain_audit(turns) for key, turns in talks.items()} | {1000: plain_audit([])}
    assert {r[0]: tuple(r)[1:] for r in found} == {key: result for key, (result, _) in expected.items()}
    assert len(found) == len(expected)
    repaired = repair(turns, audit(turns)).orderBy("conv_id", "turn").collect()
    assert [(r.conv_id, r.role, r.text) for r in repaired] == [
        (key, *turn) for key in sorted(expected, key=lambda k: (k is not None, k or 0)) for turn in expected[key][1]
    ]


def test_long_and_empty_conversations(spark):
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(5000)]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(4)
    (row,) = with_digests(turns, audit(turns)).collect()
    assert row.audit == "K" * 5000 and row.cost == 0
    assert row.repaired_sha256 == sha256("\n".join(f"{r}:{t}" for _, _, r, t in rows).encode()).hexdigest()
    assert audit(turns.limit(0)).count() == 0
