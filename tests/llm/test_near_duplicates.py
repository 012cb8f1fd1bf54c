"""Near-duplicate groups against a comparison of all pairs."""

import random

import pytest
import xxhash

from basketry.llm import near_duplicates
from basketry.llm.components import connected_components
from basketry.llm.near_duplicates import near_duplicate_groups, similar_fingerprints


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def grouped(prints, bits=3):
    """Groups by comparing every pair: each row's smallest reachable key."""
    group = {key: key for key, _ in prints}
    changed = True
    while changed:
        changed = False
        for a, x in prints:
            for b, y in prints:
                if (x ^ y).bit_count() <= bits and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def test_shipped_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    expected = [(r.doc_id, fingerprint(r.text)) for r in docs.collect()]
    groups = grouped(expected)
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert got == {key: (print_, groups[key]) for key, print_ in expected}
    assert len(set(groups.values())) < len(groups)


def test_odd_rows(odd_docs, no_docs):
    rows = near_duplicate_groups(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    by_key = {r.doc_id: r for r in rows}
    assert {by_key[i].component_id for i in (0, 1, 2)} == {0}
    assert by_key[9].component_id == by_key[10].component_id
    assert by_key[None].component_id is None
    assert near_duplicate_groups(no_docs).count() == 0


@pytest.mark.parametrize("entry_size", [512, 4])
def test_crowded_index_entries_lose_no_pair(spark, monkeypatch, entry_size):
    monkeypatch.setattr(near_duplicates, "ENTRY_SIZE", entry_size)
    source = random.Random(5)
    base = source.getrandbits(64)
    prints = {base ^ sum(1 << b for b in source.sample(range(24), source.randint(0, 5))) for _ in range(150)}
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    rows = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= 3}
    assert {tuple(r) for r in similar_fingerprints(rows).collect()} == expected


def test_components_of_paths_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 30)] + [(40, 41), (42, 41), (42, 40), (50, 50)]
    random.Random(1).shuffle(links)
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 7 for i in range(7, 30)} | {i: 40 for i in (40, 41, 42)}
