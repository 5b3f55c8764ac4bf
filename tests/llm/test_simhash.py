from __future__ import annotations

import random
from collections import Counter

import pytest
import xxhash

from patronage.llm import simhash as module
from patronage.llm.components import connected_components
from patronage.llm.simhash import (
    allowances,
    near_duplicates,
    near_links,
    one_per_group,
    simhash,
)
from tests.llm.conftest import odd_rows


def plain_simhash(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\v\f\r":
        lowered = lowered.replace(blank, " ")
    words = [w for w in lowered.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, linked):
    """Smallest member reachable from every node, by comparing all pairs."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {n: find(n) for n in nodes}


def test_fingerprint_equals_a_bit_by_bit_count():
    for text in [r[1] for r in odd_rows()] + ["A b", "A b C", "\x1cÀ B c d"]:
        assert simhash(text) == plain_simhash(text)


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
@pytest.mark.parametrize("crowded", [1, 64])
def test_links_connect_all_close_fingerprints(spark, monkeypatch, max_bits, crowded):
    monkeypatch.setattr(module, "CROWDED", crowded)
    rng = random.Random(max_bits)
    prints = {0, 1, 1 << 63}
    for _ in range(25):
        centre = rng.getrandbits(64)
        for _ in range(8):
            centre ^= sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3)))
            prints.add(centre)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    table = spark.createDataFrame([(p,) for p in signed], "fp long")
    found = {r["node"]: r["component"] for r in connected_components(
        near_links(table, max_bits)).collect()}
    close = lambda a, b: ((a ^ b) % (1 << 64)).bit_count() <= max_bits
    assert {p: found.get(p, p) for p in signed} == plain_components(signed, close)


def test_allowances_add_up_and_avoid_costly_groups():
    assert allowances([10, 10, 10], [22, 21, 21], 2) == [0, 0, 0]
    skewed = allowances([10**9, 5, 5], [22, 21, 21], 2)
    assert skewed[0] == -1 and sum(skewed) == 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, 100 + i) for i in range(50)] + [(7, 7)]
    random.Random(3).shuffle(edges)
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == {
        **dict.fromkeys(range(61), 0), **dict.fromkeys(range(100, 150), 100)}
    assert len(found) == 111


def test_groups_of_documents(odd_documents):
    rows = near_duplicates(odd_documents).collect()
    assert Counter(r["doc_id"] for r in rows) == Counter(r[0] for r in odd_rows())
    prints = {r["fp"] for r in rows}
    close = lambda a, b: ((a ^ b) % (1 << 64)).bit_count() <= 2
    group = plain_components(prints, close)
    first = {}
    for r in rows:
        g = group[r["fp"]]
        first[g] = min(first.get(g, r["doc_id"]), r["doc_id"])
    assert all(r["component_id"] == first[group[r["fp"]]] for r in rows)


def test_one_document_of_each_group_stays(unique_documents, no_documents):
    kept = one_per_group(unique_documents)
    assert kept.columns == unique_documents.columns
    ids = [r["doc_id"] for r in kept.collect()]
    groups = near_duplicates(unique_documents).select("component_id").distinct().collect()
    assert sorted(ids) == sorted(r["component_id"] for r in groups)
    assert near_duplicates(no_documents).count() == one_per_group(no_documents).count() == 0


def test_null_ids(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (4, "a b c d"), (None, "x")], "doc_id long, text string")
    rows = near_duplicates(docs).collect()
    assert Counter((r["doc_id"], r["component_id"]) for r in rows) == Counter(
        [(None, 4), (4, 4), (None, None)]
    )
