from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from patronage.llm import ranked_search
from patronage.llm.ranked_search import TERM, rank_documents

UPPER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def terms(text: str | None) -> list[str]:
    return re.findall(TERM, (text or "").translate(UPPER))


def brute_force(docs: list[tuple], items: list[tuple], top: int) -> set[tuple]:
    """Every document scored for every item, by the formula in whole numbers."""
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    counts = [(d, c, c.total()) for d, c in counts if c]
    number, length = len(counts), sum(n for _, _, n in counts)
    df = Counter(t for _, c, _ in counts for t in c)
    wanted: dict = {}
    for item_id, text in set(items):
        wanted.setdefault(item_id, Counter()).update(terms(text))
    out = set()
    for item_id, query in wanted.items():
        scored = []
        for doc_id, c, n in counts:
            m = 100 - 25 + (25 * n * number) // length
            score = sum(
                q * math.floor(1000 * math.log((2 * number + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                for t, q in query.items()
                if t in c
            )
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0))
        for rank, (score, missing, doc_id) in enumerate(sorted(scored)[:top], 1):
            out.add((item_id, rank, None if missing else doc_id, -score))
    return out


def made_up(rng: random.Random, n: int) -> str:
    parts = ["Aa", "aa", "a", "é", "É", "b7", "東京", "\x85", "x", "yy", "\U0001f600"]
    return "".join(rng.choice(parts) + rng.choice([" ", "-", "", "\n", "  ", "_", "\x00"]) for _ in range(n))


@pytest.mark.parametrize("group_terms", [20, 2_000_000])
def test_equals_a_search_of_every_pair(monkeypatch, spark, group_terms):
    monkeypatch.setattr(ranked_search, "GROUP_TERMS", group_terms)
    rng = random.Random(8)
    docs = [(i, made_up(rng, rng.randint(0, 60))) for i in range(150)]
    docs += [(None, "aa b7 yy"), (900, None), (901, ""), (902, docs[3][1]), (2, docs[3][1]), (3, docs[3][1]), (950, "yy " * 5000)]
    items = [(i, made_up(rng, rng.randint(1, 15))) for i in range(12)]
    items += [items[0], (1, "only here"), (None, "aa yy"), (50, None), (51, "-"), (52, "nowhere"), (53, "a " * 40)]
    found = rank_documents(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(5).withColumn("score", F.lit("clash")),
        spark.createDataFrame(items, "item_id long, text string").withColumn("term", F.lit(1)),
        top=7,
    )
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == brute_force(docs, items, 7)


def test_empty_tables(spark, no_documents, odd_documents):
    items = spark.createDataFrame([("q", "one")], "item_id string, text string")
    assert rank_documents(no_documents, items).count() == 0
    assert rank_documents(odd_documents, items.limit(0)).count() == 0
    assert [tuple(r)[:3] for r in rank_documents(odd_documents, items).collect()] == [("q", 1, 8)]
