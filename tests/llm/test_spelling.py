from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from patronage.llm import spelling
from patronage.llm.spelling import count_words, group_variants, near_words, one_edit_apart


def near(a: str, b: str) -> bool:
    """Exactly one inserted, deleted or replaced character, tried at every place."""
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def random_words(rng: random.Random, letters: str, n: int, longest: int) -> list[str]:
    return sorted({"".join(rng.choices(letters, k=rng.randint(1, longest))) for _ in range(n)})


def test_pairs_in_sorted_lists():
    rng = random.Random(1)
    lists = [sorted({"", *random_words(rng, "abc", 40, 5)}) for _ in range(20)] + [["alone"], ["", "a"]]
    rows = [(i, w) for i, words in enumerate(lists) for w in words]
    first = np.array([k == 0 or rows[k - 1][0] != rows[k][0] for k in range(len(rows))])
    upper, lower = one_edit_apart([w for _, w in rows], first)
    found = sorted(zip(upper.tolist(), lower.tolist()))
    expected = [
        (i, j) for i in range(len(rows)) for j in range(i + 1, len(rows)) if rows[i][0] == rows[j][0] and near(rows[i][1], rows[j][1])
    ]
    assert found == expected


@pytest.mark.parametrize("crowded, listed", [(2, 7), (20_000, 100_000)])
def test_near_words_equal_a_comparison_of_all(monkeypatch, spark, crowded, listed):
    monkeypatch.setattr(spelling, "CROWDED", crowded)
    monkeypatch.setattr(spelling, "LISTED", listed)
    monkeypatch.setattr(spelling, "LOOKUPS", 16)
    rng = random.Random(4)
    words = random_words(rng, "abé", 250, 8) + ["x" * 400, "x" * 401, "x" * 399 + "y", "東京都庁前", "東京都前", "\U0001f600ab"]
    words = sorted(set(words))
    table = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long")
    expected = Counter((a, b, i) for a in words for i, b in enumerate(words) if a != b and near(a, b))
    assert Counter(tuple(r) for r in near_words(table).collect()) == expected


def plain_groups(counts: dict[str, int]) -> set[tuple]:
    out, forms = [], {}
    for word, n in counts.items():
        others = [(-counts[o], o) for o in counts if o != word and near(o, word)]
        best = min(others, default=None)
        forms[word] = best[1] if best and -best[0] >= 2 * n else None
        out.append((word, n, len(others)))

    def root(word: str) -> str:
        return root(forms[word]) if forms[word] else word

    return {(w, forms[w], root(w), n, k, counts[forms[w]] if forms[w] else None) for w, n, k in out}


def test_forms_and_roots(spark):
    rng = random.Random(6)
    counts = {w: 3 + int(2 ** rng.uniform(0, 12)) for w in random_words(rng, "abcd", 300, 6)}
    counts |= {"aaaaaaaaa"[: 3 + i]: 10**5 * 3**i for i in range(6)}  # a long chain
    found = group_variants(spark.createDataFrame([*counts.items()], "word string, n long"))
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(counts) and set(rows) == plain_groups(counts)


@pytest.mark.parametrize("held", [3, 200_000])
def test_word_counts(monkeypatch, spark, held):
    monkeypatch.setattr(spelling, "COUNTED_WORDS", held)
    rng = random.Random(9)
    parts = ["Straße", "ÉCOLE", "école", "hello", "HELLO", "worlds", "×÷×÷×", "東京hello", "a", "ŝhello", "don't", "under_score"]
    docs = [(i, " ".join(rng.choices(parts, k=rng.randint(0, 40)))) for i in range(200)] + [(None, "hello hello"), (7, None), (3, "")]
    expected: Counter = Counter()
    for _, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            expected["".join(c.lower() if "A" <= c <= "Z" else c for c in run)] += 1
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("n", F.lit("clash"))
    found = {r["word"]: r["n"] for r in count_words(table).collect()}
    assert found == {w: n for w, n in expected.items() if len(w) >= 5 and n >= 3}


def test_no_words(spark, no_documents):
    assert group_variants(count_words(no_documents)).count() == 0
    assert [tuple(r) for r in group_variants(spark.createDataFrame([("alone", 3)], "word string, n long")).collect()] == [
        ("alone", None, "alone", 3, 0, None)
    ]
