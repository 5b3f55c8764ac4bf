"""Small documents that the tests build themselves, with the odd rows of real corpora."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng: random.Random, n: int) -> str:
    """Made-up prose: words of two syllables."""
    parts = ["ba", "ke", "li", "mo", "nu", "ra", "se", "ti", "vo", "zu"]
    return " ".join(rng.choice(parts) + rng.choice(parts) for _ in range(n))


def odd_rows() -> list[tuple]:
    """Nulls, empty and blank texts, repeated rows, copies, near copies and one long text."""
    rng = random.Random(5)
    base = words(rng, 120)
    near = base.replace("ba", "be", 1)
    passage = words(rng, 60)
    rows = [
        (10, base, "en", "a"),
        (3, base, "en", "a"),
        (4, near, "en", None),
        (5, None, None, None),
        (6, "", "en", "b"),
        (7, " \n\t ", "en", "b"),
        (8, "one", "en", "b"),
        (9, "Ünï cödé 東京 \U0001f600 " * 30, "de", "c"),
        (11, words(rng, 80) + "\n" + passage + "\n" + words(rng, 80), "en", "c"),
        (12, words(rng, 70) + "\n" + passage + "\n" + words(rng, 50), "en", "a"),
        (13, "same line here\n" * 40, "en", "a"),
        (14, "x" * 700, "en", "a"),
        (15, words(rng, 20_000), "en", "a"),
        (12, words(random.Random(5), 10), "en", "a"),
    ]
    rows += [(20 + i, words(rng, rng.randint(1, 90)), "en", f"s{i % 3}") for i in range(40)]
    rows += [rows[-1], rows[8]]
    return [(i, t, lang, s, None if t is None else len(t)) for i, t, lang, s in rows]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Documents with odd rows, and extra columns named like the operators' own."""
    clashing = {"size": "x", "fp": "x", "host": None, "rank": 1, "copies": 5, "n_words": "many"}
    from pyspark.sql import functions as F

    return spark.createDataFrame(odd_rows(), SCHEMA).withColumns(
        {k: F.lit(v).cast("string") for k, v in clashing.items()}
    )


@pytest.fixture(scope="session")
def unique_documents(odd_documents):
    """The odd documents with every doc_id once, as stored tables promise."""
    seen, rows = set(), []
    for row in odd_rows():
        if row[0] not in seen:
            seen.add(row[0])
            rows.append(row)
    return odd_documents.sparkSession.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
