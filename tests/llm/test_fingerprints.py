from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from patronage.llm.fingerprints import (
    FRACTION,
    containment,
    merge,
    print_hashes,
    read_hashes,
    sketch,
    with_fingerprints,
)
from tests.llm.conftest import odd_rows, words


def shingles(text):
    found = text.lower().split()
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))}


def test_sketches_keep_a_fixed_share_and_merge():
    rng = random.Random(1)
    a, b = words(rng, 3000), words(rng, 40)
    assert len(sketch(a)) == pytest.approx(FRACTION * len(shingles(a)), rel=0.2)
    assert len(sketch(a, 1.0)) == len(shingles(a))
    for text in [a, b, words(rng, 60), "one", ""]:
        for other in [b, "one two"]:
            both = {*sketch(text, 1.0)} | {*sketch(other, 1.0)}
            whole = merge([np.array(sorted(both), np.uint64)])
            assert (merge([sketch(text), sketch(other)]) == whole).all()


def test_fingerprints_read_back():
    for row in odd_rows():
        hashes = sketch(row[1])
        assert len(hashes) and (read_hashes(print_hashes(hashes)) == hashes).all()


def test_a_short_text_is_found_in_a_long_one(spark):
    rng = random.Random(4)
    long = words(rng, 6000)
    part = " ".join(long.split()[1000:1800])
    half = " ".join([*part.split()[:400], *words(rng, 400).split()])
    rows = [(long, part, 1.0), (part, half, 0.5), (half, part, 0.5), (long, words(rng, 500), 0.0)]
    table = spark.createDataFrame(rows, "a string, b string, expected double")
    marked = with_fingerprints(table, {"x": "a", "y": "b"})
    for r in marked.withColumn("near", containment(F.col("x"), F.col("y"))).collect():
        assert r["near"] == pytest.approx(r["expected"], abs=0.12)


def test_every_row_has_a_fingerprint(odd_documents, no_documents):
    rows = with_fingerprints(odd_documents, {"fp": "text"}).collect()
    assert len(rows) == len(odd_rows())
    prints = {}
    for r in rows:
        assert prints.setdefault(r["text"] or "", r["fp"]) == r["fp"]
    assert with_fingerprints(no_documents, {"fp": "text"}).count() == 0
    nulls = odd_documents.sparkSession.createDataFrame([(None, "00")], "x string, y string")
    assert nulls.select(containment(F.col("x"), F.col("y"))).first()[0] is None


def test_likeness_equals_exact_containment(spark):
    """All pairs of made-up texts of 30 to 8,000 words that share passages, against their whole shingle sets."""
    rng = random.Random(12)
    passages = [words(rng, n) for n in (25, 150, 400, 900, 2500)]
    texts = [" ".join(rng.sample([*passages, words(rng, rng.choice([30, 300, 3000]))], rng.randint(1, 4))) for _ in range(24)]
    rows = [(i, j, a, b) for i, a in enumerate(texts) for j, b in enumerate(texts) if i < j]
    table = spark.createDataFrame(rows, "i int, j int, a string, b string").repartition(8)
    marked = with_fingerprints(table, {"x": "a", "y": "b"}).select("i", "j", containment(F.col("x"), F.col("y")).alias("near"))
    sets = [shingles(t) for t in texts]
    errors = []
    for r in marked.collect():
        a, b = sets[r["i"]], sets[r["j"]]
        exact, kept = len(a & b) / min(len(a), len(b)), max(16, FRACTION * min(len(a), len(b)))
        # A share estimated from so many hashes errs by its standard deviation.
        errors.append(abs(r["near"] - exact) / max((exact * (1 - exact) / kept) ** 0.5, 1 / kept))
    assert max(errors) < 4.5 and sum(errors) / len(errors) < 1
