from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from patronage.llm import repeats
from patronage.llm.repeats import LENGTH, new_strings, remove_repeats, without_repeats
from tests.llm.conftest import SCHEMA, words


def plain_cut(docs):
    """Kept bytes, removed bytes and spans per id, from a set of all strings seen."""
    seen, out = set(), {}
    for doc_id, text in sorted(docs, key=lambda d: (d[0] is not None, d[0])):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - LENGTH + 1):
            string = data[i : i + LENGTH]
            if string in seen:
                gone[i : i + LENGTH] = True
            seen.add(string)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = int((gone[:-1] & ~np.roll(gone, 1)[:-1]).sum())
        out[doc_id] = (kept, len(data), int(gone.sum()), spans)
    return out


def found(docs):
    return {
        r["doc_id"]: (bytes(r["kept"]), r["n_bytes"], r["n_removed"], r["n_spans"])
        for r in remove_repeats(docs).collect()
    }


def planted(seed: int) -> list[tuple]:
    """Made-up texts with shared passages at cut-off lengths, loops, copies and edits."""
    rng = random.Random(seed)
    passages = [words(rng, rng.randint(15, 80)) for _ in range(6)]
    passages += [passages[0][:LENGTH], passages[0][: LENGTH - 1], "ab" * 90, "é東" * 60, "z" * 333]
    rows = []
    for i in rng.sample(range(-50, 500), 80):
        parts = [rng.choice(passages) if rng.random() < 0.5 else words(rng, rng.randint(1, 60)) for _ in range(4)]
        text = rng.choice(["", " ", "\n"]).join(parts)
        if rows and rng.random() < 0.3:
            text = rng.choice(rows)[1]
            at = rng.randrange(len(text) + 1)
            text = text[:at] + rng.choice(["", "!", "ü", words(rng, 20)]) + text[at:]
        rows.append((i, text, "en", "s", len(text)))
    return rows


@pytest.mark.parametrize("crowded", [1, 50_000])
@pytest.mark.parametrize("seed", [1, 2])
def test_cuts_equal_a_search_of_all_strings(spark, monkeypatch, seed, crowded):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    monkeypatch.setattr(repeats, "SEGMENT", [1 << 16, 700][seed % 2])
    monkeypatch.setattr(repeats, "TASK_BYTES", [1 << 29, 4000][seed % 2])
    rows = planted(seed)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert found(docs) == plain_cut([r[:2] for r in rows])


def test_odd_documents(unique_documents):
    rows = unique_documents.select("doc_id", "text").collect()
    assert found(unique_documents) == plain_cut([tuple(r) for r in rows])


def test_rows_that_share_an_id(spark, odd_documents):
    assert Counter(r["doc_id"] for r in remove_repeats(odd_documents).collect()) == Counter(
        r["doc_id"] for r in odd_documents.select("doc_id").collect()
    )
    text = words(random.Random(1), 100)
    rows = [(1, text), (1, text), (None, "short"), (2, text + " more"), (None, None)]
    out = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r["doc_id"], r["kept_text"]) for r in out) == Counter(
        [(1, text), (1, text), (2, " more"), (None, "short"), (None, "")]
    )


def test_other_columns_stay(odd_documents, no_documents):
    cut = without_repeats(odd_documents.withColumn("kept", odd_documents["lang"]))
    assert cut.columns == [*odd_documents.columns, "kept"]
    others = [c for c in cut.columns if c != "text"]
    assert Counter(cut.select(others).drop("kept").collect()) == Counter(odd_documents.drop("text").collect())
    assert without_repeats(no_documents).collect() == []


def test_cut_characters_are_left_out_of_the_text(spark):
    shared = "x" + "y1z2" * 24 + "é"  # one hundred bytes end inside the last character
    rows = [(1, shared[:-1] + "q" + "è"), (2, "x" + "y1z2" * 24 + "qè")]
    for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        assert r["kept_text"] == bytes(r["kept"]).decode("utf-8", "ignore")


def test_radix_sort_finds_the_first_of_each_string():
    rng = np.random.default_rng(3)
    data = rng.integers(0, 2, 3000, dtype=np.uint8)
    data[1000:1400] = data[100:500]
    starts = np.arange(len(data) - LENGTH + 1)
    seen, first = set(), []
    for s in starts:
        string = data[s : s + LENGTH].tobytes()
        first.append(string not in seen)
        seen.add(string)
    assert new_strings(data, starts).tolist() == first
