from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from patronage.llm.mixing import mix_documents, sample_copies, source_targets
from tests.llm.conftest import SCHEMA, odd_rows, words


def plain_targets(sizes, share=1.5, cap=2.0, weights=(5, 2, 1)):
    """Share out by weight, cut what is above the cap, share the rest again."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target = dict.fromkeys(sizes, 0.0)
    left, open_ = share * sum(sizes.values()), set(sizes)
    while left > 1e-9 and open_:
        total = sum(weight[s] for s in open_)
        given = {s: left * weight[s] / total for s in open_}
        left = 0.0
        for s, more in given.items():
            target[s] += more
            if target[s] >= cap * sizes[s]:
                left += target[s] - cap * sizes[s]
                target[s] = cap * sizes[s]
                open_.discard(s)
    return target


@pytest.mark.parametrize("share", [0.4, 1.5, 1.99, 2.0])
def test_targets_equal_repeated_sharing(spark, share):
    sizes = {"a": 10, "b": 900, "é": 50, "z": 0, "Z": 4000, None: 70, "東": 300}
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r["source"]: r["target"] for r in source_targets(table, share).collect()}
    assert found == pytest.approx(plain_targets(sizes, share))


def test_every_row_is_sampled(odd_documents):
    rows = sample_copies(odd_documents).collect()
    plain = Counter((r[0], len(re.findall(r"[^ \t-\r]+", r[1] or ""))) for r in odd_rows())
    assert Counter((r["doc_id"], r["size"]) for r in rows) == plain
    assert all(r["taken"] == r["copies"] * r["size"] <= 2 * r["size"] for r in rows)
    assert sorted(rows) == sorted(sample_copies(odd_documents.repartition(7)).collect())


def test_words_taken_come_near_the_targets(spark):
    rng = random.Random(1)
    rows = [
        (i, words(rng, rng.randint(5, 300)), "en", "hot" if i % 3 == 0 else f"s{i % 7}", 1)
        for i in range(4000)
    ]
    found = sample_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    source = {r[0]: r[3] for r in rows}
    taken, target = defaultdict(int), {}
    for r in found:
        taken[source[r["doc_id"]]] += r["taken"]
        target[source[r["doc_id"]]] = r["target"]
    for s, t in target.items():
        assert taken[s] == pytest.approx(t, rel=0.02)


def test_long_documents_in_small_sources_are_made_up_for(spark):
    rng = random.Random(3)
    rows = []
    for s in range(12):
        sizes = [rng.randint(20, 200) for _ in range(60)] + [rng.randint(2000, 4000)]
        rows += [(100 * s + i, words(rng, n), "en", f"s{s:02}", 1) for i, n in enumerate(sizes)]
    found = sample_copies(spark.createDataFrame(rows, SCHEMA)).groupBy((F.col("doc_id") / 100).cast("int"))
    for r in found.agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect():
        assert r["taken"] == pytest.approx(r["target"], rel=0.03)


def test_small_sources_come_near_what_any_choice_could_reach(spark):
    """Sources of ten documents, against every way to take each document as often as systematic sampling may."""
    rng = random.Random(7)
    rows, sizes = [], defaultdict(list)
    for s in range(30):
        for i in range(10):
            n = rng.choice([rng.randint(20, 400), rng.randint(500, 3000)]) if i else 2800
            sizes[s].append(n)
            rows.append((10 * s + i, "w " * n, "en", f"s{s:02}", 1))
    found = sample_copies(spark.createDataFrame(rows, SCHEMA)).groupBy(F.floor(F.col("doc_id") / 10).cast("int").alias("s"))
    for r in found.agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect():
        low = int(r["target"] / sum(sizes[r["s"]]))
        base = low * sum(sizes[r["s"]])
        sums = {0}
        for n in sizes[r["s"]]:
            sums |= {x + n for x in sums}
        best = min(abs(base + x - r["target"]) for x in sums)
        assert abs(r["taken"] - r["target"]) <= best + 0.05 * r["target"]


def test_the_draw_is_systematic(spark):
    """Documents of one size: their copies are as expected, give or take one, and none is left behind."""
    rows = [(i, "w " * 50, "en", "ab"[i % 2], 1) for i in range(600)]
    found = {r["doc_id"]: r for r in sample_copies(spark.createDataFrame(rows, SCHEMA)).collect()}
    for source in (0, 1):
        own = [found[i] for i in range(source, 600, 2)]
        rate = own[0]["target"] / own[0]["source_size"]
        assert sum(r["copies"] for r in own) == pytest.approx(len(own) * rate, abs=1)
        assert {r["copies"] for r in own} <= {int(rate), int(rate) + 1}


def test_the_mix_keeps_rows_as_they_are(spark, odd_documents):
    """Null ids, repeated rows and columns named like the operator's own."""
    copies = Counter()
    for r in sample_copies(odd_documents).collect():
        copies[r["doc_id"]] = max(copies[r["doc_id"]], r["copies"])
    expected = Counter()
    for r in odd_documents.collect():
        expected[r] += copies[r["doc_id"]]
    mixed = mix_documents(odd_documents)
    assert mixed.columns == odd_documents.columns
    assert Counter(mixed.collect()) == +expected
    nulls = spark.createDataFrame([(None, "a b c d", "en", None, 7)] * 4, SCHEMA)
    assert {r["doc_id"] for r in mix_documents(nulls).collect()} == {None}


def test_empty_table_and_empty_texts(spark, no_documents):
    assert sample_copies(no_documents).count() == 0
    blank = spark.createDataFrame([(1, None, "en", None, 0), (2, " ", "en", "a", 1)], SCHEMA)
    assert {(r["taken"], r["target"]) for r in sample_copies(blank).collect()} == {(0, 0.0)}
