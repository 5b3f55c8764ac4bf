from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest

from patronage.llm.quality_classifier import (
    document_scores,
    fit_pairs,
    nth_smallest,
    score_quality,
    text_measures,
)
from tests.conftest import tables_dir
from tests.llm.conftest import words


def test_held_out_accuracy(spark):
    labels = spark.read.parquet(os.path.join(tables_dir("sf0.01"), "labels.parquet"))
    quality = {r["doc_id"]: r["quality"] for r in labels.collect()}
    rows = document_scores(spark, tables_dir("sf0.01")).collect()
    unseen = [r for r in rows if r["held_out"] and quality.get(r["doc_id"]) is not None]
    bad = [r for r in unseen if quality[r["doc_id"]] == 0]
    assert np.mean([r["predicted"] == quality[r["doc_id"]] for r in unseen]) > 0.93
    assert np.mean([r["predicted"] == 0 for r in bad]) > 0.8
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1) for r in rows)


def test_odd_documents_have_scores(spark, odd_documents, no_documents):
    rng = random.Random(1)
    docs = [(i, words(rng, 90) if i % 4 else "# % " * 50) for i in range(100)]
    docs = spark.createDataFrame(docs, "doc_id long, text string").unionByName(odd_documents.select("doc_id", "text"))
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(100)], "doc_id long, quality int")
    rows = score_quality(docs, labels).collect()
    assert len(rows) == docs.count()
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in rows)
    assert score_quality(no_documents, labels).count() == 0
    assert {r["score"] for r in score_quality(docs, labels.limit(0)).collect()} == {0.5}
    assert score_quality(docs, labels).select("score").distinct().count() > 1


def test_pairs_recover_the_order_of_strengths():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(4000, 3))
    good = x @ [2.0, -1.0, 0.0] + rng.logistic(size=4000) > 0
    model = fit_pairs(x, good)
    assert model.weights[0] / model.weights[1] == pytest.approx(-2, rel=0.2)
    assert abs(model.weights[2]) < 0.1
    assert (model.score(x) >= 0.5).mean() == pytest.approx(good.mean(), abs=0.01)


def test_weights_equal_a_fit_to_every_pair():
    """Sampled pairs and Newton steps against plain gradient ascent over all pairs of a good and a bad row."""
    rng = np.random.default_rng(5)
    x = rng.normal(size=(160, 3)) * [1, 4, 0.2] + [0, 7, 1]
    good = x @ [1.0, -0.4, 3.0] + rng.logistic(size=160) > np.median(x @ [1.0, -0.4, 3.0])
    scaled = (x - x.mean(0)) / x.std(0)
    pairs = (scaled[good][:, None] - scaled[~good][None]).reshape(-1, 3)
    weights = np.zeros(3)
    for _ in range(4000):
        lose = 1 / (1 + np.exp(pairs @ weights))
        weights += 0.5 * ((pairs * lose[:, None]).mean(0) - 1e-3 * weights)
    assert fit_pairs(x, good, pairs=400_000).weights == pytest.approx(weights, abs=0.03)


def test_every_labelled_document_counts(spark):
    """Scores of a table against a fit to a list of all pairs of its labelled documents."""
    rng = random.Random(8)
    texts = {i: words(rng, rng.randint(20, 60)) + " # %" * rng.randint(0, 12) for i in range(240)}
    quality = {i: int(t.count("#") + rng.randint(-6, 6) < 6) for i, t in texts.items()}
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string").repartition(5)
    found = score_quality(docs, spark.createDataFrame([*quality.items()], "doc_id long, quality int")).collect()

    learned = [i for i in texts if zlib.crc32(str(i).encode()) % 3 != 1]
    x, good = np.array([text_measures(texts[i]) for i in learned]), np.array([quality[i] == 1 for i in learned])
    mean, spread = x.mean(0), np.where(x.std(0) > 1e-9, x.std(0), 1)
    scaled = (x - mean) / spread
    pairs = (scaled[good][:, None] - scaled[~good][None]).reshape(-1, x.shape[1])
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        lose = 1 / (1 + np.exp(pairs @ weights))
        curve = (pairs * (lose * (1 - lose))[:, None]).T @ pairs / len(pairs) + 1e-3 * np.eye(len(weights))
        weights += np.linalg.solve(curve, pairs.T @ lose / len(pairs) - 1e-3 * weights)
    cut = np.quantile(scaled @ weights, 1 - good.mean())
    for row in found:
        strength = (np.array(text_measures(texts[row["doc_id"]])) - mean) / spread @ weights
        assert row["score"] == pytest.approx(1 / (1 + np.exp(cut - strength)), abs=0.003)


def test_nth_smallest_value(spark):
    rng = random.Random(4)
    values = [rng.gauss(0, 1) for _ in range(300)] + [0.25] * 50 + [1e6, 1e6 + 1e-9]
    table = spark.createDataFrame([(v,) for v in values], "value double")
    for n in (0, 150, 200, 349, 350, 351):
        assert nth_smallest(table, n) == sorted(values)[n]
