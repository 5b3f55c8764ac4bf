"""Scoring text quality by learning from pairs of documents (Bradley-Terry).

Editors agree more on which of two texts is better than on a grade.  The model
gives every document a strength, a weighted sum of simple measures of its text,
and the chance that one document beats another is the logistic function of the
difference.  Weights are learned from all pairs of one good and one bad labelled
document.  Strengths have no natural zero, so the line between good and bad is
the quantile of the labelled strengths below which the bad share lies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.common import read, same
from patronage.llm.quality_rules import text_stats

_CLASSES = np.full(256, 5)
_CLASSES[[9, 10, 11, 12, 13, 32]] = 0
_CLASSES[48:58] = 1
_CLASSES[65:91] = 2
_CLASSES[97:123] = 3
_CLASSES[128:] = 4

#: Strengths are rounded to steps this fine while fitting, which moves the chance of a pair by at most
#: 0.016, up as often as down.  Those beyond the furthest count as that: they win or lose nearly always.
_STEP, _FURTHEST = 1 / 16, 30
_STRENGTHS = np.arange(-_FURTHEST, _FURTHEST + _STEP, _STEP)


def text_measures(text: str | None) -> list[float]:
    """Measures of a text's length, words, repetition and kinds of characters."""
    words, chars, symbols, dup_lines, repeated = text_stats(text)
    data = (text or "").encode()
    kinds = np.zeros(6)
    for at in range(0, len(data), 1 << 20):
        kinds += np.bincount(_CLASSES[np.frombuffer(data[at : at + (1 << 20)], np.uint8)], minlength=6)
    per_word = max(1, words)
    return [
        np.log1p(words),
        min(chars / per_word, 20.0),
        min(symbols / per_word, 2.0),
        min(dup_lines / per_word, 0.2),
        repeated / per_word,
        len({*data.split()}) / per_word,
        *(kinds / max(1, len(data))),
    ]


@dataclass(frozen=True)
class PairwiseModel:
    """Weights of the (standardised) measures, and the strength that parts good from bad."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    cut: float

    def score(self, measures: np.ndarray) -> np.ndarray:
        """Chance between 0 and 1 to beat a document on the line between good and bad."""
        strength = (measures - self.mean) / self.spread @ self.weights
        return 1 / (1 + np.exp(-np.clip(strength - self.cut, -30, 30)))


def strength_sums(scaled: np.ndarray, good: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """What comparing all pairs of rows takes: sums over the bad and the good rows of each strength.

    Strengths are rounded to ``_STEP``.  Entry [quality, strength] sums the products of (1, measures)
    with themselves, so its first row holds the number of rows and the sums of their measures.
    """
    at = np.rint(np.clip(scaled @ weights, -_FURTHEST, _FURTHEST) / _STEP).astype(int) + len(_STRENGTHS) // 2
    at += good * len(_STRENGTHS)
    order = np.argsort(at, kind="stable")
    rows = np.column_stack([np.ones(len(scaled)), scaled])[order]
    slots, starts = np.unique(at[order], return_index=True)
    sums = np.zeros((2 * len(_STRENGTHS), rows.shape[1], rows.shape[1]))
    if len(rows):
        sums[slots] = np.add.reduceat(rows[:, :, None] * rows[:, None], starts)
    return sums.reshape(2, len(_STRENGTHS), *sums.shape[1:])


def pair_weights(
    sums_at: Callable[[np.ndarray], np.ndarray], width: int, pairs: int = 100_000, ridge: float = 1e-3
) -> np.ndarray:
    """Weights that fit every pair of a good and a bad row best, by Newton steps.

    ``sums_at`` gives the :func:`strength_sums` of all rows under given weights.  At most
    about ``pairs`` pairs of strengths are held in memory at a time.
    """
    weights = np.zeros(width)
    for _ in range(25):
        sums = sums_at(weights)
        found = sums[:, :, 0, 0] > 0
        worse, better = sums[0, found[0]], sums[1, found[1]]
        worse_at, better_at = _STRENGTHS[found[0]], _STRENGTHS[found[1]]
        n_worse, n_better = worse[:, 0, 0], better[:, 0, 0]
        gradient, curve = np.zeros(width), np.zeros((width, width))
        for some in np.array_split(np.arange(len(better)), min(len(better), 1 + len(better) * len(worse) // pairs)):
            lose = 1 / (1 + np.exp(better_at[some, None] - worse_at))
            bend = lose * (1 - lose)
            gradient += lose @ n_worse @ better[some, 0, 1:] - n_better[some] @ lose @ worse[:, 0, 1:]
            curve += np.tensordot(bend @ n_worse, better[some, 1:, 1:], 1)
            curve += np.tensordot(n_better[some] @ bend, worse[:, 1:, 1:], 1)
            both = better[some, 0, 1:].T @ bend @ worse[:, 0, 1:]
            curve -= both + both.T
        number = n_better.sum() * n_worse.sum()
        step = np.linalg.solve(curve / number + ridge * np.eye(width), gradient / number - ridge * weights)
        weights = weights + step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def fit_pairs(measures: np.ndarray, good: np.ndarray, pairs: int = 100_000, ridge: float = 1e-3) -> PairwiseModel:
    """Fit a model to every pair of a good and a bad row of ``measures``; see :func:`pair_weights`.

    Without both kinds there is nothing to compare, and every score is 0.5.
    """
    width = measures.shape[1]
    if good.all() or not good.any():
        return PairwiseModel(np.zeros(width), np.ones(width), np.zeros(width), 0.0)
    mean, spread = measures.mean(0), _spread(measures.std(0))
    scaled = (measures - mean) / spread
    weights = pair_weights(lambda w: strength_sums(scaled, good, w), width, pairs, ridge)
    return PairwiseModel(mean, spread, weights, float(np.quantile(scaled @ weights, 1 - good.mean())))


def _spread(deviation: np.ndarray) -> np.ndarray:
    return np.where(deviation > 1e-9, deviation, 1.0)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def fit_labelled(labelled: DataFrame, width: int) -> PairwiseModel:
    """:func:`fit_pairs` for a table of any size: ``measures`` (of ``width`` numbers) and ``good``.

    Every step sums over all rows where they lie, and only sums by strength reach the driver.
    """
    each = [F.col("measures")[i] for i in range(width)]
    found = labelled.agg(
        F.count("*"), F.count_if("good"), *(F.avg(m) for m in each), *(F.stddev_pop(m) for m in each)
    ).first()
    rows, n_good = found[:2]
    if n_good in (0, rows):
        return PairwiseModel(np.zeros(width), np.ones(width), np.zeros(width), 0.0)
    mean, spread = np.array(found[2 : 2 + width]), _spread(np.array(found[2 + width :]))

    def sums_at(weights: np.ndarray) -> np.ndarray:
        def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                if len(batch):
                    good = batch["good"].to_numpy(zero_copy_only=False)
                    sums = strength_sums((_matrix(batch["measures"]) - mean) / spread, good, weights)
                    total = sums if total is None else total + sums
            if total is not None:
                yield pa.RecordBatch.from_pydict({"sums": [total.tobytes()]})

        parts = labelled.mapInArrow(summed, "sums binary").rdd.map(lambda row: np.frombuffer(row["sums"]))
        return parts.treeReduce(np.add).reshape(2, len(_STRENGTHS), width + 1, width + 1)

    weights = pair_weights(sums_at, width)
    strength = sum(((m - float(a)) / float(s) * float(w) for m, a, s, w in zip(each, mean, spread, weights)), F.lit(0.0))
    strengths = labelled.select(strength.alias("value"))
    at, part = divmod((rows - n_good) * (rows - 1), rows)
    low, high = nth_smallest(strengths, at), nth_smallest(strengths, at + 1)
    return PairwiseModel(mean, spread, weights, low + (high - low) * part / rows)


def nth_smallest(values: DataFrame, n: int) -> float:
    """The ``value`` with ``n`` others before it in ascending order, found by counting in ever narrower ranges."""
    low, high = values.agg(F.min("value"), F.max("value")).first()
    while low < high:
        slot = F.floor((F.col("value") - low) / (high - low) * 1000)
        slots = values.where(F.col("value").between(low, high)).groupBy(slot.alias("slot")).agg(
            F.count("*").alias("rows"), F.min("value").alias("low"), F.max("value").alias("high")
        )
        for found in sorted(slots.collect()):
            if n < found["rows"]:
                break
            n -= found["rows"]
        low, high = found["low"], found["high"]
    return low


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality of every row of ``docs`` (doc_id, text): doc_id, held_out, score, predicted.

    ``labels`` has doc_id and quality (1 good, 0 bad).  Documents whose
    crc32(doc_id) leaves 1 when divided by 3 are held out of learning; the model is
    fitted on all other labelled documents.  Null texts count as empty.  Only the
    text enters a score.
    """

    @F.pandas_udf("array<double>")
    def measured(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([text_measures(t) for t in batch])

    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    rows = docs.select(
        "doc_id", held_out.alias("held_out"), measured("text").alias("measures")
    ).checkpoint()  # a few numbers a row: the texts are read once
    known = labels.where("quality is not null").select(
        F.col("doc_id").alias("labelled"), (F.col("quality") == 1).alias("good")
    )
    labelled = (
        rows.where("not held_out")
        .join(known, same(F.col("doc_id"), F.col("labelled")))
        .select("measures", "good")
        .checkpoint()  # read once for every step of the fit
    )
    width = len(text_measures(""))
    model = fit_labelled(labelled, width)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(model.score(np.array(batch.tolist(), dtype=float).reshape(-1, width)))

    return rows.select("doc_id", "held_out", scored("measures").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every stored document, learned from the stored labels."""
    return score_quality(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))
