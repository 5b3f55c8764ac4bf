"""Document quality rules, judged per document and per host.

A document breaks a rule when it is too short, repeats itself, is full of
symbols or repeats its lines.  One bad page says little about its host, and a
host with few pages says little about itself, so host failure rates are shrunk
towards the rate of all hosts with a beta prior fitted to the hosts (method of
moments).  A host whose shrunk rate is above the limit loses all its documents.
Elsewhere short and repetitive documents go, and so do those full of symbols or
repeated lines, unless they are barely over the limit and their host hardly ever fails.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.common import broadcast_if_small, read, same

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"
STATS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class Rules:
    """Limits of the quality rules; a host is rejected above ``host_rate``.

    A host up to ``trusted_rate`` may exceed the symbol and line limits ``leeway`` times.
    """

    min_words: int = 50
    repeat_percent: int = 50
    symbols_per_word: float = 0.5
    dup_lines_per_100_words: float = 5.0
    host_rate: float = 0.8
    trusted_rate: float = 0.05
    leeway: float = 2.0


def _repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice."""
    if len(words) < 4:
        return 0
    codes: dict[bytes, int] = {}
    ids = np.array([codes.setdefault(w, len(codes)) for w in words], dtype=np.int64)
    pairs = ids[:-1] * len(codes) + ids[1:]
    if len(codes) >= 1 << 20:  # keep the three-word key inside 63 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, where, counts = np.unique(
        pairs[:-1] * len(codes) + ids[2:], return_inverse=True, return_counts=True
    )
    again = counts[where] > 1
    covered = np.zeros(len(words), dtype=bool)
    for shift in range(3):
        covered[shift : shift + len(again)] |= again
    return int(covered.sum())


def text_stats(text: str | None) -> tuple[int, int, int, int, int]:
    """The values of ``STATS`` for one text; a null text has no words."""
    text = text or ""
    words = text.encode().split()  # bytes split at exactly the ASCII blanks
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return (
        len(words),
        len(text) - sum(map(text.count, BLANKS)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        _repeated_words(words),
    )


def _stats(text_col: str) -> Column:
    @F.pandas_udf(", ".join(f"{name} long" for name in STATS))
    def stats(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([text_stats(t) for t in batch], columns=STATS)

    return stats(text_col)


def _cluttered(rules: Rules, times: float = 1.0) -> Column:
    """Whether symbols or repeated lines exceed ``times`` their limit."""
    return (F.col("n_symbols") > times * rules.symbols_per_word * F.col("n_words")) | (
        100 * F.col("n_dup_lines") > times * rules.dup_lines_per_100_words * F.col("n_words")
    )


def judge_documents(
    docs: DataFrame,
    rules: Rules = Rules(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
) -> DataFrame:
    """One row per document: its id, ``STATS``, base_failed, host_rate and kept.

    Null texts count as empty and fail.  Documents without a host form a host of
    their own.  Repeated rows are judged row by row.  An empty table gives an
    empty result, and other columns of ``docs`` are not looked at.
    """
    stats = docs.select(
        F.col(id_col).alias("doc_id"), F.col(host_col).alias("host"), _stats(text_col).alias("s")
    ).select("doc_id", "host", "s.*")
    base_failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.repeat_percent * F.col("n_words")
    )
    failed = F.col("base_failed") | _cluttered(rules)
    # The numbers are small beside the texts: keep them, so that texts are read once.
    stats = stats.withColumn("base_failed", base_failed).withColumn("failed", failed).checkpoint()
    hosts = host_rates(stats).select(F.col("host").alias("of_host"), "host_rate")
    limit = F.when(_cluttered(rules, rules.leeway), -1.0).when(F.col("failed"), rules.trusted_rate)
    return (
        stats.join(broadcast_if_small(hosts), same(F.col("host"), F.col("of_host")), "left")
        .withColumn("kept", ~F.col("base_failed") & (F.col("host_rate") <= limit.otherwise(rules.host_rate)))
        .select("doc_id", *STATS, "base_failed", "kept", "host_rate")
    )


def host_rates(judged: DataFrame) -> DataFrame:
    """Failure rate per host, shrunk by a beta prior fitted to all hosts.

    ``judged`` has ``host`` and boolean ``failed``.  With mean rate m and
    between-host variance v the prior weighs m(1-m)/v - 1 documents, held
    between 1 and 1000; hosts that all behave alike get the full 1000.
    """
    hosts = judged.groupBy("host").agg(
        F.count("*").alias("docs"), F.count_if("failed").alias("failures")
    )
    rate = F.col("failures") / F.col("docs")
    prior = hosts.agg(
        (F.sum("failures") / F.sum("docs")).alias("mean"), F.var_pop(rate).alias("variance")
    ).first()
    mean, variance = prior["mean"] or 0.0, prior["variance"] or 0.0
    weight = min(1000.0, max(1.0, mean * (1 - mean) / variance - 1)) if variance else 1000.0
    return hosts.withColumn(
        "host_rate", (F.col("failures") + mean * weight) / (F.col("docs") + weight)
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality statistics and verdict of every stored document."""
    return judge_documents(read(spark, tables_dir, "documents"))
