"""Remaining operators on small hand-built rows, including ties, nulls and copies."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from patronage.operators import (
    distinct_count,
    events_relative_to,
    followed_by,
    nth_per_key,
    top_k,
    with_next,
    with_share,
)


def d(day: int) -> dt.date:
    return dt.date(2021, 1, day)


def test_nth_per_key_drops_short_histories(spark):
    df = spark.createDataFrame(
        [(1, d(1), 0), (1, d(3), 2), (1, d(3), 1), (2, d(5), 0), (3, d(2), 4), (3, d(9), 1)],
        "k long, t date, p int",
    )
    got = sorted(tuple(r) for r in nth_per_key(df, ["k"], ["t", "p"], 2).collect())
    assert got == [(1, d(3), 1), (3, d(9), 1)]


def test_top_k_numbers_rows_and_breaks_ties(spark):
    df = spark.createDataFrame([("a", 3), ("b", 5), ("c", 5), ("d", 1)], "name string, n int")
    got = [tuple(r) for r in top_k(df, [F.desc("n"), F.asc("name")], 3, rank_col="rk").orderBy("rk").collect()]
    assert got == [("b", 5, 1), ("c", 5, 2), ("a", 3, 3)]
    assert top_k(df.where("n > 10"), [F.desc("n")], 3).collect() == []


def test_followed_by_needs_a_strictly_earlier_first_event(spark):
    df = spark.createDataFrame(
        [(1, d(1), "pro"), (1, d(5), "basic"), (1, d(7), "basic"),
         (2, d(4), "pro"), (2, d(4), "basic"),
         (3, d(2), "basic"), (3, d(6), "pro")],
        "k long, t date, what string",
    )
    got = sorted(tuple(r) for r in followed_by(
        df, "k", "t", F.col("what") == "pro", F.col("what") == "basic"
    ).collect())
    assert got == [(1, d(5))]


def test_events_relative_to_inclusive_strict_and_bad_direction(spark):
    events = spark.createDataFrame([("a", d(1)), ("a", d(5)), ("a", None), ("b", d(3))], "k string, t date")
    anchors = spark.createDataFrame([("a", d(5))], "k string, at date")
    after = sorted(r.t for r in events_relative_to(events, anchors, "k", "t", "at", "after").collect())
    before_strict = sorted(r.t for r in events_relative_to(events, anchors, "k", "t", "at", "before", False).collect())
    assert after == [d(5)]
    assert before_strict == [d(1)]
    with pytest.raises(ValueError):
        events_relative_to(events, anchors, "k", "t", "at", "sideways")


def test_with_next_and_shares(spark):
    df = spark.createDataFrame([(1, d(1)), (1, d(4)), (2, d(2))], "k long, t date")
    nxt = sorted(tuple(r) for r in with_next(df, "k", ["t"], {"t_next": "t"}).collect())
    assert nxt == [(1, d(1), d(4)), (1, d(4), None), (2, d(2), None)]
    counts = spark.createDataFrame([("x", 1), ("y", 2)], "g string, n long")
    shared = {r.g: r.pct for r in with_share(counts, "n", distinct_count(df, "k"), "pct").collect()}
    assert str(shared["x"]) == "50.0" and str(shared["y"]) == "100.0"
