"""Operators over per-entity event histories (plan changes, purchases).

A history is ordered by time and then by a tie-break column.  Identical rows
are one event, and removing them first is what bounds a history: after
de-duplication an entity has at most one row per day and code, however many
copies the raw table holds.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distinct_events(df: DataFrame) -> DataFrame:
    """Identical rows count once (combined map-side before the shuffle)."""
    return df.distinct()


def snapshot_as_of(
    df: DataFrame,
    key: str,
    time: str,
    tiebreak: str,
    as_of: dt.date | Column,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Each entity's latest row with ``time <= as_of``; the larger tie-break wins.

    Returns ``key, time, tiebreak`` and any carried columns of that row.  The
    ``row_number() == 1`` filter runs as a window group limit on both sides
    of the shuffle, so a busy entity sends one row per input partition and
    identical rows need no removal first.
    """
    cutoff = as_of if isinstance(as_of, Column) else F.lit(as_of)
    w = Window.partitionBy(key).orderBy(
        F.col(time).desc(), F.col(tiebreak).desc(), *[F.col(c).desc() for c in carry]
    )
    return (
        df.where(F.col(time) <= cutoff)
        .select(key, time, tiebreak, *carry)
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


def with_next(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    cols: dict[str, str],
) -> DataFrame:
    """Add the next row's values in each entity's history (null on the last row).

    ``cols`` maps new column names to the columns whose next value they take.
    Apply to de-duplicated histories so each window partition stays bounded.
    """
    w = Window.partitionBy(key).orderBy(*order)
    out = df
    for name, source in cols.items():
        out = out.withColumn(name, F.lead(source).over(w))
    return out


def followed_by(
    df: DataFrame,
    key: str,
    time: str,
    first: Column,
    then: Column,
) -> DataFrame:
    """Entities having a ``first`` event strictly before some ``then`` event.

    Returns ``key`` and ``then_time``: the earliest qualifying ``then`` time.
    Done as two aggregations and one join on the key, never pairing rows.
    """
    earliest_first = df.where(first).groupBy(key).agg(F.min(time).alias("_first_time"))
    thens = df.where(then).select(key, F.col(time).alias("_then_time")).distinct()
    return (
        thens.join(earliest_first, key)
        .where(F.col("_then_time") > F.col("_first_time"))
        .groupBy(key)
        .agg(F.min("_then_time").alias("then_time"))
    )
