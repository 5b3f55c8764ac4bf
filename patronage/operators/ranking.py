"""Choosing rows by order: the first row per key, the n-th event, a global top k.

``first_per_key`` filters ``row_number() == 1``, which Spark plans as a
window group limit on both sides of the shuffle: each input partition first
keeps only its best row per key, so a key that holds a third of all rows
still sends one row per input partition, not all of its rows, to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _cols(cs: Sequence[ColumnOrName]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    carry: dict[str, ColumnOrName],
) -> DataFrame:
    """One row per key: the carried values of the row that sorts first.

    ``order`` lists ascending sort expressions (negate a number or a day
    number for descending; put ``c.isNull()`` first for nulls last).  The
    carried values break any tie that the order leaves, in the order given,
    so the choice is deterministic.
    """
    carried = [
        (F.col(v) if isinstance(v, str) else v).alias(name) for name, v in carry.items()
    ]
    sort_cols = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    rows = df.select(*keys, *sort_cols, *carried)
    w = Window.partitionBy(*keys).orderBy(
        *[F.col(f"_o{i}") for i in range(len(order))], *[F.col(name) for name in carry]
    )
    return (
        rows.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select(*keys, *carry)
    )


def nth_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int,
) -> DataFrame:
    """Each key's n-th row by ``order``; keys with fewer rows drop out.

    Spark plans the ``row_number() == n`` filter as a window group limit,
    which keeps only the first n rows per key on each side of the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == n).drop("_rn")


def top_k(
    df: DataFrame,
    order: Sequence[Column],
    k: int,
    rank_col: str | None = None,
) -> DataFrame:
    """The k rows that sort first overall; optionally numbered 1..k.

    ``orderBy(...).limit(k)`` becomes a per-partition top k merged on one
    task, so only k rows per partition ever move.
    """
    top = df.orderBy(*order).limit(k)
    if rank_col is None:
        return top
    # The window runs over at most k rows, all already on one task.
    w = Window.orderBy(*order)
    return top.withColumn(rank_col, F.row_number().over(w))
