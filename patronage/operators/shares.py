"""Counts per group as a share of a whole population."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.numeric import percent_half_up


def distinct_count(df: DataFrame, key: str) -> Column:
    """The number of distinct ``key`` values, as a scalar subquery column.

    Spark runs the subquery once and inlines its single value, so no join
    (and no pairing of rows) is needed to divide by it.
    """
    return df.agg(F.count_distinct(key)).scalar()


def with_share(
    counts: DataFrame,
    count_col: str,
    population: Column,
    share_col: str,
    scale: int = 1,
    precision: int = 4,
) -> DataFrame:
    """Attach ``100 * count / population`` rounded half up, as a decimal."""
    return counts.withColumn(
        share_col, percent_half_up(F.col(count_col), population, scale, precision)
    )
