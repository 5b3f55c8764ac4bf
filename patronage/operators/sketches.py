"""Approximate distinct counts from mergeable sketches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Sketches have 2**16 registers: small counts are all but exact, large ones err by about 0.4%.
PRECISION = 16


def approx_distinct(col: str, precision: int = PRECISION) -> Column:
    """Estimated number of different values of ``col``, as an aggregate; 0 without rows.

    Every group keeps one sketch of fixed size, merged before the shuffle, so a
    group with very many rows costs no more memory than a quiet one.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, precision)).cast("double")
