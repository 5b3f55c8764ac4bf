"""Exact ratios and rounding on integer counts.

Shares are rounded half up from the exact ratio, not from a double: in binary
floating point 100 * 23 / 80 is 28.749999..., which would round to 28.7 while
the exact 28.75 rounds to 28.8.  Integer division keeps every step exact for
any count a long can hold.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_div(a: Column, b: Column) -> Column:
    """Integer quotient truncated toward zero (SQL ``div``)."""
    return F.call_function("div", a, b)


def percent_half_up(part: Column, whole: Column, scale: int = 1, precision: int = 4) -> Column:
    """``100 * part / whole`` rounded half up to ``scale`` decimals, as a decimal.

    Null when ``whole`` is zero or null.  Both counts must be non-negative.
    """
    p = 10**scale
    num = part.cast("bigint") * F.lit(200 * p) + whole.cast("bigint")
    den = whole.cast("bigint") * F.lit(2)
    scaled = int_div(num, den)
    value = scaled.cast("decimal(38,0)") / F.lit(p).cast("decimal(38,0)")
    return F.when(whole > 0, value.cast(f"decimal({precision},{scale})"))


def ratio_round_half_away(num: Column, den: Column) -> Column:
    """``num / den`` rounded half away from zero to a whole number, as bigint.

    Null when ``den`` is zero or null; ``den`` must be non-negative.
    """
    n = num.cast("bigint")
    d = den.cast("bigint")
    magnitude = int_div(F.abs(n) * F.lit(2) + d, d * F.lit(2))
    return F.when(d > 0, F.when(n < 0, -magnitude).otherwise(magnitude))


def share_percent(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` as an unrounded double; null when ``whole`` is zero."""
    return F.when(whole > 0, F.lit(100.0) * part.cast("double") / whole.cast("double"))


def money(c: Column) -> Column:
    """Money totals as decimal(38,2)."""
    return c.cast("decimal(38,2)")
