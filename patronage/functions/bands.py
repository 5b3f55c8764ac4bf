"""Fixed-width day bands with upper-inclusive edges: '0-30', '31-60', ..."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def band_labels(width: int = 30, buckets: int = 12) -> list[str]:
    """Labels of the bands in order; the first band starts at 0."""
    labels = [f"0-{width}"]
    labels += [f"{k * width + 1}-{(k + 1) * width}" for k in range(1, buckets)]
    return labels


def bucket_label(days: Column, width: int = 30, buckets: int = 12) -> Column:
    """Band of a day count.

    The first band holds every value up to ``width`` (negatives too); values
    above ``width * buckets`` get null, which forms its own band.
    """
    labels = band_labels(width, buckets)
    expr = F.when(days <= F.lit(width), F.lit(labels[0]))
    for k in range(1, buckets):
        expr = expr.when(days <= F.lit((k + 1) * width), F.lit(labels[k]))
    return expr
