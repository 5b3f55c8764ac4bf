"""Funnels: how many entities pass a series of steps in order, within a time limit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def funnel(df: DataFrame, key: str, date: str, code: str, steps: Sequence[int], limit_days: int) -> DataFrame:
    """Entities that reach each step: ``step, code, entities``, one row per step.

    Steps are events with these codes on strictly later dates; any other events may lie between
    them, and the last may be at most ``limit_days`` after the first.  Every event remembers the latest
    first step from which it can be reached.  A later first step is never worse, so one value per
    event is enough, and each step is a running maximum over the history.
    """
    events = df.where(F.col(code).isin(*steps)).select(key, F.unix_date(date).alias("_day"), code).distinct()
    before = Window.partitionBy(key).orderBy("_day").rangeBetween(Window.unboundedPreceding, -1)
    for i, step in enumerate(steps):
        began = F.max(f"_began{i - 1}").over(before) if i else F.col("_day")
        events = events.withColumn(f"_began{i}", F.when(F.col(code) == step, began))
    reached = [F.max(F.col("_day") - F.col(f"_began{i}") <= limit_days).alias(f"_step{i}") for i in range(len(steps))]
    totals = events.groupBy(key).agg(*reached).agg(*[F.count_if(f"_step{i}").alias(f"_step{i}") for i in range(len(steps))])
    return totals.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(i + 1).alias("step"), F.lit(step).alias("code"), F.col(f"_step{i}").alias("entities"))
                    for i, step in enumerate(steps)
                ]
            )
        )
    )
