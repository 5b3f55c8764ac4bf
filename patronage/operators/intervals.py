"""Counting periods in force at every month end, without expanding them.

A period [start, end) is in force at month end D when start <= D < end.  It
adds one to its group from the month of ``start`` and stops after the last
month end before ``end``.  Each period therefore contributes a +1 and a -1 to
a (group, month) tally; a running sum per group over months gives the count
in force.  The work is linear in the number of periods, and only the small
(group, month) table is ever spread over months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def month_index(d: Column) -> Column:
    """Months since January of year 0: year * 12 + month - 1."""
    return F.year(d) * F.lit(12) + F.month(d) - F.lit(1)


def month_end_of_index(i: Column) -> Column:
    return F.last_day(F.make_date(F.floor(i / 12).cast("int"), (i % 12 + 1).cast("int"), F.lit(1)))


def in_force_at_month_ends(
    periods: DataFrame,
    group: str,
    start: str,
    end: str,
    first_month: Column,
    last_month: Column,
) -> DataFrame:
    """Rows ``month_end, group, in_force`` for every month end with a period in force.

    ``end`` may be null (open period).  ``first_month`` and ``last_month`` are
    month indexes (see :func:`month_index`) bounding the months reported,
    typically scalar subqueries over the data.
    """
    s, e = F.col(start), F.col(end)
    first_idx = month_index(s)
    # The last month end strictly before `end` is the day before end's month starts.
    stop_idx = F.when(e.isNull(), last_month + 1).otherwise(month_index(e))
    bounded = periods.select(
        F.col(group).alias("_g"),
        F.greatest(first_idx, first_month).alias("_from"),
        F.least(stop_idx, last_month + 1).alias("_to"),
    ).where(F.col("_from") < F.col("_to"))
    changes = F.array(
        F.struct(F.col("_from").alias("_m"), F.lit(1).alias("_delta")),
        F.struct(F.col("_to").alias("_m"), F.lit(-1).alias("_delta")),
    )
    deltas = (
        bounded.select("_g", F.inline(changes))
        .groupBy("_g", "_m")
        .agg(F.sum("_delta").alias("_delta"))
    )
    w = Window.partitionBy("_g").orderBy("_m")
    steps = deltas.withColumn(
        "_count", F.sum("_delta").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ).withColumn("_next", F.lead("_m").over(w))
    spread = steps.where((F.col("_count") > 0) & (F.col("_m") <= last_month)).select(
        "_g",
        "_count",
        F.explode(
            F.sequence(F.col("_m"), F.least(F.coalesce(F.col("_next"), last_month + 1), last_month + 1) - 1)
        ).alias("_i"),
    )
    return spread.select(
        month_end_of_index(F.col("_i")).alias("month_end"),
        F.col("_g").alias(group),
        F.col("_count").cast("bigint").alias("in_force"),
    )
