"""Running totals over time, carried from day to day.

A total over a whole table would sort it in one task.  Here every day sums its own changes in
a task of its own, and only one row per day is summed in order to say what each day starts with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_total(changes: DataFrame, moment: str = "moment", change: str = "change") -> DataFrame:
    """The total after all changes up to and including each moment: ``day, moment, total``.

    ``moment`` is a timestamp and may repeat; rows without one are left out.
    """
    # Both uses of the moments share one shuffle: the join on the day has no filter to add to this one.
    moments = (
        changes.where(F.to_date(moment).isNotNull())
        .groupBy(F.to_date(moment).alias("day"), F.col(moment).alias("moment"))
        .agg(F.sum(change).alias("change"))
    )
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        moments.groupBy("day")
        .agg(F.sum("change").alias("change"))
        .select("day", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("start"))
    )
    return moments.join(starts, "day").select(
        "day", "moment", (F.col("start") + F.sum("change").over(Window.partitionBy("day").orderBy("moment"))).alias("total")
    )
