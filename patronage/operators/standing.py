"""Where a value stands among all values: how many are smaller."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def counts_below(df: DataFrame, value: str) -> DataFrame:
    """Every different value with the rows below it and all rows: ``value, below, total``.

    Values are sorted into ranges, one a task, which count on their own; only one row per range is
    summed up in order.  Null is below everything else.
    """
    ranges = (
        df.groupBy(F.col(value).alias("value"))
        .agg(F.count("*").alias("n"))
        .repartitionByRange("value")
        .withColumn("range", F.spark_partition_id())
        .checkpoint()
    )
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ranges.groupBy("range")
        .agg(F.sum("n").alias("n"))
        .select("range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"), F.sum("n").over(Window.partitionBy()).alias("total"))
    )
    smaller = F.sum("n").over(Window.partitionBy("range").orderBy("value")) - F.col("n")
    return ranges.join(starts, "range").select("value", (F.col("start") + smaller).alias("below"), "total")
