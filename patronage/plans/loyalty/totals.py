"""Sales with all their subtotals, and distinct buyers over any range of days."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import patronage
from patronage.functions import money, month_start
from patronage.sources import job_dir, read_tables, write_table

ROLLING_DAYS = 28
#: Registers (as a power of two) of a day's summary.  Estimates err by 0.4% in the mean.
SUMMARY_PRECISION = 16


def sales_subtotals(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Purchases and spend by month, product and membership, with every subtotal and the grand total.

    The flags ``all_months``, ``all_products`` and ``all_members`` tell totals from missing values.
    Purchases are first counted per customer, day and product, then per combination, so subtotals are built
    from a small table.
    """
    counted = purchases.groupBy("customer_id", "order_date", "product_id").agg(F.count("*").alias("n"))
    is_member = F.when(F.col("order_date") >= F.col("join_date"), "Y").otherwise("N")
    combinations = (
        counted.join(members.select("customer_id", "join_date"), "customer_id", "left")
        .groupBy(month_start("order_date").alias("month_start"), "product_id", is_member.alias("member"))
        .agg(F.sum("n").alias("n"))
        .join(menu.select("product_id", "price"), "product_id", "left")
    )
    return combinations.cube("month_start", "product_id", "member").agg(
        (F.grouping("month_start") == 1).alias("all_months"),
        (F.grouping("product_id") == 1).alias("all_products"),
        (F.grouping("member") == 1).alias("all_members"),
        F.sum("n").alias("purchases"),
        money(F.sum(F.col("price") * F.col("n"))).alias("spend"),
    )


def daily_buyer_summaries(purchases: DataFrame) -> DataFrame:
    """One summary of its buyers per day: ``order_date, buyers``, a sketch of bounded size."""
    return (
        purchases.where("order_date is not null")
        .groupBy("order_date")
        .agg(F.hll_sketch_agg("customer_id", SUMMARY_PRECISION).alias("buyers"))
    )


def buyers_between(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """Estimated distinct buyers in each of ``ranges`` (first_day, last_day), both days included.

    Answers come from the stored summaries alone.  A range without purchases has 0 buyers.
    """
    wanted = ranges.select("first_day", "last_day").distinct()
    days = wanted.withColumn("order_date", F.explode(F.sequence("first_day", "last_day")))
    found = days.join(summaries, "order_date").groupBy("first_day", "last_day").agg(
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).cast("double").alias("buyers")
    )
    return wanted.join(found, ["first_day", "last_day"], "left").select(
        "first_day", "last_day", F.coalesce("buyers", F.lit(0.0)).alias("buyers")
    )


def rolling_distinct_buyers(
    spark: SparkSession, tables_dir: str, days: int = ROLLING_DAYS, output_dir: str | None = None
) -> DataFrame:
    """Write the daily summaries; return the distinct buyers in the ``days`` up to every day with purchases."""
    out = output_dir or job_dir(spark, "rolling_distinct_buyers", patronage.__version__, tables_dir)
    (purchases,) = read_tables(spark, tables_dir, ["purchases"])
    summaries = spark.read.parquet(
        write_table(daily_buyer_summaries(purchases), os.path.join(out, "daily_buyers"))
    )
    ranges = summaries.select(F.date_sub("order_date", days - 1).alias("first_day"), F.col("order_date").alias("last_day"))
    return buyers_between(summaries, ranges).select(F.col("last_day").alias("order_date"), "buyers")


def run_sales_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_subtotals(*read_tables(spark, tables_dir, ["purchases", "menu", "members"]))
