"""Customers scored by how recently, how often and for how much they bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions import money
from patronage.functions.numeric import int_div
from patronage.operators import counts_below
from patronage.plans.loyalty.analyses import WALK_IN
from patronage.sources import read_tables, shared_dir

SCORES = {"last_visit": "recency_score", "visits": "frequency_score", "spent": "spend_score"}


def customer_rfm_scores(purchases: DataFrame, menu: DataFrame, levels: int = 5) -> DataFrame:
    """Last visit, visits and spend of every named customer, each scored from 1 to ``levels``.

    The best score means that at least four in five customers (with five levels) did worse; equal
    values get equal scores.
    """
    customers = (
        purchases.where(F.col("order_date").isNotNull() & (F.col("customer_id") != WALK_IN))
        .join(menu.select("product_id", "price"), "product_id", "left")
        .groupBy("customer_id", "order_date")
        .agg(F.sum("price").alias("spent"))
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_visit"),
            F.count("*").alias("visits"),
            money(F.coalesce(F.sum("spent"), F.lit(0))).alias("spent"),
        )
        .checkpoint()  # one row a customer, read once per score
    )
    scored = customers
    for name, score in SCORES.items():
        standing = counts_below(customers, name).select(
            F.col("value").alias(name), (int_div(levels * F.col("below"), F.col("total")) + 1).cast("int").alias(score)
        )
        scored = scored.join(standing, name)
    return scored.select("customer_id", *SCORES, *SCORES.values())


def run_customer_rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    shared_dir(spark)  # a local session gets a folder for checkpoints
    return customer_rfm_scores(*read_tables(spark, tables_dir, ["purchases", "menu"]))
