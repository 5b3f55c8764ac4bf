"""Subscription revenue: its movements from month to month, and the ledger of single charges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.functions import money
from patronage.operators import month_end_of_index, month_index
from patronage.plans.subscriptions.analyses import AS_OF, billing_step, periods, times_billed
from patronage.sources import read_tables
from patronage.sources.schemas import PRO_ANNUAL

MOVEMENTS = ("new_revenue", "returning_revenue", "expansion", "contraction", "churned")


def recurring_revenue_bridge(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Monthly recurring revenue, and what moved it since the month before.

    Every month end of the data's span has a row: opening revenue, new and returning subscribers,
    rises, falls and losses among the others, and closing revenue.  An annual plan counts
    a twelfth of its price.

    A subscriber's value only changes in months with plan changes, so those are the only months
    looked at per subscriber; totals are then carried over the months, which are few.
    """
    monthly = F.when(F.col("plan_id") == PRO_ANNUAL, F.round(F.col("price") / 12, 2)).otherwise(F.col("price"))
    values = (
        subscriptions.groupBy("customer_id", month_index(F.col("start_date")).alias("month"))
        .agg(F.max(F.struct("start_date", "plan_id")).alias("last"))
        .select("customer_id", "month", F.col("last.plan_id").alias("plan_id"))
        .join(plans.select("plan_id", monthly.alias("value")), "plan_id", "left")
        .withColumn("value", F.coalesce("value", F.lit(0)))
    )
    history = Window.partitionBy("customer_id").orderBy("month")
    paid_before = F.max("value").over(history.rowsBetween(Window.unboundedPreceding, -1)) > 0
    before = F.coalesce(F.lag("value").over(history), F.lit(0))
    value, change = F.col("value"), F.col("value") - F.col("before")
    kind = (
        F.when(change == 0, None)
        .when(F.col("before") == 0, F.when(F.col("paid_before"), "returning_revenue").otherwise("new_revenue"))
        .when(value == 0, "churned")
        .when(change > 0, "expansion")
        .otherwise("contraction")
    )
    moved = (
        values.withColumns({"before": before, "paid_before": paid_before})
        .select("month", change.alias("change"), kind.alias("kind"))
        .groupBy("month")
        .agg(*[F.sum(F.when(F.col("kind") == name, F.col("change"))).alias(name) for name in MOVEMENTS])
    )
    span = subscriptions.agg(month_index(F.min("start_date")).alias("a"), month_index(F.max("start_date")).alias("b"))
    months = span.select(F.explode(F.sequence("a", "b")).alias("month"))
    filled = months.join(moved, "month", "left").select(
        "month", *[money(F.coalesce(name, F.lit(0))).alias(name) for name in MOVEMENTS]
    )
    total = sum((F.col(name) for name in MOVEMENTS[1:]), F.col(MOVEMENTS[0]))
    closing = F.sum(total).over(Window.orderBy("month"))
    return filled.withColumn("closing", closing).select(
        month_end_of_index(F.col("month")).alias("month_end"),
        money(F.col("closing") - total).alias("opening"),
        *MOVEMENTS,
        money(F.col("closing")).alias("closing"),
    )


def billing_ledger(subscriptions: DataFrame, plans: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Every charge up to ``as_of``: subscriber, date, number, plan and amount.

    A plan is charged on its start date and every month (year, if annual) counted from there, while
    it is in force; where a month lacks the day, on its last one.  Plans that are free or unknown charge nothing.
    """
    times = times_billed(F.to_date(F.lit(as_of)))
    charges = (
        periods(subscriptions)
        .join(plans.where("price > 0").select("plan_id", "price"), "plan_id")
        .withColumn("times", times.cast("int"))
        .where("times > 0")
        .withColumn("k", F.explode(F.sequence(F.lit(0), F.col("times") - 1)))
        .withColumn("charge_date", F.add_months("start_date", F.col("k") * billing_step()))
    )
    number = F.row_number().over(Window.partitionBy("customer_id").orderBy("charge_date"))
    return charges.select(
        "customer_id", "charge_date", number.cast("bigint").alias("charge_no"), "plan_id", F.col("price").alias("amount")
    )


def run_recurring_revenue_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recurring_revenue_bridge(*read_tables(spark, tables_dir, ["subscriptions", "plans"]))


def run_billing_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return billing_ledger(*read_tables(spark, tables_dir, ["subscriptions", "plans"]))
