"""Month-end plan mixes as they were reported, beside what is known today."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.operators import in_force_at_month_ends, month_end_of_index, month_index
from patronage.sources import read_tables


def _periods_of(records: DataFrame) -> DataFrame:
    """Plans in force per customer as periods: plan_id, start, end (null: still in force).

    ``records`` are plan changes that count from one month to another: customer_id, change (start date and
    plan; the largest that counts is in force), first and last, the latter null if it counts for good.
    Those are followed by a running maximum; only the few that end are spread over their months.
    """
    ending = records.where("last is not null and first <= last")
    none = F.lit(None).cast(records.schema["change"].dataType)
    months = (
        records.where("last is null")
        .select("customer_id", F.col("first").alias("month"), F.col("change").alias("lasting"), none.alias("passing"))
        .union(ending.select("customer_id", F.explode(F.sequence("first", "last")), none, "change"))
        .union(ending.select("customer_id", F.col("last") + 1, none, none))
        .groupBy("customer_id", "month")
        .agg(F.max("lasting").alias("lasting"), F.max("passing").alias("passing"))
    )
    history = Window.partitionBy("customer_id").orderBy("month")
    best = F.greatest(F.max("lasting").over(history), F.col("passing"))
    return months.select(
        best["plan_id"].alias("plan_id"),
        month_end_of_index(F.col("month")).alias("start"),
        month_end_of_index(F.lead("month").over(history)).alias("end"),
    ).where("plan_id is not null")


def plan_mix_restatement(plan_change_log: DataFrame) -> DataFrame:
    """Customers per plan at every month end, as known then and as known after the last message.

    A message about a change counts from the month it arrives in until a later one about the same
    change does; one without a plan withdraws the change.
    """
    received = month_index(F.to_date("received_at"))
    bounds = plan_change_log.agg(F.struct(F.min(received).alias("a"), F.max(received).alias("b"))).scalar()
    of_change = Window.partitionBy("change_id").orderBy("received_at")
    records = (
        plan_change_log.dropDuplicates(["change_id", "received_at"])
        .withColumn("replaced", month_index(F.to_date(F.lead("received_at").over(of_change))))
        .where("plan_id is not null")
        .select(
            "customer_id",
            F.struct("start_date", "plan_id").alias("change"),
            F.greatest(received, month_index(F.col("start_date"))).alias("first"),
            (F.col("replaced") - 1).alias("last"),
            month_index(F.col("start_date")).alias("started"),
        )
    )
    today = records.where("last is null").withColumn("first", F.col("started"))

    def counts(of: DataFrame, reported: Column, restated: Column) -> DataFrame:
        mix = in_force_at_month_ends(_periods_of(of), "plan_id", "start", "end", bounds["a"], bounds["b"])
        return mix.select("month_end", "plan_id", reported.alias("reported"), restated.alias("restated"))

    n, none = F.col("in_force"), F.lit(0).cast("bigint")
    return (
        counts(records, n, none)
        .union(counts(today, none, n))
        .groupBy("month_end", "plan_id")
        .agg(F.sum("reported").alias("reported"), F.sum("restated").alias("restated"))
    )


def run_plan_mix_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan_mix_restatement(*read_tables(spark, tables_dir, ["plan_change_log"]))
