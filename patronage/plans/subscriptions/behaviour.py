"""How subscribers move on: the way up to the annual plan, and the risk that they leave."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.functions import percent_half_up
from patronage.operators import funnel
from patronage.plans.subscriptions.analyses import AS_OF, HISTORY_ORDER, periods
from patronage.sources import read_tables
from patronage.sources.schemas import BASIC_MONTHLY, CHURN, PRO_ANNUAL, PRO_MONTHLY, TRIAL

UPGRADE_STEPS = (TRIAL, BASIC_MONTHLY, PRO_MONTHLY, PRO_ANNUAL)
UPGRADE_DAYS = 365
PAID = (BASIC_MONTHLY, PRO_MONTHLY, PRO_ANNUAL)
CHURN_DAYS = 90
#: Past dates to learn from: their distance in days, and how many.
SNAPSHOT_STEP, SNAPSHOTS = 30, 24
#: Subscribers are compared with those on the same plan for as many of these spans (days).
TENURE_BAND = 30
#: A group's own record weighs as much as its plan's once it holds this many subscribers.
PRIOR_WEIGHT = 20


def upgrade_funnel(
    subscriptions: DataFrame, steps: Sequence[int] = UPGRADE_STEPS, limit_days: int = UPGRADE_DAYS
) -> DataFrame:
    """Subscribers who take these plans in order within ``limit_days``, per step."""
    reached = funnel(subscriptions, "customer_id", "start_date", "plan_id", steps, limit_days)
    first = F.max(F.when(F.col("step") == 1, F.col("entities"))).over(Window.partitionBy())
    return reached.select(
        "step",
        F.col("code").alias("plan_id"),
        F.col("entities").alias("customers"),
        percent_half_up(F.col("entities"), first).alias("share_pct"),
    )


def _group(plan: str, days: Column) -> list[Column]:
    return [F.col(plan).alias("plan_id"), F.floor(days / TENURE_BAND).cast("int").alias("band")]


def churn_risk(subscriptions: DataFrame, as_of: str = AS_OF, horizon: int = CHURN_DAYS) -> DataFrame:
    """Paying subscribers on ``as_of``, whether they churned within ``horizon`` days, and their learned risk.

    What happened after past dates teaches the risk: on each of them, subscribers are grouped by plan and time
    on it, and those who had churned ``horizon`` days later are counted.  Small groups lean on
    the record of their plan, and plans on that of everybody.  Past dates lie at least ``horizon`` days back, so
    nothing after ``as_of`` plays a part.
    """
    day = F.to_date(F.lit(as_of))
    following = Window.partitionBy("customer_id").orderBy(*HISTORY_ORDER).rowsBetween(1, Window.unboundedFollowing)
    left = F.min(F.when(F.col("plan_id") == CHURN, F.col("start_date"))).over(following)
    # Rows that start on one day count as one change, to the last of them.
    spans = (
        periods(subscriptions)
        .withColumn("left_on", left)
        .where(F.col("plan_id").isin(*PAID) & (F.col("start_date") <= day))
        .where("end_date is null or end_date > start_date")
    )
    # Past dates are numbered backwards from the last one whose outcome is known.
    newest = F.date_sub(day, horizon)
    oldest = F.floor(F.datediff(newest, "start_date") / SNAPSHOT_STEP)
    latest = F.when(
        F.col("end_date") <= newest, F.floor(F.datediff(newest, "end_date") / SNAPSHOT_STEP) + 1
    ).otherwise(0)
    past = (
        spans.withColumns({"a": latest.cast("int"), "b": F.least(oldest, F.lit(SNAPSHOTS - 1)).cast("int")})
        .where("a <= b")
        .withColumn("past_day", F.explode(F.transform(F.sequence("a", "b"), lambda k: F.date_sub(newest, k * SNAPSHOT_STEP))))
    )
    churned = F.coalesce(F.col("left_on") <= F.date_add("past_day", horizon), F.lit(False))
    groups = (
        past.groupBy(*_group("plan_id", F.datediff("past_day", "start_date")))
        .agg(F.count("*").alias("n"), F.count_if(churned).alias("churned"))
    )

    def rate(within: Window, prior: Column) -> Column:
        return (F.sum("churned").over(within) + PRIOR_WEIGHT * prior) / (F.sum("n").over(within) + PRIOR_WEIGHT)

    learned = (
        groups.withColumn("overall", F.sum("churned").over(Window.partitionBy()) / F.sum("n").over(Window.partitionBy()))
        .withColumn("of_plan", rate(Window.partitionBy("plan_id"), F.col("overall")))
        .withColumn("risk", (F.col("churned") + PRIOR_WEIGHT * F.col("of_plan")) / (F.col("n") + PRIOR_WEIGHT))
    )
    plans = learned.groupBy("plan_id").agg(F.first("of_plan").alias("of_plan"))
    overall = learned.agg(F.first("overall")).scalar()
    now = spans.where(F.col("end_date").isNull() | (F.col("end_date") > day)).select(
        "customer_id",
        *_group("plan_id", F.datediff(day, "start_date")),
        F.coalesce(F.col("left_on") <= F.date_add(day, horizon), F.lit(False)).alias("churned"),
    )
    return (
        now.join(learned.select("plan_id", "band", "risk"), ["plan_id", "band"], "left")
        .join(plans, "plan_id", "left")
        .select(
            "customer_id",
            "plan_id",
            "churned",
            F.coalesce("risk", "of_plan", overall, F.lit(0.0)).cast("double").alias("churn_probability"),
        )
    )


def run_upgrade_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return upgrade_funnel(*read_tables(spark, tables_dir, ["subscriptions"]))


def run_churn_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churn_risk(*read_tables(spark, tables_dir, ["subscriptions"]))
