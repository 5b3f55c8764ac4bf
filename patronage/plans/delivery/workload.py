"""Runners' shifts, and how busy the road was when orders came in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions import parse_pickup
from patronage.operators import running_total
from patronage.plans.delivery.analyses import road_changes
from patronage.plans.orders.analyses import runner_rows_once
from patronage.sources import read_tables

SHIFT_GAP_HOURS = 4


def runner_shifts(runner_orders: DataFrame, gap_hours: int = SHIFT_GAP_HOURS) -> DataFrame:
    """Shifts of each runner: pickups less than ``gap_hours`` apart belong together.

    Spark merges the pickups of a shift before and after the shuffle, so a busy runner does not
    gather single pickups in one task.
    """
    pickups = (
        runner_rows_once(runner_orders)
        .select("runner_id", parse_pickup("pickup_time").alias("pickup_at"))
        .where("pickup_at is not null")
    )
    # Session windows that touch are merged and pickups are whole seconds, so one second less keeps
    # a gap of exactly these hours.
    shift = F.session_window("pickup_at", f"{gap_hours * 3600 - 1} seconds")
    return (
        pickups.groupBy("runner_id", shift.alias("shift"))
        .agg(F.min("pickup_at").alias("shift_start"), F.max("pickup_at").alias("shift_end"), F.count("*").alias("deliveries"))
        .select("runner_id", "shift_start", "shift_end", "deliveries")
    )


def deliveries_under_way_per_order(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Deliveries on the road, of all runners, at the moment each order came in.

    Moments of orders are put among the moments at which deliveries start and end, where a running
    total tells how many are under way; no order meets a delivery.
    """
    orders = customer_orders.groupBy("order_id").agg(F.min("order_time").alias("ordered_at"))
    moments = orders.select(F.col("ordered_at").alias("moment"), F.lit(0).alias("change"))
    totals = running_total(road_changes(runner_orders).union(moments)).select(
        F.col("moment").alias("ordered_at"), F.col("total").alias("under_way")
    )
    return orders.join(totals, "ordered_at", "left").select(
        "order_id", "ordered_at", F.coalesce("under_way", F.lit(0)).cast("bigint").alias("under_way")
    )


def run_runner_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runner_shifts(*read_tables(spark, tables_dir, ["runner_orders"]))


def run_deliveries_under_way_per_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deliveries_under_way_per_order(*read_tables(spark, tables_dir, ["customer_orders", "runner_orders"]))
