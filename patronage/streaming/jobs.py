"""Metrics kept current from input tables read as streams.

Each job reads its tables with Structured Streaming (up to 1000 files per micro-batch) and keeps
its running state in Spark's checkpointed state store.  Results by customer, order or day
go to a keyed table, where a batch writes only the keys it changed (``run_updates``).  Results
of a few rows, such as one per hour, are rewritten whole (``run_complete``).  Either way a batch
that ran but was not committed runs again and writes the same rows, so a restart from the
checkpoint neither loses nor repeats any.

No watermark is set: late rows must still update their key, so the state keeps every key.
The keys are bounded by the business (customers, orders, days), not by the number of events.

Every job takes ``(spark, tables_dir)`` plus an optional work folder for its checkpoint and
result; by default that folder lies under the shared ``spark.checkpoint.dir`` and is the same for
the same inputs, so rerunning a job resumes it.  An input table that was written anew, not just
added to, counts as new input.  A run processes what has arrived and ends, which suits scheduled
runs.  Jobs that write a keyed table also take an ``interval`` such as ``"1 minute"``: they then look for
new rows that often until their query is stopped.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import patronage
from patronage.functions import delivery_status, is_cancelled, is_delivered, money, month_start
from patronage.sources import file_fingerprint, job_dir, read_keyed, read_stream, read_table, upsert
from patronage.sources.schemas import TRIAL


def work_dir_for(
    spark: SparkSession, job: str, tables_dir: str, work_dir: str | None, *streamed: str
) -> str:
    """The given work folder, or one keyed by job, library version and streamed input.

    A replaced input gets a fresh folder (see ``file_fingerprint``); one that only
    grew keeps its folder, so new files resume from the checkpoint.
    """
    if work_dir:
        return work_dir
    fingerprints = [file_fingerprint(spark, tables_dir, name) for name in streamed]
    return job_dir(spark, job, patronage.__version__, tables_dir, *fingerprints)


def run_updates(
    state: DataFrame, keys: list[str], work: str, interval: str | None = None
) -> DataFrame:
    """Run a streaming aggregation, writing the keys that a batch changed to a keyed table.

    Returns the table once the available input is processed or, with an ``interval``, once the
    query has been stopped.
    """
    out = os.path.join(work, "result")
    writer = (
        state.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: upsert(batch, batch_id, out, keys))
        .option("checkpointLocation", os.path.join(work, "checkpoint"))
    )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer.trigger(**trigger).start().awaitTermination()
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in state.schema)
    return read_keyed(state.sparkSession, out, keys, columns)


def run_complete(state: DataFrame, work: str) -> str:
    """Run a streaming aggregation, rewriting the result table after each batch.

    Returns the result table's path once the available input is processed.
    """
    out = os.path.join(work, "result")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    writer = (
        state.writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", os.path.join(work, "checkpoint"))
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    return out


def _result(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """A snapshot of the result table, or an empty one before the first batch.

    The table is rewritten in place by later batches, so the snapshot is cut
    off from it with a reliable checkpoint under the shared checkpoint folder;
    a DataFrame returned here keeps its rows whatever runs next.
    """
    try:
        current = spark.read.parquet(out)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        # The table does not exist before the first batch.
        return spark.createDataFrame([], schema)
    return current.checkpoint(eager=True)


def streaming_customer_spend(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, interval: str | None = None
) -> DataFrame:
    """Running spend per customer over purchases, priced against the fixed menu."""
    work = work_dir_for(spark, "streaming_customer_spend", tables_dir, work_dir, "purchases")
    purchases = read_stream(spark, tables_dir, "purchases")
    menu = read_table(spark, tables_dir, "menu").select("product_id", "price")
    state = purchases.join(menu, "product_id").groupBy("customer_id").agg(
        money(F.sum("price")).alias("total_spent")
    )
    return run_updates(state, ["customer_id"], work, interval)


def streaming_hourly_order_volume(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Pizzas ordered per hour of day, counted from order lines read as a stream."""
    work = work_dir_for(spark, "streaming_hourly_order_volume", tables_dir, work_dir, "customer_orders")
    lines = read_stream(spark, tables_dir, "customer_orders")
    state = lines.groupBy(F.hour("order_time").alias("hour_of_the_day")).agg(
        F.count("*").alias("number_of_pizzas_ordered")
    )
    out = run_complete(state, work)
    return _result(spark, out, "hour_of_the_day int, number_of_pizzas_ordered bigint").orderBy(
        "hour_of_the_day"
    )


def streaming_daily_orders(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, interval: str | None = None
) -> DataFrame:
    """Pizzas and orders per order day; late lines still update their own day.

    Every line adds to its day's lines, and the first line of an order on a day
    adds to that day's orders.  Seen orders stay in the de-duplication state.
    """
    work = work_dir_for(spark, "streaming_daily_orders", tables_dir, work_dir, "customer_orders")
    lines = read_stream(spark, tables_dir, "customer_orders").select(
        F.to_date("order_time").alias("order_date"), "order_id"
    )
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    firsts = lines.dropDuplicates(["order_date", "order_id"])
    counts = lines.select("order_date", one.alias("lines"), none.alias("orders")).union(
        firsts.select("order_date", none.alias("lines"), one.alias("orders"))
    )
    state = counts.groupBy("order_date").agg(F.sum("lines").alias("lines"), F.sum("orders").alias("orders"))
    return run_updates(state, ["order_date"], work, interval)


def streaming_runner_success(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Delivery success percentage per runner; an order's copies count once.

    Seen order ids stay in the de-duplication state, so a copy arriving much
    later is recognised.
    """
    work = work_dir_for(spark, "streaming_runner_success", tables_dir, work_dir, "runner_orders")
    rows = read_stream(spark, tables_dir, "runner_orders")
    state = (
        rows.dropDuplicates(["order_id"])
        .groupBy("runner_id")
        .agg(
            F.count_if(is_delivered("pickup_time")).alias("delivered"),
            F.count_if(is_cancelled("pickup_time")).alias("cancelled"),
        )
    )
    out = run_complete(state, work)
    counts = _result(spark, out, "runner_id bigint, delivered bigint, cancelled bigint")
    return counts.where(F.col("delivered") > 0).select(
        "runner_id",
        (
            F.lit(100.0) * F.col("delivered").cast("double")
            / (F.col("delivered") + F.col("cancelled")).cast("double")
        ).alias("successful_delivery_percentage"),
    )


def streaming_plan_state(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, interval: str | None = None
) -> DataFrame:
    """Current plan per subscriber: the latest start, the larger plan id on a tie.

    The state keeps the maximum (start_date, plan_id) per subscriber, so a
    late row older than the state never replaces it and copies change nothing.
    """
    work = work_dir_for(spark, "streaming_plan_state", tables_dir, work_dir, "subscriptions")
    changes = read_stream(spark, tables_dir, "subscriptions")
    state = (
        changes.groupBy("customer_id")
        .agg(F.max(F.struct("start_date", "plan_id")).alias("latest"))
        .select("customer_id", "latest.plan_id", "latest.start_date")
    )
    latest = run_updates(state, ["customer_id"], work, interval)
    plans = read_table(spark, tables_dir, "plans").select("plan_id", "plan_name")
    return latest.join(plans, "plan_id", "left").select("customer_id", "plan_id", "plan_name", "start_date")


def streaming_order_status(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, interval: str | None = None
) -> DataFrame:
    """Live order board: one row per order known from its lines, its runner row or both.

    Both streams feed one state per order, so it does not matter which side arrives
    first, how late, or whether it arrives at all.  Copies of a runner row leave the state as it is.
    """
    work = work_dir_for(
        spark, "streaming_order_status", tables_dir, work_dir, "customer_orders", "runner_orders"
    )
    lines = read_stream(spark, tables_dir, "customer_orders").select(
        "order_id", F.lit(1).cast("bigint").alias("pizzas"), "order_time"
    )
    runs = read_stream(spark, tables_dir, "runner_orders").select(
        "order_id",
        F.lit(0).cast("bigint").alias("pizzas"),
        F.struct(delivery_status("pickup_time").alias("status"), "runner_id").alias("run"),
    )
    state = (
        lines.unionByName(runs, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(F.max("run").alias("run"), F.sum("pizzas").alias("pizzas"), F.min("order_time").alias("ordered_at"))
        .select(
            "order_id",
            F.coalesce("run.status", F.lit("unassigned")).alias("status"),
            "run.runner_id",
            "pizzas",
            "ordered_at",
        )
    )
    return run_updates(state, ["order_id"], work, interval)


def streaming_corrected_subscriptions(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, interval: str | None = None
) -> DataFrame:
    """Plan changes as last reported, while late reports, corrections and withdrawals arrive.

    The latest message about a change counts, in whatever order messages are read; a
    message without a plan withdraws the change.  ``late`` tells a change first reported after its
    start date, ``corrected`` one with messages of different times.
    """
    work = work_dir_for(
        spark, "streaming_corrected_subscriptions", tables_dir, work_dir, "plan_change_log"
    )
    messages = read_stream(spark, tables_dir, "plan_change_log")
    latest = F.max(F.struct("received_at", "customer_id", "plan_id", "start_date")).alias("latest")
    state = (
        messages.groupBy("change_id")
        .agg(latest, F.min("received_at").alias("first_received"))
        .select(
            "change_id",
            "latest.customer_id",
            "latest.plan_id",
            "latest.start_date",
            (F.to_date("first_received") > F.col("latest.start_date")).alias("late"),
            (F.col("first_received") < F.col("latest.received_at")).alias("corrected"),
        )
    )
    # A withdrawn change keeps a row without a plan, which overrides its earlier ones.
    return run_updates(state, ["change_id"], work, interval).where("plan_id is not null")


def streaming_trial_starts_by_month(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Distinct trial rows per start month; a repeated row counts once however late."""
    work = work_dir_for(spark, "streaming_trial_starts_by_month", tables_dir, work_dir, "subscriptions")
    changes = read_stream(spark, tables_dir, "subscriptions")
    state = (
        changes.where(F.col("plan_id") == TRIAL)
        .dropDuplicates(["customer_id", "plan_id", "start_date"])
        .groupBy(month_start("start_date").alias("month_start"))
        .agg(F.count("*").alias("plan_count"))
    )
    out = run_complete(state, work)
    return _result(spark, out, "month_start date, plan_count bigint").orderBy("month_start")
