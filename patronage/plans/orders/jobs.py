"""End-to-end order jobs: read the inputs with their declared schemas, write results.

Outputs are Parquet tables under ``output_dir`` (by default a folder for the
job and its inputs under the shared ``spark.checkpoint.dir``), written with
``mode("overwrite")`` so a rerun after a stop replaces them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

import patronage
from patronage.plans.orders import analyses as a
from patronage.sources import job_dir, read_tables, write_results, write_table


def _out(spark: SparkSession, job: str, tables_dir: str, output_dir: str | None) -> str:
    return output_dir or job_dir(spark, job, patronage.__version__, tables_dir)


def orders_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the ten order analyses with default parameters and write each result.

    Four analyses need the delivered order lines, whose semi join shuffles
    both large tables; those lines are written once under ``_shared`` in the
    output folder and read back by all four.
    """
    out = _out(spark, "orders_report", tables_dir, output_dir)
    lines, runs, names = read_tables(
        spark, tables_dir, ["customer_orders", "runner_orders", "pizza_names"]
    )
    shared = write_table(a.delivered_lines(lines, runs), os.path.join(out, "_shared", "delivered_lines"))
    delivered = spark.read.parquet(shared)
    results = [
        ("items_ordered", a.items_ordered(lines)),
        ("unique_orders", a.unique_orders(lines)),
        ("deliveries_by_runner", a.deliveries_by_runner(runs)),
        ("delivered_items_by_type", a.delivered_items_by_type(lines, runs, names, delivered)),
        ("items_by_customer_and_type", a.items_by_customer_and_type(lines, names)),
        ("largest_delivered_order", a.largest_delivered_order(lines, runs, delivered)),
        ("item_changes_by_customer", a.item_changes_by_customer(lines, runs, delivered=delivered)),
        ("items_with_both_changes", a.items_with_both_changes(lines, runs, delivered)),
        ("volume_by_hour", a.volume_by_hour(lines)),
        ("volume_by_weekday", a.volume_by_weekday(lines)),
    ]
    return write_results(spark, results, out)


def write_order_lines_clean(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned order lines table and return it as stored."""
    lines, names = read_tables(spark, tables_dir, ["customer_orders", "pizza_names"])
    path = os.path.join(_out(spark, "order_lines_clean", tables_dir, output_dir), "lines")
    write_table(a.order_lines_clean(lines, names), path)
    return spark.read.parquet(path)


def write_orphan_orders(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the orphan order list as a side table for follow-up and return it."""
    lines, runs = read_tables(spark, tables_dir, ["customer_orders", "runner_orders"])
    path = os.path.join(_out(spark, "orphan_orders", tables_dir, output_dir), "orphans")
    write_table(a.orphan_orders(lines, runs), path)
    return spark.read.parquet(path)
