"""End-to-end delivery jobs: read the inputs with their declared schemas, write results.

Raw delivery text is only read, never rewritten in place: typed values and
unreadable text go to new tables.  Outputs are overwritten on a rerun.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

import patronage
from patronage.plans.delivery import analyses as a
from patronage.sources import job_dir, read_tables, write_results, write_table


def _out(spark: SparkSession, job: str, tables_dir: str, output_dir: str | None) -> str:
    return output_dir or job_dir(spark, job, patronage.__version__, tables_dir)


def delivery_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the seven runner and delivery analyses with default parameters and write each.

    The delivered lines with their minutes to pickup feed two analyses; they
    are written once under ``_shared`` in the output folder and read back.
    """
    out = _out(spark, "delivery_report", tables_dir, output_dir)
    runners, lines, runs = read_tables(
        spark, tables_dir, ["runners", "customer_orders", "runner_orders"]
    )
    shared = write_table(
        a.delivered_line_minutes(lines, runs), os.path.join(out, "_shared", "line_minutes")
    )
    line_minutes = spark.read.parquet(shared)
    results = [
        ("weekly_signups", a.weekly_signups(runners)),
        ("pickup_time_by_runner", a.pickup_time_by_runner(lines, runs, line_minutes=line_minutes)),
        ("prep_time_by_order_size", a.prep_time_by_order_size(lines, runs, line_minutes)),
        ("distance_by_customer", a.distance_by_customer(lines, runs)),
        ("delivery_time_range", a.delivery_time_range(runs)),
        ("delivery_speed", a.delivery_speed(runs)),
        ("delivery_success_rate", a.delivery_success_rate(runs)),
    ]
    return write_results(spark, results, out)


def write_delivery_facts(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the typed delivery table and the side table of unreadable raw values.

    Returns the typed table as stored (one row per order).
    """
    (runs,) = read_tables(spark, tables_dir, ["runner_orders"])
    out = _out(spark, "delivery_facts", tables_dir, output_dir)
    facts_path = os.path.join(out, "facts")
    write_table(a.delivery_facts(runs), facts_path)
    write_table(a.unparsed_delivery_text(runs), os.path.join(out, "unparsed_delivery_text"))
    return spark.read.parquet(facts_path)
