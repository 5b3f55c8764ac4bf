"""End-to-end subscription jobs: read the inputs with their declared schemas, write results.

Outputs are Parquet tables under ``output_dir`` (by default a folder for the
job and its inputs under the shared ``spark.checkpoint.dir``), written with
``mode("overwrite")`` so a rerun after a stop replaces them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

import patronage
from patronage.plans.subscriptions import analyses as a
from patronage.plans.subscriptions.revenue import billing_ledger
from patronage.sources import job_dir, read_tables, write_results, write_table


def _out(spark: SparkSession, job: str, tables_dir: str, output_dir: str | None) -> str:
    return output_dir or job_dir(spark, job, patronage.__version__, tables_dir)


def subscription_report(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the twelve subscription analyses with default parameters and write each result."""
    subs, plans = read_tables(spark, tables_dir, ["subscriptions", "plans"])
    results = [
        ("customer_journeys", a.customer_journeys(subs, plans)),
        ("total_customers", a.total_customers(subs)),
        ("monthly_trial_starts", a.monthly_trial_starts(subs)),
        ("plan_events_after_year", a.plan_events_after_year(subs, plans)),
        ("churn_rate", a.churn_rate(subs)),
        ("churn_after_trial", a.churn_after_trial(subs)),
        ("plan_after_trial", a.plan_after_trial(subs, plans)),
        ("plan_mix_as_of", a.plan_mix_as_of(subs, plans)),
        ("annual_upgrades", a.annual_upgrades(subs)),
        ("days_to_annual", a.days_to_annual(subs)),
        ("days_to_annual_buckets", a.days_to_annual_buckets(subs)),
        ("downgrades", a.downgrades(subs)),
    ]
    return write_results(
        spark, results, _out(spark, "subscription_report", tables_dir, output_dir)
    )


def write_plan_periods(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the plan periods table and return it as stored."""
    subs, plans = read_tables(spark, tables_dir, ["subscriptions", "plans"])
    path = os.path.join(_out(spark, "plan_periods", tables_dir, output_dir), "periods")
    write_table(a.plan_periods(subs, plans), path)
    return spark.read.parquet(path)


def write_subscription_history_checks(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the list of subscribers with history problems and return it as stored."""
    subs, plans = read_tables(spark, tables_dir, ["subscriptions", "plans"])
    path = os.path.join(_out(spark, "subscription_history_checks", tables_dir, output_dir), "problems")
    write_table(a.subscription_history_checks(subs, plans), path)
    return spark.read.parquet(path)


def write_billing_ledger(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the ledger of charges, and plan changes to unknown plans as a side table; return the ledger."""
    subs, plans = read_tables(spark, tables_dir, ["subscriptions", "plans"])
    out = _out(spark, "billing_ledger", tables_dir, output_dir)
    write_table(subs.join(plans, "plan_id", "left_anti").select(subs.columns), os.path.join(out, "unknown_plans"))
    return spark.read.parquet(write_table(billing_ledger(subs, plans), os.path.join(out, "charges")))
