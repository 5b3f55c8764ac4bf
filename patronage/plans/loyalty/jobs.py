"""End-to-end loyalty jobs: read the inputs with their declared schemas, write results.

Each job writes Parquet tables under ``output_dir`` (by default a folder for
the job and its inputs under the shared ``spark.checkpoint.dir``) with
``mode("overwrite")``, so a rerun after a stop replaces every output.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import patronage
from patronage.plans.loyalty import analyses as a
from patronage.sources import job_dir, read_tables, write_results, write_table


def _out(spark: SparkSession, job: str, tables_dir: str, output_dir: str | None) -> str:
    return output_dir or job_dir(spark, job, patronage.__version__, tables_dir)


def loyalty_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the twelve loyalty analyses with default parameters and write each result.

    Returns one row per analysis with the row count of the table written.
    """
    out = _out(spark, "loyalty_report", tables_dir, output_dir)
    purchases, menu, members = read_tables(spark, tables_dir, ["purchases", "menu", "members"])
    # Eight of the analyses need no more than a row per customer and day, and the ranks come from it.
    days = a.member_days(a.customer_days(purchases, menu), members)
    days = spark.read.parquet(write_table(days, os.path.join(out, "_shared", "days")))
    # The ranked purchases hold all that the flagged ones show, so they are joined once.
    ranking = write_results(spark, [("member_purchase_ranking", a.ranking_of_days(days, purchases, menu))], out)
    ranked = spark.read.parquet(os.path.join(out, "member_purchase_ranking"))
    results = [
        ("customer_spend", a.spend_of_days(days)),
        ("customer_visit_days", a.visits_of_days(days)),
        ("first_item", a.first_item_of_days(days)),
        ("top_item_by_customer", a.top_item_by_customer(purchases, menu)),
        ("favorite_item", a.favorite_item(purchases, menu)),
        ("first_item_after_joining", a.first_after_joining_of_days(days)),
        ("last_item_before_joining", a.last_before_joining_of_days(days)),
        ("spend_before_joining", a.spend_before_joining_of_days(days)),
        ("loyalty_points", a.points_of_days(days)),
        ("promo_points", a.promo_points_of_days(days)),
        ("purchases_with_membership", a.membership_of_ranking(ranked)),
    ]
    return write_results(spark, results, out).unionByName(ranking)


def purchase_intake(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Split raw purchases into a clean table and a quarantine table with reasons.

    'ok' rows are written unchanged to ``clean``; every other row is written
    with its reason to ``quarantine``.  Returns rows per reason, counted from
    the two written tables.
    """
    out = _out(spark, "purchase_intake", tables_dir, output_dir)
    purchases, menu = read_tables(spark, tables_dir, ["purchases", "menu"])
    labeled = a.label_purchases(purchases, menu)
    clean_path = os.path.join(out, "clean")
    quarantine_path = os.path.join(out, "quarantine")
    labeled.where(F.col("reason") == "ok").drop("reason").write.mode("overwrite").parquet(clean_path)
    labeled.where(F.col("reason") != "ok").write.mode("overwrite").parquet(quarantine_path)
    clean = spark.read.parquet(clean_path).agg(F.count("*").alias("rows")).select(
        F.lit("ok").alias("reason"), "rows"
    )
    held = a.intake_counts(spark.read.parquet(quarantine_path))
    return clean.where(F.col("rows") > 0).unionByName(held)
