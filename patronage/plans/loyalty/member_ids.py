"""Purchases typed under a misspelled member id."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import patronage
from patronage.sources import job_dir, read_tables, write_table


def plain_id(c: str) -> Column:
    """What spellings of one id have in common: no outer spaces, A-Z in lower case."""
    return F.translate(F.trim(c), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def misspelled_ids(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """Ids in purchases that are no member's but resemble exactly one: as typed, as it should be, and purchases.

    Ids that resemble several members, or none, are left alone.
    """
    known = members.select("customer_id").distinct()
    resembled = (
        known.groupBy(plain_id("customer_id").alias("plain"))
        .agg(F.count("*").alias("members"), F.min("customer_id").alias("member_id"))
        .where("members = 1")
    )
    return (
        purchases.groupBy("customer_id")
        .agg(F.count("*").alias("purchases"))
        .join(known, "customer_id", "left_anti")
        .withColumn("plain", plain_id("customer_id"))
        .join(resembled, "plain")
        .select("customer_id", "member_id", "purchases")
    )


def with_member_ids(purchases: DataFrame, misspelled: DataFrame) -> DataFrame:
    """All purchases, with the member's id where the typed one is on the list."""
    return purchases.join(misspelled.select("customer_id", "member_id"), "customer_id", "left").select(
        *[F.coalesce("member_id", c).alias(c) if c == "customer_id" else c for c in purchases.columns]
    )


def member_id_repair(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the list of misspelled ids and a repaired copy of the purchases; return the list.

    The purchases table itself is only read, and a rerun replaces both outputs.
    """
    out = output_dir or job_dir(spark, "member_id_repair", patronage.__version__, tables_dir)
    purchases, members = read_tables(spark, tables_dir, ["purchases", "members"])
    repairs = spark.read.parquet(write_table(misspelled_ids(purchases, members), os.path.join(out, "misspelled_ids")))
    write_table(with_member_ids(purchases, repairs), os.path.join(out, "purchases"))
    return repairs


def run_member_id_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    return misspelled_ids(*read_tables(spark, tables_dir, ["purchases", "members"]))
