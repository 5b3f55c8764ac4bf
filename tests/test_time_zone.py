"""Wall-clock results do not depend on the session time zone."""

from __future__ import annotations

import importlib

import pytest

from tests.compare import spark_rows
from tests.conftest import tables_dir

TIMED = [
    ("orders", "run_volume_by_hour"),
    ("orders", "run_volume_by_weekday"),
    ("orders", "run_daily_order_summary"),
    ("delivery", "run_pickup_time_by_runner"),
    ("delivery", "run_delivery_facts"),
    ("delivery", "run_runner_monthly_deliveries"),
    ("delivery", "run_weekly_signups"),
    ("subscriptions", "run_monthly_plan_mix"),
    ("subscriptions", "run_journey_descriptions"),
]


@pytest.mark.parametrize(("area", "name"), TIMED)
def test_same_result_in_another_time_zone(spark, area, name):
    run = getattr(importlib.import_module(f"patronage.plans.{area}.analyses"), name)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = spark_rows(run(spark, tables_dir("sf0.001")))
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        far_east = spark_rows(run(spark, tables_dir("sf0.001")))
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        west = spark_rows(run(spark, tables_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == far_east == west
