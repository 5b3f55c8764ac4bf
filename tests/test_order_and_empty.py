"""Stated result orders hold, and empty inputs give the documented one-row or no-row answers."""

from __future__ import annotations

import datetime as dt
import importlib

import pytest
from pyspark.errors import ArithmeticException, NumberFormatException, SparkRuntimeException
from pyspark.sql import functions as F

from patronage.functions import parse_dirty, time_bucket
from patronage.plans.delivery import analyses as dlv
from patronage.plans.orders import analyses as o
from patronage.plans.subscriptions import analyses as sub
from patronage.sources.schemas import CUSTOMER_ORDERS, RUNNER_ORDERS, SUBSCRIPTIONS
from tests.conftest import tables_dir

DESC, ASC = True, False

# (area, runner, [(column, descending), ...]) for every analysis with a stated order.
ORDERED = [
    ("loyalty", "run_customer_spend", [("total_spent", DESC)]),
    ("loyalty", "run_customer_visit_days", [("total_visits", DESC)]),
    ("loyalty", "run_top_item_by_customer", [("times_bought", DESC)]),
    ("loyalty", "run_promo_points", [("points", DESC)]),
    ("loyalty", "run_purchases_with_membership", [("customer_id", ASC), ("order_date", ASC), ("price", DESC)]),
    ("orders", "run_deliveries_by_runner", [("successful_orders_delivered", DESC)]),
    ("orders", "run_items_by_customer_and_type", [("customer_id", ASC), ("number_of_pizzas_delivered", DESC)]),
    ("orders", "run_item_changes_by_customer", [("customer_id", ASC)]),
    ("orders", "run_volume_by_hour", [("hour_of_the_day", ASC)]),
    ("delivery", "run_weekly_signups", [("week_label", ASC)]),
    ("delivery", "run_pickup_time_by_runner", [("avg_time_taken_to_pickup", ASC)]),
    ("delivery", "run_pickup_time_by_runner_per_order", [("avg_time_taken_to_pickup", ASC)]),
    ("delivery", "run_prep_time_by_order_size", [("number_of_pizzas", DESC)]),
    ("delivery", "run_distance_by_customer", [("avg_distance_travelled_km", DESC)]),
    ("delivery", "run_delivery_speed", [("avg_speed_km_per_min", ASC)]),
    ("subscriptions", "run_monthly_trial_starts", [("month_start", ASC)]),
    ("subscriptions", "run_days_to_annual_buckets", [("avg_days_to_upgrade_to_annual", ASC)]),
]


@pytest.mark.parametrize(("area", "name", "spec"), ORDERED)
def test_stated_order_holds(spark, area, name, spec):
    module = importlib.import_module(f"patronage.plans.{area}.analyses")
    rows = getattr(module, name)(spark, tables_dir("odd")).collect()
    for prev, cur in zip(rows, rows[1:]):
        for col, desc in spec:
            a, b = prev[col], cur[col]
            if a == b:
                continue
            if a is None:
                pytest.fail(f"{name}: null before a value in {col}")
            if b is None:
                break
            assert (a > b) if desc else (a < b), f"{name}: {col} out of order: {a!r} then {b!r}"
            break


def test_empty_inputs(spark):
    lines = spark.createDataFrame([], CUSTOMER_ORDERS)
    runs = spark.createDataFrame([], RUNNER_ORDERS)
    subs = spark.createDataFrame([], SUBSCRIPTIONS)
    assert o.items_ordered(lines).collect()[0][0] == 0
    assert o.unique_orders(lines).collect()[0][0] == 0
    assert o.items_with_both_changes(lines, runs).collect()[0][0] == 0
    assert o.largest_delivered_order(lines, runs).collect() == []
    assert dlv.delivery_time_range(runs).collect()[0][0] is None
    assert sub.total_customers(subs).collect()[0][0] == 0
    assert sub.churn_rate(subs).collect() == []
    assert tuple(sub.churn_after_trial(subs).collect()[0]) == (0, None)
    assert sub.days_to_annual(subs).collect()[0][0] is None
    assert sub.days_to_annual_buckets(subs).collect() == []
    assert sub.downgrades(subs).collect()[0][0] == 0


def test_parse_dirty_lenient_and_strict(spark):
    df = spark.createDataFrame([("12km",), ("x",)], "t string")
    assert [r[0] for r in df.select(parse_dirty("t", "double", strip="km")).collect()] == [12.0, None]
    with pytest.raises((ArithmeticException, NumberFormatException, SparkRuntimeException)):
        df.select(parse_dirty("t", "double", strip="km", strict=True)).collect()


def test_time_bucket_units(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 1, 4, 13, 5),)], "t timestamp_ntz")
    row = df.select(
        time_bucket("t", "hour").alias("h"),
        time_bucket("t", "weekday").alias("wd"),
        time_bucket("t", "week").alias("w"),
        time_bucket("t", "week", anchor="2021-01-01").alias("wa"),
        time_bucket("t", "week_friday").alias("wf"),
        time_bucket("t", "month").alias("m"),
        time_bucket("t", "day").alias("d"),
    ).first()
    assert tuple(row) == (13, "Mon", dt.date(2021, 1, 4), dt.date(2021, 1, 1), dt.date(2021, 1, 8),
                          dt.date(2021, 1, 1), dt.date(2021, 1, 4))
    with pytest.raises(ValueError):
        time_bucket(F.col("t"), "fortnight")
