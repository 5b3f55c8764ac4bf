"""Declared schemas of the input tables and the business codes they use."""

from __future__ import annotations

from pyspark.sql import types as T

PURCHASES = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("product_id", T.LongType()),
    ]
)

MENU = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("price", T.DecimalType(12, 2)),
    ]
)

MEMBERS = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("join_date", T.DateType()),
    ]
)

CUSTOMER_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("pizza_id", T.LongType()),
        T.StructField("exclusions", T.StringType()),
        T.StructField("extras", T.StringType()),
        T.StructField("order_time", T.TimestampNTZType()),
    ]
)

RUNNER_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("runner_id", T.LongType()),
        T.StructField("pickup_time", T.StringType()),
        T.StructField("distance", T.StringType()),
        T.StructField("duration", T.StringType()),
    ]
)

PIZZA_NAMES = T.StructType(
    [
        T.StructField("pizza_id", T.LongType()),
        T.StructField("pizza_name", T.StringType()),
    ]
)

RUNNERS = T.StructType(
    [
        T.StructField("runner_id", T.LongType()),
        T.StructField("registration_date", T.DateType()),
    ]
)

PLANS = T.StructType(
    [
        T.StructField("plan_id", T.IntegerType()),
        T.StructField("plan_name", T.StringType()),
        T.StructField("price", T.DecimalType(12, 2)),
    ]
)

SUBSCRIPTIONS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("plan_id", T.IntegerType()),
        T.StructField("start_date", T.DateType()),
    ]
)

DELIVERY_UPDATES = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("runner_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

PLAN_CHANGE_LOG = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("plan_id", T.IntegerType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

TABLES: dict[str, T.StructType] = {
    "purchases": PURCHASES,
    "menu": MENU,
    "members": MEMBERS,
    "customer_orders": CUSTOMER_ORDERS,
    "runner_orders": RUNNER_ORDERS,
    "pizza_names": PIZZA_NAMES,
    "runners": RUNNERS,
    "plans": PLANS,
    "subscriptions": SUBSCRIPTIONS,
    "delivery_updates": DELIVERY_UPDATES,
    "plan_change_log": PLAN_CHANGE_LOG,
}

# Subscription plan codes: 0 trial, 1 basic monthly, 2 pro monthly, 3 pro annual, 4 churn.
TRIAL = 0
BASIC_MONTHLY = 1
PRO_MONTHLY = 2
PRO_ANNUAL = 3
CHURN = 4

# Text that stands for a missing value in the order and delivery tables.
MISSING_TEXT = "null"
