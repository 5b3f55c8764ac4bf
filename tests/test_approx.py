"""Approximate metrics stay within their stated error of the exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from patronage.plans.delivery import analyses as dlv
from patronage.plans.loyalty import analyses as loy
from patronage.plans.subscriptions import analyses as sub
from patronage.sources import read_table
from tests.conftest import tables_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_total_customers_within_two_percent(spark, folder):
    subs = read_table(spark, tables_dir(folder), "subscriptions")
    exact = subs.select("customer_id").distinct().count()
    est = sub.approx_total_customers(subs).first()[0]
    assert abs(est - exact) <= 0.02 * exact


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_buyers_within_five_percent_and_exact_days(spark, folder):
    purchases = read_table(spark, tables_dir(folder), "purchases")
    exact = {
        r.order_date: r.n
        for r in purchases.where(F.col("order_date").isNotNull())
        .groupBy("order_date")
        .agg(F.count_distinct("customer_id").alias("n"))
        .collect()
    }
    est = {r.order_date: r.buyers for r in loy.approx_daily_distinct_buyers(purchases).collect()}
    assert set(est) == set(exact)
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.05 * n


def test_many_buyers_in_a_day_and_an_empty_table(spark):
    """Far more different ids than any stored day has."""
    many = spark.range(300_000).selectExpr(
        "concat('C', id % 150000) AS customer_id", "date'2021-01-01' + cast(id % 2 AS int) AS order_date",
        "id AS product_id",
    )
    exact = many.groupBy("order_date").agg(F.count_distinct("customer_id")).collect()
    found = dict(loy.approx_daily_distinct_buyers(many).collect())
    assert found == {d: pytest.approx(n, rel=0.05) for d, n in exact}
    ids = spark.range(400_000).withColumnRenamed("id", "customer_id")
    assert sub.approx_total_customers(ids).first()[0] == pytest.approx(400_000, rel=0.02)
    assert [tuple(r) for r in sub.approx_total_customers(ids.limit(0)).collect()] == [(0.0,)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pickup_quantiles_are_near_the_exact_rank(spark, folder):
    lines = read_table(spark, tables_dir(folder), "customer_orders")
    runs = read_table(spark, tables_dir(folder), "runner_orders")
    times = {}
    for r in dlv.order_prep_times(lines, runs).where(F.col("time_taken").isNotNull()).collect():
        times.setdefault(r.runner_id, []).append(r.time_taken)
    out = {r.runner_id: r for r in dlv.approx_pickup_minutes_quantiles(lines, runs).collect()}
    assert set(out) == set(times)
    for runner, values in times.items():
        values.sort()
        n = len(values)
        assert out[runner].orders == n
        for q, got in ((0.5, out[runner].p50_minutes), (0.9, out[runner].p90_minutes)):
            target = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert positions and min(abs(p - target) for p in positions) <= slack
