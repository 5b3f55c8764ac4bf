"""Order forecasts and standings among all values."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from patronage.operators import counts_below
from patronage.plans.orders.forecast import order_demand_forecast
from patronage.sources import read_table
from tests.conftest import tables_dir


def test_forecast_beats_a_plain_guess_and_knows_nothing_later(spark):
    lines = read_table(spark, tables_dir("sf0.01"), "customer_orders")
    found = order_demand_forecast(lines).orderBy("order_date").collect()
    assert [r["order_date"] for r in found] == [dt.date(2021, 1, 1) + dt.timedelta(i) for i in range(90)]
    recent = lines.groupBy("order_id").agg(F.to_date(F.min("order_time")).alias("d"))
    guess = recent.where("d > '2020-12-03' and d <= '2020-12-31'").count() / 28

    def error(expected) -> float:
        return sum((r["orders"] - e) ** 2 for r, e in zip(found, expected)) / len(found)

    assert error([r["forecast"] for r in found]) < 0.8 * error([guess] * 90)
    before = order_demand_forecast(lines.where("order_time < '2021-01-01'")).orderBy("order_date").collect()
    assert [r["forecast"] for r in before] == pytest.approx([r["forecast"] for r in found], rel=1e-3)
    assert {r["orders"] for r in before} == {0}


def test_forecast_without_much_history(spark):
    day = dt.datetime(2020, 12, 30, 9)
    for rows in ([(1, day)], [(1, day), (1, day), (2, day + dt.timedelta(days=1))], [(3, dt.datetime(2021, 1, 5))], []):
        table = spark.createDataFrame(rows, "order_id long, order_time timestamp_ntz")
        found = order_demand_forecast(table).collect()
        assert len(found) == 90 and all(r["forecast"] >= 0 for r in found)


def test_counts_below_equal_a_comparison_of_all(spark):
    rng = random.Random(5)
    values = [rng.choice([None, rng.randrange(40), rng.randrange(1000)]) for _ in range(500)]
    found = counts_below(spark.createDataFrame([(v,) for v in values], "v long").repartition(6), "v").collect()
    order = [(v is not None, v or 0) for v in values]
    expected = {v: sum(o < (v is not None, v or 0) for o in order) for v in {*values}}
    assert {r["value"]: r["below"] for r in found} == expected and {r["total"] for r in found} == {500}
