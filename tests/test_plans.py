"""Physical plans: no Cartesian products, no Python evaluation, filters pushed to the scan."""

from __future__ import annotations

import contextlib
import importlib
import io

import pytest

from patronage.plans import AREAS
from tests.conftest import tables_dir

RUNNERS = [
    (area, name)
    for area in AREAS
    for name in dir(importlib.import_module(f"patronage.plans.{area}.analyses"))
    if name.startswith("run_")
]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


@pytest.mark.parametrize(("area", "name"), RUNNERS)
def test_no_cartesian_product_or_python_evaluation(spark, area, name):
    module = importlib.import_module(f"patronage.plans.{area}.analyses")
    text = plan_text(getattr(module, name)(spark, tables_dir("sf0.001")))
    for forbidden in ("CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert forbidden not in text, f"{name} plans {forbidden}"


def test_member_ranking_has_no_global_sort(spark):
    from patronage.plans.loyalty import analyses

    text = plan_text(analyses.run_member_purchase_ranking(spark, tables_dir("sf0.001")))
    assert "rangepartitioning" not in text


@pytest.mark.parametrize(
    ("area", "name", "pushed"),
    [
        ("loyalty", "run_promo_points", "GreaterThanOrEqual(order_date,2021-01-01)"),
        ("subscriptions", "run_annual_upgrades", "EqualTo(plan_id,3)"),
        ("subscriptions", "run_customer_journeys", "In(customer_id"),
        ("subscriptions", "run_plan_snapshot_as_of", "LessThanOrEqual(start_date,2020-12-31)"),
        ("delivery", "run_delivery_time_range", "Not(EqualTo(duration,null))"),
    ],
)
def test_filters_reach_the_parquet_scan(spark, area, name, pushed):
    module = importlib.import_module(f"patronage.plans.{area}.analyses")
    text = plan_text(getattr(module, name)(spark, tables_dir("sf0.001")))
    assert pushed in text


def test_scans_read_only_needed_columns(spark):
    from patronage.plans.orders import analyses

    text = plan_text(analyses.run_volume_by_hour(spark, tables_dir("sf0.001")))
    assert "ReadSchema: struct<order_time:timestamp_ntz>" in text


def test_days_with_join_dates_need_no_join(spark, tmp_path):
    """Written once with each customer's join date, the days answer every question about members alone."""
    from patronage.plans.loyalty import analyses as a
    from patronage.sources import read_tables

    purchases, menu, members = read_tables(spark, tables_dir("sf0.001"), ["purchases", "menu", "members"])
    days = a.customer_days(purchases, menu)
    a.member_days(days, members).write.parquet(str(tmp_path / "days"))
    stored = spark.read.parquet(str(tmp_path / "days"))
    for analysis in (
        a.first_after_joining_of_days,
        a.last_before_joining_of_days,
        a.spend_before_joining_of_days,
        a.promo_points_of_days,
    ):
        assert "Join" not in plan_text(analysis(stored))
        assert sorted(analysis(stored).collect()) == sorted(analysis(days, members).collect())


def test_days_are_summed_up_without_sorting_purchases(spark):
    """The first item name of a day is found as a number, which Spark sums up by hash; text it would sort."""
    from patronage.plans.loyalty import analyses
    from patronage.sources import read_tables

    days = analyses.customer_days(*read_tables(spark, tables_dir("sf0.001"), ["purchases", "menu"]))
    text = plan_text(days)
    assert "SortAggregate" not in text[: text.index("purchases.parquet")]


def test_running_totals_read_the_deliveries_once(spark):
    """What a running total needs twice is shuffled once; the deliveries aren't read or counted again."""
    from patronage.plans.delivery import analyses

    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan names reused shuffles before it runs
    try:
        text = plan_text(analyses.run_peak_deliveries_under_way(spark, tables_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert text.count("FileScan") == 1
    assert "ReusedExchange" in text
